"""Loading and correcting the sales fact table."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, lit, struct, when

from tallymart.functions.rows import nulls_last
from tallymart.operators.joins import (
    filter_new_rows,
    upsert_rows,
    find_unmatched_rows,
    update_from,
)
from tallymart.operators.ranking import first_per_key
from tallymart.operators.repairs import drop_null_rows, select_null_rows
from tallymart.operators.shaping import rebalance_for_write
from tallymart.operators.skew import Lookup, join_lookups
from tallymart.plans.cleaning import DuplicatePolicy, repair
from tallymart.plans.dimensions import ACTION_COLUMN, build_new_date_rows, with_inserts
from tallymart.plans.rules import DateMatch, LoadRules, resolve_load_rules
from tallymart.schemas import FACT_SALES, METADATA_COLUMNS, SALE_DATE_COLUMNS, SALE_KEY
from tallymart.session import run_concurrently
from tallymart.sources.scratch import materialize
from tallymart.sources.warehouse import Warehouse

DATE_MATCH_COLUMNS = {"order_date": ("order_date",), "pair": SALE_DATE_COLUMNS}

# Columns of a stored sale that a later version of the record may update.
CORRECTABLE_COLUMNS = ("order_quantity", "total_price", "discount", "return_status")


def with_date_key(
    sales: DataFrame, dates: DataFrame, match: DateMatch = "order_date"
) -> DataFrame:
    """Add the lowest ``date_id`` matching the sale's order date or, for ``pair``, both dates.

    Many date rows share an order date, so they are deduplicated before the join. Matching on the
    order date gives the correct year and month, but possibly another sale's delivery date.
    """
    join_keys = DATE_MATCH_COLUMNS[match]
    date_lookup = dates.groupBy(*join_keys).agg(F.min("date_id").alias("date_id"))
    return join_lookups(sales, Lookup(date_lookup, join_keys))


def build_fact_rows(
    sales: DataFrame, dates: DataFrame, match: DateMatch = "order_date"
) -> DataFrame:
    """Convert cleaned sales with non-null order and product ids to the fact table schema."""
    return with_date_key(drop_null_rows(sales, SALE_KEY), dates, match).select(
        *FACT_SALES.names
    )


def missing_key_reason() -> Column:
    """Return a sale's rejection reason, or null if both key columns are present."""
    return when(isnull("order_id"), "no_order_id").when(
        isnull("product_id"), "no_product_id"
    )


def rejected_sales(sales: DataFrame) -> DataFrame:
    """Return the cleaned sales missing an order or product id, with the rejection ``reason``."""
    return select_null_rows(sales, SALE_KEY).withColumn("reason", missing_key_reason())


def write_rejects(sales: DataFrame, target: Warehouse, label: str = "") -> DataFrame:
    """Overwrite ``sales_rejects`` with the sales rejected from the fact table."""
    return target.table("sales_rejects").replace(
        rebalance_for_write(rejected_sales(sales)), label
    )


def append_rejects(sales: DataFrame, target: Warehouse, label: str = "") -> DataFrame:
    """Append rejected sales to ``sales_rejects``, skipping rows it already contains."""
    table = target.table("sales_rejects")
    rejects = rejected_sales(sales)
    if table.exists():
        row_struct = struct(*rejects.columns).alias("sale")
        new_rejects = find_unmatched_rows(
            rejects.select(row_struct), table.read().select(row_struct), ["sale"]
        )
        rejects = new_rejects.select("sale.*")
    return table.append(rebalance_for_write(rejects), label)


def append_new_facts(
    sales: DataFrame,
    target: Warehouse,
    label: str = "",
    match: DateMatch = "order_date",
) -> DataFrame:
    """Append and return the sales whose order and product key is not yet in the fact table."""
    fact = target.table("fact_sales")
    new_sales = filter_new_rows(drop_null_rows(sales, SALE_KEY), fact.read(), SALE_KEY)
    return fact.append(with_date_key(new_sales, target["dim_dates"], match), label)


class FactLoadResult(NamedTuple):
    """The date and fact rows inserted by a load."""

    dates: DataFrame
    facts: DataFrame


def prepare_load(
    source: Warehouse,
    target: Warehouse,
    rules: LoadRules,
    *tables: str,
    label: str = "",
) -> DataFrame:
    """Write and return the cleaned extract, concurrently seeding ``tables`` from the source."""
    sales, _ = run_concurrently(
        target.spark,
        lambda: target.table("sales_clean").replace(
            rules.clean(source["raw_sales"]), label
        ),
        lambda: target.start_from(source, *tables),
    )
    return sales


def load_facts(
    sales: DataFrame,
    target: Warehouse,
    label: str = "",
    match: DateMatch = "order_date",
) -> FactLoadResult:
    """Incrementally load cleaned sales into the date dimension and the fact table."""
    dates = target.table("dim_dates")
    new_dates, _ = run_concurrently(
        target.spark,
        lambda: dates.append(build_new_date_rows(dates.read(), sales), label),
        lambda: append_rejects(sales, target, label),
    )
    return FactLoadResult(new_dates, append_new_facts(sales, target, label, match))


def apply_corrections(fact: DataFrame, raw: DataFrame) -> DataFrame:
    """Return the fact table with each sale's most recently ingested values and a ``load_action``.

    The action is ``updated``, ``confirmed`` if the sale was received again unchanged, or ``kept``.
    """
    incoming = drop_null_rows(repair(raw), SALE_KEY)
    latest = first_per_key(
        incoming, SALE_KEY, [desc("loaded_at"), *nulls_last(CORRECTABLE_COLUMNS)]
    )
    merged = update_from(
        fact, latest, SALE_KEY, CORRECTABLE_COLUMNS, changed="changed", one_to_one=True
    )
    is_changed = col("changed")
    action = (
        when(is_changed, "updated").when(~is_changed, "confirmed").otherwise("kept")
    )
    return merged.withColumn(ACTION_COLUMN, action).drop("changed")


def load_fact_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    duplicates: DuplicatePolicy | None = None,
    date_match: DateMatch | None = None,
    ignore_case: bool | None = None,
) -> DataFrame:
    """Append the extract's new sales, and return the full fact table with ``load_action``.

    The load is insert-only and idempotent: reloading an extract appends nothing. It uses the
    rules the star schema was built with, and fails if conflicting rules are requested.
    """
    source = Warehouse(spark, data_dir)
    target = Warehouse(spark, output_dir)
    rules = resolve_load_rules(
        source,
        target,
        duplicates=duplicates,
        date_match=date_match,
        ignore_case=ignore_case,
    )
    sales = prepare_load(source, target, rules, "fact_sales", "dim_dates")
    stored = target["fact_sales"]
    return with_inserts(stored, load_facts(sales, target, match=rules.date_match).facts)


def merge_sale_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the returns and amendments the insert-only load ignores, and return the fact table.

    If the table already exists in the output directory, only the changed rows are upserted.
    """
    source = Warehouse(spark, data_dir)
    target = Warehouse(spark, output_dir)
    fact = target.table("fact_sales")
    raw = resolve_load_rules(source, target).spell(source["raw_sales"])
    if not fact.exists():
        merged = apply_corrections(target.stored(fact.name, source), raw)
        return fact.replace(merged, notes=[ACTION_COLUMN])
    stored = fact.read_with_notes()
    metadata_cols = list(METADATA_COLUMNS[fact.name])
    matched = apply_corrections(stored, raw).filter(col(ACTION_COLUMN) != "kept")
    matched = materialize(rebalance_for_write(matched))
    if not (updates := matched.filter(col(ACTION_COLUMN) == "updated")).isEmpty():
        fact.upsert(updates, notes=metadata_cols)
        fact.tidy()
    return upsert_rows(
        stored.withColumn(ACTION_COLUMN, lit("kept")), matched, SALE_KEY
    ).drop(*metadata_cols)
