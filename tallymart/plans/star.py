"""Full and incremental loads of the star schema from raw extracts."""

import datetime
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from tallymart.operators.constraints import ForeignKey, not_null, primary_key, require
from tallymart.operators.shaping import union_all
from tallymart.operators.skew import Lookup, join_lookups
from tallymart.plans.cleaning import DuplicatePolicy
from tallymart.plans.dimensions import (
    ACTION_COLUMN,
    CUSTOMERS,
    DATES,
    PRODUCTS,
    SALESPEOPLE,
    DimensionLoad,
    append_missing_locations,
    extract_salespeople_and_dates,
    write_dimension,
)
from tallymart.plans.facts import (
    append_new_facts,
    append_rejects,
    build_fact_rows,
    prepare_load,
    write_rejects,
)
from tallymart.plans.rules import DateMatch, LoadRules, resolve_load_rules
from tallymart.schemas import PRIMARY_KEYS, FOREIGN_KEYS, STAR_TABLES
from tallymart.session import run_concurrently
from tallymart.sources.scans import empty_table
from tallymart.sources.warehouse import Tables, Warehouse

DIMENSION_LOADS = (CUSTOMERS, PRODUCTS, SALESPEOPLE, DATES)
STRICT_RULES = LoadRules(duplicates="purge", date_match="pair", ignore_case=True)


def foreign_keys(star: Tables) -> list[ForeignKey]:
    """Return the foreign key constraints from the fact table to its four dimensions."""
    return [
        ForeignKey(column, star[dimension])
        for column, dimension in FOREIGN_KEYS.items()
    ]


def write_star(
    sales: DataFrame, target: Warehouse, rules: LoadRules = LoadRules(), label: str = ""
) -> None:
    """Write the four dimensions, fact table and rejects from cleaned sales, and store the rules."""

    def build_dimension(load: DimensionLoad, df: DataFrame) -> DataFrame:
        table = target.table(load.table)
        return table.replace(
            load.merge(empty_table(target.spark, table.schema), df), label
        )

    def build_salespeople_dates_and_fact() -> None:
        salespeople, dates = extract_salespeople_and_dates(sales)
        build_dimension(SALESPEOPLE, salespeople)
        fact = build_fact_rows(sales, build_dimension(DATES, dates), rules.date_match)
        target.table("fact_sales").replace(fact, label)

    run_concurrently(
        target.spark,
        build_salespeople_dates_and_fact,
        *(partial(build_dimension, load, sales) for load in (CUSTOMERS, PRODUCTS)),
        partial(write_rejects, sales, target, label),
        partial(rules.record, target, label),
    )


def verify_star(star: Warehouse, checked_unique: Iterable[str] = ()) -> None:
    """Raise if any primary or foreign key constraint in the star schema is violated.

    Tables in ``checked_unique`` skip the uniqueness check because their load has just run it.
    """
    constraints = {name: primary_key(PRIMARY_KEYS[name]) for name in STAR_TABLES}
    constraints |= {
        name: [*map(not_null, PRIMARY_KEYS[name])] for name in checked_unique
    }
    constraints["fact_sales"] += foreign_keys(star)
    run_concurrently(
        star.spark,
        *(
            partial(require, name, star[name], constraints[name])
            for name in constraints
        ),
    )


def extend_star(
    sales: DataFrame,
    source: Warehouse,
    target: Warehouse,
    date_match: DateMatch,
    label: str = "",
) -> dict[str, DataFrame]:
    """Load cleaned sales into the dimensions and fact table, and return the loaded rows by table.

    Dimensions are written first so that readers never see orphaned fact rows.
    """

    def load_dimension(load: DimensionLoad) -> DataFrame:
        df = dimension_inputs.get(load.table, sales)
        return write_dimension(
            load, target.stored(load.table, source), df, target, label
        )

    salespeople, dates = extract_salespeople_and_dates(sales)
    dimension_inputs = {SALESPEOPLE.table: salespeople, DATES.table: dates}
    tasks = [partial(load_dimension, load) for load in DIMENSION_LOADS]
    loaded = run_concurrently(
        target.spark, *tasks, partial(append_rejects, sales, target, label)
    )
    dimensions = {load.table: df for load, df in zip(DIMENSION_LOADS, loaded)}
    return dimensions | {
        "fact_sales": append_new_facts(sales, target, label, date_match)
    }


def join_dimensions(sales: DataFrame, star: Tables) -> DataFrame:
    """Join sales to all four dimensions."""
    return join_lookups(
        sales,
        *(Lookup(star[dimension], [key]) for key, dimension in FOREIGN_KEYS.items()),
    )


def build_star(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    duplicates: DuplicatePolicy = "keep_first",
    date_match: DateMatch = "order_date",
    ignore_case: bool = False,
) -> DataFrame:
    """Build a new star schema from the raw extract and return its sales joined to their dimensions.

    The load rules are stored with the star schema and apply to later loads.
    """
    source = Warehouse(spark, data_dir)
    target = Warehouse(spark, output_dir)
    rules = LoadRules(duplicates, date_match, ignore_case)
    write_star(
        target.table("sales_clean").replace(rules.clean(source["raw_sales"])),
        target,
        rules,
    )
    verify_star(target)
    return join_dimensions(target["fact_sales"], target)


def load_star_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    duplicates: DuplicatePolicy | None = None,
    date_match: DateMatch | None = None,
    ignore_case: bool | None = None,
) -> DataFrame:
    """Load the raw extract into the existing star schema and return change counts per table.

    The load uses the stored load rules and fails if conflicting ones are requested.
    Rerunning with the same ``run_id`` (by default, a fingerprint of the extract's files)
    resumes an interrupted load and reports counts for the entire load.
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
    label = f"star-{run_id or source.fingerprint('raw_sales')}"
    sales = prepare_load(
        source, target, rules, "fact_sales", "dim_locations", label=label
    )
    loaded = extend_star(sales, source, target, rules.date_match, label)
    new_facts = loaded.pop("fact_sales")
    new_locations, _ = run_concurrently(
        spark,
        lambda: append_missing_locations(target, target["fact_sales"], label),
        lambda: require("fact_sales", new_facts, foreign_keys(target)),
    )
    counts = [
        _load_counts(name, dimension, dimension) for name, dimension in loaded.items()
    ]
    for name, added in (("fact_sales", new_facts), ("dim_locations", new_locations)):
        counts.append(
            _load_counts(
                name, target[name], added.withColumn(ACTION_COLUMN, lit("inserted"))
            )
        )
    return union_all(counts)


def build_and_extend_star(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime.date = datetime.date(2025, 1, 1),
    rules: LoadRules = STRICT_RULES,
) -> DataFrame:
    """Build a star schema from rows imported before the cutoff, then load the rest incrementally.

    By default, IDs are case-insensitive, duplicate orders are purged and each sale keeps its own
    delivery date. Returns sales joined to their dimensions, with the ``extract_no`` that added each.
    """
    raw_sales = Warehouse(spark, data_dir)["raw_sales"]
    target = Warehouse(spark, output_dir)
    before_cutoff = col("loaded_at") < datetime.datetime.combine(
        cutoff, datetime.time(), datetime.UTC
    )
    clean_table = target.table("sales_clean")
    write_star(
        clean_table.replace(
            rules.clean(raw_sales.filter(before_cutoff), from_files=True)
        ),
        target,
        rules,
    )
    initial_facts = target["fact_sales"]

    stored_rules = resolve_load_rules(target, target)
    incremental_sales = clean_table.replace(
        stored_rules.clean(raw_sales.filter(~before_cutoff), from_files=True)
    )
    new_facts = extend_star(incremental_sales, target, target, stored_rules.date_match)[
        "fact_sales"
    ]
    verify_star(target, checked_unique=[load.table for load in DIMENSION_LOADS])
    batches = (
        df.withColumn("extract_no", lit(n))
        for n, df in enumerate([initial_facts, new_facts], 1)
    )
    sales = join_dimensions(union_all(batches), target)
    return sales.select(*sales.drop("extract_no").columns, "extract_no")


def _load_counts(table_name: str, loaded: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row of load counts from the loaded table and the rows tagged with a load action."""
    action = col(ACTION_COLUMN)
    rows_after = count_if(action.isNull())
    rows_inserted = count_if(action == "inserted")
    return union_all([changes.select(ACTION_COLUMN), loaded.select()]).agg(
        lit(table_name).alias("table_name"),
        (rows_after - rows_inserted).alias("rows_before"),
        rows_inserted.alias("rows_inserted"),
        count_if(action == "updated").alias("rows_updated"),
        rows_after.alias("rows_after"),
    )
