"""Repair the referential integrity violations found by a star schema audit."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from tallymart.operators.constraints import ForeignKey, Unique, not_null, require
from tallymart.operators.joins import lookup_join, find_missing_keys
from tallymart.operators.repairs import drop_null_rows, fill_defaults
from tallymart.operators.shaping import (
    append_rows,
    drop_columns,
    rebalance_for_write,
    union_all,
    with_constants,
)
from tallymart.plans.dimensions import (
    ACTION_COLUMN,
    CUSTOMERS,
    PRODUCTS,
    SALESPEOPLE,
    DimensionLoad,
)
from tallymart.plans.rules import resolve_load_rules
from tallymart.plans.star import join_dimensions
from tallymart.schemas import (
    PRIMARY_KEYS,
    METADATA_COLUMNS,
    FOREIGN_KEYS,
    UNKNOWN,
    UNKNOWN_PRODUCT,
)
from tallymart.session import run_concurrently
from tallymart.sources.scratch import materialize, scratch_scope
from tallymart.sources.warehouse import Warehouse

PLACEHOLDERS = {CUSTOMERS: {}, PRODUCTS: UNKNOWN_PRODUCT, SALESPEOPLE: {}}


def with_undated_reason(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Add a ``reason`` column explaining why a sale has no order date (null if it has one)."""
    flagged_dates = dates.withColumn("is_dated", isnotnull("order_date"))
    reason = (
        when(isnull("date_id"), "no_date_id")
        .when(isnull("is_dated"), "no_date_row")
        .when(~col("is_dated"), "no_order_date")
    )
    joined = lookup_join(fact, flagged_dates, "date_id", ["is_dated"], how="left")
    return joined.withColumn("reason", reason).drop("is_dated")


def repair_dimension(
    load: DimensionLoad,
    existing: DataFrame,
    fact: DataFrame,
    sales: DataFrame,
    placeholder: Mapping,
) -> DataFrame:
    """Backfill the dimension to cover every key in the fact table, tagging new rows with ``origin``.

    A missing member is either ``recovered`` from the cleaned sales using the regular load logic or
    added as a ``placeholder``. Existing members are unchanged, except for the unknown customer.
    """
    (key,) = PRIMARY_KEYS[load.table]
    # Merging an empty batch fixes rows that don't depend on sales, such as the unknown customer.
    members = load.merge(existing, sales.limit(0))
    members = members.withColumn(
        "origin", when(col(ACTION_COLUMN) == "inserted", "placeholder")
    )
    missing_keys = materialize(
        find_missing_keys(drop_null_rows(fact, [key]), members, [key])
    )
    candidates = load.merge(existing.limit(0), sales).withColumn(
        "origin", lit("recovered")
    )
    recovered = materialize(candidates.join(missing_keys, key))
    unmatched_keys = missing_keys.join(recovered, key, "left_anti")
    repaired = members.unionByName(recovered).drop(ACTION_COLUMN)
    return append_rows(
        repaired, with_constants(unmatched_keys, **placeholder, origin="placeholder")
    )


def repair_star(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a star schema with valid foreign keys and return its sales joined to their dimensions.

    Sales without an order date are quarantined in ``sales_undated``, sales without a customer are
    assigned to the unknown customer, and new dimension members are logged in ``members_added``.
    Both tables accumulate across repairs. The repair is idempotent.
    """
    source = Warehouse(spark, data_dir)
    target = Warehouse(spark, output_dir)
    rules = resolve_load_rules(source, target)
    fact_warehouse = target if target.table("fact_sales").exists() else source
    label = f"repair-{fact_warehouse.fingerprint('fact_sales')}"
    dates = target.stored("dim_dates", source)
    metadata_columns = list(METADATA_COLUMNS["fact_sales"])
    flagged = with_undated_reason(
        fact_warehouse.table("fact_sales").read_with_notes(), dates
    )
    fact = fill_defaults(flagged.filter(isnull("reason")), {"customer_id": UNKNOWN})

    def write_repaired_dimension(load: DimensionLoad, sales: DataFrame) -> DataFrame:
        existing = target.stored(load.table, source)
        repaired_dimension = repair_dimension(
            load, existing, fact, sales, PLACEHOLDERS[load]
        )
        written = target.table(load.table).replace(
            repaired_dimension, label, notes=["origin"]
        )
        require(load.table, written, [Unique(PRIMARY_KEYS[load.table])])
        added = written.filter(isnotnull("origin"))
        return added.select(lit(load.table), *PRIMARY_KEYS[load.table], "origin").toDF(
            "table_name", "key_value", "origin"
        )

    with scratch_scope(spark):
        undated = rebalance_for_write(
            drop_columns(flagged.filter(isnotnull("reason")), metadata_columns)
        )
        sales, *_ = run_concurrently(
            spark,
            lambda: materialize(rules.clean(source["raw_sales"])),
            lambda: target.table("sales_undated").append(undated, label),
            lambda: target.start_from(source, "dim_dates"),
        )
        added = run_concurrently(
            spark,
            *(partial(write_repaired_dimension, load, sales) for load in PLACEHOLDERS),
        )
    target.table("members_added").append(union_all(added), label)
    repaired_fact = target.table("fact_sales").replace(fact, label, metadata_columns)
    dimensions = {key: target[name] for key, name in FOREIGN_KEYS.items()}
    dimensions["date_id"] = drop_null_rows(dimensions["date_id"], ["order_date"])
    foreign_keys = [ForeignKey(key, parent) for key, parent in dimensions.items()]
    require("fact_sales", repaired_fact, [not_null("date_id"), *foreign_keys])
    enriched = join_dimensions(target["fact_sales"], target)
    return enriched.drop("delivery_date", "year", "month", "quarter")
