"""Tables for downstream teams: published sales and sales enriched with locations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, isnotnull, lit, nullif, when

from tallymart.functions import measures as m
from tallymart.functions.money import ratio
from tallymart.operators.constraints import RowRule, require
from tallymart.operators.counts import build_duplicate_key_lookup
from tallymart.operators.joins import flag_unmatched, lookup_join, find_unmatched_rows
from tallymart.operators.repairs import delete_where, select_null_rows
from tallymart.operators.shaping import append_null_row
from tallymart.operators.skew import Lookup, join_lookups
from tallymart.plans.dashboard import aggregate_by_grains
from tallymart.reports.view import build_sales_view
from tallymart.schemas import (
    ATTRIBUTE_TABLES,
    FOREIGN_KEYS,
    SALE_KEY,
    UNKNOWN,
    UNKNOWN_LOCATION,
)
from tallymart.sources.scratch import materialize, scratch_scope
from tallymart.sources.warehouse import Tables, Warehouse

LOCATION_COLUMNS = tuple(UNKNOWN_LOCATION)
UNIQUE_ORDER_RULE = "unique:order_id"
REPORT_GRAINS = {
    "total": (),
    "month": ("year", "month"),
    "category": ("category",),
    "place": ("region", "state"),
    "salesperson": ("salesperson_id",),
    "customer": ("customer_id",),
}


def with_rule_violations(star: Tables, fact: DataFrame) -> DataFrame:
    """Add ``broken_rules``, listing the published table's key constraints that each sale violates.

    That table requires a unique ``order_id`` and a dimension row for every non-null foreign key.
    """
    dimensions = {key: star[name] for key, name in FOREIGN_KEYS.items()}
    flagged = flag_unmatched(
        fact, dimensions, build_duplicate_key_lookup(fact, ["order_id"])
    )
    violations = [when(isnotnull("row_count"), UNIQUE_ORDER_RULE)]
    for key in FOREIGN_KEYS:
        violations.append(when(isnotnull(key) & col(f"no_{key}"), f"foreign_key:{key}"))
    violated_rules = nullif(concat_ws(",", *violations), lit(""))
    return flagged.select(*fact.columns, violated_rules.alias("broken_rules"))


def find_invalid_sales(fact: DataFrame, findings: DataFrame) -> DataFrame:
    """Use existing audit findings to return the sales :func:`with_rule_violations` would flag."""
    fact_findings = findings.filter(
        (col("table_name") == "fact_sales") & isnotnull("key_value")
    )
    if fact_findings.isEmpty():
        return fact.limit(0).withColumn("broken_rules", lit(""))
    duplicates = fact_findings.filter(col("check_name") == "duplicate_key")
    duplicates = duplicates.select(
        col("key_value").alias("order_id"), lit(UNIQUE_ORDER_RULE).alias("twice")
    )
    fk_violations = (
        F.max(when(col("column_name") == key, f"foreign_key:{key}"))
        for key in FOREIGN_KEYS
    )
    orphans = fact_findings.filter(col("check_name") == "orphan").groupBy(*SALE_KEY)
    orphans = orphans.agg(concat_ws(",", *fk_violations).alias("orphaned"))
    flagged = join_lookups(
        fact, Lookup(duplicates, ["order_id"]), Lookup(orphans, SALE_KEY)
    )
    violated_rules = concat_ws(",", "twice", "orphaned").alias("broken_rules")
    flagged = flagged.select(*fact.columns, violated_rules)
    return flagged.filter(col("broken_rules") != "")


def write_published_sales(
    star: Tables, target: Warehouse, label: str = "", findings: DataFrame | None = None
) -> DataFrame:
    """Write key constraint violations to ``sales_quarantine``, then write ``sales_published``.

    Pass the ``findings`` from an audit of the same star schema to avoid rerunning the checks.
    """
    fact = star["fact_sales"]
    is_unknown_customer = col("customer_id") == UNKNOWN
    with scratch_scope(target.spark):
        if findings is None:
            invalid_sales = with_rule_violations(star, fact).filter(
                isnotnull("broken_rules")
            )
        else:
            invalid_sales = find_invalid_sales(fact, findings)
        quarantined = target.table("sales_quarantine").replace(invalid_sales, label)
        # All sales that share an order_id are quarantined, so order_id is a sufficient join key.
        valid_sales = find_unmatched_rows(
            delete_where(fact, is_unknown_customer), quarantined, ["order_id"]
        )
        published = target.table("sales_published").replace(valid_sales, label)
    require(
        "sales_published",
        published,
        [RowRule("known_customer", "customer_id", is_unknown_customer)],
    )
    return published


def publish_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return the sales that have a known customer and satisfy the key constraints."""
    return write_published_sales(
        Warehouse(spark, data_dir), Warehouse(spark, output_dir)
    )


def publish_to_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish sales and aggregate them by month, category, location, salesperson and customer.

    The report, including a grand total, is written to ``published_report``. To run another report
    on published sales, publish to the star schema's directory and pass that report ``published``
    slicers.
    """
    source = Warehouse(spark, data_dir)
    target = Warehouse(spark, output_dir)
    star = {"fact_sales": write_published_sales(source, target)}
    star |= {name: source[name] for name in ATTRIBUTE_TABLES}
    # order_id is unique in published sales, so a plain count avoids the shuffle of a distinct count.
    order_count = count("order_id").alias("order_count")
    is_total = col("grain") == "total"
    measures = (
        order_count,
        m.revenue(),
        m.net_revenue(),
        m.profit(),
        m.aov(order_count),
        m.discount_pct(),
    )
    with scratch_scope(spark):
        sales = build_sales_view(
            star, "year", "month", "category", "region", "state", "profit"
        )
        # An all-null row guarantees a total row for empty input without affecting any measure.
        aggregates = aggregate_by_grains(
            append_null_row(sales), REPORT_GRAINS, *measures
        )
        aggregates = materialize(aggregates.filter(is_total | (col("order_count") > 0)))
        total = aggregates.filter(is_total).agg(F.max("net_revenue")).scalar()
        share = ratio(col("net_revenue"), total).alias("net_share")
        report = aggregates.select("grain", *aggregates.drop("grain").columns, share)
        return target.table("published_report").replace(report)


def publish_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sale counts and revenue that would be published or excluded, by reason."""
    outcome = (
        when(isnotnull("broken_rules"), "quarantined")
        .when(col("customer_id") == UNKNOWN, "unknown_customer")
        .otherwise("published")
    )
    star = Warehouse(spark, data_dir)
    sales = with_rule_violations(star, star["fact_sales"])
    return sales.groupBy(outcome.alias("outcome"), "broken_rules").agg(
        m.sale_count(), m.revenue()
    )


def enrich_locations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return sales enriched with the customer's city, state, country and region.

    Sales with a null in any of these columns are also written to ``sales_unlocated``.
    """
    star = Warehouse(spark, data_dir)
    target = Warehouse(spark, output_dir)
    enriched = lookup_join(
        star["fact_sales"],
        star["dim_locations"],
        "customer_id",
        LOCATION_COLUMNS,
        how="left",
    )
    written = target.table("sales_located").replace(enriched)
    target.table("sales_unlocated").replace(select_null_rows(written, LOCATION_COLUMNS))
    return written
