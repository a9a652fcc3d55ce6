"""Audits of the rows that cleaning modifies, drops or leaves uncorrected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    datediff,
    explode,
    isnull,
    lit,
    when,
    year,
    zeroifnull,
)

from tallymart.functions import measures as m
from tallymart.functions.rows import any_null, any_of, explode_records
from tallymart.functions.text import standard_text
from tallymart.operators.constraints import RowRule, count_violations
from tallymart.operators.counts import count_before_after
from tallymart.operators.ranking import get_latest_per_key
from tallymart.operators.repairs import parse_dates
from tallymart.operators.shaping import union_all
from tallymart.plans.cleaning import LABEL_COLUMNS, clean, repair
from tallymart.schemas import (
    GROSS_TOTAL,
    SALE_DATE_COLUMNS,
    SALE_DEFAULTS,
    SALE_KEY,
    UNKNOWN,
)
from tallymart.sources.warehouse import Warehouse

# Source systems mark unknown dates with sentinels outside this range, e.g. 01-01-1900, 31-12-9999.
PLAUSIBLE_YEAR_RANGE = (1971, 2098)


def repair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows affected by each repair, per column, before orders are deduplicated.

    A spike in any count is an early sign that a source system has changed its export.
    """
    staged = parse_dates(Warehouse(spark, data_dir)["raw_sales"], SALE_DATE_COLUMNS)
    repairs = [
        *(("filled", name, isnull(name)) for name in SALE_DEFAULTS),
        ("unsigned", "discount", col("discount") < 0),
        ("swapped", "order_date", col("order_date") > col("delivery_date")),
        *(
            ("standardised", name, standard_text(name) != col(name))
            for name in LABEL_COLUMNS
        ),
    ]
    rules = [RowRule("dropped", name, isnull(name)) for name in SALE_DATE_COLUMNS]
    rules += [
        RowRule(kind, name, ~any_null(SALE_DATE_COLUMNS) & condition)
        for kind, name, condition in repairs
    ]
    return count_violations(staged, rules).toDF("repair", "column_name", "row_count")


def duplicate_rule_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sale count and revenue retained by each deduplication rule.

    The rules are ``keep_all``, ``keep_first``, ``purge`` and ``latest_per_customer``.
    """
    raw = Warehouse(spark, data_dir)["raw_sales"]
    cleaned = clean(raw).withColumn("sale_count", lit(1))
    orders = (
        repair(raw)
        .groupBy("order_id")
        .agg(m.sale_count(), m.revenue().alias("total_price"))
    )
    results_by_rule = {
        "keep_all": orders,
        "keep_first": cleaned,
        "purge": orders.filter((col("sale_count") == 1) | isnull("order_id")),
        "latest_per_customer": get_latest_per_key(cleaned, "customer_id", "order_date"),
    }
    sale_count = zeroifnull(F.sum("sale_count")).alias("sale_count")
    return union_all(
        df.agg(lit(rule).alias("rule_name"), sale_count, m.revenue())
        for rule, df in results_by_rule.items()
    )


def implausible_sales(
    spark: SparkSession, data_dir: str, max_delivery_days: int = 365
) -> DataFrame:
    """Find cleaned sales with anomalies that no rule repairs and that would distort reports.

    Returns one row per sale and ``problem``.
    """
    numeric_columns = ["order_quantity", "unit_price", "total_price", "discount"]
    sales = clean(
        Warehouse(spark, data_dir)["raw_sales"],
        [*SALE_KEY, *SALE_DATE_COLUMNS, *numeric_columns],
    )
    quantity, price, total, discount = map(col, numeric_columns)
    checks = {
        "stand_in_date": any_of(
            ~year(name).between(*PLAUSIBLE_YEAR_RANGE) for name in SALE_DATE_COLUMNS
        ),
        "endless_delivery": datediff("delivery_date", "order_date") > max_delivery_days,
        "no_units": quantity <= 0,
        "negative_total": total < 0,
        "total_mismatch": total != quantity * price,
        "discount_above_price": discount > 1,
    }
    violations = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    return sales.filter(any_of(checks.values())).withColumn(
        "problem", explode(violations)
    )


def cleaning_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows before and after cleaning, without writing any output."""
    raw = Warehouse(spark, data_dir)["raw_sales"]
    return count_before_after(raw, clean(raw, ["order_id"]))


def cleaning_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows and revenue retained and lost at each stage from extract to publishable sales."""
    raw = Warehouse(spark, data_dir)["raw_sales"]
    staged = parse_dates(raw, SALE_DATE_COLUMNS).select(
        "total_price",
        lit(True).alias("raw"),
        (~any_null(SALE_DATE_COLUMNS)).alias("dated"),
    )
    has_key = ~any_null(SALE_KEY)
    cleaned = clean(raw, [*SALE_KEY, "customer_id", "total_price"]).select(
        "total_price",
        lit(True).alias("cleaned"),
        has_key.alias("keyed"),
        (has_key & (col("customer_id") != UNKNOWN)).alias("known_customer"),
    )
    sales = union_all([staged, cleaned])
    stages = sales.drop("total_price").columns
    revenue_sums = (F.sum(when(col(stage), col("total_price"))) for stage in stages)
    totals = sales.agg(
        array(*map(count_if, stages)).alias("rows"),
        array(*map(zeroifnull, revenue_sums)).alias("revenue"),
    )
    row_counts = col("rows")
    revenue = col("revenue")
    return totals.select(
        explode_records(
            {
                "stage_no": index + 1,
                "stage": stage,
                "row_count": row_counts[index],
                "revenue": revenue[index].cast(GROSS_TOTAL),
                "rows_lost": row_counts[max(index - 1, 0)] - row_counts[index],
                "revenue_lost": (revenue[max(index - 1, 0)] - revenue[index]).cast(
                    GROSS_TOTAL
                ),
            }
            for index, stage in enumerate(stages)
        )
    )
