"""Streaming aggregations for latest prices, daily revenue and data quality."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    isnull,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
)

from tallymart.functions import measures as m
from tallymart.functions.dates import utc_date
from tallymart.functions.rows import any_null
from tallymart.operators.joins import lookup_join
from tallymart.operators.repairs import drop_null_rows, normalize_text, parse_dates
from tallymart.plans.cleaning import repair
from tallymart.reports.view import with_amounts
from tallymart.schemas import EXPORTED_SALE, PRIMARY_KEYS, SALE_DATE_COLUMNS, SALE_KEY
from tallymart.sources.warehouse import Warehouse
from tallymart.streaming.runner import (
    CATCH_UP,
    TriggerConfig,
    raw_sales_stream,
    run_stateful_stream,
)

DAILY_REVENUE_KEY = PRIMARY_KEYS["daily_revenue"]
# These tables are much smaller than the sales table, so their upserts are compacted often.
MAX_PENDING_UPSERTS = 20


def latest_prices(raw: DataFrame) -> DataFrame:
    """Return each product's lowest price on its latest order date, regardless of arrival order."""
    priced = drop_null_rows(repair(raw), ["product_id", "unit_price"])
    latest = F.max(struct("order_date", (-col("unit_price")).alias("negated_price")))
    return priced.groupBy("product_id").agg(
        (-latest["negated_price"]).alias("unit_price"),
        latest["order_date"].alias("price_date"),
    )


def quality_counts(raw: DataFrame) -> DataFrame:
    """Count rows and each type of data quality issue per load date."""
    return (
        parse_dates(raw, SALE_DATE_COLUMNS)
        .groupBy(utc_date("loaded_at").alias("load_date"))
        .agg(
            count("*").alias("row_count"),
            count_if(any_null(SALE_DATE_COLUMNS)).alias("undated"),
            count_if(col("order_date") > col("delivery_date")).alias("inverted"),
            count_if(isnull("customer_id")).alias("null_customers"),
            count_if(any_null(SALE_KEY)).alias("null_keys"),
            count_if(isnull("discount")).alias("null_discounts"),
            count_if(col("discount") < 0).alias("negative_discounts"),
        )
    )


def deduplicate_stream(raw: DataFrame) -> DataFrame:
    """Repair and deduplicate sales, emitting each in the first micro-batch that contains it.

    ``dropDuplicates`` would send every duplicate of a row to one task; an aggregation combines
    them before the shuffle. In a stream, ``current_timestamp`` is the micro-batch timestamp and
    is stable on replay, so a sale is new if its first and last seen timestamps match. The state
    stores a hash of the row.
    """
    row_hash = unhex(sha2(to_json(struct(*EXPORTED_SALE.names)), 256))
    sales = normalize_text(repair(raw.withColumn("content", row_hash)), ["region"])
    output_cols = [
        *DAILY_REVENUE_KEY,
        "product_id",
        "order_quantity",
        "total_price",
        "discount",
    ]
    return (
        sales.withColumn("seen", current_timestamp())
        .groupBy("content", *output_cols)
        .agg((F.min("seen") == F.max("seen")).alias("is_new"))
        .filter("is_new")
        .select(*output_cols)
    )


def stream_latest_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Update and return ``latest_prices``. A late-arriving sale never overrides a newer price."""
    target = Warehouse(spark, output_dir)
    prices = latest_prices(raw_sales_stream(Warehouse(spark, data_dir), pace))
    run_stateful_stream(
        prices, target, "prices", partial(_upsert, "latest_prices"), pace
    )
    return target.table("latest_prices").read_or_empty()


def stream_quality_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Update and return ``quality_counts``, the raw data quality metrics per load date."""
    target = Warehouse(spark, output_dir)
    counts = quality_counts(raw_sales_stream(Warehouse(spark, data_dir), pace))
    run_stateful_stream(
        counts, target, "quality", partial(_upsert, "quality_counts"), pace
    )
    return target.table("quality_counts").read_or_empty()


def stream_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Update and return ``daily_revenue`` by region.

    Duplicate rows count once, and a late-arriving sale updates the totals for its order date.
    """
    target = Warehouse(spark, output_dir)
    sales = deduplicate_stream(raw_sales_stream(Warehouse(spark, data_dir), pace))
    run_stateful_stream(
        sales, target, "revenue", partial(_update_daily_totals, data_dir), pace
    )
    return target.table("daily_revenue").read_or_empty()


def _upsert(name: str, rows: DataFrame, target: Warehouse, label: str) -> None:
    table = target.table(name)
    table.upsert(rows, label)
    if len(table.current_writes()) > MAX_PENDING_UPSERTS:
        table.compact()


def _update_daily_totals(
    data_dir: str, sales: DataFrame, target: Warehouse, label: str
) -> None:
    """Upsert the affected daily totals, using current product costs for the new sales."""
    table = target.table("daily_revenue")
    costs = Warehouse(target.spark, data_dir)["product_costs"]
    enriched = with_amounts(
        lookup_join(sales, costs, "product_id", ["unit_cost"], how="left")
    )
    deltas = enriched.groupBy(*DAILY_REVENUE_KEY).agg(
        m.sale_count(), m.revenue(), m.net_revenue(), m.profit()
    )
    sum_exprs = (
        F.sum(name).alias(name) for name in deltas.drop(*DAILY_REVENUE_KEY).columns
    )
    updated_totals = (
        deltas.withColumn("touched", lit(True))
        .unionByName(table.read_or_empty(), allowMissingColumns=True)
        .groupBy(*DAILY_REVENUE_KEY)
        .agg(*sum_exprs, F.max("touched").alias("touched"))
    )
    _upsert(table.name, updated_totals.filter("touched"), target, label)
