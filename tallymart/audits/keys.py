"""Audits for duplicate, inconsistently formatted and skewed keys in the raw extract."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    isnotnull,
    lit,
    spark_partition_id,
)

from tallymart.functions import measures as m
from tallymart.functions.rows import nulls_last
from tallymart.functions.text import folded_key
from tallymart.operators.counts import (
    count_by_columns,
    find_duplicate_keys,
    build_duplicate_key_lookup,
)
from tallymart.operators.joins import with_group_aggregates
from tallymart.operators.repairs import drop_null_rows
from tallymart.operators.sequences import rank_within_key
from tallymart.operators.skew import join_lookups
from tallymart.plans.cleaning import DEDUP_ORDER, clean, repair
from tallymart.plans.dimensions import CUSTOMER_DETAILS
from tallymart.schemas import CLEAN_SALES, ID_COLUMNS
from tallymart.sources.scratch import materialize
from tallymart.sources.warehouse import Warehouse

# Merge per-partition sketches in this many groups so that no single task merges them all.
SKETCH_GROUPS = 256


def duplicate_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order IDs in the raw extract. Null IDs are treated as one group."""
    return find_duplicate_keys(Warehouse(spark, data_dir)["raw_sales"], ["order_id"])


def duplicate_composite_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (order ID, customer ID, order date) keys after repair."""
    repaired = repair(Warehouse(spark, data_dir)["raw_sales"])
    return find_duplicate_keys(repaired, ["order_id", "customer_id", "order_date"])


def rank_duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the repaired rows of each duplicate order. Cleaning keeps the row ranked first."""
    repaired = repair(Warehouse(spark, data_dir)["raw_sales"]).select(
        *CLEAN_SALES.names
    )
    sales = drop_null_rows(repaired, ["order_id"])
    duplicates = join_lookups(
        sales, build_duplicate_key_lookup(sales, ["order_id"], "left_semi")
    )
    return rank_within_key(duplicates, ["order_id"], nulls_last(DEDUP_ORDER), "row_num")


def customer_attribute_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each customer's name and location history. The dimension stores only the latest."""
    sales = clean(
        Warehouse(spark, data_dir)["raw_sales"], [*CUSTOMER_DETAILS, "order_date"]
    )
    versions = sales.groupBy(*CUSTOMER_DETAILS).agg(
        m.sale_count(),
        F.min("order_date").alias("first_seen"),
        F.max("order_date").alias("last_seen"),
    )
    version_count = count("*").alias("version_count")
    return with_group_aggregates(materialize(versions), ["customer_id"], version_count)


def key_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs that differ only in case or trailing spaces.

    Many databases treat these variants as one key, but they are distinct here. Every such group
    has at least one unnormalized variant. Those are rare, so they are found first and only their
    normalized counterparts are looked up among the remaining IDs.
    """
    raw = Warehouse(spark, data_dir)["raw_sales"]
    ids = raw.unpivot([], list(ID_COLUMNS), "column_name", "spelling")
    ids = ids.withColumn("folded_key", folded_key("spelling"))
    group_keys = ["column_name", "folded_key"]
    is_normalized = col("spelling") == col("folded_key")
    unnormalized = materialize(
        count_by_columns(ids.filter(~is_normalized), ids.columns)
    )
    # If the unnormalized keys can be broadcast, Spark pushes the semi join below the aggregation.
    normalized = count_by_columns(ids.filter(is_normalized), ids.columns)
    matched = normalized.join(
        unnormalized.select(*group_keys).distinct(), group_keys, "left_semi"
    )
    candidates = materialize(unnormalized.unionByName(matched))
    variant_counts = with_group_aggregates(
        candidates, group_keys, count("*").alias("spellings")
    )
    return variant_counts.filter(col("spellings") > 1).drop("spellings")


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find heavy-hitter IDs in the extract in one pass, using frequent-items sketches.

    Returns every ID that accounts for at least ``min_share`` of the rows, and none below half
    that share. A sketch overcounts by at most 3.5 / max_tracked of its rows, and top-k truncation
    misses at most another 1 / top_k. Each bound is an eighth of ``min_share``, so the total error
    is within a quarter of ``min_share``.
    """
    raw = Warehouse(spark, data_dir)["raw_sales"]
    top_k = lit(math.ceil(8 / min_share))
    max_tracked = lit(math.ceil(28 / min_share))
    sketches = (
        call_function("approx_top_k", col(name), top_k, max_tracked).alias(name)
        for name in ID_COLUMNS
    )
    return (
        raw.groupBy((spark_partition_id() % SKETCH_GROUPS).alias("group"))
        .agg(*sketches)
        .unpivot([], list(ID_COLUMNS), "column_name", "items")
        .select("column_name", inline("items").alias("key_value", "rows"))
        .filter(isnotnull("key_value"))
        .groupBy("column_name", "key_value")
        .agg(F.sum("rows").alias("row_estimate"))
        .withColumn("total_rows", raw.agg(count("*")).scalar())
        .filter(col("row_estimate") >= col("total_rows") * (0.75 * min_share))
    )
