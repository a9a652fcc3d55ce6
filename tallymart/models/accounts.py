"""Entity resolution for customer accounts that belong to the same buyer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tallymart.functions.text import standard_text
from tallymart.operators.components import find_component_roots
from tallymart.operators.joins import with_group_aggregates
from tallymart.operators.repairs import drop_null_rows
from tallymart.operators.shaping import rebalance_for_write
from tallymart.operators.skew import Lookup, join_lookups
from tallymart.schemas import UNKNOWN
from tallymart.sources.scratch import materialize
from tallymart.sources.warehouse import Warehouse

# Raw rows that match on these columns are duplicate records of the same sale.
SALE_MATCH_KEYS = ("order_id", "product_id", "order_date")


def link_accounts(raw_sales: DataFrame) -> DataFrame:
    """Map each valid customer id to ``buyer_id``, the lowest id connected to it by shared sales.

    Every account on a sale is linked to that sale's lowest account id, which connects them all
    with one edge per account instead of one per pair.
    """
    identified_sales = raw_sales.filter(
        ~standard_text("customer_id").isin("", UNKNOWN.upper())
    )
    sales = drop_null_rows(
        identified_sales.select(*SALE_MATCH_KEYS, "customer_id"), SALE_MATCH_KEYS
    )
    shared_sales = (
        sales.groupBy(*SALE_MATCH_KEYS)
        .agg(
            F.min("customer_id").alias("least"), F.max("customer_id").alias("greatest")
        )
        .filter(col("least") != col("greatest"))
    )
    edges = join_lookups(
        sales,
        Lookup(
            materialize(rebalance_for_write(shared_sales)), SALE_MATCH_KEYS, "inner"
        ),
    )
    roots = find_component_roots(edges, "customer_id", "least").toDF(
        "customer_id", "buyer_id"
    )
    members = roots.union(roots.select("buyer_id", "buyer_id").distinct())
    linked = with_group_aggregates(
        members, ["buyer_id"], count("*").alias("account_count")
    )
    return (
        identified_sales.select("customer_id")
        .distinct()
        .join(linked, "customer_id", "left")
        .select(
            "customer_id",
            coalesce("buyer_id", "customer_id").alias("buyer_id"),
            coalesce("account_count", lit(1)).alias("account_count"),
        )
    )


def link_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the customer ids that are linked, directly or transitively, by shared sales."""
    return link_accounts(Warehouse(spark, data_dir)["raw_sales"])
