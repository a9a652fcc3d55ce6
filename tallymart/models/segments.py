"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
    zeroifnull,
)

from tallymart.functions import measures as m
from tallymart.reports.slicers import NO_SLICERS, Slicers
from tallymart.reports.view import purchase_history
from tallymart.sources.scratch import materialize
from tallymart.sources.warehouse import Warehouse

FEATURE_COLUMNS = ("recency_days", "order_count", "net_revenue")
# K-means converges once no centroid moves by more than this many standard deviations.
CENTRE_TOLERANCE = 0.01
MAX_ITERATIONS = 100


def assign_segments(
    df: DataFrame, feature_cols: Sequence[str], segments: int
) -> DataFrame:
    """Add a ``segment`` column using k-means on log-transformed, standardised features.

    The log transform prevents a few very large customers from dominating the clusters. Segments
    are numbered in ascending order of the last feature, so labels are comparable across runs.
    """
    log_features = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in feature_cols
    ]
    stats = df.agg(
        *(struct(F.min(x) < F.max(x), avg(x), stddev_pop(x)) for x in log_features)
    ).first()
    scaled_features = [
        (x - mean) / stddev
        for x, (varies, mean, stddev) in zip(log_features, stats)
        if varies
    ]
    if not scaled_features:
        return df.withColumn("segment", lit(0))
    features_df = df.withColumn("features", array_to_vector(array(*scaled_features)))
    model = KMeans(
        k=segments, tol=CENTRE_TOLERANCE, maxIter=MAX_ITERATIONS, seed=0
    ).fit(features_df)
    cluster_ranks = np.array(model.clusterCenters())[:, -1].argsort().argsort()
    segment = lit(cluster_ranks.tolist())[col("prediction")].alias("segment")
    return model.transform(features_df).select(*df.columns, segment)


def customer_segments(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS, segments: int = 5
) -> DataFrame:
    """Return each customer's days since last order, order count, net revenue and segment."""
    sales = purchase_history(Warehouse(spark, data_dir), slicers)
    customers = materialize(
        sales.groupBy("customer_id").agg(
            F.max("order_date").alias("last_order"),
            m.order_count(),
            zeroifnull(m.net_revenue()).alias("net_revenue"),
        )
    )
    latest_order_date = lit(customers.agg(F.max("last_order")).first()[0]).cast("date")
    profiles = customers.withColumn(
        "recency_days", datediff(latest_order_date, "last_order")
    )
    return assign_segments(
        profiles.select("customer_id", *FEATURE_COLUMNS), FEATURE_COLUMNS, segments
    )
