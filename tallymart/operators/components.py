"""Connected components by alternating large-star and small-star steps.

Implements the algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond"
(2014). The edge count never grows, and a path of length n converges in O(log n) steps.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least, when

from tallymart.operators.joins import lookup_join, with_group_aggregates
from tallymart.sources.scratch import materialize


def find_component_roots(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each linked ``node`` to its ``root``, the smallest node in its connected component.

    The output has no rows for the roots themselves.
    """
    endpoints = greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias(
        "root"
    )
    links = materialize(
        links.filter(col(src_col) != col(dst_col)).select(*endpoints).distinct()
    )
    steps = cycle([_large_star, _small_star])
    unchanged_steps = 0
    while unchanged_steps < 2:
        updated_links = materialize(next(steps)(links))
        unchanged_steps = (
            unchanged_steps + 1 if updated_links.filter("moved").isEmpty() else 0
        )
        links = updated_links.drop("moved")
    return links.distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = links.groupBy("node").agg(F.min("root")).toDF("root", "least")
    return lookup_join(links, min_neighbours, "root", ["least"], how="left").select(
        "node",
        coalesce("least", "root").alias("root"),
        isnotnull("least").alias("moved"),
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum among them."""
    moved = col("root") != col("least")
    node = when(moved, col("root")).otherwise(col("node"))
    return (
        with_group_aggregates(links, ["node"], F.min("root").alias("least"))
        .select(node.alias("node"), col("least").alias("root"), moved.alias("moved"))
        .distinct()
    )
