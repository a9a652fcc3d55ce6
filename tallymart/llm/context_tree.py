"""Byte-level context-tree weighting, implemented with Spark aggregations and joins.

Follows Willems, Shtarkov and Tjalkens (1995). A byte is split into eight binary decisions, each
with a context tree over the preceding bytes. A node's weighted probability is the mean of its own
Krichevsky-Trofimov estimate and the product of its children's weighted probabilities. Both depend
only on counts, not on order, so the trees can be built from corpus-wide n-gram counts.

An n-gram is packed into an integer, with the predicted byte lowest and its context in the higher
bytes. A node uses the same layout with the decision as its lowest byte: a 1 followed by the bits
decided so far. No node has more than 256 children, so there are no hot keys.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    greatest,
    inline,
    lit,
    log10,
    log1p,
    shiftright,
    struct,
    when,
)

from tallymart.llm.gamma import log_gamma
from tallymart.sources.scratch import materialize


def compute_byte_probabilities(gram_counts: DataFrame, depth: int) -> DataFrame:
    """Compute each n-gram's ``log10_probability`` from rows of ``gram`` and training ``count``.

    This is the conditional probability of the last byte given the preceding bytes, under the
    trained mixture of all context trees up to ``depth`` bytes deep. Counts may be 0.
    """
    decisions = _explode_bit_decisions(gram_counts)
    nodes = decisions.groupBy("node").agg(
        F.sum(col("count") * (1 - col("bit"))).alias("zeros"),
        F.sum(col("count") * col("bit")).alias("ones"),
    )
    levels = [
        materialize(nodes).withColumns(
            {"weighted": _kt_log_probability(), "own": lit(1.0)}
        )
    ]
    for context_length in reversed(range(depth)):
        levels.append(materialize(_build_parent_level(levels[-1], context_length)))

    mixture = _mix_estimates(levels.pop(), lit(0.0), lit(0.0), lit(1.0))
    for context_length, level in enumerate(reversed(levels)):
        parents = mixture.withColumnRenamed("node", "parent")
        children = level.withColumn("parent", _truncate_context(context_length)).join(
            parents, "parent"
        )
        mixture = _mix_estimates(children, col("zero"), col("one"), col("deeper"))
    bit_probability = when(col("bit") == 1, col("one")).otherwise(col("zero"))
    decisions_by_gram = decisions.drop("count").join(mixture, "node").groupBy("gram")
    return decisions_by_gram.agg(
        F.sum(log10(bit_probability)).alias("log10_probability")
    )


def _explode_bit_decisions(gram_counts: DataFrame) -> DataFrame:
    byte = col("gram").bitwiseAND(255)
    decisions = (
        struct(
            (col("gram") - byte + shiftright(byte + 256, bit_index + 1)).alias("node"),
            shiftright(byte, bit_index).bitwiseAND(1).alias("bit"),
        )
        for bit_index in range(8)
    )
    return gram_counts.select("gram", "count", inline(array(*decisions)))


def _truncate_context(context_length: int) -> Column:
    """Return the node for the same decision with only the last ``context_length`` context bytes."""
    return col("node").bitwiseAND(256 ** (context_length + 1) - 1)


def _kt_log_probability() -> Column:
    """Return the Krichevsky-Trofimov log probability of all bits observed at a node."""
    zeros, ones = col("zeros"), col("ones")
    numerator = log_gamma(zeros + 0.5) + log_gamma(ones + 0.5)
    return numerator - log_gamma(zeros + ones + 1.0) - math.log(math.pi)


def _build_parent_level(children: DataFrame, context_length: int) -> DataFrame:
    """Build parent nodes with their ``weighted`` log probability and ``own`` mixture weight."""
    parents = children.groupBy(_truncate_context(context_length).alias("node")).agg(
        F.sum("zeros").alias("zeros"),
        F.sum("ones").alias("ones"),
        F.sum("weighted").alias("split"),
    )
    estimate = col("estimate")
    split = col("split")
    log_sum_exp = greatest(estimate, split) + log1p(exp(-F.abs(estimate - split)))
    return parents.withColumn("estimate", _kt_log_probability()).select(
        "node",
        "zeros",
        "ones",
        (log_sum_exp - math.log(2)).alias("weighted"),
        exp(estimate - log_sum_exp).alias("own"),
    )


def _mix_estimates(
    nodes: DataFrame, prob_zero: Column, prob_one: Column, weight: Column
) -> DataFrame:
    """Add each node's weighted estimates to its ancestors'. ``deeper`` holds the remaining weight."""
    scale = weight * col("own") / (col("zeros") + col("ones") + 1)
    return nodes.select(
        "node",
        (prob_zero + scale * (col("zeros") + 0.5)).alias("zero"),
        (prob_one + scale * (col("ones") + 0.5)).alias("one"),
        (weight * (1 - col("own"))).alias("deeper"),
    )
