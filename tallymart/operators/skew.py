"""Skew-aware joins for large tables in which one key may hold a large share of the rows."""

import math
import re
from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from tallymart.functions.rows import any_null, is_grouped_by
from tallymart.operators.shaping import rebalance_for_write
from tallymart.sources.scratch import materialize

# Salt buckets per average-sized task, and the fraction of rows sampled to detect hot keys.
# Both affect only how rows are partitioned, never the result of the join.
SALT_BUCKETS_PER_TASK = 8
SAMPLE_FRACTION = 0.01

# A task can aggregate this many rows in memory even if every grouping key is distinct.
ROWS_PER_TASK = 500_000

# A right or full join would return the salted copies of an unmatched row.
JOIN_TYPES = ("left", "inner", "left_semi", "left_anti")
BYTE_UNITS = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40, "p": 2**50}


class Lookup(NamedTuple):
    """A lookup table, its join keys and a join type from ``JOIN_TYPES``."""

    table: DataFrame
    keys: Sequence[str]
    how: str = "left"


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(df: DataFrame, expanded_row_count: int) -> int:
    """Estimate the number of tasks needed to aggregate the output of a join or explode.

    Spark sizes tasks by input bytes, regardless of how many rows they produce.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(cores, math.ceil(expanded_row_count / ROWS_PER_TASK))


def repartition_by_bucket(
    df: DataFrame, num_partitions: int, *keys: Column | str
) -> DataFrame:
    """Repartition by the bucket column ``lot``, hashed from the keys or reused if none are given.

    Subsequent aggregations whose grouping keys include ``lot`` need no shuffle.
    """
    if keys:
        df = df.withColumn(
            "lot", pmod(xxhash64(*keys), lit(num_partitions)).cast("int")
        )
    return df.repartitionById(num_partitions, "lot")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's broadcast threshold."""
    threshold = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    amount, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size_bytes) <= int(amount) * BYTE_UNITS[unit]


def join_lookups(df: DataFrame, *lookups: Lookup) -> DataFrame:
    """Join each lookup on columns of ``df``, spreading hot keys across tasks.

    Spark broadcasts lookups within its threshold, so ``df`` is not shuffled. For larger
    lookups, each hot key is salted in proportion to its share of the rows, and the matching
    lookup rows are replicated to every salt bucket. Null keys are salted too.

    The result has the columns of ``df`` followed by those of each lookup.
    """
    if unsupported := {lookup.how for lookup in lookups}.difference(JOIN_TYPES):
        raise ValueError(f"cannot attach with the join types {sorted(unsupported)}")
    # The optimizer cannot reorder operators across the salt. So run broadcast joins that filter
    # rows before the shuffles, and those that only add columns after them.
    filtering, large, enriching = [], [], []
    for lookup in lookups:
        small = enriching if lookup.how == "left" else filtering
        (small if fits_broadcast(lookup.table) else large).append(lookup)
    joined = _join_each(_join_salted(_join_each(df, filtering), large), enriching)
    lookup_cols = (
        name
        for lookup in lookups
        for name in lookup.table.columns
        if name in joined.columns
    )
    return joined.select(*dict.fromkeys([*df.columns, *lookup_cols]))


def find_hot_keys(df: DataFrame, *key_sets: Sequence[str]) -> list[DataFrame]:
    """Return, per key set, the keys that need multiple salt buckets, with the count in ``_pieces``.

    All sets share one scan. Row shares sum to 1, so a set always has fewer than
    ``SALT_BUCKETS_PER_TASK`` hot keys per shuffle partition. The result is materialized so that
    both sides of a join see the same keys.
    """
    distinct_sets = list({frozenset(keys): keys for keys in key_sets}.values())
    columns = list(dict.fromkeys(name for keys in key_sets for name in keys))
    flags = (
        is_grouped_by(keys, columns).alias(f"_of_{n}")
        for n, keys in enumerate(key_sets)
    )
    sample = df.select(*columns).sample(SAMPLE_FRACTION, seed=0)
    counts = sample.groupingSets(distinct_sets, *columns).agg(
        count("*").alias("_held"), *flags
    )
    row_count = col("_held")
    share = row_count * len(distinct_sets) / counts.agg(F.sum(row_count)).scalar()
    num_buckets = ceil(share * SALT_BUCKETS_PER_TASK * get_shuffle_partitions(df)).cast(
        "int"
    )
    hot_keys = (
        counts.filter(row_count > 1)
        .withColumn("_pieces", num_buckets)
        .filter(col("_pieces") > 1)
    )
    hot_keys = materialize(rebalance_for_write(hot_keys))
    return [
        broadcast(hot_keys.filter(f"_of_{n}").select(*keys, "_pieces"))
        for n, keys in enumerate(key_sets)
    ]


def with_salt_bucket_counts(df: DataFrame, *keys: str) -> DataFrame:
    """Add a salt bucket count ``<key>_pieces`` per key, set only for hot values (including null)."""
    for key, hot_keys in zip(keys, find_hot_keys(df, *([key] for key in keys))):
        hot_keys = hot_keys.toDF("_hot", f"{key}_pieces")
        df = df.join(hot_keys, col(key).eqNullSafe(col("_hot")), "left").drop("_hot")
    return df


def _join_each(df: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    for table, keys, how in lookups:
        df = df.join(table, list(keys), how)
    return df


def _join_salted(df: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Run salted joins. Consecutive lookups on the same keys share one salt and one shuffle."""
    if not lookups:
        return df
    joined = df
    groups = [
        (keys, list(group))
        for keys, group in groupby(lookups, lambda lookup: tuple(lookup.keys))
    ]
    for (keys, group_lookups), hot_keys in zip(
        groups, find_hot_keys(df, *(keys for keys, _ in groups))
    ):
        salted = [
            Lookup(_replicate_hot_keys(t, hot_keys, keys), [*keys, "_salt"], how)
            for t, _, how in group_lookups
        ]
        joined = _join_each(_add_salt(joined, hot_keys, keys), salted).drop("_salt")
    return joined


def _add_salt(df: DataFrame, hot_keys: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Salt by input partition id, which spreads identical rows too and is stable across retries."""
    partition_id = spark_partition_id()
    salt = when(any_null(keys), partition_id).otherwise(
        zeroifnull(partition_id % col("_pieces"))
    )
    return (
        df.join(hot_keys, list(keys), "left").withColumn("_salt", salt).drop("_pieces")
    )


def _replicate_hot_keys(
    lookup_df: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    salts = explode(sequence(lit(0), zeroifnull(col("_pieces") - 1)))
    return (
        lookup_df.join(hot_keys, list(keys), "left")
        .withColumn("_salt", salts)
        .drop("_pieces")
    )
