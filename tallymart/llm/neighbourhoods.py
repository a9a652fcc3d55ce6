"""Blocking for set similarity joins: every similar pair shares a neighbourhood, and few others do.

Similar sets differ in few tokens, so they share one of two kinds of blocking key. Part keys hash
entire parts of a set; they are cheap and need no corpus statistics. When boilerplate or many
near-duplicates turn one into a hot key, its sets fall back to prefix filtering on their rarest
tokens. A neighbourhood is identified by its leader, the minimum id that has one of its keys.
"""

import math
from fractions import Fraction
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    isnull,
    least,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallymart.llm.words import splitmix64_finalize
from tallymart.operators.skew import Lookup, join_lookups
from tallymart.sources.scratch import materialize

# Sets whose sizes fall between the same powers of this ratio are split into the same hash ranges.
SIZE_CLASS_RATIO = 1.6
# Allocating extra parts by this factor lets a set skip its smallest parts.
PART_COUNT_FACTOR = 1.15
# A part key shared by more than this many sets is a hot key.
HOT_KEY_THRESHOLD = 32
# Fixed overhead, in tokens, added to each member's size to bound the number of members per block.
MEMBER_WEIGHT = 128


def compute_part_keys(tokens: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Hash the parts of a sorted set so it shares a key with every similar, non-identical set.

    Sets that differ in ``d`` tokens differ in at most ``d`` parts. Given a global ordering of
    parts (here, largest first), they must share one of their first ``d + 1``. Each pair is matched
    in the size class of its smaller set.
    """
    numerator, denominator = threshold.as_integer_ratio()
    prefix_sums = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(tokens, out=prefix_sums[1:])
    keys, top_size = [prefix_sums[:0]], 0
    while top_size < len(tokens):
        top_size = math.floor(top_size * SIZE_CLASS_RATIO) + 1
        differences = (
            min(top_size, len(tokens)) * (denominator - numerator) // numerator
        )
        if differences and top_size * denominator >= len(tokens) * numerator:
            range_starts, salts = _build_hash_ranges(
                top_size, top_size * (denominator - numerator) // numerator
            )
            bounds = np.append(tokens.searchsorted(range_starts), len(tokens))
            largest_parts = (bounds[:-1] - bounds[1:]).argsort(kind="stable")[
                : differences + 1
            ]
            keys.append(
                prefix_sums[bounds[largest_parts + 1]]
                - prefix_sums[bounds[largest_parts]]
                + salts[largest_parts]
            )
    return np.concatenate(keys).view(np.int64)


def find_leaders_by_parts(doc_keys: DataFrame) -> DataFrame:
    """Return ``leaders`` and a hot-key flag (``crowded``) for each ``doc_id`` that shares a key."""
    postings = doc_keys.select("doc_id", explode("keys").alias("key"))
    key_stats = postings.groupBy("key").agg(
        F.min("doc_id").alias("least"), count("*").alias("held")
    )
    leader = when(col("held") <= HOT_KEY_THRESHOLD, col("least")).alias("leader")
    shared_keys = materialize(key_stats.filter("held > 1").select("key", leader))
    return (
        join_lookups(postings, Lookup(shared_keys, ["key"], "inner"))
        .groupBy("doc_id")
        .agg(
            collect_set("leader").alias("leaders"),
            F.max(isnull("leader")).alias("crowded"),
        )
    )


def assign_neighbourhoods(
    sets: DataFrame, threshold: Fraction, block_size: int
) -> DataFrame:
    """Return one row per (set, neighbourhood) membership, excluding single-member neighbourhoods.

    ``sets`` needs the columns from :func:`find_leaders_by_parts` plus ``tokens``. Each output row
    has the set's ``weight``, the ``leader``, the number of ``blocks`` the neighbourhood needs, and
    ``met``: the set's smaller leader ids, whose neighbourhoods already cover some of its pairs.
    """
    sized_sets = sets.withColumn("size", F.size("tokens").cast("long"))
    part_leaders = sized_sets.select(
        "doc_id", "size", explode("leaders").alias("leader")
    )
    memberships = part_leaders.union(
        _find_leaders_by_prefix_filter(sized_sets.filter("crowded"), threshold)
    ).distinct()
    memberships = materialize(
        memberships.withColumn("weight", col("size") + MEMBER_WEIGHT)
    )
    leader_stats = memberships.groupBy("leader").agg(
        count("*").alias("seated"), F.sum("weight").alias("load")
    )
    leader_stats = leader_stats.filter("seated > 1").select(
        "leader", _block_count(block_size).alias("blocks")
    )
    sorted_leaders = sort_array(collect_list(struct("leader", "blocks"))).alias("own")
    prior_leaders = F.slice("own.leader", 1, col("earlier")).alias("met")
    return materialize(
        join_lookups(
            memberships, Lookup(materialize(leader_stats), ["leader"], "inner")
        )
        .groupBy("doc_id", "weight")
        .agg(sorted_leaders)
        .select("*", posexplode("own").alias("earlier", "seat"))
        .select("doc_id", "weight", "seat.*", prior_leaders)
    )


def assign_blocks(memberships: DataFrame, n_hubs: Column) -> DataFrame:
    """Assign each member a ``block``. The first ``n_hubs`` blocks get compared with all blocks."""
    return memberships.withColumns(
        {"block": _hash_bucket(col("blocks")), "hubs": n_hubs}
    )


def reblock_by_component(
    memberships: DataFrame, roots: DataFrame, block_size: int
) -> DataFrame:
    """Reassign blocks to skip only the pairs within each neighbourhood's largest component.

    ``roots`` holds the ``root`` of each ``doc_id`` already known to be connected to a smaller id.
    """
    with_roots = memberships.join(roots, "doc_id", "left").withColumn(
        "root", coalesce("root", "doc_id")
    )
    with_roots = materialize(with_roots)
    components = with_roots.groupBy("leader", "root").agg(
        count("*").alias("seated"), F.sum("weight").alias("load")
    )
    largest_components = components.groupBy("leader").agg(
        F.max(struct("load", "root"))["root"].alias("core"),
        F.sum("seated").alias("seated"),
        (F.sum("load") - F.max("load")).alias("load"),
    )
    largest_components = largest_components.filter("load > 0").select(
        "leader", "core", _block_count(block_size).alias("hubs")
    )
    n_hubs, n_blocks = col("hubs"), col("blocks")
    block = when(col("root") == col("core"), n_hubs + _hash_bucket(n_blocks)).otherwise(
        _hash_bucket(n_hubs)
    )
    joined = join_lookups(
        with_roots, Lookup(materialize(largest_components), ["leader"], "inner")
    )
    return joined.withColumns({"block": block, "blocks": n_hubs + n_blocks})


@lru_cache(maxsize=64)
def _build_hash_ranges(
    top_size: int, differences: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lower bound and key salt of each hash range in a size class."""
    part_ids = np.arange(
        math.ceil(differences * PART_COUNT_FACTOR) + 1, dtype=np.uint64
    )
    return part_ids * np.uint64(2**64 // len(part_ids)), splitmix64_finalize(
        part_ids + np.uint64(top_size << 32)
    )


def _find_leaders_by_prefix_filter(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the leader of each token that could be the rarest one shared with a similar set.

    With tokens ordered rarest first, the suffix starting at that token must be long enough to
    reach the required overlap with the smallest set containing it. A set with enough unique text
    is therefore never assigned to a neighbourhood by its boilerplate.
    """
    numerator, denominator = threshold.as_integer_ratio()
    postings = sets.select("doc_id", "size", explode("tokens").alias("token"))
    token_stats = postings.groupBy("token").agg(
        count("*").alias("held"),
        F.min("doc_id").alias("leader"),
        F.min("size").alias("smallest"),
    )
    shared_tokens = join_lookups(
        postings,
        Lookup(materialize(token_stats.filter("held > 1")), ["token"], "inner"),
    )
    token_list = collect_list(struct("held", "token", "leader", "smallest"))
    ranked = shared_tokens.groupBy("doc_id", "size").agg(
        sort_array(token_list, asc=False).alias("shared")
    )
    suffix_length = col("commoner").cast("long") + 1
    size = col("size")
    return (
        ranked.select("doc_id", "size", posexplode("shared").alias("commoner", "token"))
        .filter(
            denominator * suffix_length
            >= numerator * greatest(size, size + col("token.smallest") - suffix_length)
        )
        .select("doc_id", "size", "token.leader")
    )


def _block_count(block_size: int) -> Column:
    return least("seated", ceil(col("load") / block_size))


def _hash_bucket(n_buckets: Column) -> Column:
    return pmod(xxhash64("doc_id", "leader"), n_buckets)
