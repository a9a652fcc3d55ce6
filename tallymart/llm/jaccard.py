"""Exact Jaccard similarity self-join on word shingles, using dual traversal of signature trees.

A single tree over the whole corpus would have every bit set in its upper nodes, so Spark
partitions the documents into neighbourhoods, keeping one representative per distinct shingle set.
Large neighbourhoods are split into blocks, and each task traverses the trees of two blocks. Tasks
return spanning forests rather than pairs, and Spark merges the forests into connected components.

When only components are needed, a very large neighbourhood first compares one block against the
others. Near-duplicates connected by that pass need no further comparison with each other, so a
large cluster of them takes linear work.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from tallymart.llm import neighbourhoods, signature_tree
from tallymart.llm.batches import with_computed_columns
from tallymart.llm.screens import split_by_bitmap_filter
from tallymart.llm.words import build_shingle_sets
from tallymart.operators.components import find_component_roots
from tallymart.operators.skew import Lookup, join_lookups
from tallymart.sources.scratch import materialize, materialize_result

# Up to this many blocks, comparing all block pairs is cheaper than a second pass.
BLOCK_COUNT_THRESHOLD = 12


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
    block_size: int = 2**17,
) -> DataFrame:
    """Link documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    Returns one row per ``doc_id`` with ``n_shingles``, ``component_id`` (the minimum id in its
    connected component) and ``n_links`` (the number of directly linked documents). Counting links
    requires comparing all block pairs in a cluster of non-identical near-duplicates, so disable
    ``count_links`` when only the components are needed.

    Text is split on ASCII whitespace and A-Z is lowercased. A text with fewer than ``width`` words
    is a single shingle; a null or blank text has no shingles and no links. Shingles are compared
    by 64-bit hash. Rows with a null id are dropped, rows with the same id are deduplicated to the
    text with the smallest hash, and other columns are ignored. ``block_size``, measured in
    shingles, bounds task memory and does not affect the result.
    """
    run_join = partial(
        _similarity_join, docs, width, threshold, count_links, block_size
    )
    return materialize_result(docs.sparkSession, run_join).drop("n_rows")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, block_size: int = 2**17
) -> DataFrame:
    """Keep a single row, with the minimum id, per connected component of :func:`jaccard_join`.

    Documents with no words and rows with a null id are always kept. All columns are preserved.
    """

    def find_duplicate_ids() -> DataFrame:
        joined = _similarity_join(
            docs, width, threshold, count_links=False, block_size=block_size
        )
        is_root = (col("component_id") == col("doc_id")).alias("stays")
        return joined.filter(~is_root | (col("n_rows") > 1)).select("doc_id", is_root)

    duplicate_ids = materialize_result(docs.sparkSession, find_duplicate_ids)
    has_id = isnotnull("doc_id")
    candidates, unique_docs = split_by_bitmap_filter(
        docs.filter(has_id), col("doc_id"), duplicate_ids.select("doc_id")
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy("version", to_json("row"))
    )
    deduplicated = (
        candidates.select(
            "doc_id", xxhash64("text").alias("version"), struct("*").alias("row")
        )
        .join(duplicate_ids.filter("not stays"), "doc_id", "left_anti")
        .withColumn("place", row_number)
        .filter("place = 1")
    )
    return unique_docs.union(deduplicated.select("row.*")).union(docs.filter(~has_id))


def _similarity_join(
    docs: DataFrame, width: int, similarity: float, count_links: bool, block_size: int
) -> DataFrame:
    threshold = Fraction(similarity).limit_denominator(10**6)
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "the width must be positive and the threshold above 0 and at most 1"
        )
    texts = docs.filter(isnotnull("doc_id")).select("doc_id", "text")
    texts = texts.withColumn("version", xxhash64("text"))
    compute_signatures = partial(_compute_signatures, width=width, threshold=threshold)
    signature_schema = "n_shingles long, digest binary, keys array<long>"
    signatures = materialize(
        with_computed_columns(texts, compute_signatures, signature_schema).drop("text")
    )
    documents = signatures.groupBy("doc_id").agg(
        F.min(struct("version", "n_shingles", "digest")).alias("chosen"),
        count("*").alias("n_rows"),
    )
    documents = materialize(documents.select("doc_id", "n_rows", "chosen.*"))
    representatives = materialize(
        documents.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(
            F.min("doc_id").alias("doc_id"),
            min_by("version", "doc_id").alias("version"),
            count("*").alias("copies"),
        )
    )
    sets = _load_candidate_sets(
        texts, neighbourhoods.find_leaders_by_parts(signatures), representatives, width
    )
    linked = representatives.join(
        _link_similar_sets(sets, threshold, count_links, block_size), "doc_id", "left"
    )
    digest_components = linked.select(
        "digest",
        coalesce("root", "doc_id").alias("component_id"),
        (zeroifnull("n_links") + col("copies") - 1).alias("n_links"),
    )
    return join_lookups(
        documents,
        Lookup(materialize(digest_components.filter("n_links > 0")), ["digest"]),
    ).select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "doc_id").alias("component_id"),
        *([zeroifnull("n_links").alias("n_links")] if count_links else []),
        "n_rows",
    )


def _compute_signatures(
    texts: pa.Array, width: int, threshold: Fraction
) -> tuple[list, list, list]:
    sets = build_shingle_sets(texts, width)
    digests = [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets]
    keys = [neighbourhoods.compute_part_keys(shingles, threshold) for shingles in sets]
    return list(map(len, sets)), digests, keys


def _load_candidate_sets(
    texts: DataFrame, doc_leaders: DataFrame, representatives: DataFrame, width: int
) -> DataFrame:
    """Re-read the texts of representatives that share a key and shingle them into ``tokens``."""

    def shingle_batch(batch: pa.Array) -> list[list[np.ndarray]]:
        return [
            [shingles.view(np.int64) for shingles in build_shingle_sets(batch, width)]
        ]

    candidates = materialize(
        doc_leaders.join(
            representatives.select("doc_id", "version", "copies"), "doc_id"
        )
    )
    candidate_texts, _ = split_by_bitmap_filter(
        texts, col("doc_id"), candidates.select("doc_id")
    )
    candidate_texts = candidate_texts.dropDuplicates(["doc_id", "version"]).join(
        candidates, ["doc_id", "version"]
    )
    return materialize(
        with_computed_columns(
            candidate_texts, shingle_batch, "tokens array<long>"
        ).drop("text", "version")
    )


def _link_similar_sets(
    sets: DataFrame, threshold: Fraction, count_links: bool, block_size: int
) -> DataFrame:
    """Return each linked ``doc_id`` with the ``n_links`` found and its ``root`` (null for roots)."""

    def find_roots(edges: DataFrame) -> DataFrame:
        return find_component_roots(edges, "doc_id", "root").withColumnRenamed(
            "node", "doc_id"
        )

    memberships = neighbourhoods.assign_neighbourhoods(sets, threshold, block_size)
    is_single_pass = lit(count_links) | (col("blocks") <= BLOCK_COUNT_THRESHOLD)
    n_hubs = when(is_single_pass, col("blocks")).otherwise(1)
    forests = _walk_trees(
        sets, neighbourhoods.assign_blocks(memberships, n_hubs), threshold
    )
    roots = find_roots(forests)
    if not (second_pass_members := memberships.filter(~is_single_pass)).isEmpty():
        new_forests = _walk_trees(
            sets,
            neighbourhoods.reblock_by_component(second_pass_members, roots, block_size),
            threshold,
        )
        if not new_forests.isEmpty():
            forests = forests.union(new_forests)
            roots = find_roots(roots.union(new_forests.drop("n_links")))
    link_counts = forests.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))
    return link_counts.join(roots, "doc_id", "left")


def _walk_trees(sets: DataFrame, seats: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each linked member's ``n_links`` and spanning tree ``root`` per (hub, block) pair.

    ``seats`` holds the neighbourhood memberships with their block assignments.
    """

    def compare(block_pair: pa.Table) -> pa.Table:
        return _compare_blocks(block_pair, threshold)

    n_paired_blocks = when(col("block") < col("hubs"), col("blocks")).otherwise(
        col("hubs")
    )
    block_pairs = (
        seats.join(sets, "doc_id")
        .withColumn("other", explode(sequence(lit(0), n_paired_blocks - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .select("leader", "low", "high", "block", "doc_id", "copies", "tokens", "met")
    )
    id_type = sets.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, root {id_type}, n_links long"
    return materialize(
        block_pairs.groupBy("leader", "low", "high").applyInArrow(compare, schema)
    )


def _compare_blocks(block_pair: pa.Table, threshold: Fraction) -> pa.Table:
    sets = block_pair["tokens"].combine_chunks()
    prior_leaders = block_pair["met"].combine_chunks()
    token_bitmaps = signature_tree.build_token_bitmaps(sets)
    leader_bitmaps = signature_tree.build_token_bitmaps(prior_leaders)
    sizes = pc.list_value_length(sets).to_numpy().astype(np.int64)
    leaf_order = signature_tree.compute_leaf_order(token_bitmaps, leader_bitmaps)
    blocks = sorted({block_pair["low"][0].as_py(), block_pair["high"][0].as_py()})
    block_rows = [
        leaf_order[block_pair["block"].to_numpy()[leaf_order] == block]
        for block in blocks
    ]
    adjacency = np.zeros((len(block_pair), len(block_pair)), bool)
    if all(map(len, block_rows)):
        trees = [
            signature_tree.build_leaf_level(
                token_bitmaps[rows], leader_bitmaps[rows], sizes[rows]
            )
            for rows in block_rows
        ]
        matches = signature_tree.find_similar_pairs(trees[0], trees[-1], threshold)
        adjacency[np.ix_(block_rows[0], block_rows[-1])] = matches
        adjacency |= adjacency.T
    n_links = np.einsum("ij,j->i", adjacency, block_pair["copies"].to_numpy())
    ids = block_pair["doc_id"]
    forest = pa.table(
        {
            "doc_id": ids,
            "root": ids.take(_find_component_roots(adjacency)),
            "n_links": n_links,
        }
    )
    return forest.filter(n_links > 0)


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's connected component, using breadth-first search."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    for node in np.flatnonzero(unvisited):
        frontier = [node] if unvisited[node] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = node, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
