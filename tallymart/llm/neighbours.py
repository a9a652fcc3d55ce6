"""Approximate nearest neighbour search by cosine similarity, using multi-probe p-stable LSH.

Implements Lv et al., "Multi-Probe LSH" (2007), on L2-normalized vectors. The index is
hash-partitioned into shards by id, so a skewed bucket is spread across all shards. Each task
probes one shard for one block of queries and emits only the top k rows per query.

Input DataFrames have an integer ``vec_id`` and an ``embedding``; other columns are ignored.
Rows with a null id are dropped, as are vectors that are null, zero, or contain a null or
non-finite value. Duplicate ids keep the lexicographically smallest vector. Shorter vectors are
zero-padded.
"""

import heapq
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    count,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from tallymart.llm.batches import prepare_session
from tallymart.sources.scratch import materialize

MAX_PROBES = 256
# Initial bucket width, as a multiple of the target-recall quantile of true neighbour distances.
WIDTH_FACTOR = 2.0
SHARD_ROWS = 16_384
BLOCK_QUERIES = 4_096

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
# Takes a shard and normalized query vectors; returns the candidate row indices for each query.
CandidateSelector = Callable[[pa.Table, np.ndarray], Iterable[np.ndarray]]


@dataclass(frozen=True)
class HashFamily:
    """Gaussian projections quantized into slots. A table's bucket is their weighted sum."""

    projections: np.ndarray
    offsets: np.ndarray
    weights: np.ndarray
    width: float
    probes: int

    @property
    def dimension(self) -> int:
        return self.projections.shape[-1]

    def buckets(self, units: np.ndarray) -> np.ndarray:
        """Return the bucket id of each unit vector in each hash table."""
        return (np.floor(self._positions(units)).astype(np.int64) * self.weights).sum(
            axis=-1
        )

    def probed_buckets(self, unit_query: np.ndarray) -> np.ndarray:
        """Return the buckets to probe in each table for one query, most promising first."""
        frac = self._positions(unit_query) % 1
        edge_order = np.argsort(np.hstack([frac, 1 - frac]), axis=1)
        deltas = np.take_along_axis(
            np.hstack([-self.weights, self.weights]), edge_order, axis=1
        )
        perturbations = probing_order(self.weights.shape[1], self.probes)
        return self.buckets(unit_query)[:, None] + deltas @ perturbations.T

    def _positions(self, units: np.ndarray) -> np.ndarray:
        return (
            np.tensordot(units, self.projections, (-1, -1)) / self.width + self.offsets
        )


@dataclass(frozen=True)
class VectorIndex:
    """All valid vectors with their ``buckets``, and the recall measured during calibration."""

    rows: DataFrame
    family: HashFamily
    sample_recall: float


def build_index(
    vectors: DataFrame,
    k: int = 5,
    target_recall: float = 0.97,
    tables: int = 32,
    sample_queries: int = 256,
    seed: int = 0,
) -> VectorIndex:
    """Build an LSH index, tuning the bucket width and probe count to reach the target recall.

    Both are calibrated on at most ``sample_queries`` vectors, sampled by id hash, against their
    exact ``k`` nearest neighbours in the full dataset. Only those pairs are collected.
    """
    if not 0 < target_recall <= 1 or min(k, tables, sample_queries) < 1:
        raise ValueError(
            "counts must be positive, and the recall above 0 and at most 1"
        )
    prepare_session(vectors.sparkSession)
    vectors = _filter_valid_vectors(vectors)
    n_vectors, dimension = vectors.agg(count("*"), F.max(size("embedding"))).first()
    sample = materialize(
        vectors.orderBy(xxhash64("vec_id"), "vec_id").limit(sample_queries)
    )
    ground_truth = _find_top_k(
        vectors, sample, k, _select_all_rows, SHARD_ROWS, BLOCK_QUERIES
    )
    with_queries = ground_truth.join(sample.toDF("query_id", "query"), "query_id")
    pairs = (
        vectors.join(broadcast(with_queries), "vec_id")
        .select("query", "embedding")
        .toArrow()
    )

    rng = np.random.default_rng(seed)
    shape = tables, max(4, round(math.log2(n_vectors + 1)) - 4)
    initial = HashFamily(
        projections=rng.standard_normal((*shape, dimension or 1)),
        offsets=rng.random(shape),
        weights=rng.integers(2**62, size=shape),
        width=WIDTH_FACTOR,
        probes=MAX_PROBES,
    )
    matrices = (
        _normalize_rows(_to_scaled_matrix(col, initial.dimension))
        for col in pairs.columns
    )
    family, recall = (
        _calibrate(initial, *matrices, target_recall) if len(pairs) else (initial, 1.0)
    )

    @arrow_udf("array<long>")
    def compute_buckets(embeddings: pa.Array) -> pa.Array:
        buckets = family.buckets(
            _normalize_rows(_to_scaled_matrix(embeddings, family.dimension))
        )
        return pa.FixedSizeListArray.from_arrays(buckets.ravel(), tables).cast(
            pa.list_(pa.int64())
        )

    rows = materialize(vectors.withColumn("buckets", compute_buckets("embedding")))
    return VectorIndex(rows, family, recall)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 5,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``. The score is the exact
    cosine similarity, with ties broken by the smaller id. A query never matches its own id.
    Queries with too few candidates fall back to a full scan of the first shard, so a query gets
    fewer than ``k`` rows only if the index is too small.
    """
    family = index.family

    def select_candidates(shard: pa.Table, units: np.ndarray) -> Iterator[np.ndarray]:
        buckets = pc.list_flatten(shard["buckets"]).to_numpy()
        order = np.argsort(buckets)
        row_indices = order // len(family.weights)
        keys, starts, sizes = np.unique(
            buckets[order], return_index=True, return_counts=True
        )
        for unit_query in np.pad(units, ((0, 0), (0, family.dimension)))[
            :, : family.dimension
        ]:
            probe_keys = np.sort(family.probed_buckets(unit_query), axis=None)
            positions = keys.searchsorted(probe_keys) % len(keys)
            hits = positions[keys[positions] == probe_keys]
            offsets = np.repeat(
                starts[hits] + sizes[hits] - sizes[hits].cumsum(), sizes[hits]
            )
            is_candidate = np.zeros(len(shard), bool)
            is_candidate[row_indices[offsets + np.arange(len(offsets))]] = True
            yield np.flatnonzero(is_candidate)

    return _find_top_k(
        index.rows,
        _filter_valid_vectors(queries),
        k,
        select_candidates,
        shard_rows,
        block_queries,
    )


def find_exact_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5
) -> DataFrame:
    """Return the exact neighbours by blocked brute force, in the same format as :func:`search`."""
    return _find_top_k(
        _filter_valid_vectors(vectors),
        _filter_valid_vectors(queries),
        k,
        _select_all_rows,
        SHARD_ROWS,
        BLOCK_QUERIES,
    )


def measure_recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1 if ``exact`` is empty."""
    hits = retrieved.select("query_id", "vec_id", lit(1.0).alias("hit"))
    joined = exact.join(hits, ["query_id", "vec_id"], "left")
    return joined.agg(coalesce(avg(zeroifnull("hit")), lit(1.0))).first()[0]


@lru_cache(maxsize=16)
def probing_order(hashes: int, probes: int) -> np.ndarray:
    """Return a 0/1 matrix of the slot edges each probe crosses, nearest edge to the query first.

    Probes are ordered by the expected sum of squared distances to those edges; the higher it is,
    the less likely the bucket is to contain a neighbour. The first probe crosses no edges.
    """
    ranks = np.arange(1, hashes + 1)
    near_scores = ranks * (ranks + 1) / (4 * (hashes + 1) * (hashes + 2))
    expected_scores = np.concatenate(
        [near_scores, (1 - ranks / (hashes + 1) + near_scores)[::-1]]
    )
    perturbations = [()]
    heap = [(expected_scores[0], (0,))]
    while heap and len(perturbations) < probes:
        _, edges = heapq.heappop(heap)
        if not any(2 * hashes - 1 - edge in edges for edge in edges):
            perturbations.append(edges)
        if (next_edge := edges[-1] + 1) < 2 * hashes:
            for successor in (*edges[:-1], next_edge), (*edges, next_edge):
                heapq.heappush(
                    heap, (expected_scores[list(successor)].sum(), successor)
                )
    return np.array(
        [[edge in edges for edge in range(2 * hashes)] for edges in perturbations],
        np.int64,
    )


def _calibrate(
    family: HashFamily,
    queries: np.ndarray,
    neighbours: np.ndarray,
    target_recall: float,
) -> tuple[HashFamily, float]:
    """Widen the buckets until the target recall is met, then pick the fewest probes that do so."""
    distance = np.quantile(np.linalg.norm(queries - neighbours, axis=1), target_recall)
    family = replace(family, width=WIDTH_FACTOR * max(float(distance), 1e-3))
    while True:
        true_buckets = family.buckets(neighbours)[:, :, None]
        probed = map(family.probed_buckets, queries)
        hits = [
            (buckets == expected).any(axis=0)
            for buckets, expected in zip(probed, true_buckets)
        ]
        recall = np.logical_or.accumulate(hits, axis=1).mean(axis=0)
        if recall[-1] >= target_recall:
            last_probe = int(np.argmax(recall >= target_recall))
            return replace(family, probes=last_probe + 1), float(recall[last_probe])
        family = replace(family, width=family.width * 1.15)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        isnotnull("vec_id") & is_finite & exists("embedding", lambda value: value != 0)
    )
    min_embedding = F.min("embedding").alias("embedding")
    return materialize(typed.filter(is_valid).groupBy("vec_id").agg(min_embedding))


def _to_scaled_matrix(
    embeddings: pa.Array | pa.ChunkedArray, dimension: int
) -> np.ndarray:
    """Stack vectors as rows, scaled by powers of two to avoid overflow and preserve cosines."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    matrix = np.zeros((len(lengths), dimension))
    matrix[np.arange(dimension) < lengths[:, None]] = pc.list_flatten(
        embeddings
    ).to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _select_all_rows(shard: pa.Table, units: np.ndarray) -> list[np.ndarray]:
    return [np.arange(len(shard))] * len(units)


def _find_top_k(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    selector: CandidateSelector,
    shard_rows: int,
    block_rows: int,
) -> DataFrame:
    """Score the candidates in every (shard, query block) pair and keep the top ``k`` per query."""
    prepare_session(rows.sparkSession)
    counts = {
        "shard": rows.count() // shard_rows + 1,
        "block": queries.count() // block_rows + 1,
    }

    def group_by_tile(df: DataFrame, hash_col: str, replica_col: str):
        part_id = pmod(xxhash64("vec_id"), lit(counts[hash_col])).cast("int")
        replica_id = explode(sequence(lit(0), lit(counts[replica_col] - 1)))
        return (
            df.withColumn(hash_col, part_id)
            .withColumn(replica_col, replica_id)
            .groupBy("shard", "block")
        )

    def rerank(key: tuple, shard: pa.Table, block: pa.Table) -> pa.Table:
        batches = _rerank(shard, block, k, selector, fill_up=key[0].as_py() == 0)
        return pa.Table.from_batches(batches, _RESULT_SCHEMA).combine_chunks()

    tiles = group_by_tile(rows, "shard", "block").cogroup(
        group_by_tile(queries, "block", "shard")
    )
    scored = tiles.applyInArrow(rerank, "query_id long, vec_id long, score double")
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = scored.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)


def _rerank(
    shard: pa.Table, block: pa.Table, k: int, selector: CandidateSelector, fill_up: bool
) -> Iterator[pa.RecordBatch]:
    if not len(shard) or not len(block):
        return
    embedding_cols = shard["embedding"], block["embedding"]
    dimension = max(pc.max(pc.list_value_length(col)).as_py() for col in embedding_cols)
    vectors, queries = (_to_scaled_matrix(col, dimension) for col in embedding_cols)
    ids = shard["vec_id"].to_numpy()
    norms = np.linalg.norm(vectors, axis=1)
    candidates = selector(shard, _normalize_rows(queries))
    for query_id, query, rows in zip(block["vec_id"].to_numpy(), queries, candidates):
        if fill_up and len(rows) <= k:
            rows = np.arange(len(ids))
        rows = rows[ids[rows] != query_id]
        # Unlike matmul, einsum rounds identical rows identically, which preserves ties.
        scores = (
            np.einsum("ij,j->i", vectors[rows], query)
            / norms[rows]
            / np.linalg.norm(query)
        )
        shortlist = np.flatnonzero(
            scores >= (np.partition(scores, -k)[-k] if len(rows) > k else -2)
        )
        top_k = shortlist[np.lexsort((ids[rows[shortlist]], -scores[shortlist]))[:k]]
        yield pa.record_batch(
            [np.full(len(top_k), query_id), ids[rows[top_k]], scores[top_k]],
            _RESULT_SCHEMA,
        )
