"""Detect benchmark items in documents using greedy string tiling, even if their parts are reordered.

The algorithm follows Wise, "String Similarity via Greedy String Tiling and Running Karp-Rabin
Matching" (1993). Spark joins documents and items on seeds (word n-grams of the minimum tile
length), and only pairs that share enough seeds to reach the coverage threshold are tiled.
"""

from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    least,
    lit,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallymart.llm.batches import group_values_by_row, with_computed_columns
from tallymart.llm.columns import sanitized_text
from tallymart.llm.screens import BitmapFilter, split_by_bitmap_filter
from tallymart.llm.words import ODD_MULTIPLIER, tokenize_alphanumeric, hash_shingles
from tallymart.operators.skew import Lookup, join_lookups
from tallymart.sources.scratch import materialize

# Seeds occurring at least this often in the benchmark are common phrases, which cause join fan-out.
COMMON_PHRASE_THRESHOLD = 8


class Tile(NamedTuple):
    """A run of matching words, with its zero-based start offsets in the item and the document."""

    item_word: int
    doc_word: int
    length: int


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, min_tile: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the highest-coverage item per input row.

    That item's ``item_id``, ``coverage`` and ``tiles`` are null, 0 and empty for a clean document.
    Ties are broken by lowest item id. See :func:`find_leaks` for the matching rules.
    """
    leaks = find_leaks(docs, benchmark, min_tile, min_coverage)
    best_match = F.min(struct(-col("coverage"), "item_id", "coverage", "tiles")).alias(
        "best"
    )
    leak_summary = materialize(
        leaks.groupBy("text_key").agg(count("*").alias("n_items"), best_match)
    )
    return join_lookups(
        docs.select("doc_id", _text_key()), Lookup(leak_summary, ["text_key"])
    ).select(
        "doc_id",
        isnotnull("n_items").alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        "best.item_id",
        zeroifnull("best.coverage").alias("coverage"),
        coalesce("best.tiles", array()).alias("tiles"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_tile: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Drop rows whose text is matched by :func:`find_leaks`, preserving all columns and duplicates."""
    leaks = find_leaks(docs, benchmark, min_tile, min_coverage)
    contaminated_keys = materialize(leaks.select("text_key").distinct())
    candidate_docs, clean_docs = split_by_bitmap_filter(
        docs, _text_key(), contaminated_keys
    )
    return clean_docs.union(
        candidate_docs.join(
            contaminated_keys, _text_key() == contaminated_keys["text_key"], "left_anti"
        )
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, min_tile: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Find texts covering at least ``min_coverage`` of an item with tiles of ``min_tile`` or more words.

    ``benchmark`` has ``item_id`` and ``text``, and may be of any size. Returns ``text_key`` (the
    text's ``xxhash64``), ``item_id``, word ``coverage`` and ``tiles`` (longest first).

    Case and punctuation are ignored. Matching uses only the text: duplicate documents are tiled
    once regardless of id, duplicate items keep the lowest id, and other columns are ignored. Null
    texts, empty texts and texts shorter than ``min_tile`` words never match.
    """
    if min_tile < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_tile must be positive and min_coverage above 0 and at most 1"
        )
    items = _prepare_benchmark_items(benchmark, min_tile)
    candidate_pairs = materialize(
        _find_candidate_pairs(docs, items, min_tile, min_coverage)
    )
    texts, _ = split_by_bitmap_filter(
        docs.select("text"), _text_key(), candidate_pairs.select("text_key")
    )
    texts = texts.select("text", _text_key()).dropDuplicates(["text_key"])
    tokenized_docs = with_computed_columns(
        texts, lambda batch: [_hash_words(batch)], "doc_words array<long>"
    )
    item_lookup = Lookup(
        items.select("item_key", "item_id", "item_words"), ["item_key"], "inner"
    )
    tokenized_pairs = join_lookups(candidate_pairs, item_lookup).join(
        tokenized_docs.drop("text"), "text_key"
    )

    @arrow_udf("array<struct<item_word: long, doc_word: long, length: long>>")
    def find_tiles_udf(item_words: pa.Array, doc_words: pa.Array) -> pa.Array:
        tilings = [
            find_greedy_tiles(item.values.to_numpy(), doc.values.to_numpy(), min_tile)
            for item, doc in zip(item_words, doc_words)
        ]
        return pa.array(
            tilings, pa.list_(pa.struct(dict.fromkeys(Tile._fields, pa.int64())))
        )

    tiled_pairs = tokenized_pairs.withColumn(
        "tiles", explode(array(find_tiles_udf("item_words", "doc_words")))
    )
    covered_word_count = aggregate(
        "tiles.length", lit(0.0), lambda total, length: total + length
    )
    coverage = (covered_word_count / size("item_words")).alias("coverage")
    scored_pairs = tiled_pairs.select("text_key", "item_id", coverage, "tiles")
    return scored_pairs.filter(col("coverage") >= min_coverage)


def find_greedy_tiles(
    item_words: np.ndarray, doc_words: np.ndarray, min_tile: int
) -> list[Tile]:
    """Repeatedly mark the longest common run of unmarked words, down to length ``min_tile``.

    Words are 64-bit hashes. Ties are broken by earliest position in the item, then by earliest
    position in the document.
    """
    item = _MarkedWords(item_words)
    doc = _MarkedWords(doc_words)
    tiles = []
    lengths = range(min(len(item_words), len(doc_words)), min_tile - 1, -1)

    def has_match(length: int) -> bool:
        return any(_iter_unmarked_matches(item, doc, length))

    # A match implies matches of every shorter length, so binary search finds the longest.
    while lengths := lengths[bisect_left(lengths, True, key=has_match) :]:
        for tile in _iter_unmarked_matches(item, doc, lengths[0]):
            item.marked[tile.item_word : tile.item_word + tile.length] = True
            doc.marked[tile.doc_word : tile.doc_word + tile.length] = True
            tiles.append(tile)
        lengths = lengths[1:]
    return tiles


class _MarkedWords:
    """A word sequence with a mask of tiled words and Karp-Rabin rolling hashes of any length."""

    def __init__(self, words: np.ndarray):
        self.words = words.view(np.uint64)
        self.marked = np.zeros(len(words), bool)
        inverse = np.uint64(pow(int(ODD_MULTIPLIER), -1, 2**64))
        self._rewind = np.full(len(words), inverse).cumprod()
        self._sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(
            self.words * np.full(len(words), ODD_MULTIPLIER).cumprod(),
            out=self._sums[1:],
        )

    def free_runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and hashes of all runs of ``length`` unmarked words."""
        marked_counts = np.concatenate([[0], self.marked.cumsum()])
        starts = np.flatnonzero(marked_counts[length:] == marked_counts[:-length])
        return (
            starts,
            (self._sums[starts + length] - self._sums[starts]) * self._rewind[starts],
        )

    def is_free(self, start: int, length: int) -> bool:
        return not self.marked[start : start + length].any()


def _iter_unmarked_matches(
    item: _MarkedWords, doc: _MarkedWords, length: int
) -> Iterator[Tile]:
    """Yield unmarked common runs of ``length`` words, skipping any marked during iteration."""
    item_starts, item_hashes = item.free_runs(length)
    doc_starts, doc_hashes = doc.free_runs(length)
    is_shared = np.isin(item_hashes, doc_hashes)
    for item_start, run_hash in zip(
        item_starts[is_shared].tolist(), item_hashes[is_shared]
    ):
        if not item.is_free(item_start, length):
            continue
        run = item.words[item_start : item_start + length]
        for doc_start in doc_starts[doc_hashes == run_hash].tolist():
            if (
                doc.is_free(doc_start, length)
                and (doc.words[doc_start : doc_start + length] == run).all()
            ):
                yield Tile(item_start, doc_start, length)
                break


def _text_key() -> Column:
    return xxhash64("text").alias("text_key")


def _hash_words(texts: pa.Array) -> pa.ListArray:
    words = tokenize_alphanumeric(texts)
    return group_values_by_row(words.rows, words.hashes().view(np.int64), len(texts))


def _prepare_benchmark_items(benchmark: DataFrame, min_tile: int) -> DataFrame:
    def hash_words_and_seeds(texts: pa.Array) -> list[pa.Array]:
        row_indices, seeds = hash_shingles(tokenize_alphanumeric(texts), min_tile)
        return [
            _hash_words(texts),
            group_values_by_row(row_indices, seeds.view(np.int64), len(texts)),
        ]

    items = benchmark.groupBy(sanitized_text().alias("text")).agg(
        F.min("item_id").alias("item_id")
    )
    items = with_computed_columns(
        items, hash_words_and_seeds, "item_words array<long>, seeds array<long>"
    )
    items = items.filter(size("item_words") >= min_tile)
    return materialize(items.withColumn("item_key", xxhash64("text")).drop("text"))


def _build_item_seeds(
    items: DataFrame, min_tile: int, min_coverage: float
) -> DataFrame:
    """Return each item's seeds, pruning common phrases that together stay below ``min_coverage``.

    The pruned words, counted in ``granted``, are assumed to match every document, so no leak is missed.
    """
    seeds = items.select(
        "item_key",
        size("item_words").alias("n_words"),
        posexplode("seeds").alias("at", "seed"),
    )
    common_seeds = (
        seeds.groupBy("seed").count().filter(col("count") >= COMMON_PHRASE_THRESHOLD)
    )
    is_common = isnotnull("count")
    item_window = Window.partitionBy("item_key")
    preceding_window = item_window.orderBy("at").rowsBetween(
        Window.unboundedPreceding, -1
    )
    common_seed_gap = col("at") - F.max(when(is_common, col("at"))).over(
        preceding_window
    )
    cumulative_words = F.sum("new_words").over(item_window.orderBy("at"))
    return (
        join_lookups(seeds, Lookup(materialize(common_seeds), ["seed"]))
        .withColumn("new_words", when(is_common, least(common_seed_gap, lit(min_tile))))
        .withColumn(
            "spared", is_common & (cumulative_words / col("n_words") < min_coverage)
        )
        .withColumn(
            "granted", F.sum(when(col("spared"), col("new_words"))).over(item_window)
        )
        .filter("not spared")
        .select("seed", "item_key", "n_words", zeroifnull("granted").alias("granted"))
    )


def _find_candidate_pairs(
    docs: DataFrame, items: DataFrame, min_tile: int, min_coverage: float
) -> DataFrame:
    """Return the ``text_key`` and ``item_key`` pairs whose shared seeds could reach ``min_coverage``."""
    item_seeds = materialize(_build_item_seeds(items, min_tile, min_coverage))
    seed_filter = docs.sparkSession.sparkContext.broadcast(
        BitmapFilter(item_seeds.select("seed"))
    )

    def extract_candidate_seeds(texts: pa.Array) -> list[pa.Array]:
        row_indices, seeds = hash_shingles(tokenize_alphanumeric(texts), min_tile)
        is_candidate = seed_filter.value.passes(seeds.view(np.int64))
        return [
            group_values_by_row(
                row_indices[is_candidate],
                seeds[is_candidate].view(np.int64),
                len(texts),
            )
        ]

    docs_with_seeds = with_computed_columns(
        docs.select("text", _text_key()), extract_candidate_seeds, "seeds array<long>"
    )
    doc_seeds = docs_with_seeds.select(
        "text_key", explode("seeds").alias("seed")
    ).distinct()
    shared_seeds = join_lookups(
        materialize(doc_seeds), Lookup(item_seeds, ["seed"], "inner")
    )
    seed_counts = shared_seeds.groupBy(
        "text_key", "item_key", "n_words", "granted"
    ).count()
    coverage_upper_bound = (col("granted") + col("count") * min_tile) / col("n_words")
    return seed_counts.filter(coverage_upper_bound >= min_coverage).select(
        "text_key", "item_key"
    )
