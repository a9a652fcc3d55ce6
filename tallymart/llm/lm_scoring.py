"""Text scoring by code length under a context-tree model, with a word unigram baseline.

Both models share one Spark table that maps keys (words and byte n-grams) to log probabilities.
The most frequent keys, up to a fixed limit, are broadcast for map-side lookup. The rest are
joined, so the model can scale with the corpus without shuffling hot keys or text.
"""

import math
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    when,
    zeroifnull,
)

from tallymart.llm.batches import (
    group_values_by_row,
    aggregate_counts,
    with_computed_columns,
)
from tallymart.llm.context_tree import compute_byte_probabilities
from tallymart.llm.words import tokenize_whitespace
from tallymart.sources.scratch import materialize

# A byte n-gram, including its context, must fit below the key's sign bit, which marks word keys.
MAX_DEPTH = 6
WORD_BIT = np.int64(-(2**63))
END_TOKEN = np.int64(-1)
# Sentinel byte that never occurs in UTF-8. It terminates a text and pads its initial context.
END_BYTE = b"\xff"
SMOOTHING_COUNT = 0.1

_SUM_COLUMNS = ("n_known", "base_score", "score")
_PARTIAL_SCORE_SCHEMA = (
    "n_tokens long, n_bytes long, n_known long, base_score double, score double,"
    " rare_words array<long>, rare_grams array<long>"
)


def score_texts(
    docs: DataFrame, held_out: Column, depth: int = 4, broadcast_keys: int = 2**21
) -> DataFrame:
    """Train on the rows where ``held_out`` is false or null, then score every row.

    Text is split on ASCII whitespace, A-Z is lowercased and an end token is appended. The model
    reads the words joined by single spaces, followed by an end byte, and predicts each byte from
    up to ``depth`` preceding bytes. Returns ``doc_id``, ``held_out`` and:

    - ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens`` (training total);
    - ``base_score``, the log10 probability under a word unigram model with add-0.1 smoothing;
    - ``score``, the context-tree log10 probability, with ``n_bytes`` and ``bits_per_byte``.

    A null or empty text is scored as just the end marker. Every row is counted and scored,
    including duplicates and rows with a null id, and other columns are ignored. With no training
    text, each byte costs eight bits. Words are identified by 63-bit hash. ``broadcast_keys`` does
    not affect the result.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"the depth must be from 0 to {MAX_DEPTH}")
    docs = docs.select("doc_id", "text", held_out.eqNullSafe(True).alias("held_out"))
    count_keys = partial(_count_keys, depth=depth)
    counts = aggregate_counts(
        docs, count_keys, "key long, count long, uses long", col("held_out")
    )
    counts = materialize(counts)
    model, train_tokens = _build_model(counts, depth)
    is_frequent = col("uses") >= _find_broadcast_threshold(counts, broadcast_keys)
    frequent_model = _BroadcastModel(model.filter(is_frequent).drop("uses").toArrow())
    broadcast_model = docs.sparkSession.sparkContext.broadcast(frequent_model)

    partial_scores = with_computed_columns(
        docs,
        lambda texts: broadcast_model.value.score(texts, depth),
        _PARTIAL_SCORE_SCHEMA,
    )
    # Materialize the generated row ids so they stay stable across downstream task retries.
    partial_scores = materialize(
        partial_scores.drop("text").withColumn("row", monotonically_increasing_id())
    )
    rare_scores = _sum_rare_key_scores(partial_scores, model.filter(~is_frequent))
    totals = {name: col(name) + zeroifnull(f"rare_{name}") for name in _SUM_COLUMNS}
    scored = partial_scores.join(rare_scores, "row", "left").withColumns(totals)
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "n_bytes",
        (-col("score") / math.log10(2) / col("n_bytes")).alias("bits_per_byte"),
    )


class _BroadcastModel:
    """Broadcast lookup table for the model's most frequent keys."""

    def __init__(self, model: pa.Table):
        self._keys = model["key"].to_numpy()
        # Missing keys map to index -1, so append a default that adds nothing to the partial score.
        self._values = np.append(model["value"].to_numpy(), 0.0)
        self._known = np.append(model["known"].to_numpy(), False)

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self._spread(self._keys))

    @staticmethod
    def _spread(keys: np.ndarray) -> np.ndarray:
        """Mix key bits to reduce hash collisions in the index, since n-grams differ in few bits."""
        return keys * np.int64(0x2545F4914F6CDD1D)

    def score(self, texts: pa.Array, depth: int) -> list:
        words, grams = _keys(texts, depth)
        n_known, base_score, rare_words = self._sum(*words)
        _, score, rare_grams = self._sum(*grams)
        return [words[0], grams[0], n_known, base_score, score, rare_words, rare_grams]

    def _sum(self, lengths: np.ndarray, keys: np.ndarray) -> tuple:
        """Return each text's known-key count, summed log probabilities and non-broadcast keys."""
        indices = self._index.get_indexer(self._spread(keys))
        starts = lengths.cumsum() - lengths
        rare_positions = np.flatnonzero(indices < 0)
        return (
            np.add.reduceat(self._known[indices], starts, dtype=np.int64),
            np.add.reduceat(self._values[indices], starts),
            group_values_by_row(
                starts.searchsorted(rare_positions, "right") - 1,
                keys[rare_positions],
                len(lengths),
            ),
        )


def _keys(texts: pa.Array, depth: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return per-text key counts (never 0) and flattened keys, for tokens and for byte n-grams."""
    words = tokenize_whitespace(texts)
    word_counts = np.bincount(words.rows, minlength=len(texts))
    tokens = np.insert(
        words.hashes().view(np.int64) | WORD_BIT, word_counts.cumsum(), END_TOKEN
    )

    word_bytes = words.vocabulary.cast(pa.binary()).take(words.codes)
    normalized_texts = pc.binary_join(
        group_values_by_row(words.rows, word_bytes, len(texts)), b" "
    )
    grams = [
        np.ndarray(len(text) + 1, ">i8", END_BYTE * 7 + text + END_BYTE, strides=1)
        for text in normalized_texts.to_pylist()
    ]
    byte_counts = pc.binary_length(normalized_texts).to_numpy().astype(np.int64) + 1
    grams = np.concatenate(grams, dtype=np.int64) & 256 ** (depth + 1) - 1
    return [(word_counts + 1, tokens), (byte_counts, grams)]


def _count_keys(texts: pa.Array, held_out: pa.Array, depth: int) -> list[np.ndarray]:
    key_counts = []
    for lengths, keys in _keys(texts, depth):
        unique_keys, total_counts = np.unique_counts(keys)
        is_held_out = held_out.to_numpy(zero_copy_only=False).repeat(lengths)
        held_out_keys, held_out_counts = np.unique_counts(keys[is_held_out])
        train_counts = total_counts.copy()
        train_counts[unique_keys.searchsorted(held_out_keys)] -= held_out_counts
        key_counts.append((unique_keys, train_counts, total_counts))
    return [np.concatenate(column) for column in zip(*key_counts)]


def _build_model(counts: DataFrame, depth: int) -> tuple[DataFrame, int]:
    """Return each corpus key's log10 probability as ``value``, and the training token count."""
    words = counts.filter("key < 0")
    grams = counts.filter("key >= 0")
    is_known = (col("count") > 0).alias("known")
    train_tokens, vocab_size = words.agg(
        zeroifnull(F.sum("count")), count_if(is_known)
    ).first()
    word_prob = (col("count") + SMOOTHING_COUNT) / (
        train_tokens + SMOOTHING_COUNT * (vocab_size + 1)
    )
    gram_log_probs = compute_byte_probabilities(
        grams.withColumnRenamed("key", "gram"), depth
    )
    model = grams.join(gram_log_probs.toDF("key", "value"), "key")
    model = model.unionByName(words.withColumn("value", log10(word_prob)))
    return materialize(model.select("key", "uses", is_known, "value")), train_tokens


def _find_broadcast_threshold(counts: DataFrame, limit: int) -> int:
    """Return the smallest power-of-two frequency reached by at most ``limit`` keys."""
    histogram = counts.groupBy((length(F.bin("uses")) - 1).alias("power")).count()
    for exponent, n_keys in sorted(histogram.collect(), reverse=True):
        limit -= n_keys
        if limit < 0:
            return 2 ** (exponent + 1)
    return 1


def _sum_rare_key_scores(partial_scores: DataFrame, model: DataFrame) -> DataFrame:
    """Sum the contributions of non-broadcast keys for each ``row``."""
    rare_keys = partial_scores.select(
        "row", explode(concat("rare_words", "rare_grams")).alias("key")
    )
    is_word = col("key") < 0
    return (
        rare_keys.join(model, "key")
        .groupBy("row")
        .agg(
            count_if(is_word & col("known")).alias("rare_n_known"),
            F.sum(when(is_word, col("value"))).alias("rare_base_score"),
            F.sum(when(~is_word, col("value"))).alias("rare_score"),
        )
    )
