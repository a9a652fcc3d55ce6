"""Tests for the helpers shared by all operators."""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col, lit, repeat, unhex, when

from tallymart.llm.__main__ import main
from tallymart.llm.batches import (
    SLICE_BYTES,
    MAX_BUFFERED_KEYS,
    aggregate_counts,
    with_computed_columns,
)
from tallymart.llm.screens import BitmapFilter, split_by_bitmap_filter
from tallymart.llm.words import tokenize_alphanumeric
from tests.llm.support import documents
from tests.support import rows_of


def test_slices_are_size_bounded_and_contain_complete_valid_texts(spark):
    def compute_lengths(texts):
        lengths = [len(text) for text in texts.to_pylist()]
        return lengths, [sum(lengths)] * len(lengths)

    text = when(col("id") > 0, repeat(lit("x"), 500_000))
    invalid_utf8 = unhex(lit("41FF")).cast("string")
    docs = spark.range(20, numPartitions=1).select(
        "id", text.otherwise(invalid_utf8).alias("text")
    )
    rows = rows_of(
        with_computed_columns(docs, compute_lengths, "own long, together long").drop(
            "text"
        )
    )
    assert [text_length for _, text_length, _ in rows] == [2] + [500_000] * 19
    assert max(slice_size for *_, slice_size in rows) <= SLICE_BYTES + 500_000


def test_counts_are_exact_when_keys_exceed_task_buffer(spark):
    def emit_key_counts(texts, num_keys=2 * MAX_BUFFERED_KEYS):
        return np.arange(num_keys), np.full(num_keys, len(texts))

    docs = documents(spark, ["x" * SLICE_BYTES] * 2).coalesce(1)
    totals = (
        aggregate_counts(docs, emit_key_counts, "key long, texts long")
        .groupBy("texts")
        .count()
    )
    assert rows_of(totals) == [(2, 2 * MAX_BUFFERED_KEYS)]


def test_tokenize_alphanumeric_ignores_unicode_case_and_punctuation():
    words = tokenize_alphanumeric(
        pa.array(["skipped", "Ça «va», ÇA—va!", "", "a_b 7"])[1:]
    )
    counts = Counter(
        zip(words.rows.tolist(), words.vocabulary.take(words.codes).to_pylist())
    )
    assert counts == {(0, "ça"): 2, (0, "va"): 2, (2, "a"): 1, (2, "b"): 1, (2, "7"): 1}


def test_bitmap_filter_has_no_false_negatives_despite_collisions(spark, monkeypatch):
    monkeypatch.setattr("tallymart.llm.screens.SCREEN_BITS", 256)
    candidates, rejected = map(
        rows_of, split_by_bitmap_filter(spark.range(1_000), col("id"), spark.range(100))
    )
    assert sorted(candidates + rejected) == [(n,) for n in range(1_000)]
    assert candidates[:100] == [(n,) for n in range(100)] and len(candidates) < 500
    bitmap_filter = BitmapFilter(spark.range(-70, 70))
    assert bitmap_filter.passes(np.array([-70, -1, 63, 69, 70])).tolist() == [
        True
    ] * 4 + [False]


def test_cli_runs_job(spark, sample_dir, sample_texts, tmp_path):
    main(["document_licenses", sample_dir, f"{tmp_path}/licenses"])
    assert spark.read.parquet(f"{tmp_path}/licenses").count() == len(sample_texts)
