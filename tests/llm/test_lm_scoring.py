"""Test scores against reference implementations of context tree weighting and a unigram model."""

import math
import zlib
from collections import Counter
from statistics import mean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright

from tallymart.llm.context_tree import compute_byte_probabilities
from tallymart.llm.lm_scoring import score_texts
from tallymart.llm.queries import document_likelihoods
from tests.llm.support import (
    collect_by_id,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import make_df, rows_of


def tokens(text):
    return [*(text or "").encode().lower().split(), b"\xff"]


def bits_with_context(text, depth):
    """Yield (bit prefix within the byte, preceding bytes in reverse order, bit) for each bit."""
    stream = b"\xff" * depth + b" ".join(tokens(text)[:-1]) + b"\xff"
    for pos in range(depth, len(stream)):
        bits = f"{stream[pos]:08b}"
        yield from (
            (bits[:n], stream[pos - depth : pos][::-1], bits[n]) for n in range(8)
        )


def weighted_probability(observations):
    """Recursively compute the context tree weighted probability of (context, bit) pairs."""
    estimate, counts = 1.0, Counter()
    for _, bit in observations:
        estimate *= (counts[bit] + 0.5) / (counts.total() + 1)
        counts[bit] += 1
    if not observations or not observations[0][0]:
        return estimate
    child_probabilities = (
        weighted_probability(
            [(context[1:], bit) for context, bit in observations if context[0] == byte]
        )
        for byte in {context[0] for context, _ in observations}
    )
    return (estimate + math.prod(child_probabilities)) / 2


def tree_score(text, train_texts, depth):
    train_bits = [
        event for doc in train_texts for event in bits_with_context(doc, depth)
    ]
    score = 0.0
    for bit_prefix, *event in bits_with_context(text, depth):
        observations = [
            (context, bit)
            for prefix, context, bit in train_bits
            if prefix == bit_prefix
        ]
        score += math.log10(
            weighted_probability([*observations, event])
            / weighted_probability(observations)
        )
    return score


def unigram_columns(texts, train_texts):
    counts = Counter(token for text in train_texts for token in tokens(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for doc_tokens in map(tokens, texts):
        score = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in doc_tokens
        )
        yield len(doc_tokens), sum(
            token in counts for token in doc_tokens
        ), counts.total(), pytest.approx(score)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("broadcast_keys", [0, 12])
def test_scores_match_reference_regardless_of_broadcast_keys(spark, broadcast_keys):
    rows = [(None, "aB  ab\tabc É"), (1, "ab ba ab"), (1, "ab ba ab"), (2, None)]
    rows += [(3, "abc cab é"), (4, " "), (5, "zzz")]
    texts = [text for _, text in rows]
    docs = with_conflicting_columns(documents(spark, rows), "score")
    scored = rows_of(score_texts(docs, col("doc_id") > 2, 2, broadcast_keys))
    assert [row[1] for row in scored] == [False] * 4 + [True] * 3
    assert [row[2:6] for row in scored] == list(unigram_columns(texts, texts[:4]))
    assert [row[6] for row in scored] == pytest.approx(
        [tree_score(t, texts[:4], 2) for t in texts]
    )


def test_next_byte_probabilities_sum_to_one(spark):
    gram_counts = [(gram, gram % 7 * (gram >> 8) ** 9) for gram in range(3 * 256)]
    probabilities = compute_byte_probabilities(
        make_df(spark, "gram long, count long", gram_counts), 1
    )
    totals = probabilities.groupBy(shiftright("gram", 8)).agg(
        F.sum(F.pow(10, "log10_probability"))
    )
    assert [total for _, total in totals.collect()] == pytest.approx([1, 1, 1])


def test_untrained_model_scores_long_text_at_eight_bits_per_byte(spark):
    scored = score_texts(
        documents(spark, [random_text(1, 400_000)]), lit(True), depth=1
    )
    expected = [(400_001, 0, pytest.approx(8))]
    assert rows_of(scored, "n_tokens", "n_known", "bits_per_byte") == expected


def test_empty_input_returns_no_scores(spark):
    assert score_texts(documents(spark, []), lit(False), depth=0).collect() == []


def test_held_out_sample_documents_have_low_bits_per_byte(
    spark, sample_dir, sample_texts
):
    scored = collect_by_id(document_likelihoods(spark, sample_dir))
    held_out_ids = {
        doc_id for doc_id in sample_texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    assert {doc_id for doc_id, row in scored.items() if row["held_out"]} == held_out_ids
    train_texts = [
        text for doc_id, text in sample_texts.items() if doc_id not in held_out_ids
    ]
    unigram_rows = [tuple(scored[doc_id].values())[2:6] for doc_id in sample_texts]
    assert unigram_rows == list(unigram_columns(sample_texts.values(), train_texts))
    assert mean(scored[doc_id]["bits_per_byte"] for doc_id in held_out_ids) < 3
