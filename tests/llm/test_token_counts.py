"""Tests that the transducer's token counts exactly match the tokenizers library."""

import json
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallymart.llm.queries import document_token_counts
from tallymart.llm.token_counts import count_tokens, compute_token_counts
from tallymart.llm.transducer import Transducer, read_rules
from tests.llm.support import documents, with_conflicting_columns
from tests.support import rows_of

EDGE_CASE_FRAGMENTS = [
    *(
        "'",
        "'s",
        "'S",
        "'r",
        "'re",
        "'l",
        "l",
        "e",
        "the",
        "1",
        "23",
        "²",
        "-",
        "...",
        "\0",
    ),
    *(
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\xa0",
        "　",
        "\x1c",
        "\x85",
        "é",
        "́",
        "日本",
        "😀",
    ),
    *("<", "<|", "|>", "endoftext", "<|endoftext|>"),
]


@pytest.fixture(scope="module")
def expected(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda texts: [
        len(tokenizer.encode(text, add_special_tokens=False)) for text in texts
    ]


@pytest.fixture(scope="module")
def transducer(tokenizer_file):
    return Transducer(read_rules(Path(tokenizer_file).read_text(encoding="utf-8")))


@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        min_size=1,
    ),
    st.sampled_from([1, 3, 16]),
)
@settings(deadline=None, max_examples=200)
def test_counts_match_reference_for_any_text_and_chunk_size(
    transducer, expected, texts, chunk_size
):
    assert compute_token_counts(
        transducer, pa.array(texts), chunk_size
    ).tolist() == expected(texts)


def test_counts_match_reference_on_long_runs_with_unpredictable_chunk_state(
    transducer, expected
):
    texts = [
        "a" * 100_001,
        "x" + "-" * 20_000,
        " " * 9_000 + "x",
        "abc" * 9_000,
        "0" * 33_333,
    ]
    assert compute_token_counts(transducer, pa.array(texts), 100).tolist() == expected(
        texts
    )


def test_state_table_reset_does_not_change_counts(transducer, expected, monkeypatch):
    monkeypatch.setattr("tallymart.llm.transducer.MAX_STATES", 5)
    for text in ("the quick brown fox", "jumps over the dog's back"):
        assert compute_token_counts(transducer, pa.array([text])).tolist() == expected(
            [text]
        )


def test_counts_match_reference_on_sample_documents(
    spark, sample_dir, sample_texts, expected
):
    doc_counts = zip(sample_texts.items(), expected(sample_texts.values()))
    expected_rows = [
        (doc_id, len(text.encode()), count, count > 512)
        for (doc_id, text), count in doc_counts
    ]
    assert rows_of(document_token_counts(spark, sample_dir)) == sorted(expected_rows)


def test_handles_edge_case_rows_and_empty_table(spark, tokenizer_file):
    rows = [(None, "<|endoftext|>"), (1, None), (2, ""), (3, "é"), (3, "é")]
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, rows), "n_tokens"), tokenizer_file
    )
    expected_rows = [(None, 13, 1), (1, 0, 0), (2, 0, 0), (3, 2, 1), (3, 2, 1)]
    assert rows_of(counts_df, "doc_id", "n_bytes", "n_tokens") == expected_rows
    assert count_tokens(documents(spark, []), tokenizer_file).collect() == []


def test_rejects_unsupported_tokenizer(tokenizer_file):
    tokenizer_config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    with pytest.raises(ValueError, match="byte-level"):
        read_rules(json.dumps(tokenizer_config | {"normalizer": {"type": "Lowercase"}}))
