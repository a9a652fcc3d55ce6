"""Tests for pattern- and novelty-based secret detection. All keys and passwords are fake."""

import base64
import hashlib
import random
import re

import pytest

from tallymart.llm.queries import document_secrets
from tallymart.llm.secret_scan import (
    MIN_NOVELTY,
    NoveltyScorer,
    find_secrets,
    build_identifier_dictionary,
    redact_secrets,
    scan_secrets,
)
from tests.llm.support import documents, random_text, with_conflicting_columns
from tests.support import rows_of

# Random bytes from a fixed seed; not a real credential.
FAKE_SECRET = base64.b64encode(random.Random(0).randbytes(24), b"xy").decode()
CODE_TEMPLATE = (
    "import os\n\ndef connect(host, port):\n    {}\n    return Client(host, port)\n"
)
EDGE_CASE_TEXTS = [
    None,
    "",
    "😀 PassWord = 'hunter22' apikey:12345 API_KEY\"= abcdef",
    "token=ab token=secret=abcdef paſſword=abcdefg",
    f"AKIA{'A' * 15} AKIA{'B' * 16} akia{'c' * 16} {'f' * 23} x{'0' * 24}G",
    f"secret: {'ab12' * 8} token=AKIA{'7' * 30}",
    f"{random_text(1, 40_000)} passwd=abcdef",
]


def base_columns(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches = {
        "assign": [
            m
            for m in re.finditer(assignment_pattern, text, re.I | re.A)
            if len(m[2]) >= 6
        ],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
    }
    spans = [
        (m.start(), f"{kind}:{m.start()}:{m.end()}")
        for kind in matches
        for m in matches[kind]
    ]
    serialized_spans = ",".join(
        span for _, span in sorted(spans, key=lambda span: span[0])
    )
    return (
        *map(len, matches.values()),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def novel_strings(text, identifiers=b""):
    spans = find_secrets(text, NoveltyScorer(identifiers), MIN_NOVELTY)
    return [text[span.start : span.end] for span in spans if span.kind == "novel"]


def test_scan_matches_reference_regexes_without_false_positives_on_prose(
    spark, sample_texts, tmp_path
):
    texts = [*sample_texts.values(), *EDGE_CASE_TEXTS]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    actual = rows_of(document_secrets(spark, str(tmp_path)))
    assert [row[1:] for row in actual] == [base_columns(text or "") for text in texts]


@pytest.mark.parametrize(
    "around", ["{}", CODE_TEMPLATE, random_text(1, 99) + " {} " + random_text(2, 99)]
)
def test_only_incompressible_strings_in_a_sensitive_context_are_novel(around):
    for line in (
        f"Authorization: Bearer {FAKE_SECRET}",
        f"signingKey('{FAKE_SECRET}')",
        f"db://me:{FAKE_SECRET}@host",
    ):
        assert novel_strings(around.format(line)) == [FAKE_SECRET]
    assert novel_strings(
        around.format(f"auth {FAKE_SECRET}, again auth {FAKE_SECRET}")
    ) == [FAKE_SECRET, FAKE_SECRET]
    non_secrets = [
        "YOUR_API_KEY_HERE",
        "settings.database_password",
        "x" * 30,
        "getAccessToken",
    ]
    for line in (
        f"image = '{FAKE_SECRET}'",
        *(f"auth = '{value}'" for value in non_secrets),
    ):
        assert novel_strings(around.format(line)) == []


def test_identifiers_from_context_or_corpus_are_not_novel(spark):
    line = "session = Zqfwyxk_Vbjhgpw"
    identifiers = build_identifier_dictionary(
        documents(spark, ["key Zqfwyxk, Vbjhgpw"] * 2)
    )
    assert novel_strings(line) == ["Zqfwyxk_Vbjhgpw"]
    assert novel_strings(line, identifiers) == []
    assert novel_strings(f"class Zqfwyxk(Vbjhgpw):\n{line}") == []


def test_redaction_removes_all_secrets_and_preserves_other_data(spark):
    text_with_secrets = f"a token = {'ab12' * 8} b Bearer {FAKE_SECRET} é"
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [(1, text_with_secrets), (1, text_with_secrets), (None, None), (2, "")],
        ),
        "spans",
    )
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.columns == docs_df.columns
    redacted_row = (1, "a [SECRET] b Bearer [SECRET] é", "mine")
    expected = [(None, None, "mine"), redacted_row, redacted_row, (2, "", "mine")]
    assert rows_of(redacted_df, "doc_id", "text", "new") == expected
    assert rows_of(scan_secrets(redacted_df), "spans") == [([],)] * 4


def test_scan_of_empty_table_returns_no_rows(spark):
    assert scan_secrets(documents(spark, [])).collect() == []
