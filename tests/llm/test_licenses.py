"""Test that diagonal voting finds every exact phrase and slightly modified license notices."""

import re

import pytest

from tallymart.llm.license_templates import BASE_PHRASES, LicenseTemplate
from tallymart.llm.licenses import scan_licenses
from tallymart.llm.queries import document_licenses
from tests.llm.support import (
    collect_by_id,
    documents,
    random_words,
    random_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, rows_of

EDGE_CASE_TEXTS = [
    None,
    "",
    "...",
    "mit",
    "MIT-License; mit license\nmit  LICENSE",
    "the GNU General_Public License, not the Apache\tLicense",
    "submit license, mit licenses, mit\xa0license, general public, public license, MİT license",
    "general general public public license general public license",
    f"{random_text(1, 30_000)} apache license",
]


def base_columns(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (pos, label)
        for label, phrase in ((t.label, t.text.lower().split()) for t in BASE_PHRASES)
        for pos in range(len(words))
        if words[pos : pos + len(phrase)] == phrase
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({m[1] for m in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_base_phrase_results_match_naive_search(spark, sample_texts, tmp_path):
    texts = [*sample_texts.values(), *EDGE_CASE_TEXTS]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    scanned = document_licenses(spark, str(tmp_path))
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(scanned))
    rows = rows_of(scanned)
    assert [row[1:6] for row in rows] == list(map(base_columns, texts))
    for *_, base_labels, labels, score in rows:
        assert set(base_labels.split(",")) - {""} <= set(labels.split(","))
        assert 0 < score <= 1 if labels else score == 0
    assert any("cc-by-nc" in labels for *_, labels, _ in rows)


def test_neighbouring_diagonals_merge_into_one_verified_span(spark):
    notice = random_words("notice", 20)
    filler = random_words("filler", 100)
    texts = [
        [*filler[:7], *notice],
        [*notice[:7], "added", *notice[7:13], *notice[14:]],
        [*notice, *notice],
        [*notice[:10], *filler, *notice[10:]],
        notice[::-1],
    ]
    docs = documents(spark, [" ".join(words) for words in texts])
    scanned = collect_by_id(
        scan_licenses(docs, [LicenseTemplate("own", " ".join(notice), 0.7)])
    )
    spans = [
        [
            (span["first_word"], span["last_word"], span["similarity"])
            for span in row["spans"]
        ]
        for _, row in sorted(scanned.items())
    ]
    assert spans == [[(7, 26, 1)], [(0, 19, 0.95)], [(0, 19, 1), (20, 39, 1)], [], []]


def test_labels_reworded_notice_without_license_name(spark):
    text = "Permission is granted, free of charge, to any person obtaining a copy of this software"
    (row,) = scan_licenses(documents(spark, [text])).collect()
    assert [span.label for span in row.spans] == ["mit"]


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [
        (1, "MIT License"),
        (1, "MIT License"),
        (1, "other"),
        (None, "a b c"),
        (None, None),
    ]
    scanned = scan_licenses(
        with_conflicting_columns(documents(spark, rows), "spans", "n_words")
    )
    counts = rows_of(scanned.selectExpr("doc_id", "n_words", "size(spans)"))
    assert counts == [(None, 0, 0), (None, 3, 0), (1, 1, 0), (1, 2, 1)]


def test_accepts_empty_input_and_rejects_empty_template(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="templates"):
        scan_licenses(documents(spark, []), [LicenseTemplate("blank", "...")])
