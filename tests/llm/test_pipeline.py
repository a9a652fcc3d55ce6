"""Test the effect of each corpus pipeline stage. The documents and the secret are synthetic."""

import pytest

import corpus_pipeline
from tallymart.sources.scratch import materialize
from tests.llm.support import random_text, with_conflicting_columns
from tests.support import make_df, rows_of

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, directory, rows):
    tables = {
        "documents": with_conflicting_columns(
            make_df(spark, DOCUMENTS_SCHEMA, rows), "score", "spans", "rate"
        ),
        "labels": make_df(
            spark, "doc_id long, toxic int", [(n, int(n < 15)) for n in range(80)]
        ),
        "benchmark": make_df(
            spark, "item_id long, text string", [(1, random_text("item", 20))]
        ),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{directory}/{name}.parquet")
    return str(directory)


def test_each_stage_removes_only_expected_content(spark, tmp_path, monkeypatch):
    texts = {n: random_text(n, 100) + " idiot" * (n < 15) for n in range(80)}
    texts |= {
        80: f"{random_text(80, 100)} i d 1 0 t",
        81: texts[20],
        82: f"{texts[21]} and more",
        83: f"{random_text(83, 20_000)} {random_text('item', 20)}",
        84: "the password = abc123xyz here",
        85: None,
        86: "",
        None: random_text("no id", 10),
    }
    rows = [
        (n, text, None, None if n == 30 else "web", None) for n, text in texts.items()
    ]
    corpus_dir = write_corpus(spark, tmp_path, [*rows, rows[40]])
    stage_outputs = []

    def materialize_spy(docs):
        stage_outputs.append(materialize(docs))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_spy)
    mixed = corpus_pipeline.run(spark, corpus_dir)

    remaining_ids = set(texts)
    for docs, dropped_ids in zip(
        stage_outputs, [{*range(15), 80}, {81, 82}, {83}, set()]
    ):
        remaining_ids -= dropped_ids
        assert {doc_id for (doc_id,) in rows_of(docs, "doc_id")} == remaining_ids
        assert (
            docs.dtypes == spark.read.parquet(f"{corpus_dir}/documents.parquet").dtypes
        )
    redacted = rows_of(stage_outputs[3], "doc_id", "text", "n_chars")
    assert len(redacted) == len(remaining_ids)
    assert [row for row in redacted if row[1] != texts[row[0]]] == [
        (84, "the [SECRET] here", 17)
    ]
    mixed_rows = rows_of(mixed, "doc_id", "text", "n_chars")
    assert set(mixed_rows) < set(redacted)
    assert len(mixed_rows) == pytest.approx(len(redacted), rel=0.4)


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
