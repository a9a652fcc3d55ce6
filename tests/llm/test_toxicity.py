"""Tests for deobfuscation and toxicity scoring. The texts and obfuscations are synthetic."""

from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest

from tallymart.llm.deobfuscation import get_decoding_candidates
from tallymart.llm.queries import document_toxicity
from tallymart.llm.toxicity import (
    drop_toxic,
    deobfuscate_texts,
    score_toxicity,
    train_toxicity,
)
from tests.llm.support import (
    collect_by_id,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import make_df, rows_of

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ("idiot", "stupid", "worthless", "loser")
OBFUSCATIONS = {
    "1d10t": "idiot",
    "$tup!d": "stupid",
    "w0rthl3ss": "worthless",
    "worthle$$": "worthless",
    "L O S E R": "loser",
    "s.t.u.p.i.d": "stupid",
    "i-d-1-0-t": "idiot",
    "loooooser": "loser",
    "stuuup1ddd": "stupid",
}


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{random_text(n, 30)} {INSULTS[n % 4] if n < 40 else 2024}" for n in range(200)
    ]
    labels = [
        *((n, int(n < 40)) for n in range(200)),
        (0, 0),
        (None, 1),
        (50, None),
        (999, 1),
    ]
    docs_df = documents(spark, [*texts, (1, texts[1]), (None, None)])
    return train_toxicity(
        with_conflicting_columns(docs_df), make_df(spark, LABELS_SCHEMA, labels)
    )


def test_deobfuscation_restores_words_and_only_lowercases_plain_text(spark, model):
    plain_texts = ["In 2024, Kari paid $20!", "idiot!!! loser$$$", "naïve 日本語", ""]
    docs_df = documents(
        spark, [*(f"kari {word}, karimo" for word in OBFUSCATIONS), *plain_texts, None]
    )
    actual = [row[-1] for row in rows_of(deobfuscate_texts(docs_df, model.decoder))]
    expected = [f"kari {word}, karimo" for word in OBFUSCATIONS.values()]
    assert actual == [*expected, *(text.lower() for text in plain_texts), ""]


@pytest.mark.parametrize(
    "observed", ["1d10t", "k a r 1", "m000ten", "5ul4", "l!n|ba", "b.a.a.a"]
)
def test_viterbi_finds_minimum_cost_path(model, observed):
    def score_path(path):
        decoded = "".join(candidate for candidate, _ in path)
        return (
            sum(step_cost for _, step_cost in path) + model.decoder.surprise(decoded),
            decoded,
        )

    lattice = (
        get_decoding_candidates(observed, position) for position in range(len(observed))
    )
    _, best_decoding = min(map(score_path, product(*lattice)))
    assert model.decoder.restore(pa.array([observed])).to_pylist() == [best_decoding]


def test_obfuscated_insults_score_like_plain_insults_and_are_detected_in_long_text(
    spark, model
):
    texts = [
        *OBFUSCATIONS,
        *OBFUSCATIONS.values(),
        f"{random_text('long', 50_000)} 1d10t",
    ]
    scored_by_id = collect_by_id(
        score_toxicity(
            with_conflicting_columns(documents(spark, texts), "SCORE"), model
        )
    )
    scores = [scored_by_id[doc_id]["score"] for doc_id in range(len(texts))]
    assert scores[: len(OBFUSCATIONS)] == scores[len(OBFUSCATIONS) : -1]
    assert min(scores) > 0.5
    assert "SCORE" not in scored_by_id[0] and scored_by_id[0]["odd.name"] == "mine"


def test_drop_toxic_preserves_clean_empty_and_duplicate_rows(spark, model):
    clean_text = random_text("clean", 20_000)
    rows = [
        (1, clean_text),
        (1, clean_text),
        (2, "l0ser"),
        (None, "idiot"),
        (None, None),
        (3, ""),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "score", "cues")
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert rows_of(filtered_df, "doc_id", "score") == [
        (n, "mine") for n in (None, 1, 1, 3)
    ]


def test_model_trained_on_empty_data_flags_no_documents(spark):
    empty_model = train_toxicity(
        documents(spark, []), make_df(spark, LABELS_SCHEMA, [])
    )
    assert drop_toxic(documents(spark, ["1d10t", None]), empty_model).count() == 2
    assert score_toxicity(documents(spark, []), empty_model).collect() == []


def test_toxic_near_duplicates_do_not_make_benign_words_toxic(spark):
    texts = [
        f"{random_text(n, 30)} idiot" if n < 10 else random_text(n, 30)
        for n in range(100)
    ]
    near_duplicates = [
        f"{random_text('copied', 80)} zebra idiot {n}" for n in range(50)
    ]
    labels = [(n, int(not 10 <= n < 100)) for n in range(150)]
    model = train_toxicity(
        documents(spark, texts + near_duplicates), make_df(spark, LABELS_SCHEMA, labels)
    )
    assert rows_of(drop_toxic(documents(spark, ["zebra", "idiot"]), model)) == [
        (0, "zebra")
    ]


def test_ambiguous_words_require_cooccurrence_but_explicit_insults_do_not(spark):
    ambiguous_words = ("trash", "clown", "snake", "sheep")
    suffixes = [
        *(
            f"{ambiguous_words[n % 4]} {ambiguous_words[n // 4 % 4]} {ambiguous_words[n // 16 % 4]}"
            for n in range(64)
        ),
        *["idiot idiot"] * 40,
        *ambiguous_words * 6,
        *[""] * 500,
    ]
    train_texts = [
        f"{random_text(n, 30)} {suffix}" for n, suffix in enumerate(suffixes)
    ]
    labels = [(n, int(n < 104)) for n in range(len(train_texts))]
    model = train_toxicity(
        documents(spark, train_texts), make_df(spark, LABELS_SCHEMA, labels)
    )
    test_texts = [
        f"{random_text('once', 30)} trash",
        f"{random_text('thrice', 30)} tr4sh c l o w n snaaaake",
        f"{random_text('long', 50_000)} idiot",
    ]
    assert rows_of(drop_toxic(documents(spark, test_texts), model), "doc_id") == [(0,)]


def test_single_class_labels_give_scores_between_zero_and_one(spark):
    docs_df = documents(spark, [random_text(n, 30) for n in range(20)])
    for label in (0, 1):
        model = train_toxicity(
            docs_df, make_df(spark, LABELS_SCHEMA, [(n, label) for n in range(20)])
        )
        scores = [
            score for (score,) in rows_of(score_toxicity(docs_df, model), "score")
        ]
        assert all(0 < score < 1 and round(score) == label for score in scores)


def test_holdout_recall_and_false_positive_rate_meet_thresholds(spark, sample_dir):
    # The smaller sample holds out only six toxic documents, too few for reliable metrics.
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    scored_by_id = collect_by_id(document_toxicity(spark, data_dir))
    assert (
        len(scored_by_id) == spark.read.parquet(f"{data_dir}/documents.parquet").count()
    )
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").collect()
    holdout = [
        (row.toxic, scored_by_id[row.doc_id])
        for row in labels
        if scored_by_id[row.doc_id]["held_out"]
    ]
    toxic_doc_predictions = [row["predicted"] for toxic, row in holdout if toxic]
    clean_doc_predictions = [row["predicted"] for toxic, row in holdout if not toxic]
    assert sum(toxic_doc_predictions) >= 0.92 * len(toxic_doc_predictions)
    assert sum(clean_doc_predictions) <= 0.005 * len(clean_doc_predictions)
