"""Test that greedy tiling matches a naive reference and the seed join misses no contamination."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymart.llm.decontamination import (
    drop_contaminated,
    flag_contamination,
    find_greedy_tiles,
)
from tallymart.llm.queries import benchmark_contamination
from tests.llm.support import (
    documents,
    random_words,
    random_text,
    with_conflicting_columns,
)
from tests.support import make_df, rows_of

BENCHMARK_SCHEMA = "item_id long, text string"


def reference_tiles(item, doc, min_tile):
    item, doc, tiles = list(item), list(doc), []
    for length in range(len(item), min_tile - 1, -1):
        for i in range(len(item) - length + 1):
            for j in range(len(doc) - length + 1):
                if (
                    None not in item[i : i + length]
                    and item[i : i + length] == doc[j : j + length]
                ):
                    item[i : i + length] = doc[j : j + length] = [None] * length
                    tiles.append((i, j, length))
    return tiles


@given(*[st.lists(st.integers(0, 2), max_size=25)] * 2, st.integers(1, 4))
@settings(deadline=None, max_examples=300)
def test_greedy_tiles_match_brute_force(item, doc, min_tile):
    actual = find_greedy_tiles(
        np.array(item, np.int64), np.array(doc, np.int64), min_tile
    )
    assert actual == reference_tiles(item, doc, min_tile)


def test_flags_reordered_and_reformatted_passages_but_not_incidental_overlap(spark):
    item = random_words("item", 20)
    filler = random_words("filler", 20_000)
    texts = [
        " ".join([*filler, *item]),
        " ".join([*item[14:], *filler[:9], *item[7:14], *item[:7]]),
        "“" + ",—".join(item).upper(),
        " ".join(item[:10]),
        " ".join(item[:9] * 3),
        " ".join(item[::-1]),
        "too short",
        "",
        None,
    ]
    items = [
        (8, " ".join(item)),
        (5, " ".join(item)),
        (6, "too short"),
        (7, None),
        (None, ""),
    ]
    docs = documents(spark, texts)
    benchmark = make_df(spark, BENCHMARK_SCHEMA, items)
    flagged = flag_contamination(
        with_conflicting_columns(docs, "item_id"), with_conflicting_columns(benchmark)
    ).toArrow()
    assert rows_of(flagged, "doc_id", "contaminated", "item_id", "coverage") == [
        *((doc_id, True, 5, 1.0) for doc_id in range(3)),
        (3, True, 5, 0.5),
        *((doc_id, False, None, 0.0) for doc_id in range(4, 9)),
    ]
    reordered = flagged.sort_by("doc_id")["tiles"][1].as_py()
    assert [tuple(tile.values()) for tile in reordered] == [
        (0, 22, 7),
        (7, 15, 7),
        (14, 0, 6),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_shared_boilerplate_counts_towards_coverage_but_is_not_flagged_alone(spark):
    boilerplate = random_text("stock", 9)
    items = [
        (item_id, f"{boilerplate} {random_text(item_id, 15)}") for item_id in range(12)
    ]
    texts = [boilerplate, f"{random_text(3, 4)} and {boilerplate}", random_text(3, 11)]
    flagged = flag_contamination(
        documents(spark, texts), make_df(spark, BENCHMARK_SCHEMA, items)
    )
    expected = [(0, 0, None), (1, 1, 3), (2, 0, None)]
    assert rows_of(flagged, "doc_id", "n_items", "item_id") == expected


def test_drop_contaminated_preserves_duplicates_null_ids_and_columns(spark):
    leaked = random_text("item", 12)
    clean = random_text("clean", 12)
    rows = [
        (1, leaked),
        (1, leaked),
        (1, clean),
        (None, leaked),
        (None, clean),
        (2, None),
        (2, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    clean_docs = drop_contaminated(
        docs, make_df(spark, BENCHMARK_SCHEMA, [(None, leaked)])
    )
    assert clean_docs.columns == docs.columns
    assert rows_of(clean_docs, "doc_id", "text") == [
        (None, clean),
        (1, clean),
        (2, None),
        (2, None),
    ]


def test_handles_empty_tables(spark):
    empty_benchmark = make_df(spark, BENCHMARK_SCHEMA, [])
    benchmark = make_df(spark, BENCHMARK_SCHEMA, [(1, "a b c d")])
    assert rows_of(
        drop_contaminated(documents(spark, ["a b c d"]), empty_benchmark)
    ) == [(0, "a b c d")]
    assert flag_contamination(documents(spark, []), benchmark).collect() == []


def test_flags_only_sample_documents_containing_benchmark_item(
    spark, sample_dir, sample_texts
):
    def normalize(text):
        return "".join(filter(str.isalnum, text.lower()))

    benchmark = spark.read.parquet(f"{sample_dir}/benchmark.parquet")
    items = [normalize(row.text) for row in benchmark.collect()]
    normalized = {doc_id: normalize(text) for doc_id, text in sample_texts.items()}
    expected = [
        (doc_id, any(item in text for item in items))
        for doc_id, text in normalized.items()
    ]
    flagged = rows_of(
        benchmark_contamination(spark, sample_dir), "doc_id", "contaminated"
    )
    assert flagged == sorted(expected)
    assert any(contaminated for _, contaminated in flagged)
