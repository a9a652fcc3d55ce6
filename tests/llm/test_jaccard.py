"""Test that the Jaccard join finds exactly the same links as an all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymart.llm import jaccard, signature_tree
from tallymart.llm.jaccard import drop_near_duplicates, jaccard_join
from tallymart.llm.neighbourhoods import compute_part_keys
from tallymart.llm.queries import SIMILAR_DOCUMENTS_SQL, similar_documents
from tallymart.llm.words import build_shingle_sets
from tests.llm.support import (
    documents,
    random_words,
    random_text,
    with_conflicting_columns,
)
from tests.support import rows_of


def shingles(text, width):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width, 0) + 1) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def brute_force(texts, width, threshold):
    sets = [shingles(text, width) for text in texts]
    component_ids, link_counts = list(range(len(sets))), [0] * len(sets)
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        if left and len(left & right) >= threshold * len(left | right):
            link_counts[i], link_counts[j] = link_counts[i] + 1, link_counts[j] + 1
            low, high = sorted([component_ids[i], component_ids[j]])
            component_ids = [low if root == high else root for root in component_ids]
    return [
        (i, len(sets[i]), component_ids[i], link_counts[i]) for i in range(len(sets))
    ]


def family(seed, num_words, num_texts):
    """Generate near-duplicate texts, each replacing or deleting one word of an earlier text."""
    rng = random.Random(seed)
    variants = [random_words(seed, num_words)]
    while len(variants) < num_texts:
        words = list(rng.choice(variants))
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice([[], [f"edit{len(variants)}"]])
        variants.append(words)
    return [" ".join(words) for words in variants]


@pytest.fixture(scope="module")
def texts():
    boilerplate = random_text("shared", 60)
    texts = [
        *family(1, 70, 90),
        *family(2, 25, 20),
        *family(3, 20_000, 2),
        *[random_text("copied", 30)] * 40,
        *(f"{boilerplate} {random_text(seed, seed)}" for seed in range(1, 30)),
        *(
            None,
            "",
            " \t\n",
            "one",
            "ONE",
            "one two",
            "one\x0btwo ",
            "one\xa0two",
            "É",
            "é",
        ),
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.fixture
def dealt_seats(monkeypatch):
    """Record the block assignments passed to each round of tree traversal, in call order."""
    rounds = []
    original_walk_trees = jaccard._walk_trees

    def walk_trees_spy(sets, assignments, threshold):
        rounds.append(assignments.collect())
        return original_walk_trees(sets, assignments, threshold)

    monkeypatch.setattr(jaccard, "_walk_trees", walk_trees_spy)
    return rounds


@pytest.mark.usefixtures("as_if_large")
def test_link_counts_match_brute_force_when_neighbourhoods_are_split_into_blocks(
    spark, texts
):
    docs = with_conflicting_columns(documents(spark, texts))
    joined = jaccard_join(docs, 3, 0.8, block_size=4_000)
    assert rows_of(joined) == brute_force(texts, 3, Fraction(4, 5))


def test_second_round_finds_links_missed_by_first_block(spark, texts, dealt_seats):
    joined = jaccard_join(
        documents(spark, texts), 3, 0.8, count_links=False, block_size=400
    )
    assert rows_of(joined) == [row[:3] for row in brute_force(texts, 3, Fraction(4, 5))]
    assert len(dealt_seats) == 2 and dealt_seats[1]


def test_work_is_linear_with_many_near_duplicates_and_boilerplate(spark, dealt_seats):
    original = random_text("original", 100)
    boilerplate = random_text("passage", 70)
    near_duplicates = [f"{original} copy{n}" for n in range(1_000)]
    distinct_texts = [f"{boilerplate} {random_text(n, 30)}" for n in range(1_000)]
    joined = jaccard_join(
        documents(spark, near_duplicates + distinct_texts),
        count_links=False,
        block_size=5_000,
    )
    assert rows_of(joined, "component_id") == [(0,)] * 1_000 + [
        (n,) for n in range(1_000, 2_000)
    ]
    assignments = [row for round_rows in dealt_seats for row in round_rows]
    assert (
        sum(row.blocks if row.block < row.hubs else row.hubs for row in assignments)
        < 3_000
    )


def test_threshold_is_inclusive_and_negative_duplicate_and_null_ids_are_handled(spark):
    words = random_words(5, 12)
    rows = [
        (7, " ".join(words)),
        (-3, " ".join(words[:11])),
        (9, " ".join(words[1:10])),
    ]
    rows += [rows[0], (None, rows[0][1])]
    joined = jaccard_join(documents(spark, rows), 3, 0.9)
    assert rows_of(joined) == [(-3, 9, -3, 1), (7, 10, -3, 1), (9, 7, 9, 0)]


def test_deduplication_keeps_one_row_per_component_with_all_columns(spark):
    original = random_text(1, 200)
    other = random_text(2, 200)
    rows = [
        (5, original),
        (3, original + " more"),
        (8, original),
        (9, other),
        (9, other),
    ]
    rows += [(None, original), (None, original), (10, None), (11, None), (12, "")]
    docs = with_conflicting_columns(documents(spark, rows), "component_id", "stays")
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert rows_of(deduped, "doc_id", "row") == [
        (i, "mine") for i in (None, None, 3, 9, 10, 11, 12)
    ]


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_sample_results_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").to_view("documents")
        expected = connection.sql(SIMILAR_DOCUMENTS_SQL).to_arrow_table()
    assert rows_of(similar_documents(spark, sample_dir)) == rows_of(expected)


@given(
    st.lists(st.text("aAb é\t\n\x1c", max_size=20), min_size=1, max_size=6),
    st.integers(1, 5),
)
@settings(deadline=None)
def test_hashing_preserves_shingle_intersection_sizes(texts, width):
    hashed = [
        set(hashes.tolist()) for hashes in build_shingle_sets(pa.array(texts), width)
    ]
    raw = [shingles(text, width) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in raw for b in raw
    ]


@given(
    st.integers(1, 400),
    st.sampled_from(["1/2", "4/5", "9/10"]),
    st.floats(0, 1),
    st.integers(0),
)
@settings(deadline=None, max_examples=400)
def test_sets_at_maximum_allowed_difference_share_part_key(
    overlap, threshold, split, seed
):
    threshold = Fraction(threshold)
    diff_size = int(overlap / threshold) - overlap
    tokens = np.random.default_rng(seed).integers(
        2**64, size=overlap + diff_size, dtype=np.uint64
    )
    num_left_only = round(split * diff_size)
    left = np.sort(tokens[: num_left_only + overlap])
    right = np.sort(tokens[num_left_only:])
    assert not diff_size or set(compute_part_keys(left, threshold)) & set(
        compute_part_keys(right, threshold)
    )


def count_compared_node_pairs(monkeypatch, sets):
    comparison_counts = []
    original_bounds = signature_tree._bounds

    def bounds_spy(left, right, i, j, threshold):
        comparison_counts.append(len(i))
        return original_bounds(left, right, i, j, threshold)

    monkeypatch.setattr(signature_tree, "_bounds", bounds_spy)
    bitmaps = signature_tree.build_token_bitmaps(pa.array(sets))
    seen_masks = np.zeros((len(sets), 1), np.uint64)
    order = signature_tree.compute_leaf_order(bitmaps, seen_masks)
    tree = signature_tree.build_leaf_level(
        bitmaps[order], seen_masks, np.array(list(map(len, sets)))[order]
    )
    return signature_tree.find_similar_pairs(tree, tree, Fraction(9, 10)).sum(), sum(
        comparison_counts
    )


def test_traversal_prunes_sets_that_share_only_boilerplate(monkeypatch):
    sets = [
        [*range(50), *range(100 * pair, 100 * pair + 50)] for pair in range(1, 257)
    ] * 2
    num_links, num_comparisons = count_compared_node_pairs(monkeypatch, sets)
    assert num_links == 256
    assert num_comparisons < 512 * 511 / 2 / 50


def test_traversal_accepts_tree_of_near_duplicates_at_root(monkeypatch):
    sets = [[*range(100), 1000 + i] for i in range(500)]
    assert count_compared_node_pairs(monkeypatch, sets) == (500 * 499 / 2, 1)
