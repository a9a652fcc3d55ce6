"""Tests for deduplication, ranking, row numbering and running totals."""

from functools import partial

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    row_number,
    spark_partition_id,
    when,
    zeroifnull,
)

from tallymart.functions.rows import nulls_last
from tallymart.operators import ranking, sequences
from tallymart.sources.scratch import materialize
from tests.support import make_df, get_physical_plan, rows_of, settings


@pytest.fixture
def repeats(spark):
    rows = [
        ("a", None),
        ("a", 2),
        ("a", 3),
        ("b", 1),
        ("b", 1),
        ("c", 5),
        (None, 1),
        (None, 1),
    ]
    return make_df(spark, "key string, value int", rows).repartition(3)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where half the rows share one hot key, mostly as exact duplicates."""
    row_id = col("id")
    return spark.range(24_000, numPartitions=16).select(
        when(row_id % 2 == 0, 50).when(row_id % 7 > 0, row_id % 101).alias("key"),
        when((row_id % 2 == 0) & (row_id % 3 > 0), 0).otherwise(row_id).alias("value"),
    )


def test_dedupe_keep_first_preserves_null_keys(repeats):
    deduped_df = ranking.dedupe_keep_first(repeats, ["key"], nulls_last(["value"]))
    assert rows_of(deduped_df) == [(None, 1), (None, 1), ("a", 2), ("b", 1), ("c", 5)]


def test_purge_duplicated_also_removes_exact_duplicates(repeats):
    assert rows_of(ranking.purge_duplicated(repeats, ["key"])) == [
        (None, 1),
        (None, 1),
        ("c", 5),
    ]


def test_latest_non_null_value_can_predate_latest_row(spark):
    rows = [("a", 3, None), ("a", 2, 9), ("a", 2, 8), ("a", None, 1), (None, 4, 4)]
    prices = make_df(spark, "key string, time int, price int", rows)
    assert rows_of(ranking.get_latest_per_key(prices, "key", "time")) == [
        ("a", 3, None)
    ]
    assert rows_of(ranking.get_latest_non_null(prices, "key", "price", "time")) == [
        ("a", 8, 2)
    ]


def test_rank_top_bottom_breaks_ties_by_smallest_key(spark):
    scores = make_df(
        spark, "key string, score int", [("b", 5), ("a", 5), ("c", 1), ("d", None)]
    )
    assert rows_of(ranking.rank_top_bottom(scores, "score", "key", 2)) == [
        ("bottom", 1, "c", 1),
        ("bottom", 2, "a", 5),
        ("top", 1, "a", 5),
        ("top", 2, "b", 5),
    ]


def test_dedupe_from_files_scans_once_and_preserves_null_keys(repeats):
    stored_df = materialize(repeats.union(repeats.filter("key is null")).coalesce(2))
    keep_first = partial(ranking.dedupe_keep_first, order=nulls_last(["value"]))
    for dedupe in keep_first, ranking.purge_duplicated:
        deduped_df = dedupe(stored_df, ["key"], from_files=True)
        assert get_physical_plan(deduped_df).count("FileScan") == 1
        assert rows_of(deduped_df) == rows_of(dedupe(stored_df, ["key"]))
        assert rows_of(deduped_df).count((None, 1)) == 4


def test_preview_supports_ordering(repeats):
    assert ranking.preview(repeats, 100).count() == 8
    assert rows_of(ranking.preview(repeats, 1, [desc("value")])) == [("c", 5)]


@pytest.mark.parametrize(
    "choose",
    [
        lambda df: ranking.dedupe_keep_first(df, ["key"], [asc("value")]),
        lambda df: ranking.dedupe_keep_first(
            df, ["key"], [asc("value")], from_files=True
        ),
        lambda df: ranking.purge_duplicated(df, ["key"]),
        lambda df: ranking.purge_duplicated(df, ["key"], from_files=True),
        lambda df: ranking.get_latest_per_key(df, "key", "value"),
        lambda df: ranking.rank_top_bottom(df, "value", "key", 10),
    ],
)
def test_window_group_limit_runs_before_single_shuffle(skewed, choose):
    _, before_shuffle = get_physical_plan(choose(skewed)).split(
        "Exchange hashpartitioning"
    )
    assert "WindowGroupLimit" in before_shuffle


def test_rank_within_key_matches_row_number_window(skewed):
    ranked_df = sequences.rank_within_key(skewed, ["key"], [desc("value")], "number")
    window_expr = row_number().over(Window.partitionBy("key").orderBy(desc("value")))
    assert rows_of(ranked_df) == rows_of(skewed.withColumn("number", window_expr))


def test_rank_within_key_distributes_skewed_duplicates(skewed):
    ranked_df = sequences.rank_within_key(skewed, ["key"], ["value"], "number")
    partition_counts = (
        ranked_df.filter("number > 0").groupBy(spark_partition_id()).count()
    )
    assert partition_counts.agg(F.max("count")).first()[0] < 24_000 / 5


def test_rank_within_key_distributes_duplicates_from_single_partition(spark):
    duplicates = spark.range(24_000, numPartitions=1).selectExpr(
        "'a' as key", "0 as value"
    )
    ranked_df = sequences.rank_within_key(duplicates, ["key"], ["value"], "number")
    partition_counts = (
        ranked_df.filter("number > 0").groupBy(spark_partition_id()).count()
    )
    assert partition_counts.agg(F.max("count")).first()[0] < 24_000 / 5
    assert rows_of(ranked_df, "number") == list(zip(range(1, 24_001)))


def test_global_running_totals_skip_nulls(spark):
    amount = when(col("id") % 500 < 100, col("id") - 50)
    df = spark.range(1_000, numPartitions=4).withColumn("amount", amount)
    totals = sequences.add_running_totals(df, [desc("id")], {"total": col("amount")})
    expected_total = 0
    for _, amount, running_total in reversed(rows_of(totals)):
        expected_total += amount or 0
        assert running_total == expected_total


@pytest.mark.usefixtures("as_if_large")
def test_running_totals_carry_across_all_null_partitions(spark):
    amount = when(col("id") % 500 < 100, col("id") - 50)
    df = spark.range(1_000, numPartitions=4).withColumn("amount", amount)
    totals = sequences.add_running_totals(df, [desc("id")], {"total": col("amount")})
    window_expr = zeroifnull(F.sum("amount").over(Window.orderBy(desc("id"))))
    assert len(totals.inputFiles()) == 8
    assert rows_of(totals) == rows_of(df.withColumn("total", window_expr))


def test_small_surrogate_key_batch_writes_one_file_despite_many_shuffle_partitions(
    spark,
):
    with settings(spark, {"spark.sql.shuffle.partitions": "500"}):
        keyed_df = sequences.assign_surrogate_keys(
            spark.range(2_000), [desc("id")], "key"
        )
        assert len(materialize(keyed_df).inputFiles()) == 1
    assert rows_of(keyed_df) == [(row_id, 2_000 - row_id) for row_id in range(2_000)]


@pytest.mark.parametrize(("stored_ids", "first"), [([], 1), ([3, 40], 41), ([-5], -4)])
def test_surrogate_keys_start_after_max_existing_key(spark, stored_ids, first):
    names = make_df(spark, "name string", zip("cab")).repartition(3)
    existing_df = make_df(spark, "id bigint", zip(stored_ids))
    keyed_df = sequences.assign_surrogate_keys(names, ["name"], "id", existing_df)
    assert rows_of(keyed_df) == [("a", first), ("b", first + 1), ("c", first + 2)]


def test_rank_descending_leaves_gaps_after_ties_and_ranks_nulls_last(spark):
    scores = make_df(
        spark, "key string, score int", zip("abcdef", [9, 5, 5, -1, None, None])
    )
    ranked_df = sequences.rank_descending(scores, "score", "rank")
    assert rows_of(ranked_df, "key", "rank") == list(zip("abcdef", [1, 2, 2, 4, 5, 5]))
