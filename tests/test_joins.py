"""Tests for broadcast and salted joins: result equivalence and hot key distribution."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from tallymart.operators import joins
from tallymart.operators.skew import (
    SALT_BUCKETS_PER_TASK,
    Lookup,
    join_lookups,
    fits_broadcast,
    find_hot_keys,
    get_shuffle_partitions,
)
from tallymart.sources.scratch import materialize
from tests.support import make_df, get_physical_plan, rows_of, settings


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with one hot key in a third of its rows and null keys in another third."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 7).when(row_id % 3 == 1, row_id % 5_000)
    return spark.range(90_000, numPartitions=16).select(key.alias("key"))


@pytest.fixture(scope="module")
def members(spark):
    return spark.range(1, 8_000).select((col("id") % 4_000).alias("key"), "id")


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_join_lookups_matches_plain_join(skewed, members, how):
    joined_df = join_lookups(skewed, Lookup(members, ["key"], how))
    assert rows_of(joined_df) == rows_of(skewed.join(members, "key", how))


@pytest.mark.usefixtures("as_if_large")
def test_salting_spreads_hot_and_null_keys_across_partitions(spark, skewed):
    def get_max_partition_share(df):
        partition_counts_df = df.groupBy(spark_partition_id()).count()
        return partition_counts_df.agg(F.max("count")).first()[0] / 90_000

    lookup_df = spark.range(5_000).select(col("id").alias("key"), "id")
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        assert get_max_partition_share(skewed.join(lookup_df, "key", "left")) > 0.33
        assert (
            get_max_partition_share(join_lookups(skewed, Lookup(lookup_df, ["key"])))
            < 0.12
        )


@pytest.mark.usefixtures("as_if_large")
def test_only_hot_keys_get_salt_buckets_proportional_to_frequency(skewed):
    buckets_by_key = dict(rows_of(*find_hot_keys(skewed, ["key"])))
    assert set(buckets_by_key) == {None, 7}
    assert buckets_by_key[7] == pytest.approx(
        SALT_BUCKETS_PER_TASK * get_shuffle_partitions(skewed) / 3, rel=0.2
    )


def test_lookup_is_broadcast_only_within_threshold(spark, skewed, members):
    for threshold, should_broadcast in {
        "10MB": True,
        "1g": True,
        "1k": False,
        "-1": False,
    }.items():
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            assert fits_broadcast(members) == should_broadcast
            assert (
                "SortMergeJoin"
                in get_physical_plan(join_lookups(skewed, Lookup(members, ["key"])))
            ) != should_broadcast


@pytest.mark.usefixtures("as_if_large")
def test_lookups_on_same_join_key_shuffle_input_once(skewed, members):
    other_df = members.filter("id > 5").withColumnRenamed("id", "other")
    joined_df = join_lookups(
        skewed, Lookup(members, ["key"]), Lookup(other_df, ["key"])
    )
    assert joined_df.columns == ["key", "id", "other"]
    assert get_physical_plan(joined_df).count("Exchange hashpartitioning") == 3


def test_rejects_join_type_that_would_duplicate_salted_rows(skewed, members):
    with pytest.raises(ValueError, match="full"):
        join_lookups(skewed, Lookup(members, ["key"], "full"))


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("one_to_one", [False, True])
def test_update_from_applies_null_values_and_flags_changes(spark, one_to_one):
    target_df = make_df(
        spark, "value int, key string", [(1, "a"), (None, "b"), (3, "c"), (4, None)]
    )
    source_df = make_df(
        spark, "key string, value int", [("a", None), ("b", None), (None, 9), ("z", 9)]
    )
    updated_df = joins.update_from(
        target_df, source_df, ["key"], ["value"], "changed", one_to_one
    )
    assert rows_of(updated_df) == [
        (None, "a", True),
        (None, "b", False),
        (3, "c", None),
        (4, None, None),
    ]


@pytest.mark.usefixtures("either_size")
def test_null_keys_match_nothing(spark):
    df = make_df(
        spark, "key string", [("a",), ("a",), ("b",), ("b",), (None,), (None,)]
    )
    lookup_df = make_df(spark, "key string", [("a",), ("a",), (None,)])
    assert rows_of(joins.filter_by_keys(df, lookup_df, ["key"])) == [("a",)] * 2
    assert (
        rows_of(joins.find_unmatched_rows(df, lookup_df, ["key"]))
        == [(None,)] * 2 + [("b",)] * 2
    )
    assert rows_of(joins.find_missing_keys(df, lookup_df, ["key"])) == [(None,), ("b",)]


@pytest.mark.parametrize(
    ("stored", "expected"), [(["a"], ["b"]), (["a", None], []), ([], [None, "a", "b"])]
)
def test_not_in_follows_three_valued_logic(spark, stored, expected):
    df = make_df(spark, "key string", [("a",), ("b",), ("b",), (None,)])
    lookup_df = make_df(spark, "key string", zip(stored))
    assert rows_of(joins.keys_not_in(df, lookup_df, "key")) == list(zip(expected))


def test_filter_new_rows_avoids_target_shuffle_for_small_source(spark):
    target_df = materialize(spark.range(200_000))
    source_df = materialize(spark.range(199_998, 200_002, numPartitions=1))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        new_df = joins.filter_new_rows(source_df, target_df, ["id"])
        assert "LeftSemi, BuildRight" in get_physical_plan(new_df)
        assert rows_of(new_df) == [(200_000,), (200_001,)]


def test_flag_unmatched_avoids_shuffle_for_large_lookup_with_few_orphans(spark):
    lookup_df = materialize(spark.range(200_000))
    df = materialize(spark.range(200_002).selectExpr("nullif(id, 5) as id"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        flagged_df = joins.flag_unmatched(df, {"id": lookup_df})
        assert "Exchange hashpartitioning" not in get_physical_plan(flagged_df)
        assert rows_of(flagged_df.filter("no_id"), "id") == [
            (None,),
            (200_000,),
            (200_001,),
        ]


def test_upsert_matches_null_keys(spark):
    target_df = make_df(spark, "key string, value int", [(None, 1), ("a", 2)])
    source_df = make_df(spark, "key string, value int", [(None, 3), ("b", 4)])
    assert rows_of(joins.upsert_rows(target_df, source_df, ["key"])) == [
        (None, 3),
        ("a", 2),
        ("b", 4),
    ]
