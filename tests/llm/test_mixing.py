"""Test that Poisson resampling reaches the target weights and shuffles deterministically."""

import math
import re
from collections import Counter
from itertools import accumulate, count, pairwise

import pytest
from pyspark.sql.functions import col, lit, when

from tallymart.llm.mixing import mix_sources, poisson_quantile, compute_source_rates
from tallymart.llm.queries import mixed_sources
from tests.llm.support import with_conflicting_columns
from tests.support import make_df, get_physical_plan, rows_of

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def test_poisson_quantile_matches_naive_cdf_inversion(spark):
    def reference_quantile(mean, uniform):
        pmf = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count()
        )
        return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > uniform)

    means = (0.0, 0.01, 1.0, 7.5, 900.0, 20_000.0)
    uniforms = (1e-9, 0.3, 0.5, 0.9999)
    cases = [(mean, uniform) for mean in means for uniform in uniforms]
    df = make_df(spark, "mean double, uniform double", cases)
    df = df.withColumn("drawn", poisson_quantile(col("mean"), col("uniform")))
    assert [row.drawn for row in df.collect()] == [
        m and reference_quantile(m, u) for m, u in cases
    ]


def test_source_rates_match_hand_computed_values(spark):
    rows = [
        (1, "x" * 900, "web"),
        (2, "x" * 100, None),
        (3, None, "void"),
        (4, "", "void"),
    ]
    docs = make_df(spark, DOCUMENTS_SCHEMA, rows)
    default_rates = [
        (None, 100, 0.25, 2.5),
        ("void", 0, 0, 0),
        ("web", 900, 0.75, 750 / 900),
    ]
    assert rows_of(compute_source_rates(docs)) == default_rates
    custom_rates = compute_source_rates(
        docs, {None: 1, "void": 5, "absent": 5}, epochs=2
    )
    assert rows_of(custom_rates) == [
        (None, 100, 1, 20),
        ("void", 0, 0, 0),
        ("web", 900, 0, 0),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_skewed_sources_reach_target_weights_in_deterministic_order(spark):
    source = when(col("id") < 2, "tiny").when(col("id") % 10 > 0, "hot").alias("source")
    docs = spark.range(20_000).select(
        col("id").alias("doc_id"), lit("x").alias("text"), source
    )
    weights = {"hot": 0.3, None: 0.5, "tiny": 0.2}
    mixed = mix_sources(docs, weights).toArrow()
    shares = {
        name: n / 20_000 for name, n in Counter(mixed["source"].to_pylist()).items()
    }
    assert shares == pytest.approx(weights, abs=0.015)
    assert all(a <= b for a, b in pairwise(mixed["shuffle_key"].to_pylist()))
    counts = dict(rows_of(mixed, "doc_id", "n_copies"))
    expected = [
        (doc_id, copy_no) for doc_id, n in counts.items() for copy_no in range(1, n + 1)
    ]
    assert rows_of(mixed, "doc_id", "copy_no") == expected
    assert mix_sources(docs.repartition(3), weights).toArrow() == mixed
    assert mix_sources(docs, weights, seed=1).toArrow() != mixed


def test_preserves_edge_case_rows_and_overwrites_conflicting_output_columns(spark):
    rows = [
        (1, "same", "a"),
        (1, "same", "a"),
        (None, None, "a"),
        (None, "x" * 200_000, "a"),
    ]
    docs = with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows), "rate")
    mixed = mix_sources(docs, epochs=20).toArrow()
    assert set(rows_of(mixed, "doc_id", "text", "source")) == set(rows)
    assert set(rows_of(mixed, "rate", "row", "group", "odd.name")) == {
        (20, "mine", "mine", "mine")
    }
    assert rows_of(mixed, "doc_id", "copy_no").count((1, 1)) == 2


def test_empty_input_returns_empty_mix(spark):
    assert mix_sources(make_df(spark, DOCUMENTS_SCHEMA, [])).collect() == []


def test_sample_mix_avoids_python_udfs_and_preserves_texts(
    spark, sample_dir, sample_texts
):
    mixed = mixed_sources(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(mixed))
    mixed_rows = rows_of(mixed, "doc_id", "text")
    assert set(mixed_rows) < set(sample_texts.items())
    assert len(mixed_rows) == pytest.approx(len(sample_texts), rel=0.1)
