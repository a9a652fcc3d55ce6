"""Tests that exact job results match their DuckDB reference queries and that plans scale."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from tallymart.crosscheck import SQL_FILES
from tallymart.jobs import discover_jobs
from tests.support import EXPORT_FOLDER_JOBS, assert_crosschecks, get_physical_plan

JOBS = discover_jobs()
STATEMENT_BY_JOB = {name: name for name in JOBS if name in SQL_FILES}
STATEMENT_BY_JOB["stream_clean_sales"] = "clean_sales"
JOBS_WITHOUT_STATEMENT = sorted(set(JOBS) - set(STATEMENT_BY_JOB) - EXPORT_FOLDER_JOBS)

SLOW_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow"
)
# Matches unpartitioned windows, except the one that processes only a single row per slice.
GLOBAL_WINDOW_PATTERN = re.compile(
    r"Window \[.*\) AS [^]]*](, \[(?!_slice)[^]]* NULLS \w+])?$", re.M
)


def run_and_check_plans(spark, job_name, data_dir):
    """Run a job and check its result and write plans for slow operators and global windows."""
    original_write = DataFrameWriter.parquet
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=original_write
    ) as mock_write:
        result_df = JOBS[job_name](spark, data_dir)
    for df in [result_df, *(call.args[0]._df for call in mock_write.call_args_list)]:
        plan = get_physical_plan(df)
        assert not SLOW_OPERATOR_PATTERN.search(plan), plan
        assert not GLOBAL_WINDOW_PATTERN.search(plan), plan
    return result_df


@pytest.mark.parametrize(
    ("window", "is_global"),
    [("", True), ("order by id", True), ("partition by id % 2 order by id", False)],
)
def test_pattern_detects_unpartitioned_windows(spark, window, is_global):
    plan = get_physical_plan(
        spark.range(9).selectExpr(f"sum(id) over ({window}) as total")
    )
    assert bool(GLOBAL_WINDOW_PATTERN.search(plan)) == is_global


@pytest.mark.parametrize("name", STATEMENT_BY_JOB)
def test_matches_duckdb_on_sample_tables(spark, sample_dir, name):
    assert_crosschecks(
        JOBS[name](spark, sample_dir), sample_dir, STATEMENT_BY_JOB[name]
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", STATEMENT_BY_JOB)
def test_matches_duckdb_on_edge_cases_with_large_scale_plans(spark, awkward_dir, name):
    result_df = run_and_check_plans(spark, name, awkward_dir)
    assert_crosschecks(result_df, awkward_dir, STATEMENT_BY_JOB[name])


@pytest.mark.parametrize("name", STATEMENT_BY_JOB)
def test_matches_duckdb_on_empty_tables(spark, empty_dir, name):
    assert_crosschecks(JOBS[name](spark, empty_dir), empty_dir, STATEMENT_BY_JOB[name])


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", JOBS_WITHOUT_STATEMENT)
def test_estimates_and_models_return_rows_with_large_scale_plans(
    spark, awkward_dir, name
):
    assert run_and_check_plans(spark, name, awkward_dir).toArrow().num_rows > 0


@pytest.mark.parametrize("name", JOBS_WITHOUT_STATEMENT)
def test_estimates_and_models_return_no_rows_on_empty_tables(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []
