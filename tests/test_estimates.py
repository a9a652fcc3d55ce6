"""Tests that sketch-based reports match exact results within their documented error bounds."""

import datetime
import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, pmod, when, xxhash64

from tallymart.audits.keys import approx_heavy_keys
from tallymart.crosscheck import crosscheck_sql
from tallymart.operators.shaping import coerce_schema
from tallymart.reports import estimates
from tallymart.schemas import FACT_SALES, ID_COLUMNS, RAW_SALES
from tallymart.sources.warehouse import Warehouse
from tests.support import date_row, query, rows_of, settings, write_warehouse


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    """Write a multi-file dataset with a date gap and more IDs than any sketch counts exactly."""
    start_date = datetime.date(2021, 1, 1)
    date_rows = [
        date_row(n, start_date + datetime.timedelta(n * 3 + 400 * (n > 150)))
        for n in range(200)
    ]
    warehouse_dir = write_warehouse(
        tmp_path_factory.mktemp("crowded"), dim_dates=date_rows
    )
    row_id = col("id")
    sales_df = spark.range(120_000, numPartitions=6).select(
        when(row_id % 199 > 0, row_id).otherwise(-1).alias("order_id"),
        pmod(xxhash64(row_id), 60_000).alias("customer_id"),
        when(row_id < 601, -1)
        .when(row_id < 900, -2)
        .otherwise(row_id)
        .alias("product_id"),
        (row_id % 200).alias("date_id"),
        (pmod(xxhash64(row_id, row_id), 1_000) ** 2 / 100).alias("total_price"),
    )
    for name, schema in {"fact_sales": FACT_SALES, "raw_sales": RAW_SALES}.items():
        coerce_schema(sales_df, schema).write.parquet(
            f"{warehouse_dir}/{name}.parquet", mode="overwrite"
        )
    return warehouse_dir


@pytest.fixture(params=["sample_dir", "awkward_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_within_tolerance(estimate, exact, rel_tol, abs_tol):
    return abs(estimate - exact) <= max(rel_tol * exact, abs_tol)


def test_distinct_cube_is_within_error_bounds(spark, data_dir):
    exact_sql = f"""
        SELECT grouping(year, category, state, region), year, category, state, region,
            count(*), count(DISTINCT order_id), count(DISTINCT customer_id)
        FROM ({crosscheck_sql("sales_view")})
        GROUP BY CUBE (year, category, state, region)"""
    approx_rows = rows_of(estimates.approx_distinct_cube(spark, data_dir))
    exact_rows = rows_of(query(data_dir, exact_sql))
    assert [row[:6] for row in approx_rows] == [row[:6] for row in exact_rows]
    for column in (6, 7):
        pairs = [
            (approx[column], exact[column])
            for approx, exact in zip(approx_rows, exact_rows)
        ]
        assert all(is_within_tolerance(*pair, 0.15, 4) for pair in pairs)
        assert sum(is_within_tolerance(*pair, 0.05, 2) for pair in pairs) >= 0.95 * len(
            pairs
        )


def test_active_customer_counts_are_within_error_bounds(spark, data_dir):
    exact_sql = f"""
        WITH sales AS ({crosscheck_sql("purchase_history")})
        SELECT today, sale_count,
            count(DISTINCT customer_id) FILTER (order_date > today - 30),
            count(DISTINCT customer_id)
        FROM (SELECT order_date AS today, count(*) AS sale_count FROM sales GROUP BY ALL)
        JOIN sales ON order_date BETWEEN today - 364 AND today
        GROUP BY ALL"""
    approx_rows = rows_of(estimates.approx_active_customers(spark, data_dir))
    exact_rows = rows_of(query(data_dir, exact_sql))
    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
    for approx, exact in zip(approx_rows, exact_rows):
        for column in (2, 3):
            sketch_is_full = exact[column] > 2**estimates.THETA_SIZE_LOG2
            assert is_within_tolerance(
                approx[column], exact[column], 0.08 if sketch_is_full else 0, 0
            )


def test_duplicate_sales_do_not_change_active_customer_estimates(
    spark, crowded_dir, output
):
    source = Warehouse(spark, crowded_dir)
    output.start_from(source, "fact_sales", "dim_dates")
    output.table("fact_sales").append(
        source["fact_sales"].orderBy("total_price").limit(50_000)
    )
    baseline_df, with_duplicates_df = (
        estimates.approx_active_customers(spark, w.root) for w in (source, output)
    )
    assert rows_of(baseline_df.drop("sale_count")) == rows_of(
        with_duplicates_df.drop("sale_count")
    )


def test_order_value_quantiles_are_within_error_bounds(spark, data_dir):
    exact_sql = f"""
        SELECT year, region, list(value ORDER BY value)
        FROM (
            SELECT year, region, sum(net_revenue) AS value
            FROM ({crosscheck_sql("sales_view")})
            WHERE total_price IS NOT NULL
            GROUP BY year, region, order_id)
        GROUP BY ALL"""
    approx_rows = rows_of(estimates.approx_order_value_quantiles(spark, data_dir))
    for approx, (*group_key, values) in zip(
        approx_rows, rows_of(query(data_dir, exact_sql)), strict=True
    ):
        order_count = len(values)
        assert approx[:3] == (*group_key, order_count)
        assert approx[3] <= approx[4] <= approx[5]
        for estimate, quantile in zip(approx[3:], (0.5, 0.9, 0.99)):
            min_rank = max(math.floor((quantile - 0.005) * order_count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * order_count) + 1, order_count)
            assert (
                float(values[min_rank - 1]) <= estimate <= float(values[max_rank - 1])
            )


@pytest.mark.usefixtures("as_if_large")
def test_heavy_hitters_are_within_error_bounds(spark, data_dir):
    raw_sales = query(data_dir, "FROM raw_sales")
    exact_counts = Counter(
        (column, key.as_py())
        for column in ID_COLUMNS
        for key in raw_sales[column].drop_null()
    )
    with settings(spark, {"spark.sql.files.openCostInBytes": "128m"}):
        approx_rows = rows_of(approx_heavy_keys(spark, data_dir))
    heavy_hitters = {
        key for key, count in exact_counts.items() if count >= 0.005 * len(raw_sales)
    }
    assert heavy_hitters
    assert heavy_hitters <= {row[:2] for row in approx_rows}
    for column, key, estimate, total in approx_rows:
        assert total == len(raw_sales)
        assert exact_counts[column, key] >= 0.0025 * total
        assert abs(estimate - exact_counts[column, key]) <= 0.0025 * total
