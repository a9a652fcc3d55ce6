"""Tests that reports use the flat sales table unless stale and match the star schema results."""

import shutil

import pytest
from tallymart.plans.dashboard import flatten_star
from tallymart.reports.overview import regional_sales, revenue_vs_profit
from tallymart.reports.slicers import Slicers
from tallymart.reports.view import current_flat_sales, sales_view
from tallymart.sources.warehouse import Warehouse
from tests.awkward import SELECTIONS
from tests.support import (
    fact_sale,
    snapshot_files,
    make_df,
    get_physical_plan,
    rows_of,
    write_warehouse,
)


@pytest.fixture(scope="module")
def flattened_dir(spark, awkward_dir, tmp_path_factory):
    data_dir = shutil.copytree(
        awkward_dir, str(tmp_path_factory.mktemp("flat") / "star")
    )
    flatten_star(spark, data_dir, data_dir)
    return data_dir


def test_slicers_select_same_rows_from_flat_table_and_star_schema(
    spark, awkward_dir, flattened_dir
):
    for _, *slicer_values in SELECTIONS:
        flat_df, joined_df = (
            sales_view(spark, d, Slicers(*slicer_values))
            for d in (flattened_dir, awkward_dir)
        )
        assert rows_of(flat_df) == rows_of(joined_df)


@pytest.mark.usefixtures("as_if_large")
def test_single_year_report_avoids_joins_and_prunes_partitions(spark, flattened_dir):
    plan = get_physical_plan(regional_sales(spark, flattened_dir, Slicers(year=[2022])))
    assert "Join" not in plan
    assert (
        "= 2022" in plan.partition("PartitionFilters")[2].partition("PushedFilters")[0]
    )


def test_flat_sales_are_materialized_once_and_ignored_when_stale(spark, tmp_path):
    data_dir = write_warehouse(
        tmp_path, fact_sales=[fact_sale("O1")], product_costs=[("P1", "5")]
    )
    warehouse = Warehouse(spark, data_dir)
    flatten_star(spark, data_dir, data_dir)
    files_before = snapshot_files(data_dir)
    flatten_star(spark, data_dir, data_dir)
    assert snapshot_files(data_dir) == files_before

    warehouse.table("product_costs").replace(
        make_df(spark, "product_costs", [("P1", "7")])
    )
    assert current_flat_sales(warehouse) is None
    assert dict(rows_of(revenue_vs_profit(spark, data_dir)))["profit"] == 4
    flatten_star(spark, data_dir, data_dir)
    assert rows_of(current_flat_sales(warehouse), "profit") == [(4,)]
