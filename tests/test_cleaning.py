"""Tests for staging and cleaning invariants that hold for any extract."""

from collections import Counter

import pytest
from pyspark.sql.functions import desc

from tallymart.audits.keys import rank_duplicate_orders
from tallymart.operators.repairs import normalize_text
from tallymart.plans.cleaning import (
    LABEL_COLUMNS,
    clean,
    clean_sales,
    clean_sales_purge,
    stage_raw_sales,
)
from tallymart.plans.star import build_star
from tallymart.schemas import CLEAN_SALES, STAGED_SALES
from tallymart.sources.warehouse import Warehouse
from tests.support import get_physical_plan, raw_sale, rows_of, write_warehouse


@pytest.fixture(scope="module")
def raw(spark, awkward_dir):
    return Warehouse(spark, awkward_dir)["raw_sales"]


def test_clean_ignores_row_order_and_load_timestamps(raw):
    shuffled_df = (
        raw.repartition(5).sortWithinPartitions(desc("discount")).drop("loaded_at")
    )
    assert rows_of(clean(shuffled_df)) == rows_of(clean(raw))


def test_clean_is_idempotent(raw):
    assert rows_of(clean(clean(raw))) == rows_of(clean(raw))


@pytest.mark.parametrize("column", CLEAN_SALES.names[1:])
def test_column_projection_preserves_rows(raw, column):
    assert rows_of(clean(raw, ["order_id", column])) == rows_of(
        clean(raw), "order_id", column
    )


def test_unused_columns_are_pruned(raw):
    plan = get_physical_plan(clean(raw, ["order_date"]))
    assert "customer_name" not in plan
    assert plan.count("Exchange") == 1


def test_purge_also_drops_top_ranked_row_of_each_duplicate_order(
    spark, raw, awkward_dir
):
    top_ranked_df = (
        rank_duplicate_orders(spark, awkward_dir).filter("row_num = 1").drop("row_num")
    )
    remaining_rows = Counter(rows_of(clean(raw, duplicates="purge")))
    dropped_rows = Counter(rows_of(normalize_text(top_ranked_df, LABEL_COLUMNS)))
    assert dropped_rows
    assert remaining_rows + dropped_rows == Counter(rows_of(clean(raw)))


def test_ignore_case_merges_key_variants(spark, tmp_path, output):
    sales = [
        raw_sale("O1"),
        raw_sale("o1 "),
        raw_sale(" O1", customer_id="c1", product_id="p1 "),
        raw_sale("O2", customer_id="UNKNOWN", salesperson_id=None),
    ]
    data_dir = write_warehouse(tmp_path / "extract", raw_sales=sales)
    assert clean_sales(spark, data_dir).count() == 4
    assert clean_sales(spark, data_dir, ignore_case=True).count() == 3
    assert clean_sales_purge(spark, data_dir, ignore_case=True).count() == 2
    build_star(spark, data_dir, output.root, ignore_case=True)
    assert rows_of(output["dim_customers"], "customer_id") == [("C1",), ("Unknown",)]
    assert rows_of(output["dim_products"], "product_id") == [("P1",)]


def test_rejects_unknown_deduplication_strategy(raw):
    with pytest.raises(ValueError, match="keep_last"):
        clean(raw, duplicates="keep_last")


def test_backup_is_unaffected_by_staging_overwrite(spark, raw, awkward_dir, output):
    stage_raw_sales(spark, awkward_dir, output.root)
    staging_table = output.table("sales_staging")
    assert staging_table.read_as_stored().schema == STAGED_SALES
    staging_table.replace(staging_table.read().limit(1))
    assert output["sales_staging_backup"].count() == raw.count()


def test_strict_staging_fails_without_creating_table(spark, awkward_dir, output):
    with pytest.raises(Exception, match="unreadable (order|delivery)_date"):
        stage_raw_sales(spark, awkward_dir, output.root, strict=True)
    assert not output.table("sales_staging").exists()
