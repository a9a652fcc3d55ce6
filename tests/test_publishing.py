"""Tests for the downstream tables published or refreshed from the star schema."""

from unittest.mock import patch

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tallymart.audits.star import audit_findings
from tallymart.plans.dashboard import (
    GRAINS,
    MEASURES,
    flatten_star,
    refresh_dashboard,
    refresh_sliced_dashboard,
)
from tallymart.plans.facts import load_fact_incremental, merge_sale_corrections
from tallymart.plans.publishing import (
    enrich_locations,
    find_invalid_sales,
    publish_sales,
)
from tallymart.plans.star import build_star, load_star_incremental
from tallymart.plans.summary import (
    refresh_monthly_summary,
    summarise_months,
    update_summary,
)
from tallymart.reports.overview import kpi_cards
from tallymart.reports.slicers import Slicers
from tallymart.schemas import SCHEMAS
from tallymart.sources.scratch import materialize
from tallymart.sources.warehouse import Warehouse
from tests.awkward import SELECTIONS
from tests.support import (
    assert_crosschecks,
    date_row,
    fact_sale,
    snapshot_files,
    make_df,
    get_physical_plan,
    raw_sale,
    rows_of,
    stopping_at,
    write_warehouse,
)

DIMENSIONS = {
    "dim_customers": [("C1",), ("Unknown",)],
    "dim_products": [("P1",), ("P2",)],
    "dim_salesperson": [("S1",)],
    "dim_dates": [date_row(1, "2023-05-01"), date_row(2, "2023-06-01")],
}


def test_publish_quarantines_invalid_sales_and_excludes_anonymous_sales(
    spark, tmp_path, output
):
    facts = [
        fact_sale("sound"),
        fact_sale("nulls", customer_id=None, salesperson_id=None, date_id=None),
        fact_sale("anonymous", customer_id="Unknown"),
        fact_sale("twice"),
        fact_sale("twice", product_id="P2", customer_id="Unknown"),
        fact_sale("orphan", customer_id="c1", date_id=9),
    ]
    warehouse_dir = write_warehouse(tmp_path / "star", fact_sales=facts, **DIMENSIONS)
    for _ in range(2):
        published_df = publish_sales(spark, warehouse_dir, output.root)
        assert rows_of(published_df, "order_id") == [("nulls",), ("sound",)]
        assert rows_of(output["sales_quarantine"], "order_id", "broken_rules") == [
            ("orphan", "foreign_key:customer_id,foreign_key:date_id"),
            ("twice", "unique:order_id"),
            ("twice", "unique:order_id"),
        ]


def test_sales_with_incomplete_location_are_reported(spark, tmp_path, output):
    facts = [
        fact_sale(f"O{n}", customer_id=key)
        for n, key in enumerate(["C0", "C1", "C2", None])
    ]
    locations = [
        (0, "C0", "", "b", "c", "d"),
        (1, "C1", "a", None, "c", "d"),
        (2, None, *"abcd"),
    ]
    warehouse_dir = write_warehouse(
        tmp_path / "star", fact_sales=facts, dim_locations=locations
    )
    enrich_locations(spark, warehouse_dir, output.root)
    assert output["sales_located"].count() == 4
    assert rows_of(output["sales_unlocated"], "order_id") == [("O1",), ("O2",), ("O3",)]


def test_dashboard_tables_reconcile_and_are_overwritten_on_refresh(
    spark, awkward_dir, tmp_path, output
):
    refresh_dashboard(spark, awkward_dir, output.root)
    total = output["report_total"].select("revenue", "profit").first()
    for grain, columns in GRAINS.items():
        report_df = output[f"report_{grain}"]
        assert report_df.columns == ["grain", *columns, *MEASURES]
        assert report_df.agg(F.sum("revenue"), F.sum("profit")).first() == total

    single_sale_dir = write_warehouse(
        tmp_path / "star", fact_sales=[fact_sale("O1")], **DIMENSIONS
    )
    refresh_dashboard(spark, single_sale_dir, output.root)
    assert [output[f"report_{grain}"].count() for grain in GRAINS] == [1] * len(GRAINS)


def test_summary_refresh_rewrites_only_changed_months(spark, tmp_path, output):
    warehouse_dir = write_warehouse(
        tmp_path / "star",
        fact_sales=[
            fact_sale("O1"),
            fact_sale("O2", date_id=2),
            fact_sale("O3", date_id=None),
        ],
        raw_sales=[
            raw_sale("O1", product_id="P2", order_date="20-05-2023"),
            raw_sale("O2", order_date="02-06-2023"),
            raw_sale("O4"),
        ],
        **DIMENSIONS,
    )
    assert refresh_monthly_summary(spark, warehouse_dir, output.root).count() == 4
    rewritten_df = output.table("monthly_summary").read_labelled(
        "summary", SCHEMAS["monthly_summary"]
    )
    assert rows_of(rewritten_df) == [
        (2023, 5, 2, 1, 1, 40, 36),
        (2024, 1, 1, 1, 1, 20, 18),
    ]

    output_snapshot = snapshot_files(output.root)
    refresh_monthly_summary(spark, warehouse_dir, output.root)
    assert snapshot_files(output.root) == output_snapshot
    rerun_df = refresh_monthly_summary(
        spark, warehouse_dir, output.root, run_id="again"
    )
    assert_crosschecks(rerun_df, warehouse_dir, "refresh_monthly_summary")


def test_new_date_id_moves_orphan_sale_out_of_null_month(spark, tmp_path):
    facts = [fact_sale("O1", date_id=3)]
    sales = [raw_sale(None)]
    warehouse_dir = write_warehouse(
        tmp_path, fact_sales=facts, raw_sales=sales, **DIMENSIONS
    )
    assert rows_of(refresh_monthly_summary(spark, warehouse_dir)) == [
        (2024, 1, 1, 0, 1, 20, 18)
    ]


def test_summary_refresh_resumes_when_interrupted_after_fact_load(
    spark, awkward_dir, output
):
    with stopping_at("monthly_summary", label="summary"):
        refresh_monthly_summary(spark, awkward_dir, output.root)
    summary_df = refresh_monthly_summary(spark, awkward_dir, output.root)
    assert_crosschecks(summary_df, awkward_dir, "refresh_monthly_summary")


def test_summary_reflects_fact_changes_from_other_jobs(spark, tmp_path, output):
    def write_extract(name, *sales):
        return write_warehouse(tmp_path / name, raw_sales=sales)

    def verify_and_collect_metrics(summary_df):
        assert rows_of(summary_df.drop("added_count")) == rows_of(
            summarise_months(output)
        )
        return rows_of(summary_df, "month", "sale_count", "added_count", "revenue")

    march_dates = {"order_date": "01-03-2024", "delivery_date": "02-03-2024"}
    refresh_monthly_summary(spark, write_extract("a", raw_sale("O1")), output.root)
    second_extract_dir = write_extract("b", raw_sale("O2"))
    load_fact_incremental(spark, second_extract_dir, output.root)
    assert verify_and_collect_metrics(
        refresh_monthly_summary(spark, second_extract_dir, output.root)
    ) == [(1, 2, 2, 40)]

    load_star_incremental(
        spark, write_extract("c", raw_sale("O3", **march_dates)), output.root
    )
    merge_sale_corrections(
        spark, write_extract("d", raw_sale("O1", total_price="5")), output.root
    )
    assert verify_and_collect_metrics(update_summary(output)) == [
        (1, 2, 2, 25),
        (3, 1, 1, 20),
    ]

    build_star(
        spark,
        write_extract("e", raw_sale("O4", total_price="7", **march_dates)),
        output.root,
    )
    assert verify_and_collect_metrics(update_summary(output)) == [(3, 1, 1, 7)]


def test_summary_refresh_scans_only_date_ids_of_affected_months(spark, tmp_path):
    facts = [fact_sale("O1"), fact_sale("O2", date_id=2), fact_sale("O3", date_id=None)]
    warehouse = Warehouse(
        spark, write_warehouse(tmp_path, fact_sales=facts, **DIMENSIONS)
    )
    update_summary(warehouse)
    warehouse.table("fact_sales").append(
        make_df(spark, "fact_sales", [fact_sale("O4", date_id=2)])
    )
    original_write = DataFrameWriter.parquet
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=original_write
    ) as write_spy:
        summary_df = update_summary(warehouse)
    assert rows_of(summary_df, "month", "sale_count") == [(None, 1), (5, 1), (6, 2)]
    plan_lines = "".join(
        get_physical_plan(call.args[0]._df) for call in write_spy.call_args_list
    ).splitlines()
    (fact_scan,) = [
        line for line in plan_lines if "FileScan" in line and "total_price" in line
    ]
    assert "EqualTo(date_id,2)" in fact_scan


def test_sliced_dashboard_matches_single_selection_dashboard_and_kpi_cards(
    spark, awkward_dir, output
):
    all_selections_df = refresh_sliced_dashboard(spark, awkward_dir, output.root)
    assert output["sliced_report_total"].count() == len(SELECTIONS)
    order_counts = dict(
        rows_of(
            all_selections_df.filter("grain = 'total'"), "selection_id", "order_count"
        )
    )
    selection_id, *slicer_values = min(
        SELECTIONS, key=lambda selection: order_counts[selection[0]] or float("inf")
    )
    selection_df = refresh_dashboard(
        spark, awkward_dir, slicers=Slicers(*slicer_values)
    )
    assert rows_of(selection_df) == rows_of(
        all_selections_df.filter(f"selection_id = {selection_id}"),
        *selection_df.columns,
    )
    kpi_columns = "order_count", "revenue", "net_revenue"
    cards_df = kpi_cards(spark, awkward_dir, Slicers(*slicer_values))
    assert rows_of(selection_df.filter("grain = 'total'"), *kpi_columns) == rows_of(
        cards_df, *kpi_columns
    )


def test_reports_can_read_published_sales_when_flattened_table_exists(spark, tmp_path):
    facts = [fact_sale("O1"), fact_sale("O2", customer_id="Unknown")]
    warehouse_dir = write_warehouse(tmp_path, fact_sales=facts, **DIMENSIONS)
    flatten_star(spark, warehouse_dir, warehouse_dir)
    publish_sales(spark, warehouse_dir, warehouse_dir)
    assert rows_of(kpi_cards(spark, warehouse_dir), "revenue") == [(40,)]
    assert rows_of(
        kpi_cards(spark, warehouse_dir, Slicers(published=True)), "revenue"
    ) == [(20,)]
    dashboard_df = refresh_dashboard(
        spark, warehouse_dir, slicers=Slicers(published=True)
    )
    assert rows_of(dashboard_df, "revenue") == [(20,)] * len(GRAINS)


def test_audit_findings_match_quarantined_sales(spark, awkward_dir, output):
    warehouse = Warehouse(spark, awkward_dir)
    publish_sales(spark, awkward_dir, output.root)
    invalid_df = find_invalid_sales(
        warehouse["fact_sales"], materialize(audit_findings(warehouse))
    )
    assert rows_of(invalid_df) == rows_of(output["sales_quarantine"])
