"""End-to-end tests of twelve sales, from extract to reports, with hand-calculated results."""

from decimal import Decimal

import pytest

from tallymart.audits.cleaning import cleaning_reconciliation
from tallymart.audits.star import orphan_foreign_keys
from tallymart.functions import measures as m
from tallymart.operators.ranking import get_latest_per_key
from tallymart.plans.cleaning import LABEL_COLUMNS, clean
from tallymart.plans.end_to_end import raw_to_report
from tallymart.plans.star import build_star
from tallymart.reports.overview import kpi_cards, revenue_vs_profit
from tallymart.reports.view import build_sales_view
from tallymart.sources.warehouse import Warehouse
from tests.support import (
    day,
    snapshot_files,
    raw_sale,
    rows_of,
    scans_for_writes,
    stopping_at,
    write_warehouse,
)

COLUMNS = (
    "order_id order_date delivery_date customer_id product_id salesperson_id "
    "order_quantity unit_price total_price discount"
).split()
# Synthetic data: each row covers a different data quality issue or tie.
SALES = [
    ("O1", "05-01-2023", "09-01-2023", "C1", "P1", "S1", 2, "10", "20", "0.10"),
    ("O2", "05-01-2023", "07-01-2023", "C2", "P2", "S1", 1, "50", "50", None),
    ("O3", "20-04-2023", "15-04-2023", "C1", "P1", "S2", 5, "12", "60", "-0.20"),
    ("O4", "01-07-2023", "03-07-2023", "C3", "P2", "S2", 2, "50", "100", "0"),
    ("O4", "02-07-2023", "03-07-2023", None, "P2", "S2", 2, "50", "100", "0"),
    ("O5", "31-02-2023", "03-03-2023", "C2", "P1", "S1", 1, "10", "10", "0"),
    ("O2", "10-10-2023", None, "C2", "P1", "S1", 1, "10", "10", "0"),
    ("O7", "03-04-2024", "06-04-2024", None, "P1", "S1", 3, None, "36", "0.50"),
    ("O8", "11-11-2024", "11-11-2024", "C4", None, "S2", 1, "5", "5", "0"),
    ("O9", "12-12-2024", "14-12-2024", "C4", "P2", None, 1, "55", "55", "0"),
    (None, "01-02-2024", "02-02-2024", "C5", "P2", "S1", 1, "52", "52", "0"),
    (None, "03-02-2024", "04-02-2024", "C5", "P2", "S1", 1, "52", "52", "0"),
]
EXPECTED_REPORT = [
    (None, None, 1, 55, 55, 25),
    ("S1", "Seller One", 3, 106, 86, 21),
    ("S2", "Seller One", 2, 160, 148, 53),
]


def write_extract(folder, sales=SALES):
    rows = [
        raw_sale(**dict(zip(COLUMNS, sale)), **dict.fromkeys(LABEL_COLUMNS, " toys "))
        for sale in sales
    ]
    return write_warehouse(
        folder, raw_sales=rows, product_costs=[("P1", "7"), ("P2", "30")]
    )


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    return Warehouse(spark, write_extract(tmp_path_factory.mktemp("extract")))


@pytest.fixture(scope="module")
def built(spark, source, tmp_path_factory):
    target = Warehouse(spark, str(tmp_path_factory.mktemp("built")))
    raw_to_report(spark, source.root, target.root)
    return target


def get_order_ids(sales_df):
    return [order_id for (order_id,) in rows_of(sales_df, "order_id")]


def test_cleaning_filters_and_repairs_sales(built):
    sales_df = built["sales_clean"]
    assert get_order_ids(sales_df) == [
        None,
        None,
        "O1",
        "O2",
        "O3",
        "O4",
        "O7",
        "O8",
        "O9",
    ]
    cleaned_rows = rows_of(
        sales_df, "order_id", "order_date", "customer_id", "discount"
    )
    assert cleaned_rows[3:7] == [
        ("O2", day("2023-01-05"), "C2", 0),
        ("O3", day("2023-04-15"), "C1", Decimal("0.2")),
        ("O4", day("2023-07-01"), "C3", 0),
        ("O7", day("2024-04-03"), "Unknown", Decimal("0.5")),
    ]
    assert set(rows_of(sales_df, *LABEL_COLUMNS)) == {("TOYS",) * 6}
    assert rows_of(built["sales_clean_backup"]) == rows_of(sales_df)
    assert rows_of(built["cleaning_counts"]) == [(12, 9)]


def test_purge_keeps_order_whose_duplicate_has_missing_date(source):
    purged_df = clean(source["raw_sales"], duplicates="purge")
    assert get_order_ids(purged_df) == [None, None, "O1", "O2", "O3", "O7", "O8", "O9"]
    latest_df = get_latest_per_key(purged_df, "customer_id", "order_date")
    assert get_order_ids(latest_df) == [None, "O2", "O3", "O7", "O9"]


def test_reconciliation_accounts_for_all_dropped_rows_and_amounts(spark, source):
    assert rows_of(cleaning_reconciliation(spark, source.root)) == [
        (1, "raw", 12, 550, 0, 0),
        (2, "dated", 10, 530, 2, 20),
        (3, "cleaned", 9, 430, 1, 100),
        (4, "keyed", 6, 321, 3, 109),
        (5, "known_customer", 5, 285, 1, 36),
    ]


def test_star_schema_tables_contain_expected_rows(built):
    assert get_order_ids(built["fact_sales"]) == ["O1", "O2", "O3", "O4", "O7", "O9"]
    assert get_order_ids(built["sales_published"]) == ["O1", "O2", "O3", "O4", "O9"]
    rejects = rows_of(built["sales_rejects"], "order_id", "reason")
    assert rejects == [
        (None, "no_order_id"),
        (None, "no_order_id"),
        ("O8", "no_product_id"),
    ]
    assert rows_of(built["dim_products"], "product_id", "unit_price") == [
        ("P1", 12),
        ("P2", 55),
    ]
    assert rows_of(built["dim_customers"])[-1] == (
        "Unknown",
        "Unknown Customer",
        None,
        None,
        None,
    )
    assert rows_of(built["dim_dates"], "date_id") == list(zip(range(1, 10)))


def test_date_key_resolves_correct_delivery_date_only_with_pair_matching(spark, source):
    def get_first_sale(**options):
        star_df = build_star(spark, source.root, **options)
        return rows_of(star_df, "order_id", "date_id", "delivery_date")[0]

    assert get_first_sale() == ("O1", 1, day("2023-01-07"))
    assert get_first_sale(date_match="pair") == ("O1", 2, day("2023-01-09"))


def test_audit_flags_only_sale_without_salesperson(spark, built):
    assert rows_of(orphan_foreign_keys(spark, built.root)) == [
        ("O9", "P2", "salesperson_id", None)
    ]
    assert rows_of(built["audit_findings"], "check_name", "order_id") == [
        ("orphan", "O9")
    ]
    assert set(rows_of(built["audit_schemas"], "conforms")) == {(True,)}


def test_reports_match_expected_totals(spark, built):
    assert rows_of(built["sales_by_salesperson"]) == EXPECTED_REPORT
    assert rows_of(kpi_cards(spark, built.root)) == [
        (6, 321, 289, 289 / 6, 100 * (32 / 321))
    ]
    totals = dict(rows_of(revenue_vs_profit(spark, built.root)))
    assert totals == {"revenue": 321, "net_revenue": 289, "profit": 99}


@pytest.mark.parametrize(("unit", "net"), [("percent", "320.68"), ("amount", "320.20")])
def test_net_revenue_respects_discount_unit(built, unit, net):
    assert build_sales_view(built, discount_unit=unit).agg(m.net_revenue()).first()[
        0
    ] == Decimal(net)


def test_extract_is_scanned_once_each_for_cleaning_and_counting(
    spark, awkward_dir, output
):
    with scans_for_writes(spark) as scan_counts:
        raw_to_report(spark, awkward_dir, output.root)
    assert scan_counts["raw_sales"] == 2
    raw_df = Warehouse(spark, awkward_dir)["raw_sales"]
    assert rows_of(output["sales_clean"]) == rows_of(clean(raw_df))


def test_interrupted_run_resumes_and_changed_input_starts_new_run(
    spark, tmp_path, output
):
    extract_dir = write_extract(tmp_path / "extract")
    for table_name in ("dim_products", "fact_sales", "sales_published"):
        with stopping_at(table_name):
            raw_to_report(spark, extract_dir, output.root)
    assert rows_of(raw_to_report(spark, extract_dir, output.root)) == EXPECTED_REPORT
    assert len(output.table("sales_clean").history()) == 1

    files_before_rerun = snapshot_files(output.root)
    assert rows_of(raw_to_report(spark, extract_dir, output.root)) == EXPECTED_REPORT
    assert snapshot_files(output.root) == files_before_rerun

    write_extract(extract_dir, SALES[:1])
    report_df = raw_to_report(spark, extract_dir, output.root)
    assert rows_of(report_df) == [("S1", "Seller One", 1, 20, 18, 4)]
