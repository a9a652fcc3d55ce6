"""Tests for slicers and for report metrics against hand-calculated values."""

import inspect

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tallymart.crosscheck import SQL_FILES, crosscheck_sql
from tallymart.jobs import discover_jobs
from tallymart.reports.condensed import (
    preaggregated_order_count,
    with_order_count_columns,
)
from tallymart.reports.customers import (
    customer_cohort_retention,
    customer_place_history,
    customer_reorder_gaps,
    new_vs_returning_customers,
)
from tallymart.reports.overview import evaluate_measures, kpi_cards, revenue_vs_profit
from tallymart.reports.products import product_abc_classes
from tallymart.reports.selections import sliced_kpis, slicer_cube
from tallymart.reports.slicers import Slicers, apply_slicers
from tallymart.reports.trends import category_growth, revenue_bridge
from tallymart.reports.view import sales_view, build_sales_view
from tallymart.sources.warehouse import Warehouse
from tests.awkward import SELECTIONS
from tests.support import (
    assert_matches_sql,
    date_row,
    day,
    fact_sale,
    make_df,
    get_physical_plan,
    raw_sale,
    rows_of,
    write_warehouse,
)

SLICEABLE_JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if name in SQL_FILES and "slicers" in inspect.signature(job).parameters
}
# Reports that compare against prior periods, mapped to the SQL expression for each row's year.
HISTORY_REPORT_YEAR_EXPRS = {
    "category_growth": "year(month_start)",
    "customer_cohort_retention": "year(cohort_month)",
    "new_vs_returning_customers": "year(month_start)",
    "revenue_bridge": "year",
    "approx_active_customers": "year(order_date)",
}


@pytest.mark.parametrize("name", SLICEABLE_JOBS)
def test_sliced_report_matches_sql_on_filtered_sales(spark, sample_dir, name):
    slicers = Slicers(
        year=[2022, 2023], category=["toys ", "Home Décor"], region=["north"]
    )
    year_filter = "year IN (2022, 2023)"
    if name in HISTORY_REPORT_YEAR_EXPRS:
        slicers = slicers.for_all_years()
        year_filter = "true"
    expected_sql = f"""
        WITH selected AS (
            SELECT order_id, customer_id, product_id, salesperson_id, date_id, order_quantity,
                total_price, discount, return_status
            FROM ({crosscheck_sql("sales_view")})
            WHERE {year_filter} AND category IN ('TOYS', 'HOME DÉCOR') AND region = 'NORTH'
        ), fact_sales AS (FROM selected)
        FROM ({crosscheck_sql(name)})"""
    report = SLICEABLE_JOBS[name](spark, sample_dir, slicers=slicers)
    assert_matches_sql(report, sample_dir, expected_sql)


@pytest.mark.parametrize("name", HISTORY_REPORT_YEAR_EXPRS)
def test_history_report_sliced_by_year_matches_filtered_full_report(
    spark, sample_dir, name
):
    report = discover_jobs()[name]
    actual = rows_of(report(spark, sample_dir, slicers=Slicers(year=[2023])))
    expected = rows_of(
        report(spark, sample_dir).filter(f"{HISTORY_REPORT_YEAR_EXPRS[name]} = 2023")
    )
    assert actual and actual == [pytest.approx(row) for row in expected]


@pytest.mark.usefixtures("as_if_large")
def test_distinct_order_count_uses_one_shuffle_and_distributes_hot_key(spark):
    skewed_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 'filler', string(id)) as order_id",
        "string(id) as product_id",
        "1.0 as total_price",
        "0.0 as discount",
    )
    sales = with_order_count_columns({"fact_sales": skewed_df})
    assert get_physical_plan(sales).count("Exchange hashpartitioning(order_id") == 1
    assert sales.agg(preaggregated_order_count()).first() == (20_001,)
    partition_counts = sales.groupBy(spark_partition_id()).agg(F.count("split_order"))
    assert max(count for _, count in partition_counts.collect()) < 4_000


def test_saved_selections_match_equivalent_slicers(spark, awkward_dir):
    expected = [
        (
            selection_id,
            *rows_of(kpi_cards(spark, awkward_dir, Slicers(*filter_values)))[0],
        )
        for selection_id, *filter_values in sorted(SELECTIONS)
    ]
    assert rows_of(sliced_kpis(spark, awkward_dir)) == expected


def test_slicing_view_matches_slicing_star_schema(spark, awkward_dir):
    view = sales_view(spark, awkward_dir)
    for _, *filter_values in SELECTIONS:
        sliced_df = sales_view(spark, awkward_dir, Slicers(*filter_values))
        assert rows_of(apply_slicers(view, Slicers(*filter_values))) == rows_of(
            sliced_df
        )


def test_invalid_report_arguments_raise(spark, empty_dir):
    with pytest.raises(TypeError, match="list of values"):
        Slicers(category="Toys")
    with pytest.raises(ValueError, match="colour"):
        evaluate_measures(spark, empty_dir, by=["colour"])
    with pytest.raises(ValueError, match="charm"):
        evaluate_measures(spark, empty_dir, measures=["charm"])


def test_year_filter_is_pushed_below_large_dimension_shuffle(spark, sample_dir):
    warehouse = Warehouse(spark, sample_dir)
    large_dim = spark.range(10**9).selectExpr(
        "string(id) as customer_id", "'Ann' as customer_name"
    )
    tables = {name: warehouse[name] for name in ("fact_sales", "dim_dates")} | {
        "dim_customers": large_dim
    }
    plan = get_physical_plan(
        build_sales_view(tables, "customer_name", slicers=Slicers(year=[2022]))
    )
    assert plan.index("Exchange hashpartitioning") < plan.index(
        "BroadcastHashJoin [date_id"
    )
    assert "EqualTo(year,2022)" in plan


@pytest.mark.usefixtures("as_if_large")
def test_sales_are_preaggregated_before_joining_large_cost_table(spark, sample_dir):
    below_join = get_physical_plan(revenue_vs_profit(spark, sample_dir)).partition(
        "SortMergeJoin"
    )[2]
    assert "partial_sum(total_price" in below_join


def test_view_requires_only_tables_for_requested_attributes(spark):
    tables = {
        "fact_sales": make_df(
            spark, "fact_sales", [fact_sale("O1"), fact_sale("O2", product_id="")]
        ),
        "product_costs": make_df(spark, "product_costs", [("P1", "7.5")]),
    }
    assert rows_of(build_sales_view(tables, "profit"), "net_revenue", "profit") == [
        (18, None),
        (18, 3),
    ]


@pytest.fixture(scope="module")
def small_dir(tmp_path_factory):
    dates = ["2022-01-10", "2022-01-13", "2022-03-01", "2023-01-05", "2023-02-01"]
    return write_warehouse(
        tmp_path_factory.mktemp("small"),
        dim_dates=[
            date_row(date_id, iso_date) for date_id, iso_date in enumerate(dates, 1)
        ],
        dim_products=[("P1", None, "TOYS"), ("P2", None, "BOOKS")],
        fact_sales=[
            fact_sale("O1"),
            fact_sale("O1", product_id="P2", date_id=2),
            fact_sale("O2"),
            fact_sale("O3", date_id=2),
            fact_sale("O4", customer_id="C2"),
            fact_sale("O5", customer_id="C2", date_id=3),
            fact_sale("O6", customer_id="C3", date_id=4),
            fact_sale("O7", customer_id="Unknown", date_id=5, total_price="50"),
        ],
    )


def test_same_day_orders_have_zero_reorder_gap(spark, small_dir):
    assert rows_of(customer_reorder_gaps(spark, small_dir)) == [
        ("C1", 3, day("2022-01-10"), day("2022-01-13"), 1.5, 3),
        ("C2", 2, day("2022-01-10"), day("2022-03-01"), 50, 50),
        ("C3", 1, day("2023-01-05"), day("2023-01-05"), None, None),
    ]


def test_cohort_retention_counts_each_customer_once_per_month(spark, small_dir):
    assert rows_of(customer_cohort_retention(spark, small_dir)) == [
        (day("2022-01-01"), 0, 2, 2, 1),
        (day("2022-01-01"), 2, 1, 2, 0.5),
        (day("2023-01-01"), 0, 1, 1, 1),
    ]


def test_growth_compares_calendar_months_rather_than_rows(spark, small_dir):
    assert rows_of(category_growth(spark, small_dir))[1:] == [
        ("TOYS", day("2022-01-01"), 72, 72, None, None),
        ("TOYS", day("2022-03-01"), 18, 90, None, None),
        ("TOYS", day("2023-01-01"), 18, 18, None, -0.75),
        ("TOYS", day("2023-02-01"), 45, 63, 1.5, None),
    ]


def test_cube_counts_order_in_each_cell_but_once_in_grand_total(spark, small_dir):
    cube = slicer_cube(spark, small_dir).filter("grain in (11, 15)")
    order_counts = rows_of(cube, "grain", "category", "order_count")
    assert order_counts == [(11, "BOOKS", 1), (11, "TOYS", 7), (15, None, 7)]


@pytest.mark.parametrize(
    ("lapse_months", "standing"), [(1, "won_back"), (2, "retained")]
)
def test_customer_is_won_back_only_after_lapse(
    spark, small_dir, lapse_months, standing
):
    assert rows_of(
        new_vs_returning_customers(spark, small_dir, lapse_months=lapse_months)
    ) == [
        (day("2022-01-01"), "new", 2, 90),
        (day("2022-03-01"), standing, 1, 18),
        (day("2023-01-01"), "new", 1, 18),
    ]


def test_return_to_previous_city_starts_new_validity_period(spark, tmp_path):
    cities = ["Ashford", " ashford", None, "Ashford"]
    sales = [
        raw_sale(f"O{n}", order_date=f"{n}-1-2024", city=c)
        for n, c in enumerate(cities, 1)
    ]
    periods = customer_place_history(spark, write_warehouse(tmp_path, raw_sales=sales))
    assert rows_of(periods, "valid_from", "valid_to", "city") == [
        (day("2024-01-01"), day("2024-01-03"), "ASHFORD"),
        (day("2024-01-03"), day("2024-01-04"), None),
        (day("2024-01-04"), None, "ASHFORD"),
    ]


def test_revenue_bridge_separates_volume_price_discount_and_assortment_effects(
    spark, tmp_path
):
    warehouse_dir = write_warehouse(
        tmp_path,
        dim_dates=[date_row(1, "2022-05-01"), date_row(2, "2023-05-01")],
        fact_sales=[
            fact_sale("O1", order_quantity=10, total_price="100", discount=None),
            fact_sale("O2", order_quantity=15, total_price="180", date_id=2),
            fact_sale("O3", product_id="old", total_price="10"),
            fact_sale("O4", product_id="new", total_price="40", date_id=2),
        ],
    )
    bridge = rows_of(revenue_bridge(spark, warehouse_dir))
    assert bridge == [(None, 2023, 109, 50, 30, 0, -18, 36, -9, 198)]


def test_revenue_bridge_includes_new_and_dropped_categories_and_null_quantities(
    spark, tmp_path
):
    warehouse_dir = write_warehouse(
        tmp_path,
        dim_dates=[date_row(1, "2022-05-01"), date_row(2, "2023-05-01")],
        dim_products=[("P1", None, "KEPT"), ("old", None, "OLD"), ("new", None, "NEW")],
        fact_sales=[
            fact_sale("O1"),
            fact_sale("O2", date_id=2),
            fact_sale("O3", date_id=2, order_quantity=None),
            fact_sale("O4", product_id="old", total_price="100"),
            fact_sale("O5", product_id="new", total_price="500", date_id=2),
        ],
    )
    new_row = ("NEW", 2023, 0, 0, 0, 0, 0, 450, 0, 450)
    assert rows_of(revenue_bridge(spark, warehouse_dir)) == [
        ("KEPT", 2023, 18, 0, 0, 20, -2, 0, 0, 36),
        new_row,
        ("OLD", 2023, 90, 0, 0, 0, 0, 0, -90, 0),
    ]
    assert rows_of(revenue_bridge(spark, warehouse_dir, Slicers(category=["new"]))) == [
        new_row
    ]


def test_abc_class_ends_with_product_that_reaches_threshold(spark, tmp_path):
    totals = ["50", "30", "16", "4", "0", "-40"]
    facts = [
        fact_sale("O1", product_id=t, total_price=t, discount=None) for t in totals
    ]
    classes = product_abc_classes(spark, write_warehouse(tmp_path, fact_sales=facts))
    assert rows_of(classes, "place", "abc_class") == list(enumerate("AABCCC", 1))
