"""Tests that models beat baselines on holdout data, fit synthetic patterns and avoid leakage."""

import datetime
import random
import shutil
from collections import Counter
from decimal import Decimal

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallymart.crosscheck import crosscheck_sql
from tallymart.models.accounts import link_customer_accounts
from tallymart.models.demand import (
    discount_quantity_response,
    recommend_discount_levels,
)
from tallymart.models.forecast import forecast_category_revenue
from tallymart.models.loyalty import predict_repeat_purchase
from tallymart.models.returns import predict_returns
from tallymart.models.segments import FEATURE_COLUMNS, customer_segments
from tallymart.operators.components import find_component_roots
from tests.support import (
    date_row,
    day,
    fact_sale,
    make_df,
    query,
    raw_sale,
    rows_of,
    write_warehouse,
)

SALES_SQL = f"({crosscheck_sql('sales_view')})"
PURCHASES_SQL = f"({crosscheck_sql('purchase_history')})"
RETURNED = "lower(trim(return_status, ' ')) = 'returned'"


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def area_under_roc(labels, scores):
    is_positive = labels.astype(bool)
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def with_altered_fact(source_dir, target_dir, sql):
    altered_dir = shutil.copytree(
        source_dir, target_dir, ignore=shutil.ignore_patterns("fact_sales*")
    )
    altered_dir.chmod(0o755)
    pq.write_table(query(source_dir, sql), altered_dir / "fact_sales.parquet")
    return str(altered_dir)


def assert_same_scores(first, second, *columns):
    first, second = rows_of(first, *columns), rows_of(second, *columns)
    assert [row[:-1] for row in first] == [row[:-1] for row in second]
    assert [row[-1] for row in first] == pytest.approx(
        [row[-1] for row in second], rel=1e-9
    )


def test_connected_components_match_set_union_reference(spark):
    rng = random.Random(1)
    chain = rng.sample(range(1_000, 1_400), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((2_500, leaf) for leaf in range(2_000, 3_000)),
        *((rng.randrange(300), rng.randrange(300)) for _ in range(200)),
    ]
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        rows_of(find_component_roots(make_df(spark, "a int, b int", edges), "a", "b"))
        == expected
    )


def test_accounts_are_not_linked_through_anonymous_or_incomplete_sales(spark, tmp_path):
    order_customer_pairs = [
        ("O1", "C3"),
        ("O1", "C2"),
        ("O2", "C2"),
        ("O2", "C1"),
        ("O2", " unknown"),
        ("O3", " unknown"),
        ("O3", "C4"),
        (None, "C4"),
        (None, "C5"),
    ]
    warehouse_dir = write_warehouse(
        tmp_path,
        raw_sales=[raw_sale(o, customer_id=c) for o, c in order_customer_pairs],
    )
    assert rows_of(link_customer_accounts(spark, warehouse_dir)) == [
        ("C1", "C1", 3),
        ("C2", "C1", 3),
        ("C3", "C1", 3),
        ("C4", "C4", 1),
        ("C5", "C5", 1),
    ]


def test_segment_features_match_reference_sql(spark, data_dir):
    expected_sql = f"""
        SELECT customer_id, max(max(order_date)) OVER () - max(order_date),
            count(DISTINCT order_id), ifnull(sum(net_revenue), 0)
        FROM {PURCHASES_SQL} GROUP BY customer_id"""
    customers_df = customer_segments(spark, data_dir)
    assert rows_of(customers_df.drop("segment")) == rows_of(
        query(data_dir, expected_sql)
    )


def test_segments_have_low_within_cluster_variance(spark, sample_dir):
    customers_pdf = customer_segments(spark, sample_dir).toPandas()
    log_features = np.log1p(
        customers_pdf[list(FEATURE_COLUMNS)].astype(float).clip(lower=0)
    )
    scaled_features = (
        (log_features - log_features.mean()) / log_features.std(ddof=0)
    ).to_numpy()
    segments = customers_pdf["segment"].to_numpy()
    assert set(segments) == set(range(5))

    centroids = np.array(
        [scaled_features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (np.diff(centroids[:, -1]) > 0).all()
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((scaled_features - centroids[segments]) ** 2).sum() <= 0.4 * (
        scaled_features**2
    ).sum()


@pytest.mark.parametrize(
    ("totals", "sizes"), [(["5"] * 3, [3]), (["5", "5", "900"], [1, 2])]
)
def test_customers_with_identical_features_share_a_segment(
    spark, tmp_path, totals, sizes
):
    facts = [
        fact_sale(f"O{n}", customer_id=f"C{n}", total_price=t)
        for n, t in enumerate(totals)
    ]
    warehouse_dir = write_warehouse(
        tmp_path, fact_sales=facts, dim_dates=[date_row(1, "2023-01-01")]
    )
    assert (
        sorted(
            Counter(
                rows_of(customer_segments(spark, warehouse_dir), "segment")
            ).values()
        )
        == sizes
    )


def test_every_holdout_sale_gets_a_return_probability(spark, data_dir):
    scored_df = predict_returns(spark, data_dir)
    expected_sql = f"SELECT order_id, product_id, {RETURNED} FROM {SALES_SQL} WHERE order_date >= '2023-01-01'"
    assert rows_of(scored_df.drop("return_probability")) == rows_of(
        query(data_dir, expected_sql)
    )
    assert all(
        0 <= probability <= 1
        for (probability,) in rows_of(scored_df, "return_probability")
    )


def test_return_model_auc_beats_category_baseline(spark, sample_dir):
    baseline_sql = f"""
        SELECT order_id, product_id,
            avg(({RETURNED})::INTEGER) FILTER (order_date < '2023-01-01')
                OVER (PARTITION BY category) AS category_rate
        FROM {SALES_SQL}"""
    scored_pdf = predict_returns(spark, sample_dir).toPandas().dropna()
    scored_pdf = scored_pdf.merge(query(sample_dir, baseline_sql).to_pandas())
    baseline_auc = area_under_roc(scored_pdf["returned"], scored_pdf["category_rate"])
    assert (
        area_under_roc(scored_pdf["returned"], scored_pdf["return_probability"])
        > baseline_auc
        > 0.6
    )


def test_holdout_labels_do_not_leak_into_return_scores(spark, sample_dir, tmp_path):
    all_returned_sql = f"""
        SELECT * REPLACE (
            if(order_date >= '2023-01-01', 'Returned', return_status) AS return_status)
        FROM {SALES_SQL}"""
    altered_dir = with_altered_fact(sample_dir, tmp_path / "altered", all_returned_sql)
    results = predict_returns(spark, sample_dir), predict_returns(spark, altered_dir)
    assert_same_scores(*results, "order_id", "product_id", "return_probability")


def test_models_fall_back_without_training_data(spark, tmp_path):
    dates = [date_row(1, "2023-03-01")]
    warehouse_dir = write_warehouse(
        tmp_path, fact_sales=[fact_sale("O1")], dim_dates=dates
    )
    assert rows_of(predict_returns(spark, warehouse_dir)) == [("O1", "P1", False, 0.5)]
    assert (
        0 < predict_repeat_purchase(spark, warehouse_dir).first().repeat_probability < 1
    )


def test_every_known_customer_gets_a_repeat_probability(spark, data_dir):
    expected_sql = f"""
        SELECT customer_id,
            count(DISTINCT order_id) FILTER (order_date BETWEEN '2022-07-01' AND '2023-06-30'),
            bool_or(order_date BETWEEN '2023-07-01' AND '2023-12-31')
        FROM {PURCHASES_SQL} GROUP BY ALL HAVING min(order_date) < '2023-07-01'"""
    scored_df = predict_repeat_purchase(spark, data_dir)
    assert rows_of(scored_df.drop("repeat_probability")) == rows_of(
        query(data_dir, expected_sql)
    )
    assert all(
        0 <= probability <= 1
        for (probability,) in rows_of(scored_df, "repeat_probability")
    )


def test_repeat_purchase_auc_beats_recent_orders_baseline(spark, sample_dir):
    scored_pdf = predict_repeat_purchase(spark, sample_dir).toPandas()
    baseline_auc = area_under_roc(
        scored_pdf["bought_again"], scored_pdf["recent_orders"]
    )
    assert (
        area_under_roc(scored_pdf["bought_again"], scored_pdf["repeat_probability"])
        > baseline_auc
        > 0.6
    )


@pytest.mark.parametrize(
    ("model", "columns"),
    [
        (predict_repeat_purchase, ["customer_id", "repeat_probability"]),
        (forecast_category_revenue, ["category", "month_start", "forecast"]),
    ],
)
def test_sales_after_cutoff_do_not_leak_into_predictions(
    spark, sample_dir, tmp_path, model, columns
):
    pre_cutoff_sql = f"FROM {SALES_SQL} WHERE order_date < '2023-07-01'"
    altered_dir = with_altered_fact(sample_dir, tmp_path / "altered", pre_cutoff_sql)
    assert_same_scores(model(spark, sample_dir), model(spark, altered_dir), *columns)


def test_forecast_actuals_and_prior_year_match_reference_sql(spark, data_dir):
    expected_sql = f"""
        SELECT category, month_start::DATE,
            ifnull(sum(net_revenue) FILTER (sold = month_start), 0),
            ifnull(sum(net_revenue) FILTER (sold = month_start - INTERVAL 1 YEAR), 0)
        FROM (SELECT *, date_trunc('month', order_date) AS sold FROM {SALES_SQL}),
            range(DATE '2023-07-01', DATE '2024-01-01', INTERVAL 1 MONTH) months(month_start)
        GROUP BY category, month_start
        HAVING min(order_date) < '2023-07-01'"""
    forecast_df = forecast_category_revenue(spark, data_dir)
    assert rows_of(forecast_df.drop("forecast")) == rows_of(
        query(data_dir, expected_sql)
    )
    assert np.isfinite(rows_of(forecast_df, "forecast")).all()


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    forecast_pdf = forecast_category_revenue(spark, sample_dir).toPandas()
    amounts = forecast_pdf[["forecast", "last_year", "actual"]].astype(float)
    errors = amounts.sub(amounts["actual"], axis=0).abs().sum()
    assert errors["forecast"] < 0.75 * errors["last_year"]


@pytest.mark.parametrize("first_month", [0, 20])
def test_forecast_extrapolates_noiseless_trend_and_seasonality(
    spark, tmp_path, first_month
):
    def compute_revenue(month):
        return 1e6 * 1.02**month * (2 if month % 12 == 10 else 1)

    months = range(first_month, 42)
    warehouse_dir = write_warehouse(
        tmp_path,
        dim_dates=[
            date_row(n, datetime.date(2020 + n // 12, n % 12 + 1, 15)) for n in months
        ],
        fact_sales=[
            fact_sale(
                f"O{n}",
                date_id=n,
                total_price=f"{compute_revenue(n):.2f}",
                discount=None,
            )
            for n in months
        ],
    )
    forecasts = [
        row[-1] for row in rows_of(forecast_category_revenue(spark, warehouse_dir))
    ]
    assert forecasts == pytest.approx(
        [compute_revenue(month) for month in range(42, 48)]
    )


def test_isolated_early_sale_does_not_bias_trend(spark, tmp_path):
    months = [0, *range(12, 42)]
    warehouse_dir = write_warehouse(
        tmp_path,
        dim_dates=[
            date_row(n, datetime.date(2020 + n // 12, n % 12 + 1, 15)) for n in months
        ],
        fact_sales=[
            fact_sale(f"O{n}", date_id=n, total_price=1_000 if n else 5) for n in months
        ],
    )
    forecasts = [
        row[-1] for row in rows_of(forecast_category_revenue(spark, warehouse_dir))
    ]
    assert forecasts == pytest.approx([900] * 6)


def write_monthly_sales_warehouse(warehouse_dir, totals, copies=1):
    """Write a star schema from totals keyed by (category, month offset from January 2020)."""
    months = {month for _, month in totals}
    return write_warehouse(
        warehouse_dir,
        dim_dates=[
            date_row(n, datetime.date(2020 + n // 12, n % 12 + 1, 15)) for n in months
        ],
        dim_products=[
            (name, None, name) for name in {category for category, _ in totals}
        ],
        fact_sales=[
            fact_sale(
                f"{n}/{copy}",
                product_id=name,
                date_id=n,
                total_price=total,
                discount=None,
            )
            for (name, n), total in totals.items()
            for copy in range(copies)
        ],
    )


def test_forecast_uses_oldest_months_of_history(spark, tmp_path):
    totals = {("TOYS", n): 100_000 if n < -6 else 100 for n in range(-60, 42)}
    forecast_df = forecast_category_revenue(
        spark, write_monthly_sales_warehouse(tmp_path, totals)
    )
    assert all(
        101 < forecast < 20_000 for (forecast,) in rows_of(forecast_df, "forecast")
    )


@pytest.mark.parametrize("copies", [1, 1_000])
def test_late_category_launch_does_not_bias_trend_at_any_volume(
    spark, tmp_path, copies
):
    totals = {("BOOKS", n): 100 for n in range(42)} | {
        ("TOYS", n): 300 for n in range(28, 42)
    }
    forecast_df = forecast_category_revenue(
        spark, write_monthly_sales_warehouse(tmp_path, totals, copies)
    )
    amounts = [row[-1] / copies for row in rows_of(forecast_df)]
    assert amounts == pytest.approx([100] * 6 + [300] * 6)


def test_extreme_date_outlier_does_not_distort_fast_growth_trend(spark, tmp_path):
    totals = {("TOYS", n): 100 * 3 ** (n // 12) for n in range(42)} | {
        ("TOYS", -12_006): 100
    }
    forecast_df = forecast_category_revenue(
        spark, write_monthly_sales_warehouse(tmp_path, totals)
    )
    assert [row[-1] for row in rows_of(forecast_df)] == pytest.approx([2_700] * 6)


def test_forecast_cutoff_must_be_first_of_month(spark, empty_dir):
    with pytest.raises(ValueError, match="first of a month"):
        forecast_category_revenue(spark, empty_dir, cutoff=day("2023-07-02"))


def write_demand_warehouse(warehouse_dir, sales, costs=()):
    """Write a star schema from (product, category, discount, units) tuples, at unit price 100."""
    return write_warehouse(
        warehouse_dir,
        fact_sales=[
            fact_sale(
                f"O{n}", product_id=product, discount=discount, order_quantity=units
            )
            for n, (product, _, discount, units) in enumerate(sales)
        ],
        dim_products=[
            (product, None, category, None, "100")
            for product, category in {sale[:2] for sale in sales}
        ],
        dim_dates=[date_row(1, "2023-05-01")],
        product_costs=costs,
    )


def test_discount_regression_requires_varying_discounts(spark, tmp_path):
    sales = [
        *(
            ("P1", "rising", discount, units)
            for discount, units in [(None, 1), ("0.5", 6)]
        ),
        *(("P2", "flat", discount, 3) for discount in ("0.1", "0.3")),
        *(("P3", "one price", "0.1", units) for units in (1, 2, None)),
    ]
    assert rows_of(
        discount_quantity_response(spark, write_demand_warehouse(tmp_path, sales))
    ) == [
        ("flat", 2, 0, 3, None),
        ("one price", 2, None, None, None),
        ("rising", 2, 10, 1, pytest.approx(1)),
    ]


def test_recommended_discount_maximizes_profit_under_true_demand(spark, tmp_path):
    discounts = [Decimal(percent) / 100 for percent in range(0, 45, 5)]
    products = {
        "eager": (5, 40),
        "indifferent": (0, 40),
        "costly": (5, 90),
        "frantic": (40, 1),
    }

    def compute_demand(product, discount):
        return int(20 * (1 + products[product][0] * discount))

    def find_optimal_discount(product):
        return max(
            discounts,
            key=lambda d: compute_demand(product, d)
            * (100 * (1 - d) - products[product][1]),
        )

    sales = [
        (key, key, discount, compute_demand(key, discount))
        for key in products
        for discount in discounts
    ] * 40
    sales += [("newcomer", "eager", "0.20", 40), ("uncosted", "eager", "0.20", 40)]
    costs = [*((key, cost) for key, (_, cost) in products.items()), ("newcomer", 40)]
    recommendations_df = recommend_discount_levels(
        spark, write_demand_warehouse(tmp_path, sales, costs)
    )
    expected = {key: find_optimal_discount(key) for key in products} | {
        "newcomer": find_optimal_discount("eager"),
        "uncosted": None,
    }
    assert (
        dict(rows_of(recommendations_df, "product_id", "recommended_discount"))
        == expected
    )
    assert len(set(expected.values())) == 4


def test_single_sale_discount_does_not_bias_recommendation(spark, tmp_path):
    sales = [
        ("staple", "toys", f"0.{tenths}", 10 + 3 * tenths) for tenths in range(6)
    ] * 100
    sales += [("full price", "toys", "0", 10), ("half price", "toys", "0.5", 25)]
    costs = [(product, 45) for product in ("staple", "full price", "half price")]
    recommendations_df = recommend_discount_levels(
        spark, write_demand_warehouse(tmp_path, sales, costs)
    )
    expected = Decimal("0.1"), pytest.approx(13 * (90 - 45), rel=0.02)
    assert (
        rows_of(recommendations_df, "recommended_discount", "expected_profit")
        == [expected] * 3
    )


def test_recommendations_cover_every_product_and_quarter_with_valid_sales(
    spark, data_dir
):
    expected_sql = f"""
        SELECT product_id, quarter, count(*) FROM {SALES_SQL}
        WHERE quarter IS NOT NULL AND order_quantity > 0 AND ifnull(discount, 0) BETWEEN 0 AND 0.99
        GROUP BY ALL"""
    recommendations_df = recommend_discount_levels(spark, data_dir)
    assert rows_of(
        recommendations_df, "product_id", "quarter", "sale_count"
    ) == rows_of(query(data_dir, expected_sql))
    assert np.isfinite(rows_of(recommendations_df, "demand_lift")).all()


def test_holdout_sales_near_recommended_discount_are_more_profitable(
    spark, sample_dir, tmp_path
):
    train_dir = with_altered_fact(
        sample_dir, tmp_path / "past", f"FROM {SALES_SQL} WHERE year < 2023"
    )
    holdout_sql = f"""
        SELECT product_id, quarter, discount,
            profit - avg(profit) OVER (PARTITION BY product_id) AS above_usual
        FROM {SALES_SQL} WHERE year = 2023"""
    recommendations_pdf = recommend_discount_levels(spark, train_dir).toPandas()
    sales_pdf = (
        query(sample_dir, holdout_sql).to_pandas().merge(recommendations_pdf).dropna()
    )
    is_near_recommended = (
        sales_pdf["discount"] - sales_pdf["recommended_discount"]
    ).abs() <= Decimal("0.05")
    assert (
        sales_pdf["above_usual"][is_near_recommended].mean()
        > 0
        > sales_pdf["above_usual"][~is_near_recommended].mean()
    )
