"""Tests for offer conversion rates and offer-based discount recommendations."""

from decimal import Decimal

import pytest

from tallymart.models.offers import offer_conversion, recommend_offer_discounts
from tests.support import date_row, fact_sale, rows_of, write_warehouse

OFFER_DATE = "2023-05-01"


def test_conversion_sums_shoppers_and_counts_only_sales_matching_an_offer(
    spark, tmp_path
):
    offers = [
        ("P1", OFFER_DATE, None, 6),
        ("P1", OFFER_DATE, 0, 4),
        ("P1", OFFER_DATE, "0.1", 4),
        ("P1", OFFER_DATE, 0, -9),
    ]
    offers += [
        ("P1", OFFER_DATE, "0.2", 0),
        ("P1", OFFER_DATE, "1.5", 3),
        (None, OFFER_DATE, 0, 3),
        ("P1", None, 0, 3),
    ]
    warehouse_dir = write_warehouse(
        tmp_path,
        product_offers=[(offer_id, *offer) for offer_id, offer in enumerate(offers)],
        fact_sales=[
            fact_sale("O1"),
            fact_sale("O2", discount="0.2"),
            fact_sale("O3", date_id=2),
        ],
        dim_dates=[date_row(1, OFFER_DATE), date_row(2, "2023-05-02")],
    )
    expected = [(None, 0, 10, 0, 0, 0), (None, Decimal("0.1"), 4, 1, 0.25, 0.5)]
    assert rows_of(offer_conversion(spark, warehouse_dir)) == expected


def test_recommendation_accounts_for_conversion_lift_at_constant_order_quantity(
    spark, tmp_path
):
    buyer_counts = {
        "eager": [10, 20, 30, 40, 50],
        "indifferent": [30] * 5,
        "unsold": [0] * 5,
    }
    offers = [
        (product, f"0.{tenths}", n)
        for product in buyer_counts
        for tenths, n in enumerate(buyer_counts[product])
    ]
    warehouse_dir = write_warehouse(
        tmp_path,
        product_offers=[
            (i, product, OFFER_DATE, discount, 1_000)
            for i, (product, discount, _) in enumerate(offers)
        ],
        fact_sales=[
            fact_sale(
                f"{discount}/{buyer}",
                product_id=product,
                discount=discount,
                order_quantity=1,
            )
            for product, discount, count in offers
            for buyer in range(count)
        ],
        dim_products=[(product, None, product, None, 100) for product in buyer_counts],
        product_costs=[(product, 30) for product in buyer_counts],
        dim_dates=[date_row(1, OFFER_DATE)],
    )
    recommendations_df = recommend_offer_discounts(spark, warehouse_dir)
    assert rows_of(
        recommendations_df, "product_id", "recommended_discount", "expected_profit"
    ) == [
        ("eager", Decimal("0.3"), pytest.approx(0.04 * 40)),
        ("indifferent", 0, pytest.approx(0.03 * 70)),
        ("unsold", None, None),
    ]
