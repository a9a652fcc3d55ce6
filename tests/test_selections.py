"""Tests that row fan-out from saved selections increases task count rather than task size."""

import re

import pytest

from tallymart.operators import skew
from tallymart.plans.dashboard import sliced_dashboard_measures
from tallymart.sources.warehouse import Warehouse
from tests.support import (
    date_row,
    fact_sale,
    get_physical_plan,
    settings,
    write_warehouse,
)


def write_star_schema(warehouse_dir, customers, selections):
    """Write a star schema with two orders per customer.

    One order has a single line; the other spans two years and two categories.
    """
    customer_ids = [f"C{n}" for n in range(customers)]
    order_lines = ("single", "P1", 1), ("split", "P1", 1), ("split", "P2", 2)
    return write_warehouse(
        warehouse_dir,
        fact_sales=[
            fact_sale(
                f"{customer}-{order}",
                customer_id=customer,
                product_id=product,
                date_id=date_id,
            )
            for customer in customer_ids
            for order, product, date_id in order_lines
        ],
        dim_customers=[(customer,) for customer in customer_ids],
        dim_products=[("P1", "Kite", "TOYS"), ("P2", "Ball", "SPORTS")],
        dim_dates=[date_row(1, "2022-05-01"), date_row(2, "2023-06-01")],
        product_costs=[("P1", "5")],
        slicer_selections=[
            (-1, [1999]),
            (-2, [2023]),
            *((n,) for n in range(selections)),
        ],
    )


@pytest.fixture(params=["10m", "-1"], ids=["broadcast", "shuffled"])
def either_join(spark, request):
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": request.param,
        "spark.sql.shuffle.partitions": "2",
    }
    with settings(spark, conf_overrides):
        yield


def test_sales_are_shuffled_before_group_fan_out(spark, tmp_path):
    warehouse_dir = write_star_schema(tmp_path, customers=20, selections=4)
    plan = get_physical_plan(sliced_dashboard_measures(Warehouse(spark, warehouse_dir)))
    # Only partial aggregates of groups that span multiple tasks are shuffled by group.
    assert len(re.findall(r"Exchange \w+\(.*group#", plan)) == 1
