"""Tests that audits detect injected data quality issues and still run to completion."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

from tallymart.audits.extract import preview_raw_sales
from tallymart.audits.star import audit_star, star_key_violations
from tallymart.operators.constraints import (
    ForeignKey,
    count_violations,
    max_length,
    primary_key,
)
from tallymart.sources.warehouse import Warehouse
from tests.support import (
    assert_crosschecks,
    date_row,
    fact_sale,
    make_df,
    rows_of,
    write_warehouse,
)


def test_key_violations_are_counted_and_findings_are_written(spark, tmp_path, output):
    data_dir = write_warehouse(
        tmp_path / "star",
        fact_sales=[
            fact_sale("O1"),
            fact_sale("O1", date_id=2),
            fact_sale(None, customer_id="C9"),
        ],
        dim_customers=[("C1",), ("C1",), ("C1",)],
        dim_products=[("P1",), (None,), (None,)],
        dim_salesperson=[("S1",), ("S1",)],
        dim_dates=[date_row(1, "2023-05-01"), (2,), (2,)],
    )
    assert rows_of(star_key_violations(spark, data_dir)) == [
        ("dim_customers", "C1", "duplicate_key", 3),
        ("dim_dates", "2", "duplicate_key", 2),
        ("dim_products", None, "null_key", 2),
        ("dim_salesperson", "S1", "duplicate_key", 2),
        ("fact_sales", None, "null_key", 1),
        ("fact_sales", "O1", "duplicate_key", 2),
    ]
    assert_crosschecks(audit_star(spark, data_dir, output.root), data_dir, "audit_star")
    findings_df = output["audit_findings"].filter("check_name in ('orphan', 'undated')")
    actual = rows_of(findings_df, "check_name", "order_id", "key_value")
    assert actual == [("orphan", None, "C9"), ("undated", "O1", "2")]


def test_table_with_schema_mismatch_is_reported_and_still_audited(
    spark, tmp_path, output
):
    data_dir = write_warehouse(
        tmp_path / "star", fact_sales=[fact_sale("O1", salesperson_id="1")]
    )
    salesperson_table = pa.table({"salesperson_id": [1], "nickname": ["Bo"]})
    pq.write_table(salesperson_table, f"{data_dir}/dim_salesperson.parquet")

    summary = rows_of(audit_star(spark, data_dir, output.root))
    assert len(summary) == 20
    assert ("orphan", "fact_sales", "salesperson_id", 0) in summary
    assert rows_of(output["audit_schemas"].filter("not conforms").drop("conforms")) == [
        ("dim_salesperson", "nickname", None, "string"),
        ("dim_salesperson", "salesperson_id", "string", "bigint"),
        ("dim_salesperson", "salesperson_name", "string", None),
    ]


def test_nulls_violate_only_the_not_null_constraint(spark):
    rows = [(None, None), (None, "ab"), ("k", "ab"), ("k", "a😀"), ("k", "abc")]
    parent_df = make_df(spark, "owner string", [("ab",), ("ab",)])
    constraints = [
        *primary_key(["key"]),
        max_length("owner", 2),
        ForeignKey("owner", parent_df),
    ]
    assert rows_of(
        count_violations(make_df(spark, "key string, owner string", rows), constraints)
    ) == [
        ("foreign_key", "owner", 2),
        ("max_length", "owner", 1),
        ("not_null", "key", 2),
        ("unique", "key", 2),
    ]


def test_preview_returns_100_unmodified_rows(spark, awkward_dir):
    preview_rows = Counter(rows_of(preview_raw_sales(spark, awkward_dir)))
    assert preview_rows.total() == 100
    assert preview_rows <= Counter(rows_of(Warehouse(spark, awkward_dir)["raw_sales"]))
