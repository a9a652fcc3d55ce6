"""Tests for load idempotency, failure recovery, in-place loads and rejected row handling."""

import shutil

import pytest
from pyspark.sql.functions import trunc

from tallymart.operators.constraints import ConstraintError
from tallymart.plans import dimensions
from tallymart.plans.backlog import (
    get_completed_batches,
    load_backlog,
    resume_batch_loads,
)
from tallymart.plans.cleaning import clean
from tallymart.plans.facts import (
    load_fact_incremental,
    load_facts,
    merge_sale_corrections,
)
from tallymart.plans.mending import repair_star
from tallymart.plans.star import (
    build_and_extend_star,
    build_star,
    load_star_incremental,
    verify_star,
)
from tallymart.schemas import STAR_TABLES
from tallymart.sources.warehouse import Warehouse
from tallymart.streaming.facts import stream_fact_load
from tests.support import (
    assert_crosschecks,
    date_row,
    day,
    fact_sale,
    snapshot_files,
    make_df,
    raw_sale,
    rows_of,
    scans_for_writes,
    settings,
    stopping_at,
    write_warehouse,
)

LOADS = [
    dimensions.load_dim_customers,
    dimensions.load_dim_products,
    dimensions.load_dim_salesperson,
    dimensions.load_dim_dates,
    dimensions.backfill_products,
    load_fact_incremental,
    merge_sale_corrections,
]
CHANGE_ACTIONS = {("inserted",), ("updated",)}


@pytest.mark.parametrize("load", LOADS)
def test_load_is_idempotent_and_does_not_modify_input(spark, awkward_dir, output, load):
    input_snapshot = snapshot_files(awkward_dir)
    first_df = load(spark, awkward_dir, output.root)
    second_df = load(spark, awkward_dir, output.root)
    assert CHANGE_ACTIONS & set(rows_of(first_df, "load_action"))
    assert not CHANGE_ACTIONS & set(rows_of(second_df, "load_action"))
    assert rows_of(second_df.drop("load_action")) == rows_of(
        first_df.drop("load_action")
    )
    assert snapshot_files(awkward_dir) == input_snapshot


@pytest.mark.parametrize(
    ("stored", "action"),
    [
        ([], "inserted"),
        ([("Unknown", "Unknown Customer", None, None, "NORTH")], "updated"),
        ([("Unknown", "Unknown Customer", None, None, None)], "kept"),
    ],
)
def test_unknown_customer_has_null_attributes(spark, tmp_path, stored, action):
    sales = [raw_sale("O1", customer_id=None)]
    warehouse_dir = write_warehouse(tmp_path, raw_sales=sales, dim_customers=stored)
    customers_df = dimensions.load_dim_customers(spark, warehouse_dir)
    assert rows_of(customers_df) == [
        ("Unknown", "Unknown Customer", None, None, None, action)
    ]


def test_dimension_load_fails_on_duplicate_key(spark, tmp_path):
    warehouse_dir = write_warehouse(
        tmp_path, dim_salesperson=[("S1", "Ann"), ("S1", "Bo")]
    )
    with pytest.raises(
        ConstraintError, match="dim_salesperson breaks unique on salesperson_id"
    ):
        dimensions.load_dim_salesperson(spark, warehouse_dir)


def test_locations_are_appended_once(spark, awkward_dir, output):
    existing_df = Warehouse(spark, awkward_dir)["dim_locations"]
    added_df = dimensions.backfill_locations(spark, awkward_dir, output.root)
    assert dimensions.backfill_locations(spark, awkward_dir, output.root).isEmpty()
    assert rows_of(output["dim_locations"]) == rows_of(existing_df.union(added_df))


def test_merge_applies_latest_correction_including_nulls(spark, tmp_path):
    corrections = [
        raw_sale("O1", order_quantity=1, loaded_at="2024-02-01"),
        raw_sale("O1", order_quantity=None, customer_id="C9", loaded_at="2024-03-01"),
        raw_sale("O1", order_quantity=5, order_date=None, loaded_at="2024-04-01"),
        raw_sale("O2"),
        raw_sale("O9"),
    ]
    facts = [fact_sale("O1"), fact_sale("O2"), fact_sale("O3")]
    warehouse_dir = write_warehouse(tmp_path, raw_sales=corrections, fact_sales=facts)
    merged_df = merge_sale_corrections(spark, warehouse_dir)
    assert rows_of(
        merged_df, "order_id", "customer_id", "order_quantity", "load_action"
    ) == [
        ("O1", "C1", None, "updated"),
        ("O2", "C1", 2, "confirmed"),
        ("O3", "C1", 2, "kept"),
    ]


def test_fact_and_reject_counts_reconcile_with_cleaned_sales(
    spark, awkward_dir, output
):
    fact_count = build_star(spark, awkward_dir, output.root).count()
    reject_count = output["sales_rejects"].count()
    assert reject_count > 0
    assert fact_count + reject_count == output["sales_clean"].count()


@pytest.mark.parametrize(
    ("table_name", "row", "complaint"),
    [
        ("dim_products", ("P1",), "dim_products breaks unique on product_id"),
        ("dim_dates", (None,), "dim_dates breaks not_null on date_id"),
        ("fact_sales", fact_sale("O2", customer_id="C9"), "foreign_key on customer_id"),
    ],
)
def test_verify_star_fails_on_constraint_violation(
    spark, tmp_path, table_name, row, complaint
):
    tables = {
        "fact_sales": [fact_sale("O1", salesperson_id=None)],
        "dim_customers": [("C1",)],
        "dim_products": [("P1",)],
        "dim_salesperson": [("S1",)],
        "dim_dates": [(1,)],
    }
    verify_star(Warehouse(spark, write_warehouse(tmp_path / "sound", **tables)))
    tables[table_name].append(row)
    with pytest.raises(ConstraintError, match=complaint):
        verify_star(Warehouse(spark, write_warehouse(tmp_path / "damaged", **tables)))


@pytest.mark.parametrize("load", [load_fact_incremental, load_star_incremental])
def test_earlier_rejects_are_preserved_and_not_appended_again(
    spark, tmp_path, output, load
):
    first_batch = [raw_sale(None, city=None)] * 2
    second_batch = [*first_batch, raw_sale("O2", product_id=None)]
    for batch_index, sales in enumerate([first_batch, second_batch]):
        load(
            spark,
            write_warehouse(tmp_path / str(batch_index), raw_sales=sales),
            output.root,
        )
    reasons = rows_of(output["sales_rejects"], "reason")
    assert reasons == [("no_order_id",), ("no_order_id",), ("no_product_id",)]


def test_star_load_resumes_after_failure_between_tables(
    spark, awkward_dir, tmp_path, output
):
    for table_name in ("dim_products", "fact_sales", "dim_locations"):
        with stopping_at(table_name, label="star"):
            load_star_incremental(spark, awkward_dir, output.root)
    counts_df = load_star_incremental(spark, awkward_dir, output.root)
    assert_crosschecks(counts_df, awkward_dir, "load_star_incremental")

    uninterrupted = Warehouse(spark, str(tmp_path / "unbroken"))
    load_star_incremental(spark, awkward_dir, uninterrupted.root)
    for name in (*STAR_TABLES, "dim_locations", "sales_rejects"):
        assert rows_of(output[name]) == rows_of(uninterrupted[name])


def test_in_place_star_load_only_appends_facts_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    warehouse = Warehouse(spark, shutil.copytree(awkward_dir, str(tmp_path / "star")))
    counts_df = load_star_incremental(spark, warehouse.root, warehouse.root)
    assert_crosschecks(counts_df, awkward_dir, "load_star_incremental")
    assert [write.mode for write in warehouse.table("fact_sales").history()] == [
        "replace",
        "append",
    ]
    rerun_df = load_star_incremental(
        spark, warehouse.root, warehouse.root, run_id="again"
    )
    assert set(rows_of(rerun_df, "rows_inserted", "rows_updated")) == {(0, 0)}


def test_backlog_load_matches_sequential_batch_loads(
    spark, awkward_dir, tmp_path, output
):
    source = Warehouse(spark, awkward_dir)
    sequential = Warehouse(spark, str(tmp_path / "in_turn"))
    sequential.start_from(source, "fact_sales", "dim_dates")
    for quarter_start in ("2024-01-01", "2024-04-01", "2025-07-01"):
        batch_df = source["raw_sales"].filter(
            trunc("loaded_at", "quarter") == quarter_start
        )
        load_facts(clean(batch_df), sequential)

    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        resume_batch_loads(spark, awkward_dir, output.root)
    assert rows_of(output["dim_dates"]) == rows_of(sequential["dim_dates"])
    assert rows_of(output["fact_sales"]) == rows_of(sequential["fact_sales"])


@pytest.mark.parametrize("table_name", ["dim_dates", "fact_sales"])
def test_partial_batch_resumes_without_data_loss_or_duplicates(
    spark, awkward_dir, output, table_name
):
    with stopping_at(table_name, label="quarter-2024-04-01"):
        resume_batch_loads(spark, awkward_dir, output.root)
    assert get_completed_batches(output) == {day("2024-01-01")}

    raw_df = Warehouse(spark, awkward_dir)["raw_sales"]
    assert load_backlog(raw_df, output) == [day("2024-04-01"), day("2025-07-01")]
    assert load_backlog(raw_df, output) == []
    appended_df = resume_batch_loads(spark, awkward_dir, output.root)
    assert_crosschecks(appended_df, awkward_dir, "resume_batch_loads")
    date_ids = rows_of(output["dim_dates"], "date_id")
    assert len(date_ids) == len(set(date_ids))


def test_completed_quarter_is_reloaded_only_when_it_has_new_rows(
    spark, tmp_path, output
):
    sales = [raw_sale("O1"), raw_sale("O2", loaded_at="2024-04-10")]
    resume_batch_loads(
        spark, write_warehouse(tmp_path / "april", raw_sales=sales), output.root
    )
    sales.append(raw_sale("O3", loaded_at="2024-05-10"))
    warehouse_dir = write_warehouse(tmp_path / "may", raw_sales=sales)
    assert load_backlog(Warehouse(spark, warehouse_dir)["raw_sales"], output) == [
        day("2024-04-01")
    ]
    output.table("fact_sales").compact()
    assert rows_of(
        resume_batch_loads(spark, warehouse_dir, output.root), "order_id", "batch_start"
    ) == [
        ("O1", day("2024-01-01")),
        ("O2", day("2024-04-01")),
        ("O3", day("2024-04-01")),
    ]


def test_loads_use_persisted_rules_and_reject_conflicting_options(
    spark, tmp_path, output
):
    warehouse_dir = write_warehouse(
        tmp_path / "extract", raw_sales=[raw_sale("o1", product_id="p1 ")]
    )
    build_star(spark, warehouse_dir, output.root, ignore_case=True)
    for load in (
        load_fact_incremental,
        load_star_incremental,
        resume_batch_loads,
        stream_fact_load,
    ):
        load(spark, warehouse_dir, output.root)
        assert rows_of(output["fact_sales"], "order_id", "product_id") == [("O1", "P1")]
    merged_df = merge_sale_corrections(spark, warehouse_dir, output.root)
    assert rows_of(merged_df, "load_action") == [("confirmed",)]

    output_snapshot = snapshot_files(output.root)
    with pytest.raises(ConstraintError, match="built under"):
        load_star_incremental(spark, warehouse_dir, output.root, ignore_case=False)
    with pytest.raises(ConstraintError, match="built under"):
        load_fact_incremental(spark, warehouse_dir, output.root, date_match="pair")
    assert snapshot_files(output.root) == output_snapshot


def test_ignore_case_fails_when_input_star_has_lowercase_keys(spark, tmp_path):
    warehouse_dir = write_warehouse(
        tmp_path, fact_sales=[fact_sale("o1")], raw_sales=[raw_sale("o1")]
    )
    with pytest.raises(ConstraintError, match="folded_key on order_id"):
        load_fact_incremental(spark, warehouse_dir, ignore_case=True)


def test_second_extract_is_deduplicated_independently_and_keeps_delivery_dates(
    spark, tmp_path
):
    second_extract_fields = {"loaded_at": "2025-01-01", "delivery_date": "07-01-2024"}
    sales = [raw_sale("O1"), raw_sale("O2"), raw_sale("o2 ")]
    sales += [
        raw_sale("o1", **second_extract_fields),
        raw_sale("O2", customer_id="unknown", **second_extract_fields),
    ]
    star_df = build_and_extend_star(spark, write_warehouse(tmp_path, raw_sales=sales))
    assert rows_of(
        star_df, "order_id", "customer_name", "date_id", "delivery_date", "extract_no"
    ) == [
        ("O1", "Customer One", 1, day("2024-01-09"), 1),
        ("O2", "Unknown Customer", 2, day("2024-01-07"), 2),
    ]


def test_each_extract_is_scanned_once_and_salespeople_and_dates_share_a_scan(
    spark, awkward_dir
):
    with scans_for_writes(spark) as scan_counts:
        star_df = build_and_extend_star(spark, awkward_dir)
    assert (scan_counts["raw_sales"], scan_counts["sales_clean"]) == (2, 12)
    assert_crosschecks(star_df, awkward_dir, "build_and_extend_star")


def test_shared_scan_matches_direct_load_of_salespeople_and_dates(spark):
    early, late = "2024-01-01", "2024-02-01"
    rows = [
        ("S1", "Zoe", late, late),
        ("S1", "Abe", early, late),
        ("S1", None, late, None),
    ]
    rows += [
        ("S2", "Bo", None, None),
        ("S2", "Al", None, late),
        (None, None, early, early),
    ]
    schema = "salesperson_id string, salesperson_name string, order_date date, delivery_date date"
    sales_df = make_df(spark, schema, rows * 2)
    loads = dimensions.SALESPEOPLE, dimensions.DATES
    for load, extracted_df in zip(
        loads, dimensions.extract_salespeople_and_dates(sales_df)
    ):
        target_df = make_df(spark, load.table, [])
        assert rows_of(load.merge(target_df, extracted_df)) == rows_of(
            load.merge(target_df, sales_df)
        )


def test_null_keys_are_checked_when_uniqueness_check_is_skipped(spark, tmp_path):
    warehouse = Warehouse(
        spark, write_warehouse(tmp_path, dim_products=[("P1",), ("P1",), (None,)])
    )
    with pytest.raises(
        ConstraintError, match=r"breaks not_null on product_id \(1 rows\)$"
    ):
        verify_star(warehouse, checked_unique=["dim_products"])


def test_in_place_corrections_write_only_changed_rows(spark, tmp_path):
    facts = [fact_sale("O1"), fact_sale("O2"), fact_sale("O3")]
    corrections = [raw_sale("O1", return_status="Returned"), raw_sale("O2")]
    warehouse = Warehouse(
        spark, write_warehouse(tmp_path, raw_sales=corrections, fact_sales=facts)
    )
    merged_df = merge_sale_corrections(spark, warehouse.root, warehouse.root)
    assert_crosschecks(merged_df, warehouse.root, "merge_sale_corrections")
    assert rows_of(warehouse["fact_sales"]) == rows_of(merged_df.drop("load_action"))
    merge_sale_corrections(spark, warehouse.root, warehouse.root)
    (write,) = warehouse.table("fact_sales").writes_after(0)
    assert rows_of(spark.read.parquet(write.path), "order_id") == [("O1",)]


def test_repair_recovers_members_adds_placeholders_and_is_idempotent(
    spark, tmp_path, output
):
    warehouse_dir = write_warehouse(
        tmp_path / "broken",
        raw_sales=[
            raw_sale("N1"),
            raw_sale("N2", customer_id="unused", product_id="P2"),
        ],
        dim_products=[("P2", "Stored")],
        dim_dates=[date_row(1, "2023-05-01"), (2,)],
        fact_sales=[
            fact_sale("O1"),
            fact_sale("O2", customer_id=None, product_id="P9", salesperson_id=None),
            fact_sale("O3", customer_id="C9", product_id="P2"),
            *(fact_sale(f"U{n}", date_id=n, customer_id="gone") for n in (None, 2, 3)),
        ],
    )
    for _ in range(2):
        repaired_df = repair_star(spark, warehouse_dir, output.root)
        assert rows_of(
            repaired_df, "order_id", "customer_name", "product_name", "unit_price"
        ) == [
            ("O1", "Customer One", "Product One", 10),
            ("O2", "Unknown Customer", "Unknown Product", None),
            ("O3", None, "Stored", None),
        ]
        reasons = [
            ("U2", "no_order_date"),
            ("U3", "no_date_row"),
            ("UNone", "no_date_id"),
        ]
        assert rows_of(output["sales_undated"], "order_id", "reason") == reasons
        assert rows_of(output["members_added"], "key_value", "origin") == [
            ("C1", "recovered"),
            ("C9", "placeholder"),
            ("P1", "recovered"),
            ("P9", "placeholder"),
            ("S1", "recovered"),
            ("Unknown", "placeholder"),
        ]
