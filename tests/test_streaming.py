"""Tests that streaming output is independent of micro-batch boundaries and restarts."""

import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallymart.crosscheck import crosscheck_sql
from tallymart.schemas import RAW_SALES
from tallymart.sources.scans import save_table
from tallymart.sources.warehouse import Warehouse
from tallymart.streaming.cleaning import stream_clean_sales
from tallymart.streaming.facts import stream_fact_load
from tallymart.streaming.monitors import (
    stream_daily_revenue,
    stream_latest_prices,
    stream_quality_counts,
)
from tallymart.streaming.runner import ROCKSDB_STATE_SETTINGS, TriggerConfig
from tests.support import (
    make_arrow_table,
    assert_crosschecks,
    fact_sale,
    query,
    raw_sale,
    rows_of,
    settings,
    stopping_at,
    write_warehouse,
)

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)
UPSERT_STREAMS = [
    (stream_clean_sales, "sales_clean", "clean_sales"),
    (stream_latest_prices, "latest_prices", "stream_latest_prices"),
    (stream_daily_revenue, "daily_revenue", "stream_daily_revenue"),
    (stream_quality_counts, "quality_counts", "stream_quality_counts"),
]


class LandingZone:
    """A warehouse copy with an empty raw sales directory for simulating file arrivals."""

    def __init__(self, source_dir, target_dir):
        self.sales = pq.read_table(f"{source_dir}/raw_sales.parquet")
        self.root = shutil.copytree(
            source_dir, target_dir, ignore=shutil.ignore_patterns("raw_sales*")
        )
        self.inbox = Path(self.root, "raw_sales.parquet")
        self.inbox.mkdir()
        self.opened = time.time() - 600

    def deliver(self, *tables, age_days=0):
        for table in tables:
            file_index = len(list(self.inbox.iterdir()))
            path = self.inbox / f"{file_index}.parquet"
            pq.write_table(table, path)
            mtime = self.opened + file_index - age_days * 86_400
            os.utime(path, (mtime, mtime))


@pytest.fixture
def landing(awkward_dir, tmp_path):
    return LandingZone(awkward_dir, str(tmp_path / "landing"))


def delete_last_commit(warehouse):
    """Delete the last checkpoint commit to simulate a crash between a batch's writes and commit."""
    commits_dir = next(Path(warehouse.root).glob("_checkpoints/*/commits"))
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(("stream", "table_name", "statement"), UPSERT_STREAMS)
def test_output_is_unaffected_by_batching_restarts_and_replays(
    spark, awkward_dir, landing, output, stream, table_name, statement
):
    def run_stream():
        return stream(spark, landing.root, output.root, ONE_FILE_PER_BATCH)

    sales = landing.sales
    assert run_stream().isEmpty()
    landing.deliver(sales[:90], sales[90:180])
    run_stream()
    delete_last_commit(output)
    run_stream()
    landing.deliver(sales[180:300], sales[300:])
    with stopping_at(table_name):
        run_stream()
    assert_crosschecks(run_stream(), awkward_dir, statement)


def test_fact_load_is_exactly_once_across_restarts(spark, awkward_dir, landing, output):
    def run_stream():
        return stream_fact_load(spark, landing.root, output.root, ONE_FILE_PER_BATCH)

    timestamps = landing.sales["loaded_at"]
    batches = [
        landing.sales.filter(pc.equal(timestamps, ts))
        for ts in timestamps.unique().sort()
    ]
    landing.deliver(*batches[:2])
    run_stream()
    delete_last_commit(output)
    landing.deliver(*batches[2:])
    with stopping_at("fact_sales", label="facts-1"):
        run_stream()
    appended_df = run_stream()

    expected = query(awkward_dir, crosscheck_sql("stream_fact_load"))
    assert rows_of(appended_df.drop("date_id")) == rows_of(expected.drop("date_id"))
    dates = output["dim_dates"]
    min_date_ids = rows_of(dates.groupBy("order_date").agg(F.min("date_id")))
    assert set(rows_of(appended_df, "order_date", "date_id")) <= set(min_date_ids)
    assert dates.select("date_id").distinct().count() == dates.count()
    assert set(rows_of(query(awkward_dir, "FROM dim_dates"))) < set(rows_of(dates))

    valid_sql = f"FROM ({crosscheck_sql('repaired_sales')}) WHERE order_id || product_id IS NOT NULL"
    rejects = output["arrival_rejects"]
    assert rejects.count() == len(landing.sales) - len(query(awkward_dir, valid_sql))
    assert set(rows_of(rejects, "reason")) == {
        ("no_date",),
        ("no_order_id",),
        ("no_product_id",),
    }


@pytest.mark.parametrize("files_per_batch", [1, 2, None])
def test_fact_load_orders_by_loaded_at_not_file_arrival(
    spark, tmp_path, output, files_per_batch
):
    def make_sale(order_id, load_month, quantity):
        return raw_sale(
            order_id, loaded_at=f"2024-0{load_month}-01", order_quantity=quantity
        )

    files = [
        [make_sale("O1", 3, 1), make_sale("O3", 3, 1), make_sale("O2", 2, 9)],
        [make_sale("O1", 2, 2), make_sale("O4", 1, 6)],
        [make_sale("O1", 1, 3), make_sale("O2", 2, 8), make_sale("O4", 1, 7)],
    ]
    landing = LandingZone(
        write_warehouse(tmp_path / "empty"), str(tmp_path / "landing")
    )
    landing.deliver(*(make_arrow_table(RAW_SALES, rows) for rows in files))
    appended_df = stream_fact_load(
        spark, landing.root, output.root, TriggerConfig(files_per_batch)
    )
    expected = [("O1", 3), ("O2", 8), ("O3", 1), ("O4", 6)]
    assert rows_of(appended_df, "order_id", "order_quantity") == expected
    assert (
        len(output.table("fact_sales").history()) - 1
        == {1: 3, 2: 2, None: 1}[files_per_batch]
    )


def test_streamed_sales_survive_minor_and_full_compaction(
    spark, tmp_path, output, monkeypatch
):
    monkeypatch.setattr("tallymart.sources.warehouse.MAX_LOOSE_WRITES", 3)
    sales = [raw_sale(f"O{n}", loaded_at=f"2024-0{n}-01") for n in range(1, 5)]
    source_dir = write_warehouse(tmp_path / "stored", fact_sales=[fact_sale("O0")])
    landing = LandingZone(source_dir, str(tmp_path / "landing"))
    table = output.table("fact_sales")
    landing.deliver(*(make_arrow_table(RAW_SALES, [sale]) for sale in sales))
    appended_rows = rows_of(
        stream_fact_load(spark, landing.root, output.root, ONE_FILE_PER_BATCH)
    )
    assert [row[0] for row in appended_rows] == ["O1", "O2", "O3", "O4"]
    assert [write.mode for write in table.current_writes()] == [
        "replace",
        "fold",
        "append",
    ]

    table.compact()
    rerun_df = stream_fact_load(spark, landing.root, output.root)
    assert rows_of(rerun_df) == appended_rows
    assert all(table.history()[-1].path in path for path in rerun_df.inputFiles())


def test_streaming_table_compacts_upserts(
    spark, awkward_dir, landing, output, monkeypatch
):
    monkeypatch.setattr("tallymart.streaming.monitors.MAX_PENDING_UPSERTS", 2)
    sales = landing.sales
    landing.deliver(sales[:50], sales[50:200], sales[200:300], sales[300:])
    totals = stream_daily_revenue(spark, landing.root, output.root, ONE_FILE_PER_BATCH)
    assert_crosschecks(totals, awkward_dir, "stream_daily_revenue")
    assert len(output.table("daily_revenue").current_writes()) == 2


def test_clean_sales_are_compacted_when_deltas_exceed_base_size(
    spark, awkward_dir, landing, output
):
    sales = landing.sales
    landing.deliver(sales[:5], sales[5:-5], sales[-5:])
    cleaned_df = stream_clean_sales(
        spark, landing.root, output.root, ONE_FILE_PER_BATCH
    )
    assert_crosschecks(cleaned_df, awkward_dir, "clean_sales")
    labels = [write.label for write in output.table("sales_clean").current_writes()]
    assert labels == ["", "clean-2", "clean-2-unkeyed"]


def test_stream_reads_landed_and_imported_rows_but_skips_uncommitted_writes(
    spark, awkward_dir, landing
):
    raw_table = Warehouse(spark, landing.root).table("raw_sales")
    landing.deliver(landing.sales[:100])
    imported_df = spark.createDataFrame(landing.sales[100:])
    with stopping_at("raw_sales"):
        raw_table.append(imported_df)
    raw_table.append(imported_df)
    counts = stream_quality_counts(spark, landing.root)
    assert_crosschecks(counts, awkward_dir, "stream_quality_counts")


def test_stream_reads_json_source(spark, awkward_dir, tmp_path):
    save_table(
        Warehouse(spark, awkward_dir)["raw_sales"], f"{tmp_path}/raw_sales.json", "json"
    )
    assert_crosschecks(
        stream_clean_sales(spark, str(tmp_path)), awkward_dir, "clean_sales"
    )


def test_stream_reads_late_arriving_file_with_old_mtime(
    spark, awkward_dir, landing, output
):
    landing.deliver(landing.sales[:100])
    stream_quality_counts(spark, landing.root, output.root)
    landing.deliver(landing.sales[100:], age_days=400)
    counts = stream_quality_counts(spark, landing.root, output.root)
    assert_crosschecks(counts, awkward_dir, "stream_quality_counts")


def test_stream_uses_utc_load_dates_and_restores_session_config(spark, awkward_dir):
    with settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        counts = stream_quality_counts(spark, awkward_dir)
    assert_crosschecks(counts, awkward_dir, "stream_quality_counts")
    assert [spark.conf.get(key, None) for key in ROCKSDB_STATE_SETTINGS] == [
        None
    ] * len(ROCKSDB_STATE_SETTINGS)


def test_stream_with_trigger_interval_runs_until_stopped(
    spark, awkward_dir, landing, output
):
    trigger = TriggerConfig(interval="1 second")
    landing.deliver(landing.sales)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_latest_prices, spark, landing.root, output.root, trigger
        )
        while not (future.done() or output.table("latest_prices").exists()):
            time.sleep(0.1)
        (stream,) = spark.streams.active
        stream.processAllAvailable()
        stream.stop()
        assert_crosschecks(future.result(), awkward_dir, "stream_latest_prices")


def test_stream_raises_on_missing_source(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="raw_sales"):
        stream_latest_prices(spark, str(tmp_path))


def test_stream_rejects_source_table_it_cannot_fully_read(spark, landing):
    raw_table = Warehouse(spark, landing.root).table("raw_sales")
    raw_table.append(spark.createDataFrame(landing.sales[:5]))
    with pytest.raises(ValueError, match="would miss"):
        stream_latest_prices(
            spark, landing.root, pace=TriggerConfig(interval="1 second")
        )
    raw_table.compact()
    with pytest.raises(ValueError, match="would miss"):
        stream_latest_prices(spark, landing.root)
