"""Streaming updates to the cleaned sales table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions.rows import sortable_row
from tallymart.operators.repairs import drop_null_rows, select_null_rows, normalize_text
from tallymart.operators.shaping import rebalance_for_write
from tallymart.plans.cleaning import LABEL_COLUMNS, DEDUP_ORDER, repair
from tallymart.schemas import CLEAN_SALES
from tallymart.sources.warehouse import Warehouse
from tallymart.streaming.runner import (
    CATCH_UP,
    TriggerConfig,
    raw_sales_stream,
    run_stateful_stream,
)


def cleaned_updates(raw: DataFrame) -> DataFrame:
    """Return one cleaned row per order in each micro-batch, plus rows with a null ``order_id``.

    The state holds each order's top-ranked row before text normalization, because ranking uses
    the original text.
    """
    repaired = repair(raw).select(*CLEAN_SALES.names)
    deduplicated = (
        drop_null_rows(repaired, ["order_id"])
        .groupBy("order_id")
        .agg(F.min(sortable_row(DEDUP_ORDER)).alias("sale"))
        .select("order_id", *(f"sale.{name}" for name in DEDUP_ORDER))
    )
    sales = select_null_rows(repaired, ["order_id"]).unionByName(deduplicated)
    return normalize_text(sales, LABEL_COLUMNS)


def stream_clean_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Upsert incoming sales into ``sales_clean`` and return it. Output matches the batch job."""
    target = Warehouse(spark, output_dir)
    updates = cleaned_updates(raw_sales_stream(Warehouse(spark, data_dir), pace))
    run_stateful_stream(updates, target, "clean", _write_batch, pace)
    return target.table("sales_clean").read_or_empty()


def _write_batch(sales: DataFrame, target: Warehouse, label: str) -> None:
    table = target.table("sales_clean")
    table.upsert(drop_null_rows(sales, ["order_id"]), label)
    table.append(
        rebalance_for_write(select_null_rows(sales, ["order_id"])), f"{label}-unkeyed"
    )
    if table.has_outgrown_its_version():
        table.compact()
