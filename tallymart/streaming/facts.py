"""Streaming insert-only load of the sales fact table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    percentile_approx,
    size,
    struct,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from tallymart.functions.dates import parse_day_first_date
from tallymart.functions.rows import any_of, nulls_last
from tallymart.operators.joins import filter_new_rows
from tallymart.operators.ranking import first_per_key
from tallymart.operators.repairs import drop_null_rows
from tallymart.operators.shaping import rebalance_for_write
from tallymart.plans.cleaning import repair
from tallymart.plans.dimensions import build_new_date_rows
from tallymart.plans.facts import CORRECTABLE_COLUMNS, missing_key_reason, with_date_key
from tallymart.plans.rules import DateMatch, LoadRules, resolve_load_rules
from tallymart.schemas import FACT_SALES, SALE_DATE_COLUMNS, SALE_KEY
from tallymart.session import run_concurrently
from tallymart.sources.scratch import materialize, scratch_scope
from tallymart.sources.warehouse import Warehouse
from tallymart.streaming.runner import (
    SINGLE_BATCH,
    CATCH_UP,
    TriggerConfig,
    raw_sales_stream,
    run_stream,
)

STREAM_NAME = "facts"
ARRIVAL_METADATA_COLUMNS = ("order_date", "loaded_at")
# Deduplication keeps the earliest loaded row, breaking ties by the other columns, ascending.
ARRIVAL_ORDER = (
    "loaded_at",
    "customer_id",
    "order_date",
    "salesperson_id",
    *CORRECTABLE_COLUMNS,
    "delivery_date",
)


def load_arrivals(
    raw: DataFrame,
    target: Warehouse,
    label: str,
    pace: TriggerConfig = CATCH_UP,
    rules: LoadRules = LoadRules(),
) -> None:
    """Append new sales to the fact table and invalid rows to ``arrival_rejects``.

    Files can arrive out of order, so all pending rows are staged with their ``file`` column,
    then committed in ``loaded_at`` ranges, oldest first and as large as ``pace`` allows.
    Rows are deduplicated against the fact table, so duplicates are detected however late they
    arrive and the stream is stateless.
    """
    rejects = target.table("arrival_rejects")
    valid_sales = drop_null_rows(repair(rules.spell(raw)), SALE_KEY)
    staged, _ = run_concurrently(
        target.spark,
        lambda: materialize(valid_sales.select(*SALE_KEY, *ARRIVAL_ORDER, "file")),
        lambda: rejects.append(_rejected_rows(raw.drop("file")), label),
    )
    for batch in _split_by_load_time(staged, pace):
        with scratch_scope(target.spark):
            _commit(batch.drop("file"), target, label, rules.date_match)
    rejects.tidy()


def stream_fact_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Append the earliest valid row per order and product, and return the appended sales.

    Pending rows are processed in ``loaded_at`` order, with equal timestamps in the same batch,
    regardless of their source files or ``pace``.
    """
    source = Warehouse(spark, data_dir)
    target = Warehouse(spark, output_dir)
    file_metadata = struct(
        xxhash64("_metadata.file_path").alias("id"), "_metadata.file_size"
    )
    raw = raw_sales_stream(source, SINGLE_BATCH).withColumn("file", file_metadata)
    load_batch = partial(
        load_arrivals, pace=pace, rules=resolve_load_rules(source, target)
    )
    target.start_from(source, "fact_sales", "dim_dates")
    run_stream(raw, target, STREAM_NAME, load_batch, pace)
    appended = target.table("fact_sales").read_noted("loaded_at")
    return appended.select(*FACT_SALES.names, *ARRIVAL_METADATA_COLUMNS)


def _split_by_load_time(staged: DataFrame, pace: TriggerConfig) -> list[DataFrame]:
    """Split rows into similarly sized ``loaded_at`` ranges, one per batch their files require."""
    files = staged.select("file.*").distinct()
    num_batches = pace.batches(
        *files.agg(count("*"), zeroifnull(F.sum("file_size"))).first()
    )
    if num_batches <= 1:
        return [staged]
    load_time = unix_micros("loaded_at")
    bounds = staged.agg(
        percentile_approx(load_time, [n / num_batches for n in range(1, num_batches)])
    ).first()[0]
    bounds = sorted(set(bounds))
    batch_index = size(F.filter(lit(bounds), lambda bound: bound < load_time))
    partitioned = materialize(staged.withColumn("step", batch_index), ["step"])
    return [
        partitioned.filter(col("step") == n).drop("step")
        for n in range(len(bounds) + 1)
    ]


def _commit(
    batch: DataFrame, target: Warehouse, label: str, date_match: DateMatch
) -> None:
    fact = target.table("fact_sales")
    dates = target.table("dim_dates")
    min_order_id, max_order_id = batch.agg(F.min("order_id"), F.max("order_id")).first()
    if min_order_id is None:
        return
    # Order IDs increase over time, so this filter lets the scan skip most of the fact table.
    existing = fact.read().filter(col("order_id").between(min_order_id, max_order_id))
    deduplicated = first_per_key(batch, SALE_KEY, nulls_last(ARRIVAL_ORDER))
    new_sales = materialize(filter_new_rows(deduplicated, existing, SALE_KEY))
    # Don't reuse labels: a replay may produce different ranges, so idempotency relies on the keys.
    dates.append(build_new_date_rows(dates.read(), new_sales))
    label = f"{label}-{fact.history()[-1].number}"
    fact.append(
        with_date_key(new_sales, dates.read(), date_match),
        label,
        ARRIVAL_METADATA_COLUMNS,
    )
    dates.tidy()
    fact.tidy()


def _rejected_rows(raw: DataFrame) -> DataFrame:
    missing_date = any_of(
        parse_day_first_date(col(name)).isNull() for name in SALE_DATE_COLUMNS
    )
    reason = when(missing_date, "no_date").otherwise(missing_key_reason())
    return rebalance_for_write(
        raw.withColumn("reason", reason).filter(isnotnull("reason"))
    )
