"""Resumable loading of a backlog of extracts, batched by ingestion quarter."""

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, lit, trunc, unix_micros

from tallymart.functions.dates import utc_date
from tallymart.functions.rows import nulls_last
from tallymart.operators.joins import lookup_join, filter_new_rows
from tallymart.operators.ranking import (
    dedupe_keep_first,
    first_per_key,
    purge_duplicated,
)
from tallymart.operators.repairs import drop_null_rows
from tallymart.operators.shaping import union_all
from tallymart.plans.cleaning import DEDUP_ORDER, repair
from tallymart.plans.dimensions import build_new_date_rows
from tallymart.plans.facts import with_date_key
from tallymart.plans.rules import LoadRules, resolve_load_rules
from tallymart.schemas import FACT_SALES, SALE_DATE_COLUMNS, SALE_KEY
from tallymart.sources.scratch import materialize, scratch_scope
from tallymart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

BATCH_COLUMN = "batch_start"
LABEL_PREFIX = "quarter-"
MAX_QUARTER_LENGTH = datetime.timedelta(days=92)
SALE_COLUMNS = [name for name in FACT_SALES.names if name != "date_id"]


def get_completed_batches(target: Warehouse) -> set[datetime.date]:
    """Return the start dates of the committed batches.

    The label on a batch's fact table append serves as its checkpoint, so the rows and the
    checkpoint are committed atomically. The label includes the batch's row count and its
    latest ``loaded_at`` timestamp.
    """
    return {
        datetime.date.fromisoformat(label.removeprefix(LABEL_PREFIX).partition(".")[0])
        for label in target.table("fact_sales").labels()
        if label.startswith(LABEL_PREFIX)
    }


def load_backlog(
    raw: DataFrame,
    target: Warehouse,
    max_batches: int | None = None,
    rules: LoadRules = LoadRules(),
) -> list[datetime.date]:
    """Load up to ``max_batches`` pending batches, oldest first, and return their start dates.

    The result matches cleaning and loading each batch sequentially. However, batches are computed
    together and only committed sequentially, so the extract and the fact table are read once per
    run rather than once per batch.

    A committed quarter that has gained rows is reloaded. The load is insert-only, so this
    adds only the sales still missing from the fact table.
    """
    raw = rules.spell(raw).withColumn(
        BATCH_COLUMN, trunc(utc_date("loaded_at"), "quarter")
    )
    batch_stats = (
        raw.groupBy(BATCH_COLUMN)
        .agg(count("*"), unix_micros(F.max("loaded_at")))
        .collect()
    )
    labels = {
        start: f"{LABEL_PREFIX}{start}.{row_count}.{max_ts}"
        for start, row_count, max_ts in batch_stats
    }
    committed_labels = target.table("fact_sales").labels()
    pending = sorted(
        start for start in labels if labels[start] not in committed_labels
    )[:max_batches]
    if pending:
        with scratch_scope(target.spark):
            sales = materialize(_clean_each_batch(raw, pending, rules))
            _load_batches(
                sales, {start: labels[start] for start in pending}, target, rules
            )
    return pending


def read_backlog_sales(target: Warehouse) -> DataFrame:
    """Return the fact rows appended by backlog batches, with their batch and order date."""
    appended = (
        target.table("fact_sales")
        .read_noted(BATCH_COLUMN)
        .select(*FACT_SALES.names, BATCH_COLUMN)
    )
    with_dates = lookup_join(
        appended, target["dim_dates"], "date_id", ["order_date"], how="left"
    )
    return with_dates.select(
        *SALE_KEY,
        BATCH_COLUMN,
        "customer_id",
        "salesperson_id",
        "order_date",
        "order_quantity",
        "total_price",
        "discount",
        "return_status",
    )


def resume_batch_loads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trial_batches: int = 1,
) -> DataFrame:
    """Load a backlog into the fact table quarter by quarter, and return the appended sales.

    The oldest ``trial_batches`` are loaded first to surface errors early. The load then
    resumes from its checkpoint, as it would after any other interruption.
    """
    source = Warehouse(spark, data_dir)
    target = Warehouse(spark, output_dir)
    rules = resolve_load_rules(source, target)
    target.start_from(source, "fact_sales", "dim_dates")
    load_backlog(source["raw_sales"], target, trial_batches, rules)
    load_backlog(source["raw_sales"], target, rules=rules)
    return read_backlog_sales(target)


def _load_batches(
    sales: DataFrame,
    labels: dict[datetime.date, str],
    target: Warehouse,
    rules: LoadRules,
) -> None:
    fact = target.table("fact_sales")
    dates = target.table("dim_dates")
    new_dates = materialize(
        build_new_date_rows(dates.read(), sales, BATCH_COLUMN), [BATCH_COLUMN]
    )
    earliest = first_per_key(
        drop_null_rows(sales, SALE_KEY), SALE_KEY, [asc(BATCH_COLUMN)]
    )
    new_sales = filter_new_rows(earliest, fact.read(), SALE_KEY)
    all_dates = union_all([dates.read(), new_dates])
    new_facts = materialize(
        with_date_key(new_sales, all_dates, rules.date_match), [BATCH_COLUMN]
    )
    for start, label in labels.items():
        in_batch = col(BATCH_COLUMN) == start
        dates.append(new_dates.filter(in_batch), label)
        fact.append(new_facts.filter(in_batch), label, notes=[BATCH_COLUMN])
        log.info("loaded the batch of %s", start)


def _clean_each_batch(
    raw: DataFrame, batch_starts: list[datetime.date], rules: LoadRules
) -> DataFrame:
    # A plain range predicate on loaded_at is pushed down, so the scan skips other batches' files.
    midnight = datetime.time(tzinfo=datetime.UTC)
    first, last = (
        datetime.datetime.combine(day, midnight)
        for day in (batch_starts[0], batch_starts[-1])
    )
    in_range = col("loaded_at").between(first, lit(last) + MAX_QUARTER_LENGTH)
    batches = repair(raw.filter(in_range & col(BATCH_COLUMN).isin(batch_starts)))
    if rules.duplicates == "purge":
        deduped = purge_duplicated(batches, [BATCH_COLUMN, "order_id"])
    else:
        deduped = dedupe_keep_first(
            batches, [BATCH_COLUMN, "order_id"], nulls_last(DEDUP_ORDER)
        )
    return deduped.select(BATCH_COLUMN, *SALE_COLUMNS, *SALE_DATE_COLUMNS)
