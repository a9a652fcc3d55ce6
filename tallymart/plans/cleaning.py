"""Cleaning the raw sales extract: parse dates, repair values and deduplicate orders."""

import logging
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from tallymart.functions.rows import nulls_last
from tallymart.functions.text import folded_key
from tallymart.operators.constraints import ConstraintError, Unique, require
from tallymart.operators.counts import count_before_after
from tallymart.operators.ranking import (
    dedupe_keep_first,
    get_latest_per_key,
    purge_duplicated,
)
from tallymart.operators.repairs import (
    drop_null_rows,
    fill_defaults,
    fix_negative,
    normalize_text,
    parse_dates,
    swap_inverted,
)
from tallymart.schemas import (
    CLEAN_SALES,
    DATE,
    ID_COLUMNS,
    SALE_DATE_COLUMNS,
    SALE_DEFAULTS,
    UNKNOWN,
)
from tallymart.session import run_concurrently
from tallymart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

DuplicatePolicy = Literal["keep_first", "purge"]

# Categorical columns that reports group by. Names and ids are excluded from text normalization.
LABEL_COLUMNS = (
    "category",
    "sub_category",
    "payment_method",
    "city",
    "state",
    "region",
)

# Deduplication keeps each order's first row when sorted by these columns. Every column is a
# tiebreaker, so the result never depends on input order.
DEDUP_ORDER = tuple(
    dict.fromkeys(["customer_id", "order_date", *CLEAN_SALES.names[1:]])
)


def normalize_ids(raw: DataFrame) -> DataFrame:
    """Normalize ids that a case-insensitive database would treat as the same key."""
    normalized = {name: folded_key(name) for name in ID_COLUMNS}
    customer_id = normalized["customer_id"]
    normalized["customer_id"] = when(customer_id == UNKNOWN.upper(), UNKNOWN).otherwise(
        customer_id
    )
    return raw.withColumns(normalized)


def read_extract(source: Warehouse, ignore_case: bool = False) -> DataFrame:
    """Read the raw sales. With ``ignore_case``, uppercase ids and trim their trailing spaces."""
    return normalize_ids(source["raw_sales"]) if ignore_case else source["raw_sales"]


def repair(raw: DataFrame) -> DataFrame:
    """Drop sales without valid dates, fill defaults, and fix negative discounts and swapped dates."""
    return (
        parse_dates(raw, SALE_DATE_COLUMNS)
        .transform(drop_null_rows, SALE_DATE_COLUMNS)
        .transform(fill_defaults, SALE_DEFAULTS)
        .transform(fix_negative, ["discount"])
        .transform(swap_inverted, *SALE_DATE_COLUMNS)
    )


def clean(
    raw: DataFrame,
    columns: Sequence[str] = tuple(CLEAN_SALES.names),
    duplicates: DuplicatePolicy = "keep_first",
    from_files: bool = False,
) -> DataFrame:
    """Repair the sales, deduplicate orders and normalize labels in a single shuffle.

    A duplicated order keeps its first row by ``DEDUP_ORDER``; ``purge`` drops all of its rows.
    Selecting fewer ``columns`` returns the same rows and shuffles less data: tiebreakers
    after the last requested column cannot affect the result, so they are skipped.
    Set ``from_files`` to save a scan, but only if ``raw`` is read from files without a shuffle.
    """
    repaired = repair(raw)
    if duplicates == "keep_first":
        last_index = max(
            (DEDUP_ORDER.index(name) for name in columns if name in DEDUP_ORDER),
            default=0,
        )
        order_by = nulls_last(DEDUP_ORDER[: last_index + 1])
        deduped = dedupe_keep_first(repaired, ["order_id"], order_by, from_files)
    elif duplicates == "purge":
        deduped = purge_duplicated(repaired, ["order_id"], from_files)
    else:
        raise ValueError(f"unknown rule for duplicates {duplicates!r}")
    return normalize_text(
        deduped.select(*columns), [c for c in LABEL_COLUMNS if c in columns]
    )


def write_clean_sales(
    raw: DataFrame,
    target: Warehouse,
    duplicates: DuplicatePolicy = "keep_first",
    label: str = "",
    from_files: bool = False,
) -> DataFrame:
    """Write ``sales_clean`` and ``cleaning_counts``, and validate that order ids are unique."""
    cleaned = clean(raw, duplicates=duplicates, from_files=from_files)
    sales = target.table("sales_clean").replace(cleaned, label)

    def report_counts() -> None:
        counts = target.table("cleaning_counts").replace(
            count_before_after(raw, sales), label
        )
        if log.isEnabledFor(logging.INFO):
            log.info("%d raw rows gave %d cleaned sales", *counts.first())

    run_concurrently(
        target.spark,
        lambda: require("sales_clean", sales, [Unique(["order_id"])]),
        report_counts,
    )
    return sales


def clean_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ignore_case: bool = False,
) -> DataFrame:
    """Clean the raw extract, keeping one row per order, and return the written table."""
    raw = read_extract(Warehouse(spark, data_dir), ignore_case)
    return write_clean_sales(raw, Warehouse(spark, output_dir))


def clean_sales_purge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ignore_case: bool = False,
) -> DataFrame:
    """Clean the raw extract, removing every order that occurs more than once.

    Use this for extracts in which a duplicate order id makes all of its rows unreliable.
    """
    raw = read_extract(Warehouse(spark, data_dir), ignore_case)
    return write_clean_sales(raw, Warehouse(spark, output_dir), duplicates="purge")


def stage_raw_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Copy the extract to a staging table with parsed dates, back it up and return the backup.

    No rows are dropped. Unparseable dates become null or, if ``strict``, fail the job.
    """
    raw = Warehouse(spark, data_dir)["raw_sales"]
    target = Warehouse(spark, output_dir)
    staging = target.table("sales_staging")
    staging.replace(parse_dates(raw, SALE_DATE_COLUMNS, strict=strict))
    schema = staging.read_as_stored().schema
    if non_date_cols := [
        name for name in SALE_DATE_COLUMNS if schema[name].dataType != DATE
    ]:
        raise ConstraintError(f"sales_staging does not store {non_date_cols} as dates")
    return target.snapshot("sales_staging", "sales_staging_backup")


def latest_sale_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's most recent cleaned sale, with all columns."""
    sales = clean(Warehouse(spark, data_dir)["raw_sales"])
    return get_latest_per_key(sales, "customer_id", "order_date")
