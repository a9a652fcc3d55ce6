"""Ingest CSV exports into the raw sales table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from tallymart.schemas import EXPORTED_SALE, TEXT, build_schema
from tallymart.session import run_concurrently
from tallymart.sources.exports import (
    accepted_sales,
    export_lines,
    classify_lines,
    rejected_lines,
    verdict_counts,
)
from tallymart.sources.scans import file_stream
from tallymart.sources.scratch import cached
from tallymart.sources.warehouse import Warehouse
from tallymart.streaming.cleaning import stream_clean_sales
from tallymart.streaming.runner import CATCH_UP, TriggerConfig, run_stream

STREAM_NAME = "import"


def import_lines(lines: DataFrame, target: Warehouse, label: str = "") -> None:
    """Append valid lines to ``raw_sales`` and malformed lines to ``export_quarantine``.

    ``export_verdicts`` records line counts per file and verdict, including skipped lines.
    """
    with cached(classify_lines(lines)) as classified:
        sales = accepted_sales(classified).withColumn("loaded_at", current_timestamp())
        run_concurrently(
            target.spark,
            lambda: target.table("raw_sales").append(sales, label, notes=["file_name"]),
            lambda: target.table("export_quarantine").append(
                rejected_lines(classified), label
            ),
            lambda: target.table("export_verdicts").append(
                verdict_counts(classified), label
            ),
        )


def import_export_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Import new CSV exports from a directory and return all imported sales with their file name.

    The directory is read as a stream. The checkpoint tracks processed files, so a rerun does
    not reopen or reimport them.
    """
    target = Warehouse(spark, output_dir)
    lines = export_lines(file_stream(spark, pace.source_options()), data_dir)
    run_stream(lines, target, STREAM_NAME, import_lines, pace)
    schema = build_schema(EXPORTED_SALE, file_name=TEXT)
    imported = target.table("raw_sales").read_labelled(STREAM_NAME, schema)
    return imported.select("file_name", *EXPORTED_SALE.names)


def import_and_clean(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Validate and import new CSV exports from a directory and return the cleaned sales.

    The import appends to the raw table, which is then streamed into ``sales_clean``. Each stream
    has its own checkpoint, so a later run picks up new files and resumes any interrupted work.
    """
    if pace.interval:
        raise ValueError(
            "run this job again for each delivery instead of giving it an interval"
        )
    target = Warehouse(spark, output_dir)
    import_export_files(spark, data_dir, target.root, pace)
    if not target.table("raw_sales").exists():
        return target.table("sales_clean").read_or_empty()
    return stream_clean_sales(spark, target.root, target.root, pace)
