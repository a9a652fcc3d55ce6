"""Read files, catalog tables and file streams, and write DataFrames to files."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tallymart.functions.rows import explode_records
from tallymart.operators.shaping import add_columns, conform_schema

FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {"mode": "FAILFAST"},
    "csv": {
        "mode": "FAILFAST",
        "header": "true",
        "enforceSchema": "false",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}
# Spark's default for text files drops the microseconds.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def scan_table(
    spark: SparkSession,
    source: str | list[str],
    schema: StructType | None,
    source_format: str = "parquet",
) -> DataFrame:
    """Read files, or a catalog table if the format is ``table``.

    If ``schema`` is None, the stored schema is used. A record that does not match the schema
    fails the read. For CSV files that may contain malformed records, use
    :func:`tallymart.plans.ingest.import_export_files` instead.
    """
    if source_format == "table":
        table_df = spark.table(source)
        return table_df if schema is None else conform_schema(table_df, schema)
    if source_format not in FORMAT_OPTIONS:
        raise ValueError(f"unknown source format {source_format!r}")
    df = spark.read.load(source, source_format, schema, **FORMAT_OPTIONS[source_format])
    # Restore the column order, since Spark puts partition columns last.
    return (
        df if schema is None or df.columns == schema.names else df.select(*schema.names)
    )


def save_table(df: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Write a DataFrame to a new directory with the format options :func:`scan_table` uses."""
    if file_format not in FORMAT_OPTIONS:
        raise ValueError(f"unknown file format {file_format!r}")
    writer = df.write.options(
        **FORMAT_OPTIONS[file_format], timestampFormat=TIMESTAMP_FORMAT
    )
    writer.save(path, file_format)


def file_stream(spark: SparkSession, options: Mapping[str, Any]) -> DataStreamReader:
    """Return a file stream reader without Spark's default one-week limit on file age."""
    return spark.readStream.options(maxFileAge="36500d", **options)


def constant_rows(
    spark: SparkSession, records: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Build a small DataFrame from literals.

    Unlike ``createDataFrame``, this does not need Python on the executors.
    """
    return spark.range(1, numPartitions=1).select(explode_records(records))


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer prunes from joins and unions."""
    column_types = {field.name: field.dataType for field in schema}
    return add_columns(spark.range(1).select(), column_types).limit(0)
