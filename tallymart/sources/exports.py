"""Read and validate CSV sales exports line by line."""

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.functions import (
    col,
    count,
    left,
    length,
    lit,
    replace,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from tallymart.functions.csv_lines import (
    has_plain_numbers,
    is_header,
    is_well_formed,
    parse_text_fields,
)
from tallymart.operators.shaping import (
    conform_schema,
    rebalance_for_write,
    with_computed_once,
)
from tallymart.schemas import EXPORTED_SALE

REJECTED_VERDICTS = ("bad_shape", "bad_number")


def export_lines(
    reader: DataFrameReader | DataStreamReader, export_dir: str
) -> DataFrame:
    """Read a directory as ``file_name`` and ``line_text`` rows, in batch or streaming mode.

    Lines end in LF or CRLF; a carriage return anywhere else is part of a field.
    A large export may be split into part files under a ``file_name=<name>`` partition directory.
    """
    lines = reader.text(export_dir, lineSep="\n")
    if "file_name" in lines.columns:
        file_name = col("file_name").cast("string")
    else:
        # Spark URI-encodes the file name. Escape plus signs so they aren't decoded as spaces.
        file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    line = col("value")
    line_text = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    return lines.select(file_name.alias("file_name"), line_text.alias("line_text"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add each line's ``verdict`` and, for well-formed lines, the parsed string ``fields``.

    The verdict is the first match among ``blank``, ``header``, ``bad_shape`` (not exactly one
    well-formed field per column), ``bad_number`` and ``accepted``. Dates are validated later,
    during cleaning.
    """
    line, fields = col("line_text"), col("fields")
    parsed = when(
        is_well_formed(line, EXPORTED_SALE), parse_text_fields(line, EXPORTED_SALE)
    )
    verdict = (
        when(line.isNull() | (line == ""), "blank")
        .when(is_header(line, EXPORTED_SALE), "header")
        .when(fields.isNull(), "bad_shape")
        .when(~has_plain_numbers(fields, EXPORTED_SALE), "bad_number")
        .otherwise("accepted")
    )
    return with_computed_once(lines, {"fields": parsed}).withColumn("verdict", verdict)


def verdict_counts(classified: DataFrame) -> DataFrame:
    """Return the ``line_count`` per file and verdict."""
    return classified.groupBy("file_name", "verdict").agg(
        count("*").alias("line_count")
    )


def accepted_sales(classified: DataFrame) -> DataFrame:
    """Cast accepted lines to the sales schema, keeping ``file_name``."""
    accepted = classified.filter(col("verdict") == "accepted").select(
        "file_name", "fields.*"
    )
    return conform_schema(accepted, EXPORTED_SALE, keep=["file_name"])


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Return malformed lines with their file name and reason, excluding blanks and headers."""
    rejected = rebalance_for_write(
        classified.filter(col("verdict").isin(*REJECTED_VERDICTS))
    )
    return rejected.select("file_name", "line_text", col("verdict").alias("reason"))
