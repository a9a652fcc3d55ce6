"""Helpers for running NumPy and Arrow code over a DataFrame's texts in size-bounded slices."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymart.llm.columns import columns_except, sanitized_text
from tallymart.sources.folders import resolve_path
from tallymart.sources.scratch import new_scratch_path

# A task's working memory is a small multiple of the slice size, or of its longest text if larger.
SLICE_BYTES = 2**21
ROW_BYTES = 128
# Arrow batches are held off-heap in several copies, and default to as much as 64 MB each.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**20
# A task flushes its partial aggregates to Spark once they exceed this many keys.
MAX_BUFFERED_KEYS = 2**20

PACKAGE_DIR = Path(__file__).resolve().parent.parent
ARCHIVE_NAME = "tallymart-executors.zip"


def prepare_session(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, and ship the package to the executors."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Make the library importable on the executors, once per application."""
    sc = spark.sparkContext
    if not PACKAGE_DIR.is_dir() or any(
        path.endswith(ARCHIVE_NAME) for path in sc.listFiles
    ):
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module_path in PACKAGE_DIR.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(PACKAGE_DIR.parent))
    fs, archive_path = resolve_path(
        spark, f"{new_scratch_path(spark, 'code')}/{ARCHIVE_NAME}"
    )
    stream = fs.create(archive_path)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    sc.addPyFile(fs.makeQualified(archive_path).toString())


def with_computed_columns(
    docs: DataFrame, compute_fn: Callable[[pa.Array], Sequence], schema_ddl: str
) -> DataFrame:
    """Add the columns in ``schema_ddl``. ``compute_fn`` maps an array of texts to one array per column.

    Input columns with the same names are replaced. Only the text is sent to Python; the other
    columns stay in the JVM.
    """
    prepare_session(docs.sparkSession)
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    @arrow_udf(spark_schema)
    def compute_udf(texts: pa.Array) -> pa.Array:
        batches = (
            pa.record_batch(list(compute_fn(texts[row_slice])), arrow_schema)
            for row_slice in _iter_slices(texts)
        )
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    # Wrap the UDF in a generator so Spark does not re-evaluate it for each field or filter using it.
    computed_columns = inline(array(compute_udf(sanitized_text())))
    return docs.select(*columns_except(docs, spark_schema.names), computed_columns)


def aggregate_counts(
    docs: DataFrame,
    count_fn: Callable[..., Sequence],
    schema_ddl: str,
    *extra_columns: Column,
) -> DataFrame:
    """Apply ``count_fn`` to each slice of texts and ``extra_columns``, and sum the results by key.

    The first field of ``schema_ddl`` is the key. Each task pre-aggregates before the shuffle.
    """
    prepare_session(docs.sparkSession)
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)
    key_column, *value_columns = spark_schema.names

    def sum_by_key(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        groups = pa.Table.from_batches(batches, arrow_schema).group_by(
            key_column, use_threads=False
        )
        sums = groups.aggregate([(name, "sum") for name in value_columns])
        return sums.rename_columns(arrow_schema.names).cast(arrow_schema).to_batches()

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            for row_slice in _iter_slices(batch.column(0)):
                buffer.append(
                    pa.record_batch(
                        list(count_fn(*batch[row_slice].columns)), arrow_schema
                    )
                )
                if sum(map(len, buffer)) > 1.5 * MAX_BUFFERED_KEYS:
                    buffer = sum_by_key(buffer)
                    if sum(map(len, buffer)) > MAX_BUFFERED_KEYS:
                        yield from buffer
                        buffer = []
        yield from sum_by_key(buffer)

    partial_sums = docs.select(
        sanitized_text().alias("text"), *extra_columns
    ).mapInArrow(aggregate_partition, spark_schema)
    return partial_sums.groupBy(key_column).agg(
        *(F.sum(name).alias(name) for name in value_columns)
    )


def group_values_by_row(
    row_indices: np.ndarray, values: np.ndarray | pa.Array, row_count: int
) -> pa.ListArray:
    """Group ``values`` into one list per row. The input must be sorted by row index."""
    offsets = np.searchsorted(row_indices, np.arange(row_count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct integers. Sorting is faster here than hash-based ``np.unique``."""
    values = np.sort(values)
    return values[np.diff(values, prepend=values[:1] - 1) != 0]


def _iter_slices(texts: pa.Array) -> Iterator[slice]:
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_BYTES
    )
    boundaries = np.flatnonzero(np.diff(cumulative_bytes // SLICE_BYTES)) + 1
    for start, end in pairwise([0, *boundaries.tolist(), len(texts)]):
        yield slice(start, end)
        # Workers are reused, and Arrow's allocator would otherwise retain their peak memory.
        pa.default_memory_pool().release_unused()
