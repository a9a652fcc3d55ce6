"""Materialize and cache intermediate results in ways that tolerate executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from tallymart.sources.folders import resolve_path

SCRATCH_DIR_SETTING = "spark.checkpoint.dir"

_scoped_scratch_paths: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    scratch_dir = (
        spark.conf.get(SCRATCH_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if scratch_dir:
        return scratch_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SCRATCH_DIR_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tallymart-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/tallymart/{prefix}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, partition_by: Sequence[str] = (), rows_per_file: int | None = None
) -> DataFrame:
    """Write the rows to a new scratch path and read them back.

    This truncates lineage, makes later reads repeatable and gives Spark accurate size statistics.
    The files are deleted when the enclosing :func:`scratch_scope` or the application exits.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "stage")
    options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
    rows.write.options(**options).partitionBy(*partition_by).parquet(path)
    if (scratch_paths := _scoped_scratch_paths.get()) is None:
        fs, hadoop_path = resolve_path(spark, path)
        fs.deleteOnExit(hadoop_path)
    else:
        scratch_paths.append(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's :func:`materialize` output on exit so streams don't accumulate files."""
    scratch_paths: list[str] = []
    token = _scoped_scratch_paths.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for path in scratch_paths:
            fs, hadoop_path = resolve_path(spark, path)
            fs.delete(hadoop_path, True)


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete its intermediate scratch files."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(materialize, build())


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the rows for the duration of the block so several outputs can reuse them.

    Lineage is preserved, so lost cache blocks can be recomputed.
    """
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
