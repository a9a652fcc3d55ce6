"""Read raw sales as a stream and write each micro-batch to a warehouse exactly once."""

import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallymart.schemas import RAW_SALES
from tallymart.sources.scans import FORMAT_OPTIONS, file_stream
from tallymart.sources.scratch import materialize, scratch_scope
from tallymart.sources.warehouse import Warehouse

# Per-order or per-product state outgrows the heap, so it is stored on disk in RocksDB.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

BatchWriter = Callable[[DataFrame, Warehouse, str], object]


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size limits for a stream.

    ``files_per_batch`` or, if unset, ``gigabytes_per_batch`` limits each micro-batch so a backlog
    is committed incrementally. With an ``interval`` such as ``"1 minute"``, the stream runs until
    stopped. Without one, it stops once caught up and the next run resumes from the checkpoint.
    """

    files_per_batch: int | None = None
    gigabytes_per_batch: float | None = None
    interval: str | None = None

    def source_options(self) -> dict[str, int]:
        """Return the file source options that limit micro-batch size."""
        if self.files_per_batch:
            return {"maxFilesPerTrigger": self.files_per_batch}
        if self.gigabytes_per_batch:
            return {"maxBytesPerTrigger": math.ceil(self.gigabytes_per_batch * 2**30)}
        return {}

    def batches(self, num_files: int, num_bytes: int) -> int:
        """Return the number of micro-batches needed for the given file count and total size."""
        if self.files_per_batch:
            return math.ceil(num_files / self.files_per_batch)
        return (
            math.ceil(num_bytes / 2**30 / self.gigabytes_per_batch)
            if self.gigabytes_per_batch
            else 1
        )


CATCH_UP = TriggerConfig(gigabytes_per_batch=512)
SINGLE_BATCH = TriggerConfig()


def raw_sales_stream(source: Warehouse, pace: TriggerConfig = CATCH_UP) -> DataFrame:
    """Stream ``raw_sales`` from its delivered file or landing directory and committed imports.

    Only imports committed at call time are included, so the stream never reads a partial write.
    Later imports are picked up on the next run.
    """
    table = source.table("raw_sales")
    commits = table.current_writes()
    imports = [commit for commit in commits if commit.number]
    formats = {commit.file_format for commit in commits}
    if len(formats) > 1 or any(commit.mode != "append" for commit in imports):
        raise ValueError(
            f"a stream reads added files of one format and would miss {table.folder}"
        )
    if imports and pace.interval:
        raise ValueError(
            f"a stream with an interval would miss later imports to {table.folder}"
        )
    (file_format,) = formats
    reader = file_stream(
        source.spark, FORMAT_OPTIONS[file_format] | pace.source_options()
    )
    # The file stream source accepts a single file only through a glob pattern.
    relative_paths = ",".join(
        commit.path.removeprefix(f"{source.root}/") for commit in commits
    )
    return reader.load(f"{source.root}/{{{relative_paths}}}", file_format, RAW_SALES)


def run_stream(
    df: DataFrame,
    target: Warehouse,
    name: str,
    write_batch: BatchWriter,
    pace: TriggerConfig = CATCH_UP,
) -> None:
    """Pass the new and changed rows of each micro-batch to ``write_batch`` until the stream ends.

    The checkpoint is stored in the target warehouse. A batch replayed after a restart gets
    the same label, so its committed writes are not repeated.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            write_batch(
                batch, Warehouse(batch.sparkSession, target.root), f"{name}-{batch_id}"
            )

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    with _session_settings(df.sparkSession, ROCKSDB_STATE_SETTINGS):
        query = (
            df.writeStream.outputMode("update")
            .option("checkpointLocation", f"{target.root}/_checkpoints/{name}")
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_stateful_stream(
    df: DataFrame,
    target: Warehouse,
    name: str,
    write_batch: BatchWriter,
    pace: TriggerConfig = CATCH_UP,
) -> None:
    """Run a stateful stream with :func:`run_stream`, materializing each micro-batch first.

    Spark commits state as a batch is computed, so each batch is fully evaluated exactly once,
    even if ``write_batch`` reads it twice or skips it on a replay.
    """

    def write_materialized(batch: DataFrame, warehouse: Warehouse, label: str) -> None:
        write_batch(materialize(batch), warehouse, label)

    run_stream(df, target, name, write_materialized, pace)


@contextmanager
def _session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings that are not already set. A stream copies them when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
