"""A directory of Parquet tables with atomic commits and support for idempotent writes.

Each write goes to a new numbered directory and is committed by Spark's ``_SUCCESS`` marker::

    fact_sales.parquet                  externally delivered data (or .orc, .json, .csv)
    fact_sales/00000001-append-june/    appended rows
    fact_sales/00000002-fold-/          a compaction that supersedes the earlier appends
    fact_sales/00000003-replace-/       a new base version that supersedes all of the above

Nothing is overwritten or deleted, so an interrupted job never leaves a partial table, a job can
read the table it writes to, and load cost scales with the rows added rather than the table size.
A write's optional label is an idempotency key: repeating it is a no-op, which makes reruns safe.
Each table supports only one writer at a time.
"""

import logging
import re
from collections.abc import Iterable, Sequence
from functools import partial
from itertools import groupby, starmap
from operator import attrgetter
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnotnull
from pyspark.sql.types import StructType

from tallymart.operators.joins import upsert_rows
from tallymart.operators.ranking import first_per_key
from tallymart.operators.shaping import coerce_schema, conform_schema, union_all
from tallymart.schemas import (
    PRIMARY_KEYS,
    METADATA_COLUMNS,
    PARTITION_COLUMNS,
    SCHEMAS,
    SORT_COLUMNS,
    build_schema,
)
from tallymart.session import run_concurrently
from tallymart.sources import folders
from tallymart.sources.scans import FORMAT_OPTIONS, empty_table, scan_table
from tallymart.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

LABEL_PATTERN = re.compile(r"[\w.-]*")
WRITE_PREFIX = "[0-9]*-{replace,append,upsert,fold}-"
COPY_LABEL = "copy"
# Compaction threshold for Table.tidy, applied separately to appends and to all other commits.
MAX_LOOSE_WRITES = 32


class Tables(Protocol):
    """Tables by name: a :class:`Warehouse`, or a plain dictionary of DataFrames."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


class Commit(NamedTuple):
    """A completed write to a table."""

    mode: str
    label: str
    path: str
    file_format: str = "parquet"
    number: int = 0


class Table:
    """A warehouse table stored as a sequence of commits."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.name = name
        self.schema = SCHEMAS.get(name)
        self.folder = f"{root}/{name}"

    def delivery(self) -> Commit | None:
        """Return the externally delivered file or directory as a commit, or None if absent."""
        paths = folders.glob_paths(
            self.spark, f"{self.folder}.{{{','.join(FORMAT_OPTIONS)}}}"
        )
        formats = [path.rpartition(".")[2] for path in paths]
        if len(formats) > 1:
            raise ValueError(
                f"{self.folder} is delivered in several formats: {formats}"
            )
        return (
            Commit("replace", "", f"{self.folder}.{formats[0]}", formats[0])
            if formats
            else None
        )

    def history(self) -> list[Commit]:
        """Return all commits, oldest first."""
        delivery = self.delivery()
        return ([delivery] if delivery else []) + self._finished("*")

    def attempts(self) -> list[str]:
        """Return all write directories, committed or not, oldest first."""
        paths = folders.glob_paths(self.spark, f"{self.folder}/{WRITE_PREFIX}*")
        return [f"{self.folder}/{path.split('/')[-1]}" for path in paths]

    def exists(self) -> bool:
        """Return whether the table has delivered data or a committed write."""
        return bool(self.history())

    def labels(self) -> set[str]:
        """Return all non-empty commit labels."""
        return {commit.label for commit in self.history() if commit.label}

    def read(self) -> DataFrame:
        """Read the current snapshot with the declared schema. Later writes don't affect it."""
        return self._current_rows(self.schema)

    def read_with_notes(self) -> DataFrame:
        """Read the current snapshot with its ``METADATA_COLUMNS``, null where not written."""
        return self._current_rows(self._noted_schema())

    def read_noted(self, metadata_col: str) -> DataFrame:
        """Read inserted rows where ``metadata_col`` is not null.

        Delivered data, copied data and upserts are not scanned.
        """
        commits = [
            c for c in self.current_writes() if c.number and c.label != COPY_LABEL
        ]
        inserts = [commit for commit in commits if commit.mode != "upsert"]
        return self.read_writes(inserts, self._noted_schema()).filter(
            isnotnull(metadata_col)
        )

    def read_or_empty(self) -> DataFrame:
        """Read the table, or return an empty DataFrame with its declared schema if missing."""
        return (
            self.read()
            if self.exists()
            else empty_table(self.spark, SCHEMAS[self.name])
        )

    def read_as_stored(self) -> DataFrame:
        """Read the table with the physical schema of its files."""
        return self._current_rows(None)

    def read_labelled(self, prefix: str, schema: StructType) -> DataFrame:
        """Read the commits whose label starts with ``prefix``."""
        commits = [
            commit for commit in self.history() if commit.label.startswith(prefix)
        ]
        return self.read_writes(commits, schema)

    def read_writes(self, commits: Sequence[Commit], schema: StructType) -> DataFrame:
        """Read the given commits, or return an empty DataFrame if there are none."""
        return (
            self._scan(commits, schema) if commits else empty_table(self.spark, schema)
        )

    def writes_after(self, commit_number: int) -> list[Commit]:
        """Return the commits after ``commit_number``. Delivered data is commit 0."""
        return [commit for commit in self.history() if commit.number > commit_number]

    def keeps_writes_after(self, commit_number: int) -> bool:
        """Return whether all write directories after ``commit_number`` are still present."""
        later = [
            path
            for path in self.attempts()
            if _parse_commit_number(path) > commit_number
        ]
        return len(later) == self._next_number() - 1 - commit_number

    def replace(
        self, df: DataFrame, label: str = "", notes: Sequence[str] = ()
    ) -> DataFrame:
        """Replace the table's contents and return the written rows.

        ``notes`` lists load metadata columns to store alongside the declared columns.
        """
        return self._write("replace", df, label, notes)

    def append(
        self, df: DataFrame, label: str = "", notes: Sequence[str] = ()
    ) -> DataFrame:
        """Append rows and return them as written. The caller must ensure their keys are new."""
        return self._write("append", df, label, notes)

    def upsert(
        self, df: DataFrame, label: str = "", notes: Sequence[str] = ()
    ) -> DataFrame:
        """Upsert rows by primary key and return them as written."""
        if self.name not in PRIMARY_KEYS:
            raise ValueError(f"{self.name} has no declared key to upsert by")
        return self._write("upsert" if self.exists() else "replace", df, label, notes)

    def compact(self) -> DataFrame:
        """Rewrite the table as a single base version to make reads cheaper."""
        return self.replace(
            self.read_with_notes(), notes=list(METADATA_COLUMNS.get(self.name, ()))
        )

    def tidy(self) -> None:
        """Compact as needed to limit active commits, usually without rewriting the base version."""
        commits = self.current_writes()
        appends = [commit for commit in commits if commit.mode == "append"]
        if len(commits) - len(appends) >= MAX_LOOSE_WRITES:
            self.compact()
        elif len(appends) >= MAX_LOOSE_WRITES:
            df = self._scan(appends, self._noted_schema())
            self._write("fold", df, "", list(METADATA_COLUMNS.get(self.name, ())))

    def has_outgrown_its_version(self) -> bool:
        """Return whether the commits since the base version exceed it in total size.

        Compacting only at that point keeps write amplification bounded as the table grows.
        """
        base_size, *delta_sizes = (
            folders.get_size_bytes(self.spark, c.path) for c in self.current_writes()
        )
        return sum(delta_sizes) > base_size

    def current_writes(self) -> list[Commit]:
        """Return the active commits: the latest base version and later commits not superseded."""
        commits = self.history()
        if not commits:
            raise FileNotFoundError(
                f"no table is delivered or written at {self.folder}"
            )
        base_indices = [
            index for index, commit in enumerate(commits) if commit.mode == "replace"
        ]
        last_compaction = max(
            (c.number for c in commits if c.mode == "fold"), default=0
        )
        current = commits[max(base_indices, default=0) :]
        return [c for c in current if c.mode != "append" or c.number > last_compaction]

    def _noted_schema(self) -> StructType | None:
        return self.schema and build_schema(
            self.schema, **METADATA_COLUMNS.get(self.name, {})
        )

    def _current_rows(self, schema: StructType | None) -> DataFrame:
        commits = self.current_writes()
        df = self._scan(
            [commit for commit in commits if commit.mode != "upsert"], schema
        )
        upserts = [commit for commit in commits if commit.mode == "upsert"]
        if not upserts:
            return df
        changes = self._scan(upserts, df.schema).withColumn(
            "_file", col("_metadata.file_path")
        )
        latest = first_per_key(changes, PRIMARY_KEYS[self.name], [desc("_file")]).drop(
            "_file"
        )
        return upsert_rows(df, latest, PRIMARY_KEYS[self.name])

    def _scan(self, commits: Sequence[Commit], schema: StructType | None) -> DataFrame:
        def scan_group(file_format: str, commit_group: Iterable[Commit]) -> DataFrame:
            paths = [commit.path for commit in commit_group]
            if file_format != "csv" or schema is None or self.schema is None:
                return scan_table(self.spark, paths, schema, file_format)
            # A delivered CSV file has exactly the declared columns and no metadata columns.
            return coerce_schema(
                scan_table(self.spark, paths, self.schema, file_format), schema
            )

        return union_all(
            starmap(scan_group, groupby(commits, attrgetter("file_format")))
        )

    def _write(
        self, mode: str, df: DataFrame, label: str, notes: Sequence[str]
    ) -> DataFrame:
        if not LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"a label holds only letters, digits, '_', '.' and '-': {label!r}"
            )
        if self.schema is not None:
            df = conform_schema(df, self.schema, keep=notes)
        commits = self._finished(label) if label else []
        if not commits:
            commits = [
                Commit(
                    mode,
                    label,
                    f"{self.folder}/{self._next_number():08d}-{mode}-{label}",
                )
            ]
            if self.name in SORT_COLUMNS:
                df = df.sortWithinPartitions(*SORT_COLUMNS[self.name])
            writer = df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            )
            writer.partitionBy(*PARTITION_COLUMNS.get(self.name, ())).parquet(
                commits[0].path
            )
        return self._scan(commits, df.schema)

    def _finished(self, label_glob: str) -> list[Commit]:
        markers = folders.glob_paths(
            self.spark, f"{self.folder}/{WRITE_PREFIX}{label_glob}/_SUCCESS"
        )
        dir_names = (marker.split("/")[-2] for marker in markers)
        return [
            Commit(
                *name.split("-", 2)[1:],
                f"{self.folder}/{name}",
                number=_parse_commit_number(name),
            )
            for name in dir_names
        ]

    def _next_number(self) -> int:
        attempts = self.attempts()
        return _parse_commit_number(attempts[-1]) + 1 if attempts else 1


class Warehouse:
    """The tables under a root directory, which defaults to a new shared scratch path."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            new_scratch_path(spark, "output") if root is None else str(root).rstrip("/")
        )
        if root is None:
            log.info("no output folder given; writing to %s", self.root)

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name).read()

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which need not exist yet."""
        return Table(self.spark, self.root, name)

    def written_tables(self) -> list[Table]:
        """Return the tables with at least one write, committed or not."""
        paths = folders.glob_paths(self.spark, f"{self.root}/*/{WRITE_PREFIX}*")
        names = {path.split("/")[-2] for path in paths}
        return [self.table(name) for name in sorted(names) if "." not in name]

    def as_stored(self, *names: str) -> dict[str, DataFrame]:
        """Read the named tables with the physical schemas of their files."""
        reads = (self.table(name).read_as_stored for name in names)
        return dict(zip(names, run_concurrently(self.spark, *reads)))

    def snapshot(self, name: str, copy_name: str, label: str = "") -> DataFrame:
        """Write an independent copy of a table, and return it."""
        return self.table(copy_name).replace(self[name], label)

    def stored(self, name: str, source: "Warehouse") -> DataFrame:
        """Read a table from this warehouse, falling back to ``source``, then an empty DataFrame."""
        return (
            (self if self.table(name).exists() else source).table(name).read_or_empty()
        )

    def start_from(self, source: "Warehouse", *names: str) -> None:
        """Seed any missing tables from ``source`` so a load can append to them."""
        missing = [table for table in map(self.table, names) if not table.exists()]
        copies = (
            partial(t.replace, self.stored(t.name, source), COPY_LABEL) for t in missing
        )
        run_concurrently(self.spark, *copies)

    def fingerprint(self, *names: str) -> str:
        """Return a digest, usable as a label, that is stable until the tables' files change."""
        commits = [
            commit for name in names for commit in self.table(name).current_writes()
        ]
        return folders.fingerprint(self.spark, [commit.path for commit in commits])


def _parse_commit_number(path: str) -> int:
    return int(path.split("/")[-1].split("-")[0])
