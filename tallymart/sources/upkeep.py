"""Storage reporting and compaction for warehouse tables, which accumulate commit directories."""

from typing import NamedTuple

from tallymart.sources import folders
from tallymart.sources.warehouse import Warehouse


class FolderUsage(NamedTuple):
    """A write directory, its size in bytes, and whether its table still reads it."""

    path: str
    size: int
    in_use: bool


def list_folder_usage(warehouse: Warehouse) -> list[FolderUsage]:
    """List every table's write directories, marking superseded and uncommitted ones as unused.

    Nothing is deleted: the caller must determine whether a job is still reading or writing one.
    """
    usage = []
    for table in warehouse.written_tables():
        active = (
            {commit.path for commit in table.current_writes()}
            if table.exists()
            else set()
        )
        usage += [
            FolderUsage(
                path, folders.get_size_bytes(warehouse.spark, path), path in active
            )
            for path in table.attempts()
        ]
    return usage


def compact_tables(warehouse: Warehouse, min_commits: int) -> list[str]:
    """Compact tables with at least ``min_commits`` active commits and return their names.

    ``raw_sales`` is skipped because a stream would reprocess the rewritten rows as new data.
    """
    fragmented_tables = [
        table
        for table in warehouse.written_tables()
        if table.name != "raw_sales" and table.exists()
        if len(table.current_writes()) >= min_commits
    ]
    for table in fragmented_tables:
        table.compact()
    return [table.name for table in fragmented_tables]
