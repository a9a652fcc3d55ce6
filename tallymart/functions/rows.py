"""Row-level expressions over multiple columns."""

import operator
from collections.abc import Collection, Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    grouping,
    inline,
    isnull,
    lit,
    struct,
)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Empty input evaluates to false."""
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Empty input evaluates to true."""
    return reduce(operator.and_, conditions, lit(True))


def any_null(columns: Iterable[str]) -> Column:
    """Check whether any of the columns is null."""
    return any_of(isnull(name) for name in columns)


def is_grouped_by(grain: Collection[str], columns: Iterable[str]) -> Column:
    """Check whether a row belongs to the ``grain`` grouping set, among those over ``columns``."""
    return all_of(grouping(name) == int(name not in grain) for name in columns)


def nulls_last(columns: Iterable[str]) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [asc_nulls_last(name) for name in columns]


def sortable_row(columns: Iterable[str]) -> Column:
    """Pack the columns into a struct that sorts like :func:`nulls_last`, for use with ``min``."""
    return struct(
        *(
            field
            for name in columns
            for field in (isnull(name).alias(f"{name}_missing"), name)
        )
    )


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Explode each input row into one row per record. Values may be columns or literals."""
    structs = (
        struct(*(lit(value).alias(name) for name, value in record.items()))
        for record in records
    )
    return inline(array(*structs))
