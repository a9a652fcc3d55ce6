"""Join operators for loads and audits. Join keys match exactly, and null keys never match."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, isnotnull, isnull, lit, struct, when

from tallymart.operators.shaping import rebalance_for_write
from tallymart.operators.skew import Lookup, join_lookups, fits_broadcast
from tallymart.sources.scratch import materialize


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Add columns from the lookup table by joining on ``key``."""
    return join_lookups(df, Lookup(lookup_df.select(key, *columns), [key], how))


def update_from(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    changed: str | None = None,
    one_to_one: bool = False,
) -> DataFrame:
    """Update matched rows with the source's values, including nulls. Source keys must be unique.

    ``changed`` optionally names a column that flags whether any value changed, and is null for
    unmatched rows. Set ``one_to_one`` if the target's keys are also unique, to skip hot key
    detection.
    """
    incoming = source.select(*keys, struct(*columns).alias("_new"))
    new_values = col("_new")
    updates = {
        name: when(new_values.isNull(), col(name)).otherwise(new_values[name])
        for name in columns
    }
    if changed:
        updates[changed] = new_values != struct(*columns)
    if one_to_one:
        joined = target.join(incoming, list(keys), "left").select(
            *target.columns, "_new"
        )
    else:
        joined = join_lookups(target, Lookup(incoming, keys))
    return joined.withColumns(updates).drop("_new")


def upsert_rows(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert the source rows into the target. Unlike the other joins, matching is null-safe."""
    key = struct(*keys).alias("_key")
    unmatched = target.select("*", key).join(source.select(key), "_key", "left_anti")
    return unmatched.drop("_key").unionByName(source)


def flag_unmatched(
    df: DataFrame, tables: Mapping[str, DataFrame], *extra_lookups: Lookup
) -> DataFrame:
    """Add a ``no_<key>`` flag per key, true if the key is null or missing from its lookup table.

    If a table is too large to broadcast, the missing keys are computed first. They are few unless
    the data is badly broken, which avoids shuffling ``df``. ``extra_lookups`` are also joined.
    """
    lookups, flags = list(extra_lookups), {}
    for key, lookup_df in tables.items():
        lookup_keys = lookup_df.select(key).distinct()
        flag = f"no_{key}"
        if fits_broadcast(lookup_keys):
            flags[flag] = isnull(flag)
        else:
            lookup_keys = materialize(
                rebalance_for_write(find_missing_keys(df, lookup_df, [key]))
            )
            flags[flag] = isnull(key) | isnotnull(flag)
        lookups.append(Lookup(lookup_keys.withColumn(flag, lit(True)), [key]))
    return join_lookups(df, *lookups).withColumns(flags)


def filter_by_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose key is in the lookup table (semi join), keeping duplicates."""
    return join_lookups(
        df, Lookup(lookup_df.select(*keys).distinct(), keys, "left_semi")
    )


def find_unmatched_rows(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose key is null or not in the lookup table (anti join), keeping duplicates."""
    return join_lookups(
        df, Lookup(lookup_df.select(*keys).distinct(), keys, "left_anti")
    )


def find_missing_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct keys missing from the lookup table. A null key is listed once."""
    return (
        df.select(*keys)
        .distinct()
        .join(lookup_df.select(*keys), list(keys), "left_anti")
    )


def keys_not_in(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Return the distinct keys missing from the lookup table, with SQL ``NOT IN`` semantics.

    A null in the table makes the result empty, and a null key is kept only if the table is empty.
    Spark's native ``NOT IN`` is avoided because it broadcasts the table regardless of size.
    """
    has_null = lookup_df.agg(bool_or(isnull(key))).scalar()
    is_empty = has_null.isNull()
    return find_missing_keys(df, lookup_df, [key]).filter(
        is_empty | (~has_null & isnotnull(key))
    )


def filter_new_rows(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return source rows whose key is not yet in the target. Keys must be unique on each side.

    When only the source is small enough to broadcast, as in a daily incremental load, the target
    is scanned for the source keys instead of being shuffled.
    """
    target_keys = target.select(*keys)
    source_keys = source.select(*keys)

    def anti_join(existing_keys: DataFrame) -> DataFrame:
        return source.join(existing_keys, list(keys), "left_anti").select(
            *source.columns
        )

    if fits_broadcast(target_keys):
        return anti_join(target_keys)
    if fits_broadcast(source_keys):
        return anti_join(target_keys.join(source_keys, list(keys), "left_semi"))
    # The join's partition count is sized for the target, so rebalance the small output partitions.
    return rebalance_for_write(anti_join(target_keys))


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Join group aggregates onto each row, since a window would process a group in a single task.

    The input is read twice, and rows with a null key get null aggregates.
    """
    return join_lookups(df, Lookup(df.groupBy(*keys).agg(*aggregates), keys))
