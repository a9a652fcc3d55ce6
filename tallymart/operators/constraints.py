"""Key, length and foreign key constraints. Files don't enforce them, so jobs count violations."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnull,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)

from tallymart.functions.rows import explode_records
from tallymart.operators.counts import count_by_columns
from tallymart.operators.repairs import drop_null_rows
from tallymart.operators.shaping import union_all
from tallymart.sources.scans import constant_rows


class ConstraintError(RuntimeError):
    """Raised when a table violates a constraint that its job guarantees."""


@dataclass(frozen=True)
class RowRule:
    """Row-level constraint. All row-level constraints are evaluated in a single pass."""

    name: str
    column: str
    broken: Column


@dataclass(frozen=True)
class Unique:
    """Unique constraint. Each extra row for a key is a violation; keys with a null are ignored."""

    keys: Sequence[str]

    def violations(self, rows: DataFrame) -> DataFrame:
        key_counts = count_by_columns(drop_null_rows(rows, self.keys), self.keys)
        return _summarize_violations(
            key_counts, "unique", ",".join(self.keys), col("row_count") - 1
        )


@dataclass(frozen=True)
class ForeignKey:
    """Foreign key constraint. Every non-null value must exist in the parent table."""

    column: str
    parent: DataFrame
    name: ClassVar[str] = "foreign_key"


Rule = RowRule | Unique | ForeignKey


def not_null(column: str) -> RowRule:
    """Build a NOT NULL constraint on the column."""
    return RowRule("not_null", column, isnull(column))


def max_length(column: str, limit: int) -> RowRule:
    """Build a constraint that limits the column to ``limit`` characters. Nulls are allowed."""
    return RowRule("max_length", column, length(column) > limit)


def primary_key(keys: Sequence[str]) -> list[Rule]:
    """Build the NOT NULL and unique constraints for a primary key."""
    return [*map(not_null, keys), Unique(keys)]


def count_violations(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``rule_name``, ``column_name`` and a ``violations`` count per rule, even if zero."""
    results = [rule.violations(rows) for rule in rules if isinstance(rule, Unique)]
    row_rules = [rule for rule in rules if not isinstance(rule, Unique)]
    if any(isinstance(rule, ForeignKey) for rule in row_rules):
        results.append(_count_row_and_foreign_key_violations(rows, row_rules))
    elif row_rules:
        counts = rows.agg(
            array(*(count_if(rule.broken) for rule in row_rules)).alias("broken")
        )
        records = (
            {
                "rule_name": rule.name,
                "column_name": rule.column,
                "violations": col("broken")[i],
            }
            for i, rule in enumerate(row_rules)
        )
        results.append(counts.select(explode_records(records)))
    return union_all(results)


def require(table_name: str, rows: DataFrame, rules: Sequence[Rule]) -> None:
    """Validate the rows and raise :class:`ConstraintError` listing any violated rules."""
    results = count_violations(rows, rules).collect()
    failures = [
        f"{rule} on {column} ({count} rows)" for rule, column, count in results if count
    ]
    if failures:
        raise ConstraintError(f"{table_name} breaks {', '.join(failures)}")


def _count_row_and_foreign_key_violations(
    rows: DataFrame, rules: Sequence[RowRule | ForeignKey]
) -> DataFrame:
    """Count foreign key and row-level violations in one scan by counting rows per value."""

    def build_check_key(rule_index: int, rule: RowRule | ForeignKey) -> Column:
        """Pair the rule index with the foreign key, or an unmatched sentinel if a row rule fails."""
        value = (
            col(rule.column) if isinstance(rule, ForeignKey) else when(rule.broken, "")
        )
        return struct(
            lit(rule_index).alias("rule"), value.cast("string").alias("value")
        )

    check_keys = [
        build_check_key(rule_index, rule) for rule_index, rule in enumerate(rules)
    ]
    value_counts = count_by_columns(
        rows.select(inline(array(*check_keys))).dropna(), ["rule", "value"]
    )
    parent_keys = union_all(
        rule.parent.select(check_key.alias("claim")).select("claim.*")
        for rule, check_key in zip(rules, check_keys)
        if isinstance(rule, ForeignKey)
    )
    rule_indices = constant_rows(
        rows.sparkSession, ({"rule": n} for n in range(len(rules)))
    )
    violations = union_all(
        [rule_indices, value_counts.join(parent_keys, ["rule", "value"], "left_anti")]
    )
    counts = violations.groupBy("rule").agg(
        zeroifnull(F.sum("row_count")).alias("violations")
    )
    return counts.select(
        lit([rule.name for rule in rules])[col("rule")].alias("rule_name"),
        lit([rule.column for rule in rules])[col("rule")].alias("column_name"),
        "violations",
    )


def _summarize_violations(
    key_counts: DataFrame, rule_name: str, column_name: str, violation_count: Column
) -> DataFrame:
    return key_counts.agg(
        lit(rule_name).alias("rule_name"),
        lit(column_name).alias("column_name"),
        zeroifnull(F.sum(violation_count)).alias("violations"),
    )
