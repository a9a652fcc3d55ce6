"""Load rules that are set when a star schema is built and enforced on every later load."""

from dataclasses import asdict, dataclass, replace
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallymart.functions.text import folded_key
from tallymart.operators.constraints import ConstraintError, RowRule, require
from tallymart.plans.cleaning import DuplicatePolicy, clean, normalize_ids
from tallymart.schemas import SALE_KEY
from tallymart.sources.scans import constant_rows
from tallymart.sources.warehouse import Warehouse

DateMatch = Literal["order_date", "pair"]

RULES_TABLE = "star_rules"


@dataclass(frozen=True)
class LoadRules:
    """Settings for order deduplication, date key matching and ID case sensitivity."""

    duplicates: DuplicatePolicy = "keep_first"
    date_match: DateMatch = "order_date"
    ignore_case: bool = False

    def spell(self, raw_sales: DataFrame) -> DataFrame:
        """Normalize the IDs in raw sales if ``ignore_case`` is set."""
        return normalize_ids(raw_sales) if self.ignore_case else raw_sales

    def clean(self, raw_sales: DataFrame, from_files: bool = False) -> DataFrame:
        return clean(
            self.spell(raw_sales), duplicates=self.duplicates, from_files=from_files
        )

    def record(self, target: Warehouse, label: str = "") -> None:
        target.table(RULES_TABLE).replace(
            constant_rows(target.spark, [asdict(self)]), label
        )


def resolve_load_rules(
    source: Warehouse, target: Warehouse, **requested: str | bool | None
) -> LoadRules:
    """Return the star schema's load rules, validating them before anything is written.

    Requested rules that conflict with the stored ones are rejected, as they could duplicate sales.
    If none are stored, the requested rules apply, but ``ignore_case`` requires the existing keys
    to be case-normalized already.
    """
    requested = {name: value for name, value in requested.items() if value is not None}
    rules_warehouse = next(
        (star for star in (target, source) if star.table(RULES_TABLE).exists()), None
    )
    stored_rules = (
        LoadRules(**rules_warehouse[RULES_TABLE].first().asDict())
        if rules_warehouse
        else LoadRules()
    )
    rules = replace(stored_rules, **requested)
    if rules_warehouse and rules != stored_rules:
        raise ConstraintError(
            f"the star was built under {stored_rules}, not under {rules}"
        )
    if rules.ignore_case and not rules_warehouse:
        case_constraints = [
            RowRule("folded_key", key, col(key) != folded_key(key)) for key in SALE_KEY
        ]
        require("fact_sales", target.stored("fact_sales", source), case_constraints)
    if rules_warehouse is not target and (rules_warehouse or requested):
        rules.record(target)
    return rules
