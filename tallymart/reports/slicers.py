"""The four report slicers (filters): year, product category, customer state and customer region."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, grouping_id, lit

from tallymart.functions.rows import all_of
from tallymart.functions.text import standard_text

SLICER_COLUMNS = ("year", "category", "state", "region")


@dataclass(frozen=True)
class Slicers:
    """A slicer selection. A sale matches if it has a listed value for every non-empty slicer.

    If ``published`` is set, reports read ``sales_published`` instead of ``fact_sales``.
    """

    year: Sequence[int] | None = ()
    category: Sequence[str] | None = ()
    state: Sequence[str] | None = ()
    region: Sequence[str] | None = ()
    published: bool = False

    def __post_init__(self) -> None:
        if any(isinstance(values, str | int) for values in self.choices().values()):
            raise TypeError("a slicer takes a list of values, not a single value")

    @property
    def sales_table(self) -> str:
        return "sales_published" if self.published else "fact_sales"

    def choices(self) -> dict[str, Sequence | None]:
        return {name: getattr(self, name) for name in SLICER_COLUMNS}

    def for_all_years(self) -> "Slicers":
        """Return a copy without the year filter, for reports that need history and filter by year last."""
        return replace(self, year=())

    def selects_year(self, year: Column) -> Column:
        return year.isin(list(self.year)) if self.year else lit(True)


NO_SLICERS = Slicers()


def normalize_slicer_value(slicer: str, value: Column) -> Column:
    """Normalize a slicer value so that string comparisons ignore case and surrounding spaces."""
    return value if slicer == "year" else standard_text(value)


def slicer_conditions(slicers: Slicers) -> dict[str, Column]:
    """Return the filter predicate for each active slicer, keyed by column name."""
    return {
        name: normalize_slicer_value(name, col(name)).isin(
            [normalize_slicer_value(name, lit(v)) for v in values]
        )
        for name, values in slicers.choices().items()
        if values
    }


def apply_slicers(sales: DataFrame, slicers: Slicers) -> DataFrame:
    """Filter a DataFrame that already has the slicer columns, such as a saved sales view."""
    return sales.filter(all_of(slicer_conditions(slicers).values()))


def cube_grouping_id() -> Column:
    """Return the bitmask of slicers rolled up in a cube row: year 8, category 4, state 2, region 1."""
    return grouping_id().cast("int").alias("grain")
