"""Refreshing the tables that back the dashboard's report pages."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tallymart.functions import measures as m
from tallymart.functions.money import discount_or_zero
from tallymart.functions.rows import is_grouped_by
from tallymart.operators.shaping import union_all
from tallymart.operators.skew import (
    repartition_by_bucket,
    estimate_task_count,
    with_salt_bucket_counts,
)
from tallymart.reports.condensed import (
    preaggregate_sales,
    preaggregated_order_count,
    with_order_count_columns,
)
from tallymart.reports.selections import (
    SelectionMatches,
    match_selections,
    subtotal_by_selection,
    aggregate_by_selection_and_bucket,
    selection_order_count,
)
from tallymart.reports.slicers import NO_SLICERS, SLICER_COLUMNS, Slicers
from tallymart.reports.view import ALL_ATTRIBUTES, FLAT_SALES, flat_sales_label
from tallymart.schemas import FACT_SALES, SALE_KEY
from tallymart.session import run_concurrently
from tallymart.sources.scratch import materialize, scratch_scope
from tallymart.sources.warehouse import Tables, Warehouse

GROUP_COLUMNS = (
    "year",
    "month",
    "category",
    "customer_id",
    "salesperson_id",
    "discount",
)
GRAINS = {
    "total": (),
    "salesperson": ("salesperson_id",),
    "year": ("year",),
    "month": ("year", "month"),
    "year_category": ("year", "category"),
    "customer": ("customer_id",),
    "customer_category": ("customer_id", "category"),
    "discount": ("discount",),
}
CUSTOMER_GRAINS = tuple(
    grain for grain, keys in GRAINS.items() if "customer_id" in keys
)
SHARED_GRAINS = tuple(grain for grain in GRAINS if grain not in CUSTOMER_GRAINS)
AMOUNTS = ("total_price", "net_revenue", "profit")
MEASURES = ("revenue", "net_revenue", "profit", "order_count")


def aggregate_by_grains(
    sales: DataFrame, grains: Mapping[str, Sequence[str]], *measures: Column
) -> DataFrame:
    """Aggregate the measures per ``grain`` using grouping sets. Other grains' columns are null."""
    columns = list(
        dict.fromkeys(column for grain in grains.values() for column in grain)
    )
    grain_names = (
        when(is_grouped_by(grain, columns), name) for name, grain in grains.items()
    )
    grouped = sales.groupingSets(list(grains.values()), *columns)
    return grouped.agg(coalesce(*grain_names).alias("grain"), *measures)


def dashboard_measures(star: Tables, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """Compute the measures at every ``grain`` in one aggregation, so all use the same snapshot."""
    return aggregate_by_grains(
        _dashboard_sales(star, slicers=slicers), GRAINS, *_measures()
    )


def sliced_dashboard_measures(star: Tables) -> DataFrame:
    """Compute the measures per saved ``selection_id``, with a total row even if no sales match.

    Sales are shuffled once for the customer grains and once for the shared grains. Only then are
    they exploded by grain and pre-aggregated per cell (a combination of slicer values), and only
    those subtotals are replicated for each matching selection. Both steps fan out rows, so more
    sales or selections increase the number of tasks rather than their size.
    """
    sales = _dashboard_sales(star, *SLICER_COLUMNS)
    selections = star["slicer_selections"]
    keys = dict.fromkeys([*SLICER_COLUMNS, *GROUP_COLUMNS, "split_order"])
    sales = sales.select(*keys, "whole_orders", *AMOUNTS)
    sales, matches = match_selections(sales, selections, _subtotals_per_sale())
    sales = with_salt_bucket_counts(sales, "customer_id", "cell_id")
    results = _customer_measures(sales, matches), _shared_measures(
        sales, selections, matches
    )
    return (
        union_all(results)
        .select("selection_id", "group.*", *MEASURES)
        .fillna({"grain": "total"})
    )


def refresh_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    slicers: Slicers = NO_SLICERS,
) -> DataFrame:
    """Overwrite the ``report_<grain>`` tables for all report pages, and return their union."""
    with scratch_scope(spark):
        measures = dashboard_measures(Warehouse(spark, data_dir), slicers)
        return _write_reports(measures, Warehouse(spark, output_dir), "report")


def refresh_sliced_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the ``sliced_report_<grain>`` tables for all pages and saved slicer selections."""
    with scratch_scope(spark):
        measures = sliced_dashboard_measures(Warehouse(spark, data_dir))
        target = Warehouse(spark, output_dir)
        return _write_reports(measures, target, "sliced_report", "selection_id")


def flatten_star(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return a denormalized sales table, partitioned by year.

    When stored in the star schema's directory, it lets reports skip joins and prune partitions
    by year. Reports fall back to the star schema as soon as its tables change.
    """
    star = Warehouse(spark, data_dir)
    flat_table = Warehouse(spark, output_dir).table(FLAT_SALES)
    label = flat_sales_label(star)
    with scratch_scope(spark):
        return flat_table.replace(
            with_order_count_columns(star, *ALL_ATTRIBUTES), label
        )


def _dashboard_sales(
    star: Tables, *attributes: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    attributes = (*attributes, "year", "month", "category", "profit")
    discount = discount_or_zero().cast(FACT_SALES["discount"].dataType)
    return with_order_count_columns(star, *attributes, slicers=slicers).withColumn(
        "discount", discount
    )


def _subtotals_per_sale() -> Column:
    """Estimate how many subtotal rows a sale may add after either shuffle.

    A single-sale order adds two: at the customer grains, or by salesperson and by discount.
    The other grains have low cardinality per cell, unless they must retain a split order's id.
    """
    return when(isnull("split_order"), len(CUSTOMER_GRAINS)).otherwise(len(GRAINS))


def _customer_measures(sales: DataFrame, matches: SelectionMatches) -> DataFrame:
    """Aggregate the customer grains within each customer's partition, excluding hot customers."""
    bucketed = repartition_by_bucket(
        sales.filter(isnull("customer_id_pieces")), matches.tasks, "customer_id"
    )
    totals = _aggregate_cells(bucketed, _grain_group_keys(CUSTOMER_GRAINS))
    return aggregate_by_selection_and_bucket(totals, matches, ["group"], *_measures())


def _shared_measures(
    sales: DataFrame, selections: DataFrame, matches: SelectionMatches
) -> DataFrame:
    """Aggregate groups too large for one task, including hot customers, from their subtotals."""
    is_hot = isnotnull("customer_id_pieces")
    sales = sales.withColumn("customer_id", when(is_hot, col("customer_id")))
    # Co-locate a split order's rows to count it once. Bucket the rest by cell to minimize subtotals.
    salted_cell = xxhash64("cell_id", spark_partition_id() % col("cell_id_pieces"))
    partition_key = when(isnull("split_order"), salted_cell).otherwise(
        xxhash64("split_order")
    )
    group_keys = when(is_hot, _grain_group_keys(GRAINS)).otherwise(
        _grain_group_keys(SHARED_GRAINS)
    )
    totals = _aggregate_cells(
        repartition_by_bucket(sales, matches.tasks, partition_key), group_keys
    )
    return (
        subtotal_by_selection(totals, selections, AMOUNTS, ["group"], matches)
        .groupBy("selection_id", "group")
        .agg(m.revenue(), m.net_revenue(), m.profit(), selection_order_count())
    )


def _aggregate_cells(bucketed: DataFrame, group_keys: Column) -> DataFrame:
    exploded = bucketed.withColumn("group", explode(group_keys))
    return preaggregate_sales(exploded, ["lot", "cell_id", "group"], AMOUNTS)


def _grain_group_keys(grains: Iterable[str]) -> Column:
    return array(*map(_grain_group_key, grains))


def _grain_group_key(grain: str) -> Column:
    """Build a grain's grouping key. The grand total uses a null key, which every selection has."""
    if not (keys := GRAINS[grain]):
        return lit(None)
    values = (when(lit(key in keys), col(key)).alias(key) for key in GROUP_COLUMNS)
    return struct(lit(grain).alias("grain"), *values)


def _measures() -> list[Column]:
    return [m.revenue(), m.net_revenue(), m.profit(), preaggregated_order_count()]


def _write_reports(
    measures: DataFrame, target: Warehouse, prefix: str, *keys: str
) -> DataFrame:
    measures = materialize(measures, partition_by=["grain"])

    def write_report(grain: str) -> DataFrame:
        grain_df = measures.filter(col("grain") == grain)
        table = target.table(f"{prefix}_{grain}")
        return table.replace(grain_df.select(*keys, "grain", *GRAINS[grain], *MEASURES))

    reports = run_concurrently(
        target.spark, *(partial(write_report, grain) for grain in GRAINS)
    )
    return union_all(reports).select(*keys, "grain", *GROUP_COLUMNS, *MEASURES)
