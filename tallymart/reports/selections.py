"""Compute measures for many slicer selections in a single pass over the sales.

A ``cell`` is one combination of year, category, state and region. Sales are pre-aggregated by
cell, so filters are evaluated per cell rather than per sale.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    broadcast,
    col,
    concat,
    explode,
    isnotnull,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from tallymart.functions import measures as m
from tallymart.operators.joins import lookup_join
from tallymart.operators.ranking import rank_top_bottom
from tallymart.operators.shaping import union_all
from tallymart.operators.skew import (
    fits_broadcast,
    repartition_by_bucket,
    estimate_task_count,
)
from tallymart.reports.condensed import (
    preaggregate_sales,
    preaggregated_order_count,
    with_order_count_columns,
)
from tallymart.reports.slicers import (
    SLICER_COLUMNS,
    normalize_slicer_value,
    cube_grouping_id,
)
from tallymart.reports.view import build_sales_view, with_member_name
from tallymart.sources.scratch import materialize
from tallymart.sources.warehouse import Warehouse

# Aggregated rows are much larger in a shuffle buffer than on disk. Spark limits the files per task
# (32 by default), so capping rows per file bounds a task's input regardless of compression ratio.
TOTALS_PER_FILE = 50_000


class SelectionMatches(NamedTuple):
    """Matching ``(cell_id, selection_id)`` pairs and the task count for aggregating their rows."""

    cells: DataFrame
    tasks: int


def match_selections(
    df: DataFrame, selections: DataFrame, weight: Column | int = 1
) -> tuple[DataFrame, SelectionMatches]:
    """Materialize rows that have the four slicer columns and find the selections they match.

    Each row gets a ``cell_id``, which is much cheaper to shuffle than the four values.
    ``weight`` is the number of aggregated rows that an input row may produce.
    """
    df = materialize(df, rows_per_file=TOTALS_PER_FILE)
    df = df.withColumn("cell", struct(*SLICER_COLUMNS))
    cells = df.groupBy("cell").agg(F.sum(lit(weight)).alias("size"))
    cells = materialize(cells.withColumn("cell_id", monotonically_increasing_id()))
    matched_cells = materialize(_match_cells(cells, selections))
    # Also count every cell once: its rows may be aggregated before replication, even if unmatched.
    row_count = (
        union_all([cells, matched_cells]).agg(zeroifnull(F.sum("size"))).first()[0]
    )
    with_cell_ids = lookup_join(df, cells, "cell", ["cell_id"])
    return with_cell_ids, SelectionMatches(
        matched_cells.drop("size"), estimate_task_count(df, row_count)
    )


def subtotal_by_selection(
    totals: DataFrame,
    selections: DataFrame,
    amount_columns: Sequence[str],
    by: Sequence[str] = (),
    matches: SelectionMatches | None = None,
) -> DataFrame:
    """Compute subtotals per matching ``selection_id`` from rows with the four slicer columns.

    The result is partitioned by selection and ``by``, so aggregating on those needs no further
    shuffle. The partition count scales with the row count. Pre-aggregated sales also yield an
    additive ``order_count``. Each selection gets an extra row of nulls, so its null group exists
    even if no rows match. If ``totals`` is derived from the output of :func:`match_selections`,
    pass the accompanying ``matches``.
    """
    if matches is None:
        totals, matches = match_selections(totals, selections)
    aggregates = [F.sum(name).alias(name) for name in amount_columns]
    if "split_order" in totals.columns:
        aggregates.append(preaggregated_order_count())
    subtotals = aggregate_by_selection_and_bucket(totals, matches, by, *aggregates)
    padded_subtotals = union_all([subtotals, selections.select("selection_id")])
    return padded_subtotals.repartition(matches.tasks, "selection_id", *by)


def aggregate_by_selection_and_bucket(
    totals: DataFrame, matches: SelectionMatches, by: Sequence[str], *measures: Column
) -> DataFrame:
    """Aggregate by selection, bucket and ``by``. Results are partial for groups that span buckets."""
    replicated = _replicate_per_selection(totals, matches.cells, matches.tasks, by)
    return replicated.groupBy("selection_id", "lot", *by).agg(*measures).drop("lot")


def selection_order_count() -> Column:
    """Sum the subtotals of one selection and group into an exact order count."""
    return zeroifnull(F.sum("order_count")).alias("order_count")


def sliced_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headline KPIs for every saved selection, including those that match no sales."""
    warehouse = Warehouse(spark, data_dir)
    selections = warehouse["slicer_selections"]
    order_count = selection_order_count()
    sales = with_order_count_columns(warehouse, *SLICER_COLUMNS)
    amount_columns = ["total_price", "net_revenue"]
    totals = preaggregate_sales(sales, SLICER_COLUMNS, amount_columns)
    kpis = (
        subtotal_by_selection(totals, selections, amount_columns)
        .groupBy("selection_id")
        .agg(
            order_count,
            m.revenue(),
            m.net_revenue(),
            m.aov(order_count),
            m.discount_pct(),
        )
    )
    all_selection_kpis = selections.select("selection_id").join(
        kpis, "selection_id", "left"
    )
    return all_selection_kpis.fillna({"order_count": 0})


def sliced_top_bottom_salespeople(
    spark: SparkSession, data_dir: str, n: int = 3
) -> DataFrame:
    """Return the top and bottom ``n`` salespeople by profit for every saved selection."""
    warehouse = Warehouse(spark, data_dir)
    sales = build_sales_view(
        warehouse, *SLICER_COLUMNS, "profit", where=isnotnull("salesperson_id")
    )
    totals = sales.groupBy(*SLICER_COLUMNS, "salesperson_id").agg(m.profit())
    subtotals = subtotal_by_selection(
        totals, warehouse["slicer_selections"], ["profit"], by=["salesperson_id"]
    )
    salesperson_profit = subtotals.groupBy("selection_id", "salesperson_id").agg(
        m.profit()
    )
    ranked = rank_top_bottom(
        salesperson_profit, "profit", "salesperson_id", n, within=["selection_id"]
    )
    return with_member_name(warehouse, ranked, "salesperson_id")


def slicer_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute measures for every combination of the four slicers, for reports to look up."""
    sales = with_order_count_columns(
        Warehouse(spark, data_dir), *SLICER_COLUMNS, "profit"
    )
    totals = preaggregate_sales(
        sales, SLICER_COLUMNS, ["total_price", "net_revenue", "profit"]
    )
    order_count = preaggregated_order_count()
    measures = (
        order_count,
        m.revenue(),
        m.net_revenue(),
        m.aov(order_count),
        m.discount_pct(),
        m.profit(),
    )
    cube = totals.cube(*SLICER_COLUMNS).agg(cube_grouping_id(), *measures)
    return cube.select("grain", *cube.drop("grain").columns)


def _replicate_per_selection(
    totals: DataFrame, matches: DataFrame, num_tasks: int, by: Sequence[str]
) -> DataFrame:
    """Replicate each row per selection its cell matches, with one bucket (``lot``) per task.

    A broadcast join preserves partitioning, so rows can be repartitioned before the join fans
    them out, and rows that are already bucketed need no shuffle.
    """
    is_bucketed = "lot" in totals.columns
    # Buckets spread a large group across tasks. Each order stays in one bucket, so it is counted once.
    bucket_keys = (
        [*by, "split_order"] if "split_order" in totals.columns else by or ["cell_id"]
    )
    if fits_broadcast(matches):
        bucketed = (
            totals
            if is_bucketed
            else repartition_by_bucket(totals, num_tasks, *bucket_keys)
        )
        return lookup_join(bucketed, broadcast(matches), "cell_id", ["selection_id"])
    if is_bucketed:
        # Materialize because the join scans the totals twice, first to detect skewed cells.
        totals = materialize(totals, rows_per_file=TOTALS_PER_FILE)
        bucket_keys = []
    return repartition_by_bucket(
        lookup_join(totals, matches, "cell_id", ["selection_id"]),
        num_tasks,
        *bucket_keys,
    )


def _match_cells(cells: DataFrame, selections: DataFrame) -> DataFrame:
    """Match cells to selections with an equi-join, keeping each cell's ``size``.

    For each slicer, a selection emits one join key per listed value, or a wildcard key if unset.
    A cell emits its own value and the wildcard. A pair must match on all four slicers.
    """
    selection_key = explode(concat(*map(_selection_join_keys, SLICER_COLUMNS))).alias(
        "choice"
    )
    cell_key = explode(concat(*map(_cell_join_keys, SLICER_COLUMNS))).alias("choice")
    keyed_cells = cells.select("cell_id", "size", cell_key)
    keyed_selections = selections.select("selection_id", selection_key)
    matches = lookup_join(keyed_cells, keyed_selections, "choice", ["selection_id"])
    match_counts = matches.groupBy("cell_id", "size", "selection_id").count()
    return match_counts.filter(col("count") == len(SLICER_COLUMNS)).drop("count")


def _selection_join_keys(slicer: str) -> Column:
    selected_values = col(f"{slicer}_list")
    value_keys = transform(
        array_compact(selected_values), lambda value: _slicer_join_key(slicer, value)
    )
    wildcard_keys = array(_slicer_join_key(slicer, lit(None)))
    return when(size(selected_values) > 0, array_distinct(value_keys)).otherwise(
        wildcard_keys
    )


def _cell_join_keys(slicer: str) -> Column:
    value_key = _slicer_join_key(slicer, col("cell")[slicer])
    wildcard_key = _slicer_join_key(slicer, lit(None))
    return array_distinct(array(value_key, wildcard_key))


def _slicer_join_key(slicer: str, value: Column) -> Column:
    """Build a ``(slicer, value)`` join key, where a null value is the wildcard."""
    normalized = normalize_slicer_value(slicer, value).cast("string")
    return struct(lit(slicer).alias("slicer"), normalized.alias("value"))
