"""An incrementally maintained monthly summary of the fact table.

The label of each summary write ends with its high-water marks: the last processed write numbers
of the fact table and date dimension. A refresh recomputes the months affected by later writes
from any job. Order counts are not additive, because a new sale may belong to an existing order.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    struct,
    zeroifnull,
)

from tallymart.functions import measures as m
from tallymart.operators.shaping import union_all, append_null_row
from tallymart.plans.dimensions import ACTION_COLUMN
from tallymart.plans.facts import load_facts, prepare_load
from tallymart.plans.rules import resolve_load_rules
from tallymart.reports.view import build_sales_view
from tallymart.schemas import BIGINT, TEXT, build_schema
from tallymart.session import run_concurrently
from tallymart.sources.scratch import materialize, scratch_scope
from tallymart.sources.warehouse import Tables, Warehouse

MONTH_COLUMNS = ("year", "month")
SOURCE_TABLES = ("fact_sales", "dim_dates")
# Maximum date IDs to push down to the fact table scan. Above this, all months are recomputed.
MAX_PUSHDOWN_IDS = 50_000


def summarise_months(star: Tables, where: Column | None = None) -> DataFrame:
    """Aggregate sales, orders and revenue by month. Undated sales are grouped under a null month."""
    sales = build_sales_view(star, *MONTH_COLUMNS, where=where)
    return sales.groupBy(*MONTH_COLUMNS).agg(
        m.sale_count(), m.order_count(), m.revenue(), m.net_revenue()
    )


def update_summary(star: Warehouse) -> DataFrame:
    """Create ``monthly_summary`` or upsert the months changed since its last refresh, and return it."""
    summary = star.table("monthly_summary")
    current_versions = [star.table(name).history()[-1].number for name in SOURCE_TABLES]
    labels = [
        write.label.split("-")
        for write in summary.history()
        if write.label.count("-") == 2
    ]
    processed_versions = list(map(int, labels[-1][1:])) if labels else None
    if not summary.exists():
        initial_summary = summarise_months(star).withColumn("added_count", lit(0))
        summary.replace(initial_summary, "first-{}-{}".format(*current_versions))
    elif processed_versions != current_versions:
        with scratch_scope(star.spark):
            summary.upsert(
                _find_changed_months(star, processed_versions),
                "summary-{}-{}".format(*current_versions),
            )
        summary.tidy()
    return summary.read().filter(col("sale_count") > 0)


def refresh_monthly_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Load the extract into the fact table, refresh the changed months and return the summary.

    ``added_count`` is the number of sales appended to a month since the summary was created.
    Rerunning with the same ``run_id`` (by default, a fingerprint of the extract's files)
    resumes an interrupted refresh and is otherwise a no-op.
    """
    source = Warehouse(spark, data_dir)
    target = Warehouse(spark, output_dir)
    label = f"summary-{run_id or source.fingerprint('raw_sales')}"
    rules = resolve_load_rules(source, target)

    def init_summary() -> None:
        target.start_from(source, *SOURCE_TABLES)
        if not target.table("monthly_summary").exists():
            update_summary(target)

    sales, _ = run_concurrently(
        spark, lambda: prepare_load(source, target, rules, label=label), init_summary
    )
    load_facts(sales, target, label, rules.date_match)
    return update_summary(target)


def _find_changed_months(
    star: Warehouse, processed_versions: list[int] | None
) -> DataFrame:
    """Return summary rows that differ from the stored ones. A month left empty gets counts of 0."""
    existing = star["monthly_summary"].withColumn("period", _month_join_key())
    stale_months, is_complete = _find_stale_months(star, processed_versions)
    recomputed = (
        _recompute_months_by_date_id(star, stale_months, existing)
        if is_complete
        else None
    )
    if recomputed is None:
        recomputed = summarise_months(star)
        months = union_all(
            [existing.select(*MONTH_COLUMNS), star["dim_dates"].select(*MONTH_COLUMNS)]
        )
        all_months = union_all(
            [stale_months, append_null_row(months).select(_month_join_key())]
        )
        stale_months = all_months.groupBy("period").agg(
            zeroifnull(F.sum("gained")).alias("gained")
        )
    measure_columns = recomputed.drop(*MONTH_COLUMNS).columns
    previous = existing.select(
        "period", "added_count", struct(*measure_columns).alias("before")
    )
    return (
        stale_months.join(
            recomputed.select(_month_join_key(), *measure_columns), "period", "left"
        )
        .join(previous, "period", "left")
        .fillna(0, ["sale_count", "order_count", "added_count"])
        .filter(
            coalesce(struct(*measure_columns) != col("before"), col("sale_count") > 0)
        )
        .select(
            "period.*",
            *measure_columns,
            (col("added_count") + col("gained")).alias("added_count"),
        )
    )


def _find_stale_months(
    star: Warehouse, processed_versions: list[int] | None
) -> tuple[DataFrame, bool]:
    """Return the months affected by unprocessed writes, and whether that set is complete.

    ``gained`` counts the sales appended to each month. The set is incomplete if the processed
    versions are unknown, the fact table was overwritten or a write has since been removed.
    """
    fact, dates = map(star.table, SOURCE_TABLES)
    versions = processed_versions or [
        table.history()[-1].number for table in (fact, dates)
    ]
    fact_writes = fact.writes_after(versions[0])
    date_writes = dates.writes_after(versions[1])
    schema = build_schema(date_id=BIGINT, **{ACTION_COLUMN: TEXT})
    appended, upserted = (
        fact.read_writes([write for write in fact_writes if write.mode == mode], schema)
        for mode in ("append", "upsert")
    )
    changed_dates = dates.read_writes(date_writes, schema).filter(
        ~col(ACTION_COLUMN).eqNullSafe("kept")
    )
    changes = union_all(
        [appended.withColumn("gained", lit(1)), upserted, changed_dates]
    )
    appended_count = zeroifnull(F.sum("gained")).alias("gained")
    changes_by_date = (
        changes.groupBy("date_id")
        .agg(appended_count)
        .join(dates.read(), "date_id", "left")
    )
    is_complete = (
        processed_versions is not None
        and all(write.mode != "replace" for write in fact_writes)
        and all(
            table.keeps_writes_after(version)
            for table, version in zip((fact, dates), versions)
        )
    )
    return (
        materialize(changes_by_date.groupBy(_month_join_key()).agg(appended_count)),
        is_complete,
    )


def _recompute_months_by_date_id(
    star: Warehouse, stale_months: DataFrame, existing: DataFrame
) -> DataFrame | None:
    """Recompute stale months by scanning only their date IDs, or return None if a full scan is needed.

    Undated sales cannot be selected by date ID. They force a full scan if one of them changed or
    a new date ID resolved an orphaned sale, which shows up as the monthly sale counts growing by
    more than the number of appended sales.
    """
    periods = star["dim_dates"].select("date_id", _month_join_key())
    non_null_periods = periods.filter(isnotnull("period.year"))
    stale_dates = (
        stale_months.join(non_null_periods, "period", "left")
        .select("date_id")
        .limit(MAX_PUSHDOWN_IDS + 1)
    )
    date_ids = [row.date_id for row in stale_dates.collect()]
    if None in date_ids or len(date_ids) > MAX_PUSHDOWN_IDS:
        return None
    # Build the predicate as a SQL string, because isin() makes a JVM call for every value.
    date_filter = expr(f"date_id in ({', '.join(map(str, date_ids)) or 'null'})")
    recomputed = materialize(summarise_months(star, date_filter))
    signed_counts = union_all(
        [
            recomputed.select("sale_count"),
            existing.join(stale_months, "period", "left_semi").selectExpr(
                "-sale_count as sale_count"
            ),
            stale_months.selectExpr("-gained as sale_count"),
        ]
    )
    return None if signed_counts.agg(F.sum("sale_count")).first()[0] else recomputed


def _month_join_key() -> Column:
    """Combine year and month into a single null-safe join key."""
    return struct(*MONTH_COLUMNS).alias("period")
