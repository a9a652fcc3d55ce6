"""Monthly net revenue forecasting from trend and seasonality."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    ceil,
    col,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    percentile,
    pmod,
    sequence,
    struct,
    try_divide,
    var_samp,
    when,
    zeroifnull,
)

from tallymart.functions import measures as m
from tallymart.functions.dates import month_index
from tallymart.functions.money import ratio
from tallymart.functions.rows import explode_records
from tallymart.reports.view import is_dated, build_sales_view
from tallymart.sources.scratch import materialize
from tallymart.sources.warehouse import Warehouse

# Typical relative deviation of a group's trend and seasonality from the pooled estimates.
GROUP_EFFECT_SCALE = 0.06


def forecast_months(
    sales: DataFrame, by: str, cutoff: datetime.date, months: int, half_life: float = 18
) -> DataFrame:
    """Forecast monthly net revenue from the cutoff for each group that has sales before it.

    Blends a per-group forecast, which extrapolates the group's history at its own growth rate,
    with a pooled forecast, which applies overall growth and seasonality to the group's level.
    Steadier growth gives the per-group forecast more weight. Both use every month before the
    cutoff, weighted by sale count and exponentially decayed with a ``half_life`` in months.
    """
    if cutoff.day != 1 or not 1 <= months <= 12:
        raise ValueError(
            "a forecast starts on the first of a month and covers 1 to 12 months"
        )
    age = col("age")
    with_age = sales.withColumn(
        "age", month_index(lit(cutoff)) - month_index("order_date")
    )
    monthly = with_age.groupBy(struct(by).alias("group"), "age").agg(
        m.net_revenue(), m.sale_count()
    )
    monthly = materialize(monthly)
    history = materialize(_build_monthly_history(monthly.filter(age > 0), half_life))

    def collect_actuals(start_age: int) -> Column:
        revenues = (
            when(age == start_age - n, col("net_revenue")) for n in range(months)
        )
        return array(*(zeroifnull(F.sum(amount)) for amount in revenues))

    groups = (
        monthly.groupBy("group")
        .agg(collect_actuals(0).alias("actual"), collect_actuals(12).alias("last_year"))
        .join(_forecast_per_group(history, months), "group")
        .join(_forecast_pooled(history, months), "group")
    )
    per_group, pooled = col("own"), col("shared")
    forecasts = explode_records(
        {
            "month_start": add_months(lit(cutoff), step),
            "actual": col("actual")[step],
            "last_year": col("last_year")[step],
            "forecast": pooled[step]
            + zeroifnull(col("trust") * (per_group[step] - pooled[step])),
        }
        for step in range(months)
    )
    return groups.select("group.*", forecasts)


def forecast_category_revenue(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime.date = datetime.date(2023, 7, 1),
    months: int = 6,
) -> DataFrame:
    """Forecast monthly net revenue per category, alongside actual and prior-year revenue."""
    sales = build_sales_view(Warehouse(spark, data_dir), "category", during=is_dated())
    return forecast_months(sales, "category", cutoff, months)


def _build_monthly_history(monthly: DataFrame, half_life: float) -> DataFrame:
    """Build a row per group and trading month since its first sale, with prior-year values.

    Weights ramp up until the group's cumulative sales reach its monthly average, so that an
    isolated early sale and the gap after it are not treated as normal activity.
    """
    age, count = col("age"), col("sale_count")
    decay = F.pow(0.5, (age - monthly.agg(F.min(age)).scalar()) / half_life)
    monthly_totals = monthly.groupBy("age").agg(F.sum(count).alias("all_sales"))
    spans = monthly.groupBy("group").agg(
        F.max(age).alias("first"), avg(count).alias("typical")
    )
    window = Window.partitionBy("group").orderBy(-age)
    prior_year_window = window.rangeBetween(-12, -12)
    return (
        spans.withColumn("age", explode(sequence(lit(1), "first")))
        .join(monthly_totals.withColumn("fading", decay), "age")
        .join(monthly, ["group", "age"], "left")
        .select(
            "group",
            "age",
            "all_sales",
            zeroifnull(count).alias("sales"),
            zeroifnull("net_revenue").cast("double").alias("net"),
            least(F.sum(count).over(window) / col("typical"), lit(1.0)).alias(
                "maturity"
            ),
            "fading",
        )
        .withColumn("weight", col("fading") * col("maturity") * col("all_sales"))
        .withColumn(
            "before", F.max(struct("net", "sales", "maturity")).over(prior_year_window)
        )
    )


def _estimate_growth(history: DataFrame, *by: str) -> DataFrame:
    """Estimate the weighted median year-over-year ``growth`` and its ``noise`` variance.

    Only months with positive net revenue in both years are used.
    """
    sums = (
        F.sum(col("before.maturity") * col(column)).alias(column.replace(".", "_"))
        for column in ("net", "sales", "before.net", "before.sales")
    )
    yoy_totals = history.groupBy(*by, "age").agg(F.min("fading").alias("fading"), *sums)
    log_growth = log(col("net") / col("before_net"))
    frequency = ceil(1000 * col("fading") * least("sales", "before_sales"))
    return (
        yoy_totals.filter("net > 0 and before_net > 0")
        .groupBy(*by)
        .agg(
            exp(percentile(log_growth, 0.5, frequency)).alias("growth"),
            when(F.count("*") > 3, var_samp(log_growth) / 2).alias("noise"),
        )
    )


def _weighted_mean(amount: Column, base: Column | int = 1) -> Column:
    """Return the weighted mean of ``amount`` relative to ``base``, ignoring null amounts."""
    weight = when(amount.isNotNull(), col("weight"))
    return ratio(F.sum(weight * amount), F.sum(weight * base))


def _growth_factor(months: Column | int) -> Column:
    """Compound the annual ``growth`` over ``months``, capped to avoid overflow on long spans."""
    return exp(least(zeroifnull(log("growth")) * months / 12, lit(200.0)))


def _detrend(history: DataFrame) -> DataFrame:
    """Add ``flat``, revenue growth-adjusted to the cutoff, and downweight scaled-up months."""
    factor = _growth_factor(col("age"))
    weight = col("weight") / greatest(factor, lit(1.0))
    step = pmod(-col("age"), 12)
    return history.withColumns(
        {"flat": col("net") * factor, "weight": weight, "ahead": step}
    )


def _forecast_per_group(history: DataFrame, months: int) -> DataFrame:
    forecasts = (
        _weighted_mean(when(col("ahead") == step, col("flat"))) * _growth_factor(step)
        for step in range(months)
    )
    error_variance = try_divide(F.max("noise"), F.sum("fading") / 12)
    return (
        _detrend(history.join(_estimate_growth(history, "group"), "group", "left"))
        .groupBy("group", "growth")
        .agg(
            array(*forecasts).alias("own"),
            (
                GROUP_EFFECT_SCALE**2 / (GROUP_EFFECT_SCALE**2 + error_variance)
            ).alias("trust"),
        )
        .drop("growth")
    )


def _forecast_pooled(history: DataFrame, months: int) -> DataFrame:
    """Forecast by alternately fitting group levels and seasonal factors on detrended revenue."""
    growth = _estimate_growth(history).first().growth
    detrended = _detrend(history.withColumn("growth", lit(growth).cast("double")))
    levels = detrended.groupBy("group").agg(_weighted_mean(col("flat")).alias("level"))
    factor = _weighted_mean(col("flat"), col("level")).alias("factor")
    factors_df = detrended.join(levels, "group").groupBy("ahead").agg(factor)
    factors = dict(factors_df.dropna().collect())
    seasonality = lit([factors.get(step, 1.0) for step in range(12)])
    level = zeroifnull(_weighted_mean(col("flat"), seasonality[col("ahead")]))
    forecasts = (
        level * seasonality[step] * _growth_factor(step) for step in range(months)
    )
    return (
        detrended.groupBy("group", "growth")
        .agg(array(*forecasts).alias("shared"))
        .drop("growth")
    )
