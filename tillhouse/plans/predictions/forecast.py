"""A daily revenue forecast, used as a baseline for detecting anomalies in reported revenue."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import total_or_zero
from tillhouse.plans.models.sales import line_sales, revenue
from tillhouse.runtime import materialize
from tillhouse.schemas import ORDER_LINES
from tillhouse.sources.loads import latest_date, read_loads

HORIZON_DAYS = 28
# Exponential decay: an observation's weight halves over this many weeks.
HALF_LIFE_WEEKS = 104
# Ridge penalty: shrinks the slope by 50% with twelve weeks of history, and by 2% with a year.
SLOPE_PENALTY = 150
# Revenue is clipped to these quantiles per weekday, so one promotion cannot distort the trend.
CLIP_QUANTILES = (0.04, 0.96)


def forecast_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the last four weeks' order-line revenue with a forecast fitted on all earlier days.

    A separate linear trend is fitted per weekday over the history since the first sale, with recent
    days weighted more heavily. This captures both growth and weekly seasonality.
    """
    (lines,) = read_loads(spark, data_dir, ORDER_LINES)
    forecast_start = latest_date(lines) - timedelta(HORIZON_DAYS)
    return _forecast(_daily_series(lines.newest(), forecast_start)).filter(
        F.lit(bool(lines.dates))
    )


def _daily_series(lines: DataFrame, forecast_start: date) -> DataFrame:
    """Return daily revenue from first sale to horizon. ``week`` counts from ``forecast_start``."""
    actuals = materialize(
        line_sales(lines).groupBy("data").agg(total_or_zero(revenue()).alias("sold"))
    )
    series_start = F.least(F.min("data"), F.lit(forecast_start))
    days = F.sequence(series_start, F.lit(forecast_start + timedelta(HORIZON_DAYS - 1)))
    date_spine = actuals.agg(days.alias("days")).select(F.explode("days").alias("data"))
    return date_spine.join(actuals, "data", "left").withColumn(
        "week", F.datediff("data", F.lit(forecast_start)) / 7
    )


def _forecast(series: DataFrame) -> DataFrame:
    """Forecast with a weighted ridge regression per weekday. Each window has one row per week."""
    weekday_window = Window.partitionBy(F.weekday("data"))
    week = F.col("week")
    weight = F.when(week < 0, F.pow(F.lit(2), week / HALF_LIFE_WEEKS))
    low, high = (
        F.percentile("past", quantile).over(weekday_window)
        for quantile in CLIP_QUANTILES
    )
    clipped = F.when(F.isnull("past"), 0.0).otherwise(
        F.least(F.greatest("past", low), high)
    )

    def weighted_sum(value: Column) -> Column:
        return F.sum(weight * value).over(weekday_window)

    centered_week = F.col("lag")
    amount = F.col("amount")
    slope = weighted_sum(centered_week * amount) / (
        weighted_sum(centered_week * centered_week) + SLOPE_PENALTY
    )
    trend = weighted_sum(amount) / weighted_sum(F.lit(1)) + slope * centered_week
    return (
        series.withColumn("past", F.when(week < 0, F.col("sold").cast("double")))
        .withColumns(
            {
                "amount": clipped,
                "lag": week - weighted_sum(week) / weighted_sum(F.lit(1)),
            }
        )
        .withColumn("forecast", F.greatest(trend, F.lit(0.0)))
        .filter(week >= 0)
        .select("data", total_or_zero(F.col("sold")).alias("receita"), "forecast")
    )
