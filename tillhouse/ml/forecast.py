"""Forecast daily revenue and backtest the forecast on the most recent weeks.

The forecast is the product of the recent level, a day-of-week factor and a seasonal factor based on
the level change over the same weeks a year earlier. All three use medians, so outliers such as a
sale day or a mistyped price do not distort the forecast.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.trends import RETAIL_YEAR_DAYS
from tillhouse.operators.frames import ratio, union_all

HORIZON_DAYS = 28
LEVEL_DAYS = 42

# Damping exponent for the seasonal factor, since a single prior year gives a noisy estimate.
SEASON_WEIGHT = 0.5


def backtest(series: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Forecast the last ``horizon`` days of a gap-free daily series from the preceding days.

    ``baseline`` is the mean of the preceding days, which a useful forecast must outperform.
    """
    global_window = Window.partitionBy()
    days_ahead = (
        F.date_diff("order_date", F.max("order_date").over(global_window)) + horizon
    )
    daily_df = _pad_series(series.withColumn("ahead", days_ahead))
    train_revenue = F.when(F.col("ahead") <= 0, F.col("actual"))
    mean = ratio(
        F.sum(train_revenue).over(global_window),
        F.count(train_revenue).over(global_window),
    )
    daily_df = daily_df.withColumns(
        {"known": train_revenue.cast("double"), "baseline": F.zeroifnull(mean)}
    )
    holdout_df = _with_forecast(daily_df, horizon).filter(F.col("ahead") > 0)
    return holdout_df.select("order_date", "actual", "baseline", "forecast")


def forecast(series: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Forecast the ``horizon`` days that follow a gap-free daily series."""
    last_date = F.max("order_date")
    future_df = series.agg(
        F.sequence(F.date_add(last_date, 1), F.date_add(last_date, horizon)).alias(
            "days"
        )
    )
    extended_df = union_all(
        [series, future_df.select(F.explode("days").alias("order_date"))]
    )
    return backtest(extended_df, horizon).select("order_date", "forecast")


def compute_forecast_errors(backtest_df: DataFrame) -> dict[str, float | None]:
    """Compute the mean absolute error of the forecast and the baseline in a :func:`backtest`."""
    actual = F.col("actual")
    errors = (
        F.avg(F.abs(F.col(name) - actual)).alias(name)
        for name in ("forecast", "baseline")
    )
    return backtest_df.agg(*errors).first().asDict()


def _pad_series(daily_df: DataFrame) -> DataFrame:
    """Prepend zero-revenue days if the series is shorter than the horizon."""
    is_first = F.col("ahead") == F.min("ahead").over(Window.partitionBy())
    num_missing = F.greatest(F.when(is_first, F.col("ahead") - 1), F.lit(0))
    days_back = F.col("back")
    offsets_df = daily_df.withColumn("steps", F.sequence(F.lit(0), num_missing))
    return offsets_df.withColumn("back", F.explode("steps")).select(
        F.date_sub("order_date", days_back).alias("order_date"),
        F.when(days_back == 0, F.col("revenue")).otherwise(0).alias("actual"),
        (F.col("ahead") - days_back).alias("ahead"),
    )


def _with_forecast(daily_df: DataFrame, horizon: int) -> DataFrame:
    """Add ``forecast`` using only ``known`` revenue. ``ahead`` is days past the training cutoff."""
    global_window = Window.partitionBy()
    weekday_window = Window.partitionBy(F.weekday("order_date"))
    weekday_factor = F.try_divide(
        F.median("known").over(weekday_window), F.median("known").over(global_window)
    )

    def estimate_level(start: int, end: int) -> Column:
        adjusted = F.try_divide("known", "weekday_share")
        return F.median(F.when(F.col("ahead").between(start, end), adjusted)).over(
            global_window
        )

    year = RETAIL_YEAR_DAYS
    level_ratio = F.try_divide(
        estimate_level(1 - year, horizon - year),
        estimate_level(1 - LEVEL_DAYS - year, -year),
    )
    seasonal_factor = F.when(
        level_ratio > 0, F.pow(level_ratio, SEASON_WEIGHT)
    ).otherwise(1.0)
    prediction = (
        F.zeroifnull(estimate_level(1 - LEVEL_DAYS, 0))
        * F.col("weekday_share")
        * seasonal_factor
    )
    factors_df = daily_df.withColumn(
        "weekday_share", F.coalesce(weekday_factor, F.lit(1.0))
    )
    return factors_df.withColumn("forecast", prediction)
