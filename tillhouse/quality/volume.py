"""Order volume checks against a rolling baseline, since fixed bounds cannot track trends."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.frames import fill_missing_days


def check_daily_volume(
    orders: DataFrame, weeks: int = 4, factor: float = 2.0
) -> DataFrame:
    """Compare each calendar day's order count with the same-weekday mean of the prior ``weeks``.

    A day is LOW or HIGH if it is off by more than ``factor``, and SKIP without enough history.
    """
    dated_orders = orders.filter(F.col("order_date").isNotNull())
    daily_counts = dated_orders.groupBy("order_date").agg(
        F.count("*").alias("n_orders")
    )
    weekday_window = Window.partitionBy(F.weekday("order_date")).orderBy("order_date")
    lookback = weekday_window.rowsBetween(-weeks, -1)
    baseline = F.when(
        F.count("*").over(lookback) == weeks, F.avg("n_orders").over(lookback)
    )
    n_orders = F.col("n_orders")
    expected = F.col("expected")
    status = (
        F.when(expected.isNull(), "SKIP")
        .when(n_orders * factor < expected, "LOW")
        .when(n_orders > expected * factor, "HIGH")
        .otherwise("PASS")
    )
    all_days = fill_missing_days(daily_counts, "order_date", "n_orders")
    return all_days.withColumn("expected", baseline).withColumn("status", status)
