"""Revenue time series. Rows are aggregated by day or month before window functions run."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.filters import ALL_ORDERS
from tillhouse.functions.times import month_start
from tillhouse.models.marts import compute_order_amounts
from tillhouse.operators.frames import fill_missing_days, ratio, sum_or_zero

# 52 weeks, so year-over-year comparisons fall on the same weekday.
RETAIL_YEAR_DAYS = 364


def revenue_series(mart: DataFrame) -> DataFrame:
    """Compute ``revenue`` for every calendar day from the first order date to the last."""
    daily = (
        ALL_ORDERS.apply(mart)
        .groupBy("order_date")
        .agg(F.sum("total_amount").alias("revenue"))
    )
    return fill_missing_days(daily, "order_date", "revenue")


def revenue_trend(mart: DataFrame) -> DataFrame:
    """Compute daily revenue with rolling sums, year-to-date and same-weekday prior-year values."""
    date_window = Window.orderBy("order_date")
    ytd_window = Window.partitionBy(F.year("order_date")).orderBy("order_date")
    return revenue_series(mart).withColumns(
        {
            "revenue_7d": F.sum("revenue").over(date_window.rowsBetween(-6, 0)),
            "revenue_28d": F.sum("revenue").over(date_window.rowsBetween(-27, 0)),
            "revenue_ytd": F.sum("revenue").over(ytd_window),
            "revenue_year_ago": F.lag("revenue", RETAIL_YEAR_DAYS).over(date_window),
        }
    )


def store_monthly_growth(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Compute monthly orders, cancellations, revenue and month-over-month growth per store.

    An order is counted once for each store and month in which it appears.
    """
    deduped_orders = (
        orders.filter(F.col("order_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("store_id", month_start("order_date").alias("month"), "order_id")
        .agg(F.bool_or(F.col("status") == "cancelled").alias("cancelled"))
    )
    monthly = (
        deduped_orders.join(compute_order_amounts(order_items), "order_id", "left")
        .groupBy("store_id", "month")
        .agg(
            F.count("*").alias("nb_orders"),
            F.count_if("cancelled").alias("nb_cancelled"),
            sum_or_zero("amount").alias("revenue"),
        )
    )
    month_window = Window.partitionBy("store_id").orderBy("month")
    is_consecutive = F.lag("month").over(month_window) == F.add_months("month", -1)
    previous = F.lag("revenue").over(month_window)
    growth = F.when(
        is_consecutive & (previous > 0), ratio(F.col("revenue") - previous, previous)
    )
    return monthly.withColumn("growth", growth)
