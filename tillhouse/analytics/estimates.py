"""Approximate aggregates with a known error, computed from sketches and from a sample."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.draws import random_bernoulli, row_hash
from tillhouse.functions.times import month_start
from tillhouse.models.marts import ORDER_GRAIN
from tillhouse.operators.joins import lookup_join
from tillhouse.quality.profiling import SKETCH_BITS

PERCENTILES = (1, 25, 50, 75, 90, 99)

# The relative rank error of an approximate quantile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 10_000


def daily_customer_sketches(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Build an HLL sketch of purchasing customers per country and day (up to about 16 KB each)."""
    customer_days = orders.select("customer_id", "order_date").dropna().distinct()
    countries = customers.select(
        "customer_id", F.col("country").alias("customer_country")
    )
    return (
        lookup_join(customer_days, countries.distinct(), "customer_id")
        .groupBy("customer_country", "order_date")
        .agg(F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"))
    )


def active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling 28-day and cumulative distinct customers from the sketches."""
    window = Window.partitionBy("customer_country").orderBy(F.unix_date("order_date"))

    def estimate_since(frame_start: int) -> Column:
        merged = F.hll_union_agg("sketch").over(
            window.rangeBetween(frame_start, Window.currentRow)
        )
        return F.hll_sketch_estimate(merged)

    return sketches.select(
        "customer_country",
        "order_date",
        F.hll_sketch_estimate("sketch").alias("customers_1d"),
        estimate_since(-27).alias("customers_28d"),
        estimate_since(Window.unboundedPreceding).alias("customers_to_date"),
    )


def estimate_distinct_customers(
    sketches: DataFrame, start: date, end: date
) -> DataFrame:
    """Estimate distinct ``customers`` per country over a date range by merging the sketches."""
    in_range = sketches.filter(F.col("order_date").between(start, end))
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return in_range.groupBy("customer_country").agg(estimate.alias("customers"))


def basket_quantiles(
    mart: DataFrame, percents: tuple[int, ...] = PERCENTILES
) -> DataFrame:
    """Estimate order amount percentiles per customer segment, without interpolation."""
    fractions = [percent / 100 for percent in percents]
    amounts = F.percentile_approx(
        F.col("total_amount").cast("double"), fractions, RANK_ACCURACY
    )
    segments = mart.groupBy("customer_segment").agg(
        F.count("*").alias("n_rows"),
        F.map_from_arrays(F.lit(list(percents)), amounts).alias("at"),
    )
    quantiles = segments.select("*", F.explode("at").alias("percent", "amount"))
    return quantiles.select("customer_segment", "percent", "n_rows", "amount")


def sample_orders(mart: DataFrame, rate: float, seed: int = 0) -> DataFrame:
    """Sample rows with probability ``rate``. A seed selects the same orders across rebuilds."""
    if not 0 < rate <= 1:
        raise ValueError("the sampling rate must be above 0 and at most 1")
    return mart.filter(random_bernoulli(row_hash(seed, ORDER_GRAIN), rate))


def order_months(orders: DataFrame) -> DataFrame:
    """Return the distinct months that have orders."""
    return orders.select(month_start("order_date").alias("month")).dropna().distinct()


def estimate_monthly_revenue(
    sample: DataFrame, months: DataFrame, rate: float
) -> DataFrame:
    """Estimate monthly orders, revenue and the revenue's standard error from the sample.

    Uses the Horvitz-Thompson estimator. Months with no sampled rows are filled with zeros.
    """
    variance = F.sum(F.pow("total_amount", 2)) * ((1 - rate) / rate**2)
    estimates = sample.groupBy(month_start("order_date").alias("month")).agg(
        F.round(F.count("*") / rate).cast("bigint").alias("est_orders"),
        (F.sum("total_amount") * (1 / rate)).alias("est_revenue"),
        F.sqrt(variance).alias("std_error"),
    )
    return months.join(estimates, "month", "left").fillna(0)
