"""Customer value and cohort retention reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import month_start
from tillhouse.models.marts import compute_order_amounts
from tillhouse.operators.frames import sum_or_zero
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import add_row_numbers
from tillhouse.storage import materialize


def customer_activity(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Return each customer's first and last order dates, recency, order count and revenue.

    Only dated orders are included. Recency is relative to the latest order date in the dataset,
    so the results do not change as an extract ages.
    """
    first_col = "first_order_date"
    last_col = "last_order_date"
    customer_orders = (
        orders.dropna(subset=["order_id", "customer_id", "order_date"])
        .groupBy("customer_id", "order_id")
        .agg(F.min("order_date").alias(first_col), F.max("order_date").alias(last_col))
    )
    customers = materialize(
        lookup_join(customer_orders, compute_order_amounts(order_items), "order_id")
        .groupBy("customer_id")
        .agg(
            F.min(first_col).alias(first_col),
            F.max(last_col).alias(last_col),
            F.count("*").alias("nb_orders"),
            sum_or_zero("amount").alias("revenue"),
        )
    )
    recency = F.date_diff(customers.agg(F.max(last_col)).scalar(), last_col).alias(
        "recency_days"
    )
    return customers.select(
        "customer_id", first_col, last_col, recency, "nb_orders", "revenue"
    )


def customer_value(
    orders: DataFrame, order_items: DataFrame, n_tiers: int = 5
) -> DataFrame:
    """Add a revenue ``tier`` to :func:`customer_activity`. Tier 1 is highest; ties share a tier.

    A customer moves down one tier for each cutoff its revenue falls below. Each cutoff is the
    revenue at a tier's last rank, so only those few values need to be collected.
    """
    customers = customer_activity(orders, order_items)
    n_customers = customers.count()
    cutoff_ranks = [-(-n_customers * tier // n_tiers) for tier in range(1, n_tiers)]
    revenues = customers.select("revenue", "customer_id")
    ranked_df = add_row_numbers(revenues, F.desc("revenue"), "customer_id")
    cutoffs = dict(
        ranked_df.filter(F.col("position").isin(cutoff_ranks))
        .drop("customer_id")
        .collect()
    )
    below_cutoff_flags = (
        (F.col("revenue") < F.lit(cutoffs.get(rank))).cast("int")
        for rank in cutoff_ranks
    )
    return customers.withColumn("tier", sum(below_cutoff_flags, F.lit(1)))


def signup_cohorts(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return retention: the share of each sign-up month's cohort ordering in each month since."""
    customer_cohorts = (
        customers.dropna(subset=["customer_id", "signup_date"])
        .groupBy("customer_id")
        .agg(month_start(F.min("signup_date")).alias("cohort_month"))
    )
    cohort_sizes = customer_cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    order_months = orders.select(
        "customer_id", "order_id", month_start("order_date").alias("month")
    )
    activity = (
        lookup_join(order_months.distinct(), customer_cohorts, "customer_id", "inner")
        .filter(F.col("month") >= F.col("cohort_month"))
        .groupBy("cohort_month", "month")
        .agg(
            F.count_distinct("customer_id").alias("active_customers"),
            F.count_distinct("order_id").alias("nb_orders"),
        )
    )
    return activity.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        *("cohort_size", "active_customers", "nb_orders"),
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )
