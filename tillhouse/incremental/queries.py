"""Predefined queries that replay the archived change feeds into tables in a scratch directory.

Each batch creates a new job instance, as a scheduled run would, and resumes from persisted state.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.incremental import freshness
from tillhouse.incremental.backfill import MonthlyOrderMart
from tillhouse.incremental.batches import split_by_arrival_time, split_by_arrival_month
from tillhouse.incremental.category_mart import CategoryMartJob
from tillhouse.incremental.history import CustomerHistoryJob, orders_with_customer_as_of
from tillhouse.incremental.order_mart import OrderMartJob
from tillhouse.models.marts import build_order_mart
from tillhouse.operators.frames import cast_decimals_to_double, union_all
from tillhouse.sources.tables import (
    read_extract,
    read_extracts,
    read_feed,
    read_feeds,
    read_sources,
)
from tillhouse.storage import materialize, create_scratch_dir

NUM_BATCHES = 3


def incremental_order_mart(
    spark: SparkSession, data_dir: str, num_batches: int = NUM_BATCHES
) -> DataFrame:
    """Apply all three change feeds in batches and return the resulting order mart."""
    root = create_scratch_dir(spark, "order-mart")
    OrderMartJob(spark, root).load(read_extracts(spark, data_dir))
    for batch_name, changes in split_by_arrival_time(
        read_feeds(spark, data_dir), num_batches
    ).items():
        OrderMartJob(spark, root).apply(batch_name, changes)
    return cast_decimals_to_double(OrderMartJob(spark, root).mart())


def incremental_category_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the category mart after each monthly batch of order line changes."""
    root = create_scratch_dir(spark, "category-mart")

    def read_snapshot(month: date | None) -> DataFrame:
        batch_month = F.lit(month).cast("date").alias("batch_month")
        return cast_decimals_to_double(CategoryMartJob(spark, root).mart()).select(
            batch_month, "*"
        )

    CategoryMartJob(spark, root).load(
        **read_extracts(spark, data_dir, "order_items", "products")
    )
    snapshots = []
    for month, changes in split_by_arrival_month(
        read_feed(spark, data_dir, "order_items")
    ).items():
        CategoryMartJob(spark, root).apply(str(month), changes)
        snapshots.append(materialize(read_snapshot(month)))
    return (
        union_all(snapshots) if snapshots else read_snapshot(None).filter(F.lit(False))
    )


def customer_history(
    spark: SparkSession, data_dir: str, num_batches: int = NUM_BATCHES
) -> DataFrame:
    """Incrementally build the SCD Type 2 history of each customer's country and segment."""
    root = create_scratch_dir(spark, "history")
    for batch_name, changes in split_by_arrival_time(
        read_feeds(spark, data_dir, "customers"), num_batches
    ).items():
        CustomerHistoryJob(spark, root).apply(batch_name, changes["customers"])
    return CustomerHistoryJob(spark, root).history()


def orders_enriched_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each new order with its customer's country and segment as of the order time."""
    feeds = read_feeds(spark, data_dir, "orders", "customers")
    customers = read_extract(spark, data_dir, "customers")
    return orders_with_customer_as_of(feeds["orders"], feeds["customers"], customers)


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late, duplicate and out-of-order changes per feed and arrival date."""
    return freshness.feed_freshness(read_feeds(spark, data_dir))
