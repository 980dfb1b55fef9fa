"""Predefined queries that replay archives through a streaming job, restarting it between steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.frames import cast_decimals_to_double
from tillhouse.sources.tables import read_feed, read_sources, read_table
from tillhouse.storage import create_scratch_dir
from tillhouse.streaming.category_revenue import CategoryRevenueStream
from tillhouse.streaming.ingest_lines import LandingStream
from tillhouse.streaming.order_totals import OrderTotalStream
from tillhouse.streaming.quality_monitor import QualityMonitor
from tillhouse.streaming.replay import replay
from tillhouse.streaming.stale_pending import StalePendingStream
from tillhouse.streaming.status_counts import StatusCountStream


def stream_ingest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV text of every delivery as a stream and return the distinct order lines."""
    files = read_table(spark, data_dir, "delivery_files")
    job = LandingStream(spark, create_scratch_dir(spark, "stream"), files)
    return replay(
        job, read_table(spark, data_dir, "delivery_lines"), clock=F.col("line_id")
    )


def stream_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate new lines into line count, distinct orders and revenue per day and category."""
    products = read_sources(spark, data_dir, "products")["products"]
    job = CategoryRevenueStream(spark, create_scratch_dir(spark, "stream"), products)
    return cast_decimals_to_double(
        replay(job, read_feed(spark, data_dir, "order_items"))
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each staging check on order lines, per arrival date."""
    job = QualityMonitor(spark, create_scratch_dir(spark, "stream"))
    return replay(job, read_feed(spark, data_dir, "order_items"))


def stream_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of each store's orders by current status."""
    job = StatusCountStream(spark, create_scratch_dir(spark, "stream"))
    return replay(job, read_feed(spark, data_dir, "orders"))


def stream_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the order and line streams and return each new order's product count and total."""
    job = OrderTotalStream(spark, create_scratch_dir(spark, "stream"))
    feeds = (read_feed(spark, data_dir, source) for source in ("orders", "order_items"))
    return cast_decimals_to_double(replay(job, *feeds))


def stream_stale_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each new order that was still pending 48 hours after it was placed."""
    job = StalePendingStream(spark, create_scratch_dir(spark, "stream"))
    return replay(job, read_feed(spark, data_dir, "orders"))
