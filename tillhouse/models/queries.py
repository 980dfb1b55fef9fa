"""Predefined queries on the enrichment models and the marts."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics.dashboard import category_ranking
from tillhouse.models import enrichment, marts
from tillhouse.operators.frames import cast_decimals_to_double
from tillhouse.sources.deliveries import Deliveries
from tillhouse.sources.tables import read_sources
from tillhouse.sources.warehouse import round_trip_table


def line_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each delivered line's total from its raw strings and flag malformed numbers."""
    lines = Deliveries.from_archive(spark, data_dir).landed_source("order_items")
    return lines.select(
        *("delivery_no", "item_id", "quantity", "unit_price"),
        enrichment.line_total(lines, strict=False).cast("double").alias("total_price"),
        enrichment.has_malformed_number(lines).alias("malformed"),
    )


def parse_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each delivered order's date string and flag malformed values."""
    orders = Deliveries.from_archive(spark, data_dir).landed_source("orders")
    return orders.select(
        *("delivery_no", "order_id", "order_date"),
        enrichment.order_day(orders, strict=False).alias("parsed_date"),
        enrichment.has_malformed_date(orders).alias("malformed"),
    )


def orders_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with its customer's country, segment and sign-up date."""
    return enrichment.enrich_orders(
        **read_sources(spark, data_dir, "orders", "customers")
    )


def order_items_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order line with its total and its product's name and category."""
    sources = read_sources(spark, data_dir, "order_items", "products")
    return cast_decimals_to_double(enrichment.enrich_order_items(**sources))


def orders_with_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line-level detail behind the order mart."""
    return cast_decimals_to_double(
        enrichment.join_orders_with_items(**read_sources(spark, data_dir))
    )


def orders_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the order mart, and read it back."""
    mart = marts.build_order_mart(**read_sources(spark, data_dir))
    return cast_decimals_to_double(round_trip_table(f"marts.{marts.ORDER_MART}", mart))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the category mart, and read it back sorted by descending revenue."""
    mart = marts.build_category_mart(
        **read_sources(spark, data_dir, "order_items", "products")
    )
    return cast_decimals_to_double(
        category_ranking(round_trip_table(f"marts.{marts.CATEGORY_MART}", mart))
    )
