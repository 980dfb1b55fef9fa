"""The order mart and the category mart.

Both are defined in terms of the enrichment joins, where duplicate keys fan out rows. To avoid that
fan-out, each lookup table is aggregated to a *weight* per key (the number of rows the join would
have produced) and the measures are multiplied by the weight instead.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.models.enrichment import (
    LINE_COLUMNS,
    ORDER_COLUMNS,
    line_total,
    join_dimension,
    order_day,
)
from tillhouse.operators.frames import sum_or_zero
from tillhouse.operators.sizing import split_if_large, materialize_for_broadcast
from tillhouse.schema import MONEY_TOTAL

ORDER_MART = "mart_orders_summary"
CATEGORY_MART = "mart_revenue_by_category"

ORDER_GRAIN = (
    "order_id",
    "order_date",
    "status",
    "customer_country",
    "customer_segment",
)
ORDER_MART_COLUMNS = (*ORDER_GRAIN, "nb_products", "total_amount")
ORDER_MART_SCHEMA = (
    "order_id bigint, order_date date, status string, customer_country string,"
    f" customer_segment string, nb_products bigint, total_amount {MONEY_TOTAL}"
)
CATEGORY_MART_COLUMNS = ("product_category", "nb_orders", "total_revenue")


def _join_weights(facts: DataFrame, weights: DataFrame, key: str) -> DataFrame:
    """Join weights to facts. Unmatched rows get a weight of 1, preserving left join semantics."""
    return join_dimension(facts, weights, key).withColumn(
        "weight", F.coalesce("weight", F.lit(1))
    )


def build_weighted_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add customer country and segment to orders. Each row represents ``weight`` enriched rows."""
    weights = customers.groupBy(
        "customer_id",
        F.col("country").alias("customer_country"),
        F.col("segment").alias("customer_segment"),
    ).agg(F.count("*").alias("weight"))
    return _join_weights(orders.select(*ORDER_COLUMNS), weights, "customer_id")


def with_category(df: DataFrame, products: DataFrame, *attributes: str) -> DataFrame:
    """Add ``product_category``, any extra product ``attributes`` and ``weight`` to each row."""
    group_columns = [
        "product_id",
        F.col("category").alias("product_category"),
        *attributes,
    ]
    weights = products.groupBy(*group_columns).agg(F.count("*").alias("weight"))
    return _join_weights(df, weights, "product_id")


def build_weighted_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add category and weighted revenue to lines. Each row represents ``weight`` enriched rows."""
    return with_category(lines, products).withColumn(
        "revenue", line_total(lines) * F.col("weight")
    )


def aggregate_enriched_lines(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the enriched line count (``n_products``) and ``revenue`` per ``order_id``.

    No product attributes are needed, so only the few duplicate product ids are looked up.
    """
    weights = products.groupBy("product_id").agg(F.count("*").alias("weight"))
    lines = order_items.select(*LINE_COLUMNS)
    weight = F.col("weight")
    return (
        _join_weights(
            lines, materialize_for_broadcast(weights.filter(weight > 1)), "product_id"
        )
        .groupBy("order_id")
        .agg(
            sum_or_zero(F.when(F.col("product_id").isNotNull(), weight)).alias(
                "n_products"
            ),
            sum_or_zero(line_total(lines) * weight).alias("revenue"),
        )
    )


def compute_order_amounts(order_items: DataFrame) -> DataFrame:
    """Sum line totals into an ``amount`` per ``order_id``, independently of the product table."""
    amount = sum_or_zero(line_total(order_items))
    return order_items.groupBy("order_id").agg(amount.alias("amount"))


def build_order_mart(
    customers: DataFrame, products: DataFrame, orders: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Build the order mart: each order with its customer attributes, line count and total amount.

    ``nb_products`` counts lines with a non-null product id. Both measures are 0 for an order
    without lines. Cancelled orders and negative prices are included; orphan lines are not. Both
    sides are aggregated before the join, so a placeholder order id does not cause skew.
    """
    totals = aggregate_enriched_lines(order_items, products)
    return _summarize_orders(build_weighted_orders(orders, customers), totals)


def build_order_mart_from_enriched(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Build the order mart from the two enrichment models, whose rows are already fanned out."""
    totals = lines.groupBy("order_id").agg(
        F.count("product_id").alias("n_products"),
        sum_or_zero("total_price").alias("revenue"),
    )
    return _summarize_orders(orders.withColumn("weight", F.lit(1)), totals)


def _summarize_orders(orders: DataFrame, totals: DataFrame) -> DataFrame:
    parsed_orders = split_if_large(
        orders.withColumn("order_date", order_day(orders)), *ORDER_GRAIN
    )
    order_headers = parsed_orders.groupBy(*ORDER_GRAIN).agg(
        F.sum("weight").alias("weight")
    )
    weight = F.col("weight")
    return order_headers.join(totals, "order_id", "left").select(
        *ORDER_GRAIN,
        F.coalesce(F.col("n_products") * weight, F.lit(0)).alias("nb_products"),
        F.coalesce(F.col("revenue") * weight, F.lit(0)).alias("total_amount"),
    )


def build_category_mart(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Build the category mart: exact distinct order count and revenue per category, including null.

    Orders are not joined, so orphan lines contribute revenue here but not in the order mart.
    """
    lines = build_weighted_lines(order_items.select(*LINE_COLUMNS), products)
    return lines.groupBy("product_category").agg(
        F.count_distinct("order_id").alias("nb_orders"),
        F.sum("revenue").alias("total_revenue"),
    )


def build_marts(sources: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build both marts from the four source tables, keyed by table name."""
    return {
        ORDER_MART: build_order_mart(**sources),
        CATEGORY_MART: build_category_mart(sources["order_items"], sources["products"]),
    }
