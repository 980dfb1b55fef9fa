"""Sales and margin metrics by product and category."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.filters import ALL_ORDERS, OrderFilter
from tillhouse.models.enrichment import line_total
from tillhouse.models.marts import (
    build_category_mart,
    build_weighted_orders,
    with_category,
)
from tillhouse.operators.frames import ratio, sum_or_zero
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.storage import materialize


def filtered_category_revenue(
    sources: Mapping[str, DataFrame], selection: OrderFilter = ALL_ORDERS
) -> DataFrame:
    """Build the category mart for orders matching the filter, counting each line item once."""
    filtered = selection.apply(
        build_weighted_orders(sources["orders"], sources["customers"])
    )
    order_ids = materialize(filtered.select("order_id").distinct())
    line_items = lookup_join(sources["order_items"], order_ids, "order_id", "left_semi")
    return build_category_mart(line_items, sources["products"])


def top_products(
    order_items: DataFrame, products: DataFrame, count: int = 10
) -> DataFrame:
    """Return each category's top products by revenue, with their share of category revenue."""
    valid_items = order_items.dropna(subset=["product_id", "quantity", "unit_price"])
    per_product = valid_items.groupBy("product_id").agg(
        F.sum(line_total(valid_items)).alias("revenue"),
        F.sum("quantity").alias("units"),
        F.count_distinct("order_id").alias("nb_orders"),
    )
    weighted_metrics = {
        name: F.col(name) * F.col("weight") for name in ("revenue", "units")
    }
    sales = with_category(materialize(per_product), products).withColumns(
        weighted_metrics
    )
    top_n = top_n_per_group(
        sales, ["product_category"], [F.desc("revenue"), "product_id"], count
    )
    totals = sales.groupBy(F.col("product_category").alias("category")).agg(
        F.sum("revenue").alias("category_revenue")
    )
    return top_n.join(
        totals, F.col("product_category").eqNullSafe(F.col("category"))
    ).select(
        *(
            "product_category",
            "position",
            "product_id",
            "revenue",
            "units",
            "nb_orders",
        ),
        ratio(F.col("revenue"), F.col("category_revenue")).alias("share"),
    )


def category_margin(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Compute gross margin per category over line items with a quantity, price and cost.

    Line items are pre-aggregated by product and price to reduce the input to the products join.
    """
    item_totals = order_items.groupBy("product_id", "unit_price").agg(
        F.count("*").alias("n_lines"),
        F.count("quantity").alias("n_counted"),
        F.sum("quantity").alias("units"),
    )
    price = F.col("unit_price")
    cost = F.col("cost")
    weight = F.col("weight")

    def sum_costed_items(value: Column) -> Column:
        return sum_or_zero(F.when(price.isNotNull() & cost.isNotNull(), value * weight))

    totals = (
        with_category(item_totals, products, "cost")
        .groupBy("product_category")
        .agg(
            F.sum(F.col("n_lines") * weight).alias("n_lines"),
            sum_costed_items(F.col("n_counted")).alias("n_costed"),
            sum_costed_items(F.when(price < cost, F.col("n_counted"))).alias(
                "n_below_cost"
            ),
            sum_costed_items(F.col("units") * price).alias("revenue"),
            sum_costed_items(F.col("units") * cost).alias("total_cost"),
        )
    )
    margin = F.col("revenue") - F.col("total_cost")
    return totals.withColumns(
        {"margin": margin, "margin_rate": ratio(margin, F.col("revenue"))}
    )
