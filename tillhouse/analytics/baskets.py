"""Market basket analysis: product pairs, frequent bundles and product families."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.components import connected_components
from tillhouse.operators.itemsets import find_frequent_pairs, find_frequent_itemsets
from tillhouse.operators.joins import lookup_join
from tillhouse.storage import materialize


def build_basket_items(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Materialize the distinct products of each known order as (``basket``, ``item``) rows."""
    order_products = order_items.select("order_id", "product_id").dropna().distinct()
    matched_df = lookup_join(
        order_products, orders.select("order_id").distinct(), "order_id", "left_semi"
    )
    return materialize(matched_df.toDF("basket", "item"))


def product_pairs(basket_items: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Return frequent product pairs with their lift and confidence in both directions."""
    n_baskets = basket_items.agg(F.count_distinct("basket")).scalar()
    n_both = F.col("n_both")
    n_a = F.col("n_a")
    n_b = F.col("n_b")
    return find_frequent_pairs(basket_items, min_baskets).select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        *(n_both, n_a, n_b),
        (n_both / n_a).alias("confidence_ab"),
        (n_both / n_b).alias("confidence_ba"),
        (n_both.cast("double") * n_baskets / (n_a.cast("double") * n_b)).alias("lift"),
    )


def frequent_bundles(
    basket_items: DataFrame, min_baskets: int = 10, max_size: int = 4
) -> DataFrame:
    """Return frequent itemsets of two to ``max_size`` products with their support."""
    n_baskets = basket_items.agg(F.count_distinct("basket")).scalar()
    return find_frequent_itemsets(basket_items, min_baskets, max_size).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("product_ids"),
        F.size("items").alias("set_size"),
        "n_baskets",
        (F.col("n_baskets") / n_baskets).alias("support"),
    )


def product_families(
    basket_items: DataFrame, min_baskets: int = 3, min_jaccard_pct: int = 8
) -> DataFrame:
    """Assign each product to a family, its connected component in the co-purchase graph.

    Two products share an edge if they co-occur in at least ``min_baskets`` baskets with a Jaccard
    similarity of at least ``min_jaccard_pct`` percent. A family's ID is its smallest product ID.
    """
    n_either = F.col("n_a") + F.col("n_b") - F.col("n_both")
    pairs = find_frequent_pairs(basket_items, min_baskets)
    edges = pairs.filter(F.col("n_both") * 100 >= n_either * min_jaccard_pct).select(
        "item_a", "item_b"
    )
    components = connected_components(edges).toDF("product_id", "family_id")
    non_root_counts = components.groupBy("family_id").agg(
        F.count("*").alias("n_others")
    )
    products = (
        basket_items.select(F.col("item").alias("product_id"))
        .distinct()
        .join(components, "product_id", "left")
        .withColumn("family_id", F.coalesce("family_id", "product_id"))
    )
    family_size = (F.zeroifnull("n_others") + 1).alias("family_size")
    return lookup_join(products, non_root_counts, "family_id").select(
        "product_id", "family_id", family_size
    )
