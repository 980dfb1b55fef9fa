"""Recommend products that a customer has not bought yet, based on co-purchases.

Only the neighbours of purchased products and the best sellers are scored for each customer, so
the cost scales with the number of purchases rather than with customers times products.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_all
from tillhouse.operators.itemsets import find_frequent_pairs
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import add_row_numbers, top_n_per_group
from tillhouse.operators.sizing import split_if_large, materialize_for_broadcast
from tillhouse.storage import materialize

MIN_SHARED_ORDERS = 3

# A neighbour must appear in at least this fraction of a product's orders. The confidences sum to
# at most the mean size of those orders, so even the best seller has few neighbours.
MIN_CONFIDENCE = 0.02

# Added to a product's order count to shrink the noisy confidence estimates of rare products.
SHRINKAGE = 10

# Weight of a product's share of all buyers in its score, relative to the summed confidences.
POPULARITY_WEIGHT = 0.1

# A customer's candidates are scored in salt buckets, one per this many purchased products.
PRODUCTS_PER_PART = 200

_CUSTOMER_PRODUCT_KEYS = ["customer_id", "product_id"]


def build_purchases(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Return the distinct purchases, each with its customer, product, order and order date."""
    order_headers = (
        orders.select("order_id", "customer_id", "order_date").dropna().distinct()
    )
    order_products = order_items.select("order_id", "product_id").dropna().distinct()
    return lookup_join(order_products, order_headers, "order_id", "inner")


class Recommender:
    """Item-to-item recommender of ``count`` products per customer, from :func:`build_purchases`."""

    def __init__(self, training: DataFrame, count: int = 5):
        self._training = training
        self._count = count
        self._owned = materialize(training.select(*_CUSTOMER_PRODUCT_KEYS).distinct())
        buyer_counts = self._owned.groupBy("product_id").agg(
            F.count("*").alias("n_buyers")
        )
        self._ranking = materialize(
            add_row_numbers(buyer_counts, F.desc("n_buyers"), "product_id")
        )
        owned_counts = self._owned.groupBy("customer_id").agg(
            F.count("*").alias("n_owned")
        )
        self._sizes = materialize(owned_counts)
        self._heavy_buyers = materialize_for_broadcast(
            self._sizes.filter(F.col("n_owned") > PRODUCTS_PER_PART)
        )
        self._popular = materialize(self._best_sellers_not_owned())
        self.best_sellers = self._popular.select(*_CUSTOMER_PRODUCT_KEYS)

    def recommend(self) -> DataFrame:
        """Return each customer's top unpurchased products, with ``position`` and ``score``.

        Candidate rows outnumber purchases, so aggregation, scoring and ranking share one shuffle.
        """
        owned = self._with_parts(self._owned)
        popular = self._with_parts(self._popular)
        combined = union_all(
            [self._votes(owned), popular, owned.withColumn("owned", F.lit(True))]
        )
        partition_keys = ["customer_id", "part"]
        order_by = [F.desc("score"), "product_id"]
        candidates = (
            combined.withColumn("part", F.pmod(F.xxhash64("product_id"), "n_parts"))
            .repartition(*partition_keys)
            .transform(split_if_large, *partition_keys)
            .groupBy(*partition_keys, "product_id")
            .agg(
                F.sum("confidence").alias("confidence"),
                F.max("n_buyers").alias("n_buyers"),
                F.count("owned").alias("owned"),
            )
            .filter(F.col("owned") == 0)
        )
        n_customers = self._sizes.agg(F.count("customer_id")).scalar()
        score = (
            F.zeroifnull("confidence")
            + POPULARITY_WEIGHT * F.col("n_buyers") / n_customers
        )
        scored = candidates.select(*partition_keys, "product_id", score.alias("score"))
        top_per_bucket = top_n_per_group(scored, partition_keys, order_by, self._count)
        top_per_customer = top_n_per_group(
            top_per_bucket, ["customer_id"], order_by, self._count
        )
        return top_per_customer.select("customer_id", "position", "product_id", "score")

    def hit_rates(
        self, recommended: DataFrame, later: DataFrame
    ) -> dict[str, float | None]:
        """Compute the hit rates of ``recommended`` and of the ``best_sellers`` baseline.

        Among known customers who buy a product for the first time in ``later``, the hit rate is
        the fraction who buy at least one of their recommendations.
        """
        strategies = {"recommended": recommended, "best_sellers": self.best_sellers}
        datasets = {**strategies, "owned": self._owned, "later": later}
        tagged = (
            rows.select(*_CUSTOMER_PRODUCT_KEYS, F.lit(1).alias(name))
            for name, rows in datasets.items()
        )
        membership_flags = ((F.count(name) > 0).alias(name) for name in datasets)
        pairs = (
            union_all(tagged).groupBy(*_CUSTOMER_PRODUCT_KEYS).agg(*membership_flags)
        )
        is_new_purchase = F.col("later") & ~F.col("owned")
        customers = pairs.groupBy("customer_id").agg(
            (F.bool_or("owned") & F.bool_or(is_new_purchase)).alias("counts"),
            *(
                F.bool_or(is_new_purchase & F.col(name)).cast("int").alias(name)
                for name in strategies
            ),
        )
        rates = customers.filter("counts").agg(
            *(F.avg(name).alias(name) for name in strategies)
        )
        return rates.first().asDict()

    def neighbours(self) -> DataFrame:
        """Return each product's frequent co-purchases. Confidences are decimals, for exact sums."""
        basket_items = (
            self._training.select("order_id", "product_id")
            .distinct()
            .toDF("basket", "item")
        )
        pairs = find_frequent_pairs(materialize(basket_items), MIN_SHARED_ORDERS)

        def build_rule(antecedent: str, consequent: str) -> Column:
            confidence = F.col("n_both") / (F.col(f"n_{antecedent}") + SHRINKAGE)
            return F.struct(
                F.col(f"item_{antecedent}").alias("product_id"),
                F.col(f"item_{consequent}").alias("neighbour"),
                confidence.cast("decimal(8,7)").alias("confidence"),
            )

        rules = pairs.select(
            F.inline(F.array(build_rule("a", "b"), build_rule("b", "a")))
        )
        return materialize(rules.filter(F.col("confidence") >= MIN_CONFIDENCE))

    def _with_parts(self, rows: DataFrame) -> DataFrame:
        """Add ``n_parts``, the number of salt buckets, which is 1 except for heavy buyers."""
        n_parts = F.coalesce(F.ceil(F.col("n_owned") / PRODUCTS_PER_PART), F.lit(1))
        joined = lookup_join(rows, self._heavy_buyers, "customer_id")
        return joined.select(*rows.columns, n_parts.alias("n_parts"))

    def _votes(self, owned: DataFrame) -> DataFrame:
        """Return the neighbours of each customer's purchased products, with their ``n_buyers``."""
        buyer_counts = self._ranking.select(
            F.col("product_id").alias("neighbour"), "n_buyers"
        )
        neighbours = materialize(
            lookup_join(self.neighbours(), buyer_counts, "neighbour", "inner")
        )
        candidates = lookup_join(
            owned, neighbours, "product_id", "inner", base=self._owned
        )
        return candidates.drop("product_id").withColumnRenamed(
            "neighbour", "product_id"
        )

    def _best_sellers_not_owned(self) -> DataFrame:
        """Return the exact top ``count`` best sellers that each customer has not bought.

        These are either at the top of the ranking or just below a purchased product, and their
        rank is at most ``count`` plus the customer's number of purchased products. Only heavy
        buyers therefore need to be joined to the full ranking.
        """
        rank_limits = self._sizes.select(
            "customer_id", (F.col("n_owned") + self._count).alias("reach")
        )
        owned = self._with_parts(self._owned)
        is_heavy_buyer = F.col("n_parts") > 1
        top_products = self._ranking.filter(
            F.col("position") <= PRODUCTS_PER_PART + self._count
        )
        ranked = union_all(
            lookup_join(
                owned.filter(condition),
                ranking,
                "product_id",
                "inner",
                base=self._owned,
            )
            for condition, ranking in (
                (~is_heavy_buyer, materialize_for_broadcast(top_products)),
                (is_heavy_buyer, self._ranking),
            )
        )
        with_limits = lookup_join(
            ranked, rank_limits, "customer_id", "inner", base=self._owned
        )
        owned_in_range = with_limits.filter(F.col("position") <= F.col("reach"))
        start_ranks = union_all(
            [owned_in_range, rank_limits.withColumn("position", F.lit(0))]
        )
        unowned_ranks = (
            start_ranks.withColumn(
                "step", F.explode(F.sequence(F.lit(0), F.lit(self._count)))
            )
            .groupBy("customer_id", (F.col("position") + F.col("step")).alias("place"))
            .agg(F.min("step").alias("step"))
            .filter(F.col("step") > 0)
        )
        top_unowned = top_n_per_group(
            unowned_ranks, ["customer_id"], ["place"], self._count
        )
        rank_lookup = self._ranking.withColumnRenamed("position", "place")
        return lookup_join(top_unowned, rank_lookup, "place", "inner").select(
            *_CUSTOMER_PRODUCT_KEYS, "n_buyers"
        )
