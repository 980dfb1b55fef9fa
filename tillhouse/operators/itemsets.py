"""Exact frequent itemset mining for baskets of any size.

The input, ``basket_items``, has distinct, non-null ``basket`` and ``item`` rows and should ideally
be materialized. No basket is ever collected in a single task, and very large baskets are not
expanded into all their pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.storage import materialize

# Baskets with more items than this count as large. It is also the tile size for pair generation.
LARGE_BASKET_THRESHOLD = 64

_PAIR_COLUMNS = ["item_a", "item_b"]


def find_frequent_pairs(
    basket_items: DataFrame,
    min_count: int,
    large_threshold: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """Find pairs ``item_a < item_b`` in ``n_both >= min_count`` baskets, with ``n_a`` and ``n_b``.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). Each item is pruned from up to
    ``min_count - 1`` of its largest baskets. Two items that share ``min_count`` baskets still
    co-occur in the smallest one, so no pair is missed, and a few very large baskets generate no
    pairs at all. The pruned baskets are then checked only for pairs that could still qualify.
    """
    basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    large_baskets = materialize(basket_sizes.filter(F.col("size") > large_threshold))
    large_basket_items = materialize(
        lookup_join(basket_items, large_baskets, "basket", "inner")
    )
    frequent_items = materialize(
        _find_frequent_items(basket_items, large_basket_items, min_count)
    )

    pair_counts = _count_cooccurrences(
        basket_items, large_basket_items, frequent_items, large_threshold
    )
    candidates = materialize(
        pair_counts.filter(F.col("n_both") + F.col("slack") >= min_count)
    )
    return _add_pruned_counts(candidates, frequent_items, large_basket_items).filter(
        F.col("n_both") >= min_count
    )


def find_frequent_itemsets(
    basket_items: DataFrame, min_count: int, max_size: int
) -> DataFrame:
    """Return the sorted ``items`` and ``n_baskets`` of frequent itemsets of size 2 to ``max_size``.

    Itemsets grow one level at a time, as in Apriori. Items are ordered by ascending frequency and
    itemsets are only extended at the end, so very common items are not expanded as prefixes.
    """
    pairs = find_frequent_pairs(basket_items, min_count)
    item_structs = (
        F.struct(pairs[f"n_{s}"].alias("n"), pairs[f"item_{s}"].alias("id"))
        for s in "ab"
    )
    sorted_items = F.sort_array(F.array(*item_structs))
    pair_itemsets = materialize(
        pairs.select(sorted_items["id"].alias("items"), pairs.n_both.alias("n_baskets"))
    )
    extensions = pair_itemsets.select(
        F.col("items")[0].alias("last"), F.col("items")[1].alias("item")
    )

    levels = [pair_itemsets]
    supporting_baskets = basket_items.select("basket", F.array("item").alias("items"))
    for size in range(3, max_size + 1):
        candidates = materialize(_generate_candidates(levels[-1], extensions))
        if size == 3:
            prefix_pairs = candidates.select(
                _itemset_prefix().alias("items")
            ).distinct()
            supporting_baskets = materialize(
                _find_supporting_baskets(basket_items, supporting_baskets, prefix_pairs)
            )
        supporting_baskets = materialize(
            _find_supporting_baskets(basket_items, supporting_baskets, candidates)
        )
        support_counts = supporting_baskets.groupBy("items").agg(
            F.count("*").alias("n_baskets")
        )
        levels.append(
            materialize(support_counts.filter(F.col("n_baskets") >= min_count))
        )
    return union_all(levels).withColumn("items", F.sort_array("items"))


def _find_supporting_baskets(
    basket_items: DataFrame, prefix_baskets: DataFrame, itemsets: DataFrame
) -> DataFrame:
    """Find the baskets that contain each itemset, among those that contain its prefix."""
    extensions = itemsets.select(
        _itemset_prefix().alias("items"), F.element_at("items", -1).alias("item")
    )
    candidates = lookup_join(prefix_baskets, extensions, "items", "inner")
    matched = candidates.join(basket_items, ["basket", "item"], "left_semi")
    return matched.select(
        "basket", F.array_append("items", F.col("item")).alias("items")
    )


def _membership_key(item: Column) -> Column:
    return F.struct("basket", item.alias("item"))


def _itemset_prefix() -> Column:
    return F.slice("items", 1, F.size("items") - 1)


def _generate_candidates(itemsets: DataFrame, extensions: DataFrame) -> DataFrame:
    """Extend each frequent itemset with an item that forms a frequent pair with its last item.

    A candidate is kept only if replacing that last item with the new one is also frequent.
    """
    with_last_item = itemsets.select("items", F.element_at("items", -1).alias("last"))
    extended = lookup_join(with_last_item, extensions, "last", "inner").select(
        F.array_append("items", F.col("item")).alias("grown"),
        F.array_append(_itemset_prefix(), F.col("item")).alias("items"),
    )
    return lookup_join(extended, itemsets, "items", "left_semi").select(
        F.col("grown").alias("items")
    )


def _find_frequent_items(
    basket_items: DataFrame, large_basket_items: DataFrame, min_count: int
) -> DataFrame:
    """Return each frequent item with its support count and the baskets it is pruned from."""
    support_counts = (
        basket_items.groupBy("item").count().filter(F.col("count") >= min_count)
    )
    largest_baskets = top_n_per_group(
        large_basket_items, ["item"], [F.desc("size"), "basket"], min_count - 1
    )
    pruned_baskets = largest_baskets.groupBy("item").agg(
        F.sort_array(F.collect_list("basket")).alias("sat_out")
    )
    empty_array = F.array().cast(pruned_baskets.schema["sat_out"].dataType)
    return support_counts.join(pruned_baskets, "item", "left").withColumn(
        "sat_out", F.coalesce("sat_out", empty_array)
    )


def _apply_prefix_filter(
    basket_items: DataFrame, frequent_items: DataFrame
) -> DataFrame:
    """Keep the unpruned rows of frequent items. ``slack`` is the item's pruned basket count."""
    joined = lookup_join(basket_items, frequent_items, "item", "inner")
    unpruned = joined.filter(~F.array_contains("sat_out", F.col("basket")))
    return unpruned.select("basket", "item", F.size("sat_out").alias("slack"))


def _count_cooccurrences(
    basket_items: DataFrame,
    large_basket_items: DataFrame,
    frequent_items: DataFrame,
    tile_size: int,
) -> DataFrame:
    """Count each pair's co-occurrences after pruning, with a bound on how many more it could have.

    The remaining items of a large basket are hashed into blocks, and each pair of blocks (a tile)
    gets its own join key, so a task compares about ``tile_size`` by ``tile_size`` items at a time.
    Other baskets form a single block.
    """
    remaining_by_basket = _apply_prefix_filter(
        large_basket_items, frequent_items
    ).groupBy("basket")
    block_counts = materialize(
        remaining_by_basket.agg(F.ceil(F.count("*") / tile_size).alias("n_blocks"))
    )
    n_blocks = F.coalesce("n_blocks", F.lit(1))
    tiled = (
        lookup_join(
            _apply_prefix_filter(basket_items, frequent_items),
            block_counts,
            "basket",
            base=basket_items,
        )
        .withColumn("block", F.pmod(F.xxhash64("item"), n_blocks))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .withColumn(
            "tile",
            F.least("block", "partner") * n_blocks + F.greatest("block", "partner"),
        )
    )
    join_input = tiled.select(
        "basket", "tile", "item", "slack", F.sign(tiled.block - tiled.partner)
    )
    side_a = join_input.toDF("basket", "tile", "item_a", "slack_a", "half_a")
    side_b = join_input.toDF("basket", "tile", "item_b", "slack_b", "half_b")
    # In a tile that spans two blocks, only pair items from different blocks.
    is_valid_pair = (F.col("item_a") < F.col("item_b")) & (
        F.col("half_a") + F.col("half_b") == 0
    )
    return (
        side_a.join(side_b.hint("merge"), ["basket", "tile"])
        .filter(is_valid_pair)
        .groupBy(*_PAIR_COLUMNS)
        .agg(
            F.count("*").alias("n_both"),
            F.min(F.least("slack_a", "slack_b")).alias("slack"),
        )
    )


def _add_pruned_counts(
    candidates: DataFrame, frequent_items: DataFrame, large_basket_items: DataFrame
) -> DataFrame:
    """Add to each pair's count the shared baskets that either item was pruned from."""
    pairs = candidates
    for side in "ab":
        item_stats = frequent_items.toDF(f"item_{side}", f"n_{side}", f"sat_out_{side}")
        pairs = lookup_join(pairs, item_stats, f"item_{side}", "inner", base=candidates)

    # One null-basket row carries the partial count, followed by one row per basket to look up.
    baskets = F.array_prepend(F.array_union("sat_out_a", "sat_out_b"), None)
    is_a_pruned = F.array_contains("sat_out_a", F.col("basket"))
    probe_item = F.when(is_a_pruned, F.col("item_b")).otherwise(F.col("item_a"))
    probe_key = F.when(F.col("basket").isNotNull(), _membership_key(probe_item))
    probes = pairs.withColumn("basket", F.explode(baskets)).withColumn(
        "membership", probe_key
    )
    memberships = large_basket_items.select(
        _membership_key(F.col("item")).alias("membership"), F.lit(1).alias("found")
    )
    shared_count = F.when(F.col("basket").isNull(), F.col("n_both")).otherwise(
        F.col("found")
    )
    return (
        lookup_join(probes, memberships, "membership")
        .groupBy(*_PAIR_COLUMNS, "n_a", "n_b")
        .agg(F.sum(shared_count).alias("n_both"))
    )
