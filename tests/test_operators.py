"""Tests for the generic operators against brute-force results and under data skew."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.builders import get_physical_plan
from tests.comparison import assert_rows, collect_rows
from tillhouse.errors import IngestError
from tillhouse.operators import cleaning, itemsets, joins
from tillhouse.operators.components import connected_components
from tillhouse.operators.ranking import add_row_numbers, top_n_per_group
from tillhouse.operators.running import (
    RunningAggregate,
    with_running_aggregates,
    with_range_buckets,
)
from tillhouse.session import create_local_df


@pytest.fixture
def many_partitions(settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows have key 0 and a third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id") % 1000)
    return spark.range(30_000).select(key.alias("key"), "id")


@pytest.fixture
def lookup(spark):
    rows = [(0, "a"), (0, "b"), (None, "c"), *((key, "d") for key in range(1, 500))]
    return create_local_df(spark, rows, "key bigint, label string")


def max_partition_share(df) -> float:
    sizes = Counter(
        row[0] for row in collect_rows(df.select(F.spark_partition_id(), "*"))
    )
    return max(sizes.values()) / sum(sizes.values())


def make_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    return create_local_df(spark, rows, "basket bigint, item bigint")


def generate_baskets(sizes, n_items: int) -> list[list[int]]:
    rng = random.Random(1)
    return [sorted(rng.sample(range(-2, n_items), size)) for size in sizes]


def test_clean_normalizes_column_names_and_drops_only_exact_duplicates(spark):
    df = create_local_df(spark, [(1, None), (1, None), (1, " x")], "a int, b string")
    cleaned_df = cleaning.clean(df.toDF(" Order_ID ", "Unit Price"))
    assert cleaned_df.columns == ["order_id", "unit price"]
    assert_rows(
        cleaning.cast_to_strings(cleaning.clean(cleaned_df)), [("1", None), ("1", " x")]
    )


def test_normalize_columns_raises_on_name_collision(spark):
    with pytest.raises(IngestError, match="collide: a"):
        cleaning.normalize_columns(
            create_local_df(spark, [], "x int, y int").toDF("A", " a")
        )


def test_type_is_inferred_only_when_all_values_parse(spark):
    rows = [
        ("007", "1.50", "01", None),
        (" +7", "1.5", "01", None),
        (None, "20000000", "x", None),
    ]
    raw_df = create_local_df(spark, rows, "a string, b string, c string, d string")
    assert cleaning.infer_types(raw_df) == dict(
        a="bigint", b="double", c="string", d="string"
    )
    expected = [("7", "1.5", "01", None), (None, "20000000.0", "x", None)]
    assert_rows(cleaning.clean(raw_df, infer=True), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(facts, lookup, no_broadcast, how):
    expected_df = facts.join(lookup, "key", how)
    assert_rows(joins.salted_join(facts, lookup, "key", how), collect_rows(expected_df))


def test_large_lookup_join_spreads_hot_and_null_keys_across_partitions(
    facts, lookup, no_broadcast, many_partitions
):
    assert max_partition_share(facts.join(lookup, "key", "left")) > 0.5
    assert max_partition_share(joins.lookup_join(facts, lookup, "key")) < 0.25


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_with_split_lookup_matches_plain_join(
    spark, facts, no_broadcast, monkeypatch, how
):
    """Sampling every row gives each key as many salt buckets as rows, leaving many empty."""
    monkeypatch.setattr(joins, "HOT_KEY_SAMPLE_RATE", 1.0)
    rows = [(key, label) for key in (None, *range(300)) for label in "abb"]
    lookup_df = create_local_df(spark, rows, "key bigint, label string")
    joined_df = joins.salted_join(facts, lookup_df, "key", how, split_lookup=True)
    assert_rows(joined_df, collect_rows(facts.join(lookup_df, "key", how)))


def test_split_lookup_reduces_lookup_side_skew(
    facts, lookup, no_broadcast, many_partitions
):
    assert max_partition_share(joins.lookup_join(lookup, facts, "key")) > 0.5
    assert (
        max_partition_share(joins.lookup_join(lookup, facts, "key", split_lookup=True))
        < 0.25
    )


def test_semi_join_rejects_split_lookup(facts, lookup):
    with pytest.raises(ValueError, match="distinct keys"):
        joins.salted_join(facts, lookup, "key", "left_semi", split_lookup=True)


def test_small_lookup_join_avoids_shuffle(facts, lookup):
    assert "Exchange hashpartitioning" not in get_physical_plan(
        joins.lookup_join(facts, lookup, "key")
    )


def test_rows_are_numbered_across_partitions(facts, many_partitions):
    expected = sorted(
        collect_rows(facts), key=lambda row: (row[0] is None, -(row[0] or 0), row[1])
    )
    numbered_df = add_row_numbers(facts, F.desc("key"), "id")
    assert_rows(
        numbered_df,
        [(position, *row) for position, row in enumerate(expected, start=1)],
    )


def test_top_n_per_group_applies_limit_before_shuffle(facts):
    assert "row_number(), 3, Partial" in get_physical_plan(
        top_n_per_group(facts, ["key"], ["id"], 3)
    )


def test_running_aggregates_match_window_partitioned_by_key(facts, many_partitions):
    value = F.when(F.col("id") % 7 > 0, F.col("id") * 7919 % 1009)
    running_df = with_running_aggregates(
        facts,
        keys=["key"],
        order=["id"],
        slot=F.floor(F.col("id") / 100),
        total=RunningAggregate(F.sum, value),
        least=RunningAggregate(F.min, value, later=True),
    )

    def make_preceding_window(order_by):
        return (
            Window.partitionBy("key")
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    expected_cols = [
        F.sum(value).over(make_preceding_window("id")),
        F.min(value).over(make_preceding_window(F.desc("id"))),
    ]
    assert_rows(running_df, facts.select("*", *expected_cols).collect())
    assert max_partition_share(running_df) < 0.25


def test_range_buckets_split_rows_with_same_key_and_timestamp(facts, many_partitions):
    bucketed_df = with_range_buckets(
        facts.withColumn("moment", F.lit(0)), "key", "moment", "id"
    )
    total = RunningAggregate(F.sum, F.col("id"))
    running_df = with_running_aggregates(
        bucketed_df, ["key"], ["moment", "id"], F.col("stretch"), total=total
    )
    window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = facts.select("id", F.sum("id").over(window))
    assert_rows(running_df.select("id", "total"), expected_df.collect())
    assert (
        max(Counter(collect_rows(bucketed_df.select("stretch"))).values())
        < 0.2 * facts.count()
    )


@pytest.mark.parametrize(("min_count", "large"), [(1, 4), (3, 4), (5, 8), (3, 64)])
def test_frequent_pairs_match_brute_force(spark, min_count, large):
    baskets = generate_baskets(
        [1, 2, 3, 4, 5, 9] * 8 + [20, 20, 21, 30, 35, 40], n_items=40
    )
    item_counts = Counter(item for items in baskets for item in items)
    pair_counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    expected = [
        (a, b, item_counts[a], item_counts[b], n)
        for (a, b), n in pair_counts.items()
        if n >= min_count
    ]
    assert_rows(
        itemsets.find_frequent_pairs(
            make_basket_items_df(spark, baskets), min_count, large
        ),
        expected,
    )


def test_large_baskets_are_counted_without_pair_explosion(spark, no_broadcast):
    """Generating every pair in the two large baskets would produce ten billion rows."""
    basket_items_df = make_basket_items_df(
        spark, [range(100_000), range(100_000), [5, 6], [6, 100_001]]
    )
    assert_rows(
        itemsets.find_frequent_pairs(basket_items_df, min_count=3), [(5, 6, 3, 4, 3)]
    )


def test_frequent_itemsets_match_brute_force(spark):
    baskets = generate_baskets([1, 3, 5, 6, 8] * 8, n_items=10)
    subsets = (
        subset
        for items in baskets
        for n in (2, 3, 4)
        for subset in combinations(items, n)
    )
    expected = [(list(subset), n) for subset, n in Counter(subsets).items() if n >= 4]
    assert any(len(subset) == 4 for subset, _ in expected)
    assert_rows(
        itemsets.find_frequent_itemsets(
            make_basket_items_df(spark, baskets), 4, max_size=4
        ),
        expected,
    )


@pytest.mark.parametrize("chunk_size", [1, 1000])
def test_connected_components_handle_long_chains_and_star_graphs(
    spark, settings, chunk_size
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    chain = random.Random(2).sample(range(-20, 100), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(500, 600)),
        (7000, 7000),
    ]
    components_df = connected_components(
        create_local_df(spark, edges * 2, "a bigint, b bigint"), chunk_size
    )
    star_rows = [(node, 500) for node in (*range(501, 600), 900)]
    assert_rows(components_df, [(node, -20) for node in range(-19, 100)] + star_rows)
