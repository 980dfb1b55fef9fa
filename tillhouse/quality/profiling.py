"""Column profiling: exact profiles, and single-pass sketch-based ones that do not shuffle rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import named
from tillhouse.operators.frames import union_all

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14

# With this many counters, the error in a frequent item's count is below 0.03% of the total count.
TRACKED_VALUES = 10_000


def profile_text_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row, null and distinct counts and min/max per column of all-string tables."""
    profiles = []
    for table_name, df in tables.items():
        cells = df.unpivot(
            [], [named(name) for name in df.columns], "column_name", "text"
        )
        zero_counts = df.sparkSession.range(1, numPartitions=1).select(
            F.explode(F.lit(df.columns)).alias("column_name"), F.lit(0).alias("count")
        )
        counts = union_all([cells.groupBy("column_name", "text").count(), zero_counts])
        profiles.append(counts.withColumn("table_name", F.lit(table_name)))
    return (
        union_all(profiles)
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(F.when(F.col("text").isNull(), F.col("count"))).alias("n_null"),
            F.count("text").alias("n_distinct"),
            F.min("text").alias("min_text"),
            F.max("text").alias("max_text"),
        )
    )


def profile_tables_approx(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row and null counts, min/max and an approximate distinct count per column."""

    def profile_column(name: str) -> Column:
        value = named(name)
        # Hash the values first, because the sketch supports few types and ignores empty strings.
        sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_BITS
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("n_rows"),
            F.count_if(value.isNull()).alias("n_null"),
            F.min(value).cast("string").alias("min_text"),
            F.max(value).cast("string").alias("max_text"),
            F.hll_sketch_estimate(sketch).alias("approx_distinct"),
        )

    return union_all(
        _aggregate_per_column(
            table_name, df, [profile_column(name) for name in df.columns]
        )
        for table_name, df in tables.items()
    )


def find_hot_keys(
    tables: Mapping[str, DataFrame],
    keys: Mapping[str, Sequence[str]],
    min_share: float = 0.005,
) -> DataFrame:
    """Find values that account for at least ``min_share`` of a key column's non-null values.

    Counts come from a frequent-items sketch. The threshold is set 10% below ``min_share``. That
    margin exceeds the sketch's error, so there are no false negatives.
    """
    threshold = min_share * 0.9
    top_k = int(1 / threshold) + 2
    max_tracked = max(TRACKED_VALUES, int(50 / min_share))

    def summarize_column(name: str) -> Column:
        top_items = F.call_function(
            "approx_top_k", named(name), F.lit(top_k), F.lit(max_tracked)
        )
        n_values = F.count(named(name)).alias("n_values")
        return F.struct(
            F.lit(name).alias("column_name"), top_items.alias("top"), n_values
        )

    summaries = union_all(
        _aggregate_per_column(
            table, tables[table], [summarize_column(name) for name in names]
        )
        for table, names in keys.items()
    )
    candidates = summaries.select(
        "table_name",
        "column_name",
        F.inline("top").alias("key_value", "approx_count"),
        "n_values",
    )
    return candidates.filter(
        F.col("key_value").isNotNull()
        & (F.col("approx_count") >= F.col("n_values") * threshold)
    )


def _aggregate_per_column(
    table_name: str, df: DataFrame, agg_exprs: Sequence[Column]
) -> DataFrame:
    """Compute one struct per column in a single aggregation, then explode them into rows."""
    aggregated = df.agg(F.array(*agg_exprs).alias("columns"))
    return aggregated.select(F.lit(table_name).alias("table_name"), F.inline("columns"))
