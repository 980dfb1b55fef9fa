"""Skew-aware joins between fact and lookup tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.draws import random_bernoulli, row_hash
from tillhouse.functions.text import named
from tillhouse.operators.sizing import fits_broadcast, is_large, split_if_large

MAX_HOT_KEYS = 1000
HOT_KEY_SAMPLE_RATE = 0.01
SALT_BUCKETS_PER_PARTITION = 4


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    base: DataFrame | None = None,
    split_lookup: bool = False,
) -> DataFrame:
    """Return the result of ``fact_df.join(lookup_df, key, how)`` while mitigating key skew.

    Spark broadcasts a small enough lookup table, which avoids shuffling the fact table. Larger
    lookup tables use :func:`salted_join`.
    """
    if fits_broadcast(lookup_df):
        return fact_df.join(lookup_df, key, how)
    return salted_join(fact_df, lookup_df, key, how, base, split_lookup)


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    base: DataFrame | None = None,
    split_lookup: bool = False,
) -> DataFrame:
    """Perform an ``inner``, ``left``, ``left_semi`` or ``left_anti`` join with hot keys salted.

    Fact rows with a hot key are assigned to salt buckets by row hash, and only that key's lookup
    rows are replicated to each bucket. Fact rows with a null key never match, so they are salted
    too. The choice of hot keys affects partitioning only, never the result.

    If ``fact_df`` comes from an upstream join, pass its source table as ``base`` to sample hot keys
    without recomputing that join. ``fact_df`` must contain all columns of ``base``.

    If the number of lookup rows per key is unbounded, set ``split_lookup`` to salt the lookup side
    too. This supports inner and left joins; semi and anti joins need only the distinct lookup keys.
    """
    if split_lookup and how not in ("inner", "left"):
        raise ValueError(
            f"a {how} join cannot split its lookup; give it the distinct keys"
        )
    salted_facts, replicated_lookup = _salt_hot_keys(
        fact_df, lookup_df, key, fact_df if base is None else base, "_slice"
    )
    replicated_lookup = replicated_lookup.drop("_slices")
    if not split_lookup:
        return salted_facts.join(replicated_lookup, [key, "_slice"], how).drop("_slice")

    salted_lookup, replicated_facts = _salt_hot_keys(
        replicated_lookup, salted_facts, key, lookup_df, "_part"
    )
    joined_df = replicated_facts.join(
        salted_lookup.withColumn("_found", F.lit(True)), [key, "_slice", "_part"], how
    )
    # A fact row is replicated only if its key has lookup rows, so unmatched replicas are redundant.
    filtered_df = joined_df.filter(F.col("_found") | F.col("_slices").isNull())
    return filtered_df.drop("_slice", "_part", "_slices", "_found")


def deduplicate_colocated(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate rows and, for large tables, colocate rows with the same key in one partition.

    Colocated rows are stored together, so a later ``groupBy`` on the key can partially aggregate
    them before the shuffle. Hot keys, which take an extra pass to detect, and null keys are salted.
    """
    if not is_large(df):
        return df.distinct()
    salted_df, _ = _salt_hot_keys(df, df, key, df, "_slice")
    return (
        split_if_large(salted_df, key, "_slice")
        .distinct()
        .select(*map(named, df.columns))
    )


def _salt_hot_keys(
    rows: DataFrame, other_df: DataFrame, key: str, base: DataFrame, salt_column: str
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys in ``rows`` and replicate matching ``other_df`` rows to each salt bucket.

    The replicated side also gets ``_slices``, the bucket count, which is null for non-hot keys.
    """
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_buckets = SALT_BUCKETS_PER_PARTITION * shuffle_partitions
    sample_df = base.filter(
        random_bernoulli(row_hash("sample", base.columns), HOT_KEY_SAMPLE_RATE)
    )
    hot_keys_df = F.broadcast(_find_hot_keys(sample_df, key, max_buckets))
    num_buckets = F.coalesce("_slices", F.lit(1))

    salt_modulus = F.when(F.col(key).isNull(), max_buckets).otherwise(num_buckets)
    salted_df = rows.join(hot_keys_df, key, "left").withColumn(
        salt_column, F.pmod(row_hash("slice", base.columns), salt_modulus)
    )
    replicated_df = other_df.join(hot_keys_df, key, "left").withColumn(
        salt_column, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_df.drop("_slices"), replicated_df


def _find_hot_keys(sample_df: DataFrame, key: str, max_buckets: int) -> DataFrame:
    """Return up to ``MAX_HOT_KEYS`` keys, each with a salt bucket count based on its frequency.

    Sampling and ranking are deterministic, so both sides of the join see the same keys, even when
    a task is retried.
    """
    return (
        sample_df.groupBy(key)
        .agg(F.count("*").alias("_seen"))
        .filter(F.col("_seen") > 1)
        .orderBy(F.desc("_seen"), key)
        .limit(MAX_HOT_KEYS)
        .select(key, F.least("_seen", F.lit(max_buckets)).alias("_slices"))
    )
