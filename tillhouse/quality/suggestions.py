"""Check rules inferred from past deliveries, for manual review.

Some past deliveries contain bad data, so rules are based on what *most* deliveries of a source
looked like, using medians and majority votes rather than extremes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.text import parse_number
from tillhouse.operators.frames import ratio, sum_or_zero, union_all
from tillhouse.quality.checks import RULE_KINDS
from tillhouse.sources.deliveries import TABLE_KEYS, Deliveries
from tillhouse.storage import materialize

# Minimum share for a value to count as frequent, so a column has at most 100 per delivery.
MIN_VALUE_SHARE = 0.01
MIN_SET_COVERAGE = 0.95
MIN_ROWS_PER_VALUE = 3
MIN_NUMBER_SHARE = 0.95
VOLUME_MARGIN = 0.25

# Multiplier applied to a typical delivery's null or invalid rate to derive the threshold.
TOLERANCE = 2

_COLUMN_KEYS = ["source_name", "column_name"]
_DELIVERY_COLUMN_KEYS = [*TABLE_KEYS, "column_name"]


def suggest_rules(
    deliveries: Deliveries, kinds: Sequence[str] = RULE_KINDS
) -> DataFrame:
    """Suggest rules of the given kinds for the staging views, each with a name and ``evidence``.

    The result can be passed directly to :func:`tillhouse.quality.checks.load_rules`.
    """
    value_counts = materialize(
        deliveries.landed_cells()
        .groupBy(*_DELIVERY_COLUMN_KEYS, "value")
        .agg(F.count("*").alias("n"))
    )
    profiles = materialize(_profile_common_columns(deliveries, value_counts))
    rules = union_all(
        [
            _suggest_table_rules(profiles),
            _suggest_column_rules(profiles),
            _suggest_value_set_rules(profiles, value_counts),
        ]
    ).filter(F.col("kind").isin(*kinds))
    rule_window = Window.orderBy(
        "source_name", F.col("kind") != "schema", "column_name", "kind"
    )
    table_name = F.concat(F.lit("stg_"), "source_name")
    return rules.select(
        (F.row_number().over(rule_window).cast("bigint") * 10).alias("rule_id"),
        F.lit("suggested").alias("suite"),
        table_name.alias("table_name"),
        *("kind", "column_name", "comparison", "threshold", "min_rows", "max_rows"),
        *("fail_below", "warn_below", "value_list"),
        F.concat_ws(" ", table_name, F.concat_ws(":", "kind", "column_name")).alias(
            "rule_name"
        ),
        "evidence",
    ).orderBy("rule_id")


def _profile_common_columns(
    deliveries: Deliveries, value_counts: DataFrame
) -> DataFrame:
    """Profile, per delivery, each column present in a majority of its source's deliveries.

    Falls back to the most frequently delivered columns if none has a majority.
    """
    value, n = F.col("value"), F.col("n")
    numeric_value = parse_number(value)
    profiles = value_counts.groupBy(*_DELIVERY_COLUMN_KEYS).agg(
        F.sum(n).alias("n_rows"),
        sum_or_zero(F.when(value.isNull(), n)).alias("n_null"),
        sum_or_zero(F.when(numeric_value.isNotNull(), n)).alias("n_numbers"),
        F.count_if(n > 1).alias("n_repeated"),
        F.min(numeric_value).alias("least"),
    )
    common_columns = (
        deliveries.schemas()
        .withColumn(
            "n_deliveries", F.count("*").over(Window.partitionBy("source_name"))
        )
        .select(*TABLE_KEYS, "n_deliveries", F.explode("columns").alias("column_name"))
        .withColumn("n_seen", F.count("*").over(Window.partitionBy(*_COLUMN_KEYS)))
        .withColumn(
            "most_seen", F.max("n_seen").over(Window.partitionBy("source_name"))
        )
        .filter("n_seen * 2 > n_deliveries OR n_seen = most_seen")
    )
    return common_columns.join(profiles, _DELIVERY_COLUMN_KEYS, "left").fillna(
        0, ["n_rows", "n_null"]
    )


def _suggest_table_rules(profiles: DataFrame) -> DataFrame:
    """Suggest required columns, and row count bounds covering the median and latest counts."""
    median_rows = F.col("typical")
    latest_rows = F.col("latest")
    table_stats = profiles.groupBy("source_name").agg(
        F.sort_array(F.collect_set("column_name")).alias("value_list"),
        F.max("n_deliveries").alias("n_deliveries"),
        F.median("n_rows").alias("typical"),
        F.max_by("n_rows", "delivery_no").alias("latest"),
    )
    schema_rules = table_stats.select(
        "source_name",
        F.lit("schema").alias("kind"),
        "value_list",
        F.format_string("in most of %d deliveries", "n_deliveries").alias("evidence"),
    )
    row_count_rules = table_stats.select(
        "source_name",
        F.lit("row_count").alias("kind"),
        F.floor(F.least(median_rows, latest_rows) * (1 - VOLUME_MARGIN)).alias(
            "min_rows"
        ),
        F.ceil(F.greatest(median_rows, latest_rows) * (1 + VOLUME_MARGIN)).alias(
            "max_rows"
        ),
        F.format_string(
            "typically %.0f rows, lately %d", median_rows, latest_rows
        ).alias("evidence"),
    )
    return union_all([schema_rules, row_count_rules])


def _suggest_column_rules(profiles: DataFrame) -> DataFrame:
    """Suggest a null threshold per column, plus uniqueness and minimum rules that usually held."""
    n_non_null = F.col("n_rows") - F.col("n_null")
    column_stats = profiles.groupBy(*_COLUMN_KEYS).agg(
        F.count("*").alias("n_seen"),
        F.max("n_rows").alias("most_rows"),
        F.median(ratio(F.col("n_null"), F.col("n_rows"))).alias("null_rate"),
        F.median(ratio(F.col("n_numbers"), n_non_null)).alias("number_rate"),
        F.count_if((F.col("n_repeated") == 0) & (n_non_null > 1)).alias("n_unique"),
        F.median("least").alias("least"),
    )
    null_rate = F.col("null_rate")
    median_min = F.col("least")
    null_rules = column_stats.filter(null_rate.isNotNull()).select(
        *_COLUMN_KEYS,
        F.lit("missing").alias("kind"),
        *_threshold_from_rate(null_rate),
        F.format_string("typically %.2f%% null", null_rate * 100).alias("evidence"),
    )
    uniqueness_rules = column_stats.filter(
        F.col("n_unique") * 2 > F.col("n_seen")
    ).select(
        *_COLUMN_KEYS,
        F.lit("duplicate").alias("kind"),
        F.format_string("unique in %d of %d deliveries", "n_unique", "n_seen").alias(
            "evidence"
        ),
    )
    min_rules = column_stats.filter(
        (F.col("number_rate") >= MIN_NUMBER_SHARE) & (median_min >= 0)
    ).select(
        *_COLUMN_KEYS,
        F.lit("min").alias("kind"),
        F.lit(0.0).alias("fail_below"),
        median_min.alias("warn_below"),
        F.format_string("typically at least %s", median_min).alias("evidence"),
    )
    return union_all([null_rules, uniqueness_rules, min_rules])


def _suggest_value_set_rules(profiles: DataFrame, value_counts: DataFrame) -> DataFrame:
    """Suggest accepted values for columns dominated by a few frequent values in most deliveries."""
    n_non_null = F.col("n_rows") - F.col("n_null")
    is_frequent = F.col("n") >= F.greatest(
        n_non_null * MIN_VALUE_SHARE, F.lit(MIN_ROWS_PER_VALUE)
    )
    profiled = value_counts.dropna(subset="value").join(profiles, _DELIVERY_COLUMN_KEYS)
    frequent_values = (
        profiled.filter(is_frequent).groupBy(*_COLUMN_KEYS, "value", "n_seen").count()
    )
    accepted_values = materialize(
        frequent_values.filter(F.col("count") * 2 > F.col("n_seen"))
    )
    accepted_counts = profiled.join(
        accepted_values, [*_COLUMN_KEYS, "value"], "left_semi"
    )
    per_delivery = accepted_counts.groupBy(
        *_DELIVERY_COLUMN_KEYS, "n_rows", "n_null"
    ).agg(
        F.collect_list("value").alias("listed"),
        ratio(n_non_null - F.sum("n"), n_non_null).alias("strays"),
    )
    value_sets = per_delivery.groupBy(*_COLUMN_KEYS).agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("listed")))).alias(
            "value_list"
        ),
        F.median("strays").alias("stray_rate"),
        F.max("n_rows").alias("most_rows"),
    )
    invalid_rate = F.col("stray_rate")
    return value_sets.filter(1 - invalid_rate >= MIN_SET_COVERAGE).select(
        *_COLUMN_KEYS,
        F.lit("invalid").alias("kind"),
        *_threshold_from_rate(invalid_rate),
        "value_list",
        F.format_string("typically %.2f%% other values", invalid_rate * 100).alias(
            "evidence"
        ),
    )


def _threshold_from_rate(rate: Column) -> list[Column]:
    """Derive the maximum count of failing rows from their typical rate. A rate of 0 gives 0."""
    threshold = F.ceil(rate * TOLERANCE * F.col("most_rows"))
    return [F.lit("<=").alias("comparison"), threshold.alias("threshold")]
