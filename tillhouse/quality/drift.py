"""Detect drift between deliveries that static rules cannot catch.

Covers distribution shifts and renamed or swapped columns. Both comparisons use value counts and
cross-multiply instead of dividing, so proportions right at a threshold are compared exactly.
"""

import string
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.text import is_number
from tillhouse.operators.frames import any_of, ratio
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.running import RunningAggregate, with_running_aggregates
from tillhouse.quality.checks import PASS, WARN
from tillhouse.schema import SOURCES
from tillhouse.session import create_local_df
from tillhouse.sources.deliveries import TABLE_KEYS, Deliveries, required_columns
from tillhouse.storage import materialize

LABEL_COLUMNS = {
    "customers": ("country", "segment"),
    "products": ("category",),
    "orders": ("status", "store_id"),
}
NUMBER_COLUMNS = {"products": ("cost",), "order_items": ("quantity", "unit_price")}

_COLUMN_KEYS = [*TABLE_KEYS, "column_name"]
_INTEGER_DECIMAL_TYPE = "decimal(38,0)"

# The sortable encoding starts with one sign character and nine integer digits.
_INTEGER_PART_LENGTH = 10

_PROPOSALS_SCHEMA = (
    "delivery_no int, source_name string, column_name string, previous_no int, maps_to string,"
    " overlap double, verdict string"
)


def compute_value_drift(
    deliveries: Deliveries,
    categorical_columns: Mapping[str, Sequence[str]] = LABEL_COLUMNS,
    numeric_columns: Mapping[str, Sequence[str]] = NUMBER_COLUMNS,
    threshold: float = 0.1,
) -> DataFrame:
    """Compute each column's ``distance`` from the latest earlier delivery in which it has values.

    Categorical columns use total variation distance, with null as its own category. Numeric columns
    use Kolmogorov-Smirnov distance, excluding null and malformed values. A distance above
    ``threshold`` gets a ``WARN`` status.
    """
    is_numeric = _is_selected_column(numeric_columns)
    value = F.col("value")
    cells = deliveries.landed_cells().filter(
        F.when(is_numeric, is_number(value)).otherwise(
            _is_selected_column(categorical_columns)
        )
    )
    raw_counts = cells.groupBy(*_COLUMN_KEYS, "value").agg(F.count("*").alias("n"))
    counts = materialize(
        raw_counts.withColumn(
            "value", F.when(is_numeric, _to_sortable_string(value)).otherwise(value)
        )
    )
    delivery_window = Window.partitionBy("source_name", "column_name").orderBy(
        "delivery_no"
    )
    pairs = materialize(
        counts.groupBy(*_COLUMN_KEYS)
        .agg(F.sum("n").alias("n_values"))
        .select(
            *_COLUMN_KEYS,
            F.lag("delivery_no").over(delivery_window).alias("previous_no"),
            "n_values",
            F.lag("n_values").over(delivery_window).alias("n_previous"),
        )
        .dropna(subset="previous_no")
    )
    diffs = _compute_share_differences(counts, pairs)
    cumulative_diffs = with_running_aggregates(
        diffs.filter(is_numeric),
        keys=_COLUMN_KEYS,
        order=["value"],
        slot=F.left(value, F.lit(_INTEGER_PART_LENGTH)),
        below=RunningAggregate(F.sum, F.col("gap")),
    )
    ks_numerator = (2 * F.max(F.abs(F.zeroifnull("below") + F.col("gap")))).alias(
        "apart"
    )
    tvd_numerator = F.sum(F.abs("gap")).alias("apart")
    distances = cumulative_diffs.groupBy(*pairs.columns).agg(ks_numerator)
    distances = distances.union(
        diffs.filter(~is_numeric).groupBy(*pairs.columns).agg(tvd_numerator)
    )

    numerator = F.col("apart")
    max_distance = Fraction(str(threshold))
    denominator = (
        2 * F.col("n_values").cast(_INTEGER_DECIMAL_TYPE) * F.col("n_previous")
    )
    status = F.when(
        numerator * max_distance.denominator > denominator * max_distance.numerator,
        WARN,
    ).otherwise(PASS)
    return distances.withColumns(
        {"distance": ratio(numerator, denominator), "status": status}
    ).drop("apart")


def suggest_mapping(deliveries: Deliveries, min_overlap: float = 0.5) -> DataFrame:
    """Suggest the required column that each landed column ``maps_to``, based on value overlap.

    Each table is compared with its latest earlier delivery that has all required columns. Overlap
    is the histogram intersection: the sum of each shared value's smaller relative frequency. One
    score per column pair is collected to the driver, and pairs are matched greedily, highest first.
    """
    spark = deliveries.files.sparkSession
    baselines = _find_previous_complete_deliveries(deliveries)
    baselines_df = create_local_df(
        spark,
        [(*table_key, previous_no) for table_key, previous_no in baselines.items()],
        "delivery_no int, source_name string, previous_no int",
    )
    candidates = sorted(
        (
            -Fraction(int(numerator), int(denominator)),
            name != target,
            name,
            target,
            (delivery_no, source),
        )
        for delivery_no, source, name, target, denominator, numerator in _compute_column_overlaps(
            deliveries, baselines_df
        ).collect()
    )
    matches, matched_targets = {}, set()
    for neg_overlap, is_renamed, name, target, table_key in candidates:
        is_available = (*table_key, name) not in matches and (
            *table_key,
            target,
        ) not in matched_targets
        if is_available and -neg_overlap >= Fraction(str(min_overlap)):
            matches[*table_key, name] = (
                target,
                float(-neg_overlap),
                "renamed" if is_renamed else "same",
            )
            matched_targets.add((*table_key, target))
    unmatched = None, None, "unmatched"
    proposals = [
        (
            delivery_no,
            source,
            name,
            previous_no,
            *matches.get((delivery_no, source, name), unmatched),
        )
        for (delivery_no, source), previous_no in baselines.items()
        for name in deliveries.catalog[delivery_no][source].columns
    ]
    return create_local_df(spark, proposals, _PROPOSALS_SCHEMA)


def get_proposed_renames(
    proposals: DataFrame, delivery_no: int, source: str
) -> dict[str, str]:
    """Return one table's landed-to-required column name mapping, used to repair schema drift."""
    table_filter = (F.col("delivery_no") == delivery_no) & (
        F.col("source_name") == source
    )
    renamed = proposals.filter(table_filter & (F.col("verdict") == "renamed"))
    return dict(renamed.select("column_name", "maps_to").collect())


def _is_selected_column(columns_by_source: Mapping[str, Sequence[str]]) -> Column:
    return any_of(
        (F.col("source_name") == source) & F.col("column_name").isin(*names)
        for source, names in columns_by_source.items()
    )


def _to_sortable_string(number: Column) -> Column:
    """Encode a number as a string that sorts in numeric order, for any number of decimal places."""
    integer_part = F.lpad(
        F.regexp_extract(number, "[0-9]+", 0), _INTEGER_PART_LENGTH - 1, "0"
    )
    digits = F.concat(
        integer_part, F.rtrim(F.regexp_extract(number, r"\.([0-9]+)", 1), F.lit("0"))
    )
    nines_complement = F.translate(digits, string.digits, string.digits[::-1])
    negative_key = F.concat(F.lit("0"), nines_complement, F.lit("~"))
    return F.when(number.rlike("-.*[1-9]"), negative_key).otherwise(
        F.concat(F.lit("1"), digits)
    )


def _compute_share_differences(counts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute newer minus older relative frequency per pair and value, scaled by both totals."""

    def build_weighted_key(delivery_col: str, weight: Column) -> Column:
        column_key = F.struct(
            F.col(delivery_col).alias("delivery_no"), "source_name", "column_name"
        )
        return F.struct(
            column_key.alias("column"),
            weight.cast(_INTEGER_DECIMAL_TYPE).alias("weight"),
        )

    newer_key = build_weighted_key("delivery_no", F.col("n_previous"))
    weighted_keys = F.array(
        newer_key, build_weighted_key("previous_no", -F.col("n_values"))
    )
    keyed_counts = counts.select(F.struct(*_COLUMN_KEYS).alias("column"), "value", "n")
    weighted_counts = lookup_join(
        keyed_counts, pairs.select("*", F.inline(weighted_keys)), "column", "inner"
    )
    scaled_diff = F.sum(F.col("n") * F.col("weight"))
    return weighted_counts.groupBy(*pairs.columns, "value").agg(
        scaled_diff.alias("gap")
    )


def _find_previous_complete_deliveries(
    deliveries: Deliveries,
) -> dict[tuple[int, str], int]:
    """Map each table to its latest earlier delivery with all required columns, if one exists."""
    baselines, latest_complete = {}, {}
    for delivery_no, schemas in deliveries.catalog.items():
        for source in sorted(SOURCES.keys() & schemas.keys()):
            if source in latest_complete:
                baselines[delivery_no, source] = latest_complete[source]
            if SOURCES[source].keys() <= set(schemas[source].columns):
                latest_complete[source] = delivery_no
    return baselines


def _compute_column_overlaps(
    deliveries: Deliveries, baselines_df: DataFrame
) -> DataFrame:
    """Compute each column's overlap with each required baseline column as ``shared / whole``."""
    cells = deliveries.landed_cells().dropna(subset="value")
    counts = materialize(
        cells.groupBy(F.struct(*_COLUMN_KEYS).alias("column"), "value").count()
    )
    sizes = materialize(
        counts.groupBy("column").agg(
            F.sum("count").cast(_INTEGER_DECIMAL_TYPE).alias("size")
        )
    )
    histograms = lookup_join(counts, sizes, "column").select(
        "column.*", "value", "count", "size"
    )
    is_required = F.array_contains(
        required_columns(F.col("source_name")), F.col("column_name")
    )
    baseline_histograms = histograms.filter(is_required).toDF(
        "previous_no", "source_name", "required", "value", "old_count", "old_size"
    )
    size, old_size = F.col("size"), F.col("old_size")
    return (
        histograms.join(baselines_df, TABLE_KEYS)
        .join(baseline_histograms, ["previous_no", "source_name", "value"])
        .groupBy(*_COLUMN_KEYS, "required", (size * old_size).alias("whole"))
        .agg(
            F.sum(F.least(F.col("count") * old_size, F.col("old_count") * size)).alias(
                "shared"
            )
        )
    )
