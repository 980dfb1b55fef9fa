"""Data quality checks on raw deliveries. Each covers all deliveries in a single query plan."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.text import (
    is_malformed,
    parse_date,
    parse_integer,
    parse_number,
)
from tillhouse.quality.checks import FAIL, PASS
from tillhouse.quality.evaluation import CheckEvaluator
from tillhouse.quality.suites import STAGING_SUITE
from tillhouse.schema import SOURCES
from tillhouse.sources import raw_csv
from tillhouse.sources.deliveries import TABLE_KEYS, Deliveries, required_columns

# Maps each type to its parser and the columns it applies to, regardless of source.
EXPECTED_TYPES = {
    "integer": (
        parse_integer,
        ("customer_id", "product_id", "order_id", "item_id", "store_id"),
    ),
    "number": (parse_number, ("quantity", "unit_price", "cost")),
    "date": (parse_date, ("order_date", "signup_date")),
}


def detect_schema_drift(deliveries: Deliveries) -> DataFrame:
    """Report missing and extra columns per delivery and source, using only the file headers."""
    delivery_numbers = deliveries.files.select("delivery_no").distinct()
    expected_tables = delivery_numbers.withColumn(
        "source_name", F.explode(F.lit(list(SOURCES)))
    )
    required_cols = required_columns(F.col("source_name"))
    actual_cols = F.coalesce("columns", F.array().cast("array<string>"))
    missing_cols = F.array_except(required_cols, actual_cols)
    return expected_tables.join(deliveries.schemas(), TABLE_KEYS, "left").select(
        *TABLE_KEYS,
        F.coalesce("n_files", F.lit(0)).alias("n_files"),
        F.array_join(F.sort_array(missing_cols), ",").alias("missing_columns"),
        F.concat_ws(",", F.array_except(actual_cols, required_cols)).alias(
            "extra_columns"
        ),
        F.when(F.size(missing_cols) > 0, FAIL).otherwise(PASS).alias("status"),
    )


def run_blocking_checks(deliveries: Deliveries) -> DataFrame:
    """Run the blocking staging checks on the landed tables, grouped by ``delivery_no``."""
    evaluator = CheckEvaluator(deliveries.files.sparkSession, by={"delivery_no": "int"})
    for delivery_no, schemas in deliveries.catalog.items():
        columns_by_table = {
            f"stg_{source}": schema.columns for source, schema in schemas.items()
        }
        evaluator.add(STAGING_SUITE, columns_by_table, group=(delivery_no,))
    parsed = deliveries.parsed_once()
    return evaluator.evaluate(
        {f"stg_{name}": parsed.landed_source(name) for name in SOURCES}
    )


def run_type_checks(deliveries: Deliveries) -> DataFrame:
    """Count the values that fail to parse in each landed ID, numeric and date column.

    The staging checks ignore malformed values, which would otherwise only surface as a failed build.
    """
    column_name = F.col("column_name")
    value = F.col("value")
    expected_type = F.coalesce(
        *(
            F.when(column_name.isin(*names), type_name)
            for type_name, (_, names) in EXPECTED_TYPES.items()
        )
    )
    malformed = F.coalesce(
        *(
            F.when(column_name.isin(*names), is_malformed(value, parse(value)))
            for parse, names in EXPECTED_TYPES.values()
        )
    )
    column_keys = [*TABLE_KEYS, "column_name"]
    # Collapse well-formed values into one group so the string min aggregates only a few rows.
    counts = (
        deliveries.landed_cells()
        .filter(value.isNotNull())
        .groupBy(*column_keys, F.when(malformed, value).alias("malformed"))
        .count()
        .groupBy(*column_keys)
        .agg(
            F.sum("count").alias("n_values"),
            F.sum(F.when(F.col("malformed").isNotNull(), F.col("count"))).alias(
                "n_malformed"
            ),
            F.min("malformed").alias("example"),
        )
    )
    landed_columns = deliveries.schemas().select(
        *TABLE_KEYS, F.explode("columns").alias("column_name")
    )
    typed_columns = landed_columns.withColumn("expected_type", expected_type).dropna(
        subset="expected_type"
    )
    results = typed_columns.join(counts, column_keys, "left").fillna(
        0, ["n_values", "n_malformed"]
    )
    return results.withColumn(
        "status", F.when(F.col("n_malformed") > 0, FAIL).otherwise(PASS)
    )


def find_changed_ids(deliveries: Deliveries) -> DataFrame:
    """Return the IDs added, removed or changed since each source's previous valid delivery.

    A table is valid if it has all required columns. Each ID's set of rows is compared on the raw
    strings in those columns. Most rows repeat in every delivery, so rows are deduplicated first,
    recording the delivery pairs in which each appears on the newer side and on the older side.
    """
    required_cols = required_columns(F.col("source_name"))
    valid_files = deliveries.files_with_columns.withColumn(
        "required", required_cols
    ).filter(F.array_size(F.array_except("required", "columns")) == 0)
    delivery_no = F.col("delivery_no")
    preceding_window = Window.partitionBy("source_name").rangeBetween(
        Window.unboundedPreceding, -1
    )
    previous_no = F.max(delivery_no).over(
        preceding_window.orderBy(delivery_no.cast("bigint"))
    )
    next_no = F.min(delivery_no).over(
        preceding_window.orderBy(delivery_no.cast("bigint").desc())
    )
    files = valid_files.withColumns(
        {
            "as_newer": F.struct(delivery_no, previous_no.alias("previous_no")),
            "as_older": F.struct(
                next_no.alias("delivery_no"), delivery_no.alias("previous_no")
            ),
        }
    )
    row_id = F.col("values")[0]
    row_comparisons = (
        raw_csv.read_values(files, deliveries.lines, "required")
        .groupBy("source_name", "values")
        .agg(
            F.collect_set("as_newer").alias("newer"),
            F.collect_set("as_older").alias("older"),
        )
        .withColumn("comparison", F.explode(F.array_union("newer", "older")))
    )
    in_newer = F.array_contains("newer", F.col("comparison"))
    in_older = F.array_contains("older", F.col("comparison"))
    change_type = (
        F.when(~F.bool_or(in_older), "added")
        .when(~F.bool_or(in_newer), "removed")
        .when(F.bool_or(in_newer != in_older), "changed")
    )
    grouped_by_id = row_comparisons.groupBy(
        "comparison.delivery_no",
        "source_name",
        row_id.alias("row_id"),
        "comparison.previous_no",
    )
    return grouped_by_id.agg(change_type.alias("change")).dropna()
