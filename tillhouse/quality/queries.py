"""Built-in data quality queries for the sources, deliveries and marts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.models.enrichment import build_enriched_models
from tillhouse.models.marts import ORDER_GRAIN, build_marts
from tillhouse.operators.frames import cast_decimals_to_double
from tillhouse.quality import (
    checks,
    delivery_checks,
    drift,
    integrity,
    prices,
    profiling,
)
from tillhouse.quality.backtest import backtest_rules
from tillhouse.quality.checks import Check, RowCountBounds
from tillhouse.quality.evaluation import SKIPPED, evaluate, summarize_results
from tillhouse.quality.suggestions import suggest_rules
from tillhouse.quality.suites import (
    MART_COLUMNS_SUITE,
    STAGING_SUITE,
    build_intermediate_suite,
    build_mart_suite,
)
from tillhouse.quality.volume import check_daily_volume
from tillhouse.schema import SOURCES
from tillhouse.sources.deliveries import Deliveries
from tillhouse.sources.tables import read_extracts, read_sources, read_table
from tillhouse.sources.warehouse import round_trip_table

# Required columns, row count bounds, null thresholds and accepted values.
SUGGESTED_KINDS = ("schema", "row_count", "missing", "invalid")

_CHECK_RESULT_COLUMNS = ["table_name", "kind", "column_name", "observed", "status"]


def _as_staging_tables(sources: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    return {f"stg_{source}": df for source, df in sources.items()}


def _evaluate_on_staging(
    spark: SparkSession, data_dir: str, suite: Sequence[Check]
) -> DataFrame:
    return evaluate(
        spark, suite, _as_staging_tables(read_sources(spark, data_dir))
    ).select(*_CHECK_RESULT_COLUMNS)


def _get_staging_checks(kind: str) -> list[Check]:
    return [check for check in STAGING_SUITE if check.kind == kind]


def contract_intermediate(
    spark: SparkSession, data_dir: str, **volumes: RowCountBounds
) -> DataFrame:
    """Run the 20 checks that enrichment preserved row counts and resolved every lookup."""
    sources = read_sources(spark, data_dir)
    tables = _as_staging_tables(sources) | build_enriched_models(sources)
    return evaluate(spark, build_intermediate_suite(**volumes), tables).select(
        *_CHECK_RESULT_COLUMNS
    )


def contract_marts(
    spark: SparkSession, data_dir: str, **volumes: RowCountBounds
) -> DataFrame:
    """Run the 19 checks on the marts' grain, completeness and numeric lower bounds."""
    sources = read_sources(spark, data_dir)
    tables = build_enriched_models(sources) | build_marts(sources)
    return evaluate(spark, build_mart_suite(**volumes), tables).select(
        *_CHECK_RESULT_COLUMNS
    )


def contract_mart_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 16 non-blocking column checks on the marts."""
    marts = build_marts(read_sources(spark, data_dir))
    return evaluate(spark, MART_COLUMNS_SUITE, marts).select(*_CHECK_RESULT_COLUMNS)


def suite_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every user-defined rule in ``check_rules`` against the ``shop_`` tables."""
    rules = checks.load_rules(read_table(spark, data_dir, "check_rules"))
    tables = {
        f"shop_{source}": df for source, df in read_sources(spark, data_dir).items()
    }
    return evaluate(spark, rules, tables).select(
        F.col("position").alias("rule_id"),
        "suite",
        "table_name",
        "kind",
        "observed",
        "status",
    )


def suite_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return result counts and an overall status per user-defined suite and across all suites."""
    return summarize_results(suite_evaluate(spark, data_dir))


def check_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each source is non-empty."""
    return _evaluate_on_staging(spark, data_dir, _get_staging_checks("row_count"))


def check_row_count_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each source retains 99% to 100% of its extracted rows after deduplication."""
    extracts = read_extracts(spark, data_dir)
    volume_checks = {
        f"stg_{source}": [
            checks.row_count_within(RowCountBounds(99, 100, percent_of=source))
        ]
        for source in SOURCES
    }
    tables = extracts | _as_staging_tables(read_sources(spark, data_dir))
    return evaluate(spark, checks.suite("volume", volume_checks), tables).select(
        *_CHECK_RESULT_COLUMNS
    )


def check_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for nulls in non-nullable source columns."""
    return _evaluate_on_staging(spark, data_dir, _get_staging_checks("missing"))


def check_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customer, order and product ids that appear in more than one distinct row."""
    return _evaluate_on_staging(spark, data_dir, _get_staging_checks("duplicate"))


def check_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows have a country, segment, status or category outside its set."""
    return _evaluate_on_staging(spark, data_dir, _get_staging_checks("invalid"))


def check_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the minimum quantity, price and cost against their thresholds."""
    return _evaluate_on_staging(spark, data_dir, _get_staging_checks("min"))


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and unexpected columns per delivery and source."""
    return delivery_checks.detect_schema_drift(Deliveries.from_archive(spark, data_dir))


def delivery_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 28 blocking checks on every delivery. Missing column names are logged."""
    results = delivery_checks.run_blocking_checks(
        Deliveries.from_archive(spark, data_dir)
    )
    skipped = F.col("detail").eqNullSafe(SKIPPED).alias("skipped")
    return results.select("delivery_no", *_CHECK_RESULT_COLUMNS, skipped)


def check_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed values in each delivered id, numeric and date column, with an example."""
    return delivery_checks.run_type_checks(Deliveries.from_archive(spark, data_dir))


def delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ids added, removed or changed between consecutive usable deliveries."""
    return delivery_checks.find_changed_ids(Deliveries.from_archive(spark, data_dir))


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in categorical values, quantities and prices between consecutive deliveries."""
    return drift.compute_value_drift(Deliveries.from_archive(spark, data_dir))


def suggest_column_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a mapping from delivered columns to required columns, based on their values."""
    return drift.suggest_mapping(Deliveries.from_archive(spark, data_dir))


def suggest_check_rules(
    spark: SparkSession, data_dir: str, kinds: Sequence[str] = SUGGESTED_KINDS
) -> DataFrame:
    """Return check rules inferred from past deliveries, each with supporting evidence."""
    return suggest_rules(Deliveries.from_archive(spark, data_dir), kinds)


def delivery_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the suggested rules and backtest each named rule against every past delivery."""
    deliveries = Deliveries.from_archive(spark, data_dir).parsed_once()
    rules = round_trip_table(
        "rules.suggested", suggest_rules(deliveries, SUGGESTED_KINDS)
    )
    return backtest_rules(deliveries, rules)


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the join keys that have no match in the models' joins."""
    return integrity.find_orphan_keys(read_sources(spark, data_dir))


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ids with conflicting rows, the columns that differ and the rows referencing them."""
    return integrity.find_key_conflicts(read_sources(spark, data_dir))


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the orders that cause revenue discrepancies between the two marts."""
    return cast_decimals_to_double(
        integrity.reconcile_marts(read_sources(spark, data_dir))
    )


def daily_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's order count with the same weekday in the previous four weeks."""
    return check_daily_volume(**read_sources(spark, data_dir, "orders"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines whose price is non-positive or far from the product's median."""
    order_items = read_sources(spark, data_dir, "order_items")["order_items"]
    return cast_decimals_to_double(prices.find_price_outliers(order_items))


def price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's normal price band by trimming outliers until none remain."""
    return prices.compute_price_bands(
        read_sources(spark, data_dir, "order_items")["order_items"]
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw source column: null count, min/max and approximate distinct count."""
    return profiling.profile_tables_approx(read_extracts(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the product, order and customer ids referenced by at least 0.5% of rows."""
    keys = {"order_items": ["product_id", "order_id"], "orders": ["customer_id"]}
    return profiling.find_hot_keys(read_extracts(spark, data_dir, *keys), keys)
