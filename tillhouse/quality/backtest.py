"""Backtest stored rules against historical deliveries to see what they would have blocked."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.quality.checks import REJECTED, WARN, Check, load_rules
from tillhouse.quality.evaluation import CheckEvaluator
from tillhouse.session import create_local_df
from tillhouse.sources.deliveries import Deliveries

_RULES_SCHEMA = (
    "position bigint, rule_name string, source_name string, kind string, column_name string,"
    " value_list array<string>, is_share boolean, low double, high double"
)


def backtest_rules(deliveries: Deliveries, rules_df: DataFrame) -> DataFrame:
    """Evaluate each staging rule against every delivery and return the results by rule name.

    A rule passes if ``observed`` is between ``low`` and ``high`` inclusive; these are counts, never
    ratios. A rule that cannot run only produces a warning. All deliveries are evaluated in a single
    query plan, and nothing is published.
    """
    spark = rules_df.sparkSession
    checks = load_rules(rules_df)
    parsed_deliveries = deliveries.parsed_once()
    evaluator = CheckEvaluator(spark, by={"delivery_no": "int"})
    aliased_checks = [
        replace(check, column=_get_measure_alias(check.column)) for check in checks
    ]
    for delivery_no, schemas in parsed_deliveries.catalog.items():
        columns_by_table = {
            f"stg_{source}": [*schema.columns, *map(_get_measure_alias, schema.columns)]
            for source, schema in schemas.items()
        }
        evaluator.add(aliased_checks, columns_by_table, group=(delivery_no,))

    tables = {}
    for table in {check.table for check in checks}:
        column_names = sorted(
            {check.column for check in checks if check.table == table} - {None}
        )
        landed_df = parsed_deliveries.landed_source(
            table.removeprefix("stg_"), column_names
        )
        tables[table] = landed_df.toDF(
            "delivery_no", *map(_get_measure_alias, column_names)
        )
    results_df = evaluator.evaluate(tables).select(
        "delivery_no", "position", "observed", "status"
    )
    rule_metadata_df = create_local_df(spark, map(_to_rule_row, checks), _RULES_SCHEMA)
    return (
        results_df.replace(REJECTED, WARN, "status")
        .join(
            rule_metadata_df.withColumn("value_list", F.to_json("value_list")),
            "position",
        )
        .select("delivery_no", *rule_metadata_df.columns[1:], "observed", "status")
    )


def _get_measure_alias(column: str | None) -> str:
    """Prefix a source column name so that it cannot collide with ``delivery_no``."""
    return f"delivered {column}"


def _to_rule_row(check: Check) -> tuple:
    metadata = (
        check.position,
        check.name,
        check.table.removeprefix("stg_"),
        check.kind,
        check.column,
    )
    bounds = (
        None if bound is None else float(bound) for bound in _get_passing_range(check)
    )
    return *metadata, list(check.values) or None, False, *bounds


def _get_passing_range(check: Check) -> tuple:
    if check.kind == "schema":
        return None, 0
    if check.kind == "min":
        return check.fail_below, None
    if check.volume:
        return check.volume.low, check.volume.high
    threshold = check.threshold
    lower_bounds = {"=": threshold, ">=": threshold, ">": threshold + 1}
    upper_bounds = {"=": threshold, "<=": threshold, "<": threshold - 1}
    return lower_bounds.get(check.comparison), upper_bounds.get(check.comparison)
