"""Evaluate data quality checks against tables, producing one result row per check.

Schema checks, and the resulting skips and rejections, need only column names. Every other check
computes a measure on its table and compares it with the check's thresholds.
"""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_all
from tillhouse.quality.checks import COMPARISONS, FAIL, PASS, REJECTED, WARN, Check
from tillhouse.quality.measures import Measure, compute_measures
from tillhouse.session import create_local_df

log = logging.getLogger(__name__)

SKIPPED = "skipped after a failed schema check"

RESULT_SCHEMA = (
    "suite string, table_name string, position bigint, check_name string, kind string,"
    " column_name string, observed double, status string, detail string"
)
RESULT_COLUMNS = [field.split()[0] for field in RESULT_SCHEMA.split(",")]

_LIMITS_SCHEMA = (
    "measure string, comparison string, threshold bigint, fail_below double, warn_below double,"
    " low bigint, high bigint, baseline string"
)

# On empty input, counts default to 0 but a minimum stays null.
_OBSERVED_SQL = """
    CASE WHEN status IS NOT NULL THEN observed
         WHEN kind = 'min' THEN figures[measure]
         ELSE coalesce(figures[measure], 0) END
"""

_COMPARISON_SQL = " ".join(
    f"WHEN '{operator}' THEN observed {operator} threshold" for operator in COMPARISONS
)
_BASE_ROWS_SQL = "if(baseline IS NULL, 100, coalesce(figures[baseline], 0))"
_STATUS_SQL = f"""
    CASE WHEN status IS NOT NULL THEN status
         WHEN low IS NOT NULL THEN
             if(observed * 100 BETWEEN low * {_BASE_ROWS_SQL} AND high * {_BASE_ROWS_SQL}, 'PASS', 'FAIL')
         WHEN kind <> 'min' THEN if(CASE comparison {_COMPARISON_SQL} END, 'PASS', 'FAIL')
         WHEN observed < fail_below THEN 'FAIL'
         WHEN observed < warn_below OR observed IS NULL THEN 'WARN'
         ELSE 'PASS' END
"""


class CheckEvaluator:
    """Collects checks and evaluates them on a set of tables, optionally per group.

    ``by`` maps grouping columns, such as the delivery number, to their data types.
    """

    def __init__(self, spark: SparkSession, by: Mapping[str, str] | None = None):
        self._spark = spark
        self._by = dict(by or {})
        self._rows: list[tuple] = []
        self._names: dict[Measure, str] = {}

    def add(
        self,
        checks: Sequence[Check],
        columns_by_table: Mapping[str, Sequence[str]],
        group: tuple = (),
    ) -> None:
        """Register checks in order. Tables not in ``columns_by_table`` are treated as missing."""
        drifted_tables: set[tuple[str, str]] = set()
        for check in checks:
            table_key = (check.suite, check.table)
            observed, status, detail = _evaluate_from_schema(
                check, columns_by_table.get(check.table), table_key in drifted_tables
            )
            if status == FAIL:
                drifted_tables.add(table_key)
                log.warning("%s%s: %s", check.table, list(group) or "", detail)
            metadata = (
                *table_key,
                check.position,
                check.name,
                check.kind,
                check.column,
            )
            limits = self._limits(check) if status is None else (None,) * 8
            self._rows.append((*group, *metadata, observed, status, detail, *limits))

    def measures_of(self, table: str) -> dict[str, Measure]:
        """Return the table's measures required by the registered checks, keyed by name."""
        return {
            name: measure
            for measure, name in self._names.items()
            if measure.table == table
        }

    def evaluate(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Evaluate the registered checks in a single pass over each table that has measures."""
        group_cols = list(self._by)
        measure_dfs = [
            compute_measures(df, self.measures_of(table), group_cols)
            for table, df in tables.items()
            if self.measures_of(table)
        ]
        if not measure_dfs:
            return self.rules().select(*group_cols, *RESULT_COLUMNS)
        # Each group collects one entry per rule and per measure, regardless of table size.
        input_dfs = [
            self.rules().select(*group_cols, F.struct("*").alias("rule")),
            *measure_dfs,
        ]
        measure_map = F.map_from_entries(
            F.flatten(F.collect_list(F.map_entries("figures")))
        )
        rules_with_measures = (
            union_all(input_dfs)
            .groupBy(*group_cols)
            .agg(F.collect_list("rule").alias("rules"), measure_map.alias("figures"))
            .select(F.inline("rules"), "figures")
        )
        return apply_limits(rules_with_measures).select(*group_cols, *RESULT_COLUMNS)

    def rules(self) -> DataFrame:
        """Return one row per registered check, with its thresholds or, if known, its result."""
        group_fields = [f"{name} {data_type}" for name, data_type in self._by.items()]
        schema = ", ".join([*group_fields, RESULT_SCHEMA, _LIMITS_SCHEMA])
        return create_local_df(self._spark, self._rows, schema)

    def _limits(self, check: Check) -> tuple:
        bounds = check.volume
        baseline_table = bounds.percent_of if bounds else None
        return (
            self._name(Measure.of(check)),
            check.comparison,
            check.threshold,
            check.fail_below,
            check.warn_below,
            bounds.low if bounds else None,
            bounds.high if bounds else None,
            (
                self._name(Measure(baseline_table, "row_count"))
                if baseline_table
                else None
            ),
        )

    def _name(self, measure: Measure) -> str:
        return self._names.setdefault(measure, f"_measure_{len(self._names)}")


def evaluate(
    spark: SparkSession, checks: Sequence[Check], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one result row per check. A table missing from ``tables`` does not raise an error."""
    evaluator = CheckEvaluator(spark)
    evaluator.add(checks, {name: df.columns for name, df in tables.items()})
    return evaluator.evaluate(tables)


def apply_limits(rules_df: DataFrame) -> DataFrame:
    """Populate each rule's ``observed`` and ``status`` columns from its ``figures`` map."""
    return rules_df.withColumn("observed", F.expr(_OBSERVED_SQL)).withColumn(
        "status", F.expr(_STATUS_SQL)
    )


def summarize_results(results: DataFrame) -> DataFrame:
    """Return status counts and a verdict per suite, plus an ``all`` row across suites.

    Warnings never fail a suite. A rejected check does, because it did not validate any data.
    """
    status_by_alias = {
        "passed": PASS,
        "failed": FAIL,
        "warned": WARN,
        "rejected": REJECTED,
    }
    return (
        results.rollup("suite")
        .agg(
            (F.grouping("suite") == 1).alias("overall"),
            *(
                F.count_if(F.col("status") == status).alias(name)
                for name, status in status_by_alias.items()
            ),
            F.count("*").alias("total"),
        )
        .select(
            F.when(F.col("overall"), "all").otherwise(F.col("suite")).alias("suite"),
            *status_by_alias,
            "total",
            F.when(F.col("failed") + F.col("rejected") > 0, FAIL)
            .otherwise("OK")
            .alias("verdict"),
        )
    )


def _evaluate_from_schema(
    check: Check, columns: Sequence[str] | None, has_schema_drift: bool
) -> tuple:
    """Return ``(observed, status, detail)`` from column names, or all ``None`` if data is needed."""
    if has_schema_drift and check.kind != "schema":
        return None, WARN, SKIPPED
    if check.defect:
        return None, REJECTED, check.defect
    if check.kind == "schema":
        missing_cols = [name for name in check.values if name not in (columns or ())]
        if missing_cols:
            return (
                float(len(missing_cols)),
                FAIL,
                f"absent columns: {', '.join(missing_cols)}",
            )
        return 0.0, PASS, None
    if columns is None:
        return None, REJECTED, "the table is absent"
    if check.on_column and check.column not in columns:
        return None, REJECTED, "the column is absent"
    return None, None, None
