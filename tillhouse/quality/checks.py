"""Declarative data quality checks, executed by :mod:`tillhouse.quality.evaluation`."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

PASS = "PASS"
WARN = "WARN"
FAIL = "FAIL"
REJECTED = "REJECTED"

COMPARISONS = ("=", "!=", "<", "<=", ">", ">=")

# Check kinds allowed in a rules table, and the three kinds used to test mart columns.
RULE_KINDS = ("schema", "row_count", "missing", "duplicate", "invalid", "min")
TEST_KINDS = ("unique", "not_null", "accepted_values")

# Rules are ordered by ``rule_id``; ``value_list`` holds required columns or allowed values.
# Results are reported under the ``rule_name``, which may be null or absent.
RULES_SCHEMA = (
    "rule_id bigint, suite string, table_name string, kind string, column_name string,"
    " comparison string, threshold bigint, min_rows bigint, max_rows bigint,"
    " fail_below double, warn_below double, value_list array<string>, rule_name string"
)


@dataclass(frozen=True)
class RowCountBounds:
    """Inclusive row count bounds, either absolute or as a percentage of another table's count."""

    low: int
    high: int
    percent_of: str | None = None


@dataclass(frozen=True)
class Check:
    """A data quality rule for one table. Create instances with the factory functions below.

    ``defect`` holds the validation error of an invalid stored rule, which is reported but not run.
    """

    kind: str
    column: str | None = None
    values: tuple[str, ...] = ()
    comparison: str = "="
    threshold: int = 0
    volume: RowCountBounds | None = None
    fail_below: float | None = None
    warn_below: float | None = None
    table: str = ""
    suite: str = ""
    position: int = 0
    title: str | None = None
    defect: str | None = None

    @property
    def on_column(self) -> bool:
        """Whether the check is column-level rather than table-level."""
        return self.kind not in ("schema", "row_count")

    @property
    def name(self) -> str:
        """The title if set, otherwise ``kind:column`` (or ``kind`` for a table-level check)."""
        return self.title or (
            f"{self.kind}:{self.column}" if self.on_column else self.kind
        )

    def titled(self, title: str) -> "Check":
        """Return a copy of the check with the given title."""
        return replace(self, title=title)


def required_columns(*names: str) -> Check:
    """Check for missing columns. On failure, the table's later non-schema checks are skipped."""
    return _validate_declared_check(Check("schema", values=names))


def row_count(comparison: str = ">", threshold: int = 0) -> Check:
    """Check the row count against a threshold."""
    return _validate_declared_check(
        Check("row_count", comparison=comparison, threshold=threshold)
    )


def row_count_within(bounds: RowCountBounds) -> Check:
    """Check that the row count is within the given bounds."""
    return _validate_declared_check(Check("row_count", volume=bounds))


def missing(column: str, comparison: str = "=", threshold: int = 0) -> Check:
    """Check the null count. Empty strings do not count as missing."""
    return _validate_declared_check(
        Check("missing", column, comparison=comparison, threshold=threshold)
    )


def duplicate(column: str, comparison: str = "=", threshold: int = 0) -> Check:
    """Check the number of distinct values, including null, that appear in more than one row."""
    return _validate_declared_check(
        Check("duplicate", column, comparison=comparison, threshold=threshold)
    )


def invalid(
    column: str, values: Iterable[str], comparison: str = "=", threshold: int = 0
) -> Check:
    """Check the number of rows whose string value is non-null and not in ``values``."""
    return _validate_declared_check(
        Check("invalid", column, tuple(values), comparison, threshold)
    )


def minimum(
    column: str, fail_below: float | None = None, warn_below: float | None = None
) -> Check:
    """Check the minimum numeric value, warning if the column has no numeric values."""
    return _validate_declared_check(
        Check("min", column, fail_below=fail_below, warn_below=warn_below)
    )


def unique(column: str) -> Check:
    """Check for duplicates like :func:`duplicate`, but ignore nulls."""
    return _validate_declared_check(Check("unique", column))


def not_null(column: str) -> Check:
    """Check that the column's null count is zero."""
    return _validate_declared_check(Check("not_null", column))


def accepted_values(column: str, values: Iterable[str]) -> Check:
    """Check for invalid values like :func:`invalid`, but count distinct values instead of rows."""
    return _validate_declared_check(Check("accepted_values", column, tuple(values)))


def suite(
    name: str, checks_by_table: Mapping[str, Iterable[Check]]
) -> tuple[Check, ...]:
    """Build a named suite by binding checks to their tables and numbering them in order."""
    table_checks = [
        (table, check) for table, checks in checks_by_table.items() for check in checks
    ]
    return tuple(
        replace(check, suite=name, table=table, position=position)
        for position, (table, check) in enumerate(table_checks, start=1)
    )


def load_rules(rules_df: DataFrame) -> tuple[Check, ...]:
    """Load checks from a user-defined rules table, using ``rule_id`` as each check's position.

    Rules are configuration, one row per check. Their strings are only compared, never executed.
    """
    checks = []
    for rule in sorted(rules_df.collect(), key=lambda rule: rule.rule_id):
        has_bounds = rule.min_rows is not None and rule.max_rows is not None
        check = Check(
            rule.kind,
            rule.column_name,
            tuple(value for value in rule.value_list or () if value is not None),
            comparison=">" if rule.kind == "row_count" else "=",
            fail_below=rule.fail_below,
            warn_below=rule.warn_below,
            table=rule.table_name,
            suite=rule.suite,
            position=rule.rule_id,
            title=rule.asDict().get("rule_name"),
        )
        if has_bounds and rule.kind == "row_count":
            check = replace(check, volume=RowCountBounds(rule.min_rows, rule.max_rows))
        if rule.comparison is not None and rule.threshold is not None:
            check = replace(check, comparison=rule.comparison, threshold=rule.threshold)
        elif rule.comparison not in (None, *COMPARISONS):
            check = replace(check, comparison=rule.comparison)
        checks.append(replace(check, defect=_get_validation_error(check, RULE_KINDS)))
    return tuple(checks)


def _get_validation_error(check: Check, allowed_kinds: tuple[str, ...]) -> str | None:
    if check.kind not in allowed_kinds:
        return f"unknown kind {check.kind!r}"
    if check.comparison not in COMPARISONS:
        return f"unknown comparison {check.comparison!r}"
    if check.on_column and check.column is None:
        return "no column is named"
    if check.kind in ("schema", "invalid", "accepted_values") and not check.values:
        return "the list of values is empty"
    if None in check.values:
        return "the list of values holds a null"
    return None


def _validate_declared_check(check: Check) -> Check:
    error = _get_validation_error(check, RULE_KINDS + TEST_KINDS)
    if error:
        raise ValueError(f"{check.name}: {error}")
    return check
