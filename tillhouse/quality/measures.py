"""Aggregate measures for data quality checks, computed in a single pass per table."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillhouse.functions.text import named, parse_number
from tillhouse.quality.checks import Check

# Kinds that count distinct values rather than rows, and so require grouping by value first.
_PER_VALUE_KINDS = ("duplicate", "unique", "accepted_values")


def is_not_in(column: str, values: Sequence[str]) -> Column:
    """Return whether the column, cast to string, is not in ``values``. Nulls stay null."""
    return ~named(column).cast("string").isin(*values)


def as_number(df: DataFrame, column: str) -> Column:
    """Return the column as numeric, parsing it if needed. Unparseable values become null."""
    if isinstance(df.schema[column].dataType, NumericType):
        return named(column)
    return parse_number(named(column).cast("string"))


class Measure(NamedTuple):
    """A single table metric, shared by checks that differ only in their thresholds."""

    table: str
    kind: str
    column: str | None = None
    values: tuple[str, ...] = ()

    @classmethod
    def of(cls, check: Check) -> "Measure":
        """Create the measure required by the check."""
        if not check.on_column:
            return cls(check.table, check.kind)
        return cls(check.table, check.kind, check.column, check.values)

    def over_rows(self, df: DataFrame) -> Column:
        """Return the aggregate expression for a measure computed directly from rows."""
        if self.kind == "row_count":
            return F.count("*")
        if self.kind == "min":
            return F.min(as_number(df, self.column))
        if self.kind == "invalid":
            return F.count_if(is_not_in(self.column, self.values))
        return F.count_if(named(self.column).isNull())

    def grouped_value(self) -> Column:
        """Return a per-value measure's grouping key. Accepted values collapse into one group."""
        if self.kind == "accepted_values":
            return F.when(is_not_in(self.column, self.values), named(self.column))
        return named(self.column)

    def counts_group(self, value: Column, n_rows: Column) -> Column:
        """Return whether a value's group counts toward this per-value measure."""
        if self.kind == "duplicate":
            return n_rows > 1
        return (
            value.isNotNull() & (n_rows > 1)
            if self.kind == "unique"
            else value.isNotNull()
        )


def compute_measures(
    df: DataFrame, measures: Mapping[str, Measure], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group, with a ``figures`` map from measure name to value."""
    per_value = {
        name: measure
        for name, measure in measures.items()
        if measure.kind in _PER_VALUE_KINDS
    }
    per_row = {
        name: measure for name, measure in measures.items() if name not in per_value
    }
    row_aggs = [measure.over_rows(df).alias(name) for name, measure in per_row.items()]
    if not per_value:
        return pack_measures(df.groupBy(*group_cols).agg(*row_aggs), group_cols)

    # Each per-value measure gets a grouping set. Per-row measures are rolled up from the first set.
    grouped_df = (
        df.withColumns(
            {name: measure.grouped_value() for name, measure in per_value.items()}
        )
        .groupingSets(
            [[*group_cols, name] for name in per_value], *group_cols, *per_value
        )
        .agg(
            F.count("*").alias("_rows"),
            F.coalesce(
                *(F.when(F.grouping(name) == 0, name) for name in per_value)
            ).alias("_set"),
            *row_aggs,
        )
    )
    in_set = {name: F.col("_set") == name for name in per_value}
    in_first_set = next(iter(in_set.values()))
    final_aggs = [
        F.count_if(
            in_set[name] & measure.counts_group(F.col(name), F.col("_rows"))
        ).alias(name)
        for name, measure in per_value.items()
    ] + [
        (F.min if measure.kind == "min" else F.sum)(
            F.when(in_first_set, F.col(name))
        ).alias(name)
        for name, measure in per_row.items()
    ]
    return pack_measures(grouped_df.groupBy(*group_cols).agg(*final_aggs), group_cols)


def pack_measures(measures_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Pack the measure columns into a single ``figures`` map column."""
    entries = (
        f"'{name}', double({name})"
        for name in measures_df.columns
        if name not in group_cols
    )
    return measures_df.selectExpr(*group_cols, f"map({', '.join(entries)}) AS figures")
