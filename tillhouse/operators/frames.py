"""General-purpose DataFrame and column helpers."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillhouse.functions.text import named


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical OR."""
    return reduce(or_, conditions, F.lit(False))


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide in full double precision, returning null when the denominator is 0.

    Dividing high-precision decimals directly would keep only six decimal places.
    """
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Intended as the last step before a report is displayed."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: named(name).cast("double") for name in decimal_columns}
    )


def fill_missing_days(df: DataFrame, date_col: str, value_col: str) -> DataFrame:
    """Fill the missing dates in a daily series with a value of 0.

    The input must already have one row per day, so that its size is bounded by the date range.
    """
    range_end = F.coalesce(
        F.date_sub(F.lead(date_col).over(Window.orderBy(date_col)), 1), date_col
    )
    date_ranges = df.withColumn("_days", F.sequence(date_col, range_end))
    exploded = date_ranges.select(
        F.posexplode("_days").alias("_offset", date_col), value_col
    )
    return exploded.select(
        date_col,
        F.when(F.col("_offset") == 0, F.col(value_col)).otherwise(0).alias(value_col),
    )
