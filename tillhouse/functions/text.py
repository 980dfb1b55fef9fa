"""Strict parsing of numbers and dates from raw strings.

Spark's casts accept far more than a feed should send (``1e3``, ``NaN``, ``2025-1``), and their
handling of invalid input depends on ANSI mode. These expressions accept one format in either mode.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# CSV field values that are treated as null.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "None")

_INTEGER_PATTERN = r"\A[0-9]{1,18}\z"
NUMBER_PATTERN = r"\A *+[+-]?[0-9]{1,9}(?:\.[0-9]++)? *+\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: 00:00:00)?\z"

# Candidate types for type inference, narrowest first.
INFERRED_TYPES = ("bigint", "double", "string")
_INTEGER_PART_PATTERN = r"\A *+[+-]?[0-9]{1,18}+"


def quote_identifier(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return F.col(quote_identifier(name))


def null_if_missing(text: Column, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Replace missing-value tokens with null, leaving other values unchanged."""
    return F.when(~text.isin(*tokens), text)


def parse_integer(text: Column) -> Column:
    """Parse a string of 1 to 18 digits as a ``bigint``, returning null for anything else."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def is_number(text: Column) -> Column:
    """Check for 1 to 9 digits with an optional sign, fractional part and surrounding spaces."""
    return text.rlike(NUMBER_PATTERN)


def parse_number(text: Column, data_type: str = "double") -> Column:
    """Parse a number, returning null if invalid. Decimal types round half away from zero."""
    return F.when(is_number(text), text.try_cast(data_type))


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-mm-dd`` date with an optional midnight time, returning null if invalid."""
    return F.when(text.rlike(_DATE_PATTERN), text.substr(1, 10).try_cast("date"))


def type_rank(text: Column) -> Column:
    """Return the ``INFERRED_TYPES`` index of the narrowest type that fits, or null for null."""
    return (
        F.when(text.rlike(rf"{_INTEGER_PART_PATTERN} *+\z"), 0)
        .when(text.rlike(rf"{_INTEGER_PART_PATTERN}\.[0-9]++ *+\z"), 1)
        .when(text.isNotNull(), 2)
    )


def inferred_type(text: Column) -> Column:
    """Aggregate to the narrowest type that fits all values, or ``string`` if there are none."""
    return F.coalesce(
        F.get(F.lit(list(INFERRED_TYPES)), F.max(type_rank(text))), F.lit("string")
    )


def respelled(text: Column, data_type: Column) -> Column:
    """Normalize numeric strings by inferred type, avoiding exponents. Other text is unchanged."""
    double = text.try_cast("double") + 0.0
    plain = F.regexp_replace(
        double.cast("decimal(38,19)").cast("string"), r"(?<=[0-9])0+\z", ""
    )
    lossless = F.when(plain.try_cast("double") == double, plain).otherwise(
        double.cast("string")
    )
    return (
        F.when(data_type == "bigint", text.try_cast("bigint").cast("string"))
        .when(data_type == "double", lossless)
        .otherwise(text)
    )


def is_malformed(text: Column, parsed: Column) -> Column:
    """Check whether a non-null value failed to parse."""
    return text.isNotNull() & parsed.isNull()


def is_string_column(df: DataFrame, name: str) -> bool:
    """Check whether the column has string type."""
    return dict(df.dtypes)[name] == "string"
