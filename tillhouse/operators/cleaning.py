"""Cleaning steps applied to every source as it is loaded into the warehouse."""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import IngestError
from tillhouse.functions.csv_text import NAME_PADDING
from tillhouse.functions.text import inferred_type, named, respelled
from tillhouse.operators.joins import deduplicate_colocated, lookup_join
from tillhouse.operators.sizing import split_if_large


def normalize_columns(df: DataFrame) -> DataFrame:
    """Trim and lowercase the column names, raising ``IngestError`` if any then collide."""
    names = [name.strip(NAME_PADDING).lower() for name in df.columns]
    duplicate_names = sorted(
        name for name, count in Counter(names).items() if count > 1
    )
    if duplicate_names:
        raise IngestError(f"column names collide: {', '.join(duplicate_names)}")
    return df.toDF(*names)


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Return each distinct row with its count in ``n_copies``, treating nulls as equal."""
    return df.groupBy(*map(named, df.columns)).agg(F.count("*").alias("n_copies"))


def cast_to_strings(df: DataFrame) -> DataFrame:
    """Cast all columns to nullable strings: plain integers, ISO dates and fixed-scale decimals."""
    return df.select(*(named(name).cast("string").alias(name) for name in df.columns))


def infer_types(df: DataFrame) -> dict[str, str]:
    """Infer the narrowest type that fits all values of each string column. Requires a full scan."""
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    types = (
        df.agg(*(inferred_type(named(name)) for name in string_columns)).first()
        if string_columns
        else ()
    )
    return dict(zip(string_columns, types))


def clean(df: DataFrame, infer: bool = False, together: str | None = None) -> DataFrame:
    """Normalize column names and drop exact duplicates. Rows that only share an id are kept.

    With ``infer``, numeric string columns are canonicalized first, so that ``7`` and ``007``
    compare equal. If the column named by ``together`` exists, rows with the same value in it
    stay colocated.
    """
    normalized = normalize_columns(df)
    types = infer_types(normalized) if infer else {}
    canonical_columns = {
        name: respelled(named(name), F.lit(data_type))
        for name, data_type in types.items()
    }
    normalized = normalized.withColumns(canonical_columns)
    if together in normalized.columns:
        return deduplicate_colocated(normalized, together)
    return split_if_large(normalized).distinct()


def filter_unique_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep only the rows whose key is non-null and occurs exactly once."""
    non_null_rows = df.filter(F.col(key).isNotNull())
    duplicate_keys = non_null_rows.groupBy(key).count().filter(F.col("count") > 1)
    return lookup_join(non_null_rows, duplicate_keys.select(key), key, "left_anti")


def get_accepted_names(required: str, renames: Mapping[str, str]) -> list[str]:
    """Return a required column's accepted names by priority: its current name, then former ones.

    The current name is excluded if it is itself renamed, as when two columns are swapped.
    """
    current_names = [required] if renames.get(required, required) == required else []
    return [*current_names, *(old for old, new in renames.items() if new == required)]


def resolve_column_names(
    columns: Sequence[str], required: Sequence[str], renames: Mapping[str, str]
) -> dict[str, str]:
    """Map a table's columns to the required names they match. ``renames`` maps old to new."""
    column_mapping = {}
    for name in required:
        matches = [
            column for column in get_accepted_names(name, renames) if column in columns
        ]
        if matches:
            column_mapping[matches[0]] = name
    return column_mapping
