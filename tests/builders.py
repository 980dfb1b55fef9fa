"""Helpers for building test input and inspecting query plans."""

import io
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta

from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from tillhouse.schema import SOURCES, feed_schema
from tillhouse.session import create_local_df
from tillhouse.sources.deliveries import Deliveries
from tillhouse.sources.raw_csv import LINES_SCHEMA

START = datetime(2026, 1, 1, tzinfo=UTC)


def make_source_df(
    spark: SparkSession, source: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame with the declared schema of one of the four sources."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in SOURCES[source].items()
    )
    return create_local_df(spark, rows, schema)


def make_text_df(
    spark: SparkSession, *values: str | None, name: str = "value"
) -> DataFrame:
    """Create a DataFrame with a single string column."""
    return create_local_df(spark, [(value,) for value in values], f"{name} string")


def timestamp_at_hour(hours: float) -> datetime:
    """Return ``START`` plus ``hours`` as a naive datetime, to match collected results."""
    return (START + timedelta(hours=hours)).replace(tzinfo=None)


def feed_frame(spark: SparkSession, source: str, *changes: Sequence) -> DataFrame:
    """Create a change feed from (change_id, op, changed_hour, received_hour, *row) tuples.

    Short rows are padded with nulls.
    """
    rows = []
    for change_id, op, changed_hour, received_hour, *values in changes:
        timestamps = [
            START + timedelta(hours=hours) for hours in (changed_hour, received_hour)
        ]
        nulls = [None] * (len(SOURCES[source]) - len(values))
        rows.append([change_id, op, *timestamps, *values, *nulls])
    return create_local_df(spark, rows, feed_schema(source))


def make_deliveries(spark: SparkSession, *files: Sequence) -> Deliveries:
    """Create ``Deliveries`` from files given as (delivery_no, source, header, *lines)."""
    file_rows, line_rows = [], []
    for file_id, (delivery_no, source, header, *lines) in enumerate(files):
        file_rows.append(
            (file_id, delivery_no, source, f"{source}_{file_id}.csv", header)
        )
        line_rows += [
            (len(line_rows) + offset, file_id, text)
            for offset, text in enumerate(lines)
        ]
    schema = "file_id bigint, delivery_no int, source_name string, file_name string"
    return Deliveries(
        create_local_df(spark, file_rows, f"{schema}, header_line string"),
        create_local_df(spark, line_rows, LINES_SCHEMA),
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator counting rows read across all jobs."""
    counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), counter
