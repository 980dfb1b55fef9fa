"""Parsing of external CSV text, where each file has its own header and any line may be malformed.

The input is represented as two DataFrames: *files* (``file_id``, ``header_line`` and any labels)
and their data *lines* (``line_id``, ``file_id``, ``line_text``). The lines may be a stream.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import csv_text
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.running import RunningAggregate, with_running_aggregates
from tillhouse.operators.sizing import repartition_if_small
from tillhouse.storage import materialize

LINES_SCHEMA = "line_id bigint, file_id bigint, line_text string"


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines under a directory or object store path. Large files are split across tasks.

    Lines are delimited by LF. Sorting by ``block``, then ``line_id`` gives the order within a file.
    """
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line_text"),
    )


def mark_headers(lines: DataFrame) -> DataFrame:
    """Add ``is_header`` to the output of :func:`scan_lines` and drop the file name.

    Column expressions cannot access the previous row, so file starts are detected in Arrow batches.
    """

    def mark_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous_key = None
        for batch in filter(len, batches):
            file_ids = batch["file_id"].to_numpy()
            blocks = batch["block"].to_numpy()
            key_changed = (file_ids[1:] != file_ids[:-1]) | (blocks[1:] != blocks[:-1])
            starts_block = np.concatenate(
                [[(file_ids[0], blocks[0]) != previous_key], key_changed]
            )
            previous_key = file_ids[-1], blocks[-1]
            yield batch.append_column(
                "is_header", pa.array(starts_block & (blocks == 0))
            )

    projected = lines.select("line_id", "file_id", "line_text", "block")
    return projected.mapInArrow(
        mark_batches, f"{LINES_SCHEMA}, block bigint, is_header boolean"
    )


def join_quoted_lines(lines: DataFrame) -> DataFrame:
    """Merge lines from :func:`mark_headers` into records with ``is_header`` and ``line_text``.

    A line with an odd number of quotes opens a multiline value, and the next such line closes it.
    These lines are counted per block so that a large file stays split across tasks.
    """
    position = F.struct("block", "line_id")
    has_odd_quotes = F.regexp_count("line_text", F.lit('"')) % 2 == 1
    materialized = materialize(lines.withColumn("is_odd", has_odd_quotes))
    if materialized.filter("is_odd").isEmpty():
        return materialized
    with_counts = with_running_aggregates(
        materialized,
        keys=["file_id"],
        order=["line_id"],
        slot=F.col("block"),
        n_odd=RunningAggregate(F.sum, F.col("is_odd").cast("bigint")),
        last_odd=RunningAggregate(F.max, F.when(F.col("is_odd"), position)),
    )
    first_line = F.when(F.col("n_odd") % 2 == 1, F.col("last_odd")).otherwise(position)
    record_lines = F.sort_array(
        F.collect_list(F.struct("block", "line_id", "line_text"))
    )
    return with_counts.groupBy("file_id", first_line.alias("first_line")).agg(
        F.bool_or("is_header").alias("is_header"),
        F.array_join(record_lines["line_text"], "\n").alias("line_text"),
    )


def read_text(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Return the files and lines under a path. Headers are materialized; lines are read lazily."""
    scanned = scan_lines(spark, path).withColumn(
        "line_text", csv_text.strip_carriage_return("line_text")
    )
    first_blocks = scanned.filter(F.col("block") == 0).groupBy("file_id", "file_name")
    files = materialize(
        first_blocks.agg(F.min_by("line_text", "line_id").alias("header_line"))
    )
    return files, mark_headers(scanned).filter(~F.col("is_header")).drop(
        "block", "is_header"
    )


def with_column_names(files: DataFrame) -> DataFrame:
    """Replace each file's header line with its parsed column ``names``."""
    if "names" in files.columns:
        return files
    names = evaluate_once_per_row(csv_text.header_names(F.col("header_line")))
    return files.withColumn("names", names).drop("header_line")


def split_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Inner join non-empty lines to their file's metadata and add ``fields`` and ``reason``.

    ``reason`` is the reject reason for a malformed line and null otherwise.
    """
    headers = with_column_names(files).withColumn(
        "width", csv_text.header_width(F.col("names"))
    )
    non_empty = lines.filter(F.col("line_text") != "")
    if lines.isStreaming:
        joined = non_empty.join(headers, "file_id")
    else:
        joined = lookup_join(
            repartition_if_small(non_empty, "line_id"), headers, "file_id", "inner"
        )
    fields = evaluate_once_per_row(csv_text.split_fields(F.col("line_text")))
    reason = csv_text.reject_reason(F.col("width"), F.col("fields"))
    return joined.withColumn("fields", fields).withColumn("reason", reason)


def find_unreadable_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the malformed lines unchanged, with their file's metadata and reject ``reason``."""
    return split_lines(files, lines).filter(F.col("reason").isNotNull())


def read_columns(
    files: DataFrame, lines: DataFrame, names: Sequence[str], labels: Sequence[str] = ()
) -> DataFrame:
    """Parse valid lines into the named string columns, preceded by the file's ``labels`` columns.

    A column is null if the file lacks it, the line has too few fields or the value is missing.
    """
    positions = F.array(*(csv_text.find_column_index("names", name) for name in names))
    parsed = split_lines(
        with_column_names(files).withColumn("places", positions), lines
    )
    values = (
        csv_text.field_at("fields", F.col("places")[index]).alias(name)
        for index, name in enumerate(names)
    )
    return parsed.filter(F.col("reason").isNull()).select(*labels, *values)


def parse_lines(files: DataFrame, lines: DataFrame, wanted: str = "names") -> DataFrame:
    """Add a string array ``values`` to every line from :func:`split_lines`, valid or malformed.

    ``wanted`` is the column of ``files`` that lists the column names to read, by default those in
    the file's header. This allows files of different tables to be read in one pass.
    """
    positions = F.transform(
        wanted, lambda name: csv_text.find_column_index("names", name)
    )
    parsed = split_lines(
        with_column_names(files).withColumn("places", positions), lines
    )
    values = F.transform(
        "places", lambda position: csv_text.field_at("fields", position)
    )
    return parsed.withColumn("values", values)


def read_values(files: DataFrame, lines: DataFrame, wanted: str = "names") -> DataFrame:
    """Return only the valid lines from :func:`parse_lines`."""
    return parse_lines(files, lines, wanted).filter(F.col("reason").isNull())


def scan_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read valid lines under a path as ``file_name``, column ``names`` and string ``values``."""
    return read_values(*read_text(spark, path)).select("file_name", "names", "values")


def evaluate_once_per_row(value: Column) -> Column:
    """Wrap an expression in a generator so that it is evaluated once per row, and only in tasks.

    The optimizer would inline a plain expression into every filter on it. For a local relation it
    would even evaluate it during planning, which is unsafe when two threads plan concurrently.
    """
    return F.explode(F.array(value))
