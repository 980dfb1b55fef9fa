"""Deduplicate passages across a corpus using sliding three-line windows.

A single repeated line, such as a heading, is weak evidence of duplication. Three consecutive
repeated lines indicate boilerplate or copied text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.expressions import (
    WORD_PATTERN,
    bind,
    row_key,
    row_as_struct,
    with_text,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.storage import materialize, materialize_result

WINDOW_LINES = 3


def dedup_lines(docs: DataFrame, window_size: int = WINDOW_LINES) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``removed`` and ``n_removed_lines`` per input row.

    Lines are split on ``\\n`` and compared exactly. A window is ``window_size`` consecutive
    non-blank lines; blank lines between them are ignored for matching but removed with the window.
    The first occurrence, ordered by ``doc_id`` and line number, is kept. Later ones are removed,
    including within the same document. ``removed`` lists the merged line ranges (zero-based,
    ``end`` exclusive).

    Texts that are null, empty or shorter than a window are unchanged, and long texts are never
    truncated. Null ids sort first. Different texts with the same id are ordered by hash; rows with
    the same id and text count as one document and get the same result. Other columns are ignored,
    and empty input returns an empty result.
    """
    ranges = F.col("removed")
    n_removed_lines = F.aggregate(
        ranges, F.lit(0).cast("bigint"), lambda acc, r: acc + r["end"] - r["start"]
    )
    return _with_removed_ranges(docs, F.struct("doc_id", "text"), window_size).select(
        "row.doc_id",
        _remove_line_ranges(F.col("row.text"), ranges).alias("text"),
        ranges,
        n_removed_lines.alias("n_removed_lines"),
    )


def remove_repeated_lines(
    docs: DataFrame, window_size: int = WINDOW_LINES
) -> DataFrame:
    """Deduplicate lines as in :func:`dedup_lines`, preserving all input columns.

    Documents left with no words are dropped. Documents that had none to begin with are kept.
    """
    text = _remove_line_ranges(F.col("row.text"), F.col("removed"))
    deduped_df = _with_removed_ranges(docs, row_as_struct(docs), window_size).select(
        F.explode(F.array(F.col("row").withField("text", text))).alias("row"), "removed"
    )
    retained_df = deduped_df.filter(
        (F.size("removed") == 0) | F.col("row.text").rlike(WORD_PATTERN)
    )
    return with_text(retained_df.select("row.*"), F.col("text"))


def _with_removed_ranges(docs: DataFrame, row: Column, window_size: int) -> DataFrame:
    ranges_df = materialize_result(
        docs.sparkSession, lambda: _find_duplicate_ranges(docs, window_size)
    )
    keyed_df = docs.select(row_key().alias("document"), row.alias("row"))
    # The ranges grow with the corpus, so force a sort-merge join instead of a broadcast.
    joined_df = keyed_df.join(ranges_df.hint("merge"), "document", "left")
    return joined_df.select("row", F.coalesce("removed", F.array()).alias("removed"))


def _find_duplicate_ranges(docs: DataFrame, window_size: int) -> DataFrame:
    """Return the duplicate line ranges to remove from each document.

    Only hashes and positions are shuffled, and frequent windows are pre-aggregated map-side.
    """
    windows_df = materialize(
        docs.select(
            row_key().alias("document"),
            F.inline(_hash_line_windows(F.col("text"), window_size)),
        )
    )
    position = F.struct("document", "start")
    repeated_hashes_df = materialize(
        windows_df.groupBy("hash")
        .agg(F.min(position).alias("first"), F.max(position).alias("last"))
        .filter(F.col("first") != F.col("last"))
        .drop("last")
    )
    duplicates_df = lookup_join(windows_df, repeated_hashes_df, "hash", "inner").filter(
        position != F.col("first")
    )
    sorted_ranges = F.sort_array(F.collect_set(F.struct("start", "end")))
    return duplicates_df.groupBy("document").agg(
        bind(sorted_ranges, _merge_windows).alias("removed")
    )


def _hash_line_windows(text: Column, window_size: int) -> Column:
    """Return each window's 128-bit hash, start line and exclusive end line."""

    def hash_line(line: Column, line_number: Column) -> Column:
        digest = F.struct(F.xxhash64(line), F.xxhash64(F.lit("second"), line))
        return F.when(
            line.rlike(WORD_PATTERN),
            F.struct(line_number.alias("number"), digest.alias("digest")),
        )

    def hash_window(lines: Column) -> Column:
        digests = lines["digest"]
        hash_parts = F.xxhash64(digests), F.xxhash64(F.lit("second"), digests)
        return F.struct(
            F.struct(*hash_parts).alias("hash"),
            lines[0]["number"].alias("start"),
            (lines[window_size - 1]["number"] + 1).alias("end"),
        )

    def build_sliding_windows(lines: Column) -> Column:
        starts = F.when(
            F.size(lines) >= window_size,
            F.sequence(F.lit(1), F.size(lines) - window_size + 1),
        )
        return F.transform(
            F.transform(starts, lambda start: F.slice(lines, start, window_size)),
            hash_window,
        )

    return bind(
        F.array_compact(F.transform(F.split(text, "\n"), hash_line)),
        build_sliding_windows,
    )


def _merge_windows(windows: Column) -> Column:
    """Merge overlapping or adjacent windows. Assumes both starts and ends are ascending."""

    def has_gap_after(index: Column) -> Column:
        has_gap = F.get(windows, index)["end"] < F.get(windows, index + 1)["start"]
        return F.coalesce(has_gap, F.lit(True))

    first_windows = F.filter(windows, lambda _, index: has_gap_after(index - 1))
    last_windows = F.filter(windows, lambda _, index: has_gap_after(index))
    return F.arrays_zip(
        first_windows["start"].alias("start"), last_windows["end"].alias("end")
    )


def _remove_line_ranges(text: Column, ranges: Column) -> Column:
    def join_retained_lines(lines: Column) -> Column:
        starts = F.array_prepend(ranges["end"], 0)
        ends = F.array_append(ranges["start"], F.size(lines))
        parts = F.zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
        )
        return F.array_join(F.flatten(parts), "\n")

    return F.when(
        F.size(ranges) > 0, bind(F.split(text, "\n"), join_retained_lines)
    ).otherwise(text)
