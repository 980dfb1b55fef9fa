"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import named

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SCAN_BLOCK_SIZE = 128


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Catalyst would otherwise inline it into any lambda that uses it and re-evaluate it per element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return an array's inclusive prefix scan, such as a running sum or maximum, starting from 0.

    Each append copies the array, so long arrays are processed in blocks.
    """
    zero = F.lit(0).cast("bigint")

    def scan(numbers: Column, initial: Column) -> Column:
        return F.aggregate(
            numbers,
            F.array(initial),
            lambda acc, x: F.array_append(acc, combine(F.element_at(acc, -1), x)),
        )

    def split_into_blocks(numbers: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(numbers) + 1, F.lit(_SCAN_BLOCK_SIZE))
        return F.transform(
            starts, lambda start: F.slice(numbers, start, _SCAN_BLOCK_SIZE)
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda block: F.aggregate(block, zero, combine))
        prefixes = F.slice(scan(totals, zero), 1, F.size(blocks))
        return F.flatten(
            F.zip_with(
                blocks,
                prefixes,
                lambda block, prefix: F.slice(scan(block, prefix), 2, _SCAN_BLOCK_SIZE),
            )
        )

    return bind(bind(values, split_into_blocks), scan_blocks)


def drop_first(items: Column, n: int) -> Column:
    """Return the array without its first ``n`` elements."""
    return F.slice(items, n + 1, F.size(items))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def row_as_struct(docs: DataFrame) -> Column:
    """Pack all columns into a struct to avoid name collisions with an operator's own columns."""
    return F.struct(*map(named, docs.columns))


def row_key() -> Column:
    """Return a non-null key that sorts by ``doc_id`` and distinguishes texts with the same id."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars`` if present."""
    updated_df = docs.withColumn("text", text)
    if "n_chars" not in docs.columns:
        return updated_df
    return updated_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )
