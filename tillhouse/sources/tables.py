"""The shop's Parquet extracts: one ``<name>.parquet`` file or directory per table."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.sizing import split_if_large
from tillhouse.schema import FEEDS, SOURCES
from tillhouse.session import run_concurrently


class TableStore(Protocol):
    """Interface for reading and replacing tables by name, backed by a database or a directory."""

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the full table as stored."""

    def replace(self, df: DataFrame, table: str) -> None:
        """Create or replace the table with the contents of ``df``."""


@dataclass(frozen=True)
class ParquetTableStore:
    """A :class:`TableStore` of Parquet tables, each at ``<folder>/<prefix><table>.parquet``."""

    folder: str
    prefix: str = ""

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.parquet(self._path(table))

    def replace(self, df: DataFrame, table: str) -> None:
        df.write.mode("overwrite").parquet(self._path(table))

    def _path(self, table: str) -> str:
        return f"{self.folder}/{self.prefix}{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory as stored."""
    return ParquetTableStore(data_dir).read(spark, name)


def read_extract(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Read the extract of one of the four sources, including duplicates."""
    return read_table(spark, data_dir, f"shop_{source}")


def read_extracts(
    spark: SparkSession, data_dir: str, *sources: str
) -> dict[str, DataFrame]:
    """Read the extracts of the given sources (default: all four), keyed by source name."""
    return run_concurrently(
        spark, lambda name: read_extract(spark, data_dir, name), sources or SOURCES
    )


def read_sources(
    spark: SparkSession, data_dir: str, *sources: str
) -> dict[str, DataFrame]:
    """Like :func:`read_extracts`, but deduplicated for use by models and checks."""
    extracts = read_extracts(spark, data_dir, *sources)
    return {source: split_if_large(df).distinct() for source, df in extracts.items()}


def read_feed(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Read the archived change feed of a source."""
    return read_table(spark, data_dir, FEEDS[source])


def read_feeds(
    spark: SparkSession, data_dir: str, *sources: str
) -> dict[str, DataFrame]:
    """Read the change feeds of the given sources (default: all three), keyed by source name."""
    return run_concurrently(
        spark, lambda name: read_feed(spark, data_dir, name), sources or FEEDS
    )
