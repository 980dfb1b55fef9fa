"""Predefined queries for reading, cleaning, writing and generating data.

As in all ``queries`` modules, each function takes a session and a data directory. The adjacent
``sql`` directory contains equivalent plain SQL queries, which the tests use as a reference.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.cleaning import cast_to_strings, deduplicate_with_counts
from tillhouse.operators.frames import cast_decimals_to_double, union_all
from tillhouse.sources import synthetic
from tillhouse.sources.deliveries import TABLE_KEYS, Deliveries
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.tables import read_extract
from tillhouse.storage import create_scratch_dir


def ingest_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all deliveries and count lines, rows, nulls and distinct values per stored column."""
    zone = LandingZone(spark, create_scratch_dir(spark, "landing"))
    zone.land(Deliveries.from_archive(spark, data_dir))
    return zone.column_counts()


def ingest_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all deliveries with type inference and profile each stored column."""
    zone = LandingZone(spark, create_scratch_dir(spark, "landing"))
    zone.land(Deliveries.from_archive(spark, data_dir), infer=True)
    return zone.typed_profile()


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed CSV lines and return them with their reject reasons."""
    zone = LandingZone(spark, create_scratch_dir(spark, "landing"))
    zone.quarantine(Deliveries.from_archive(spark, data_dir))
    return zone.rejects()


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized name and populated value count of each column in each file."""
    deliveries = Deliveries.from_archive(spark, data_dir)
    value_counts = deliveries.filled_fields()
    names = deliveries.files.select(
        "file_id", *TABLE_KEYS, F.posexplode("names").alias("place", "column_name")
    )
    return names.join(value_counts, ["file_id", "place"], "left").select(
        *(
            "file_id",
            *TABLE_KEYS,
            (F.col("place") + 1).alias("position"),
            "column_name",
        ),
        F.zeroifnull("n_values").alias("n_values"),
    )


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct order lines with their occurrence counts."""
    return cast_decimals_to_double(
        deduplicate_with_counts(read_extract(spark, data_dir, "order_items"))
    )


def cast_all_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all order lines with every column cast to string, as in the landing zone."""
    return cast_to_strings(read_extract(spark, data_dir, "order_items"))


def inject_anomaly(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return the distinct order lines, with a negative price on one line selected by ``seed``."""
    lines = read_extract(spark, data_dir, "order_items")
    return cast_decimals_to_double(synthetic.inject_anomaly(lines, seed))
