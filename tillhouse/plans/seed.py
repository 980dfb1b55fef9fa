"""Seed a new environment with synthetic sources in the layout that ingestion expects."""

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tillhouse.plans.ingest import DATABASE_SOURCES, FILE_SOURCES
from tillhouse.schema import SOURCES
from tillhouse.sources.csv_files import export_csv
from tillhouse.sources.synthetic import DEFAULT_ROWS, generate_sources, inject_anomaly
from tillhouse.sources.tables import TableStore


def seed_environment(
    spark: SparkSession,
    csv_folder: str,
    table_store: TableStore,
    row_counts: Mapping[str, int] = DEFAULT_ROWS,
    seed: int = 0,
    anomaly: bool = False,
) -> None:
    """Write orders and order items as CSV, and customers and products to a table store.

    With ``anomaly``, one order item gets a negative price to trigger a staging check warning.
    """
    sources = generate_sources(spark, row_counts, seed)
    if anomaly:
        injected_df = inject_anomaly(sources["order_items"], seed)
        repriced_df = injected_df.withColumn("unit_price", F.col("new_unit_price"))
        sources["order_items"] = repriced_df.select(*SOURCES["order_items"])
    export_csv(spark, {source: sources[source] for source in FILE_SOURCES}, csv_folder)
    for source in DATABASE_SOURCES:
        table_store.replace(sources[source], source)
