"""Predefined queries that run an end-to-end job in a temporary warehouse and report its output."""

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics.filters import EUROPEAN_CONSUMERS, OrderFilter
from tillhouse.errors import DataError, QualityGateError
from tillhouse.models.enrichment import line_total
from tillhouse.models.marts import CATEGORY_MART, ORDER_MART, ORDER_MART_SCHEMA
from tillhouse.operators.frames import cast_decimals_to_double, sum_or_zero, union_all
from tillhouse.plans.erasure import erase_customers
from tillhouse.plans.ingest import (
    extract_sources,
    land,
    land_with_quarantine,
    get_landed_table_name,
    preview,
    get_quarantine_table_name,
)
from tillhouse.plans.repair import OLD_CUSTOMER_NAMES, create_backup
from tillhouse.plans.replay import replay_quarantine
from tillhouse.plans.seed import seed_environment
from tillhouse.plans.serving import MartReader
from tillhouse.quality.profiling import profile_text_tables
from tillhouse.schema import DELETE, SOURCES, get_id_column
from tillhouse.session import run_concurrently, create_local_df
from tillhouse.sources.deliveries import Deliveries
from tillhouse.sources.tables import (
    ParquetTableStore,
    read_extracts,
    read_feed,
    read_sources,
)
from tillhouse.sources.warehouse import Warehouse, temporary_warehouse
from tillhouse.storage import create_scratch_dir

log = logging.getLogger(__name__)

_MART_TOTALS_SCHEMA = "mart_orders bigint, mart_revenue double"


@contextmanager
def _suppress_data_errors() -> Iterator[None]:
    """Log and suppress a ``DataError`` raised by a refresh. Other exceptions propagate."""
    try:
        yield
    except DataError as error:
        log.warning("the refresh stopped: %s", error)


def _collect_table_totals(warehouse: Warehouse) -> dict[str, tuple[int, float | None]]:
    """Return the row count and, where applicable, the total revenue of each stored table."""

    def compute_totals(table_name: str) -> tuple[int, float | None]:
        df = warehouse.table(table_name)
        amount_exprs = [
            F.col(c) for c in ("total_amount", "total_revenue") if c in df.columns
        ]
        amount_exprs += [line_total(df)] if "unit_price" in df.columns else []
        revenue = sum_or_zero(amount_exprs[0]) if amount_exprs else F.lit(None)
        return tuple(df.agg(F.count("*"), revenue.cast("double")).first())

    return run_concurrently(warehouse.spark, compute_totals, warehouse.tables())


def staging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the four sources and return the reported and actual row counts of each."""
    with temporary_warehouse(spark) as warehouse:
        written_counts = land(warehouse, read_extracts(spark, data_dir))
        return union_all(
            warehouse.table(get_landed_table_name(source)).agg(
                F.lit(source).alias("table_name"),
                F.lit(n_rows).cast("bigint").alias("n_written"),
                F.count("*").alias("n_stored"),
            )
            for source, n_rows in written_counts.items()
        )


def load_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the orders and return the first five rows with the total row count."""
    with temporary_warehouse(spark) as warehouse:
        landed_counts = land(warehouse, read_extracts(spark, data_dir, "orders"))
        preview_df = preview(warehouse.table(get_landed_table_name("orders")))
        return preview_df.withColumn(
            "n_rows", F.lit(landed_counts["orders"]).cast("bigint")
        )


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the sources and list the rejected rows with their failure reasons."""
    with temporary_warehouse(spark) as warehouse:
        land_with_quarantine(warehouse, read_extracts(spark, data_dir))
        return union_all(
            warehouse.table(get_quarantine_table_name(source))
            .select(
                F.lit(source), F.col(get_id_column(source)).cast("bigint"), "reasons"
            )
            .toDF("table_name", "row_id", "reasons")
            for source in SOURCES
        )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined rows after label repair, flagging those that now pass validation."""
    with temporary_warehouse(spark) as warehouse:
        land_with_quarantine(warehouse, read_extracts(spark, data_dir))
        return union_all(
            df.fillna("<null>").select(
                F.lit(source).alias("table_name"),
                F.concat_ws("|", *SOURCES[source]).alias("record"),
                "reasons",
                (F.col("reasons") == "").alias("released"),
            )
            for source, df in replay_quarantine(warehouse).items()
        )


def remap_columns(
    spark: SparkSession, data_dir: str, renames: Mapping[str, str] = OLD_CUSTOMER_NAMES
) -> DataFrame:
    """Return customers from all deliveries through a named view with the required column names."""
    deliveries = Deliveries.from_archive(spark, data_dir)
    view_name = "staging.repaired_customers"
    with temporary_warehouse(spark) as warehouse:
        warehouse.define_session_view(
            view_name, deliveries.remapped_source("customers", renames)
        )
        return warehouse.table(view_name)


def generate_retail_tables(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Seed synthetic sources with the input's row counts and return denormalized order items."""
    extracts = read_extracts(spark, data_dir)
    row_counts = run_concurrently(
        spark, lambda source: extracts[source].count(), SOURCES
    )
    scratch_dir = create_scratch_dir(spark, "environment")
    seed_environment(
        spark, scratch_dir, ParquetTableStore(scratch_dir), row_counts, seed
    )
    seeded_dfs = extract_sources(spark, scratch_dir, ParquetTableStore(scratch_dir))
    tables = {
        source: seeded_dfs[source].select(
            *(F.col(name).cast(data_type) for name, data_type in columns.items())
        )
        for source, columns in SOURCES.items()
    }
    items_df = tables["order_items"]
    output_columns = list(SOURCES["order_items"])
    for source in ("orders", "customers", "products"):
        join_key, *attributes = SOURCES[source]
        items_df = items_df.join(tables[source], join_key)
        output_columns = output_columns + attributes
    return cast_decimals_to_double(items_df.select(*output_columns))
