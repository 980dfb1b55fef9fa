"""Ingestion: extract the four sources, clean them and land them as all-string staging tables."""

import logging
import re
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import IngestError
from tillhouse.functions.text import named
from tillhouse.operators.cleaning import cast_to_strings, clean
from tillhouse.quality.quarantine import with_reasons
from tillhouse.quality.suites import STAGING_SUITE
from tillhouse.schema import SOURCES
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_files import UNREADABLE, csv_path, read_csv
from tillhouse.sources.tables import TableStore
from tillhouse.sources.warehouse import Warehouse
from tillhouse.storage import materialize, scratch_scope

log = logging.getLogger(__name__)

FILE_SOURCES = ("orders", "order_items")
DATABASE_SOURCES = ("customers", "products")
PREVIEW_ROWS = 5


def get_landed_table_name(source: str) -> str:
    """Return the name of the staging table for a source."""
    return f"staging.{source}"


def get_quarantine_table_name(source: str) -> str:
    """Return the name of the table that holds a source's rejected rows."""
    return f"quarantine.{source}"


def extract_sources(
    spark: SparkSession,
    csv_folder: str,
    tables: TableStore,
    multiline: Collection[str] = (),
) -> dict[str, DataFrame]:
    """Read orders and order items from a CSV folder, and customers and products from a table store.

    ``multiline`` lists the CSV sources whose quoted values may contain line breaks.
    """

    def extract(source: str) -> DataFrame:
        if source in DATABASE_SOURCES:
            return tables.read(spark, source)
        return read_csv(
            spark, csv_path(csv_folder, source), multiline=source in multiline
        )

    return run_concurrently(spark, extract, SOURCES)


def land(
    warehouse: Warehouse,
    extracts: Mapping[str, DataFrame],
    origin: int | str | None = None,
    infer: bool = False,
) -> dict[str, int]:
    """Overwrite the staging tables with the cleaned extracts and return the row count per source.

    Any schema is accepted; the quality gate validates it later. If a source is missing from the
    extracts, its table is dropped so that stale data is not mistaken for current data. With
    ``infer``, different representations of the same number are normalized.
    """
    with _translate_read_errors():
        cleaned_dfs = {source: clean(df, infer) for source, df in extracts.items()}
        tables = {
            get_landed_table_name(source): cast_to_strings(df)
            for source, df in cleaned_dfs.items()
        }
        written_counts = warehouse.replace(tables, origin)
    for source in SOURCES.keys() - extracts.keys():
        warehouse.drop_table(get_landed_table_name(source))
    landed_counts = {
        source: written_counts[get_landed_table_name(source)] for source in extracts
    }
    log.info("rows landed: %s", landed_counts)
    return landed_counts


def preview(df: DataFrame, n_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``n_rows`` rows, sorted by all columns for a deterministic result."""
    return df.orderBy(*(named(name).asc_nulls_last() for name in df.columns)).limit(
        n_rows
    )


def ingest(
    warehouse: Warehouse,
    extracts: Mapping[str, DataFrame],
    origin: int | str | None = None,
    infer: bool = False,
) -> dict[str, int]:
    """Run ingestion as a standalone job: land the extracts and log a preview of the orders."""
    landed_counts = land(warehouse, extracts, origin, infer)
    if "orders" in landed_counts:
        preview_rows = preview(
            warehouse.table(get_landed_table_name("orders"))
        ).collect()
        log.info(
            "orders: %d rows\n%s",
            landed_counts["orders"],
            "\n".join(map(str, preview_rows)),
        )
    return landed_counts


def judge_rows(source: str, rows: DataFrame) -> DataFrame:
    """Validate a source's deduplicated rows, listing any failed blocking checks in ``reasons``."""
    return with_reasons(
        rows, [check for check in STAGING_SUITE if check.table == f"stg_{source}"]
    )


def land_with_quarantine(
    warehouse: Warehouse,
    extracts: Mapping[str, DataFrame],
    origin: int | str | None = None,
    infer: bool = False,
) -> tuple[dict[str, int], dict[str, int]]:
    """Stage the rows that pass all blocking checks and quarantine the rest with failure reasons.

    Each source is deduplicated and validated once, and both outputs are stored as strings. Returns
    the accepted and rejected row counts per source, reconciled against the validated row count.
    """
    spark = warehouse.spark
    observations = {source: Observation() for source in SOURCES}

    def validate_source(source: str) -> DataFrame:
        # Both marts group items by order, which uses less memory if each order is in one file.
        colocation_key = "order_id" if source == "order_items" else None
        deduplicated_df = (
            clean(extracts[source], infer, colocation_key)
            if source in extracts
            else None
        )
        if deduplicated_df is None or not SOURCES[source].keys() <= set(
            deduplicated_df.columns
        ):
            raise IngestError(
                f"{source} lacks required columns, so its rows cannot be judged"
            )
        validated_df = cast_to_strings(judge_rows(source, deduplicated_df))
        validated_df = validated_df.observe(
            observations[source], F.count("*").alias("n")
        )
        return materialize(
            validated_df.withColumn("_accepted", F.col("reasons") == ""), "_accepted"
        )

    with scratch_scope(spark), _translate_read_errors():
        tables = {}
        for source, df in run_concurrently(spark, validate_source, SOURCES).items():
            tables[get_landed_table_name(source)] = df.filter("_accepted").drop(
                "_accepted", "reasons"
            )
            tables[get_quarantine_table_name(source)] = df.filter("NOT _accepted").drop(
                "_accepted"
            )
        written_counts = warehouse.replace(tables, origin)

    accepted_counts = {
        source: written_counts[get_landed_table_name(source)] for source in SOURCES
    }
    rejected_counts = {
        source: written_counts[get_quarantine_table_name(source)] for source in SOURCES
    }
    expected_counts = {source: observations[source].get["n"] for source in SOURCES}
    if any(
        accepted_counts[source] + rejected_counts[source] != expected_counts[source]
        for source in SOURCES
    ):
        raise IngestError(
            f"accepted {accepted_counts} and rejected {rejected_counts} rows, but read {expected_counts}"
        )
    log.info("rows accepted: %s; rows set aside: %s", accepted_counts, rejected_counts)
    return accepted_counts, rejected_counts


@contextmanager
def _translate_read_errors() -> Iterator[None]:
    """Re-raise malformed-record failures as ``IngestError``, however Spark wrapped them."""
    try:
        yield
    except Exception as error:
        if error_match := re.search(f"{UNREADABLE} in .*", str(error)):
            raise IngestError(error_match[0]) from error
        raise
