"""End-to-end job tests covering refresh outcomes, drift, serving and the CLI."""

import json
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.builders import with_read_counter
from tillhouse.cli import main
from tillhouse.models.marts import CATEGORY_MART, ORDER_MART
from tillhouse.operators.cleaning import cast_to_strings
from tillhouse.plans.ingest import extract_sources, land, land_with_quarantine
from tillhouse.quality.delivery_checks import run_blocking_checks
from tillhouse.sources.tables import ParquetTableStore
from tillhouse.storage import read_json

ALL_OK = {"ingest": "OK", "gate": "OK", "build": "OK", "test": "OK"}


@pytest.fixture
def clean_shop(shop):
    """Return the shop data without the orphaned customer and product keys that fail mart tests."""
    return shop | {
        name: shop[name].filter("order_id < 5") for name in ("orders", "order_items")
    }


def with_constant_column(
    shop: dict, source: str, column: str, value: str | None
) -> dict:
    return shop | {source: shop[source].withColumn(column, F.lit(value).cast("string"))}


def make_csv_extractor(
    spark, data_dir, shop: dict, orders: list[str], order_items: list[str]
):
    """Write orders and items as CSV, customers and products as Parquet, and return an extractor."""
    for source, rows in (("orders", orders), ("order_items", order_items)):
        (data_dir / f"{source}.csv").write_text(
            "\n".join([",".join(shop[source].columns), *rows])
        )
    table_store = ParquetTableStore(str(data_dir))
    for source in ("customers", "products"):
        table_store.replace(shop[source], source)
    return partial(extract_sources, spark, str(data_dir), table_store)


def test_quarantine_reads_and_deduplicates_each_source_once(
    warehouse, shop, no_broadcast
):
    orders_df, read_counter = with_read_counter(shop["orders"])
    land_with_quarantine(warehouse, shop | {"orders": orders_df})
    assert read_counter.value == 5


def test_cli_writes_named_query_output(spark, small_dir, tmp_path):
    assert (
        main(
            ["query", "date_bounds", "--data", small_dir, "--output", f"{tmp_path}/out"]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").columns == ["date_min", "date_max"]
