"""Tests that aggregations scale to larger inputs with more tasks rather than larger tasks."""

import re

import pytest
from pyspark.sql import functions as F

from tests.builders import make_deliveries, get_physical_plan, make_source_df
from tests.comparison import assert_rows, collect_rows
from tillhouse.models.marts import ORDER_GRAIN, build_order_mart
from tillhouse.operators import sizing
from tillhouse.operators.cleaning import clean
from tillhouse.plans import replay
from tillhouse.plans.ingest import land_with_quarantine, get_landed_table_name
from tillhouse.quality import integrity
from tillhouse.quality.queries import check_row_count_between
from tillhouse.sources import raw_csv
from tillhouse.sources.deliveries import Deliveries
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.tables import read_sources
from tillhouse.storage import store

ROWS = 4000


@pytest.fixture
def one_split(spark, settings, tmp_path):
    """Return a helper that writes a table and sets the input split size to its size on disk."""

    def write_single_split(df, name: str):
        table_dir = tmp_path / f"{name}.parquet"
        table = store(df.coalesce(1), str(table_dir))
        size_bytes = sum(file.stat().st_size for file in table_dir.glob("*.parquet"))
        settings({"spark.sql.files.maxPartitionBytes": str(size_bytes)})
        return table

    return write_single_split


@pytest.fixture
def deliveries(spark, one_split):
    line_exprs = (
        "id AS line_id",
        "0L AS file_id",
        f"concat(id % {ROWS}, ',FR') AS line_text",
    )
    files = make_deliveries(spark, (1, "customers", "customer_id,country")).files
    return Deliveries(
        files, one_split(spark.range(ROWS + 10).selectExpr(*line_exprs), "lines")
    )


def assert_evenly_partitioned(df, n_rows: int) -> None:
    partition_sizes = [
        size for _, size in collect_rows(df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == n_rows and max(partition_sizes) < n_rows / 20


def test_landed_cells_are_evenly_partitioned(deliveries):
    assert_evenly_partitioned(deliveries.landed_cells(), 2 * ROWS)


@pytest.fixture
def orders(spark, one_split):
    id_exprs = (f"id % {ROWS} AS order_id", "1L AS customer_id", "1L AS store_id")
    df = spark.range(ROWS + 10).selectExpr(
        *id_exprs, "date(null) AS order_date", "'new' AS status"
    )
    return one_split(df, "shop_orders")


def test_read_sources_deduplicates_in_small_tasks(spark, orders, tmp_path):
    assert_evenly_partitioned(
        read_sources(spark, str(tmp_path), "orders")["orders"], ROWS
    )


def test_landed_source_deduplicates_in_small_tasks(deliveries):
    assert_evenly_partitioned(deliveries.landed_source("customers"), ROWS)


def test_order_mart_is_evenly_partitioned_despite_customer_skew(shop, orders):
    assert_evenly_partitioned(
        build_order_mart(**shop | {"orders": orders}).select(*ORDER_GRAIN), ROWS
    )


def test_cleaned_extract_is_evenly_partitioned(orders):
    assert_evenly_partitioned(clean(orders), ROWS)


def test_deliveries_are_landed_and_counted_in_small_tasks(spark, deliveries, tmp_path):
    assert_evenly_partitioned(deliveries.landed_rows(), ROWS)
    zone = LandingZone(spark, str(tmp_path / "zone"))
    zone.land(deliveries)
    counts = zone.column_counts().select(
        "column_name", "n_read", "n_rows", "n_distinct"
    )
    assert "REPARTITION_BY_NUM" in get_physical_plan(counts)
    assert_rows(
        counts,
        [("country", ROWS + 10, ROWS, 1), ("customer_id", ROWS + 10, ROWS, ROWS)],
    )


def test_large_csv_input_is_parsed_in_small_tasks(deliveries, monkeypatch):
    parsed_dfs = []
    original_read_values = raw_csv.read_values

    def spy_read_values(*args):
        parsed_dfs.append(original_read_values(*args))
        return parsed_dfs[-1]

    monkeypatch.setattr(sizing, "ROW_GROUP_BYTES", 0)
    monkeypatch.setattr(raw_csv, "read_values", spy_read_values)
    cell_counts = deliveries.landed_cells().groupBy("column_name").count()
    assert_rows(cell_counts, [("country", ROWS), ("customer_id", ROWS)])
    assert_evenly_partitioned(*parsed_dfs, ROWS + 10)


def test_materialized_cells_use_column_names_of_their_source_table(spark):
    files = [(1, "orders", "a,b", "1,2"), (2, "orders", "c", "3"), (2, "", "d", "4")]
    cells = make_deliveries(spark, *files).parsed_once().landed_cells()
    assert_rows(cells.select("column_name", "value"), list(zip("abcd", "1234")))


def test_row_count_check_deduplicates_in_small_tasks(spark, shop, orders, tmp_path):
    for source in shop.keys() - {"orders"}:
        store(shop[source].coalesce(1), str(tmp_path / f"shop_{source}.parquet"))
    results = check_row_count_between(spark, str(tmp_path))
    assert re.search(
        r"status#\d+, \d+\), REPARTITION_BY_NUM", get_physical_plan(results)
    )
    orders_result = results.filter("table_name = 'stg_orders'").select(
        "observed", "status"
    )
    assert_rows(orders_result, [(float(ROWS), "PASS")])


def test_large_quarantine_is_revalidated_in_small_tasks(
    warehouse, shop, orders, monkeypatch
):
    land_with_quarantine(warehouse, shop | {"orders": orders})
    repaired_dfs = {}
    original_judge_rows = replay.judge_rows

    def spy_judge_rows(source, df):
        repaired_dfs[source] = df
        return original_judge_rows(source, df)

    monkeypatch.setattr(replay, "judge_rows", spy_judge_rows)
    assert replay.replay_quarantine(warehouse)["orders"].count() == ROWS
    assert "REPARTITION_BY_NUM" in get_physical_plan(repaired_dfs["orders"])
    assert_evenly_partitioned(repaired_dfs["orders"], ROWS)


@pytest.mark.parametrize("hot", ["-1", "null"])
def test_clean_with_colocated_keys_drops_only_duplicates_and_avoids_skew(
    spark, one_split, hot
):
    df = spark.range(ROWS).selectExpr(
        "id AS `a.b`", f"if(id % 2 = 0, {hot}, id div 4) AS key"
    )
    cleaned_df = clean(one_split(df.union(df), "facts"), together="key")
    assert_rows(cleaned_df, collect_rows(df))
    partition_sizes = collect_rows(cleaned_df.groupBy(F.spark_partition_id()).count())
    assert max(size for _, size in partition_sizes) < ROWS / 8


def test_accepted_items_are_colocated_by_order_id(spark, warehouse, shop, one_split):
    id_exprs = ("id AS item_id", "id % 1000 AS order_id", "1L AS product_id")
    order_items = spark.range(ROWS).selectExpr(
        *id_exprs, "1 AS quantity", "2.50 AS unit_price"
    )
    accepted_counts, _ = land_with_quarantine(
        warehouse, shop | {"order_items": one_split(order_items, "lines")}
    )
    staged_df = warehouse.table(get_landed_table_name("order_items"))
    order_file_pairs = set(
        collect_rows(staged_df.select("order_id", F.input_file_name()))
    )
    assert (
        accepted_counts["order_items"] == ROWS
        and len({file for _, file in order_file_pairs}) > 20
    )
    # An order that is sampled twice is treated as a hot key and spread across partitions.
    assert len(order_file_pairs) < 1010


def test_conflict_check_compares_only_rows_with_duplicate_keys(
    spark, shop, monkeypatch
):
    compared_counts = {}
    original_conflicts = integrity._conflicts

    def spy_conflicts(source, df):
        compared_counts[source] = df.count()
        return original_conflicts(source, df)

    monkeypatch.setattr(integrity, "_conflicts", spy_conflicts)
    extra_rows = [
        (1, "UK", None, "retail"),
        (None, "FR", None, "vip"),
        (None, "DE", None, "vip"),
    ]
    customers = shop["customers"].union(make_source_df(spark, "customers", extra_rows))
    conflicts = integrity.find_key_conflicts(shop | {"customers": customers})
    assert_rows(conflicts, [("customers", 1, 2, "country,signup_date", 2)])
    assert compared_counts == {
        "customers": 2,
        "products": 0,
        "orders": 0,
        "order_items": 0,
    }
