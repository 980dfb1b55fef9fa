"""Tests for CSV and database sources, deliveries and synthetic data generation."""

import csv
import math
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import pytest
from tests.builders import make_deliveries, make_source_df
from tests.comparison import assert_rows, collect_rows
from tillhouse.errors import IngestError
from tillhouse.plans.queries import generate_retail_tables
from tillhouse.schema import CATEGORIES, COUNTRIES, SEGMENTS, STATUSES
from tillhouse.session import run_concurrently
from tillhouse.sources import queries, synthetic
from tillhouse.sources.deliveries import Deliveries
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.raw_csv import scan_csv
from tillhouse.sources.tables import read_extract


def test_only_first_line_of_split_file_is_parsed_as_header(spark, settings, tmp_path):
    settings({"spark.sql.files.maxPartitionBytes": "500"})
    lines = ["id", *map(str, range(1000)), "id", " "]
    (tmp_path / "t.csv").write_text(
        "\ufeffID\r\n" + "\r\n".join(lines), encoding="utf-8"
    )
    scanned_df = scan_csv(spark, str(tmp_path)).drop("file_name")
    assert_rows(scanned_df, [(["id"], [line]) for line in lines])


def test_from_folder_reads_files_as_one_delivery(spark, tmp_path):
    (tmp_path / "order_items_1.csv").write_text("Item_ID,quantity\n1,3.0\n")
    (tmp_path / "order_items_2.csv").write_text("note,item_id\nNA,2\n")
    deliveries = Deliveries.from_folder(spark, str(tmp_path), delivery_no=4)
    with pytest.raises(IngestError, match="no file for customers, products, orders"):
        deliveries.extract(4)
    items_df = deliveries.extract(4, strict=False)["order_items"]
    assert items_df.columns == ["item_id", "note", "quantity"]
    assert_rows(items_df, [("1", None, "3.0"), ("2", None, None)])


def test_headers_can_be_read_concurrently(spark):
    files_df = make_deliveries(spark, *[(1, "orders", " Status ,order_id")] * 300).files
    results = run_concurrently(
        spark, lambda job: collect_rows(files_df.select("names")), range(8)
    )
    assert all(rows == [(["status", "order_id"],)] * 300 for rows in results.values())


def test_reloading_delivery_overwrites_only_that_delivery(spark, tmp_path):
    zone = LandingZone(spark, str(tmp_path))
    # The unclosed quotes are intentionally corrupt synthetic records.
    order_files = [(1, "orders", "id", "1", '"'), (2, "orders", "id", "2", '"')]
    for files in (
        [*order_files, (2, "products", "id", "3")],
        [(2, "orders", "id,status")],
    ):
        zone.land(make_deliveries(spark, *files))
        zone.quarantine(make_deliveries(spark, *files))
    assert_rows(zone.table(1, "orders"), [("1",)])
    assert (
        zone.table(2, "orders").columns == ["id", "status"]
        and zone.table(2, "orders").isEmpty()
    )
    assert zone.table(2, "products") is None
    assert_rows(zone.rejects().select("delivery_no", "reason"), [(1, "quoting")])


def test_generated_rows_satisfy_constraints(spark, small_dir):
    rows = generate_retail_tables(spark, small_dir).collect()
    n_items = read_extract(spark, small_dir, "order_items").count()
    assert sorted(row.item_id for row in rows) == list(range(1, n_items + 1))
    for row in rows:
        assert None not in row and row.name == f"Product_{row.product_id}"
        assert 10 <= row.unit_price <= 300 and 5 <= row.cost <= 200
        assert row.order_date == date(2024, 1, 1) + timedelta((row.order_id - 1) % 365)
        assert row.signup_date == date(2023, 1, 1) + timedelta(
            (row.customer_id - 1) % 365
        )


def test_generated_values_are_uniform_and_independent(spark):
    tables = synthetic.generate_sources(
        spark, dict.fromkeys(synthetic.DEFAULT_ROWS, 20_000)
    )
    for source, columns, n_values in [
        ("customers", ["country", "segment"], len(COUNTRIES) * len(SEGMENTS)),
        ("orders", ["store_id", "status"], 9 * len(STATUSES)),
        ("products", ["category"], len(CATEGORIES)),
        ("order_items", ["quantity"], 4),
    ]:
        counts, expected = (
            Counter(collect_rows(tables[source].select(*columns))),
            20_000 / n_values,
        )
        assert len(counts) == n_values
        assert all(
            abs(count - expected) < 5 * math.sqrt(expected) for count in counts.values()
        )


def test_generated_rows_depend_only_on_seed(spark, settings):
    def generate_items(seed: int) -> list:
        return sorted(
            collect_rows(synthetic.generate_sources(spark, seed=seed)["order_items"])
        )

    baseline = generate_items(seed=1)
    settings({"spark.sql.leafNodeDefaultParallelism": "3"})
    assert generate_items(seed=1) == baseline != generate_items(seed=2)


def test_generate_sources_rejects_empty_parent_table(spark):
    with pytest.raises(ValueError, match="orders need some customers"):
        synthetic.generate_sources(spark, synthetic.DEFAULT_ROWS | {"customers": 0})


def test_inject_anomaly_changes_one_row_regardless_of_item_id_and_row_order(spark):
    rows = [
        (item_id, order, 1, 1, None) for item_id in (None, 1) for order in range(20)
    ] * 2
    anomalies = set()
    for seed, input_rows in [(1, rows), (1, rows[::-1]), (2, rows)]:
        results = synthetic.inject_anomaly(
            make_source_df(spark, "order_items", input_rows), seed
        ).collect()
        (changed_row,) = [
            row for row in results if row.injected or row.new_unit_price is not None
        ]
        assert len(results) == 40 and changed_row.new_unit_price == Decimal("-99.99")
        anomalies.add((seed, changed_row))
    assert len(anomalies) == len({row for _, row in anomalies}) == 2


def test_inject_anomaly_preserves_other_prices(spark, awkward_dir, empty_dir):
    results = queries.inject_anomaly(spark, awkward_dir).collect()
    assert (
        len(results)
        == read_extract(spark, awkward_dir, "order_items").distinct().count()
    )
    assert [row.new_unit_price for row in results if row.injected] == [-99.99]
    assert all(row.injected or row.new_unit_price == row.unit_price for row in results)
    assert queries.inject_anomaly(spark, empty_dir).isEmpty()
