"""Tests for incremental jobs with late-arriving changes, replayed batches and mid-batch failures."""

import random
from datetime import date
from decimal import Decimal

import pyarrow.dataset as ds
import pytest
from pyspark.sql import functions as F

from tests.builders import feed_frame, timestamp_at_hour
from tests.comparison import assert_rows
from tillhouse.incremental.backfill import MonthlyOrderMart
from tillhouse.incremental.batches import split_range
from tillhouse.incremental.history import CustomerHistoryJob
from tillhouse.incremental.versioned import IdRangePartitioning, KeyedTable
from tillhouse.models.marts import (
    ORDER_MART_SCHEMA,
    build_order_mart,
    build_category_mart,
)
from tillhouse.session import create_local_df

DAY = date(2026, 1, 1)
PRICE = Decimal("1.00")


def test_split_range_has_no_gaps_or_overlaps():
    assert split_range(0, 9, 3) == [(0, 3), (3, 6), (6, 10)]
    assert split_range(5, 5, 3) == [(5, 6)]
    assert split_range(None, None, 3) == []


@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_keyed_table_matches_reference_dict_with_bounded_storage(
    spark, settings, tmp_path, threshold
):
    settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
    schema = "key int, value int"
    table = KeyedTable(
        spark,
        str(tmp_path),
        schema,
        ["key"],
        IdRangePartitioning(width=2, partitions=2),
    )
    rng, expected = random.Random(3), {}
    for version in range(6):
        updates = {
            key: [version] * rng.randrange(3)
            for key in rng.sample([None, 1, 2, 3, 4, 5], 3)
        }
        rows = [(key, value) for key, values in updates.items() for value in values]
        keys_df = create_local_df(spark, [(key,) for key in updates], "key int")
        table.replace(version, keys_df, create_local_df(spark, rows, schema))
        expected |= updates
        expected_rows = [
            (key, value) for key, values in expected.items() for value in values
        ]
        assert_rows(table.read(version), expected_rows)
    assert_rows(table.matching(version, keys_df), rows)
    assert len(list(tmp_path.glob("_range=*/_slot=*"))) <= 6


def test_late_arriving_change_corrects_stored_history(spark, tmp_path):
    job = CustomerHistoryJob(spark, str(tmp_path))
    initial_changes = [
        (1, "I", 0, 0, 7, "FR", DAY, "vip"),
        (3, "U", 20, 20, 7, "FR", DAY, "vip"),
    ]
    job.apply("a", feed_frame(spark, "customers", *initial_changes))
    assert_rows(job.history(), [(7, 1, "FR", "vip", timestamp_at_hour(0), None, True)])
    job.apply(
        "b", feed_frame(spark, "customers", (2, "D", 10, 99, 7), initial_changes[0])
    )
    assert_rows(
        job.history(),
        [
            (7, 1, "FR", "vip", timestamp_at_hour(0), timestamp_at_hour(10), False),
            (7, 2, "FR", "vip", timestamp_at_hour(20), None, True),
        ],
    )


def test_backfill_rewrites_only_affected_month_partitions(spark, tmp_path):
    order_dates = [
        date(2025, 1, 31),
        date(2025, 2, 5),
        date(2025, 2, 20),
        date(2025, 3, 1),
        None,
    ]
    rows = [
        (order_id, order_date, "pending", "FR", "vip", 1, PRICE)
        for order_id, order_date in enumerate(order_dates)
    ]
    initial_df = create_local_df(spark, rows, ORDER_MART_SCHEMA)
    corrected_df = initial_df.filter("order_id != 3").withColumn(
        "status", F.lit("shipped")
    )
    mart = MonthlyOrderMart(spark, str(tmp_path))
    mart.store(initial_df)
    january_files = set(tmp_path.glob("*/month=2025-01-01/*"))
    for _ in range(2):
        mart.backfill(corrected_df, date(2025, 2, 10), date(2025, 3, 31))
        expected = [(0, "pending"), (1, "pending"), (2, "shipped"), (4, "pending")]
        assert_rows(mart.read().select("order_id", "status"), expected)
    assert january_files and january_files == set(tmp_path.glob("*/month=2025-01-01/*"))
