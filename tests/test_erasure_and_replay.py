"""Tests for jobs that rewrite warehouse tables: customer erasure and quarantine replay."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import make_source_df
from tests.comparison import assert_rows, collect_rows
from tillhouse.errors import DataError
from tillhouse.models.marts import ORDER_MART
from tillhouse.plans.ingest import (
    land,
    land_with_quarantine,
    get_landed_table_name,
    get_quarantine_table_name,
)
from tillhouse.plans.replay import get_repairs_table_name, replay_quarantine


def test_replay_releases_repaired_rows_idempotently_and_logs_repairs(
    spark, warehouse, shop
):
    customer_countries = [
        (1, "FR"),
        (1, " fr"),
        (2, "Deutschland"),
        (3, "XX"),
        (4, "US"),
        (5, "es"),
        (5, "UK"),
    ]
    customers_df = make_source_df(
        spark, "customers", [(*row, None, "vip") for row in customer_countries]
    )
    land_with_quarantine(warehouse, shop | {"customers": customers_df})
    for _ in range(2):
        replay_quarantine(warehouse, {"country": {"DEUTSCHLAND": "DE"}})
        accepted_df = warehouse.table(get_landed_table_name("customers")).select(
            "customer_id", "country"
        )
        assert_rows(accepted_df, [("1", "FR"), ("2", "DE"), ("4", "US")])
        quarantined_df = warehouse.table(get_quarantine_table_name("customers")).select(
            "country", "reasons"
        )
        duplicate_reason = "duplicate:customer_id"
        assert dict(collect_rows(quarantined_df)) == {
            "XX": "invalid:country",
            "ES": duplicate_reason,
            "UK": duplicate_reason,
        }
        repairs_df = warehouse.table(get_repairs_table_name("customers")).select(
            "original", "repaired"
        )
        assert_rows(repairs_df, [(" fr", "FR"), ("Deutschland", "DE"), ("es", "ES")])

    land(warehouse, shop)
    with pytest.raises(DataError, match="not landed with a quarantine"):
        replay_quarantine(warehouse)
