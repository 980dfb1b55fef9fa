"""Tests for the enrichment models and marts against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.builders import make_source_df, make_text_df
from tests.comparison import assert_rows, collect_rows
from tillhouse.models import enrichment, marts
from tillhouse.operators.cleaning import cast_to_strings
from tillhouse.operators.frames import cast_decimals_to_double, sum_or_zero
from tillhouse.quality.integrity import reconcile_marts
from tillhouse.session import create_local_df
from tillhouse.sources.tables import read_sources

ORDER_MART = [
    (1, date(2024, 1, 1), "shipped", "FR", "retail", 3, Decimal("280.50")),
    (2, date(2024, 1, 2), "cancelled", "FR", "retail", 1, Decimal("40.25")),
    (3, date(2024, 1, 2), "pending", "DE", "vip", 1, Decimal("-199.98")),
    (4, date(2024, 1, 3), "shipped", "DE", "vip", 0, Decimal("0.00")),
    (5, date(2024, 1, 4), "shipped", None, None, 2, Decimal("35.00")),
]


def test_order_mart(shop):
    assert_rows(marts.build_order_mart(**shop), ORDER_MART)


def test_order_mart_casts_string_dates_and_amounts(shop):
    string_sources = {source: cast_to_strings(df) for source, df in shop.items()}
    assert_rows(
        marts.build_order_mart(**string_sources),
        [(str(key), *rest) for key, *rest in ORDER_MART],
    )


def test_category_mart(shop):
    mart_df = cast_decimals_to_double(
        marts.build_category_mart(shop["order_items"], shop["products"])
    )
    category_rows = [
        ("electronics", 1, 250.5),
        ("sports", 2, 65.25),
        ("clothing", 2, 50.0),
    ]
    assert_rows(mart_df, [*category_rows, ("home", 1, -199.98), (None, 1, 15.0)])


def test_item_with_null_product_id_adds_revenue_but_is_not_counted(spark, shop):
    items_df = make_source_df(spark, "order_items", [(1, 4, None, 1, Decimal("5.00"))])
    mart_df = marts.build_order_mart(**shop | {"order_items": items_df}).filter(
        "order_id = 4"
    )
    assert_rows(mart_df.select("nb_products", "total_amount"), [(0, Decimal("5.00"))])


def test_weighted_aggregation_matches_join_then_group_by(
    spark, awkward_dir, no_broadcast
):
    sources = read_sources(spark, awkward_dir)
    grouped = enrichment.join_orders_with_items(**sources).groupBy(*marts.ORDER_GRAIN)
    expected_df = grouped.agg(F.count("product_id"), sum_or_zero("total_price"))
    assert_rows(marts.build_order_mart(**sources), collect_rows(expected_df))


def test_reconciliation_differences_sum_to_mart_discrepancy(spark, awkward_dir):
    sources = read_sources(spark, awkward_dir)
    order_mart_df, category_mart_df = marts.build_marts(sources).values()

    def sum_column(df, column: str) -> Decimal:
        return df.agg(F.sum(column)).first()[0]

    discrepancy = sum_column(order_mart_df, "total_amount") - sum_column(
        category_mart_df, "total_revenue"
    )
    assert sum_column(reconcile_marts(sources), "difference") == discrepancy != 0


@pytest.mark.parametrize("factors", [("abc", "1.50"), (None, "12,50")])
def test_strict_line_total_raises_on_malformed_number(spark, factors):
    items_df = create_local_df(
        spark, [("3.0", "1.50"), factors], "quantity string, unit_price string"
    )
    lenient_df = items_df.select(enrichment.line_total(items_df, strict=False))
    assert_rows(lenient_df, [(Decimal("4.50"),), (None,)])
    with pytest.raises(Exception, match="malformed value"):
        items_df.select(enrichment.line_total(items_df)).collect()


def test_strict_parsing_raises_on_malformed_date(spark):
    orders_df = make_text_df(spark, "31/10/2025", name="order_date")
    with pytest.raises(Exception, match="31/10/2025"):
        orders_df.select(enrichment.order_day(orders_df)).collect()
