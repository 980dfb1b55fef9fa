"""Tests for physical plan properties that affect performance on a large cluster."""

import re

import pytest

from tests.builders import get_physical_plan
from tillhouse.analytics import dashboard
from tillhouse.analytics import queries as analytics
from tillhouse.analytics.filters import EUROPEAN_CONSUMERS
from tillhouse.incremental import queries as incremental
from tillhouse.models import queries as models
from tillhouse.models.marts import (
    CATEGORY_MART,
    ORDER_MART,
    build_marts,
    build_order_mart,
)
from tillhouse.quality import queries as quality
from tillhouse.sources.deliveries import Deliveries
from tillhouse.sources.tables import read_sources
from tillhouse.sources.warehouse import round_trip_table

LAZY_QUERIES = [
    *(
        models.line_total,
        models.orders_with_items,
        analytics.order_kpis,
        analytics.revenue_trend,
    ),
    *(
        analytics.category_margin,
        analytics.signup_cohorts,
        analytics.store_monthly_growth,
    ),
    *(
        quality.contract_marts,
        quality.delivery_diff,
        quality.price_outliers,
        quality.key_conflicts,
    ),
    *(incremental.orders_enriched_asof, incremental.feed_freshness),
]


@pytest.fixture(autouse=True)
def whole_plans(settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=lambda query: query.__name__)
def test_plan_has_no_python_udf_cross_join_or_nested_loop_join(
    spark, small_dir, no_broadcast, query
):
    assert not re.search(
        "Python|CartesianProduct|NestedLoopJoin",
        get_physical_plan(query(spark, small_dir)),
    )


def test_large_build_broadcasts_only_bounded_hot_key_lists(
    spark, small_dir, no_broadcast
):
    plan = get_physical_plan(analytics.facet_filter(spark, small_dir))
    assert (
        plan.count("BroadcastExchange")
        == plan.count("TakeOrderedAndProject(limit=1000")
        > 0
    )


@pytest.mark.parametrize("mart", [ORDER_MART, CATEGORY_MART])
def test_mart_scans_full_order_items_once_when_products_exceed_broadcast_threshold(
    spark, medium_dir, settings, mart
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "2000"})
    plan = get_physical_plan(build_marts(read_sources(spark, medium_dir))[mart])
    assert len(re.findall("ReadSchema: .*unit_price", plan)) == 1
    product_shuffle = re.search(r"hashpartitioning\(product_id#\d+L, _slice", plan)
    assert bool(product_shuffle) == (mart == CATEGORY_MART)


def test_reports_without_amounts_do_not_scan_order_items(spark, small_dir):
    for query in (
        analytics.status_distribution,
        analytics.facet_values,
        analytics.date_bounds,
    ):
        assert "shop_order_items" not in get_physical_plan(query(spark, small_dir))


def test_dashboard_filter_is_pushed_down_to_mart_scan(shop):
    mart_df = round_trip_table("marts.orders", build_order_mart(**shop))
    plan = get_physical_plan(dashboard.daily_revenue(mart_df, EUROPEAN_CONSUMERS))
    assert "GreaterThanOrEqual(order_date,2024-03-01)" in plan
    assert "In(customer_country, [DE,FR,UK])" in plan and "nb_products" not in plan


def test_delivery_extract_pushes_down_file_id_filter(spark, small_dir):
    customers_df = Deliveries.from_archive(spark, small_dir).extract(2, strict=False)[
        "customers"
    ]
    assert "GreaterThanOrEqual(file_id," in get_physical_plan(customers_df)
