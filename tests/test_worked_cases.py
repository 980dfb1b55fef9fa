"""Tests for reports and quality checks on small inputs with hand-calculated expected results."""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from tests.builders import make_deliveries, feed_frame, make_source_df
from tests.comparison import assert_rows
from tillhouse.analytics import customers, dashboard, products, trends
from tillhouse.analytics.filters import OrderFilter
from tillhouse.analytics.fulfilment import weekly_fulfilment
from tillhouse.incremental.freshness import feed_freshness
from tillhouse.incremental.history import orders_with_customer_as_of
from tillhouse.models.marts import build_order_mart
from tillhouse.operators.frames import cast_decimals_to_double
from tillhouse.quality import delivery_checks, integrity, prices
from tillhouse.quality.volume import check_daily_volume
from tillhouse.session import create_local_df

DAY = date(2026, 1, 1)


def make_orders_with_amounts(spark, *orders: tuple) -> tuple:
    """Build orders and their items (one each) from (customer, date, status, amount) tuples."""
    order_rows = [
        (n, customer, 1, day, status)
        for n, (customer, day, status, _) in enumerate(orders)
    ]
    item_rows = [(n, n, 1, 1, Decimal(order[-1])) for n, order in enumerate(orders)]
    return make_source_df(spark, "orders", order_rows), make_source_df(
        spark, "order_items", item_rows
    )


def test_revenue_trend(spark):
    rows = [
        (date(2024, 1, 3), 1),
        (date(2024, 12, 25), 10),
        (date(2025, 1, 1), 100),
        (None, 7),
    ]
    trend = trends.revenue_trend(
        create_local_df(spark, rows, "order_date date, total_amount bigint")
    )
    assert trend.count() == 365
    assert_rows(
        trend.filter("order_date >= '2024-12-31'"),
        [
            (date(2024, 12, 31), 0, 10, 10, 11, None),
            (date(2025, 1, 1), 100, 100, 110, 100, 1),
        ],
    )


def test_store_growth_requires_consecutive_months(spark):
    sales = [
        (1, "shipped", 100),
        (2, "cancelled", 50),
        (2, "shipped", 100),
        (4, "shipped", 30),
    ]
    tables = make_orders_with_amounts(
        spark, *((1, date(2024, month, 9), *rest) for month, *rest in sales)
    )
    assert_rows(
        trends.store_monthly_growth(*tables).withColumn("month", F.month("month")),
        [(1, 1, 1, 0, 100, None), (1, 2, 2, 1, 150, 0.5), (1, 4, 1, 0, 30, None)],
    )


def test_top_products_share_is_relative_to_full_category_revenue(shop):
    home_products = shop["products"].withColumn("category", F.lit("home"))
    assert_rows(
        cast_decimals_to_double(
            products.top_products(shop["order_items"], home_products, count=2)
        ),
        [
            ("home", 1, 1, 250.5, 3, 1, 250.5 / 165.77),
            ("home", 2, 3, 65.25, 3, 2, 65.25 / 165.77),
            (None, 1, 99, 15.0, 1, 1, 1.0),
        ],
    )


def test_category_margin(shop):
    assert_rows(
        cast_decimals_to_double(
            products.category_margin(shop["order_items"], shop["products"])
        ),
        [
            ("electronics", 2, 2, 0, 250.5, 150.0, 100.5, 100.5 / 250.5),
            ("clothing", 2, 2, 0, 50.0, 40.0, 10.0, 0.2),
            ("sports", 2, 2, 1, 65.25, 60.0, 5.25, 5.25 / 65.25),
            ("home", 1, 1, 1, -199.98, 10.0, -209.98, 209.98 / 199.98),
            (None, 1, 0, 0, 0.0, 0.0, 0.0, None),
        ],
    )


def test_filtered_category_revenue(shop):
    revenue = products.filtered_category_revenue(
        shop, OrderFilter(statuses=["shipped"])
    )
    expected = [("electronics", 1, 250.5), ("clothing", 2, 50.0), (None, 1, 15.0)]
    assert_rows(cast_decimals_to_double(revenue), expected)


def test_signup_cohorts_exclude_orders_before_signup(spark, shop):
    order_rows = [
        (1, date(2022, 12, 31)),
        (1, date(2023, 1, 5)),
        (1, date(2023, 1, 31)),
    ]
    order_rows += [(1, date(2023, 3, 1)), (2, date(2023, 3, 31)), (9, date(2023, 3, 1))]
    orders, _ = make_orders_with_amounts(
        spark, *((*order, "shipped", 0) for order in order_rows)
    )
    assert_rows(
        customers.signup_cohorts(shop["customers"], orders),
        [(date(2023, 1, 1), 0, 3, 1, 2, 1 / 3), (date(2023, 1, 1), 2, 3, 2, 2, 2 / 3)],
    )


def test_equal_revenues_share_a_tier(spark):
    revenues = [90, 80, 80, 80, 50, 40, 30]
    tables = make_orders_with_amounts(
        spark, *((n, DAY, "shipped", r) for n, r in enumerate(revenues))
    )
    tiers = customers.customer_value(*tables).select("customer_id", "tier")
    assert_rows(tiers, enumerate([1, 1, 1, 1, 3, 4, 5]))


def test_kpi_cube_distinguishes_rollup_totals_from_null_values(shop):
    cube = cast_decimals_to_double(dashboard.kpi_cube(build_order_mart(**shop)))
    assert_rows(
        cube.filter("rolled_up IN (11, 15)").drop(
            "month", "customer_segment", "status"
        ),
        [
            (11, "FR", 320.75, 2, 160.375, 2.0),
            (11, "DE", -199.98, 2, -99.99, 0.5),
            (11, None, 35.0, 1, 35.0, 2.0),
            (15, None, 155.77, 5, 31.154, 1.4),
        ],
    )


def test_delivery_diff_skips_delivery_with_schema_drift(spark):
    header = "product_id,name,category,cost"
    deliveries = make_deliveries(
        spark,
        (1, "products", header, "1,a,home,3", "2,b,home,1", "3,c,home,1", ",x,home,1"),
        (2, "products", "id", "1"),
        (
            3,
            "products",
            f"{header},note",
            "1,a,home,3.0",
            "2,b,home,1,new",
            "4,d,home,1",
        ),
    )
    changes = [("1", "changed"), ("3", "removed"), ("4", "added")]
    expected = [(3, "products", row_id, 1, change) for row_id, change in changes]
    assert_rows(delivery_checks.find_changed_ids(deliveries), expected)


def test_type_checks(spark):
    # Some of these synthetic values are deliberately malformed.
    lines = ["007,2025-02-30, 1.5 ", "7.0,2024-02-29,NA", "x,2024-02-29 00:00:00,-2"]
    deliveries = make_deliveries(
        spark, (1, "orders", "order_id,order_date,cost,note", *lines)
    )
    assert_rows(
        delivery_checks.run_type_checks(deliveries).drop("delivery_no", "source_name"),
        [
            ("order_id", "integer", 3, 2, "7.0", "FAIL"),
            ("order_date", "date", 3, 1, "2025-02-30", "FAIL"),
            ("cost", "number", 2, 0, None, "PASS"),
        ],
    )


def test_orphan_keys(shop):
    orphan_keys = {"order_without_customer": 9, "order_without_lines": 4}
    orphan_keys |= {"line_without_order": 77, "line_without_product": 99}
    assert_rows(
        integrity.find_orphan_keys(shop),
        [(*orphan, 1) for orphan in orphan_keys.items()],
    )


def test_key_conflicts(spark, shop):
    conflicting_df = make_source_df(
        spark, "customers", [(1, None, date(2023, 1, 1), "vip")]
    )
    conflicts = integrity.find_key_conflicts(
        shop | {"customers": shop["customers"].union(conflicting_df)}
    )
    assert_rows(conflicts, [("customers", 1, 2, "country,segment", 2)])


def test_daily_volume_at_threshold_passes(spark):
    volumes = [4] * 28 + [2, 1, 0, 8, 9]
    order_dates = [
        (DAY + timedelta(n),) for n, volume in enumerate(volumes) for _ in range(volume)
    ]
    results = sorted(
        check_daily_volume(
            create_local_df(spark, order_dates, "order_date date")
        ).collect()
    )
    assert [row.status for row in results] == ["SKIP"] * 28 + [
        "PASS",
        "LOW",
        "LOW",
        "PASS",
        "HIGH",
    ]
    assert [row.expected for row in results[27:29]] == [None, 4.0]


def test_price_at_threshold_is_not_an_outlier(spark):
    unit_prices = ["-1", "0", "1.99", "2", "9", "11", "50", "50.01"]
    order_items = make_source_df(
        spark, "order_items", [(1, 1, 1, 1, Decimal(price)) for price in unit_prices]
    )
    outliers = cast_decimals_to_double(prices.find_price_outliers(order_items)).drop(
        "item_id", "order_id", "product_id"
    )
    reasons = {-1.0: "negative", 0.0: "zero", 1.99: "low", 50.01: "high"}
    assert_rows(outliers, [(price, 10.0, reason) for price, reason in reasons.items()])


def test_feed_freshness(spark):
    changes = [
        (1, "I", 0, 30, 7),
        (2, "U", 1, 1, 7),
        (2, "U", 1, 1, 7),
        (3, "U", 2, 26, 8),
    ]
    null_key_changes = [(4, "I", 0, 5, None), (5, "I", 1, 1, None)]
    report = feed_freshness(
        {"orders": feed_frame(spark, "orders", *changes, *null_key_changes)}
    )
    expected = [(DAY, 4, 3, 0, 0, 18_000.0), (date(2026, 1, 2), 2, 2, 1, 1, 108_000.0)]
    assert_rows(report.drop("feed"), expected)


def test_as_of_join_uses_customer_version_at_order_time(spark, shop):
    changes = [(1, "U", 10, 99, 1, "ES", DAY, "vip"), (2, "D", 20, 20, 1)]
    customer_feed = feed_frame(spark, "customers", *changes)
    order_events = [(9, 1), (10, 1), (20, 1), (20, 9), (20, None)]
    order_feed = feed_frame(
        spark,
        "orders",
        *((n, "I", h, h, n, c) for n, (h, c) in enumerate(order_events)),
    )
    joined_df = orders_with_customer_as_of(order_feed, customer_feed, shop["customers"])
    expected = [
        ("FR", "extract"),
        ("ES", "feed"),
        (None, "deleted"),
        *[(None, "unknown")] * 2,
    ]
    assert [
        (row.customer_country, row.origin) for row in sorted(joined_df.collect())
    ] == expected


def test_fulfilment_uses_first_outcome_after_order_placement(spark):
    events = [("I", 0, order_id, "pending") for order_id in range(1, 7)]
    events += [
        ("U", 1.5, 1, "shipped"),
        ("U", 2, 2, "shipped"),
        ("U", 30, 3, "shipped"),
    ]
    events += [("U", 1, 4, "cancelled"), ("U", 2, 4, "shipped"), ("D", 1, 5, None)]
    events += [("U", -1, 6, "shipped"), ("U", 1, 7, "shipped")]
    changes = [
        (n, op, h, 99, key, 1, 1, DAY, status)
        for n, (op, h, key, status) in enumerate(events)
    ]
    report = weekly_fulfilment(feed_frame(spark, "orders", *changes, changes[0]))
    assert_rows(report, [(1, date(2025, 12, 29), 6, 3, 1, 1, 1, 2.0, 30.0)])
