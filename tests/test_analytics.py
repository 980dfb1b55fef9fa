"""Tests for dashboard metrics, report ordering and the error bounds of approximate queries."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows, collect_rows
from tillhouse.analytics import dashboard, estimates, queries
from tillhouse.analytics.filters import OrderFilter
from tillhouse.models.enrichment import enrich_orders
from tillhouse.models.marts import build_marts, build_order_mart
from tillhouse.operators.frames import cast_decimals_to_double
from tillhouse.sources.tables import read_sources
from tillhouse.storage import materialize


@pytest.fixture
def mart(shop):
    return materialize(build_order_mart(**shop))


def collect_report_rows(report_df) -> list[tuple]:
    return collect_rows(cast_decimals_to_double(report_df).drop("position"))


def test_filters(mart):
    def get_matching_order_ids(**filters) -> set[int]:
        return {row.order_id for row in OrderFilter(**filters).apply(mart).collect()}

    assert (
        get_matching_order_ids()
        == get_matching_order_ids(start=date(2024, 1, 3))
        == {1, 2, 3, 4, 5}
    )
    assert get_matching_order_ids(start=date(2024, 1, 2), end=date(2024, 1, 3)) == {
        2,
        3,
        4,
    }
    assert get_matching_order_ids(countries=["DE", None], statuses=["shipped"]) == {
        4,
        5,
    }
    assert (
        get_matching_order_ids(countries=[])
        == get_matching_order_ids(segments=["VIP"])
        == set()
    )


def test_order_kpis(mart):
    assert_rows(
        cast_decimals_to_double(dashboard.order_kpis(mart)),
        [(155.77, 5, 31.154, 1.4, 4)],
    )


def test_reports_are_sorted_in_display_order(mart):
    assert [row[1:] for row in collect_report_rows(dashboard.daily_revenue(mart))] == [
        (280.5, 1),
        (-159.73, 2),
        (0.0, 1),
        (35.0, 1),
    ]
    statuses = [("shipped", 3, 0.6), ("cancelled", 1, 0.2), ("pending", 1, 0.2)]
    assert collect_report_rows(dashboard.status_distribution(mart)) == statuses
    countries = [("FR", 320.75, 2), (None, 35.0, 1), ("DE", -199.98, 2)]
    assert collect_report_rows(dashboard.revenue_by_country(mart)) == countries
    segments = [
        row[0] for row in collect_report_rows(dashboard.revenue_by_segment(mart))
    ]
    assert segments == ["retail", "retail", "vip", "vip", None, None]
    assert [row[0] for row in collect_report_rows(dashboard.recent_orders(mart))] == [
        5,
        4,
        2,
        3,
        1,
    ]


def test_panels_are_empty_when_filter_matches_no_orders(shop):
    assert dashboard.panels(
        *build_marts(shop).values(), OrderFilter(statuses=["lost"])
    ).isEmpty()


@pytest.mark.parametrize("data", ["medium_dir", "awkward_dir"])
def test_approx_active_customers_are_within_five_percent(request, spark, data):
    data_dir = request.getfixturevalue(data)
    orders_df = enrich_orders(**read_sources(spark, data_dir, "orders", "customers"))
    customers_by_country = defaultdict(lambda: defaultdict(set))
    for row in orders_df.dropna(subset=["customer_id", "order_date"]).collect():
        customers_by_country[row.customer_country][row.order_date].add(row.customer_id)

    rows = queries.approx_active_customers(spark, data_dir).collect()
    estimated_counts = {row[:2]: row[2:] for row in rows}
    assert len(estimated_counts) == sum(map(len, customers_by_country.values()))
    for country, customers_by_day in customers_by_country.items():
        last_seen = {}
        for day in sorted(customers_by_day):
            last_seen |= dict.fromkeys(customers_by_day[day], day)
            n_active_28d = sum(
                (day - last_order_date).days < 28
                for last_order_date in last_seen.values()
            )
            exact_counts = (len(customers_by_day[day]), n_active_28d, len(last_seen))
            assert estimated_counts[country, day] == pytest.approx(
                exact_counts, rel=0.05, abs=2
            )


def test_sketches_estimate_distinct_customers_over_date_range(shop):
    sketches_df = estimates.daily_customer_sketches(shop["orders"], shop["customers"])
    customer_counts_df = estimates.estimate_distinct_customers(
        sketches_df, date(2024, 1, 1), date(2024, 1, 3)
    )
    assert_rows(customer_counts_df, [("FR", 1), ("DE", 1)])


@pytest.mark.parametrize("data", ["medium_dir", "awkward_dir"])
def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    request, spark, data
):
    data_dir = request.getfixturevalue(data)
    amounts = defaultdict(list)
    for row in (
        build_order_mart(**read_sources(spark, data_dir))
        .orderBy("total_amount")
        .collect()
    ):
        amounts[row.customer_segment].append(float(row.total_amount))

    quantiles = queries.approx_basket_quantiles(spark, data_dir).collect()
    assert len(quantiles) == len(amounts) * len(estimates.PERCENTILES)
    for segment, percentile, n_rows, amount in quantiles:
        min_rank = bisect_left(amounts[segment], amount) + 1
        max_rank = bisect_right(amounts[segment], amount)
        tolerance = 1 + 0.002 * n_rows
        assert n_rows == len(amounts[segment]) and min_rank <= max_rank
        assert min_rank - tolerance <= n_rows * percentile / 100 <= max_rank + tolerance


def test_sampling_edge_case_data_is_exact_at_full_rate_and_deterministic(
    spark, awkward_dir
):
    mart_df = materialize(build_order_mart(**read_sources(spark, awkward_dir)))
    orders_by_month = mart_df.dropna(subset="order_date").groupBy(
        F.trunc("order_date", "month")
    )
    expected_df = orders_by_month.agg(
        F.count("*"), F.sum("total_amount").cast("double"), F.lit(0.0)
    )
    assert_rows(
        queries.sampled_revenue(spark, awkward_dir, rate=1), collect_rows(expected_df)
    )
    sample = collect_rows(estimates.sample_orders(mart_df, 0.5, seed=3))
    assert_rows(estimates.sample_orders(mart_df.repartition(5), 0.5, seed=3), sample)
    assert 0 < len(sample) < mart_df.count()


def test_sampled_revenue_is_within_error_bounds_and_exact_at_full_rate(
    spark, medium_dir
):
    amounts = defaultdict(list)
    mart_df = build_order_mart(**read_sources(spark, medium_dir))
    for row in mart_df.dropna(subset="order_date").collect():
        amounts[row.order_date.replace(day=1)].append(float(row.total_amount))

    monthly_estimates = queries.sampled_revenue(spark, medium_dir).collect()
    assert {row.month for row in monthly_estimates} == amounts.keys()
    for month, n_orders, revenue, std_error in monthly_estimates:
        assert abs(n_orders - len(amounts[month])) <= 18 * math.sqrt(
            len(amounts[month])
        )
        assert abs(revenue - sum(amounts[month])) <= 18 * math.hypot(*amounts[month])
        assert n_orders % 10 == 0 and std_error > 0
    expected = [
        (month, len(month_amounts), math.fsum(month_amounts), 0.0)
        for month, month_amounts in amounts.items()
    ]
    assert_rows(queries.sampled_revenue(spark, medium_dir, rate=1), expected)


def test_estimates_scale_sample_and_include_unsampled_months(mart):
    months_df = estimates.order_months(mart)
    january = date(2024, 1, 1)
    single_order_estimate_df = estimates.estimate_monthly_revenue(
        mart.filter("order_id = 5"), months_df, rate=0.1
    )
    assert_rows(single_order_estimate_df, [(january, 10, 350.0, math.sqrt(90 * 35**2))])
    empty_sample_estimate_df = estimates.estimate_monthly_revenue(
        mart.limit(0), months_df, rate=0.1
    )
    assert_rows(empty_sample_estimate_df, [(january, 0, 0.0, 0.0)])
