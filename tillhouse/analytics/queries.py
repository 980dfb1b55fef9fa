"""Built-in sales reports, computed from the four source tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import (
    baskets,
    customers,
    dashboard,
    estimates,
    products,
    trends,
)
from tillhouse.analytics.filters import EUROPEAN_CONSUMERS, ALL_ORDERS, OrderFilter
from tillhouse.analytics.fulfilment import weekly_fulfilment
from tillhouse.models import marts
from tillhouse.operators.frames import cast_decimals_to_double
from tillhouse.sources.tables import read_extracts, read_feed, read_sources
from tillhouse.sources.warehouse import round_trip_table, temporary_warehouse


def _build_order_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.build_order_mart(**read_sources(spark, data_dir))


def _load_basket_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.build_basket_items(
        **read_extracts(spark, data_dir, "order_items", "orders")
    )


def date_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order mart rows within an inclusive date range."""
    date_filter = OrderFilter(EUROPEAN_CONSUMERS.start, EUROPEAN_CONSUMERS.end)
    return facet_filter(spark, data_dir, date_filter)


def facet_filter(
    spark: SparkSession, data_dir: str, selection: OrderFilter = EUROPEAN_CONSUMERS
) -> DataFrame:
    """Return the order mart rows that match a dashboard filter."""
    return cast_decimals_to_double(selection.apply(_build_order_mart(spark, data_dir)))


def order_kpis(
    spark: SparkSession, data_dir: str, selection: OrderFilter = EUROPEAN_CONSUMERS
) -> DataFrame:
    """Compare KPIs with no filter, the given filter and an empty country list (no matches)."""
    scopes = {
        "default": ALL_ORDERS,
        "selected": selection,
        "empty": replace(selection, countries=()),
    }
    return cast_decimals_to_double(
        dashboard.compare_kpis(_build_order_mart(spark, data_dir), scopes)
    )


def daily_revenue(
    spark: SparkSession, data_dir: str, selection: OrderFilter = ALL_ORDERS
) -> DataFrame:
    """Compute revenue and order count per day."""
    return cast_decimals_to_double(
        dashboard.daily_revenue(_build_order_mart(spark, data_dir), selection)
    )


def status_distribution(
    spark: SparkSession, data_dir: str, selection: OrderFilter = ALL_ORDERS
) -> DataFrame:
    """Compute the count and share of orders per status."""
    return dashboard.status_distribution(_build_order_mart(spark, data_dir), selection)


def revenue_by_country(
    spark: SparkSession, data_dir: str, selection: OrderFilter = ALL_ORDERS
) -> DataFrame:
    """Compute revenue and order count per customer country, highest revenue first."""
    return cast_decimals_to_double(
        dashboard.revenue_by_country(_build_order_mart(spark, data_dir), selection)
    )


def revenue_by_segment(
    spark: SparkSession, data_dir: str, selection: OrderFilter = ALL_ORDERS
) -> DataFrame:
    """Compute revenue and order count per customer segment, with one row per metric."""
    return cast_decimals_to_double(
        dashboard.revenue_by_segment(_build_order_mart(spark, data_dir), selection)
    )


def category_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category mart in ascending revenue order, for the horizontal bar chart."""
    mart = marts.build_category_mart(
        **read_sources(spark, data_dir, "order_items", "products")
    )
    return cast_decimals_to_double(
        dashboard.category_ranking(mart, highest_first=False)
    )


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest order dates."""
    return dashboard.date_bounds(_build_order_mart(spark, data_dir))


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available values for each dashboard filter facet."""
    return dashboard.facet_values(_build_order_mart(spark, data_dir))


def recent_orders(
    spark: SparkSession, data_dir: str, selection: OrderFilter = EUROPEAN_CONSUMERS
) -> DataFrame:
    """Return all orders that match a dashboard filter, ranked newest first."""
    return cast_decimals_to_double(
        dashboard.recent_orders(_build_order_mart(spark, data_dir), selection)
    )


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the headline figures for every choice of month, country, segment and status."""
    cube = dashboard.kpi_cube(_build_order_mart(spark, data_dir))
    return cast_decimals_to_double(round_trip_table("marts.dashboard_cube", cube))


def filtered_category_revenue(
    spark: SparkSession, data_dir: str, selection: OrderFilter = EUROPEAN_CONSUMERS
) -> DataFrame:
    """Compute revenue per category for the orders that match a dashboard filter."""
    sources = read_sources(spark, data_dir)
    return cast_decimals_to_double(
        products.filtered_category_revenue(sources, selection)
    )


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled daily revenue with rolling, year-to-date and prior-year metrics."""
    return cast_decimals_to_double(
        trends.revenue_trend(_build_order_mart(spark, data_dir))
    )


def store_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute orders, cancellations, revenue and growth per store and month."""
    sources = read_sources(spark, data_dir, "orders", "order_items")
    return cast_decimals_to_double(trends.store_monthly_growth(**sources))


def order_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order outcomes and time to ship per store and week."""
    return weekly_fulfilment(read_feed(spark, data_dir, "orders"))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue in each category."""
    sources = read_sources(spark, data_dir, "order_items", "products")
    return cast_decimals_to_double(products.top_products(**sources))


def category_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross margin per category."""
    sources = read_sources(spark, data_dir, "order_items", "products")
    return cast_decimals_to_double(products.category_margin(**sources))


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a customer mart with recency, orders, revenue and a value tier, and read it back."""
    mart = customers.customer_value(
        **read_sources(spark, data_dir, "orders", "order_items")
    )
    return cast_decimals_to_double(round_trip_table("marts.mart_customer_value", mart))


def signup_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention: the share of each monthly sign-up cohort ordering in each later month."""
    return customers.signup_cohorts(
        **read_extracts(spark, data_dir, "customers", "orders")
    )


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least five orders, with confidence and lift."""
    return baskets.product_pairs(_load_basket_items(spark, data_dir))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four products that appear in at least ten orders."""
    return baskets.frequent_bundles(_load_basket_items(spark, data_dir))


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each product to a family: its connected component in the co-purchase graph."""
    return baskets.product_families(_load_basket_items(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write customer HLL sketches per country and day, and estimate active customers from them."""
    sources = read_extracts(spark, data_dir, "orders", "customers")
    sketches = round_trip_table(
        "marts.customer_sketches", estimates.daily_customer_sketches(**sources)
    )
    return estimates.active_customers(sketches)


def approx_basket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order amount percentiles per customer segment."""
    return estimates.basket_quantiles(_build_order_mart(spark, data_dir))


def sampled_revenue(
    spark: SparkSession, data_dir: str, rate: float = 0.1, seed: int = 0
) -> DataFrame:
    """Write a sample of the order mart, and estimate monthly orders and revenue from it."""
    sources = read_sources(spark, data_dir)
    tables = {
        "marts.order_sample": estimates.sample_orders(
            marts.build_order_mart(**sources), rate, seed
        ),
        "marts.order_months": estimates.order_months(sources["orders"]),
    }
    with temporary_warehouse(spark) as warehouse:
        warehouse.replace(tables)
        return estimates.estimate_monthly_revenue(*map(warehouse.table, tables), rate)
