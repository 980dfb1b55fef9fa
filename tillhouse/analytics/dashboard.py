"""Sales dashboard metrics computed from the order and category marts.

Every breakdown keeps null as its own group, so it reconciles with the overall total.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.filters import ALL_ORDERS, OrderFilter
from tillhouse.functions.times import month_start
from tillhouse.operators.cleaning import cast_to_strings
from tillhouse.operators.frames import ratio, union_all
from tillhouse.operators.ranking import rank_aggregated_rows, add_row_numbers

FACETS = ("customer_country", "customer_segment", "status")


def _aggregate_revenue_by(
    mart: DataFrame, order_filter: OrderFilter, group_col: str
) -> DataFrame:
    measures = [
        F.sum("total_amount").alias("revenue"),
        F.count("order_id").alias("nb_orders"),
    ]
    return order_filter.apply(mart).groupBy(group_col).agg(*measures)


def order_kpis(mart: DataFrame, order_filter: OrderFilter = ALL_ORDERS) -> DataFrame:
    """Return the KPIs as a single row, or no rows if no orders match the filter."""
    return compare_kpis(mart, {"all": order_filter}).drop("scope")


def compare_kpis(mart: DataFrame, scopes: dict[str, OrderFilter]) -> DataFrame:
    """Compute the KPIs for several named filters in a single pass over the mart."""
    matched_scopes = F.array(
        *(F.when(order_filter.passes(), name) for name, order_filter in scopes.items())
    )
    scoped_df = mart.withColumn("scope", F.explode(matched_scopes)).dropna(
        subset="scope"
    )
    return scoped_df.groupBy("scope").agg(
        F.sum("total_amount").alias("total_revenue"),
        F.count_distinct("order_id").alias("nb_orders"),
        ratio(F.sum("total_amount"), F.count("*")).alias("avg_basket"),
        ratio(F.sum("nb_products"), F.count("*")).alias("avg_products"),
        F.count("customer_country").alias("nb_orders_with_country"),
    )


def daily_revenue(mart: DataFrame, order_filter: OrderFilter = ALL_ORDERS) -> DataFrame:
    """Return revenue and order count (``nb``) for each day with orders, oldest first."""
    daily_totals = _aggregate_revenue_by(
        mart, order_filter, "order_date"
    ).withColumnRenamed("nb_orders", "nb")
    return rank_aggregated_rows(daily_totals, "order_date")


def status_distribution(
    mart: DataFrame, order_filter: OrderFilter = ALL_ORDERS
) -> DataFrame:
    """Return the count and share of orders per status, most frequent first."""
    counts = order_filter.apply(mart).groupBy("status").count()
    shares = counts.withColumn(
        "share", F.col("count") / F.sum("count").over(Window.partitionBy())
    )
    return rank_aggregated_rows(shares, F.desc("count"), F.asc_nulls_last("status"))


def revenue_by_country(
    mart: DataFrame, order_filter: OrderFilter = ALL_ORDERS
) -> DataFrame:
    """Return revenue and order count per customer country, highest revenue first."""
    country_totals = _aggregate_revenue_by(mart, order_filter, "customer_country")
    return rank_aggregated_rows(
        country_totals, F.desc("revenue"), F.asc_nulls_last("customer_country")
    )


def revenue_by_segment(
    mart: DataFrame, order_filter: OrderFilter = ALL_ORDERS
) -> DataFrame:
    """Return revenue and order count per segment, one row per ``metric`` for grouped charts."""
    segment_totals = _aggregate_revenue_by(mart, order_filter, "customer_segment")
    ranked_df = rank_aggregated_rows(
        segment_totals, F.asc_nulls_last("customer_segment")
    )
    unpivoted_df = ranked_df.unpivot(
        ["customer_segment", "position"], None, "metric", "value"
    )
    return unpivoted_df.select("customer_segment", "metric", "value", "position")


def category_ranking(category_mart: DataFrame, highest_first: bool = True) -> DataFrame:
    """Rank the category mart by revenue. The dashboard's order filter does not apply."""
    direction = F.desc_nulls_last if highest_first else F.asc_nulls_last
    sort_keys = [direction("total_revenue"), F.asc_nulls_last("product_category")]
    return rank_aggregated_rows(category_mart, *sort_keys)


def recent_orders(mart: DataFrame, order_filter: OrderFilter = ALL_ORDERS) -> DataFrame:
    """Return all orders matching the filter, numbered from newest to oldest."""
    tiebreakers = map(
        F.asc_nulls_last, ("order_id", "status", "customer_country", "customer_segment")
    )
    return add_row_numbers(order_filter.apply(mart), F.desc("order_date"), *tiebreakers)


def date_bounds(mart: DataFrame) -> DataFrame:
    """Return the earliest and latest order dates as a single row."""
    return mart.agg(
        F.min("order_date").alias("date_min"), F.max("order_date").alias("date_max")
    )


def facet_values(mart: DataFrame) -> DataFrame:
    """Return the available filter options: the date bounds and each facet's sorted values."""
    combinations = mart.select("order_date", *FACETS).distinct()
    bounds = cast_to_strings(date_bounds(combinations))
    filter_options = union_all(
        [
            combinations.unpivot([], list(FACETS), "facet", "value").distinct(),
            bounds.unpivot([], None, "facet", "value"),
        ]
    )
    facet_window = Window.partitionBy("facet").orderBy(F.asc_nulls_last("value"))
    return filter_options.select(
        "facet", F.row_number().over(facet_window).alias("position"), "value"
    )


def panels(
    order_mart: DataFrame,
    category_mart: DataFrame,
    order_filter: OrderFilter = ALL_ORDERS,
) -> DataFrame:
    """Return one row per ``panel`` and ``label`` in chart order, or no rows if no orders match."""
    filtered_orders = order_filter.apply(order_mart)
    labels = filtered_orders.select(
        "order_id",
        "total_amount",
        F.col("order_date").cast("string").alias("day"),
        "status",
        F.col("customer_country").alias("country"),
        F.col("customer_segment").alias("segment"),
    )
    panel, revenue = F.col("panel"), F.col("revenue")
    should_count = (panel == "status") | F.col("order_id").isNotNull()
    breakdowns = (
        labels.unpivot(["order_id", "total_amount"], None, "panel", "label")
        .groupBy("panel", "label")
        .agg(
            F.sum("total_amount").alias("revenue"),
            F.count_if(should_count).alias("nb_orders"),
        )
    )

    def build_panel(metrics: DataFrame, name: str, label: Column) -> DataFrame:
        key_cols = [F.lit(name).alias("panel"), label.alias("label")]
        return metrics.select(
            *key_cols, F.col("total_revenue").alias("revenue"), "nb_orders"
        )

    panel_dfs = [
        breakdowns,
        build_panel(order_kpis(filtered_orders), "total", F.lit("all")),
    ]
    if not filtered_orders.isEmpty():
        panel_dfs.append(
            build_panel(category_mart, "category", F.col("product_category"))
        )
    sort_key = (
        F.when(panel == "status", -F.col("nb_orders"))
        .when(panel == "country", -revenue)
        .when(panel == "category", revenue)
    )
    panel_window = Window.partitionBy("panel").orderBy(
        sort_key.asc_nulls_last(), F.asc_nulls_last("label")
    )
    position = F.row_number().over(panel_window).alias("position")
    return union_all(panel_dfs).select(
        "panel", "label", position, "revenue", "nb_orders"
    )


def kpi_cube(mart: DataFrame) -> DataFrame:
    """The headline figures for every subset of month, country, segment and status.

    ``rolled_up`` has the bits 8, 4, 2 and 1 set for those four being left out. Distinct counts do
    not add up, but an order id on a single mart row does. So the rows are summed into cells first,
    and only the few ids on several rows are carried into the sixteen groupings one by one.
    """
    dimensions = ["month", *FACETS]
    is_duplicate_id = F.count("order_id").over(Window.partitionBy("order_id")) > 1
    orders = ALL_ORDERS.apply(mart).withColumns(
        {
            "month": month_start("order_date"),
            "shared_id": F.when(is_duplicate_id, F.col("order_id")),
        }
    )
    preaggregated_df = orders.groupBy(*dimensions, "shared_id").agg(
        F.count("*").alias("n_rows"),
        (F.count("order_id") - F.count("shared_id")).alias("n_single"),
        F.sum("total_amount").alias("amount"),
        F.sum("nb_products").alias("products"),
    )
    cube = preaggregated_df.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("amount").alias("total_revenue"),
        (F.sum("n_single") + F.count_distinct("shared_id")).alias("nb_orders"),
        ratio(F.sum("amount"), F.sum("n_rows")).alias("avg_basket"),
        ratio(F.sum("products"), F.sum("n_rows")).alias("avg_products"),
    )
    return cube.select("rolled_up", *cube.drop("rolled_up").columns)
