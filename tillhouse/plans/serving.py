"""Serve the stored marts to a dashboard."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics import dashboard
from tillhouse.analytics.filters import ALL_ORDERS, OrderFilter
from tillhouse.errors import DataError
from tillhouse.models.marts import CATEGORY_MART, ORDER_MART
from tillhouse.operators.frames import union_all
from tillhouse.plans.build import relation_of
from tillhouse.plans.report import read_report
from tillhouse.session import create_local_df
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

KPIS = ("total_revenue", "nb_orders", "avg_basket", "avg_products")

_SECTIONS_SCHEMA = (
    "section string, position bigint, label string, value double, order_date date, status string,"
    " customer_country string, customer_segment string, nb_products bigint"
)
_RUN_SCHEMA = "section string, position bigint, label string, status string"
_SECTION_OF_FACET = {
    "date_min": "dates",
    "date_max": "dates",
    "customer_country": "countries",
    "customer_segment": "segments",
    "status": "statuses",
}


class MartReader:
    """Reads marts and caches them on the executors until :meth:`reload` is called."""

    def __init__(self, warehouse: Warehouse, cache: bool = True):
        self._warehouse = warehouse
        self._cache = cache
        self._loaded: dict[str, DataFrame] = {}

    def read(self, mart_name: str) -> DataFrame:
        """Return a snapshot of the named mart, pinned at its first read since the last reload."""
        if mart_name not in (ORDER_MART, CATEGORY_MART):
            raise ValueError(f"there is no mart named {mart_name!r}")
        if not self._warehouse.exists(relation_of(mart_name)):
            raise DataError(f"{mart_name} has not been built yet")
        if mart_name not in self._loaded:
            mart_df = self._warehouse.pinned(relation_of(mart_name))
            self._loaded[mart_name] = mart_df.persist() if self._cache else mart_df
        return self._loaded[mart_name]

    def reload(self) -> None:
        """Unpersist the cached marts so that the next read returns the latest build."""
        while self._loaded:
            self._loaded.popitem()[1].unpersist()
        self._warehouse.reopen()

    def panels(self, order_filter: OrderFilter = ALL_ORDERS) -> DataFrame:
        """Return all dashboard panels for the given filter."""
        return dashboard.panels(
            self.read(ORDER_MART), self.read(CATEGORY_MART), order_filter
        )

    def is_built(self) -> bool:
        """Return whether the marts have been built."""
        return self._warehouse.exists(relation_of(ORDER_MART))

    def sections(self, order_filter: OrderFilter = ALL_ORDERS) -> DataFrame:
        """Return the dashboard content outside the panels as numbered rows per ``section``.

        The sections are the last ``run``, the filter options (``dates``, ``countries``,
        ``segments``, ``statuses``), and the filtered ``kpi`` values and ``orders`` (newest first).
        """
        report = read_report(self._warehouse)
        log.info(self.last_run())
        steps = enumerate(report.steps.items() if report else (), start=1)
        step_rows = [
            ("run", position, step, status) for position, (step, status) in steps
        ]
        spark = self._warehouse.spark
        steps_df = create_local_df(spark, step_rows, _RUN_SCHEMA)
        run_df = union_all([create_local_df(spark, [], _SECTIONS_SCHEMA), steps_df])
        if not self.is_built():
            return run_df
        mart_df = self.read(ORDER_MART)
        if order_filter.apply(mart_df).isEmpty():
            log.warning("no order passes the filter")
            return union_all([run_df, _build_filter_options(mart_df)])
        return union_all(
            [
                run_df,
                _build_filter_options(mart_df),
                _build_kpi_rows(mart_df, order_filter),
                _orders(mart_df, order_filter),
            ]
        )

    def last_run(self) -> str:
        """Return a one-line summary of the latest refresh, or a message that none was reported."""
        report = read_report(self._warehouse)
        if report is None:
            return "no refresh has been reported"
        step_summary = ", ".join(
            f"{step} {status}" for step, status in report.steps.items()
        )
        return f"last refresh {report.last_run}: {report.status} ({step_summary})"


def _build_filter_options(mart_df: DataFrame) -> DataFrame:
    position = F.when(F.col("facet") == "date_max", 2).otherwise(F.col("position"))
    options_df = dashboard.facet_values(mart_df).select("facet", position, "value")
    return options_df.toDF("section", "position", "label").replace(
        _SECTION_OF_FACET, subset="section"
    )


def _build_kpi_rows(mart_df: DataFrame, order_filter: OrderFilter) -> DataFrame:
    exploded_kpis = F.posexplode(
        F.array(*(F.col(name).cast("double") for name in KPIS))
    )
    kpi_index = F.col("pos")
    return (
        dashboard.order_kpis(mart_df, order_filter)
        .select(exploded_kpis)
        .select(F.lit("kpi"), kpi_index + 1, F.lit(list(KPIS))[kpi_index], "col")
        .toDF("section", "position", "label", "value")
    )


def _orders(mart_df: DataFrame, order_filter: OrderFilter) -> DataFrame:
    display_columns = {
        "section": F.lit("orders"),
        "label": F.col("order_id").cast("string"),
        "value": F.col("total_amount").cast("double"),
    }
    orders_df = dashboard.recent_orders(mart_df, order_filter)
    return orders_df.withColumns(display_columns).drop("order_id", "total_amount")
