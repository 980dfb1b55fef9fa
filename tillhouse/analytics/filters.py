"""Dashboard filters on date range, country, segment and status."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class OrderFilter:
    """Filter criteria for the orders in a report.

    The date range is inclusive. If either bound is unset, every non-null order date matches.
    An unset facet matches all values, including null; an empty one matches nothing.
    """

    start: date | None = None
    end: date | None = None
    countries: Collection[str | None] | None = None
    segments: Collection[str | None] | None = None
    statuses: Collection[str | None] | None = None

    def apply(self, orders: DataFrame) -> DataFrame:
        """Return the matching rows of the order mart or the enriched orders."""
        return orders.filter(self.passes())

    def passes(self) -> Column:
        """Build the filter predicate from comparisons that support Parquet pushdown."""
        day = F.col("order_date")
        cond = (
            day.between(self.start, self.end)
            if self.start and self.end
            else day.isNotNull()
        )
        for name, allowed in (
            ("customer_country", self.countries),
            ("customer_segment", self.segments),
            ("status", self.statuses),
        ):
            if allowed is not None:
                is_allowed = F.col(name).isin(
                    [value for value in allowed if value is not None]
                )
                cond &= (
                    (is_allowed | F.col(name).isNull())
                    if None in allowed
                    else is_allowed
                )
        return cond


ALL_ORDERS = OrderFilter()

# Default filter for the built-in reports.
EUROPEAN_CONSUMERS = OrderFilter(
    start=date(2024, 3, 1),
    end=date(2025, 10, 31),
    countries=("FR", "DE", "UK"),
    segments=("retail", "vip"),
    statuses=("pending", "shipped"),
)
