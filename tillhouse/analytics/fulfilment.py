"""Order fulfilment metrics: outcomes and time to ship."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import to_micros, to_utc_date
from tillhouse.operators.frames import sum_or_zero
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.operators.running import RunningAggregate, with_running_aggregates
from tillhouse.schema import DELETE, INSERT
from tillhouse.storage import materialize

OUTCOMES = ("shipped", "cancelled", "deleted", "open")
PERCENTILES = {"median_hours": 50, "p90_hours": 90}

_GROUP_COLUMNS = ["store_id", "week"]


def order_outcomes(changes: DataFrame) -> DataFrame:
    """Return each placed order's store, week, ``outcome`` and, if shipped, ``wait`` (microseconds).

    An order is placed at its first insert. Its outcome is the first delete, shipment or
    cancellation at or after that insert. Duplicate and late-arriving changes do not distort it.
    """
    changes = changes.dropna(subset="order_id")
    sort_key = F.struct("changed_at", "change_id")
    op = F.col("op")
    status = F.col("status")
    day = to_utc_date("changed_at")
    first_inserts = top_n_per_group(
        changes.filter(op == INSERT), ["order_id"], [sort_key], 1
    )
    week_start = F.date_sub(day, F.weekday(day)).alias("week")
    placed = first_inserts.select(
        "order_id", "store_id", week_start, sort_key.alias("placed")
    )
    placed = materialize(placed)

    outcome = F.when(op == DELETE, "deleted").when(
        status.isin("shipped", "cancelled"), status
    )
    events = changes.select(
        "order_id", sort_key.alias("decided"), outcome.alias("outcome")
    ).dropna()
    joined = lookup_join(
        events, placed.select("order_id", "placed"), "order_id", "inner"
    )
    outcomes = top_n_per_group(
        joined.filter("decided >= placed"), ["order_id"], ["decided"], 1
    )
    wait_micros = F.unix_micros("decided.changed_at") - F.unix_micros(
        "placed.changed_at"
    )
    return placed.join(outcomes.drop("placed"), "order_id", "left").select(
        *("order_id", *_GROUP_COLUMNS),
        F.coalesce("outcome", F.lit("open")).alias("outcome"),
        F.when(F.col("outcome") == "shipped", wait_micros).alias("wait"),
    )


def weekly_fulfilment(changes: DataFrame) -> DataFrame:
    """Compute order counts by outcome and exact hours-to-ship percentiles per store and week.

    Running counts are bucketed by hour, so no single task has to sort a large store's whole week.
    """
    n = F.col("count")
    hours = F.col("wait") / to_micros(timedelta(hours=1))
    shipped_count = F.when(F.col("wait").isNotNull(), n)
    wait_counts = with_running_aggregates(
        order_outcomes(changes).groupBy(*_GROUP_COLUMNS, "outcome", "wait").count(),
        keys=_GROUP_COLUMNS,
        order=["wait"],
        slot=F.floor(hours),
        faster=RunningAggregate(F.sum, shipped_count),
        slower=RunningAggregate(F.sum, shipped_count, later=True),
    )
    cumulative_count = F.zeroifnull("faster") + n
    total_shipped = cumulative_count + F.zeroifnull("slower")
    return wait_counts.groupBy(*_GROUP_COLUMNS).agg(
        F.sum(n).alias("n_orders"),
        *(
            sum_or_zero(F.when(F.col("outcome") == name, n)).alias(f"n_{name}")
            for name in OUTCOMES
        ),
        *(
            F.min(
                F.when(100 * cumulative_count >= percent * total_shipped, hours)
            ).alias(name)
            for name, percent in PERCENTILES.items()
        ),
    )
