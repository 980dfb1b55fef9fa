"""Tests for streaming jobs across restarts, at time boundaries and with source clock skew.

Every ``process_arrivals`` call gets a new job instance that resumes from the checkpoint.
"""

from datetime import date
from decimal import Decimal
from functools import partial
from pathlib import Path

from pyspark.sql import functions as F

from tests.builders import make_deliveries, feed_frame, timestamp_at_hour
from tests.comparison import assert_rows
from tillhouse.storage import create_scratch_dir
from tillhouse.streaming.category_revenue import CategoryRevenueStream
from tillhouse.streaming.ingest_lines import LandingStream
from tillhouse.streaming.order_totals import OrderTotalStream
from tillhouse.streaming.quality_monitor import QualityMonitor
from tillhouse.streaming.replay import await_queries, process_arrivals
from tillhouse.streaming.stale_pending import StalePendingStream
from tillhouse.streaming.status_counts import StatusCountStream

DAY = date(2026, 1, 1)
PRICE = Decimal("1.00")


def order(
    change_id, event_hour, arrival_hour, order_id, status="pending", op="I"
) -> tuple:
    return change_id, op, event_hour, arrival_hour, order_id, 1, 1, DAY, status


def line(change_id, event_hour, arrival_hour, order_id, quantity=1) -> tuple:
    return (
        change_id,
        "I",
        event_hour,
        arrival_hour,
        change_id,
        order_id,
        1,
        quantity,
        PRICE,
    )


def test_landing_deduplicates_across_restarts(spark, tmp_path):
    # The unclosed quote is deliberately malformed synthetic data.
    lines = ["3,1", '"3', '"3",1', "3.0,1"]
    deliveries = make_deliveries(spark, (1, "order_items", "quantity,item_id", *lines))
    make_job = partial(LandingStream, spark, str(tmp_path), deliveries.files)
    process_arrivals(make_job(), deliveries.lines.filter("line_id < 2"))
    process_arrivals(make_job(), deliveries.lines.filter("line_id >= 2"))
    assert_rows(
        make_job().result().select("item_id", "quantity"), [("1", "3"), ("1", "3.0")]
    )
    assert_rows(make_job().rejects().select("line_id", "reason"), [(1, "quoting")])


def test_interrupted_batch_is_counted_exactly_once(spark, shop, tmp_path, lost_commit):
    make_job = partial(CategoryRevenueStream, spark, str(tmp_path), shop["products"])
    make_items = partial(feed_frame, spark, "order_items")
    process_arrivals(make_job(), make_items(line(1, 1, 1, 7)))
    with lost_commit():
        process_arrivals(
            make_job(),
            make_items(line(1, 1, 1, 7), line(2, 23, 47, 7), line(3, 22, 47, 8)),
        )
    assert_rows(make_job().result(), [(DAY, "electronics", 1, 1, PRICE)])
    process_arrivals(make_job(), make_items(line(4, 100, 100, 7)))
    later_row = (date(2026, 1, 5), "electronics", 1, 1, PRICE)
    assert_rows(make_job().result(), [(DAY, "electronics", 2, 1, 2 * PRICE), later_row])
    assert_rows(make_job().late_changes().select("change_id"), [(3,)])


def test_replaying_completed_batch_is_idempotent(spark, tmp_path, lost_commit):
    make_job = partial(OrderTotalStream, spark, str(tmp_path))
    make_orders = partial(feed_frame, spark, "orders")
    make_items = partial(feed_frame, spark, "order_items")
    with lost_commit(after_writing=True):
        process_arrivals(
            make_job(), make_orders(order(1, 1, 1, 7)), make_items(line(1, 1, 1, 7))
        )
    process_arrivals(
        make_job(), make_orders(), make_items(line(1, 1, 1, 7), line(2, 2, 2, 7))
    )
    assert_rows(make_job().result(), [(1, 7, timestamp_at_hour(1), 2, 2 * PRICE)])


def test_join_state_expires_after_one_day(spark, tmp_path):
    make_job = partial(OrderTotalStream, spark, str(tmp_path))
    make_orders = partial(feed_frame, spark, "orders")
    make_items = partial(feed_frame, spark, "order_items")
    future_hour = 9000
    process_arrivals(
        make_job(),
        make_orders(order(1, 1, 1, 7), order(2, future_hour, 25, 9)),
        make_items(line(1, 2, 2, 8), line(2, future_hour, 25, 9)),
    )
    process_arrivals(
        make_job(), make_orders(order(3, 25, 25, 5)), make_items(line(3, 25, 25, 6))
    )
    process_arrivals(
        make_job(),
        make_orders(order(4, 1, 25, 8)),
        make_items(line(4, 2, 26, 7), line(5, 2.01, 26, 7)),
    )
    for hour in (100, 101):
        process_arrivals(
            make_job(),
            make_orders(order(hour, hour, hour, None)),
            make_items(line(hour, hour, hour, None)),
        )
    totals = (
        make_job().result().filter("nb_products > 0").select("order_id", "nb_products")
    )
    assert_rows(totals, [(7, 1), (8, 1), (9, 1)])

    assert_rows(
        make_job().waiting().select("source", "order_id"),
        [("orders", 9), ("order_items", 9)],
    )
    assert make_job().late_changes().isEmpty()


def test_delayed_files_are_included_in_totals_and_reported_as_late(
    spark, tmp_path, lost_commit
):
    make_job = partial(OrderTotalStream, spark, str(tmp_path))
    make_orders = partial(feed_frame, spark, "orders")
    make_items = partial(feed_frame, spark, "order_items")
    process_arrivals(
        make_job(),
        make_orders(order(1, 1, 1, 7), order(2, 200, 200, 8)),
        make_items(line(1, 1, 1, 7), line(2, 200, 200, 8), line(4, 1, 26, 7)),
    )
    with lost_commit():
        process_arrivals(
            make_job(),
            make_orders(order(3, 2, 2, 9)),
            make_items(line(1, 1, 1, 7), line(3, 2, 2, 9)),
        )
    process_arrivals(make_job(), make_orders(), make_items())
    assert_rows(
        make_job().result().select("order_id", "nb_products"), [(7, 1), (8, 1), (9, 1)]
    )
    expected_late = [
        ("orders", 3, 9, True),
        ("order_items", 3, 9, True),
        ("order_items", 4, 7, False),
    ]
    assert_rows(make_job().late_changes(), expected_late)


def test_order_totals_avoid_join_explosion_on_hot_key(spark, tmp_path):
    make_job = partial(OrderTotalStream, spark, str(tmp_path))
    batch_size = 50_000

    def replicate_change(source: str, change: tuple, first_id: int):
        ids = F.explode(
            F.sequence(F.lit(first_id).cast("bigint"), F.lit(first_id + batch_size - 1))
        )
        return feed_frame(spark, source, change).withColumn("change_id", ids)

    # Joining these orders directly to their items would produce ten billion rows.
    for first_id in (0, batch_size):
        orders = replicate_change("orders", order(0, 5.5, 6.5, 0), first_id)
        process_arrivals(
            make_job(),
            orders,
            replicate_change("order_items", line(0, 6.5, 6.5, 0), first_id),
        )
    totals = make_job().result().groupBy("nb_products", "total_amount").count()
    assert_rows(totals, [(2 * batch_size, 2 * batch_size * PRICE, 2 * batch_size)])


def test_quality_monitor_continues_after_failed_check(spark, tmp_path):
    make_job = partial(QualityMonitor, spark, str(tmp_path))
    process_arrivals(
        make_job(), feed_frame(spark, "order_items", line(1, -500, 1, 7, quantity=0))
    )
    process_arrivals(
        make_job(),
        feed_frame(spark, "order_items", line(2, 2, 2, 7), line(3, 24, 24, 7, None)),
    )
    check_results = (
        make_job().result().filter("kind = 'min' AND column_name = 'quantity'")
    )
    expected = [(DAY, 2, 0.0, "FAIL"), (date(2026, 1, 2), 1, None, "WARN")]
    assert_rows(check_results.drop("kind", "column_name"), expected)


def test_status_update_removes_order_from_previous_status_count(spark, tmp_path):
    make_job = partial(StatusCountStream, spark, str(tmp_path))
    make_orders = partial(feed_frame, spark, "orders")
    process_arrivals(
        make_job(), make_orders(order(1, 1, 1, 7), order(3, 5, 5, 8, op="D"))
    )
    assert_rows(make_job().result(), [(1, "pending", 1, 1.0)])
    process_arrivals(
        make_job(), make_orders(order(4, 6, 6, 7, "shipped", "U"), order(2, 1, 500, 8))
    )
    assert_rows(make_job().result(), [(1, "shipped", 1, 1.0)])


def test_stale_pending_alert_waits_for_allowed_lateness(spark, tmp_path):
    make_job = partial(StalePendingStream, spark, str(tmp_path))
    make_orders = partial(feed_frame, spark, "orders")
    process_arrivals(
        make_job(),
        make_orders(order(1, 0, 0, 7), order(2, 0, 0, 8), order(3, 72, 72, 9)),
    )
    assert make_job().result().isEmpty()
    process_arrivals(
        make_job(),
        make_orders(order(4, 48, 72, 8, "shipped", "U"), order(5, 73, 73, 10)),
    )
    process_arrivals(make_job(), make_orders(order(6, 74, 74, 11)))
    assert_rows(make_job().result(), [(1, 7, 1, timestamp_at_hour(48))])


def test_delayed_file_is_counted_and_late_duplicate_is_dropped(spark, shop, tmp_path):
    make_monitor = partial(QualityMonitor, spark, f"{tmp_path}/monitor")
    make_revenue_job = partial(
        CategoryRevenueStream, spark, f"{tmp_path}/revenue", shop["products"]
    )
    make_alert_job = partial(StalePendingStream, spark, f"{tmp_path}/alerts")
    for hours in ([10, 11], [200], [8, 10]):
        order_items = feed_frame(
            spark, "order_items", *(line(h, h, h, 7, int(h != 8)) for h in hours)
        )
        process_arrivals(make_monitor(), order_items)
        process_arrivals(make_revenue_job(), order_items)
        process_arrivals(
            make_alert_job(),
            feed_frame(spark, "orders", *(order(h, h, h, h) for h in hours)),
        )
    min_check = (
        make_monitor()
        .result()
        .filter(f"day = '{DAY}' AND kind = 'min' AND column_name = 'quantity'")
    )
    assert_rows(min_check.select("n_rows", "observed", "status"), [(3, 0.0, "FAIL")])
    assert_rows(
        make_revenue_job().result().filter(f"day = '{DAY}'"),
        [(DAY, "electronics", 3, 1, 2 * PRICE)],
    )
    assert_rows(make_alert_job().result().select("change_id"), [(8,), (10,), (11,)])


def test_finish_and_resume_do_not_duplicate_alerts(spark, tmp_path, lost_commit):
    make_job = partial(StalePendingStream, spark, str(tmp_path))
    make_orders = partial(feed_frame, spark, "orders")
    process_arrivals(make_job(), make_orders(order(1, 0, 0, 7), order(2, 100, 1, 8)))
    with lost_commit():
        make_job().finish()
    assert make_job().result().isEmpty()
    for _ in range(2):
        make_job().finish()
        assert_rows(make_job().result().select("change_id"), [(1,)])
    process_arrivals(make_job(), make_orders(order(3, 200, 200, 9)))
    assert_rows(make_job().result().select("change_id"), [(1,), (2,)])


def test_scratch_space_does_not_grow_across_micro_batches(
    spark, tmp_path, no_broadcast, monkeypatch
):
    changes = feed_frame(spark, "orders", *(order(n, n, n, n % 5) for n in range(20)))
    changes.write.option("maxRecordsPerFile", 1).parquet(f"{tmp_path}/inbox")
    # Isolate the job in a subdirectory because other applications also write to the shared folder.
    scratch_uri = create_scratch_dir(spark, "watched")
    monkeypatch.setattr("tillhouse.storage.shared_folder", lambda _: scratch_uri)
    scratch_dir = Path(scratch_uri.removeprefix("file:"))
    initial_paths = set(scratch_dir.iterdir())
    job = StatusCountStream(spark, f"{tmp_path}/job")
    reader = spark.readStream.schema(job.schemas[0]).option("maxFilesPerTrigger", 1)
    await_queries(job.start(reader.parquet(f"{tmp_path}/inbox")))
    assert job.version == 19 and set(scratch_dir.iterdir()) == initial_paths
    assert_rows(job.result(), [(1, "pending", 5, 1.0)])
