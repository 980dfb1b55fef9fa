"""Shared fixtures: a Spark session, data directories and a tiny shop dataset with known results."""

import os
from contextlib import contextmanager
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tests.awkward_shop import generate_edge_case_tables, write_tables
from tests.builders import make_source_df
from tillhouse.session import build_session
from tillhouse.sources.warehouse import temporary_warehouse
from tillhouse.storage import CommitLog


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # The tests run thousands of tiny plans, so the optimizing JIT compiler only adds overhead.
    java_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    os.environ.setdefault("JAVA_TOOL_OPTIONS", java_options)
    os.environ.setdefault("SPARK_DRIVER_MEMORY", "6g")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def settings(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def no_broadcast(settings):
    """Disable automatic broadcast joins to simulate tables that are too large to broadcast."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def lost_commit(monkeypatch):
    """Simulate a job failure just before or just after a batch is recorded in the commit log."""
    original_append = CommitLog.append

    @contextmanager
    def fail_on_commit(after_writing: bool = False):
        def failing_append(commit_log: CommitLog, record: dict) -> None:
            if after_writing:
                original_append(commit_log, record)
            raise OSError("stopped on purpose")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(CommitLog, "append", failing_append)
            yield

    return fail_on_commit


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark):
    with temporary_warehouse(spark) as temp_warehouse:
        yield temp_warehouse


@pytest.fixture
def shop(spark) -> dict:
    """Return a tiny shop dataset as DataFrames keyed by source.

    Order 1 has the same product twice, 2 is cancelled, 3 has a negative price, 4 has no items and
    5 has an unknown customer. Item 7 references an unknown product and item 8 an unknown order.
    """
    rows_by_source = {
        "customers": [
            (1, "FR", date(2023, 1, 1), "retail"),
            (2, "DE", date(2023, 1, 2), "vip"),
            (3, "US", date(2023, 1, 3), "enterprise"),
        ],
        "products": [
            (1, "Radio", "electronics", Decimal("50.00")),
            (2, "Scarf", "clothing", Decimal("10.00")),
            (3, "Racket", "sports", Decimal("20.00")),
            (4, "Vase", "home", Decimal("5.00")),
        ],
        "orders": [
            (1, 1, 1, date(2024, 1, 1), "shipped"),
            (2, 1, 2, date(2024, 1, 2), "cancelled"),
            (3, 2, 1, date(2024, 1, 2), "pending"),
            (4, 2, 3, date(2024, 1, 3), "shipped"),
            (5, 9, 1, date(2024, 1, 4), "shipped"),
        ],
        "order_items": [
            (1, 1, 1, 2, Decimal("100.00")),
            (2, 1, 1, 1, Decimal("50.50")),
            (3, 1, 2, 3, Decimal("10.00")),
            (4, 2, 3, 1, Decimal("40.25")),
            (5, 3, 4, 2, Decimal("-99.99")),
            (6, 5, 2, 1, Decimal("20.00")),
            (7, 5, 99, 1, Decimal("15.00")),
            (8, 77, 3, 2, Decimal("12.50")),
        ],
    }
    return {
        source: make_source_df(spark, source, rows)
        for source, rows in rows_by_source.items()
    }
