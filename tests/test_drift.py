"""Tests for value drift, column rename detection and backtesting of suggested rules."""

from pyspark.sql import functions as F

from tests.builders import make_deliveries
from tests.comparison import assert_rows
from tillhouse.quality import queries
from tillhouse.quality.backtest import backtest_rules
from tillhouse.quality.drift import (
    get_proposed_renames,
    suggest_mapping,
    compute_value_drift,
)
from tillhouse.quality.suggestions import suggest_rules


def test_drift_at_threshold_passes_and_numbers_are_not_rounded(spark):
    tiny_price = f"0.{'0' * 40}1"
    baseline_rows = [
        f"{i},{'S' if i < 5 else 'L'},{'-0.0' if i < 8 else '-10'}" for i in range(10)
    ]
    prices = [tiny_price] * 3 + ["-9.5"] * 2 + ["0"] * 5
    current_rows = [
        f"{i},{'S' if i < 4 else 'L'},{price}" for i, price in enumerate(prices)
    ]
    deliveries = make_deliveries(
        spark,
        (1, "hats", "id,size,price", *baseline_rows),
        (2, "hats", "id,price", "1,x"),
        (3, "hats", "id,size,price", *current_rows),
    )
    assert_rows(
        compute_value_drift(deliveries, {"hats": ["size"]}, {"hats": ["price"]}),
        [
            (3, "hats", "size", 1, 10, 10, 0.1, "PASS"),
            (3, "hats", "price", 1, 10, 10, 0.3, "WARN"),
        ],
    )


def test_detects_and_remaps_renamed_and_swapped_columns(spark):
    rows = ["1,FR,2024-01-01,vip", "2,DE,2024-01-02,retail"]
    deliveries = make_deliveries(
        spark,
        (1, "customers", "customer_id,country,signup_date,segment", *rows),
        (
            2,
            "customers",
            "id,segment,signup_date,country,rank",
            f"{rows[0]},1",
            "3,DE,,retail,9",
        ),
    )
    mapping_df = suggest_mapping(deliveries)
    assert_rows(
        mapping_df.drop("delivery_no", "source_name", "previous_no"),
        [
            ("id", "customer_id", 0.5, "renamed"),
            ("rank", None, None, "unmatched"),
            ("segment", "country", 1.0, "renamed"),
            ("country", "segment", 1.0, "renamed"),
            ("signup_date", "signup_date", 0.5, "same"),
        ],
    )
    remapped_df = deliveries.remapped_source(
        "customers", get_proposed_renames(mapping_df, 2, "customers")
    )
    expected = [
        (2, "1", "FR", "2024-01-01", "vip", True),
        (2, "3", "DE", None, "retail", True),
    ]
    assert_rows(remapped_df.filter("delivery_no = 2"), expected)


def test_backtest_reports_status_per_rule_name_and_delivery(spark):
    baseline_lines = [
        "delivery_no,size",
        *(f"{key},{'SL'[key % 2]}" for key in range(8)),
    ]
    files = [(delivery_no, "hats", *baseline_lines) for delivery_no in (1, 2, 3)]
    files += [
        (4, "hats", *baseline_lines[:3], "9,XL", "10,"),
        (5, "hats", "size", "S"),
        (6, "caps", "id"),
    ]
    deliveries = make_deliveries(spark, *files)
    rules_df = suggest_rules(deliveries, queries.SUGGESTED_KINDS).filter(
        "table_name = 'stg_hats'"
    )
    renamed_rules_df = rules_df.replace(
        "stg_hats invalid:size", "known sizes", "rule_name"
    )
    results_by_rule = backtest_rules(deliveries, renamed_rules_df).groupBy(
        "rule_name", "value_list", "low", "high"
    )
    history = F.sort_array(
        F.collect_list(F.struct("delivery_no", "observed", "status"))
    )
    status_initials = F.array_join(
        F.transform(history["status"], lambda status: status.substr(1, 1)), ""
    )
    assert_rows(
        results_by_rule.agg(status_initials, history[3].observed),
        [
            ("stg_hats schema", '["delivery_no","size"]', None, 0, "PPPPFF", 0),
            ("stg_hats row_count", None, 0, 10, "PPPPWW", 4),
            ("stg_hats missing:delivery_no", None, None, 0, "PPPPWW", 0),
            ("stg_hats missing:size", None, None, 0, "PPPFWW", 1),
            ("known sizes", '["L","S"]', None, 0, "PPPFWW", 1),
        ],
    )


def test_empty_input_returns_no_rows(spark, empty_dir):
    for query in (queries.suggest_column_mapping, queries.delivery_rule_backtest):
        assert query(spark, empty_dir).collect() == []
