"""Tests for data quality checks, suites, price bands, profiling and rule suggestions."""

import statistics
from collections import Counter
from decimal import Decimal
from fractions import Fraction

import pytest

from tests.builders import (
    make_deliveries,
    get_physical_plan,
    make_source_df,
    make_text_df,
)
from tests.comparison import assert_rows, collect_rows
from tillhouse.models.enrichment import build_enriched_models
from tillhouse.models.marts import build_marts
from tillhouse.quality import checks, prices, queries
from tillhouse.quality.checks import RowCountBounds
from tillhouse.quality.evaluation import evaluate, summarize_results
from tillhouse.quality.suggestions import suggest_rules
from tillhouse.quality.suites import (
    MART_COLUMNS_SUITE,
    STAGING_SUITE,
    build_intermediate_suite,
    build_mart_suite,
)
from tillhouse.sources.tables import read_extracts

VALUES_WITH_DUPLICATES = ["a", "a", "a", "b", None, None]
COUNTRY_CODES = ["FR", "fr", "XX", "XX", None]

CASES = [
    (checks.required_columns("value"), [], 0, "PASS"),
    (checks.required_columns("Value", "other", "value"), [], 2, "FAIL"),
    (checks.row_count(), [], 0, "FAIL"),
    (checks.row_count("=", 6), VALUES_WITH_DUPLICATES, 6, "PASS"),
    (checks.row_count_within(RowCountBounds(2, 3)), ["a"], 1, "FAIL"),
    (checks.row_count_within(RowCountBounds(2, 3)), ["a"] * 2, 2, "PASS"),
    (checks.row_count_within(RowCountBounds(2, 3)), ["a"] * 3, 3, "PASS"),
    (checks.row_count_within(RowCountBounds(2, 3)), ["a"] * 4, 4, "FAIL"),
    (checks.missing("value"), [None, "", "a"], 1, "FAIL"),
    (checks.missing("value", "<=", 5), [None, "", "a"], 1, "PASS"),
    (checks.missing("other"), ["a"], None, "REJECTED"),
    (checks.duplicate("value"), VALUES_WITH_DUPLICATES, 2, "FAIL"),
    (checks.duplicate("value"), [], 0, "PASS"),
    (checks.unique("value"), VALUES_WITH_DUPLICATES, 1, "FAIL"),
    (checks.unique("value"), [None, None], 0, "PASS"),
    (checks.not_null("value"), VALUES_WITH_DUPLICATES, 2, "FAIL"),
    (checks.invalid("value", ["FR"]), COUNTRY_CODES, 3, "FAIL"),
    (checks.accepted_values("value", ["FR"]), COUNTRY_CODES, 2, "FAIL"),
    (checks.accepted_values("value", ["a", "b"]), VALUES_WITH_DUPLICATES, 0, "PASS"),
    (checks.minimum("value", fail_below=9), ["10", "9", "abc"], 9, "PASS"),
    (checks.minimum("value", fail_below=0), ["abc", None], None, "WARN"),
    (checks.minimum("value", fail_below=0, warn_below=5), ["-1"], -1, "FAIL"),
    (checks.minimum("value", fail_below=0, warn_below=5), ["3"], 3, "WARN"),
]


def count_check_results(spark, suite, tables) -> tuple[int, int, int]:
    summary = (
        summarize_results(evaluate(spark, suite, tables))
        .filter("suite = 'all'")
        .first()
    )
    return summary.passed, summary.failed, summary.warned


def as_staging_tables(sources: dict) -> dict:
    return {f"stg_{source}": df for source, df in sources.items()}


def test_each_check_type_reports_expected_value_and_status(spark):
    suite = checks.suite(
        "cases", {f"case {n}": [case[0]] for n, case in enumerate(CASES)}
    )
    tables = {
        f"case {n}": make_text_df(spark, *case[1]) for n, case in enumerate(CASES)
    }
    results_df = evaluate(spark, suite, tables).select(
        "table_name", "observed", "status"
    )
    assert_rows(results_df, [(f"case {n}", *case[2:]) for n, case in enumerate(CASES)])


def test_batched_checks_match_individual_evaluation(spark):
    df = make_text_df(spark, *VALUES_WITH_DUPLICATES, *COUNTRY_CODES, "3")
    data_checks = [check for check, *_ in CASES if check.kind != "schema"]
    checks_by_table = {f"copy {n}": [check] for n, check in enumerate(data_checks)}
    individual_df = evaluate(
        spark, checks.suite("s", checks_by_table), dict.fromkeys(checks_by_table, df)
    )
    batched_df = evaluate(spark, checks.suite("s", {"t": data_checks}), {"t": df})
    assert_rows(
        batched_df.drop("table_name"), collect_rows(individual_df.drop("table_name"))
    )


def test_checks_share_one_scan_per_table(spark, small_dir):
    plan = get_physical_plan(
        evaluate(
            spark, STAGING_SUITE, as_staging_tables(read_extracts(spark, small_dir))
        )
    )
    assert plan.count("FileScan") == 4


@pytest.mark.parametrize(
    "declare",
    [
        lambda: checks.invalid("country", []),
        lambda: checks.invalid("country", ["FR", None]),
        lambda: checks.row_count("~", 3),
        lambda: checks.required_columns(),
    ],
)
def test_malformed_check_raises_on_declaration(declare):
    with pytest.raises(ValueError):
        declare()


def test_staging_suite_result_counts(spark, shop):
    drifted_sources = shop | {
        "customers": shop["customers"].toDF("id", "region", "created_at", "tier")
    }
    assert count_check_results(spark, STAGING_SUITE, as_staging_tables(shop)) == (
        27,
        0,
        1,
    )
    assert count_check_results(
        spark, STAGING_SUITE, as_staging_tables(drifted_sources)
    ) == (21, 1, 6)
    assert count_check_results(spark, STAGING_SUITE, {}) == (0, 4, 24)


def test_model_suite_result_counts_with_fixed_and_relative_row_count_bounds(
    spark, shop
):
    tables = as_staging_tables(shop) | build_enriched_models(shop) | build_marts(shop)
    fixed_bounds_suite = build_intermediate_suite(
        RowCountBounds(190, 210), RowCountBounds(490, 510)
    )
    assert count_check_results(spark, fixed_bounds_suite, tables) == (13, 6, 1)
    assert count_check_results(spark, build_intermediate_suite(), tables) == (15, 4, 1)
    assert count_check_results(
        spark, build_mart_suite(RowCountBounds(190, 210)), tables
    ) == (13, 5, 1)
    assert count_check_results(spark, MART_COLUMNS_SUITE, tables) == (13, 3, 0)


def expected_trimmed_band(amounts: list[Decimal]) -> tuple:
    """Compute one product's reference price band by iterative three-sigma clipping."""
    retained, passes = list(map(Fraction, amounts)), 0
    while len(retained) > 1:
        mean, variance = statistics.mean(retained), statistics.variance(retained)
        inliers = [
            amount for amount in retained if (amount - mean) ** 2 <= 9 * variance
        ]
        if inliers == retained:
            break
        retained, passes = inliers, passes + 1
    band = map(float, (statistics.mean(retained), min(retained), max(retained)))
    return len(amounts), len(retained), *band, passes


def test_price_bands_include_boundary_values_and_handle_large_prices(spark):
    prices_by_product = {
        1: [10] * 17 + [7, 13],
        2: [10] * 30 + [11, 100, 10_000, -1_000_000],
        3: [5],
        4: [9 * 10**15] * 200 + [8 * 10**15, 1],
        5: [0] * 17 + [-(9 * 10**15), 9 * 10**15],
        6: [0] * 17 + [-(9 * 10**15), Decimal(9 * 10**17 + 1) / 100],
    }
    amounts = {
        product: list(map(Decimal, values))
        for product, values in prices_by_product.items()
    }
    rows = [
        (None, None, product, 1, price)
        for product, values in amounts.items()
        for price in values
    ]
    bands_df = prices.compute_price_bands(make_source_df(spark, "order_items", rows))
    assert (
        expected_trimmed_band(amounts[1])[1] == 19
        and expected_trimmed_band(amounts[2])[-1] == 4
    )
    assert (
        expected_trimmed_band(amounts[5])[1]
        == 19
        > expected_trimmed_band(amounts[6])[1]
    )
    assert_rows(
        bands_df,
        [
            (product, *expected_trimmed_band(values))
            for product, values in amounts.items()
        ],
    )


@pytest.mark.parametrize("data", ["medium_dir", "awkward_dir", "empty_dir"])
def test_approx_profile_is_exact_except_for_distinct_counts(request, spark, data):
    data_dir = request.getfixturevalue(data)
    tables = {
        source: df.toArrow() for source, df in read_extracts(spark, data_dir).items()
    }
    profile = queries.approx_column_profile(spark, data_dir).collect()
    assert len(profile) == 18
    for row in profile:
        values = tables[row.table_name][row.column_name].to_pylist()
        distinct_values = set(values) - {None}
        bounds = (
            (str(min(distinct_values)), str(max(distinct_values)))
            if distinct_values
            else (None, None)
        )
        assert row[2:6] == (len(values), values.count(None), *bounds)
        assert row.approx_distinct == pytest.approx(
            len(distinct_values), rel=0.05, abs=2
        )


@pytest.mark.parametrize("data", ["medium_dir", "awkward_dir", "empty_dir"])
def test_all_hot_keys_are_detected_with_counts_within_tolerance(request, spark, data):
    data_dir = request.getfixturevalue(data)
    tables = read_extracts(spark, data_dir)
    results = queries.approx_hot_keys(spark, data_dir).collect()
    table_by_column = {
        "product_id": "order_items",
        "order_id": "order_items",
        "customer_id": "orders",
    }
    for column, table in table_by_column.items():
        counts = Counter(
            key for (key,) in collect_rows(tables[table].select(column).dropna())
        )
        total = counts.total()
        hot_keys = {row.key_value: row for row in results if row[:2] == (table, column)}
        assert {
            key for key, count in counts.items() if count >= 0.005 * total
        } <= hot_keys.keys()
        for key, row in hot_keys.items():
            assert counts[key] >= 0.004 * total and row.n_values == total
            assert abs(row.approx_count - counts[key]) <= 0.001 * total


def test_suggested_rules_ignore_single_anomalous_delivery(spark):
    valid_lines = [
        "id,size,price",
        *(f"{key},{'SL'[key % 2]},{key + 5}" for key in range(8)),
    ]
    # Synthetic delivery with intentional schema drift and corrupt records.
    anomalous_lines = ["id,size,note", "1,XL,a", "1,XL,b", ",XL,", '"']
    deliveries = make_deliveries(
        spark,
        (1, "hats", *valid_lines),
        (2, "hats", *anomalous_lines),
        (3, "hats", *valid_lines),
    )
    suggested = checks.load_rules(suggest_rules(deliveries))
    rules = {rule.name.removeprefix("stg_hats "): rule for rule in suggested}
    assert rules["schema"].values == ("id", "price", "size")
    assert rules["row_count"].volume == RowCountBounds(6, 10)
    assert (rules["invalid:size"].values, rules["invalid:size"].threshold) == (
        ("L", "S"),
        0,
    )
    assert (rules["missing:id"].threshold, rules["min:price"].warn_below) == (0, 5)
    assert (
        "duplicate:id" in rules and not {"duplicate:size", "invalid:id"} & rules.keys()
    )


def test_suggested_value_sets_are_not_truncated(spark):
    lines = [f"{key},a{key % 21},b{key % 25}" for key in range(525)]
    rules = suggest_rules(
        make_deliveries(spark, (1, "hats", "id,a,b", *lines)), ["invalid"]
    )
    actual = {
        rule.name: (len(rule.values), rule.threshold)
        for rule in checks.load_rules(rules)
    }
    assert actual == {"stg_hats invalid:a": (21, 0), "stg_hats invalid:b": (25, 0)}
