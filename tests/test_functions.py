"""Tests for parsing CSV fields, numbers and dates, and for UTC date handling."""

import csv
import itertools
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.builders import make_text_df
from tests.comparison import collect_rows
from tillhouse.functions.csv_text import header_names, split_fields
from tillhouse.functions.draws import row_hash
from tillhouse.functions.text import parse_date, parse_integer, parse_number
from tillhouse.functions.times import add_duration, to_utc_date
from tillhouse.session import create_local_df


def parse_texts(spark, parser, texts) -> dict:
    return dict(
        make_text_df(spark, *texts).select("value", parser(F.col("value"))).collect()
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_number_enforces_format_and_rounds_half_away_from_zero(
    spark, settings, ansi
):
    settings({"spark.sql.ansi.enabled": ansi})
    valid_cases = {
        "3.0": "3.00",
        " +007 ": "7.00",
        "-0.005": "-0.01",
        "0." + "4" * 60: "0.44",
    }
    invalid_inputs = [
        "12,50",
        "1e3",
        "NaN",
        "1d",
        ".5",
        "3.",
        "1234567890",
        "1\n",
        "\t1",
        "",
        "٣",
        None,
    ]
    expected = {
        text: Decimal(value) for text, value in valid_cases.items()
    } | dict.fromkeys(invalid_inputs)
    assert (
        parse_texts(spark, lambda text: parse_number(text, "decimal(18,2)"), expected)
        == expected
    )


def test_parse_integer_accepts_only_digits(spark):
    expected = {"007": 7, "9" * 18: int("9" * 18)} | dict.fromkeys(
        ["7.0", "-7", " 7", "1" * 19]
    )
    assert parse_texts(spark, parse_integer, expected) == expected


def test_parse_date_accepts_only_valid_dates(spark):
    leap_day = date(2024, 2, 29)
    invalid_inputs = [
        "2025-02-29",
        "2024-2-29",
        "29/02/2024",
        "2024-02-29 00:00:01",
        "0000-01-01",
        "2024",
    ]
    expected = {
        "2024-02-29": leap_day,
        "2024-02-29 00:00:00": leap_day,
    } | dict.fromkeys(invalid_inputs)
    assert parse_texts(spark, parse_date, expected) == expected


def split_csv_strict(line: str) -> list[str] | None:
    """Return the line's CSV fields, or None if no valid quoting of them reproduces the line."""
    fields = next(csv.reader([line]))
    quoting_variants = (
        ['"' + field.replace('"', '""') + '"']
        + ([] if set(field) & set('",') else [field])
        for field in fields
    )
    return (
        fields if line in map(",".join, itertools.product(*quoting_variants)) else None
    )


def test_split_fields_matches_strict_csv_reader_on_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(1, 7)
        for chars in itertools.product('a,"\\', repeat=length)
    ]
    assert parse_texts(spark, split_fields, lines) == {
        line: split_csv_strict(line) for line in lines
    }


def test_split_fields_handles_very_long_lines(spark):
    many_quotes_line = '"' + 'a""' * 100_000 + '"'
    many_fields_line = ",".join(['"a"'] * 50_000)
    expected = {
        many_quotes_line: ['a"' * 100_000],
        many_fields_line: ["a"] * 50_000,
        many_quotes_line + "x": None,
    }
    assert parse_texts(spark, split_fields, expected) == expected


def test_header_names_are_trimmed_and_lowercased(spark):
    expected = {
        '\ufeff" Order_ID ",Unit Price ': ["order_id", "unit price"],
        'a,"b': None,
    }
    assert parse_texts(spark, header_names, expected) == expected


def test_utc_dates_and_durations_ignore_session_time_zone(spark, settings):
    settings({"spark.sql.session.timeZone": "America/New_York"})
    before_dst_start = datetime(2026, 3, 8, 1, tzinfo=UTC)
    timestamp_df = create_local_df(spark, [(before_dst_start,)], "at timestamp")
    result_df = timestamp_df.select(
        to_utc_date("at"), F.unix_seconds(add_duration("at", timedelta(hours=48)))
    )
    assert collect_rows(result_df) == [
        (date(2026, 3, 8), before_dst_start.timestamp() + 48 * 3600)
    ]


def test_row_hash_distinguishes_null_positions(spark):
    df = create_local_df(spark, [("a", None), (None, "a")], "x string, y string")
    assert df.select(row_hash(0, ["x", "y"])).distinct().count() == 2
