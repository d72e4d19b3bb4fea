"""Tests for dashboard formatting of names, numbers and timestamps."""

import math
from datetime import UTC, datetime

from pyspark.sql import functions as F

from quotewell.functions.text import (
    capitalized,
    format_timestamp,
    format_fixed_point,
    money,
    signed_percent,
    tone,
    resolve_time_zone,
)
from tests.builders import make_df


def apply_formatter(spark, values, formatter, data_type="double"):
    df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(formatter(F.col("value"))).collect()]


def test_fixed_point_rounds_exact_binary_value(spark):
    cases = {
        1.005: "1.00",
        0.125: "0.13",
        -0.125: "-0.13",
        0.005: "0.01",
        -0.001: "-0.00",
        -0.0: "0.00",
        999.999: "1000.00",
        1e23: "99999999999999991611392.00",
        math.nan: None,
        -math.inf: None,
        None: None,
    }
    assert apply_formatter(
        spark, cases, lambda value: format_fixed_point(value, 2)
    ) == list(cases.values())


def test_money_formats_shortest_representation_with_two_to_four_decimals(spark):
    cases = {
        1234567.891: "1,234,567.891",
        1234.5: "1,234.50",
        100.0: "100.00",
        0.00015: "0.0002",
        1e-8: "0.00",
        -1e-8: "-0.00",
        -1000.00005: "-1,000.0001",
        math.inf: None,
    }
    assert apply_formatter(spark, cases, money) == list(cases.values())


def test_percent_change_has_sign_and_tone_unless_zero_or_null(spark):
    changes = [1.234, -1.234, 0.0, -0.0, 0.001, None]
    assert apply_formatter(spark, changes, signed_percent) == [
        "+1.23%",
        "-1.23%",
        "0.00%",
        "0.00%",
        "+0.00%",
        "N/A",
    ]
    assert apply_formatter(spark, changes, tone) == [
        "positive",
        "negative",
        "neutral",
        "neutral",
        "positive",
        "neutral",
    ]


def test_capitalizes_only_first_character(spark):
    cases = {
        "wrapped-abc x": "Wrapped-abc x",
        "aBC": "ABC",
        "": "",
        "ßeta": "SSeta",
        "\U00010428x": "\U00010428x",
    }
    assert apply_formatter(spark, cases, capitalized, "string") == list(cases.values())


def test_format_timestamp_uses_viewer_time_zone_with_utc_fallback(spark):
    timestamp = F.lit(datetime(2025, 7, 1, 12, 5, 59, 999_999, tzinfo=UTC))
    known = {
        "Asia/Kathmandu": "17:50",
        "Europe/Berlin": "14:05",
        "EST": "07:05",
        "ROC": "20:05",
    }
    unknown = [
        "europe/berlin",
        "+02:00",
        "PST",
        "Mars/Olympus",
        "Factory",
        "UCT,UTC",
        "",
        None,
    ]
    formatted = apply_formatter(
        spark,
        [*known, *unknown],
        lambda zone: format_timestamp(
            timestamp, "HH:mm", resolve_time_zone(spark, zone)
        ),
        "string",
    )
    assert formatted == [*known.values(), *["12:05"] * len(unknown)]


def test_format_timestamp_handles_dst_gap_in_session_time_zone(spark):
    dst_gap_ts = datetime(2025, 3, 9, 2, 30, tzinfo=UTC)
    assert apply_formatter(
        spark,
        [dst_gap_ts],
        lambda ts: format_timestamp(ts, "dd.MM.yyyy HH:mm"),
        "timestamp",
    ) == ["09.03.2025 02:30"]
