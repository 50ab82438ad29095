import datetime as dt
import math
from statistics import NormalDist

import pytest

from factorloom.functions import dates, numbers
from factorloom.functions.codes import is_valid_code
from factorloom.functions.sql import day, with_columns, double, quoted, text
from factorloom.functions.statistics import normal_quantile
from tests.support import column, frame, settings

JULY_24 = dt.date(2025, 7, 24)


def evaluate_expression(spark, expression: str, data_type: str, values: list) -> list:
    df = frame(spark, {"n": "int", "x": data_type}, enumerate(values))
    return column(with_columns(df, y=expression), "y", order="n")


def test_date_parsers_accept_only_supported_formats(spark):
    date_strings = ["20250724", "2025-07-24", "2025-07-24 23:59:59"]
    assert (
        evaluate_expression(spark, dates.parse_trade_date("x"), "string", date_strings)
        == [JULY_24] * 3
    )
    assert evaluate_expression(
        spark, dates.parse_plain_date("x"), "string", date_strings
    ) == [JULY_24, JULY_24, None]
    assert evaluate_expression(
        spark, dates.parse_compact_date("x"), "string", date_strings
    ) == [JULY_24, None, None]


def test_malformed_dates_parse_to_null(spark):
    # Synthetic malformed dates.
    invalid_dates = [
        None,
        "",
        "junk",
        "250724",
        "202507",
        "20250230",
        "00000000",
        "00000101",
        "2025-13-05",
        "2025-7-24",
        " 20250724",
        "20250724 ",
        "20250724\n",
        "2025-07-24T00:00:00",
        "2025-07-24 24:00:00",
        "２０２５０７２４",
    ]
    assert evaluate_expression(
        spark, dates.parse_trade_date("x"), "string", invalid_dates
    ) == [None] * len(invalid_dates)


def test_parse_trade_date_accepts_date_int_and_timestamp_columns(spark):
    noon = dt.datetime(2025, 7, 24, 12, tzinfo=dt.UTC)
    for data_type, value in (("date", JULY_24), ("int", 20250724), ("timestamp", noon)):
        assert evaluate_expression(
            spark, dates.parse_trade_date("x"), data_type, [value]
        ) == [JULY_24]


def test_formatting_and_shifting_dates(spark):
    leap_day = [dt.date(2024, 2, 29)]
    assert evaluate_expression(
        spark, dates.format_trade_date("x"), "date", [*leap_day, None]
    ) == ["20240229", None]
    assert evaluate_expression(spark, dates.format_month("x"), "date", leap_day) == [
        "2024-02"
    ]
    assert evaluate_expression(
        spark, dates.shift_date("x", years=-3), "date", leap_day
    ) == [dt.date(2021, 2, 28)]
    assert evaluate_expression(
        spark, dates.shift_date("x", days=1), "date", leap_day
    ) == [dt.date(2024, 3, 1)]


def test_utc_expressions_ignore_session_time_zone(spark):
    before_midnight = dt.datetime(2025, 7, 24, 23, 50, tzinfo=dt.UTC)
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        assert evaluate_expression(
            spark, dates.utc_date("x"), "timestamp", [before_midnight]
        ) == [JULY_24]
        hour = evaluate_expression(
            spark,
            f"unix_seconds({dates.utc_hour('x')})",
            "timestamp",
            [before_midnight],
        )
    assert hour == [before_midnight.replace(minute=0).timestamp()]


def test_numeric_expressions_handle_null_and_non_finite_values(spark):
    values = [-1.0, 0.0, 2.0, None, math.nan, math.inf, -math.inf]
    assert (
        evaluate_expression(spark, numbers.finite_or_null("x"), "double", values)
        == [-1, 0, 2] + [None] * 4
    )
    assert (
        evaluate_expression(spark, numbers.positive_or_null("x"), "double", values)
        == [None, None, 2] + [None] * 4
    )
    assert (
        evaluate_expression(spark, numbers.is_loss("x"), "double", values)
        == [True] + [False] * 6
    )
    assert evaluate_expression(
        spark, numbers.relative_change("3", "x"), "double", values[:4]
    ) == [-4, None, 0.5, None]
    assert evaluate_expression(
        spark, numbers.clip("x", "-0.5D", "1D"), "double", values[:4]
    ) == [-0.5, 0, 1, None]


def test_is_valid_code_rejects_null_and_placeholders(spark):
    actual = evaluate_expression(
        spark, is_valid_code("x"), "string", [None, "", "nan", "NaN", " ", "A"]
    )
    assert actual == [False, False, False, True, True, True]


def test_sql_literals_and_quoted_identifiers_round_trip(spark):
    name = "it's a `name` \\ 名"
    row = (
        spark.range(1)
        .selectExpr(f"{text(name)} AS {quoted(name)}", double(0.1 + 0.2), day(JULY_24))
        .first()
    )
    assert row[name] == name
    assert row[1:] == (0.1 + 0.2, JULY_24)


def test_normal_quantile_matches_inverse_cdf_in_center_and_tails(spark):
    probabilities = [1e-300, 1e-12, 1e-6, 0.01, 0.074, 0.076, 0.5, 0.7, 0.93, 1 - 1e-13]
    expected = [NormalDist().inv_cdf(p) for p in probabilities]
    assert evaluate_expression(
        spark, normal_quantile("x"), "double", probabilities
    ) == pytest.approx(expected, rel=1e-14)
