import math

import pytest

from factorloom.functions import indicators
from factorloom.functions.sql import with_columns
from factorloom.operators.factors import (
    get_factor_names,
    build_factor_table,
    factors_with_loss,
    add_next_return,
)
from factorloom.operators.panel import clean_panel
from factorloom.sources.schemas import LOSS_RATIOS, PANEL, STOCK_BARS
from tests.support import assert_tables_equal, column, day, frame


def make_bars(spark, **series):
    rows = [
        dict(zip(series, values, strict=True))
        for values in zip(*series.values(), strict=True)
    ]
    records = [
        {"ts_code": "A", "trade_date": day(n), **row} for n, row in enumerate(rows)
    ]
    return clean_panel(frame(spark, STOCK_BARS, records))


def test_factor_warm_up_periods_and_values(spark):
    closes = [100.0 + n for n in range(22)]
    bars = make_bars(spark, close=closes, vol=[10 * close for close in closes])
    rows = build_factor_table(bars).orderBy("trade_date").collect()
    expected = {
        "prev_return": (2, 0.00833333),
        "deviation_5d": (5, 0.01680672),
        "momentum_7d": (8, 0.06140351),
        "volume_momentum_7d": (8, 0.06140351),
        "bias_10d": (10, 0.03862661),
        "momentum_21d": (22, 0.21),
        "volatility_21d": (22, 0.00051623),
    }
    for name, (first_valid_row, last_value) in expected.items():
        assert [row[name] is not None for row in rows] == [
            n >= first_valid_row for n in range(1, 23)
        ], name
        assert rows[-1][name] == pytest.approx(last_value, abs=1e-8), name


def test_volatility_ratio_is_null_for_any_zero_divisor(spark):
    bars = make_bars(
        spark,
        pct_chg=[2.0] * 3,
        high=[103.0] * 3,
        low=[99.0, 103.0, 99.0],
        pre_close=[100.0, 100.0, 0.0],
    )
    assert column(build_factor_table(bars), "volatility_ratio") == [50, None, None]


def test_only_daily_return_forward_fills_missing_close(spark):
    bars = make_bars(spark, close=[10.0, math.nan, 12.0])
    returns = with_columns(
        bars, plain=indicators.prev_return(), filled=indicators.daily_return()
    )
    assert column(returns, "plain") == [None, None, None]
    assert column(returns, "filled") == [None, 0, pytest.approx(0.2)]


def test_overflow_is_stored_as_null(spark):
    assert column(
        build_factor_table(make_bars(spark, close=[1e-300, 1e300])), "prev_return"
    ) == [None, None]


def test_factors_have_no_lookahead_bias(market):
    bars = clean_panel(market.read("fund_bars"))
    date_filter = "trade_date < DATE '2025-04-01'"
    assert_tables_equal(
        build_factor_table(bars.filter(date_filter)),
        build_factor_table(bars).filter(date_filter),
        tolerance=0,
    )


def test_error_lists_missing_columns(spark):
    with pytest.raises(ValueError, match="pre_close, vol"):
        build_factor_table(make_bars(spark, close=[1.0]).drop("vol", "pre_close"))


def test_label_is_derived_when_absent_and_excluded_from_factors(spark):
    factors = frame(
        spark,
        {**PANEL, "prev_return": "double"},
        [("A", day(0), 0.1), ("A", day(1), 0.2)],
    )
    assert column(add_next_return(factors), "next_return") == [0.2, None]
    labeled_df = with_columns(factors, next_return="7D")
    assert column(add_next_return(labeled_df), "next_return") == [7, 7]
    assert get_factor_names(labeled_df) == ["prev_return"]


def test_loss_ratio_joins_on_exact_date(spark):
    factors = frame(spark, PANEL, [("A", day(0)), ("A", day(1))])
    loss_ratios = frame(
        spark, LOSS_RATIOS, [("A", day(0), 4, 1, 0.25), ("A", day(2), 1, 1, 1.0)]
    )
    assert column(factors_with_loss(factors, loss_ratios), "loss_ratio") == [0.25, None]
