import math
import random

import pytest
from pyspark.errors import SparkRuntimeException

from factorloom.operators.backtest import (
    BacktestSummarizer,
    compute_account_performance,
    align_panels,
    summarize_performance,
    simulate_accounts,
)
from factorloom.settings import TradingRule
from factorloom.sources.schemas import PANEL
from tests.support import assert_tables_equal, column, day, frame, collect_sorted_rows

PRICES_SCHEMA = {**PANEL, "close": "double"}
PICKS_SCHEMA = {**PANEL, "picked": "boolean"}
HIGH_FEE_CONFIG = TradingRule(cash=500.0, fee=0.01)


def run_single_fund_backtest(spark, closes, pick_flags):
    prices = frame(
        spark, PRICES_SCHEMA, [("A", day(n), close) for n, close in enumerate(closes)]
    )
    picks = frame(
        spark,
        PICKS_SCHEMA,
        [("A", day(n), bool(flag)) for n, flag in enumerate(pick_flags)],
    )
    return simulate_accounts(align_panels(prices, picks))


def test_backtest_matches_worked_example(spark):
    equity_curve = run_single_fund_backtest(
        spark, [10, 11, 12, 9, 10, 12], [0, 1, 1, 0, 1, 1]
    )
    expected_values = [
        1e6,
        999900.0100,
        1090800.0109,
        818018.1982,
        817936.4045,
        981523.6854,
    ]
    assert column(equity_curve, "account_value") == pytest.approx(
        expected_values, abs=1e-4
    )
    performance = compute_account_performance(equity_curve)
    expected_metrics = (-0.01847631, -0.67841358, -0.25014999, 0.87023621)
    assert performance.first()[1:] == pytest.approx(
        (6, 4, 2, *expected_metrics), abs=1e-8
    )
    assert tuple(summarize_performance(performance).first()) == (
        1,
        2,
        -0.0185,
        -0.6784,
        -0.2501,
        0.8702,
    )


def test_missing_or_invalid_price_leaves_account_unchanged(spark):
    equity_curve = run_single_fund_backtest(
        spark, [10, None, 0, math.inf, 11], [1, 0, 0, 0, 1]
    )
    assert column(equity_curve, "cum_return") == pytest.approx(
        [1 / 1.0001 - 1] * 4 + [1.1 / 1.0001 - 1]
    )
    assert collect_sorted_rows(
        compute_account_performance(equity_curve),
        "n_dates_held",
        "n_buys",
        "max_drawdown",
    ) == [(5, 1, 0)]


def test_align_panels_cross_joins_common_codes_and_dates(spark):
    prices = frame(
        spark,
        PRICES_SCHEMA,
        [
            ("A", day(1), 1.0),
            ("A", day(1), 1.0),
            ("B", day(0), 2.0),
            ("C", day(2), 3.0),
        ],
    )
    picks = frame(
        spark,
        PICKS_SCHEMA,
        [("A", day(2), True), ("B", day(3), True), ("D", day(1), True)],
    )
    assert collect_sorted_rows(align_panels(prices, picks).drop("day_no")) == [
        ("A", day(1), 1.0, False),
        ("A", day(2), None, True),
        ("B", day(1), None, False),
        ("B", day(2), None, False),
    ]


def test_conflicting_prices_for_same_key_raise(spark):
    prices = frame(spark, PRICES_SCHEMA, [("A", day(0), 1.0), ("A", day(0), 2.0)])
    with pytest.raises(
        SparkRuntimeException, match="two different values of close for A 2024-01-01"
    ):
        align_panels(
            prices, frame(spark, PICKS_SCHEMA, [("A", day(0), True)])
        ).collect()


@pytest.fixture(scope="module")
def cells():
    """Return random (code, date, close, picked) records. Fund 0 is never picked and fund 5 is always picked."""
    rng = random.Random(11)
    return [
        (
            f"F{fund}",
            day(n),
            rng.choice([None, *(rng.uniform(8, 12) for _ in range(5))]),
            rng.random() < fund / 5,
        )
        for fund in range(6)
        for n in range(30)
    ]


@pytest.fixture(scope="module")
def panels(spark, cells):
    combined_df = frame(spark, {**PRICES_SCHEMA, **PICKS_SCHEMA}, cells)
    return combined_df.drop("picked").dropna(), combined_df.drop("close")


def test_equity_curves_match_iterative_simulation(cells, panels):
    expected = []
    for _, date, close, picked in cells:
        if date == day(0):
            cash = HIGH_FEE_CONFIG.cash
            shares = 0.0
            price = 0.0
        price = close or price
        if close and picked and not shares:
            cash, shares = 0.0, cash / (price * (1 + HIGH_FEE_CONFIG.fee))
        elif close and shares and not picked:
            cash = shares * price * (1 - HIGH_FEE_CONFIG.fee)
            shares = 0.0
        expected.append(cash + shares * price)
    equity_curves = simulate_accounts(align_panels(*panels), HIGH_FEE_CONFIG)
    assert [
        row[2] for row in collect_sorted_rows(equity_curves, *PANEL, "account_value")
    ] == pytest.approx(expected, rel=1e-12)


def test_summarizer_metrics_match_full_simulation(panels):
    prices, picks = panels
    backtest = BacktestSummarizer(
        prices, picks, picks.filter("picked"), HIGH_FEE_CONFIG
    )
    expected_metrics = compute_account_performance(
        simulate_accounts(align_panels(prices, picks), HIGH_FEE_CONFIG)
    ).toArrow()
    assert_tables_equal(backtest.performance(), expected_metrics)

    trades = collect_sorted_rows(backtest.trades(), "ts_code", "trade_return")
    for account in expected_metrics.to_pylist():
        compounded = math.prod(
            1 + trade_return
            for code, trade_return in trades
            if code == account["ts_code"]
        )
        assert compounded == pytest.approx(1 + account["total_return"])


def test_portfolio_without_picks_stays_in_cash(panels):
    prices, picks = panels
    portfolio = BacktestSummarizer(
        prices, picks, picks.limit(0)
    ).equal_weight_portfolio()
    assert collect_sorted_rows(portfolio) == [
        (day(n), 0, 0, 0, 0, 1e6, 0) for n in range(30)
    ]
