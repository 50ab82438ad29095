"""Backtest returns and risk metrics for the selected funds.

Each fund has its own account, which is either fully invested or in cash and trades at the close
of the date on which the fund is selected or dropped. The backtest therefore reduces to cumulative
window functions per account, with no order loop. ``account`` lists the account key columns: the
fund code and any parameters being compared. All steps share one shuffle by fund.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from factorloom.functions import performance
from factorloom.functions.numbers import positive_or_null
from factorloom.functions.sql import (
    FRAME_ENTIRE_PARTITION,
    FRAME_BEFORE_CURRENT_ROW,
    FRAME_TO_CURRENT_ROW,
    aggregate,
    with_columns,
    double,
    over,
    select_columns,
    stack,
)
from factorloom.operators.calendar import Calendar
from factorloom.operators.panel import (
    find_common_keys,
    unique_value_sql,
    union_batches,
    fill_missing_cases,
)
from factorloom.settings import TradingRule
from factorloom.sources.schemas import KEY_COLUMNS
from factorloom.sources.scratch import materialize

FUND_KEY = ("ts_code",)
RETURN_METRICS = ("total_return", "annualized_return", "max_drawdown")


def align_panels(
    prices: DataFrame, picks: DataFrame, calendar: Calendar | None = None
) -> DataFrame:
    """Build a dense grid of the codes and dates common to both panels.

    ``close`` is NULL unless it is a valid price. The non-key columns of ``picks`` are passed
    through, and are false or NULL where there is no source row. Unlike an inner join, this adds
    rows for each fund's missing dates, generated within the fund's own partition.
    """
    if calendar is None:
        calendar = Calendar.of(find_common_keys(prices, picks, "trade_date"))
    signal_types = {
        name: dtype for name, dtype in picks.dtypes if name not in KEY_COLUMNS
    }
    merged_df = aggregate(
        union_batches(
            select_columns(prices, *KEY_COLUMNS, "close", _priced="true"),
            with_columns(picks, _rated="true"),
        ),
        KEY_COLUMNS,
        close=unique_value_sql("close"),
        **{name: f"max({name})" for name in ("_priced", "_rated", *signal_types)},
    )
    grid_df = _forward_fill_days(calendar.number(merged_df), len(calendar))
    defaults = {
        name: "false" if dtype == "boolean" else "NULL"
        for name, dtype in signal_types.items()
    }
    return select_columns(
        grid_df,
        "ts_code",
        trade_date=calendar.date_at("_day"),
        day_no="_day",
        close=f"IF(_day = day_no, {positive_or_null('close')}, NULL)",
        **{
            name: f"nvl(IF(_day = day_no, {name}, NULL), {defaults[name]})"
            for name in signal_types
        },
    )


def with_positions(grid_df: DataFrame, account: Sequence[str] = FUND_KEY) -> DataFrame:
    """Add ``held``, ``bought``, ``sold`` and the ``price_ratio`` earned by the account.

    The position follows ``picked`` on dates with a close price and is carried forward otherwise.
    """
    running_window = over(account, "trade_date", FRAME_TO_CURRENT_ROW)
    prior_window = over(account, "trade_date", FRAME_BEFORE_CURRENT_ROW)
    last_tradable_signal = "last(IF(close IS NULL, NULL, picked), true)"
    positions_df = with_columns(
        grid_df,
        held=f"nvl({last_tradable_signal} {running_window}, false)",
        _was_held=f"nvl({last_tradable_signal} {prior_window}, false)",
        _last_close=f"last(close, true) {prior_window}",
    )
    return select_columns(
        positions_df,
        *grid_df.columns,
        "held",
        bought="held AND NOT _was_held",
        sold="_was_held AND NOT held",
        price_ratio="IF(_was_held, nvl(close / _last_close, 1D), 1D)",
    )


def with_strategy_returns(
    positions_df: DataFrame, fee: float | str = 0.0001
) -> DataFrame:
    """Add each bar's ``growth`` and ``bar_return``, net of fees. ``fee`` may be a SQL expression."""
    fee = fee if isinstance(fee, str) else double(fee)
    growth_expr = f"price_ratio / IF(bought, 1 + {fee}, 1) * IF(sold, 1 - {fee}, 1)"
    return with_columns(
        positions_df, growth=growth_expr, bar_return=f"{growth_expr} - 1"
    )


def cumulative_product(growth_expr: str, partition_by: Sequence[str]) -> Column:
    """Return the cumulative product of a growth factor in date order."""
    running_window = (
        Window.partitionBy(*partition_by)
        .orderBy("trade_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.product(expr(growth_expr)).over(running_window)


def with_equity_curve(
    returns_df: DataFrame, initial_cash: float = 1e6, account: Sequence[str] = FUND_KEY
) -> DataFrame:
    """Add ``account_value``, ``cum_return`` and the ``drawdown`` from the running peak."""
    return with_columns(
        returns_df.withColumn("_worth", cumulative_product("growth", account)),
        account_value=f"{double(initial_cash)} * _worth",
        cum_return="_worth - 1",
        drawdown=f"try_divide(_worth, max(_worth) {over(account, 'trade_date', FRAME_TO_CURRENT_ROW)}) - 1",
    ).drop("_worth")


def simulate_accounts(
    grid_df: DataFrame,
    rule: TradingRule = TradingRule(),
    account: Sequence[str] = FUND_KEY,
) -> DataFrame:
    """Compute positions, returns and equity curves for a grid with a ``picked`` column."""
    return with_equity_curve(
        with_strategy_returns(with_positions(grid_df, account), rule.fee),
        rule.cash,
        account,
    )


def compute_account_performance(
    equity_df: DataFrame,
    periods_per_year: int = 365,
    account: Sequence[str] = FUND_KEY,
    n_dates: int | None = None,
) -> DataFrame:
    """Compute performance metrics per account. Pass ``n_dates`` if days in cash were filtered out."""
    n_dates_expr = "count(*)" if n_dates is None else f"{max(n_dates, 1)}L"
    return aggregate(
        equity_df,
        account,
        n_dates=n_dates_expr,
        n_dates_held="count_if(held)",
        n_buys="count_if(bought)",
        total_return=performance.total_return(),
        annualized_return=performance.annualized_return(n_dates_expr, periods_per_year),
        max_drawdown=performance.max_drawdown(),
        sharpe_ratio=performance.sharpe_ratio(n_dates_expr, periods_per_year),
    )


def summarize_performance(
    metrics_df: DataFrame, group_by: Sequence[str] = (), decimals: int = 4
) -> DataFrame:
    """Return the rounded mean of each metric across accounts, ignoring NULLs."""
    mean_exprs = {
        name: f"bround(avg({name}), {decimals})"
        for name in (*RETURN_METRICS, "sharpe_ratio")
    }
    return aggregate(
        metrics_df,
        group_by,
        n_funds="count(*)",
        n_buys="nvl(sum(n_buys), 0)",
        **mean_exprs,
    )


class BacktestSummarizer:
    """Compute backtest summaries without generating daily rows for every account.

    An account that is never selected stays in cash, and the number of funds a top-N rule selects
    is bounded by the calendar. Only the selected funds' prices are therefore shuffled and
    simulated; the other accounts are just counted. ``prices`` and ``scores`` define the funds and
    dates and may contain duplicates. ``picks`` has one row per selection, and needs the rank column
    ``place`` to sweep over the number of selected funds.
    """

    def __init__(
        self,
        prices: DataFrame,
        scores: DataFrame,
        picks: DataFrame,
        rule: TradingRule = TradingRule(),
    ) -> None:
        self.rule = rule
        self.funds = find_common_keys(prices, scores, "ts_code")
        self.calendar = Calendar.of(find_common_keys(prices, scores, "trade_date"))
        rank_columns = ["place"] if "place" in picks.columns else []
        picks = materialize(
            select_columns(picks, *KEY_COLUMNS, *rank_columns, picked="true")
        )
        selected_prices_df = prices.join(
            select_columns(picks, "ts_code"), "ts_code", "left_semi"
        )
        self.grid = align_panels(selected_prices_df, picks, self.calendar)

    def performance(self) -> DataFrame:
        """Return performance metrics for every fund, including those never traded."""
        traded_metrics_df = self._measure(
            with_positions(self.grid), self.rule.fee, FUND_KEY
        )
        all_metrics_df = self.funds.join(traded_metrics_df, "ts_code", "left")
        filled_df = all_metrics_df.fillna(
            0, ["n_dates_held", "n_buys", *RETURN_METRICS]
        )
        return with_columns(filled_df, n_dates=f"{len(self.calendar)}L")

    def sweep(self, top_n_values: Sequence[int], fees_bp: Sequence[int]) -> DataFrame:
        """Return mean metrics across all accounts for each top-N value and fee in basis points."""
        param_schema = {"top_n": "int", "fee_bp": "int"}
        top_n_grid_df = stack(
            self.grid,
            [*KEY_COLUMNS, "day_no", "close"],
            ["top_n", "picked"],
            [(n, f"nvl(place <= {n}, false)") for n in top_n_values],
        )
        positions_df = with_positions(top_n_grid_df, [*FUND_KEY, "top_n"])
        with_fees_df = stack(
            positions_df, positions_df.columns, ["fee_bp"], [(fee,) for fee in fees_bp]
        )
        n_funds = self.funds.count()
        summary_df = aggregate(
            self._measure(with_fees_df, "fee_bp / 10000", [*FUND_KEY, *param_schema]),
            list(param_schema),
            n_traded="count_if(n_buys > 0)",
            n_buys="sum(n_buys)",
            **{name: f"sum({name}) / {n_funds}" for name in RETURN_METRICS},
            sharpe_ratio="avg(sharpe_ratio)",
        )
        zero_fill_columns = ["n_traded", "n_buys", *(RETURN_METRICS if n_funds else ())]
        return fill_missing_cases(
            summary_df, product(top_n_values, fees_bp), param_schema, zero_fill_columns
        )

    def trades(self) -> DataFrame:
        """Return one row per buy with its matching sell. Open trades are valued at the last close."""
        active_df = with_positions(self.grid).filter("held OR sold")
        buy_date_expr = f"max(IF(bought, trade_date, NULL)) {over(FUND_KEY, 'trade_date', FRAME_TO_CURRENT_ROW)}"
        trades_df = aggregate(
            with_columns(active_df, buy_date=buy_date_expr),
            [*FUND_KEY, "buy_date"],
            buy_price="max(IF(bought, close, NULL))",
            sell_date="max(IF(sold, trade_date, NULL))",
            sell_price="max(IF(sold, close, NULL))",
            n_dates_held="count_if(held)",
            _last_close="max_by(close, IF(close IS NULL, NULL, trade_date))",
        )
        fee = double(self.rule.fee)
        growth_expr = f"_last_close / buy_price * IF(sell_date IS NULL, 1, 1 - {fee}) / (1 + {fee})"
        return with_columns(trades_df, trade_return=f"{growth_expr} - 1").drop(
            "_last_close"
        )

    def equal_weight_portfolio(self) -> DataFrame:
        """Simulate a single equal-weight portfolio of the held funds, with fees charged on turnover."""
        daily_df = aggregate(
            with_positions(self.grid),
            ["trade_date"],
            n_held="count_if(held)",
            _bought="count_if(bought)",
            _sold="count_if(sold)",
            _kept="count_if(held AND NOT bought)",
            _gain="sum(price_ratio - 1)",
        )
        dates_df = self.calendar.frame().filter(self.funds.exists())
        weight = "nvl(try_divide(1, n_held), 0)"
        prev_weight = "nvl(try_divide(1, _kept + _sold), 0)"
        portfolio_df = select_columns(
            dates_df.join(daily_df, "trade_date", "left").fillna(0),
            "trade_date",
            "n_held",
            gross_return=f"_gain * {prev_weight}",
            turnover=f"_bought * {weight} + _sold * {prev_weight} + _kept * abs({weight} - {prev_weight})",
        )
        growth_expr = f"(1 + gross_return) * (1 - {double(self.rule.fee)} * turnover)"
        returns_df = with_columns(
            portfolio_df, net_return=f"{growth_expr} - 1", growth=growth_expr
        )
        return with_equity_curve(returns_df, self.rule.cash, account=()).drop(
            "growth", "cum_return"
        )

    def _measure(
        self, positions_df: DataFrame, fee: float | str, account: Sequence[str]
    ) -> DataFrame:
        """Compute account metrics, skipping days in cash since they don't change the account value.

        The first day is always kept because it sets the initial peak for the drawdown.
        """
        returns_df = with_strategy_returns(
            positions_df.filter("held OR sold OR day_no = 0"), fee
        )
        equity_df = with_equity_curve(returns_df, self.rule.cash, account)
        return compute_account_performance(
            equity_df, self.rule.periods_per_year, account, len(self.calendar)
        )


def _forward_fill_days(df: DataFrame, n_dates: int) -> DataFrame:
    """Explode each row into one row per ``_day``, up to the day before the fund's next row.

    Rows outside the calendar sort first and are only used to check that a fund is in both panels.
    """
    ordered_window = over(FUND_KEY, "day_no")
    full_window = over(FUND_KEY, "day_no", FRAME_ENTIRE_PARTITION)
    ranges_df = with_columns(
        with_columns(df, day_no="nvl(day_no, -1)"),
        _in_both=f"max(_priced) {full_window} AND max(_rated) {full_window}",
        _from=f"IF(row_number() {ordered_window} = 1, 0, greatest(day_no, 0))",
        _to=f"lead(day_no, 1, {n_dates}) {ordered_window} - 1",
    )
    return with_columns(
        ranges_df.filter("_in_both AND _from <= _to"),
        _day="explode(sequence(_from, _to))",
    )
