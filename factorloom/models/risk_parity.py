"""Risk parity: weight each date's selected funds so that they contribute equally to portfolio risk."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from factorloom.functions.sql import with_columns, select_columns
from factorloom.kernels.risk_parity import compute_date_weights
from factorloom.operators.calendar import Calendar
from factorloom.operators.cross_section import filter_top_n
from factorloom.operators.panel import drop_missing
from factorloom.sources.schemas import KEY_COLUMNS
from factorloom.sources.scratch import materialize


def risk_parity_weights(
    scores: DataFrame,
    bars: DataFrame,
    n: int = 10,
    window: int = 60,
    shrinkage: float = 0.1,
) -> DataFrame:
    """Compute the ``weight`` of each of the top ``n`` funds, starting at the ``window``-th trading date.

    Risk is the covariance of the trailing daily returns, with missing returns treated as 0 and
    off-diagonal entries reduced by ``shrinkage``. Funds with constant returns get no weight.
    ``bars`` may contain duplicates. Each date selects fewer than ``2 * n`` funds, so the selection is
    broadcast and each date is solved in one task.
    """
    calendar = Calendar.of(bars)
    top_funds = calendar.number(
        select_columns(filter_top_n(scores, "etf_score", n), *KEY_COLUMNS)
    )
    top_funds = materialize(top_funds.filter(f"day_no >= {window - 1}"))
    top_fund_bars = select_columns(bars, *KEY_COLUMNS, "pct_chg").join(
        broadcast(top_funds), "ts_code", "left_semi"
    )
    daily_returns = (
        calendar.number(drop_missing(top_fund_bars)).drop("trade_date").distinct()
    )
    lookback_days = with_columns(
        with_columns(top_funds, age=f"explode(sequence(0, {window - 1}))"),
        day_no="day_no - age",
    )
    return (
        lookback_days.join(daily_returns, ["ts_code", "day_no"])
        .groupBy("trade_date")
        .applyInArrow(
            lambda table: compute_date_weights(table, window, shrinkage),
            "trade_date date, ts_code string, weight double",
        )
    )
