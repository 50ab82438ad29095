"""Technical indicators computed per instrument.

Offsets and windows count bars in date order, not calendar days, and include the current bar.
The input must have one row per ``ts_code`` and ``trade_date``, so a window partition holds at
most one row per calendar day. All indicators share one shuffle and one sort.
"""

from factorloom.functions.numbers import positive_or_null, relative_change
from factorloom.functions.sql import (
    FRAME_BEFORE_CURRENT_ROW,
    FRAME_TO_CURRENT_ROW,
    over,
)


def series(frame: str = "") -> str:
    """Build the ``OVER`` clause partitioned by instrument and ordered by date."""
    return over(["ts_code"], "trade_date", frame)


def lag_bars(value: str, periods: int = 1) -> str:
    """Return the value ``periods`` bars before the current bar."""
    return f"lag({value}, {periods}) {series()}"


def later(value: str, periods: int = 1) -> str:
    """Return the value ``periods`` bars after the current bar."""
    return f"lead({value}, {periods}) {series()}"


def momentum(periods: int, value: str = "close") -> str:
    """Compute the relative change over the last ``periods`` bars."""
    return relative_change(value, lag_bars(value, periods))


def prev_return() -> str:
    """Compute the current bar's return; NULL if the current or previous close is missing."""
    return momentum(1)


def volume_momentum(periods: int = 7) -> str:
    """Compute the relative change in volume over the last ``periods`` bars."""
    return momentum(periods, "vol")


def daily_return() -> str:
    """Compute the current bar's return, forward-filling missing closes."""
    return relative_change(
        f"last(close, true) {series(FRAME_TO_CURRENT_ROW)}",
        f"last(close, true) {series(FRAME_BEFORE_CURRENT_ROW)}",
    )


def forward_return(periods: int = 1) -> str:
    """Compute the return over the next ``periods`` bars; NULL unless both closes are finite and positive."""
    price = positive_or_null("close")
    return relative_change(later(price, periods), price)


def moving_average(window: int, value: str = "close") -> str:
    """Compute the mean of the last ``window`` bars; NULL if any value is missing."""
    return f"({value} + ({' + '.join(_offsets(value, window))}) / {window})"


def rolling_volatility(returns: str, window: int = 21) -> str:
    """Compute the rolling sample standard deviation of returns, not annualised; NULL if any is missing."""
    offsets = _offsets(returns, window)
    sum_squares = " + ".join(f"pow({offset}, 2)" for offset in offsets)
    return f"sqrt(try_divide({sum_squares} - pow({' + '.join(offsets)}, 2) / {window}, {window - 1}))"


def ma_deviation(average: str) -> str:
    """Compute the close's deviation from a moving average, as a fraction of the average."""
    return f"try_divide(close - {average}, {average})"


def volatility_ratio() -> str:
    """Divide the bar's percent change by its relative trading range; NULL if high equals low."""
    return "try_divide(pct_chg, try_divide(high - low, pre_close))"


def _offsets(value: str, window: int) -> list[str]:
    """Return each of the last ``window`` values minus the current value.

    This keeps the sums small, and exactly zero for a constant series. Lags also cost about half as
    much as a sliding frame, which Spark re-aggregates for every row.
    """
    return ["0D", *(f"({lag_bars(value, lag)} - {value})" for lag in range(1, window))]
