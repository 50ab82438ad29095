"""Aggregate performance metrics over one account's equity curve.

``n_dates`` is the length of the full curve. Zero-return rows may be omitted from the input,
except for the first row.
"""

from factorloom.functions.sql import double


def total_return() -> str:
    """Return the account's cumulative return as of the last date."""
    return "max_by(cum_return, trade_date)"


def annualized_return(n_dates: str, periods_per_year: int = 365) -> str:
    """Annualise the total return, assuming ``periods_per_year`` dates per year."""
    return f"pow(1 + {total_return()}, {double(periods_per_year)} / {n_dates}) - 1"


def max_drawdown() -> str:
    """Return the largest peak-to-trough decline, as zero or a negative number."""
    return "min(drawdown)"


def sharpe_ratio(n_dates: str, periods_per_year: int = 365) -> str:
    """Compute the annualised ratio of mean return to sample standard deviation; NULL for constant returns."""
    n_omitted = f"({n_dates} - count(*))"
    sum_squares = f"count(*) * (var_pop(bar_return) + pow(avg(bar_return), 2) * {n_omitted} / {n_dates})"
    stddev = f"sqrt(try_divide({sum_squares}, {n_dates} - 1))"
    has_variance = (
        f"min(bar_return) < max(bar_return) OR {n_omitted} > 0 AND max(bar_return) != 0"
    )
    ratio = f"try_divide(sum(bar_return) / {n_dates}, {stddev})"
    return f"IF({has_variance}, {ratio} * sqrt({periods_per_year}), NULL)"
