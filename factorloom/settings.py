"""Strategy parameters and their default values."""

from dataclasses import dataclass


@dataclass(frozen=True)
class IcRule:
    """Parameters for computing a factor's information coefficient (IC).

    The IC is the rolling correlation between the factor and the next bar's return over the fund's
    last ``window`` rows, at least ``min_pairs`` of which must have both values. With ``lag=0`` the
    window includes the current row's forward return, which introduces look-ahead bias. Use ``lag=1``
    for any evaluation that must be tradable.
    """

    window: int = 60
    min_pairs: int = 20
    lag: int = 0

    def __post_init__(self) -> None:
        if not 2 <= self.min_pairs <= self.window:
            raise ValueError("min_pairs must lie between 2 and the window length")
        if self.lag < 0:
            raise ValueError("lag must not be negative")


@dataclass(frozen=True)
class SignalRule:
    """Quantiles for winsorizing each date's scores, and the z-score and rank thresholds for a signal."""

    lower_quantile: float = 0.01
    upper_quantile: float = 0.99
    min_z: float = 0.8
    min_rank: float = 0.8

    def __post_init__(self) -> None:
        if not 0 <= self.lower_quantile <= self.upper_quantile <= 1:
            raise ValueError("clip quantiles must be ordered and lie between 0 and 1")


@dataclass(frozen=True)
class TradingRule:
    """Backtest parameters: picks per date, initial cash per account, fee rate per trade and periods per year."""

    picks: int = 10
    cash: float = 1_000_000.0
    fee: float = 0.0001
    periods_per_year: int = 365

    def __post_init__(self) -> None:
        if self.picks < 1 or self.cash <= 0 or self.periods_per_year < 1:
            raise ValueError("picks, cash and periods_per_year must be positive")
        if not 0 <= self.fee < 1:
            raise ValueError("fee must be a fraction from 0 up to 1")
