"""Build the factor table: momentum, deviation and volatility factors from daily bars."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from factorloom.functions import indicators
from factorloom.functions.numbers import finite_or_null
from factorloom.functions.sql import with_columns, select_columns
from factorloom.operators.panel import join_panels, require_columns
from factorloom.sources.schemas import BAR_FACTORS, KEY_COLUMNS

LABEL_COLUMN = "next_return"
BAR_COLUMNS = (*KEY_COLUMNS, "high", "low", "close", "pre_close", "pct_chg", "vol")

# Maximum lookback of any factor, counted in bars with a non-NULL close.
LOOKBACK_BARS = 21


def build_factor_table(bars_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the key columns, the ``keep`` columns and the eight bar factors from a clean panel of bars."""
    require_columns(bars_df, BAR_COLUMNS)
    indicators_df = select_columns(
        bars_df,
        *KEY_COLUMNS,
        *keep,
        "close",
        volatility_ratio=indicators.volatility_ratio(),
        prev_return=indicators.prev_return(),
        momentum_7d=indicators.momentum(7),
        volume_momentum_7d=indicators.volume_momentum(7),
        momentum_21d=indicators.momentum(21),
        _average_5d=indicators.moving_average(5),
        _average_10d=indicators.moving_average(10),
        _return=indicators.daily_return(),
    )
    factors_df = with_columns(
        indicators_df,
        deviation_5d=indicators.ma_deviation("_average_5d"),
        bias_10d=indicators.ma_deviation("_average_10d"),
        volatility_21d=indicators.rolling_volatility("_return", 21),
    )
    return select_columns(
        factors_df,
        *KEY_COLUMNS,
        *keep,
        **{name: finite_or_null(name) for name in BAR_FACTORS},
    )


def get_factor_names(factors_df: DataFrame) -> list[str]:
    """Return all columns except the keys and the label, so new factors need no code change."""
    return [
        name for name in factors_df.columns if name not in (*KEY_COLUMNS, LABEL_COLUMN)
    ]


def add_next_return(factors_df: DataFrame) -> DataFrame:
    """Add the label column (the next row's ``prev_return``) unless it already exists."""
    if LABEL_COLUMN in factors_df.columns:
        return factors_df
    return with_columns(factors_df, **{LABEL_COLUMN: indicators.later("prev_return")})


def add_factors(factors_df: DataFrame, extra_factors_df: DataFrame) -> DataFrame:
    """Left join the factors of another panel, dropping its label column and unmatched rows."""
    return join_panels(factors_df, extra_factors_df.drop(LABEL_COLUMN), "left")


def factors_with_loss(factors_df: DataFrame, loss_ratios_df: DataFrame) -> DataFrame:
    """Add the ``loss_ratio`` factor: the fraction of each fund's constituents that declined on that date."""
    return add_factors(
        factors_df,
        select_columns(loss_ratios_df, "trade_date", "loss_ratio", ts_code="etf_code"),
    )
