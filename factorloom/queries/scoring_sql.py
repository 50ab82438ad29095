"""DuckDB SQL equivalents of the factor, information coefficient and score queries."""

from factorloom.queries.inputs_sql import FUND_PANEL, STOCK_PANEL, finite_columns_sql
from factorloom.queries.loading_sql import FUND_BARS_UPDATE
from factorloom.queries.trading_sql import build_signals_sql
from factorloom.sources.schemas import BAR_FACTORS

_FUND_WINDOW = "PARTITION BY ts_code ORDER BY trade_date"
_CUSTOM_FACTOR_COLUMNS = (
    "premium_rate",
    "share_flow",
    "news_tone",
    "bid_spread",
    "fee_rate",
)


def build_factors_sql(bars_sql: str) -> str:
    """Build SQL that computes the factor table from a cleaned panel of bars."""
    return f"""
    SELECT ts_code, trade_date,
        pct_chg / nullif((high - low) / nullif(pre_close, 0), 0) AS volatility_ratio,
        (close - mean5) / nullif(mean5, 0) AS deviation_5d,
        close / nullif(lag(close) OVER w, 0) - 1 AS prev_return,
        close / nullif(lag(close, 7) OVER w, 0) - 1 AS momentum_7d,
        vol / nullif(lag(vol, 7) OVER w, 0) - 1 AS volume_momentum_7d,
        close / nullif(lag(close, 21) OVER w, 0) - 1 AS momentum_21d,
        CASE WHEN count(r) OVER w21 = 21 THEN stddev_samp(r) OVER w21 END AS volatility_21d,
        (close - mean10) / nullif(mean10, 0) AS bias_10d
    FROM (
        SELECT *, filled / nullif(lag(filled) OVER ({_FUND_WINDOW}), 0) - 1 AS r
        FROM (
            SELECT *, last_value(close IGNORE NULLS) OVER ({_FUND_WINDOW}) AS filled,
                CASE WHEN count(close) OVER w5 = 5 THEN avg(close) OVER w5 END AS mean5,
                CASE WHEN count(close) OVER w10 = 10 THEN avg(close) OVER w10 END AS mean10
            FROM ({bars_sql})
            WINDOW w5 AS ({_FUND_WINDOW} ROWS 4 PRECEDING), w10 AS ({_FUND_WINDOW} ROWS 9 PRECEDING)
        )
    )
    WINDOW w AS ({_FUND_WINDOW}), w21 AS ({_FUND_WINDOW} ROWS 20 PRECEDING)"""


def build_labelled_factors_sql(factors_sql: str) -> str:
    """Build SQL that adds the ``next_return`` label to a factor table."""
    return f"SELECT *, lead(prev_return) OVER ({_FUND_WINDOW}) AS next_return FROM ({factors_sql})"


def build_factor_terms_sql(labelled_factors_sql: str, window_size: int = 60) -> str:
    """Build SQL for one row per fund, date and factor, with its value ``x``, ``z_score``, ``n_pairs`` and ``ts_ic``."""
    return f"""
    SELECT ts_code, trade_date, factor, x, next_return, count(px) OVER w AS n_pairs,
        CASE WHEN min(x) OVER d < max(x) OVER d THEN (x - avg(x) OVER d) / stddev_samp(x) OVER d END
            AS z_score,
        CASE WHEN count(px) OVER w >= 20 AND min(px) OVER w < max(px) OVER w
              AND min(py) OVER w < max(py) OVER w THEN corr(px, py) OVER w END AS ts_ic
    FROM (
        SELECT *, IF(next_return IS NULL, NULL, x) AS px, IF(x IS NULL, NULL, next_return) AS py
        FROM ({labelled_factors_sql}) UNPIVOT INCLUDE NULLS
            (x FOR factor IN (COLUMNS(* EXCLUDE (ts_code, trade_date, next_return))))
    )
    WINDOW w AS (PARTITION BY ts_code, factor ORDER BY trade_date ROWS {window_size - 1} PRECEDING),
           d AS (PARTITION BY trade_date, factor)"""


def build_scores_sql(factors_sql: str, lag: int = 0) -> str:
    """Build SQL that computes ``n_terms``, ``etf_score`` and ``next_return`` for each row of a factor table."""
    return f"""
    SELECT ts_code, trade_date, CAST(count(term) AS INTEGER) AS n_terms,
           sum(term ORDER BY factor) AS etf_score, max(next_return) AS next_return
    FROM (
        SELECT *, z_score * lag(ts_ic, {lag}) OVER (PARTITION BY ts_code, factor ORDER BY trade_date) AS term
        FROM ({build_factor_terms_sql(build_labelled_factors_sql(factors_sql))})
    ) GROUP BY ts_code, trade_date"""


def build_loss_ratios_sql(bars_sql: str, group_col: str = "etf_code") -> str:
    """Build SQL for the daily loss ratio per group. Expects stock bars with non-finite values already nulled."""
    return f"""
    SELECT {group_col}, trade_date, count(*) AS n_stocks, count(*) FILTER (pct_chg < 0) AS n_losses,
           n_losses / n_stocks AS loss_ratio
    FROM ({bars_sql}) WHERE {group_col} IS NOT NULL GROUP BY {group_col}, trade_date"""


FACTOR_TABLE = build_factors_sql(FUND_PANEL)
FACTOR_TERMS = build_factor_terms_sql(build_labelled_factors_sql(FACTOR_TABLE))

FUND_TREND_INDICATORS = f"""
SELECT ts_code, trade_date, close, filled / nullif(lag(filled) OVER w, 0) - 1 AS daily_return,
       CASE WHEN count(close) OVER w5 = 5 THEN avg(close) OVER w5 END AS average_5d,
       CASE WHEN count(close) OVER w10 = 10 THEN avg(close) OVER w10 END AS average_10d,
       lead(close) OVER w / nullif(close, 0) - 1 AS next_return
FROM (SELECT *, last_value(close IGNORE NULLS) OVER ({_FUND_WINDOW}) AS filled FROM ({FUND_PANEL}))
WINDOW w AS ({_FUND_WINDOW}), w5 AS ({_FUND_WINDOW} ROWS 4 PRECEDING), w10 AS ({_FUND_WINDOW} ROWS 9 PRECEDING)"""

FACTORS_WITH_LOSS_RATIO = f"""
SELECT f.*, loss_ratio FROM ({FACTOR_TABLE}) f
LEFT JOIN ({build_loss_ratios_sql(STOCK_PANEL)}) l ON l.etf_code = f.ts_code AND l.trade_date = f.trade_date"""

IC_TABLE = f"SELECT ts_code, trade_date, factor, ts_ic FROM ({FACTOR_TERMS}) WHERE ts_ic IS NOT NULL"

_IC_COLUMNS = ", ".join(
    f"max(ts_ic) FILTER (factor = '{name}') AS {name}_ic" for name in BAR_FACTORS
)

IC_MATRIX = f"SELECT ts_code, trade_date, {_IC_COLUMNS} FROM ({FACTOR_TERMS}) GROUP BY ts_code, trade_date"

SCORE_TABLE = (
    f"SELECT ts_code, trade_date, etf_score FROM ({build_scores_sql(FACTOR_TABLE)})"
)

BARS_TO_SIGNALS = build_signals_sql(SCORE_TABLE)

NIGHTLY_SCORE_REFRESH = f"""
WITH all_bars AS (
    SELECT *, false AS is_new FROM ({FUND_PANEL}) UNION ALL SELECT *, true FROM ({FUND_BARS_UPDATE})
)
SELECT ts_code, trade_date, etf_score, is_new
FROM ({build_scores_sql(build_factors_sql("FROM all_bars"))}) JOIN all_bars USING (ts_code, trade_date)"""

NIGHTLY_SIGNAL_REFRESH = f"""
WITH refreshed AS MATERIALIZED ({NIGHTLY_SCORE_REFRESH})
SELECT signals.*, is_new FROM ({build_signals_sql("FROM refreshed")}) signals JOIN refreshed USING (ts_code, trade_date)"""

CUSTOM_PANEL = f"""
SELECT DISTINCT ts_code, trade_date, {finite_columns_sql([*_CUSTOM_FACTOR_COLUMNS, "next_return"])} FROM custom_factors"""

CUSTOM_FACTOR_IC = f"""
SELECT ts_code, trade_date, factor, n_pairs, ts_ic FROM ({build_factor_terms_sql(CUSTOM_PANEL)}) WHERE ts_ic IS NOT NULL"""

_EXTENDED_FACTORS = f"""
SELECT * EXCLUDE (next_return)
FROM ({FACTORS_WITH_LOSS_RATIO}) LEFT JOIN ({CUSTOM_PANEL}) USING (ts_code, trade_date)"""

EXTENDED_FACTOR_SCORES = (
    f"SELECT * EXCLUDE (next_return) FROM ({build_scores_sql(_EXTENDED_FACTORS)})"
)

LAGGED_IC_SCORES = (
    f"SELECT * EXCLUDE (next_return) FROM ({build_scores_sql(FACTOR_TABLE, lag=1)})"
)

SCORE_ATTRIBUTION = f"""
SELECT ts_code, trade_date, factor, z_score, ts_ic, z_score * ts_ic AS contribution
FROM ({FACTOR_TERMS}) WHERE x IS NOT NULL"""
