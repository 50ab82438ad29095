"""DuckDB SQL equivalents of the signal, fund selection and backtest queries."""

from factorloom.queries.inputs_sql import (
    FINITE_SCORES,
    FUND_PANEL,
    SCORE_PANEL,
    average_rank_sql,
)

_FUND_WINDOW = "PARTITION BY ts_code ORDER BY trade_date"
_PRECEDING_ROWS_WINDOW = (
    f"{_FUND_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)
_METRIC_COLUMNS = ("total_return", "annualized_return", "max_drawdown", "sharpe_ratio")


def build_clipped_scores_sql(scores_sql: str) -> str:
    """Build SQL that adds ``c``, the score clipped to its date's 1% and 99% quantiles."""
    return f"""
    SELECT ts_code, trade_date, etf_score,
           CASE WHEN etf_score < q[1] THEN q[1] WHEN etf_score > q[2] THEN q[2] ELSE etf_score END AS c
    FROM (
        SELECT *, quantile_cont(etf_score, [0.01, 0.99]) OVER (PARTITION BY trade_date) AS q
        FROM ({scores_sql})
    )"""


def build_signals_sql(scores_sql: str) -> str:
    """Build SQL that computes the signal table from a cleaned score panel."""
    return f"""
    SELECT ts_code, trade_date, etf_score, IF(complete, z, NULL) AS robust_z, score_rank,
           IF(complete AND z >= 0.8e0 AND score_rank >= 0.8e0, 1, 0) AS signal,
           z AS robust_z_skip, IF(z >= 0.8e0 AND score_rank >= 0.8e0, 1, 0) AS signal_skip
    FROM (
        SELECT *, (c - m) / nullif(1.4826e0 * median(abs(c - m)) OVER d, 0) AS z,
               count(c) OVER d = count(*) OVER d AS complete,
               ({average_rank_sql("c")} / count(c) OVER d - 0.5e0) * 2 AS score_rank
        FROM (SELECT *, median(c) OVER (PARTITION BY trade_date) AS m FROM ({build_clipped_scores_sql(scores_sql)}))
        WINDOW d AS (PARTITION BY trade_date)
    )"""


def build_top_picks_sql(
    scores_sql: str, score_column: str = "etf_score", n: int = 10
) -> str:
    """Build SQL that flags each score row as ``picked`` if it ranks in the top ``n`` for its date."""
    rank_expr = average_rank_sql(score_column, direction="DESC")
    return (
        f"SELECT ts_code, trade_date, {rank_expr} <= {n} AS picked FROM ({scores_sql})"
    )


def build_equity_curves_sql(picks_sql: str, fee: float = 0.0001) -> str:
    """Build SQL that computes each account's daily equity curve for the given picks."""
    return f"""
    WITH prices AS ({FUND_PANEL}), picks AS ({picks_sql}), grid AS (
        SELECT ts_code, unnest((
            SELECT list(trade_date)
            FROM (SELECT trade_date FROM prices INTERSECT SELECT trade_date FROM picks)
        )) AS trade_date
        FROM (SELECT ts_code FROM prices INTERSECT SELECT ts_code FROM picks)
    ), cells AS (
        SELECT ts_code, trade_date, IF(close > 0, close, NULL) AS close, coalesce(picked, false) AS picked
        FROM grid LEFT JOIN prices USING (ts_code, trade_date) LEFT JOIN picks USING (ts_code, trade_date)
    ), states AS (
        SELECT *, last_value(close IGNORE NULLS) OVER ({_PRECEDING_ROWS_WINDOW}) AS last_close,
            coalesce(last_value(IF(close IS NULL, NULL, picked) IGNORE NULLS) OVER ({_FUND_WINDOW}), false) AS held
        FROM cells
    ), steps AS (
        SELECT *, IF(was_held AND close IS NOT NULL, close / last_close, 1) AS price_ratio,
            price_ratio / IF(held > was_held, 1 + {fee:e}, 1) * IF(held < was_held, 1 - {fee:e}, 1) AS g
        FROM (SELECT *, lag(held, 1, false) OVER ({_FUND_WINDOW}) AS was_held FROM states)
    )
    SELECT *, g - 1 AS bar_return, 1e6 * product(g) OVER ({_FUND_WINDOW}) AS account_value,
           product(g) OVER ({_FUND_WINDOW}) - 1 AS cum_return
    FROM steps"""


def build_account_metrics_sql(curves_sql: str) -> str:
    """Build SQL that computes performance metrics for each account."""
    return f"""
    SELECT ts_code, count(*) AS n_dates, count(*) FILTER (held) AS n_dates_held,
        count(*) FILTER (held > was_held) AS n_buys, product(g) - 1 AS total_return,
        pow(product(g), 365 / count(*)) - 1 AS annualized_return,
        min(account_value / peak - 1) AS max_drawdown,
        CASE WHEN min(g) < max(g) THEN avg(bar_return) / stddev_samp(bar_return) * sqrt(365) END
            AS sharpe_ratio
    FROM (SELECT *, max(account_value) OVER ({_FUND_WINDOW}) AS peak FROM ({curves_sql})) GROUP BY ts_code"""


def build_backtest_summary_sql(picks_sql: str) -> str:
    """Build SQL that computes rounded mean metrics across all accounts for the given picks."""
    mean_exprs = ", ".join(
        f"round_even(avg({name}), 4) AS {name}" for name in _METRIC_COLUMNS
    )
    return f"""
    SELECT count(*) AS n_funds, CAST(coalesce(sum(n_buys), 0) AS BIGINT) AS n_buys, {mean_exprs}
    FROM ({build_account_metrics_sql(build_equity_curves_sql(picks_sql))})"""


_EQUITY_CURVES = build_equity_curves_sql(build_top_picks_sql(SCORE_PANEL))

SIGNAL_TABLE = f"SELECT * EXCLUDE (robust_z_skip, signal_skip) FROM ({build_signals_sql(SCORE_PANEL)})"

CLIPPED_SCORES = f"""
SELECT ts_code, trade_date, etf_score, c AS clipped FROM ({build_clipped_scores_sql(SCORE_PANEL)}) WHERE c <> etf_score"""

LONG_SHORT_SIGNALS = f"""
SELECT ts_code, trade_date, robust_z, score_rank, IF(robust_z > 0, 1, -1) AS signal
FROM ({build_signals_sql(FINITE_SCORES)})
WHERE robust_z >= 0.8e0 AND score_rank >= 0.8e0 OR robust_z <= -0.8e0 AND score_rank <= -0.8e0"""

TOP10_SELECTION = f"""
SELECT ts_code, trade_date, {average_rank_sql("etf_score", direction="DESC")} AS score_place,
       {average_rank_sql("c", direction="DESC")} AS rank_place,
       coalesce(score_place <= 10, false) AS by_score, coalesce(rank_place <= 10, false) AS by_rank
FROM ({build_clipped_scores_sql(SCORE_PANEL)})"""

BACKTEST_REPORT = f"""
SELECT 'score_rank' AS pick_rule, * FROM ({build_backtest_summary_sql(build_top_picks_sql(build_clipped_scores_sql(SCORE_PANEL), "c"))})
UNION ALL SELECT 'etf_score', * FROM ({build_backtest_summary_sql(build_top_picks_sql(SCORE_PANEL))})"""

FUND_EQUITY_CURVES = f"""
SELECT ts_code, trade_date, close, picked, held, bar_return, account_value, cum_return FROM ({_EQUITY_CURVES})"""

FUND_PERFORMANCE = f"SELECT * EXCLUDE (n_dates_held) FROM ({build_account_metrics_sql(_EQUITY_CURVES)})"

SIGNAL_BACKTEST = f"""
SELECT * EXCLUDE (n_dates)
FROM ({build_account_metrics_sql(build_equity_curves_sql(f"SELECT ts_code, trade_date, signal = 1 AS picked FROM ({SIGNAL_TABLE})"))})"""

TRADE_ROUND_TRIPS = f"""
WITH trades AS (
    SELECT *, lead(trade_date) OVER w AS sell_date, lead(close) OVER w AS sell_price,
           lead(row_no, 1, n_rows + 1) OVER w - row_no AS n_dates_held
    FROM (
        SELECT *, row_number() OVER ({_FUND_WINDOW}) AS row_no, count(*) OVER fund AS n_rows,
               arg_max(close, trade_date) OVER fund AS final_close
        FROM ({_EQUITY_CURVES}) WINDOW fund AS (PARTITION BY ts_code)
    )
    WHERE held <> was_held WINDOW w AS ({_FUND_WINDOW})
)
SELECT ts_code, trade_date AS buy_date, close AS buy_price, sell_date, sell_price, n_dates_held,
       coalesce(sell_price * 0.9999e0, final_close) / close / 1.0001e0 - 1 AS trade_return
FROM trades WHERE held"""

EQUAL_WEIGHT_PORTFOLIO = f"""
WITH weights AS (
    SELECT *, lag(weight, 1, 0) OVER ({_FUND_WINDOW}) AS old_weight
    FROM (
        SELECT *, IF(held, 1 / count(*) FILTER (held) OVER (PARTITION BY trade_date), 0) AS weight
        FROM ({_EQUITY_CURVES})
    )
), daily AS (
    SELECT trade_date, count(*) FILTER (held) AS n_held, sum(old_weight * (price_ratio - 1)) AS gross_return,
           sum(abs(weight - old_weight)) AS turnover,
           (1 + gross_return) * (1 - 1e-4 * turnover) - 1 AS net_return
    FROM weights GROUP BY trade_date
)
SELECT *, account_value / max(account_value) OVER (ORDER BY trade_date) - 1 AS drawdown
FROM (SELECT *, 1e6 * product(1 + net_return) OVER (ORDER BY trade_date) AS account_value FROM daily)"""

BACKTEST_PARAMETER_SWEEP = " UNION ALL ".join(
    f"""
    SELECT {n} AS top_n, {fee_bp} AS fee_bp, count(*) FILTER (n_buys > 0) AS n_traded,
           CAST(coalesce(sum(n_buys), 0) AS BIGINT) AS n_buys,
           {", ".join(f"avg({name}) AS {name}" for name in _METRIC_COLUMNS)}
    FROM ({build_account_metrics_sql(build_equity_curves_sql(build_top_picks_sql(SCORE_PANEL, n=n), fee_bp / 10_000))})"""
    for n in (5, 10, 20, 50)
    for fee_bp in (0, 1, 10)
)
