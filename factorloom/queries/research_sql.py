"""DuckDB SQL equivalents of the score and factor evaluation queries."""

from itertools import combinations

from factorloom.queries.inputs_sql import (
    FINITE_SCORES,
    FUND_PANEL,
    average_rank_sql,
    correlation,
)
from factorloom.queries.scoring_sql import (
    FACTOR_TABLE,
    FACTOR_TERMS,
    build_labelled_factors_sql,
    build_scores_sql,
    build_factor_terms_sql,
)
from factorloom.queries.trading_sql import (
    build_signals_sql,
    build_backtest_summary_sql,
    build_top_picks_sql,
)
from factorloom.sources.schemas import BAR_FACTORS


def _forward_returns_sql(horizon: int) -> str:
    return f"""
    SELECT ts_code, trade_date, {horizon} AS horizon, later / close - 1 AS r
    FROM (
        SELECT *, lead(close, {horizon}) OVER (PARTITION BY ts_code ORDER BY trade_date) AS later
        FROM ({FUND_PANEL})
    ) WHERE close > 0 AND later > 0"""


SCORE_RANK_IC = f"""
SELECT trade_date, horizon, count(*) AS n_funds, IF(n_funds >= 3, {correlation("x", "y")}, NULL) AS rank_ic
FROM (
    SELECT *, {average_rank_sql("etf_score", "trade_date, horizon")} AS x,
           {average_rank_sql("r", "trade_date, horizon")} AS y
    FROM ({" UNION ALL ".join(map(_forward_returns_sql, (1, 7, 21)))})
    JOIN ({FINITE_SCORES}) USING (ts_code, trade_date)
) GROUP BY trade_date, horizon"""

SCORE_QUINTILE_RETURNS = f"""
SELECT trade_date, quintile, count(*) AS n_funds, avg(r) AS mean_return,
       product(1 + avg(r)) OVER (PARTITION BY quintile ORDER BY trade_date) - 1 AS cum_return
FROM (
    SELECT *, CAST(ceil(5 * {average_rank_sql("etf_score")} / count(*) OVER (PARTITION BY trade_date)) AS INTEGER)
        AS quintile
    FROM ({FINITE_SCORES})
) JOIN ({_forward_returns_sql(1)}) USING (ts_code, trade_date)
GROUP BY trade_date, quintile"""

SIGNAL_THRESHOLD_SWEEP = f"""
WITH outcomes AS (
    SELECT * FROM ({build_signals_sql(FINITE_SCORES)}) LEFT JOIN ({_forward_returns_sql(1)}) USING (ts_code, trade_date)
), limits AS (
    SELECT z_tenths, unnest([5, 6, 8]) AS rank_tenths FROM (SELECT unnest([5, 8, 15, 20]) AS z_tenths)
)
SELECT z_tenths, rank_tenths, count(ts_code) AS n_signals, count(r) AS n_returns, avg(r) AS mean_return,
       avg(CAST(r > 0 AS INTEGER)) AS hit_rate
FROM limits LEFT JOIN outcomes ON robust_z >= z_tenths / 10 AND score_rank >= rank_tenths / 10
GROUP BY z_tenths, rank_tenths"""

SCORE_STABILITY = f"""
WITH scores AS ({FINITE_SCORES}), picks AS (FROM ({build_top_picks_sql("FROM scores")}) WHERE picked), dates AS (
    SELECT trade_date, lag(trade_date) OVER (ORDER BY trade_date) AS prev_date FROM scores GROUP BY trade_date
), pairs AS (
    SELECT d.trade_date, a.etf_score AS today, b.etf_score AS previous
    FROM dates d JOIN scores a ON a.trade_date = d.trade_date
    JOIN scores b ON b.trade_date = d.prev_date AND b.ts_code = a.ts_code
), ranked AS (
    SELECT trade_date, count(*) AS n, IF(n >= 3, {correlation("x", "y")}, NULL) AS rank_corr
    FROM (SELECT *, {average_rank_sql("today")} AS x, {average_rank_sql("previous")} AS y FROM pairs)
    GROUP BY trade_date
)
SELECT d.trade_date, prev_date, coalesce(n, 0) AS n_common, rank_corr,
    (SELECT count(*) FROM picks p WHERE p.trade_date = d.trade_date
        AND ts_code NOT IN (SELECT ts_code FROM picks q WHERE q.trade_date = d.prev_date)) AS n_entered,
    (SELECT count(*) FROM picks p WHERE p.trade_date = d.prev_date
        AND ts_code NOT IN (SELECT ts_code FROM picks q WHERE q.trade_date = d.trade_date)) AS n_left
FROM dates d LEFT JOIN ranked r ON r.trade_date = d.trade_date WHERE prev_date IS NOT NULL"""

LOOKAHEAD_BIAS_REPORT = " UNION ALL ".join(
    f"""
    SELECT {lag} AS ic_lag, strftime(trade_date, '%Y-%m') AS period, count(*) AS n_scored,
           avg(next_return) AS mean_return, count(*) FILTER (place <= 10) AS n_picks,
           avg(next_return) FILTER (place <= 10) AS mean_pick_return
    FROM (
        SELECT *, {average_rank_sql("etf_score", direction="DESC")} AS place
        FROM ({build_scores_sql(FACTOR_TABLE, lag)})
    )
    WHERE etf_score IS NOT NULL AND next_return IS NOT NULL GROUP BY period"""
    for lag in (0, 1)
)

MODEL_BACKTEST = " UNION ALL ".join(
    f"SELECT {lag} AS ic_lag, * FROM ({build_backtest_summary_sql(build_top_picks_sql(build_scores_sql(FACTOR_TABLE, lag)))})"
    for lag in (0, 1)
)

IC_WINDOW_SWEEP = " UNION ALL ".join(f"""
    SELECT factor, {window_size} AS window_rows, count(ts_ic) AS n_ics, count(DISTINCT ts_code) AS n_funds,
           avg(ts_ic) AS mean_ic, stddev_samp(ts_ic) AS sd_ic, avg(abs(ts_ic)) AS mean_abs_ic
    FROM (SELECT unnest({list(BAR_FACTORS)}) AS factor)
    LEFT JOIN (FROM ({build_factor_terms_sql(build_labelled_factors_sql(FACTOR_TABLE), window_size)}) WHERE ts_ic IS NOT NULL) USING (factor)
    GROUP BY factor""" for window_size in (20, 60, 120, 250))

FACTOR_CORRELATIONS = f"""
WITH z AS (FROM ({FACTOR_TERMS}) WHERE z_score IS NOT NULL), pairs AS (
    SELECT a.factor AS factor_a, b.factor AS factor_b, a.z_score AS x, b.z_score AS y
    FROM z a JOIN z b ON a.ts_code = b.ts_code AND a.trade_date = b.trade_date AND a.factor < b.factor
)
SELECT factor_a, factor_b, count(x) AS n_pairs, {correlation("x", "y")} AS correlation
FROM (VALUES {", ".join(map(str, combinations(sorted(BAR_FACTORS), 2)))}) AS cases (factor_a, factor_b)
LEFT JOIN pairs USING (factor_a, factor_b) GROUP BY factor_a, factor_b"""
