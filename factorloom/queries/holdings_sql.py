"""DuckDB reference SQL for the metrics derived from constituent stocks."""

from factorloom.queries.inputs_sql import (
    FINITE_SCORES,
    FUND_PANEL,
    INDEX_FEED,
    INDUSTRY_LINKS,
    LISTED_INDUSTRIES,
    VALID_MAP_ROWS,
    STOCK_PANEL,
    average_rank_sql,
    correlation,
    deduplicate_feed_sql,
    strict_date_sql,
)
from factorloom.queries.loading_sql import STOCK_BARS_UPDATE
from factorloom.queries.scoring_sql import (
    build_factors_sql,
    build_loss_ratios_sql,
    build_scores_sql,
)

LOSS_RATIO_TABLE = f"SELECT etf_code, trade_date, loss_ratio FROM ({build_loss_ratios_sql(STOCK_PANEL)})"

LOSS_RATIO_REFRESH = f"""
WITH added AS ({STOCK_BARS_UPDATE})
SELECT etf_code, trade_date, n_added, old.loss_ratio AS old_loss_ratio, merged.loss_ratio
FROM (SELECT etf_code, trade_date, count(*) AS n_added FROM added GROUP BY etf_code, trade_date)
JOIN ({build_loss_ratios_sql(f"{STOCK_PANEL} UNION ALL FROM added")}) merged USING (etf_code, trade_date)
LEFT JOIN ({LOSS_RATIO_TABLE}) old USING (etf_code, trade_date)"""

_MEMBER_BARS = f"""
SELECT DISTINCT index_code, ts_code, trade_date, pct_chg
FROM ({STOCK_PANEL}) JOIN (
    SELECT DISTINCT index_code, con_code, {strict_date_sql("in_date", "%Y%m%d")} AS joined,
           {strict_date_sql("out_date", "%Y%m%d")} AS departed, coalesce(out_date, '') = '' AS is_open
    FROM member_feed
) ON con_code = ts_code
WHERE trade_date >= joined AND (is_open OR trade_date < departed)"""

POINT_IN_TIME_LOSS_RATIO = build_loss_ratios_sql(_MEMBER_BARS, "index_code")

CONSTITUENT_MOMENTUM_RANKS = f"""
SELECT ts_code, trade_date, etf_code, m AS momentum_21d,
    CASE WHEN min(m) OVER p < max(m) OVER p THEN (m - avg(m) OVER p) / stddev_samp(m) OVER p END AS z_score,
    ({average_rank_sql("m", "etf_code, trade_date")} / count(*) OVER p - 0.5e0) * 2 AS momentum_rank
FROM (
    SELECT *, close / nullif(lag(close, 21) OVER (PARTITION BY ts_code ORDER BY trade_date), 0) - 1 AS m
    FROM ({STOCK_PANEL})
)
WHERE m IS NOT NULL AND etf_code IS NOT NULL WINDOW p AS (PARTITION BY etf_code, trade_date)"""

BOTTOM_UP_FUND_SCORES = f"""
SELECT etf_code, trade_date, count(*) AS n_stocks, count(etf_score) AS n_scored,
       avg(etf_score) AS mean_score, median(etf_score) AS median_score
FROM stock_bars JOIN ({build_scores_sql(build_factors_sql(STOCK_PANEL))}) USING (ts_code, trade_date)
WHERE etf_code IS NOT NULL GROUP BY etf_code, trade_date"""

INDUSTRY_SCORE_BOARD = f"""
SELECT industry_code, etf_code, industry_name, score_date, etf_score, loss_date, loss_ratio,
       IF(etf_score IS NULL, NULL, rank() OVER (ORDER BY etf_score DESC NULLS LAST)) AS place
FROM ({LISTED_INDUSTRIES}) JOIN ({INDUSTRY_LINKS}) ON sw = industry_code
LEFT JOIN (
    SELECT ts_code AS etf_code, trade_date AS score_date, etf_score FROM ({FINITE_SCORES})
    WHERE trade_date <= DATE '2025-06-18' QUALIFY trade_date = max(trade_date) OVER (PARTITION BY ts_code)
) USING (etf_code)
LEFT JOIN (
    SELECT etf_code, trade_date AS loss_date, loss_ratio FROM ({LOSS_RATIO_TABLE})
    WHERE trade_date <= DATE '2025-06-18' QUALIFY trade_date = max(trade_date) OVER (PARTITION BY etf_code)
) USING (etf_code)"""

FUND_INDEX_TRACKING = f"""
SELECT sw, etf_code, count(*) AS n_dates, {correlation("pct_change", "pct_chg")} AS correlation,
       IF(min(pct_change) < max(pct_change), regr_slope(pct_chg, pct_change), NULL) AS beta,
       stddev_samp(pct_chg - pct_change) AS tracking_error
FROM ({INDUSTRY_LINKS}) JOIN ({FUND_PANEL}) f ON f.ts_code = etf_code
JOIN ({deduplicate_feed_sql(INDEX_FEED)}) i ON i.ts_code = sw AND i.trade_date = f.trade_date
WHERE pct_chg IS NOT NULL AND pct_change IS NOT NULL GROUP BY sw, etf_code HAVING count(*) >= 20"""

FUND_OVERLAP_GROUPS = f"""
WITH RECURSIVE lines AS ({VALID_MAP_ROWS}), links AS (
    SELECT DISTINCT a.etf_code AS one, b.etf_code AS other FROM lines a JOIN lines b USING (con_code)
), reach AS (
    FROM links UNION SELECT r.one, l.other FROM reach r JOIN links l ON l.one = r.other
), members AS (SELECT one AS etf_code, min(other) AS group_code FROM reach GROUP BY one)
SELECT etf_code, group_code, n_funds, n_stocks FROM members JOIN (
    SELECT group_code, count(DISTINCT etf_code) AS n_funds, count(DISTINCT con_code) AS n_stocks
    FROM members JOIN lines USING (etf_code) GROUP BY group_code
) USING (group_code)"""
