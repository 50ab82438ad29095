"""DuckDB reference SQL for the data quality queries."""

from factorloom.queries.inputs_sql import (
    FUND_PANEL,
    LISTED_FUNDS,
    SCORE_PANEL,
    STOCK_FEED,
    STOCK_FUNDS,
    STOCK_PANEL,
)
from factorloom.sources.schemas import BAR_NUMERIC_COLUMNS

STOCK_FEED_VALIDATION = f"""
SELECT seq_id, ts_code, trade_date,
       CASE WHEN ts_code IS NULL THEN 'no_code'
            WHEN trade_date IS NULL THEN 'bad_date'
            WHEN ts_code NOT IN (SELECT ts_code FROM ({STOCK_FUNDS})) THEN 'unmapped'
            WHEN seq_id > min(seq_id) OVER (PARTITION BY ts_code, trade_date) THEN 'repeat'
            ELSE 'ok' END AS status,
       {" + ".join(f"CAST({name} IS NULL AS INTEGER)" for name in BAR_NUMERIC_COLUMNS)} AS n_missing
FROM (SELECT DISTINCT * FROM ({STOCK_FEED}))"""

SELF_MAPPED_ROWS = """
SELECT DISTINCT 'stock_bars' AS source_table, ts_code, trade_date FROM stock_bars WHERE etf_code = ts_code"""

FUND_CODE_COVERAGE = f"""
WITH codes AS (
    SELECT etf_code AS ts_code FROM ({LISTED_FUNDS})
    UNION SELECT ts_code FROM fund_bars UNION SELECT ts_code FROM outside_scores
), bars AS ({FUND_PANEL}), scores AS ({SCORE_PANEL}), counted AS (
    SELECT ts_code, ts_code IN ({LISTED_FUNDS}) AS listed,
        (SELECT count(*) FROM bars b WHERE b.ts_code = c.ts_code) AS n_bar_dates,
        (SELECT max(trade_date) FROM bars b WHERE b.ts_code = c.ts_code) AS latest_bar_date,
        (SELECT count(*) FROM scores s WHERE s.ts_code = c.ts_code) AS n_score_dates,
        (SELECT count(*) FROM bars b JOIN scores USING (ts_code, trade_date) WHERE b.ts_code = c.ts_code)
            AS n_common_dates
    FROM codes c
)
SELECT *, n_bar_dates > 0 AND n_score_dates > 0 AS in_both FROM counted"""

MISSING_BAR_NUMBERS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS source_table, '{name}' AS column_name, count(*) AS n_total, count({name}) AS n_valid,
           n_total - n_valid AS n_missing, n_missing / nullif(n_total, 0) AS missing_share
    FROM ({panel})"""
    for table, panel in (("fund_bars", FUND_PANEL), ("stock_bars", STOCK_PANEL))
    for name in BAR_NUMERIC_COLUMNS
)

STOCK_BAR_GAPS = """
WITH steps AS (
    SELECT ts_code, trade_date AS next_date,
           lag(trade_date) OVER (PARTITION BY ts_code ORDER BY trade_date) AS prev_date
    FROM stock_bars
)
SELECT ts_code, min(trade_date) AS first_missing, max(trade_date) AS last_missing, count(*) AS n_missing
FROM steps JOIN (SELECT DISTINCT trade_date FROM stock_bars)
  ON trade_date > prev_date AND trade_date < next_date
GROUP BY ts_code, next_date"""

FUND_PRICE_BREAKS = f"""
WITH bars AS ({FUND_PANEL}), dates AS (SELECT DISTINCT trade_date AS trading_day FROM bars), steps AS (
    SELECT ts_code, trade_date, lag(trade_date) OVER w AS prev_date,
           lag(close) OVER w AS prev_close, pre_close
    FROM bars WINDOW w AS (PARTITION BY ts_code ORDER BY trade_date)
)
SELECT *, pre_close / prev_close AS break_ratio,
       (SELECT count(*) FROM dates WHERE trading_day > prev_date AND trading_day < trade_date) AS n_skipped
FROM steps WHERE pre_close > 0 AND prev_close > 0 AND pre_close <> prev_close"""

ADJUSTED_FUND_BARS = f"""
WITH events AS (FROM ({FUND_PRICE_BREAKS}) WHERE n_skipped = 0)
SELECT ts_code, trade_date, COLUMNS('^(open|high|low|close|pre_close|change)$') * adj_factor,
       pct_chg, vol, amount, adj_factor
FROM (
    SELECT *, coalesce((
        SELECT product(break_ratio) FROM events WHERE ts_code = bars.ts_code AND trade_date > bars.trade_date
    ), 1) AS adj_factor
    FROM ({FUND_PANEL}) bars
)"""
