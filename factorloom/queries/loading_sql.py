"""DuckDB SQL equivalents of the load queries."""

from factorloom.queries.inputs_sql import (
    FUND_FEED,
    FUND_PANEL,
    INDEX_FEED,
    LANDED_AT,
    LISTED_FUNDS,
    LISTED_INDUSTRIES,
    STOCK_FEED,
    STOCK_FUNDS,
    STOCK_PANEL,
    deduplicate_feed_sql,
)
from factorloom.sources.schemas import BAR_NUMERIC_COLUMNS

IS_LISTED_INDEX = f"ts_code IN (SELECT industry_code FROM ({LISTED_INDUSTRIES}))"
IS_LISTED_FUND = f"ts_code IN ({LISTED_FUNDS})"
_IN_LOOKBACK_WINDOW = "trade_date BETWEEN DATE '2022-06-27' AND DATE '2025-06-27'"
_STOCK_WATERMARKS = (
    "SELECT ts_code, max(trade_date) AS latest_date FROM stock_bars GROUP BY ts_code"
)

INDEX_BARS_FULL_LOAD = deduplicate_feed_sql(
    INDEX_FEED, f"{IS_LISTED_INDEX} AND {_IN_LOOKBACK_WINDOW}"
)

FUND_BARS_FULL_LOAD = deduplicate_feed_sql(
    FUND_FEED, f"{IS_LISTED_FUND} AND {_IN_LOOKBACK_WINDOW}"
)

INDEX_BARS_UPDATE = f"""
WITH first_night AS (
    SELECT * FROM ({deduplicate_feed_sql(INDEX_FEED, f"{LANDED_AT} < TIMESTAMP '2025-06-19'")})
    WHERE {IS_LISTED_INDEX} AND trade_date BETWEEN DATE '2022-06-18' AND DATE '2025-06-18'
)
SELECT * FROM first_night
UNION ALL
SELECT * FROM ({deduplicate_feed_sql(INDEX_FEED, f"{LANDED_AT} < TIMESTAMP '2025-06-28'")})
WHERE {IS_LISTED_INDEX} AND trade_date <= DATE '2025-06-27'
  AND trade_date >= (SELECT coalesce(max(trade_date) + 1, DATE '2022-06-27') FROM first_night)"""

FUND_BARS_UPDATE = f"""
SELECT * FROM ({deduplicate_feed_sql(FUND_FEED, IS_LISTED_FUND)})
WHERE trade_date <= DATE '2025-06-27'
  AND trade_date >= (SELECT coalesce(max(trade_date) + 1, DATE '2022-06-27') FROM ({FUND_PANEL}))"""

MAPPED_STOCK_BARS = f"SELECT * FROM ({deduplicate_feed_sql(STOCK_FEED)}) JOIN ({STOCK_FUNDS}) USING (ts_code)"

STOCK_BARS_UPDATE = f"""
SELECT * EXCLUDE (latest_date) FROM ({MAPPED_STOCK_BARS}) LEFT JOIN ({_STOCK_WATERMARKS}) USING (ts_code)
WHERE trade_date BETWEEN coalesce(latest_date + 1, DATE '2024-06-27') AND DATE '2025-06-27'"""

UNSTORED_STOCK_BARS = f"SELECT * FROM ({MAPPED_STOCK_BARS}) ANTI JOIN stock_bars USING (ts_code, trade_date)"

STOCK_BARS_BACKFILL = f"""
SELECT * EXCLUDE (latest_date) FROM ({UNSTORED_STOCK_BARS}) JOIN ({_STOCK_WATERMARKS}) USING (ts_code)
WHERE trade_date < latest_date"""

STOCK_CORRECTIONS_MERGE = f"""
SELECT f.ts_code, f.trade_date, IF(s.ts_code IS NULL, 'insert', 'update') AS action,
       f.* EXCLUDE (ts_code, trade_date), IF(s.ts_code IS NULL, m.etf_code, s.etf_code) AS etf_code
FROM ({deduplicate_feed_sql(STOCK_FEED, order="seq_id DESC")}) f
LEFT JOIN ({STOCK_PANEL}) s ON s.ts_code = f.ts_code AND s.trade_date = f.trade_date
LEFT JOIN ({STOCK_FUNDS}) m ON m.ts_code = f.ts_code
WHERE IF(s.ts_code IS NULL, m.etf_code IS NOT NULL,
         {" OR ".join(f"f.{name} IS DISTINCT FROM s.{name}" for name in BAR_NUMERIC_COLUMNS)})"""

PENDING_RANGES = f"""
WITH starts AS (
    SELECT 'stock' AS kind, ts_code, latest_date, coalesce(latest_date + 1, DATE '2024-06-27') AS first_day
    FROM ({STOCK_FUNDS}) LEFT JOIN ({_STOCK_WATERMARKS}) USING (ts_code)
    UNION ALL
    SELECT 'fund', etf_code, latest_date, coalesce(latest_date + 1, DATE '2022-06-27')
    FROM (SELECT *, (SELECT max(trade_date) FROM ({FUND_PANEL})) AS latest_date FROM ({LISTED_FUNDS}))
)
SELECT kind, ts_code, latest_date, strftime(first_day, '%Y%m%d') AS start_date, '20250627' AS end_date
FROM starts WHERE first_day <= DATE '2025-06-27'"""

UNIFIED_FEED_BARS = f"""
SELECT kind, seq_id, ts_code, trade_date, name, {", ".join(BAR_NUMERIC_COLUMNS)}
FROM (
    SELECT 'index' AS kind, *, pct_change AS pct_chg FROM ({INDEX_FEED})
    UNION ALL BY NAME SELECT 'fund' AS kind, * FROM ({FUND_FEED})
    UNION ALL BY NAME SELECT 'stock' AS kind, * FROM ({STOCK_FEED})
)"""
