"""DuckDB SQL equivalents of the streaming queries' final results."""

from factorloom.queries.inputs_sql import (
    FUND_FEED,
    FUND_PANEL,
    INDEX_FEED,
    LANDED_AT,
    STOCK_FEED,
    deduplicate_feed_sql,
)
from factorloom.queries.loading_sql import (
    IS_LISTED_INDEX,
    MAPPED_STOCK_BARS,
    UNSTORED_STOCK_BARS,
)
from factorloom.queries.scoring_sql import build_factors_sql, build_loss_ratios_sql
from factorloom.queries.trading_sql import SIGNAL_TABLE

STREAM_INDEX_LOAD = deduplicate_feed_sql(INDEX_FEED, IS_LISTED_INDEX)

STREAM_STOCK_LOAD = UNSTORED_STOCK_BARS

STREAM_LOSS_RATIO = build_loss_ratios_sql(MAPPED_STOCK_BARS)

STREAM_FUND_FACTORS = f"""
WITH history AS ({FUND_PANEL}), all_bars AS (
    SELECT *, false AS is_new FROM history
    UNION ALL
    SELECT *, true FROM ({deduplicate_feed_sql(FUND_FEED)}) ANTI JOIN history USING (ts_code, trade_date)
)
SELECT ts_code, trade_date, is_new, f.* EXCLUDE (ts_code, trade_date)
FROM ({build_factors_sql("FROM all_bars")}) f JOIN all_bars USING (ts_code, trade_date)
QUALIFY bool_or(is_new) OVER (PARTITION BY ts_code ORDER BY trade_date)"""

STREAM_SIGNALS = f"""
SELECT * EXCLUDE (signal), count(*) OVER (PARTITION BY trade_date) AS n_funds
FROM ({SIGNAL_TABLE}) QUALIFY signal = 1"""

STREAM_LOAD_MARKS = f"""
SELECT ts_code, trade_date AS latest_date, seq_id, close, {LANDED_AT} AS fetched_at FROM ({STOCK_FEED})
WHERE ts_code IS NOT NULL AND trade_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ts_code ORDER BY trade_date DESC, seq_id DESC) = 1"""

STREAM_ARRIVAL_MONITOR = f"""
SELECT date_trunc('hour', landed) AS hour_start, count(*) AS n_rows,
       count(*) FILTER (trade_date IS NULL) AS n_bad_date,
       count(*) FILTER (CAST(landed AS DATE) > trade_date) AS n_late,
       CAST(max(CAST(landed AS DATE) - trade_date) AS INTEGER) AS max_delay_days
FROM (SELECT DISTINCT seq_id, {LANDED_AT} AS landed, trade_date FROM ({INDEX_FEED}))
GROUP BY hour_start"""
