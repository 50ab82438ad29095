"""DuckDB reference SQL for the export and import queries."""

from factorloom.queries.inputs_sql import (
    FUND_PANEL,
    INDUSTRY_LINKS,
    LISTED_INDUSTRIES,
    SCORE_PANEL,
    STOCK_PANEL,
    strict_date_sql,
)
from factorloom.sources.schemas import BAR_NUMERIC_COLUMNS, INDEX_NUMERIC_COLUMNS

INDUSTRY_MEMBERS_EXPORT = f"""
SELECT DISTINCT seq_id, nullif(con_code, '') AS con_code, nullif(con_name, '') AS con_name,
       nullif(in_date, '') AS in_date, nullif(out_date, '') AS out_date,
       industry_code, nullif(industry_name, '') AS industry_name
FROM member_feed JOIN ({LISTED_INDUSTRIES}) ON industry_code = index_code"""

MEMBER_FUND_MAP = f"""
WITH pairs AS (
    SELECT con_code, etf_code, min(index_code) AS industry_code
    FROM member_feed
    JOIN ({LISTED_INDUSTRIES}) ON industry_code = index_code
    JOIN ({INDUSTRY_LINKS}) ON sw = index_code
    WHERE coalesce(out_date, '') = '' AND con_code NOT IN ('', 'nan')
    GROUP BY con_code, etf_code
)
SELECT *, etf_code = min(etf_code) OVER (PARTITION BY con_code) AS is_first,
       EXISTS (FROM stock_fund_map m WHERE m.con_code = p.con_code AND m.etf_code = p.etf_code)
           AS in_kept_map
FROM pairs p"""

FUND_BARS_CSV_EXPORT = f"""
SELECT ts_code, trade_date, row_number() OVER (ORDER BY ts_code, trade_date) AS row_no,
       * EXCLUDE (ts_code, trade_date)
FROM ({FUND_PANEL})"""

CLOSE_MATRIX = f"""
WITH bars AS ({FUND_PANEL}), grid AS (
    SELECT ts_code, unnest((SELECT list(DISTINCT trade_date) FROM bars)) AS trade_date
    FROM (SELECT DISTINCT ts_code FROM bars)
)
SELECT ts_code, list(close ORDER BY trade_date) AS closes, count(close) AS n_prices
FROM grid LEFT JOIN bars USING (ts_code, trade_date) GROUP BY ts_code"""

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_NUMERIC_SELECT_LIST = ", ".join(
    f"IF(status = 'ok', try_cast(f[{i}] AS DOUBLE), NULL) AS {name}"
    for i, name in enumerate(INDEX_NUMERIC_COLUMNS, 4)
)

INDEX_CSV_IMPORT = rf"""
WITH lines AS (
    SELECT file_id, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS line
    FROM (SELECT file_id, regexp_split_to_array(content, '\r?\n') AS parts FROM index_csv_files)
), fields AS (
    SELECT *, [nullif(nullif(IF(x LIKE '"%', replace(x[2:-2], '""', '"'), x), ''), 'nan')
               FOR x IN regexp_extract_all(line || ',', '{_FIELD_PATTERN},', 1)] AS f
    FROM lines WHERE line_no > 1 AND line <> ''
), checked AS (
    SELECT *, {strict_date_sql("f[2]", "%Y%m%d", "%Y-%m-%d")} AS bar_date,
        CASE WHEN NOT regexp_full_match(line, '{_FIELD_PATTERN}(,{_FIELD_PATTERN}){{14}}') THEN 'bad_shape'
             WHEN f[1] IS NULL OR bar_date IS NULL THEN 'bad_key'
             WHEN len([x FOR x IN f[4:] IF NOT (
                 regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND (x IS NULL OR coalesce(isfinite(try_cast(x AS DOUBLE)), false)))]) > 0
             THEN 'bad_number' ELSE 'ok' END AS status
    FROM fields
)
SELECT file_id, line_no, status, IF(status = 'ok', f[1], NULL) AS ts_code,
       IF(status = 'ok', bar_date, NULL) AS trade_date, IF(status = 'ok', f[3], NULL) AS name, {_NUMERIC_SELECT_LIST}
FROM checked"""

DATABASE_TABLE_SYNC = f"""
SELECT table_name, ts_code, count(*) AS n_rows, min(trade_date) AS first_date, max(trade_date) AS latest_date,
       CAST(sum(list_count(numbers)) AS BIGINT) AS n_numbers,
       coalesce(sum(list_sum([sign(x) * ln(1 + abs(x)) FOR x IN numbers])), 0) AS checksum
FROM (
    SELECT 'fund_bars' AS table_name, ts_code, trade_date, [{", ".join(BAR_NUMERIC_COLUMNS)}] AS numbers FROM ({FUND_PANEL})
    UNION ALL SELECT 'fund_scores', ts_code, trade_date, [etf_score] FROM ({SCORE_PANEL})
    UNION ALL SELECT 'stock_bars', ts_code, trade_date, [{", ".join(BAR_NUMERIC_COLUMNS)}] FROM ({STOCK_PANEL})
) GROUP BY table_name, ts_code"""
