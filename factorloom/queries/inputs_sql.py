"""DuckDB SQL for the cleaned inputs. Each input table is registered as a view with the same name."""

from collections.abc import Iterable

from factorloom.sources.schemas import BAR_NUMERIC_COLUMNS, INDEX_NUMERIC_COLUMNS


def finite_columns_sql(columns: Iterable[str]) -> str:
    """Build a select list that replaces NaN and infinite values with NULL."""
    return ", ".join(
        f'CASE WHEN isfinite("{name}") THEN "{name}" END AS "{name}"'
        for name in columns
    )


def strict_date_sql(column: str, *formats: str) -> str:
    """Build SQL that parses a string column as a date; NULL unless it round-trips through one of the formats."""
    cases = " ".join(
        f"WHEN strftime(try_strptime({column}, '{fmt}'), '{fmt}') THEN try_strptime({column}, '{fmt}')"
        for fmt in formats
    )
    return f"CASE WHEN {column} NOT LIKE '0000%' THEN CAST(CASE {column} {cases} END AS DATE) END"


def average_rank_sql(
    column: str, partition_by: str = "trade_date", direction: str = "ASC"
) -> str:
    """Build SQL for the 1-based rank with ties averaged; NULL values get a NULL rank."""
    return f"""CASE WHEN {column} IS NOT NULL THEN
        rank() OVER (PARTITION BY {partition_by} ORDER BY {column} {direction} NULLS LAST)
        + (count(*) OVER (PARTITION BY {partition_by}, {column}) - 1) / 2 END"""


def correlation(x: str, y: str) -> str:
    """Build SQL for the Pearson correlation of two non-null columns; NULL if either is constant."""
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


def deduplicate_feed_sql(
    feed_sql: str, condition: str = "true", order: str = "seq_id"
) -> str:
    """Build SQL that deduplicates a parsed feed by code and date, dropping rows with NULL keys."""
    return f"""
    SELECT * EXCLUDE (seq_id, fetched_at) FROM ({feed_sql})
    WHERE ts_code IS NOT NULL AND trade_date IS NOT NULL AND {condition}
    QUALIFY row_number() OVER (PARTITION BY ts_code, trade_date ORDER BY {order}) = 1"""


FEED_DATE = strict_date_sql("trade_date", "%Y%m%d", "%Y-%m-%d", "%Y-%m-%d %H:%M:%S")
LANDED_AT = "make_timestamp(epoch_us(fetched_at))"

INDEX_FEED = f"""
SELECT seq_id, fetched_at, ts_code, {FEED_DATE} AS trade_date, name, {finite_columns_sql(INDEX_NUMERIC_COLUMNS)}
FROM index_feed"""

FUND_FEED = f"""
SELECT seq_id, fetched_at, coalesce(ts_code, request_code) AS ts_code, {FEED_DATE} AS trade_date,
       {finite_columns_sql(BAR_NUMERIC_COLUMNS)}
FROM fund_feed"""

STOCK_FEED = f"""
SELECT seq_id, fetched_at, ts_code, {FEED_DATE} AS trade_date, {finite_columns_sql(BAR_NUMERIC_COLUMNS)} FROM stock_feed"""

FUND_PANEL = f"""
SELECT DISTINCT * FROM (
    SELECT ts_code, {strict_date_sql("trade_date", "%Y%m%d")} AS trade_date, {finite_columns_sql(BAR_NUMERIC_COLUMNS)}
    FROM fund_bars
) WHERE trade_date IS NOT NULL"""

STOCK_PANEL = f"SELECT ts_code, trade_date, {finite_columns_sql(BAR_NUMERIC_COLUMNS)}, etf_code FROM stock_bars"

SCORE_PANEL = f"SELECT DISTINCT ts_code, trade_date, {finite_columns_sql(['etf_score'])} FROM outside_scores"
FINITE_SCORES = f"SELECT * FROM ({SCORE_PANEL}) WHERE etf_score IS NOT NULL"

LISTED_INDUSTRIES = """
SELECT ts_code AS industry_code, name AS industry_name FROM industries
WHERE ts_code NOT IN ('', 'nan')
QUALIFY row_number() OVER (PARTITION BY ts_code ORDER BY line_no) = 1"""

LISTED_FUNDS = (
    "SELECT DISTINCT etf_code FROM industry_funds WHERE etf_code NOT IN ('', 'nan')"
)

INDUSTRY_LINKS = """
SELECT DISTINCT sw, etf_code FROM industry_funds
WHERE sw NOT IN ('', 'nan') AND etf_code NOT IN ('', 'nan')"""

VALID_MAP_ROWS = """
SELECT * FROM stock_fund_map WHERE con_code NOT IN ('', 'nan') AND etf_code NOT IN ('', 'nan')"""

STOCK_FUNDS = f"""
SELECT con_code AS ts_code, etf_code FROM ({VALID_MAP_ROWS})
QUALIFY row_number() OVER (PARTITION BY con_code ORDER BY line_no) = 1"""
