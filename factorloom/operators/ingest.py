"""Select the bars from a raw feed that a load needs to write.

A feed is deduplicated by code and date before it is joined to any other table. Deduplication
uses map-side aggregation, so a bar delivered millions of times does not become a hot key.
"""

import datetime as dt

from pyspark.sql import DataFrame

from factorloom.functions.dates import parse_trade_date, shift_date
from factorloom.functions.sql import (
    aggregate,
    day,
    with_columns,
    with_column_once,
    select_columns,
    quoted,
    text,
)
from factorloom.operators.constituents import add_fund_code
from factorloom.operators.panel import (
    conform_columns,
    drop_missing,
    filter_new_rows,
    parse_panel,
    union_batches,
    nullify_non_finite,
)
from factorloom.sources.schemas import BAR_NUMERIC_COLUMNS, KEY_COLUMNS

# Initial load lookback: in years for index and fund tables, in days for an individual stock.
HISTORY_YEARS = 3
STOCK_HISTORY_DAYS = 365


def parse_feed(feed_df: DataFrame) -> DataFrame:
    """Parse dates, nullify invalid dates and non-finite numbers, and default ``ts_code`` to ``request_code``."""
    if "request_code" in feed_df.columns:
        code_expr = "ts_code" if "ts_code" in feed_df.columns else "NULL"
        feed_df = with_columns(feed_df, ts_code=f"nvl({code_expr}, request_code)")
    return nullify_non_finite(
        with_column_once(feed_df, "trade_date", parse_trade_date("trade_date"))
    )


def filter_valid_bars(feed_df: DataFrame) -> DataFrame:
    """Apply ``parse_feed`` and drop rows with a NULL code or date."""
    return drop_missing(parse_feed(feed_df), KEY_COLUMNS)


def filter_feed_as_of(feed_df: DataFrame, as_of: dt.date) -> DataFrame:
    """Return the rows fetched by the end of a UTC date, for replaying a past nightly run."""
    return feed_df.filter(
        f"fetched_at < TIMESTAMP '{as_of + dt.timedelta(days=1)} 00:00:00Z'"
    )


def deduplicate_bars(
    bars_df: DataFrame, order_by: str = "seq_id", keep_last: bool = False
) -> DataFrame:
    """Deduplicate by code and date, keeping the entire first (or last) row by ``order_by``."""
    value_columns_sql = ", ".join(
        quoted(name) for name in bars_df.columns if name not in KEY_COLUMNS
    )
    dedup_expr = f"{'max_by' if keep_last else 'min_by'}(struct({value_columns_sql}), {quoted(order_by)})"
    return aggregate(bars_df, KEY_COLUMNS, _winner=dedup_expr).selectExpr(
        *KEY_COLUMNS, "_winner.*"
    )


def union_feeds(**feeds: DataFrame) -> DataFrame:
    """Union feeds into a common schema, with each keyword name as ``kind``. No rows are dropped."""
    labelled_dfs = [
        with_columns(
            parse_feed(feed_df).withColumnRenamed("pct_change", "pct_chg"),
            kind=text(kind),
        )
        for kind, feed_df in feeds.items()
    ]
    return conform_columns(
        union_batches(*labelled_dfs),
        ["kind", "seq_id", *KEY_COLUMNS, "name", *BAR_NUMERIC_COLUMNS],
    )


def get_latest_date(stored_df: DataFrame) -> dt.date | None:
    """Return the latest valid trade date in a table, or None if there is none."""
    return parse_panel(stored_df).selectExpr("max(trade_date)").first()[0]


def get_latest_date_by_code(stored_df: DataFrame) -> DataFrame:
    """Return the ``latest_date`` of each stored code."""
    return aggregate(parse_panel(stored_df), ["ts_code"], latest_date="max(trade_date)")


def pending_ranges(
    codes_df: DataFrame, stored_df: DataFrame, as_of: dt.date, per_code: bool = True
) -> DataFrame:
    """Add the ``start_date`` and ``end_date`` still to be loaded for each code, dropping up-to-date codes.

    A range starts the day after the ``latest_date`` watermark, which is either per code or table-wide.
    """
    if per_code:
        watermarks_df = codes_df.join(
            get_latest_date_by_code(stored_df), "ts_code", "left"
        )
        default_start = shift_date(day(as_of), days=-STOCK_HISTORY_DAYS)
    else:
        watermarks_df = with_columns(
            codes_df, latest_date=day(get_latest_date(stored_df))
        )
        default_start = shift_date(day(as_of), years=-HISTORY_YEARS)
    ranges_df = with_columns(
        watermarks_df,
        start_date=f"nvl(latest_date + 1, {default_start})",
        end_date=day(as_of),
    )
    return ranges_df.filter("start_date <= end_date")


def select_full_load_bars(
    feed_df: DataFrame, codes_df: DataFrame, as_of: dt.date, years: int = HISTORY_YEARS
) -> DataFrame:
    """Return the first delivery of each bar for the given codes within the full load's lookback window."""
    date_filter = (
        f"trade_date BETWEEN {shift_date(day(as_of), years=-years)} AND {day(as_of)}"
    )
    return deduplicate_bars(filter_valid_bars(feed_df).filter(date_filter)).join(
        codes_df, "ts_code", "left_semi"
    )


def select_incremental_bars(feed_df: DataFrame, ranges_df: DataFrame) -> DataFrame:
    """Return the deduplicated bars in each code's pending range, with the columns of ``ranges_df``."""
    bars_df = deduplicate_bars(filter_valid_bars(feed_df)).join(ranges_df, "ts_code")
    return bars_df.filter("trade_date BETWEEN start_date AND end_date")


def summarize_load_by_code(codes_df: DataFrame, loaded_df: DataFrame) -> DataFrame:
    """Add the count, date range and latest close of the bars loaded for each code."""
    load_stats_df = aggregate(
        parse_panel(loaded_df),
        ["ts_code"],
        n_added="count(*)",
        first_date="min(trade_date)",
        last_date="max(trade_date)",
        last_close="max_by(close, trade_date)",
    )
    return codes_df.join(load_stats_df, "ts_code", "left").fillna(0, ["n_added"])


def get_mapped_stock_bars(feed_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Return the first delivery of each bar for stocks mapped to a fund, with the fund code added."""
    return add_fund_code(
        deduplicate_bars(filter_valid_bars(feed_df)), mapping_df, how="inner"
    )


def find_late_bars(bars_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return late-arriving bars that an incremental load skips: not stored, but before their code's watermark."""
    before_watermark_df = bars_df.join(
        get_latest_date_by_code(stored_df), "ts_code"
    ).filter("trade_date < latest_date")
    return filter_new_rows(before_watermark_df, stored_df)


def find_corrections(
    bars_df: DataFrame, stored_df: DataFrame, mapping_df: DataFrame
) -> DataFrame:
    """Return the upserts that sync stored stock bars with the latest deliveries in the parsed ``bars_df``.

    An ``action`` of 'update' preserves the stored fund code. An 'insert' requires a fund in the mapping.
    """
    values_expr = f"struct({', '.join(BAR_NUMERIC_COLUMNS)})"
    existing_df = select_columns(
        nullify_non_finite(stored_df),
        *KEY_COLUMNS,
        _numbers=values_expr,
        _fund="etf_code",
    )
    latest_df = add_fund_code(
        deduplicate_bars(bars_df, keep_last=True).join(
            existing_df, list(KEY_COLUMNS), "left"
        ),
        mapping_df,
    )
    changed_df = latest_df.filter(
        f"IF(_numbers IS NULL, etf_code IS NOT NULL, _numbers != {values_expr})"
    )
    return with_columns(
        changed_df,
        action="IF(_numbers IS NULL, 'insert', 'update')",
        etf_code="IF(_numbers IS NULL, etf_code, _fund)",
    ).drop("_numbers", "_fund")
