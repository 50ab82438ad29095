"""Data quality checks on raw and stored data: invalid rows, missing bars and price breaks that distort factors."""

from pyspark.sql import DataFrame

from factorloom.functions import indicators
from factorloom.functions.dates import (
    format_month,
    parse_compact_date,
    parse_trade_date,
)
from factorloom.functions.numbers import finite_or_null
from factorloom.functions.sql import (
    FRAME_ENTIRE_PARTITION,
    FRAME_TO_CURRENT_ROW,
    aggregate,
    with_columns,
    over,
    select_columns,
)
from factorloom.operators.calendar import Calendar
from factorloom.operators.constituents import get_stock_fund_mapping
from factorloom.operators.joins import skew_join
from factorloom.operators.panel import drop_missing, union_batches, get_distinct_codes
from factorloom.sources.schemas import BAR_NUMERIC_COLUMNS, KEY_COLUMNS

# HyperLogLog sketches with 2^15 buckets estimate a distinct count with a standard error of 0.6%.
_SKETCH_BITS = 15

_PRICE_COLUMNS = ("open", "high", "low", "close", "pre_close", "change")


def validate_stock_feed(feed_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Return each distinct raw row, unchanged, with ``bar_date``, ``status`` and ``n_missing`` added.

    The status is the first match among 'no_code', 'bad_date', 'unmapped', 'repeat' and 'ok'.
    First deliveries are joined on ``seq_id``, which is never a hot key.
    """
    dated_df = with_columns(feed_df, bar_date=parse_trade_date("trade_date"))
    first_deliveries_df = aggregate(
        dated_df, ["ts_code", "bar_date"], seq_id="min(seq_id)"
    )
    mapped_codes_df = select_columns(
        get_stock_fund_mapping(mapping_df), "ts_code", _mapped="true"
    )
    flagged_df = skew_join(
        dated_df.distinct(), mapped_codes_df, "ts_code", "left"
    ).join(
        select_columns(first_deliveries_df, "seq_id", _first="true"), "seq_id", "left"
    )
    return select_columns(
        flagged_df,
        *dated_df.columns,
        status=(
            "CASE WHEN ts_code IS NULL THEN 'no_code' WHEN bar_date IS NULL THEN 'bad_date'"
            " WHEN _mapped IS NULL THEN 'unmapped' WHEN _first IS NULL THEN 'repeat' ELSE 'ok' END"
        ),
        n_missing=" + ".join(
            f"int({finite_or_null(name)} IS NULL)" for name in BAR_NUMERIC_COLUMNS
        ),
    )


def find_bar_gaps(bars_df: DataFrame, calendar: Calendar) -> DataFrame:
    """Return each range of missing trading dates between an instrument's consecutive bars."""
    lagged_df = with_columns(
        calendar.number(select_columns(bars_df, *KEY_COLUMNS)),
        _previous=indicators.lag_bars("day_no"),
    )
    return select_columns(
        lagged_df.filter("day_no > _previous + 1"),
        "ts_code",
        first_missing=calendar.date_at("_previous + 1"),
        last_missing=calendar.date_at("day_no - 1"),
        n_missing="day_no - _previous - 1L",
    )


def find_price_breaks(bars_df: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the bars whose ``pre_close`` differs from the previous bar's close.

    ``n_skipped`` counts the trading dates in between: zero suggests a split or dividend, and
    a positive count suggests missing bars.
    """
    breaks_df = _add_break_ratio(
        select_columns(bars_df, *KEY_COLUMNS, "close", "pre_close"), calendar
    ).filter("break_ratio IS NOT NULL")
    return select_columns(
        breaks_df,
        *KEY_COLUMNS,
        "prev_date",
        "prev_close",
        "pre_close",
        "break_ratio",
        "n_skipped",
    )


def adjust_bars(bars_df: DataFrame, calendar: Calendar) -> DataFrame:
    """Back-adjust prices by ``adj_factor``, the product of later split and dividend ratios (see ``find_price_breaks``).

    An instrument's latest bar keeps its prices. Breaks that span skipped dates are ignored.
    """
    # Summing logs reuses the sort order of the other windows; a product over following rows is quadratic.
    log_ratio = "IF(n_skipped = 0, nvl(ln(break_ratio), 0), 0)"
    running_sum, total_sum = (
        f"sum({log_ratio}) {over(['ts_code'], 'trade_date', frame)}"
        for frame in (FRAME_TO_CURRENT_ROW, FRAME_ENTIRE_PARTITION)
    )
    adj_factors_df = select_columns(
        _add_break_ratio(bars_df, calendar),
        *bars_df.columns,
        adj_factor=f"exp({total_sum} - {running_sum})",
    )
    return with_columns(
        adj_factors_df, **{name: f"{name} * adj_factor" for name in _PRICE_COLUMNS}
    )


def compute_fund_code_coverage(
    industry_funds_df: DataFrame, fund_bars_df: DataFrame, scores_df: DataFrame
) -> DataFrame:
    """Report, for each code in any input, whether it is in the fund list and its bar and score date coverage."""
    combined_df = union_batches(
        with_columns(get_distinct_codes(industry_funds_df, "etf_code"), _listed="true"),
        select_columns(
            fund_bars_df,
            "ts_code",
            trade_date=parse_compact_date("trade_date"),
            _bar="true",
        ),
        select_columns(scores_df, *KEY_COLUMNS, _score="true"),
    )
    key_flags_df = aggregate(
        combined_df,
        KEY_COLUMNS,
        **{flag: f"max({flag})" for flag in ("_listed", "_bar", "_score")},
    )
    coverage_df = aggregate(
        key_flags_df,
        ["ts_code"],
        listed="count(_listed) > 0",
        n_bar_dates="count(IF(_bar, trade_date, NULL))",
        latest_bar_date="max(IF(_bar, trade_date, NULL))",
        n_score_dates="count(IF(_score, trade_date, NULL))",
        n_common_dates="count(IF(_bar AND _score, trade_date, NULL))",
    )
    return with_columns(coverage_df, in_both="n_bar_dates > 0 AND n_score_dates > 0")


def estimate_feed_coverage(unified_df: DataFrame) -> DataFrame:
    """Count rows and approximate distinct codes and bars per feed ``kind``, by month and overall ('all').

    A single pass builds monthly HyperLogLog sketches, which are merged for the totals.
    """
    monthly_df = aggregate(
        with_columns(
            drop_missing(unified_df, KEY_COLUMNS), _month="trunc(trade_date, 'month')"
        ),
        ["kind", "_month"],
        n_rows="count(*)",
        _codes=f"hll_sketch_agg(xxhash64(ts_code), {_SKETCH_BITS})",
        _bars=f"hll_sketch_agg(xxhash64(ts_code, trade_date), {_SKETCH_BITS})",
    )
    return aggregate(
        with_columns(
            monthly_df, period=f"explode(array('all', {format_month('_month')}))"
        ),
        ["kind", "period"],
        n_rows="sum(n_rows)",
        approx_codes="hll_sketch_estimate(hll_union_agg(_codes))",
        approx_bars="hll_sketch_estimate(hll_union_agg(_bars))",
    )


def _add_break_ratio(bars_df: DataFrame, calendar: Calendar) -> DataFrame:
    lagged_df = with_columns(
        calendar.number(bars_df),
        prev_date=indicators.lag_bars("trade_date"),
        prev_close=indicators.lag_bars("close"),
        n_skipped=f"day_no - {indicators.lag_bars('day_no')} - 1L",
    )
    is_break = "pre_close > 0 AND prev_close > 0 AND pre_close != prev_close"
    return with_columns(
        lagged_df, break_ratio=f"IF({is_break}, pre_close / prev_close, NULL)"
    )
