"""Industry constituents, the funds that track each industry, and metrics aggregated from stocks."""

import datetime as dt

from pyspark.sql import DataFrame

from factorloom.functions import indicators
from factorloom.functions.codes import is_valid_code
from factorloom.functions.dates import parse_compact_date
from factorloom.functions.numbers import finite_or_null, is_loss
from factorloom.functions.sql import (
    FRAME_BEFORE_CURRENT_ROW,
    aggregate,
    day,
    with_columns,
    over,
    select_columns,
)
from factorloom.functions.statistics import pearson, is_non_constant
from factorloom.operators.components import connected_components
from factorloom.operators.cross_section import add_group_zscore, score_rank
from factorloom.operators.factors import build_factor_table
from factorloom.operators.groups import Groups, profile_groups
from factorloom.operators.joins import skew_join
from factorloom.operators.panel import drop_missing, union_batches, get_distinct_codes
from factorloom.operators.scoring import score_factors
from factorloom.settings import IcRule
from factorloom.sources.schemas import BAR_FACTORS, KEY_COLUMNS
from factorloom.sources.scratch import materialize

FUND_DATE_KEYS = ("etf_code", "trade_date")

# Estimated number of bars per code; only used to decide when a join on codes needs salting.
_BARS_PER_CODE = 500


def get_distinct_code_pairs(
    df: DataFrame, left_column: str, right_column: str
) -> DataFrame:
    """Return the distinct pairs in a manually maintained mapping where both codes are valid."""
    return (
        select_columns(df, left_column, right_column)
        .filter(f"{is_valid_code(left_column)} AND {is_valid_code(right_column)}")
        .distinct()
    )


def get_listed_industries(industries_df: DataFrame) -> DataFrame:
    """Return one row per listed ``industry_code``, with the ``industry_name`` from its first line."""
    valid_df = select_columns(
        industries_df.filter(is_valid_code("ts_code")),
        "line_no",
        "name",
        industry_code="ts_code",
    )
    return aggregate(valid_df, ["industry_code"], industry_name="min_by(name, line_no)")


def get_stock_fund_mapping(mapping_df: DataFrame, first_only: bool = True) -> DataFrame:
    """Return each mapped stock, as ``ts_code``, with its fund.

    With ``first_only``, a stock mapped to several funds keeps the one on its first line, or the
    smallest fund code if the mapping has no ``line_no``.
    """
    valid_df = mapping_df.filter(
        f"{is_valid_code('con_code')} AND {is_valid_code('etf_code')}"
    )
    valid_df = valid_df.withColumnRenamed("con_code", "ts_code")
    if not first_only:
        return select_columns(valid_df, "ts_code", "etf_code").distinct()
    order_column = "line_no" if "line_no" in valid_df.columns else "etf_code"
    return aggregate(
        valid_df, ["ts_code"], etf_code=f"min_by(etf_code, {order_column})"
    )


def add_fund_code(
    bars_df: DataFrame,
    mapping_df: DataFrame,
    first_only: bool = True,
    how: str = "left",
) -> DataFrame:
    """Add ``etf_code`` to a panel of stock bars."""
    return bars_df.join(get_stock_fund_mapping(mapping_df, first_only), "ts_code", how)


def label_industry_members(
    members_df: DataFrame, industries_df: DataFrame
) -> DataFrame:
    """Return the members of listed industries with their industry code and name."""
    members_df = members_df.withColumnRenamed("index_code", "industry_code")
    return skew_join(members_df, get_listed_industries(industries_df), "industry_code")


def build_member_fund_map(
    members_df: DataFrame, industries_df: DataFrame, industry_funds_df: DataFrame
) -> DataFrame:
    """Derive the stock-to-fund mapping from the current memberships of listed industries.

    Each pair gets the smallest ``industry_code`` that links it, and ``is_first`` flags each
    stock's smallest fund code.
    """
    current_members_df = get_distinct_code_pairs(
        members_df.filter("nvl(out_date, '') = ''"), "con_code", "index_code"
    )
    listed_df = get_distinct_codes(industries_df, "ts_code").withColumnRenamed(
        "ts_code", "sw"
    )
    fund_map_df = get_distinct_code_pairs(industry_funds_df, "sw", "etf_code").join(
        listed_df, "sw", "left_semi"
    )
    pair_keys = ["con_code", "etf_code"]
    joined_df = skew_join(
        current_members_df.withColumnRenamed("index_code", "sw"),
        fund_map_df,
        "sw",
        fan_out=None,
    )
    pairs_df = aggregate(joined_df, pair_keys, industry_code="min(sw)")
    first_fund_df = with_columns(
        aggregate(pairs_df, ["con_code"], etf_code="min(etf_code)"), is_first="true"
    )
    return pairs_df.join(first_fund_df, pair_keys, "left").fillna(False, ["is_first"])


def compare_with_manual_map(derived_df: DataFrame, manual_df: DataFrame) -> DataFrame:
    """Add ``in_kept_map``, which is true if the pair exists in the manually maintained mapping."""
    join_keys = ["con_code", "etf_code"]
    manual_pairs_df = with_columns(
        get_distinct_code_pairs(manual_df, *join_keys), in_kept_map="true"
    )
    return derived_df.join(manual_pairs_df, join_keys, "left").fillna(
        False, ["in_kept_map"]
    )


def loss_ratio(stock_bars_df: DataFrame, group_column: str = "etf_code") -> DataFrame:
    """Compute the fraction of stocks that fell per group and date. A NULL change is not a loss."""
    counts_df = aggregate(
        stock_bars_df.filter(f"{group_column} IS NOT NULL"),
        [group_column, "trade_date"],
        n_stocks="count(*)",
        n_losses=f"count_if({is_loss('pct_chg')})",
    )
    return with_columns(counts_df, loss_ratio="n_losses / n_stocks")


def build_membership_intervals(members_df: DataFrame) -> DataFrame:
    """Return non-overlapping ``[since, until)`` membership intervals per stock and industry."""
    parsed_df = select_columns(
        members_df,
        "index_code",
        ts_code="con_code",
        since=parse_compact_date("in_date"),
        until=f"IF(nvl(out_date, '') = '', {day(dt.date.max)}, {parse_compact_date('out_date')})",
    )
    membership_keys = ["ts_code", "index_code"]
    intervals_df = aggregate(
        drop_missing(parsed_df), [*membership_keys, "since"], until="max(until)"
    )
    trimmed_start_expr = f"greatest(since, max(until) {over(membership_keys, 'since', FRAME_BEFORE_CURRENT_ROW)})"
    return with_columns(intervals_df, since=trimmed_start_expr).filter("since < until")


def compute_point_in_time_loss_ratio(
    stock_bars_df: DataFrame, members_df: DataFrame
) -> DataFrame:
    """Compute each industry's daily loss ratio over the stocks that were members on that date."""
    bars_df = select_columns(stock_bars_df, *KEY_COLUMNS, "pct_chg")
    joined_df = skew_join(
        build_membership_intervals(members_df),
        bars_df,
        "ts_code",
        fan_out=_BARS_PER_CODE,
    )
    return loss_ratio(
        joined_df.filter("trade_date >= since AND trade_date < until"), "index_code"
    )


def rank_constituent_momentum(
    stock_bars_df: DataFrame, lookback_bars: int = 21
) -> DataFrame:
    """Compute each stock's momentum, with its z-score and scaled rank within its fund and date."""
    momentum_column = f"momentum_{lookback_bars}d"
    momentum_df = select_columns(
        stock_bars_df,
        *KEY_COLUMNS,
        "etf_code",
        **{momentum_column: indicators.momentum(lookback_bars)},
    )

    def add_zscore_and_rank(df: DataFrame, groups: Groups) -> DataFrame:
        return score_rank(
            add_group_zscore(df, momentum_column, groups),
            momentum_column,
            groups,
            "momentum_rank",
        )

    return _profile_fund_date_groups(stock_bars_df).apply(
        drop_missing(momentum_df), add_zscore_and_rank
    )


def compute_bottom_up_fund_scores(
    stock_bars_df: DataFrame, config: IcRule = IcRule()
) -> DataFrame:
    """Score each stock with the fund scoring model, then take the mean and median per fund and date."""
    scores_df = score_factors(
        build_factor_table(stock_bars_df, keep=["etf_code"]), BAR_FACTORS, config
    )
    agg_exprs = {
        "n_stocks": "count(*)",
        "n_scored": "count(etf_score)",
        "mean_score": "avg(etf_score)",
    }
    return _profile_fund_date_groups(stock_bars_df).apply(
        drop_missing(
            select_columns(scores_df, *FUND_DATE_KEYS, "etf_score"), ["etf_code"]
        ),
        lambda df, groups: groups.summarize(
            df, "etf_score", {"median_score": 0.5}, **agg_exprs
        ),
    )


def build_industry_scoreboard(
    industries_df: DataFrame,
    industry_funds_df: DataFrame,
    scores_df: DataFrame,
    stock_bars_df: DataFrame,
    as_of_date: dt.date,
) -> DataFrame:
    """Return each listed industry's funds with their latest score, loss ratio and rank (``place``)."""
    as_of_filter = f"trade_date <= {day(as_of_date)}"
    valid_scores_df = scores_df.filter(
        f"{as_of_filter} AND {finite_or_null('etf_score')} IS NOT NULL"
    )
    latest_scores_df = _get_latest_per_fund(
        valid_scores_df.withColumnRenamed("ts_code", "etf_code"),
        "score_date",
        "etf_score",
    )
    latest_losses_df = _get_latest_per_fund(
        loss_ratio(stock_bars_df.filter(as_of_filter)), "loss_date", "loss_ratio"
    )
    fund_map_df = get_distinct_code_pairs(
        industry_funds_df, "sw", "etf_code"
    ).withColumnRenamed("sw", "industry_code")
    labelled_df = skew_join(
        fund_map_df, get_listed_industries(industries_df), "industry_code"
    )
    scoreboard_df = materialize(
        skew_join(
            labelled_df,
            latest_scores_df.join(latest_losses_df, "etf_code", "full"),
            "etf_code",
            "left",
        )
    )
    return select_columns(
        profile_groups(scoreboard_df).with_ranks(scoreboard_df, "etf_score"),
        *(
            "industry_code",
            "etf_code",
            "industry_name",
            "score_date",
            "etf_score",
            "loss_date",
            "loss_ratio",
        ),
        place="_n - _upto + 1",
    )


def compute_fund_index_tracking(
    industry_funds_df: DataFrame,
    fund_bars_df: DataFrame,
    index_bars_df: DataFrame,
    min_dates: int = 20,
) -> DataFrame:
    """Compute the correlation, beta and tracking error of each fund's daily returns against its index."""
    fund_returns_df = drop_missing(
        select_columns(fund_bars_df, "trade_date", etf_code="ts_code", y="pct_chg")
    )
    index_returns_df = drop_missing(
        select_columns(index_bars_df, "trade_date", sw="ts_code", x="pct_change")
    )
    fund_map_df = get_distinct_code_pairs(industry_funds_df, "sw", "etf_code")
    paired_returns_df = skew_join(
        fund_map_df, fund_returns_df, "etf_code", fan_out=_BARS_PER_CODE
    ).join(index_returns_df, ["sw", "trade_date"])
    tracking_df = aggregate(
        paired_returns_df,
        ["sw", "etf_code"],
        n_dates="count(*)",
        correlation=pearson("x", "y"),
        beta=f"IF({is_non_constant('x')}, regr_slope(y, x), NULL)",
        tracking_error="stddev_samp(y - x)",
    )
    return tracking_df.filter(f"n_dates >= {min_dates}")


def find_fund_overlap_groups(mapping_df: DataFrame) -> DataFrame:
    """Group funds into connected components, where funds that share a stock are connected.

    Each stock links its funds to the one with the smallest code rather than pairwise, so the edge
    count never exceeds the number of rows in the mapping.
    """
    holdings_df = get_distinct_code_pairs(mapping_df, "con_code", "etf_code")
    min_fund_df = aggregate(holdings_df, ["con_code"], anchor="min(etf_code)")
    edges_df = select_columns(
        skew_join(holdings_df, min_fund_df, "con_code"), "etf_code", "anchor"
    )
    components_df = connected_components(edges_df).toDF("etf_code", "group_code")

    # Attribute each stock to its smallest fund code so it is counted only once per group.
    fund_stocks_df = union_batches(
        select_columns(holdings_df, "etf_code"),
        select_columns(min_fund_df, "con_code", etf_code="anchor"),
    )
    stock_counts_df = aggregate(
        fund_stocks_df, ["etf_code"], _anchored="count(con_code)"
    )
    joined_df = stock_counts_df.join(components_df, "etf_code", "left")
    funds_df = materialize(
        with_columns(joined_df, group_code="nvl(group_code, etf_code)")
    )
    group_sizes_df = aggregate(
        funds_df, ["group_code"], n_funds="count(*)", n_stocks="sum(_anchored)"
    )
    return select_columns(
        skew_join(funds_df, group_sizes_df, "group_code"),
        "etf_code",
        "group_code",
        "n_funds",
        "n_stocks",
    )


def _profile_fund_date_groups(stock_bars_df: DataFrame) -> Groups:
    return profile_groups(drop_missing(stock_bars_df, ["etf_code"]), FUND_DATE_KEYS)


def _get_latest_per_fund(
    df: DataFrame, date_alias: str, value_column: str
) -> DataFrame:
    agg_exprs = {
        date_alias: "max(trade_date)",
        value_column: f"max_by({value_column}, trade_date)",
    }
    return aggregate(df, ["etf_code"], **agg_exprs)
