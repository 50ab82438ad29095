"""Cross-sectional operators that compare each instrument with its peers, normally by date.

Operators with an optional ``groups`` argument profile the date groups themselves if it is omitted.
To chain several operators, profile once and run the chain through ``groups.apply``.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame

from factorloom.functions.numbers import clip
from factorloom.functions.sql import (
    aggregate,
    with_columns,
    over,
    select_columns,
    quoted,
)
from factorloom.functions.statistics import MAD_TO_SD, pearson, stddev_or_null
from factorloom.operators.calendar import broadcast_join_on_date
from factorloom.operators.groups import (
    ASCENDING_RANK,
    DESCENDING_RANK,
    Groups,
    profile_groups,
)

NullPolicy = Literal["propagate", "skip"]


def profile_date_groups(df: DataFrame) -> Groups:
    """Profile the per-date groups of a panel, or of its stored source table."""
    return profile_groups(df, ["trade_date"])


def zscore_column_name(column: str) -> str:
    """Return the name of the z-score column for ``column``."""
    return f"{column}_z"


def add_zscores(
    df: DataFrame, columns: Sequence[str], population_df: DataFrame | None = None
) -> DataFrame:
    """Add each column's z-score per date; NULL if the date has fewer than two distinct values.

    Means and standard deviations are aggregated and broadcast back, so ``df`` isn't shuffled. They
    are computed from ``population_df`` if given, which avoids evaluating an expensive ``df`` twice.
    """
    stat_exprs, zscore_exprs = {}, {}
    for index, column in enumerate(columns):
        stat_exprs |= {
            f"_mean{index}": f"avg({quoted(column)})",
            f"_sd{index}": stddev_or_null(quoted(column)),
        }
        zscore_exprs[zscore_column_name(column)] = (
            f"try_divide({quoted(column)} - _mean{index}, _sd{index})"
        )
    date_stats_df = aggregate(
        df if population_df is None else population_df, ["trade_date"], **stat_exprs
    )
    return select_columns(
        broadcast_join_on_date(df, date_stats_df), *df.columns, **zscore_exprs
    )


def add_group_zscore(
    df: DataFrame, column: str, groups: Groups, output_column: str = "z_score"
) -> DataFrame:
    """Add the z-score within arbitrary groups, such as the constituents of a fund on a date."""
    value_expr = quoted(column)
    agg_funcs = {"_mean": "avg", "_sd": "stddev_samp", "_min": "min", "_max": "max"}
    with_stats_df = groups.with_aggregates(
        df, **{alias: f"{func}({value_expr})" for alias, func in agg_funcs.items()}
    )
    zscore_expr = f"IF(_min < _max, try_divide({value_expr} - _mean, _sd), NULL)"
    return with_columns(with_stats_df, **{output_column: zscore_expr}).drop(*agg_funcs)


def winsorize(
    df: DataFrame,
    column: str,
    lower: float = 0.01,
    upper: float = 0.99,
    groups: Groups | None = None,
    output_column: str = "clipped",
) -> DataFrame:
    """Add a copy of a column clipped to its group's exact ``lower`` and ``upper`` quantiles."""
    groups = groups or profile_date_groups(df)
    with_bounds_df = groups.with_quantiles(
        df, quoted(column), _floor=lower, _ceiling=upper
    )
    return with_columns(
        with_bounds_df, **{output_column: clip(quoted(column), "_floor", "_ceiling")}
    ).drop("_floor", "_ceiling")


def robust_z(
    df: DataFrame,
    column: str,
    null_policy: NullPolicy = "propagate",
    groups: Groups | None = None,
    output_column: str = "robust_z",
) -> DataFrame:
    """Add the deviation from the group median, divided by the scaled median absolute deviation (MAD).

    The result is NULL if the MAD is zero. With ``"propagate"``, a single NULL value makes the
    result NULL for its entire group.
    """
    if null_policy not in ("propagate", "skip"):
        raise ValueError(f"unknown null policy {null_policy!r}")
    groups = groups or profile_date_groups(df)
    deviation_expr = f"({quoted(column)} - _median)"
    with_median_df = groups.with_quantiles(df, quoted(column), _median=0.5)
    with_mad_df = groups.with_quantiles(
        with_median_df, f"abs{deviation_expr}", _mad=0.5
    )
    scored_df = with_columns(
        with_mad_df,
        **{output_column: f"try_divide({deviation_expr}, {MAD_TO_SD}D * _mad)"},
    )
    scored_df = scored_df.drop("_median", "_mad")
    return (
        scored_df
        if null_policy == "skip"
        else nullify_incomplete_groups(scored_df, output_column, groups, output_column)
    )


def nullify_incomplete_groups(
    df: DataFrame, column: str, groups: Groups, output_column: str
) -> DataFrame:
    """Add a copy of a column that is NULL for all rows of any group containing a NULL value."""
    flagged_df = groups.with_aggregates(
        df, _complete=f"min({quoted(column)} IS NOT NULL)"
    )
    return with_columns(
        flagged_df, **{output_column: f"IF(_complete, {quoted(column)}, NULL)"}
    ).drop("_complete")


def score_rank(
    df: DataFrame,
    column: str,
    groups: Groups | None = None,
    output_column: str = "score_rank",
) -> DataFrame:
    """Add the ascending average rank scaled to (-1, 1], where an untied maximum gets 1."""
    return _add_rank_column(
        df, column, groups, output_column, f"({ASCENDING_RANK} / _n - 0.5D) * 2"
    )


def add_average_rank(
    df: DataFrame,
    column: str,
    output_column: str,
    descending: bool = False,
    groups: Groups | None = None,
) -> DataFrame:
    """Add the 1-based rank. Ties share their average rank, and NULL values are not ranked."""
    return _add_rank_column(
        df,
        column,
        groups,
        output_column,
        DESCENDING_RANK if descending else ASCENDING_RANK,
    )


def add_rank_bucket(
    df: DataFrame,
    column: str,
    n_buckets: int,
    output_column: str,
    groups: Groups | None = None,
) -> DataFrame:
    """Add the quantile bucket number, starting at 1 for the lowest values. Ties share a bucket."""
    return _add_rank_column(
        df,
        column,
        groups,
        output_column,
        f"int(ceil({n_buckets} * {ASCENDING_RANK} / _n))",
    )


def compute_spearman(
    pairs_df: DataFrame, x: str, y: str, groups: Groups, min_pairs: int = 3
) -> DataFrame:
    """Compute ``n_pairs`` and the Spearman ``rank_corr`` per group. ``x`` and ``y`` must be non-null."""

    def add_xy_ranks(df: DataFrame, subset_groups: Groups) -> DataFrame:
        x_ranked_df = add_average_rank(df, x, "_x", groups=subset_groups)
        return subset_groups.apply(
            x_ranked_df,
            lambda subset_df, g: add_average_rank(subset_df, y, "_y", groups=g),
        )

    ranked_df = groups.apply(pairs_df, add_xy_ranks)
    correlation_expr = f"IF(count(*) >= {min_pairs}, {pearson('_x', '_y')}, NULL)"
    return aggregate(
        ranked_df, groups.by, n_pairs="count(*)", rank_corr=correlation_expr
    )


def filter_top_n(df: DataFrame, column: str, n: int = 10) -> DataFrame:
    """Keep the rows whose descending average rank per date, added as ``place``, is at most ``n``.

    A tie that reaches position ``2n`` has an average rank above ``n`` regardless of its size, so
    each task only needs to emit its top ``2n`` rows per date for an exact result. Spark applies
    this window group limit for ``2n`` up to a threshold, 1,000 by default. Above that, all rows are
    ranked, and oversized dates are processed in slices.
    """
    non_null_df = df.filter(f"{quoted(column)} IS NOT NULL")
    if 2 * n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = profile_date_groups(non_null_df).apply(
            non_null_df,
            lambda subset_df, g: add_average_rank(subset_df, column, "place", True, g),
        )
        return ranked_df.filter(f"place <= {n}")

    order_by = f"{quoted(column)} DESC"
    rank_window = over(["trade_date"], order_by)
    candidates_df = with_columns(
        non_null_df, _row=f"row_number() {rank_window}"
    ).filter(f"_row <= {2 * n}")
    max_rank_expr = (
        f"count(*) {over(['trade_date'], order_by, 'RANGE UNBOUNDED PRECEDING')}"
    )
    ranked_candidates_df = with_columns(
        candidates_df, place=f"(rank() {rank_window} + {max_rank_expr}) / 2"
    )
    return ranked_candidates_df.filter(f"place <= {n}").drop("_row")


def top_n(
    df: DataFrame,
    column: str = "score_rank",
    n: int = 10,
    output_column: str = "picked",
) -> DataFrame:
    """Flag the rows kept by ``filter_top_n``. Tied rows share a flag, and NULL is never selected.

    Winsorizing ties the top 1% of a date's scores, so ``score_rank`` selects nothing once a date
    has more than 1,900 scores. Select by ``etf_score`` in a universe that large.
    """
    cutoffs_df = aggregate(
        filter_top_n(df, column, n), ["trade_date"], _cutoff=f"min({quoted(column)})"
    )
    flag_exprs = {output_column: f"coalesce({quoted(column)} >= _cutoff, false)"}
    return select_columns(
        broadcast_join_on_date(df, cutoffs_df), *df.columns, **flag_exprs
    )


def _add_rank_column(
    df: DataFrame,
    column: str,
    groups: Groups | None,
    output_column: str,
    rank_expr: str,
) -> DataFrame:
    ranked_df = (groups or profile_date_groups(df)).with_ranks(df, quoted(column))
    return select_columns(ranked_df, *df.columns, **{output_column: rank_expr})
