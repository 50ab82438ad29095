"""Derive robust z-scores, ranks, trading signals and top picks from daily scores.

``date_groups`` holds the profiled cross-sections of the scores; it is computed if not provided.
"""

from pyspark.sql import DataFrame

from factorloom.functions.sql import with_columns, double, select_columns
from factorloom.operators.cross_section import (
    add_average_rank,
    nullify_incomplete_groups,
    profile_date_groups,
    robust_z,
    score_rank,
    winsorize,
)
from factorloom.operators.groups import Groups
from factorloom.settings import SignalRule
from factorloom.sources.schemas import KEY_COLUMNS, SIGNALS


def threshold_signal_sql(
    min_z: float, min_rank: float, short_value: int = 0, z: str = "robust_z"
) -> str:
    """Return SQL for 1 if both thresholds are met, ``short_value`` if both negated thresholds are, else 0."""
    return (
        f"CASE WHEN {z} >= {double(min_z)} AND score_rank >= {double(min_rank)} THEN 1"
        f" WHEN {z} <= {double(-min_z)} AND score_rank <= {double(-min_rank)} THEN {short_value}"
        " ELSE 0 END"
    )


def add_robust_scores(
    scores_df: DataFrame,
    date_groups: Groups | None = None,
    rule: SignalRule = SignalRule(),
) -> DataFrame:
    """Add the robust z-score and rank of each winsorized score, leaving ``etf_score`` unchanged.

    A single missing score makes ``robust_z`` NULL for its entire date. In a large universe some fund
    is always in its warm-up period, so ``robust_z_skip`` ignores missing scores instead.
    """

    def standardize_and_rank(df: DataFrame, groups: Groups) -> DataFrame:
        df = winsorize(
            df, "etf_score", rule.lower_quantile, rule.upper_quantile, groups
        )
        df = robust_z(df, "clipped", "skip", groups, "robust_z_skip")
        df = nullify_incomplete_groups(df, "robust_z_skip", groups, "robust_z")
        return score_rank(df, "clipped", groups).drop("clipped")

    return (date_groups or profile_date_groups(scores_df)).apply(
        select_columns(scores_df, *KEY_COLUMNS, "etf_score"), standardize_and_rank
    )


def add_clipped_score_rank(
    scores_df: DataFrame,
    date_groups: Groups | None = None,
    rule: SignalRule = SignalRule(),
) -> DataFrame:
    """Add only the rank of each winsorized score, which is sufficient for backtesting the top funds."""

    def winsorize_and_rank(df: DataFrame, groups: Groups) -> DataFrame:
        df = winsorize(
            df, "etf_score", rule.lower_quantile, rule.upper_quantile, groups
        )
        return score_rank(df, "clipped", groups).drop("clipped")

    return (date_groups or profile_date_groups(scores_df)).apply(
        select_columns(scores_df, *KEY_COLUMNS, "etf_score"), winsorize_and_rank
    )


def build_signal_table(
    scores_df: DataFrame,
    date_groups: Groups | None = None,
    rule: SignalRule = SignalRule(),
) -> DataFrame:
    """Return every score with its long signal under both missing-score policies."""
    signals_df = with_columns(
        add_robust_scores(scores_df, date_groups, rule),
        signal=threshold_signal_sql(rule.min_z, rule.min_rank),
        signal_skip=threshold_signal_sql(rule.min_z, rule.min_rank, z="robust_z_skip"),
    )
    return select_columns(signals_df, *SIGNALS)


def compute_long_short_signals(
    scores_df: DataFrame,
    date_groups: Groups | None = None,
    rule: SignalRule = SignalRule(),
) -> DataFrame:
    """Return the rows with a long (1) or short (-1) signal, ignoring missing scores."""
    signals_df = select_columns(
        add_robust_scores(scores_df, date_groups, rule),
        *KEY_COLUMNS,
        robust_z="robust_z_skip",
        score_rank="score_rank",
        signal=threshold_signal_sql(rule.min_z, rule.min_rank, -1, "robust_z_skip"),
    )
    return signals_df.filter("signal != 0")


def flag_top_scores(
    scores_df: DataFrame,
    date_groups: Groups | None = None,
    rule: SignalRule = SignalRule(),
    top_n: int = 10,
) -> DataFrame:
    """Rank rows within each date by raw and winsorized score, and flag the ``top_n`` in each ranking."""

    def add_ranks(df: DataFrame, groups: Groups) -> DataFrame:
        df = winsorize(
            df, "etf_score", rule.lower_quantile, rule.upper_quantile, groups
        )
        df = add_average_rank(
            df, "etf_score", "score_place", descending=True, groups=groups
        )
        return groups.apply(
            df,
            lambda subset_df, subset_groups: add_average_rank(
                subset_df, "clipped", "rank_place", True, subset_groups
            ),
        )

    return select_columns(
        (date_groups or profile_date_groups(scores_df)).apply(scores_df, add_ranks),
        *KEY_COLUMNS,
        "score_place",
        "rank_place",
        by_score=f"coalesce(score_place <= {top_n}, false)",
        by_rank=f"coalesce(rank_place <= {top_n}, false)",
    )
