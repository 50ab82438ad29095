"""Evaluate scores and factors for predictive power, stability and redundancy.

``scores_df`` and ``bars_df`` are clean panels, and ``date_groups`` is the result of profiling the scores by date.
"""

from collections.abc import Sequence
from dataclasses import replace
from itertools import combinations, product

from pyspark.sql import DataFrame

from factorloom.functions import indicators
from factorloom.functions.dates import format_month
from factorloom.functions.sql import (
    aggregate,
    with_columns,
    double,
    over,
    select_columns,
    quoted,
    stack,
)
from factorloom.functions.statistics import pearson
from factorloom.operators.backtest import cumulative_product
from factorloom.operators.calendar import Calendar
from factorloom.operators.cross_section import (
    filter_top_n,
    add_rank_bucket,
    compute_spearman,
    top_n,
    zscore_column_name,
    add_zscores,
)
from factorloom.operators.factors import LABEL_COLUMN, get_factor_names
from factorloom.operators.groups import Groups
from factorloom.operators.ic import add_rolling_ic_variants
from factorloom.operators.panel import (
    drop_missing,
    join_panels,
    union_batches,
    fill_missing_cases,
)
from factorloom.operators.scoring import add_composite_score
from factorloom.operators.signals import add_robust_scores
from factorloom.settings import IcRule, SignalRule
from factorloom.sources.schemas import KEY_COLUMNS
from factorloom.sources.scratch import materialize


def compute_rank_ic(
    scores_df: DataFrame,
    date_groups: Groups,
    bars_df: DataFrame,
    horizons: Sequence[int],
) -> DataFrame:
    """Compute the Spearman correlation of score and forward return per date and ``horizon`` (in bars)."""
    returns_df = select_columns(
        bars_df,
        *KEY_COLUMNS,
        **{f"_return{h}": indicators.forward_return(h) for h in horizons},
    )
    long_df = stack(
        join_panels(drop_missing(scores_df, ["etf_score"]), returns_df),
        [*KEY_COLUMNS, "etf_score"],
        ["horizon", "_return"],
        [(h, f"_return{h}") for h in horizons],
    )
    groups = date_groups.refined("horizon")
    correlations_df = compute_spearman(
        long_df.filter("_return IS NOT NULL"), "etf_score", "_return", groups
    )
    return correlations_df.withColumnsRenamed(
        {"n_pairs": "n_funds", "rank_corr": "rank_ic"}
    )


def compute_quintile_returns(
    scores_df: DataFrame, date_groups: Groups, bars_df: DataFrame
) -> DataFrame:
    """Compute the mean next-bar return and the cumulative return per date and score quintile."""
    scored_df = drop_missing(scores_df, ["etf_score"])
    quintiles_df = date_groups.apply(
        scored_df,
        lambda df, groups: add_rank_bucket(df, "etf_score", 5, "quintile", groups),
    )
    daily_df = aggregate(
        join_panels(quintiles_df, _compute_next_returns(bars_df)),
        ["trade_date", "quintile"],
        n_funds="count(*)",
        mean_return="avg(_return)",
    )
    return daily_df.withColumn(
        "cum_return", cumulative_product("1 + mean_return", ["quintile"]) - 1
    )


def sweep_signal_thresholds(
    scores_df: DataFrame,
    date_groups: Groups,
    bars_df: DataFrame,
    z_tenths: Sequence[int],
    rank_tenths: Sequence[int],
    config: SignalRule = SignalRule(),
) -> DataFrame:
    """Count signals and summarize their next-bar returns for each pair of z-score and rank thresholds."""

    def signal_condition(z: int, rank: int) -> str:
        return (
            f"robust_z_skip >= {double(z / 10)} AND score_rank >= {double(rank / 10)}"
        )

    case_schema = {"z_tenths": "int", "rank_tenths": "int"}
    thresholds = list(product(z_tenths, rank_tenths))
    candidates_df = add_robust_scores(scores_df, date_groups, config).filter(
        signal_condition(min(z_tenths), min(rank_tenths))
    )
    outcomes_df = stack(
        join_panels(candidates_df, _compute_next_returns(bars_df), "left"),
        ["_return"],
        [*case_schema, "_fires"],
        [(z, rank, signal_condition(z, rank)) for z, rank in thresholds],
    )
    summary_df = aggregate(
        outcomes_df.filter("_fires"),
        list(case_schema),
        n_signals="count(*)",
        n_returns="count(_return)",
        mean_return="avg(_return)",
        hit_rate="avg(int(_return > 0))",
    )
    return fill_missing_cases(
        summary_df, thresholds, case_schema, ["n_signals", "n_returns"]
    )


def compute_score_stability(
    scores_df: DataFrame, date_groups: Groups, n: int = 10
) -> DataFrame:
    """Compute the rank correlation and top-``n`` turnover between consecutive scored dates."""
    scored_df = materialize(drop_missing(scores_df, ["etf_score"]))
    calendar = Calendar.of(scored_df)
    indexed_df = calendar.number(scored_df)
    is_consecutive = f"{indicators.lag_bars('day_no')} = day_no - 1"

    lagged_df = with_columns(
        indexed_df, _previous=indicators.lag_bars("etf_score"), _follows=is_consecutive
    )
    correlations_df = compute_spearman(
        lagged_df.filter("_follows"), "etf_score", "_previous", date_groups
    )
    top_n_df = with_columns(
        filter_top_n(indexed_df, "etf_score", n), _stayed=is_consecutive
    )
    retention_df = aggregate(
        top_n_df, ["trade_date"], _picks="count(*)", _stayed="count_if(_stayed)"
    )

    daily_df = (
        calendar.frame()
        .join(correlations_df, "trade_date", "left")
        .join(retention_df, "trade_date", "left")
    )
    date_window = over([], "trade_date")
    return select_columns(
        daily_df.fillna(0, ["n_pairs", "_picks", "_stayed"]),
        "trade_date",
        prev_date=f"lag(trade_date) {date_window}",
        n_common="n_pairs",
        rank_corr="rank_corr",
        n_entered="_picks - _stayed",
        n_left=f"lag(_picks) {date_window} - _stayed",
    ).filter("prev_date IS NOT NULL")


def compute_scores_by_lag(
    factors_df: DataFrame, config: IcRule = IcRule()
) -> dict[int, DataFrame]:
    """Compute scores and labels with look-ahead (lag 0) and without (lag 1) in one pass."""
    factor_names = get_factor_names(factors_df)
    configs_by_lag = {lag: replace(config, lag=lag) for lag in (0, 1)}
    scores_df = add_zscores(
        materialize(add_rolling_ic_variants(factors_df, factor_names, configs_by_lag)),
        factor_names,
    )
    for lag in configs_by_lag:
        scores_df = add_composite_score(scores_df, factor_names, lag).withColumnRenamed(
            "etf_score", f"score{lag}"
        )
    materialized_df = materialize(
        select_columns(
            scores_df,
            *KEY_COLUMNS,
            LABEL_COLUMN,
            *(f"score{lag}" for lag in configs_by_lag),
        )
    )
    return {
        lag: select_columns(
            materialized_df, *KEY_COLUMNS, LABEL_COLUMN, etf_score=f"score{lag}"
        )
        for lag in configs_by_lag
    }


def measure_lookahead_bias(
    factors_df: DataFrame, n: int = 10, config: IcRule = IcRule()
) -> DataFrame:
    """Compute each month's mean next return for all scored rows and the top ``n``, with and without look-ahead."""
    flagged_dfs = [
        with_columns(
            top_n(drop_missing(scores_df, ["etf_score"]), "etf_score", n),
            ic_lag=str(lag),
        )
        for lag, scores_df in compute_scores_by_lag(factors_df, config).items()
    ]
    return aggregate(
        with_columns(
            drop_missing(union_batches(*flagged_dfs), [LABEL_COLUMN]),
            period=format_month("trade_date"),
        ),
        ["ic_lag", "period"],
        n_scored="count(*)",
        mean_return=f"avg({LABEL_COLUMN})",
        n_picks="count_if(picked)",
        mean_pick_return=f"avg(IF(picked, {LABEL_COLUMN}, NULL))",
    )


def compute_factor_correlations(factors_df: DataFrame) -> DataFrame:
    """Compute pairwise correlations of the factors' per-date z-scores, over rows where both are non-NULL."""
    factor_names = sorted(get_factor_names(factors_df))
    zscores_df = add_zscores(materialize(factors_df.drop("ts_code")), factor_names)
    return compute_column_correlations(
        select_columns(
            zscores_df,
            **{name: quoted(zscore_column_name(name)) for name in factor_names},
        )
    )


def compute_column_correlations(df: DataFrame) -> DataFrame:
    """Compute pairwise column correlations over rows where both are non-NULL; NULL if either is constant."""
    column_pairs = list(combinations(df.columns, 2))
    cases = [(index, quoted(a), quoted(b)) for index, (a, b) in enumerate(column_pairs)]
    long_df = stack(df, [], ["_case", "a", "b"], cases).filter(
        "a IS NOT NULL AND b IS NOT NULL"
    )
    summary_df = aggregate(
        long_df, ["_case"], n_pairs="count(*)", correlation=pearson("a", "b")
    )
    return fill_missing_cases(
        summary_df,
        column_pairs,
        {"factor_a": "string", "factor_b": "string"},
        ["n_pairs"],
    )


def _compute_next_returns(bars_df: DataFrame) -> DataFrame:
    return select_columns(
        bars_df, *KEY_COLUMNS, _return=indicators.forward_return()
    ).filter("_return IS NOT NULL")
