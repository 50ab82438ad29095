"""Queries that evaluate the quality of scores and factors."""

from pyspark.sql import DataFrame, SparkSession

from factorloom.operators import backtest, evaluation, ic
from factorloom.operators.cross_section import filter_top_n, profile_date_groups
from factorloom.operators.panel import union_batches
from factorloom.queries.inputs import Inputs

HORIZONS = (1, 7, 21)
IC_WINDOWS = (20, 60, 120, 250)
Z_THRESHOLD_TENTHS = (5, 8, 15, 20)
RANK_THRESHOLD_TENTHS = (5, 6, 8)


def score_rank_ic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each date's rank IC between scores and forward returns over 1, 7 and 21 bars."""
    inputs = Inputs(spark, data_dir)
    date_groups = profile_date_groups(inputs.read("outside_scores"))
    return evaluation.compute_rank_ic(
        inputs.scores(), date_groups, inputs.series("fund_bars"), HORIZONS
    )


def score_quintile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute next-bar returns by date and score quintile."""
    inputs = Inputs(spark, data_dir)
    scores, date_groups = inputs.cross_sections("outside_scores")
    return evaluation.compute_quintile_returns(
        scores, date_groups, inputs.series("fund_bars")
    )


def signal_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute signal counts and next-bar returns for each pair of z-score and rank thresholds."""
    inputs = Inputs(spark, data_dir)
    scores, date_groups = inputs.cross_sections("outside_scores")
    return evaluation.sweep_signal_thresholds(
        scores,
        date_groups,
        inputs.series("fund_bars"),
        Z_THRESHOLD_TENTHS,
        RANK_THRESHOLD_TENTHS,
    )


def score_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the score rank correlation and top-ten turnover between consecutive dates."""
    inputs = Inputs(spark, data_dir)
    return evaluation.compute_score_stability(
        inputs.scores(), profile_date_groups(inputs.read("outside_scores"))
    )


def lookahead_bias_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure, per month, how much look-ahead bias from the same-day IC inflates top-ten returns."""
    return evaluation.measure_lookahead_bias(Inputs(spark, data_dir).factors())


def model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score funds from their bars and backtest the top-ten strategy, with and without look-ahead bias."""
    inputs = Inputs(spark, data_dir)
    prices, summaries = inputs.typed("fund_bars"), []
    for lag, scores in evaluation.compute_scores_by_lag(inputs.factors()).items():
        performance = backtest.BacktestSummarizer(
            prices, scores, filter_top_n(scores, "etf_score")
        ).performance()
        summary = backtest.summarize_performance(performance)
        summaries.append(summary.selectExpr(f"{lag} AS ic_lag", "*"))
    return union_batches(*summaries)


def ic_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the strength and stability of each factor's IC across four rolling window sizes."""
    return ic.sweep_ic_windows(Inputs(spark, data_dir).factors(), IC_WINDOWS)


def factor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise factor correlations to identify redundant factors."""
    return evaluation.compute_factor_correlations(Inputs(spark, data_dir).factors())
