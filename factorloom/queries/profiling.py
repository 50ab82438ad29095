"""Queries that profile the distributions of scores and factors."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from factorloom.functions.dates import format_month
from factorloom.functions.sql import with_columns, select_columns, quoted, stack, text
from factorloom.models.huber import huber_center
from factorloom.operators import distribution
from factorloom.operators.factors import get_factor_names
from factorloom.operators.panel import (
    split_into_samples,
    drop_missing,
    sample_keys,
    fill_missing_cases,
)
from factorloom.plans import reports
from factorloom.queries.inputs import AS_OF, Inputs
from factorloom.sources.csv import write_csv
from factorloom.sources.scratch import materialize

_SCORE_COLUMN = "etf_score"
_SCORE_COLUMN_RENAMES = {
    "n_valid": "n_scores",
    "n_values": "n_scores",
    "median": "median_score",
    "mean_value": "mean_score",
    "grid_value": "grid_score",
    "fitted_value": "fitted_score",
}


def score_distribution_report(
    spark: SparkSession, data_dir: str, run_date: dt.date = AS_OF
) -> DataFrame:
    """Report the missing rate, moments, quantiles, normality and outliers of all scores from their CSV export."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.new_warehouse()
    write_csv(inputs.typed("outside_scores"), warehouse.export("scores"))
    report_location = warehouse.report("score_distribution")
    return reports.build_score_distribution_report(
        warehouse.export("scores"), report_location, run_date
    )


def score_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic uniform sample of 5,000 scores."""
    return sample_keys(drop_missing(Inputs(spark, data_dir).read("outside_scores")))


def score_sample_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the scores into samples of about 5,000 and run the K-squared normality test on each.

    A single test on all scores would reject normality for even a negligible deviation.
    """
    samples = split_into_samples(_materialize_scores(spark, data_dir))
    return distribution.compute_normality_k2(
        samples, _SCORE_COLUMN, ["sample_no"]
    ).withColumnsRenamed(_SCORE_COLUMN_RENAMES)


def score_normality_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each date's scores for normality to check whether z-score thresholds are reliable."""
    scores = drop_missing(Inputs(spark, data_dir).scores())
    return distribution.compute_normality_k2(
        scores, _SCORE_COLUMN, ["trade_date"]
    ).withColumnsRenamed(_SCORE_COLUMN_RENAMES)


def score_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics of the scores, overall and per month."""
    scores = with_columns(
        _materialize_scores(spark, data_dir), period=format_month("trade_date")
    )
    overall, monthly = (
        distribution.compute_box_summary(
            scores,
            _SCORE_COLUMN,
            distribution.compute_iqr_fences(scores, _SCORE_COLUMN, group_cols),
        )
        for group_cols in ([], ["period"])
    )
    box_stats = with_columns(overall.filter("n_valid > 0"), period="'all'").unionByName(
        monthly
    )
    stat_cols = (
        "n_valid",
        "lower_whisker",
        "q1",
        "median",
        "q3",
        "upper_whisker",
        "n_below",
        "n_above",
    )
    return select_columns(box_stats, "period", *stat_cols).withColumnsRenamed(
        _SCORE_COLUMN_RENAMES
    )


def score_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scores outside the IQR fences computed over all scores."""
    scores = _materialize_scores(spark, data_dir)
    return distribution.find_iqr_outliers(
        scores, _SCORE_COLUMN, distribution.compute_iqr_fences(scores, _SCORE_COLUMN)
    )


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of all scores with equal-width bins."""
    return distribution.histogram(
        _materialize_scores(spark, data_dir), _SCORE_COLUMN
    ).withColumnsRenamed(_SCORE_COLUMN_RENAMES)


def score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of all scores."""
    return distribution.compute_kde(
        _materialize_scores(spark, data_dir), _SCORE_COLUMN
    ).withColumnsRenamed(_SCORE_COLUMN_RENAMES)


def score_ecdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the empirical CDF of all scores at each distinct score."""
    return distribution.compute_ecdf(
        _materialize_scores(spark, data_dir), _SCORE_COLUMN
    ).drop("n_valid")


def score_qq_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normal Q-Q plot points for all scores, with a fitted line."""
    ecdf = materialize(
        distribution.compute_ecdf(_materialize_scores(spark, data_dir), _SCORE_COLUMN)
    )
    return distribution.compute_qq_normal(ecdf, _SCORE_COLUMN).withColumnsRenamed(
        _SCORE_COLUMN_RENAMES
    )


def score_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty cells of the fund-by-date score heatmap."""
    scores = Inputs(spark, data_dir).typed("outside_scores")
    return distribution.build_score_heatmap(scores).withColumnsRenamed(
        _SCORE_COLUMN_RENAMES
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate score quantiles, overall and per month, in a single pass."""
    scores = distribution.explode_periods(Inputs(spark, data_dir).scores())
    estimates = distribution.approx_quantiles(scores, _SCORE_COLUMN, ["period"])
    return select_columns(
        estimates, "period", "pct", "n_valid", "estimate"
    ).withColumnsRenamed(_SCORE_COLUMN_RENAMES)


def huber_score_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the robust Huber location estimate of each date's scores."""
    return huber_center(Inputs(spark, data_dir).scores())


def factor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each factor to show which ones are usable."""
    factors = materialize(Inputs(spark, data_dir).factors())
    factor_names = get_factor_names(factors)
    count_cols = ["n_valid", "n_missing"]
    unpivoted = stack(
        factors,
        [],
        ["factor", "value"],
        [(text(name), quoted(name)) for name in factor_names],
    )
    profile = distribution.describe_scores(
        unpivoted, "value", ["factor"], percents=(1, 25, 50, 75, 99)
    )
    stats = select_columns(
        profile,
        *(
            "factor",
            *count_cols,
            "missing_share",
            "mean_value",
            "sd_value",
            "min_value",
            "max_value",
        ),
        *("p01", "p25", "p50", "p75", "p99", "skewness", "kurtosis"),
    )
    return fill_missing_cases(
        stats, zip(factor_names), {"factor": "string"}, count_cols
    )


def _materialize_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(drop_missing(Inputs(spark, data_dir).scores()))
