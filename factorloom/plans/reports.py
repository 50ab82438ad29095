"""Build backtest and score distribution reports from CSV files produced by any tool."""

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame

from factorloom.functions.sql import (
    aggregate,
    with_columns,
    select_columns,
    stack,
    text,
)
from factorloom.operators import backtest, distribution
from factorloom.operators.calendar import Calendar
from factorloom.operators.cross_section import top_n
from factorloom.operators.joins import GroupStats
from factorloom.operators.panel import (
    clean_panel_strict,
    find_common_keys,
    parse_panel,
    fill_missing_cases,
)
from factorloom.plans.parallel import run_concurrently
from factorloom.settings import TradingRule
from factorloom.sources.csv import read_panel
from factorloom.sources.folders import Folder
from factorloom.sources.parquet import publish, read_table, overwrite_table
from factorloom.sources.schemas import KEY_COLUMNS
from factorloom.sources.scratch import materialize, collect_to_local_df, scratch_scope

# The raw score is needed as a second rule because the clipped rank selects no funds in a large universe.
PICK_RULES = ("score_rank", "etf_score")

_SCORE_COLUMN = "etf_score"
_EQUITY_CURVE_COLUMNS = (
    "trade_date",
    "held",
    "bought",
    "sold",
    "bar_return",
    "account_value",
    "cum_return",
    "drawdown",
)


def build_backtest_report(
    price_file: Folder,
    score_file: Folder,
    target: Folder,
    config: TradingRule = TradingRule(),
) -> DataFrame:
    """Backtest each pick rule, write every account's daily equity curve, and return a summary per rule.

    Besides code and date, the price file needs ``close`` and the score file needs the ``PICK_RULES`` columns.
    Fails if the files contain conflicting prices or scores for the same fund and date.
    """
    account_keys = ["ts_code", "pick_rule"]
    with scratch_scope():
        prices, scores = run_concurrently(
            target.spark,
            lambda: materialize(parse_panel(read_panel(price_file, ["close"]))),
            lambda: materialize(
                clean_panel_strict(read_panel(score_file, PICK_RULES), PICK_RULES)
            ),
        )
        picks = scores
        for name in PICK_RULES:
            picks = top_n(picks, name, config.picks, f"by_{name}")
        calendar = Calendar.of(find_common_keys(prices, scores, "trade_date"))
        aligned_panels = stack(
            backtest.align_panels(prices, picks.drop(*PICK_RULES), calendar),
            [*KEY_COLUMNS, "close"],
            ["pick_rule", "picked"],
            [(text(name), f"by_{name}") for name in PICK_RULES],
        )
        equity_curves = publish(
            select_columns(
                backtest.simulate_accounts(aligned_panels, config, account_keys),
                *account_keys,
                *_EQUITY_CURVE_COLUMNS,
            ),
            target,
        )
    performance = backtest.compute_account_performance(
        equity_curves, config.periods_per_year, account_keys
    )
    summary = backtest.summarize_performance(performance, ["pick_rule"])
    return fill_missing_cases(
        summary, zip(PICK_RULES), {"pick_rule": "string"}, ["n_funds", "n_buys"]
    )


def build_score_distribution_report(
    score_file: Folder, target: Folder, run_date: dt.date
) -> DataFrame:
    """Write a one-row profile of the scores, plus chart data, under the run date and return the profile.

    Moments are computed while the scores are materialized, and quantiles while their ranks are written. The
    charts reuse these statistics, and charts that don't need ranks run concurrently with the ranking.
    """
    output_folder = target / run_date.isoformat()
    with scratch_scope():
        validated_scores = clean_panel_strict(
            read_panel(score_file, [_SCORE_COLUMN]), [_SCORE_COLUMN]
        )
        scores, moments = distribution.materialize_with_moments(
            validated_scores, _SCORE_COLUMN, materialize
        )
        order_stats, moment_stats, *_ = run_concurrently(
            target.spark,
            lambda: _write_ranked_charts(
                scores, moments.first().n_total, output_folder
            ),
            lambda: GroupStats(distribution.describe_moments(moments), by=()),
            lambda: _write_binned_charts(scores, moments, output_folder),
            lambda: overwrite_table(
                distribution.build_score_heatmap(scores), output_folder / "heatmap"
            ),
        )
    aliases = {
        f"{stat}_score": f"{stat}_value" for stat in ("mean", "sd", "min", "max")
    }
    report = select_columns(
        with_columns(moment_stats.attach(order_stats.drop("n_valid")), **aliases),
        *("n_total", "n_valid", "n_missing", "missing_share"),
        *aliases,
        *(f"p{percentile:02d}" for percentile in distribution.DEFAULT_PERCENTILES),
        *("skewness", "kurtosis", "k2", "k2_p"),
        *("lower_fence", "upper_fence", "n_outliers", "outlier_share"),
    )
    return publish(report, output_folder / "summary")


def review_strategy(
    price_file: Folder,
    score_file: Folder,
    target: Folder,
    run_date: dt.date,
    config: TradingRule = TradingRule(),
) -> DataFrame:
    """Write both reports and return daily position counts, trade counts and mean cumulative return per pick rule."""
    run_concurrently(
        target.spark,
        lambda: overwrite_table(
            build_backtest_report(price_file, score_file, target / "curves", config),
            target / "backtest",
        ),
        lambda: build_score_distribution_report(
            score_file, target / "score_distribution", run_date
        ),
    )
    return aggregate(
        read_table(target / "curves"),
        ["pick_rule", "trade_date"],
        n_held="count_if(held)",
        n_buys="count_if(bought)",
        n_sells="count_if(sold)",
        mean_cum_return="avg(cum_return)",
    )


def _write_ranked_charts(scores: DataFrame, n_total: int, folder: Folder) -> DataFrame:
    """Write the ECDF, box plot and Q-Q plot data, and return one row of box plot statistics and quantiles."""
    ranked = distribution.compute_ecdf(scores, _SCORE_COLUMN, n_rows=n_total)
    ecdf, quantiles = distribution.materialize_with_quantiles(
        ranked, _SCORE_COLUMN, partial(publish, target=folder / "ecdf")
    )
    fences = distribution.compute_fences_from_quartiles(
        with_columns(quantiles, q1="p25", median="p50", q3="p75")
    )
    stats = collect_to_local_df(
        distribution.compute_box_summary_and_qq_fit(ecdf, _SCORE_COLUMN, fences)
    )
    run_concurrently(
        folder.spark,
        lambda: overwrite_table(
            stats.drop(*quantiles.columns, "_slope", "_intercept"), folder / "box"
        ),
        lambda: overwrite_table(
            distribution.compute_qq_normal(ecdf, _SCORE_COLUMN, figures=stats),
            folder / "qq",
        ),
    )
    return stats


def _write_binned_charts(scores: DataFrame, moments: DataFrame, folder: Folder) -> None:
    histogram, density = distribution.compute_histogram_and_kde(
        scores, _SCORE_COLUMN, moments
    )
    overwrite_table(histogram, folder / "histogram")
    overwrite_table(density, folder / "density")
