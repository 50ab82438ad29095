"""Check that sampled and approximate queries stay within their documented error bounds."""

import numpy as np
import pytest

from factorloom.queries import data_quality, profiling
from factorloom.queries.inputs_sql import FINITE_SCORES, STOCK_PANEL
from factorloom.queries.loading_sql import UNIFIED_FEED_BARS
from tests.support import data_dir, run_sql


@pytest.fixture(params=["odd rows", "sf0.1"])
def inputs(request, market):
    return market.path if request.param == "odd rows" else data_dir(request.param)


def assert_rank_within(
    values, estimate: float, p: float, relative_error: float
) -> None:
    assert (values < estimate).sum() <= (p + relative_error) * len(values) + 1
    assert (values <= estimate).sum() >= (p - relative_error) * len(values) - 1


def test_score_quantiles_within_rank_error(spark, inputs):
    scores_sql = (
        f"SELECT *, strftime(trade_date, '%Y-%m') AS month FROM ({FINITE_SCORES})"
    )
    scores = run_sql(inputs, scores_sql).to_pandas()
    scores_by_period = {
        "all": scores.etf_score,
        **dict(iter(scores.groupby("month").etf_score)),
    }
    actual = profiling.approx_score_quantiles(spark, inputs).collect()
    assert (
        len({(row.period, row.pct) for row in actual})
        == len(actual)
        == 9 * len(scores_by_period)
    )
    for row in actual:
        assert row.n_scores == len(scores_by_period[row.period])
        assert_rank_within(
            scores_by_period[row.period], row.estimate, row.pct / 100, 0.001
        )


def test_return_fences_within_rank_error(spark, inputs):
    bars = (
        run_sql(inputs, STOCK_PANEL).to_pandas().dropna(subset=["etf_code", "pct_chg"])
    )
    returns_by_fund = dict(iter(bars.groupby("etf_code").pct_chg))
    actual = data_quality.approx_return_fences(spark, inputs).collect()
    assert sorted(row.etf_code for row in actual) == sorted(returns_by_fund)
    for row in actual:
        returns = returns_by_fund[row.etf_code]
        fence_offset = 1.5 * (row.q3 - row.q1)
        assert_rank_within(returns, row.q1, 0.25, 0.005)
        assert_rank_within(returns, row.q3, 0.75, 0.005)
        assert (row.lower_fence, row.upper_fence) == (
            row.q1 - fence_offset,
            row.q3 + fence_offset,
        )
        assert row.n_bars == len(returns)
        assert (
            row.n_outliers == (~returns.between(row.lower_fence, row.upper_fence)).sum()
        )


def test_feed_coverage_approximates_exact_counts(spark, inputs):
    exact_counts = run_sql(
        inputs,
        f"""
        SELECT kind, period, count(*), count(DISTINCT ts_code), count(DISTINCT (ts_code, trade_date))
        FROM (SELECT *, unnest(['all', strftime(trade_date, '%Y-%m')]) AS period FROM ({UNIFIED_FEED_BARS}))
        WHERE ts_code IS NOT NULL AND trade_date IS NOT NULL GROUP BY kind, period ORDER BY kind, period""",
    )
    actual = sorted(data_quality.approx_feed_coverage(spark, inputs).collect())
    for row, expected in zip(
        actual, exact_counts.to_pandas().itertuples(index=False), strict=True
    ):
        assert row[:3] == expected[:3]
        assert row[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_sample_is_uniform(spark, inputs):
    scores = run_sql(inputs, FINITE_SCORES).to_pandas()
    sample = profiling.score_sample(spark, inputs).toArrow().to_pandas()
    assert (
        len(sample.drop_duplicates().merge(scores))
        == len(sample)
        == min(5_000, len(scores))
    )
    for name in scores.columns:
        points = np.unique(scores[name])
        ecdfs = [
            np.searchsorted(np.sort(df[name]), points, "right") / len(df)
            for df in (sample, scores)
        ]
        assert np.abs(ecdfs[0] - ecdfs[1]).max() < 0.04
