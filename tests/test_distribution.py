from statistics import NormalDist

import numpy as np
import pytest

from factorloom.operators import distribution
from factorloom.queries import profiling
from factorloom.queries.inputs_sql import FINITE_SCORES
from factorloom.queries.profiling_sql import normality_sql
from factorloom.sources.scratch import collect_to_local_df
from tests.support import (
    assert_tables_equal,
    data_dir,
    frame,
    collect_sorted_rows,
    run_sql,
)


def values(spark, **groups):
    records = [(g, x) for g, xs in groups.items() for x in xs]
    return frame(
        spark,
        {"id": "int", "g": "string", "x": "double"},
        [(n, *r) for n, r in enumerate(records)],
    )


def test_shape_moments_with_nulls_constants_and_small_groups(spark):
    df = values(spark, a=[1, 2, 3, 4, 100, None], b=[0.1] * 9, c=[1, 2], d=[1, 2, 3])
    assert collect_sorted_rows(
        distribution.compute_shape_moments(df.repartition(3), "x", ["g"])
    ) == [
        ("a", 5, pytest.approx(2.23239591), pytest.approx(4.98686596)),
        ("b", 9, 0, 0),
        ("c", 2, None, None),
        ("d", 3, pytest.approx(0), None),
    ]
    assert (
        collect_sorted_rows(
            distribution.compute_normality_k2(df, "x", ["g"]), "k2", "k2_p"
        )
        == [(None, None)] * 4
    )
    assert collect_sorted_rows(distribution.profile_missing_values(df, ["x"])) == [
        ("x", 20, 19, 1, 0.05)
    ]


def test_k2_false_positive_rate_matches_significance_level(spark):
    samples = {
        f"s{n}": sample
        for n, sample in enumerate(np.random.default_rng(0).normal(size=(2_000, 40)))
    }
    k2_df = distribution.compute_normality_k2(values(spark, **samples), "x", ["g"])
    assert k2_df.filter("k2_p < 0.05").count() / 2_000 == pytest.approx(0.05, abs=0.02)


def test_iqr_fences_whiskers_and_outliers(spark):
    df = values(spark, a=[1, 2, 3, 4, 100, None], on_fence=[1, 2, 3, 4, 7])
    fences = distribution.compute_iqr_fences(df, "x", ["g"])
    summary_columns = (
        "g",
        "lower_fence",
        "upper_fence",
        "lower_whisker",
        "upper_whisker",
        "n_outliers",
    )
    summaries = collect_sorted_rows(
        distribution.compute_box_summary(df, "x", fences), *summary_columns
    )
    assert summaries == [("a", -1, 7, 1, 4, 1), ("on_fence", -1, 7, 1, 7, 0)]
    assert collect_sorted_rows(
        distribution.find_iqr_outliers(df, "x", fences), "x", "side", "excess"
    ) == [(100, "high", 93)]


def test_histogram_keeps_empty_bins_and_uses_one_bin_for_constant_group(spark):
    df = values(spark, a=[0, 0, 0, 0, 0, 0, 0, 2, 3], b=[5, 5, 5, 5], c=[None])
    assert collect_sorted_rows(distribution.histogram(df, "x", ["g"])) == [
        ("a", 0, 0, 1, 7),
        ("a", 1, 1, 2, 0),
        ("a", 2, 2, 3, 2),
        ("b", 0, 5, 5, 4),
    ]


def test_kde_matches_brute_force_and_skips_constant_group(spark):
    sample = np.append(np.random.default_rng(1).normal(size=300), 80)
    kde_df = distribution.compute_kde(
        values(spark, a=sample, constant=[2, 2]), "x", ["g"], points=50
    )
    bandwidth = sample.std(ddof=1) * len(sample) ** -0.2
    grid = np.linspace(sample.min(), sample.max(), 50)
    expected = [
        (point, np.mean([NormalDist(x, bandwidth).pdf(point) for x in sample]))
        for point in grid
    ]
    np.testing.assert_allclose(
        collect_sorted_rows(kde_df, "grid_value", "density"), expected, atol=1e-13
    )


def test_ecdf_treats_signed_zeros_as_equal(spark):
    ecdf_df = distribution.compute_ecdf(values(spark, a=[-0.0, 0.0, 2, -1, None]), "x")
    assert collect_sorted_rows(ecdf_df) == [
        (-1, 1, 1, 0.25, 4),
        (0, 2, 3, 0.75, 4),
        (2, 1, 4, 1, 4),
    ]


def test_qq_fit_is_null_for_single_value(spark):
    ecdf_df = collect_to_local_df(
        distribution.compute_ecdf(values(spark, a=[3]), "x", ["g"])
    )
    assert collect_sorted_rows(distribution.compute_qq_normal(ecdf_df, "x", ["g"])) == [
        ("a", 1, 3, 0, None)
    ]


def test_qq_query_matches_numpy_reference(spark, market, either_way):
    scores = np.sort(run_sql(market.path, FINITE_SCORES)["etf_score"])
    ranks = np.arange(1, len(scores) + 1)
    positions = (ranks - 0.3175) / (len(scores) + 0.365)
    positions[-1] = 0.5 ** (1 / len(scores))
    positions[0] = 1 - positions[-1]
    quantiles = np.array([NormalDist().inv_cdf(p) for p in positions])
    expected = np.column_stack(
        [
            ranks,
            scores,
            quantiles,
            np.polyval(np.polyfit(quantiles, scores, 1), quantiles),
        ]
    )
    np.testing.assert_allclose(
        collect_sorted_rows(profiling.score_qq_normal(spark, market.path)),
        expected,
        atol=1e-10,
    )


def test_sample_normality_splits_all_scores_into_separately_tested_samples(
    spark, market
):
    expected = run_sql(market.path, normality_sql(FINITE_SCORES, "'all'")).drop_columns(
        "key"
    )
    assert_tables_equal(
        profiling.score_sample_normality(spark, market.path).drop("sample_no"), expected
    )
    sample_sizes = [
        row.n_scores
        for row in profiling.score_sample_normality(spark, data_dir("sf0.1")).collect()
    ]
    assert sum(sample_sizes) == run_sql(data_dir("sf0.1"), FINITE_SCORES).num_rows
    assert 4_500 < min(sample_sizes) <= max(sample_sizes) < 5_500
