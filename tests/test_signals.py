import random

import pandas as pd
import pytest

from factorloom.operators.cross_section import (
    filter_top_n,
    robust_z,
    top_n,
    winsorize,
    add_zscores,
)
from factorloom.operators.signals import compute_long_short_signals, build_signal_table
from factorloom.settings import SignalRule
from factorloom.sources.schemas import SCORES
from tests.support import column, day, frame, collect_sorted_rows


def make_single_date_scores(spark, *scores):
    return frame(
        spark, SCORES, [(f"F{n:04d}", day(0), score) for n, score in enumerate(scores)]
    )


def collect_columns_by_code(df, *columns):
    return [
        list(values)
        for values in zip(*collect_sorted_rows(df, "ts_code", *columns), strict=True)
    ][1:]


def test_signal_table_matches_worked_example(spark, either_way):
    zscores, ranks, signals = collect_columns_by_code(
        build_signal_table(make_single_date_scores(spark, 1, 2, 3, 4, 100)),
        "robust_z",
        "score_rank",
        "signal",
    )
    assert zscores == pytest.approx(
        [-1.322002, -0.674491, 0, 0.674491, 62.835559], abs=1e-6
    )
    assert ranks == pytest.approx([-0.6, -0.2, 0.2, 0.6, 1])
    assert signals == [0, 0, 0, 0, 1]


def test_null_score_suppresses_signals_for_date_unless_nulls_are_skipped(spark):
    signals_df = build_signal_table(
        make_single_date_scores(spark, 1, 2, 3, 4, 100, None)
    )
    zscores, ranks, signals, skip_null_signals = collect_columns_by_code(
        signals_df, "robust_z", "score_rank", "signal", "signal_skip"
    )
    assert (zscores, signals, skip_null_signals) == (
        [None] * 6,
        [0] * 6,
        [0, 0, 0, 0, 1, 0],
    )
    assert ranks == pytest.approx([-0.6, -0.2, 0.2, 0.6, 1, None])


def test_winsorize_preserves_nulls(spark):
    clipped = column(
        winsorize(make_single_date_scores(spark, 1, 2, 3, 4, 100, None), "etf_score"),
        "clipped",
        "ts_code",
    )
    assert clipped == pytest.approx([1.04, 2, 3, 4, 96.16, None])


def test_robust_zscore_is_null_for_zero_mad_or_null_input(spark):
    assert collect_columns_by_code(
        robust_z(make_single_date_scores(spark, 5, 5, 5, 5, 9), "etf_score"), "robust_z"
    ) == [[None] * 5]
    assert collect_columns_by_code(
        robust_z(make_single_date_scores(spark, 1, 2, 3, None), "etf_score"), "robust_z"
    ) == [[None] * 4]
    with pytest.raises(ValueError):
        robust_z(make_single_date_scores(spark, 1), "etf_score", null_policy="ignore")


def test_zscore_requires_two_distinct_values(spark):
    for scores in ([3.0], [0.1] * 37):
        zscores = collect_columns_by_code(
            add_zscores(
                make_single_date_scores(spark, *scores).repartition(5), ["etf_score"]
            ),
            "etf_score_z",
        )
        assert zscores == [[None] * len(scores)]
    assert collect_columns_by_code(
        add_zscores(make_single_date_scores(spark, 1, 2, 3, None), ["etf_score"]),
        "etf_score_z",
    ) == [[-1, 0, 1, None]]


def test_signal_thresholds_are_inclusive_and_configurable(spark):
    scores_df = make_single_date_scores(spark, *range(10), None)
    assert collect_sorted_rows(
        compute_long_short_signals(scores_df), "ts_code", "signal"
    ) == [("F0000", -1), ("F0008", 1), ("F0009", 1)]
    assert collect_sorted_rows(
        compute_long_short_signals(scores_df, rule=SignalRule(min_rank=0.9)), "ts_code"
    ) == [("F0009",)]


@pytest.mark.parametrize(
    ("scores", "picked"),
    [
        ((9, 8, 8, 7), 1),
        ((9, 9, 9, 7), 3),
        ((9, 9, 9, 9, 9, 9), 0),
        ((None, 1), 1),
        ((None,), 0),
    ],
)
def test_top_n_includes_all_or_none_of_tied_rows(spark, scores, picked):
    flags = column(
        top_n(make_single_date_scores(spark, *scores), "etf_score", n=2),
        "picked",
        "ts_code",
    )
    assert (flags.count(True), flags.count(False)) == (picked, len(scores) - picked)


def test_filter_top_n_matches_pandas_rank(spark):
    rng = random.Random(5)
    records = [
        (f"F{n}", day(d), float(rng.randrange(d + 1)))
        for d in range(40)
        for n in range(50)
    ]
    scores_pdf = pd.DataFrame(records, columns=list(SCORES))
    scores_pdf["place"] = scores_pdf.groupby("trade_date")["etf_score"].rank(
        ascending=False
    )
    expected = sorted(
        scores_pdf[scores_pdf["place"] <= 5].itertuples(index=False, name=None)
    )
    assert (
        collect_sorted_rows(filter_top_n(frame(spark, SCORES, records), "etf_score", 5))
        == expected
    )


@pytest.mark.parametrize(("n_funds", "by_rank"), [(1_900, 19), (1_901, 0)])
def test_winsorization_ties_leave_top_ten_empty_for_large_universe(
    spark, n_funds, by_rank
):
    signals_df = build_signal_table(make_single_date_scores(spark, *range(n_funds)))
    assert filter_top_n(signals_df, "score_rank").count() == by_rank
    assert filter_top_n(signals_df, "etf_score").count() == 10
