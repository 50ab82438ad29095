import math
import random
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from factorloom.functions.sql import with_columns
from factorloom.kernels.rolling_correlation import CorrelationSpec, append_correlations
from factorloom.operators.factors import build_factor_table
from factorloom.operators.ic import (
    build_ic_table,
    build_ic_table_with_pair_counts,
    ic_to_wide,
)
from factorloom.operators.panel import clean_panel
from factorloom.operators.scoring import (
    add_composite_score,
    compute_score_attribution,
    score_factors,
    score_table,
)
from factorloom.settings import IcRule
from factorloom.sources.schemas import ICS, KEY_COLUMNS, PANEL, SCORES, double_fields
from tests.support import (
    make_arrow_table,
    assert_tables_equal,
    day,
    frame,
    collect_sorted_rows,
)


def compute_exact_correlation(pairs: list[tuple], min_pairs: int) -> float | None:
    pairs = [
        tuple(map(Fraction, p))
        for p in pairs
        if all(v is not None and math.isfinite(v) for v in p)
    ]
    if len(pairs) < min_pairs:
        return None
    mean_x, mean_y = (sum(values) / len(pairs) for values in zip(*pairs, strict=True))
    sxy = sum((x - mean_x) * (y - mean_y) for x, y in pairs)
    sxx_syy = sum((x - mean_x) ** 2 for x, _ in pairs) * sum(
        (y - mean_y) ** 2 for _, y in pairs
    )
    return math.copysign(math.sqrt(sxy * sxy / sxx_syy), sxy) if sxx_syy else None


def assert_kernel_matches_reference(
    series: list[list[tuple]], window: int, lag: int, batch_rows: int
) -> None:
    records = [
        (str(code), *pair) for code, pairs in enumerate(series) for pair in pairs
    ]
    table = make_arrow_table(
        {"ts_code": "string", **double_fields(["x", "next_return"])}, records
    )
    batches = append_correlations(
        table.to_batches(batch_rows), [CorrelationSpec("x", window, 2, lag, "ic")]
    )
    expected = [
        compute_exact_correlation(
            pairs[max(0, end - lag - window) : max(0, end - lag)], 2
        )
        for pairs in series
        for end in range(1, len(pairs) + 1)
    ]
    assert pa.Table.from_batches(batches)["ic"].to_pylist() == pytest.approx(
        expected, abs=1e-12
    )


VALUE_STRATEGY = st.sampled_from(
    [None, math.nan, math.inf, 0.0, 0.1, 0.1, 0.1, 0.3, -2.5, 1e-9, 1e12]
)


@settings(deadline=None, database=None, derandomize=True, max_examples=150)
@given(
    st.lists(
        st.lists(st.tuples(VALUE_STRATEGY, VALUE_STRATEGY), min_size=1, max_size=25),
        min_size=1,
        max_size=4,
    ),
    st.integers(2, 9),
    st.integers(0, 2),
    st.integers(1, 40),
)
def test_kernel_matches_exact_arithmetic_for_any_batch_size(
    series, window, lag, batch_rows
):
    assert_kernel_matches_reference(series, window, lag, batch_rows)


def test_kernel_is_numerically_stable_with_large_offset_and_outlier():
    rng = random.Random(1)
    pairs = [(1e9 + rng.gauss(0, 1e-3), rng.gauss(0, 0.01)) for _ in range(200)]
    pairs[70] = (1e18, 1e9)
    assert_kernel_matches_reference([pairs], window=60, lag=0, batch_rows=64)


def test_ic_requires_twenty_pairs_and_non_constant_factor(spark):
    schema = {**PANEL, **double_fields(["twice the.label", "constant", "next_return"])}
    factors_df = frame(
        spark,
        schema,
        [("A", day(n), 2.0 * (n % 7), 0.6, float(n % 7)) for n in range(22)],
    )
    actual = collect_sorted_rows(
        build_ic_table_with_pair_counts(factors_df),
        "trade_date",
        "factor",
        "n_pairs",
        "ts_ic",
    )
    assert actual == [
        (day(n), "twice the.label", n + 1, pytest.approx(1)) for n in (19, 20, 21)
    ]


def test_ic_to_wide_averages_duplicate_keys(spark):
    long_df = frame(
        spark,
        ICS,
        [
            ("A", day(0), "f", 0.25),
            ("A", day(0), "f", 0.75),
            ("A", day(0), "other", 1.0),
        ],
    )
    assert collect_sorted_rows(ic_to_wide(long_df, ["f", "g"]), "f_ic", "g_ic") == [
        (0.5, None)
    ]


def test_composite_score_sums_non_null_terms(spark):
    schema = double_fields(["a_z", "a_ic", "b_z", "b_ic", "c_z", "c_ic", "d_z"])
    df = frame(
        spark, schema, [(1.0, 0.5, -2.0, -0.25, None, 0.9, 5.0), (None, 0.5, 1.0, None)]
    )
    assert collect_sorted_rows(
        add_composite_score(df, "abcd"), "n_terms", "etf_score"
    ) == [(0, None), (2, 1.0)]


@pytest.fixture(scope="module")
def factors(market):
    return market.spark.createDataFrame(
        build_factor_table(clean_panel(market.read("fund_bars"))).toArrow()
    )


def test_fused_staged_and_attributed_scores_match(factors):
    fused_scores = score_factors(factors).select(*SCORES).toArrow()
    assert_tables_equal(score_table(factors, build_ic_table(factors)), fused_scores)
    contribution_totals_df = (
        compute_score_attribution(factors)
        .groupBy(*KEY_COLUMNS)
        .sum("contribution")
        .toDF(*SCORES)
    )
    assert_tables_equal(contribution_totals_df.dropna(), fused_scores.drop_null())


def test_scores_are_invariant_to_factor_scale(factors):
    rescaled_df = with_columns(factors, momentum_7d="1e6 * momentum_7d + 3")
    assert_tables_equal(
        score_factors(rescaled_df).select(*SCORES),
        score_factors(factors).select(*SCORES),
    )


@pytest.mark.parametrize("lag", [0, 1])
def test_only_lagged_scores_avoid_look_ahead_bias(factors, lag):
    def get_scores_on_cutoff_date(factors_df):
        scores_df = score_factors(factors_df, rule=IcRule(lag=lag)).filter(
            "trade_date = DATE '2025-05-06'"
        )
        return [
            score for _, score in collect_sorted_rows(scores_df, "ts_code", "etf_score")
        ]

    point_in_time_scores = get_scores_on_cutoff_date(
        factors.filter("trade_date <= DATE '2025-05-06'")
    )
    assert (
        point_in_time_scores == pytest.approx(get_scores_on_cutoff_date(factors))
    ) is (lag == 1)


def test_ic_config_rejects_invalid_arguments():
    for kwargs in ({"window": 10}, {"min_pairs": 1}, {"lag": -1}):
        with pytest.raises(ValueError):
            IcRule(**kwargs)
