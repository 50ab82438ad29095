import datetime as dt

import numpy as np
import pandas as pd
import pytest

from factorloom.models import direction, interactions, ridge
from factorloom.models.huber import huber_center
from factorloom.models.principal_components import principal_components
from factorloom.models.style_clusters import STYLE_FEATURES, cluster_styles
from factorloom.operators.panel import clean_panel
from factorloom.plans import training
from factorloom.queries import modelling, profiling
from factorloom.queries.inputs import HOLDOUT_START_DATE
from factorloom.queries.inputs_sql import FINITE_SCORES, FUND_PANEL
from factorloom.queries.scoring_sql import CUSTOM_PANEL, FACTOR_TABLE
from factorloom.queries.trading_sql import TOP10_SELECTION
from factorloom.sources.parquet import read_table
from factorloom.sources.schemas import (
    BAR_FACTORS,
    KEY_COLUMNS,
    PANEL,
    SCORES,
    double_fields,
)
from tests.support import (
    CUSTOM_FACTORS_SCHEMA,
    CUSTOM_FACTOR_COLUMNS,
    assert_tables_equal,
    data_dir,
    day,
    frame,
    collect_sorted_rows,
    run_sql,
)


def query_to_pandas(data_path: str, sql: str) -> pd.DataFrame:
    return (
        run_sql(data_path, sql)
        .to_pandas()
        .sort_values(list(KEY_COLUMNS), ignore_index=True)
    )


def collect_last_column(df) -> list:
    return [row[-1] for row in collect_sorted_rows(df)]


def with_intercept(features) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), features])


@pytest.fixture(scope="module")
def examples(market):
    pdf = query_to_pandas(market.path, FACTOR_TABLE)
    feature_columns = list(BAR_FACTORS)
    pdf["label"] = pdf.groupby("ts_code").prev_return.shift(-1)
    pdf["known_on"] = pdf.groupby("ts_code").trade_date.shift(
        -1, fill_value=dt.date.max
    )
    by_date = pdf.groupby("trade_date")[feature_columns]
    pdf[feature_columns] = (
        (pdf[feature_columns] - by_date.transform("mean")) / by_date.transform("std")
    ).fillna(0)
    return pdf


def fit_reference_ridge(examples: pd.DataFrame) -> tuple[np.ndarray, int]:
    labelled = examples.dropna(subset="label")
    penalty_rows = np.sqrt(0.01 * len(labelled)) * np.eye(9)[1:]
    design = np.vstack([with_intercept(labelled[list(BAR_FACTORS)]), penalty_rows])
    return np.linalg.lstsq(design, np.append(labelled.label, np.zeros(8)))[0], len(
        labelled
    )


def test_ridge_weights_match_reference(spark, market, examples):
    weights, n_train = fit_reference_ridge(examples)
    actual = modelling.ridge_factor_weights(spark, market.path).collect()
    assert {row.term: row.weight for row in actual} == pytest.approx(
        dict(zip(["intercept", *BAR_FACTORS], weights, strict=True)), abs=1e-12
    )
    assert {row.n_train for row in actual} == {n_train}


def test_walk_forward_uses_only_labels_known_before_each_month(spark, market, examples):
    expected = []
    for month, month_pdf in examples.groupby(
        examples.trade_date.map(lambda date: date.replace(day=1))
    ):
        weights, n_train = fit_reference_ridge(examples[examples.known_on < month])
        predictions = with_intercept(month_pdf[list(BAR_FACTORS)]) @ weights
        if n_train >= 100:
            prediction_rows = zip(
                month_pdf.ts_code, month_pdf.trade_date, predictions, strict=True
            )
            expected += [
                (code, date, n_train, pytest.approx(value, abs=1e-10))
                for code, date, value in prediction_rows
            ]
    assert collect_sorted_rows(
        modelling.walk_forward_scores(spark, market.path)
    ) == sorted(expected)


def test_saved_ridge_weights_score_new_rows(spark):
    factors_df = frame(
        spark,
        {**PANEL, "prev_return": "double"},
        [(c, day(0), float(n)) for n, c in enumerate("ABC")],
    )
    weights_df = frame(
        spark, ridge.WEIGHTS_SCHEMA, [("intercept", 1.0, 5), ("prev_return", 0.5, 5)]
    )
    assert collect_last_column(
        ridge.predict_returns(ridge.build_ridge_examples(factors_df), weights_df)
    ) == [0.5, 1, 1.5]


def test_principal_components_reconstruct_correlation_matrix(spark, market):
    complete_cases = query_to_pandas(market.path, FACTOR_TABLE)[
        sorted(BAR_FACTORS)
    ].dropna()
    actual = np.array(
        [
            row[2:]
            for row in collect_sorted_rows(
                modelling.factor_principal_components(spark, market.path)
            )
        ]
    )
    eigenvalues = actual[::8, 0]
    eigenvectors = actual[:, 1].reshape(8, 8)
    np.testing.assert_allclose(
        eigenvectors.T @ np.diag(eigenvalues) @ eigenvectors,
        complete_cases.corr(),
        atol=1e-10,
    )
    np.testing.assert_allclose(eigenvectors @ eigenvectors.T, np.eye(8), atol=1e-10)
    assert list(eigenvalues) == sorted(eigenvalues, reverse=True)
    assert (eigenvectors.max(axis=1) == np.abs(eigenvectors).max(axis=1)).all()


def test_principal_components_are_empty_when_a_factor_is_constant(spark):
    factors_df = frame(
        spark,
        {**PANEL, **double_fields("ab")},
        [("A", day(n), float(n), 0.1) for n in range(9)],
    )
    assert principal_components(factors_df).isEmpty()


def fit_reference_huber(scores: np.ndarray) -> tuple:
    median = np.median(scores)
    scale = 1.4826 * np.median(np.abs(scores - median))
    low, high = (scores.min(), scores.max()) if scale else (median, median)
    while (midpoint := (low + high) / 2) not in (low, high):
        too_low = np.clip((scores - midpoint) / scale, -1.345, 1.345).sum() > 0
        low, high = (midpoint, high) if too_low else (low, midpoint)
    return len(scores), median, scale, midpoint


def test_huber_center_matches_reference(spark, market, either_way):
    scores_by_date = (
        query_to_pandas(market.path, FINITE_SCORES).groupby("trade_date").etf_score
    )
    actual = collect_sorted_rows(profiling.huber_score_center(spark, market.path))
    expected = [fit_reference_huber(scores.to_numpy()) for _, scores in scores_by_date]
    np.testing.assert_allclose([row[1:] for row in actual], expected, atol=1e-10)


def test_huber_center_handles_small_samples_and_extreme_values(spark):
    scores_by_date = [
        [5.0],
        [1.0, 2.0],
        [0.0, 0.0, 0.1, 1e9, 1e9],
        [1e12 + n**3 for n in range(7)],
        [1e-200, 3e-200, 1.0],
    ]
    records = [
        (str(n), day(d), score)
        for d, scores in enumerate(scores_by_date)
        for n, score in enumerate(scores)
    ]
    actual = collect_sorted_rows(huber_center(frame(spark, SCORES, records)))
    np.testing.assert_allclose(
        [row[1:] for row in actual],
        [fit_reference_huber(np.array(s)) for s in scores_by_date],
        1e-10,
    )


def test_risk_parity_equalises_risk_contributions(spark, market):
    returns = query_to_pandas(market.path, FUND_PANEL).pivot(
        index="trade_date", columns="ts_code", values="pct_chg"
    )
    picks = query_to_pandas(market.path, TOP10_SELECTION).query("by_score")
    actual = modelling.risk_parity_weights(spark, market.path).toArrow().to_pandas()
    n_checked = 0
    for date in returns.index[59:]:
        selected_codes = sorted(picks.ts_code[picks.trade_date == date])
        window_returns = (
            returns.loc[:date].tail(60).reindex(columns=selected_codes).fillna(0)
        )
        window_returns = window_returns.loc[:, window_returns.nunique() > 1]
        weights = (
            actual[actual.trade_date == date].set_index("ts_code").weight.sort_index()
        )
        assert list(weights.index) == list(window_returns.columns)
        if len(weights):
            risk_contributions = weights * (
                window_returns.cov() * (0.9 + 0.1 * np.eye(len(weights))) @ weights
            )
            assert weights.min() > 0 and weights.sum() == pytest.approx(1)
            assert risk_contributions.min() == pytest.approx(
                risk_contributions.max(), rel=1e-9
            )
            n_checked += len(weights)
    assert n_checked == len(actual) > 100


def test_direction_classifier_matches_gradient_descent(spark, market):
    pdf = query_to_pandas(market.path, CUSTOM_PANEL)
    feature_columns = list(CUSTOM_FACTOR_COLUMNS)
    is_holdout = pdf.trade_date >= HOLDOUT_START_DATE
    train = pdf[~is_holdout & pdf.next_return.notna()]
    stddev = train[feature_columns].std().where(train[feature_columns].nunique() > 1)
    design = with_intercept(
        ((pdf[feature_columns] - train[feature_columns].mean()) / stddev).fillna(0)
    )
    weights = np.zeros(6)
    x = design[train.index]
    is_up = train.next_return.to_numpy() > 0
    for _ in range(500):
        weights -= 2 * (
            x.T @ (1 / (1 + np.exp(-x @ weights)) - is_up) / len(x)
            + 0.002 * np.append(0, weights[1:])
        )
    actual = collect_last_column(modelling.direction_classifier(spark, market.path))
    np.testing.assert_allclose(
        actual, 1 / (1 + np.exp(-design[is_holdout] @ weights)), atol=1e-10
    )


def test_direction_model_converges_on_separable_data_and_is_saved(spark, folder):
    records = [
        ("A", day(n), x, None, None, None, 1.0, x)
        for n, x in enumerate([-2.0, -1.0, 1.0, 40.0] * 3)
    ]
    factors_df = frame(spark, CUSTOM_FACTORS_SCHEMA, records)
    predictions_df = training.train_direction_classifier(
        factors_df, day(8), folder / "model"
    )
    saved_model = direction.DirectionModel.from_table(read_table(folder / "model"))
    assert_tables_equal(
        saved_model.predict(predictions_df.drop("p_up")), predictions_df
    )

    x, p_up = np.array(collect_sorted_rows(predictions_df, "premium_rate", "p_up")).T
    x_scaled = (x - x.mean()) / np.tile(x, 2).std(ddof=1)
    residuals = p_up - (x > 0)
    gradient = (
        residuals.mean(),
        (residuals * x_scaled).mean() + 0.002 * saved_model.weights[1],
    )
    assert gradient == pytest.approx((0, 0), abs=1e-12)
    expected_metrics = (
        4,
        -np.log(1 - np.abs(residuals)).mean(),
        (np.abs(residuals) < 0.5).mean(),
    )
    assert tuple(
        read_table(training.get_metrics_folder(folder / "model")).first()
    ) == pytest.approx(expected_metrics)
    assert training.train_direction_classifier(
        factors_df.where("next_return > 0"), day(8), folder / "none"
    ).isEmpty()


@pytest.mark.parametrize(("scale", "limit"), [("sf0.01", 1.01), ("sf0.1", 0.99)])
def test_return_model_holdout_mse_is_bounded_by_least_squares_baseline(
    spark, scale, limit
):
    pdf = query_to_pandas(data_dir(scale), CUSTOM_PANEL)
    feature_columns = list(CUSTOM_FACTOR_COLUMNS)
    holdout = pdf[pdf.trade_date >= HOLDOUT_START_DATE]
    train = pdf.drop(holdout.index).dropna(subset="next_return")
    design = with_intercept(pdf[feature_columns].fillna(train[feature_columns].mean()))
    baseline = (
        design[holdout.index]
        @ np.linalg.lstsq(design[train.index], train.next_return)[0]
    )
    predictions = np.array(
        collect_last_column(modelling.nonlinear_return_model(spark, data_dir(scale)))
    )
    assert np.isfinite(predictions).all()
    assert ((holdout.next_return - predictions) ** 2).mean() <= limit * (
        (holdout.next_return - baseline) ** 2
    ).mean()


@pytest.mark.parametrize("strength", [0, 1])
def test_return_model_selects_only_the_injected_interaction(spark, folder, strength):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(4_000, 5))
    label = (
        0.2 * x[:, 0] + strength * np.sign(x[:, 1] * x[:, 3]) + rng.normal(size=len(x))
    )
    x[::17, 2], x[:, 4] = np.inf, np.nan
    records = [
        ("A", day(n), *row)
        for n, row in enumerate(np.column_stack([x, label]).tolist())
    ]
    factors_df = clean_panel(
        frame(spark, CUSTOM_FACTORS_SCHEMA, records + records[:50])
    )

    predictions_df = training.train_return_model(
        factors_df, day(3_000), folder / "model"
    )
    saved_model = interactions.InteractionModel.from_table(read_table(folder / "model"))
    assert {tuple(pair) for pair in saved_model.pairs} == (
        {(1, 3)} if strength else set()
    )
    assert_tables_equal(
        saved_model.predict(predictions_df.select(*CUSTOM_FACTORS_SCHEMA)),
        predictions_df,
    )
    metrics = read_table(training.get_metrics_folder(folder / "model")).first()
    assert metrics.model_error <= (0.7 if strength else 1) * metrics.linear_error


def test_style_clusters_are_a_k_means_solution(spark, market):
    bars = (
        query_to_pandas(market.path, FUND_PANEL)
        .dropna(subset=["pct_chg", "high", "low"])
        .query("pre_close > 0 <= vol")
    )
    styles = bars.assign(
        width=(bars.high - bars.low) / bars.pre_close, log_vol=np.log1p(bars.vol)
    )
    styles = styles.groupby("ts_code").agg(
        {"pct_chg": "std", "width": "mean", "log_vol": "mean"}
    )
    actual = np.array(
        [
            row[1:]
            for row in collect_sorted_rows(
                modelling.fund_style_clusters(spark, market.path)
            )
        ]
    )
    np.testing.assert_allclose(actual[:, :3], styles, atol=1e-10)

    points = ((styles - styles.mean()) / styles.std()).to_numpy()
    labels = actual[:, 3]
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).all()


@pytest.mark.parametrize("n_different", [1, 2, 4])
def test_each_distinct_point_gets_its_own_cluster(spark, n_different):
    records = [
        (f"F{n}", float(n if n < n_different else 0), 0.1, 5.0) for n in range(60)
    ]
    styles_df = frame(
        spark, {"ts_code": "string", **double_fields(STYLE_FEATURES)}, records
    )
    assert (
        cluster_styles(styles_df).select("cluster_no").distinct().count() == n_different
    )
