"""Ridge regression of the next return on all factors jointly, as an alternative to IC weighting."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import trunc

from factorloom.functions import indicators
from factorloom.functions.sql import (
    aggregate,
    with_columns,
    select_columns,
    quoted,
    text,
)
from factorloom.models.linear import (
    INTERCEPT,
    product_sums,
    solve_ridge,
    symmetric_from_upper,
)
from factorloom.operators.cross_section import zscore_column_name, add_zscores
from factorloom.operators.factors import LABEL_COLUMN, get_factor_names, add_next_return
from factorloom.operators.joins import GroupStats
from factorloom.sources.schemas import KEY_COLUMNS
from factorloom.sources.scratch import materialize, create_local_df

WEIGHTS_SCHEMA = {"term": "string", "weight": "double", "n_train": "bigint"}

_LABEL_DATE = "label_date"


def build_ridge_examples(factors: DataFrame) -> DataFrame:
    """Return each factor's per-date z-score (0 if missing), the label, and the date the label becomes known."""
    factor_names = get_factor_names(factors)
    labelled = with_columns(
        add_next_return(factors), **{_LABEL_DATE: indicators.later("trade_date")}
    )
    features = {
        name: f"nvl({quoted(zscore_column_name(name))}, 0D)" for name in factor_names
    }
    return select_columns(
        add_zscores(materialize(labelled), factor_names),
        *KEY_COLUMNS,
        LABEL_COLUMN,
        _LABEL_DATE,
        **features,
    )


def fit_ridge(examples: DataFrame, penalty: float = 0.01) -> DataFrame:
    """Fit one weight per term in a single pass. The result is empty if there are no labelled examples."""
    feature_names = _feature_names(examples)
    stats = _aggregate_product_sums(examples, []).first()
    records = (
        _fit_weight_records(feature_names, symmetric_from_upper(stats.sums), penalty)
        if stats.sums[0]
        else []
    )
    return create_local_df(examples.sparkSession, records, WEIGHTS_SCHEMA)


def fit_walk_forward(
    examples: DataFrame, penalty: float = 0.01, min_rows: int = 100
) -> DataFrame:
    """Fit weights for each ``month`` using only the labels known before it began.

    A single pass computes a Gram matrix per label month, and each model sums those of the earlier
    months. Months with fewer than ``min_rows`` training examples get no weights.
    """
    feature_names = _feature_names(examples)
    with_label_month = with_columns(examples, month=f"trunc({_LABEL_DATE}, 'month')")
    gram_by_month = {
        row.month: symmetric_from_upper(row.sums)
        for row in _aggregate_product_sums(with_label_month, ["month"]).collect()
    }
    months = sorted(
        row[0]
        for row in examples.select(trunc("trade_date", "month")).distinct().collect()
    )
    records = []
    for month in months:
        prior_grams = [
            gram
            for label_month, gram in sorted(gram_by_month.items())
            if label_month < month
        ]
        if prior_grams and (total_gram := sum(prior_grams))[0, 0] >= min_rows:
            records += [
                (month, *record)
                for record in _fit_weight_records(feature_names, total_gram, penalty)
            ]
    return create_local_df(
        examples.sparkSession, records, {"month": "date", **WEIGHTS_SCHEMA}
    )


def predict_returns(examples: DataFrame, weights: DataFrame) -> DataFrame:
    """Predict returns from ``weights``, per month if it has a ``month`` column. Rows without a model are dropped."""
    by = ["month"] if "month" in weights.columns else []
    terms = {
        INTERCEPT: "1D",
        **{name: quoted(name) for name in _feature_names(examples)},
    }
    weight_exprs = {
        f"_w{i}": f"max(IF(term = {text(term)}, weight, NULL))"
        for i, term in enumerate(terms)
    }
    models = GroupStats(
        aggregate(weights, by, n_train="max(n_train)", **weight_exprs), by, bounded=True
    )
    with_weights = models.attach(
        with_columns(examples, month="trunc(trade_date, 'month')")
    ).filter("n_train > 0")
    prediction = " + ".join(
        f"{weight_col} * {term_expr}"
        for weight_col, term_expr in zip(weight_exprs, terms.values(), strict=True)
    )
    return select_columns(
        with_weights, *KEY_COLUMNS, "n_train", predicted_return=prediction
    )


def _feature_names(examples: DataFrame) -> list[str]:
    return [name for name in get_factor_names(examples) if name != _LABEL_DATE]


def _aggregate_product_sums(examples: DataFrame, by: list[str]) -> DataFrame:
    features = [quoted(name) for name in _feature_names(examples) if name not in by]
    return aggregate(
        examples.filter(f"{LABEL_COLUMN} IS NOT NULL"),
        by,
        sums=product_sums(["1D", *features, LABEL_COLUMN]),
    )


def _fit_weight_records(
    feature_names: list[str], gram: np.ndarray, penalty: float
) -> list[tuple[str, float, int]]:
    weights = solve_ridge(gram, penalty).tolist()
    return [
        (term, weight, int(gram[0, 0]))
        for term, weight in zip([INTERCEPT, *feature_names], weights, strict=True)
    ]
