"""Predict the probability that a fund's next bar rises, using logistic regression fitted by Newton's method."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from factorloom.functions.sql import aggregate, with_columns, select_columns
from factorloom.models.linear import (
    INTERCEPT,
    Scaling,
    product_sums,
    symmetric_from_upper,
    weighted_sum,
)
from factorloom.operators.factors import LABEL_COLUMN
from factorloom.sources.scratch import create_local_df

_MODEL_SCHEMA = {
    "term": "string",
    "position": "int",
    "mean": "double",
    "deviation": "double",
    "weight": "double",
}
_MAX_ITERATIONS = 100

# Newton's method converges quadratically, so once a step is this small the next one is negligible.
_STEP_TOLERANCE = 1e-6


@dataclass(frozen=True)
class DirectionModel:
    """A fitted logistic regression: the feature scaling and the weights, intercept first."""

    scaling: Scaling
    weights: tuple[float, ...]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``p_up``, the predicted probability of a positive next return."""
        return with_columns(
            df,
            p_up=f"1 / (1 + exp(-{weighted_sum(self.weights, self.scaling.features())}))",
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        scaling = self.scaling
        columns = (
            (INTERCEPT, *scaling.names),
            range(len(self.weights)),
            (None, *scaling.means),
            (None, *scaling.deviations),
            self.weights,
        )
        return create_local_df(spark, zip(*columns, strict=True), _MODEL_SCHEMA)

    @classmethod
    def from_table(cls, table: DataFrame) -> "DirectionModel":
        terms, _, means, stddevs, weights = zip(
            *table.orderBy("position").collect(), strict=True
        )
        return cls(Scaling(terms[1:], means[1:], stddevs[1:]), weights)


def fit_direction(
    train_df: DataFrame, feature_names: Sequence[str], penalty: float = 0.001
) -> DirectionModel | None:
    """Fit the model by minimising mean log loss plus ``penalty`` times the squared weights.

    ``train_df`` must be a materialised table of labelled rows, as it is scanned several times.
    Returns None unless both classes are present.
    """
    positive_rate = (
        aggregate(train_df, [], share=f"avg(int({LABEL_COLUMN} > 0))").first().share
    )
    if positive_rate in (None, 0, 1):
        return None
    scaling = Scaling.of(train_df, feature_names)
    features = {f"x{index}": expr for index, expr in enumerate(scaling.features())}
    examples = select_columns(train_df, up=f"int({LABEL_COLUMN} > 0)", **features)
    penalties = np.array([0.0] + [penalty] * len(feature_names))

    weights = np.array(
        [np.log(positive_rate / (1 - positive_rate))] + [0.0] * len(feature_names)
    )
    best_loss, step = np.inf, np.zeros_like(weights)
    for _ in range(_MAX_ITERATIONS):
        loss, gradient, hessian = _log_loss(examples, list(features), weights)
        loss += penalties @ weights**2
        if loss > best_loss + 1e-12:
            step /= 2
            weights += step
            continue
        best_loss = loss
        step = np.linalg.solve(
            hessian + np.diag(2 * penalties), gradient + 2 * penalties * weights
        )
        weights -= step
        if np.abs(step).max() < _STEP_TOLERANCE:
            return DirectionModel(scaling, tuple(weights.tolist()))
    raise ArithmeticError("the logistic regression did not converge")


def evaluate_direction(predictions: DataFrame) -> DataFrame:
    """Compute log loss and accuracy over the labelled predictions."""
    return aggregate(
        predictions.filter(f"{LABEL_COLUMN} IS NOT NULL"),
        [],
        n_rows="count(*)",
        log_loss=f"-avg(ln(greatest(IF({LABEL_COLUMN} > 0, p_up, 1 - p_up), 1e-300)))",
        accuracy=f"avg(int((p_up > 0.5D) = ({LABEL_COLUMN} > 0)))",
    )


def _log_loss(
    examples: DataFrame, features: list[str], weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the mean log loss with its gradient and Hessian."""
    terms = ["1D", *features]
    scored = with_columns(
        with_columns(examples, margin=weighted_sum(weights, features)),
        p="1 / (1 + exp(-margin))",
    )
    stats = aggregate(
        scored,
        [],
        n="count(*)",
        loss="avg(greatest(margin, 0) + log1p(exp(-abs(margin))) - up * margin)",
        gradient=f"array({', '.join(f'avg((p - up) * {term})' for term in terms)})",
        hessian=product_sums(terms, weight="p * (1 - p)"),
    ).first()
    return (
        stats.loss,
        np.array(stats.gradient),
        symmetric_from_upper(stats.hessian) / stats.n,
    )
