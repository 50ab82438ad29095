"""Linear model helpers: sufficient statistics, a ridge solver, scoring expressions and feature scaling."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

from factorloom.functions.sql import aggregate, double, quoted
from factorloom.functions.statistics import stddev_or_null

INTERCEPT = "intercept"


def product_sums(terms: Sequence[str], weight: str = "1D") -> str:
    """Build a SQL aggregate for the upper triangle of the weighted Gram matrix; see ``symmetric_from_upper``."""
    sums = (
        f"sum({weight} * {a} * {b})" for a, b in combinations_with_replacement(terms, 2)
    )
    return f"array({', '.join(sums)})"


def symmetric_from_upper(upper: Sequence[float]) -> np.ndarray:
    """Build a symmetric matrix from its upper triangle in row-major order."""
    size = int(np.sqrt(2 * len(upper)))
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper
    return matrix + np.triu(matrix, 1).T


def solve_ridge(gram: np.ndarray, penalty: float) -> np.ndarray:
    """Solve for the intercept and weights, given the Gram matrix of ``[1, *features, label]``.

    Minimises the mean squared error plus ``penalty`` times the squared weights. The intercept
    isn't penalised.
    """
    moments = gram / gram[0, 0]
    penalties = np.diag([0.0] + [penalty] * (len(gram) - 2))
    return np.linalg.lstsq(moments[:-1, :-1] + penalties, moments[:-1, -1], rcond=None)[
        0
    ]


def weighted_sum(weights: Sequence[float], features: Sequence[str]) -> str:
    """Build SQL for the intercept (the first weight) plus the weighted features."""
    terms = zip(weights, ["1D", *features], strict=True)
    return (
        "(" + " + ".join(f"{double(weight)} * {term}" for weight, term in terms) + ")"
    )


@dataclass(frozen=True)
class Scaling:
    """Per-column means and sample standard deviations. A constant column's deviation is None."""

    names: tuple[str, ...]
    means: tuple[float | None, ...]
    deviations: tuple[float | None, ...]

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "Scaling":
        mean_exprs = ", ".join(f"avg({quoted(name)})" for name in columns)
        stddev_exprs = ", ".join(stddev_or_null(quoted(name)) for name in columns)
        stats = aggregate(
            df, [], means=f"array({mean_exprs})", deviations=f"array({stddev_exprs})"
        ).first()
        return cls(tuple(columns), tuple(stats.means), tuple(stats.deviations))

    def features(self) -> list[str]:
        """Build SQL for the standardised columns. Missing values and constant columns map to 0."""
        return [
            (
                f"nvl(({quoted(name)} - {double(mean)}) / {double(stddev)}, 0D)"
                if stddev
                else "0D"
            )
            for name, mean, stddev in zip(
                self.names, self.means, self.deviations, strict=True
            )
        ]
