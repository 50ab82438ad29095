"""Predict next-bar returns with a linear model plus lookup grids for pairwise factor interactions.

This follows Lou et al. (2013), "Accurate intelligible models with pairwise interactions". Each
factor is discretised into quantile bins, and one pass aggregates the linear model's residuals per
combination of bins. Pairs are then added greedily by how much their grid explains, with cell means
shrunk towards zero, until no pair is significant. With little data the model therefore stays linear.
Fitting is deterministic, and the grids show which factors interact and how.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from factorloom.functions.sql import (
    aggregate,
    with_columns,
    double,
    select_columns,
    quoted,
    stack,
)
from factorloom.models.linear import (
    Scaling,
    product_sums,
    solve_ridge,
    symmetric_from_upper,
    weighted_sum,
)
from factorloom.operators.factors import LABEL_COLUMN
from factorloom.operators.groups import profile_groups
from factorloom.sources.scratch import materialize, scratch_scope, create_local_df

# A pair is added only if its chi-squared statistic is this many standard deviations above the null mean.
_MIN_EVIDENCE = 4.0

_MODEL_SCHEMA = {
    "names": "array<string>",
    "means": "array<double>",
    "deviations": "array<double>",
    "weights": "array<double>",
    "edges": "array<array<double>>",
    "pairs": "array<array<int>>",
    "cells": "array<array<double>>",
}


@dataclass(frozen=True)
class InteractionModel:
    """Least-squares ``weights``, each factor's bin ``edges``, and the ``cells`` of each pair's grid."""

    scaling: Scaling
    weights: Sequence[float]
    edges: Sequence[Sequence[float]]
    pairs: Sequence[Sequence[int]] = ()
    cells: Sequence[Sequence[float]] = ()

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``linear_return`` (the linear component only) and ``predicted_return``."""
        prediction = f"linear_return + {self.grid_effects()}"
        return select_columns(
            self.binned(df), *df.columns, "linear_return", predicted_return=prediction
        )

    def binned(self, df: DataFrame) -> DataFrame:
        """Add ``linear_return`` and the ``bin_columns``. Missing values go to bin 0."""
        bin_exprs = {}
        for bin_col, name, edges in zip(
            self.bin_columns, self.scaling.names, self.edges, strict=True
        ):
            bin_index = " + ".join(
                f"int({quoted(name)} > {double(edge)})" for edge in (-np.inf, *edges)
            )
            bin_exprs[bin_col] = f"nvl({bin_index}, 0)"
        return with_columns(
            df,
            linear_return=weighted_sum(self.weights, self.scaling.features()),
            **bin_exprs,
        )

    def cell(self, pair: Sequence[int]) -> str:
        """Build SQL for a binned row's cell index in the grid of a factor pair."""
        return (
            f"{self.bin_columns[pair[0]]} * {self.n_bins} + {self.bin_columns[pair[1]]}"
        )

    def grid_effects(self) -> str:
        """Build SQL for the sum of all interaction effects for a binned row."""
        grids = zip(self.pairs, self.cells, strict=True)
        lookups = (
            f"array({', '.join(map(double, cells))})[{self.cell(pair)}]"
            for pair, cells in grids
        )
        return f"({' + '.join(['0D', *lookups])})"

    @property
    def bin_columns(self) -> list[str]:
        return [f"_bin{index}" for index in range(len(self.edges))]

    @property
    def n_bins(self) -> int:
        return max(map(len, self.edges)) + 2

    def to_table(self, spark: SparkSession) -> DataFrame:
        scaling = self.scaling
        linear_fields = (scaling.names, scaling.means, scaling.deviations, self.weights)
        return create_local_df(
            spark, [(*linear_fields, self.edges, self.pairs, self.cells)], _MODEL_SCHEMA
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "InteractionModel":
        row = table.first()
        scaling = Scaling(tuple(row.names), tuple(row.means), tuple(row.deviations))
        return cls(scaling, row.weights, row.edges, row.pairs, row.cells)


def fit_interactions(
    train_df: DataFrame,
    feature_names: Sequence[str],
    n_bins: int = 8,
    max_grids: int = 4,
) -> InteractionModel:
    """Fit the model on a materialised table of labelled rows. An empty table gives a model that predicts zero."""
    scaling = Scaling.of(train_df, feature_names)
    features = {f"x{index}": expr for index, expr in enumerate(scaling.features())}
    examples = select_columns(train_df, LABEL_COLUMN, **features)
    sums = (
        aggregate(examples, [], sums=product_sums(["1D", *features, LABEL_COLUMN]))
        .first()
        .sums
    )
    if not sums[0]:
        return InteractionModel(
            scaling, [0.0] * (len(feature_names) + 1), [[] for _ in feature_names]
        )

    weights = solve_ridge(symmetric_from_upper(sums), penalty=0).tolist()
    model = InteractionModel(
        scaling, weights, _compute_bin_edges(train_df, feature_names, n_bins)
    )
    residuals = with_columns(
        model.binned(train_df), r=f"{LABEL_COLUMN} - linear_return"
    )
    with scratch_scope():
        bin_stats = materialize(
            aggregate(
                residuals,
                model.bin_columns,
                n="count(*)",
                mean="avg(r)",
                variance="var_pop(r)",
            )
        )
        while len(model.pairs) < max_grids and (
            extended_model := _add_best_interaction(model, bin_stats)
        ):
            model = extended_model
    return model


def compute_prediction_errors(predictions: DataFrame) -> DataFrame:
    """Compute the mean squared error of the full model and of its linear component over the labelled rows."""
    return aggregate(
        predictions,
        [],
        n_rows=f"count({LABEL_COLUMN})",
        model_error=f"avg(pow(predicted_return - {LABEL_COLUMN}, 2))",
        linear_error=f"avg(pow(linear_return - {LABEL_COLUMN}, 2))",
    )


def _compute_bin_edges(
    train_df: DataFrame, feature_names: Sequence[str], n_bins: int
) -> list[list[float]]:
    unpivoted = stack(
        train_df,
        [],
        ["factor", "value"],
        enumerate(f"double({quoted(name)})" for name in feature_names),
    )
    quantiles = {f"edge{k}": k / n_bins for k in range(1, n_bins)}
    quantile_rows = (
        profile_groups(unpivoted, ["factor"])
        .summarize(unpivoted, "value", quantiles)
        .collect()
    )
    edges = {
        factor: sorted(set(cut_points) - {None})
        for factor, *cut_points in quantile_rows
    }
    return [edges[index] for index in range(len(feature_names))]


def _add_best_interaction(
    model: InteractionModel, bin_stats: DataFrame
) -> InteractionModel | None:
    """Return the model extended with the best pair's grid, or None if no pair is significant."""
    pairs = list(combinations(range(len(model.edges)), 2))
    if not pairs:
        return None
    counts, sums, sum_squares = _aggregate_residuals_by_cell(model, bin_stats, pairs)
    if not sum_squares.any():
        return None

    n_rows = counts[0].sum()
    n_cells = np.count_nonzero(counts, axis=1)
    chi_squared = (
        (sums**2 / np.maximum(counts, 1)).sum(axis=1) * n_rows / sum_squares[0].sum()
    )
    excess = chi_squared - n_cells
    best_index = int(excess.argmax())
    if excess[best_index] < _MIN_EVIDENCE * np.sqrt(2 * n_cells[best_index]):
        return None
    # The noise-to-signal variance ratio is the pseudo-count of the zero-mean prior.
    shrunk_means = sums[best_index] / (counts[best_index] + n_rows / excess[best_index])
    return replace(
        model,
        pairs=[*model.pairs, pairs[best_index]],
        cells=[*model.cells, shrunk_means.tolist()],
    )


def _aggregate_residuals_by_cell(
    model: InteractionModel, bin_stats: DataFrame, pairs: Sequence[Sequence[int]]
) -> np.ndarray:
    """Return the count, sum and sum of squares of the model's residuals, each indexed by pair and cell."""
    residual_stats = with_columns(bin_stats, mean=f"mean - {model.grid_effects()}")
    cell_stats = aggregate(
        stack(
            residual_stats,
            ["n", "mean", "variance"],
            ["pair", "cell"],
            enumerate(map(model.cell, pairs)),
        ),
        ["pair", "cell"],
        sums="array(sum(n), sum(n * mean), sum(n * (variance + mean * mean)))",
    )
    sums = np.zeros((3, len(pairs), model.n_bins**2))
    for row in cell_stats.collect():
        sums[:, row.pair, row.cell] = row.sums
    return sums
