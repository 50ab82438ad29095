"""Sample a corpus to meet target token shares along several dimensions at once.

Documents are grouped into cells, one per combination of dimension values (e.g. source, language and topic).
Iterative proportional fitting, or raking (Deming and Stephan, 1940), scales the cell weights to each
dimension's targets in turn until they converge. A weight, capped at 1, is a document's sampling probability.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from factorloom.functions.sql import (
    aggregate,
    with_columns,
    double,
    select_columns,
    quoted,
)
from factorloom.llm.batches import ID_ONLY, map_column
from factorloom.llm.carried import PassthroughColumns
from factorloom.llm.draws import uniform
from factorloom.llm.kernels.text_signals import size_and_topic
from factorloom.operators.joins import GroupStats, task_rows
from factorloom.sources.scratch import (
    IterationCheckpointer,
    materialize,
    scratch_scope,
    create_local_df,
)

# Prevents overflow: with an infeasible target, weights keep growing after the probability has reached 1.
_MAX_WEIGHT = 1e100


@dataclass(frozen=True)
class TemperedTarget:
    """Target shares proportional to token counts raised to ``power``: 1 keeps the input shares, 0 is uniform."""

    power: float = 0.5


Target = TemperedTarget | Mapping[object, float]


@dataclass(frozen=True)
class MixtureConfig:
    """Per-dimension ``targets`` and the ``budget``, which is the fraction of all tokens to keep.

    Explicit weights needn't sum to 1. Unlisted values get weight 0; use None as the key for NULL.
    Raking stops when no probability changes by more than ``tolerance``, or after ``max_sweeps`` iterations.
    """

    targets: Mapping[str, Target] = field(
        default_factory=lambda: dict.fromkeys(
            ("topic", "lang", "source"), TemperedTarget()
        )
    )
    budget: float = 0.5
    tolerance: float = 1e-6
    max_sweeps: int = 200

    def __post_init__(self) -> None:
        explicit_weights = [
            w
            for target in self.targets.values()
            if isinstance(target, Mapping)
            for w in target.values()
        ]
        if (
            not self.targets
            or not 0 < self.budget <= 1
            or min(explicit_weights, default=0) < 0
        ):
            raise ValueError(
                "a mixture needs targets without negative weights, and a budget from 0 to 1"
            )


def measure_documents(
    docs: DataFrame, keep: Sequence[str] = ID_ONLY, n_topics: int = 16
) -> DataFrame:
    """Compute ``n_tokens`` (the word count) and an approximate ``topic`` for a corpus that lacks them.

    The topic is a hash bucket of the text's most frequent long word, or NULL if it has none.
    """
    kernel = partial(size_and_topic, n_topics=n_topics)
    return map_column(docs, kernel, {"n_tokens": "bigint", "topic": "int"}, keep)


def mix_documents(
    docs: DataFrame,
    mixture: MixtureConfig = MixtureConfig(),
    seed: int = 0,
    keep: Sequence[str] = ID_ONLY,
) -> DataFrame:
    """Compute token counts and topics for raw documents, then apply ``mix_to_targets``."""
    columns = list(dict.fromkeys([*keep, "doc_id", *mixture.targets]))
    mixed = mix_to_targets(materialize(measure_documents(docs, columns)), mixture, seed)
    result_columns = ["n_tokens", "topic", "probability", "kept"]
    return select_columns(
        mixed, *PassthroughColumns(keep, result_columns).names, *result_columns
    )


def mix_to_targets(
    df: DataFrame, mixture: MixtureConfig = MixtureConfig(), seed: int = 0
) -> DataFrame:
    """Add a calibrated ``probability`` and a ``kept`` flag to a materialized DataFrame with ``n_tokens``.

    Returns one row per input row and never oversamples: a target that exceeds the available tokens gets
    all of them, and ``mixture_report`` shows the shortfall. NULL is a distinct value in every dimension.
    A document without tokens has probability 0. Sampling is deterministic given the seed and ``doc_id``,
    so duplicate rows are kept or dropped together, and rows with a NULL id share one random value.
    """
    passthrough = PassthroughColumns(df.columns, ["probability", "kept"])
    dimensions = _dimension_aliases(mixture)
    aliased = passthrough.hide(
        df, **dimensions, n_tokens="n_tokens", draw=uniform("mixture", seed)
    )
    cells = GroupStats(
        rake(df, mixture).toDF(*dimensions, "probability"), list(dimensions)
    )
    with_probability = with_columns(
        cells.attach(aliased), probability="IF(n_tokens > 0, probability, 0)"
    )
    return passthrough.restore(
        with_columns(with_probability, kept="draw < probability")
    )


def rake(df: DataFrame, mixture: MixtureConfig = MixtureConfig()) -> DataFrame:
    """Return the sampling ``probability`` of each cell that has tokens, one row per cell.

    Up to ``task_rows`` cells are raked in memory. Above that, the same iterations run as Spark jobs.
    """
    dimensions = list(_dimension_aliases(mixture))
    aliased = select_columns(
        df.filter("n_tokens > 0"), **_dimension_aliases(mixture), tokens="n_tokens"
    )
    cells = with_targets = materialize(
        aggregate(aliased, dimensions, tokens="double(sum(tokens))")
    )
    n_cells, n_tokens = cells.selectExpr("count(*)", "nvl(sum(tokens), 0)").first()
    for dimension, target in zip(dimensions, mixture.targets.values(), strict=True):
        shares = GroupStats(
            _compute_target_shares(cells, dimension, target), [dimension]
        )
        total_share = shares.rows.selectExpr("sum(share)").first()[0] or 1
        target_tokens = {
            f"{dimension}_wanted": f"share * {double(mixture.budget * n_tokens / total_share)}"
        }
        with_targets = with_columns(shares.attach(with_targets), **target_tokens).drop(
            "share"
        )
    rake_fn = (
        _rake_in_memory if n_cells <= task_rows(df.sparkSession) else _rake_distributed
    )
    raked = select_columns(
        rake_fn(with_targets, dimensions, mixture),
        *dimensions,
        probability="least(weight, 1)",
    )
    return raked.toDF(*mixture.targets, "probability")


def mixture_report(mixed: DataFrame, dimension: str) -> DataFrame:
    """Return the available, expected and kept token counts for each value of a dimension."""
    return aggregate(
        mixed,
        [dimension],
        n_tokens="sum(n_tokens)",
        expected_tokens="sum(n_tokens * probability)",
        kept_tokens="sum(IF(kept, n_tokens, 0))",
    )


def _dimension_aliases(mixture: MixtureConfig) -> dict[str, str]:
    """Map an internal alias to each dimension's quoted column name."""
    return {f"value{index}": quoted(name) for index, name in enumerate(mixture.targets)}


def _compute_target_shares(
    cells: DataFrame, dimension: str, target: Target
) -> DataFrame:
    marginal = aggregate(cells, [dimension], tokens="sum(tokens)")
    if isinstance(target, TemperedTarget):
        return select_columns(
            marginal, dimension, share=f"pow(tokens, {double(target.power)})"
        )
    schema = {dimension: dict(cells.dtypes)[dimension], "share": "double"}
    explicit_shares = GroupStats(
        create_local_df(cells.sparkSession, target.items(), schema),
        [dimension],
        bounded=True,
    )
    return select_columns(
        explicit_shares.attach(marginal), dimension, share="nvl(share, 0)"
    )


def _rake_in_memory(
    cells: DataFrame, dimensions: Sequence[str], mixture: MixtureConfig
) -> DataFrame:
    table = cells.toArrow().sort_by(
        [(dimension, "ascending") for dimension in dimensions]
    )
    tokens = table["tokens"].to_numpy()
    weights = np.full(len(table), mixture.budget, float)
    dimension_codes = [
        table[name].combine_chunks().dictionary_encode("encode").indices.to_numpy()
        for name in dimensions
    ]
    for _ in range(mixture.max_sweeps):
        prev_probabilities = weights.clip(max=1)
        for dimension, codes in zip(dimensions, dimension_codes, strict=True):
            expected = np.bincount(codes, tokens * weights.clip(max=1))[codes]
            scale = table[f"{dimension}_wanted"].to_numpy() / np.where(
                expected > 0, expected, np.inf
            )
            weights = (weights * scale).clip(max=_MAX_WEIGHT)
        if (
            np.abs(weights.clip(max=1) - prev_probabilities).max(initial=0)
            <= mixture.tolerance
        ):
            break
    raked = table.select(dimensions).append_column("weight", pa.array(weights))
    return cells.sparkSession.createDataFrame(
        raked, select_columns(cells, *dimensions, weight="tokens").schema
    )


def _rake_distributed(
    cells: DataFrame, dimensions: Sequence[str], mixture: MixtureConfig
) -> DataFrame:
    checkpointer = IterationCheckpointer()
    cells = checkpointer.store(with_columns(cells, weight=double(mixture.budget)))
    for _ in range(mixture.max_sweeps):
        with scratch_scope():
            cells = checkpointer.store(
                reduce(
                    _scale_to_targets,
                    dimensions,
                    with_columns(cells, before="least(weight, 1)"),
                )
            )
        if cells.filter(
            f"abs(least(weight, 1) - before) > {double(mixture.tolerance)}"
        ).isEmpty():
            break
    return cells


def _scale_to_targets(cells: DataFrame, dimension: str) -> DataFrame:
    totals = aggregate(cells, [dimension], expected="sum(tokens * least(weight, 1))")
    scaled_weight = f"least(weight * nvl(try_divide({dimension}_wanted, expected), 0), {double(_MAX_WEIGHT)})"
    return with_columns(
        GroupStats(totals, [dimension]).attach(cells), weight=scaled_weight
    ).drop("expected")
