"""Select documents that resemble a target corpus using importance resampling (Xie et al., 2023).

A generative bag-of-n-grams model over hashed word n-grams is fitted to each of the target and raw corpora.
A document's importance weight is the ratio of its probabilities under the two. Adding Gumbel noise to the log
weights and taking the top ``k`` samples ``k`` documents without replacement, in proportion to their weights.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from factorloom.functions.sql import aggregate, with_columns, select_columns
from factorloom.llm.batches import ID_ONLY, TEXT_EXPR, map_batches, map_column
from factorloom.llm.carried import PassthroughColumns
from factorloom.llm.draws import uniform
from factorloom.llm.kernels.hashed_ngrams import bucket_counts, weight_sums
from factorloom.llm.labels import resolve_quality_labels
from factorloom.operators.groups import profile_groups
from factorloom.sources.scratch import materialize


@dataclass(frozen=True)
class ImportanceModel:
    """The natural log of the target-to-raw probability ratio per hash bucket, for n-grams up to ``order``."""

    order: int
    log_ratios: np.ndarray


def fit_importance_model(
    target: DataFrame,
    raw: DataFrame,
    order: int = 2,
    n_buckets: int = 2**16,
    prior: float = 1.0,
) -> ImportanceModel:
    """Fit the model on all n-grams of both corpora, collecting only ``n_buckets`` counts per corpus.

    The raw model uses add-one smoothing. The target model adds ``prior`` pseudocounts per bucket, distributed
    according to the raw model, so a small target stays close to the raw model and an empty one equals it.
    """
    raw_counts, target_counts = (
        _count_buckets(docs, order, n_buckets) for docs in (raw, target)
    )
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + n_buckets)
    smoothed_counts = target_counts + prior * n_buckets * raw_probs
    return ImportanceModel(
        order, np.log(smoothed_counts / smoothed_counts.sum() / raw_probs)
    )


def compute_importance_weights(
    docs: DataFrame, model: ImportanceModel, keep: Sequence[str] = ID_ONLY
) -> DataFrame:
    """Compute ``n_features`` and ``log_weight`` over each full text. The weight is NULL if the text is NULL or has no words."""
    kernel = partial(weight_sums, order=model.order, weights=model.log_ratios)
    scored = map_column(
        docs, kernel, {"n_features": "bigint", "log_weight": "double"}, keep
    )
    return with_columns(scored, log_weight="IF(n_features > 0, log_weight, NULL)")


def gumbel_top_k(weighted: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Add each row's ``gumbel_key``, its rank as ``draw``, and a ``kept`` flag for the top ``k``.

    The noise depends only on the seed and ``doc_id``, so reruns select the same rows. Rows with a NULL id
    all get the same noise. Tied keys, such as those of duplicate rows, share a rank and are kept together.
    Rows with a NULL weight are never selected. The ranking is exact and distributed for any ``k``.
    """
    passthrough = PassthroughColumns(weighted.columns, ["gumbel_key", "draw", "kept"])
    keyed = materialize(
        passthrough.hide(
            weighted, gumbel_key=f"log_weight - ln(-ln({uniform('gumbel', seed)}))"
        )
    )
    ranked = profile_groups(keyed).with_ranks(keyed, "gumbel_key")
    return passthrough.restore(
        with_columns(
            ranked, draw="_n - _upto + 1", kept=f"nvl(_n - _upto < {k}, false)"
        )
    )


def resample_by_importance(
    docs: DataFrame, labels: DataFrame, fraction: float | None = None, seed: int = 0
) -> DataFrame:
    """Sample a ``fraction`` of the documents, using those labelled good as the target. Returns one row per input row.

    The fraction defaults to the proportion of good labels, which estimates how much of the corpus is good.
    If there are no labels, all weights are equal and every document with at least one word is kept.
    """
    resolved_labels = resolve_quality_labels(labels)
    texts = select_columns(docs, "doc_id", "text")
    model = fit_importance_model(
        resolved_labels.matching(texts).filter("is_good"), texts
    )
    if fraction is None:
        fraction = resolved_labels.rows.selectExpr("nvl(avg(int(is_good)), 1)").first()[
            0
        ]
    return gumbel_top_k(
        compute_importance_weights(texts, model), round(fraction * texts.count()), seed
    )


def _count_buckets(docs: DataFrame, order: int, n_buckets: int) -> np.ndarray:
    kernel = partial(bucket_counts, order=order, n_buckets=n_buckets)
    partition_counts = map_batches(
        select_columns(docs, text=TEXT_EXPR), kernel, "bucket bigint, n bigint"
    )
    totals = aggregate(partition_counts, ["bucket"], n="sum(n)").toArrow()
    counts = np.zeros(n_buckets)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts
