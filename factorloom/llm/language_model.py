"""Score texts with an n-gram language model backed by a log-frequency Bloom filter.

All n-grams in the training text are counted, without pruning. Counts are quantised on a logarithmic
scale and stored without their keys, using about 1.5 bytes per n-gram. Probabilities interpolate across
n-gram orders (Jelinek and Mercer, 1980) using counts recovered by repeatedly probing the filter. Exact
unigram counts are stored alongside the filter to provide a baseline with no approximation error.

The model is a table of bounded-size shards. If it fits within the broadcast threshold, it is broadcast and
scoring needs no shuffle. Otherwise lookup keys are shuffled to the shards, which gives the same result.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from factorloom.functions.sql import with_columns, select_columns
from factorloom.llm.batches import (
    ID_ONLY,
    TEXT_EXPR,
    broadcast,
    map_batches,
    map_column,
)
from factorloom.llm.carried import PassthroughColumns
from factorloom.llm.kernels import ngram_scores
from factorloom.llm.kernels.log_bloom import Codebook
from factorloom.llm.kernels.ragged import SLICE_LENGTH
from factorloom.sources.scratch import materialize

SCORE_SCHEMA = {
    "n_tokens": "bigint",
    "n_known": "bigint",
    "base_score": "double",
    "score": "double",
}

_SHARD_SCHEMA = """shard bigint, n_tokens bigint, n_types bigint, quantised_tokens double, n_words bigint,
            bits binary, tokens binary, counts binary"""
_LOOKUP_REQUEST_SCHEMA = "shard bigint, group bigint, keys binary"
_LOOKUP_RESPONSE_SCHEMA = "shard bigint, group bigint, levels binary, counts binary"


@dataclass(frozen=True)
class ModelSettings:
    """Settings for a model of n-grams up to ``order``, each interpolated with the lower orders by ``weight``.

    Counts are quantised to powers of ``base``. With ``bits_per_event`` set to 10, the false positive rate
    per probe is under 2%. Each shard is built from the n-grams of about ``shard_bytes`` of text.
    """

    order: int = 2
    weight: float = 0.4
    base: float = 2.0
    bits_per_event: int = 10
    shard_bytes: int = 2**24

    def __post_init__(self) -> None:
        if (
            min(self.order, self.bits_per_event, self.shard_bytes) < 1
            or self.base <= 1
            or not 0 <= self.weight < 1
        ):
            raise ValueError(
                "sizes must be positive, base must exceed 1, and weight must lie from 0 up to 1"
            )


@dataclass(frozen=True)
class LanguageModel:
    """A trained n-gram model. ``shards`` can be saved and reloaded like any table; empty shards have no row."""

    shards: DataFrame
    n_shards: int
    settings: ModelSettings


def train_language_model(
    docs: DataFrame, settings: ModelSettings = ModelSettings()
) -> LanguageModel:
    """Train a model by counting all n-grams in each text, without truncation or deduplication.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended.
    A NULL or empty text yields only the end token.
    """
    texts = select_columns(docs, text=TEXT_EXPR)
    n_shards = _estimate_num_partitions(texts, settings.shard_bytes / settings.order)
    count_ngrams = partial(
        ngram_scores.count_ngrams, order=settings.order, n_shards=n_shards
    )
    make_shard = partial(
        ngram_scores.make_shard,
        codebook=Codebook(settings.base),
        bits_per_event=settings.bits_per_event,
    )

    def build_shard(
        shard_key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield make_shard(shard_key[0].as_py(), batches)

    counts = map_batches(
        texts, count_ngrams, "shard bigint, single boolean, keys binary, counts binary"
    )
    return LanguageModel(
        materialize(counts.groupBy("shard").applyInArrow(build_shard, _SHARD_SCHEMA)),
        n_shards,
        settings,
    )


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    keep: Sequence[str] = ID_ONLY,
    broadcast_bytes: int = 2**28,
) -> DataFrame:
    """Compute each full text's log10 probability as ``score``, returning one row per input row.

    Also returns ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` (training token count)
    and ``base_score`` (log10 probability under exact unigram counts with add-one smoothing).
    A model trained on no text scores every text as 0.
    """
    sum_exprs = (
        f"nvl(sum({name}), 0)"
        for name in ("n_tokens", "n_types", "quantised_tokens", "n_words")
    )
    n_tokens, n_types, quantised_tokens, n_words = model.shards.selectExpr(
        *sum_exprs
    ).first()
    order = model.settings.order
    weight = model.settings.weight
    codebook = Codebook(model.settings.base)
    scorer = ngram_scores.NgramScorer(
        order, weight, codebook, n_tokens, n_types, quantised_tokens
    )
    score_fn = (
        _score_by_broadcast
        if 8 * n_words + 16 * n_types <= broadcast_bytes
        else _score_by_shard_lookup
    )
    passthrough = PassthroughColumns(keep, [*SCORE_SCHEMA, "train_tokens"])
    scored = score_fn(
        passthrough.hide(docs, text=TEXT_EXPR), model, scorer, passthrough.aliases
    )
    return passthrough.restore(with_columns(scored, train_tokens=f"{n_tokens}L"))


def _score_by_broadcast(
    docs: DataFrame,
    model: LanguageModel,
    scorer: ngram_scores.NgramScorer,
    keep: Sequence[str],
) -> DataFrame:
    shard_sizes = np.array(
        sorted(model.shards.select("shard", "n_words", "n_types").collect()), np.int64
    ).reshape(-1, 3)
    table = ngram_scores.load_shards(
        shard_sizes,
        model.shards.toLocalIterator(),
        model.n_shards,
        scorer.codebook.top_level,
    )
    broadcast_table = broadcast(docs.sparkSession, table)
    return map_column(
        docs,
        partial(scorer.score_with_table, table=broadcast_table),
        SCORE_SCHEMA,
        keep,
    )


def _score_by_shard_lookup(
    docs: DataFrame,
    model: LanguageModel,
    scorer: ngram_scores.NgramScorer,
    keep: Sequence[str],
) -> DataFrame:
    """Score groups of documents by looking up each group's distinct keys in the model shards.

    The request and scoring steps read the same columns with the same partitioning, so they reuse one shuffle.
    If the input is larger than the training text, shards are replicated to spread the lookup load.
    """
    n_groups = _estimate_num_partitions(docs, SLICE_LENGTH)
    passthrough_expr = f"struct({', '.join([*keep, 'true AS _present'])})"
    group_expr = f"pmod(xxhash64(monotonically_increasing_id()), {n_groups})"
    grouped = materialize(
        select_columns(docs, group=group_expr, carried=passthrough_expr, text=TEXT_EXPR)
    ).repartition("group")

    build_requests = partial(
        ngram_scores.ask_shards, order=scorer.order, n_shards=model.n_shards
    )
    requests = grouped.groupBy("group").applyInArrow(
        lambda texts: build_requests(texts), _LOOKUP_REQUEST_SCHEMA
    )

    n_replicas = math.ceil(
        n_groups
        * SLICE_LENGTH
        * scorer.order
        / (model.n_shards * model.settings.shard_bytes)
    )
    salted_requests = with_columns(requests, copy=f"group % {n_replicas}").groupBy(
        "shard", "copy"
    )
    replicas = with_columns(
        model.shards, copy=f"explode(sequence(0L, {min(n_replicas, n_groups) - 1}))"
    ).groupBy("shard", "copy")
    lookup = partial(
        ngram_scores.answer_groups,
        n_shards=model.n_shards,
        top_level=scorer.codebook.top_level,
    )
    responses = salted_requests.cogroup(replicas).applyInArrow(
        lambda keys, shard: lookup(keys, shard), _LOOKUP_RESPONSE_SCHEMA
    )

    schema = select_columns(
        grouped,
        "carried",
        **{name: f"{dtype}(NULL)" for name, dtype in SCORE_SCHEMA.items()},
    ).schema
    cogrouped = grouped.groupBy("group").cogroup(responses.groupBy("group"))
    scored = cogrouped.applyInArrow(
        lambda texts, levels: scorer.score_with_answers(texts, levels), schema
    )
    return scored.select("carried.*", *SCORE_SCHEMA).drop("_present")


def _estimate_num_partitions(docs: DataFrame, partition_bytes: float) -> int:
    n_bytes = docs.selectExpr(f"sum(nvl(octet_length({TEXT_EXPR}), 0) + 1L)").first()[0]
    return math.ceil((n_bytes or 1) / partition_bytes)
