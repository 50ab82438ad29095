"""Count n-grams into the shards of a language model, and score texts against those shards.

Shards range-partition the 64-bit key space. Before the shuffle, keys are pre-aggregated within each
batch slice and packed into one binary value per slice and shard, so a frequent word is sent once per slice.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from factorloom.llm.kernels.log_bloom import Codebook, LogBloomFilter, build_shard
from factorloom.llm.kernels.ragged import (
    SLICE_LENGTH,
    row_counts,
    row_sums,
    slice_batches,
    to_binary,
)
from factorloom.llm.kernels.words import (
    GOLDEN_RATIO_64,
    mix64,
    hash_to_bucket,
    split_words,
)

# Returns the quantised level of each key and, for unigram keys, the exact count.
Lookup = Callable[[np.ndarray, bool], tuple[np.ndarray, np.ndarray | None]]

_END_TOKEN_HASH = np.uint64(1)
_NO_CONTEXT_HASH = np.uint64(2)
_COUNTING_SLICE_LENGTH = 4 * SLICE_LENGTH
_MERGE_THRESHOLD_KEYS = 2**21


@dataclass(frozen=True)
class CountTable:
    """Loaded model shards: the Bloom filter, plus the sorted unigram keys and their exact counts."""

    bloom: LogBloomFilter
    tokens: np.ndarray
    counts: np.ndarray
    top_level: int

    def look_up(
        self, keys: np.ndarray, with_counts: bool
    ) -> tuple[np.ndarray, np.ndarray | None]:
        levels = self.bloom.levels(keys, self.top_level)
        if not with_counts:
            return levels, None
        counts = np.zeros(len(keys), np.int64)
        if len(self.tokens):
            indices = self.tokens.searchsorted(keys).clip(max=len(self.tokens) - 1)
            counts = np.where(
                self.tokens[indices] == keys, self.counts[indices], counts
            )
        return levels, counts


@dataclass(frozen=True)
class NgramScorer:
    """Scores texts with interpolated n-gram smoothing, using totals from the training corpus."""

    order: int
    weight: float
    codebook: Codebook
    n_tokens: int
    n_types: int
    quantised_tokens: float

    def score(self, texts: pa.Array, lookup_fn: Lookup) -> dict[str, np.ndarray]:
        keys, offsets = _ngram_keys(texts, self.order)
        tokens, token_indices = np.unique(keys[0], return_inverse=True)
        levels, exact_counts = (
            result[token_indices] for result in lookup_fn(tokens, True)
        )
        counts = self.codebook.expected_count[levels]
        probs = (counts + 1) / (self.quantised_tokens + self.n_types + 1)

        # The first token of a text has the end token as its context, and no higher-order context.
        start_count = counts[-1]
        for ngrams in keys[1:]:
            context_counts = _previous(counts, offsets, start_count)
            # An n-gram's count is bounded by those of its prefix and suffix, which saves probes and limits overcounts.
            counts = np.minimum(context_counts, counts)
            candidates = np.flatnonzero(counts)
            encoded = pa.array(ngrams[candidates]).dictionary_encode()
            levels = lookup_fn(encoded.dictionary.to_numpy(), False)[0][
                encoded.indices.to_numpy()
            ]
            counts[candidates] = np.minimum(
                counts[candidates], self.codebook.expected_count[levels]
            )
            smoothed = (
                self.weight * counts / np.maximum(context_counts, 1)
                + (1 - self.weight) * probs
            )
            probs = np.where(context_counts > 0, smoothed, probs)
            start_count = 0
        return {
            "n_tokens": np.diff(offsets),
            "n_known": row_counts(exact_counts > 0, offsets),
            "base_score": row_sums(
                np.log10((exact_counts + 1) / (self.n_tokens + self.n_types + 1)),
                offsets,
            ),
            "score": row_sums(np.log10(probs), offsets),
        }

    def score_with_table(self, texts: pa.Array, table) -> dict[str, np.ndarray]:
        """Score texts against a broadcast ``CountTable``."""
        return self.score(texts, table.value.look_up)

    def score_with_answers(self, docs: pa.Table, responses: pa.Table) -> pa.Table:
        """Score a ``group`` of documents using the lookup responses from the shards."""
        responses = responses.sort_by("shard")
        keys = _distinct_keys(docs, self.order)
        levels = _unpack_arrays(responses["levels"], np.int16)
        counts = _unpack_arrays(responses["counts"], np.int64)

        def look_up(query_keys: np.ndarray, _: bool) -> tuple[np.ndarray, np.ndarray]:
            indices = keys.searchsorted(query_keys)
            return levels[indices], counts[indices]

        return pa.table(
            {
                "carried": docs["carried"],
                **self.score(docs["text"].combine_chunks(), look_up),
            }
        )


def count_ngrams(
    batches: Iterable[pa.RecordBatch], order: int, n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct n-gram ``keys`` and their ``counts`` for each batch slice, packed by ``shard``."""
    for batch in slice_batches(batches, _COUNTING_SLICE_LENGTH):
        for length, ngrams in enumerate(_ngram_keys(batch.columns[-1], order)[0], 1):
            keys, counts = np.unique(ngrams, return_counts=True)
            shards, offsets = _shard_ranges(keys, n_shards)
            packed = {
                "keys": _pack_arrays(keys, offsets),
                "counts": _pack_arrays(counts.astype(np.uint32), offsets),
            }
            yield pa.record_batch(
                {"shard": shards, "single": np.full(len(shards), length == 1), **packed}
            )


def make_shard(
    shard: int,
    batches: Iterable[pa.RecordBatch],
    codebook: Codebook,
    bits_per_event: int,
) -> pa.RecordBatch:
    """Aggregate the packed counts of one shard and build its partition of the Bloom filter."""
    unigram_acc = _CountAccumulator()
    ngram_acc = _CountAccumulator()
    for batch in batches:
        is_unigram = batch["single"].to_numpy(zero_copy_only=False)
        for acc, rows in (
            (unigram_acc, batch.filter(is_unigram)),
            (ngram_acc, batch.filter(~is_unigram)),
        ):
            acc.add(
                _unpack_arrays(rows["keys"], np.uint64),
                _unpack_arrays(rows["counts"], np.uint32),
            )
    (tokens, token_counts), (ngrams, ngram_counts) = (
        unigram_acc.totals(),
        ngram_acc.totals(),
    )
    levels = codebook.level(np.concatenate([token_counts, ngram_counts]))
    bits = build_shard(np.concatenate([tokens, ngrams]), levels, bits_per_event)
    row = {
        "shard": shard,
        "n_tokens": int(token_counts.sum()),
        "n_types": len(tokens),
        "quantised_tokens": float(codebook.expected_count[levels[: len(tokens)]].sum()),
        "n_words": len(bits),
        "bits": bits.tobytes(),
        "tokens": tokens.tobytes(),
        "counts": token_counts.tobytes(),
    }
    return pa.RecordBatch.from_pylist([row])


def load_shards(
    sizes: np.ndarray, rows: Iterable, n_shards: int, top_level: int
) -> CountTable:
    """Concatenate stored shards. ``sizes`` has one (shard, n_words, n_types) row each, sorted by shard."""
    shards = sizes[:, 0]
    word_offsets, token_offsets = np.vstack([[0, 0], sizes[:, 1:].cumsum(axis=0)]).T
    bits = np.empty(word_offsets[-1], np.uint64)
    tokens = np.empty(token_offsets[-1], np.uint64)
    counts = np.empty(token_offsets[-1], np.int64)
    fields = (
        ("bits", bits, word_offsets),
        ("tokens", tokens, token_offsets),
        ("counts", counts, token_offsets),
    )
    for row in rows:
        shard_idx = shards.searchsorted(row["shard"])
        for name, buffer, offsets in fields:
            buffer[offsets[shard_idx] : offsets[shard_idx + 1]] = np.frombuffer(
                row[name], buffer.dtype
            )
    return CountTable(
        LogBloomFilter(n_shards, shards, word_offsets, bits), tokens, counts, top_level
    )


def ask_shards(docs: pa.Table, order: int, n_shards: int) -> pa.Table:
    """Build the lookup requests for a ``group`` of documents: its distinct keys, packed by shard."""
    keys = _distinct_keys(docs, order)
    shards, offsets = _shard_ranges(keys, n_shards)
    return pa.table(
        {
            "shard": shards,
            "group": pa.repeat(docs["group"][0], len(shards)),
            "keys": _pack_arrays(keys, offsets),
        }
    )


def answer_groups(
    questions: pa.Table, shard: pa.Table, n_shards: int, top_level: int
) -> pa.Table:
    """Look up the keys requested by each group in one shard. The shard may be missing."""
    sizes = np.column_stack(
        [shard[name].to_numpy() for name in ("shard", "n_words", "n_types")]
    )
    table = load_shards(sizes, shard.to_pylist(), n_shards, top_level)
    levels, counts = table.look_up(_unpack_arrays(questions["keys"], np.uint64), True)
    offsets = np.cumsum(
        [0, *(len(keys) // 8 for keys in questions["keys"].to_pylist())]
    )
    packed = {
        "levels": _pack_arrays(levels, offsets),
        "counts": _pack_arrays(counts, offsets),
    }
    return pa.table(
        {"shard": questions["shard"], "group": questions["group"], **packed}
    )


class _CountAccumulator:
    """Sums counts by key. Memory use scales with the number of distinct keys, not the input size."""

    def __init__(self) -> None:
        self._keys = [np.empty(0, np.uint64)]
        self._counts = [np.empty(0, np.int64)]

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self._keys.append(keys)
        self._counts.append(counts)
        if sum(map(len, self._keys)) > 2 * len(self._keys[0]) + _MERGE_THRESHOLD_KEYS:
            self._keys, self._counts = ([merged] for merged in self.totals())

    def totals(self) -> tuple[np.ndarray, np.ndarray]:
        keys = np.concatenate(self._keys)
        sort_order = keys.argsort(kind="stable")
        keys = keys[sort_order]
        run_starts = np.flatnonzero(
            np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)]
        )
        return keys[run_starts], np.add.reduceat(
            np.concatenate(self._counts)[sort_order], run_starts
        )


def _ngram_keys(texts: pa.Array, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the key of the n-gram ending at each token, for each n up to ``order``, and the text offsets."""
    words = split_words(texts, lower=True)
    keys = [np.insert(words.hashes, words.offsets[1:], _END_TOKEN_HASH)]
    offsets = words.offsets + np.arange(len(words.offsets))
    for length in range(2, order + 1):
        context = _previous(
            keys[-1], offsets, _END_TOKEN_HASH if length == 2 else _NO_CONTEXT_HASH
        )
        keys.append(mix64(context * GOLDEN_RATIO_64 + keys[0]))
    return keys, offsets


def _distinct_keys(docs: pa.Table, order: int) -> np.ndarray:
    keys, _ = _ngram_keys(docs["text"].combine_chunks(), order)
    return np.unique_counts(np.concatenate(keys)).values


def _previous(values: np.ndarray, offsets: np.ndarray, fill_value) -> np.ndarray:
    previous = np.roll(values, 1)
    previous[offsets[:-1]] = fill_value
    return previous


def _shard_ranges(
    sorted_keys: np.ndarray, n_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    shard_ids = hash_to_bucket(sorted_keys, n_shards)
    offsets = np.flatnonzero(np.diff(shard_ids, prepend=-1, append=n_shards))
    return shard_ids[offsets[:-1]], offsets


def _pack_arrays(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return to_binary(values.view(np.uint8), offsets * values.itemsize)


def _unpack_arrays(packed: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), kind)
