"""Bag-of-n-grams features, hashed into a fixed number of buckets."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from factorloom.llm.kernels.ragged import row_sums, slice_batches
from factorloom.llm.kernels.words import hash_to_bucket, split_words, hash_ngrams


def bucket_counts(
    batches: Iterable[pa.RecordBatch], order: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Count the n-grams in each ``bucket`` across a whole partition."""
    counts = np.zeros(n_buckets, np.int64)
    for batch in slice_batches(batches):
        for buckets, _ in _iter_ngram_buckets(batch.columns[-1], order, n_buckets):
            counts += np.bincount(buckets, minlength=n_buckets)
    nonzero_buckets = np.flatnonzero(counts)
    yield pa.record_batch({"bucket": nonzero_buckets, "n": counts[nonzero_buckets]})


def weight_sums(
    texts: pa.Array, order: int, weights: np.ndarray
) -> dict[str, np.ndarray]:
    """Return each text's n-gram count and the sum of its n-grams' bucket weights."""
    features = list(_iter_ngram_buckets(texts, order, len(weights)))
    return {
        "n_features": sum(np.diff(offsets) for _, offsets in features),
        "log_weight": sum(
            row_sums(weights[buckets], offsets) for buckets, offsets in features
        ),
    }


def _iter_ngram_buckets(
    texts: pa.Array, order: int, n_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    words = split_words(texts)
    for width in range(1, order + 1):
        hashes, starts = hash_ngrams(words.hashes, words.offsets, width)
        yield hash_to_bucket(hashes, n_buckets), np.searchsorted(starts, words.offsets)
