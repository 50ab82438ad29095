"""Document-level text statistics."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from factorloom.llm.kernels.ragged import (
    distinct_per_row,
    element_row_indices,
    row_counts,
    row_sums,
)
from factorloom.llm.kernels.words import Words, hash_spans, split_words, hash_ngrams

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
MIN_KEYWORD_BYTES = 6

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


def quality_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    data = words.data
    text_offsets = words.text_offsets
    n_lines, n_distinct_lines = _count_lines(words)
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": row_sums(words.lengths, words.offsets)
        - row_counts(data & 0xC0 == 0x80, text_offsets),
        "n_symbols": row_counts(_IS_SYMBOL[data], text_offsets),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": _count_words_in_repeated_windows(words),
        "n_lines": n_lines,
        "n_capitals": row_counts((data >= ord("A")) & (data <= ord("Z")), text_offsets),
        "n_echo_words": _count_consecutive_repeats(words),
    }


def size_and_topic(texts: pa.Array, n_topics: int) -> dict[str, np.ndarray | pa.Array]:
    """Return each text's word count and the hash bucket of its most frequent long word (NULL if none)."""
    words = split_words(texts, lower=True)
    keyword_idx = np.flatnonzero(words.lengths >= MIN_KEYWORD_BYTES)
    keywords, offsets, counts = distinct_per_row(
        words.hashes[keyword_idx], np.searchsorted(keyword_idx, words.offsets)
    )
    top_keyword = np.zeros(len(texts), np.int64)
    np.maximum.at(
        top_keyword,
        element_row_indices(offsets),
        counts << 32 | keywords.astype(np.uint32),
    )
    topics = (top_keyword.astype(np.uint32) % n_topics).astype(np.int32)
    return {
        "n_tokens": np.diff(words.offsets),
        "topic": pa.array(topics, mask=top_keyword == 0),
    }


def _count_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.concatenate([[0], ends[:-1] + 1])
    has_words = np.diff(np.searchsorted(words.starts, ends), prepend=0) > 0
    starts, ends = starts[has_words], ends[has_words]
    offsets = np.searchsorted(starts, words.text_offsets)
    _, distinct_offsets, _ = distinct_per_row(
        hash_spans(words.data, starts, ends - starts), offsets
    )
    return np.diff(offsets), np.diff(distinct_offsets)


def _count_words_in_repeated_windows(words: Words) -> np.ndarray:
    hashes, starts = hash_ngrams(words.hashes, words.offsets, REPEAT_WINDOW)
    hashes += element_row_indices(np.searchsorted(starts, words.offsets)).astype(
        np.uint64
    )
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = pa.array(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    )
    starts = starts[pc.is_in(hashes, duplicate_hashes).to_numpy(zero_copy_only=False)]
    n_covered = np.minimum(np.diff(starts, append=len(words.hashes)), REPEAT_WINDOW)
    return row_sums(n_covered, np.searchsorted(starts, words.offsets))


def _count_consecutive_repeats(words: Words) -> np.ndarray:
    """Count the words in each text that equal the preceding word."""
    is_repeat = np.zeros(len(words.hashes) + 1, bool)
    is_repeat[1:-1] = words.hashes[1:] == words.hashes[:-1]
    is_repeat[words.offsets] = False
    return row_counts(is_repeat, words.offsets)
