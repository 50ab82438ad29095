"""Split texts into words on ASCII whitespace, and compute 64-bit hashes of words and n-grams."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from factorloom.llm.kernels.ragged import (
    from_strings,
    lengths_to_offsets,
    element_row_indices,
    positions_in_row,
    row_sums,
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


class Words(NamedTuple):
    """The words in a batch of texts. In ``data``, every text is terminated by a newline."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Split texts into words and hash them, optionally lowercasing A-Z. NULL texts have no words."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", "\n"
    )
    data, text_offsets = from_strings(
        pc.ascii_lower(terminated) if lower else terminated
    )
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - boundaries[::2]
    hashes = hash_spans(data, starts, lengths)
    return Words(
        data,
        text_offsets,
        starts,
        lengths,
        hashes,
        np.searchsorted(starts, text_offsets),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function, a bijection on 64-bit integers."""
    values = values.astype(np.uint64, copy=False) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS, strict=True):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def hash_to_bucket(hashes: np.ndarray, n_buckets: int | np.ndarray) -> np.ndarray:
    """Range-partition hashes into ``n_buckets`` equal-width buckets, preserving sort order."""
    return ((hashes >> 32) * np.asarray(n_buckets).astype(np.uint64) >> 32).view(
        np.int64
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash byte ranges of any length, reading them in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = mix64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

    long_spans = np.flatnonzero(lengths > 8)
    chunk_offsets = lengths_to_offsets((lengths[long_spans] - 1) // 8)
    span_idx = long_spans[element_row_indices(chunk_offsets)]
    byte_pos = 8 * (positions_in_row(chunk_offsets) + 1)
    chunks = (
        windows[starts[span_idx] + byte_pos]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - byte_pos, 8)]
    )
    hashes[long_spans] += row_sums(mix64(chunks ^ mix64(byte_pos)), chunk_offsets)
    return mix64(hashes + lengths.astype(np.uint64))


def hash_ngrams(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and first-word index of every n-gram of ``width`` words within a single text."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows].copy()
    for shift in range(1, width):
        combined *= GOLDEN_RATIO_64
        combined += hashes[shift : shift + n_windows]
    text_idx = element_row_indices(offsets)
    starts = np.flatnonzero(text_idx[:n_windows] == text_idx[width - 1 :])
    return mix64(combined[starts]), starts
