"""Parity sketches of shingle sets.

Each shingle flips the bit selected by its hash. Shingles shared by two sets cancel out, so the
Hamming distance between their sketches is a lower bound on the size of their symmetric difference.
XOR-folding a sketch into fewer bits preserves this bound. The join splits the unfolded sketch into
blocks and matches on block digests; the pre-verification filter compares folded sketches bit by bit.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from factorloom.llm.kernels.ragged import (
    distinct_per_row,
    from_lists,
    lengths_to_offsets,
    element_row_indices,
    positions_in_row,
    row_counts,
    row_sums,
    slice_batches,
    to_lists,
)
from factorloom.llm.kernels.words import mix64, hash_to_bucket, split_words, hash_ngrams

# The low bits of a block key encode its size band.
BAND_MASK = 63

# Using more blocks than the pigeonhole principle requires lets a set drop its most frequent ones.
_BLOCKS_PER_DIFFERENCE = 1.3
_FOLDED_BITS_PER_SHINGLE = 8


class _BandAssignments(NamedTuple):
    """One entry per set and size band. Band ``b`` joins the pairs whose larger set has up to ``2 ** b``
    shingles, and ``reach`` is the maximum symmetric difference size for such a pair."""

    offsets: np.ndarray
    band: np.ndarray
    reach: np.ndarray
    n_blocks: np.ndarray


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. Non-empty texts are padded to ``width`` words."""
    words = split_words(texts, lower=True)
    n_words = np.diff(words.offsets)
    padding = np.where(n_words > 0, np.maximum(width - n_words, 0), 0)
    offsets = lengths_to_offsets(n_words + padding)
    hashes, starts = hash_ngrams(
        np.insert(words.hashes, np.repeat(words.offsets[1:], padding), 0),
        offsets,
        width,
    )
    return distinct_per_row(hashes, np.searchsorted(starts, offsets))[:2]


def describe_sets(
    texts: pa.Array, width: int, threshold: Fraction
) -> dict[str, np.ndarray | pa.Array]:
    """Return each text's shingles, shingle count, fingerprint (two 64-bit halves) and size bands."""
    shingles, offsets = build_shingle_sets(texts, width)
    assignments = _assign_bands(np.diff(offsets), threshold)
    bands = pa.StructArray.from_arrays(
        [assignments.band, assignments.reach], ["band", "reach"]
    )
    return {
        "shingles": to_lists(shingles.view(np.int64), offsets),
        "n_shingles": np.diff(offsets),
        "print_high": row_sums(shingles, offsets).view(np.int64),
        "print_low": row_sums(mix64(shingles), offsets).view(np.int64),
        "bands": to_lists(bands, assignments.offsets),
    }


def block_keys(
    batches: Iterable[pa.RecordBatch], width: int, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield the block ``keys`` per size band for each row of (``owner``, text or shingle set).

    A set needs only ``reach + 1`` blocks to share one with every similar set; ``spare`` is the number
    of extra keys. Empty blocks are shared by very many sets, so they are used only to meet that minimum.
    """
    for batch in slice_batches(batches):
        owner, content = batch.columns
        shingles, offsets = (
            from_lists(content)
            if pa.types.is_nested(content.type)
            else build_shingle_sets(content, width)
        )
        assignments = _assign_bands(np.diff(offsets), threshold)
        block_offsets = lengths_to_offsets(assignments.n_blocks)
        assignment_idx = element_row_indices(block_offsets)
        digests = _compute_block_digests(
            shingles.view(np.uint64), offsets, assignments, block_offsets
        )

        is_empty = digests == 0
        empty_cumsum = lengths_to_offsets(is_empty)
        empty_cutoff = empty_cumsum[block_offsets[1:]] - (
            assignments.n_blocks - assignments.reach - 1
        )
        is_used = ~is_empty | (empty_cumsum[1:] <= empty_cutoff[assignment_idx])
        keys = (
            mix64(digests + mix64(positions_in_row(block_offsets))).view(np.int64)
            & ~BAND_MASK
            | assignments.band[assignment_idx]
        )
        n_keys = row_counts(is_used, block_offsets)
        yield pa.record_batch(
            {
                "owner": owner.take(element_row_indices(assignments.offsets)),
                "spare": n_keys - assignments.reach - 1,
                "keys": to_lists(keys[is_used], lengths_to_offsets(n_keys)),
            }
        )


def link_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return a spanning forest of verified edges between a tile's similar sets (fewer edges than rows).

    Sets with the same ``label`` are already in the same connected component and are not compared.
    """
    sets = _Tile(tile, threshold)
    labels = tile["label"].to_numpy().copy()
    src_rows, dst_rows, similarities = [], [], []
    for row in range(1, len(tile)):
        for other in sets.candidates(row, labels[:row] != labels[row])[:, None]:
            if labels[other] != labels[row] and (
                similarity := sets.verify(row, other)[0]
            ):
                labels[labels == labels[row]] = labels[other]
                src_rows.append(row)
                dst_rows.append(other[0])
                similarities.append(similarity)
    ids = tile["doc_id"].to_numpy()
    return pa.table(
        {
            "doc_id": ids[src_rows],
            "other_id": ids[dst_rows],
            "jaccard": np.array(similarities, float),
        }
    )


def count_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Sum the ``copies`` of each set's matches in the tile, skipping pairs whose ``earlier_stars`` overlap."""
    sets = _Tile(tile, threshold)
    stars = _SortedSets(*from_lists(tile["earlier_stars"]))
    copies = tile["copies"].to_numpy()
    n_links = np.zeros(len(tile), np.int64)
    for row in range(1, len(tile)):
        candidates = sets.candidates(row, stars.overlaps(row, np.arange(row)) == 0)
        matches = candidates[sets.verify(row, candidates) > 0]
        n_links[row] += copies[matches].sum()
        n_links[matches] += copies[row]
    return pa.table({"copy_id": tile["doc_id"], "n_links": n_links}).filter(n_links > 0)


class _SortedSets:
    """A ragged array whose rows hold sorted, distinct values."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray) -> None:
        self._values = values
        self._offsets = offsets
        self.sizes = np.diff(offsets)

    def overlaps(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        row_values = self._values[self._offsets[row] : self._offsets[row + 1]]
        if not len(row_values):
            return np.zeros(len(other_rows), np.int64)
        offsets = lengths_to_offsets(self.sizes[other_rows])
        other_values = self._values[
            np.repeat(self._offsets[other_rows], self.sizes[other_rows])
            + positions_in_row(offsets)
        ]
        return row_counts(
            row_values.take(row_values.searchsorted(other_values), mode="clip")
            == other_values,
            offsets,
        )


class _Tile:
    """The shingle sets of either one slice (self-joined) or two slices (compared only across slices)."""

    def __init__(self, tile: pa.Table, threshold: Fraction) -> None:
        shingles, offsets = from_lists(tile["shingles"])
        self._sets = _SortedSets(shingles.view(np.uint64), offsets)
        self._sketches = _fold_to_bitmaps(shingles, offsets)
        is_diagonal = tile["tile_row"][0] == tile["tile_column"][0]
        self._sides = np.arange(len(tile)) if is_diagonal else tile["slice"].to_numpy()
        self._alike, self._whole = threshold.as_integer_ratio()

    def candidates(self, row: int, mask: np.ndarray) -> np.ndarray:
        """Return the earlier rows in ``mask`` that pass the sketch and size filters, closest first."""
        other_rows = np.flatnonzero(mask & (self._sides[:row] != self._sides[row]))
        size = self._sets.sizes[row]
        other_sizes = self._sets.sizes[other_rows]
        hamming = np.bitwise_count(
            self._sketches[other_rows] ^ self._sketches[row]
        ).sum(axis=1, dtype=np.int64)
        min_distance = np.maximum(hamming, np.abs(other_sizes - size))
        is_candidate = min_distance * (self._whole + self._alike) <= (
            other_sizes + size
        ) * (self._whole - self._alike)
        return other_rows[is_candidate][
            min_distance[is_candidate].argsort(kind="stable")
        ]

    def verify(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        """Return the exact Jaccard similarity to each of ``other_rows``, or 0 if below the threshold."""
        intersection = self._sets.overlaps(row, other_rows)
        union = self._sets.sizes[row] + self._sets.sizes[other_rows] - intersection
        return np.where(
            self._whole * intersection >= self._alike * union, intersection / union, 0
        )


def _assign_bands(sizes: np.ndarray, threshold: Fraction) -> _BandAssignments:
    numer, denom = threshold.as_integer_ratio()
    max_match_size = sizes * denom // numer
    min_band = np.frexp(sizes - 1)[1]
    max_band = np.frexp(max_match_size - 1)[1]
    offsets = lengths_to_offsets(np.where(sizes > 0, max_band - min_band + 1, 0))
    set_idx = element_row_indices(offsets)
    band = min_band[set_idx] + positions_in_row(offsets)
    max_distance = (
        (sizes[set_idx] + np.minimum(max_match_size[set_idx], 2**band))
        * (denom - numer)
        // (denom + numer)
    )
    band_max_distance = 2 * 2**band * (denom - numer) // (denom + numer)
    n_blocks = np.ceil((band_max_distance + 1) * _BLOCKS_PER_DIFFERENCE).astype(
        np.int64
    )
    return _BandAssignments(offsets, band, max_distance, n_blocks)


def _compute_block_digests(
    shingles: np.ndarray,
    offsets: np.ndarray,
    assignments: _BandAssignments,
    block_offsets: np.ndarray,
) -> np.ndarray:
    """Return each block's digest: the XOR of the positions of its set bits."""
    set_idx = element_row_indices(assignments.offsets)
    exploded_offsets = lengths_to_offsets(np.diff(offsets)[set_idx])
    assignment_idx = element_row_indices(exploded_offsets)
    bit_positions = shingles[
        offsets[set_idx][assignment_idx] + positions_in_row(exploded_offsets)
    ]
    block_idx = block_offsets[assignment_idx] + hash_to_bucket(
        bit_positions, assignments.n_blocks[assignment_idx]
    )
    prefix_xor = np.concatenate(
        [np.zeros(1, np.uint64), np.bitwise_xor.accumulate(bit_positions)]
    )
    boundary_xor = prefix_xor[
        lengths_to_offsets(np.bincount(block_idx, minlength=block_offsets[-1]))
    ]
    return boundary_xor[1:] ^ boundary_xor[:-1]


def _fold_to_bitmaps(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one bitmap of 64-bit words per set, all sized for the largest set."""
    n_words = int(np.diff(offsets).max()) * _FOLDED_BITS_PER_SHINGLE // 64 + 1
    hashes = shingles.view(np.uint64)
    word_idx = element_row_indices(offsets) * n_words + hash_to_bucket(hashes, n_words)
    run_starts = np.flatnonzero(np.diff(word_idx, prepend=-1))
    sketches = np.zeros((len(offsets) - 1) * n_words, np.uint64)
    sketches[word_idx[run_starts]] = np.bitwise_xor.reduceat(
        1 << (hashes & 63), run_starts
    )
    return sketches.reshape(-1, n_words)
