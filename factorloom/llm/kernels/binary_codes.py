"""Binary quantization of randomly rotated vectors, with error-bounded cosine estimates (Gao and Long, 2024).

A unit vector ``x`` is rotated into ``B`` dimensions and stored as its signs ``s / sqrt(B)``, with the
correction ``factor`` ``<s, x> / sqrt(B)``. For any other unit vector ``y``, ``<s, y> / sqrt(B) / factor``
is an unbiased estimate of their cosine similarity. ``y`` is quantized to four bits per dimension, using
stochastic rounding to keep the estimate unbiased.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

from factorloom.kernels.union_find import find_component_roots
from factorloom.llm.kernels.ragged import from_lists, from_strings, to_binary, to_lists
from factorloom.llm.kernels.words import mix64

MIN_CODE_BITS = 256

_MAX_QUANTIZATION_LEVEL = 15


@dataclass(frozen=True)
class BinaryCoder:
    """Encode and compare binary codes. ``tables`` has one row of bit positions per LSH table."""

    tables: np.ndarray
    threshold: float
    deviations: float
    seed: int
    _rotations: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)

    def encode(self, vectors: pa.Array) -> dict[str, pa.Array]:
        """Compute codes and buckets for finite, non-zero vectors. Vectors of different lengths never share a bucket."""
        values, offsets = from_lists(vectors)
        lengths = np.diff(offsets)
        batches = [
            self._encode_matrix(
                values[offsets[:-1][lengths == length, None] + np.arange(length)]
            )
            for length in np.unique(lengths)
        ]
        encoded = pa.concat_batches(batches).take(
            lengths.argsort(kind="stable").argsort()
        )
        return dict(zip(encoded.column_names, encoded.columns, strict=True))

    def screen_tile(self, tile: pa.Table) -> pa.Table:
        """Filter a tile to the rows that belong to at least one candidate pair."""
        is_candidate = np.zeros(len(tile), bool)
        for pair_indices in self._undecided_pairs(tile):
            is_candidate[np.concatenate(pair_indices)] = True
        return tile.select(
            ["bucket", "table", "tile_row", "tile_column", "slice", "node"]
        ).filter(is_candidate)

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Verify candidate pairs exactly, and return each linked row's ``n_links`` and component ``root``."""
        vectors = _rescale_vectors(from_lists(tile["vector"])[0].reshape(len(tile), -1))
        norms = np.linalg.norm(vectors, axis=1)
        left, right = map(
            np.concatenate, zip(*self._undecided_pairs(tile), strict=True)
        )
        is_match = (vectors @ vectors.T)[left, right] / (
            norms[left] * norms[right]
        ) >= self.threshold
        left, right = left[is_match], right[is_match]

        copies = tile["copies"].to_numpy()
        n_links = np.zeros(len(tile), np.int64)
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
        root = tile["node"].take(find_component_roots(len(tile), left, right))
        return pa.table(
            {"node": tile["node"], "n_links": n_links, "root": root}
        ).filter(n_links > 0)

    def estimate(
        self, codes: pa.Table, query_codes: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return pairwise cosine estimates for two sets of codes, and their error bounds at the threshold."""
        signs = (
            np.unpackbits(_binary_to_matrix(codes["signs"]), axis=1).astype(np.float32)
            * 2
            - 1
        )
        packed = _binary_to_matrix(query_codes["levels"])
        levels = np.hstack([packed >> 4, packed & _MAX_QUANTIZATION_LEVEL]).astype(
            np.float32
        )
        factor = codes["factor"].to_numpy()[:, None]
        minimum = query_codes["lowest"].to_numpy()
        step = query_codes["step"].to_numpy()
        n_bits = signs.shape[1]
        dot_products = (
            signs @ levels.T * step + signs.sum(axis=1, keepdims=True) * minimum
        )
        sign_error = np.sqrt((1 - self.threshold**2) * (1 - factor**2) / (n_bits - 1))
        return dot_products / (factor * n_bits**0.5), (sign_error + step / 2) * (
            self.deviations / factor
        )

    def _undecided_pairs(
        self, tile: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the candidate pairs that may reach the threshold and share no bucket in an earlier LSH table."""
        nodes = tile["node"].to_numpy()
        slice_ids = tile["slice"].to_numpy()
        table, row, column = (
            tile[name][0].as_py() for name in ("table", "tile_row", "tile_column")
        )
        earlier_buckets = _compute_bucket_ids(
            np.unpackbits(_binary_to_matrix(tile["signs"]), axis=1), self.tables[:table]
        )
        for left_slice, right_slice in sorted({(row, column), (column, row)}):
            left = np.flatnonzero(slice_ids == left_slice)
            right = np.flatnonzero(slice_ids == right_slice)
            if not len(left) or not len(right):
                continue
            estimates, errors = self.estimate(tile.take(left), tile.take(right))
            left_idx, right_idx = np.nonzero(
                (estimates + errors >= self.threshold)
                & (nodes[left, None] < nodes[right])
            )
            left, right = left[left_idx], right[right_idx]
            for buckets in earlier_buckets.T:
                buckets_differ = buckets[left] != buckets[right]
                left = left[buckets_differ]
                right = right[buckets_differ]
            yield left, right

    def _encode_matrix(self, vectors: np.ndarray) -> pa.RecordBatch:
        n_rows, length = vectors.shape
        rotation, dither = self._rotation(length)
        vectors = _rescale_vectors(vectors)
        rotated = vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ rotation
        minimum = rotated.min(axis=1)
        step = np.ptp(rotated, axis=1) / _MAX_QUANTIZATION_LEVEL
        levels = (
            ((rotated - minimum[:, None]) / step[:, None] + dither)
            .clip(max=_MAX_QUANTIZATION_LEVEL)
            .astype(np.uint8)
        )
        high_nibbles, low_nibbles = np.hsplit(levels, 2)
        table_salts = mix64(np.arange(len(self.tables)) + (length << 32))
        buckets = mix64(
            _compute_bucket_ids(rotated > 0, self.tables) + table_salts
        ).view(np.int64)
        return pa.record_batch(
            {
                "signs": _matrix_to_binary(np.packbits(rotated > 0, axis=1)),
                "factor": (np.abs(rotated).sum(axis=1) / len(dither) ** 0.5).astype(
                    np.float32
                ),
                "levels": _matrix_to_binary(high_nibbles << 4 | low_nibbles),
                "lowest": minimum.astype(np.float32),
                "step": step.astype(np.float32),
                "buckets": to_lists(
                    buckets.ravel(), np.arange(n_rows + 1) * len(self.tables)
                ),
            }
        )

    def _rotation(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        if length not in self._rotations:
            n_bits = max(MIN_CODE_BITS, -(-length // 8) * 8)
            rng = np.random.default_rng([self.seed, length])
            q, r = np.linalg.qr(rng.standard_normal((n_bits, length)))
            self._rotations[length] = (q * np.sign(np.diag(r))).T, rng.random(n_bits)
        return self._rotations[length]


def _compute_bucket_ids(bits: np.ndarray, tables: np.ndarray) -> np.ndarray:
    bucket_ids = np.zeros((len(bits), len(tables)), np.uint64)
    for positions in tables.T:
        bucket_ids = bucket_ids << 1 | bits[:, positions]
    return bucket_ids


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale exactly by a power of two, to avoid overflow or underflow when squaring."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    return to_binary(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _binary_to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    return from_strings(column.combine_chunks())[0].reshape(len(column), -1)
