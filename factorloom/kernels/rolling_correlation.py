"""Rolling Pearson correlation with a per-row cost independent of the window length.

Spark recomputes a sliding frame for every row, and differences of cumulative sums lose all precision
after an outlier. Instead, each series is split into window-sized blocks, so that every window
is the head of one block plus the tail of the previous block. Both segments use cumulative sums over
only the window's rows, shifted by one of their own values (the anchor). Rows outside a window
therefore cannot affect it, and a constant input has a variance of exactly zero.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class CorrelationSpec(NamedTuple):
    """Input column, window settings and output columns for one rolling correlation."""

    factor: str
    window: int
    min_pairs: int
    lag: int
    output: str
    pairs_output: str | None = None


class _WindowSegment(NamedTuple):
    """The head or tail segment of every window, as a matrix of row indices with one row per block."""

    rows: np.ndarray
    usable: np.ndarray | bool
    block: np.ndarray
    end: np.ndarray


def append_correlations(
    batches: Iterable[pa.RecordBatch], requests: Sequence[CorrelationSpec]
) -> Iterator[pa.RecordBatch]:
    """Append rolling correlations with ``next_return``. Batches must be sorted by ``ts_code`` and date."""
    for batch in _rebatch_by_series(batches):
        starts = _find_series_starts(batch)
        positions = np.arange(batch.num_rows) - np.repeat(
            starts, np.diff(starts, append=batch.num_rows)
        )
        segments = {
            window: _split_windows(positions, window)
            for window in {r.window for r in requests}
        }
        for spec in requests:
            factor = _values(batch, spec.factor, positions, spec.lag)
            label = _values(batch, "next_return", positions, spec.lag)
            n_pairs, correlation = _correlate(factor, label, *segments[spec.window])
            null_mask = (n_pairs < spec.min_pairs) | np.isnan(correlation)
            batch = batch.append_column(
                spec.output, pa.array(correlation, mask=null_mask)
            )
            if spec.pairs_output:
                batch = batch.append_column(
                    spec.pairs_output, pa.array(n_pairs, pa.int64())
                )
        yield batch


def _rebatch_by_series(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Realign batch boundaries so that no series spans multiple batches."""
    buffer = []
    for batch in filter(len, batches):
        combined = (
            pa.Table.from_batches([*buffer, batch]).combine_chunks().to_batches()[0]
        )
        last_start = int(_find_series_starts(combined)[-1])
        if last_start:
            yield combined.slice(0, last_start)
        buffer = [combined.slice(last_start)]
    yield from buffer


def _find_series_starts(batch: pa.RecordBatch) -> np.ndarray:
    codes = pc.dictionary_encode(
        batch.column("ts_code"), null_encoding="encode"
    ).indices
    return np.flatnonzero(np.diff(codes.to_numpy(), prepend=-1))


def _values(
    batch: pa.RecordBatch, name: str, positions: np.ndarray, lag: int
) -> np.ndarray:
    values = (
        batch.column(name).cast(pa.float64(), safe=False).to_numpy(zero_copy_only=False)
    )
    return np.where(positions >= lag, np.roll(values, lag), np.nan) if lag else values


def _split_windows(
    positions: np.ndarray, window: int
) -> tuple[_WindowSegment, _WindowSegment]:
    """Split windows into heads (forward from a block's first row) and tails (backward from the row before it)."""
    block_size = min(window, int(positions.max()) + 1)
    offset = positions % block_size
    block = np.cumsum(offset == 0) - 1
    first_row = np.flatnonzero(offset == 0)[:, None]
    steps = np.arange(block_size)
    head = _WindowSegment(
        np.minimum(first_row + steps, len(positions) - 1),
        True,
        block,
        block * block_size + offset,
    )
    in_series = (steps > 0) & (positions[first_row] > 0)
    tail = _WindowSegment(
        np.maximum(first_row - steps, 0),
        in_series,
        block,
        (block + 1) * block_size - 1 - offset,
    )
    return head, tail


def _correlate(
    x: np.ndarray, y: np.ndarray, head: _WindowSegment, tail: _WindowSegment
) -> tuple[np.ndarray, ...]:
    """Return pair counts and correlations, merging the segments as in Chan, Golub and LeVeque (1979)."""
    is_valid_pair = np.isfinite(x) & np.isfinite(y)
    values = np.where(is_valid_pair, np.stack([x, y]), 0.0)
    with np.errstate(all="ignore"):
        n_a, anchor_a, mean_a, sum_sq_a, cross_a = _compute_moments(
            values, is_valid_pair, head
        )
        n_b, anchor_b, mean_b, sum_sq_b, cross_b = _compute_moments(
            values, is_valid_pair, tail
        )
        delta = (anchor_a - anchor_b) + (mean_a - mean_b)
        weighted_delta = delta * (n_a * n_b / np.maximum(n_a + n_b, 1))
        scale = np.sqrt(sum_sq_a + sum_sq_b + weighted_delta * delta).prod(axis=0)
        cross = cross_a + cross_b + weighted_delta[0] * delta[1]
        return n_a + n_b, np.where(scale > 0, np.clip(cross / scale, -1, 1), np.nan)


def _compute_moments(
    values: np.ndarray, is_valid_pair: np.ndarray, segment: _WindowSegment
) -> tuple[np.ndarray, ...]:
    """Return per-row pair counts, anchors, anchor-relative means, and centred sums of squares and cross products."""

    def cumulative_sum(terms: np.ndarray) -> np.ndarray:
        return (
            terms.cumsum(axis=-1)
            .reshape(*terms.shape[:-2], -1)
            .take(segment.end, axis=-1)
        )

    mask = is_valid_pair[segment.rows] & segment.usable
    anchors = values[:, segment.rows[np.arange(len(mask)), mask.argmax(axis=1)]]
    shifted = (values.take(segment.rows, axis=1) - anchors[:, :, None]) * mask
    n = cumulative_sum(mask)
    sums = cumulative_sum(shifted)
    means = sums / np.maximum(n, 1)
    sum_sq = cumulative_sum(shifted * shifted) - sums * means
    cross = cumulative_sum(shifted[0] * shifted[1]) - sums[0] * means[1]
    return n, anchors.take(segment.block, axis=1), means, sum_sq, cross
