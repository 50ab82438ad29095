"""A log-frequency Bloom filter (Talbot and Osborne, 2007), split into independently built shards.

Counts are quantized to levels on a logarithmic scale, and a key of level ``q`` is stored as the events
``(key, 1) .. (key, q)``. A lookup probes them in order until one is absent. It never underestimates the
level, and overestimates by ``d`` with probability equal to the false-positive rate to the power ``d``.
All bits of an event are in one 64-bit word, so each probe costs one memory access.
"""

import math
from dataclasses import dataclass

import numpy as np

from factorloom.llm.kernels.words import mix64, hash_to_bucket

_BITS_PER_PROBE = 5


class Codebook:
    """Logarithmic quantization levels for a given base. Level 0 represents an unseen key."""

    def __init__(self, base: float) -> None:
        self._lowest = np.unique(
            np.ceil(base ** np.arange(math.ceil(math.log(2**63, base)) + 1.0))
        )
        self.expected_count = np.concatenate(
            [[0.0], (self._lowest[:-1] + self._lowest[1:] - 1) / 2]
        )
        self.top_level = len(self.expected_count) - 1

    def level(self, counts: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._lowest, counts, side="right")


def build_shard(
    keys: np.ndarray, levels: np.ndarray, bits_per_event: int
) -> np.ndarray:
    """Build one shard's bit array as 64-bit words, sized for its number of events."""
    bits = np.zeros(int(levels.sum()) * bits_per_event // 64 + 1, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        hashes, bitmask = _hash_event(keys, level)
        np.bitwise_or.at(bits, hash_to_bucket(hashes, len(bits)), bitmask)
    return bits


@dataclass(frozen=True)
class LogBloomFilter:
    """A subset of a filter's shards, concatenated in ascending order, with their start positions in ``offsets``."""

    n_shards: int
    shards: np.ndarray
    offsets: np.ndarray
    bits: np.ndarray

    def levels(self, keys: np.ndarray, top_level: int) -> np.ndarray:
        """Look up the level of each key, returning 0 if its shard is not loaded."""
        levels = np.zeros(len(keys), np.int16)
        shard_ids = hash_to_bucket(keys, self.n_shards)
        active = np.flatnonzero(np.isin(shard_ids, self.shards))
        slots = np.searchsorted(self.shards, shard_ids)
        starts = self.offsets[:-1]
        sizes = np.diff(self.offsets)
        for level in range(1, top_level + 1):
            if not len(active):
                break
            hashes, bitmask = _hash_event(keys[active], level)
            active_slots = slots[active]
            active = active[
                self.bits[
                    starts[active_slots] + hash_to_bucket(hashes, sizes[active_slots])
                ]
                & bitmask
                == bitmask
            ]
            levels[active] = level
        return levels


def _hash_event(keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each event's hash, whose high half selects the word, and a bitmask derived from its low half."""
    hashes = mix64(keys + np.uint64(level))
    bitmask = np.zeros_like(hashes)
    for i in range(_BITS_PER_PROBE):
        bitmask |= 1 << (hashes >> 6 * i & 63)
    return hashes, bitmask
