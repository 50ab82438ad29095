"""A Bloom filter for pre-filtering rows, without a shuffle, against a key set too large to broadcast."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from factorloom.functions.sql import aggregate, select_columns
from factorloom.sources.scratch import materialize

_WORDS_PER_BLOCK = 16
_BITS_PER_KEY = 16
_NUM_HASHES = 4


class BlockedBloomFilter:
    """A blocked Bloom filter (Putze et al., 2007) of ``n_keys`` keys, stored as a table of 128-byte blocks.

    ``key_hash`` is a 64-bit hash SQL expression that must be consistent between ``keys`` and the probed
    rows. The table is broadcast, so it is capped at ``max_blocks`` rows. The false positive rate is
    about 0.5% at 64 keys per block and rises beyond that. There are no false negatives.
    """

    def __init__(
        self, keys: DataFrame, key_hash: str, n_keys: int, max_blocks: int
    ) -> None:
        n_blocks = min(
            max(math.ceil(n_keys * _BITS_PER_KEY / (64 * _WORDS_PER_BLOCK)), 1),
            max_blocks,
        )
        # The low hash bits select bit positions within a word, six bits each; the upper 32 select the block.
        bitmask = " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {6 * i}) & 63))"
            for i in range(_NUM_HASHES)
        )
        word_index = (
            f"int(pmod(shiftright({key_hash}, {6 * _NUM_HASHES}), {_WORDS_PER_BLOCK}))"
        )
        block_index = f"pmod(shiftright({key_hash}, 32), {n_blocks})"
        word_aggs = ", ".join(
            f"bit_or(IF(word = {i}, bits, 0L))" for i in range(_WORDS_PER_BLOCK)
        )
        positions_df = select_columns(
            keys, _block=block_index, word=word_index, bits=bitmask
        )
        self._blocks = broadcast(
            materialize(
                aggregate(positions_df, ["_block"], _words=f"array({word_aggs})")
            )
        )
        self._passes = expr(
            f"_block = {block_index} AND (({bitmask}) & ~_words[{word_index}]) = 0"
        )

    def passed(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the set."""
        return df.join(self._blocks, self._passes, "left_semi")

    def stopped(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the set."""
        return df.join(self._blocks, self._passes, "left_anti")
