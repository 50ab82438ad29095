r"""Pre-tokenization: split texts into the words that a byte-level BPE model encodes independently.

Boundaries are computed from character classes with vectorized operations, and match this regex:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
from collections.abc import Collection, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)

# Contraction suffixes that form a separate word with their apostrophe, and the Unicode White_Space code points.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_WHITE_SPACE = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]


class PreSplitter:
    """Finds word boundaries. Each special token is a single word and terminates the preceding text."""

    def __init__(self, special_tokens: Collection[bytes]) -> None:
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if special_tokens
            else None
        )
        code_points = np.arange(0x110000, dtype="<u4")
        code_points[0xD800:0xE000] = 0
        characters = pa.array(code_points.view("<U1"))
        self._classes = np.full(len(code_points), _OTHER, np.uint8)
        self._classes[pc.utf8_is_numeric(characters).to_numpy(zero_copy_only=False)] = (
            _NUMBER
        )
        self._classes[pc.utf8_is_alpha(characters).to_numpy(zero_copy_only=False)] = (
            _LETTER
        )
        self._classes[_WHITE_SPACE] = _SPACE

    def word_offsets(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of all words in a batch of texts, which must be valid UTF-8."""
        content = data.tobytes()
        special_spans = list(self._special_spans(content, text_offsets))
        is_start = np.zeros(len(data) + 1, bool)
        is_start[text_offsets] = True
        is_start[np.array(special_spans, np.int64)] = True

        is_lead_byte = np.append(data & 0xC0 != 0x80, True)
        characters = np.frombuffer((content.decode() + "\0").encode("utf-32-le"), "<u4")
        is_start[is_lead_byte] = self._word_starts(characters, is_start[is_lead_byte])
        for start, end in special_spans:
            is_start[start + 1 : end] = False
        return np.flatnonzero(is_start)

    def _word_starts(
        self, characters: np.ndarray, is_text_start: np.ndarray
    ) -> np.ndarray:
        char_class = self._classes.take(characters)
        is_start = is_text_start.copy()
        is_start[1:] |= char_class[1:] != char_class[:-1]

        # Split off the last whitespace character before a word, and attach it to the word if it is a space.
        is_last_space = (
            (char_class[:-1] == _SPACE)
            & (char_class[1:] != _SPACE)
            & ~is_text_start[1:]
        )
        is_start[:-1] |= is_last_space
        is_start[1:] &= ~(is_last_space & (characters[:-1] == ord(" ")))

        apostrophes = np.flatnonzero(is_start & (characters == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[
                    (characters[matches + offset] == ord(letter))
                    & ~is_text_start[matches + offset]
                ]
            is_start[matches + 1] = False
            is_start[matches + 1 + len(suffix)] = True
        return is_start

    def _special_spans(
        self, content: bytes, text_offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        if self._special and self._special.search(content):
            for start, end in pairwise(text_offsets.tolist()):
                yield from (
                    match.span()
                    for match in self._special.finditer(content, start, end)
                )
