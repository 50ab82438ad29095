"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE can produce.

Construction starts from one state with a self-loop per byte. Each merge ``u v`` then adds a gadget
(Berglund, Martens and van der Merwe, 2024): an arc ``uv`` parallel to every path ``u v``, and a copy
of the target state of ``u`` without the arc ``v``, to which all ``u`` arcs are redirected. In the final
DFA, every word matches the labels of exactly one path from the start state, and that path is its encoding.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from factorloom.llm.kernels.pre_split import PreSplitter
from factorloom.llm.kernels.ragged import (
    from_strings,
    lengths_to_offsets,
    to_binary,
    to_lists,
)

_START_STATE = 0
_NO_LABEL = -1

# Words are encoded in lockstep, one arc per step. Longer words would stall the batch, so they are encoded individually.
_MAX_LOCKSTEP_LENGTH = 256


class TransitionTable:
    """Compressed DFA transition table. Labels 0-255 are the bytes, and merge ``i`` creates label ``256 + i``.

    All arcs with the same label share a target state. A new label inherits the source states that its
    left part has at merge time. With columns ordered by left part, the arcs that a gadget removes (including
    those of later merges) therefore form a contiguous column range. Only the bounds of these gaps are stored.
    """

    def __init__(self, merges: Sequence[tuple[int, int]]) -> None:
        columns, gap_lengths = _compute_column_order(merges)
        start_state = array("I")
        target_states = [start_state] * 256
        self.usable = [True] * 256
        for (left, right), gap_length in zip(merges, gap_lengths, strict=True):
            state, column = target_states[left], columns[right]
            has_path = bisect_right(state, column) % 2 == 0
            self.usable.append(has_path and self.usable[left] and self.usable[right])
            target_states.append(target_states[right])
            target_states[left] = _copy_state_with_gap(
                state, column, column + gap_length
            )

        states = {id(state): state for state in (start_state, *target_states)}
        state_rows = {object_id: row for row, object_id in enumerate(states)}
        index_dtype = np.min_scalar_type(len(states) * len(columns))
        # A state is identified by the flat index of the first cell in its row.
        self.target = np.array(
            [state_rows[id(state)] * len(columns) for state in target_states],
            index_dtype,
        )
        self.column = np.array(columns, index_dtype)
        self.gaps = np.concatenate(
            [
                np.array(state, index_dtype) + row * len(columns)
                for row, state in enumerate(states.values())
            ]
        )

    def has_arc(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return (
            self.gaps.searchsorted(states + self.column[labels], side="right") % 2 == 0
        )


class LabelTrie:
    """A prefix trie that finds the labels matching at a position, longest first."""

    def __init__(self, labels: Mapping[bytes, int], n_labels: int) -> None:
        prefixes = {label[:end] for label in labels for end in range(len(label) + 1)}
        nodes = {
            prefix: node
            for node, prefix in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
        }
        longest, edges = [_NO_LABEL], []
        for prefix in list(nodes)[1:]:
            parent = nodes[prefix[:-1]]
            longest.append(labels.get(prefix, longest[parent]))
            edges.append(256 * parent + prefix[-1])
        self.longest = np.array(longest)
        self.shorter = np.full(n_labels, _NO_LABEL)
        self.shorter[list(labels.values())] = [
            longest[nodes[label[:-1]]] for label in labels
        ]

        # Store the edges as a bitmap with one bit per (node, byte). The n-th edge leads to the n-th node.
        edge_mask = np.zeros(256 * len(nodes), bool)
        edge_mask[edges] = True
        self.edges = np.packbits(edge_mask, bitorder="little").view(np.uint64)
        self.edges_before = lengths_to_offsets(np.bitwise_count(self.edges))

    def longest_at(
        self, data: np.ndarray, positions: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        deepest_nodes = np.empty(len(positions), np.int64)
        active = np.arange(len(positions))
        node = data[positions].astype(np.int64) + 1
        while len(active):
            deepest_nodes[active] = node
            positions = positions + 1
            byte = data.take(positions, mode="clip")
            word_idx = 4 * node + (byte >> 6)
            prefix_bits = self.edges[word_idx] << (63 - (byte & 63))
            node = self.edges_before[word_idx] + np.bitwise_count(prefix_bits)
            matched = np.flatnonzero(
                (prefix_bits.view(np.int64) < 0) & (positions < ends)
            )
            active = active[matched]
            node = node[matched]
            positions = positions[matched]
            ends = ends[matched]
        return self.longest[deepest_nodes]


class TokenAutomaton:
    """A compiled byte-level BPE tokenizer. ``vocabulary`` and ``special_tokens`` map bytes to token ids."""

    def __init__(
        self,
        vocabulary: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        special_tokens: Mapping[bytes, int],
    ) -> None:
        labels = {bytes([byte]): byte for byte in range(256)}
        label_merges = []
        for left, right in merges:
            if left not in labels or right not in labels or left + right in labels:
                raise ValueError(
                    f"the merge {left!r} {right!r} doesn't make a new token of earlier ones"
                )
            label_merges.append((labels[left], labels[right]))
            labels[left + right] = len(labels)
        if unknown := labels.keys() - vocabulary.keys():
            raise ValueError(f"the vocabulary lacks {min(unknown)!r}")

        self._table = TransitionTable(label_merges)
        self._trie = LabelTrie(
            {text: n for text, n in labels.items() if self._table.usable[n]},
            len(labels),
        )
        self._lengths = np.array([len(text) for text in labels])
        self._ids = np.array(
            [*(vocabulary[text] for text in labels), *special_tokens.values()], np.int32
        )
        self._specials = pa.array(list(special_tokens), pa.binary())
        self._splitter = PreSplitter(special_tokens)
        id_to_bytes = {
            token_id: text
            for text, token_id in (*vocabulary.items(), *special_tokens.items())
        }
        self._spellings = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 2)
            ],
            pa.binary(),
        )

    def encode(self, texts: pa.Array) -> dict[str, pa.Array]:
        data, text_offsets = from_strings(texts.fill_null(""))
        word_offsets = self._splitter.word_offsets(data, text_offsets)
        words = to_binary(data, word_offsets).dictionary_encode()
        encoded = self._encode_words(words.dictionary).take(words.indices)
        offsets = encoded.offsets.to_numpy()[word_offsets.searchsorted(text_offsets)]
        return {"token_ids": to_lists(encoded.values, offsets)}

    def decode(self, token_ids: pa.Array) -> dict[str, pa.Array]:
        """Decode token ids to text, skipping unknown ids."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        empty_id = len(self._spellings) - 1
        data, label_offsets = from_strings(
            self._spellings.take(np.where((ids < 0) | (ids > empty_id), empty_id, ids))
        )
        lengths = pc.list_value_length(token_ids).fill_null(0).to_numpy()
        decoded_bytes = to_binary(data, label_offsets[lengths_to_offsets(lengths)])
        try:
            return {"decoded": decoded_bytes.cast(pa.string())}
        except pa.ArrowInvalid:
            return {
                "decoded": pa.array(
                    [
                        text.decode(errors="replace")
                        for text in decoded_bytes.to_pylist()
                    ]
                )
            }

    def round_trip(self, texts: pa.Array) -> dict[str, pa.Array]:
        encoded = self.encode(texts)
        return encoded | self.decode(encoded["token_ids"])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = from_strings(words)
        starts, ends = offsets[:-1], offsets[1:]
        special_idx = pc.index_in(words, self._specials).fill_null(-1).to_numpy()
        is_long = ends - starts > _MAX_LOCKSTEP_LENGTH

        # For each byte position, the label of the token that starts there, if any.
        path = np.full(len(data), _NO_LABEL)
        path[starts[special_idx >= 0]] = (
            len(self._lengths) + special_idx[special_idx >= 0]
        )
        self._walk_together(
            data,
            starts[(special_idx < 0) & ~is_long],
            ends[(special_idx < 0) & ~is_long],
            path,
        )
        for word_idx in np.flatnonzero((special_idx < 0) & is_long):
            self._walk_alone(
                data[starts[word_idx] : ends[word_idx]],
                path[starts[word_idx] : ends[word_idx]],
            )
        token_starts = np.flatnonzero(path != _NO_LABEL)
        return to_lists(
            self._ids[path[token_starts]], token_starts.searchsorted(offsets)
        )

    def _walk_together(
        self, data: np.ndarray, pos: np.ndarray, ends: np.ndarray, path: np.ndarray
    ) -> None:
        """Encode words in lockstep: try the longest matching arc, then shorter ones, then backtrack one arc.

        Only one path leads to each position, so no position is entered twice and the running time is linear.
        """
        state = np.full(len(data), _START_STATE, self._table.target.dtype)
        incoming_label = np.empty_like(path)
        label = self._trie.longest_at(data, pos, ends)
        while len(pos):
            has_arc = self._table.has_arc(state[pos], label)
            path[pos[has_arc]] = label[has_arc]
            pos = pos + has_arc * self._lengths[label]
            active = np.flatnonzero(pos < ends)
            pos = pos[active]
            ends = ends[active]
            label = label[active]
            has_arc = has_arc[active]

            advanced = np.flatnonzero(has_arc)
            state[pos[advanced]], incoming_label[pos[advanced]] = (
                self._table.target[label[advanced]],
                label[advanced],
            )
            label = self._trie.shorter[label]
            label[advanced] = self._trie.longest_at(data, pos[advanced], ends[advanced])
            while len(dead_ends := np.flatnonzero(label == _NO_LABEL)):
                prev_label = incoming_label[pos[dead_ends]]
                pos[dead_ends] -= self._lengths[prev_label]
                path[pos[dead_ends]], label[dead_ends] = (
                    _NO_LABEL,
                    self._trie.shorter[prev_label],
                )

    def _walk_alone(self, word: np.ndarray, path: np.ndarray) -> None:
        """Encode a single word with the same backtracking search as ``_walk_together``."""
        longest = self._trie.longest_at(
            word, np.arange(len(word)), np.full(len(word), len(word))
        ).tolist()
        gaps = self._table.gaps.data
        column = self._table.column.data
        target = self._table.target.data
        lengths = self._lengths.data
        shorter = self._trie.shorter.data
        stack, pos, label = [], 0, longest[0]
        while True:
            if label == _NO_LABEL:
                pos = pos - lengths[stack[-1]]
                label = shorter[stack.pop()]
            elif (
                bisect_right(
                    gaps, (target[stack[-1]] if stack else _START_STATE) + column[label]
                )
                % 2
            ):
                label = shorter[label]
            else:
                stack.append(label)
                pos += lengths[label]
                if pos == len(word):
                    break
                label = longest[pos]
        path[lengths_to_offsets(self._lengths[stack])[:-1]] = stack


def _compute_column_order(
    merges: Sequence[tuple[int, int]],
) -> tuple[list[int], list[int]]:
    """Return each label's column index and the number of columns that each merge's gadget removes.

    Columns follow a pre-order traversal in which a label's parent is its left part, latest merge first.
    """
    subtree_sizes = [1] * (256 + len(merges))
    gap_lengths = []
    child_offsets = []
    for label, (left, right) in reversed(list(enumerate(merges, 256))):
        child_offsets.append(subtree_sizes[left])
        subtree_sizes[left] += subtree_sizes[label]
        gap_lengths.append(subtree_sizes[right])
    columns = lengths_to_offsets(np.array(subtree_sizes[:256]))[:-1].tolist()
    for (left, _), child_offset in zip(merges, reversed(child_offsets), strict=True):
        columns.append(columns[left] + child_offset)
    return columns, gap_lengths[::-1]


def _copy_state_with_gap(state: array, begin: int, end: int) -> array:
    """Copy a state without the arcs in columns ``[begin, end)``. A state is a sorted array of gap bounds."""
    lo = bisect_left(state, begin)
    hi = bisect_right(state, end)
    bounds = [bound for bound, idx in ((begin, lo), (end, hi)) if idx % 2 == 0]
    return state[:lo] + array("I", bounds) + state[hi:]
