"""SentencePiece segmentation lattices, with Viterbi and n-best decoding.

No piece can span a byte pair that occurs nowhere in the vocabulary, so a text's lattice splits into
small independent lattices, called units here, most of them words. Each distinct unit is decoded once.
"""

import heapq
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from switchtally.llm.batches import to_byte_buffer, to_list_array, lengths_to_offsets

SPACE_MARKER = "▁"
# Scores are fixed-point multiples of this value, so sums and tie comparisons are exact.
SCORE_UNIT = 2.0**-20
NO_PATH = 1 << 60

_UNKNOWN_PENALTY = 10.0
_ZIPF_SHIFT = 256


def _log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Return unigram scores unchanged, or convert BPE merge ranks to log probabilities using Zipf's law."""
    if np.any(scores != np.round(scores)):
        return scores
    weights = 1 / (np.argsort(np.argsort(-scores, kind="stable")) + _ZIPF_SHIFT)
    return np.log(weights / weights.sum())


class Vocabulary:
    """A byte-level trie of a model's pieces, with the space marker replaced by a plain space.

    A lattice edge is a piece ID or, within an out-of-vocabulary character, ``size`` plus the byte value.
    """

    def __init__(self, model: SentencePieceProcessor):
        self.size = model.get_piece_size()
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = [
            i for i in range(self.size) if not any(check(i) for check in special_checks)
        ]
        self.pieces = {
            model.id_to_piece(i).replace(SPACE_MARKER, " ").encode(): i for i in ids
        }
        self.longest = max(map(len, self.pieces))

        is_char_start = np.arange(256) & 0xC0 != 0x80
        scores = np.zeros(self.size + 256)
        scores[ids] = _log_probabilities(np.array([model.get_score(i) for i in ids]))
        scores[self.size :] = (scores.min() - _UNKNOWN_PENALTY) * is_char_start
        self.scores = np.round(scores / SCORE_UNIT).astype(np.int64)
        self.lengths = np.ones(self.size + 256, np.int64)
        self.lengths[ids] = [len(piece) for piece in self.pieces]

        # Without byte fallback, an unknown character's first byte maps to the unknown ID and the rest to -1.
        fallback_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        fallback_ids[(fallback_ids == model.unk_id()) & ~is_char_start] = -1
        self.edge_ids = np.concatenate([np.arange(self.size), fallback_ids]).astype(
            np.int32
        )

        self.is_piece = np.zeros(0x110000, bool)
        self.is_piece[
            [ord(text) for text in map(bytes.decode, self.pieces) if len(text) == 1]
        ] = True
        self.can_cut = np.repeat(is_char_start, 256)
        self.can_cut[
            [a | b << 8 for piece in self.pieces for a, b in zip(piece, piece[1:])]
        ] = False
        self._build_trie()

    def _build_trie(self) -> None:
        """Build a double-array trie: ``_children[_bases[node] + byte]`` is the next node if its parent is ``node``."""
        prefixes = sorted(
            {piece[:end] for piece in self.pieces for end in range(len(piece) + 1)}
        )
        node_ids = {prefix: node_id for node_id, prefix in enumerate(prefixes)}
        self.piece_at = np.array([self.pieces.get(prefix, -1) for prefix in prefixes])
        self._parents = np.array(
            [-1] + [node_ids[prefix[:-1]] for prefix in prefixes[1:]]
        )
        parents = self._parents[1:]
        labels = np.array([prefix[-1] for prefix in prefixes[1:]])
        min_labels = np.full(len(prefixes), 255)
        max_labels = np.zeros(len(prefixes), np.int64)
        np.minimum.at(min_labels, parents, labels)
        np.maximum.at(max_labels, parents, labels)
        offsets = lengths_to_offsets(np.maximum(max_labels - min_labels + 1, 0)) + 256
        self._bases = offsets[:-1] - min_labels
        self._children = np.zeros(offsets[-1] + 256, np.int64)
        self._children[self._bases[parents] + labels] = np.arange(1, len(prefixes))

    def descend(
        self, nodes: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the ``nodes`` that have a child for their byte label, and those children."""
        children = self._children[self._bases[nodes] + labels]
        matched = np.flatnonzero(self._parents[children] == nodes)
        return matched, children[matched]

    def unknown_bytes(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that belong to out-of-vocabulary characters."""
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        return ~self.is_piece[code_points][np.cumsum(data & 0xC0 != 0x80) - 1]

    def units(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split normalised texts into dictionary-encoded units and return them with per-text offsets."""
        data, text_offsets = to_byte_buffer(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self.can_cut[data[:-1] | data[1:].astype(np.uint16) << 8]
        is_boundary[text_offsets] = True
        unit_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(unit_offsets), pa.py_buffer(data)]
        units = pa.Array.from_buffers(pa.large_binary(), len(unit_offsets) - 1, buffers)
        return units.dictionary_encode(), np.searchsorted(unit_offsets, text_offsets)


class Lattices:
    """A batch of unit lattices, with the Viterbi score of the best path to each position.

    A unit has a position before each byte and one at its end. ``scores`` holds each unit's best score, and
    ``regrets`` the score gap between its best and second-best paths.
    """

    def __init__(self, vocabulary: Vocabulary, units: pa.Array):
        data, offsets = to_byte_buffer(units)
        self._vocabulary = vocabulary
        self._data = np.insert(data, offsets[1:], 0)
        self._unknown = np.insert(vocabulary.unknown_bytes(data), offsets[1:], False)
        self._starts = offsets[:-1] + np.arange(len(units))
        self._ends = self._starts + np.diff(offsets)
        self._forward = np.full(len(self._data), -NO_PATH)
        self._forward[self._starts] = 0
        self._last_edge = np.zeros(len(self._data), np.int64)
        self._regret = np.full(len(self._data), NO_PATH)
        self._run_forward()
        self.scores, self.regrets = self._forward[self._ends], self._regret[self._ends]

    def _run_forward(self) -> None:
        """Run the Viterbi forward pass on all units at once, byte by byte, tracking every partial trie match."""
        vocabulary = self._vocabulary
        in_unit = np.ones(len(self._data), bool)
        in_unit[self._ends] = False
        cursors = self._starts
        positions = np.zeros(0, np.int64)
        nodes = np.zeros(0, np.int64)
        while len(cursors):
            positions = np.concatenate([cursors, positions])
            nodes = np.concatenate([np.zeros_like(cursors), nodes])
            matched, nodes = vocabulary.descend(nodes, self._data[positions])
            positions = positions[matched] + 1
            pieces = vocabulary.piece_at[nodes]
            complete = np.flatnonzero(pieces >= 0)
            unknown = cursors[self._unknown[cursors]]
            self._relax(
                np.concatenate([unknown + 1, positions[complete]]),
                np.concatenate(
                    [
                        self._data[unknown].astype(np.int64) + vocabulary.size,
                        pieces[complete],
                    ]
                ),
            )
            active = np.flatnonzero(in_unit[positions])
            cursors = cursors[in_unit[cursors + 1]] + 1
            positions = positions[active]
            nodes = nodes[active]

    def _relax(self, ends: np.ndarray, edges: np.ndarray) -> None:
        """Update the best score, backpointer and score gap at ``ends``, given all their incoming edges."""
        starts = ends - self._vocabulary.lengths[edges]
        scores = self._forward[starts] + self._vocabulary.scores[edges]
        np.maximum.at(self._forward, ends, scores)
        slack = self._forward[ends] - scores
        np.maximum.at(self._last_edge, ends, edges * (slack == 0))
        np.minimum.at(
            self._regret,
            ends,
            np.where(self._last_edge[ends] == edges, self._regret[starts], slack),
        )

    def best_ids(self) -> pa.ListArray:
        """Return the piece IDs of each unit's Viterbi path, which ``paths`` yields first as it has zero slack."""
        ids = np.full(len(self._data), -1, np.int32)
        positions, starts = self._ends, self._starts
        while len(positions):
            edges = self._last_edge[positions]
            ids[positions] = self._vocabulary.edge_ids[edges]
            positions = positions - self._vocabulary.lengths[edges]
            positions, starts = (
                positions[positions > starts],
                starts[positions > starts],
            )
        return to_list_array(
            ids[ids >= 0], np.diff(np.cumsum(ids >= 0)[self._ends], prepend=0)
        )

    def paths(self, unit: int) -> Iterator[tuple[int, list[int]]]:
        """Yield a unit's paths, best first, as (score gap to the best path, piece IDs).

        Uses backward A* search. The forward score at each position is an exact heuristic, so complete
        paths are popped in score order and no node outside them is ever expanded.
        """
        vocabulary = self._vocabulary
        span = slice(self._starts[unit], self._ends[unit] + 1)
        text = self._data[span].tobytes()
        forward = self._forward[span].tolist()
        unknown = self._unknown[span]
        tiebreaker = count()
        queue = [(0, len(text) - 1, next(tiebreaker), None)]
        while queue:
            score_gap, end, _, tail = heapq.heappop(queue)
            for start in range(max(0, end - vocabulary.longest), end):
                is_fallback = start == end - 1 and unknown[start]
                edge = (
                    vocabulary.size + text[start]
                    if is_fallback
                    else vocabulary.pieces.get(text[start:end])
                )
                if edge is not None:
                    slack = forward[end] - forward[start] - int(vocabulary.scores[edge])
                    heapq.heappush(
                        queue,
                        (score_gap + slack, start, next(tiebreaker), (edge, tail)),
                    )
            if end == 0:
                edges = []
                while tail:
                    edge, tail = tail
                    edges.append(edge)
                yield score_gap, [
                    piece for piece in vocabulary.edge_ids[edges].tolist() if piece >= 0
                ]
