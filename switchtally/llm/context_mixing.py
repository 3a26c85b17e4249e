"""Logistic context mixing: numerical routines for bitwise text prediction within a single task.

Each byte is Huffman-coded, which needs about half as many binary predictions as using its raw bits.
For each bit, one predictor per context order looks up how often 0 and 1 followed that context in a
hash table. Their log odds are summed using weights that a *gate* selects from the observation counts
of the longest contexts, and the sum is rescaled by a learned confidence calibration map.
During scoring, each text also has its own predictor weights, which are updated online.

Log odds are always those of the observed bit, so no separate labels are needed.
"""

import heapq
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from switchtally.llm.batches import (
    to_byte_buffer,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    splitmix64_finalize,
)

# This byte never occurs in valid UTF-8. It pads the initial context and is predicted as the end-of-text marker.
_BOUNDARY = 0xFF
_PRIOR_COUNT = np.float32(0.4)
_CONFIDENCE_STEPS = (1, 4, 64)
_GATES = (len(_CONFIDENCE_STEPS) + 1) ** 2
_MAP_CELLS = 24
_TRAINING_STEP = 2_048
_STEP_BITS, _TRUST_RATE = 256, np.float32(0.002)


def extract_byte_windows(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack each byte and end-of-text marker into an integer, with the preceding ``order`` bytes in the low bits.

    Return the packed windows and the number of windows per text.
    """
    data, offsets = to_byte_buffer(texts)
    padded = np.insert(data, np.repeat(offsets, 8), _BOUNDARY)
    windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,)) >> np.uint64(
        8 * (7 - order)
    )
    padding_indices = concat_ranges(
        offsets + 8 * np.arange(len(offsets)) - 6, np.full(len(offsets), 7)
    )
    return (
        np.delete(windows, padding_indices[padding_indices >= 0]).view(np.int64),
        np.diff(offsets) + 1,
    )


class ContextHasher:
    """Maps a window's bits to indices in a count table of ``2 * slots`` entries."""

    def __init__(self, orders: Sequence[int], slots: int, byte_counts: np.ndarray):
        self.orders, self.slots = sorted(orders), slots
        heap = [(int(count) + 1, [byte]) for byte, count in enumerate(byte_counts)]
        heapq.heapify(heap)
        codes = [[] for _ in heap]
        for node in reversed(range(len(heap) - 1)):
            children = heapq.heappop(heap), heapq.heappop(heap)
            for bit, (_, symbols) in enumerate(children):
                for byte in symbols:
                    codes[byte].insert(0, 2 * node + bit)
            heapq.heappush(
                heap, (children[0][0] + children[1][0], children[0][1] + children[1][1])
            )
        self._lengths = np.array([len(code) for code in codes])
        self._starts = lengths_to_offsets(self._lengths)
        self._decisions = np.concatenate(codes)

    def cells(self, windows: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Return each bit's count table index per order, and the number of bits per window.

        The count for the opposite bit is at ``index ^ 1``.
        """
        max_order = self.orders[-1]
        symbols = windows >> 8 * max_order
        lengths = self._lengths[symbols]
        decisions = self._decisions[concat_ranges(self._starts[symbols], lengths)]
        indices_by_order = []
        for order in self.orders:
            context = (windows >> 8 * (max_order - order)) & (
                (1 << 8 * order) - 1
            ) | order << 56
            base_slot = (
                splitmix64_finalize(context.view(np.uint64)) >> np.uint64(33)
            ).view(np.int64) * (self.slots - 256) >> 31
            indices_by_order.append(np.repeat(2 * base_slot, lengths) + decisions)
        return indices_by_order, lengths


class Predictors(NamedTuple):
    """Bit counts for a corpus, indexed by context hash."""

    contexts: ContextHasher
    counts: np.ndarray

    def predict(
        self, windows: np.ndarray, leave_out: int = 0
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each bit's log odds per order, each bit's gate, and the number of bits per window."""
        indices_by_order, lengths = self.contexts.cells(windows)
        logits = np.empty((len(indices_by_order[0]), len(indices_by_order)), np.float32)
        gates = np.zeros(len(indices_by_order[0]), np.uint8)
        for order_index, indices in enumerate(indices_by_order):
            observed_counts = self.counts[indices] - np.float32(leave_out)
            opposite_counts = self.counts[indices ^ 1]
            logits[:, order_index] = np.log(
                (observed_counts + _PRIOR_COUNT) / (opposite_counts + _PRIOR_COUNT)
            )
            if order_index >= len(indices_by_order) - 2:
                gates *= len(_CONFIDENCE_STEPS) + 1
                total_counts = observed_counts + opposite_counts
                for threshold in _CONFIDENCE_STEPS:
                    gates += total_counts >= threshold
        return logits, gates, lengths


def _error_probability(logits: np.ndarray) -> np.ndarray:
    """Return the probability assigned to the opposite of the observed bit."""
    return 0.5 - 0.5 * np.tanh(logits / 2)


def _map_cells(logits: np.ndarray) -> np.ndarray:
    return np.minimum(2 * np.abs(logits), _MAP_CELLS - 1).astype(np.intp)


class Mixer(NamedTuple):
    """Mixing weights per gate and order, and a calibration scale per confidence bin."""

    weights: np.ndarray
    scales: np.ndarray

    @classmethod
    def untrained(cls, n_orders: int) -> "Mixer":
        return cls(
            np.full((_GATES, n_orders), 1 / n_orders, np.float32),
            np.ones(_MAP_CELLS, np.float32),
        )

    def votes(self, logits: np.ndarray, gates: np.ndarray) -> np.ndarray:
        """Return each order's contribution to the calibrated log odds of each bit."""
        contributions = logits * self.weights.take(gates, axis=0)
        contributions *= self.scales[_map_cells(np.einsum("ij->i", contributions))][
            :, None
        ]
        return contributions


def train_mixer(
    predictors: Predictors, windows: np.ndarray, window_counts: np.ndarray
) -> Mixer:
    """Train the mixer online using Newton updates with an accumulated Hessian.

    Uses leave-one-out counts to avoid overfitting to contexts seen only at the bit being predicted.
    """
    mixer = Mixer.untrained(len(predictors.contexts.orders))
    hessian = np.tile(10 * np.eye(mixer.weights.shape[1]), (_GATES, 1, 1))
    scale_hessian = np.full(_MAP_CELLS, 10.0)
    for start in range(0, len(windows), _TRAINING_STEP):
        batch = slice(start, start + _TRAINING_STEP)
        logits, gates, lengths = predictors.predict(windows[batch], leave_out=1)
        sample_weights = np.repeat(window_counts[batch], lengths).astype(np.float64)
        mixed_logits = np.einsum("ij,ij->i", logits, mixer.weights[gates]).astype(
            np.float64
        )
        for gate in np.unique(gates):
            mask = gates == gate
            inputs = logits[mask]
            error = _error_probability(mixed_logits[mask])
            hessian[gate] += (
                inputs.T * (sample_weights[mask] * error * (1 - error))
            ) @ inputs
            update = np.linalg.solve(
                hessian[gate], inputs.T @ (sample_weights[mask] * error)
            )
            mixer.weights[gate] += update / max(1.0, 4 * np.abs(update).max())
        bins = _map_cells(mixed_logits)
        error = _error_probability(mixed_logits * mixer.scales[bins])
        scale_hessian += np.bincount(
            bins, sample_weights * error * (1 - error) * mixed_logits**2, _MAP_CELLS
        )
        mixer.scales[:] += np.clip(
            np.bincount(bins, sample_weights * error * mixed_logits, _MAP_CELLS)
            / scale_hessian,
            -0.1,
            0.1,
        )
    return mixer


def _predict_bits(
    texts: pa.Array, predictors: Predictors, mixer: Mixer
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-bit contributions for the distinct windows, each bit's row index into them, and bits per text."""
    windows, windows_per_text = extract_byte_windows(
        texts, predictors.contexts.orders[-1]
    )
    encoded = pa.array(windows).dictionary_encode()
    distinct_windows = encoded.dictionary.to_numpy()
    contributions = []
    lengths = []
    for batch in np.array_split(distinct_windows, len(distinct_windows) // 8_192 + 1):
        logits, gates, batch_lengths = predictors.predict(batch)
        contributions.append(mixer.votes(logits, gates))
        lengths.append(batch_lengths)
    # Append a row of zeros, used to pad the last block of each text.
    contributions = np.concatenate(
        [*contributions, np.zeros_like(contributions[0][:1])]
    )
    row_indices = to_list_array(
        np.arange(len(contributions) - 1, dtype=np.int32), np.concatenate(lengths)
    ).take(encoded.indices)
    return (
        contributions,
        row_indices.values.to_numpy(),
        np.diff(row_indices.offsets.to_numpy()[lengths_to_offsets(windows_per_text)]),
    )


def compute_code_lengths(
    texts: pa.Array, predictors: Predictors, mixer: Mixer
) -> np.ndarray:
    """Return each text's code length in bits, including its end-of-text marker.

    Each block of bits is scored before it is used to update the weights.
    """
    contributions, row_indices, n_bits = _predict_bits(texts, predictors, mixer)
    padding = -n_bits % _STEP_BITS
    blocks = np.insert(
        row_indices, np.repeat(np.cumsum(n_bits), padding), len(contributions) - 1
    ).reshape(-1, _STEP_BITS)
    block_offsets = lengths_to_offsets((n_bits + padding) // _STEP_BITS)
    weights = np.ones((len(texts), contributions.shape[1], 1), np.float32)
    code_lengths = -padding.astype(np.float64)
    # Process texts of similar length together, in batches small enough to fit in the CPU cache.
    for text_indices in np.array_split(np.argsort(n_bits), len(texts) // 128 + 1):
        block_indices = block_offsets[text_indices]
        while len(text_indices):
            inputs = contributions.take(blocks[block_indices], axis=0)
            inverse_prob = 1 + np.exp(np.minimum(-(inputs @ weights[text_indices]), 60))
            code_lengths[text_indices] += np.log2(inverse_prob).sum(axis=(1, 2))
            update = _TRUST_RATE * (inputs.transpose(0, 2, 1) @ (1 - 1 / inverse_prob))
            weights[text_indices] = np.clip(weights[text_indices] + update, 0, 2)
            has_next = block_indices + 1 < block_offsets[text_indices + 1]
            text_indices = text_indices[has_next]
            block_indices = block_indices[has_next] + 1
    return code_lengths
