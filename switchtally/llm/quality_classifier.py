"""Logistic regression over hashed word n-grams, trained by follow-the-regularised-leader.

The update is FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013):
each feature has its own learning rate, and the L1 term keeps weak features at exactly zero. Shards are
trained in parallel from the same initial state, and their states are averaged after each epoch.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchtally.llm.batches import (
    CachedBroadcast,
    EncodedWords,
    to_byte_buffer,
    hash_strings,
    map_texts,
    lengths_to_offsets,
    splitmix64_finalize,
    slice_by_text_bytes,
)
from switchtally.llm.examples import MAX_EXAMPLES, labelled_examples
from switchtally.llm.scratch import scratch_tables

_SHARD_BYTES = 16 << 20
_BIAS = -1


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters: hash bucket count, learning rate terms and regularisation strengths."""

    slots: int = 1 << 18
    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 1e-4
    l2: float = 1e-3

    def weights(self, z: np.ndarray, norm: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative linearised loss; ``norm`` is the L2 norm of past gradients."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + norm) / self.alpha + self.l2
        )

    def learn(
        self, state: np.ndarray, indices: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update the ``z`` and ``norm`` rows of ``state`` in place with one sparse example."""
        z, norm = state[0][indices], state[1][indices]
        weights = self.weights(z, norm)
        gradient = (_sigmoid(weights @ values) - label) * values
        new_norm = np.sqrt(norm * norm + gradient * gradient)
        state[0][indices] = z + gradient - (new_norm - norm) / self.alpha * weights
        state[1][indices] = new_norm


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _word_shapes(words: pa.Array) -> np.ndarray:
    """Return a bitmask of each word's character classes: lowercase, uppercase, digits and each punctuation mark."""
    class_masks = np.zeros(256, np.uint64)
    for bit, chars in enumerate(
        [
            string.ascii_lowercase,
            string.ascii_uppercase,
            string.digits,
            *string.punctuation,
        ]
    ):
        class_masks[list(chars.encode())] = 2 << bit
    data, offsets = to_byte_buffer(words)
    return np.bitwise_or.reduceat(class_masks[data], offsets[:-1])


def _hash_features(words: EncodedWords, num_buckets: int) -> Iterator[np.ndarray]:
    """Yield per-word hash bucket indices for unigrams, bigrams and word-shape bigrams.

    A shape also encodes whether the word repeats the previous one, which generalises to unseen words.
    """
    has_previous = np.diff(words.rows, prepend=-1) == 0

    def hash_bigrams(hashes: np.ndarray) -> np.ndarray:
        return np.roll(hashes, 1) * has_previous * np.uint64(
            0x9E3779B97F4A7C15
        ) + hashes * np.uint64(3)

    word_hashes = hash_strings(words.vocabulary)[words.codes]
    is_repeat = has_previous & (words.codes == np.roll(words.codes, 1))
    shape_hashes = splitmix64_finalize(_word_shapes(words.vocabulary) + np.uint64(1))[
        words.codes
    ]
    for hashes in (
        word_hashes,
        hash_bigrams(word_hashes),
        hash_bigrams(np.where(is_repeat, ~shape_hashes, shape_hashes)),
    ):
        yield (
            (hashes >> np.uint64(32)) * np.uint64(num_buckets) >> np.uint64(32)
        ).astype(np.int32)


def _train_shard(
    shard: pa.Table, initial_state: np.ndarray, ftrl: FtrlParams
) -> pa.Table:
    """Run one training pass over a shard and return the state deltas."""
    state = initial_state.copy()
    for batch in slice_by_text_bytes(shard.sort_by("turn").to_batches()):
        words = EncodedWords(batch["text"])
        features = np.column_stack(list(_hash_features(words, ftrl.slots)))
        for (start, end), label in zip(
            pairwise(lengths_to_offsets(words.counts)), batch["label"].to_numpy()
        ):
            indices, counts = np.unique(features[start:end], return_counts=True)
            ftrl.learn(
                state,
                np.append(indices, _BIAS),
                np.append(counts / max(end - start, 1), 1.0),
                label,
            )
    delta = state - initial_state
    updated_indices = np.flatnonzero(delta.any(axis=0))
    return pa.table(
        {
            "slot": updated_indices,
            "z": delta[0][updated_indices],
            "norm": delta[1][updated_indices],
        }
    )


def _run_epoch(
    examples: DataFrame,
    state: np.ndarray,
    ftrl: FtrlParams,
    num_shards: int,
    epoch: int,
) -> np.ndarray:
    broadcast_state = CachedBroadcast(examples.sparkSession, state)
    deltas = (
        examples.withColumn("turn", F.xxhash64("doc_id", "text", F.lit(epoch)))
        .withColumn("shard", F.pmod("turn", F.lit(num_shards)))
        .repartition(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _train_shard(shard, broadcast_state.value, ftrl),
            "slot long, z double, norm double",
        )
        .groupBy("slot")
        .agg(F.sum("z").cast("float"), F.sum("norm").cast("float"))
    )
    indices, *sums = (column.to_numpy() for column in deltas.toArrow().columns)
    state = state.copy()
    state[:, indices] += np.array(sums) / num_shards
    return state


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    ftrl: FtrlParams = FtrlParams(),
    epochs: int = 2,
    max_examples: int = MAX_EXAMPLES,
) -> np.ndarray:
    """Train on at most ``max_examples`` labelled documents and return the bucket weights followed by the bias.

    With no examples, all weights are zero and every text scores 0.5.
    """
    state = np.zeros((2, ftrl.slots + 1))
    with scratch_tables() as materialize:
        examples = materialize(labelled_examples(docs, labels, label_col, max_examples))
        total_bytes = examples.agg(F.sum(F.octet_length("text"))).first()[0] or 1
        for epoch in range(epochs):
            state = _run_epoch(
                examples, state, ftrl, math.ceil(total_bytes / _SHARD_BYTES), epoch
            )
    return ftrl.weights(*state)


def classify(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability of label 1 given only the text.

    Feature values are counts divided by the number of words. A text with no words is scored on the bias alone.
    """
    broadcast_weights = CachedBroadcast(docs.sparkSession, weights)

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        words = EncodedWords(texts)
        model = broadcast_weights.value
        dot_products = words.totals(
            sum(model[indices] for indices in _hash_features(words, len(model) - 1))
        )
        return [_sigmoid(dot_products / np.maximum(words.counts, 1) + model[_BIAS])]

    return map_texts(docs, score_batch, "score double")
