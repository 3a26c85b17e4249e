"""Word shingle sets for measuring document similarity."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from switchtally.llm.batches import (
    EncodedWords,
    hash_strings,
    lengths_to_offsets,
    splitmix64_finalize,
)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words forms a single shingle, and a text without words has none.
    """
    words = EncodedWords(pc.ascii_lower(texts))
    # Zero-pad each text to complete the shingle of a short text and stop shingles from spanning texts.
    offsets = lengths_to_offsets(words.counts + width)
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[np.arange(len(words.codes)) + words.rows * width] = hash_strings(
        words.vocabulary
    )[words.codes]
    rolling_hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(width):
        rolling_hashes *= np.uint64(0x9E3779B97F4A7C15)
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    hashes = splitmix64_finalize(rolling_hashes).view(np.int64)
    hash_sets = []
    for start, n_words in zip(offsets.tolist(), words.counts.tolist()):
        text_hashes = np.sort(
            hashes[start : start + min(n_words, max(n_words - width + 1, 1))]
        )
        duplicate_indices = np.flatnonzero(text_hashes[1:] == text_hashes[:-1])
        hash_sets.append(
            np.delete(text_hashes, duplicate_indices)
            if len(duplicate_indices)
            else text_hashes
        )
    return hash_sets
