"""Exact token counts for every prefix of a text, using dynamic programming instead of encoding.

A token sequence is a valid byte-pair encoding if and only if every adjacent pair, encoded on its
own, yields the same two tokens. The last token of a prefix is therefore the unique vocabulary entry
that ends there and is compatible with the last token of the preceding prefix, and the count is that
prefix's count plus one. The counts are stored, so truncation and token budget queries become lookups.

Counts are not monotonic: a truncated word may need more tokens than the whole word.
"""

import json
import re
import unicodedata
from array import array
from bisect import bisect_left
from collections.abc import Callable
from itertools import islice
from operator import sub
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from switchtally.llm.batches import (
    CachedBroadcast,
    EncodedWords,
    to_byte_buffer,
    map_texts,
    lengths_to_offsets,
    to_object_array,
)

_NO_MERGE_RANK = 1 << 30
_MAX_CACHE_SIZE = 400_000
_SHORT = 4


class _MergeTable:
    """Computes prefix token counts for one piece (pre-token), a run of symbols that no token crosses."""

    def __init__(self, model: dict):
        self._word_end = model["end_of_word_suffix"]
        merges = [
            tuple(merge.split(" ") if isinstance(merge, str) else merge)
            for merge in model["merges"]
        ]
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        # Map each token that encoding can produce to the merge that creates it: (rank, left, right).
        self._origins = {
            t: (-1, t, t)
            for t in model["vocab"]
            if len(t.removesuffix(self._word_end)) == 1
        }
        for rank, (left, right) in enumerate(merges):
            if (
                left in self._origins
                and right in self._origins
                and self._stay_apart(left, right, rank)
            ):
                self._origins[left + right] = rank, left, right
        self._beginnings = {
            token[:end]
            for token in self._origins
            for end in range(len(token.removesuffix(self._word_end)) + 1)
        }
        self._fitting: dict[tuple[str, str], bool] = {}
        # DP state per prefix of the most recent piece: its last token and count mid-word, the earliest
        # start offset of a token that reaches its end, and its count if the word ends there.
        self._piece = ""
        self._inner = [("", 0, 0)]
        self._counts = [0]

    def _stay_apart(
        self, left: str, right: str, rank_limit: int = _NO_MERGE_RANK
    ) -> bool:
        """Return True if no merge ranked below ``rank_limit`` crosses the boundary as the two tokens are built."""
        while self._ranks.get((left, right), _NO_MERGE_RANK) >= rank_limit:
            left_rank, _, left_edge = self._origins[left]
            right_rank, right_edge, _ = self._origins[right]
            if left_rank > right_rank:
                left, rank_limit = left_edge, left_rank
            elif right_rank >= 0:
                # On equal rank the leftmost merge is applied first; here, the one across the boundary.
                right, rank_limit = right_edge, right_rank + 1
            else:
                return True
        return False

    def _last_token(self, suffix: str, start: int) -> tuple[str, int]:
        """Return the last token and token count of the prefix whose symbols from ``start`` on are ``suffix``."""
        origins = self._origins
        compatibility_cache = self._fitting
        for prev_token, count, _ in self._inner[start:]:
            if suffix in origins:
                if not count:
                    return suffix, 1
                is_compatible = compatibility_cache.get((prev_token, suffix))
                if is_compatible is None:
                    is_compatible = compatibility_cache[prev_token, suffix] = (
                        self._stay_apart(prev_token, suffix)
                    )
                if is_compatible:
                    return suffix, count + 1
            suffix = suffix[1:]
        raise ValueError("the vocabulary lacks a token for a single byte")

    def counts(self, piece: str) -> list[int]:
        """Return the token count of each non-empty prefix.

        DP state is reused for a prefix shared with the previous piece, so sorted input is faster.
        """
        common_prefix = self._piece[: len(piece)]
        while not piece.startswith(common_prefix):
            common_prefix = common_prefix[: len(common_prefix) * 15 // 16]
        states, counts = self._inner, self._counts
        del states[len(common_prefix) + 1 :], counts[len(common_prefix) + 1 :]
        if len(self._fitting) > _MAX_CACHE_SIZE:
            self._fitting.clear()
        start = states[-1][2]
        for end in range(len(common_prefix) + 1, len(piece) + 1):
            while (suffix := piece[start:end]) not in self._beginnings:
                start += 1
            counts.append(self._last_token(suffix + self._word_end, start)[1])
            states.append((*self._last_token(suffix, start), start))
        self._piece = piece
        return counts[1:]


class PrefixCounter:
    """Prefix counts under a ``tokenizers`` file: byte-level BPE that marks word ends and drops white space.

    The file's normaliser and splitter are used as they are. Its special strings count as one token.
    """

    def __init__(self, tokenizer_file: str):
        config_json = Path(tokenizer_file).read_text(encoding="utf-8")
        config = json.loads(config_json)
        tokenizer = Tokenizer.from_str(config_json)
        if not config["model"].get(
            "end_of_word_suffix"
        ) or tokenizer.pre_tokenizer.pre_tokenize_str(" "):
            raise ValueError(
                f"{tokenizer_file} is not a BPE that marks word ends and drops white space"
            )
        self._table = _MergeTable(config["model"])
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._pattern = regex.compile(
            config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        )
        special_patterns = [
            re.escape(token["content"]) for token in config["added_tokens"]
        ]
        self._specials = re.compile("|".join(special_patterns) or "(?!)")
        self._steps: dict[str, bytes] = {}
        self._short: dict[str, list[int]] = {}

    def _normalized(self, text: str) -> str:
        return text.lower() if text.isascii() else self._normalizer.normalize_str(text)

    def _pieces(self, normalized: str) -> list[tuple[str, tuple[int, int]]]:
        """Pre-tokenize normalized text into pieces (one symbol per byte) and their character spans."""
        if not (normalized.isascii() and normalized.isprintable()):
            return self._splitter.pre_tokenize_str(normalized)
        return [
            (match[0], match.span()) for match in self._pattern.finditer(normalized)
        ]

    def _counts(self, piece: str) -> list[int]:
        """Return a piece's prefix counts, caching short pieces so punctuation does not evict a word's DP state."""
        if len(piece) > _SHORT:
            return self._table.counts(piece)
        if piece not in self._short:
            self._short[piece] = self._table.counts(piece)
        return self._short[piece]

    def _total(self, normalized: str) -> int:
        return sum(self._counts(piece)[-1] for piece, _ in self._pieces(normalized))

    def _normal_counts(self, normalized: str) -> list[int]:
        """Return the token count of each prefix of normalized text, including the empty prefix."""
        counts = [0]
        for piece, (start, end) in self._pieces(normalized):
            base_count = counts[-1]
            counts += [base_count] * (start + 1 - len(counts))
            if piece[0] == "'" and piece[1:].isalpha() and piece.isascii():
                # A truncated contraction splits into two pieces.
                piece_counts = [
                    self._total(normalized[start : pos + 1])
                    for pos in range(start, end)
                ]
            elif len(piece) == end - start:
                piece_counts = self._counts(piece)
            else:
                next_bytes = normalized[start:end].encode()[1:] + b" "
                piece_counts = [
                    n
                    for n, byte in zip(self._counts(piece), next_bytes)
                    if byte & 0xC0 != 0x80
                ]
            counts += (
                [base_count + count for count in piece_counts]
                if base_count
                else piece_counts
            )
        return counts + counts[-1:] * (len(normalized) + 1 - len(counts))

    def _plain_counts(self, text: str) -> list[int]:
        """Return prefix token counts for raw text, where normalization may join, split or reorder characters."""
        normalized = self._normalized(text)
        norm_counts = self._normal_counts(normalized)
        if len(normalized) == len(text) and normalized == text.lower():
            return norm_counts
        piece_starts = [0, *(start for _, (start, _) in self._pieces(normalized))]
        counts = [0]
        offset = 0
        cluster = ""
        norm_cluster = ""
        for char in text:
            norm_char = self._normalized(char)
            norm_joined = self._normalizer.normalize_str(cluster + char)
            if norm_joined == norm_cluster + norm_char and not unicodedata.combining(
                norm_char[0]
            ):
                offset = offset + len(norm_cluster)
                cluster = char
                norm_cluster = norm_char
            else:
                cluster = char if norm_joined == norm_char else cluster + char
                norm_cluster = norm_joined
            if normalized.startswith(norm_cluster, offset):
                counts.append(norm_counts[offset + len(norm_cluster)])
            else:
                # The prefix ends before a combining mark that will change its last letter.
                start = piece_starts[max(0, bisect_left(piece_starts, offset) - 2)]
                counts.append(
                    norm_counts[start]
                    + self._total(normalized[start:offset] + norm_cluster)
                )
        return counts

    def _word_steps(self, word: str) -> bytes:
        """Return the token count delta for each character of a word, as signed bytes."""
        if word.isascii() and word.isalpha():
            counts = self._counts(word.lower())
            return array("b", map(sub, counts, [0, *counts])).tobytes()
        counts, base_count, start = [], 0, 0
        for match in self._specials.finditer(word):
            # A special token is treated as ordinary text until its last character.
            segment_counts = self._plain_counts(word[start : match.end() - 1])
            counts += [base_count + count for count in segment_counts]
            base_count, start = (
                base_count + segment_counts[match.start() - start] + 1,
                match.end(),
            )
        segment_counts = self._plain_counts(word[start:])
        counts += (
            [base_count + count for count in segment_counts]
            if base_count
            else segment_counts
        )
        return array("b", map(sub, counts[1:], counts)).tobytes()

    def steps(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token count delta for each code point of each text."""
        words = EncodedWords(texts)
        unique_words = to_object_array(words.vocabulary)
        if len(self._steps) > _MAX_CACHE_SIZE:
            # Keep the oldest cache entries: the words seen first tend to be the frequent ones.
            self._steps, self._short = (
                dict(islice(self._steps.items(), _MAX_CACHE_SIZE * 3 // 4)),
                {},
            )
        for word in sorted(
            (word for word in unique_words if word not in self._steps), key=str.lower
        ):
            self._steps[word] = self._word_steps(word)
        word_steps, _ = to_byte_buffer(
            pa.array([self._steps[word] for word in unique_words], pa.binary()).take(
                words.codes
            )
        )

        data, _ = to_byte_buffer(texts)
        lead_bytes = data[data & 0xC0 != 0x80]
        steps = np.zeros(len(lead_bytes), np.int8)
        steps[(lead_bytes != 0x20) & ((lead_bytes < 0x09) | (lead_bytes > 0x0D))] = (
            word_steps.view(np.int8)
        )
        return np.split(
            steps, lengths_to_offsets(pc.utf8_length(texts).to_numpy())[1:-1]
        )


def prefix_token_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``prefix_steps`` for each row, without a shuffle.

    ``prefix_steps`` is delta-encoded with one signed byte per code point: the first ``k`` sum to the
    token count of the first ``k`` code points. A null or empty text has no tokens and no steps.
    """
    counter = CachedBroadcast(docs.sparkSession, PrefixCounter(tokenizer_file))

    def count_tokens(texts: pa.Array) -> tuple:
        steps = counter.value.steps(texts)
        return (
            pc.binary_length(texts),
            [deltas.sum() for deltas in steps],
            [deltas.tobytes() for deltas in steps],
        )

    return map_texts(
        docs, count_tokens, "n_bytes long, n_tokens long, prefix_steps binary"
    )


def _query_prefix_counts(
    query_fn: Callable[[np.ndarray, int], int],
    steps: Column | str,
    argument: Column | int,
) -> Column:
    """Apply ``query_fn`` to each row's prefix counts and argument.

    Null inputs return null, and negative arguments are clamped to 0.
    """

    @F.arrow_udf("long")
    def look_up(step_buffers: pa.Array, arguments: pa.Array) -> pa.Array:
        results = [
            (
                None
                if deltas is None or n is None
                else query_fn(
                    lengths_to_offsets(np.frombuffer(deltas, np.int8)), max(n, 0)
                )
            )
            for deltas, n in zip(
                (buffer.as_py() for buffer in step_buffers), arguments.to_pylist()
            )
        ]
        return pa.array(results, pa.int64())

    return look_up(steps, F.lit(argument))


def tokens_in_prefix(steps: Column | str, n_chars: Column | int) -> Column:
    """Return the token count of a text truncated to ``n_chars`` code points, using its ``prefix_steps``."""
    return _query_prefix_counts(
        lambda counts, length: counts[min(length, len(counts) - 1)], steps, n_chars
    )


def longest_prefix_within(steps: Column | str, budget: Column | int) -> Column:
    """Return the length in code points of the longest prefix with at most ``budget`` tokens."""
    return _query_prefix_counts(
        lambda counts, max_tokens: np.flatnonzero(counts <= max_tokens)[-1],
        steps,
        budget,
    )
