"""Text scoring with a context-mixing model and a smoothed unigram baseline.

Training computes exact counts of every byte window and word, in tables that grow with the corpus.
Window counts are aggregated into the hashed bit counts of ``context_mixing``. A mixer is then trained
online on each shard of windows, and the parameters are averaged. Only fixed-size data is broadcast: the
hashed counts and the most frequent words. Counts for all other words are looked up with a join.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchtally.llm.batches import (
    CachedBroadcast,
    EncodedWords,
    hash_strings,
    to_list_array,
    map_texts,
    splitmix64_finalize,
    slice_by_text_bytes,
)
from switchtally.llm.columns import sanitize_text
from switchtally.llm.context_mixing import (
    ContextHasher,
    Mixer,
    Predictors,
    train_mixer,
    compute_code_lengths,
    extract_byte_windows,
)
from switchtally.llm.scratch import scratch_tables, stored

SMOOTHING = 0.1

_END_TOKEN = 0
_SLICE_BYTES = 2 << 20
_MAX_BUFFERED_ROWS = 2_000_000
_SHARD_WINDOWS = 250_000


class LanguageModel(NamedTuple):
    """A context-mixing model and ``words``, a table of token counts (``n``) by token hash (``key``)."""

    predictors: Predictors
    mixer: Mixer
    words: DataFrame


class _CountCombiner:
    """Map-side combiner that sums counts by key in bounded memory to reduce shuffle size."""

    def __init__(self, is_word: bool):
        self._is_word, self._parts = is_word, []

    def add(self, keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        self._parts.append((keys, counts))
        if sum(len(keys) for keys, _ in self._parts) > _MAX_BUFFERED_ROWS:
            yield from self.flush()

    def flush(self) -> Iterator[pa.RecordBatch]:
        if self._parts:
            keys, counts = map(np.concatenate, zip(*self._parts))
            self._parts, encoded = [], pa.array(keys).dictionary_encode()
            sums = np.bincount(encoded.indices.to_numpy(), counts).astype(np.int64)
            yield pa.record_batch(
                {
                    "is_word": np.full(len(sums), self._is_word),
                    "key": encoded.dictionary,
                    "n": sums,
                }
            )


def _count_windows_and_words(docs: DataFrame, order: int) -> DataFrame:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        window_combiner = _CountCombiner(is_word=False)
        word_combiner = _CountCombiner(is_word=True)
        for batch in slice_by_text_bytes(batches):
            texts = pc.ascii_lower(batch["text"])
            words = EncodedWords(texts)
            yield from window_combiner.add(
                *np.unique(extract_byte_windows(texts, order)[0], return_counts=True)
            )
            yield from word_combiner.add(
                np.append(hash_strings(words.vocabulary).view(np.int64), _END_TOKEN),
                np.append(np.bincount(words.codes), len(texts)),
            )
        yield from window_combiner.flush()
        yield from word_combiner.flush()

    partial_counts = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_partition, "is_word boolean, key long, n long"
    )
    return (
        partial_counts.repartition("key")
        .groupBy("is_word", "key")
        .agg(F.sum("n").alias("n"))
    )


def _hashed_counts(windows: DataFrame, hasher: ContextHasher) -> np.ndarray:
    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        table = np.zeros(2 * hasher.slots)
        for batch in batches:
            cells, lengths = hasher.cells(batch["key"].to_numpy())
            for order_cells in cells:
                np.add.at(
                    table,
                    order_cells,
                    np.repeat(batch["n"].to_numpy().astype(np.float64), lengths),
                )
        used = np.flatnonzero(table[0::2] + table[1::2])
        yield pa.record_batch(
            {
                "slot": used.astype(np.int32),
                "zeros": table[2 * used],
                "ones": table[2 * used + 1],
            }
        )

    slot_totals = (
        windows.mapInArrow(aggregate_partition, "slot int, zeros double, ones double")
        .repartition("slot")
        .groupBy("slot")
        .agg(F.sum("zeros").cast("float"), F.sum("ones").cast("float"))
    )
    counts = np.zeros((hasher.slots, 2), np.float32)
    for slots, zeros, ones in (
        batch.columns for batch in slot_totals.toArrow().to_batches()
    ):
        counts[slots.to_numpy()] = np.column_stack([zeros, ones])
    return counts.ravel()


def _train_averaged_mixer(
    windows: DataFrame, num_windows: int, predictors: Predictors
) -> Mixer:
    predictors_bc = CachedBroadcast(windows.sparkSession, predictors)
    num_shards = num_windows // _SHARD_WINDOWS + 1

    def train_shard(shard: pa.Table) -> pa.Table:
        keys = shard["key"].to_numpy()
        counts = shard["n"].to_numpy()
        permutation = np.argsort(splitmix64_finalize(keys.view(np.uint64)))
        params = np.append(
            *train_mixer(predictors_bc.value, keys[permutation], counts[permutation])
        )
        return pa.table({"place": np.arange(len(params)), "value": params})

    averages = (
        windows.withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(num_shards)))
        .repartition(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(train_shard, "place long, value float")
        .groupBy("place")
        .avg("value")
    )
    weights, scales = Mixer.untrained(len(predictors.contexts.orders))
    params = np.append(weights, scales)
    for index, value in averages.collect():
        params[index] = value
    return Mixer(params[: weights.size].reshape(weights.shape), params[weights.size :])


def train_language_model(
    docs: DataFrame, orders: Sequence[int] = (1, 2, 3, 5), slots: int = 1 << 22
) -> LanguageModel:
    """Train on all texts after ASCII lowercasing. ``orders`` gives the context lengths, up to 6 bytes.

    With an empty corpus, every bit has probability 0.5 and every token is out of vocabulary.
    """
    if not 0 <= min(orders) <= max(orders) <= 6:
        raise ValueError("a context has from 0 to 6 bytes")
    with scratch_tables() as materialize:
        counts = materialize(_count_windows_and_words(docs, max(orders)))
        windows = counts.filter(~F.col("is_word")).select("key", "n")
        byte_counts, num_windows = np.zeros(256), 0
        byte_stats = windows.groupBy(F.shiftright("key", 8 * max(orders))).agg(
            F.sum("n"), F.count("*")
        )
        for byte, occurrences, num_distinct in byte_stats.collect():
            byte_counts[byte], num_windows = occurrences, num_windows + num_distinct
        hasher = ContextHasher(orders, slots, byte_counts)
        predictors = Predictors(hasher, _hashed_counts(windows, hasher))
        mixer = _train_averaged_mixer(windows, num_windows, predictors)
        return LanguageModel(
            predictors, mixer, stored(counts.filter("is_word").select("key", "n"))
        )


class _UnigramBaseline:
    """Corpus totals and an in-memory lookup table for up to ``max_words`` of the most frequent words."""

    def __init__(self, words: DataFrame, max_words: int):
        log_count = F.floor(F.log2("n"))
        buckets = sorted(
            words.groupBy(log_count).agg(F.count("*"), F.sum("n")).collect(),
            reverse=True,
        )
        self.tokens = sum(num_tokens for _, _, num_tokens in buckets)
        self.log_total = math.log10(
            self.tokens
            + SMOOTHING * (sum(num_distinct for _, num_distinct, _ in buckets) + 1)
        )
        within_limit = (
            np.cumsum([num_distinct for _, num_distinct, _ in buckets]) <= max_words
        )
        frequent = words.filter(
            log_count.isin(
                [bucket[0] for bucket, fits in zip(buckets, within_limit) if fits]
            )
        )
        self._keys, self._counts = (
            column.to_numpy() for column in frequent.toArrow().sort_by("key").columns
        )

    def look_up(self, texts: pa.Array) -> tuple:
        """Return each text's token count, summed log counts of frequent tokens, and hashes of the other tokens."""
        words = EncodedWords(texts)
        keys = np.append(hash_strings(words.vocabulary).view(np.int64), _END_TOKEN)
        positions = np.searchsorted(self._keys, keys)
        found = np.flatnonzero(positions < len(self._keys))
        found = found[self._keys[positions[found]] == keys[found]]
        log_counts = np.zeros(len(keys))
        log_counts[found] = np.log10(self._counts[positions[found]] + SMOOTHING)
        codes = np.insert(words.codes, np.cumsum(words.counts), len(keys) - 1)
        row_ids = np.repeat(np.arange(len(texts)), words.counts + 1)
        token_log_counts = log_counts[codes]
        rare_indices = np.flatnonzero(token_log_counts == 0)
        rare_hashes = to_list_array(
            keys[codes[rare_indices]],
            np.bincount(row_ids[rare_indices], minlength=len(texts)),
        )
        return words.counts + 1, np.bincount(row_ids, token_log_counts), rare_hashes


def score_texts(
    docs: DataFrame, model: LanguageModel, broadcast_words: int = 1_000_000
) -> DataFrame:
    """Score the likelihood of each row's text, independently of the other rows.

    ``score`` is the mixing model's log10 probability of the text and its end marker, and ``bits`` is the code
    length. ``bits_per_byte`` counts the marker as a byte. The baseline uses the words plus an end token:
    ``n_tokens`` in total, of which ``n_known`` occur among the ``train_tokens``. ``base_score`` is their log10
    probability with ``SMOOTHING`` added to each count. An empty text is scored on its end marker alone.
    """
    baseline = _UnigramBaseline(model.words, broadcast_words)
    model_bc = CachedBroadcast(
        docs.sparkSession, (model.predictors, model.mixer, baseline)
    )

    def score_batch(texts: pa.Array) -> tuple:
        (predictors, mixer, unigrams), lowered = model_bc.value, pc.ascii_lower(texts)
        return (
            pc.binary_length(texts),
            compute_code_lengths(lowered, predictors, mixer),
            *unigrams.look_up(lowered),
        )

    schema = "n_bytes long, bits double, n_tokens long, frequent_logs double, rare array<long>"
    with scratch_tables() as materialize:
        scored = map_texts(docs, score_batch, schema, slice_bytes=_SLICE_BYTES)
        scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))
        rare_word_stats = (
            scored.select("row", F.explode("rare").alias("key"))
            .join(model.words, "key")
            .groupBy("row")
            .agg(
                F.count("*").alias("rare_known"),
                F.sum(F.log10(F.col("n") + SMOOTHING)).alias("rare_logs"),
            )
        )
        num_unknown = F.size("rare") - F.zeroifnull("rare_known")
        log_count_sum = (
            F.col("frequent_logs")
            + F.zeroifnull("rare_logs")
            + num_unknown * math.log10(SMOOTHING)
        )
        return stored(
            scored.join(rare_word_stats, "row", "left").select(
                "doc_id",
                "n_tokens",
                (F.col("n_tokens") - num_unknown).alias("n_known"),
                F.lit(baseline.tokens).cast("long").alias("train_tokens"),
                (log_count_sum - F.col("n_tokens") * baseline.log_total).alias(
                    "base_score"
                ),
                (-math.log10(2) * F.col("bits")).alias("score"),
                "bits",
                (F.col("bits") / (F.col("n_bytes") + 1)).alias("bits_per_byte"),
            )
        )
