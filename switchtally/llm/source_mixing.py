"""Mix sources by target weight into shards that are each an unbiased sample of the whole mix.

Each source's documents are put in a seeded order and repeated for as many epochs as its target
requires. That sequence is split into blocks of equal word count, ``shard_tree`` assigns the blocks to
shards, and each shard is shuffled independently. Everything is a DataFrame operation and all randomness
is hash-based, so reruns and task retries are deterministic. Only the source table, with one row per
source, is processed in a single task.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchtally.llm.columns import to_keyed_rows, row_key, sanitize_text, split_words
from switchtally.llm.scratch import Materializer, scratch_tables, stored
from switchtally.llm.shard_tree import assign_blocks_to_shards, uniform
from switchtally.operators.running import RunningAggregate, with_running_aggregates
from switchtally.runtime import broadcast_if_small


@dataclass(frozen=True)
class Mixture:
    """Source weights and shard layout for a data mix.

    ``weights`` maps sources, including None, to weights; unlisted sources get 0. A list of weights is
    instead assigned round-robin to the sources in code point order, nulls last. A budget of ``share``
    times the corpus word count is divided by weight, with each source capped at ``max_epochs`` times
    its own word count.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 2_048
    shard_blocks: int = 1_024
    min_shards: int = 64
    seed: int = 0

    def weight(self) -> Column:
        """Return a row's weight based on its ``source`` and ``source_no`` columns."""
        if not isinstance(self.weights, Mapping):
            return F.lit([float(weight) for weight in self.weights])[
                F.col("source_no") % len(self.weights)
            ]
        by_source = {
            source: float(weight)
            for source, weight in self.weights.items()
            if source is not None
        }
        weight_map = F.map_from_arrays(
            F.lit(list(by_source)).cast("array<string>"),
            F.lit(list(by_source.values())),
        )
        null_source_weight = F.when(
            F.isnull("source"), float(self.weights.get(None, 0))
        )
        return F.coalesce(null_source_weight, weight_map[F.col("source")], F.lit(0.0))


def _compute_doc_sizes(docs: DataFrame) -> DataFrame:
    word_count = F.size(split_words(sanitize_text())).cast("long")
    return docs.select(
        row_key("source").alias("key"),
        F.col("source").cast("string"),
        word_count.alias("size"),
    )


def _compute_source_targets(doc_sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute ``source_no``, ``source_size``, the word ``target`` and the block ``quota`` for each source.

    Uses water-filling: sources reach their caps in order of size divided by weight. Redistributing a
    capped source's unused budget raises the level (words per unit of weight). It only rises while
    sources are capped, so the final level is the maximum over that order.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    cap = size * mixture.max_epochs
    global_window = Window.partitionBy()
    cap_window = Window.orderBy(
        F.try_divide(size, weight).asc_nulls_last(), "source_no"
    )
    preceding_caps = F.sum(cap).over(cap_window) - cap
    remaining_weight = F.sum(weight).over(
        cap_window.rowsBetween(0, Window.unboundedFollowing)
    )
    level = F.try_divide(
        F.sum(size).over(global_window) * float(mixture.share) - preceding_caps,
        remaining_weight,
    )
    return (
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
        .withColumn(
            "source_no",
            F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1,
        )
        .withColumn("weight", mixture.weight())
        .withColumn("level", level)
        .withColumn(
            "target",
            F.least(
                cap.cast("double"),
                weight * F.zeroifnull(F.max("level").over(global_window)),
            ),
        )
        .withColumn("quota", F.ceil(F.col("target") / mixture.block_words))
        .select(
            F.col("source").alias("name"),
            "source_no",
            "source_size",
            "source_rows",
            "target",
            "quota",
        )
    )


def _assign_word_offsets(doc_stats: DataFrame, seed: int) -> DataFrame:
    """Compute each key's word count (``words``) and word offset (``start``) within an epoch of its source.

    A source with n rows is summed in about sqrt(n) buckets, so a skewed source stays spread across tasks.
    """
    key_sizes = (
        doc_stats.groupBy(
            "key", "source_no", "source_size", "source_rows", "target", "quota"
        )
        .agg(F.sum("size").alias("words"))
        .withColumn("draw", uniform(F.lit(seed), "key"))
    )
    bucket = F.floor(F.col("draw") * F.sqrt("source_rows"))
    ends = with_running_aggregates(
        key_sizes,
        ["source_no"],
        ["draw", "key"],
        bucket,
        end=RunningAggregate(F.sum, "words"),
    )
    return ends.withColumn("start", F.col("end") - F.col("words")).drop(
        "draw", "end", "source_rows"
    )


def _expand_epochs(
    doc_offsets: DataFrame, n_sources: int, block_words: int
) -> DataFrame:
    """Return one row per sampled ``key`` and ``epoch``, with its ``source_no`` and ``block``.

    The final partial epoch includes the documents that fit entirely, plus the one that best fills the gap.
    """
    start = F.col("start")
    words = F.col("words")
    size = F.col("source_size")
    full_epochs = F.zeroifnull(F.floor(F.try_divide("target", size)))
    remainder = F.col("target") - full_epochs * size
    fits = (start < remainder) & (start + words <= remainder)
    cutoffs = doc_offsets.filter((start < remainder) & ~fits).select(
        "source_no", start.alias("cut")
    )
    target_error = F.abs(F.col("cut") + words - remainder)
    filler_docs = (
        doc_offsets.join(broadcast_if_small(cutoffs, n_sources), "source_no")
        .filter(~fits & (target_error < remainder - F.col("cut")))
        .groupBy("source_no", "cut")
        .agg(F.min_by("key", F.struct(target_error, start)).alias("key"))
    )
    partial_epoch_start = F.coalesce("cut", F.when(fits, start))
    n_copies = full_epochs + partial_epoch_start.isNotNull().cast("int")
    offset = F.col("epoch") * size + F.when(
        F.col("epoch") < full_epochs, start
    ).otherwise(partial_epoch_start)
    return (
        doc_offsets.join(
            broadcast_if_small(filler_docs, n_sources), ["source_no", "key"], "left"
        )
        .filter(n_copies > 0)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), n_copies - 1)))
        .select(
            "key",
            "epoch",
            "source_no",
            F.least(F.floor(offset / block_words), F.col("quota") - 1).alias("block"),
        )
    )


def _build_plan(
    docs: DataFrame, mixture: Mixture, materialize: Materializer
) -> tuple[DataFrame, DataFrame, int]:
    """Return the rows with their source statistics, each sampled key's ``shards`` by epoch, and the shard count."""
    doc_sizes = materialize(_compute_doc_sizes(docs))
    sources = materialize(_compute_source_targets(doc_sizes, mixture))
    n_sources, n_blocks = sources.agg(
        F.count("*"), F.zeroifnull(F.sum("quota"))
    ).first()
    n_shards = max(mixture.min_shards, math.ceil(n_blocks / mixture.shard_blocks))
    doc_stats = doc_sizes.join(
        broadcast_if_small(sources, n_sources),
        F.col("source").eqNullSafe(F.col("name")),
    )
    assignments = (
        _expand_epochs(
            materialize(_assign_word_offsets(doc_stats, mixture.seed)),
            n_sources,
            mixture.block_words,
        )
        .join(
            materialize(
                assign_blocks_to_shards(sources, n_blocks, n_shards, mixture.seed)
            ),
            ["source_no", "block"],
        )
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list(F.struct("epoch", "shard")))["shard"].alias(
                "shards"
            )
        )
    )
    return doc_stats, assignments, n_shards


def plan_mix(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the sampling plan for each row, without shuffling any text.

    The columns are ``doc_id``, ``size`` in words, ``source_size``, the source's ``target``, the words
    ``taken`` including repeats, and the ``shards`` of the row's copies. Each source is within half a
    document of its target. Null is a separate source, and a source without words contributes nothing.
    Rows with the same id, text and source are sampled together as one document.
    """
    with scratch_tables() as materialize:
        doc_stats, assignments, _ = _build_plan(docs, mixture, materialize)
        shards = F.coalesce("shards", F.array().cast("array<long>"))
        stat_cols = (
            "size",
            "source_size",
            "target",
            (F.col("size") * F.size(shards)).alias("taken"),
        )
        return stored(
            doc_stats.join(assignments, "key", "left").select(
                "key.doc_id", *stat_cols, shards.alias("shards")
            )
        )


def build_mixed_shards(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Build the mix from ``plan_mix`` as ``shard`` and ``row``, partitioned by shard and shuffled within each."""
    with scratch_tables() as materialize:
        _, assignments, n_shards = _build_plan(docs, mixture, materialize)
        assignments = stored(assignments)
    return (
        to_keyed_rows(docs, "source")
        .join(assignments.hint("shuffle_hash"), "key")
        .select("key", "row", F.posexplode("shards").alias("epoch", "shard"))
        .select(
            "shard",
            F.xxhash64("epoch", "key", F.lit(mixture.seed)).alias("turn"),
            "row",
        )
        .repartitionById(n_shards, F.col("shard").cast("int"))
        .sortWithinPartitions("turn")
        .select("shard", "row")
    )


def mix_sources(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the mix with all input columns, one row per sampled copy and one partition per shard."""
    return build_mixed_shards(docs, mixture).select("row.*")
