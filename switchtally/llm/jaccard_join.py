"""Exact document similarity self-join, using Jaccard distance between shingle sets as the metric.

Pivots partition the space into Voronoi cells, and documents near a boundary are replicated into windows. Both
are partitioned recursively, first by shuffles until they fit in a task, then within it (``metric_regions``).

Pivots cannot separate unrelated documents: these are at distance 1 from every pivot, so they would land in
every window. The recursion therefore starts from initial regions that shingle counts prove have no matches
between them. Counting never generates document pairs; every match is found by the recursion.

Shingles are several times larger than their source text. They are therefore counted one hash partition at
a time, and documents are shuffled as text and shingled again in the task that compares them.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from switchtally.llm.batches import (
    to_list_array,
    map_texts,
    lengths_to_offsets,
    slice_by_text_bytes,
)
from switchtally.llm.columns import (
    ceil_div,
    to_keyed_rows,
    one_row_per,
    row_key,
    sanitize_text,
)
from switchtally.llm.metric_regions import (
    BOTH,
    MOST_PIVOTS,
    SAMPLE,
    partition_chunk,
    join_region,
)
from switchtally.llm.scratch import Materializer, scratch_tables, stored
from switchtally.llm.shingles import shingle_sets
from switchtally.operators.linking import connected_components

# Fixed overhead added to a member's shingle count, to account for its row in the overlap matrix.
_MEMBER_WEIGHT = 1_000
# Number of hash partitions used to count shingles. Only one is on disk at a time.
_PARTS = 4


@dataclass(frozen=True)
class JoinSettings:
    """Shingle width in words, minimum similarity for a match, and maximum total member weight per task."""

    width: int = 5
    percent: int = 80
    task_weight: int = 2_000_000

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and percent must be from 1 to 100"
            )


def _filter_hash_partition(
    sets: list[np.ndarray], num_partitions: int, partition_id: int
) -> pa.ListArray:
    """Return each set's shingles that fall in hash partition ``partition_id`` of ``num_partitions``."""
    shingles = np.concatenate(sets)
    offsets = lengths_to_offsets(np.array([len(shingle_set) for shingle_set in sets]))
    indices = np.flatnonzero(shingles % num_partitions == partition_id)
    return to_list_array(shingles[indices], np.diff(np.searchsorted(indices, offsets)))


def _build_sketches(docs: DataFrame, width: int) -> DataFrame:
    """Return each row's ``key``, ``node`` id, set size, ``digest`` and first hash partition of ``shingles``."""

    def compute_sketch(texts: pa.Array) -> tuple:
        sets = shingle_sets(texts, width)
        digests = [
            xxhash.xxh3_128_digest(shingle_set) if len(shingle_set) else None
            for shingle_set in sets
        ]
        return (
            [len(shingle_set) for shingle_set in sets],
            digests,
            _filter_hash_partition(sets, _PARTS, 0),
        )

    rows = map_texts(
        docs,
        compute_sketch,
        "n_shingles long, digest binary, shingles array<long>",
        [row_key().alias("key")],
    )
    return rows.withColumn("node", F.monotonically_increasing_id())


def _compute_shingle_partition(
    points: DataFrame, width: int, num_partitions: int, partition_id: int
) -> DataFrame:
    """Return each ``node`` with its ``copies`` and its ``shingles`` in the given hash partition."""
    return map_texts(
        points,
        lambda texts: [
            _filter_hash_partition(
                shingle_sets(texts, width), num_partitions, partition_id
            )
        ],
        "shingles array<long>",
        ["node", "copies"],
    )


def _prune_isolated_sets(sets: DataFrame, holders: DataFrame) -> DataFrame:
    """Drop sets that cannot have a match, based on the hash partition of ``shingles`` in ``holders``.

    A match can be missing at most ``spare`` of a set's shingles, and is always missing those unique to the set.
    A set is identified by its minimum node, so its unique shingles have that minimum node and exactly its
    ``copies``. Only their counts are joined to the sets: joining ``holders`` would reshuffle every shingle.
    """
    unique_counts = (
        holders.select("node", "copies", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.sum("copies").alias("copies"))
        .groupBy("node", "copies")
        .agg(F.count("*").alias("private"))
    )
    sets_with_counts = sets.join(unique_counts, ["node", "copies"], "left")
    remaining_budget = F.col("spare") - F.zeroifnull("private")
    return (
        sets_with_counts.filter(remaining_budget >= 0)
        .withColumn("spare", remaining_budget)
        .drop("private")
    )


def _build_points(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """Return ``node``, ``copies``, ``n_shingles`` and ``text`` for the given sets."""
    texts = docs.select(row_key().alias("key"), "text").join(
        sets.hint("shuffle_hash"), "key"
    )
    return one_row_per(texts, "key").select(
        "node", "copies", "n_shingles", sanitize_text().alias("text")
    )


def _with_shingles(members: pa.Table, width: int) -> pa.Table:
    """Replace the ``text`` column of a task's members with ``shingles``."""
    arrays = [
        _filter_hash_partition(shingle_sets(batch["text"], width), 1, 0)
        for batch in slice_by_text_bytes(members.to_batches())
    ]
    return members.drop_columns("text").append_column(
        "shingles", pa.chunked_array(arrays)
    )


def _count_shared_shingles(
    points: DataFrame,
    width: int,
    num_partitions: int,
    partition_id: int,
    keep: Materializer,
) -> DataFrame:
    """Count a partition's shared shingles by ``node``, document frequency (``holders``) and minimum node (``hub``)."""
    with scratch_tables() as materialize_temp:
        shingles = materialize_temp(
            _compute_shingle_partition(points, width, num_partitions, partition_id)
        )
        postings = shingles.select("node", F.explode("shingles").alias("shingle"))
        shingle_stats = postings.groupBy("shingle").agg(
            F.count("*").alias("holders"), F.min("node").alias("hub")
        )
        shared = postings.join(
            materialize_temp(shingle_stats.filter(F.col("holders") > 1)), "shingle"
        )
        return keep(shared.groupBy("node", "holders", "hub").count())


def _total_shingles(sets: DataFrame) -> int:
    return sets.agg(F.sum("n_shingles")).first()[0] or 0


def _build_initial_regions(
    points: DataFrame,
    settings: JoinSettings,
    shingles_per_pass: float,
    keep: Materializer,
) -> DataFrame:
    """Return each ``node`` with its initial ``region``, ``weight`` and ``side``, counting shingles in bounded passes.

    With shingles sorted by descending frequency, two matching sets share one that is, in both, at or beyond
    the required overlap. It is therefore enough to connect each set to one representative node per such shingle.
    """
    num_partitions = max(1, math.ceil(_total_shingles(points) / shingles_per_pass))
    shared = reduce(
        DataFrame.union,
        (
            _count_shared_shingles(points, settings.width, num_partitions, i, keep)
            for i in range(num_partitions)
        ),
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), "hub")
    edges = (
        shared.withColumn("passed", F.sum("count").over(frequency_window))
        .join(points.select("node", "n_shingles"), "node")
        .filter(100 * F.col("passed") >= settings.percent * F.col("n_shingles"))
    )
    # A repetitive text can be larger than its set of 8-byte shingles.
    payload_size = F.greatest("n_shingles", ceil_div(F.octet_length("text"), 8))
    members = points.select(
        "node",
        (payload_size + _MEMBER_WEIGHT).alias("weight"),
        F.lit(BOTH).alias("side"),
    )
    components = connected_components(keep(edges.select("node", "hub").distinct()))
    region = F.coalesce("parent", "node").cast("string").alias("region")
    return members.join(components, "node", "left").select(
        region, "node", "weight", "side"
    )


def _with_region_stats(members: DataFrame, keep: Materializer) -> DataFrame:
    """Add each region's ``size`` and ``load`` to its members, dropping regions with no candidate pair."""
    members = keep(members.withColumn("draw", F.xxhash64("region", "node")))
    region_stats = members.groupBy("region").agg(
        F.count("*").alias("size"),
        F.sum("weight").alias("load"),
        F.min("draw").alias("first_draw"),
        ((F.max("side") == BOTH) | (F.min("side") < F.max("side"))).alias("has_sides"),
    )
    return members.join(
        keep(region_stats.filter(F.col("has_sides") & (F.col("size") > 1))), "region"
    )


def _divided(
    members: DataFrame, points: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Split large regions into subregions. Each region is chunked across tasks, with its sample replicated to all."""
    num_chunks = ceil_div(F.col("load"), settings.task_weight)
    sample_hash = F.col("draw")
    rows = members.join(points, "node").withColumn(
        "pivots", F.least(2 * num_chunks + 1, F.lit(MOST_PIVOTS))
    )
    chunked = rows.withColumns(
        {"chunk": F.pmod(F.xxhash64(sample_hash), num_chunks), "sampled": F.lit(False)}
    )
    sample = rows.filter(
        (F.pmod(sample_hash, "size") < SAMPLE) | (sample_hash == F.col("first_draw"))
    )
    replicated = sample.withColumns(
        {
            "chunk": F.explode(F.sequence(F.lit(0), num_chunks - 1)),
            "sampled": F.lit(True),
        }
    )
    return (
        chunked.unionByName(replicated)
        .groupBy("region", "chunk")
        .applyInArrow(
            lambda chunk: partition_chunk(
                _with_shingles(chunk, settings.width), settings.percent
            ),
            "region string, node long, weight long, side int, part long",
        )
        .select(
            F.concat_ws("/", "region", "part").alias("region"), "node", "weight", "side"
        )
    )


def _join_regions(
    members: DataFrame, points: DataFrame, settings: JoinSettings, keep: Materializer
) -> DataFrame:
    """Split regions until each fits in a task, then join locally. Return ``node``, ``root`` and ``links``."""
    is_large = (F.col("load") > settings.task_weight) & (F.col("size") > SAMPLE)
    levels = [_with_region_stats(members, keep)]
    while not levels[-1].filter(is_large).isEmpty():
        levels.append(
            _with_region_stats(
                _divided(levels[-1].filter(is_large), points, settings), keep
            )
        )
    leaves = (
        reduce(DataFrame.unionByName, levels)
        .filter(~is_large)
        .select("region", "node", "side")
    )
    return (
        leaves.join(points, "node")
        .groupBy("region")
        .applyInArrow(
            lambda region: join_region(
                _with_shingles(region, settings.width), settings.percent
            ),
            "node long, root long, links long",
        )
    )


def _distinct_sets(rows: DataFrame, percent: int) -> DataFrame:
    """Deduplicate non-empty sets, adding ``copies`` and the number of shingles a match may be missing (``spare``)."""
    return (
        rows.dropna(subset="digest")
        .groupBy("digest", "n_shingles")
        .agg(
            F.min("node").alias("node"),
            F.min("key").alias("key"),
            F.count("*").alias("copies"),
        )
        .withColumn(
            "spare", F.col("n_shingles") - ceil_div(F.col("n_shingles") * percent, 100)
        )
    )


def _find_connected_components(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return each row's ``key``, ``n_shingles``, ``n_links`` and the minimum key in its component (``first``)."""
    with scratch_tables() as materialize:
        with scratch_tables() as materialize_temp:
            sketches = materialize_temp(_build_sketches(docs, settings.width))
            rows = materialize(sketches.select("key", "node", "n_shingles", "digest"))
            sets = materialize(_distinct_sets(rows, settings.percent))
            candidates = materialize(
                _prune_isolated_sets(sets, sketches.withColumn("copies", F.lit(1)))
            )
        with scratch_tables() as materialize_temp:
            # Sets pruned by the first partition cannot match anything, so exclude them from later counts.
            points = materialize_temp(_build_points(docs, candidates))
            for partition_id in range(1, _PARTS):
                candidates = materialize_temp(
                    _prune_isolated_sets(
                        candidates,
                        _compute_shingle_partition(
                            points, settings.width, _PARTS, partition_id
                        ),
                    )
                )
            points = materialize(
                points.join(candidates.hint("shuffle_hash"), "node", "left_semi")
            )
        shingles_per_pass = max(_total_shingles(sets) / _PARTS, settings.task_weight)
        matches = materialize(
            _join_regions(
                _build_initial_regions(
                    points, settings, shingles_per_pass, materialize
                ),
                points,
                settings,
                materialize,
            )
        )

        linked_sets = materialize(
            sets.join(
                connected_components(matches.select("node", "root")), "node", "left"
            )
            .join(
                matches.groupBy("node").agg(F.sum("links").alias("links")),
                "node",
                "left",
            )
            .select(
                "digest",
                "key",
                F.coalesce("parent", "node").alias("component"),
                (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            )
            .filter(F.col("n_links") > 0)
        )
        min_keys = materialize(
            linked_sets.groupBy("component").agg(F.min("key").alias("first"))
        )
        return stored(
            rows.join(
                linked_sets.drop("key").join(min_keys, "component"), "digest", "left"
            ).select(
                "key",
                "n_shingles",
                F.coalesce("n_links", F.lit(0)).alias("n_links"),
                F.coalesce("first", "key").alias("first"),
            )
        )


def jaccard_join(docs: DataFrame, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    ``component_id`` is the minimum id in the row's connected component, including its own, and is null only
    if all those ids are null. ``n_links`` counts other rows that meet the threshold, including duplicate rows.
    A text with no words matches nothing. Identical sets are joined once, however many documents share them.
    """
    return _find_connected_components(docs, settings).select(
        "key.doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the row with the minimum id in each component, with all its columns. Duplicate rows are kept once."""
    min_keys = (
        _find_connected_components(docs, settings)
        .filter(F.col("key") == F.col("first"))
        .select("key")
        .distinct()
    )
    return one_row_per(
        to_keyed_rows(docs).join(min_keys.hint("shuffle_hash"), "key", "left_semi"),
        "key",
    ).select("row.*")
