"""Assign each source's blocks to shards using a tree of multivariate hypergeometric splits.

A node covers a range of shards and holds a range of *slots* per source. It samples enough slots to
fill the left half of its shards, without replacement, and passes both parts to its children. Each
shard's composition therefore has the same distribution as after a random shuffle of all blocks, every
quota is met exactly, and shard sizes differ by at most one block, all without a global sort.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchtally.llm.columns import ceil_div, let

# A prime larger than any block count, so multiplying by it modulo that count is a permutation.
_PRIME = (1 << 61) - 1
_DEVIATIONS = 10
_LEVELS_PER_SHUFFLE = 6


def uniform(*cols: Column | str) -> Column:
    """Hash the columns to a deterministic uniform value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*cols), 12) + 0.5) / float(1 << 52)


def hypergeometric(
    total: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of ``successes`` items are among ``draws`` taken from ``total`` without replacement.

    Iterates over the outcomes within ten standard deviations of the mean, derives each log weight from
    the previous one, and samples in proportion to weight using the Gumbel-max trick.
    """
    mean = F.try_divide(successes.cast("double") * draws, total)
    radius = _DEVIATIONS * (F.sqrt(mean) + 1)
    min_outcome = F.greatest(
        F.lit(0), draws - (total - successes), F.floor(mean - radius)
    )
    outcomes = F.sequence(min_outcome, F.least(successes, draws, F.ceil(mean + radius)))

    def make_state(log_weight: Column, best: Column) -> Column:
        return F.struct(log_weight.alias("weight"), best.alias("best"))

    def make_candidate(score: Column, outcome: Column) -> Column:
        return F.struct(score.alias("score"), outcome.cast("long").alias("outcome"))

    def update_state(acc: Column, x: Column) -> Column:
        ratio = F.try_divide(
            (successes - x + 1.0) * (draws - x + 1),
            (total - successes - draws + x + 0.0) * x,
        )
        log_w = F.coalesce(acc["weight"] + F.log(ratio), F.lit(0.0))
        return make_state(
            log_w,
            F.greatest(
                acc["best"], make_candidate(log_w - F.log(-F.log(uniform(seed, x))), x)
            ),
        )

    initial_state = make_state(
        F.lit(None).cast("double"), make_candidate(F.lit(float("-inf")), F.lit(0))
    )
    return F.aggregate(outcomes, initial_state, update_state)["best"]["outcome"]


def _sample_source_counts(total: Column, draws: Column, seed: Column) -> Column:
    """Split ``draws`` across a node's ``quotas`` by sampling each source against the remaining sources."""

    def make_state(total: Column, draws: Column, counts: Column) -> Column:
        return F.struct(
            total.alias("total"), draws.alias("draws"), counts.alias("drawn")
        )

    def sample_source(acc: Column, quota: Column) -> Column:
        def update_state(count: Column) -> Column:
            return make_state(
                acc["total"] - quota["slots"],
                acc["draws"] - count,
                F.array_append(acc["drawn"], count),
            )

        source_seed = F.xxhash64(seed, quota["source_no"])
        return let(
            hypergeometric(acc["total"], quota["slots"], acc["draws"], source_seed),
            update_state,
        )

    return F.aggregate(
        "quotas", make_state(total, draws, F.array().cast("array<long>")), sample_source
    )["drawn"]


def _children(n_blocks: int, n_shards: int, seed: int) -> Column:
    """Split a node (``low``, ``high``, ``quotas``) in half. A single-shard node is its own only child."""
    low, high = F.col("low"), F.col("high")
    mid = F.shiftright(low + high, 1)

    def capacity(start: Column, end: Column) -> Column:
        return ceil_div(end * n_blocks, n_shards) - ceil_div(start * n_blocks, n_shards)

    def make_node(start: Column, end: Column, quotas: Column) -> Column:
        non_empty_quotas = F.filter(quotas, lambda quota: quota["slots"] > 0)
        return F.struct(
            start.alias("low"), end.alias("high"), non_empty_quotas.alias("quotas")
        )

    def skip_slots(quota: Column, count: Column) -> Column:
        return quota.withField("first", quota["first"] + count).withField(
            "slots", quota["slots"] - count
        )

    def split_node(counts: Column) -> Column:
        left_quotas = F.zip_with(
            "quotas", counts, lambda quota, count: quota.withField("slots", count)
        )
        return F.array(
            make_node(low, mid, left_quotas),
            make_node(mid, high, F.zip_with("quotas", counts, skip_slots)),
        )

    left_counts = _sample_source_counts(
        capacity(low, high), capacity(low, mid), F.xxhash64(F.lit(seed), low, high)
    )
    return F.filter(
        let(left_counts, split_node), lambda child: F.size(child["quotas"]) > 0
    )


def assign_blocks_to_shards(
    quotas: DataFrame, n_blocks: int, n_shards: int, seed: int
) -> DataFrame:
    """Assign a ``shard`` to each ``block`` of each ``source_no``, numbered from 0 to ``quota - 1``.

    ``n_blocks`` is the sum of the quotas. Slots are mapped to blocks by a per-source permutation.
    """
    quota = F.struct(
        "source_no",
        "quota",
        F.lit(0).cast("long").alias("first"),
        F.col("quota").alias("slots"),
    )
    nodes = quotas.agg(
        F.lit(0).cast("long").alias("low"),
        F.lit(n_shards).cast("long").alias("high"),
        F.sort_array(F.collect_list(quota)).alias("quotas"),
    )
    children = F.inline_outer(_children(n_blocks, n_shards, seed))
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes = nodes.select(children)
        if level % _LEVELS_PER_SHUFFLE == 0:
            nodes = nodes.repartition(
                quotas.sparkSession.sparkContext.defaultParallelism, "low"
            )
    slots = F.explode(F.sequence("first", F.col("first") + F.col("slots") - 1)).alias(
        "slot"
    )
    permuted = F.col("slot").cast("decimal(18)") * _PRIME + F.hash(
        F.lit(seed), "source_no"
    )
    return (
        nodes.select(F.col("low").alias("shard"), F.inline_outer("quotas"))
        .filter(F.col("slots") > 0)
        .select("shard", "source_no", "quota", slots)
        .select(
            "source_no", F.pmod(permuted, "quota").cast("long").alias("block"), "shard"
        )
    )
