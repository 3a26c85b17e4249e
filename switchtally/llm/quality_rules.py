"""Document quality filtering with two fixed rules and outlier detection per language and source.

Each text is represented as a vector of transformed statistics and compared with a minimum covariance
determinant fit of its peer group. Unlike a sample covariance, this fit is not inflated by low-quality
texts. Only DataFrame operations are used, and evaluation never shuffles the text itself.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchtally.llm.columns import (
    WORD_PATTERN,
    to_keyed_rows,
    let,
    row_key,
    sanitize_text,
    split_words,
)
from switchtally.llm.robust_covariance import (
    chi_square_quantile,
    fit_robust_covariance,
    with_mahalanobis_distance,
)
from switchtally.llm.scratch import Materializer, scratch_tables, stored
from switchtally.runtime import broadcast_if_small

BASE_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

_WINDOW = 5
# Each feature is divided by its minimum meaningful spread. Square roots and logarithms stabilise the
# variances, and the ratio of logarithms keeps lexical diversity from decreasing with text length.
_OUTLIER_FEATURES = {
    "word_length": "ln(word_chars / n_words) / 0.08",
    "symbols": "sqrt(n_symbols / word_chars) / 0.035",
    "capitals": "sqrt(n_capitals / word_chars) / 0.06",
    "non_letters": "sqrt(n_non_letters / word_chars) / 0.08",
    "variety": "ln(n_distinct_words + 1) / ln(n_words + 1) / 0.025",
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the fixed rules and settings for outlier detection.

    ``support`` is the fraction of a peer group assumed to be inliers, and ``confidence`` the chi-square
    quantile above which a text is rejected. A (language, source) group with fewer than ``min_peers`` texts
    passing the fixed rules falls back to its language, and then to all texts. A text of ``noisy_words``
    words is allowed twice the variance of a long one, because ratios over few words are noisy.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    support: float = 0.6
    confidence: float = 0.9999
    min_peers: int = 50
    noisy_words: int = 40


def _count_covered_words(windows: Column) -> Column:
    """Count the words covered by duplicate windows, given an array of window hashes."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            return window["hash"].isin(
                F.get(sorted_windows, index - 1)["hash"],
                F.get(sorted_windows, index + 1)["hash"],
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, index: F.least(
                start - F.get(starts, index - 1), F.lit(_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    sorted_windows = F.sort_array(
        F.transform(
            windows, lambda x, start: F.struct(x.alias("hash"), start.alias("start"))
        )
    )
    all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(all_distinct, 0).otherwise(
        let(let(sorted_windows, find_duplicate_starts), count_covered)
    )


def _count_repeated_words(words: Column) -> Column:
    starts = F.sequence(F.lit(1), F.size(words) - (_WINDOW - 1))
    windows = F.transform(
        starts, lambda start: F.xxhash64(F.slice(words, start, _WINDOW))
    )
    return F.when(
        F.size(words) > _WINDOW, let(windows, _count_covered_words)
    ).otherwise(0)


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's ``key``, ``lang``, ``source`` and text statistics.

    The statistics are ``BASE_STATISTICS`` plus counts of distinct words, uppercase letters and non-letters.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count("marks", F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_capitals": F.regexp_count("marks", F.lit(r"\p{Lu}")),
        "n_non_letters": F.regexp_count("marks", F.lit(r"[^\p{L}\p{M}]")),
    }
    helper_cols = {
        "words": split_words(text),
        "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        "marks": F.regexp_replace(text, r"[a-z\s]+", ""),
    }
    return (
        docs.select(
            row_key("lang", "source").alias("key"),
            "lang",
            "source",
            sanitize_text().alias("text"),
        )
        .withColumns(helper_cols)
        .select(
            "key",
            "lang",
            "source",
            *(count.cast("long").alias(name) for name, count in counts.items())
        )
    )


def _assign_peer_groups(
    stats: DataFrame, min_peers: int, materialize: Materializer
) -> DataFrame:
    """Map each group hierarchy (``circles``) to its narrowest group with enough usable texts (``peers``)."""
    usable_counts = materialize(
        stats.groupBy("circles").agg(F.count_if(~F.col("base_failed")).alias("usable"))
    )
    candidates = usable_counts.select(
        "circles", "usable", F.posexplode("circles").alias("width", "peers")
    )
    group_sizes = candidates.groupBy("peers").agg(F.sum("usable").alias("size"))
    eligible = candidates.join(group_sizes, "peers").filter(
        (F.col("size") >= min_peers) | (F.col("width") == 2)
    )
    return materialize(
        eligible.groupBy("circles").agg(F.min_by("peers", "width").alias("peers"))
    )


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    n_words = F.col("n_words")
    is_usable = ~F.col("base_failed")
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    language_key = F.xxhash64("lang", F.isnull("lang"))
    derived_cols = {
        "base_failed": (n_words < max(rules.min_words, 1)) | too_repetitive,
        "circles": F.array(
            F.xxhash64(language_key, "source", F.isnull("source")),
            language_key,
            F.lit(0),
        ),
    }
    with scratch_tables() as materialize:
        stats = materialize(compute_text_statistics(docs)).withColumns(derived_cols)
        stats = stats.withColumns(
            {
                name: F.when(is_usable, F.expr(expr))
                for name, expr in _OUTLIER_FEATURES.items()
            }
        )
        groups = _assign_peer_groups(stats, rules.min_peers, materialize)
        groups = broadcast_if_small(groups, groups.count())
        points = stats.filter(is_usable).select(
            F.explode("circles").alias("peers"), *_OUTLIER_FEATURES
        )
        fits = fit_robust_covariance(
            materialize(points.join(groups, "peers", "left_semi")),
            list(_OUTLIER_FEATURES),
            rules.support,
            materialize,
        )

        scored = with_mahalanobis_distance(
            stats.join(groups, "circles").join(fits, "peers", "left"),
            list(_OUTLIER_FEATURES),
        )
        distance = F.col("distance") * n_words / (n_words + rules.noisy_words)
        is_accepted = is_usable & (
            distance <= chi_square_quantile(rules.confidence, len(_OUTLIER_FEATURES))
        )
        result_cols = (
            "base_failed",
            is_accepted.alias("kept"),
            F.sqrt(distance).alias("distance"),
        )
        return stored(scored.select("key", *BASE_STATISTICS, *result_cols))


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, ``BASE_STATISTICS``, ``base_failed``, ``kept`` and Mahalanobis ``distance``.

    ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line. ``n_repeat_words`` counts
    words in five-word windows that occur more than once. Texts that are too short (including null or empty)
    or too repetitive are flagged ``base_failed``; they are rejected, have a null distance and are excluded
    from fitting. A null language or source is treated as its own category.
    """
    return _apply_quality_rules(docs, rules).select(
        "key.doc_id", *BASE_STATISTICS, "base_failed", "kept", "distance"
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as ``kept``, with all their original columns."""
    rejected_keys = stored(
        _apply_quality_rules(docs, rules)
        .filter(~F.col("kept"))
        .select("key")
        .distinct()
    )
    return (
        to_keyed_rows(docs, "lang", "source")
        .join(rejected_keys.hint("shuffle_hash"), "key", "left_anti")
        .select("row.*")
    )
