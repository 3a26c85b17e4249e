"""Remove lines that are near-duplicates of an earlier line, using an exact set-similarity join.

Each line is treated as a set of lowercased words, sorted by ascending corpus frequency. Two lines that meet
the Jaccard threshold must pass the prefix, positional and length filters (Xiao et al., "Efficient Similarity
Joins for Near Duplicate Detection", 2008). A bitmap filter prunes most other non-matching pairs, and the
remaining candidates are verified. None of the filters produces false negatives.

Only the existence of an earlier match matters, so groups of similar lines are never expanded into all pairs:

1. Exact duplicates are reduced to their first occurrence.
2. A semi-join finds the few prefix postings, the *hits*, through which a line has any candidate match.
3. Each line is verified against its neighbours in those posting lists, which resolves most lines.
4. Unresolved lines are checked against a bounded sample of each long posting list, where matches are common.
5. Only the remaining lines are joined with all earlier lines in their posting lists, so no match is missed.

All steps are DataFrame operations. The filters identify words by hash slot, so collisions can only
overestimate similarity; verification compares 64-bit hashes.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchtally.llm.columns import (
    WORD_PATTERN,
    ceil_div,
    optimizer_barrier,
    to_keyed_rows,
    one_row_per,
    row_key,
    split_on_whitespace,
    sanitize_text,
)
from switchtally.llm.scratch import Materializer, scratch_tables, stored
from switchtally.runtime import cached

# A token packs a word's hash slot into the low bits and the slot's frequency class, floor(log2(count)), above.
_SLOT_BITS = 24
# Words in this frequency class or higher are hot keys, whose posting lists are never scanned in one piece.
_HOT_CLASS = 14
# Lines that share a word are salted into buckets of up to 2 ** _SALTED_CLASS rows before sorting.
_SALTED_CLASS = 9
# A sample from a long posting list holds up to about 2 ** _DRAWN_CLASS lines.
_DRAWN_CLASS = 7
# Bitmaps are less selective for long lines, so require one extra shared prefix word per this many words.
_EXTRA_EVERY = 64
_SHORT_LINE = 60
_COUNTERS_PER_ROW = 8


def _hash_words(hash_fn: Callable[[Column], Column]) -> Column:
    """Return the distinct hashes of the lowercased words in ``line``."""
    words = split_on_whitespace(F.lower("line"), "\t\v\f\r")
    return F.array_except(
        F.transform(words, lambda word: hash_fn(word)), F.array(hash_fn(F.lit("")))
    )


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return each line's location (``place``), text ``digest`` and 32-bit word ``hashes``."""
    return (
        docs.select(
            row_key().alias("key"), F.split(sanitize_text(), "\n").alias("lines")
        )
        .select("key", F.posexplode_outer("lines").alias("line_no", "line"))
        .select(
            F.struct("key", "line_no").alias("place"),
            F.xxhash64("line").alias("digest"),
            _hash_words(F.hash).alias("hashes"),
        )
    )


def _build_token_table(lines: DataFrame, slot_bits: int) -> DataFrame:
    """Build a single-row slot-to-token lookup from line counts per slot. Token order does not affect correctness."""
    # Pack several counters into each row so the aggregation hash table fits in the CPU cache.
    num_rows = (1 << slot_bits) // _COUNTERS_PER_ROW
    lanes = range(_COUNTERS_PER_ROW)
    counts = (
        lines.select(F.explode("hashes").alias("hashed"))
        .select(F.shiftrightunsigned("hashed", 32 - slot_bits).alias("slot"))
        .selectExpr(
            f"slot div {_COUNTERS_PER_ROW} AS id",
            f"slot & {_COUNTERS_PER_ROW - 1} AS lane",
        )
        .groupBy("id")
        .agg(
            F.array(
                *(F.sum((F.col("lane") == lane).cast("double")) for lane in lanes)
            ).alias("counts")
        )
    )

    def encode_token(lane: int) -> Column:
        frequency_class = F.zeroifnull(F.floor(F.log2(F.col("counts")[lane])))
        return (
            F.shiftleft(frequency_class, _SLOT_BITS)
            + F.col("id") * _COUNTERS_PER_ROW
            + lane
        ).cast("int")

    page = F.struct("id", F.array(*map(encode_token, lanes)).alias("tokens"))
    pages = (
        lines.sparkSession.range(num_rows)
        .join(counts, "id", "left")
        .select(page.alias("page"))
    )
    return pages.agg(
        F.flatten(F.sort_array(F.collect_list("page"))["tokens"]).alias("table")
    )


def _build_signatures(
    lines: DataFrame, token_table: DataFrame, slot_bits: int, percent: int
) -> DataFrame:
    """Return ``place``, ``digest``, ``size``, ``prefix`` and bitmaps for each line with at least one word.

    Each word toggles one of 64 bits, so the Hamming distance between bitmaps is at most the number of differing
    words. Long lines get a second bitmap over half of the vocabulary, effectively giving 128 bits. The size
    includes one virtual word shared by all lines, to compensate for a hash collision between two words.
    """
    size = F.size("tokens").cast("long") + 1
    prefix_length = (
        size - ceil_div(size * percent, 100) + 1 + F.floor(size / _EXTRA_EVERY)
    )
    bitmap_sql = "aggregate(tokens, 0L, (bits, token) -> bits ^ shiftleft({}, token))"

    # Reference the table only once, so the optimizer reads it in place instead of copying it into each row.
    def lookup_token(word_hash: Column) -> Column:
        return F.coalesce(
            F.col("table")[F.shiftrightunsigned(word_hash, 32 - slot_bits)], F.lit(0)
        )

    return (
        lines.filter(F.size("hashes") > 0)
        .withColumn("table", token_table.scalar())
        .select(
            "place",
            "digest",
            F.sort_array(F.transform("hashes", lookup_token)).alias("tokens"),
        )
        .select(
            "place",
            "digest",
            size.alias("size"),
            F.slice("tokens", 1, prefix_length.cast("int")).alias("prefix"),
            F.expr(bitmap_sql.format("1L")).alias("bitmap"),
            F.when(
                size > _SHORT_LINE,
                F.expr(bitmap_sql.format("bigint(getbit(token, 6))")),
            )
            .otherwise(0)
            .alias("half_map"),
        )
    )


def _rarity(token: Column | str = "token") -> Column:
    return F.shiftright(token, _SLOT_BITS)


def _salt(token: Column | str, id_col: str, log2_bucket_size: int) -> Column:
    """Return a salt that splits a token's lines into buckets of up to about ``2 ** log2_bucket_size`` rows."""
    num_buckets = F.pow(2, F.greatest(_rarity(token) + 1 - log2_bucket_size, F.lit(0)))
    return F.pmod(F.xxhash64(token, id_col), num_buckets.cast("long"))


def _mark_exact_duplicates(lines: DataFrame) -> DataFrame:
    """Assign each line an ``id``, and set ``prefix`` to null for later duplicates within a salt bucket.

    Each partition is fully sorted, so the ids stay the same if a lost partition is recomputed.
    """
    dedup_window = Window.partitionBy("digest", "bitmap", "salt").orderBy("place")
    return (
        lines.withColumn("salt", _salt(F.col("prefix")[0], "place", _SALTED_CLASS))
        .withColumns(
            {
                "turn": F.row_number().over(dedup_window),
                "rank": F.rank().over(dedup_window),
            }
        )
        # Duplicate input rows produce the same line location several times; keep only one.
        .filter(F.col("turn") == F.col("rank"))
        .withColumns(
            {
                "prefix": F.when(F.col("rank") == 1, F.col("prefix")),
                "id": F.monotonically_increasing_id(),
            }
        )
        .drop("digest", "salt", "turn", "rank")
    )


def _may_match(percent: int) -> Column:
    """Return the bitmap, length and positional filter condition for postings ``a`` and ``b`` of the same token."""
    size_a, size_b = F.col("a.size"), F.col("b.size")
    return (
        (
            (100 + percent) * _bitmap_hamming_distance()
            <= (100 - percent) * (size_a + size_b)
        )
        & (100 * F.least(size_a, size_b) >= percent * F.greatest(size_a, size_b))
        & (
            (100 + percent) * (F.least("a.rest", "b.rest") + _extra_prefix_length())
            >= percent * (size_a + size_b)
        )
        & (F.col("a.id") != F.col("b.id"))
    )


def _bitmap_hamming_distance() -> Column:
    full_xor = F.expr("a.bitmap ^ b.bitmap")
    half_xor = F.expr("a.half_map ^ b.half_map")
    split_distance = F.bit_count(half_xor) + F.bit_count(full_xor.bitwiseXOR(half_xor))
    return F.when(F.least("a.size", "b.size") > _SHORT_LINE, split_distance).otherwise(
        F.bit_count(full_xor)
    )


def _extra_prefix_length() -> Column:
    return F.expr(f"least(a.size, b.size) div {_EXTRA_EVERY}")


def _filter_paired_postings(
    postings: DataFrame, percent: int, keep: Materializer
) -> DataFrame:
    """Return postings that pass the filters with at least one other posting. Some may appear twice.

    In such a pair, the shorter line's posting is in its *indexing prefix*, where it could match a line of equal
    size. These are the rarest words, so their posting lists are short, and only they are scanned. Indexed postings
    find each other. The few probe-only postings that match then retrieve their counterparts from their lists alone.
    """
    is_indexed = (100 + percent) * F.expr(
        f"rest + size div {_EXTRA_EVERY}"
    ) >= 2 * percent * F.col("size")
    is_pair = (F.col("a.token") == F.col("b.token")) & _may_match(percent)
    indexed = postings.filter(is_indexed)
    matched = keep(
        postings.alias("a").join(indexed.alias("b").hint("merge"), is_pair, "left_semi")
    )
    probe_only = matched.filter(~is_indexed)
    # Each slot has one token, so this broadcast is never larger than the token table.
    candidates = indexed.join(
        F.broadcast(probe_only.select("token").distinct()), "token", "left_semi"
    )
    return matched.unionByName(
        candidates.alias("a").join(
            probe_only.alias("b").hint("shuffle_hash"), is_pair, "left_semi"
        )
    )


def _find_candidate_postings(
    lines: DataFrame, percent: int, keep: Materializer
) -> DataFrame:
    """Return postings that may have a match. Postings of hot words bypass the filters.

    A posting is a ``token`` from a line's prefix; ``rest`` counts the line's tokens from that position onward.
    """
    entries = lines.select(
        "id",
        "size",
        "bitmap",
        "half_map",
        F.posexplode("prefix").alias("position", "token"),
    )
    postings = entries.withColumn("rest", F.col("size") - F.col("position")).drop(
        "position"
    )
    paired = _filter_paired_postings(
        postings.filter(_rarity().between(1, _HOT_CLASS - 1)), percent, keep
    )
    hits = paired.union(postings.filter(_rarity() >= _HOT_CLASS))
    locations = lines.filter(F.col("prefix").isNotNull()).select("id", "place")
    return hits.hint("shuffle_hash").join(locations, "id").distinct()


def _build_word_sets(docs: DataFrame, hits: DataFrame) -> DataFrame:
    """Re-read the lines in ``hits`` and return their ``id``, ``place`` and 64-bit word hashes (``words``)."""
    candidate_lines = hits.select("place.*", "id").distinct()
    lines_by_doc = candidate_lines.groupBy("key").agg(
        F.collect_list(F.struct("id", "line_no")).alias("wanted")
    )
    selected_lines = F.transform(
        "wanted",
        lambda entry: entry.withField("line", F.col("lines")[entry["line_no"]]),
    )
    return (
        docs.select(row_key().alias("key"), "text")
        .join(lines_by_doc.hint("shuffle_hash"), "key")
        .select(
            "key",
            "wanted",
            optimizer_barrier(F.split(sanitize_text(), "\n")).alias("lines"),
        )
        .select("key", selected_lines.alias("chosen"))
        .transform(one_row_per, "key")
        .select("key", F.inline_outer("chosen"))
        .select(
            "id",
            F.struct("key", "line_no").alias("place"),
            _hash_words(F.xxhash64).alias("words"),
        )
    )


def _find_likely_neighbours(hits: DataFrame, percent: int) -> DataFrame:
    """For each ``id``, pick the closest ``other`` among the first and previous lines of its salted posting lists."""
    window = (
        Window.partitionBy("token", "salt")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    posting = F.struct("id", "size", "rest", "bitmap", "half_map")
    return (
        hits.select(
            "token",
            "place",
            _salt("token", "id", _SALTED_CLASS).alias("salt"),
            posting.alias("a"),
        )
        .select(
            "a",
            F.array(F.first("a").over(window), F.last("a").over(window)).alias(
                "earlier"
            ),
        )
        .select("a", F.explode("earlier").alias("b"))
        .filter(_may_match(percent))
        .groupBy("a.id")
        .agg(F.min_by("b.id", _bitmap_hamming_distance()).alias("other"))
    )


def _join_earlier_postings(
    unsettled: DataFrame, hits: DataFrame, percent: int
) -> DataFrame:
    """Join each unresolved posting ``a`` to the earlier postings ``b`` of the same token that pass the filters."""
    join_condition = (
        (F.col("a.token") == F.col("b.token"))
        & _may_match(percent)
        & (F.col("b.place") < F.col("a.place"))
    )
    return hits.alias("b").join(unsettled.alias("a"), join_condition)


def _sample_earlier_candidates(
    unsettled: DataFrame, hits: DataFrame, percent: int
) -> DataFrame:
    """Pair each unresolved ``id`` with a bounded sample of earlier lines (``other``) from each long posting list."""
    is_frequent = _rarity() >= _DRAWN_CLASS
    sampled = hits.filter(is_frequent & (_salt("token", "id", _DRAWN_CLASS) == 0))
    pairs = _join_earlier_postings(unsettled.filter(is_frequent), sampled, percent)
    return pairs.select("a.id", F.col("b.id").alias("other")).distinct()


def _find_all_earlier_candidates(
    unsettled: DataFrame, hits: DataFrame, percent: int
) -> DataFrame:
    """Pair each unresolved ``id`` with every earlier line (``other``) that passes the filters."""
    return (
        _join_earlier_postings(unsettled, hits, percent)
        .groupBy(
            "a.id", F.col("b.id").alias("other"), _extra_prefix_length().alias("extra")
        )
        .count()
        .filter(F.col("count") > F.col("extra"))
    )


def _verify_candidates(
    candidates: DataFrame, word_sets: DataFrame, percent: int
) -> DataFrame:
    """Return each candidate ``id`` whose Jaccard similarity to its ``other`` meets the threshold."""
    left_sets, right_sets = (
        word_sets.selectExpr(f"id AS {side}", f"words AS {side}_words")
        for side in ("own", "other")
    )
    overlap = F.size(F.array_intersect("own_words", "other_words")).cast("long")
    is_similar = (100 + percent) * overlap >= percent * (
        F.size("own_words").cast("long") + F.size("other_words")
    )
    pairs = candidates.join(right_sets, "other")
    return left_sets.join(
        pairs, (F.col("own") == F.col("id")) & is_similar, "left_semi"
    ).selectExpr("own AS id")


def _find_near_duplicate_lines(
    hits: DataFrame, word_sets: DataFrame, percent: int, keep: Materializer
) -> DataFrame:
    duplicate_ids = keep(
        _verify_candidates(_find_likely_neighbours(hits, percent), word_sets, percent)
    )
    for find_candidates in (_sample_earlier_candidates, _find_all_earlier_candidates):
        candidates = find_candidates(
            hits.join(duplicate_ids, "id", "left_anti"), hits, percent
        )
        duplicate_ids = duplicate_ids.union(
            keep(_verify_candidates(candidates, word_sets, percent))
        )
    return word_sets.join(duplicate_ids, "id", "left_semi").select("place")


def _find_lines_to_remove(docs: DataFrame, percent: int, rarity_bits: int) -> DataFrame:
    """Return the line numbers to remove (``removed_lines``) for each affected document ``key``."""
    if not 10 <= percent <= 100 or not 7 <= rarity_bits <= _SLOT_BITS:
        raise ValueError(
            f"percent must be from 10 to 100, and rarity_bits from 7 to {_SLOT_BITS}"
        )
    with scratch_tables() as materialize, cached(_hash_lines(docs)) as hashed:
        token_table = materialize(_build_token_table(hashed, rarity_bits))
        with cached(
            _mark_exact_duplicates(
                _build_signatures(hashed, token_table, rarity_bits, percent)
            )
        ) as lines:
            exact_duplicates = materialize(
                lines.filter(F.isnull("prefix")).select("place")
            )
            hashed.unpersist()
            hits = materialize(_find_candidate_postings(lines, percent, materialize))
        near_duplicates = _find_near_duplicate_lines(
            hits, materialize(_build_word_sets(docs, hits)), percent, materialize
        )
        locations = (
            exact_duplicates.union(near_duplicates).select("place.*").repartition("key")
        )
        return stored(
            locations.groupBy("key").agg(
                F.sort_array(F.collect_list("line_no")).alias("removed_lines")
            )
        )


def _remove_lines(lines: Column, removed: Column) -> Column:
    """Join ``lines`` with newlines, skipping the indices in ``removed``, which must be sorted ascending."""
    starts = F.array_prepend(F.transform(removed, lambda line_no: line_no + 1), 0)
    ends = F.array_append(removed, F.size(lines))
    segments = F.zip_with(
        starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
    )
    return F.array_join(F.flatten(segments), "\n")


def _clean_documents(docs: DataFrame, percent: int, rarity_bits: int) -> DataFrame:
    """Return each original ``row`` with its ``removed_lines`` (null if none) and deduplicated ``text``."""
    removed = F.col("removed_lines")
    lines = optimizer_barrier(
        F.when(removed.isNotNull(), F.split(sanitize_text("row.text"), "\n"))
    )
    return (
        to_keyed_rows(docs)
        .join(
            _find_lines_to_remove(docs, percent, rarity_bits).hint("shuffle_hash"),
            "key",
            "left",
        )
        .select("row", removed, lines.alias("lines"))
        .select(
            "row",
            removed,
            F.coalesce(_remove_lines(F.col("lines"), removed), "row.text").alias(
                "text"
            ),
        )
    )


def dedup_lines(docs: DataFrame, percent: int = 80, rarity_bits: int = 20) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``n_removed`` and zero-based ``removed_lines`` for each row.

    A line is removed if its similarity to any earlier line, removed or not, is at least ``percent``. Lines are
    ordered by ``doc_id`` (nulls last), then line number. Lines with no words and null texts are preserved. Rows
    with the same id and text count as one document and get the same result. Word frequencies are counted in
    ``2 ** rarity_bits`` hash slots, which every task holds in memory; more slots make prefixes more selective.
    """
    removed = F.coalesce("removed_lines", F.array().cast("array<int>"))
    return _clean_documents(docs.select("doc_id", "text"), percent, rarity_bits).select(
        "row.doc_id",
        "text",
        F.size(removed).cast("long").alias("n_removed"),
        removed.alias("removed_lines"),
    )


def drop_duplicate_lines(
    docs: DataFrame, percent: int = 80, rarity_bits: int = 20
) -> DataFrame:
    """Deduplicate text as in ``dedup_lines``, preserving all columns and dropping rows that lose all their words."""
    cleaned = _clean_documents(docs, percent, rarity_bits)
    retained = cleaned.filter(
        F.isnull("removed_lines") | F.col("text").rlike(WORD_PATTERN)
    )
    return retained.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")
