"""Lexicon-based toxicity scoring with fuzzy matching and context weighting.

Each match contributes its *strength* (how reliably that term at that edit distance predicts toxicity)
times its *context* score (low for a quoted, reported or negated term, high for one aimed at the
reader). A logistic curve maps the sum to a probability. Terms, strengths and coefficients are learned
from labels, so misspellings of a term count only if benign words are not at the same edit distance.
"""

import json
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchtally.llm.batches import (
    CachedBroadcast,
    EncodedWords,
    to_list_array,
    map_texts,
    lengths_to_offsets,
    to_object_array,
    slice_by_text_bytes,
)
from switchtally.llm.examples import MAX_EXAMPLES, labelled_examples
from switchtally.llm.levenshtein import LexiconAutomaton
from switchtally.llm.scratch import Materializer, scratch_tables
from switchtally.llm.shingles import shingle_sets

MAX_EDITS = 2
_MIN_EXAMPLES = 3

# Matches a word, possibly obfuscated with symbols as in "id!ot", or any other non-space character.
_TOKEN_PATTERN = r"[\pL\pN\pM]+(?:['’!*@$]+[\pL\pN\pM]+)*|\S"

# Context cues: quotation marks, and English, German, French and Spanish words that modify a term's intent.
_QUOTES = '" “ ” „ « »'
_REPORTED_SPEECH_WORDS = "said says wrote writes called quote quoted word term slur sagte schrieb nannte dit écrit dijo llamó"
_NEGATION_WORDS = "not never isn't aren't wasn't nicht kein keine pas jamais nunca"
_SECOND_PERSON_WORDS = (
    "you your you're yourself du dich dir dein tu toi vous tú eres usted"
)

# Each entry is (cue words, tokens to search before a term, tokens to search after it, score multiplier).
_CONTEXT_CUES = (
    (_REPORTED_SPEECH_WORDS, 8, 3, 0.5),
    (_NEGATION_WORDS, 3, 0, 0.3),
    (_SECOND_PERSON_WORDS, 5, 2, 1.5),
)
_QUOTE_WINDOW, _QUOTE_FACTOR = 24, 0.15

_MATCHES_SCHEMA = "n_tokens long, matches array<struct<word: string, term: int, edits: int, context: double>>"
_DEFAULT_COEFFICIENTS = (-3.0, 2.0, 2.0)


@dataclass(frozen=True)
class ToxicityModel:
    """Lowercase terms, their strengths at edit distances 0, 1 and 2, and the logistic coefficients."""

    terms: Sequence[str]
    strengths: Sequence[Sequence[float]]
    curve: Sequence[float] = _DEFAULT_COEFFICIENTS

    @classmethod
    def of_terms(cls, terms: Sequence[str]) -> "ToxicityModel":
        """Build a model with default strengths from single-word terms, for use without labelled data."""
        return cls([term.lower() for term in terms], [(1.0, 0.8, 0.6)] * len(terms))


def _allowed_edits(term: str) -> int:
    return min(len(term) // 4, MAX_EDITS)


class _Tokens:
    """Lowercase word and symbol tokens for a batch of texts, dictionary-encoded as in ``EncodedWords``."""

    def __init__(self, texts: pa.Array):
        words = EncodedWords(texts)
        lowercased = pc.utf8_lower(words.vocabulary)
        has_non_alpha = pc.invert(pc.utf8_is_alpha(lowercased))
        spaced = pc.replace_substring_regex(
            lowercased.filter(has_non_alpha), _TOKEN_PATTERN, r"\0 "
        )
        subtokens = EncodedWords(
            pc.replace_with_mask(lowercased, has_non_alpha, spaced)
        )
        tokens = to_list_array(subtokens.codes, subtokens.counts).take(words.codes)
        self.vocabulary = subtokens.vocabulary
        self.codes = tokens.values.to_numpy()
        self.bounds = tokens.offsets.to_numpy()[lengths_to_offsets(words.counts)]

    def is_among(self, words: Sequence[str]) -> np.ndarray:
        """Return a boolean mask of the vocabulary entries that appear in ``words``."""
        return pc.is_in(
            self.vocabulary, pa.array(words, self.vocabulary.type)
        ).to_numpy(zero_copy_only=False)

    def _places_of(self, cues: str) -> np.ndarray:
        return np.flatnonzero(self.is_among(cues.split())[self.codes])

    def context_scores(
        self, positions: np.ndarray, row_indices: np.ndarray
    ) -> np.ndarray:
        """Return the product of the cue multipliers around each token position, within the same text."""
        text_start = self.bounds[row_indices]
        text_end = self.bounds[row_indices + 1]

        def count_nearby(
            cue_positions: np.ndarray, before: int, after: int
        ) -> np.ndarray:
            low = np.maximum(positions - before, text_start)
            high = np.minimum(positions + after + 1, text_end)
            return np.searchsorted(cue_positions, high) - np.searchsorted(
                cue_positions, low
            )

        quotes = self._places_of(_QUOTES)
        has_open_quote = count_nearby(quotes, len(self.codes), 0) % 2 == 1
        is_quoted = (
            has_open_quote
            & (count_nearby(quotes, _QUOTE_WINDOW, 0) > 0)
            & (count_nearby(quotes, 0, _QUOTE_WINDOW) > 0)
        )
        scores = np.where(is_quoted, _QUOTE_FACTOR, 1.0)
        for cues, before, after, factor in _CONTEXT_CUES:
            scores[count_nearby(self._places_of(cues), before, after) > 0] *= factor
        return scores


def find_terms(
    docs: DataFrame, terms: Sequence[str], keep_columns: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``keep_columns``, ``n_tokens`` and ordered ``matches`` with their closest term's index.

    Terms of four or more characters allow one edit; terms of eight or more allow two.
    """
    automaton = CachedBroadcast(
        docs.sparkSession,
        LexiconAutomaton(terms, [_allowed_edits(term) for term in terms]),
    )

    def match_batch(texts: pa.Array) -> tuple:
        tokens = _Tokens(texts)
        closest = np.full((len(tokens.vocabulary), 2), -1, np.int32)
        for code, match in enumerate(
            map(automaton.value.closest, to_object_array(tokens.vocabulary))
        ):
            if match:
                closest[code] = match
        positions = np.flatnonzero((closest[:, 0] >= 0)[tokens.codes])
        codes = tokens.codes[positions]
        row_indices = np.searchsorted(tokens.bounds, positions, "right") - 1
        matches = pa.StructArray.from_arrays(
            [
                tokens.vocabulary.take(codes),
                closest[codes, 1],
                closest[codes, 0],
                tokens.context_scores(positions, row_indices),
            ],
            ["word", "term", "edits", "context"],
        )
        return np.diff(tokens.bounds), to_list_array(
            matches, np.bincount(row_indices, minlength=len(texts))
        )

    return map_texts(docs, match_batch, _MATCHES_SCHEMA, keep_columns)


def _sum_evidence(strengths: Sequence[Sequence[float]]) -> Column:
    lookup = F.from_json(
        F.lit(json.dumps(np.asarray(strengths).tolist())), "array<array<double>>"
    )
    return F.aggregate(
        "matches",
        F.lit(0.0),
        lambda acc, m: acc + m["context"] * lookup[m["term"]][m["edits"]],
    )


def _calibration_features(evidence: Column) -> list[Column]:
    """Return the intercept term, log evidence and log evidence per 100 tokens."""
    return [
        F.lit(1.0),
        F.log1p(evidence),
        F.log1p(100 * evidence / F.greatest("n_tokens", F.lit(20))),
    ]


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` from 0 to 1, ``evidence`` and positive-strength ``matches``.

    Scoring uses only the text and needs no shuffle. Empty text scores the same as text with no matches.
    """
    terms = F.from_json(F.lit(json.dumps(list(model.terms))), "array<string>")
    has_strength = F.from_json(
        F.lit(json.dumps((np.asarray(model.strengths) > 0).tolist())),
        "array<array<boolean>>",
    )
    logit = sum(
        weight * feature
        for weight, feature in zip(
            model.curve, _calibration_features(F.col("evidence"))
        )
    )
    scored_matches = F.filter(
        "matches", lambda match: has_strength[match["term"]][match["edits"]]
    )
    return (
        find_terms(docs, model.terms)
        .withColumn("evidence", _sum_evidence(model.strengths))
        .select(
            "doc_id",
            (1 / (1 + F.exp(-logit))).alias("score"),
            "evidence",
            F.transform(
                scored_matches,
                lambda match: match.withField("term", terms[match["term"]]),
            ).alias("matches"),
        )
    )


def _deduplicate_by_min_shingle(examples: DataFrame) -> DataFrame:
    """Keep one example per minimum shingle and label, so a duplicated text's words don't all become terms."""

    def compute_min_shingles(texts: pa.Array) -> list[list[int]]:
        return [
            [shingles[0] if len(shingles) else 0 for shingles in shingle_sets(texts, 5)]
        ]

    fingerprints = map_texts(
        examples, compute_min_shingles, "family long", ("doc_id", "label")
    )
    return fingerprints.groupBy("family", "label").agg(F.min("doc_id").alias("doc_id"))


def _count_words(
    batches: Iterable[pa.RecordBatch], terms: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield each word's document frequency per slice, overall (``holders``) and in ``toxic`` examples.

    Examples containing any of ``terms`` are excluded. The empty-string row holds the totals for the rest.
    """
    for batch in slice_by_text_bytes(batches):
        tokens, n_rows, labels = (
            _Tokens(batch["text"]),
            batch.num_rows,
            batch["label"].to_numpy(),
        )
        pairs = np.sort(
            tokens.codes.astype(np.int64) * n_rows
            + np.repeat(np.arange(n_rows), np.diff(tokens.bounds))
        )
        codes, row_indices = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], n_rows)
        is_unmatched = (
            np.bincount(row_indices[tokens.is_among(terms)[codes]], minlength=n_rows)
            == 0
        )
        doc_freq, toxic_freq = (
            np.append(
                np.bincount(codes[mask[row_indices]], minlength=len(tokens.vocabulary)),
                mask.sum(),
            )
            for mask in (is_unmatched, is_unmatched & (labels == 1))
        )
        words = pa.concat_arrays(
            [tokens.vocabulary, pa.array([""], tokens.vocabulary.type)]
        )
        counts = pa.record_batch(
            {"word": words, "holders": doc_freq, "toxic": toxic_freq}
        )
        yield counts.filter((doc_freq > 0) & (pc.utf8_length(words).to_numpy() != 1))


def _learn_additional_terms(
    examples: DataFrame, terms: Sequence[str], max_terms: int, materialize: Materializer
) -> list[str]:
    """Return words that predict toxicity in the examples containing none of ``terms``.

    A word must occur mostly in toxic texts, at a rate that is significant given the number of words tested.
    """
    partial_counts = examples.select("label", "text").mapInArrow(
        lambda batches: _count_words(batches, terms),
        "word string, holders long, toxic long",
    )
    word_counts = materialize(
        partial_counts.groupBy("word").agg(
            F.sum("holders").alias("holders"), F.sum("toxic").alias("toxic")
        )
    )
    toxic_freq = F.col("toxic")
    doc_freq = F.col("holders")
    n_words, n_examples, n_toxic = word_counts.agg(
        F.count("*"), F.max(doc_freq), F.max(toxic_freq)
    ).first()
    if not n_toxic:
        return []
    rate = toxic_freq / doc_freq
    base_rate = _smoothed_base_rate(n_toxic, n_examples)
    log_likelihood_ratio = toxic_freq * F.log(rate / base_rate) + F.zeroifnull(
        (doc_freq - toxic_freq) * F.log((1 - rate) / (1 - base_rate))
    )
    candidates = word_counts.filter(
        (toxic_freq >= _MIN_EXAMPLES)
        & (rate >= (2 + base_rate) / 3)
        & (log_likelihood_ratio > math.log(n_words))
    )
    return [
        row.word
        for row in candidates.orderBy(log_likelihood_ratio.desc(), "word")
        .limit(max_terms)
        .collect()
        if row.word
    ]


def _smoothed_base_rate(n_toxic: int, n_examples: int) -> float:
    return (n_toxic + 0.5) / (n_examples + 1)


def _estimate_term_strengths(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, base_rate: float
) -> np.ndarray:
    """Estimate the normalised lift over the base rate per term and edit distance, zeroing values below 0.5.

    Estimates with few examples are smoothed toward a prior slightly weaker than the previous distance.
    """
    lifts = np.zeros(toxic_counts.shape)
    previous_lift = np.ones(len(toxic_counts))
    for edits in range(MAX_EDITS + 1):
        support = toxic_counts[:, edits] + clean_counts[:, edits]
        excess = (toxic_counts[:, edits] - base_rate * support) / (1 - base_rate)
        lifts[:, edits] = previous_lift = (excess + 0.85 * previous_lift) / (
            support + 1
        )
    return np.where(lifts >= 0.5, lifts, 0.0)


def _fit_logistic_curve(bins: np.ndarray) -> list[float]:
    """Fit a logistic regression to (features, label, count) rows, regularised toward the default coefficients."""
    features = bins[:, :3]
    labels = bins[:, 3]
    counts = bins[:, 4]
    coefficients = np.array(_DEFAULT_COEFFICIENTS)
    for _ in range(100):
        probs = 0.5 + 0.5 * np.tanh(features @ coefficients / 2)
        gradient = features.T @ (counts * (labels - probs)) - (
            coefficients - _DEFAULT_COEFFICIENTS
        )
        step = np.linalg.solve(
            (features.T * counts * probs * (1 - probs)) @ features + np.eye(3), gradient
        )
        coefficients += step / max(1.0, 2 * np.abs(step).max())
    return coefficients.round(6).tolist()


def _calibrate(
    term_matches: DataFrame, terms: list[str], base_rate: float
) -> ToxicityModel:
    match_keys = F.array_distinct(
        F.transform("matches", lambda m: m["term"] * (MAX_EDITS + 1) + m["edits"])
    )
    counts = np.zeros((2, len(terms) * (MAX_EDITS + 1)))
    for label, key, count in (
        term_matches.select("label", F.explode(match_keys))
        .groupBy("label", "col")
        .count()
        .collect()
    ):
        counts[label, key] = count
    clean_counts, toxic_counts = counts.reshape(2, len(terms), MAX_EDITS + 1)

    # Calibrate on leave-one-out strengths so that each example is scored as unseen text.
    toxic_evidence = _sum_evidence(
        _estimate_term_strengths(
            np.maximum(toxic_counts - 1, 0), clean_counts, base_rate
        )
    )
    clean_evidence = _sum_evidence(
        _estimate_term_strengths(
            toxic_counts, np.maximum(clean_counts - 1, 0), base_rate
        )
    )
    with_evidence = term_matches.withColumn(
        "evidence",
        F.when(F.col("label") == 1, toxic_evidence).otherwise(clean_evidence),
    )
    binned_features = [
        F.round(feature, 1) for feature in _calibration_features(F.col("evidence"))
    ]
    bins = np.array(
        sorted(with_evidence.groupBy(*binned_features, "label").count().collect()),
        float,
    ).reshape(-1, 5)
    return ToxicityModel(
        terms,
        _estimate_term_strengths(toxic_counts, clean_counts, base_rate).tolist(),
        _fit_logistic_curve(bins),
    )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    known_terms: Sequence[str] = (),
    max_terms: int = 5_000,
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` labelled documents.

    The lexicon consists of ``known_terms`` and up to ``max_terms`` learned words. Without toxic examples
    no terms are learned, and only the known terms raise a score.
    """
    with scratch_tables() as materialize:
        deduplicated = materialize(
            _deduplicate_by_min_shingle(
                labelled_examples(docs, labels, label_column, max_examples)
            )
        )
        examples = materialize(
            labelled_examples(docs, deduplicated, "label", max_examples)
        )
        base_rate = _smoothed_base_rate(
            *examples.agg(F.count_if(F.col("label") == 1), F.count("*")).first()
        )
        known, learned = list(dict.fromkeys(term.lower() for term in known_terms)), []
        # The second pass skips examples with common terms, exposing rarer languages and types of abuse.
        for _ in range(2):
            learned += _learn_additional_terms(
                examples, known + learned, max_terms - len(learned), materialize
            )
        terms = known + learned
        return _calibrate(
            materialize(find_terms(examples, terms, ("label",))), terms, base_rate
        )
