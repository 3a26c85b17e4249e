"""Tests for toxicity scoring. All insults and surrounding text are synthetic."""

import random
from functools import cache

from switchtally.llm import queries
from switchtally.llm.levenshtein import LexiconAutomaton
from switchtally.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    labels,
    generate_prose,
)


@cache
def distance(one, other):
    if not one or not other:
        return len(one + other)
    substitution_cost = distance(one[1:], other[1:]) + (one[0] != other[0])
    return min(
        substitution_cost, distance(one[1:], other) + 1, distance(one, other[1:]) + 1
    )


def test_automaton_finds_closest_term_within_max_edit_distance():
    rng = random.Random(8)

    def generate_word():
        return "".join(rng.choices("abcé", k=rng.randint(1, 7)))

    terms = sorted({generate_word() for _ in range(25)})
    max_edits = [rng.randint(0, 2) for _ in terms]
    automaton = LexiconAutomaton(terms, max_edits)
    for word in (generate_word() for _ in range(1_000)):
        candidates = [(distance(word, term), index) for index, term in enumerate(terms)]
        assert automaton.closest(word) == min(
            (pair for pair in candidates if pair[0] <= max_edits[pair[1]]), default=None
        )


def test_flags_misspelled_abuse_but_not_quotations(spark):
    toxic = [
        "You idiot.",
        "what an ID1OT",
        "go away,id!ot$$$",
        "such a wurthles post",
        '"Fine," you idiot, "go."',
    ]
    clean = [
        'They wrote "idiot" on the wall.',
        "That is not worthless at all.",
        "A fine day.",
        *EDGE_CASE_TEXTS,
    ]
    model = ToxicityModel.of_terms(["Idiot", "worthless"])
    rows = collect_sorted_by_id(score_toxicity(documents(spark, toxic + clean), model))
    assert [row.score >= 0.5 for row in rows] == [True] * len(toxic) + [False] * len(
        clean
    )
    assert [tuple(match) for match in rows[3].matches] == [
        ("wurthles", "worthless", 2, 1.0)
    ]


def test_learns_toxic_terms_without_false_positives_from_duplicates_or_similar_words(
    spark,
):
    rng = random.Random(9)
    toxic = [
        f"{generate_prose(rng, 40)} {insult} {generate_prose(rng, 10)}"
        for insult in ("grumblefink", "blorp") * 15
    ]
    toxic += [f"{generate_prose(rng, 60)} bystander blorp"] * 40
    clean = [
        f"{generate_prose(rng, 50)} {rng.choice(['blurp', ''])}" for _ in range(200)
    ]
    labels_by_id = {
        **{doc_id: int(doc_id < len(toxic)) for doc_id in range(len(toxic + clean))},
        None: 1,
        999: None,
    }
    model = train_toxicity(
        documents(spark, toxic + clean), labels(spark, "toxic", labels_by_id)
    )
    assert sorted(model.terms) == ["blorp", "grumblefink"]

    held_out_texts = [
        f"{generate_prose(rng, 40)} {word}"
        for word in ("blorp", "grumbelfink", "blurp", "bystander")
    ]
    rows = collect_sorted_by_id(score_toxicity(documents(spark, held_out_texts), model))
    assert [row.score >= 0.5 for row in rows] == [True, True, False, False]


def test_predicts_held_out_labels_on_sample_corpus(spark, samples):
    folder = str(samples / "sf0.1")
    predictions_df = queries.toxicity_scores(spark, folder).join(
        queries.read_table(spark, folder, "labels"), "doc_id"
    )
    flag_rates = dict(
        predictions_df.filter("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert flag_rates[1] > 0.9 and flag_rates[0] < 0.01
