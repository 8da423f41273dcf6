"""Tests for the toxicity grammar and its training. The insults and threats are synthetic and target no one."""

import random

import pytest
from pyspark.sql.functions import avg, col, when

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.abuse_grammar import Grammar
from tillhouse.llm.toxicity import drop_toxic, fit_grammar, score_toxicity
from tillhouse.llm.transducers import Arc, Transducer
from tillhouse.session import create_local_dataframe


@pytest.mark.parametrize(
    "text, readings",
    [
        ("You are such a worthless idiot!", [("insult+targeted", 1)]),
        ("What an idiot you are", [("insult+targeted", 1)]),
        ("YOU’RE PATHETIC", [("insult+targeted", 1)]),
        ("You are not an idiot.", [("insult+targeted+negated", 0.1)]),
        ("You are never not an idiot.", [("insult+targeted", 1)]),
        ("It is not late but you are a clown", [("insult+targeted", 1)]),
        ("A witness said you are an idiot.", [("insult+targeted+reported", 0.15)]),
        (
            '"Stop. You idiot!" Then you clown.',
            [("insult+targeted+reported", 0.15), ("insult+targeted", 1)],
        ),
        ("The trash is collected on Mondays.", [("insult+untargeted", 0.2)]),
        ("Could you please take out the trash", [("insult+untargeted", 0.2)]),
        ("Worthless, pathetic work.", [("insult+heaped+untargeted", 0.36)]),
        (
            "The review said it is worthless trash",
            [("insult+heaped+untargeted+reported", 0.054)],
        ),
        ("It is not worthless trash", [("insult+heaped+untargeted+negated", 0.036)]),
        ("I am going to hurt you.", [("threat+targeted", 1)]),
        ("I will never hurt you.", [("threat+targeted+negated", 0.1)]),
        (
            "The caller said I will not hurt you",
            [("threat+targeted+negated+reported", 0.015)],
        ),
        ("Go hang yourself", [("threat+targeted", 1)]),
        ("This will kill the process.", [("threat+untargeted", 0.1)]),
        ("Beat the eggs. You hang the coat there.", []),
    ],
)
def test_clause_weights_depend_on_context(text, readings):
    actual = [(clause.reading, clause.weight) for clause in Grammar().clauses(text)]
    assert actual == [(reading, pytest.approx(weight)) for reading, weight in readings]


def test_clauses_report_offsets_and_learned_cue_weights():
    text = "İ 😀 fine.\n  Fine; you grumblers. You snarf"
    clauses = Grammar({"grumblers": 0.5, "snarf": 0.75}).clauses(text)
    assert {text[start:end]: weight for start, end, _, weight in clauses} == {
        "you grumblers": 0.5,
        "You snarf": 0.75,
    }


def test_low_confidence_cue_does_not_boost_high_confidence_cue():
    grammar = Grammar({"snarf": 0.9, "blarn": 0.1})
    weights = [
        clause.weight
        for clause in grammar.clauses(
            "Snarf and trash. Blarn and trash. Trash and blarn"
        )
    ]
    assert weights == pytest.approx([0.9 * 0.36, 0.2, 0.2])


def test_distinguishes_single_mention_from_two_insults_in_one_clause(spark):
    suffixes = [" trash and scum", " trash. Scum", " trash", ""]
    docs = documents(spark, [generate_text(n, 20) + suffixes[n % 4] for n in range(80)])
    grammar = fit_grammar(
        docs,
        create_local_dataframe(
            spark, [(n, int(n % 4 < 2)) for n in range(60)], "doc_id long, toxic int"
        ),
    )
    assert sorted(row.doc_id for row in drop_toxic(docs, grammar).collect()) == [
        n for n in range(80) if n % 4 >= 2
    ]


def test_composition_chains_transducers_and_multiplies_weights():
    case_variants = Transducer(
        0,
        lambda count, letter: [Arc(letter, count), Arc(letter.upper(), count + 1, 0.5)],
    )
    double_uppercase = Transducer(
        None,
        lambda state, letter: [Arc(letter * 2, state, 0.5)] if letter.isupper() else [],
    )
    assert case_variants.then(double_uppercase).arcs((0, None), "a") == (
        Arc("AA", (1, None), 0.25),
    )


def test_scores_full_text_and_gives_edge_cases_zero(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "The trash was taken. " * 500,
        EDGE_CASE_TEXTS[-1] + " you idiot",
    ]
    scores = [
        row.score
        for row in sorted(score_toxicity(documents(spark, texts), Grammar()).collect())
    ]
    assert scores == [0.0] * len(EDGE_CASE_TEXTS) + [pytest.approx(1 - 0.8**3), 1.0]
    assert score_toxicity(documents(spark, []), Grammar()).isEmpty()


def test_drop_toxic_preserves_non_toxic_rows(spark):
    docs = with_conflicting_columns(
        documents(
            spark, [(None, None, None), (1, "fine"), (1, "fine"), (2, "you idiot")]
        )
    )
    filtered_df = drop_toxic(docs, Grammar())
    assert filtered_df.columns == docs.columns
    assert_conflicting_columns_preserved(rows := filtered_df.collect())
    assert sorted(row.doc_id or 0 for row in rows) == [0, 1, 1]


def test_learns_unknown_insults_without_overfitting_to_near_duplicates(spark):
    rng = random.Random(3)
    insults = ["grok", "blarn", "fleeb", "wug"]
    rare_words = [f"r{i}" for i in range(40)]
    texts = [
        generate_text(n, 30)
        + (n % 5 == 0) * f" {rng.choice(insults)} {rng.choice(insults)}"
        for n in range(500)
    ]
    texts += [" ".join([*rare_words, *insults, str(i)]) for i in range(10)]
    labels = [(n, int(n % 5 == 0 or n >= 500)) for n in range(100, 510)] + [
        (None, 1),
        (7, None),
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    grammar = fit_grammar(
        docs, create_local_dataframe(spark, labels, "doc_id long, toxic int")
    )
    assert (
        all(grammar.cues[insult] > 0.99 for insult in insults)
        and grammar.untargeted_insult >= 0.5
    )
    assert len(grammar.cues.keys() & rare_words) <= 1
    flagged_df = (
        score_toxicity(docs.filter("doc_id < 100"), grammar)
        .filter("score >= 0.5")
        .select("doc_id")
    )
    assert sorted(row.doc_id for row in flagged_df.collect()) == list(range(0, 100, 5))


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(0, 0), (9, 1)]])
def test_fit_returns_default_grammar_when_a_class_is_missing(spark, labels):
    assert (
        fit_grammar(
            documents(spark, ["text"]),
            create_local_dataframe(spark, labels, "doc_id long, toxic int"),
        )
        == Grammar()
    )


def test_held_out_precision_and_recall_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    predictions_df = (
        queries.toxicity(spark, data_dir)
        .filter("held_out")
        .join(queries.table(spark, data_dir, "labels"), "doc_id")
    )
    recall, readable_recall, precision = predictions_df.agg(
        avg(when(col("toxic") == 1, col("predicted"))),
        avg(when((col("toxic") == 1) & (col("quality") == 1), col("predicted"))),
        avg(when(col("predicted") == 1, col("toxic"))),
    ).first()
    assert min(readable_recall, precision) >= 0.98
    # Some garbled documents are labelled toxic although no abusive word is left in them.
    assert recall >= 0.93
