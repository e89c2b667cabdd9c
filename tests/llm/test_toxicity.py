"""All insults and threats in this module are synthetic test data."""

import math
from itertools import product

import pytest

from outreach.llm import jobs
from outreach.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from outreach.llm.toxicity_grammar import INSULTS, build_clause_matcher
from outreach.llm.transducers import Transducer
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, read_table_rows
from tests.support import data_dir, create_df

CLAUSE_MATCHER = build_clause_matcher({"idiot": 1.0, "clown": 0.6})


@pytest.mark.parametrize(
    "text, expected",
    [
        ("You are an idiot", [("insult", 1.0)]),
        ("What an IDIOT", [("insult", 0.5)]),
        ("Clown, idiot, that is what you're like", [("insult", 0.6), ("insult", 1.0)]),
        ("You clown", [("insult", 0.6)]),
        ("You are not an idiot", [("negated insult", 0.05)]),
        ("I don't think you are an idiot", [("negated insult", 0.05)]),
        ("No, you idiot", [("insult", 1.0)]),
        (
            "You are not an idiot but a clown",
            [("negated insult", 0.05), ("insult", 0.6)],
        ),
        (
            "You are not an idiot clown",
            [("negated insult", 0.05), ("negated insult", 0.03)],
        ),
        (
            "idiot I will hurt you I will kill you",
            [("insult", 1.0), *[("threat", 2.0)] * 2],
        ),
        ("She said you are an idiot", [("reported insult", 0.1)]),
        (
            'The note read "Go away. You idiot." You clown',
            [("reported insult", 0.1), ("insult", 0.6)],
        ),
        ('An open " quote\nYou idiot', [("insult", 1.0)]),
        ("I will kill you", [("threat", 2.0)]),
        ("I'm going to hurt your family", [("threat", 2.0)]),
        ("Kill yourself", [("threat", 2.0)]),
        ("I will never hurt you", [("negated threat", 0.1)]),
        ("He wrote that he will not hurt you", [("reported negated threat", 0.01)]),
        ("Go kill yourself", [("threat", 2.0)]),
        ("Shut up, kill yourself", [("threat", 2.0)]),
        ("I told you I will kill you", [("threat", 2.0)]),
        ("You are not just an idiot", [("insult", 1.0)]),
        (
            'My 27" screen broke you idiot, I will kill you',
            [("insult", 1.0), ("threat", 2.0)],
        ),
        ("Ich werde dich töten", [("threat", 2.0)]),
        ("Je vais te tuer", [("threat", 2.0)]),
        ("Te voy a matar", [("threat", 2.0)]),
        ("No te voy a matar", [("negated threat", 0.1)]),
        ("Cigarettes stink and kill you", []),
        ("I will kill the process for you", []),
        ("Long meetings kill you slowly", []),
        ("Idiotype is a term in immunology", []),
    ],
)
def test_clause_matcher_assigns_kind_and_weight(text, expected):
    actual = [
        (clause["kind"], round(clause["weight"], 9)) for clause in CLAUSE_MATCHER(text)
    ]
    assert actual == expected


def test_score_accumulates_over_run_on_text(spark):
    run_on = "idiot moron scum stupid loser "
    texts = [run_on, run_on.replace(" ", ", ") * 10, run_on * 4000]
    rows = sorted(
        score_toxicity(documents(spark, enumerate(texts)), ToxicityModel()).collect()
    )
    assert [len(row.clauses) for row in rows] == [5, 50, 20_000]
    assert 0.5 < rows[0].score < rows[1].score <= rows[2].score


def test_default_model_drops_explicit_abuse(spark):
    texts = [
        "Go kill yourself",
        "I told you I will kill you",
        "You are not just a stupid idiot",
        'My 27" screen broke you stupid idiot, I will kill you',
        "Te voy a matar",
    ]
    docs = documents(spark, enumerate(texts))
    assert drop_toxic(docs, ToxicityModel()).collect() == []
    min_score = min(
        row.score for row in score_toxicity(docs, ToxicityModel()).collect()
    )
    assert drop_toxic(docs, ToxicityModel(), threshold=min_score).collect() == []


def test_composed_transducer_matches_brute_force_path_enumeration():
    first = Transducer(
        0, lambda n, s: [(s, 0.5 + n, 1 - n), ("b", 0.9, n)], lambda n: 2.0 * n
    )
    second = Transducer(
        "a", lambda prev, s: [(s + "!", 0.3, s) if s == prev else (s, 1.1, s)]
    )

    def enumerate_paths(transducer, state, word):
        if not word:
            yield (), transducer.final(state)
            return
        for output, weight, next_state in transducer.arcs(state, word[0]):
            for suffix, suffix_weight in enumerate_paths(
                transducer, next_state, word[1:]
            ):
                yield (output, *suffix), weight * suffix_weight

    composed = first.compose(second).compile("ab")
    for inputs in product([{"a": 1.0}, {"b": 0.8}, {"a": 0.7, "b": 0.2}], repeat=4):
        marks_by_position = [[] for _ in inputs]
        for word in product(*inputs):
            input_weight = math.prod(
                weights[symbol] for weights, symbol in zip(inputs, word)
            )
            for intermediate, v in enumerate_paths(first, 0, word):
                for outputs, w in enumerate_paths(second, "a", intermediate):
                    for marks, output in zip(marks_by_position, outputs):
                        marks += [(input_weight * v * w, output)] * (
                            output.endswith("!") and v > 0
                        )
        expected = [
            (pytest.approx(max(marks)[0]), max(marks)[1])
            for marks in marks_by_position
            if marks
        ]
        assert composed.best_marks(inputs, "!") == expected


def test_training_does_not_learn_threat_words_as_insults(spark):
    threats = [f"{prose(n, 20)}. I will kill you tonight" for n in range(40)]
    rows = [
        *enumerate(threats + [prose(n, 20) for n in range(100, 200)]),
        (0, threats[0]),
    ]
    labels = create_df(
        spark, "doc_id bigint, toxic bigint", [(n, int(n < 40)) for n in range(140)]
    )
    model = train_toxicity_model(documents(spark, rows), labels)
    held_out = [(1, "I will kill the process for you tonight"), (2, "We will hurt you")]
    assert set(model.insults) == set(INSULTS)
    assert [
        row.doc_id for row in drop_toxic(documents(spark, held_out), model).collect()
    ] == [1]


def test_falls_back_to_default_model_without_labels(spark):
    toxic = [
        "You stupid idiot!",
        "I will kill you",
        prose(1, 100_000) + ". You moron. You scum. You idiot",
    ]
    clean = [
        *EDGE_CASE_TEXTS,
        "You are not stupid",
        "He called her an idiot",
        prose(2, 400) + " trash",
    ]
    docs = documents(spark, [*enumerate(toxic + clean), (None, toxic[0]), (3, None)])
    model = train_toxicity_model(
        docs, create_df(spark, "doc_id bigint, toxic bigint", [(1, None)])
    )
    assert model == ToxicityModel()
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        3,
        *range(3, len(toxic + clean)),
    ]
    scores = {row.doc_id: row for row in score_toxicity(docs, model).collect()}
    assert all(0 < row.score <= 1 for row in scores.values())
    assert [toxic[2][c.start : c.end] for c in scores[2].clauses] == [
        " You moron",
        " You scum",
        " You idiot",
    ]
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_training_learns_new_insults_and_ignores_duplicate_texts(spark):
    toxic = [f"{prose(n, 30)} {('zorg', 'blixé')[n % 2]}" for n in range(60)]
    toxic += [toxic[0]] * 6
    clean = [f"{prose(n, 30)} trash" for n in range(100, 300)]
    labels = [(n, int(n < len(toxic))) for n in range(len(toxic + clean))] + [
        (0, 0),
        (None, 1),
    ]
    labels = create_df(spark, "doc_id bigint, toxic bigint", labels)
    model = train_toxicity_model(documents(spark, enumerate(toxic + clean)), labels)
    assert (
        set(model.insults) - set(INSULTS) == {"zorg", "blixé"}
        and model.insults["trash"] < 0.05
    )
    held_out_df = documents(
        spark, [(1, f"{prose(900, 30)} Blixé"), (2, f"{prose(901, 30)} trash")]
    )
    assert [row.doc_id for row in drop_toxic(held_out_df, model).collect()] == [2]


def test_job_meets_precision_and_recall_on_held_out_labels(spark):
    labels = {row["doc_id"]: row["toxic"] for row in read_table_rows("labels", "sf0.1")}
    rows = jobs.document_toxicity(spark, data_dir("sf0.1")).collect()
    pairs = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    tp = pairs.count((1, 1))
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    assert (
        tp / (tp + pairs.count((0, 1))) > 0.95
        and tp / (tp + pairs.count((1, 0))) > 0.85
    )
