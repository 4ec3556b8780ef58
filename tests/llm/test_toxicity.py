"""The clause grammar by example, and its score on held-out texts. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from obsflow.llm import toxicity

STEMS = {"grumpf": 1.0, "blorb": 0.5}


def test_clauses_not_words_are_weighed():
    score = lambda clause: toxicity.clause_score(clause, STEMS)
    assert score("grumpf") == 1.0 and score("what a lovely day") == 0.0
    assert score("you are a grumpf") > score("grumpf") > score('he said "grumpf"') > score("you are not a grumpf") > 0
    assert score("not the one we saw there but a grumpf") == 1.0
    assert score("i will hurt you") > 1 and score("i hurt my knee") == 0
    assert score("blorbish grumpfs") == 1.5


def test_composed_machine_equals_its_parts_in_turn():
    parts = [toxicity.INSULTS, toxicity.THREATS, toxicity.NEGATION, toxicity.REPORTS, toxicity.TARGETS]
    rng = random.Random(3)
    for _ in range(200):
        states, state = [0] * len(parts), 0
        for symbol in rng.choices(toxicity.SYMBOLS, k=12):
            state, written, factor = toxicity.GRAMMAR.step(state, symbol)
            product = 1.0
            for i, part in enumerate(parts):
                states[i], symbol, one = part.step(states[i], symbol)
                product *= one
            assert (written, factor) == (symbol, pytest.approx(product))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    plain = ["river", "stone", "walks", "under", "morning", "light", "again", "bread"]
    found = []
    for i in range(300):
        words = rng.choices(plain, k=rng.randint(20, 200))
        if i % 4 == 0:
            for _ in range(2 + len(words) // 40):
                words.insert(rng.randrange(len(words)), rng.choice(["grumpf", "blorb" + rng.choice("aeiou")]))
        found.append((i, " ".join(words), int(i % 4 == 0)))
    return found


def test_held_out_texts(spark, texts):
    odd = [(300, None, None), (301, "", None), (302, "stone " * 200_000 + "grumpf", None), (5, texts[5][1], None), (None, texts[4][1], None)]
    docs = spark.createDataFrame([(i, t, 1, "clash", 0) for i, t, _ in texts + odd], "doc_id long, text string, total int, id string, toxic int")
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in texts] + [(7, None), (None, 1), (8, 9)], "doc_id long, toxic int")
    rows = toxicity.score_documents(docs, labels, F.col("doc_id") % 3 != 0).collect()
    assert len(rows) == len(texts) + len(odd)
    score = {r["doc_id"]: r["score"] for r in rows}
    assert all((score[i] >= 0.5) == bool(toxic) for i, _, toxic in texts)
    assert score[None] == score[4] and score[300] == score[301] < 0.5 and score[302] < 0.5
    assert [r["clauses"] for r in rows if r["doc_id"] == 302] == [1]


def test_without_texts_or_labels(spark, texts):
    docs = spark.createDataFrame([t[:2] for t in texts[:5]], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r["score"] for r in toxicity.score_documents(docs, labels, F.lit(True)).collect()} == {0.25}
    assert toxicity.score_documents(docs.where("false"), labels, F.lit(True)).count() == 0
