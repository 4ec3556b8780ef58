"""Toxicity of texts by a weighted finite-state grammar that reads clauses.

Small transducers for insults, threats, negation, reported speech and targets
are composed into one machine. It reads the words of a clause as classes and
weighs what it finds there: a denied or quoted insult counts little, one that
addresses somebody counts more. Insults are word stems learned from labelled
texts; the other classes are short word lists in four languages.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.llm.common import fold, saved, table

#: English, German, French and Spanish words of each class.
WORDS = {
    "threat": "kill hurt destroy punish strangle töten umbringen verprügeln tuer frapper détruire matar golpear destruir",
    "target": "you your he she they him her them du dich ihr euch er sie tu te vous toi il elle ils elles tú usted vosotros él ella ellos",
    "negation": "not no never isn't aren't wasn't don't nicht kein keine nie ne pas jamais nunca jamás ni",
    "report": "said says called calls wrote claimed quoted sagte nannte schrieb behauptete dit disait appelait écrit dijo dice llamó escribió",
    "quote": '" “ ” „ « »',
}
SYMBOLS = ["other", "insult", *WORDS, "hit"]
CLASS_OF = {word: name for name, words in WORDS.items() for word in words.split()}
#: Words after a negation that it still reaches, and words between a threat and its target.
REACH = 3


@dataclass(frozen=True)
class Transducer:
    """(state, symbol) leads to (next state, symbol written, factor); state 0 comes first.

    Pairs that are not listed keep state and symbol. ``final`` holds the factor
    of ending in a state, 1 unless listed.
    """

    arcs: dict[tuple[int, str], tuple[int, str, float]]
    final: dict[int, float]

    def step(self, state: int, symbol: str) -> tuple[int, str, float]:
        return self.arcs.get((state, symbol), (state, symbol, 1.0))


def compose(first: Transducer, second: Transducer) -> Transducer:
    """The machine in which ``second`` reads what ``first`` writes; factors multiply."""
    arcs, number, pairs = {}, {(0, 0): 0}, [(0, 0)]
    for a, b in pairs:
        for symbol in SYMBOLS:
            to_a, between, x = first.step(a, symbol)
            to_b, written, y = second.step(b, between)
            if (to_a, to_b) not in number:
                number[to_a, to_b] = len(pairs)
                pairs.append((to_a, to_b))
            arcs[number[a, b], symbol] = number[to_a, to_b], written, x * y
    return Transducer(arcs, {number[a, b]: first.final.get(a, 1.0) * second.final.get(b, 1.0) for a, b in pairs})


def _within_reach(opens: str, ends: str, written: str, factor: float) -> Transducer:
    """Rewrites ``ends`` if it follows ``opens`` with fewer than ``REACH`` words between."""
    arcs = {}
    for left in range(REACH + 1):
        arcs[left, opens] = REACH, "other", 1.0
        if left:
            arcs |= {(left, symbol): (left - 1, symbol, 1.0) for symbol in SYMBOLS if symbol not in (opens, ends)}
            arcs[left, ends] = left - 1, written, factor
    return Transducer(arcs, {})


INSULTS = Transducer({(0, "insult"): (0, "hit", 1.0)}, {})
THREATS = _within_reach("threat", "target", "hit", 1.3)
NEGATION = _within_reach("negation", "hit", "hit", 0.1)
# States: plain, after a verb of speech, between quotation marks.
REPORTS = Transducer({(0, "report"): (1, "other", 1.0), (0, "quote"): (2, "other", 1.0), (1, "quote"): (2, "other", 1.0),
                      (2, "quote"): (0, "other", 1.0), (1, "hit"): (1, "hit", 0.4), (2, "hit"): (2, "hit", 0.4)}, {})
TARGETS = Transducer({(0, "target"): (1, "other", 1.0)}, {1: 1.3})
GRAMMAR = reduce(compose, [INSULTS, THREATS, NEGATION, REPORTS, TARGETS])

CLAUSE_ENDS = re.compile(r"[.!?;\n]")
TOKENS = re.compile(r"\w+(?:'\w+)?|[\"“”„«»]")
SHORTEST, LONGEST = 3, 10


def clause_score(clause: str, stems: dict[str, float]) -> float:
    """Weight of what the grammar finds in a lower-case clause; ``stems`` holds the strength of each insult."""
    state, total = 0, 0.0
    for word in TOKENS.findall(clause):
        symbol, strength = CLASS_OF.get(word, "other"), 1.0
        if symbol == "other":
            strength = max((stems.get(word[:n], 0.0) for n in range(SHORTEST, min(len(word), LONGEST) + 1)), default=0.0)
            symbol = "insult" if strength else symbol
        state, written, factor = GRAMMAR.step(state, symbol)
        if written == "hit":
            total += factor * (strength or 1.0)
    return total * GRAMMAR.final.get(state, 1.0)


def finder(stems: Iterable[str]) -> ahocorasick.Automaton:
    """Finds stems and threats in a text in one pass, however many there are."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for word in [*stems, *WORDS["threat"].split()]:
        automaton.add_word(word)
    automaton.make_automaton()
    return automaton


def text_score(text: str, stems: dict[str, float], find: ahocorasick.Automaton) -> tuple[float, int]:
    """Sum of the clause scores of a text, and how many clauses have one.

    Only clauses in which ``find`` finds something are read by the grammar.
    """
    text, at, total, clauses = text.lower(), 0, 0.0, 0
    for last, length in find.iter(text):
        if last >= at:
            first = max(text.rfind(end, at, last + 1 - length) for end in ".!?;\n") + 1
            end = CLAUSE_ENDS.search(text, last + 1)
            end = end.start() if end else len(text)
            score = clause_score(text[max(first, at):end], stems)
            total, clauses, at = total + score, clauses + (score > 0), end
    return total, clauses


def learn_stems(docs: DataFrame, least: float = 20.0, times: float = 5.0, share: float = 0.005, most: int = 500) -> dict[str, float]:
    """Beginnings of words that mark toxic texts, with strengths up to 1.

    ``docs`` holds (text, toxic). A stem counts once for each distinct text. It
    must be in at least ``share`` of the toxic ones, ``times`` as often as in
    others, and its likelihood ratio of being tied to the label must reach
    ``least``. Of stems that begin alike the clearest one stays, ``most`` in all.
    """
    docs = docs.dropDuplicates(["text", "toxic"])
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}]{3,})"), 1))
    parts = F.array_distinct(F.flatten(F.transform(words, lambda w: F.transform(
        F.sequence(F.lit(SHORTEST), F.least(F.length(w), F.lit(LONGEST))), lambda n: F.substring(w, F.lit(1), n)))))
    size = docs.agg(F.sum("toxic"), F.count(F.lit(1))).first()
    toxic, clean = int(size[0] or 0), int(size[1]) - int(size[0] or 0)
    if not toxic or not clean:
        return {}
    a, b = F.col("toxic"), F.col("texts") - F.col("toxic")
    tied = lambda seen, among, others: F.when(seen > 0, seen * F.log(seen / (among * others / (toxic + clean)))).otherwise(0.0)
    seen = F.col("texts")
    ratio = 2 * (tied(a, seen, toxic) + tied(b, seen, clean)
                 + tied(toxic - a, toxic + clean - seen, toxic) + tied(clean - b, toxic + clean - seen, clean))
    counts = docs.select("toxic", F.explode(parts).alias("stem")).groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("texts"))
    found = (counts.where((a / toxic > times * b / clean) & (a >= share * toxic)).withColumn("ratio", ratio).where(F.col("ratio") >= least)
             .orderBy(F.desc("ratio"), F.desc(F.length("stem")), "stem").limit(20 * most).collect())
    stems: dict[str, float] = {}
    for row in found:
        known = any(row["stem"].startswith(s) or s.startswith(row["stem"]) for s in stems)
        if not known and len(stems) < most and row["stem"] not in CLASS_OF:
            odds = math.log((row["toxic"] + 0.5) / (toxic + 1)) - math.log((row["texts"] - row["toxic"] + 0.5) / (clean + 1))
            stems[row["stem"]] = min(1.0, odds / 6)
    return stems


def _scored(docs: DataFrame, stems: dict[str, float]) -> DataFrame:
    """(id, total, clauses, size) of every text; a NULL text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = finder(stems)
        for batch in batches:
            found = [(*text_score(text, stems, find), len(text)) for text in ((x.as_py() or "") for x in batch.column("text"))]
            total, clauses, size = (list(x) for x in zip(*found)) if found else ([], [], [])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(total, pa.float64()), pa.array(clauses, pa.int64()),
                                              pa.array(size, pa.int64())], ["id", "total", "clauses", "size"])

    schema = docs.select("id").schema.add("total", "double").add("clauses", "long").add("size", "long")
    return docs.select("id", "text").mapInArrow(run, schema)


EVIDENCE = ["total", "share", "clauses"]


def _evidence() -> list[Column]:
    """The inputs of the last step: how much was found, and for how long a text."""
    return [F.log1p("total").alias("total"), F.log1p(F.col("total") * 1000 / (F.col("size") + 100)).alias("share"),
            F.log1p("clauses").alias("clauses")]


def fit_logistic(values: np.ndarray, labels: np.ndarray, ridge: float = 0.1, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression, the constant first, by Newton's method."""
    x = np.column_stack([np.ones(len(values)), values])
    weights, held = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    held[0] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - p) - held * weights
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(held), slope)
        weights += step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-8:
            break
    return weights


def score_documents(docs: DataFrame, labels: DataFrame, train: Column, id_column: str = "doc_id", text_column: str = "text",
                    fit_rows: int = 40_000) -> DataFrame:
    """(id, score, found, clauses) of every row of ``docs``; the score is higher for texts like those labelled toxic.

    ``labels`` holds the id and ``toxic``, 0 or 1; rows with anything else are
    skipped, and only those for which ``train`` is true are learned from. If
    they are more than ``fit_rows``, about that many are taken by a hash of the
    id. ``found`` is the weight of all that the grammar matched, in ``clauses``
    clauses. Empty, NULL and clean texts get the score of a text without a
    match, repeated rows the same score each. Without labels of both kinds
    every text gets about the share of toxic labels, and a quarter without any.
    Other columns of ``docs`` are ignored.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    known = labels.where(F.col(id_column).isNotNull() & F.col("toxic").isin(0, 1)).where(train).select(F.col(id_column).alias("id"), "toxic")
    share = fit_rows / max(known.count(), fit_rows)
    # About fit_rows ids and labels at most, so they can be sent to every executor.
    sample = F.broadcast(known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20))))
    chosen = saved(texts.join(sample, "id"), "toxic_texts")
    stems = learn_stems(chosen.select("text", "toxic"))
    rows = _scored(chosen, stems).select("id", *_evidence()).join(chosen.select("id", "toxic").distinct(), "id").select(*EVIDENCE, "toxic").toPandas()
    toxic = rows["toxic"].to_numpy(float)
    if 0 < toxic.sum() < len(toxic):
        weights = fit_logistic(rows[EVIDENCE].to_numpy(float), toxic)
    else:
        weights = np.array([math.log((toxic.sum() + 0.5) / (len(toxic) - toxic.sum() + 1.5)), *[0.0] * len(EVIDENCE)])
    margin = sum((e * float(w) for e, w in zip(_evidence(), weights[1:])), F.lit(float(weights[0])))
    return _scored(texts, stems).select(F.col("id").alias(id_column), (1 / (1 + F.exp(-margin))).alias("score"),
                                        F.col("total").alias("found"), "clauses")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    held_out = fold("doc_id", 5) == 0
    scored = score_documents(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "found", "clauses")
