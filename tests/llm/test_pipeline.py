"""Stages of the document pipeline with repeated and missing ids; all texts are made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, size=120):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9))) for _ in range(size))


@pytest.fixture(scope="module")
def frame(spark):
    return lambda rows: spark.createDataFrame([(i, t, "en", "made", len(t)) for i, t in rows], SCHEMA)


def test_a_repeated_row_stays_once_with_its_text(spark, frame):
    rows = [(1, prose(1)), (1, prose(1)), (2, prose(2)), (None, prose(3)), (None, prose(4)), (None, prose(2)), (7, prose(5)), (6, prose(5))]
    once = corpus_pipeline.keep_one_of_each_group(spark, frame(rows), "")
    left = corpus_pipeline.remove_repeated_passages(spark, once, "")
    expected = [(1, prose(1)), (2, prose(2)), (None, prose(3)), (None, prose(4)), (6, prose(5))]
    assert sorted((r["doc_id"] or 0, r["text"]) for r in left.collect()) == sorted((i or 0, t) for i, t in expected)


def test_each_row_is_judged_by_its_own_text(spark, frame, tmp_path):
    bad = lambda i: "!! " + prose(i).upper().replace(" ", "!! ")
    rows = [(i, prose(i) if i % 4 else bad(i)) for i in range(400)]
    frame([]).selectExpr("doc_id", "1 as quality").union(spark.range(400).select("id", (F.col("id") % 4 > 0).cast("int"))).write.parquet(f"{tmp_path}/labels.parquet")
    extra = [(None, prose(900)), (None, bad(901)), (1, bad(902))]
    kept = {r["text"] for r in corpus_pipeline.keep_quality(spark, frame(rows + extra), str(tmp_path)).collect()}
    assert prose(900) in kept and prose(1) in kept and not {bad(901), bad(902)} & kept


LANGUAGES = {"en": "the", "de": "der", "fr": "les", "es": "los"}


@pytest.fixture(scope="module")
def mixed(spark):
    """Rows in four made-up languages, each with a word of its own; every fourth text is shouted."""
    rows = []
    for i in range(240):
        lang, word = list(LANGUAGES.items())[i // 4 % 4]
        text = prose(i).replace(" ", f" {word} ")
        rows.append((i, text if i % 4 else "!! " + text.upper().replace(" ", "!! "), lang, "made", len(text)))
    return spark.createDataFrame(rows, SCHEMA)


def with_labels(spark, folder):
    spark.range(240).select(F.col("id").alias("doc_id"), (F.col("id") % 4 > 0).cast("int").alias("quality")).write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_columns_of_any_name_survive_all_stages(spark, mixed, tmp_path):
    clash = {name: F.lit("own") for name in ("row", "kept", "n_bytes", "document", "id", "score", "_words", "_hits", "runs", "share")}
    docs, folder = mixed.withColumns(clash), with_labels(spark, tmp_path)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        for given in (docs, docs.where("false")):
            out = stage(spark, given, folder)
            assert out.columns == docs.columns, name
            found = out.select(*clash).distinct().collect()
            assert [tuple(r) for r in found] == ([("own",) * len(clash)] if given is docs else []), name


def test_whole_run(spark, mixed, tmp_path):
    copies = mixed.where("doc_id in (1, 2)").withColumn("doc_id", F.col("doc_id") + 900)
    mixed.union(copies).write.parquet(f"{tmp_path}/documents.parquet")
    out = corpus_pipeline.run(spark, with_labels(spark, tmp_path)).collect()
    assert {r["doc_id"] for r in out} == {i for i in range(240) if i % 4}
    assert all(r["n_tokens"] == len(r["ids"]) / 4 > 0 for r in out)
