"""Prepares a document table for training: quality, near-duplicates, repeated passages, mixture, tokens.

Each stage takes all documents that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.llm import bpe, mixing, quality, simhash, suffixarray
from obsflow.llm.common import fold, saved, table
from obsflow.session import run_dir, ship_package

#: Documents that score lower are rejected.
LEAST_QUALITY = 0.7


def numbered(docs: DataFrame) -> DataFrame:
    """(document, doc_id, text, row): each row's other columns as a struct, and a number of its own.

    Ids can repeat or be NULL. The rows are stored, so that each keeps its
    number. Whatever the columns are called, they don't clash with those of a stage.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("document")
    return saved(docs.select(others, "doc_id", "text", F.monotonically_increasing_id().alias("row")), "numbered")


def restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Numbered rows with the columns of ``docs`` again."""
    return rows.select(*["text" if c == "text" else F.col(f"document.`{c}`") for c in docs.columns])


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model accepts, each row judged by its own text."""
    rows = numbered(docs)
    scores = quality.score_documents(rows, table(spark, sf_dir, "labels"), fold("doc_id", 4) != 2, carried=["row"])
    return restored(rows.join(scores.where(F.col("score") >= LEAST_QUALITY).select("row"), "row", "left_semi"), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near-duplicates, the one of smallest id; a NULL id comes last."""
    ship_package(spark)
    rows = numbered(docs)
    groups = simhash.near_duplicates(rows, id_column="row", words_per_shingle=3, max_bits=2)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first")
    kept = groups.join(rows.select("row", "doc_id"), "row").groupBy("component_id").agg(first).select("first.row")
    return restored(rows.join(kept, "row", "left_semi"), docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 400 bytes or more that repeat; a NULL text becomes an empty one."""
    ship_package(spark)
    left = suffixarray.remove_repeats(numbered(docs), 400, id_column="row", whole_characters=True)
    out = restored(left.withColumn("text", F.col("kept").cast("string")), docs)
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that the languages come closer to their target weights; each stays at least once."""
    return mixing.resampled(mixing.with_rates(docs, mixing.WEIGHTS, least=1.0, grow=True))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, as little-endian unsigned 32-bit integers, with its id, language and source only."""
    ship_package(spark)
    encoded = bpe.encode(docs.select("doc_id", "lang", "source", "text"), bpe.read_ranks(bpe.default_ranks()))
    return encoded.withColumn("n_tokens", (F.length("ids") / 4).cast("long"))


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", remove_repeated_passages),
    ("mixture", mix_languages),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``sf_dir``; each result is written and read again."""
    docs = table(spark, sf_dir, "documents")
    folder = run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
