"""The language of web pages, from the text, the markup, the address and the host together.

Bayes' rule joins four pieces of evidence: how likely each language is to
write the visible text, to declare the language that the page does, to use the
address's suffix, and how often the host publishes in it. The last three are
learned from all pages by grouped aggregation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.llm.common import saved, table, text_groups

LANGUAGES = ["de", "en", "es", "fr"]
#: Labelled texts that the letter statistics are learned from, about.
FIT_ROWS = 4_000
SLOTS = 1 << 16
#: Letter groups overlap, so a text counts as so many independent ones at most.
EVIDENCE = 40.0
#: Pages that a level of the host hierarchy counts for in the level below.
WEIGHT = 5.0
HIDDEN = re.compile(rb"<!--.*?-->|<(script|style)\b.*?</\1\s*>|<[^>]*>", re.S | re.I)
#: Comments and scripts are matched first, so that a declaration inside them does not count.
DECLARED = re.compile(rb"<!--.*?-->|<(script|style)\b.*?</\1\s*>|<html[^>]*\slang\s*=\s*[\"']?([a-z]{2,3})", re.S | re.I)


def _slots(text: bytes) -> np.ndarray:
    """Slots of all three-byte groups of a text, in lower case and with one space between words."""
    raw = np.frombuffer(b" " + b" ".join(text.lower().split()) + b" ", np.uint8).astype(np.uint32)
    return ((raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]) * np.uint32(2654435761)) >> np.uint32(16)


def _declared(page: bytes) -> str:
    """The language that the page's root element declares, or an empty text."""
    return next((m[2].decode().lower() for m in DECLARED.finditer(page) if m[2]), "")


def letter_table(labelled: DataFrame, languages: list[str], text_column: str = "text", label_column: str = "lang",
                 fit_rows: int = FIT_ROWS) -> np.ndarray:
    """Log-probability of each slot (row) by language (column), from about ``fit_rows`` labelled texts."""
    known = labelled.where(F.col(label_column).isin(languages) & F.col(text_column).isNotNull())
    every = max(1, round(known.count() / fit_rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), SLOTS), np.int64)
        for batch in batches:
            labels = batch.column("label").to_pylist()
            for first, end, data, offsets in text_groups(batch, "text", 4 << 20):
                for i in range(end - first):
                    counts[languages.index(labels[first + i])] += np.bincount(_slots(data[offsets[i]:offsets[i + 1]]), minlength=SLOTS)
        label, slot = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(label), pa.array(slot), pa.array(counts[label, slot])], ["label", "slot", "n"])

    sample = known.where(F.pmod(F.xxhash64(text_column), F.lit(every)) == 0).select(F.col(text_column).alias("text"), F.col(label_column).alias("label"))
    rows = sample.mapInArrow(run, "label long, slot long, n long").groupBy("label", "slot").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full((SLOTS, len(languages)), 0.5)
    counts[rows["slot"].to_numpy(int), rows["label"].to_numpy(int)] += rows["n"].to_numpy(float)
    return np.log(counts / counts.sum(axis=0))


def _softmax(scores: Column) -> Column:
    top = F.array_max(scores)
    weights = F.transform(scores, lambda s: F.exp(s - top))
    return F.transform(weights, lambda w: w / F.aggregate(weights, F.lit(0.0), lambda a, b: a + b))


def identify(pages: DataFrame, letters: np.ndarray, languages: list[str], id_column: str = "page_id",
             url_column: str = "url", html_column: str = "html") -> DataFrame:
    """(id, language, probability, text_language, declared, host) of every page.

    A missing text, declaration, suffix or host adds no evidence of its own;
    without any, the page gets the most frequent language. Repeated rows are
    kept and count repeatedly for their host.
    """
    many = len(languages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, declared = [], []
            for first, end, data, offsets in text_groups(batch, "html", 4 << 20):
                for i in range(end - first):
                    page = data[offsets[i]:offsets[i + 1]]
                    declared.append(_declared(page))
                    slots = _slots(HIDDEN.sub(b" ", page))
                    found.append(letters[slots].mean(axis=0) * min(len(slots), EVIDENCE) if len(slots) > 1 else np.zeros(many))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(declared, pa.string()), pa.array(found, pa.list_(pa.float64()))], ["id", "url", "declared", "text"])

    kind = pages.schema[id_column].dataType.simpleString()
    read = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(html_column).alias("html")).mapInArrow(
        run, f"id {kind}, url string, declared string, text array<double>")
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    read = read.withColumn("host", F.coalesce(host, F.lit(""))).withColumns({
        "domain": F.substring_index("host", ".", -2), "suffix": F.substring_index("host", ".", -1),
        "first": _softmax(F.col("text"))})
    read = saved(read, "page_evidence")
    sums = [F.sum(F.col("first")[i]).alias(f"s{i}") for i in range(many)]
    own = lambda prefix="s": F.array(*(F.coalesce(f"{prefix}{i}", F.lit(0.0)) for i in range(many)))
    size = lambda x: F.aggregate(x, F.lit(0.0), lambda a, b: a + b)
    total = [x or 0.0 for x in (read.agg(*sums).first() or [0.0] * many)]
    share = [(x + 1) / (sum(total) + many) for x in total]

    def given(column: str) -> DataFrame:
        """Log-probability of each value of ``column`` in the pages of each language; an empty value says nothing."""
        seen = read.where(F.col(column) != "").groupBy(column).agg(*sums)
        logs = [F.log((F.col(f"s{i}") + 0.5) / (total[i] + 1)) for i in range(many)]
        return seen.select(column, F.array(*logs).alias(f"{column}_log"))

    def smoothed(level: DataFrame, above: Column) -> Column:
        return F.zip_with(own(), above, lambda n, p: (n + WEIGHT * p) / (size(own()) + WEIGHT))

    domains = read.groupBy("domain").agg(*sums)
    domains = domains.select("domain", smoothed(domains, F.array(*map(F.lit, share))).alias("above"))
    hosts = read.where("host <> ''").groupBy("host", "domain").agg(*sums).join(domains, "domain")
    hosts = hosts.select("host", smoothed(hosts, F.col("above")).alias("prior"))
    joined = read.join(given("declared"), "declared", "left").join(given("suffix"), "suffix", "left").join(hosts, "host", "left")
    none = F.array(*[F.lit(0.0)] * many)
    prior = F.transform(F.coalesce("prior", F.array(*map(F.lit, share))), lambda p: F.log(p))
    parts = [F.col("text"), F.coalesce("declared_log", none), F.coalesce("suffix_log", none), prior]
    chances = _softmax(reduce(lambda a, b: F.zip_with(a, b, lambda x, y: x + y), parts))
    named = lambda x: F.element_at(F.array(*map(F.lit, languages)), F.array_position(x, F.array_max(x)).cast("int"))
    scored = joined.withColumn("chances", chances)
    return scored.select(F.col("id").alias(id_column), named(F.col("chances")).alias("language"), F.array_max("chances").alias("probability"),
                         named(F.col("first")).alias("text_language"), F.nullif("declared", F.lit("")).alias("declared"), F.nullif("host", F.lit("")).alias("host"))


def page_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every page, with letter statistics from the labelled documents."""
    return identify(table(spark, sf_dir, "pages"), letter_table(table(spark, sf_dir, "documents"), LANGUAGES), LANGUAGES)
