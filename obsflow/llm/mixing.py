"""Mixing documents so that the tokens of each domain meet target weights.

A document can belong to several domains in part. A naive Bayes table learned
from labelled rows gives each text its domain probabilities; projected gradient
steps then fit how often each document should appear. All of it is DataFrame
functions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obsflow.llm.common import saved, table

#: Domains are the languages of the documents; weights are shares of all tokens.
WEIGHTS = {"en": 0.52, "de": 0.16, "fr": 0.16, "es": 0.16}
#: Labelled rows that the classifier is learned from, about; words kept per domain.
FIT_ROWS, MARKERS = 5_000, 150
#: A text counts as at most so many independent words of evidence, so that mixed texts stay mixed.
EVIDENCE = 30.0
#: No document appears more often, however rare its domain is.
MOST = 100.0


def _computed(docs: DataFrame, name: str, value: Column) -> DataFrame:
    """``docs`` with a column that is computed once per row.

    A plain projection would be merged with the next ones, and the value
    computed again wherever they mention it. A generator of one row is not.
    """
    return docs.select("*", F.inline(F.array(F.struct(value.alias(name)))))


def _words(text: str) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")


def with_membership(docs: DataFrame, domains: list[str], domain_column: str = "lang", text_column: str = "text",
                    fit_rows: int = FIT_ROWS) -> DataFrame:
    """``docs`` with ``mix`` added: (tokens, share), where share has a probability for each domain.

    Words are grouped by the domain they are most typical of, and a text is
    judged by how many of its words fall in each group. Rows of other or NULL
    domains are not learned from. An empty text has the shares of all rows.
    """
    labelled = docs.where(F.col(domain_column).isin(domains))
    count = labelled.count()
    every = max(1, round(count / fit_rows))
    sample = saved(labelled.where(F.pmod(F.xxhash64(text_column), F.lit(every)) == 0).select(
        F.col(domain_column).alias("domain"), _words(text_column).alias("words")), "mixing_sample")
    counts = sample.select("domain", F.explode("words").alias("word")).groupBy("word").pivot("domain", domains).count().na.fill(0)
    sizes = sample.groupBy("domain").agg(F.sum(F.size("words"))).collect()
    size = {d: 1.0 for d in domains} | {d: float(n or 0) + 1 for d, n in sizes}
    rate = [(F.col(f"`{d}`") + 0.5) / size[d] for d in domains]
    rates = counts.select("word", F.array(*rate).alias("rate"))
    top = F.array_max("rate")
    typical = rates.where(top > 2 * (F.aggregate("rate", F.lit(0.0), lambda a, b: a + b) - top) / max(1, len(domains) - 1)).select(
        "word", (F.array_position("rate", top) - 1).alias("group"), top.alias("top"))
    order = Window.partitionBy("group").orderBy(F.desc("top"), "word")
    chosen = typical.withColumn("place", F.row_number().over(order)).where(F.col("place") <= MARKERS).collect()
    markers = [sorted(r["word"] for r in chosen if r["group"] == group) for group in range(len(domains))]

    quoted = [", ".join("'" + w.replace("\\", "\\\\").replace("'", "\\'") + "'" for w in own) for own in markers]

    def hits(words: str) -> list[Column]:
        return [F.expr(f"double(size(filter({words}, w -> w in ({own}))))" if own else "0D") for own in quoted]

    found = sample.groupBy("domain").agg(F.sum(F.size("words")).alias("n"), *(F.sum(h).alias(f"h{i}") for i, h in enumerate(hits("words"))),
                                         F.count(F.lit(1)).alias("rows")).collect()
    table_ = {r["domain"]: r for r in found}
    total = sum(r["rows"] for r in found)
    logs, priors = [], []
    for d in domains:
        r = table_.get(d)
        n, own = (r["n"] or 0, [r[f"h{i}"] or 0 for i in range(len(domains))]) if r else (0, [0] * len(domains))
        parts = [(h + 1) / (n + len(domains) + 1) for h in (*own, n - sum(own))]
        logs.append([F.log(F.lit(p)) for p in parts])
        priors.append(((r["rows"] if r else 0) + 1) / (total + len(domains)))
    # Helper columns under names that the table doesn't use.
    taken = {c.lower() for c in docs.columns}
    words_, hits_, scores_, weights_, sum_ = (next(n for n in (name + "_" * i for i in range(len(taken) + 1)) if n not in taken)
                                              for name in ("_words", "_hits", "_scores", "_weights", "_sum"))
    counted = _computed(docs.drop("mix"), words_, _words(text_column))
    counted = _computed(counted, hits_, F.array(F.size(words_).cast("double"), *hits(words_))).drop(words_)
    n, own = F.col(hits_)[0], [F.col(hits_)[i + 1] for i in range(len(domains))]
    rest = n - sum(own, F.lit(0.0))
    scale = F.least(F.lit(1.0), EVIDENCE / F.greatest(n, F.lit(1.0)))
    score = [F.log(F.lit(p)) + scale * sum((h * g for h, g in zip((*own, rest), log)), F.lit(0.0)) for p, log in zip(priors, logs)]
    scored = _computed(counted, scores_, F.array(*score))
    weighed = _computed(scored, weights_, F.transform(scores_, lambda s: F.exp(s - F.array_max(scores_))))
    summed = _computed(weighed, sum_, F.aggregate(weights_, F.lit(0.0), lambda a, b: a + b))
    shares = F.struct(n.alias("tokens"), F.transform(weights_, lambda w: w / F.col(sum_)).alias("share"))
    return _computed(summed, "mix", shares).drop(hits_, scores_, weights_, sum_)


def fit_rates(members: DataFrame, weights: Mapping[str, float], least: float = 0.0, grow: bool = False,
              rounds: int = 60, tolerance: float = 1e-3) -> tuple[list[list[float]], list[float]]:
    """Steps that give every row of ``members`` (column ``mix``) its rate, and the targets.

    Least squares between the expected tokens of each domain and its target,
    each difference weighed by the domain's size. All rates begin at one; a
    step moves a rate by the sum over domains of share times step, but not
    below ``least`` or above ``MOST``. Domains with too little text for that stay below their target. Targets add up to the tokens there are; with ``grow``,
    to the fewest for which no domain has to shrink.
    """
    many = range(len(weights))
    part = [F.col("share")[i] for i in many]
    flat = saved(members.select(F.col("mix.tokens").alias("n"), F.col("mix.share").alias("share"), F.lit(1.0).alias("rate")), "mixing")
    sums = flat.agg(*(F.coalesce(F.sum(F.col("n") * part[i] * part[j]), F.lit(0.0)) for i in many for j in many)).first()
    cross = [sums[i * len(weights):(i + 1) * len(weights)] for i in many]
    own = [sum(row) for row in cross]
    shares = [w / sum(weights.values()) for w in weights.values()]
    total = max((o / s for o, s in zip(own, shares) if s), default=0.0) if grow else sum(own)
    targets = [s * total for s in shares]
    size = [max(cross[i][i], 1e-9) for i in many]
    speed = 1 / max(1e-9, *(o / n for o, n in zip(own, size)))
    steps: list[list[float]] = []
    done, now = 0, own
    while total and len(steps) < rounds and max(abs(t - x) for t, x in zip(targets, now)) > tolerance * total:
        steps.append([speed * (t - x) / s for t, x, s in zip(targets, now, size)])
        rated = flat.withColumn("rate", rate(F.col("rate"), "share", steps[done:], least))
        if len(steps) - done == 10:
            flat = rated = saved(rated, "mixing")
            done = len(steps)
        before, now = now, list(rated.agg(*(F.sum(F.col("n") * F.col("rate") * p) for p in part)).first())
        if max(abs(a - b) for a, b in zip(before, now)) <= tolerance * total / 10:
            break
    return steps, targets


def rate(start: Column, share: str, steps: list[list[float]], least: float) -> Column:
    """``start`` after all ``steps``; they are one literal, so that further steps need no new code."""
    if not steps:
        return start
    moves = F.expr(f"array({', '.join('array(' + ', '.join(f'{s!r}D' for s in step) + ')' for step in steps)})")
    moved = lambda r, step: sum((step[i] * F.col(share)[i] for i in range(len(steps[0]))), r)
    return F.aggregate(moves, start, lambda r, step: F.least(F.lit(MOST), F.greatest(F.lit(least), moved(r, step))))


def with_rates(docs: DataFrame, weights: Mapping[str, float], domain_column: str = "lang", text_column: str = "text",
               least: float = 0.0, grow: bool = False) -> DataFrame:
    """``docs`` with ``mix`` (tokens, share per domain in the order of ``weights``) and ``rate`` added.

    ``rate`` is how often a document should appear so that the expected tokens
    of each domain meet ``weights``. Equal texts get equal rates. Existing
    columns of these names are replaced; empty tables stay empty.
    """
    members = with_membership(docs.drop("rate"), list(weights), domain_column, text_column)
    steps, _ = fit_rates(members, weights, least, grow)
    return _computed(members, "rate", rate(F.lit(1.0), "mix.share", steps, least))


def resampled(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Each row as often as its ``rate`` says; what is left of a rate decides by a hash of the id."""
    part = F.pmod(F.xxhash64(F.lit("mix"), id_column), F.lit(1 << 20)) / float(1 << 20)
    times = (F.floor("rate") + (part < F.col("rate") - F.floor("rate")).cast("int")).cast("int")
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("rate", "mix")]
    return docs.where(times > 0).select(*kept, F.explode(F.array_repeat(F.lit(0), times)).alias("_copy")).drop("_copy")


def document_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often each document should appear for the languages to have their target shares of tokens."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    members = saved(with_membership(docs, list(WEIGHTS)).select("doc_id", "mix"), "membership")
    steps, _ = fit_rates(members, WEIGHTS)
    shares = [F.col("mix.share")[i] for i in range(len(WEIGHTS))]
    return members.select("doc_id", F.col("mix.tokens").cast("long").alias("n_tokens"),
                          *(s.alias(f"share_{d}") for s, d in zip(shares, WEIGHTS)), rate(F.lit(1.0), "mix.share", steps, 0.0).alias("rate"))
