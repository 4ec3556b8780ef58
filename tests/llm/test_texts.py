"""Text operators against brute force, exact round trips and held-out accuracy.

All texts are made up for the tests; some are deliberately odd or damaged.
"""

from __future__ import annotations

import collections
import functools
import math
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from obsflow.llm import bpe, common, components, language, mixing, quality, simhash, suffixarray, suffixtree, tokencounts

SCHEMA = "doc_id long, text string, lang string, ids string, kept string, component_id int"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORDS = {"en": "the of and river stone walks under morning light again".split(),
         "de": "der die und fluss stein geht unter morgen licht wieder".split()}


def sentence(rng, lang, size):
    return " ".join(rng.choice(WORDS[lang]) + (rng.choice("abcdefgh") if rng.random() < 0.3 else "") for _ in range(size))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    found = [(i, sentence(rng, "de" if i % 3 == 0 else "en", rng.randint(3, 150)), "de" if i % 3 == 0 else "en") for i in range(60)]
    long = found[7][1] * 3
    odd = [(60, None, None), (61, "", "en"), (62, " \n\t", "en"), (63, long, "en"), (64, long, "en"), (65, long[:300] + " é漢 " + long[200:], "de"),
           (66, "na na " * 400, "en"), (66, "na na " * 400, "en"), (None, found[3][1], "xx"), (68, "it's WE'RE ''s  12 ' \r\n é", "en")]
    return found + odd


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(*t, "clash", "clash", 1) for t in texts], SCHEMA).repartition(3)


def test_simhash_groups_match_all_pairs(docs, texts, monkeypatch):
    for crowd in (simhash.CROWD, 1):
        monkeypatch.setattr(simhash, "CROWD", crowd)
        got = [(r["doc_id"], r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()]
        assert len(got) == len(texts)
        prints = {r[0]: int(r[1], 16) for r in got if r[0] is not None}
        root = {i: i for i in prints}
        for _ in prints:
            for a in prints:
                for b in prints:
                    if (prints[a] ^ prints[b]).bit_count() <= 2:
                        root[a] = root[b] = min(root[a], root[b])
        assert all(component == root[i] for i, _, component in got if i is not None)
        assert {prints[i] for i in (60, 61, 62)} == {0}


def test_crowded_halves_link_like_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CROWD", 4)
    rng = random.Random(1)
    values = sorted({sum(1 << rng.randrange(64) for _ in range(rng.randint(0, 3))) % (1 << 63) for _ in range(300)})
    prints = spark.createDataFrame(list(enumerate(values)), "node long, fingerprint long")
    links = {tuple(sorted(r)) for r in simhash.close_pairs(prints).collect()}
    assert all((values[a] ^ values[b]).bit_count() <= 2 for a, b in links)
    root = list(range(len(values)))
    for pairs in (links, [(a, b) for a in range(len(values)) for b in range(a) if (values[a] ^ values[b]).bit_count() <= 2]):
        own = root[:]
        for _ in range(20):
            for a, b in pairs:
                own[a] = own[b] = min(own[a], own[b])
        root_of = own if pairs is links else root_of if own == root_of else None
    assert root_of is not None


def test_bpe_is_that_of_the_library_and_decodes(docs, texts):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=bpe.Encoder(ranks).ranks, special_tokens={})
    encoded = bpe.encode(docs.select("doc_id", "text", F.col("text").alias("original"), "ids"), ranks, with_offsets=True)
    for r in bpe.decode(encoded, ranks, bytes_column="back").join(encoded.select("doc_id", "ids", "original"), ["doc_id", "original"]).collect():
        text = r["original"] or ""
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert ids == library.encode_ordinary(text) and bytes(r["back"]) == text.encode()
        lengths = [len(library.decode_single_token_bytes(i)) for i in ids]
        assert np.frombuffer(r["offsets"], "<u4").tolist() == [sum(lengths[:i]) for i in range(len(ids))]


def test_bpe_pieces_of_random_characters():
    encoder = bpe.Encoder(bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})
    rng = random.Random(2)
    parts = ["'s", "'re", "'", "ll", "v", "e", " ", "  ", "\n", "\t", "1", "é", "漢", "!", " ", "'LL", "𝒳", "\r\n", " '", "x" * 50]
    made = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(2000)]
    data = [t.encode() for t in made]
    ids, cuts = encoder.encode(b"".join(data), np.cumsum([0, *map(len, data)]))
    assert [ids[a:b].tolist() for a, b in zip(cuts, cuts[1:])] == [library.encode_ordinary(t) for t in made]


@pytest.mark.parametrize("shard_bytes", [suffixarray.SHARD_BYTES, 600])
def test_repeats_go_as_by_comparing_all_strings(docs, texts, shard_bytes):
    length = 40
    data = [(t or "").encode() for _, t, _ in texts]
    seen = collections.Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    expected = collections.Counter()
    for (name, _, _), d in zip(texts, data):
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = True
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        expected[name, bytes(np.frombuffer(d, np.uint8)[~gone]), int(gone.sum()), spans] += 1
    left = suffixarray.remove_repeats(docs, length, shard_bytes=shard_bytes)
    got = collections.Counter((r["doc_id"], bytes(r["kept"]), r["n_removed"], r["n_spans"]) for r in left.collect())
    assert got == expected


def test_suffix_tree_base_score_and_probabilities(docs, texts):
    held_out = F.col("doc_id") % 5 == 2
    rows = suffixtree.score_texts(docs, held_out, chunk_bytes=4000).collect()
    split = [(i, [*(t or "").encode().lower().split(), b"\n"]) for i, t, _ in texts]
    counts = collections.Counter(w for i, words in split if i is None or i % 5 != 2 for w in words)
    total = sum(counts.values())
    base = {i: sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words) for i, words in split}
    assert len(rows) == len(texts)
    for r in rows:
        assert math.isclose(r["base_score"], base[r["doc_id"]], rel_tol=1e-9) and r["train_tokens"] == total
        assert -math.inf < r["score"] <= 0


def test_suffix_tree_scores_match_a_plain_recursion(spark):
    rng = random.Random(9)
    rows = [(i, sentence(rng, "en", 40)) for i in range(300)] + [(300, None), (301, "Never seen Zebra")]
    got = {r["doc_id"]: r["score"] for r in suffixtree.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 5 == 1, chunk_bytes=9000).collect()}
    after = collections.defaultdict(collections.Counter)
    data = {i: b"\n" + b" ".join([*(t or "").encode().lower().split(), b"\n"]) for i, t in rows}
    contexts = lambda text, at: [text[at - size:at] for size in range(min(at, suffixtree.DEPTH) + 1)]
    for i, text in data.items():
        for at in range(1, len(text)):
            for context in contexts(text, at):
                after[context][text[at]] += i % 5 != 1

    @functools.cache
    def chance(context, byte):
        above = chance(context[1:], byte) if context else 1 / 256
        seen = after[context]
        kinds = sum(n > 0 for n in seen.values()) + 1
        return (seen[byte] + kinds * above) / (seen.total() + kinds)

    @functools.cache
    def is_state(context):
        seen = {b: n for b, n in after[context].items() if n}
        total = sum(seen.values())
        rest = (len(seen) + 1) / (total + len(seen) + 1)
        gain = sum(chance(context, b) * math.log(chance(context, b) / chance(context[1:], b)) for b in seen)
        gain += rest * math.log(rest) * (1 - sum(chance(context[1:], b) for b in seen))
        return not context or total >= suffixtree.LEAST and gain >= suffixtree.EACH_GAIN and gain * total >= suffixtree.TOTAL_GAIN

    for i, text in data.items():
        logs = [math.log10(chance([c for c in contexts(text, at) if is_state(c)][-1], text[at])) for at in range(1, len(text))]
        assert math.isclose(got[i], sum(logs), rel_tol=1e-9), i
    held_out = [i for i in range(300) if i % 5 == 1]
    bits = -sum(got[i] for i in held_out) / math.log10(2) / sum(len(data[i]) - 1 for i in held_out)
    letters = collections.Counter(b"".join(data.values()))
    alone = -sum(n * math.log2(n / letters.total()) for n in letters.values()) / letters.total()
    assert bits < 0.5 * alone


def test_suffix_tree_reads_what_comes_before(spark):
    """Frequent words score by the text before them, and a rare context counts in a large table."""
    rng = random.Random(6)
    rows = ["red fox", "tan cat"] * 300 + ["azjv"] * 60 + [" ".join("".join(rng.choices("abcdefghijklmnopkv", k=6)) for _ in range(1500)) for _ in range(100)]
    asked = ["red fox", "red cat", "bzjv", "bzjk"]
    docs = spark.createDataFrame([*enumerate(asked), *enumerate(rows, 10)], "doc_id long, text string")
    got = {r["doc_id"]: r["score"] for r in suffixtree.score_texts(docs, F.col("doc_id") < 10).collect()}
    assert got[0] > got[1] + 1 and got[2] > got[3] + 1


def test_token_counts_over_block_borders(docs, texts):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = bpe.encode(docs.select("doc_id", "text"), ranks)
    files = tokencounts.token_files(encoded, block_tokens=37)
    got = sorted((r["doc_id"] or -1, r["n_tokens"]) for r in tokencounts.count_tokens(files).collect())
    assert got == sorted((r["doc_id"] or -1, len(r["ids"]) // 4) for r in encoded.collect())


def test_mixing_meets_targets(docs):
    weights = {"en": 0.5, "de": 0.5}
    rows = mixing.with_rates(docs, weights).select("mix", "rate").collect()
    sums = [sum(r["mix"]["tokens"] * r["rate"] * r["mix"]["share"][i] for r in rows) for i in range(2)]
    assert abs(sums[0] / sum(sums) - 0.5) < 0.02 and min(r["rate"] for r in rows) >= 0
    again = mixing.resampled(mixing.with_rates(docs, weights, least=1.0, grow=True))
    assert again.columns == docs.columns
    assert {r["doc_id"] for r in again.select("doc_id").collect()} >= {r["doc_id"] for r in docs.select("doc_id").collect()}


def test_mixing_bounds_the_rates_of_a_rare_domain(spark):
    rng = random.Random(7)
    rows = [(i, sentence(rng, "en", 60), "en") for i in range(400)] + [(400, "der fluss", "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    rated = mixing.with_rates(docs, {"en": 0.5, "de": 0.5}, least=1.0, grow=True)
    assert rated.agg(F.max("rate")).first()[0] <= mixing.MOST
    assert mixing.resampled(rated).select("doc_id").distinct().count() == len(rows)


def test_components_of_a_star_stay_spread(spark):
    """Most links lead to one node; the others form chains."""
    links = [(7, i) for i in range(1000, 4000)] + [(i, i + 1) for i in range(5000, 5040)] + [(5040, 5041), (3, 7), (9, 9)]
    got = dict(components.connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect())
    assert got == {3: 3, 7: 3} | dict.fromkeys(range(1000, 4000), 3) | dict.fromkeys(range(5000, 5042), 5000)
    rows = spark.range(20_000).select(F.when(F.col("id") < 15_000, 1).otherwise(F.col("id")).alias("k"), "id")
    facts = rows.groupBy("k").agg(F.count(F.lit(1)).alias("rows"), F.min("id").alias("least")).where("k <> 19999")
    found = common.looked_up(rows, facts, "k", 20_000)
    assert found.columns == ["k", "id", "least"]
    assert found.where("least is null").count() == 1 and found.where("k = 1 and least = 0").count() == 15_000


def test_quality_on_unseen_rows(spark):
    rng = random.Random(3)
    rows = [(i, sentence(rng, "en", 60) if i % 4 else "!! " + sentence(rng, "en", 60).upper().replace(" ", "!! "), int(i % 4 > 0)) for i in range(600)]
    docs = spark.createDataFrame([*((i, t) for i, t, _ in rows), (1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([*((i, q) for i, _, q in rows), (None, 1), (5000, None)], "doc_id long, quality int")
    scores = {r["doc_id"]: r["score"] for r in quality.score_documents(docs, labels, F.col("doc_id") % 5 != 0).collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == 602
    assert np.mean([(scores[i] >= 0.7) == q for i, _, q in rows if i % 5 == 0]) > 0.97


def test_page_languages_join_the_evidence(spark, docs):
    rng = random.Random(4)
    pages = [(i, f"http://www.{'de' if i % 2 else 'en'}host.example/{i}", f"<html lang='{'de' if i % 2 else 'en'}'><p>{sentence(rng, 'de' if i % 2 else 'en', 40)}</p>")
             for i in range(40)]
    pages += [(40, "http://www.dehost.example/x", "<html><script>the the the</script>"), (41, None, None),
              (42, None, f"<!-- {'x ' * 3000}<html lang='en'> -->\n<HTML class=a\n lang=DE-at><p>"), (43, None, "<p>a<script>'<html lang=en>'</script>")]
    letters = language.letter_table(docs, ["de", "en"])
    got = {r["page_id"]: r for r in language.identify(spark.createDataFrame(pages, "page_id long, url string, html string"), letters, ["de", "en"]).collect()}
    assert len(got) == 44 and all(got[i]["language"] == ("de" if i % 2 else "en") for i in range(40))
    assert got[40]["language"] == "de" and got[41]["host"] is None
    assert [got[i]["declared"] for i in (40, 41, 42, 43)] == [None, None, "de", None]


def test_empty_tables(docs):
    none = docs.where("false")
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    assert simhash.near_duplicates(none).count() == 0
    assert suffixarray.remove_repeats(none).count() == 0
    assert suffixtree.score_texts(none, F.lit(False)).count() == 0
    assert mixing.with_rates(none, mixing.WEIGHTS).count() == 0
    assert bpe.encode(none.select("doc_id", "text"), ranks).count() == 0
    assert quality.score_documents(none, none.selectExpr("doc_id", "1 as quality"), F.lit(True)).count() == 0
