"""Ranked search on texts made up for the test, against scores of every document."""

import math
import random
import re
from collections import Counter

from clientele.llm import search
from clientele.llm.search import search_documents


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, top):
    held = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs, length = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item in {i for i, _ in items}:
        wanted = {t for i, text in items if i == item for t in terms(text)}
        scored = []
        for doc_id, c in held:
            m = 100 - 90 + 90 * c.total() * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m))
                        for t in wanted if c[t])
            if score > 0:
                scored.append((-score, doc_id is None, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out, key=str)


def test_equals_scores_of_every_document(spark, monkeypatch):
    rng = random.Random(3)
    vocabulary = [f"w{int(rng.paretovariate(0.6)) % 400}" for _ in range(900)] + ["Été", "日本語", "x1_y2", "don't"]
    docs = [(k, " ".join(rng.choices(vocabulary, k=rng.randint(0, 40)))) for k in range(1500)]
    docs += [(5000 - k, docs[7][1]) for k in range(300)]  # copies: the smallest ids win
    docs += [(None, "w1 w2 Été"), (6000, None), (6001, ""), (6002, "?! ;"), (6003, "w3 été " * 30_000), docs[3], docs[3]]
    items = [(k, " ".join(rng.choices(vocabulary, k=rng.randint(1, 30)))) for k in range(40)]
    items += [(90, docs[7][1]), (91, None), (92, "..."), (None, "w3 w5"), (3, "w8 w9 ÉTÉ"), (93, "unknownword")]
    monkeypatch.setattr(search, "_WIDTH", 4)
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, item_id string").repartition(5)
    queries = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, rank int")
    got = sorted((tuple(r) for r in search_documents(table, queries, 10, block_terms=100).collect()), key=str)
    assert got == brute_force(docs, items, 10)


def test_empty_tables(spark):
    empty, some = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert search_documents(empty, some.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert search_documents(some, empty.withColumnRenamed("doc_id", "item_id")).count() == 0
