"""Quality scores on texts made up for the test."""

import random
import re

import numpy as np

from clientele.llm.quality import STATISTICS, fit_quality, fit_trees, score_quality, text_statistics


def test_statistics_equal_plain_counts():
    texts = ["The cat, the DOG!\nthe cat", None, "", "  ", "é1 é1 é1", "x" * 300, "word " * 1_500_000 + "END."]
    for text, row in zip(texts, text_statistics(texts)):
        got, raw = dict(zip(STATISTICS, row)), (text or "").encode()
        words = re.findall(rb"[^ \t\n\x0b\x0c\r]+", raw)
        low = [w.lower() for w in words]
        n, size = max(len(words), 1), max(len(raw), 1)
        want = {"bytes": np.log1p(len(raw)), "words": np.log1p(len(words)), "upper": len(re.findall(rb"[A-Z]", raw)) / size, "lines": raw.count(b"\n") / size,
                "digits": len(re.findall(rb"[0-9]", raw)) / size, "word_length": sum(map(len, words)) / n, "capitalised": sum(w[:1].isupper() for w in words) / n,
                "distinct_words": len(set(low)) / n, "top_word": max([low.count(w) for w in set(low)] or [0]) / n,
                "distinct_pairs": len(set(zip(low, low[1:]))) / n, "repeated_neighbours": sum(a == b for a, b in zip(low, low[1:])) / n}
        assert {k: round(got[k], 9) for k in want} == {k: round(float(v), 9) for k, v in want.items()}


def test_trees_learn_a_rule_of_two_columns():
    rng = np.random.default_rng(0)
    rows = rng.random((3000, 5))
    wanted = ((rows[:, 1] > 0.6) ^ (rows[:, 3] > 0.4)).astype(float)
    model = fit_trees(rows[:2000], wanted[:2000])
    assert (((model.scores(rows[2000:]) > 0.5) == wanted[2000:]).mean()) > 0.97
    by_hand = []
    for row in rows[2000:2020]:  # one row and one tree at a time
        total = model.start
        for feature, limit, value in zip(model.feature, model.limit, model.value):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > limit[node] else 1)
            total += value[node - len(feature)]
        by_hand.append(1 / (1 + np.exp(-total)))
    assert np.allclose(by_hand, model.scores(rows[2000:2020]))


def test_held_out_texts_and_odd_rows(spark):
    rng = random.Random(4)
    words = lambda n: [f"w{rng.randint(0, 500)}" for _ in range(n)]
    rows = [(k, " | ".join(words(30)) if k % 4 == 0 else " ".join(rng.choices(words(3), k=50)) if k % 4 == 1 else " ".join(words(40)) + ".") for k in range(1200)]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows] + [(None, rows[0][1], 0.0), (5000, None, 0.0), (5001, "", 0.0), rows[3] + (0.0,)],
                                 "doc_id long, text string, score double")
    labels = spark.createDataFrame([(k, int(k % 4 > 1)) for k, _ in rows if k % 5] + [(None, 1), (5, None), (7, 9)], "doc_id long, quality int")
    got = {r.doc_id: r.score for r in score_quality(docs, fit_quality(docs, labels)).collect()}
    held_out = [k for k, _ in rows if k % 5 == 0]
    assert np.mean([(got[k] >= 0.5) == (k % 4 > 1) for k in held_out]) > 0.97
    assert got[None] < 0.5 and got[5000] == got[5001] and all(0 <= s <= 1 for s in got.values())
    assert {r.score for r in score_quality(docs, fit_quality(docs, labels.limit(0))).collect()} == {0.5}
    assert score_quality(docs.limit(0), fit_trees(np.zeros((0, len(STATISTICS))), np.zeros(0), trees=0)).count() == 0
