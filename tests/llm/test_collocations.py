"""Phrases on texts made up for the test, against a count of every run of words."""

import random
import re
from collections import Counter

from clientele.llm.collocations import count_phrases, top_phrases


def brute_force(rows, top, min_count):
    words_in, counts = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            words_in[lang] += len(words)
            for n in range(1, 5):
                counts.update((lang, *words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    often = {p: a for p, a in counts.items() if len(p) > 2 and a >= min_count}
    for (lang, *p), a in often.items():
        inside = [f for (other, *q), f in often.items() if other == lang and len(q) > len(p)
                  and any(q[i:i + len(p)] == p for i in range(len(q)))]
        if any(100 * f >= 80 * a for f in inside):
            continue
        cuts = [(2_000_000 * a // (counts[lang, *p[:k]] + counts[lang, *p[k:]]), k) for k in range(1, len(p))]
        score, k = min(cuts)
        out.append((lang, " ".join(p), a, counts[lang, *p[:k]], counts[lang, *p[k:]], words_in[lang], score))
    ranked = []
    for lang in words_in:
        own = sorted((r for r in out if r[0] == lang), key=lambda r: (-r[6], -r[2], r[1].encode()))[:top]
        ranked += [(r[0], rank, *r[1:]) for rank, r in enumerate(own, 1)]
    return sorted(ranked)


def made_up_rows(n=400):
    rng = random.Random(5)
    vocabulary = [f"w{k}" for k in range(12)] + ["É", "été", "New", "York", "a\x00b", "nbsp x"]
    rows = []
    for k in range(n):
        words = rng.choices(vocabulary, k=rng.randint(0, 60))
        if k % 3 == 0:
            words += ["New", "York", "City", "Hall"] if k % 2 else ["new", "york"]
        text = "".join(w + rng.choice([" ", " ", " ", "\t ", ", ", "\n", "; "]) for w in words)
        rows.append((rng.choice(["en", "fr", None]), text))
    return rows + [("en", None), ("en", ""), ("de", " .,; "), ("en", "x y " * 40_000)] + rows[:30]


def test_equals_a_count_of_every_run(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1, "q") for r in rows], "lang string, text string, n int, phrase string").repartition(7)
    got = sorted(tuple(r) for r in top_phrases(docs, top=25, min_count=20).select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect())
    assert got == brute_force(rows, 25, 20)


def test_phrases_spread_over_all_shards_are_found(spark):
    docs = spark.createDataFrame([("en", f"left right u{k}") for k in range(30)], "lang string, text string").repartition(30)
    assert {tuple(r.words): r.n for r in count_phrases(docs).collect() if r.words} == {("left",): 30, ("right",): 30, ("left", "right"): 30}
    assert not top_phrases(docs.limit(29)).count()


def test_empty_table(spark):
    assert top_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0
