"""Contamination search on texts made up for the test."""

import random

import numpy as np

from clientele.llm.decontamination import MIN_MATCHES, MIN_SHARE, align, drop_contaminated, find_contamination


def plain_align(a, b):
    grid = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            grid[i + 1][j + 1] = max(0, grid[i][j] + (1 if x == y else -1), grid[i][j + 1] - 1, grid[i + 1][j] - 1)
    return max(map(max, grid))


def test_alignment_equals_the_full_table():
    rng = random.Random(4)
    for _ in range(60):
        a, b = ([rng.randint(0, 4) for _ in range(rng.randint(1, 25))] for _ in range(2))
        assert align(np.array(a, np.uint64), np.array(b, np.uint64))[0] == plain_align(a, b)


def test_copies_are_found_and_clean_texts_stay(spark):
    rng = random.Random(5)
    words = lambda n: [f"w{rng.randint(0, 3000)}" for _ in range(n)]
    items = [words(30) for _ in range(6)] + [["too", "short"]]
    edited = list(items[1])
    for k in (6, 13, 20, 27):
        edited[k] = "changed"
    texts = {1: words(300) + items[0] + words(300), 2: words(40) + edited + words(5), 3: words(500), 4: items[2][:8] + words(90),
             5: items[3] + words(4000) + items[3], 6: ["too", "short"], 7: [], 8: [w.upper() + "," for w in items[4]]}
    rows = [(k, " ".join(t), -1) for k, t in texts.items()] + [(9, None, -1), (None, " ".join(items[5]), -1), (1, " ".join(texts[1]), -1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id long")
    benchmark = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)] + [(99, None)], "item_id long, text string")
    got = sorted(((r.doc_id or 0, r.item_id) for r in find_contamination(docs, benchmark).collect()))
    assert got == [(0, 5), (1, 0), (1, 0), (2, 1), (5, 3), (8, 4)]
    assert sorted(r.doc_id for r in drop_contaminated(docs, benchmark).collect()) == [3, 4, 6, 7, 9]
    assert find_contamination(docs.limit(0), benchmark).count() == 0
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(rows)


def test_copies_in_text_without_spaces(spark):
    rng = random.Random(7)
    text = lambda n: "".join(chr(rng.randint(0x4E00, 0x6000)) for _ in range(n))
    items = [text(40), text(60)]
    edited = items[1][:20] + text(2) + items[1][22:45] + items[1][47:]
    docs = spark.createDataFrame([(1, text(300) + items[0] + text(50)), (2, text(500)), (3, text(9) + edited)], "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in find_contamination(docs, benchmark).collect()) == [(1, 0), (3, 1)]


def test_seeds_find_what_full_alignment_finds(spark):
    rng = random.Random(8)
    words = lambda n: [f"w{int(rng.paretovariate(0.4)) % 4000}" for _ in range(n)]  # a few words are very frequent
    items = [words(rng.randint(15, 60)) for _ in range(20)]
    texts = []
    for k in range(200):
        copy = [w if rng.random() > k % 8 * 0.05 else rng.choice(["", "new", f"{w} more"]) for w in items[k % 20]]
        texts.append(" ".join(words(60) + copy + words(60)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_contamination(docs, spark.createDataFrame([(k, " ".join(i)) for k, i in enumerate(items)], "item_id long, text string")).collect()}
    number = {w: k for k, w in enumerate({w for t in [*texts, *map(" ".join, items)] for w in t.split()})}
    coded = lambda ws: np.array([number[w] for w in ws], np.uint64)
    full = {(d, k) for d, t in enumerate(texts) for k, i in enumerate(items)
            if align(coded(i), coded(t.split()))[0] >= min(len(i), max(MIN_MATCHES, MIN_SHARE * len(i)))}
    assert found <= full and len(found) >= 0.9 * len(full) > 100
