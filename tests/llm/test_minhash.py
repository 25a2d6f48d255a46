"""Near-duplicate groups against a comparison of all pairs, on texts made up for the test."""

import random
import re

from clientele.llm import minhash
from clientele.llm.minhash import drop_near_duplicates, near_duplicates


def brute_force(rows, percent):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                root[find(a)] = find(b)
    low = {}
    for k, (doc_id, _) in enumerate(rows):
        low[find(k)] = min(low.get(find(k), doc_id), doc_id)
    return sorted((rows[k][0], len(sets[k]), low[find(k)]) for k in range(len(rows)))


def test_groups_equal_all_pairs(spark):
    rng = random.Random(6)
    word = lambda: f"w{rng.randint(0, 5000)}"
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "One two"), (4, "one  TWO"), (5, "é É")]
    passage = [word() for _ in range(60)]
    for k in range(25):
        text = [word() for _ in range(rng.choice([30, 120, 400]))]
        for _ in range(rng.choice([1, 2, 12])):
            for _ in range(rng.choice([0, 1, 2, 4])):
                text[rng.randrange(len(text))] = word()
            rows.append((len(rows), " ".join(text + passage * (k % 3 == 0))))
    rows.append(rows[-1])
    got = near_duplicates(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, node int"), percent=85).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == brute_force(rows, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_rows_to_keep(spark):
    rows = [(2, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f"), (None, "x"), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(((r.doc_id or 0, r.text) for r in drop_near_duplicates(docs).collect()), key=str) == [(0, "x"), (1, "a b c d e f"), (7, None)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_repeated_ids_with_different_texts(spark):
    rows = [(0, "a b c d e f"), (1, "a b c d e f"), (1, "one of its kind"), (5, "first text"), (5, "second text"), (5, "Second  text"), (6, "second text"), (7, None), (7, "")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, (r.text or "").lower().split()) for r in kept) == [
        (0, list("abcdef")), (1, ["one", "of", "its", "kind"]), (5, ["first", "text"]), (5, ["second", "text"]), (7, [])]


def test_heavily_edited_copies_in_small_blocks(spark, monkeypatch):
    """One base text in many versions, most of them near the threshold, spread over several blocks."""
    monkeypatch.setattr(minhash, "BLOCK_ROWS", 8)
    rng = random.Random(11)
    base = [f"w{k}" for k in range(300)]
    rows = []
    for k in range(60):
        text = list(base)
        for _ in range(rng.choice([1, 3, 5, 7, 10])):
            text[rng.randrange(len(text))] = f"x{rng.random()}"
        rows.append((k, " ".join(text)))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), percent=90).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == brute_force(rows, 90)
