"""Bin packing against its definition, and sharding of rows made up for the test."""

import random
import zlib

from clientele.llm.sharding import best_fit_decreasing, pack_evenly, shard_documents


def plain_best_fit(sizes, capacity):
    free, out = [], [0] * len(sizes)
    for k in sorted(range(len(sizes)), key=lambda k: (-sizes[k], k)):
        fits = [f for f in free if f >= sizes[k]]
        if fits:
            at = free.index(min(fits))
        else:
            free.append(capacity)
            at = len(free) - 1
        free[at] -= sizes[k]
        out[k] = at
    return len(free), sorted(free)


def test_tree_finds_the_tightest_bin():
    rng = random.Random(3)
    for _ in range(40):
        capacity = rng.choice([7, 64, 1000])
        sizes = [rng.randint(1, capacity) for _ in range(80)]
        placed = best_fit_decreasing(sizes, capacity)
        loads = [sum(s for s, p in zip(sizes, placed) if p == b) for b in range(max(placed) + 1)]
        assert (len(loads), sorted(capacity - x for x in loads)) == plain_best_fit(sizes, capacity)


def test_even_packing():
    sizes = [random.Random(k).randint(1, 50) for k in range(900)]
    placed = pack_evenly(sizes, 8)
    loads = [sum(s for s, p in zip(sizes, placed) if p == b) for b in range(8)]
    assert max(loads) - min(loads) <= 60 and pack_evenly([], 8) == [] and pack_evenly([5], 8) == [0]


def test_rows_with_odd_values(spark):
    texts = [None, "", "é", "same"] + ["same"] * 50 + [f"text {k} " * (k % 17) for k in range(300)]
    rows = [(None if k % 90 == 7 else k // 2, t, k) for k, t in enumerate(texts)]
    got = shard_documents(spark.createDataFrame(rows, "doc_id long, text string, slot int"), n_shards=4).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.size, r.text_crc32) for r in got) == sorted(
        (i is None, i or 0, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, _ in rows)
    for shard in range(4):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots))) and slots
    assert len({r.shard for r in got if r.text_crc32 == zlib.crc32(b"same")}) == 1
    assert shard_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
