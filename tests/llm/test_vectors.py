"""Vector links against all cosines, on vectors made up for the test."""

import numpy as np
import pytest

from clientele.llm import vectors
from clientele.llm.vectors import near_vectors


@pytest.mark.parametrize("tile_rows", [1024, 16])
def test_links_equal_all_pairs(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(vectors, "TILE_ROWS", tile_rows)
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(12, 24))
    found = [(centres[k % 12] + rng.normal(scale=rng.choice([0.05, 0.12, 0.2]), size=24)).tolist() for k in range(240)]
    rows = [(k + 10, v, int(k % 3)) for k, v in enumerate(found)]
    rows += [(500, found[0], 0), (501, [7 * x for x in found[0]], 0), (502, found[0], None), (503, [0.0] * 24, 0), (504, None, 0), (505, [], 0),
             (506, [float("nan"), *found[0][1:]], 0), (507, [None, *found[0][1:]], 0), (508, [float("inf")] * 24, 0), (10, found[0], 0)]
    got = near_vectors(spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, label int, node int")).collect()
    valid = [k for k, (_, v, label) in enumerate(rows) if v and label is not None and None not in v and np.isfinite(v).all() and any(v)]
    root, links = list(range(len(rows))), [0] * len(rows)

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in valid:
        for b in valid:
            x, y = np.array(rows[a][1]), np.array(rows[b][1])
            if a != b and rows[a][2] == rows[b][2] and x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.98:
                links[a] += 1
                root[find(a)] = find(b)
    low = {}
    for k, r in enumerate(rows):
        low[find(k)] = min(r[0], low.get(find(k), r[0]))
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == sorted((r[0], links[k], low[find(k)]) for k, r in enumerate(rows))
    assert sum(links) > 100


def test_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
