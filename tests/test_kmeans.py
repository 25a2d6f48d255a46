"""k-means over packed blocks of points: several models and starts in one loop."""

from __future__ import annotations

import numpy as np

from clientele.operators import kmeans as km


def test_groups_and_starts_share_one_copy_of_the_points(spark):
    rng = np.random.default_rng(5)
    sizes = {"a": 3, "b": 5}
    rows = [(g, f"{g}{i}", rng.normal(size=3).tolist()) for g in sizes for i in range(400)]
    points = spark.createDataFrame(rows, "group string, id string, vec array<double>").repartition(3)
    blocks = km.pack(points, [0, 1, 2, 3]).persist()
    assert {r["g"]: r["n"] for r in blocks.groupBy("g").agg({"n": "sum"}).toDF("g", "n").collect()} == {"a": 400, "b": 400}

    first = km.kmeanspp_init(blocks, sizes, starts=4)
    assert {m: len(np.unique(c, axis=0)) for m, c in first.items()} == {(g, s): k for g, k in sizes.items() for s in range(4)}
    fitted, cost, _ = km.lloyd(blocks, first)
    for (g, start), centres in fitted.items():
        x = np.array([v for group, _, v in rows if group == g])
        expected = first[g, start]
        while True:
            label = ((x[:, None] - expected) ** 2).sum(-1).argmin(1)
            moved = np.array([x[label == j].mean(0) for j in range(len(expected))])
            if np.abs(moved - expected).max() <= 1e-12:
                break
            expected = moved
        assert np.allclose(centres, expected, atol=1e-9)
        assert np.isclose(cost[g, start], ((x - expected[label]) ** 2).sum())

    best = km.kmeans(points, sizes, group="group", starts=4).labels.groupBy("group").sum("d2").collect()
    for g, total in best:
        assert np.isclose(total, min(cost[g, s] for s in range(4)))


def test_a_pass_stands_for_many_late_iterations(spark, monkeypatch):
    x = np.random.default_rng(7).uniform(size=(20_000, 2))
    points = spark.createDataFrame([("a", str(i), v) for i, v in enumerate(x.tolist())], "group string, id string, vec array<double>")
    blocks = km.pack(points.repartition(4), [0]).persist()
    first = km.kmeanspp_init(blocks, {"a": 5})
    passes, of_groups = [], km._of_groups
    monkeypatch.setattr(km, "_of_groups", lambda *args: passes.append(1) or of_groups(*args))
    fitted, _, iterations = km.lloyd(blocks, first)

    expected, plain = first["a", 0], 0
    while True:
        label = ((x[:, None] - expected) ** 2).sum(-1).argmin(1)
        moved = np.array([x[label == j].mean(0) for j in range(5)])
        plain += 1
        if np.abs(moved - expected).max() <= 1e-12:
            break
        expected = moved
    assert np.allclose(fitted["a", 0], expected, atol=1e-12)
    assert plain <= iterations <= plain + 1
    assert len(passes) < plain / 2


def test_models_of_several_sizes_share_one_copy_of_the_points(spark, monkeypatch):
    x = np.random.default_rng(9).normal(size=(600, 2))
    points = spark.createDataFrame([(str(i), v) for i, v in enumerate(x.tolist())], "id string, vec array<double>").repartition(3)
    packed, pack = [], km.pack
    monkeypatch.setattr(km, "pack", lambda *args: packed.append(pack(*args)) or packed[-1])
    models = km.kmeans_each(points, [2, 4, 7])
    assert [blocks.agg({"n": "sum"}).first()[0] for blocks in packed] == [600]

    found = km.assign_each(points, {f"k{k}": c for k, c in models.items()}).orderBy("id").toPandas()
    for k, centres in models.items():
        alone = km.kmeans(points, k)
        assert np.allclose(centres, alone.centres.single(), atol=1e-9)
        labels = alone.labels.orderBy("id").toPandas()
        assert (found[f"k{k}"] == labels["cluster"]).all()
        assert np.allclose(found[f"k{k}_d2"], labels["d2"])
