"""Density clusters on points made up for the test, against their definition."""

import numpy as np
import pytest

from clientele.operators import dbscan as density_grid

from . import brute


@pytest.mark.parametrize("comparisons", [64, 0])
def test_close_but_separate_clusters(spark, monkeypatch, comparisons):
    """Crowds whose nearest points lie just within or just beyond the radius; without a budget of
    point comparisons only ever smaller boxes decide."""
    rng = np.random.default_rng(3)
    corner = lambda x, y: np.vstack([rng.uniform(0, 0.5, (60, 2)) * (np.sign(x), np.sign(y)) * -1 + (x, y), [(x, y)] * 2])
    x = np.vstack([corner(1.0, 1.0), corner(-1.0, 1.0) + (3.0 + 0.95, 0), corner(1.0, -1.0) + (0, 3.0 + 0.05), corner(-1.0, -1.0) + (4.2, 4.2)])
    ids = [f"{i:04d}" for i in range(len(x))]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in zip(ids, x)], "id string, vec array<double>")
    if not comparisons:
        monkeypatch.setattr(density_grid, "_LEAST_COMPARISONS", 0)
        monkeypatch.setattr(density_grid, "_FEW_LINKS", 0)
    monkeypatch.setattr(density_grid, "COMPARISONS", comparisons)
    got = {r["id"]: (r["cluster"], r["is_core"]) for r in density_grid.dbscan(df, 1.0, 5).collect()}
    labels, core = brute.dbscan(ids, x, 1.0, 5)
    assert [got[i] for i in ids] == [(int(a), bool(b)) for a, b in zip(labels, core)] and len(set(labels)) > 1


def test_one_count_of_neighbours_serves_several_sample_counts(spark):
    rng = np.random.default_rng(5)
    x = np.vstack([rng.normal(c, 0.4, (n, 3)) for c, n in ((0, 100), (2, 70), (4, 15))])
    ids = [f"{i:04d}" for i in range(len(x))]
    near = density_grid.count_neighbours(spark.createDataFrame([(i, v.tolist()) for i, v in zip(ids, x)], "id string, vec array<double>"), 0.7, 20)
    for min_samples in (5, 20):
        got = {r["id"]: (r["cluster"], r["is_core"]) for r in density_grid.density_clusters(near, min_samples).collect()}
        labels, core = brute.dbscan(ids, x, 0.7, min_samples)
        assert [got[i] for i in ids] == [(int(a), bool(b)) for a, b in zip(labels, core)]
    with pytest.raises(ValueError):
        density_grid.density_clusters(near, 21)


def test_no_points_give_no_clusters(spark):
    assert density_grid.dbscan(spark.createDataFrame([], "id string, vec array<double>"), 1.0, 5).count() == 0
