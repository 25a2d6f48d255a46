"""Ward agglomerative clustering in two stages.

Exact Ward needs all pairwise distances, which does not scale. Spark first
puts the rows into at most ``max_leaves`` leaves: equal points share a leaf,
and the leaves are the cells of that many seeded distinct points, refined by
``steps`` k-means steps. With no more distinct points than leaves, each is a
leaf of its own and the result is exact; ``within_ss`` tells how much
variation the leaves hide otherwise. The leaves are merged bottom-up with the
Ward criterion (Lance-Williams update on squared merge heights, so a leaf of
n rows at one point behaves exactly like those n rows); this step is bounded
by ``max_leaves``, not by the data. The merge tree is cut at the wanted number
of clusters and every row is labelled through its leaf.

Merge heights follow the usual convention: merging clusters a and b costs
sqrt(2 n_a n_b / (n_a + n_b)) * |c_a - c_b|.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage
from .kmeans import kmeans

MAX_LEAVES = 1000
REFINING_STEPS = 20


@dataclass
class WardTree:
    """leaves: (count, centroid) per leaf; merges: (left, right, height, size)
    with node ids 0..m-1 for leaves and m + step for merged nodes."""
    counts: np.ndarray
    centroids: np.ndarray
    merges: list[tuple[int, int, float, int]]

    def cut(self, k: int) -> np.ndarray:
        """Cluster of every leaf when the tree is cut into k clusters,
        numbered by decreasing size (ties by smallest leaf)."""
        m = len(self.counts)
        parent = list(range(m + len(self.merges)))

        def find(x):
            while parent[x] != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x
        for step, (a, b, _, _) in enumerate(self.merges[: max(0, m - k)]):
            node = m + step
            parent[find(a)] = node
            parent[find(b)] = node
        roots = np.array([find(i) for i in range(m)])
        uniq = list(dict.fromkeys(roots))
        sizes = {r: (-self.counts[roots == r].sum(), int(np.flatnonzero(roots == r)[0])) for r in uniq}
        order = sorted(uniq, key=lambda r: sizes[r])
        number = {r: i for i, r in enumerate(order)}
        return np.array([number[r] for r in roots])


def ward_merge(counts: np.ndarray, centroids: np.ndarray) -> WardTree:
    """Bottom-up Ward merging of weighted summaries (Lance-Williams)."""
    m = len(counts)
    n = counts.astype(float).copy()
    diff = centroids[:, None, :] - centroids[None, :, :]
    d2 = (diff ** 2).sum(-1)
    w = 2 * n[:, None] * n[None, :] / (n[:, None] + n[None, :])
    dist = w * d2  # squared merge heights
    np.fill_diagonal(dist, np.inf)
    active = np.ones(m, dtype=bool)
    node_id = np.arange(m)
    merges = []
    for step in range(m - 1):
        flat = np.argmin(dist)
        i, j = divmod(int(flat), m)
        if i > j:
            i, j = j, i
        h2 = dist[i, j]
        ni, nj = n[i], n[j]
        nk = n
        new = ((nk + ni) * dist[i] + (nk + nj) * dist[j] - nk * h2) / (nk + ni + nj)
        merges.append((int(node_id[i]), int(node_id[j]), float(np.sqrt(max(h2, 0.0))), int(ni + nj)))
        dist[i, :] = new
        dist[:, i] = new
        dist[i, i] = np.inf
        dist[j, :] = np.inf
        dist[:, j] = np.inf
        active[j] = False
        n[i] = ni + nj
        node_id[i] = m + step
    return WardTree(counts, centroids, merges)


def to_leaves(points: DataFrame, vec: str = "vec", id_col: str = "id", max_leaves: int = MAX_LEAVES,
              steps: int = REFINING_STEPS, seed: int = 0) -> DataFrame:
    """(id, vec, leaf) for every point."""
    fit = kmeans(points.select(id_col, vec), max_leaves, seed=seed, init="hash", steps=steps, vec=vec, id_col=id_col)
    return fit.labels.select(id_col, vec, F.col("cluster").alias("leaf"))


def leaf_summary(leaves: DataFrame, dims: int, vec: str = "vec") -> DataFrame:
    """(leaf, n, centroid): one row per leaf that holds rows."""
    return leaves.groupBy("leaf").agg(F.count(F.lit(1)).alias("n"),
                                      F.array(*[F.avg(F.col(vec)[i]) for i in range(dims)]).alias("centroid"))


def merge_leaves(summary: DataFrame) -> tuple[list[int], WardTree]:
    """The leaf numbers in tree order, and the merge tree over them."""
    rows = summary.orderBy("leaf").collect()  # at most max_leaves rows
    tree = ward_merge(np.array([r["n"] for r in rows]), np.array([r["centroid"] for r in rows], dtype=float))
    return [r["leaf"] for r in rows], tree


def leaf_clusters(spark: SparkSession, numbers: list[int], tree: WardTree, k: int) -> DataFrame:
    """(leaf, cluster) for the tree cut into k clusters."""
    return spark.createDataFrame([(leaf, int(c)) for leaf, c in zip(numbers, tree.cut(k))], "leaf int, cluster int")


def ward(points: DataFrame, k: int, vec: str = "vec", id_col: str = "id",
         max_leaves: int = MAX_LEAVES) -> tuple[DataFrame, WardTree]:
    """Label every point with one of k Ward clusters; returns the labels and the merge tree."""
    leaves = cut_lineage(to_leaves(points, vec, id_col, max_leaves))
    numbers, tree = merge_leaves(leaf_summary(leaves, len(leaves.first()[vec]), vec))
    clusters = leaf_clusters(points.sparkSession, numbers, tree, k)
    return leaves.join(F.broadcast(clusters), "leaf").select(id_col, "cluster"), tree


def within_ss(points: DataFrame, by: list[str], dims: int, vec: str = "vec") -> float:
    """Sum over all points of the squared distance to the mean of their group."""
    stats = points.groupBy(*by).agg(F.count(F.lit(1)).alias("n"),
                                    *[F.var_pop(F.col(vec)[i]).alias(f"v{i}") for i in range(dims)])
    total = sum((F.col(f"v{i}") for i in range(1, dims)), F.col("v0"))
    return stats.agg(F.sum(total * F.col("n"))).first()[0] or 0.0


def linkage_table(spark: SparkSession, tree: WardTree, top: int | None = None) -> DataFrame:
    """The merge table: step, left, right, height, size and depth (1 = the
    final merge); only the last ``top`` merges when given."""
    total = len(tree.merges)
    rows = [(s, a, b, h, n, total - s) for s, (a, b, h, n) in enumerate(tree.merges)]
    if top is not None:
        rows = [r for r in rows if r[5] <= top]
    return spark.createDataFrame(rows, "step int, left int, right int, height double, size bigint, depth int")
