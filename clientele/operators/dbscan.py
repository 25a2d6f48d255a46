"""DBSCAN on Spark with a grid of cells (the grid method of Gan and Tao).

Neighbours of a point are the points at Euclidean distance <= eps, itself
included; identical points count separately. A core point has at least
``min_samples`` neighbours; core points linked by chains of core neighbours
form a cluster, numbered 0, 1, ... by their smallest core id; a non-core
point with a core neighbour joins the lowest-numbered such cluster; any
other point is noise (-1).

A plain neighbour join is quadratic, so the work is organised by cells of
side ``eps / sqrt(d)``: any two points of one cell are neighbours.

1. Points get integer cell coordinates; cells get a count and a bounding box.
2. Neighbouring cells are paired by an equi-join of each cell, shifted by
   every offset that can hold a point within eps, with the occupied cells;
   pairs whose bounding boxes are further apart than eps are dropped.
3. A cell with ``min_samples`` points is all core. A point of a sparser cell
   counts its own cell whole, adds whole neighbour cells whose box lies
   within eps of it, skips cells whose box is out of reach, and compares
   point by point only with the rest.
4. Two core cells are linked when some pair of their core points is within
   eps. All core points of one cell are mutual neighbours, so clusters are the
   connected components of this cell graph. Boxes that lie wholly within eps
   of each other link at once. Of the other pairs only those matter that would
   join two components. Their cells are halved in every dimension and the
   halves' boxes are compared in the same way, until few enough pairs of points
   are left to compare: at most ``COMPARISONS`` for each core point. So the work
   of this step grows in line with the points.

Steps 1 to 3 depend on the radius only, so ``count_neighbours`` serves several
values of ``min_samples``.

The grid is meant for a few dimensions (offsets grow as (2 ceil(sqrt d) + 1)^d);
more than six are rejected.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .relational import global_rank

MAX_DIMS = 6
#: Point comparisons for each core point that the link step may make at the end.
COMPARISONS = 64
_FEW_LINKS = 100_000  # links between cells that the driver joins by itself
_LEAST_COMPARISONS = 1_000_000  # not worth another pass


def _sum(cols: list[Column]) -> Column:
    out = cols[0]
    for c in cols[1:]:
        out = out + c
    return out


def _box_min_d2(xs, lo, hi) -> Column:
    """Squared distance from points (or boxes) to a box: 0 inside it."""
    return _sum([F.greatest(F.lit(0.0), l - x, x - h) ** 2 for x, l, h in zip(xs, lo, hi)])


def _box_min_d2_boxes(alo, ahi, blo, bhi) -> Column:
    return _sum([F.greatest(F.lit(0.0), bl - ah, al - bh) ** 2 for al, ah, bl, bh in zip(alo, ahi, blo, bhi)])


def _box_max_d2(xs, lo, hi) -> Column:
    return _sum([F.greatest(F.abs(x - l), F.abs(x - h)) ** 2 for x, l, h in zip(xs, lo, hi)])


def _box_max_d2_boxes(alo, ahi, blo, bhi) -> Column:
    return _sum([F.greatest(F.abs(ah - bl), F.abs(bh - al)) ** 2 for al, ah, bl, bh in zip(alo, ahi, blo, bhi)])


def _cols(prefix: str, d: int) -> list[str]:
    return [f"{prefix}{i}" for i in range(d)]


def _cut(df: DataFrame) -> DataFrame:
    """Materialise an intermediate table in the checkpoint folder: later
    steps read it instead of recomputing its lineage, and the query plans
    stay small."""
    return cut_lineage(df)


def _joined(edges: list[tuple]) -> list[tuple]:
    """(node, smallest node of its component) by union-find."""
    parent: dict = {}

    def root(node):
        while parent.setdefault(node, node) != node:
            parent[node] = node = parent[parent[node]]
        return node

    for a, b in edges:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return [(node, root(node)) for node in list(parent)]


def connected_components(edges: DataFrame, few: int = 0) -> DataFrame:
    """(node, component) for every node of an undirected edge table (a, b);
    the component is its smallest node. Alternates large-star and small-star
    rounds until the edge table stops changing; each round is written out.
    At most ``few`` edges are joined on the driver instead, in one step."""
    e = (edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
         .filter(F.col("a") != F.col("b")).distinct())
    if few:
        e = _cut(e)
        some = e.limit(few + 1).collect()
        if len(some) <= few:
            kind = dict(e.dtypes)["a"]
            return e.sparkSession.createDataFrame(_joined(some), f"node {kind}, component {kind}")
    prev_sig = None
    while True:
        # large-star: every larger neighbour of u links to min(N(u) + u)
        both = e.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
            e.select(F.col("b").alias("u"), F.col("a").alias("v")))
        m = both.groupBy("u").agg(F.min("v").alias("m"))
        large = (both.join(m, "u").filter(F.col("v") > F.col("u"))
                 .select(F.col("v").alias("a"), F.least("m", "u").alias("b")))
        large = (large.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                 .filter(F.col("a") != F.col("b")).distinct())
        # small-star: u and its smaller neighbours link to their minimum
        both = large.select(F.col("b").alias("u"), F.col("a").alias("v"))  # v < u
        m = both.groupBy("u").agg(F.min("v").alias("m"))
        small = both.join(m, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
            m.select(F.col("u").alias("a"), F.col("m").alias("b")))
        e = _cut(small.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                 .filter(F.col("a") != F.col("b")).distinct())
        sig = e.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if sig == prev_sig:
            break
        prev_sig = sig
    nodes = e.select(F.col("a").alias("node")).unionByName(e.select(F.col("b").alias("node")))
    both = e.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        e.select(F.col("b").alias("u"), F.col("a").alias("v")))
    comp = both.groupBy("u").agg(F.min("v").alias("m"))
    return (nodes.distinct().join(comp, F.col("node") == F.col("u"), "left")
            .select("node", F.least(F.coalesce("m", "node"), "node").alias("component")))


@dataclass(frozen=True)
class Neighbours:
    """Points on the grid of one radius with their number of neighbours.

    ``points`` has id, coordinates x0.., cells c0.. and ``neighbours``, which is exact below ``enough``
    and at least ``enough`` otherwise. ``pairs`` names neighbouring cells (ac0.., bc0..).
    """

    eps: float
    enough: int
    dims: int
    points: DataFrame
    pairs: DataFrame


def _distance2(a: list[Column], b: list[Column]) -> Column:
    return _sum([(x - y) ** 2 for x, y in zip(a, b)])


def count_neighbours(points: DataFrame, eps: float, enough: int, id_col: str = "id", vec: str = "vec") -> Neighbours | None:
    """Count the neighbours of every point within ``eps``, up to ``enough``. None without points."""
    first = points.select(F.size(vec)).first()
    if first is None:
        return None
    d = int(first[0])
    if d > MAX_DIMS:
        raise ValueError(f"the grid method is meant for at most {MAX_DIMS} dimensions, got {d}")
    side = eps / math.sqrt(d)
    e2 = float(eps) * float(eps)
    X, Y, K = _cols("x", d), _cols("y", d), _cols("c", d)

    pts = points.select(F.col(id_col).cast("string").alias("id"),
                        *[F.col(vec)[i].cast("double").alias(X[i]) for i in range(d)])
    pts = _cut(pts.select("id", *X, *[F.floor(F.col(X[i]) / side).alias(K[i]) for i in range(d)]))

    lo, hi = _cols("lo", d), _cols("hi", d)
    cells = _cut(pts.groupBy(*K).agg(F.count(F.lit(1)).alias("n"),
                                     *[F.min(X[i]).alias(lo[i]) for i in range(d)],
                                     *[F.max(X[i]).alias(hi[i]) for i in range(d)]))

    # Neighbouring cell pairs (a -> b), a != b, boxes within eps. The offsets
    # are generated per dimension and filtered to those whose cells can hold
    # a point within eps.
    r = math.ceil(math.sqrt(d))
    shifted = cells.select(*K, *lo, *hi)
    for i in range(d):
        shifted = shifted.withColumn(f"o{i}", F.explode(F.sequence(F.lit(-r), F.lit(r))))
    gap = _sum([F.greatest(F.abs(F.col(f"o{i}")) - 1, F.lit(0)) ** 2 for i in range(d)])
    nonzero = _sum([F.abs(F.col(f"o{i}")) for i in range(d)]) > 0
    shifted = shifted.filter(nonzero & (gap <= d))
    shifted = shifted.select(*[F.col(k).alias(f"a{k}") for k in K],
                             *[F.col(x).alias(f"a{x}") for x in lo + hi],
                             *[(F.col(K[i]) + F.col(f"o{i}")).alias(f"b{K[i]}") for i in range(d)])
    bcells = cells.select(*[F.col(k).alias(f"b{k}") for k in K], F.col("n").alias("bn"),
                          *[F.col(x).alias(f"b{x}") for x in lo + hi])
    pairs = shifted.join(bcells, [f"b{k}" for k in K])
    pairs = pairs.filter(_box_min_d2_boxes([F.col(f"a{x}") for x in lo], [F.col(f"a{x}") for x in hi],
                                           [F.col(f"b{x}") for x in lo], [F.col(f"b{x}") for x in hi])
                         <= e2)
    pairs = _cut(pairs.select(*[f"a{k}" for k in K], *[f"b{k}" for k in K], "bn", *[f"b{x}" for x in lo + hi]))

    own = pts.join(cells.select(*K, F.col("n").alias("own_n")), K)
    sparse = own.filter(F.col("own_n") < enough)
    xs = [F.col(x) for x in X]
    blo, bhi = [F.col(f"b{x}") for x in lo], [F.col(f"b{x}") for x in hi]
    cand = (sparse.join(pairs, [F.col(K[i]) == F.col(f"a{K[i]}") for i in range(d)])
            .withColumn("mind", _box_min_d2(xs, blo, bhi)).withColumn("maxd", _box_max_d2(xs, blo, bhi)))
    whole = cand.filter(F.col("maxd") <= e2).select("id", F.col("bn").alias("more"))
    unsure = cand.filter((F.col("mind") <= e2) & (F.col("maxd") > e2)).select(
        "id", *X, *[F.col(f"b{k}").alias(k) for k in K])
    others = pts.select(*K, *[F.col(X[i]).alias(Y[i]) for i in range(d)])
    close = unsure.join(others, K).filter(_distance2(xs, [F.col(y) for y in Y]) <= e2).select("id", F.lit(1).cast("long").alias("more"))
    near = whole.unionByName(close).groupBy("id").agg(F.sum("more").alias("more"))
    counted = own.join(near, "id", "left").select("id", *X, *K, (F.col("own_n") + F.coalesce("more", F.lit(0))).alias("neighbours"))
    return Neighbours(float(eps), enough, d, _cut(counted), pairs)


def _boxes(points: DataFrame, keys: list[str], d: int) -> DataFrame:
    """Rows per key, and as arrays the corners of the box around them."""
    return points.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.array(*[F.min(f"x{i}") for i in range(d)]).alias("lo"),
                                     F.array(*[F.max(f"x{i}") for i in range(d)]).alias("hi"))


def _sided(df: DataFrame, side: str) -> DataFrame:
    return df.toDF(*[f"{side}_{c}" for c in df.columns])


def core_components(core: DataFrame, cells: DataFrame, pairs: DataFrame, eps: float, d: int) -> DataFrame:
    """(node, component) of the core cells: which of them belong to one cluster.

    ``core``: core points with their cell's ``node``; ``cells``: cells c0.. with their node.
    """
    e2 = eps * eps
    K = _cols("c", d)
    corners = lambda c: [F.col(c)[i] for i in range(d)]
    box = [corners(c) for c in ("a_lo", "a_hi", "b_lo", "b_hi")]

    def judged(df: DataFrame) -> DataFrame:
        """Pairs of boxes within reach; ``sure`` if all their points are."""
        return df.filter(_box_min_d2_boxes(*box) <= e2).withColumn("sure", _box_max_d2_boxes(*box) <= e2)

    undivided = F.array(*[F.lit(0).cast("long")] * d)
    top = _cut(cells.join(_boxes(core, ["node"], d), "node").withColumn("part", undivided))
    found = pairs.select(*[F.col(f"{s}{k}").alias(f"{s}_{k}") for s in "ab" for k in K])
    for side in ("a", "b"):
        found = found.join(_sided(top, side), [f"{side}_{k}" for k in K])
    found = _cut(judged(found.filter("a_node < b_node").drop(*[f"{s}_{k}" for s in "ab" for k in K])))
    link = [F.col("a_node").alias("a"), F.col("b_node").alias("b")]
    links = found.filter("sure").select(*link)
    limit = max(COMPARISONS * core.count(), _LEAST_COMPARISONS)
    cell_side = eps / math.sqrt(d)
    level = 0
    while True:
        joined = _cut(cells.select("node").join(connected_components(links, _FEW_LINKS), "node", "left")
                      .select("node", F.coalesce("component", "node").alias("component")))
        of = lambda side: joined.select(F.col("node").alias(f"{side}_node"), F.col("component").alias(f"{side}_of"))
        open_ = _cut(found.filter("not sure").drop("a_of", "b_of", "sure").join(of("a"), "a_node").join(of("b"), "b_node").filter("a_of <> b_of"))
        work = open_.agg(F.sum(F.col("a_n").cast("double") * F.col("b_n"))).first()[0]
        if not work:
            return joined
        level += 1
        # the part of a point, and of the part around it one level up
        place = lambda k: F.array(*[F.floor(F.col(f"x{i}") * 2.0**k / cell_side) for i in range(d)]) if k else undivided
        parts = core.withColumns({"part": place(level), "above": place(level - 1)})
        keys = lambda side: [f"{side}_node", f"{side}_above"]
        halves = open_.select("a_node", "b_node", F.col("a_part").alias("a_above"), F.col("b_part").alias("b_above"))
        if work <= limit:
            for side in ("a", "b"):
                halves = halves.join(_sided(parts.select("node", "above", F.array(*[f"x{i}" for i in range(d)]).alias("x")), side), keys(side))
            halves = halves.filter(_distance2(corners("a_x"), corners("b_x")) <= e2).select(*link).distinct()
            last = connected_components(links.unionByName(halves), _FEW_LINKS)
            return (cells.select("node").join(last, "node", "left").select("node", F.coalesce("component", "node").alias("component")))
        boxes = _boxes(parts, ["node", "above", "part"], d)
        for side in ("a", "b"):
            halves = halves.join(_sided(boxes, side), keys(side))
        found = _cut(judged(halves))
        links = _cut(links.unionByName(found.filter("sure").select(*link).distinct()))


def density_clusters(near: Neighbours, min_samples: int) -> DataFrame:
    """(id, cluster, is_core) of the counted points; noise is cluster -1."""
    if min_samples > near.enough:
        raise ValueError(f"neighbours were counted up to {near.enough} only")
    d, pairs, e2 = near.dims, near.pairs, near.eps * near.eps
    X, Y, K, lo, hi = (_cols(c, d) for c in ("x", "y", "c", "lo", "hi"))
    xs = [F.col(x) for x in X]
    flagged = near.points.withColumn("is_core", F.col("neighbours") >= min_samples)
    core = flagged.filter("is_core")
    core_cells = _cut(core.groupBy(*K).agg(F.min("id").alias("node"),
                                           *[F.min(X[i]).alias(lo[i]) for i in range(d)],
                                           *[F.max(X[i]).alias(hi[i]) for i in range(d)]))
    nodes = core_cells.select(*K, "node")
    comp_of = _cut(core_components(core.join(nodes, K), nodes, pairs, near.eps, d))
    numbered = global_rank(comp_of.select("component").distinct(), ["component"], "cluster")
    cell_cluster = _cut(core_cells.join(comp_of, "node").join(numbered, "component").select(*K, F.col("cluster").cast("int"), *lo, *hi))

    core_labels = core.select("id", *K).join(cell_cluster.select(*K, "cluster"), K).select(
        "id", "cluster", F.lit(True).alias("is_core"))

    # ---- border points: lowest cluster among the core cells they reach
    border = flagged.filter(~F.col("is_core")).select("id", *X, *K)
    own = border.join(cell_cluster.select(*K, "cluster"), K).select("id", "cluster")
    cblo, cbhi = [F.col(f"cb{x}") for x in lo], [F.col(f"cb{x}") for x in hi]
    nb_cc = cell_cluster.select(*[F.col(k).alias(f"b{k}") for k in K], F.col("cluster").alias("bcl"),
                                *[F.col(x).alias(f"cb{x}") for x in lo + hi])
    bc = (border.join(pairs.select(*[f"a{k}" for k in K], *[f"b{k}" for k in K]),
                      [F.col(K[i]) == F.col(f"a{K[i]}") for i in range(d)])
          .join(nb_cc, [f"b{k}" for k in K])
          .withColumn("mind", _box_min_d2(xs, cblo, cbhi))
          .withColumn("maxd", _box_max_d2(xs, cblo, cbhi))
          .filter(F.col("mind") <= e2))
    reach_whole = bc.filter(F.col("maxd") <= e2).select("id", F.col("bcl").alias("cluster"))
    core_others = core.select(*K, *[F.col(X[i]).alias(Y[i]) for i in range(d)])
    reach_probe = (bc.filter(F.col("maxd") > e2).select("id", "bcl", *X, *[F.col(f"b{k}").alias(k) for k in K])
                   .join(core_others, K)
                   .filter(_distance2(xs, [F.col(y) for y in Y]) <= e2)
                   .select("id", F.col("bcl").alias("cluster")))
    reached = (own.unionByName(reach_whole).unionByName(reach_probe)
               .groupBy("id").agg(F.min("cluster").alias("cluster")))
    border_labels = (border.select("id").join(reached, "id", "left")
                     .select("id", F.coalesce("cluster", F.lit(-1)).cast("int").alias("cluster"),
                             F.lit(False).alias("is_core")))
    return core_labels.unionByName(border_labels)


def dbscan(points: DataFrame, eps: float, min_samples: int, id_col: str = "id",
           vec: str = "vec") -> DataFrame:
    """Label every point: (id, cluster, is_core); noise is cluster -1. No points give no rows."""
    near = count_neighbours(points, eps, min_samples, id_col, vec)
    if near is None:
        return points.sparkSession.createDataFrame([], "id string, cluster int, is_core boolean").withColumnRenamed("id", id_col)
    return density_clusters(near, min_samples).withColumnRenamed("id", id_col)
