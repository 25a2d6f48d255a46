"""Euclidean k-means as a distributed Lloyd loop, for one or many models at once.

Points carry a ``group`` key; every group has its own k centres, so a single
pass over the points updates all models (the backtest over cutoffs fits all
its models together this way). Models of several sizes over the same points
share one group (``kmeans_each``). The points are packed
once into blocks of a group's coordinates, which stay in memory. Per pass:

* each partition assigns its blocks to the nearest centre of their group
  (ties to the lower index) and reduces them at once to a count and a
  coordinate sum per (group, cluster) in NumPy;
* it also picks the few points that lie closest to a border between two clusters.
  While no centre has moved further than half the distance gap of all other points,
  only the picked ones can change their cluster, so the sums and these points
  give the next iterations exactly, without another pass. Late iterations move the
  centres little, so one pass stands for many of them.

The driver gets the sums and about ``BORDER_POINTS`` points in all, whatever the size of the table.

A model is done when none of its centres moves by more than ``tol``, and later passes leave
it out; the labels are then consistent with the final centres (each point is nearest its own
cluster's mean). A caller that only needs a rough partition names a fixed
number of steps instead. Several starts of a model share each pass over the points, and
the one with the lowest inertia is kept. An emptied cluster keeps its previous centre. The final
labelling is a plain Spark expression (``assign``), which also serves
streaming predictions.

Initial centres come from k-means++ seeding done as distributed passes
(``init="k-means++"``, the default: k passes, each one scan over all
groups), from MLlib's k-means|| (``init="kmeans||"``, one group), from the k
distinct points with the smallest seeded hash of their id (``init="hash"``,
one group), or are given. The random draws are seeded hashes of the point ids, so reruns
and repartitioning give the same model.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ship_package

# Centres travel with the tasks; their number must stay bounded.
MAX_CENTRES = 200_000


@dataclass
class Centres:
    """Fitted centres: {group: [[c0...], [c1...], ...]} (index = cluster)."""
    by_group: dict
    dims: int

    def single(self) -> list[list[float]]:
        return next(iter(self.by_group.values()), [])

    def arrays(self) -> dict:
        return {g: np.asarray(cs, dtype=float).reshape(-1, self.dims) for g, cs in self.by_group.items()}


def vector(cols: list[str]) -> Column:
    return F.array(*[F.col(c).cast("double") for c in cols])


def _num(x: float) -> str:
    return repr(float(x)) if np.isfinite(x) else "CAST('NaN' AS DOUBLE)"


def nearest_expr(vec: str, centres: list[list[float]]) -> str:
    """SQL for struct(d2, cluster) of the nearest of the given centres,
    written out per coordinate so it compiles into whole-stage code."""
    parts = []
    for j, c in enumerate(centres):
        d2 = " + ".join(f"({vec}[{i}] - ({_num(x)})) * ({vec}[{i}] - ({_num(x)}))" for i, x in enumerate(c))
        parts.append(f"named_struct('d2', {d2}, 'cluster', {j})")
    return f"array_min(array({', '.join(parts)}))"


# Above this many centre coordinates the labelling runs in the batch kernel
# instead of one generated expression.
EXPRESSION_LIMIT = 100


def _label_kernel(cents: dict, vec: str, group: str):
    def run(batches):
        for batch in batches:
            lab, d2 = np.zeros(batch.num_rows, dtype=np.int32), np.zeros(batch.num_rows)
            for g, at in _rows_by_group(batch.column(group)):
                lab[at], d2[at] = _nearest(_matrix(batch.column(vec))[at].T, cents[g])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lab), pa.array(d2)],
                                             names=[*batch.schema.names, "cluster", "d2"])
    return run


def assign(points: DataFrame, centres: Centres, vec: str = "vec", group: str = "group") -> DataFrame:
    """Adds ``cluster`` and ``d2`` (squared distance to the nearest centre of
    the point's group), both NULL if nothing was fitted."""
    if not any(len(cs) for cs in centres.by_group.values()):
        return points.withColumns({"cluster": F.lit(None).cast("int"), "d2": F.lit(None).cast("double")})
    size = sum(len(cs) for cs in centres.by_group.values()) * max(centres.dims, 1)
    if size > EXPRESSION_LIMIT:
        pts = points.withColumn(group, F.col(group).cast("string"))
        schema = T.StructType(pts.schema.fields + [T.StructField("cluster", T.IntegerType()),
                                                   T.StructField("d2", T.DoubleType())])
        ship_package(pts.sparkSession)
        return pts.mapInArrow(_label_kernel(centres.arrays(), vec, group), schema)
    if len(centres.by_group) == 1:
        best = F.expr(nearest_expr(vec, centres.single()))
    else:
        cases = " ".join(f"WHEN CAST({group} AS STRING) = '{g}' THEN {nearest_expr(vec, cs)}"
                         for g, cs in centres.by_group.items())
        best = F.expr(f"CASE {cases} END")
    return (points.withColumn("__best", best)
            .withColumn("cluster", F.col("__best.cluster").cast("int"))
            .withColumn("d2", F.col("__best.d2"))
            .drop("__best"))


def _matrix(lists: pa.Array) -> np.ndarray:
    """A column of equally long arrays as rows of a matrix."""
    flat = lists.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(lists), len(flat) // max(1, len(lists)))


def _rows_by_group(groups: pa.Array):
    """(group, positions of its rows) for each group of a batch."""
    coded = groups.dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    for code, name in enumerate(coded.dictionary.to_pylist()):
        yield name, np.flatnonzero(codes == code)


def _nearest(x: np.ndarray, centres: np.ndarray, second: np.ndarray | None = None):
    """Index of and squared distance to the nearest centre, for points given
    as one row per coordinate. One centre at a time, so memory stays small.
    ``second``, if given, is filled with the squared distance to the next nearest."""
    n = x.shape[1]
    lab, best = np.zeros(n, dtype=np.int32), np.full(n, np.inf)
    d2, part = np.empty(n), np.empty(n)
    if second is not None:
        second.fill(np.inf)
    for j, c in enumerate(centres):
        d2.fill(0.0)
        for xi, ci in zip(x, c):
            np.subtract(xi, ci, out=part)
            np.multiply(part, part, out=part)
            np.add(d2, part, out=d2)
        if second is not None:
            np.minimum(second, np.maximum(best, d2, out=part), out=second)
        np.putmask(lab, d2 < best, j)
        np.minimum(best, d2, out=best)
    return lab, best


# Points packed into one row of the block table.
BLOCK_ROWS = 16_384
_BLOCK = pa.schema([("g", pa.string()), ("n", pa.int32()), ("x", pa.binary()), ("h", pa.binary())])


def _pack_kernel(batches):
    held: dict = {}

    def block(name: str) -> pa.RecordBatch:
        x, h = (np.concatenate(parts).T for parts in zip(*held.pop(name)))
        return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(
            (name, x.shape[1], x.tobytes(), h.tobytes()), _BLOCK)], schema=_BLOCK)

    for batch in batches:
        x, h = _matrix(batch.column("x")), _matrix(batch.column("h"))
        for name, at in _rows_by_group(batch.column("g")):
            held.setdefault(name, []).append((x[at], h[at]))
            if sum(len(part) for part, _ in held[name]) >= BLOCK_ROWS:
                yield block(name)
    for name in list(held):
        yield block(name)


def pack(points: DataFrame, seeds: list[int], vec: str = "vec", id_col: str = "id", group: str = "group") -> DataFrame:
    """Blocks of a group's points: their number ``n``, coordinates ``x`` and, for every seed, the
    hashes ``h`` of their ids, each as the bytes of a matrix with one column per point."""
    ship_package(points.sparkSession)
    hashes = [F.xxhash64(F.lit(seed), F.col(id_col).cast("string")) for seed in seeds]
    rows = points.select(F.col(group).cast("string").alias("g"), F.col(vec).cast("array<double>").alias("x"),
                         F.array(*hashes).cast("array<bigint>").alias("h"))
    return rows.mapInArrow(_pack_kernel, "g string, n int, x binary, h binary")


def _unpack(batches, column: str = "x", dtype: type = float):
    for batch in batches:
        for name, n, data in zip(*(batch.column(c) for c in ("g", "n", column))):
            yield name.as_py(), np.frombuffer(data.as_buffer(), dtype).reshape(-1, n.as_py())


# Fitted centres while a fit runs: {(group, start): matrix with one row per centre}
Models = dict[tuple[str, int], np.ndarray]


def _starts_by_group(models: Models) -> dict[str, dict[int, np.ndarray]]:
    out: dict = {}
    for (g, start), centres in models.items():
        out.setdefault(g, {})[start] = centres
    return out


def _of_groups(blocks: DataFrame, models: Models, *columns: str) -> DataFrame:
    return blocks.filter(F.col("g").isin(sorted({g for g, _ in models}))).select("g", "n", *columns)


# Points that a pass returns one by one, over all models and partitions.
BORDER_POINTS = 500_000


def _sums(lab: np.ndarray, x: np.ndarray, k: int) -> np.ndarray:
    """Per cluster (columns) the number of points and the sum of each of their rows."""
    return np.stack([np.bincount(lab, w, k) for w in (None, *x)])


def _sums_kernel(models: Models, limits: dict[tuple[str, int], int]):
    """Per model the sums of a partition's clusters, its points closest to a border (at most a quarter
    of them), and how far the centres can move before any other point changes its cluster."""
    by_group = _starts_by_group(models)

    def run(batches):
        sums: dict = {}
        border: dict = {}
        free = dict.fromkeys(models, np.inf)
        for g, x in _unpack(batches):
            gap = np.empty(x.shape[1])
            for start, centres in by_group[g].items():
                m = g, start
                lab, d2 = _nearest(x, centres, gap if limits[m] else None)
                sums[m] = sums.get(m, 0.0) + _sums(lab, (d2, *x), len(centres))
                if not limits[m]:
                    continue
                room = (np.sqrt(gap) - np.sqrt(d2)) / 2
                close = np.flatnonzero(room < free[m])
                held = np.vstack([room[close], lab[close], x[:, close]])
                held = np.hstack([border[m], held]) if m in border else held
                limit = min(limits[m], int(sums[m][0].sum()) // 4)
                if held.shape[1] > limit:
                    order = np.argpartition(held[0], limit)
                    free[m], held = held[0, order[limit]], held[:, order[:limit]]
                border[m] = held
        if sums:
            yield pa.RecordBatch.from_arrays(
                [pa.array([g for g, _ in sums]), pa.array([s for _, s in sums], pa.int32()), pa.array([float(free[m]) for m in sums]),
                 pa.array([v.tobytes() for v in sums.values()]), pa.array([border[m][1:].tobytes() if m in border else b"" for m in sums])],
                names=["g", "start", "free", "sums", "border"])
    return run


def _means(centres: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """The mean of every cluster; an empty one keeps its centre."""
    return np.where(sums[0] > 0, sums[1:] / np.maximum(sums[0], 1), centres.T).T


def _advance(centres: np.ndarray, sums: np.ndarray, border: np.ndarray, free: float, tol: float) -> tuple[np.ndarray, int]:
    """Lloyd iterations from ``centres`` for as long as only ``border`` points (their clusters there in the first
    row) can change cluster; the new centres and the number of iterations."""
    k, x = len(centres), border[1:]
    others = sums - _sums(border[0].astype(np.int32), x, k)
    last, new, steps = centres, _means(centres, sums), 1
    # a little less than ``free``, as distances are rounded
    while np.abs(new - last).max() > tol and np.sqrt(((new - centres) ** 2).sum(1)).max() < 0.999 * free:
        last, new, steps = new, _means(new, others + _sums(_nearest(x, new)[0], x, k)), steps + 1
    return new, steps


def lloyd(blocks: DataFrame, init: Models, steps: int | None = None,
          tol: float = 1e-12) -> tuple[Models, dict[tuple[str, int], float], int]:
    """Runs Lloyd iterations from ``init`` until the centres are stable, or
    for at most ``steps`` iterations when given; returns the centres, the inertia of every model
    in its last pass and the number of iterations. ``blocks`` (of ``pack``) should be persisted by the caller."""
    models, moving, cost = dict(init), dict(init), {}
    n_centres = sum(map(len, models.values()))
    if n_centres > MAX_CENTRES:
        raise ValueError(f"{n_centres} centres exceed the bound {MAX_CENTRES}")
    done = dict.fromkeys(models, 0)
    # The first pass moves the centres far and tells how many partitions share the border points.
    limits = dict.fromkeys(models, 0)
    passes = 0
    while moving and (steps is None or passes < steps):
        passes += 1
        rows = _of_groups(blocks, moving, "x").mapInArrow(
            _sums_kernel(moving, limits), "g string, start int, free double, sums binary, border binary").collect()
        parts: dict = {}
        for r in rows:
            parts.setdefault((r["g"], r["start"]), []).append(r)
        new = {}
        for m, found in parts.items():
            k, dims = moving[m].shape
            sums = sum(np.frombuffer(r["sums"]).reshape(-1, k) for r in found)
            cost[m] = float(sums[1].sum())
            border = np.hstack([np.frombuffer(r["border"]).reshape(dims + 1, -1) for r in found])
            free = min(r["free"] for r in found) if limits[m] else 0.0
            new[m], n = _advance(moving[m], np.delete(sums, 1, 0), border, free, tol)
            done[m] += n
        models.update(new)
        moving = {m: c for m, c in new.items() if c.size and np.abs(c - moving[m]).max() > tol}
        if steps is None:
            limits = {m: max(1, BORDER_POINTS // (len(moving) * len(parts[m]))) for m in moving}
    return models, cost, max(done.values(), default=0)


def hash_init(points: DataFrame, k: int, seed: int = 0, vec: str = "vec", id_col: str = "id") -> Centres:
    """The k distinct points (all, if fewer) with the smallest seeded hash of the id."""
    h = F.xxhash64(F.lit(seed), F.col(id_col))
    chosen = points.groupBy(vec).agg(F.min(h).alias("__h")).orderBy("__h", vec).limit(k).collect()
    dims = len(chosen[0][vec]) if chosen else 0
    return Centres({"0": [list(r[vec]) for r in chosen]}, dims)


def _pick_kernel(models: Models):
    """Each partition's best candidate for the next centre of every model."""
    by_group = _starts_by_group(models)

    def run(batches):
        best: dict = {}
        for batch in batches:
            for (g, x), (_, h) in zip(_unpack([batch]), _unpack([batch], "h", np.int64)):
                for start, centres in by_group[g].items():
                    if len(centres):
                        _, d2 = _nearest(x, centres)
                        log_u = np.log(((h[start] & (1 << 30) - 1) + 1.0) / ((1 << 30) + 1))
                        key = np.divide(log_u, d2, out=np.full(len(d2), -np.inf), where=d2 > 0)
                    else:
                        key = -h[start].astype(float)
                    top = key.max()
                    if top > -np.inf:
                        # equal keys: the first point in order of the coordinates
                        found = (-top, *min(map(tuple, x[:, key == top].T.tolist())))
                        best[g, start] = min(best.get((g, start), found), found)
        if best:
            yield pa.RecordBatch.from_arrays(
                [pa.array([g for g, _ in best]), pa.array([s for _, s in best], pa.int32()), pa.array([list(f) for f in best.values()])],
                names=["g", "start", "found"])
    return run


def kmeanspp_init(blocks: DataFrame, ks: dict[str, int], starts: int = 1) -> Models:
    """k-means++ seeding for every group and start at once.

    The first centre is the point with the smallest seeded hash; each next
    one is drawn with probability proportional to the squared distance to
    the nearest chosen centre, using the exponential-key form of weighted
    sampling (the point with the largest ``log(u) / d2`` wins, ``u`` a seeded
    hash of the id). Each step is one scan; partitions report their best
    candidate per model (partitions x models rows).
    """
    models = {(g, s): np.zeros((0, 0)) for g in ks for s in range(starts)}
    for step in range(max(ks.values(), default=0)):
        active = {m: c for m, c in models.items() if ks[m[0]] > step}
        picks = _of_groups(blocks, active, "x", "h").mapInArrow(_pick_kernel(active), "g string, start int, found array<double>")
        best: dict = {}
        for r in picks.collect():
            m = r["g"], r["start"]
            best[m] = min(best.get(m, r["found"]), r["found"])
        for m, found in best.items():
            models[m] = np.array([*models[m].tolist(), found[1:]])
    return models


def mllib_init(points: DataFrame, k: int, seed: int = 0, vec: str = "vec", max_iter: int = 20) -> Centres:
    """Centres from MLlib's k-means|| fit, for a single model."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    data = points.select(array_to_vector(F.col(vec)).alias("features"))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, initMode="k-means||").fit(data)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    return Centres({"0": centres}, len(centres[0]))


@dataclass
class KMeansResult:
    """``runner_up`` holds the centres of each group's second best start
    (those of the best one if there was a single start)."""
    centres: Centres
    iterations: int
    labels: DataFrame  # input columns + cluster + d2
    runner_up: Centres


def kmeans(points: DataFrame, k: int | dict, seed: int = 0, init: str | Centres = "k-means++",
           steps: int | None = None, vec: str = "vec", id_col: str = "id",
           group: str | None = None, starts: int = 1) -> KMeansResult:
    """Fit k-means on ``points`` (an id, a vector column and optionally a
    group column) and label every point. ``starts`` > 1 fits each group from
    that many k-means++ seedings and keeps the one with the lowest inertia."""
    pts = points if group else points.withColumn("group", F.lit("0"))
    gcol = group or "group"
    seeded = init == "k-means++" or starts > 1
    blocks = pack(pts, [seed + s for s in range(starts)] if seeded else [], vec, id_col, gcol).persist(StorageLevel.MEMORY_AND_DISK)
    if seeded:
        groups = [r["g"] for r in blocks.select("g").distinct().collect()]
        first = kmeanspp_init(blocks, {g: k[g] if isinstance(k, dict) else k for g in groups}, starts)
    else:
        given = init if isinstance(init, Centres) else mllib_init(pts, k, seed, vec) if init == "kmeans||" else hash_init(pts, k, seed, vec, id_col)
        first = {(g, 0): c for g, c in given.arrays().items()}
    fitted, cost, iters = lloyd(blocks, first, steps)
    blocks.unpersist()
    # Starts that end in the same clusters differ by rounding only: the first of them counts.
    ranked: dict[str, list[np.ndarray]] = {}
    for g, start in sorted(fitted, key=lambda m: (float(f"{cost.get(m, 0.0):.11e}"), m[1])):
        ranked.setdefault(g, []).append(fitted[g, start])
    dims = max((c.shape[1] for c in fitted.values()), default=0)
    centres, second = (Centres({g: of[min(place, len(of) - 1)].tolist() for g, of in ranked.items()}, dims) for place in (0, 1))
    labels = assign(pts, centres, vec, gcol)
    if group is None:
        labels = labels.drop("group")
    return KMeansResult(centres, iters, labels, second)


def kmeans_each(points: DataFrame, ks: list[int], seed: int = 0, vec: str = "vec", id_col: str = "id") -> dict[int, np.ndarray]:
    """Centres of one model for every number of clusters in ``ks``, all fitted to the same points, which
    are packed once. The k-means++ centres of a smaller model are the first ones of the largest."""
    blocks = pack(points.withColumn("group", F.lit("0")), [seed], vec, id_col).persist(StorageLevel.MEMORY_AND_DISK)
    seeds = kmeanspp_init(blocks, {"0": max(ks)})["0", 0]
    fitted, _, _ = lloyd(blocks, {("0", k): seeds[:k] for k in ks})
    blocks.unpersist()
    return {k: fitted["0", k] for k in ks}


def _label_each_kernel(models: dict[str, np.ndarray], vec: str):
    def run(batches):
        for batch in batches:
            x = _matrix(batch.column(vec)).T
            found = [pa.array(a) for centres in models.values() for a in _nearest(x, centres)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], names=[
                *batch.schema.names, *(c for name in models for c in (name, f"{name}_d2"))])
    return run


def assign_each(points: DataFrame, models: dict[str, np.ndarray], vec: str = "vec") -> DataFrame:
    """Adds for every model a column of its name with the nearest centre, and ``<name>_d2`` with the squared distance to it."""
    added = [f for name in models for f in (T.StructField(name, T.IntegerType()), T.StructField(f"{name}_d2", T.DoubleType()))]
    ship_package(points.sparkSession)
    return points.mapInArrow(_label_each_kernel(models, vec), T.StructType(points.schema.fields + added))


def centres_table(spark: SparkSession, centres: Centres, names: list[str]) -> DataFrame:
    """Centres as rows (group, cluster, one column per feature)."""
    rows = [(g, i, *map(float, c)) for g, cs in centres.by_group.items() for i, c in enumerate(cs)]
    schema = "group string, cluster int, " + ", ".join(f"{n} double" for n in names)
    return spark.createDataFrame(rows, schema)
