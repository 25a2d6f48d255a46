"""Near-duplicate vectors by tiled comparison in the order of principal axes.

Vectors are scaled to length 1 and turned to the principal axes, which keeps
their products. Tiles of neighbouring vectors are compared if their bounding
boxes are close enough. Within a pair of tiles the leading axes are multiplied
first; the product of what remains is at most that of the remaining lengths, so
vectors that can't reach the threshold drop out early.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.dbscan import connected_components
from ..session import cut_lineage
from .workers import ready_workers

TILE_ROWS = 1024
AXES_AT_ONCE = 8
BOX_AXES = 8
_SLACK = 1e-9  # for rounding in bounds, not in the final comparison


def _units(column: pa.Array, width: int) -> np.ndarray:
    out = np.zeros((len(column), width))
    for k, v in enumerate(column):
        values = np.asarray(v.as_py(), float)
        values /= np.abs(values).max()  # so that squares neither overflow nor vanish
        out[k, :len(values)] = values / np.sqrt(values @ values)
    return out


def _moments(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            for at in range(0, batch.num_rows, TILE_ROWS):
                units = _units(batch.column(0).slice(at, TILE_ROWS), width)
                total += units.T @ units
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (i, j, total)], ["i", "j", "v"])
    return run


def linked(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` (unit vectors, leading axes first) whose product reaches the threshold."""
    def rest(x: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(np.cumsum((x * x)[:, ::-1], axis=1)[:, ::-1], 0))

    rest_a, rest_b = rest(a), rest(b)
    rows, cols = np.arange(len(a)), np.arange(len(b))
    product = np.zeros((len(a), len(b)))
    for at in range(0, a.shape[1], AXES_AT_ONCE):
        end = at + AXES_AT_ONCE
        product += a[rows, at:end] @ b[cols, at:end].T
        if end < a.shape[1]:
            able = product + np.outer(rest_a[rows, end], rest_b[cols, end]) >= threshold - _SLACK
            keep_a, keep_b = able.any(axis=1), able.any(axis=0)
            rows, cols, product = rows[keep_a], cols[keep_b], product[np.ix_(keep_a, keep_b)]
            if not len(rows):
                break
    i, j = np.nonzero(product >= threshold)
    return rows[i], cols[j]


def _meeting_groups(i: np.ndarray, j: np.ndarray, n: int) -> np.ndarray:
    """Smallest member of each node's group, for links i-j between ``n`` nodes."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _compare(threshold: float, width: int):
    def run(pair: pa.Table) -> pa.Table:
        row = pair.to_pylist()[0]
        same = row["left"] == row["right"]
        node_a, node_b = np.array(row["nodes_a"]), np.array(row["nodes_b"])
        i, j = linked(*(np.frombuffer(row[c]).reshape(-1, width) for c in ("units_a", "units_b")), threshold)
        if same:
            i, j = i[i != j], j[i != j]
        links_a = np.bincount(i, np.array(row["copies_b"], float)[j], len(node_a))
        links_b = np.bincount(j, np.array(row["copies_a"], float)[i], len(node_b)) * (not same)
        nodes = np.concatenate([node_a, node_b])
        groups = _meeting_groups(i, j + len(node_a) * (not same), len(nodes))
        links = np.concatenate([links_a, links_b]).astype(np.int64)
        hit = np.flatnonzero(links)
        return pa.table({"node": nodes[hit], "other": nodes[groups[hit]], "links": links[hit]})
    return run


def _tiles():
    names = ["tile", "label", "nodes", "copies", "units", "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:  # rows come in order, so a batch holds neighbours
            label = batch.column(0).to_numpy()
            cuts = [0, *(np.flatnonzero(label[1:] != label[:-1]) + 1).tolist(), len(label)]
            for start, end in ((a, min(a + TILE_ROWS, e)) for s, e in zip(cuts, cuts[1:]) for a in range(s, e, TILE_ROWS)):
                part = batch.slice(start, end - start)
                units = np.frombuffer(b"".join(part.column(3).to_pylist())).reshape(len(part), -1)
                box = units[:, :BOX_AXES]
                nodes = part.column(1).to_pylist()
                yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (min(nodes), int(label[start]), nodes, part.column(2).to_pylist(), units.tobytes(),
                                                                          box.min(axis=0), box.max(axis=0))], names)
    return run


def near_vectors(vectors: DataFrame, threshold: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label") -> DataFrame:
    """Link vectors of the same integer label whose cosine is at least ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest id reachable) and ``kept``. Rows with
    a null label and vectors that are null, empty, zero or hold null or
    non-finite components link with nothing. A shorter vector is compared as if
    filled up with zeros. Repeated rows link with each other. Other columns are ignored.
    """
    spark = vectors.sparkSession
    ready_workers(spark)
    vector, label = F.col(vector_col).cast("array<double>"), F.col(label_col).cast("long")
    usable = (label.isNotNull() & F.exists(vector, lambda x: x != 0)
              & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)))
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector"), label.alias("label"),
                          F.when(usable, F.xxhash64(label, vector)).alias("node"))
    nodes = cut_lineage(rows.filter("node is not null").groupBy("node").agg(
        F.min("vec_id").alias("low_id"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector"), F.first("label").alias("label")))
    width = nodes.agg(F.max(F.size("vector"))).first()[0] or 1
    moments = np.zeros((width, width))
    for r in nodes.select("vector").mapInArrow(_moments(width), "i long, j long, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).collect():
        moments[r.i, r.j] = r.v  # width x width rows
    basis = np.linalg.eigh(moments)[1][:, ::-1]
    reach = math.sqrt(max(0.0, 2 - 2 * threshold)) + _SLACK

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TILE_ROWS):
                part = batch.slice(at, TILE_ROWS)
                units = _units(part.column(3), width) @ basis
                cells = np.floor(units[:, :3] / max(reach, 1e-3)).astype(np.int32)
                cells = np.pad(cells, ((0, 0), (0, 3 - cells.shape[1])))
                yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array([u.tobytes() for u in units], pa.binary()), *map(pa.array, cells.T)],
                                                 ["label", "node", "copies", "unit", "x", "y", "z"])

    turned = nodes.select("label", "node", "copies", "vector").mapInArrow(
        turn, "label long, node long, copies long, unit binary, x int, y int, z int")
    order = ["label", "x", "y", "z", "node"]
    tiles = cut_lineage(turned.repartitionByRange(*order).sortWithinPartitions(*order).select("label", "node", "copies", "unit").mapInArrow(
        _tiles(), "tile long, label long, nodes array<long>, copies array<long>, units binary, low array<double>, high array<double>"))
    box = tiles.select("tile", "label", "low", "high")
    gap = F.aggregate(F.zip_with(F.zip_with("low", "high_b", lambda a, b: a - b), F.zip_with("low_b", "high", lambda a, b: a - b),
                                 lambda a, b: F.pow(F.greatest(a, b, F.lit(0.0)), F.lit(2.0))), F.lit(0.0), lambda s, x: s + x)
    pairs = (box.join(box.toDF("tile_b", "label", "low_b", "high_b"), "label").filter((F.col("tile") <= F.col("tile_b")) & (gap <= reach**2))
             .select(F.col("tile").alias("left"), F.col("tile_b").alias("right")))
    data = tiles.select("tile", "nodes", "copies", "units")
    found = cut_lineage(pairs.join(data.toDF("left", "nodes_a", "copies_a", "units_a"), "left").join(data.toDF("right", "nodes_b", "copies_b", "units_b"), "right")
                        .groupBy("left", "right").applyInArrow(_compare(threshold, width), "node long, other long, links long"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b"))).toDF("node", "component")
    groups = cut_lineage(groups)
    roots = groups.join(nodes.select("node", "low_id"), "node").groupBy("component").agg(F.min("low_id").alias("group_id"))
    result = cut_lineage(nodes.select("node", "low_id", "copies").join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
                         .join(groups, "node", "left").join(roots, "component", "left")
                         .select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("group_id", "low_id").alias("component_id")))
    linked_rows = rows.filter("node is not null").select("vec_id", "node").join(result, "node", "left").drop("node")
    alone = rows.filter("node is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked_rows.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_vectors_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings within each label."""
    return near_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
