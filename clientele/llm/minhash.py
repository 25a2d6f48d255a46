"""Near-duplicate documents by MinHash with tensored banding.

Plain banding computes every band of every hash table separately. Here each
document gets two small collections of sub-keys, and every pair (one sub-key
from each) is a table key: 8 + 8 sub-keys of two MinHash values each serve 64
tables, so 32 hash functions do the work of 256.

Candidates of a table are compared in two steps. First every member is compared
with the leader of its table entry, which joins large groups of copies with one
comparison per member. Then only entries that still hold several groups are
compared in full, block by block: the stored MinHash values tell which members
have a possible partner, and the task that holds the full shingle sets of those
returns just enough links to join their groups. Rows thus grow with the members
of an entry, never with their pairs. Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.dbscan import connected_components
from ..session import cut_lineage
from .grouping import sorted_groups
from .shingles import SHINGLE_WORDS, scramble, shingle_set
from .workers import ready_workers

SUB_KEYS = 8  # in each of the two collections
HASHES_PER_SUB_KEY = 2
BLOCK_ROWS = 1024  # members of one table entry that are compared at a time
BLOCK_SHINGLES = 1 << 21  # and the shingles they may hold together
_CHUNK = 1 << 14
_HASHES = 2 * SUB_KEYS * HASHES_PER_SUB_KEY
_MULTIPLIERS = np.random.default_rng(20_011).integers(0, 2**63, _HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_SIGNATURES = "doc_id long, text_hash long, n_shingles long, node long, first array<long>, second array<long>, sketch binary"


def _node(shingles: np.ndarray) -> int:
    return int(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).view(np.int64))


def least_agreeing(percent: int, odds: float = 1e-4) -> int:
    """MinHash values on which a pair at the threshold agrees at least, but for ``odds``."""
    p, below = percent / 100, 0.0
    for k in range(_HASHES + 1):
        below += comb(_HASHES, k) * p**k * (1 - p) ** (_HASHES - k)
        if below > odds:
            return k
    return _HASHES


def _minima(shingles: np.ndarray) -> np.ndarray:
    low = np.full(_HASHES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), _CHUNK):
        np.minimum(low, (shingles[at:at + _CHUNK, None] * _MULTIPLIERS).min(axis=0), out=low)
    return low


def _signatures(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, text_hash in zip(*batch.columns):
                found = shingle_set(text.as_py(), width)
                if not len(found):
                    rows.append((doc_id.as_py(), text_hash.as_py(), 0, None, None, None, None))
                    continue
                low = _minima(found)
                keys = scramble(low[0::2] * np.uint64(31) + scramble(low[1::2])).view(np.int64)
                rows.append((doc_id.as_py(), text_hash.as_py(), len(found), _node(found), keys[:SUB_KEYS],
                             keys[SUB_KEYS:], low.astype(np.uint32).tobytes()))
            if rows:
                longs = pa.int64()
                types = (longs, longs, longs, longs, pa.list_(longs), pa.list_(longs), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 ["doc_id", "text_hash", "n_shingles", "node", "first", "second", "sketch"])
    return run


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, text in zip(batch.column(0), batch.column(1)):
                found = shingle_set(text.as_py(), width)
                if len(found) and _node(found) == node.as_py():  # an id may be repeated with another text
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([node.as_py()], pa.int64()), pa.array([found.view(np.int64)], pa.list_(pa.int64()))],
                        ["node", "shingles"])
    return run


def _candidates(block: np.ndarray, left: int, right: int, table: int, root: np.ndarray, size: np.ndarray,
                sketch: np.ndarray, least: int, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each row of block ``left``, the rows of block ``right`` that lie in
    another group, agree on ``least`` MinHash values and are of a fitting size.
    Of the tables in which a pair meets, only the first yields it. ``root`` may
    change between steps."""
    theirs = np.flatnonzero(block == right)
    for a in np.flatnonzero(block == left):
        others = theirs[root[theirs] != root[a]]
        if left == right:
            others = others[others > a]
        fits = 100 * np.minimum(size[others], size[a]) >= percent * np.maximum(size[others], size[a])
        others = others[fits]
        equal = sketch[others] == sketch[a]
        near = equal.sum(axis=1) >= least
        others, equal = others[near], equal[near]
        shared = equal[:, 0::2] & equal[:, 1::2]
        first = shared[:, :SUB_KEYS].argmax(axis=1) * SUB_KEYS + shared[:, SUB_KEYS:].argmax(axis=1)
        others = others[first == table]
        if len(others):
            yield a, others


def _block_pair(group: pa.Table) -> tuple:
    """Columns of one pair of blocks as the leading arguments of ``_candidates``."""
    block, root, size = (group.column(c).to_numpy() for c in ("block", "root", "n_shingles"))
    left, right, table = (group.column(c)[0].as_py() for c in ("left", "right", "table"))
    sketch = np.frombuffer(b"".join(group.column("sketch").to_pylist()), np.uint32).reshape(len(block), _HASHES)
    return block, left, right, table, root.copy(), size, sketch


def _with_partner(least: int, percent: int):
    """Rows that have a candidate in their pair of blocks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["key", "left", "right"]):
            met = np.zeros(group.num_rows, bool)
            for a, others in _candidates(*_block_pair(group), least, percent):
                met[a] = True
                met[others] = True
            if met.any():
                yield from group.filter(pa.array(met)).combine_chunks().to_batches()
    return run


def _links_of_blocks(least: int, percent: int):
    """Links between groups of one pair of blocks, confirmed on the full sets;
    two groups that a link has joined are not compared again."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["key", "left", "right"]):
            pair = _block_pair(group)
            root, size, node = pair[4], pair[5], group.column("node").to_numpy()
            shingles = group.column("shingles").combine_chunks()
            ids = np.unique(shingles.flatten().to_numpy(), return_inverse=True)[1]
            ends = np.cumsum(size)
            own = np.zeros(len(ids), bool)
            found = []
            for a, others in _candidates(*pair, least, percent):
                mine = ids[ends[a] - size[a]:ends[a]]
                own[mine] = True
                common = np.array([np.count_nonzero(own[ids[ends[b] - size[b]:ends[b]]]) for b in others])
                own[mine] = False
                linked = others[100 * common >= percent * (size[a] + size[others] - common)]
                joined, at = np.unique(root[linked], return_index=True)
                found += [(node[a], node[b]) for b in linked[at]]
                root[np.isin(root, joined)] = root[a]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["a", "b"])
    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Of candidate pairs (a, b), those whose full sets reach the threshold."""
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    union = F.size("shingles_a") + F.size("shingles_b") - F.col("common")
    return (pairs.join(sets.toDF("a", "shingles_a"), "a").join(sets.toDF("b", "shingles_b"), "b")
            .withColumn("common", common)
            .filter(100 * F.col("common").cast("long") >= percent * union.cast("long")).select("a", "b"))


def _remaining_links(members: DataFrame, links: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links within table entries whose members still lie in several groups."""
    groups = connected_components(links).toDF("node", "component")
    placed = (members.join(groups, "node", "left").join(nodes.select("node", "n_shingles"), "node")
              .select("key", "table", "node", "n_shingles", F.coalesce("component", "node").alias("root")))
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK_ROWS, F.col("shingles") / BLOCK_SHINGLES))
    mixed = (placed.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("shingles"),
                                       F.min("root").alias("low"), F.max("root").alias("high"))
             .filter((F.col("low") < F.col("high")) & (F.col("n") > 2)).select("key", blocks.cast("int").alias("blocks")))
    rows = (placed.join(mixed, "key").join(nodes.select("node", "sketch"), "node")
            .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("key", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"),
                    "table", "block", "node", "root", "n_shingles", "sketch"))

    def by_blocks(df: DataFrame) -> DataFrame:
        return df.repartition("key", "left", "right").sortWithinPartitions("key", "left", "right")

    least = least_agreeing(percent)
    met = cut_lineage(by_blocks(rows).mapInArrow(_with_partner(least, percent), rows.schema))
    return by_blocks(met.join(sets, "node")).mapInArrow(_links_of_blocks(least, percent), "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = SHINGLE_WORDS,
                    percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100, directly or through others.

    Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (smallest id of the group) and ``kept`` (true for that
    document). A text with fewer words than ``width`` counts as one shingle.
    Null, empty and blank texts have no shingles and stay alone. Rows with a
    null id take part; a group of such rows only has a null ``component_id``
    and is kept. Repeated rows get equal results. Other columns are ignored.

    The tables find a pair at a similarity of 0.85 with odds of 0.9999, at
    0.8 with 0.9995.
    """
    return (_grouped(docs, id_col, text_col, width, percent).select("doc_id", "n_shingles", "component_id")
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def _grouped(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = SHINGLE_WORDS, percent: int = 80) -> DataFrame:
    """Per row ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` and
    ``group``, which differs between groups even if they share their smallest id; null without shingles."""
    ready_workers(docs.sparkSession)
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    signed = cut_lineage(source.withColumn("text_hash", F.xxhash64("text")).mapInArrow(_signatures(width), _SIGNATURES))
    # equal sets are one node
    nodes = (signed.filter("node is not null").groupBy("node")
             .agg(F.min("doc_id").alias("low_id"), F.first("first").alias("first"), F.first("second").alias("second"),
                  F.first("sketch").alias("sketch"), F.first("n_shingles").alias("n_shingles")))
    nodes = cut_lineage(nodes)
    entries = (nodes.select("node", "second", F.posexplode("first").alias("i", "x"))
               .select("node", "i", "x", F.posexplode("second").alias("j", "y"))
               .select("node", (F.col("i") * SUB_KEYS + F.col("j")).alias("table"), F.xxhash64("i", "x", "j", "y").alias("key")))
    leaders = (entries.groupBy("key").agg(F.min("node").alias("leader"), F.count(F.lit(1)).alias("n"))
               .filter("n > 1").select("key", "leader"))
    members = cut_lineage(entries.join(leaders, "key"))
    wanted = members.select("node").distinct().join(nodes.select("node", "low_id"), "node")
    texts = source.join(wanted, source["doc_id"].eqNullSafe(wanted["low_id"])).select("node", "text")
    sets = cut_lineage(texts.mapInArrow(_sets(width), "node long, shingles array<long>").dropDuplicates(["node"]))
    near = cut_lineage(members.filter("leader < node").select(F.col("leader").alias("a"), F.col("node").alias("b")).distinct())
    links = cut_lineage(_confirmed(near, sets, percent))
    rest = cut_lineage(_remaining_links(members, links, nodes, sets, percent))
    groups = cut_lineage(connected_components(links.unionByName(rest)))
    roots = (groups.join(nodes.select("node", "low_id"), "node").groupBy("component")
             .agg(F.min("low_id").alias("group_id")))
    labels = cut_lineage(nodes.select("node", "low_id").join(groups, "node", "left").join(roots, "component", "left")
                         .select("node", F.coalesce("component", "node").alias("group"), F.coalesce("group_id", "low_id").alias("component_id")))
    columns = ("doc_id", "text_hash", "n_shingles", "component_id", "group")
    return (signed.filter("node is not null").join(labels, "node", "left").select(*columns)
            .unionByName(signed.filter("node is null").withColumns({"component_id": F.col("doc_id"), "group": F.lit(None).cast("long")})
                         .select(*columns)))


def drop_near_duplicates(docs: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` without near duplicates: the document with the
    smallest ``doc_id`` of each group stays, once if its row is repeated. An id
    that is repeated with texts of several groups can stay once for each.
    Rows with a null id can't be told apart and all stay."""
    kept = (_grouped(docs, text_col=text_col, **options).filter("doc_id = component_id").groupBy("group", "doc_id")
            .agg(F.min("text_hash").alias("_text_hash")).select("doc_id", "_text_hash"))
    known = (docs.withColumn("_text_hash", F.xxhash64(text_col)).join(kept, ["doc_id", "_text_hash"], "left_semi")
             .dropDuplicates(["doc_id", "_text_hash"]).select(docs.columns))
    return known.unionByName(docs.filter("doc_id is null"))


def near_duplicates_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents at a similarity of 0.85."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), percent=85)
