"""Shards of near-equal size by best-fit-decreasing bin packing.

Equal texts stay together. Groups above a small share of the total are packed
one by one; the many smaller ones are first combined into a fixed number of
bundles by hash. The packing therefore handles a bounded list at any scale.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

#: Bundles of small groups. A group of at least a 2,048th of all bytes is packed alone, so there are never more of these.
BUNDLES = 2_048
SLOT_BLOCK = 20_000  # rows numbered by one task, on average


class FreeSpace:
    """Bins in a balanced binary tree over their free capacity: the path to a
    leaf is the number's binary digits, and every node counts its bins."""

    def __init__(self, capacity: int):
        self.depth = capacity.bit_length() + 1
        self.count: Counter[tuple[int, int]] = Counter()
        self.bins: dict[int, list[int]] = defaultdict(list)

    def add(self, free: int, bin_id: int) -> None:
        self.bins[free].append(bin_id)
        for level in range(self.depth + 1):
            self.count[level, free >> level] += 1

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return (free, bin) with the least free capacity that holds ``size``."""
        level, node = 0, size
        while not self.count[level, node]:
            # go up until a right neighbour exists: it covers the next larger capacities
            while node & 1:
                level, node = level + 1, node >> 1
            if level >= self.depth:
                return None
            node += 1
        while level:
            level, node = level - 1, node * 2
            if not self.count[level, node]:
                node += 1
        for up in range(self.depth + 1):
            self.count[up, node >> up] -= 1
        return node, self.bins[node].pop()


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[int]:
    """Bin of each item; no bin exceeds ``capacity``, which must hold the largest item."""
    free, placed, opened = FreeSpace(capacity), [0] * len(sizes), 0
    for item in sorted(range(len(sizes)), key=lambda k: (-sizes[k], k)):
        found = free.take_tightest(sizes[item])
        if found is None:
            found, opened = (capacity, opened), opened + 1
        placed[item] = found[1]
        free.add(found[0] - sizes[item], found[1])
    return placed


def pack_evenly(sizes: Sequence[int], n_bins: int) -> list[int]:
    """Pack into at most ``n_bins`` bins with the smallest capacity that suffices, to a 10,000th."""
    if not sizes:
        return []
    low, high = max(max(sizes), -(-sum(sizes) // n_bins)), sum(sizes)
    best = best_fit_decreasing(sizes, high)
    step = max(1, low // 10_000)
    while low < high:
        middle = (low + high) // 2
        placed = best_fit_decreasing(sizes, middle)
        if max(placed) < n_bins:
            best, high = placed, middle
        else:
            low = middle + 1
        if high - low < step:
            break
    return best


def shard_documents(docs: DataFrame, n_shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Assign every row a ``shard`` and a ``slot`` in it, numbered from 0 without gaps.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``shard`` and ``slot``. A null text counts as empty. Rows with equal
    texts, null and empty among them, share a shard, even if they are more than
    its even part. Null and repeated ids are ordinary rows. Other columns
    are ignored; join them by id.
    """
    spark = docs.sparkSession
    raw = F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8")
    rows = cut_lineage(docs.select(F.col(id_col).alias("doc_id"), (F.octet_length(raw) + 1).cast("long").alias("size"),
                                   F.crc32(raw).alias("text_crc32"), F.xxhash64(raw).alias("text_hash")))
    text = ["text_hash", "text_crc32", "size"]
    groups = cut_lineage(rows.groupBy(*text).agg(F.sum("size").alias("bytes")))
    total, n_rows = groups.agg(F.sum("bytes"), F.sum((F.col("bytes") / F.col("size")).cast("long"))).first()
    least = max(1, (total or 0) // BUNDLES)
    bundle = F.pmod(F.col("text_hash"), F.lit(BUNDLES)).cast("int")
    large = groups.filter(F.col("bytes") > least).select(*text, "bytes").collect()
    bundles = (groups.filter(F.col("bytes") <= least).groupBy(bundle.alias("item")).agg(F.sum("bytes").alias("bytes")).collect())
    items = [(BUNDLES + k, g.bytes) for k, g in enumerate(large)] + sorted((b.item, b.bytes) for b in bundles)
    placed = pack_evenly([size for _, size in items], n_shards)
    alone = spark.createDataFrame([(*(g[c] for c in text), BUNDLES + k) for k, g in enumerate(large)],
                                  "text_hash long, text_crc32 long, size long, large int")
    shards = spark.createDataFrame([(item, shard) for (item, _), shard in zip(items, placed)], "item int, shard int")
    # both lists are bounded by BUNDLES
    located = (rows.join(F.broadcast(alone), text, "left").withColumn("item", F.coalesce("large", bundle))
               .join(F.broadcast(shards), "item").drop("item", "large"))
    blocks = max(1, -(-(n_rows or 0) // (n_shards * SLOT_BLOCK)))
    located = located.withColumn("block", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(blocks)))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (located.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("n"))
              .select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    place = F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc_id", "text_hash")) - 1
    return (located.withColumn("place", place).join(starts, ["shard", "block"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("place")).cast("long").alias("slot")))


def document_shards_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distribute all documents over eight shards of near-equal bytes."""
    placed = shard_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return placed.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})
