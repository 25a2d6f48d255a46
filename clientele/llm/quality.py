"""Quality scores from document statistics and gradient-boosted trees.

The statistics describe how a text is written (words, repeats, signs, lines),
not what it says, so one model serves all languages. Trees of a fixed depth are
grown on histograms of the binned statistics and kept as three arrays, which
score many documents at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .shingles import scramble
from .tokens import BLOCK_BYTES, byte_flags, cut_blocks, find_words
from .workers import ready_workers

#: Labelled documents that the trees are fitted on, at most.
MAX_LABELLED = 20_000
_SPACES = byte_flags(b" \t\n\x0b\x0c\r")
_LINE_ENDS = byte_flags(b"\n\x0b\x0c\r")
_KINDS = {
    "upper": byte_flags(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    "digits": byte_flags(b"0123456789"),
    "stops": byte_flags(b".,;:?"),
    "signs": byte_flags(b"!\"#$%&'()*+-/<=>@[\\]^_`{|}~"),
    "lines": _LINE_ENDS,
    "controls": byte_flags(bytes(k for k in range(32) if k not in b"\t\n\x0b\x0c\r") + b"\x7f"),
}
STATISTICS = ("bytes", "words", *_KINDS, "word_length", "word_length_spread", "short_words", "long_words", "capitalised",
              "closed_by_sign", "distinct_words", "top_word", "distinct_pairs", "repeated_neighbours")


def _distinct(text: np.ndarray, values: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``n`` texts (at most 2**24): the number of distinct values, told apart by 40 of
    their bits, and how often the most frequent one occurs."""
    keys = np.sort(text.astype(np.uint64) << np.uint64(40) | values >> np.uint64(24))
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    owner = (keys[first] >> np.uint64(40)).astype(np.int64)
    top = np.zeros(n, np.int64)
    np.maximum.at(top, owner, np.diff(np.append(first, len(keys))))
    return np.bincount(owner, minlength=n), top


def _part_statistics(texts: list[bytes]) -> np.ndarray:
    n = len(texts)
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    sums = {name: np.zeros(n) for name in _KINDS}
    parts = []
    for offset, block in cut_blocks(b"\n".join(texts), _SPACES):
        raw = np.frombuffer(block, np.uint8)
        low, high = np.clip(begins[:-1] - offset, 0, len(raw)), np.clip(begins[1:] - 1 - offset, 0, len(raw))  # without the line end between texts
        for name, flags in _KINDS.items():
            total = np.concatenate([[0], np.cumsum(flags[raw], dtype=np.int32)])
            sums[name] += total[high] - total[low]
        words = find_words(block, ~_SPACES)
        parts.append((np.searchsorted(begins, offset + words.starts, "right") - 1, words.hashes, words.ends - words.starts,
                      _KINDS["upper"][raw[words.starts]], (_KINDS["signs"] | _KINDS["stops"])[raw[words.ends - 1]]))
    text, hashes, length, capital, closed = (np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, t) for t in (np.int64, np.uint64, np.int64, bool, bool))
    of = lambda values=None: np.bincount(text, values, n)
    size, count = np.diff(begins) - 1, of()
    words, chars = np.maximum(count, 1), np.maximum(size, 1)
    same_text = text[1:] == text[:-1]
    pairs = scramble(hashes[1:] * np.uint64(0x9E3779B97F4A7C15) + hashes[:-1])[same_text]
    distinct, top = _distinct(text, hashes, n)
    mean = of(length) / words
    return np.stack([np.log1p(size), np.log1p(count), *(sums[name] / chars for name in _KINDS),
                     mean, np.sqrt(np.maximum(of(length.astype(float)**2) / words - mean**2, 0)), of(length <= 3) / words, of(length > 20) / words,
                     of(capital) / words, of(closed) / words, distinct / words, top / words, _distinct(text[1:][same_text], pairs, n)[0] / words,
                     np.bincount(text[1:][same_text & (hashes[1:] == hashes[:-1])], minlength=n) / words], axis=1)


def text_statistics(texts: list[str | None]) -> np.ndarray:
    """One row of ``STATISTICS`` for each whole text; null counts as empty."""
    out, held, size = [np.zeros((0, len(STATISTICS)))], [], 0
    for text in texts:
        held.append((text or "").encode())
        size += len(held[-1])
        if size >= BLOCK_BYTES:
            out.append(_part_statistics(held))
            held, size = [], 0
    if held:
        out.append(_part_statistics(held))
    return np.concatenate(out)


@dataclass(frozen=True)
class Trees:
    """Complete binary trees, a row each: node k has the children 2k + 1 and 2k + 2, ``value`` holds the leaves."""

    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray
    start: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probabilities for rows of statistics, all trees and rows at a time."""
        node = np.zeros((len(rows), len(self.feature)), np.int64)
        tree, row = np.arange(len(self.feature)), np.arange(len(rows))[:, None]
        inner = self.feature.shape[1]
        while inner and node.size and node[0, 0] < inner:
            node = 2 * node + 1 + (rows[row, self.feature[tree, node]] > self.limit[tree, node])
        total = self.start + self.value[tree, node - inner].sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 120, depth: int = 4, rate: float = 0.1, bins: int = 64,
              least_rows: int = 20, ridge: float = 1.0) -> Trees:
    """Boost logistic loss; each split maximises the gain over a histogram of gradients."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    start = float(np.log(share / (1 - share)))
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T] if trees else []
    width = rows.shape[1] * bins
    slot = [k * bins + np.searchsorted(e, column, "left") for k, (e, column) in enumerate(zip(edges, rows.T))]
    feature, limit = np.zeros((trees, 2**depth - 1), np.int64), np.full((trees, 2**depth - 1), np.inf)
    value, total = np.zeros((trees, 2**depth)), np.full(len(rows), start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend = labels - p, p * (1 - p)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            cells = (node * width + np.stack(slot)).ravel()
            g, h, n = (np.bincount(cells, None if x is None else np.tile(x, rows.shape[1]), 2**level * width)
                       .reshape(2**level, rows.shape[1], bins).cumsum(axis=2) for x in (slope, bend, None))
            gain = g**2 / (h + ridge) + (g[..., -1:] - g)**2 / (h[..., -1:] - h + ridge) - g[..., -1:]**2 / (h[..., -1:] + ridge)
            gain[(n < least_rows) | (n[..., -1:] - n < least_rows)] = 0
            best = gain.reshape(2**level, -1).argmax(axis=1)
            for k, (cell, won) in enumerate(zip(best.tolist(), gain.reshape(2**level, -1).max(axis=1).tolist())):
                if won > 1e-9:
                    feature[t, 2**level - 1 + k], cut = divmod(cell, bins)
                    limit[t, 2**level - 1 + k] = edges[cell // bins][cut]
            at = 2**level - 1 + node
            node = 2 * node + (rows[np.arange(len(rows)), feature[t, at]] > limit[t, at])
        value[t] = rate * np.bincount(node, slope, 2**depth) / (np.bincount(node, bend, 2**depth) + ridge)
        total += value[t, node]
    return Trees(feature, limit, value, start)


def fit_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Trees:
    """Fit on ``labels`` (doc_id, quality 0/1; other values are skipped) and the texts of ``docs``.

    At most ``max_labelled`` labelled documents are used, the same ones each time. Of repeated ids
    one text counts. Without labels of both kinds every text scores near their share (none: 0.5).
    """
    ready_workers(docs.sparkSession)
    chosen = (labels.filter("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))

    @F.pandas_udf("array<double>")
    def measured(texts):
        return texts.map(lambda text: text_statistics([text])[0])

    # at most max_labelled rows of two numbers are broadcast, and as many rows of statistics collected
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", measured("text").alias("found"))
              .groupBy("doc_id").agg(F.min("quality").alias("quality"), F.min("found").alias("found")).orderBy("doc_id").collect())
    rows = np.array([r.found for r in sample]).reshape(-1, len(STATISTICS))
    good = np.array([r.quality for r in sample], float)
    return fit_trees(rows, good, trees=120 if len(set(good)) > 1 else 0)


def score_quality(docs: DataFrame, model: Trees) -> DataFrame:
    """(doc_id, score) of each row, 0 to 1. Null and empty texts get the score of a text without words."""
    spark = docs.sparkSession
    ready_workers(spark)
    trees = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(trees.value.scores(text_statistics(batch.column(1).to_pylist())))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, score double")


def quality_scores_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document; a fifth of the labels is held out for measuring accuracy."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~held_out))
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
