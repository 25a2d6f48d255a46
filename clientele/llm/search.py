"""The best documents for each query text, by the terms that they share.

Every task indexes the documents it reads, a segment at a time: for each query
term a list of the documents that hold it, with a sparse table that gives the
strongest document of any range of the list. The strongest documents of all
lists bound what a range of documents can score. The search takes the range with the
highest bound, scores its strongest document and splits the range there, until
no range can reach the results found.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tokens import byte_flags, cut_blocks, find_words
from .workers import ready_workers

TOP = 10
#: Distinct query terms that are searched for, and broadcast, at a time (one query more at most).
BLOCK_TERMS = 200_000
_SEGMENT = 1_500_000  # postings that a task indexes at a time
_WIDTH = 256  # ranges split at a time
_NO_ID = np.iinfo(np.int64).max
_IN_TERM = byte_flags(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)))


def terms_of(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """(place of the text, term hash) of every term of whole texts, in order."""
    data = [(t or "").encode() for t in texts]
    begins = np.cumsum([0, *(len(d) + 1 for d in data)])
    found = [(np.searchsorted(begins, offset + words.starts, "right") - 1, words.hashes)
             for offset, block in cut_blocks(b"\n".join(data), ~_IN_TERM) for words in [find_words(block, _IN_TERM)]]
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.uint64))


def _place(known: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(which of the hashes are known, their places in the sorted ``known``)."""
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    hit = known[at] == hashes
    return hit, at[hit]


@dataclass(frozen=True)
class Queries:
    """A block of queries: sorted term hashes, and the places of each query's terms among them."""

    ids: list[int | None]
    terms: np.ndarray
    wanted: list[np.ndarray]


def _query_blocks(queries: DataFrame, size: int) -> Iterator[Queries]:
    """Queries in blocks. Rows that share an id are one query with the terms of all."""
    def block(held: dict[int | None, np.ndarray]) -> Queries:
        known = np.unique(np.concatenate(list(held.values())))
        return Queries(list(held), known, [np.searchsorted(known, t) for t in held.values()])

    held, terms = {}, 0
    for row in queries.groupBy("item_id").agg(F.collect_list("text").alias("texts")).toLocalIterator():
        own = np.unique(terms_of(row.texts)[1])
        if len(own):
            held[row.item_id] = own
            terms += len(own)
        if terms >= size:
            yield block(held)
            held, terms = {}, 0
    if held:
        yield block(held)


@dataclass(frozen=True)
class Corpus:
    """Figures over all documents: how many have terms, their terms, and how many hold each query term."""

    documents: int
    length: int
    frequency: np.ndarray

    def weights(self) -> np.ndarray:
        return np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * df + 1))) for df in self.frequency.tolist()], np.int64)

    def saturation(self, terms: int) -> int:
        """What a document of so many terms adds under the fraction: 100 at average length."""
        return 100 - 90 + 90 * terms * self.documents // self.length


def _measure(docs: DataFrame, known: np.ndarray) -> Corpus:
    terms = docs.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(terms.value) + 2, np.int64)
        for batch in batches:
            doc, hashes = terms_of(batch.column(0).to_pylist())
            hit, term = _place(terms.value, hashes)
            totals[:-2] += np.bincount(np.unique(term * batch.num_rows + doc[hit]) // batch.num_rows, minlength=len(terms.value))
            totals[-2:] += len(np.unique(doc)), len(doc)
        some = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(totals[some])], ["term", "n"])

    totals = np.zeros(len(known) + 2, np.int64)
    for row in docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toLocalIterator():
        totals[row.term] = row.n
    return Corpus(int(totals[-2]), int(totals[-1]), totals[:-2])


class Segment:
    """Posting lists of some documents, one behind the other, with range maxima.

    Documents are numbered in the order of their ids, so the first of equal documents wins.
    """

    def __init__(self, ids: np.ndarray, doc: np.ndarray, term: np.ndarray, impact: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids = ids[order]
        number = np.empty(len(ids), np.int64)
        number[order] = np.arange(len(ids))
        self.keys = term * len(ids) + number[doc]
        order = np.argsort(self.keys)
        self.keys, self.impact, self.doc = self.keys[order], impact[order], number[doc[order]]
        longest = int(np.bincount(term).max(initial=1))
        self.best = [np.arange(len(order), dtype=np.int32)]  # best[k][i]: strongest of the 2**k postings from i on
        for k in range(1, longest.bit_length()):
            left, right = self.best[-1][:-(1 << k - 1)], self.best[-1][1 << k - 1:]
            self.best.append(np.where(self.impact[right] > self.impact[left], right, left))

    def strongest(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Place of the strongest posting of each range of places; -1 for empty ranges."""
        out = np.full(first.shape, -1, np.int64)
        level = np.frexp((end - first).astype(float))[1] - 1
        for k in np.unique(level[end > first]).tolist():
            at = np.nonzero((level == k) & (end > first))
            left, right = self.best[k][first[at]], self.best[k][end[at] - (1 << k)]
            out[at] = np.where(self.impact[right] > self.impact[left], right, left)
        return out

    def search(self, terms: np.ndarray, top: int, found: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """``found`` ((-score, id), best first) merged with the ``top`` documents of this segment."""
        size = len(self.ids)

        def ranges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
            """(low, high, bound, strongest document) of the ranges that can hold a result."""
            first = np.searchsorted(self.keys, terms * size + low[:, None])
            end = np.searchsorted(self.keys, terms * size + high[:, None])
            best = self.strongest(first, end)
            impact = np.where(best >= 0, self.impact[best], 0)
            split = self.doc[best[np.arange(len(low)), impact.argmax(axis=1)]]
            bound = impact.sum(axis=1)
            return tuple(x[bound > 0] for x in (low, high, bound, split))

        held = ranges(np.zeros(1, np.int64), np.full(1, size))
        while len(held[0]):
            low, high, bound, split = held
            if len(found) == top:  # a range with the last result's score can only hold an earlier document
                score, last = -found[-1][0], found[-1][1]
                useful = (bound > score) | ((bound == score) & (self.ids[low] < last))
                low, high, bound, split = (x[useful] for x in held)
            order = np.lexsort((low, -bound))
            now, later = order[:_WIDTH], order[_WIDTH:]
            chosen = split[now]
            at = np.searchsorted(self.keys, keys := terms * size + chosen[:, None])
            at = np.minimum(at, len(self.keys) - 1)
            score = np.where(self.keys[at] == keys, self.impact[at], 0).sum(axis=1)
            found = sorted([*found, *zip((-score).tolist(), self.ids[chosen].tolist())])[:top]
            low_new, high_new = np.concatenate([low[now], chosen + 1]), np.concatenate([chosen, high[now]])
            open_ = low_new < high_new
            new = ranges(low_new[open_], high_new[open_])
            held = tuple(np.concatenate([x[later], y]) for x, y in zip((low, high, bound, split), new))
        return found


def search_documents(docs: DataFrame, queries: DataFrame, top: int = TOP, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` rows of ``docs`` (doc_id, text) with the highest score
    above 0 for each query (item_id, text); equal scores by ascending doc_id, null ids last.

    Terms are runs of ASCII letters, digits and other than ASCII characters, lower-cased A-Z. A
    term counts more the fewer documents hold it and the more of a document it makes up. Null and
    empty texts, and queries without terms, match nothing. Rows with a repeated id are
    documents of their own; texts of any length are read whole; other columns are ignored.
    """
    spark = docs.sparkSession
    ready_workers(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "item_id long, doc_id long, score long"
    out = spark.createDataFrame([], schema)
    for block in _query_blocks(queries.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")), block_terms):
        shared = spark.sparkContext.broadcast((block, _measure(docs, block.terms)))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            block, corpus = shared.value
            weights = corpus.weights()
            found: dict[int, list[tuple[int, int]]] = defaultdict(list)
            held, size, count = [], 0, 0

            def index() -> None:
                segment = Segment(*(np.concatenate(x) for x in zip(*held)))
                for k, terms in enumerate(block.wanted):
                    found[k] = segment.search(terms, top, found[k])

            for batch in batches:
                doc, hashes = terms_of(batch.column(1).to_pylist())
                under = np.array([8 * corpus.saturation(n) if n else 0 for n in np.bincount(doc, minlength=batch.num_rows).tolist()])
                hit, term = _place(block.terms, hashes)
                pairs, times = np.unique(term * batch.num_rows + doc[hit], return_counts=True)
                term, doc = pairs // batch.num_rows, pairs % batch.num_rows
                impact = weights[term] * (1_000_000_000 * times // (1000 * times + under[doc]))
                held.append((batch.column(0).fill_null(_NO_ID).to_numpy(), doc + count, term, impact))
                count += batch.num_rows
                size += len(pairs)
                if size >= _SEGMENT:
                    index()
                    held, size, count = [], 0, 0
            if size:
                index()
            rows = [(block.ids[k], None if doc == _NO_ID else doc, -score) for k, best in found.items() for score, doc in best]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["item_id", "doc_id", "score"])

        out = out.unionByName(docs.mapInArrow(search, schema))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return out.withColumn("rank", rank).filter(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def benchmark_search_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    return search_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
