"""Benchmark items found in training documents, also as edited copies.

Runs of four words that are rare in the corpus lead from documents to items.
Each candidate passage is then aligned with its item word by word
(Smith-Waterman), which tolerates replaced, added and missing words.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from .shingles import UNSPACED, rolling, word_hashes
from .workers import ready_workers

SEED_WORDS = 4
#: Net matches (matching less changed words) as a share of the item's words.
MIN_SHARE = 0.4
MIN_MATCHES = 8
BLOCK_WORDS = 1_000_000  # benchmark words that are searched for, and broadcast, at a time
_WORD = re.compile(r"\w+")


def _hashed(text: str | None) -> np.ndarray:
    """Words of the whole text; each character counts as one in scripts without spaces."""
    if not text:
        return np.zeros(0, np.uint64)
    if UNSPACED.search(text):
        text = UNSPACED.sub(r" \g<0> ", text)
    return word_hashes(_WORD.findall(text.lower()))


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """(score, end) of the best local alignment: a match counts 1, a changed, added or missing word -1."""
    at = np.arange(len(passage) + 1)
    row, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    for word in item:
        step = np.maximum(row - 1, 0)
        step[1:] = np.maximum(step[1:], row[:-1] + np.where(passage == word, 1, -1))
        row = np.maximum.accumulate(step + at) - at  # missing words
        if (top := int(row.max())) > best:
            best, end = top, int(row.argmax())
    return best, end


@dataclass(frozen=True)
class Seeds:
    """Items of one block and the rare runs that lead to them."""

    ids: list[int | None]
    items: list[np.ndarray]
    runs: np.ndarray  # sorted
    leads: dict[int, list[int]]

    def matches(self, text: str | None) -> Iterator[tuple[int, float, int]]:
        """(item's place, score as a share of its words, last word in the text) of each item that the whole text holds."""
        words = _hashed(text)
        if len(words) < SEED_WORDS or not len(self.runs):
            return
        found = rolling(words, SEED_WORDS)
        spots = np.flatnonzero(self.runs[np.minimum(np.searchsorted(self.runs, found), len(self.runs) - 1)] == found)
        places = defaultdict(list)
        for spot in spots.tolist():
            for item in self.leads[int(found[spot])]:
                places[item].append(spot)
        for item, hits in places.items():
            words_in = len(self.items[item])
            best, last = 0, 0
            starts = [0, *(np.flatnonzero(np.diff(hits) > 2 * words_in) + 1).tolist(), len(hits)]
            for a, b in zip(starts, starts[1:]):
                low = max(0, hits[a] - 2 * words_in)
                score, end = align(self.items[item], words[low:hits[b - 1] + SEED_WORDS + 2 * words_in])
                if score > best:
                    best, last = score, low + end - 1
            if best >= min(words_in, max(MIN_MATCHES, MIN_SHARE * words_in)):
                yield item, best / words_in, last


def _blocks(benchmark: DataFrame) -> Iterator[list[Row]]:
    held, size = [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        held.append(row)
        size += len((row.text or "").split())
        if size >= BLOCK_WORDS:
            yield held
            held, size = [], 0
    if held:
        yield held


def rare_seeds(docs: DataFrame, rows: list[Row]) -> Seeds:
    """Seeds of benchmark rows: of each two neighbouring runs the one that fewer documents hold."""
    items = [_hashed(r.text) for r in rows]
    runs = [rolling(i, SEED_WORDS) if len(i) >= SEED_WORDS else i[:0] for i in items]
    known = docs.sparkSession.sparkContext.broadcast(np.unique(np.concatenate([*runs, np.zeros(0, np.uint64)])))  # at most BLOCK_WORDS and one item

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = known.value
        total = np.zeros(len(runs), np.int64)
        for batch in batches:
            for text in batch.column(0):
                words = _hashed(text.as_py())
                if len(words) >= SEED_WORDS and len(runs):
                    found = rolling(words, SEED_WORDS)
                    at = np.minimum(np.searchsorted(runs, found), len(runs) - 1)
                    total[np.unique(at[runs[at] == found])] += 1
        hit = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(runs[hit].view(np.int64)), pa.array(total[hit])], ["run", "n"])

    counted = docs.select("text").mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).collect()
    frequency = {r.run % 2**64: r.n for r in counted}
    leads = defaultdict(set)
    for k, own in enumerate(runs):
        own = own.tolist()
        for pair in zip(own, own[1:] or own):
            leads[min(pair, key=lambda run: (frequency.get(run, 0), run))].add(k)
    return Seeds([r.item_id for r in rows], items, np.array(sorted(leads), np.uint64), {run: sorted(k) for run, k in leads.items()})


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, score, last_word): one row per document row and item that it holds.

    ``score`` is the share of the item's words that match, less changes;
    ``last_word`` is where the best copy ends in the document. Items and texts
    that are null or have fewer than four words match nothing. Repeated rows
    give repeated results. Other columns are ignored.
    """
    spark = docs.sparkSession
    ready_workers(spark)
    schema = "doc_id long, item_id long, score double, last_word long"
    out = spark.createDataFrame([], schema)
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    for rows in _blocks(benchmark):
        seeds = spark.sparkContext.broadcast(rare_seeds(source, rows))

        def search(batches: Iterator[pa.RecordBatch], seeds=seeds) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [(doc_id.as_py(), seeds.value.ids[item], score, last)
                         for doc_id, text in zip(*batch.columns) for item, score, last in seeds.value.matches(text.as_py())]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int64(), pa.float64(), pa.int64()))],
                                                     ["doc_id", "item_id", "score", "last_word"])

        out = out.unionByName(source.mapInArrow(search, schema))
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item."""
    ready_workers(docs.sparkSession)
    for rows in _blocks(benchmark):
        seeds = docs.sparkSession.sparkContext.broadcast(rare_seeds(docs, rows))

        @F.pandas_udf("boolean")
        def clean(texts):
            return texts.map(lambda text: next(seeds.value.matches(text), None) is None).astype(bool)

        docs = docs.filter(clean("text"))
    return docs


def contamination_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items and how much of them."""
    return find_contamination(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
