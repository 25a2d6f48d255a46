"""Phrases of two to four words that stand together more often than chance.

A phrase of the wanted support must reach a proportional part of it in at
least one shard of the documents. So each shard is mined on its own with that
lower support, first words and pairs, then longer runs of frequent pairs. What
is frequent in any shard becomes a candidate, and a last pass counts all
candidates exactly over all documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .shingles import scramble
from .tokens import Words, byte_flags, cut_blocks, find_words
from .workers import ready_workers

MAX_WORDS = 4
MIN_COUNT = 30
#: Shards mined on their own. Each is a third of the input splits and grows with the data, so
#: Spark counts within it; more shards would lower the local support and keep more candidates.
SHARDS = 3
TOP = 2_000
#: A phrase goes if a longer candidate around it has this share (in per cent) of its occurrences.
COVERED = 80
#: The candidates are kept as a bit table of at most 2**30 bits (128 MB), eight bits a candidate.
#: Beyond that more rare phrases slip through to the exact count, which drops them.
MIN_BITS, MAX_BITS = 20, 30
#: Distinct phrases that a task holds, as hashes and as texts, before it hands over their counts.
_HELD, _TEXTS = 2_000_000, 150_000
_BLOCK_BYTES = 2 << 20
_BREAKS = byte_flags(b".,;:!?\n\x0b\x0c\r")
_IN_WORD = ~(_BREAKS | byte_flags(b" \t"))
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    """Words of batches of (lang, text), many texts of one language at a time. Blocks end between pieces."""
    def cut(lang: str, texts: list[bytes]) -> Iterator[tuple[str, Words]]:
        for _, block in cut_blocks(b"\n".join(texts), _BREAKS, _BLOCK_BYTES):
            yield lang, find_words(block, _IN_WORD)

    held, size = defaultdict(list), defaultdict(int)
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            data = (text.as_py() or "").encode()
            held[lang].append(data)
            size[lang] += len(data)
            if size[lang] >= _BLOCK_BYTES:
                yield from cut(lang, held.pop(lang))
                del size[lang]
    for lang, texts in held.items():
        yield from cut(lang, texts)


def phrase_hashes(lang: str, words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """For one to four words: (hash, place of the first word) of every run of words within a piece."""
    breaks = np.concatenate([[0], np.cumsum(_BREAKS[words.data[:-8]])])
    piece = breaks[words.starts]
    total = scramble((words.hashes ^ np.uint64(xxhash.xxh3_64_intdigest(lang.encode()))) * _STEP)
    out = [(total, np.arange(len(total)))]
    for n in range(2, MAX_WORDS + 1):
        end = max(len(words.hashes) - n + 1, 0)
        total = scramble(total[:end] * _STEP + words.hashes[n - 1:])
        first = np.flatnonzero(piece[:end] == piece[n - 1:])
        out.append((total[first], first))
    return out


def _in_table(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes have their bit set; the table's size is a power of two."""
    slot = hashes >> np.uint64(64 - (len(table) * 8).bit_length() + 1)
    return (table[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _possible(found: list[tuple[np.ndarray, np.ndarray]], tables: list[np.ndarray], n: int) -> np.ndarray:
    """Which runs of ``n`` words can be frequent, as all their pairs are candidates."""
    hashes, first = found[n - 1]
    if n <= 2 or not tables:
        return np.ones(len(hashes), bool)
    pairs = np.zeros(int(found[0][1][-1]) + 1 if len(found[0][1]) else 0, bool)
    pairs[found[1][1]] = _in_table(tables[0], found[1][0])
    return reduce(np.logical_and, [pairs[first + k] for k in range(n - 1)])


def _locally_frequent(docs: DataFrame, lengths: tuple[int, ...], known: list, support: int, shards: int) -> DataFrame:
    """Hashes of the phrases of these lengths that reach ``support`` in a shard."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() % shards  # a repeated task has the same number
        tables = [t.value for t in known]
        held: list[tuple[np.ndarray, np.ndarray]] = []
        size = 0

        def merged() -> tuple[np.ndarray, np.ndarray]:
            hashes, n = (np.concatenate(x) for x in zip(*held))
            order = np.argsort(hashes)
            hashes = hashes[order]
            first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
            return hashes[first], np.add.reduceat(n[order], first)

        def rows(hashes: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
            for at in range(0, len(hashes), 100_000):
                part = hashes[at:at + 100_000].view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), shard, np.int32)), pa.array(part), pa.array(n[at:at + 100_000])],
                                                 ["shard", "phrase", "n"])

        for lang, words in _blocks(batches):
            found = phrase_hashes(lang, words)
            new = np.concatenate([found[n - 1][0][_possible(found, tables, n)] for n in lengths])
            if len(new):
                hashes, n = np.unique(new, return_counts=True)
                held.append((hashes, n))
                size += len(hashes)
            if size >= _HELD:
                held = [merged()]
                size = len(held[0][0])
                if size >= _HELD / 2:
                    yield from rows(*held[0])
                    held, size = [], 0
        if held:
            yield from rows(*merged())

    return (docs.mapInArrow(count, "shard int, phrase long, n long").groupBy("shard", "phrase").agg(F.sum("n").alias("n"))
            .filter(F.col("n") >= support).select("phrase").distinct())


def _bit_table(phrases: DataFrame) -> np.ndarray:
    """A bit for each phrase, packed on the executors; the driver gets at most 2**MAX_BITS bits."""
    phrases = cut_lineage(phrases)
    bits = min(max((8 * phrases.count()).bit_length(), MIN_BITS), MAX_BITS)
    slot = F.shiftrightunsigned("phrase", 64 - bits) + 1
    packed = phrases.groupBy(F.bitmap_bucket_number(slot).alias("at")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    table = np.zeros(2**bits // 8, np.uint8)
    for row in packed.toLocalIterator():
        part = np.frombuffer(row["bits"], np.uint8)
        table[(row["at"] - 1) * len(part):][:len(part)] = part
    return table


def count_phrases(docs: DataFrame, min_count: int = MIN_COUNT, shards: int = SHARDS) -> DataFrame:
    """(lang, words, n): exact counts of all runs of one to four words with at least ``min_count``
    occurrences, and for each language a row without words: the number of all its words.

    ``docs`` has ``lang`` (null: ``und``) and ``text`` (null or empty: no words). Words are lower-cased
    A-Z, phrases don't cross ``.,;:!?`` or line ends. Repeated rows count as often as they occur;
    texts of any length are read whole; other columns are ignored.
    """
    spark = docs.sparkSession
    ready_workers(spark)
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    support = -(-min_count // shards)
    known = []
    for lengths in ((1, 2), (3, 4)):
        known.append(spark.sparkContext.broadcast(_bit_table(_locally_frequent(docs, lengths, known, support, shards))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [t.value for t in known]
        counts: dict[int, int] = {}
        langs: list[str] = []  # in the order of counts, as are the texts
        texts: list[str | None] = []
        words_in: dict[str, int] = defaultdict(int)

        def rows() -> pa.RecordBatch:
            langs.extend(words_in)
            texts.extend([None] * len(words_in))
            return pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(texts, pa.string()), pa.array([*counts.values(), *words_in.values()], pa.int64())],
                                              ["lang", "phrase", "n"])

        for lang, words in _blocks(batches):
            found = phrase_hashes(lang, words)
            words_in[lang] += len(words.hashes)
            for n in range(1, MAX_WORDS + 1):
                hashes, first = found[n - 1]
                hit = np.flatnonzero(_in_table(tables[n > 2], hashes) & _possible(found, tables, n))
                phrases, one, times = np.unique(hashes[hit], return_index=True, return_counts=True)
                for phrase, place, k in zip(phrases.tolist(), first[hit[one]].tolist(), times.tolist()):
                    if phrase in counts:
                        counts[phrase] += k
                    else:
                        counts[phrase] = k
                        langs.append(lang)
                        texts.append(words.text(place, n))
            if len(counts) >= _TEXTS:
                yield rows()
                for held in (counts, langs, texts, words_in):
                    held.clear()
        if words_in:
            yield rows()

    return (docs.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
            .filter((F.col("n") >= min_count) | F.col("phrase").isNull()).select("lang", F.split("phrase", " ").alias("words"), "n"))


def score_phrases(counts: DataFrame, covered: int = COVERED) -> DataFrame:
    """(lang, phrase, a, l, r, score) of phrases of two or more words, from the rows of ``count_phrases``.

    Cut after k words, a phrase with a occurrences scores floor(2000000 a / (l + r)), where l and r
    count its two parts; its weakest cut counts, of equal ones the first. Phrases that mostly occur
    inside one longer candidate are left out.
    """
    phrases = counts.filter("words is not null")
    longer = (phrases.filter("size(words) > 2")
              .select("lang", F.col("n").alias("whole"), F.explode(F.expr(
                  "flatten(transform(sequence(2, size(words) - 1), k -> transform(sequence(1, size(words) - k + 1), i -> slice(words, i, k))))")).alias("words"))
              .groupBy("lang", "words").agg(F.max("whole").alias("whole")))
    kept = (phrases.filter("size(words) > 1").join(longer, ["lang", "words"], "left")
            .filter(F.expr(f"100 * cast(coalesce(whole, 0) as decimal(20)) < {covered} * cast(n as decimal(20))"))
            .select("lang", "words", F.col("n").alias("a")))
    part = lambda name: phrases.select("lang", F.col("words").alias(f"{name}_words"), F.col("n").alias(name))
    cuts = (kept.withColumn("k", F.explode(F.expr("sequence(1, size(words) - 1)")))
            .withColumns({"l_words": F.expr("slice(words, 1, k)"), "r_words": F.expr("slice(words, k + 1, size(words))")})
            .join(part("l"), ["lang", "l_words"]).join(part("r"), ["lang", "r_words"])
            .withColumn("score", F.expr("(2000000 * cast(a as decimal(20))) div (cast(l as decimal(20)) + r)")))
    return (cuts.groupBy("lang", "words").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut"))
            .select("lang", F.array_join("words", " ").alias("phrase"), "cut.a", "cut.l", "cut.r", "cut.score"))


def top_phrases(docs: DataFrame, top: int = TOP, min_count: int = MIN_COUNT) -> DataFrame:
    """The ``top`` phrases of each language with their rank, counts and the language's number of words ``n``."""
    counts = cut_lineage(count_phrases(docs, min_count))
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    ranked: Callable[..., Window] = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(*best))
    # a language's phrases are first cut down in 64 parts, so that the last step sorts few rows
    some = (score_phrases(counts).withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
            .withColumn("rank", ranked("lang", "part")).filter(F.col("rank") <= top))
    total = counts.filter("words is null").select("lang", "n")
    return (some.withColumn("rank", ranked("lang")).filter(F.col("rank") <= top).join(total, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def collocations_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The strongest phrases of each language of the documents."""
    return top_phrases(spark.read.parquet(f"{sf_dir}/documents.parquet"))
