"""Language identification of mixed-language text.

Every word gets a score per language from its letter trigrams. Only languages
that use the word's script compete. A Viterbi pass over the words of a document
with a penalty for each switch then labels spans, so single odd words don't
start a new one.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .workers import ready_workers


#: Labelled documents the model is fitted on, at most.
MAX_LABELLED = 20_000
GRAM_BITS = 17
SWITCH_PENALTY = 12.0
#: Share of a language's letters that must be in a script for the language to compete there.
SCRIPT_SHARE = 0.01
_CHUNK_CHARS = 1 << 19  # scored at a time
_BATCH_CHARS = 1 << 22  # labelled at a time

# First code point of each range and its script; ranges end where the next begins.
_SCRIPT_RANGES = ((0, "Latin"), (0x370, "Greek"), (0x400, "Cyrillic"), (0x530, "Armenian"), (0x590, "Hebrew"), (0x600, "Arabic"),
                  (0x900, "Devanagari"), (0x980, "Bengali"), (0xA00, "Gurmukhi"), (0xA80, "Gujarati"), (0xB00, "Oriya"), (0xB80, "Tamil"),
                  (0xC00, "Telugu"), (0xC80, "Kannada"), (0xD00, "Malayalam"), (0xD80, "Sinhala"), (0xE00, "Thai"), (0xE80, "Lao"),
                  (0xF00, "Tibetan"), (0x1000, "Myanmar"), (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x1780, "Khmer"),
                  (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "Latin"), (0x3040, "Kana"), (0x3100, "Han"), (0xA000, "Latin"),
                  (0xAC00, "Hangul"), (0xD7B0, "Latin"), (0xF900, "Han"), (0xFB00, "Latin"), (0xFB50, "Arabic"), (0xFF00, "Latin"), (0x20000, "Han"))
SCRIPTS = sorted({name for _, name in _SCRIPT_RANGES})
_STARTS = np.array([start for start, _ in _SCRIPT_RANGES])
_SCRIPT_AT = np.array([SCRIPTS.index(name) for _, name in _SCRIPT_RANGES], np.int8)


@functools.cache
def _letters() -> np.ndarray:
    """Whether a code point is a letter or a mark on one."""
    return np.fromiter((unicodedata.category(chr(c))[0] in "LM" for c in range(0x32000)), bool, 0x32000)


def words_and_grams(texts: list[str]) -> tuple[np.ndarray, ...]:
    """Of all letter runs in order: text, start and length in characters, script; and per letter: trigram."""
    joined = np.frombuffer(("\n" + "\n".join(texts) + "\n").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    table = _letters()
    letter = table[np.minimum(joined, len(table) - 1)]
    code = np.where(letter, joined, 0).astype(np.uint32)
    gram = (code[:-2] * np.uint32(0x9E3779B1) + code[1:-1]) * np.uint32(0x85EBCA77) + code[2:]
    gram = ((gram * np.uint32(0xC2B2AE3D)) >> np.uint32(32 - GRAM_BITS))[letter[1:-1]]
    starts = np.flatnonzero(letter[1:] & ~letter[:-1]) + 1
    ends = np.flatnonzero(~letter[1:] & letter[:-1]) + 1
    firsts = np.cumsum([1, *(len(t.lower()) + 1 for t in texts)])
    text = np.searchsorted(firsts, starts, "right") - 1
    return text, starts - firsts[text], ends - starts, _SCRIPT_AT[np.searchsorted(_STARTS, joined[starts], "right") - 1], gram


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_odds: np.ndarray  # trigram x language
    allowed: np.ndarray  # script x language

    def word_scores(self, length: np.ndarray, script: np.ndarray, gram: np.ndarray) -> np.ndarray:
        at = np.cumsum(length) - length
        scores = np.add.reduceat(self.log_odds[gram], at, axis=0) if len(at) else np.zeros((0, len(self.languages)), np.float32)
        scores[~self.allowed[script]] = -1e4
        return scores


def best_path(scores: np.ndarray, counts: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """Viterbi label of each word. ``counts`` words belong to each document;
    all documents take a step at once, the longest ones go on alone."""
    order = np.argsort(-counts, kind="stable")
    first, sorted_counts = (np.cumsum(counts) - counts)[order], counts[order]
    longest = int(sorted_counts[0]) if len(counts) else 0
    active = np.searchsorted(-sorted_counts, -np.arange(1, longest + 1), "right")
    total = np.zeros((len(counts), scores.shape[1]))
    came_from = np.zeros(scores.shape, np.int16)
    stay = np.arange(scores.shape[1], dtype=np.int16)
    for t, n in enumerate(active.tolist()):
        now, at = total[:n], first[:n] + t
        if t:
            top = now.argmax(axis=1)
            jump = now.max(axis=1)[:, None] - penalty
            came_from[at] = np.where(jump > now, top[:, None], stay)
            np.maximum(now, jump, out=now)
        now += scores[at]
    labels, state = np.zeros(len(scores), np.int16), total.argmax(axis=1)
    for t in range(longest - 1, -1, -1):
        n = active[t]
        at = first[:n] + t
        labels[at] = state[:n]
        state[:n] = came_from[at, state[:n]]
    return labels


def label_texts(model: LanguageModel, texts: list[str]) -> list[tuple[str, float, list[tuple[int, int, str]]]]:
    """(language, share of the letters in it, spans) of each text; ``und`` without letters."""
    parts, held, size, base = [], [], 0, 0
    for k, text in enumerate(texts):
        held.append(text)
        size += len(text)
        if size >= _CHUNK_CHARS or k == len(texts) - 1:
            doc, start, length, script, gram = words_and_grams(held)
            parts.append((doc + base, start, length, model.word_scores(length, script, gram)))
            held, size, base = [], 0, k + 1
    doc, start, length, scores = (np.concatenate(p) for p in zip(*parts))
    counts = np.bincount(doc, minlength=len(texts))
    labels = best_path(scores, counts)
    n = len(model.languages)
    letters = np.bincount(doc * n + labels, length, len(texts) * n).reshape(len(texts), n)
    turn = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (labels[1:] != labels[:-1])]) if len(doc) else np.zeros(0, int)
    last = np.r_[turn[1:], len(doc)] - 1
    spans: list[list[tuple[int, int, str]]] = [[] for _ in texts]
    for a, b in zip(turn[:len(last)].tolist(), last.tolist()):
        spans[doc[a]].append((int(start[a]), int(start[b] + length[b]), model.languages[labels[a]]))
    return [(model.languages[row.argmax()], float(row.max() / row.sum()), own) if row.any() and any(map(str.isalpha, text)) else ("und", 0.0, [])
            for row, own, text in zip(letters, spans, texts)]


def fit_languages(labelled: DataFrame, max_labelled: int = MAX_LABELLED) -> LanguageModel:
    """Fit on rows with ``doc_id``, ``text`` and ``lang``; at most ``max_labelled``, the same ones each time."""
    spark = labelled.sparkSession
    ready_workers(spark)
    labelled = labelled.filter("text is not null and lang is not null and doc_id is not null")
    chosen = labelled.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams: dict[str, np.ndarray] = {}
        scripts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
                _, _, length, script, gram = words_and_grams([text.as_py()])
                grams[lang] = grams.get(lang, 0) + np.bincount(gram, minlength=1 << GRAM_BITS)
                scripts[lang] = scripts.get(lang, 0) + np.bincount(script, length, len(SCRIPTS))
        for lang, n in grams.items():
            both = np.concatenate([n, scripts[lang].astype(np.int64)])
            hit = np.flatnonzero(both)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(hit), pa.string()), pa.array(hit), pa.array(both[hit])], ["lang", "feature", "n"])

    # the sample is max_labelled ids; the counts are at most languages x features
    rows = (labelled.join(F.broadcast(chosen), "doc_id", "left_semi").select("text", "lang").mapInArrow(count, "lang string, feature long, n long")
            .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    both = np.zeros(((1 << GRAM_BITS) + len(SCRIPTS), max(1, len(languages))))
    both[rows["feature"].to_numpy(int), [languages.index(x) for x in rows["lang"]]] = rows["n"].to_numpy(float)
    grams, scripts = both[:1 << GRAM_BITS] + 0.1, both[1 << GRAM_BITS:]
    odds = np.log(grams / grams.sum(axis=0))
    odds -= odds.mean(axis=1, keepdims=True)
    allowed = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1)
    allowed[~allowed.any(axis=1)] = True  # a script that no learned language uses rules none out
    return LanguageModel(languages or ["und"], odds.astype(np.float32), allowed)


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``language`` = (lang, score, spans); a column of this name is replaced.

    ``lang`` has the largest share of the text's letters and ``score`` is that
    share; ``spans`` lists (start, end, lang) in characters of the lower-cased
    text. Null texts and texts without letters get ``und``, 0 and no spans.
    """
    spark = docs.sparkSession
    ready_workers(spark)
    shared = spark.sparkContext.broadcast(model)  # fixed size for each language

    @F.pandas_udf("lang string, score double, spans array<struct<start:int,end:int,lang:string>>")
    def label(texts):
        import pandas as pd

        out, held, size = [], [], 0
        for text in texts:
            held.append(text or "")
            size += len(held[-1])
            if size >= _BATCH_CHARS:
                out += label_texts(shared.value, held)
                held, size = [], 0
        if held:
            out += label_texts(shared.value, held)
        spans = [[{"start": a, "end": b, "lang": c} for a, b, c in s] for _, _, s in out]
        return pd.DataFrame({"lang": [o[0] for o in out], "score": [o[1] for o in out], "spans": spans})

    return docs.withColumn("language", label(text_col))


def is_held_out(doc_id: Column) -> Column:
    """A quarter of the ids, which no model is fitted on."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def language_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every document; a quarter is held out for measuring accuracy."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = fit_languages(docs.select("doc_id", "text", "lang").filter(~is_held_out(F.col("doc_id"))))
    return (identify_languages(docs.select("doc_id", "text"), model)
            .select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"),
                    F.size("language.spans").alias("n_spans")))
