"""Toxicity scores by weak supervision.

Labelled documents only show which words, word beginnings and, in scripts
without spaces, runs of characters go with toxicity; each becomes a voter. A
generative label model then estimates how accurate the voters are and how they
depend on each other, and gives every training document a posterior label. A linear classifier fitted to these labels scores
all documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .shingles import UNSPACED
from .workers import ready_workers

#: Labelled documents that the voters and the classifier are fitted on, at most.
MAX_LABELLED = 20_000
MAX_VOTERS = 1_000
#: Twice the log-likelihood ratio that a voter must reach: chance odds below one in a million.
MIN_EVIDENCE = 24.0
#: Share of a voter's labelled documents that must be toxic; one row either way is smoothed in.
MIN_ACCURACY = 0.9
_STEMS = (4, 5, 6)
_RUNS = (2, 3, 4)
_WORD = re.compile(r"[^\W\d_]+")


def signs_of(text: str | None) -> set[str]:
    """Distinct lower-case words of a whole text and, marked ``~``, their beginnings; in scripts
    written without spaces all runs of two to four characters instead."""
    if not text:
        return set()
    text, runs = text.lower(), set()
    if UNSPACED.search(text):
        found = set(re.findall(f"{UNSPACED.pattern}+", text))
        runs = {run[at:at + k] for run in found for k in _RUNS for at in range(len(run) - k + 1)}
        text = UNSPACED.sub(" ", text)
    words = set(_WORD.findall(text))
    return words | runs | {f"~{w[:k]}" for w in words for k in _STEMS if len(w) >= k}


def _count_signs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts; several rows of a sign are summed by Spark."""
    for batch in batches:
        hits = (Counter(), Counter())
        for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
            hits[toxic].update(signs_of(text.as_py()))
        signs = list(hits[0].keys() | hits[1].keys())
        yield pa.RecordBatch.from_arrays([pa.array(signs, pa.string()), pa.array([hits[1][s] for s in signs], pa.int64()),
                                          pa.array([hits[0][s] for s in signs], pa.int64())], ["sign", "toxic", "clean"])


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        found = signs_of(text)
        total = self.bias + sum(self.weights[s] for s in found & self.weights.keys())
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


@dataclass(frozen=True)
class LabelModel:
    """How often voters vote on toxic and on clean documents, and how they depend on each other.

    Voters form a tree: each but the first depends, within a class, on one other, its ``parent``. ``apart`` and
    ``together`` are the log odds that a vote adds without and with the parent's vote. A voter that
    repeats its parent adds nothing. A silent voter abstains: its signs may belong to another language.
    """

    parent: np.ndarray  # -1 for the first
    prior: float
    apart: np.ndarray
    together: np.ndarray
    silent_rate: float  # of toxicity where no voter votes

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        joint = _with_parent(votes, self.parent)
        odds = np.log(self.prior / (1 - self.prior)) + (votes - joint) @ self.apart + joint @ self.together
        return np.where(votes.any(axis=1), 1 / (1 + np.exp(-np.clip(odds, -50, 50))), self.silent_rate)


def _with_parent(votes: np.ndarray, parent: np.ndarray) -> np.ndarray:
    return votes * votes[:, parent] * (parent >= 0)


def dependency_tree(votes: np.ndarray, weight: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Parent of every voter in the tree with the most mutual information between neighbours, given the class."""
    information = np.zeros((votes.shape[1],) * 2)
    for rows in (toxic == 1, toxic == 0):
        part, n = votes[rows] * weight[rows, None], weight[rows].sum()
        both, alone = part.T @ votes[rows], part.sum(axis=0)
        for joint, a, b in ((both, alone[:, None], alone), (alone[:, None] - both, alone[:, None], n - alone),
                            (alone - both, (n - alone)[:, None], alone), (n - alone[:, None] - alone + both, (n - alone)[:, None], n - alone)):
            joint = np.maximum(joint, 0)
            information += joint * np.log(np.where(joint > 0, joint * n / np.maximum(a * b, 1e-300), 1))
    parent, best = np.full(len(information), -1), information[0].copy()
    source, left = np.zeros(len(information), int), np.arange(len(information)) > 0
    while left.any():
        k = int(np.argmax(np.where(left, best, -np.inf)))
        parent[k], left[k] = source[k], False
        closer = information[k] > best
        source[closer], best[closer] = k, information[k][closer]
    return parent


def fit_label_model(votes: np.ndarray, weight: np.ndarray, toxic: np.ndarray, steps: int = 30) -> LabelModel:
    """Fit to distinct rows of 0/1 ``votes`` that occur ``weight`` times with the label ``toxic``.

    Expectation maximisation refines the rates; the labelled counts are their prior, so that the hidden class stays toxicity.
    """
    parent = dependency_tree(votes, weight, toxic)
    leads, joint = votes[:, parent] * (parent >= 0), _with_parent(votes, parent)
    silent = ~votes.any(axis=1)
    silent_rate = ((weight * toxic)[silent].sum() + 0.5) / (weight[silent].sum() + 1)

    def rates(shares: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        with_lead, hits, n = (np.array([share @ x for share in shares]) for x in (leads, joint, np.ones_like(votes)))
        pooled = (hits.sum(axis=0) + 1e-9) / (with_lead.sum(axis=0) + 1e-9)
        overall = (np.array([share @ votes for share in shares]) + 0.5) / (n + 1)
        rest = n - with_lead + 1
        one = overall * rest / (overall * rest).sum(axis=0)  # one more document, shared out by the overall rates
        alone = np.array([share @ (votes - joint) for share in shares]) + one
        together, apart = np.log((hits + pooled) / (with_lead + 1)), np.log(alone / rest)
        return apart[0] - apart[1], together[0] - together[1]

    labelled = [weight * toxic, weight * (1 - toxic)]
    prior = labelled[0].sum() / weight.sum()
    model = LabelModel(parent, prior, *rates(labelled), silent_rate)
    for _ in range(steps):
        posterior = model.posteriors(votes)
        model = LabelModel(parent, prior, *rates([labelled[0] + weight * posterior, labelled[1] + weight * (1 - posterior)]), silent_rate)
    return model


def fit_linear(votes: np.ndarray, target: np.ndarray, weight: np.ndarray, ridge: float = 0.03, steps: int = 25) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels of rows that count ``weight`` times, by Newton steps; (weights, bias)."""
    rows = np.hstack([votes, np.ones((len(votes), 1), votes.dtype)])
    penalty = np.full(rows.shape[1], ridge)
    penalty[-1] = 1e-6

    def loss(w: np.ndarray) -> float:
        total = rows @ w
        return float(weight @ (np.logaddexp(0, total) - target * total) + penalty @ (w * w) / 2)

    w = np.zeros(rows.shape[1])
    now = loss(w)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -50, 50)))
        bend = (rows * (weight * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ rows + np.diag(penalty)
        move = np.linalg.solve(bend, rows.T @ (weight * (p - target)) + penalty * w)
        while (then := loss(w - move)) > now and np.abs(move).max() > 1e-9:  # a whole step can overshoot
            move /= 2
        if then > now - 1e-9:
            break
        w, now = w - move, then
    return w[:-1], float(w[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Fit on ``labels`` (doc_id, toxic 0/1; nulls are skipped) and the texts of ``docs``.

    At most ``max_labelled`` labelled documents are used, the same ones each time. Equal texts count once,
    as toxic if one of them is; of a repeated doc_id the smallest text counts. Without labels of
    both kinds the model scores every text 0 (or 1, if all labels are 1).
    """
    spark = docs.sparkSession
    ready_workers(spark)
    chosen = (labels.filter("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    # at most max_labelled rows of two numbers; copies of a text are one piece of evidence
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"), F.max("toxic").alias("toxic"))
              .groupBy("text").agg(F.max("toxic").alias("toxic")))
    counts = {r.toxic: r.n for r in sample.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_toxic, n_clean = counts.get(1, 0), counts.get(0, 0)
    if not n_toxic or not n_clean:
        return ToxicityModel({}, 50.0 if n_toxic else -50.0)
    rate = F.lit(n_toxic / (n_toxic + n_clean))
    hits = F.col("toxic") + F.col("clean")
    part = lambda n, share: F.when(n > 0, n * F.log(n / hits / share)).otherwise(0.0)
    voters = (sample.mapInArrow(_count_signs, "sign string, toxic long, clean long").groupBy("sign")
              .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
              .withColumn("evidence", 2 * (part(F.col("toxic"), rate) + part(F.col("clean"), 1 - rate)))
              .filter((F.col("evidence") >= MIN_EVIDENCE) & ((F.col("toxic") + 1) / (hits + 1) >= MIN_ACCURACY))
              .orderBy(F.desc("evidence"), "sign").limit(MAX_VOTERS).collect())
    if not voters:
        return ToxicityModel({}, float(np.log(n_toxic / n_clean)))
    place = {v.sign: k for k, v in enumerate(voters)}

    @F.udf("array<int>")
    def voted(text):
        return sorted(place[s] for s in signs_of(text) & place.keys())

    ballots = sample.select(voted("text").alias("v"), "toxic").groupBy("v", "toxic").agg(F.count(F.lit(1)).alias("n")).collect()
    votes = np.zeros((len(ballots), len(voters)))
    for row, b in zip(votes, ballots):
        row[b.v] = 1
    weight, toxic = (np.array([b[c] for b in ballots], float) for c in ("n", "toxic"))
    label_model = fit_label_model(votes, weight, toxic)
    # a voter that was seen without its parent also counts alone, so that one sign can suffice
    own = np.eye(len(voters))[(votes - _with_parent(votes, label_model.parent)).any(axis=0)]
    votes = np.vstack([votes, own])
    weights, bias = fit_linear(votes, label_model.posteriors(votes), np.append(weight, np.ones(len(own))))
    return ToxicityModel({v.sign: float(w) for v, w in zip(voters, weights)}, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` from 0 to 1. Null and empty texts get the score of a text without signs."""
    ready_workers(docs.sparkSession)

    @F.pandas_udf("double")
    def score(texts):
        return texts.map(model.score).astype("float64")

    return docs.withColumn("toxicity", score(text_col))


def training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity labels apart from the held-out fifth."""
    return spark.read.parquet(f"{sf_dir}/labels.parquet").filter(F.crc32(F.col("doc_id").cast("string")) % 5 != 0)


def toxicity_scores_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document; a fifth of the labels is held out for measuring accuracy."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    scored = score_toxicity(docs, fit_toxicity(docs, training_labels(spark, sf_dir)))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
