"""Prepare a document table for language-model training.

Each stage works on all that the one before it kept. The first four return
documents with their columns unchanged; the last adds token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.llm.bpe import decode_tokens, encode_texts, read_rank_file
from clientele.llm.decontamination import drop_contaminated
from clientele.llm.language import fit_languages, identify_languages, is_held_out
from clientele.llm.minhash import drop_near_duplicates
from clientele.llm.toxicity import fit_toxicity, score_toxicity, training_labels
from clientele.session import cut_lineage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score below 0.5."""
    model = fit_toxicity(docs, training_labels(spark, sf_dir))
    return score_toxicity(docs, model).filter("toxicity < 0.5").select(docs.columns)


def drop_without_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which a language was found; null texts and texts without letters go.
    Without labels to learn a language from, all others stay."""
    model = fit_languages(docs.filter(~is_held_out(F.col("doc_id"))))
    found = "language.lang <> 'und'" if model.languages != ["und"] else "language.score > 0"
    return identify_languages(docs, model).filter(found).select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs).select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def add_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with ``token_ids``, ``n_tokens`` and ``lossless``: whether the ids decode to the same text."""
    ranks = read_rank_file()
    decoded = decode_tokens(encode_texts(docs, ranks), ranks)
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return decoded.withColumns({"n_tokens": F.size("token_ids"), "lossless": F.col("decoded") == text}).drop("decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("language identification", drop_without_language),
    ("near duplicates", drop_copies),
    ("benchmark decontamination", drop_benchmark_copies),
    ("byte-level BPE", add_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
