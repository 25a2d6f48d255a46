"""Byte-level BPE encoding and decoding with a public rank file.

A rank file lists every token's bytes with its rank. The tokenizers library
works on characters, so each byte is mapped to a printable character first; its
merge list is derived from the ranks. Decoding maps token characters back to
bytes, so ids that end inside a character still give their exact bytes.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from .workers import ready_workers


RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BATCH_BYTES = 1 << 20  # text encoded at a time, which bounds the worker's memory


@functools.cache
def byte_characters() -> list[str]:
    """Character of each byte: printable Latin-1 characters stand for
    themselves, the other bytes take code points from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


def read_ranks(rank_file: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}


@functools.lru_cache(maxsize=2)
def token_bytes(rank_file: bytes) -> list[bytes]:
    """Bytes of each id."""
    ranks = read_ranks(rank_file)
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return table


@functools.lru_cache(maxsize=2)
def load_tokenizer(rank_file: bytes):
    """Tokenizer with the vocabulary of a rank file."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    ranks = read_ranks(rank_file)
    chars = byte_characters()
    names = {token: "".join(chars[b] for b in token) for token in ranks}
    merges = []
    for token in sorted(ranks, key=ranks.__getitem__):
        halves = [(token[:k], token[k:]) for k in range(1, len(token))]
        halves = [(a, b) for a, b in halves if a in ranks and b in ranks]
        merges += [(names[a], names[b]) for a, b in sorted(halves, key=lambda h: (ranks[h[0]], ranks[h[1]]))]
    model = models.BPE({names[t]: r for t, r in ranks.items()}, merges, ignore_merges=True)
    tokenizer = Tokenizer(model)
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
        pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return tokenizer


def _slices(texts: Iterator[str]) -> Iterator[list[str]]:
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= BATCH_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def encode_texts(docs: DataFrame, rank_file: bytes, text_col: str = "text", offsets: bool = False) -> DataFrame:
    """``docs`` with ``token_ids`` (array of int) of each whole text; with
    ``offsets`` also ``token_starts``, the character at which each token
    starts (pieces of one character share it). A null text counts as empty
    and has no tokens. Columns of these names are replaced.
    """
    spark = docs.sparkSession
    ready_workers(spark)
    content = spark.sparkContext.broadcast(rank_file)  # one vocabulary, under 1 MB
    added = ["token_ids", *["token_starts"] * offsets]
    docs = docs.drop(*added)
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(content.value)
        for batch in batches:
            done = 0
            for texts in _slices(t.as_py() or "" for t in batch.column(at)):
                encoded = tokenizer.encode_batch_fast(texts, add_special_tokens=False) if not offsets else \
                    tokenizer.encode_batch(texts, add_special_tokens=False)
                new = [pa.array([np.array(e.ids, np.int32) for e in encoded], pa.list_(pa.int32()))]
                if offsets:
                    new.append(pa.array([[a for a, _ in e.offsets] for e in encoded], pa.list_(pa.int32())))
                part = batch.slice(done, len(texts))
                done += len(texts)
                yield pa.RecordBatch.from_arrays([*part.columns, *new], [*batch.schema.names, *added])

    schema = StructType(list(docs.schema.fields))
    for name in added:
        schema = schema.add(name, ArrayType(IntegerType()))
    return docs.mapInArrow(run, schema)


def decode_tokens(encoded: DataFrame, rank_file: bytes, ids_col: str = "token_ids") -> DataFrame:
    """``encoded`` with ``decoded`` (binary), the exact bytes of the ids. A
    slice of ids may start or end inside a character; cast to string only
    whole texts. Null ids give no bytes."""
    spark = encoded.sparkSession
    ready_workers(spark)
    content = spark.sparkContext.broadcast(rank_file)

    @F.pandas_udf("binary")
    def decode(ids):
        table = token_bytes(content.value)
        return ids.map(lambda x: b"" if x is None else b"".join(map(table.__getitem__, x.tolist())))

    return encoded.withColumn("decoded", decode(ids_col))


def token_digests(encoded: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of encoded and decoded rows."""
    @F.pandas_udf("string")
    def ids_digest(ids):
        return ids.map(lambda x: hashlib.sha256(np.asarray(x, "<u4").tobytes()).hexdigest())

    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          ids_digest("token_ids").alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def read_rank_file(folder: str | None = None) -> bytes:
    """The multilingual rank file of ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        return f.read()


def byte_bpe_round_trip_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document, decode the ids again and return digests of both."""
    ranks = read_rank_file()
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return token_digests(decode_tokens(encode_texts(docs, ranks).drop("text"), ranks))
