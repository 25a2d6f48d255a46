"""Byte-level BPE against the tiktoken library and exact round trips."""

import base64
import os

import pytest
import tiktoken

from clientele.llm.bpe import SPLIT_PATTERN, decode_tokens, encode_texts, read_rank_file

TEXTS = [None, "", " ", "a", "aaaaaaaaaaaaaaaa", "It's 42 café\n\n  über 🙂🙂 naïve\u0085x y", "日本語のテキスト мир",
         "x" * 30_000, "!!!???" * 500, "\t\r\n mixed  　 space ", "<|endoftext|> is text", "It's 42 again", "a" * 7 + "b" * 5]


@pytest.fixture(scope="module")
def ranks():
    return read_rank_file()


def test_ids_equal_tiktoken_and_decode_to_the_text(spark, ranks, sf0001):
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    oracle = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
    texts = TEXTS + [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect()]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, token_ids int")
    rows = decode_tokens(encode_texts(docs, ranks), ranks).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = texts[r.doc_id] or ""
        assert r.token_ids == oracle.encode_ordinary(want)
        assert bytes(r.decoded).decode() == want


def test_slices_inside_a_character_keep_their_bytes(spark, ranks):
    row = encode_texts(spark.createDataFrame([(1, "a\U00020bb7b")], "doc_id long, text string"), ranks, offsets=True).first()
    assert len(row.token_ids) == len(row.token_starts) > 3
    assert sorted(row.token_starts) == row.token_starts
    parts = spark.createDataFrame([(k, [t]) for k, t in enumerate(row.token_ids)] + [(99, None)], "k int, token_ids array<int>")
    got = {r.k: bytes(r.decoded) for r in decode_tokens(parts, ranks).collect()}
    assert b"".join(got[k] for k in range(len(row.token_ids))).decode() == "a\U00020bb7b"
    assert got[99] == b""


def test_empty_table(spark, ranks):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert decode_tokens(encode_texts(none, ranks), ranks).count() == 0
