"""Encoding equals the reference tokenizer library and decodes back to the same bytes."""

from __future__ import annotations

import gc
import os
import tracemalloc

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cellsmith.llm.byte_pairs import (RANKS_FILE, SPLIT_PATTERN, Encoder, decode, encode,
                                      encoding_digests, make_vocabulary, read_vocabulary)


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))


@pytest.fixture(scope="module")
def library(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens) if token is not None}
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


# Made-up texts: repeated letters, mixed scripts, white space, special-token look-alikes.
TEXTS = [None, "", " ", "a", "aaaaaaaaaaaaaaa aaaa", "It's 12345 o'clock,  isn't it?\n\n  Yes\t",
         "naïve Übergröße 東京都 🙂🙂", "<|endoftext|> x", "  x\u0000y", "lalalalala" * 500,
         "It's 12345 o'clock,  isn't it?\n\n  Yes\t"]


def test_equals_library_and_round_trips(spark, vocabulary, library):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "id int, text string, ids string")
    rows = decode(encode(df, vocabulary), vocabulary).orderBy("id").collect()
    for row, text in zip(rows, TEXTS):
        assert row.ids == library.encode_ordinary(text or "")
        assert bytes(row.data) == (text or "").encode()


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(max_size=60), max_size=5))
def test_any_text(vocabulary, library, texts):
    got = Encoder(vocabulary).encode(texts).to_pylist()
    assert got == [library.encode_ordinary(t) for t in texts]


@settings(max_examples=200, deadline=None)
@given(st.permutations(["ab", "bc", "abc", "ca", "aa", "aaa", "cab", "bca"]), st.text("abc", max_size=12))
def test_any_merge_order(merges, text):
    """Ranks in an order that no training would give still apply the lowest rank first."""
    ranks = {bytes([b]): b for b in range(256)} | {m.encode(): 256 + i for i, m in enumerate(merges)}
    library = tiktoken.Encoding("tiny", pat_str=r"\w+", mergeable_ranks=ranks, special_tokens={})
    got = Encoder(make_vocabulary(ranks), r"\w+").encode([text]).to_pylist()
    assert got == [library.encode_ordinary(text)]


def test_memory_of_many_words(vocabulary):
    """Made-up words, each used once: merging them takes little memory, and forgotten words take none."""
    text = " ".join("".join(chr(97 + i // 26**k % 26) for k in range(4)) + "ing" for i in range(100_000))
    gc.collect()
    gc.disable()
    tracemalloc.start()
    try:
        encoder = Encoder(vocabulary)
        encoder.encode([text])
        encoder.forget()
        kept, most = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
        gc.enable()
    assert kept < 1 << 20
    assert most < 64 << 20


def test_empty_table_and_digests(spark, vocabulary, sf0001):
    empty = spark.createDataFrame([], "id int, text string")
    assert encode(empty, vocabulary).count() == 0
    rows = encoding_digests(spark, sf0001)
    originals = spark.read.parquet(f"{sf0001}/documents.parquet").selectExpr(
        "doc_id", "sha2(cast(coalesce(text, '') as binary), 256) as sha")
    assert rows.join(originals, "doc_id").where("decoded_sha256 = sha").count() == originals.count()
