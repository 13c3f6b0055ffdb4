"""Byte-level BPE encoding and decoding by replaying merges over many words at once.

The distinct words of many texts are laid out as one sequence of tokens. An
inverted index leads from each merge to the positions where it applies; merges
are applied in rank order, each to all its positions together, and only the pairs
beside a merged position are looked up again. Texts are first turned into numbers
of words, and get their ids once the merges of all new words are done.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections import defaultdict
from dataclasses import dataclass
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellsmith.llm.texts import text_slices
from cellsmith.sources.tables import read_table

#: How a text is cut into words before merging.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

#: New words, and bytes of text, after which merges are replayed and ids returned.
NEW_WORDS = 125_000
TEXT_BYTES = 16 << 20
#: Places in words whose pairs are looked up at once.
PLACES = 1 << 18
#: Words whose ids a task remembers; beyond it the memory starts anew.
KEPT_WORDS = 500_000

_SHIFT = np.int64(32)


@dataclass
class Vocabulary:
    """Token bytes by id, and every pair of ids that merges into a token."""

    tokens: list[bytes | None]
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ids: np.ndarray

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id that each pair merges into, or -1."""
        keys = (left.astype(np.int64) << _SHIFT) | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ids[at], -1)


def read_vocabulary(path: str) -> Vocabulary:
    """Read a rank file: one base64 token and its rank per line, every single byte included."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return make_vocabulary(ranks)


def make_vocabulary(ranks: dict[bytes, int]) -> Vocabulary:
    """Index a dictionary from token bytes to rank, which is also the token's id."""
    tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
    pairs = {}
    for token, rank in ranks.items():
        tokens[rank] = token
        for cut in range(1, len(token)):
            left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
            if left is not None and right is not None:
                pairs[(left << 32) | right] = rank
    keys = np.array(sorted(pairs) or [-1], np.int64)
    return Vocabulary(
        tokens,
        np.array([ranks[bytes([b])] for b in range(256)], np.int64),
        keys,
        np.array([pairs.get(int(k), -1) for k in keys], np.int64),
    )


def _merge_alone(word: bytes, vocabulary: Vocabulary) -> list[int]:
    """One word by itself: the lowest-ranked pair first, the leftmost of equals."""
    ids = [int(vocabulary.byte_ids[b]) for b in word]
    while len(ids) > 1:
        merged = vocabulary.merged(np.array(ids[:-1]), np.array(ids[1:]))
        if (merged < 0).all():
            break
        at = int(np.argmin(np.where(merged < 0, np.iinfo(np.int64).max, merged)))
        ids[at : at + 2] = [int(merged[at])]
    return ids


def _distinct(parts: list[np.ndarray]) -> np.ndarray:
    """All different values, in order."""
    values = np.sort(np.concatenate(parts))
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


def replay_merges(words: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words in a row, and how many each word has, by applying each merge to all words at once in rank order."""
    if not words:
        return np.zeros(0, np.int32), np.zeros(0, np.int64)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    owner = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
    ids = vocabulary.byte_ids[np.frombuffer(b"".join(words), np.uint8)].astype(np.int32)
    size = len(ids)
    after = np.arange(1, size + 1, dtype=np.int32)
    before = np.arange(-1, size - 1, dtype=np.int32)
    last = np.append(owner[1:] != owner[:-1], True)
    after[last] = -1
    before[np.append(True, last[:-1])] = -1
    alive = np.ones(size, bool)

    index: dict[int, list[np.ndarray]] = {}
    order: list[int] = []
    odd: set[int] = set()

    def add(left: np.ndarray, current: int) -> None:
        """Index the pairs that start at these positions by the merge that applies."""
        merged = vocabulary.merged(ids[left], ids[after[left]])
        left, merged = left[merged >= 0].astype(np.int32), merged[merged >= 0]
        if not len(left):
            return
        if (early := merged < current).any():  # this word's merges can't wait for their turn
            odd.update(owner[left[early]].tolist())
        by = np.argsort(merged, kind="stable")
        left, merged = left[by], merged[by]
        cuts = np.flatnonzero(np.diff(merged, prepend=-1))
        for rank, at in zip(merged[cuts].tolist(), np.split(left, cuts[1:])):
            if rank not in index:
                index[rank] = []
                heapq.heappush(order, rank)
            index[rank].append(at)

    for part in np.array_split(np.flatnonzero(after >= 0), 1 + size // PLACES):
        add(part, -1)
    while order:
        rank = heapq.heappop(order)
        at = _distinct(index.pop(rank))
        at = at[alive[at] & (after[at] >= 0)]
        at = at[vocabulary.merged(ids[at], ids[after[at]]) == rank]
        if not len(at):
            continue
        # of merges that share a token, the leftmost goes first, then every second one
        start = np.append(True, after[at[:-1]] != at[1:])
        first = np.maximum.accumulate(np.where(start, np.arange(len(at)), 0))
        at = at[(np.arange(len(at)) - first) % 2 == 0]
        gone = after[at]
        # a merge with a neighbour may be due before the next place's turn
        beside = np.concatenate([at[before[at] >= 0], at[after[gone] >= 0]])
        n = np.count_nonzero(before[at] >= 0)
        due = np.concatenate([vocabulary.merged(ids[before[beside[:n]]], np.int64(rank)),
                              vocabulary.merged(np.int64(rank), ids[after[after[beside[n:]]]])])
        if (due := (due >= 0) & (due < rank)).any():
            odd.update(owner[beside[due]].tolist())
        ids[at] = rank
        alive[gone] = False
        after[at] = after[gone]
        follows = after[at] >= 0
        before[after[at[follows]]] = at[follows]
        precedes = before[at] >= 0
        add(_distinct([before[at[precedes]], at[follows]]), rank)

    kept, counts = ids[alive], np.bincount(owner[alive], minlength=len(words))
    ends = np.cumsum(counts)
    parts, done = [], 0
    for i in sorted(odd):
        alone = np.array(_merge_alone(words[i], vocabulary), np.int32)
        parts += [kept[done : ends[i] - counts[i]], alone]
        done, counts[i] = ends[i], len(alone)
    return np.concatenate([*parts, kept[done:]]), counts


class Encoder:
    """Encodes texts, remembering the ids of words it has seen."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN) -> None:
        self.vocabulary = vocabulary
        self.find = regex.compile(pattern).findall
        self.forget()

    def forget(self) -> None:
        """Start with no words."""
        self.numbers: dict[str, int] = defaultdict(count().__next__)  # a new word gets the next number
        self.ids = np.zeros(0, np.int32)
        self.ends = np.zeros(1, np.int64)

    @property
    def new_words(self) -> int:
        return len(self.numbers) - len(self.ends) + 1

    def number_words(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all words, and of how many words each text consists."""
        number = self.numbers.__getitem__
        rows = [np.fromiter(map(number, self.find(text)), np.int32) if text else np.zeros(0, np.int32) for text in texts]
        return np.concatenate([*rows, np.zeros(0, np.int32)]), np.array([len(row) for row in rows], np.int64)

    def merge(self) -> None:
        """Find the ids of all new words."""
        words = [word.encode() for word in islice(self.numbers, len(self.ends) - 1, None)]
        found, counts = replay_merges(words, self.vocabulary)
        self.ids = np.concatenate([self.ids, found])
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(counts))

    def put_together(self, words: np.ndarray, counts: np.ndarray) -> pa.ListArray:
        """The ids of texts, given by their words' numbers."""
        start = self.ends[words]
        lengths = self.ends[words + 1] - start
        end = np.cumsum(lengths)
        at = np.repeat((start - end + lengths).astype(np.int32), lengths)
        at += np.arange(len(at), dtype=np.int32)
        offsets = np.append(0, end)[np.append(0, np.cumsum(counts))]
        return pa.ListArray.from_arrays(offsets.astype(np.int32), self.ids[at])

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        numbered = self.number_words(texts)
        self.merge()
        return self.put_together(*numbered)


def encode(df: DataFrame, vocabulary: Vocabulary, text: str = "text", ids: str = "ids",
           pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Replace column ``text`` by ``ids``, its token ids (array<int>).

    Each match of the split pattern is encoded by itself, without special tokens.
    A null or empty text has no ids. Other columns pass through; a column already
    named ``ids`` is replaced.
    """
    kept = [c for c in df.columns if c not in (text, ids)]
    schema = T.StructType([*(df.schema[c] for c in kept),
                           T.StructField(ids, T.ArrayType(T.IntegerType(), False), False)])

    def run(batches):
        encoder = Encoder(vocabulary, pattern)
        waiting, size = [], 0

        def finished():
            encoder.merge()
            for columns, numbered in waiting:
                yield pa.RecordBatch.from_arrays([*columns, encoder.put_together(*numbered)], [*kept, ids])
            waiting.clear()
            if len(encoder.numbers) > KEPT_WORDS:
                encoder.forget()

        for batch in text_slices(batches, text):
            column = batch.column(text)
            waiting.append(([batch.column(c) for c in kept], encoder.number_words(column.to_pylist())))
            size += pc.sum(pc.binary_length(column)).as_py() or 0
            if size >= TEXT_BYTES or encoder.new_words >= NEW_WORDS:
                yield from finished()
                size = 0
        yield from finished()

    return df.select(*kept, text).mapInArrow(run, schema)


def decode(df: DataFrame, vocabulary: Vocabulary, ids: str = "ids", data: str = "data") -> DataFrame:
    """Add ``data``, the bytes (binary) that the ids in ``ids`` stand for; null ids give no bytes."""
    table = vocabulary.tokens

    @F.arrow_udf(T.BinaryType())
    def joined(column: pa.Array) -> pa.Array:
        tokens = pa.array(table, pa.binary()).take(column.flatten())
        ends = np.cumsum(pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False), dtype=np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(np.append(np.int32(0), ends), tokens), b"")

    return df.withColumn(data, joined(F.col(ids)))


def encoding_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and report both as digests.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas) and
    decoded_sha256 (of the decoded bytes, which equal the text's).
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    vocabulary = read_vocabulary(path)
    encoded = encode(read_table(spark, folder, "documents").select("doc_id", "text"), vocabulary)
    return decode(encoded, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"),
    )
