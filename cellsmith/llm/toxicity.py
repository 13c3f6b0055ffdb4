"""Toxicity scores from averaged subword embeddings and a linear softmax.

A word is the bag of its character n-grams, so a misspelling never seen in
training shares most of its vectors with the word it hides. Embeddings and the
softmax are trained together. One insult in a long text would vanish in the
text's average, so averages are taken over passages and the most toxic passage
speaks for the text.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellsmith.llm.language_mix import held_out
from cellsmith.llm.texts import SequenceHashes, split_words, text_slices
from cellsmith.sources.tables import read_table

BUCKET_BITS = 18
SIZES = (3, 4, 5)
PASSAGE_WORDS = 3
#: About as many labelled rows are used for training, drawn by a hash of their id.
TRAINING_ROWS = 4_000


def word_parts(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams of each word within ``<word>``, and where each word's begin."""
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    data = np.frombuffer(b"<" + b"><".join(words) + b">", np.uint8).astype(np.uint64)
    hashes = SequenceHashes((data + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93))
    owner = np.repeat(np.arange(len(words)), sizes)
    buckets, owners = [], []
    for size in SIZES:
        grams = hashes.windows(size)
        inside = np.flatnonzero(owner[: len(grams)] == owner[size - 1 :]) if len(grams) else []
        grams = grams[inside]
        grams = (grams ^ (grams >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9 + 2 * size)
        buckets.append((grams >> np.uint64(64 - BUCKET_BITS)).astype(np.int32))
        owners.append(owner[inside])
    buckets, owners = np.concatenate(buckets), np.concatenate(owners)
    by = np.argsort(owners, kind="stable")
    return buckets[by], np.searchsorted(owners[by], np.arange(len(words) + 1))


def passages(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word of every passage, and each passage's text; a text without words has none."""
    per_text = -(-counts // PASSAGE_WORDS)
    owner = np.repeat(np.arange(len(counts)), per_text)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    return (np.cumsum(counts) - counts)[owner] + within * PASSAGE_WORDS, owner


def train(texts: list[bytes], toxic: np.ndarray, dim: int = 4, epochs: int = 24,
          rate: float = 0.3, seed: int = 7) -> np.ndarray:
    """Learn embeddings and softmax; returns each bucket's share in the toxic logit and the bias.

    The first epochs average over all passages of a text; then each text is
    represented by its most toxic passage. Steps are Adam steps over all rows.
    """
    random = np.random.default_rng(seed)
    words, counts = split_words(pa.array(texts, pa.binary()), lower=True)
    codes, distinct = pd.factorize(words)
    parts, begin = word_parts(distinct)
    n_parts = np.diff(begin).astype(np.float32)
    part_word = np.repeat(np.arange(len(distinct)), np.diff(begin))
    seen, parts = np.unique(parts, return_inverse=True)
    by_part = np.argsort(parts, kind="stable")
    part_starts = np.searchsorted(parts[by_part], np.arange(len(seen)))
    starts, owner = passages(counts)
    lengths = np.diff([*starts, len(words)]).astype(np.float32)
    used = np.flatnonzero(counts)
    first = np.searchsorted(owner, used)
    per_text = np.diff([*first, len(owner)])

    vectors = random.normal(0, 0.1, (len(seen), dim)).astype(np.float32)
    softmax = random.normal(0, 1, (dim, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    state = [[np.zeros_like(x), np.zeros_like(x)] for x in (vectors, softmax, bias)]
    target = np.eye(2, dtype=np.float32)[toxic[used]]
    everywhere = np.repeat(1 / per_text, per_text).astype(np.float32)

    for epoch in range(epochs):
        word_vectors = np.add.reduceat(vectors[parts], begin[:-1]) / n_parts[:, None]
        means = np.add.reduceat(word_vectors[codes], starts) / lengths[:, None]
        weight = everywhere
        if epoch >= 5:
            gap = means @ (softmax[:, 1] - softmax[:, 0])
            weight = np.zeros(len(starts), np.float32)
            weight[np.lexsort((-gap, owner))[first]] = 1
        bags = np.add.reduceat(means * weight[:, None], first)
        logits = bags @ softmax + bias
        chance = np.exp(logits - logits.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        error = (chance - target) / len(used)
        # only passages that stand for their text pass the error on to their words
        live = np.flatnonzero(weight)
        passage_grad = np.repeat(error @ softmax.T, per_text, axis=0)[live] * (weight / lengths)[live, None]
        sizes = lengths[live].astype(np.int64)
        at = np.repeat(starts[live] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        spread = np.repeat(passage_grad, sizes, axis=0)
        word_grad = np.stack([np.bincount(codes[at], column, len(distinct)) for column in spread.T], axis=1)
        word_grad = (word_grad / n_parts[:, None]).astype(np.float32)
        grads = (np.add.reduceat(word_grad[part_word[by_part]], part_starts), bags.T @ error, error.sum(axis=0))
        for value, grad, (mean, square) in zip((vectors, softmax, bias), grads, state):
            mean += 0.1 * (grad - mean)
            square += 0.01 * (grad * grad - square)
            step = epoch + 1
            value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    shares = np.zeros((1 << BUCKET_BITS) + 1, np.float32)
    shares[seen] = vectors @ (softmax[:, 1] - softmax[:, 0])
    shares[-1] = bias[1] - bias[0]
    return shares


def learn_toxicity(df: DataFrame, text: str = "text", label: str = "toxic") -> np.ndarray | None:
    """Train on all rows of ``df``, a bounded sample, in one task; None without both labels."""
    def run(batches):
        rows = [row for batch in batches for row in batch.to_pylist()]
        toxic = np.array([row[label] for row in rows], int)
        if len(set(toxic.tolist())) == 2 and any((row[text] or "").split() for row in rows):
            model = train([(row[text] or "").encode() for row in rows], toxic)
            yield pa.RecordBatch.from_arrays([pa.array([model.tobytes()], pa.binary())], ["model"])

    rows = (df.where(F.col(label).isin(0, 1)).select(text, label).repartition(1)
            .mapInArrow(run, "model binary").collect())
    return np.frombuffer(rows[0].model, np.float32) if rows else None


def score_texts(texts: pa.Array, model: np.ndarray) -> np.ndarray:
    """The chance that each text is toxic; a text without words has that of the bias alone."""
    words, counts = split_words(texts, lower=True)
    logits = np.full(len(texts), float(model[-1]))
    if len(words):
        codes, distinct = pd.factorize(words)
        parts, begin = word_parts(distinct)
        shares = np.append(0, np.cumsum(model[parts], dtype=np.float64))
        per_word = (shares[begin[1:]] - shares[begin[:-1]]) / np.maximum(np.diff(begin), 1)
        starts, owner = passages(counts)
        means = np.add.reduceat(per_word[codes], starts) / np.diff([*starts, len(words)])
        used = np.flatnonzero(counts)
        logits[used] += np.maximum.reduceat(means, np.searchsorted(owner, used))
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def score(df: DataFrame, model: np.ndarray | None, text: str = "text", out: str = "score") -> DataFrame:
    """Replace column ``text`` by ``out``, the chance (0 to 1) that it is toxic.

    Null and empty texts get the score of no words at all; without a model every
    score is 0. A column already named ``out`` is replaced.
    """
    kept = [c for c in df.columns if c not in (text, out)]
    if model is None:
        return df.select(*kept, F.lit(0.0).alias(out))
    schema = T.StructType([*(df.schema[c] for c in kept), T.StructField(out, T.DoubleType())])

    def run(batches):
        for batch in text_slices(batches, text):
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(score_texts(batch.column(text), model))],
                [*kept, out])

    return df.select(*kept, text).mapInArrow(run, schema)


def document_toxicity(spark: SparkSession, folder: str, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Score every document for toxicity as ``labels.toxic`` marks it.

    A quarter of the documents is never used for training. Returns doc_id,
    held_out, score and predicted (1 from a score of 0.3).
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(F.col("toxic").isNotNull() & ~held_out(2, 4))
    share = min(1.0, training_rows / max(1, labels.count()))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20))
    sample = docs.where(drawn & ~held_out(2, 4)).join(labels.where(drawn).select("doc_id", "toxic"), "doc_id")
    out = score(docs, learn_toxicity(sample))
    return out.select("doc_id", held_out(2, 4).alias("held_out"), "score",
                      (F.col("score") >= 0.3).cast("int").alias("predicted"))
