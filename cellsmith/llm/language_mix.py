"""Language identification that treats a text as a mixture of languages.

Every language is a distribution over character trigrams. For each text,
expectation-maximisation estimates the share of each language, and the set of
languages is the one with the best likelihood after a penalty per language.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellsmith.llm.texts import text_slices
from cellsmith.sources.tables import read_table

UNDETERMINED = "und"
BUCKETS = 1 << 15
#: Bytes of text whose mixtures are inferred at once; each byte takes about 40 in memory.
INFERRED_BYTES = 1 << 20


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams around each letter of the lower-cased texts, and each one's text number.

    Everything but letters counts as a space; texts are set apart by spaces.
    """
    lowered = [(text or "").lower() + "  " for text in texts]
    points = np.frombuffer(("  " + "".join(lowered)).encode("utf-32-le"), np.uint32)
    owner = np.repeat(np.arange(len(lowered)), [len(text) for text in lowered])
    letter = _letters()[points]
    points = np.where(letter, points, np.uint32(32))
    grams = (points[:-2] * np.uint32(0x9E3779B1) ^ points[1:-1] * np.uint32(0x85EBCA77)
             ^ points[2:] * np.uint32(0xC2B2AE3D))
    grams = (grams ^ (grams >> np.uint32(15))) * np.uint32(0x27D4EB2F) >> np.uint32(17)
    at = np.flatnonzero(letter[1:-1])
    return grams[at].astype(np.int64), owner[np.maximum(at - 1, 0)]


def learn_languages(df: DataFrame, text: str = "text", lang: str = "lang") -> tuple[list[str], np.ndarray]:
    """Trigram probabilities per language from all rows whose language is not null.

    Counts are added up in each task and then across tasks. Returns the sorted
    languages and an array (trigram bucket, language); its size is the number of
    languages times ``BUCKETS``, whatever the number of rows.
    """
    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in text_slices(batches, text):
            names = np.array(batch.column(lang).to_pylist(), object)
            grams, owner = trigrams(batch.column(text).to_pylist())
            for name in set(names):
                found = np.bincount(grams[(names == name)[owner]], minlength=BUCKETS)
                totals[name] = totals.get(name, 0) + found
        for name, found in totals.items():
            seen = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(seen), pa.string()), pa.array(seen), pa.array(found[seen])],
                ["name", "gram", "n"])

    counts = (df.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(text, lang)
              .mapInArrow(count, "name string, gram long, n long")
              .groupBy("name", "gram").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(counts["name"].unique())
    table = np.full((BUCKETS, len(names)), 0.5)
    for i, name in enumerate(names):
        rows = counts[counts["name"] == name]
        table[rows["gram"].to_numpy(), i] += rows["n"].to_numpy()
    return names, table / table.sum(axis=0, keepdims=True)


def _mixture(likely: np.ndarray, n: np.ndarray, starts: np.ndarray, owner: np.ndarray,
             allowed: np.ndarray, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages per text by expectation-maximisation, and log-likelihoods."""
    total = np.add.reduceat(n, starts)
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(rounds):
        joint = likely * shares[owner]
        joint *= (n / joint.sum(axis=1))[:, None]
        shares = np.add.reduceat(joint, starts) / total[:, None]
    fit = np.add.reduceat(n * np.log((likely * shares[owner]).sum(axis=1)), starts)
    return shares, fit


def infer_mixture(texts: list[str | None], table: np.ndarray, penalty: float = 3.0) -> np.ndarray:
    """Language shares per text (text, language); a text without letters has only zeros.

    Languages are tried in the order of their share in a mixture of all of them;
    each one that joins the set must raise the log-likelihood by more than
    ``penalty`` times the logarithm of the number of trigrams.
    """
    size = table.shape[1]
    out = np.zeros((len(texts), size))
    grams, owner = trigrams(texts)
    if not len(grams) or not size:
        return out
    keys, n = np.unique(owner * BUCKETS + grams, return_counts=True)
    texts_of, grams = keys // BUCKETS, keys % BUCKETS
    starts = np.flatnonzero(np.diff(texts_of, prepend=-1))
    rows, owner = texts_of[starts], np.repeat(np.arange(len(starts)), np.diff([*starts, len(keys)]))
    likely, n = table[grams], n.astype(float)
    cost = penalty * np.log(np.add.reduceat(n, starts) + 1)

    shares, _ = _mixture(likely, n, starts, owner, np.ones((len(rows), size)))
    rank = np.argsort(np.argsort(-shares, axis=1, kind="stable"), axis=1)
    best, best_fit = _mixture(likely, n, starts, owner, (rank < 1).astype(float), rounds=1)
    best_fit = best_fit - cost
    for k in range(2, size + 1):
        found, fit = _mixture(likely, n, starts, owner, (rank < k).astype(float))
        fit = fit - k * cost
        better = fit > best_fit
        best[better], best_fit[better] = found[better], fit[better]
    out[rows] = best
    return out


def identify(df: DataFrame, names: list[str], table: np.ndarray, text: str = "text",
             lang: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add the main language of each text, its share (0 to 1) and all shares as ``lang_shares``.

    A null text, one without letters, or any text when no language was learnt is
    ``und`` with score 0. Columns with the added names are replaced.
    """
    added = [lang, score, "lang_shares"]
    kept = [c for c in df.columns if c not in added]
    schema = T.StructType([*(df.schema[c] for c in kept), T.StructField(lang, T.StringType()),
                           T.StructField(score, T.DoubleType()),
                           T.StructField("lang_shares", T.MapType(T.StringType(), T.DoubleType()))])

    def run(batches):
        for batch in text_slices(batches, text, INFERRED_BYTES):
            shares = infer_mixture(batch.column(text).to_pylist(), table)
            top = shares.argmax(axis=1) if names else np.zeros(len(shares), int)
            best = shares.max(axis=1) if names else np.zeros(len(shares))
            main = [names[i] if s > 0 else UNDETERMINED for i, s in zip(top, best)]
            mix = [[(names[j], float(row[j])) for j in np.flatnonzero(row)] for row in shares]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(main, pa.string()),
                 pa.array(np.minimum(best, 1.0)), pa.array(mix, pa.map_(pa.string(), pa.float64()))],
                [*kept, *added])

    return df.select(*kept).mapInArrow(run, schema)


def held_out(remainder: int, parts: int):
    """Whether a document is kept out of training: its id's checksum leaves this remainder."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == remainder


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from the labelled two thirds of them.

    Returns doc_id, held_out, lang_pred, score and lang_shares.
    """
    docs = read_table(spark, folder, "documents")
    names, table = learn_languages(docs.where(~held_out(1, 3)))
    out = identify(docs.select("doc_id", "text"), names, table)
    return out.select("doc_id", held_out(1, 3).alias("held_out"), "lang_pred", "score", "lang_shares")
