"""Context-triggered piecewise hashing: fingerprints that stay alike when a text is edited.

A rolling hash over seven bytes decides where a text is cut, so an edit moves
only the cuts beside it. Each piece gives one character of the signature. The
block size, a power of two, grows with the text until at most 64 pieces are
left; a second signature at twice that size lets neighbouring sizes be compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellsmith.llm.texts import SequenceHashes, mix

CONTEXT = 7
MAX_PIECES = 64
#: Text hashed at once; a longer single text is hashed whole. Each of its bytes takes several 8-byte numbers.
SLICE_BYTES = 1 << 20
ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)


def _signature(cuts: np.ndarray, start: int, end: int, hashes: SequenceHashes) -> str:
    edges = np.unique(np.concatenate([[start], cuts + 1, [end]]))
    pieces = mix(hashes.runs(edges[:-1], edges[1:]))
    return ALPHABET[(pieces >> np.uint64(58)).astype(np.int64)].tobytes().decode()


def fingerprints(texts: list[bytes | None]) -> list[str]:
    """``size:signature:signature at twice the size`` per text; null counts as empty, ``0::``."""
    texts = [text or b"" for text in texts]
    data = np.frombuffer(b"".join(texts), np.uint8).astype(np.uint64)
    hashes = SequenceHashes(mix(data + np.uint64(0x51ED270B)))
    rolling = mix(hashes.windows(CONTEXT))
    # A cut of level n, one byte in 2**n, holds at all block sizes up to 2**n.
    level = np.zeros(len(data), np.int64)
    level[CONTEXT - 1 :] = 64 - np.frexp(rolling.astype(np.float64))[1]
    out, start = [], 0
    for text in texts:
        end = start + len(text)
        if start == end:
            out.append("0::")
            continue
        own = level[start:end]
        own[: CONTEXT - 1] = 0
        at_least = np.bincount(own, minlength=2)[::-1].cumsum()[::-1]
        size = max(1, int(np.argmax(np.append(at_least, 0) < MAX_PIECES)))
        cuts = np.flatnonzero(own >= size)
        coarse = cuts[own[cuts] > size]
        out.append(f"{size}:{_signature(cuts + start, start, end, hashes)}"
                   f":{_signature(coarse + start, start, end, hashes)}")
        start = end
    return out


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text column, computed over whole Arrow batches."""
    @F.arrow_udf(T.StringType())
    def run(column: pa.Array) -> pa.Array:
        out: list[str] = []
        part: list[bytes | None] = []
        held = 0
        for data in column.cast(pa.large_binary()):
            part.append(data.as_py())
            held += len(part[-1] or b"")
            if held >= SLICE_BYTES:
                out += fingerprints(part)
                part, held = [], 0
        return pa.array(out + fingerprints(part), pa.string())

    return run(text)


def likeness(one: Column, other: Column) -> Column:
    """How alike two fingerprints are, 0 to 1, by the edit distance of their signatures.

    Signatures are compared at equal block sizes; texts whose sizes are more than
    one step apart have likeness 0. Equal fingerprints have 1.
    """
    def near(a: Column, b: Column) -> Column:
        longest = F.greatest(F.length(a), F.length(b))
        return F.when(longest > 0, 1 - F.levenshtein(a, b) / longest).otherwise(F.lit(0.0))

    a, b = F.split(one, ":"), F.split(other, ":")
    step = a[0].cast("int") - b[0].cast("int")
    return (F.when(one == other, F.lit(1.0))
            .when(step == 0, F.greatest(near(a[1], b[1]), near(a[2], b[2])))
            .when(step == 1, near(a[1], b[2]))
            .when(step == -1, near(a[2], b[1]))
            .otherwise(F.lit(0.0)))


def compare_texts(df: DataFrame, text: str, others: dict[str, str]) -> DataFrame:
    """Add ``fingerprint`` of ``text`` and, for each other text column, its fingerprint and likeness.

    ``others`` maps a text column to the name of its likeness; the other text's
    fingerprint is named after it, ``<column>_fingerprint``. Null texts count as
    empty. Columns with the added names are replaced.
    """
    df = df.withColumns({"fingerprint": fingerprint(F.col(text))}
                        | {f"{other}_fingerprint": fingerprint(F.col(other)) for other in others})
    return df.withColumns({name: likeness(F.col("fingerprint"), F.col(f"{other}_fingerprint"))
                           for other, name in others.items()})
