"""Removal of byte strings that occurred before, found by sorting suffixes.

Only stretches that may recur are sorted. Every window of ``WINDOW`` bytes has an anchor, its
run of ``GRAM`` bytes with the smallest hash, so equal windows have equal anchors and neighbouring
windows mostly share one. A stretch is a run of windows with one anchor; if its anchor occurs once
in the corpus, so do its windows. Of stretches that are equal throughout, the first stands for all,
and the others are repeats. Where stretches with one anchor differ, their texts are dealt by anchor
into shards, and ``suffix_order`` finds the repeated windows of each shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsmith.llm.suffix_order import WINDOW, repeated_windows
from cellsmith.llm.texts import SequenceHashes, mix, text_slices
from cellsmith.sources.tables import read_table, stored

GRAM = 24
#: Windows per stretch, and windows whose hashes are held at a time.
STRETCH = 512
CHUNK = 1 << 20
#: Text of the stretches in one shard.
SHARD_BYTES = 16 << 20

_FACTORS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def _sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The least or largest of every ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def find_stretches(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Stretches of texts laid out one after the other: first byte, windows, anchor and hash of the whole.

    ``ends`` holds where texts end. Anchors that occur again close by, as in periodic text, are
    returned in addition, with no windows.
    """
    width = WINDOW - GRAM + 1
    count = len(data) - WINDOW + 1
    if count <= 0:
        return (np.zeros(0, np.int64),) * 4
    words = np.lib.stride_tricks.as_strided(np.concatenate([data, np.zeros(8, np.uint8)])[:8].view("<u8"), (len(data),), (1,))
    n = len(data) - GRAM + 1
    grams = words[:n] * _FACTORS[0]
    for i in range(1, GRAM // 8):
        grams += words[8 * i : 8 * i + n] * _FACTORS[i]
    grams = mix(grams)
    least = _sliding(np.minimum, grams, width)
    inside = np.ones(count, bool)
    for end in ends[ends < len(data)]:
        inside[max(0, end - WINDOW + 1) : end] = False
    change = least[1:] != least[:-1]
    first = np.flatnonzero(inside & np.append(True, change | ~inside[:-1]))
    windows = np.flatnonzero(inside & np.append(change | ~inside[1:], True)) - first + 1
    parts = -(-windows // STRETCH)
    if (parts > 1).any():
        part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        first, left = np.repeat(first, parts) + part * STRETCH, np.repeat(windows, parts) - part * STRETCH
        windows = np.minimum(left, STRETCH)
    whole = mix(SequenceHashes(grams).runs(first, first + windows + width - 1) + windows.astype(np.uint64))
    anchors = np.flatnonzero(_sliding(np.maximum, np.pad(least, width - 1), width) == grams)
    value = grams[anchors]
    again = np.unique(value[1:][(value[1:] == value[:-1]) & (np.diff(anchors) <= width)])
    none = np.zeros(len(again), np.int64)
    return (np.append(first, none), np.append(windows, none), np.append(least[first], again).view(np.int64),
            np.append(whole.view(np.int64), none))


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes as one array, and where each text begins and the last one ends."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _stretches(batches):
    for batch in text_slices(batches):
        data, offsets = _bytes_of(batch.column("text"))
        ids = batch.column("doc_id").to_numpy()
        for low in range(0, max(1, len(data) - WINDOW + 1), CHUNK):
            part = data[low : low + CHUNK + WINDOW - 1]
            ends = offsets[np.searchsorted(offsets, low, "right") : np.searchsorted(offsets, low + len(part))] - low
            first, windows, anchor, whole = find_stretches(part, ends)
            row = np.minimum(np.searchsorted(offsets, first + low, "right") - 1, len(ids) - 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (anchor, whole, ids[row], first + low - offsets[row], windows.astype(np.int32))],
                ["anchor", "whole", "doc_id", "start", "n"])


def _texts_of_stretches(batches):
    """The bytes of each wanted stretch."""
    for batch in text_slices(batches):
        data, offsets = _bytes_of(batch.column("text"))
        wanted = batch.column("wanted")
        owner = np.repeat(np.arange(batch.num_rows), wanted.value_lengths().to_numpy())
        wanted = wanted.flatten()
        start, n = (wanted.field(c).to_numpy() for c in ("start", "n"))
        at = offsets[owner] + start
        whole = data.tobytes()
        pieces = pa.array([whole[a : a + size] for a, size in zip(at.tolist(), (n + WINDOW - 1).tolist())], pa.binary())
        yield pa.RecordBatch.from_arrays([wanted.field("anchor"), batch.column("doc_id").take(pa.array(owner)), wanted.field("start"), pieces],
                                         ["anchor", "doc_id", "start", "piece"])


def _repeats_in_shard(batches):
    """Runs of windows that occurred before, in a partition's stretches, ordered by document and place."""
    ids, starts, sizes, texts = [], [], [], []
    for batch in batches:
        data, offsets = _bytes_of(batch.column("piece"))
        size = np.diff(offsets)
        # every byte one higher, and a zero after each piece; no byte of UTF-8 is 255
        text = np.zeros(len(data) + len(size), np.uint8)
        text[np.arange(len(data)) + np.repeat(np.arange(len(size)), size)] = data + np.uint8(1)
        texts.append(text)
        sizes.append(size + 1)
        ids.append(batch.column("doc_id").to_numpy())
        starts.append(batch.column("start").to_numpy())
    if not texts:
        return
    ids, starts, sizes = map(np.concatenate, (ids, starts, sizes))
    marks = repeated_windows(np.concatenate(texts))
    edges = np.flatnonzero(np.diff(marks.view(np.int8), prepend=0, append=0))
    first, n = edges[::2], np.diff(edges)[::2]
    begin = np.cumsum(sizes) - sizes
    piece = np.searchsorted(begin, first, "right") - 1
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[piece], starts[piece] + first - begin[piece], n.astype(np.int32))],
                                     ["doc_id", "start", "n"])


def _without_repeats(batches):
    """Texts without the bytes that their repeated windows cover."""
    for batch in text_slices(batches):
        rows = []
        texts = pc.fill_null(batch.column("text").cast(pa.large_binary()), b"")
        repeats = batch.column("repeats")
        for text, size, found in zip(texts, pc.binary_length(texts).to_pylist(), repeats):
            if not found.is_valid:
                rows.append((size, 0, 0, text.as_py()))
                continue
            start, n = (found.values.field(c).to_numpy() for c in ("start", "n"))
            by = np.argsort(start)
            start = start[by]
            end = np.maximum.accumulate(start + n[by] + WINDOW - 1)
            fresh = np.append(True, start[1:] > end[:-1])
            start, end = start[fresh], end[np.append(fresh[1:], True)]
            text = text.as_py()
            kept = b"".join(text[a:b] for a, b in zip([0, *end.tolist()], [*start.tolist(), size]))
            rows.append((size, size - len(kept), len(start), kept))
        columns = zip(*rows) if rows else ([], [], [], [])
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns, kinds)],
                                         ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Remove every byte covered by ``WINDOW`` bytes that also start earlier.

    Needs doc_id (unique whole numbers) and text; other columns are ignored. Earlier means in a
    document with a smaller doc_id, or further ahead in the same one. Strings are judged on the input
    and never cross documents. Returns doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and
    kept, the rest as binary, since a cut may fall within a character. Null texts count as empty.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    stretches = docs.mapInArrow(_stretches, "anchor long, whole long, doc_id long, start long, n int")
    own = F.when(F.col("n") > 0, F.col("whole"))
    anchors = (stretches.groupBy("anchor")
               .agg(F.count("*").alias("copies"), F.min(own).alias("least"), F.max(own).alias("most"), F.min("n").alias("n"))
               .where("copies > 1").select("anchor", (F.expr("least != most or n = 0")).alias("mixed")))
    found = stored(stretches.where("n > 0").join(anchors, "anchor"), "byte-stretches")

    place = F.struct("doc_id", "start")
    first = found.groupBy("anchor", "whole").agg(F.min(F.struct("doc_id", "start", "n", "mixed")).alias("first"))
    copies = (found.join(first.select("anchor", "whole", "first.doc_id", "first.start").toDF("anchor", "whole", "d", "s"), ["anchor", "whole"])
              .where(place != F.struct(F.col("d").alias("doc_id"), F.col("s").alias("start"))).select("doc_id", "start", "n"))
    size = found.where("mixed").agg(F.sum(F.col("n") + WINDOW)).first()[0] or 0
    wanted = (first.where("first.mixed").select("anchor", "first.doc_id", "first.start", "first.n")
              .groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "n")).alias("wanted")))
    pieces = docs.join(wanted, "doc_id").mapInArrow(_texts_of_stretches, "anchor long, doc_id long, start long, piece binary")
    shards = pieces.repartition(1 + size // SHARD_BYTES, "anchor").sortWithinPartitions("doc_id", "start")
    repeats = (shards.mapInArrow(_repeats_in_shard, "doc_id long, start long, n int").unionByName(copies)
               .groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("repeats")))
    return docs.join(repeats, "doc_id", "left").mapInArrow(
        _without_repeats, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes removed from every document because they occurred before, and a digest of the rest."""
    kept = remove_repeated_bytes(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
