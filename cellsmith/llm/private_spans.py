"""Personal data in texts, found by a semi-Markov conditional random field.

The model scores whole spans (how many digits, which separators, whether the
card checksum holds) instead of single characters, and dynamic programming picks
boundaries and kinds together, with a limit on the parts of an entity. Strictly
formatted data is always kept; what the model adds are looser forms, such as a
phone number without its country code or an address spelt "name at host dot com".
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellsmith.llm.texts import text_slices
from cellsmith.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: Parts (words, numbers, single signs) that an entity may have at most.
MAX_PARTS = 24
#: About as many documents are searched for training examples, drawn by a hash of their id.
TRAINING_DOCUMENTS = 20_000
TRAINING_REGIONS = 400
#: Log-odds by which a span must beat leaving its parts unmarked.
MARGIN = 2.0

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_HINT = re.compile(r"[0-9]{3}|[0-9](?:[ ().-]{0,2}[0-9]){6}|@|[\[( ]at[\]) ][^\n]{1,40}?[\[( ]dot[\]) ]")
_PART = re.compile(r"[A-Za-z]+|[0-9]+|.", re.DOTALL)
_GOES_ON = re.compile(r"\w|[.-]\w|[\[( ]dot\b")
_AROUND = 48


def luhn(digits: str) -> bool:
    """Whether the last digit is the card checksum of the others."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str):
    end = 0
    at = text.find("@")
    while at >= 0:
        # the local part may be long: look back in growing steps
        reach = 64
        while (local := _LOCAL.search(text, max(end, at - reach), at)) and local.start() == at - reach > end:
            reach *= 2
        domain = _DOMAIN.match(text, at + 1)
        if local and domain:
            end = domain.end()
            yield local.start(), end
        at = text.find("@", max(end, at + 1))


def strict_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans in strict format as (kind, start, end), by kind, then start."""
    out = [("email", *span) for span in _emails(text)]
    for found in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found[0].split(".")):
            out.append(("ip", *found.span()))
    for found in _CARD.finditer(text):
        digits = found[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            out.append(("card", *found.span()))
    for found in _PHONE.finditer(text):
        if 8 <= sum(map(str.isdigit, found[0])) <= 15:
            out.append(("phone", *found.span()))
    return out


@lru_cache(maxsize=100_000)
def span_features(span: str, before: str, after: str) -> tuple[int, ...]:
    """Active features of a whole span and the characters beside it."""
    digits = "".join(c for c in span if "0" <= c <= "9")
    letters = any(c.isalpha() for c in span)
    groups = [len(g) for g in re.findall("[0-9]+", span)]
    at = len(re.findall(r"@|[\[( ]at[\]) ]", span))
    dots = len(re.findall(r"[A-Za-z0-9]\.(?=[A-Za-z0-9])|[\[( ]dot[\]) ]", span))
    return (
        min(len(digits), 20),
        21 + min(at, 2) * 3 + min(dots, 2),
        30 + letters,
        32 + min(len(groups), 6),
        39 + (16 <= len(digits) <= 19 and luhn(digits)),
        41 + (len(groups) == 4 and max(groups) <= 3 and dots >= 2 and not letters),
        43 + span.startswith("+"),
        45 + (span[0] in "([" and not letters),
        47 + (before.isalnum() or before in "._%+-" or bool(_GOES_ON.match(after))),
        49 + (groups[-3:] == [3, 3, 4]),
        51 + any(c.isspace() for c in re.sub(r" ?[\[( ](at|dot)[\]) ] ?", "", span)) * (1 + letters),
        54 + any(c not in "@.+-_%()[] " and not c.isalnum() for c in span),
        56 + (span[0].isalnum() or span[0] in "+([") * 2 + (span[-1].isalnum()),
    )


FEATURES = 60


def _segments(text: str, start: int, end: int, blocked: list[tuple[int, int]]):
    """Part boundaries of a region, and candidate spans (first, last boundary, features).

    No candidate touches the ``blocked`` stretches, which are in order of their start.
    """
    edges = [start, *(m.end() for m in _PART.finditer(text, start, end))]
    opens = [text[a].isalnum() or text[a] in "+([" for a in edges[:-1]]
    loose = [text[a:b] == "at" for a, b in zip(edges, edges[1:])]
    spans = []
    taken, after_taken = 0, start
    for i, a in enumerate(edges[:-1]):
        while taken < len(blocked) and blocked[taken][0] <= a:
            after_taken = max(after_taken, blocked[taken][1])
            taken += 1
        if not opens[i] or a < after_taken:
            continue
        limit = blocked[taken][0] if taken < len(blocked) else end
        digits, at, dot = 0, False, False
        for j in range(i + 1, min(i + MAX_PARTS, len(edges) - 1) + 1):
            part = text[edges[j - 1] : edges[j]]
            if part == "\n" or edges[j] > limit:
                break
            digits += len(part) if "0" <= part[0] <= "9" else 0
            dot |= at and part in (".", "dot")
            at |= part == "@" or loose[j - 1]
            if part[0].isalnum() and (digits >= 7 or at and dot and part != "dot"):
                before = text[a - 1] if a else " "
                after = text[edges[j] : edges[j] + 5]
                spans.append((i, j, span_features(text[a : edges[j]], before, after)))
    return edges, spans


def _regions(text: str) -> list[tuple[int, int]]:
    """Stretches of text around digits and address signs, merged where they meet."""
    out: list[list[int]] = []
    for found in _HINT.finditer(text):
        start, end = max(0, found.start() - _AROUND), min(len(text), found.end() + _AROUND)
        while start and text[start - 1].isalnum() and text[start].isalnum() and found.start() - start < 4 * _AROUND:
            start -= 1
        if out and start <= out[-1][1]:
            out[-1][1] = end
        else:
            out.append([start, end])
    return [(a, b) for a, b in out]


def _by_region(regions: list[tuple[int, int]], spans: list[tuple[str, int, int]]) -> list[list[tuple[str, int, int]]]:
    """The spans that touch each region."""
    ends, out = [end for _, end in regions], [[] for _ in regions]
    for span in spans:
        at = bisect_right(ends, span[1])
        while at < len(regions) and regions[at][0] < span[2]:
            out[at].append(span)
            at += 1
    return out


def _log_sum(values: list[float]) -> float:
    top = max(values)
    return top + math.log(sum(math.exp(v - top) for v in values))


def train(regions: list[tuple[str, list[tuple[str, int, int]]]], epochs: int = 25, rate: float = 0.2) -> np.ndarray:
    """Fit span weights (feature, kind) to texts with all their spans, by the conditional likelihood.

    Forward and backward sums over all segmentations give each candidate span's
    probability; the weights move by the difference to the marked spans.
    """
    weights = np.zeros((FEATURES, len(KINDS)))
    weights[0] -= 1
    sums = np.full_like(weights, 1e-3)
    prepared = []
    for text, marked in regions:
        edges, spans = _segments(text, 0, len(text), [])
        if spans:
            gold = {(a, b): KINDS.index(kind) for kind, a, b in marked}
            prepared.append((len(edges) - 1, spans, np.array([s[2] for s in spans]),
                             np.array([gold.get((edges[i], edges[j]), -1) for i, j, _ in spans])))
    for _ in range(epochs):
        for n, spans, features, gold in prepared:
            scores = weights[features].sum(axis=1)
            total = np.logaddexp.reduce(scores, axis=1)
            ending: list[list[int]] = [[] for _ in range(n + 1)]
            opening: list[list[int]] = [[] for _ in range(n + 1)]
            for k, (i, j, _) in enumerate(spans):
                ending[j].append(k)
                opening[i].append(k)
            left, right = [0.0] * (n + 1), [0.0] * (n + 1)
            for j in range(1, n + 1):
                left[j] = _log_sum([left[j - 1], *(left[spans[k][0]] + total[k] for k in ending[j])])
            for i in range(n - 1, -1, -1):
                right[i] = _log_sum([right[i + 1], *(right[spans[k][1]] + total[k] for k in opening[i])])
            outside = np.array([left[i] + right[j] - left[n] for i, j, _ in spans])
            change = -np.exp(np.minimum(scores + outside[:, None], 0))
            change[gold >= 0, gold[gold >= 0]] += 1
            grad = np.zeros_like(weights)
            np.add.at(grad, features, change[:, None, :])
            grad -= 0.01 * weights
            sums += grad * grad
            weights += rate * grad / np.sqrt(sums)
    return weights


def find_spans(text: str | None, weights: np.ndarray) -> list[tuple[str, int, int, bool]]:
    """All spans as (kind, start, end, strict), by kind, then start; null counts as empty.

    Strict spans are fixed segments; the best segmentation of the rest adds others.
    """
    text = text or ""
    strict = strict_spans(text)
    out = [(*span, True) for span in strict]
    regions = _regions(text)
    for (start, end), touched in zip(regions, _by_region(regions, strict)):
        edges, spans = _segments(text, start, end, sorted((a, b) for _, a, b in touched))
        if not spans:
            continue
        scores = weights[np.array([s[2] for s in spans])].sum(axis=1) - MARGIN
        kinds, gains = scores.argmax(axis=1), scores.max(axis=1)
        best, choice = [0.0] * len(edges), [-1] * len(edges)
        order = sorted(range(len(spans)), key=lambda k: spans[k][1])
        at = 0
        for j in range(1, len(edges)):
            best[j] = best[j - 1]
            while at < len(order) and spans[order[at]][1] == j:
                k = order[at]
                if best[spans[k][0]] + gains[k] > best[j]:
                    best[j], choice[j] = best[spans[k][0]] + gains[k], k
                at += 1
        j = len(edges) - 1
        while j > 0:
            if (k := choice[j]) >= 0:
                out.append((KINDS[kinds[k]], edges[spans[k][0]], edges[j], False))
                j = spans[k][0]
            else:
                j -= 1
    return sorted(out, key=lambda s: (KINDS.index(s[0]), s[1], s[2]))


def _variants(text: str, kind: str, start: int, end: int) -> list[str]:
    """The span itself and looser spellings of the same data."""
    span = text[start:end]
    if kind == "phone":
        rest = span.split(" ", 1)[-1]
        digits = re.sub("[^0-9]", "", span)[-10:]
        return [span, rest, f"{digits[:3]}-{digits[3:6]}-{digits[6:]}", f"({digits[:3]}) {digits[3:6]}-{digits[6:]}"]
    if kind == "email":
        name, host = span.rsplit("@", 1)
        return [span, f"{name} at {host.replace('.', ' dot ')}", f"{name}[at]{host.replace('.', '[dot]')}"]
    return [span]


def learn_spans(df: DataFrame, text: str = "text") -> np.ndarray:
    """Train on the strict spans of ``df``, a bounded sample, and on looser spellings of them.

    Regions whose numbers aren't personal data serve as counterexamples.
    """
    def examples(batches):
        for batch in text_slices(batches, text):
            rows = []
            for value in batch.column(text).to_pylist():
                if not value:
                    continue
                regions = _regions(value)
                for (start, end), touched in zip(regions, _by_region(regions, strict_spans(value))):
                    inside = [s for s in touched if start <= s[1] and s[2] <= end]
                    if len(touched) > 1 or len(touched) != len(inside):
                        continue
                    if not inside:
                        rows.append(("", value[start:end], 0, 0))
                    for kind, a, b in inside:
                        for span in _variants(value, kind, a, b):
                            rows.append((kind, value[start:a] + span + value[b:end], a - start, a - start + len(span)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["kind", "text", "a", "b"])

    found = df.select(text).mapInArrow(examples, "kind string, text string, a long, b long")
    # a bounded number per kind, the same for the same rows
    order = Window.partitionBy("kind").orderBy(F.xxhash64("text"), "a", "b", "text")
    rows = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= TRAINING_REGIONS).collect()
    rows.sort(key=lambda r: (("", *KINDS).index(r.kind), r.place))
    return train([(r.text, [(r.kind, r.a, r.b)] if r.kind else []) for r in rows])


def mark_spans(df: DataFrame, weights: np.ndarray, text: str = "text", out: str = "spans") -> DataFrame:
    """Replace ``text`` by ``out``: an array of (kind, start, end, strict), offsets in code points."""
    kept = [c for c in df.columns if c not in (text, out)]
    item = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("strict", pa.bool_())])

    def run(batches):
        for batch in text_slices(batches, text):
            spans = [[dict(zip(("kind", "start", "end", "strict"), s)) for s in find_spans(value, weights)]
                     for value in batch.column(text).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(spans, pa.list_(item))], [*kept, out])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*kept).schema)
    return df.select(*kept, text).mapInArrow(
        run, f"{fields}, `{out}` array<struct<kind string, start long, end long, strict boolean>>")


def document_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of strict spans, their digest, and all spans as text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    share = min(1.0, TRAINING_DOCUMENTS / max(1, docs.count()))
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    marked = mark_spans(docs, learn_spans(sample))
    strict = F.filter("spans", lambda s: s.strict)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(
            spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(strict, lambda s: s.kind == kind)).cast("long")

    return marked.select("doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS),
                         F.sha2(listed(strict).cast("binary"), 256).alias("base_sha256"),
                         listed(F.col("spans")).alias("spans"))
