"""Strict spans equal plain regular expressions; the model adds looser spellings."""

from __future__ import annotations

import re
import time

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cellsmith.llm.private_spans import (FEATURES, _regions, _segments, find_spans, learn_spans, luhn, mark_spans,
                                          strict_spans)


def plain(text: str) -> list[tuple[str, int, int]]:
    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
            if all(int(p) <= 255 for p in m[0].split("."))]
    out += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
            if 16 <= len(d := re.sub("[ -]", "", m[0])) <= 19 and luhn(d)]
    return out + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
                  if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]


PIECES = ["a", "é", "x.y", "@", ".", "-", "+", "_", "%", " ", "1", "255", "256", "0", "10.1.2.3", "com", "\n",
          "4539578763621486", "+1 (743) 555-3824", "(", ")", "a@b.c"]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=14).map("".join))
def test_strict_spans_equal_plain_expressions(text):
    assert strict_spans(text) == plain(text)


def test_long_local_part_and_runs():
    for text in ("x" * 5000 + "@b.cc", "1" * 100_000, "a@b." * 200 + "c", "1.1." * 5000):
        assert strict_spans(text) == plain(text) if len(text) < 50_000 else strict_spans(text) == []


def test_long_contact_list():
    """A made-up list of addresses: twice the list takes about twice the time, and all are found."""
    line = "ann.{0}@mail{0}.example.com, +1 (743) 555-{0}\n"
    weights, times = np.zeros((FEATURES, 4)), []
    for n in (2_000, 8_000):
        text = "".join(line.format(1000 + i) for i in range(n))
        start = time.process_time()
        found = find_spans(text, weights)
        times.append(time.process_time() - start)
        assert sum(strict for *_, strict in found) == 2 * n
    assert times[1] < 10 * times[0]


def test_numbers_in_pairs():
    """A made-up number without three digits in a row is among the candidates; a date and a time aren't."""
    text = "call 55 51 23 45 67 now"
    (region,) = _regions(text)
    edges, spans = _segments(text, *region, [])
    assert "55 51 23 45 67" in {text[edges[i] : edges[j]] for i, j, _ in spans}
    assert _regions("at 12:30 on 24/12") == []


def test_model_adds_looser_forms(spark, odd):
    """Made-up contact data in made-up sentences."""
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    weights = learn_spans(docs)
    text = "the anse (743) 555-3824 then on, and in 2019 or 12 345 at the end ed.01 at mail2 dot example dot com ly"
    found = {(kind, text[a:b]) for kind, a, b, _ in find_spans(text, weights)}
    assert ("phone", "(743) 555-3824") in found
    assert ("email", "ed.01 at mail2 dot example dot com") in found
    assert len(found) == 2
    assert find_spans(None, weights) == find_spans("", weights) == []


def test_strict_spans_stay_and_odd_rows(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").withColumnRenamed("source", "spans")
    weights = learn_spans(docs.limit(0))
    rows = mark_spans(docs, weights).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert len(rows) == len(texts)
    for row in rows:
        assert [(s.kind, s.start, s.end) for s in row.spans if s.strict] == plain(texts[row.doc_id] or "")
