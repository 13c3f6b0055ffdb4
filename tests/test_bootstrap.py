"""Dictionary bootstrap against a plain-Python run of the same rounds."""

from __future__ import annotations

import os
import re
from collections import defaultdict

import pyarrow.parquet as pq

from cellsmith.functions import rules
from cellsmith.plans import bootstrap

PATTERNS = [(name, re.compile(p), re.compile(u) if u else None)
            for name, p, u in rules.SEMANTIC_PATTERN_RULES]


def cascade(value: str, terms: dict) -> str:
    low = value.lower()
    for name, p, unless in PATTERNS:
        if p.match(low) and not (unless and unless.match(low)):
            return name
    if low in terms:
        return terms[low][0]
    toks = set(low.split(" "))
    for name, words in rules.KEYWORD_RULES:
        if toks & set(words):
            return name
    return "other"


def brute_bootstrap(folder: str):
    voc = pq.read_table(os.path.join(folder, "vocabulary.parquet")).to_pylist()
    terms = {}
    for r in voc:
        t = r["term"].strip().lower()
        if t and (t not in terms or r["priority"] > terms[t][1]):
            terms[t] = (r["semantic_type"], r["priority"])
    rows = {(r["file_name"], r["value"], r["n"])
            for r in pq.read_table(os.path.join(folder, "column_extracts.parquet")).to_pylist()}
    counts = defaultdict(int)
    for f, v, n in rows:
        counts[(f, v)] += 1 if n is None else n
    added = {}
    for rnd in range(1, 50):
        hist = defaultdict(lambda: defaultdict(int))
        typed = {}
        for (f, v), n in counts.items():
            t = cascade(v, terms)
            typed[(f, v)] = t
            hist[f][t] += n
        proposals = defaultdict(int)
        for f, h in hist.items():
            total = sum(h.values())
            ranked = sorted(h.items(), key=lambda kv: (kv[0] == "other", -kv[1], kv[0]))
            label = ranked[0][0]
            if label not in rules.DICTIONARY_PRIORITY or h[label] < 0.5 * total:
                continue
            for (ff, v), n in counts.items():
                if ff != f or typed[(ff, v)] != "other":
                    continue
                term = v.strip().lower()
                if term in ("", "no data") or term in terms:
                    continue
                proposals[(term, label)] += n
        best = {}
        for (term, label), w in proposals.items():
            if term not in best or (-w, label) < (-best[term][1], best[term][0]):
                best[term] = (label, w)
        if not best:
            break
        for term, (label, _) in best.items():
            terms[term] = (label, rules.DICTIONARY_PRIORITY[label])
            added[term] = (label, rnd)
    return added


def test_bootstrap_equals_brute_force(spark, sf001):
    got = {r["term"]: (r["semantic_type"], r["round"])
           for r in bootstrap.vocabulary_bootstrap(spark, sf001).collect()}
    assert got == brute_bootstrap(sf001)
