"""Plain-Python versions of the corpus rules, used as brute-force checks.

They walk every line character by character and keep everything in memory,
which is fine for the small test tables.
"""

from __future__ import annotations

import re
import statistics
from collections import Counter, defaultdict

def pstrip(s: str) -> str:
    return s.strip()


def parse_records(lines: list[str]) -> list[tuple[int, list[str]]]:
    """(first_line_no, fields) per record of one file's lines in order."""
    records = []
    fields: list[str] = []
    cur = []
    in_quotes = False
    quoted_field = False
    start = 1
    at_field_start = True
    for no, line in enumerate(lines, start=1):
        if not in_quotes:
            start = no
            fields, cur, at_field_start, quoted_field = [], [], True, False
        else:
            cur.append("\n")
        i = 0
        while i < len(line):
            ch = line[i]
            if in_quotes:
                if ch == '"':
                    if i + 1 < len(line) and line[i + 1] == '"':
                        cur.append('"')
                        i += 2
                        continue
                    in_quotes = False
                    i += 1
                    continue
                cur.append(ch)
                i += 1
                continue
            if ch == "\t":
                fields.append("".join(cur))
                cur, at_field_start, quoted_field = [], True, False
                i += 1
                continue
            if ch == '"' and at_field_start:
                in_quotes, quoted_field, at_field_start = True, True, False
                i += 1
                continue
            at_field_start = False
            cur.append(ch)
            i += 1
        if not in_quotes:
            fields.append("".join(cur))
            records.append((start, fields))
    if in_quotes:
        fields.append("".join(cur))
        records.append((start, fields))
    return records


def value_type(v: str):
    s = pstrip(v)
    if s == "No Data":
        return None
    if re.fullmatch(r"[0-9]+\.[0-9]+", s):
        return "REAL"
    if re.fullmatch(r"-?[0-9]{1,10}", s):
        return "INTEGER (LONG)"
    if re.fullmatch(r"([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?", s) or re.match(r"[0-9]{2}/[0-9]{2}/[0-9]{4}", s):
        return "DATE/TIME"
    return "TEXT"


class BruteCorpus:
    def __init__(self, line_rows):
        by = defaultdict(dict)
        for d, no, line in line_rows:
            by[d][no] = line if line is not None else ""
        self.lines = {d: [m[k] for k in sorted(m)] for d, m in by.items()}
        self.line_counts = Counter(d for d, _, _ in line_rows)
        self.records = {}
        for d, ls in self.lines.items():
            recs = parse_records(ls)
            self.records[d] = recs

    def header(self, d):
        return self.records[d][0][1]

    def quoted_records(self):
        out = []
        for d, recs in self.records.items():
            h = recs[0][1]
            for i, (first, f) in enumerate(recs[1:], start=1):
                if f != h:
                    out.append((d, i, first, len(f), f))
        return out

    def kept(self):
        return [r for r in self.quoted_records() if r[3] == len(self.header(r[0]))]

    def cells(self):
        out = []
        for d, i, _, _, f in self.kept():
            h = self.header(d)
            for p, v in enumerate(f, start=1):
                out.append((d, i, p, h[p - 1], v))
        return out

    def value_counts(self):
        return Counter((d, p, v) for d, _, p, _, v in self.cells())

    def profiles(self, datasets=None):
        vc = self.value_counts()
        per_col = defaultdict(list)
        for (d, p, v), n in vc.items():
            per_col[(d, p)].append((v, n))
        n_rec = Counter(r[0] for r in self.kept())
        out = []
        for d in self.records:
            if datasets is not None and d not in datasets:
                continue
            for p, name in enumerate(self.header(d), start=1):
                vals = per_col.get((d, p), [])
                empty = sum(n for v, n in vals if v in ("", "No Data"))
                non = sum(n for v, n in vals if v not in ("", "No Data"))
                top = sorted(vals, key=lambda x: (-x[1], x[0]))[:5]
                out.append((d, p, name, non, empty, len(vals), len(vals) == n_rec.get(d, 0),
                            [pstrip(v) for v, _ in top]))
        return out

    def typed_cells(self):
        by = defaultdict(list)
        for d, _, p, _, v in self.cells():
            by[(d, p)].append(v)
        return by

    def integer_stats(self):
        out = []
        for (d, p), vals in self.typed_cells().items():
            xs = [int(pstrip(v)) for v in vals if value_type(v) == "INTEGER (LONG)"]
            if xs:
                out.append((d, p, len(xs), min(xs), max(xs), sum(xs) / len(xs),
                            statistics.pstdev(xs)))
        return out

    def text_lengths(self):
        out = []
        for (d, p), vals in self.typed_cells().items():
            xs = [len(pstrip(v)) for v in vals if value_type(v) == "TEXT"]
            if xs:
                out.append((d, p, len(xs), sum(xs) / len(xs)))
        return out

    def extreme_texts(self):
        out = []
        for (d, p), vals in self.typed_cells().items():
            xs = sorted({pstrip(v) for v in vals if value_type(v) == "TEXT"})
            if xs:
                short = sorted(xs, key=lambda s: (len(s), s))[:5]
                long = sorted(xs, key=lambda s: (-len(s), s))[:5]
                out.append((d, p, short, long))
        return out
