"""Correlations of records with complaints equal a plain-Python version."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from cellsmith.plans.related import complaint_related_datasets
from tests.brute import BruteCorpus

PLACES = [(str(z), y) for z in range(10000, 10293) for y in range(2004, 2019)]
PLACES_SET = set(PLACES)


def correlation(x: Counter, y: Counter):
    a, b = (np.array([c[p] for p in PLACES], float) for c in (x, y))
    return None if a.std() == 0 or b.std() == 0 else float(np.corrcoef(a, b)[0, 1])


@pytest.mark.parametrize("source", ["odd", "sf0.001", "made"])
def test_complaint_related_datasets(spark, odd, sf0001, tmp_path, source):
    folder = {"odd": odd, "sf0.001": sf0001}.get(source, str(tmp_path))
    if source == "made":
        # Made-up files: one with a record in every place, one that follows the requests, one without dates.
        files = {"even": ["z\td", *[f"{z}\t01/02/{y}" for z, y in PLACES]],
                 "some": ["d\tz\tz", "01/02/2010 x\t 10001\t10002", "01/02/2010\t10001\t99999", "No Data\t\t1", "03/04/1999\t10001\t10001"],
                 "none": ["z", "10001"]}
        lines = [(d, i, line) for d, own in files.items() for i, line in enumerate(own, 1)]
        spark.createDataFrame(lines, "dataset string, line_no long, line string").write.parquet(f"{folder}/source_lines.parquet")
        rows = [(1, "01/01/2010 01:00:00 AM", "A", "10001", 1), (1, "01/01/2010", "A", "10001", 2), (2, "01/01/2011", None, "10001", 1),
                (3, "01/01/2011", "B", "10001-1", 1)]
        spark.createDataFrame(rows, "unique_key long, created_date string, complaint_type string, incident_zip string, received_at long"
                              ).write.parquet(f"{folder}/service_requests.parquet")
    latest = {}
    for r in sorted(spark.read.parquet(f"{folder}/service_requests.parquet").collect(), key=lambda r: r.received_at):
        latest[r.unique_key] = r
    requests = defaultdict(Counter)
    for r in latest.values():
        day = (r.created_date or "").split(" ")[0].split("/")
        if len(day) > 2 and re.fullmatch("[0-9]{4}", day[2]) and (r.incident_zip, int(day[2])) in PLACES_SET:
            requests[r.complaint_type][r.incident_zip, int(day[2])] += 1
    lines = spark.read.parquet(f"{folder}/source_lines.parquet").select("dataset", "line_no", "line").distinct()
    kept = defaultdict(list)
    for d, _, _, _, fields in BruteCorpus([tuple(r) for r in lines.collect()]).kept():
        kept[d].append([f.strip() for f in fields])
    want = {}
    for d, records in kept.items():
        filled = [[v for v in column if v not in ("", "No Data")] for column in zip(*records)]
        with_form = lambda form: [i for i, c in enumerate(filled) if c and 2 * sum(bool(re.match(form, v)) for v in c) >= len(c)]
        for z in with_form(r"[0-9]{5}\Z"):
            for t in with_form("[0-9]{2}/[0-9]{2}/[0-9]{4}"):
                found = Counter((r[z], int(r[t][6:10])) for r in records if re.match("[0-9]{2}/[0-9]{2}/[0-9]{4}", r[t]))
                found = Counter({p: n for p, n in found.items() if p in PLACES_SET})
                for kind, own in requests.items() if found else ():
                    want[d, z + 1, t + 1, kind] = (found.total(), correlation(found, own))
    rows = complaint_related_datasets(spark, folder).collect()
    got = {tuple(r)[:4]: tuple(r)[4:] for r in rows}
    assert len(rows) == len(got) and got.keys() == want.keys() and (source != "made" or len(got) == 6)
    for key, (n, value) in want.items():
        assert got[key] == (n, None if value is None else pytest.approx(value, abs=1e-9))
