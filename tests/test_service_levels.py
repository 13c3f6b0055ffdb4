"""Service levels and surges equal plain Python over the same current requests."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest

from cellsmith.plans import service_levels
from cellsmith.plans.complaints import current_requests

FORMS = [(r"\d\d/\d\d/\d{4} \d\d:\d\d:\d\d [AP]M", "%m/%d/%Y %I:%M:%S %p"),
         (r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d", "%Y-%m-%dT%H:%M:%S"), (r"\d\d?/\d\d?/\d{4} \d\d:\d\d", "%m/%d/%Y %H:%M")]


def read(text: str | None) -> datetime | None:
    for pattern, form in FORMS:
        if text and re.fullmatch(pattern, text):
            try:
                return datetime.strptime(text, form)
            except ValueError:
                return None
    return None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, sf001):
    folder = sf001.replace("sf0.01", request.param)
    columns = ["created_date", "closed_date", "agency", "complaint_type", "incident_zip"]
    return folder, current_requests(spark, folder, columns).collect()


def test_resolution_times(spark, case):
    folder, rows = case
    groups = defaultdict(lambda: [0, 0, 0, []])
    for r in rows:
        g, a, b = groups[r.agency, r.complaint_type], read(r.created_date), read(r.closed_date)
        g[0] += 1
        if r.closed_date is None:
            g[1] += 1
        elif a and b and b >= a:
            g[3].append((b - a).total_seconds() / 3600)
        else:
            g[2] += 1
    got = service_levels.request_resolution_times(spark, folder).collect()
    assert len(got) == len(groups)
    for r in got:
        n, still, bad, hours = groups[r.agency, r.complaint_type]
        assert (r.n_requests, r.n_open, r.n_closed, r.n_unusable) == (n, still, len(hours), bad)
        if hours:
            hours.sort()
            want = [sum(hours) / len(hours), *(hours[math.ceil(p * len(hours) / 10) - 1] for p in (5, 9))]
            assert [r.mean_hours, r.median_hours, r.p90_hours] == pytest.approx(want)


def test_backlog(spark, case):
    folder, rows = case
    made, done = Counter(), Counter()
    for r in rows:
        a, b = read(r.created_date), read(r.closed_date)
        if a and (r.closed_date is None or b and b >= a):
            made[r.agency, a.date()] += 1
            if b:
                done[r.agency, b.date()] += 1
    first, last = min(d for _, d in made), max(d for _, d in made)
    want = set()
    for agency in {a for a, _ in made}:
        still, day = 0, first
        while day <= last:
            still += made[agency, day] - done[agency, day]
            want.add((day, agency, made[agency, day], done[agency, day], still))
            day += timedelta(1)
    got = service_levels.request_backlog(spark, folder).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want and isinstance(got[0].day, date)


def test_surges(spark, case):
    folder, rows = case
    n = Counter()
    for r in rows:
        parts = (r.created_date or "").split(" ")[0].split("/")
        if (len(parts) > 2 and re.fullmatch("0?[1-9]|1[0-2]", parts[0]) and re.fullmatch("[0-9]{4}", parts[2])
                and re.fullmatch("10[012][0-9]{2}", r.incident_zip or "") and r.incident_zip <= "10292"):
            n[r.incident_zip, r.complaint_type, int(parts[2]) * 12 + int(parts[0]) - 1] += 1
    years = defaultdict(list)
    for (z, t, at), count in list(n.items()):
        over = 12 * count - sum(n.get((z, t, at - i), 0) for i in range(1, 13))
        if over > 0 and 2005 <= at // 12 <= 2018:
            years[at // 12].append((-over, z, t, at % 12 + 1, count))
    want = {(y, i, z, t, m, c) for y, all_ in years.items() for i, (_, z, t, m, c) in enumerate(sorted(all_)[:20], 1)}
    got = service_levels.complaint_surges(spark, folder).collect()
    assert {(r.year, r.rank, r.zip, r.complaint_type, r.month, r.n) for r in got} == want
    assert all(r.excess == pytest.approx(r.n - r.baseline) for r in got)
