"""Repaired requests and rankings over several sources, on made-up requests."""

from __future__ import annotations

from cellsmith.plans.complaints import read_request_source, repair_requests, source_rankings

COLUMNS = "unique_key long, created_date string, borough string, incident_zip string"


def test_repairs(spark):
    """Ties between boroughs, no ZIP code, and times that can't be read."""
    date = "01/02/2010 10:00:00 AM"
    requests = spark.createDataFrame(
        [(1, date, "QUEENS", "11000"), (2, date, "BRONX", "11000-1"), (3, date, "Queens ", "11000"), (4, date, None, "11000"),
         (5, date, "Unspecified", "00000"), (6, date, "x", None), (7, "2011-99-01T00:00:00", "BRONX", "1"), (8, "2011-1-1T00:00:00", "BRONX", "1"),
         (9, "2019-01-01T00:00:00", None, "11000.0")], COLUMNS)
    wrong = spark.createDataFrame([(i, "r", 2010 if i < 7 else None) for i in range(3, 10)], "unique_key long, reason string, year int")
    got = {r.unique_key: tuple(r)[2:] for r in repair_requests(requests, wrong).collect()}
    assert got == {3: (2010, "QUEENS", True), 4: (2010, "BRONX", True), 5: (2010, None, False), 6: (2010, None, False),
                   7: (2011, "BRONX", True), 8: (None, "BRONX", False), 9: (2019, "BRONX", False)}


def test_sources_with_columns_in_any_order(spark, tmp_path):
    late = 'complaint_type\tborough\tcreated_date\tincident_zip\nNoise\tBRONX\t01/01/2011 x\t10001\nHeat\tBRONX\t01/01/2011 x\t10293\n"No\tise"\tbronx\t01/01/2003\t10001\n'
    early = "created_date\tincident_zip\tagency\tborough\tcomplaint_type\n01/01/1990\t10292\tA\tQUEENS\tNoise\n\t10292-1\tA\t\tHeat\n"
    (tmp_path / "late.tsv").write_text(late)
    (tmp_path / "early.tsv").write_text(early)
    read = lambda name: read_request_source(spark, str(tmp_path / name))
    rows = {tuple(r) for r in source_rankings({2004: read("early.tsv"), None: read("late.tsv")}).collect()}
    assert {tuple(r) for r in source_rankings({None: read("late.tsv")}, dated_from=2012).collect()} == set()
    assert rows == {(2004, "borough", "QUEENS", 1, "Noise", 1), (2004, "zip", "10292", 1, "Noise", 1),
                    (2011, "borough", "BRONX", 1, "Heat", 1), (2011, "borough", "BRONX", 2, "Noise", 1), (2011, "zip", "10001", 1, "Noise", 1)}
