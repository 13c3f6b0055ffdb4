"""Each report with a SQL statement in plans/sql returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from cellsmith.plans import catalog, complaints, corpus, feed, semantic
from cellsmith.plans.sql import oracle_queries

from compare import diff, duck_views

MODULES = [corpus, catalog, complaints, feed, semantic]


def _job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(oracle_queries()))
@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_matches_sql_statement(spark, name, folder_name):
    import os
    from conftest import data_root
    folder = os.path.join(data_root(), folder_name)
    df = _job(name)(spark, folder)
    con = duck_views(folder)
    cur = con.execute(oracle_queries()[name])
    duck_cols = [d[0] for d in cur.description]
    duck_rows = cur.fetchall()
    assert df.columns == duck_cols
    problems = diff(df.collect(), duck_rows)
    assert not problems, problems
