"""Every job with a DuckDB statement of its result returns the same rows, on the
regular tables and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from compare import diff, duck
from costsieve.plans import expected_sql, jobs

NAMES = sorted(n.lower() for n in dir(expected_sql)
               if n.isupper() and not n.startswith("_") and n != "PRICE_BOOK" and hasattr(jobs, n.lower()))


@pytest.fixture(scope="module")
def cons(data_root):
    return {}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, data_root, cons, folder, name):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    con = cons.setdefault(folder, duck(path))
    problem = diff(getattr(jobs, name)(spark, path), con, expected_sql.render(getattr(expected_sql, name.upper())))
    assert problem is None, problem
