"""Jobs with a stated result are compared with the SQL that states their result in DuckDB,
over the sf0.01 tables and the small table of awkward rows."""

from __future__ import annotations

import glob
import os

import pytest

from codetrawl.jobs import catalog
from tests.compare import JOBS_DIR, assert_same, duckdb_over, expected_sql

NAMES = sorted(os.path.basename(p)[:-4] for p in glob.glob(os.path.join(JOBS_DIR, "*.sql")))


@pytest.mark.parametrize("name", NAMES)
def test_matches_expected_sql_sf001(spark, sf001, name):
    assert_same(getattr(catalog, name)(spark, sf001), duckdb_over(sf001), expected_sql(name))


@pytest.mark.parametrize("name", NAMES)
def test_matches_expected_sql_odd(spark, odd, name):
    assert_same(getattr(catalog, name)(spark, odd), duckdb_over(odd), expected_sql(name))
