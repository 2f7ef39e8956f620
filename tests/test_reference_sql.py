"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

import duckdb
import pytest

from callscope.plans import analysis, checks, landing, reporting, staging
from callscope.plans.reference import available, reference_sql
from tests.helpers import same_rows

TABLES = ["call_events", "landing_files", "load_manifest", "call_documents", "call_durations"]
MODULES = [staging, reporting, analysis, checks, landing]


def _query(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.fixture(scope="module")
def duck(sf01):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf01}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", available())
def test_query_matches_reference_sql(spark, sf01, duck, name):
    got = _query(name)(spark, sf01).collect()
    want = duck.execute(reference_sql(name)).fetchall()
    ok, why = same_rows(got, want)
    assert ok, f"{name}: {why}"
