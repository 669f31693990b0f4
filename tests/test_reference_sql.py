"""Each deterministic job against its DuckDB reference SQL on the sf0.01 mirror."""

from __future__ import annotations

import decimal
import os

import duckdb
import pytest

from revpulse import jobs
from revpulse.reference import available

TABLES = ["reps", "accounts", "leads", "activities", "opportunities", "interactions", "stage_history",
          "crm_export_records", "refresh_runs", "opportunity_versions"]


def _norm(v):
    if isinstance(v, float):
        return float(f"{v:.10g}")  # sums of doubles depend on their order
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf_dir(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def duck(sf_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(available()))
def test_job_matches_reference_sql(spark, sf_dir, duck, name):
    sql = available()[name]
    expected = duck.execute(sql).fetchall()
    got = getattr(jobs, name)(spark, sf_dir).collect()
    assert len(got) == len(expected)
    assert _key(got) == _key(expected)
