"""Every query with a DuckDB statement returns the same rows as the statement.

Run on the sf0.01 tables and on the small dirty copy (nulls, repeated rows,
repeated keys, odd labels).
"""

from __future__ import annotations

import importlib

import pytest

from cartwheel.plans import jobs, queries
from cartwheel.streaming import jobs as stream_jobs
from cartwheel.streaming import sessions as stream_sessions
from tests.helpers import assert_same_rows

OPERATOR_MODULES = [
    importlib.import_module(f"cartwheel.operators.{m}")
    for m in ("profile", "breakdowns", "funnels", "timeseries", "customers", "experiments", "sessions", "baskets", "spelling", "identity", "quality", "profiles")
] + [jobs, stream_jobs, stream_sessions]


def _sql_for(name: str) -> str | None:
    for mod in OPERATOR_MODULES:
        sql = getattr(mod, f"{name.upper()}_SQL", None)
        if sql:
            return sql
    return None


def _runner(name: str):
    for mod in (jobs, stream_jobs, stream_sessions, queries):
        fn = getattr(mod, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)


NAMES = sorted(
    n
    for n in {*dir(queries), *dir(jobs), *dir(stream_jobs), *dir(stream_sessions)}
    if not n.startswith("_") and n.islower() and _sql_for(n)
    and any(callable(getattr(m, n, None)) for m in (queries, jobs, stream_jobs, stream_sessions))
)


def test_every_stated_query_is_checked():
    assert len(NAMES) >= 75


@pytest.mark.parametrize("name", NAMES)
def test_sf001(spark, sf001, name):
    assert_same_rows(_runner(name)(spark, sf001), sf001, _sql_for(name))


@pytest.mark.parametrize("name", NAMES)
def test_odd(spark, odd, name):
    assert_same_rows(_runner(name)(spark, odd), odd, _sql_for(name))
