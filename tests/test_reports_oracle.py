"""Every report that states its result in SQL must match DuckDB on the sf0.01 and odd tables.

A report ``name`` in a module of ``spendlens.jobs`` is paired with the constant ``NAME_SQL`` of
the same module.
"""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import spendlens.jobs
from tests.oracle import assert_same


def _pairs():
    out = []
    for info in pkgutil.iter_modules(spendlens.jobs.__path__):
        mod = importlib.import_module(f"spendlens.jobs.{info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and attr.isupper():
                fn = getattr(mod, attr[: -len("_SQL")].lower(), None)
                if callable(fn):
                    out.append(pytest.param(fn, getattr(mod, attr), id=f"{info.name}.{fn.__name__}"))
    return out


PAIRS = _pairs()


@pytest.mark.parametrize("job,sql", PAIRS)
def test_matches_sql_sf001(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", PAIRS)
def test_matches_sql_odd(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql, allow_empty=True)
