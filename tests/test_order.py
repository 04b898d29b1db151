"""Reports that promise a row order keep it; the SQL comparison ignores order."""

from __future__ import annotations

from spendlens.jobs import reliability, retail
from tests.oracle import duck


def _utf8(s):
    return s.encode("utf-8")


def test_locations_by_state_then_city_descending(spark, sf001):
    rows = [(r["StateProvince"], r["City"]) for r in retail.retail_locations(spark, sf001).collect()]
    assert rows
    for (s1, c1), (s2, c2) in zip(rows, rows[1:]):
        assert _utf8(s1) < _utf8(s2) or (s1 == s2 and _utf8(c1) >= _utf8(c2)), ((s1, c1), (s2, c2))


def test_customer_amounts_by_pair_total_descending(spark, sf001):
    rows = reliability.failure_customer_amounts(spark, sf001).collect()
    assert rows
    # Pair totals of the same slice, computed independently.
    sql = reliability.FAILURE_CUSTOMER_AMOUNTS_SQL.replace(
        "SELECT f.customer_id, f.charged_amount AS total_charged_amount",
        "SELECT f.customer_id, f.charged_amount AS amount, sum(f.charged_amount) AS pair_total")
    totals = {(c, a): t for c, a, t in duck(sf001).execute(sql).fetchall()}
    seq = [totals[(r["customer_id"], r["total_charged_amount"])] for r in rows]
    present = [t for t in seq if t is not None]
    assert present == sorted(present, reverse=True)
    assert all(t is not None for t in seq[: len(present)])
