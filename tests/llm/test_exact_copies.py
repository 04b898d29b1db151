"""Exact copies against SQL and over several batches of one index."""

import os

import pytest

from spendlens.llm.exact_copies import EXACT_COPY_REPORT_SQL, exact_copy_report, new_index
from tests.conftest import data_root
from tests.oracle import assert_same


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_equals_sql(spark, size):
    base = os.path.join(data_root(), size)
    assert_same(exact_copy_report(spark, base), base, EXACT_COPY_REPORT_SQL)


def test_later_batches_meet_the_index(spark):
    index = new_index(spark)
    batch = lambda *rows: spark.createDataFrame(rows, "doc_id long, text string, digest int, keep_id int")
    answers = lambda df: sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in df.collect())
    first = batch((1, "A é", 0, 0), (2, "a é", 0, 0), (3, "a É", 0, 0), (4, None, 0, 0), (5, "", 0, 0))
    assert answers(index.add(first)) == [(1, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True), (4, 5, 2, False), (5, 5, 2, True)]
    assert answers(index.add(batch((9, "A É", 1, 1), (8, "new", 1, 1)))) == [(8, 8, 1, True), (9, 3, 1, False)]
    assert index.rows().count() == 4
    index.add(first)
    assert index.rows().count() == 4
    assert index.add(first.limit(0)).count() == 0
