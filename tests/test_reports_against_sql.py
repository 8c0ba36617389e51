"""Reports, extracts and affect lookups compared with their SQL statements run in DuckDB."""

import pytest

from reasonscope import catalog
from reasonscope.operators import answers, reports

from helpers import duck


def test_reason_counts_order(spark, sf001):
    con = duck(sf001)
    got = [tuple(r) for r in catalog.reason_counts(spark, sf001).collect()]
    assert got == con.execute(reports.REASON_COUNTS_SQL).fetchall()


def test_preview_is_first_five_in_order(spark, sf001):
    con = duck(sf001)
    got = [tuple(r) for r in catalog.preview_predictions(spark, sf001).collect()]
    want = con.execute(reports.PREVIEW_PREDICTIONS_SQL).fetchall()
    def key(r):
        return (r[0], r[14], r[3], r[6])

    assert [key(r) for r in got] == [key(r) for r in want]
