"""Each job's Spark plan against its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from panelmart.plans import (
    companies,
    loads,
)
from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def test_load_report_order(spark, sf001, con):
    df = loads.load_report_table(spark, sf001, "2026-03-01")
    cols = df.columns
    assert_same_rows(rows_of_spark(df, cols), rows_of_duck(con, loads.LOAD_REPORT_SQL.format(day="2026-03-01"), cols), ordered=True)
