"""Forward-fill properties: the bucketed fill equals the plain one; filling is idempotent."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelmart.operators.fill import forward_fill, forward_fill_bucketed

series = st.lists(st.one_of(st.none(), st.integers(min_value=-5, max_value=5)), min_size=0, max_size=40)


def _frame(spark, keyed):
    rows = []
    for k, values in keyed.items():
        for i, v in enumerate(values):
            rows.append((k, dt.date(2000, 1, 1) + dt.timedelta(days=31 * i), None if v is None else float(v)))
    return spark.createDataFrame(rows, "k string, d date, v double")


def _plain_python(values):
    out, last = [], None
    for v in values:
        last = v if v is not None else last
        out.append(last)
    return out


@settings(max_examples=25, deadline=None)
@given(st.dictionaries(st.sampled_from(["a", "b", "c"]), series, max_size=3))
def test_fills_match_a_python_walk_and_each_other(spark, keyed):
    df = _frame(spark, keyed)
    plain = {(r["k"], r["d"]): r["v"] for r in forward_fill(df, "d", ["v"], keys=("k",)).collect()}
    bucketed = {
        (r["k"], r["d"]): r["v"]
        for r in forward_fill_bucketed(df, "d", "v", ("k",), F.year("d")).collect()
    }
    assert plain == bucketed
    for k, values in keyed.items():
        want = [None if x is None else float(x) for x in _plain_python(values)]
        got = [plain[(k, dt.date(2000, 1, 1) + dt.timedelta(days=31 * i))] for i in range(len(values))]
        assert got == want


def test_fill_is_idempotent_and_keeps_values(spark):
    df = _frame(spark, {"a": [None, 1, None, None, 4, None], "b": [2, None]})
    once = forward_fill(df, "d", ["v"], keys=("k",))
    twice = forward_fill(once, "d", ["v"], keys=("k",))
    assert once.exceptAll(twice).count() == 0
    kept = df.alias("x").join(once.alias("y"), ["k", "d"]).where(F.col("x.v").isNotNull() & (F.col("x.v") != F.col("y.v")))
    assert kept.count() == 0


def test_panel_ignores_input_order_and_partitioning(spark, sf0001):
    from panelmart.plans.panel import panel_by_area
    from panelmart.sources.tables import read_table

    r = read_table(spark, sf0001, "series_responses")
    s = read_table(spark, sf0001, "static_series")
    c = read_table(spark, sf0001, "calendar_dates")
    a = panel_by_area(r, s, c)
    b = panel_by_area(r.repartition(5).orderBy(F.rand(7)), s.repartition(3), c.repartition(2))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
