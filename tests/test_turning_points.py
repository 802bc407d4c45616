"""Turning points and rate phases against plain Python walks over the same series."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from panelmart.operators.episodes import direction_phases
from panelmart.operators.turning import confirmed_turns, turning_points
from panelmart.plans import reports


def walk_by_text(values, threshold=1.0):
    """The rule as stated: undecided, then alternate; candidates replaced by strictly better values."""
    eps = 1e-9
    turns = []
    state = "undecided"
    low = high = 0
    cand = None
    for i, v in enumerate(values):
        if state == "undecided":
            low = low if values[low] <= v else i
            high = high if values[high] >= v else i
            if v - values[low] >= threshold - eps:
                turns.append((low, "trough"))
                state, cand = "up", i
            elif values[high] - v >= threshold - eps:
                turns.append((high, "peak"))
                state, cand = "down", i
        elif state == "up":
            if v > values[cand]:
                cand = i
            elif values[cand] - v >= threshold - eps:
                turns.append((cand, "peak"))
                state, cand = "down", i
        else:
            if v < values[cand]:
                cand = i
            elif v - values[cand] >= threshold - eps:
                turns.append((cand, "trough"))
                state, cand = "up", i
    return turns


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=40), min_size=0, max_size=60))
def test_walk_matches_the_stated_rule(ints):
    values = [x / 4 for x in ints]
    got = [(d, t) for d, t, _ in confirmed_turns(list(range(len(values))), values, 1.0)]
    assert got == walk_by_text(values)


def test_types_alternate_on_the_national_rate(spark, sf001):
    got = reports.rate_turning_points_table(spark, sf001).orderBy("turn_date").collect()
    types = [r["turn_type"] for r in got]
    assert all(a != b for a, b in zip(types, types[1:]))


def test_spark_walk_equals_python_walk(spark):
    vals = [5.0, 5.5, 6.2, 5.1, 4.9, 6.0, 6.05, 3.0, 3.0, 4.5]
    start = dt.date(2000, 1, 1)
    dates = [dt.date(2000 + i // 12, i % 12 + 1, 1) for i in range(len(vals))]
    df = spark.createDataFrame([("k", d, v) for d, v in zip(dates, vals)], "k string, d date, v double")
    got = [(r["turn_date"], r["turn_type"]) for r in turning_points(df, "k", "d", "v").orderBy("turn_date").collect()]
    want = [(dates[i], t) for i, t in walk_by_text(vals)]
    assert got == want and start == dates[0]


def phases_by_text(values):
    """Phases from the list of changes: flats join the phase in progress, leading flats the first phase."""
    signs = [(1 if b > a else -1 if b < a else 0) for a, b in zip(values, values[1:])]
    first = next((s for s in signs if s), None)
    if first is None:
        return []
    dirs, cur = [], first
    for s in signs:
        cur = s or cur
        dirs.append(cur)
    out, start = [], 0
    for i in range(1, len(dirs) + 1):
        if i == len(dirs) or dirs[i] != dirs[start]:
            out.append((start + 1, i, "rising" if dirs[start] > 0 else "falling", i - start, values[start], values[i]))
            start = i
    return out


@settings(max_examples=50, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=5), min_size=0, max_size=25))
def test_phases_match_the_stated_rule(spark, ints):
    dates = [dt.date(2000 + i // 12, i % 12 + 1, 1) for i in range(len(ints))]
    df = spark.createDataFrame([(d, float(v)) for d, v in zip(dates, ints)], "d date, v double")
    got = [
        (r["phase_start"], r["phase_end"], r["direction"], r["months"], r["start_rate"], r["end_rate"])
        for r in direction_phases(df, "d", "v").orderBy("phase_start").collect()
    ]
    want = [(dates[a], dates[b], d, m, float(s), float(e)) for a, b, d, m, s, e in phases_by_text(ints)]
    assert got == want


def test_every_area_walks_its_own_series(spark, sf001):
    from panelmart.plans.panel import indicator_panel_by_area_table

    panel = indicator_panel_by_area_table(spark, sf001).select("area_code", "observation_date", "interest_rate_10yr")
    got = {}
    for r in reports.area_rate_turning_points(panel).collect():
        got.setdefault(r["area_code"], []).append((r["turn_date"], r["turn_type"]))
    by_area = {}
    for r in panel.where("interest_rate_10yr IS NOT NULL").orderBy("observation_date").collect():
        by_area.setdefault(r["area_code"], []).append((r["observation_date"], r["interest_rate_10yr"]))
    for area, seq in by_area.items():
        dates = [d for d, _ in seq]
        want = [(dates[i], t) for i, t in walk_by_text([v for _, v in seq])]
        assert sorted(got.get(area, [])) == want
