"""Leads between series, rate cycles, past panels, sector suggestions and bad records on small made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import random
import statistics

from pyspark.sql import functions as F

from panelmart.operators.leadlag import lead_lag
from panelmart.plans.history import panel_history
from panelmart.plans.panel import panel_by_area
from panelmart.plans.quarantine import INPUTS, count_bad_records, set_aside
from panelmart.plans.relations import performance_by_rate_cycle
from panelmart.plans.suggestions import alike_texts
from panelmart.sources.staging import Staging
from panelmart.sources.tables import read_table
from tests import rows as R


def test_leads_match_brute_force_and_do_not_bridge_gaps(spark):
    rng = random.Random(4)
    months = [dt.date.fromisoformat(d) for d in R.month_starts("2001-01-01", "2004-12-01") if d not in ("2002-03-01", "2002-04-01")]
    series = {("A", m): {s: rng.choice([None, rng.random(), rng.random()]) for s in "xyz"} | {"c": 1.0} for m in months}
    series |= {("B", m): {"x": rng.random(), "y": None, "z": None, "c": None} for m in months[:2]}
    df = spark.createDataFrame([(a, m, *v.values()) for (a, m), v in series.items()], "area string, month date, x double, y double, z double, c double")
    want = {}
    for (area, month), values in series.items():
        for lead in range(5):
            n = month.year * 12 + month.month - 1 + lead
            later = series.get((area, dt.date(n // 12, n % 12 + 1, 1)), {})
            for a, x in values.items():
                for b, y in later.items():
                    if a != b and x is not None and y is not None:
                        want.setdefault((area, a, b, lead), []).append((x, y))
    got = {tuple(r)[:4]: (r["months"], r["correlation"]) for r in lead_lag(df, "month", list("xyzc"), ("area",), months=4).collect()}
    assert {k: v[0] for k, v in got.items()} == {k: len(v) for k, v in want.items()}
    for key, pairs in want.items():
        x, y = zip(*pairs)
        if len(set(x)) < 2 or len(set(y)) < 2:
            assert got[key][1] is None
        else:
            assert abs(got[key][1] - statistics.correlation(x, y)) < 1e-9


def test_a_turning_month_counts_in_both_cycles(spark):
    months = R.month_starts("2001-01-01", "2001-09-01")
    rates = [2.0, 1.0, 2.5, 4.0, 3.5, 2.0, 2.5, 2.25, 2.5]
    gold = [None, None, 10.0, 30.0, 15.0, 60.0, 5.0, None, 0.5]
    rows = [("A", dt.date.fromisoformat(m), r, None, None, g) for m, r, g in zip(months, rates, gold)]
    # The first cycle has no prices.  A flat rate has no turning point, so no cycle.
    rows += [("B", d, 1.0, 1.0, 1.0, 1.0) for _, d, *_ in rows]
    panel = spark.createDataFrame(rows, "area_code string, observation_date date, fed_funds double, sp500 double, nasdaq double, gold double")
    out = performance_by_rate_cycle(panel, F.lit(dt.date(2001, 9, 1))).orderBy("cycle_start")
    got = [(r["cycle_start"].month, r["cycle_end"].month, r["direction"], r["complete"], r["start_rate"], r["end_rate"], r["measure"], r["first_value"], r["last_value"], r["change_pct"]) for r in out.collect()]
    assert got == [
        (2, 4, "rising", True, 1.0, 4.0, "gold", 10.0, 30.0, 2.0),
        (4, 9, "falling", False, 4.0, 2.5, "gold", 30.0, 0.5, (0.5 - 30) / 30),
    ]


def test_the_panel_of_a_past_day_ignores_later_fetches(spark, sf0001):
    responses, static, calendar = (read_table(spark, sf0001, t) for t in ("series_responses", "static_series", "calendar_dates"))
    history = panel_history(responses, static, calendar).persist()
    days = [r["known_on"] for r in history.select("known_on").distinct().orderBy("known_on").collect()]
    for day in (days[0], days[len(days) // 2], days[-1]):
        end = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc) + dt.timedelta(days=1)
        got = history.where(F.col("known_on") == F.lit(day)).drop("known_on")
        want = panel_by_area(responses.where(F.col("fetched_at") < F.lit(end)), static, calendar)
        want = want.join(got.select("area_code").distinct(), "area_code", "left_semi").select(*got.columns)
        assert got.count() > 0 and got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    history.unpersist()


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_alike_texts_match_brute_force(spark):
    rng = random.Random(6)
    keys = {"".join(rng.choices("abé漢 ", k=rng.randrange(0, 16))) for _ in range(60)}
    texts = set()
    for key in keys:
        letters = list(key)
        for _ in range(rng.randrange(5)):
            at = rng.randrange(len(letters) + 1)
            letters[at : at + rng.randrange(2)] = rng.choice(["", "a", "é"])
        texts.add("".join(letters))
    want = {(t, k): edits(t, k) for t in texts for k in keys}
    want = {p: d for p, d in want.items() if 4 * d <= max(map(len, p))}
    found = alike_texts(spark.createDataFrame([(t,) for t in texts], "text string"), spark.createDataFrame([(k,) for k in keys], "key string"))
    assert {(r["text"], r["key"]): r["distance"] for r in found.collect()} == want


def test_every_bad_record_can_be_read_back(spark, odd, tmp_path):
    tables = {t: read_table(spark, odd, t) for t in INPUTS}
    stored = set_aside(Staging(spark, str(tmp_path)), tables)
    counts = {(r["table_name"], r["reason"]): r["bad_records"] for r in count_bad_records(tables).collect()}
    found = {(r["table_name"], r["reason"]): r["count"] for r in stored.groupBy("table_name", "reason").count().collect()}
    assert found == {k: n for k, n in counts.items() if n} and found
    undated = [json.loads(r["record"]) for r in stored.where("table_name = 'companies' and reason = 'no date'").collect()]
    assert all(not (r["first_funding_at"] or "").strip() and set(r) == set(tables["companies"].columns) for r in undated)
