"""Funding shares against macro drivers, similar past months and the report model, against brute force."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np

from panelmart.plans.drivers import sector_share_drivers
from panelmart.plans.relations import CONDITIONS, OUTCOMES, similar_periods
from panelmart.plans.report_model import MARTS, RELATIONS, publish_report_model_table
from panelmart.sources.staging import Staging
from tests import rows as R


def made_up_panel(spark, seed, columns, months, areas=("US",)):
    rng = random.Random(seed)
    rows = [(a, dt.date.fromisoformat(m), *[rng.choice([1.0, 2.0, rng.uniform(1, 9)]) for _ in columns]) for a in areas for m in months]
    return rows, spark.createDataFrame(rows, "area_code string, observation_date date, " + ", ".join(f"{c} double" for c in columns))


def test_share_drivers_match_a_least_squares_fit(spark):
    months = R.month_starts("2000-01-01", "2004-12-01")
    rows, panel = made_up_panel(spark, 8, ["cpi", "interest_rate_10yr", "sp500"], months)
    values = {r[1]: r[2:] for r in rows}
    rng = random.Random(9)
    funding = [(rng.choice(["Energy", "Media", None]), rng.randrange(1, 99), dt.date.fromisoformat(rng.choice(months))) for _ in range(200)]
    context = spark.createDataFrame(funding, "gics_sector string, funding_total_usd bigint, funding_month date")
    got = {r["gics_sector"]: r for r in sector_share_drivers(context, panel.drop("area_code")).collect()}
    counted = sorted({m for *_, m in funding if m.year > 2000})
    before = {m: values[m.replace(year=m.year - 1)] for m in counted}
    x = np.array([[1, values[m][1], values[m][0] / before[m][0] - 1, values[m][2] / before[m][2] - 1] for m in counted])
    for sector, r in got.items():
        share = np.array([sum(f for s, f, d in funding if d == m and s == sector) / sum(f for _, f, d in funding if d == m) for m in counted])
        fit = np.linalg.lstsq(x, share, rcond=None)[0]
        assert r["months"] == len(counted)
        assert np.allclose([r[c] for c in ("base_share", "rate_effect", "inflation_effect", "equity_effect")], fit)
        assert math.isclose(r["r_squared"], 1 - ((share - x @ fit) ** 2).sum() / ((share - share.mean()) ** 2).sum(), abs_tol=1e-9)


def test_share_drivers_without_a_unique_fit(spark):
    _, panel = made_up_panel(spark, 8, ["cpi", "interest_rate_10yr", "sp500"], R.month_starts("2000-01-01", "2001-03-01"))
    context = spark.createDataFrame([("Energy", 5, dt.date(2001, m, 1)) for m in (1, 2, 3)], "gics_sector string, funding_total_usd bigint, funding_month date")
    row = sector_share_drivers(context, panel.drop("area_code")).first()
    assert tuple(row) == ("Energy", 3, None, None, None, None, None)


def test_similar_periods_match_brute_force(spark):
    months = R.month_starts("1990-01-01", "1995-12-01")
    columns = [*CONDITIONS, *OUTCOMES]
    rows, panel = made_up_panel(spark, 3, columns, months, areas=("A", "B"))
    changes = {}
    levels = {(r[0], r[1]): dict(zip(columns, r[2:])) for r in rows}
    for (area, month), now in levels.items():
        before = levels.get((area, month.replace(year=month.year - 1)))
        if before:
            changes[area, month] = {c: (now[c] - before[c]) / before[c] for c in columns}
    got = {}
    for r in similar_periods(panel).collect():
        got.setdefault((r["area_code"], r["period"]), {})[r["similarity_rank"]] = (r["similar_period"], r["distance"], r["sp500_after"])
    for (area, month), now in changes.items():
        so_far = [v for (a, m), v in changes.items() if a == area and m <= month]
        spread = {c: np.std([v[c] for v in so_far]) for c in CONDITIONS}
        found = []
        for (a, m), then in changes.items():
            if a == area and m <= month.replace(year=month.year - 1):
                apart = math.sqrt(sum(((now[c] - then[c]) / spread[c]) ** 2 for c in CONDITIONS if spread[c]))
                found.append((round(apart, 9), m, changes[area, m.replace(year=m.year + 1)]["sp500"]))
        want = sorted(found)[:5]
        mine = [v for _, v in sorted(got.get((area, month), {}).items())]
        assert [m for m, *_ in mine] == [m for _, m, _ in want]
        assert np.allclose([v[1:] for v in mine], [(d, after) for d, _, after in want])


def test_report_model_is_stored_and_relations_add_up(spark, sf0001, tmp_path):
    losses = publish_report_model_table(spark, sf0001, run_dir=str(tmp_path)).collect()
    assert [(r["mart"], r["column_name"], r["lookup"]) for r in losses] == [r[:3] for r in RELATIONS]
    model = Staging(spark.newSession(), str(tmp_path))
    assert all(model.exists(t) for t in [*MARTS, "dates", "sectors", "event_years"])
    for r, (mart, column, lookup, key) in zip(losses, RELATIONS):
        rows, keys = model.read(mart), {str(k[0]) for k in model.read(lookup).select(key).collect()}
        values = [v[0] for v in rows.select(column).collect()]
        missing = sum(v is not None and str(v) not in keys for v in values)
        assert (r["mart_rows"], r["null_rows"], r["unmatched_rows"]) == (len(values), values.count(None), missing)
        assert len(keys) == model.read(lookup).count()
