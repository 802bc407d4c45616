"""Alignment and fill on small made-up series, one case per rule."""

from __future__ import annotations

import datetime as dt

import pytest

from panelmart.operators.spine import month_spine
from panelmart.plans.observations import series_with_fallback, unassigned_static_rows
from panelmart.plans.panel import align_exact, forward_fill_daily, national_panel, panel_by_area
from tests import rows as R

D = dt.date


def _panel(spark, resp, stat=None, cal=None, series=None):
    stat = stat if stat is not None else R.static(spark, [])
    cal = cal if cal is not None else R.calendar(spark, R.month_starts("2024-01", "2025-12"))
    kw = {"series": series} if series else {}
    return {r["observation_date"]: r for r in national_panel(resp, stat, cal, **kw).collect()}


def test_blank_value_is_filled_from_the_month_before(spark):
    resp = R.responses(spark, [(1, "cpi", "US", "2026-01-01T00:00:00", 200, [("2025-09-01", "324.245"), ("2025-10-01", "")])])
    p = _panel(spark, resp)
    assert p[D(2025, 9, 1)]["cpi"] == 324.245
    assert p[D(2025, 10, 1)]["cpi"] == 324.245


def test_quarter_start_value_holds_through_the_quarter(spark):
    resp = R.responses(spark, [(1, "debt_to_gdp", "US", "2026-01-01T00:00:00", 200, [("2025-07-01", "121.02875")])])
    p = _panel(spark, resp)
    for m in (7, 8, 9):
        assert p[D(2025, m, 1)]["debt_to_gdp"] == 121.02875
    assert p[D(2025, 6, 1)]["debt_to_gdp"] is None


def test_annual_value_fills_its_quarter(spark):
    resp = R.responses(
        spark,
        [(1, "federal_interest_payments", "US", "2026-01-01T00:00:00", 200, [("2024-09-30", "881020"), ("2025-09-30", "970359")])],
    )
    p = _panel(spark, resp)
    assert p[D(2025, 6, 1)]["federal_interest_payments"] == 881020
    assert p[D(2025, 7, 1)]["federal_interest_payments"] == 970359


def test_observations_before_the_spine_never_seed_the_fill(spark):
    resp = R.responses(
        spark,
        [(1, "federal_interest_payments", "US", "2026-01-01T00:00:00", 200, [("1970-06-30", "14380"), ("1971-06-30", "14841")])],
    )
    cal = R.calendar(spark, R.month_starts("1971-01", "1971-12"))
    p = _panel(spark, resp, cal=cal)
    assert [p[D(1971, m, 1)]["federal_interest_payments"] for m in (1, 2, 3)] == [None, None, None]
    assert p[D(1971, 4, 1)]["federal_interest_payments"] == 14841


def test_daily_series_match_only_on_the_first(spark):
    resp = R.responses(spark, [(1, "sp500", "US", "2026-01-01T00:00:00", 200, [("2024-01-01", "10"), ("2024-02-02", "20")])])
    p = _panel(spark, resp)
    assert p[D(2024, 2, 1)]["sp500"] == 10


def test_month_spine_keeps_only_months_present(spark):
    cal = R.calendar(spark, ["2024-01-05", "2024-01-20", "2024-03-03", "", "  ", None, "2024-03-03"])
    got = sorted(r["month_date"] for r in month_spine(cal).collect())
    assert got == [D(2024, 1, 1), D(2024, 3, 1)]


def test_malformed_calendar_date_fails(spark):
    cal = R.calendar(spark, ["2024-01-05", "January 2024"])
    with pytest.raises(Exception, match="malformed"):
        month_spine(cal).collect()


@pytest.mark.parametrize("date", ["2024-02-30", "2024-1-5", "soon"])
def test_malformed_observation_date_fails(spark, date):
    resp = R.responses(spark, [(1, "cpi", "US", "2026-01-01T00:00:00", 200, [("2024-01-01", "1"), (date, "2")])])
    with pytest.raises(Exception, match="malformed"):
        _panel(spark, resp)


def test_static_rows_without_area_or_series_are_counted(spark):
    stat = R.static(spark, [("gold", None, "01/01/2024", "1"), ("gold", None, "01/02/2024", "."), (None, "US", "", "2"), ("gold", "US", "", "3")])
    got = {tuple(r) for r in unassigned_static_rows(stat).collect()}
    assert got == {(None, "gold", 2, 1), ("US", None, 1, 1)}


def test_two_values_in_one_slot_fail(spark):
    resp = R.responses(spark, [(1, "cpi", "US", "2026-01-01T00:00:00", 200, [("2024-01-01", "1"), ("2024-01-01", "2")])])
    with pytest.raises(Exception, match="two different values"):
        national_panel(resp, R.static(spark, []), R.calendar(spark, ["2024-01-01"])).collect()


def test_number_beside_a_missing_value_in_one_slot_fails(spark):
    resp = R.responses(spark, [(1, "cpi", "US", "2026-01-01T00:00:00", 200, [("2024-01-01", "1"), ("2024-01-01", ".")])])
    with pytest.raises(Exception, match="two different values for one slot: US/2024-01-01/cpi"):
        national_panel(resp, R.static(spark, []), R.calendar(spark, ["2024-01-01"])).collect()


def test_response_landed_twice_counts_once(spark):
    fetch = (1, "cpi", "US", "2026-01-01T00:00:00", 200, [("2024-01-01", "1.5")])
    p = _panel(spark, R.responses(spark, [fetch, fetch]), cal=R.calendar(spark, ["2024-01-01"]))
    assert p[D(2024, 1, 1)]["cpi"] == 1.5


def test_equal_repeats_count_once(spark):
    resp = R.responses(spark, [(1, "cpi", "US", "2026-01-01T00:00:00", 200, [("2024-01-01", "1.50"), ("2024-01-01", "1.5")])])
    p = _panel(spark, resp, cal=R.calendar(spark, ["2024-01-01"]))
    assert p[D(2024, 1, 1)]["cpi"] == 1.5


def test_newest_successful_fetch_wins_and_static_fills_missing_series(spark):
    resp = R.responses(
        spark,
        [
            (1, "cpi", "US", "2026-01-01T00:00:00", 200, [("2024-01-01", "1")]),
            (2, "cpi", "US", "2026-02-01T00:00:00", 200, [("2024-01-01", "2")]),
            (3, "cpi", "US", "2026-03-01T00:00:00", 500, None),
            (4, "interest_rate_10yr", "US", "2026-03-01T00:00:00", 429, None),
        ],
    )
    stat = R.static(
        spark,
        [
            ("interest_rate_10yr", "US", "2024-01-01", "4.5"),
            ("cpi", "US", "2024-01-01", "99"),
            ("gold", "US", "01/01/2024", "2000"),
            ("gold", "US", "", "1"),
        ],
    )
    rows = {(r["series_id"], r["obs_date"]): (r["value"], r["source"]) for r in series_with_fallback(resp, stat).collect()}
    assert rows == {
        ("cpi", D(2024, 1, 1)): (2.0, "live"),
        ("interest_rate_10yr", D(2024, 1, 1)): (4.5, "static"),
        ("gold", D(2024, 1, 1)): (2000.0, "static"),
    }


def test_response_ties_go_to_the_larger_id(spark):
    resp = R.responses(
        spark,
        [
            (7, "cpi", "US", "2026-01-01T00:00:00", 200, [("2024-01-01", "7")]),
            (9, "cpi", "US", "2026-01-01T00:00:00", 200, [("2024-01-01", "9")]),
        ],
    )
    p = _panel(spark, resp, cal=R.calendar(spark, ["2024-01-01"]))
    assert p[D(2024, 1, 1)]["cpi"] == 9


def test_areas_never_mix_and_missing_series_stay_null(spark):
    resp = R.responses(
        spark,
        [
            (1, "cpi", "US", "2026-01-01T00:00:00", 200, [("2024-01-01", "1")]),
            (2, "cpi", "R1", "2026-01-01T00:00:00", 200, [("2024-02-01", "5")]),
        ],
    )
    cal = R.calendar(spark, ["2024-01-01", "2024-02-01"])
    rows = {(r["area_code"], r["observation_date"]): r["cpi"] for r in panel_by_area(resp, R.static(spark, []), cal).collect()}
    assert rows == {("US", D(2024, 1, 1)): 1, ("US", D(2024, 2, 1)): 1, ("R1", D(2024, 1, 1)): None, ("R1", D(2024, 2, 1)): 5}


def test_align_exact_has_every_slot(spark):
    resp = R.responses(spark, [(1, "cpi", "US", "2026-01-01T00:00:00", 200, [("2024-01-01", "1")])])
    cal = R.calendar(spark, ["2024-01-01", "2024-02-01"])
    rows = align_exact(resp, R.static(spark, []), cal).collect()
    assert len(rows) == 7 * 2
    assert {(r["series_id"], r["month_date"]): r["value"] for r in rows}[("cpi", D(2024, 2, 1))] is None


def test_daily_fill_covers_business_days_and_flags_fills(spark):
    resp = R.responses(
        spark,
        [(1, "sp500", "US", "2026-01-01T00:00:00", 200, [("2026-03-26", "10"), ("2026-03-27", "."), ("2026-03-28", "12")])],
    )
    rows = {r["obs_date"]: (r["value"], r["is_filled"]) for r in forward_fill_daily(resp, R.static(spark, []), "2026-03-31").collect()}
    assert rows == {
        D(2026, 3, 26): (10.0, False),
        D(2026, 3, 27): (10.0, True),
        D(2026, 3, 30): (12.0, True),
        D(2026, 3, 31): (12.0, True),
    }
