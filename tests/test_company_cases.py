"""Company enrichment and funding rollup rules on small made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from panelmart.plans import companies as C
from tests import rows as R

EVENTS = [(2008, "Credit crunch", "Banks failed."), (2020, "Shutdown", "Lockdowns.")]


def _crisis(spark, rows, lookup=(("Software", "Information Technology"),)):
    return C.crisis_funding(R.companies(spark, rows), R.lookup(spark, list(lookup)), R.events(spark, EVENTS))


def test_integer_average_truncates_and_rounds_average_does_not(spark):
    rows = [
        dict(name="a", market="Software", country_code="USA", funding_total_usd=1, funding_rounds=1, first_funding_at="2008-01-01", status="operating"),
        dict(name="b", market="Software", country_code="USA", funding_total_usd=2, funding_rounds=2, first_funding_at="2008-05-01", status=None),
    ]
    s = {(r["gics_sector"], r["funding_year"]): r for r in C.funding_summary(_crisis(spark, rows)).collect()}
    detail = s[("Information Technology", "2008")]
    assert detail["avg_funding_usd"] == 1
    assert detail["avg_funding_rounds"] == 1.5
    assert detail["company_count"] == 2 and detail["still_operating"] == 1
    assert detail["acquired"] == 0 and detail["closed"] == 0


def test_zero_negative_and_null_funding_kept_in_crisis_but_not_in_summary(spark):
    rows = [
        dict(name=n, market="Software", country_code="USA", funding_total_usd=f, first_funding_at="2008-01-01")
        for n, f in [("z", 0), ("n", -1), ("x", None), ("p", 5)]
    ]
    crisis = _crisis(spark, rows)
    assert crisis.count() == 4
    total = [r for r in C.funding_summary(crisis).collect() if r["row_type"] == "Grand Total"][0]
    assert total["company_count"] == 1 and total["total_funding_usd"] == 5


def test_null_sector_is_labelled_like_a_total_but_flagged_apart(spark):
    rows = [dict(name="a", market="Unknown", country_code="USA", funding_total_usd=3, first_funding_at="2008-01-01")]
    s = C.funding_summary(_crisis(spark, rows)).where(F.col("gics_sector") == "ALL SECTORS").collect()
    assert sorted(r["row_type"] for r in s) == ["Detail", "Grand Total", "Sector Subtotal"]


def test_details_add_up_to_subtotals_and_grand_total(spark, sf001):
    s = C.funding_summary_table(spark, sf001).collect()
    detail = [r for r in s if r["row_type"] == "Detail"]
    grand = [r for r in s if r["row_type"] == "Grand Total"][0]
    assert sum(r["company_count"] for r in detail) == grand["company_count"]
    assert sum(r["total_funding_usd"] for r in detail) == grand["total_funding_usd"]
    for sub in (r for r in s if r["row_type"] == "Sector Subtotal"):
        parts = [r for r in detail if r["gics_sector"] == sub["gics_sector"] and r["is_sector_subtotal"] == sub["is_sector_subtotal"]]
        assert sum(r["company_count"] for r in parts) == sub["company_count"]


def test_lookup_update_semantics(spark):
    rows = [
        dict(permalink="1", market=" Software ", gics_sector=None),
        dict(permalink="2", market="Mystery", gics_sector="X"),
        dict(permalink="3", market="Orphaned", gics_sector="Stale"),
        dict(permalink="4", market="\tSoftware", gics_sector="Stale"),
        dict(permalink="5", market="software", gics_sector=None),
        dict(permalink="6", market=None, gics_sector="Keep"),
    ]
    lookup = [("Software  ", "Information Technology"), ("Orphaned", None)]
    out = {r["permalink"]: r for r in C.sector_updated(R.companies(spark, rows), R.lookup(spark, lookup)).collect()}
    assert out["1"]["gics_sector"] == "Information Technology" and out["1"]["market"] == " Software "
    assert out["2"]["gics_sector"] == "X"
    assert out["3"]["gics_sector"] is None
    assert out["4"]["gics_sector"] == "Stale"
    assert out["5"]["gics_sector"] is None
    assert out["6"]["gics_sector"] == "Keep"


def test_lookup_update_is_idempotent(spark, sf001):
    from panelmart.sources.tables import read_table

    lk = read_table(spark, sf001, "market_sectors")
    once = C.sector_updated(read_table(spark, sf001, "companies"), lk)
    twice = C.sector_updated(once, lk)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_a_market_matching_two_lookup_rows_fails(spark):
    rows = [dict(permalink="1", market="Games")]
    with pytest.raises(Exception, match="two rows"):
        C.sector_updated(R.companies(spark, rows), R.lookup(spark, [("Games", "A"), ("Games ", "B")])).collect()


def test_unused_duplicate_lookup_key_does_not_fail(spark):
    rows = [dict(permalink="1", market="Software")]
    lk = R.lookup(spark, [("Games", "A"), ("Games", "A"), ("Software", "IT")])
    assert C.sector_updated(R.companies(spark, rows), lk).collect()[0]["gics_sector"] == "IT"


def test_clean_trims_market_but_events_view_keeps_padding(spark):
    rows = [dict(permalink="1", market=" Software ", first_funding_at="2008-02-02")]
    lk = R.lookup(spark, [("Software", "IT")])
    assert C.companies_clean(R.companies(spark, rows), lk).collect()[0]["market"] == "Software"
    ev = C.companies_with_events(R.companies(spark, rows), lk, R.events(spark, EVENTS)).collect()[0]
    assert ev["market"] == " Software " and ev["event"] == "Credit crunch"


def test_missing_funding_dates_are_kept_or_dropped_and_malformed_fail(spark):
    rows = [dict(permalink="1", country_code="USA", first_funding_at=None), dict(permalink="2", country_code="USA", first_funding_at="")]
    lk = R.lookup(spark, [])
    ev = R.events(spark, EVENTS)
    with_events = C.companies_with_events(R.companies(spark, rows), lk, ev).collect()
    assert len(with_events) == 2 and all(r["event"] is None for r in with_events)
    assert C.crisis_funding(R.companies(spark, rows), lk, ev).count() == 0
    bad = [dict(permalink="3", country_code="USA", first_funding_at="2008/01/01")]
    with pytest.raises(Exception, match="malformed"):
        C.crisis_funding(R.companies(spark, bad), lk, ev).collect()


def test_country_match_ignores_trailing_spaces_only(spark):
    rows = [
        dict(permalink="1", country_code="USA ", first_funding_at="2008-01-01"),
        dict(permalink="2", country_code="usa", first_funding_at="2008-01-01"),
        dict(permalink="3", country_code=None, first_funding_at="2008-01-01"),
    ]
    got = C.crisis_funding(R.companies(spark, rows), R.lookup(spark, []), R.events(spark, EVENTS)).collect()
    assert [r["country_code"] for r in got] == ["USA "]


def test_two_events_in_one_year_fan_out(spark):
    rows = [dict(permalink="1", country_code="USA", first_funding_at="2001-03-01")]
    ev = R.events(spark, [(2001, "A", "a"), (2001, "B", "b")])
    assert C.crisis_funding(R.companies(spark, rows), R.lookup(spark, []), ev).count() == 2


def test_category_split_trims_and_counts_each_row_once(spark):
    rows = [
        dict(permalink="1", category_list="|Games| Games |Apps||", funding_total_usd=10),
        dict(permalink="2", category_list="|Apps|", funding_total_usd=-1),
        dict(permalink="3", category_list=None, funding_total_usd=5),
    ]
    got = {r["category"]: (r["company_rows"], r["total_funding_usd"]) for r in C.category_funding(R.companies(spark, rows)).collect()}
    assert got == {"Games": (1, 10), "Apps": (2, 10)}


def test_repeated_companies_tell_copies_from_conflicts(spark):
    rows = [
        dict(permalink="a", name="A"),
        dict(permalink="a", name="A"),
        dict(permalink="b", name="B", status="operating"),
        dict(permalink="b", name="B", status="closed"),
        dict(permalink="c", name="C"),
        dict(permalink=None, name="N"),
        dict(permalink=None, name="N"),
    ]
    got = {r["permalink"]: (r["row_count"], r["distinct_rows"], r["conflicting"]) for r in C.repeated_companies(R.companies(spark, rows)).collect()}
    assert got == {"a": (2, 1, False), "b": (2, 2, True)}


def test_date_audit_counts_add_up(spark):
    rows = [dict(founded_at=v) for v in [None, "", "  ", "2001-02-03", "2001-02-30", "03/02/2001"]]
    audit = {r["column_name"]: r for r in C.company_date_audit(R.companies(spark, rows)).collect()}
    f = audit["founded_at"]
    assert (f["null_count"], f["empty_count"], f["valid_count"], f["malformed_count"]) == (1, 2, 1, 2)
    assert audit["last_funding_at"]["null_count"] == 6


def test_sector_leaders_rank_with_ties_and_nulls(spark):
    df = spark.createDataFrame(
        [(1974, "E", "a", "-3", "Top"), (1974, "E", "b", " -3 ", None), (1974, "E", "c", "-19", "Bottom"), (1974, "E", "d", "n/a", None)],
        "year int, event string, sector string, return_pct string, performance_rank string",
    )
    got = {r["sector"]: r["leader_rank"] for r in C.sector_leaders(df).collect()}
    assert got == {"a": 1, "b": 1, "c": 3, "d": None}


def test_rollup_ignores_input_order_and_partitioning(spark, sf0001):
    from panelmart.sources.tables import read_table

    c = read_table(spark, sf0001, "companies")
    lk = read_table(spark, sf0001, "market_sectors")
    ev = read_table(spark, sf0001, "economic_events")
    a = C.funding_summary(C.crisis_funding(c, lk, ev))
    b = C.funding_summary(C.crisis_funding(c.repartition(7).orderBy(F.rand(3)), lk.repartition(2), ev))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
