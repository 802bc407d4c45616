"""One row per company, changes between exports, and the funding summary kept from such changes."""

from __future__ import annotations

import random

from panelmart.plans import company_changes
from panelmart.plans.companies import crisis_funding, funding_summary
from panelmart.plans.company_changes import COUNTS, apply_changes, export_changes, take_up
from panelmart.plans.company_master import COMPANY_MASTER_SQL, NAMELESS, company_master, company_master_table
from panelmart.schemas import COMPANY_NAMES
from panelmart.sources.staging import Staging
from panelmart.sources.tables import read_table
from tests import rows as R
from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark


def test_master_matches_its_reference_and_keeps_nameless_rows(spark, sf001, tmp_path):
    got = company_master_table(spark, sf001, run_dir=str(tmp_path))
    columns = ["permalink", "funding_total_usd", "last_funding_at", "version_count"]
    assert_same_rows(rows_of_spark(got, columns), rows_of_duck(duck(sf001), COMPANY_MASTER_SQL, columns))
    nameless = read_table(spark, sf001, "companies").where("permalink is null").count()
    assert Staging(spark, str(tmp_path)).read(NAMELESS).count() == nameless


def test_master_takes_whole_rows_and_ignores_copies(spark, odd):
    companies = read_table(spark, odd, "companies")
    got = company_master(companies)
    assert got.select(*COMPANY_NAMES).exceptAll(companies.select(*COMPANY_NAMES).distinct()).count() == 0
    assert got.count() == companies.select("permalink").where("permalink is not null").distinct().count()
    twice = company_master(companies.unionByName(companies))
    assert twice.exceptAll(got).count() == 0 and got.exceptAll(twice).count() == 0


def test_master_of_made_up_versions(spark):
    versions = [
        dict(permalink="a", funding_total_usd=None, last_funding_at="2015-01-01", name="old"),
        dict(permalink="a", funding_total_usd=5, last_funding_at=None, name="later"),
        dict(permalink="a", funding_total_usd=5, last_funding_at="2001-01-01", name="latest"),
        dict(permalink="b"),
        dict(name="nameless"),
    ]
    got = {r["permalink"]: (r["name"], r["version_count"]) for r in company_master(R.companies(spark, versions * 2)).collect()}
    assert got == {"a": ("latest", 3), "b": (None, 1)}


def test_changes_between_small_exports(spark):
    a, b, c = (dict(permalink=p, status="operating") for p in "abc")
    nameless = dict(name="x")
    old = R.companies(spark, [a, a, b, nameless])
    new = R.companies(spark, [a, c, nameless, nameless, b | dict(status="closed")])
    changes = export_changes(old, new)
    got = sorted((r["permalink"] or "", r["status"] or "", r["change_type"], r["copies_change"]) for r in changes.collect())
    assert got == [
        ("", "", "changed", 1),
        ("a", "operating", "changed", -1),
        ("b", "closed", "changed", 1),
        ("b", "operating", "changed", -1),
        ("c", "operating", "added", 1),
    ]
    assert sorted(map(str, apply_changes(old, changes).collect())) == sorted(map(str, new.select(*COMPANY_NAMES).collect()))


def made_up_companies(seed, count):
    rng = random.Random(seed)
    return [
        dict(
            permalink=str(rng.randrange(30)),
            market=rng.choice(["Games", "Solar", "None such"]),
            country_code=rng.choice(["USA", "USA ", "CAN"]),
            funding_total_usd=rng.choice([None, 0, 10, 20, rng.randrange(1, 99)]),
            funding_rounds=rng.choice([None, 1, 2, 5]),
            status=rng.choice(["operating", "acquired", "closed", None]),
            first_funding_at=rng.choice(["2008-05-01", "2009-01-01", "2020-01-01", "", None]),
        )
        for _ in range(count)
    ]


def test_summary_follows_changes_in_any_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(company_changes, "COMPACT_AFTER", 2)
    lookup = R.lookup(spark, [("Games", "Media"), ("Solar", "Energy")])
    events = R.events(spark, [(2008, "Crunch", "x"), (2009, "Crunch", "y"), (2009, "Slide", None)])
    old, new = (R.companies(spark, made_up_companies(seed, 60)) for seed in (1, 2))
    changes = export_changes(old, new)
    removed, added = changes.where("copies_change < 0"), changes.where("copies_change > 0")
    staging = Staging(spark, str(tmp_path))
    take_up(staging, "export", old, lookup, events)
    take_up(staging, "added", added, lookup, events)
    # The same delivery again, as after an interrupted run, and one without changes.
    take_up(staging, "added", added, lookup, events)
    take_up(staging, "nothing", changes.limit(0), lookup, events)
    later = Staging(spark.newSession(), str(tmp_path))
    got = take_up(later, "removed", removed, lookup, events)
    want = funding_summary(crisis_funding(new, lookup, events))
    assert_same_rows(rows_of_spark(got, want.columns), rows_of_spark(want, want.columns))
    assert later.deltas(COUNTS) < 2
