"""Staging snapshots and the logged refresh: failures keep old data and stop nothing."""

from __future__ import annotations

import os
import tempfile

from panelmart.plans import refresh
from panelmart.sources.staging import Staging
from tests import rows as R


def _csv(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as f:
        f.write(text)
    return path


def _stage(spark):
    return Staging(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/staging")


def test_curated_csv_with_bom_crlf_and_quoted_commas_loads(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up curated rows for the test.
    events = _csv(folder, "events.csv", '﻿"year","event","description"\r\n2001,"Shock","Markets closed, briefly"\r\n2002,"Slide",""\r\n')
    staging = _stage(spark)
    out = refresh.refresh_external_staging(staging, {"economic_events": events})
    assert out[0]["status"] == "SUCCESS" and out[0]["rows_loaded"] == 2
    rows = sorted(staging.read("economic_events").collect(), key=lambda r: r["year"])
    assert rows[0]["description"] == "Markets closed, briefly" and rows[0]["year"] == 2001


def test_wrong_width_fails_keeps_old_snapshot_and_later_loads_run(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    good = _csv(folder, "catalog.csv", "Table,Source,Description\r\ncpi,API,prices\r\n")
    lookup_good = _csv(folder, "lookup.csv", "market,gics_sector\r\nGames,Communication Services\r\n")
    staging = _stage(spark)
    refresh.refresh_external_staging(staging, {"series_catalog": good})
    # The two-column lookup file bound to the three-column catalogue table must fail.
    out = refresh.refresh_external_staging(staging, {"series_catalog": lookup_good, "market_sectors": lookup_good})
    by_table = {o["table_name"]: o for o in out}
    assert by_table["series_catalog"]["status"] == "FAILED"
    assert by_table["series_catalog"]["rows_loaded"] == 0 and by_table["series_catalog"]["error_message"]
    assert by_table["market_sectors"]["status"] == "SUCCESS"
    assert staging.read("series_catalog").collect()[0]["source_table"] == "cpi"
    log = staging.log().collect()
    assert len(log) == 3 and len({r["log_id"] for r in log}) == 3


def test_bad_year_fails_the_load(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    bad = _csv(folder, "events.csv", "year,event,description\r\nsoon,Shock,x\r\n")
    out = refresh.refresh_external_staging(_stage(spark), {"economic_events": bad})
    assert out[0]["status"] == "FAILED" and out[0]["rows_loaded"] == 0


def test_refresh_rerun_after_stop_equals_one_clean_run(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = {
        "economic_events": _csv(folder, "e.csv", "year,event,description\r\n2008,Crunch,x\r\n2008,Crunch,x\r\n"),
        "sector_returns": _csv(folder, "s.csv", "year,event,sector,return_pct,performance_rank\r\n2008,Crunch,Energy,-3,Top\r\n"),
        "series_catalog": _csv(folder, "c.csv", "a,b,c\r\ncpi,API,prices\r\n"),
        "market_sectors": _csv(folder, "m.csv", "market,gics_sector\r\nGames,Media\r\n"),
    }
    cal = R.calendar(spark, ["2008-01-02", "2008-02-03", ""])
    comps = R.companies(spark, [dict(permalink="1", market=" Games", gics_sector="Old"), dict(permalink="1", market=" Games", gics_sector="Old")])
    clean = _stage(spark)
    refresh.refresh_all(clean, files, cal, comps)
    stopped = _stage(spark)
    try:
        refresh.refresh_all(stopped, files, cal, comps, stop_after=3)
    except refresh.Stopped:
        pass
    assert not stopped.exists("market_sectors")
    refresh.refresh_all(stopped, files, cal, comps)
    want = {r["table_name"]: r["row_count"] for r in refresh.staging_row_counts(clean).collect()}
    got = {r["table_name"]: r["row_count"] for r in refresh.staging_row_counts(stopped).collect()}
    assert got == want == {
        "economic_events": 2,
        "sector_returns": 1,
        "series_catalog": 1,
        "market_sectors": 1,
        "month_spine": 2,
        "companies": 2,
    }
    assert {r["gics_sector"] for r in stopped.read("companies").collect()} == {"Media"}
    assert stopped.log().count() == 3 + 7


def test_create_layers_declares_typed_empty_tables_once(spark):
    staging = _stage(spark)
    made = refresh.create_layers(staging)
    assert set(made) == set(refresh.STAGING_SCHEMAS)
    assert staging.read("companies").count() == 0
    assert dict(staging.read("economic_events").dtypes)["year"] == "int"
    assert refresh.create_layers(staging) == []


def test_static_series_file_with_bom_and_quotes(spark):
    from panelmart.sources.csv_files import read_series_file

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up gold prices for the test.
    path = _csv(folder, "gold.csv", '﻿"Date","Value"\r\n"01/01/1915","19.25"\r\n"02/01/1915",""\r\n"","3"')
    rows = sorted(read_series_file(spark, path, "gold", "US", "MM/dd/yyyy").collect(), key=lambda r: r["obs_date"])
    assert [(str(r["obs_date"]), r["value"]) for r in rows] == [("1915-01-01", 19.25), ("1915-02-01", None)]


def test_bad_year_fails_even_without_ansi_mode(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    bad = _csv(folder, "events.csv", "year,event,description\r\n20x1,Shock,x\r\n")
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        out = refresh.refresh_external_staging(_stage(spark), {"economic_events": bad})
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert out[0]["status"] == "FAILED" and "whole number" in out[0]["error_message"]


def test_a_reopened_staging_area_lists_each_delta_once(spark, tmp_path):
    root = f"file://{tmp_path}/staging"
    Staging(spark, root).write("t", spark.range(3))
    again = Staging(spark, root)
    again.append("t", spark.range(3, 5))
    assert sorted(r["id"] for r in again.read("t").collect()) == [0, 1, 2, 3, 4]
    assert again.deltas("t") == 1
