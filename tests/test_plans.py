"""Physical plan checks: no Cartesian products, no Python rows in the hot path, filters reach the scan."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from panelmart.plans import companies, observations, panel
from panelmart.sources.tables import read_table


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_country_filter_reaches_the_parquet_scan(spark, sf0001):
    text = plan_text(companies.crisis_funding_table(spark, sf0001))
    assert "StringStartsWith(country_code,USA)" in text


def test_company_scan_reads_only_needed_columns(spark, sf0001):
    text = plan_text(companies.funding_by_country_year_table(spark, sf0001))
    scan = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "homepage_url" not in scan and "country_code" in scan


def test_panel_window_is_partitioned_by_area(spark, sf0001):
    text = plan_text(panel.indicator_panel_by_area_table(spark, sf0001))
    assert "hashpartitioning(area_code" in text
    assert "windowspecdefinition(area_code" in text


def test_fetched_series_are_found_without_reading_values(spark, sf0001):
    text = plan_text(observations.fetched_series(read_table(spark, sf0001, "series_responses")))
    scan = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "value:string" not in scan and "date:string" in scan


@pytest.fixture
def no_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def below_exchanges(df) -> list[tuple[str, str]]:
    """Every exchange of a plan that is keyed, with the operator below it."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    lines = [line.lstrip(" :+-*") for line in buf.getvalue().splitlines()]
    return [(line, below) for line, below in zip(lines, lines[1:]) if line.startswith("Exchange hashpartitioning")]


@pytest.mark.parametrize(
    "job", [observations.series_with_fallback_table, panel.indicator_panel_by_area_table, panel.forward_fill_daily_table]
)
def test_only_newest_fetches_are_shuffled(spark, sf0001, no_broadcasts, job):
    moved = [below for _, below in below_exchanges(job(spark, sf0001))]
    assert any(below.startswith("WindowGroupLimit") and below.endswith("Partial") for below in moved)
    assert not any("observations" in below for below in moved)


@pytest.mark.parametrize(
    "job,slot",
    [(panel.indicator_panel_by_area_table, "area_code#, month_date#"), (panel.forward_fill_daily_table, "area_code#, series_id#, obs_date#")],
)
def test_repeats_are_combined_before_they_are_shuffled(spark, sf0001, job, slot):
    found = [below for line, below in below_exchanges(job(spark, sf0001)) if slot in re.sub(r"#\d+", "#", line)]
    assert any("partial_min" in below for below in found)


def test_many_file_landings_are_not_reshuffled(spark, sf0001):
    import os
    import tempfile

    from panelmart.session import spread

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/responses"
    parts = spark.sparkContext.defaultParallelism + 2
    read_table(spark, sf0001, "series_responses").repartition(parts).write.parquet(folder)
    many = spark.read.parquet(folder)
    assert len([f for f in os.listdir(folder) if f.endswith(".parquet")]) >= spark.sparkContext.defaultParallelism
    assert "REPARTITION_BY_NUM" not in plan_text(spread(many, "response_id"))
    one = read_table(spark, sf0001, "series_responses")
    assert "REPARTITION_BY_NUM" in plan_text(spread(one, "response_id"))


def test_broadcast_limit_follows_the_session_setting(spark, sf0001):
    from panelmart.session import broadcast_if_small

    def hinted(df) -> bool:
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            df.explain(extended=True)
        return "strategy=broadcast" in buf.getvalue()

    lk = read_table(spark, sf0001, "market_sectors")
    assert hinted(broadcast_if_small(lk))
    spark.conf.set("panelmart.broadcastMaxRows", "1")
    try:
        assert not hinted(broadcast_if_small(lk))
    finally:
        spark.conf.unset("panelmart.broadcastMaxRows")
