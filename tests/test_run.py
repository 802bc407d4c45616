"""The command-line runner writes a job's result as Parquet."""

from __future__ import annotations

import tempfile

import pytest

from panelmart import run
from panelmart.jobs import JOBS
from panelmart.plans.refresh import VIEW_ORDER, daily_run
from panelmart.schemas import CURATED
from panelmart.sources.responses import land_responses
from panelmart.sources.staging import Staging
from panelmart.sources.tables import read_table

# Text is written as it is, padding included.
CSV = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def test_runner_writes_the_job_result(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/funding_summary"
    run.main(["funding_summary", sf0001, out])
    want = JOBS["funding_summary"](spark, sf0001)
    got = spark.read.parquet(out)
    assert got.columns == want.columns
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_a_stream_started_again_reads_new_files_only(spark, sf0001):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = f"{work}/data/series_responses.parquet"
    responses = read_table(spark, sf0001, "series_responses")
    for turn, part in enumerate(("response_id % 2 = 0", "response_id % 2 = 1")):
        responses.where(part).coalesce(1).write.mode("append").parquet(landing)
        run.main(["stream_land_responses", f"{work}/data", f"{work}/out-{turn}", "--run-dir", f"{work}/run"])
    got, want = spark.read.parquet(f"{work}/out-1"), land_responses(responses)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_the_daily_run_takes_file_paths(spark, sf0001):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = []
    for table in CURATED:
        read_table(spark, sf0001, table).write.csv(f"{work}/{table}.csv", **CSV)
        files += ["--file", f"{table}={work}/{table}.csv"]
    run.main(["daily_run", sf0001, f"{work}/out", "--run-dir", f"{work}/staging", *files])
    assert {r["status"] for r in spark.read.parquet(f"{work}/out").collect()} == {"SUCCESS"}
    staging = Staging(spark.newSession(), f"{work}/staging")
    for mart in VIEW_ORDER:
        # A CSV file does not tell empty text from none.
        got, want = (df.replace("", None) for df in (spark.read.parquet(*staging.paths(mart)), JOBS[mart](spark, sf0001)))
        assert got.columns == want.columns
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0, mart


def test_a_mart_that_cannot_be_built_is_logged_and_keeps_its_version(spark, sf0001):
    staging = Staging(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    staging.write("indicator_panel", spark.range(3))
    # Made-up calendar with a malformed date, and no curated files at all.
    dates = spark.createDataFrame([("soon",)], "observation_date string")
    tables = [read_table(spark, sf0001, t).limit(5) for t in ("series_responses", "static_series", "companies")]
    steps = daily_run(staging, tables[0], tables[1], {}, dates, tables[2]).collect()
    assert steps[-1].asDict() == {"step": "publish", "table_name": None, "status": "FAILED", "rows": 0}
    marts = {r["table_name"]: r for r in staging.log().where("procedure_name = 'publish_mart'").orderBy("log_id").collect()}
    assert list(marts) == VIEW_ORDER
    assert {n for n, r in marts.items() if r["status"] == "SUCCESS"} == {"companies_clean"}
    assert all(r["error_message"] for n, r in marts.items() if n != "companies_clean")
    assert staging.read("indicator_panel").count() == 3


def test_options_that_a_job_does_not_take_are_refused(sf0001):
    with pytest.raises(SystemExit):
        run.main(["funding_summary", sf0001, "unused", "--run-dir", "unused"])
    with pytest.raises(SystemExit):
        run.main(["daily_run", sf0001, "unused"])
