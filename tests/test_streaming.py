"""Streams split into several files and restarted part-way equal the batch jobs."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from panelmart.plans.observations import store_rows, newest_per_slot
from panelmart.plans.panel import panel_by_area
from panelmart.sources.responses import land_responses
from panelmart.sources.staging import Staging
from panelmart.sources.tables import read_table
from panelmart.streaming import alerts, land, latest
from panelmart.streaming import panel as stream_panel
from panelmart.streaming.sources import stream_runs


def _split(spark, df, folder, order_col, parts=3):
    """Write ``df`` as ``parts`` single Parquet files, newest rows first, into ``folder``."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(F.desc(order_col))))
    paths = []
    for i in range(parts):
        tmp = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        ranked.where(F.col("_part") == i + 1).drop("_part").coalesce(1).write.mode("append").parquet(tmp)
        part = next(f for f in os.listdir(tmp) if f.endswith(".parquet"))
        dest = os.path.join(folder, f"part-{i}.parquet")
        shutil.copy(os.path.join(tmp, part), dest)
        paths.append(dest)
    return paths


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_land_stream_survives_restart_without_loss_or_duplicates(spark, sf0001):
    resp = read_table(spark, sf0001, "series_responses")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    staged = os.path.join(work, "all")
    os.makedirs(staged)
    paths = _split(spark, resp, staged, "fetched_at")
    src = os.path.join(work, "src")
    os.makedirs(src)
    shutil.copy(paths[0], src)
    land.stream_land(spark, src, f"{work}/sink", f"{work}/ckpt", max_files_per_trigger=1)
    for p in paths[1:]:
        shutil.copy(p, src)
    out = land.stream_land(spark, src, f"{work}/sink", f"{work}/ckpt", max_files_per_trigger=1)
    _same(out, land_responses(resp))


def test_latest_vintage_stream_is_order_free(spark, sf0001):
    resp = read_table(spark, sf0001, "series_responses")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(work, "src")
    os.makedirs(src)
    _split(spark, resp, src, "fetched_at")
    got = latest.stream_latest(spark, src, Staging(spark, f"{work}/st"), f"{work}/ckpt", max_files_per_trigger=1)
    want = store_rows(newest_per_slot(land_responses(resp)))
    _same(got, want)


def test_upsert_in_batches_equals_one_merge(spark, sf0001):
    resp = read_table(spark, sf0001, "series_responses")
    one = latest.upsert_observations(Staging.fresh(spark), resp)
    st = Staging.fresh(spark)
    ids = [r["response_id"] for r in resp.select("response_id").orderBy(F.desc("response_id")).collect()]
    for chunk in (ids[::2], ids[1::2]):
        latest.upsert_observations(st, resp.where(F.col("response_id").isin(chunk)))
    _same(latest.read_store(st), one)


def test_load_alert_stream_counts_every_row_once(spark, sf0001):
    log = read_table(spark, sf0001, "load_log")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(work, "src")
    os.makedirs(src)
    _split(spark, log, src, "executed_at")
    got = alerts.stream_alerts(spark, src, Staging(spark, f"{work}/st"), f"{work}/ckpt", max_files_per_trigger=1)
    _same(got, alerts.alert_counts(log))


def test_incremental_panel_equals_rebuilt_panel_after_a_restart(spark, sf0001):
    # The area US becomes 01, which must stay text.
    numbered = F.translate("area_code", "US", "01")
    resp = read_table(spark, sf0001, "series_responses").withColumn("area_code", numbered)
    static = read_table(spark, sf0001, "static_series").withColumn("area_code", numbered)
    cal = read_table(spark, sf0001, "calendar_dates")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src, later = os.path.join(work, "src"), os.path.join(work, "later")
    os.makedirs(src)
    os.makedirs(later)
    first, *rest = _split(spark, resp, later, "fetched_at")
    shutil.copy(first, src)
    stream_panel.stream_panel(spark, src, static, cal, f"{work}/run")
    for path in rest:
        shutil.copy(path, src)
    got = stream_panel.stream_panel(spark, src, static, cal, f"{work}/run", max_files_per_trigger=1)
    _same(got, panel_by_area(resp, static, cal))
    assert got.where("area_code = '01'").count() > 0


def test_store_compaction_keeps_the_newest_rows(spark, sf0001, monkeypatch):
    monkeypatch.setattr(latest, "COMPACT_AFTER", 2)
    resp = read_table(spark, sf0001, "series_responses")
    ids = [r["response_id"] for r in resp.select("response_id").collect()]
    st = Staging.fresh(spark)
    for chunk in (ids[0::3], ids[1::3], ids[2::3]):
        latest.upsert_observations(st, resp.where(F.col("response_id").isin(chunk)))
    assert st.current(latest.STORE) is not None and st.deltas(latest.STORE) <= 1
    _same(latest.read_store(st), store_rows(newest_per_slot(land_responses(resp))))


def test_incremental_panel_with_compaction_equals_rebuilt_panel(spark, sf0001, monkeypatch):
    monkeypatch.setattr(stream_panel, "COMPACT_AFTER", 1)
    resp = read_table(spark, sf0001, "series_responses")
    static = read_table(spark, sf0001, "static_series")
    cal = read_table(spark, sf0001, "calendar_dates")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(work, "src")
    os.makedirs(src)
    _split(spark, resp, src, "fetched_at")
    got = stream_panel.stream_panel(spark, src, static, cal, f"{work}/run", max_files_per_trigger=1)
    _same(got, panel_by_area(resp, static, cal))
    # However many batches arrived, one version is read and holds one fetch per series.
    landed = Staging(spark, f"{work}/run/staging")
    assert len(landed.paths(stream_panel.LANDED)) == 1
    assert landed.read(stream_panel.LANDED).groupBy("area_code", "series_id").count().where("count > 1").count() == 0


def test_every_run_counts_its_input_and_takes_up_old_files(spark, sf0001):
    log = read_table(spark, sf0001, "load_log")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    later, src = f"{work}/later", f"{work}/src"
    os.makedirs(later)
    os.makedirs(src)
    first, *rest = _split(spark, log, later, "executed_at")
    for arriving in ([first], rest, []):
        for path in arriving:
            # Files may keep the time at which they were made, here a long time ago.
            os.utime(path, (10**9, 10**9) if path != first else None)
            shutil.copy2(path, src)
        staging = Staging(spark.newSession(), f"{work}/st")
        alerts.stream_alerts(staging.spark, src, staging, f"{work}/ckpt", max_files_per_trigger=1)
    taken = [r["input_rows"] for r in stream_runs(spark, f"{work}/ckpt").orderBy("started_at").collect()]
    n = spark.read.parquet(first).count()
    assert taken == [n, log.count() - n, 0]


def test_load_alert_stream_with_compaction(spark, sf0001, monkeypatch):
    monkeypatch.setattr(alerts, "COMPACT_AFTER", 1)
    log = read_table(spark, sf0001, "load_log")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(work, "src")
    os.makedirs(src)
    _split(spark, log, src, "executed_at")
    got = alerts.stream_alerts(spark, src, Staging(spark, f"{work}/st"), f"{work}/ckpt", max_files_per_trigger=1)
    _same(got, alerts.alert_counts(log))


def test_a_replayed_alert_batch_counts_once(spark, tmp_path):
    staging = Staging(spark, f"file://{tmp_path}/staging")
    row = [("t", dt.date(2025, 1, 2), 3, 1, None, 0)]
    kinds = "table_name string, day date, steps bigint, failures bigint, first_failure_at timestamp_ntz, _batch bigint"
    staging.write(alerts.ALERTS, spark.createDataFrame(row, kinds))
    staging.append(alerts.ALERTS, spark.createDataFrame(row, kinds))
    assert [tuple(r)[:4] for r in alerts.read_alerts(staging).collect()] == [row[0][:4]]
