"""Maintain every area's filled monthly panel incrementally as responses land.

Each micro-batch appends its successful responses to a landed-responses table
sorted by a hash of the area, rebuilds the panel rows of the areas the batch
touches (scans skip the parts of the files that hold none of them), and appends those rows to the stored panel
as a delta tagged with a version.  Reading the panel takes, per area, the
rows of its newest version.  After ``COMPACT_AFTER`` deltas a table is folded
into one snapshot, the landed responses down to the newest fetch of every series.  Areas a batch does not touch are never rewritten.
Rebuilding is deterministic and picks winners by (fetched_at, response_id),
so a replayed batch leaves the same panel.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmart.operators.spine import month_spine
from panelmart.plans.observations import latest_fetches
from panelmart.plans.panel import PANEL_SERIES, panel_by_area_from_spine
from panelmart.session import new_run_dir
from panelmart.sources.responses import successful
from panelmart.sources.staging import Staging
from panelmart.streaming.sources import file_stream, run_available

PANEL = "area_panel"
LANDED = "landed_responses"
LANDED_COLUMNS = ["response_id", "series_id", "area_code", "fetched_at", "http_status", "observations"]


# Deltas tolerated before a stored table is folded into one snapshot again.
COMPACT_AFTER = 16
# Groups of areas by which the landed responses are sorted.
BUCKETS = 1024


def with_bucket(rows: DataFrame) -> DataFrame:
    """Add the group that a row's area belongs to."""
    return rows.withColumn("bucket", F.pmod(F.xxhash64("area_code"), F.lit(BUCKETS)).cast("int"))


def add_landed(staging: Staging, batch: DataFrame) -> None:
    """Store a batch's successful responses; earlier ones that no panel needs any more are dropped now and then."""

    def by_bucket(rows: DataFrame) -> DataFrame:
        return with_bucket(rows.select(*LANDED_COLUMNS)).hint("rebalance", "bucket").sortWithinPartitions("bucket")

    staging.append(LANDED, by_bucket(successful(batch)))
    if staging.deltas(LANDED) >= COMPACT_AFTER:
        newest = latest_fetches(staging.read(LANDED)).withColumn("http_status", F.lit(200))
        staging.write(LANDED, by_bucket(newest))


def update_panel(staging: Staging, batch: DataFrame, static: DataFrame, spine: DataFrame) -> None:
    """Fold one batch of responses into the stored panel.

    The affected areas stay a DataFrame: they select landed and static rows by
    semi-join, so no list of areas passes through the driver, only the numbers
    of their groups.
    """
    batch.persist()
    try:
        add_landed(staging, batch)
        affected = batch.select("area_code")
        have_panel = staging.exists(PANEL)
        if not have_panel:
            # The first fold also covers areas known only from the static files.
            affected = affected.unionByName(static.select("area_code"))
        affected = affected.where(F.col("area_code").isNotNull()).distinct()
        touched = [row["bucket"] for row in with_bucket(affected).select("bucket").distinct().collect()]
        landed = staging.read(LANDED).where(F.col("bucket").isin(touched)).drop("bucket")
        landed = landed.join(affected, "area_code", "left_semi")
        rebuilt = panel_by_area_from_spine(
            landed, static.join(affected, "area_code", "left_semi"), spine, areas=affected
        ).withColumn("_version", F.lit(time.time_ns()))
        if have_panel:
            staging.append(PANEL, rebuilt)
            if staging.deltas(PANEL) >= COMPACT_AFTER:
                staging.write(PANEL, read_panel(staging, keep_version=True))
        else:
            staging.write(PANEL, rebuilt)
    finally:
        batch.unpersist()


def read_panel(staging: Staging, keep_version: bool = False) -> DataFrame:
    """The stored panel: for every area, the rows of its newest version."""
    rows = staging.read(PANEL)
    newest = rows.groupBy("area_code").agg(F.max("_version").alias("_version"))
    out = rows.join(newest, ["area_code", "_version"], "left_semi")
    return out if keep_version else out.drop("_version")


def stream_panel(
    spark: SparkSession,
    source: str,
    static: DataFrame,
    calendar: DataFrame,
    root: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    staging = Staging(spark, f"{root}/staging")
    spine = month_spine(calendar)
    stream = file_stream(spark, source, max_files_per_trigger)

    def fold(batch: DataFrame, batch_id: int) -> None:
        update_panel(staging, batch, static, spine)

    run_available(spark, stream.writeStream.foreachBatch(fold), f"{root}/checkpoint")
    return read_panel(staging).select("area_code", "observation_date", *PANEL_SERIES)


def stream_panel_incremental_table(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Every area's panel; a later run with the same ``run_dir`` reads new files only."""
    from panelmart.sources.tables import read_table

    return stream_panel(
        spark,
        f"{data_dir.rstrip('/')}/series_responses.parquet",
        read_table(spark, data_dir, "static_series"),
        read_table(spark, data_dir, "calendar_dates"),
        run_dir or new_run_dir(spark, "stream-panel"),
    )
