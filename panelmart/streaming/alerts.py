"""Count failed load steps per table and day as the load log grows.

A streaming aggregation keeps one small state row per (table, day) in the
checkpointed state store; without a watermark no late row is dropped.  In
update mode each micro-batch emits only the (table, day) counts it changed;
they are appended to the alert table as a delta tagged with the batch id, and
reads take the newest version of every (table, day).  A restart resumes from
saved state without double counting, and a replayed batch re-emits the same
counts under the same id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmart.session import new_run_dir
from panelmart.sources.staging import Staging
from panelmart.streaming.sources import file_stream, run_available

ALERTS = "load_alerts"


def alert_counts(log: DataFrame) -> DataFrame:
    """Steps, failures and first failure time per table and day (batch or stream)."""
    failed = F.col("status") == "FAILED"
    return log.groupBy("table_name", F.to_date("executed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("steps"),
        F.count_if(failed).alias("failures"),
        F.min(F.when(failed, F.col("executed_at"))).alias("first_failure_at"),
    )


# Deltas tolerated before the alert table is folded into one snapshot again.
COMPACT_AFTER = 16
KEY = ["table_name", "day"]


def read_alerts(staging: Staging, keep_version: bool = False) -> DataFrame:
    """Current counts: the newest emitted row of every (table, day)."""
    rows = staging.read(ALERTS)
    # A batch that was published twice leaves equal rows, of which one stays.
    newest = rows.groupBy(*KEY).agg(F.max(F.struct("_batch", *[c for c in rows.columns if c not in (*KEY, "_batch")])).alias("newest"))
    out = newest.select(*KEY, "newest.*").select(*rows.columns)
    return out if keep_version else out.drop("_batch")


def stream_alerts(spark: SparkSession, source: str, staging: Staging, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    counts = alert_counts(file_stream(spark, source, max_files_per_trigger))

    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("_batch", F.lit(batch_id).cast("long"))
        if not staging.exists(ALERTS):
            staging.write(ALERTS, rows)
            return
        staging.append(ALERTS, rows)
        if staging.deltas(ALERTS) >= COMPACT_AFTER:
            staging.write(ALERTS, read_alerts(staging, keep_version=True))

    run_available(spark, counts.writeStream.outputMode("update").foreachBatch(publish), checkpoint)
    return read_alerts(staging)


def stream_load_alerts_table(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """The failure counts; a later run with the same ``run_dir`` reads new files only."""
    run = run_dir or new_run_dir(spark, "stream-alerts")
    return stream_alerts(spark, f"{data_dir.rstrip('/')}/load_log.parquet", Staging(spark, f"{run}/staging"), f"{run}/checkpoint")
