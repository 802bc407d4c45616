"""Reports over the append-only load log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmart.sources.tables import read_table

REPORT_COLUMNS = ["table_name", "status", "rows_loaded", "error_message", "executed_at"]


def load_report(log: DataFrame, day: dt.date | str) -> DataFrame:
    """Load outcomes from midnight of ``day`` onward, newest first (ties: larger log id first).

    The lower bound is a plain comparison on the timestamp column, so it is
    pushed to the scan (and prunes partitions when the log is partitioned by date).
    """
    start = F.lit(str(day)).cast("date").cast("timestamp_ntz")
    return (
        log.where(F.col("executed_at") >= start)
        .orderBy(F.desc("executed_at"), F.desc("log_id"))
        .select(*REPORT_COLUMNS)
    )


def load_failures_by_table(log: DataFrame) -> DataFrame:
    """Per procedure and table: steps, failures, failure rate, rows loaded, last success and failure."""
    failed = F.col("status") == "FAILED"
    g = log.groupBy("procedure_name", "table_name").agg(
        F.count(F.lit(1)).alias("steps"),
        F.count_if(failed).alias("failures"),
        F.sum("rows_loaded").alias("rows_loaded_total"),
        F.max(F.when(F.col("status") == "SUCCESS", F.col("executed_at"))).alias("last_success_at"),
        F.max(F.when(failed, F.col("executed_at"))).alias("last_failure_at"),
    )
    return g.select(
        "procedure_name",
        "table_name",
        "steps",
        "failures",
        (F.col("failures") / F.col("steps")).alias("failure_rate"),
        "rows_loaded_total",
        "last_success_at",
        "last_failure_at",
    )


def load_report_table(spark: SparkSession, data_dir: str, day: dt.date | str | None = None) -> DataFrame:
    """The load steps since ``day``, by default of today."""
    return load_report(read_table(spark, data_dir, "load_log"), day or dt.date.today())


def load_failures_by_table_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_failures_by_table(read_table(spark, data_dir, "load_log"))


# -- reference SQL (DuckDB dialect); tests compare the plans above with these ------

# To be formatted with the day.
LOAD_REPORT_SQL = """SELECT table_name, status, rows_loaded, error_message, executed_at FROM load_log
WHERE executed_at >= TIMESTAMP '{day} 00:00:00'
ORDER BY executed_at DESC, log_id DESC"""

LOAD_FAILURES_BY_TABLE_SQL = """SELECT procedure_name, table_name, count(*) AS steps,
       count(*) FILTER (WHERE status = 'FAILED') AS failures,
       count(*) FILTER (WHERE status = 'FAILED') / count(*) AS failure_rate,
       CAST(sum(rows_loaded) AS BIGINT) AS rows_loaded_total,
       max(executed_at) FILTER (WHERE status = 'SUCCESS') AS last_success_at,
       max(executed_at) FILTER (WHERE status = 'FAILED') AS last_failure_at
FROM load_log GROUP BY procedure_name, table_name"""
