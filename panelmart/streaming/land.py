"""Stream landed API responses into the long observation staging table, exactly once.

The file sink records every committed batch in its own metadata log and the
checkpoint records source progress, so a stop at any point followed by a
restart neither drops nor repeats a response's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelmart.session import new_run_dir
from panelmart.sources.responses import land_responses
from panelmart.streaming.sources import file_stream, run_available


def stream_land(spark: SparkSession, source: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Flatten every successful response arriving under ``source`` into ``sink``; returns the sink."""
    flat = land_responses(file_stream(spark, source, max_files_per_trigger))
    run_available(spark, flat.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)
    return spark.read.parquet(sink)


def stream_land_responses_table(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """The landed rows; a later run with the same ``run_dir`` reads new files only."""
    run = run_dir or new_run_dir(spark, "stream-land")
    return stream_land(spark, f"{data_dir.rstrip('/')}/series_responses.parquet", f"{run}/sink", f"{run}/checkpoint")
