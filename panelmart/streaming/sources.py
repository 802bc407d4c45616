"""File stream sources over landed tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession


def file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over ``path`` (a file or a folder that new files land in).

    The schema is taken from the files present when the stream starts; a file
    stream never infers it again.  Files are taken up however old they are: by
    default Spark passes over those a week older than the newest one.
    """
    batch = spark.read.parquet(path)
    reader = spark.readStream.schema(batch.schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = path.rstrip("/")
    files = batch.inputFiles()
    if len(files) == 1 and files[0].endswith(path):
        # A single file: watch its folder for that name only.
        parent, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


RUNS = "started_at timestamp, input_rows bigint"


def run_available(spark: SparkSession, writer, checkpoint: str) -> int:
    """Process everything available now, in as many micro-batches as the source allows, then stop.

    Returns the number of rows read from the source, and notes it beside the
    checkpoint, where :func:`stream_runs` finds it in a later session.
    """
    started = dt.datetime.now(dt.timezone.utc)
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    # Spark keeps only the latest progress reports, so they are read while the query runs.
    rows, done = {}, False
    while not done:
        done = q.awaitTermination(1)
        rows |= {p.batchId: p.numInputRows for p in q.recentProgress if p.numInputRows}
    if q.exception() is not None:
        raise q.exception()
    taken = sum(rows.values())
    spark.createDataFrame([(started, taken)], RUNS).coalesce(1).write.mode("append").json(f"{checkpoint}-runs")
    return taken


def stream_runs(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Every finished run of a stream, with the number of rows it took from its source."""
    return spark.read.schema(RUNS).json(f"{checkpoint}-runs")
