"""Session-level helpers: where shared files go and when a side may be broadcast."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count of a dimension we are willing to ship to every executor,
# unless the session sets panelmart.broadcastMaxRows.
BROADCAST_MAX_ROWS = 200_000


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Staging snapshots, stream checkpoints and sinks live below it, so that
    every executor and a restarted driver see the same files.
    """
    path = spark.sparkContext.getCheckpointDir()
    if path:
        # SparkContext appends a per-application folder; staging must outlive it.
        return path.rsplit("/", 1)[0]
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all nodes"
        )
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, kind: str) -> str:
    """A fresh folder under the shared directory for one run of one job."""
    return f"{shared_dir(spark)}/panelmart/{kind}/{uuid.uuid4().hex}"


def broadcast_if_small(df: DataFrame, max_rows: int | None = None, bound: DataFrame | None = None) -> DataFrame:
    """Broadcast ``df`` only after counting it; larger sides take a shuffle join.

    Used for the fixed dimensions (event calendar, market lookup).  The count
    is one cheap job over a small table and is the size check that makes the
    broadcast safe; past the limit the join falls back to a sort-merge or a
    shuffled hash join chosen by Spark.  ``bound`` may name a plain table whose
    row count bounds ``df``'s (the table ``df`` was filtered or aggregated
    from), so the check is a single scan without a shuffle.
    """
    if max_rows is None:
        max_rows = int(df.sparkSession.conf.get("panelmart.broadcastMaxRows", str(BROADCAST_MAX_ROWS)))
    n = (bound if bound is not None else df).count()
    return F.broadcast(df) if n <= max_rows else df


def spread(df: DataFrame, *keys: str, probe: DataFrame | None = None) -> DataFrame:
    """Spread few, heavy rows over every core before they are exploded.

    A landed response carries its whole observation array in one row, and a
    small landing may be a single file (one scan task).  When the files
    behind ``probe`` (default ``df``) are fewer than the cluster's cores, the
    rows are hash-partitioned by ``keys``; large landings (many files) are
    left as they are, with no shuffle.  Counting files only lists them; no
    job runs.
    """
    probe = probe if probe is not None else df
    if df.isStreaming or probe.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    if len(probe.inputFiles()) >= target:
        return df
    return df.repartition(target, *keys)
