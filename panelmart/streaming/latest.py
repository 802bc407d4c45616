"""Keep the newest value of every observation slot as responses stream in.

Each micro-batch is flattened, reduced to its newest row per slot, and merged
into the observation store: for every slot the row with the greatest
(fetched_at, response_id) wins.  That merge is a max, so it is commutative
and idempotent: batches may arrive in any order and split, an older vintage
arriving late never overwrites a newer value, and a batch replayed after a
crash changes nothing.  Nothing is dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmart.plans.observations import SLOT, newest_per_slot, store_rows
from panelmart.session import new_run_dir
from panelmart.sources.responses import land_responses
from panelmart.sources.staging import Staging
from panelmart.streaming.sources import file_stream, run_available

STORE = "observation_store"


# Deltas tolerated before the store is folded into one snapshot again.
COMPACT_AFTER = 16


def merge_into_store(staging: Staging, landed: DataFrame) -> int:
    """Merge long landed rows into the store; returns the rows this merge added.

    The merge appends the batch's newest row per slot as a delta, so its
    cost follows the batch, not the store.  Reads take the newest row per
    slot over the snapshot and its deltas; after ``COMPACT_AFTER`` deltas
    the store is folded into a new snapshot.
    """
    incoming = newest_per_slot(landed).select(*SLOT, "_v.fetched_at", "_v.response_id", "_v.value")
    added = staging.append(STORE, incoming)["rows"]
    if staging.deltas(STORE) >= COMPACT_AFTER:
        compact_store(staging)
    return added


def _newest(staging: Staging) -> DataFrame:
    s = staging.read(STORE).select(*SLOT, F.struct("fetched_at", "response_id", "value").alias("_v"))
    return s.groupBy(*SLOT).agg(F.max("_v").alias("_v"))


def compact_store(staging: Staging) -> int:
    """Fold the store's snapshot and deltas into one new snapshot (old folders stay untouched)."""
    merged = _newest(staging).select(*SLOT, "_v.fetched_at", "_v.response_id", "_v.value")
    return staging.write(STORE, merged)["rows"]


def read_store(staging: Staging) -> DataFrame:
    return store_rows(_newest(staging))


def upsert_observations(staging: Staging, responses: DataFrame) -> DataFrame:
    """Merge one batch of responses into the store and return the store."""
    merge_into_store(staging, land_responses(responses))
    return read_store(staging)


def stream_latest(spark: SparkSession, source: str, staging: Staging, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream responses under ``source`` into the observation store; returns the store."""
    landed = land_responses(file_stream(spark, source, max_files_per_trigger))

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_into_store(staging, batch)

    run_available(spark, landed.writeStream.foreachBatch(merge), checkpoint)
    return read_store(staging)


def upsert_observations_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from panelmart.sources.tables import read_table

    return upsert_observations(Staging.fresh(spark), read_table(spark, data_dir, "series_responses"))


def stream_latest_vintage_table(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """The observation store; a later run with the same ``run_dir`` reads new files only."""
    run = run_dir or new_run_dir(spark, "stream-latest")
    return stream_latest(
        spark, f"{data_dir.rstrip('/')}/series_responses.parquet", Staging(spark, f"{run}/staging"), f"{run}/checkpoint"
    )
