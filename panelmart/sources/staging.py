"""Staging tables as replaceable snapshots, and the append-only load log.

A load writes a complete new snapshot into its own folder and only then
records it as current, by appending one row to the table's commit list.  A
load that fails half-way leaves a folder nobody points to, so readers keep
seeing the previous snapshot; rerunning a load writes another snapshot and
never touches the old ones.  A table may also take *deltas*: folders
appended after its latest snapshot and read together with it, so an
incremental merge writes only what arrived.  Every path lives below one
shared root (by default under the cluster's ``spark.checkpoint.dir``), so
executors and a restarted driver see the same tables.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelmart.schemas import LOAD_LOG
from panelmart.session import new_run_dir

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("table", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("kind", T.StringType()),
    ]
)

SNAPSHOT = "snapshot"
DELTA = "delta"
# An empty first version, made before anything was loaded.
DECLARED = "declared"


class Staging:
    """Named staging tables below ``root``, each a list of committed snapshots."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Known commits per table since its latest snapshot; a staging area has one writer at a time.
        self._mine: dict[str, list[tuple[int, str, str]]] = {}
        # An empty append creates the commit list if it is missing, so reads never fail on it.
        spark.createDataFrame([], COMMIT_SCHEMA).write.mode("append").json(self._commits())

    @classmethod
    def fresh(cls, spark: SparkSession) -> Staging:
        """An empty staging area in a new folder under the shared directory."""
        return cls(spark, new_run_dir(spark, "staging"))

    def _commits(self) -> str:
        return f"{self.root}/_commits"

    def _commit(self, name: str, df: DataFrame, kind: str, metrics: dict | None = None, drop: tuple[str, ...] = ()) -> dict:
        seq = time.time_ns()
        path = f"{self.root}/{name}/v{seq}-{uuid.uuid4().hex[:8]}"
        obs = Observation(f"rows_{name}_{seq}")
        extra = [c.alias(k) for k, c in (metrics or {}).items()]
        df.observe(obs, F.count(F.lit(1)).alias("rows"), *extra).drop(*drop).write.parquet(path)
        got = {k: int(v or 0) for k, v in obs.get.items()}
        # Read before the commit is written, so that it is not listed twice.
        history = self._history(name)
        commit = self.spark.createDataFrame([(name, seq, path, got["rows"], kind)], COMMIT_SCHEMA)
        commit.coalesce(1).write.mode("append").json(self._commits())
        self._mine[name] = [*(history if kind == DELTA else []), (seq, kind, path)]
        return got

    def write(self, name: str, df: DataFrame, metrics: dict | None = None, drop: tuple[str, ...] = ()) -> dict:
        """Write ``df`` as the next snapshot of ``name``; returns ``rows`` and any ``metrics``.

        Counts are observed on the write itself, so the data is read once.
        """
        return self._commit(name, df, SNAPSHOT, metrics, drop)

    def append(self, name: str, df: DataFrame) -> dict:
        """Add ``df`` as a delta of ``name``: read together with its latest snapshot."""
        return self._commit(name, df, DELTA)

    def _history(self, name: str) -> list[tuple[int, str, str]]:
        """Commits of ``name`` from its latest snapshot on, read once per instance."""
        if name not in self._mine:
            commits = self.spark.read.schema(COMMIT_SCHEMA).json(self._commits()).where(F.col("table") == name)
            latest = commits.where(F.coalesce("kind", F.lit(SNAPSHOT)) != DELTA).select(F.max("seq")).scalar()
            recent = commits.where(F.col("seq") >= F.coalesce(latest, F.lit(0))).select("seq", "kind", "path")
            self._mine[name] = sorted((r["seq"], r["kind"] or SNAPSHOT, r["path"]) for r in recent.collect())
        return self._mine[name]

    def paths(self, name: str) -> list[str]:
        """The latest snapshot of ``name`` and every delta committed after it."""
        return [p for _, _, p in self._history(name)]

    def deltas(self, name: str) -> int:
        """Number of deltas committed since the latest snapshot."""
        return sum(kind == DELTA for _, kind, _ in self._history(name))

    def current(self, name: str) -> str | None:
        """Path of the latest committed snapshot, or None when the table was never loaded."""
        return next((p for _, kind, p in self._history(name) if kind != DELTA), None)

    def exists(self, name: str) -> bool:
        return bool(self._history(name))

    def declare(self, name: str, schema: T.StructType) -> None:
        """Give a missing table an empty first version, so that it can be read before its first load."""
        self._commit(name, self.spark.createDataFrame([], schema), DECLARED)

    def loaded(self, name: str) -> DataFrame:
        """:meth:`read`, but a table that was never loaded is an error, even if declared."""
        if all(kind == DECLARED for _, kind, _ in self._history(name)):
            raise LookupError(f"staging table {name} was never loaded")
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        """The latest snapshot, with any later deltas appended to it."""
        paths = self.paths(name)
        if not paths:
            raise LookupError(f"staging table {name} has no snapshot")
        return self.spark.read.parquet(*paths)

    def row_counts(self, names: list[str]) -> DataFrame:
        """(table_name, row_count) of those of the named tables that exist."""
        empty = self.spark.createDataFrame([], "table_name string, row_count bigint")
        counts = [
            self.read(t).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
            for t in names
            if self.exists(t)
        ]
        return reduce(DataFrame.unionByName, counts, empty)

    # -- the load log -----------------------------------------------------------

    def next_log_id(self) -> int:
        """An id above those of all log rows so far; ids rise with time."""
        return time.time_ns() // 1000

    def append_log(self, entries: list[dict]) -> DataFrame:
        """Append load-log rows (unique id and time stamped here) and return them."""
        now = dt.datetime.now().replace(microsecond=0)
        base = self.next_log_id()
        rows = [
            (
                base + i,
                e["procedure_name"],
                e["table_name"],
                e["status"],
                e.get("error_message"),
                int(e.get("rows_loaded") or 0),
                now,
            )
            for i, e in enumerate(entries)
        ]
        df = self.spark.createDataFrame(rows, LOAD_LOG)
        df.coalesce(1).write.mode("append").parquet(f"{self.root}/load_log")
        return df

    def log(self) -> DataFrame:
        return self.spark.read.schema(LOAD_LOG).parquet(f"{self.root}/load_log")
