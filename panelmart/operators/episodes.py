"""Runs of consecutive values: event episodes and direction phases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def event_episodes(events: DataFrame) -> DataFrame:
    """Maximal runs of consecutive years carrying the same event name (gaps-and-islands).

    ``year − row_number()`` is constant along a run of consecutive years, so
    it identifies the episode without any pairwise comparison.
    """
    pairs = events.where(F.col("event").isNotNull() & F.col("year").isNotNull()).select("event", "year").distinct()
    w = Window.partitionBy("event").orderBy("year")
    runs = pairs.withColumn("_grp", F.col("year") - F.row_number().over(w))
    return runs.groupBy("event", "_grp").agg(
        F.min("year").alias("start_year"), F.max("year").alias("end_year")
    ).select("event", "start_year", "end_year", (F.col("end_year") - F.col("start_year") + 1).cast("int").alias("years"))


def episode_years(episodes: DataFrame) -> DataFrame:
    """One row per episode and calendar year it covers (turns the range join into an equi-join)."""
    return episodes.select(
        "event", "start_year", "end_year", F.explode(F.sequence("start_year", "end_year")).alias("year")
    )


def direction_phases(df: DataFrame, date_col: str, value_col: str, keys: tuple[str, ...] = ()) -> DataFrame:
    """Rising and falling phases: maximal runs of steps whose non-flat changes share a direction.

    Each row after the first gets the sign of its change against the previous
    row.  Flat steps take the direction in progress (leading flats take the
    first direction), and a phase boundary is wherever the direction flips.
    """
    base = df.where(F.col(value_col).isNotNull()).select(*keys, date_col, value_col)
    w = Window.partitionBy(*keys).orderBy(date_col)
    prev = F.lag(value_col).over(w)
    step = base.withColumn("_prev", prev).withColumn("_sign", F.signum(F.col(value_col) - F.col("_prev")))
    steps = step.where(F.col("_prev").isNotNull())
    nz = F.when(F.col("_sign") != 0, F.col("_sign"))
    back = w.rowsBetween(Window.unboundedPreceding, 0)
    ahead = w.rowsBetween(0, Window.unboundedFollowing)
    steps = steps.withColumn(
        "_dir", F.coalesce(F.last(nz, ignorenulls=True).over(back), F.first(nz, ignorenulls=True).over(ahead))
    ).where(F.col("_dir").isNotNull())
    flip = F.coalesce((F.col("_dir") != F.lag("_dir").over(w)).cast("int"), F.lit(1))
    steps = steps.withColumn("_phase", F.sum(flip).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return steps.groupBy(*keys, "_phase").agg(
        F.min(date_col).alias("phase_start"),
        F.max(date_col).alias("phase_end"),
        F.first("_dir").alias("_dir"),
        F.count(F.lit(1)).cast("int").alias("months"),
        F.min_by("_prev", date_col).alias("start_rate"),
        F.max_by(value_col, date_col).alias("end_rate"),
    ).select(
        *keys,
        "phase_start",
        "phase_end",
        F.when(F.col("_dir") > 0, "rising").otherwise("falling").alias("direction"),
        "months",
        "start_rate",
        "end_rate",
    )
