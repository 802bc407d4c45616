"""Putting observations on the monthly spine.

Two match rules exist: ``exact`` keeps an observation only when it is dated
on the spine month itself; ``quarter`` spreads an observation over the spine
months of its calendar quarter.  Each slot must end up with one value: equal
repeats collapse and two different values stop the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmart.operators.spine import one_month


def resolve_slots(df: DataFrame, keys: list[str], value: str = "value", carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per slot; equal repeats count once, two different values fail the job.

    A NULL and a number in one slot are two different values.  The check sits
    in a filter so that it holds even when the value column is later pruned.
    The aggregate combines map-side, so a slot repeated many times costs no
    more shuffle than one row per partition.
    """
    agg = df.groupBy(*keys).agg(
        F.min(value).alias("_lo"),
        F.max(value).alias("_hi"),
        F.count(value).alias("_nv"),
        F.count(F.lit(1)).alias("_n"),
        *[F.first(c).alias(c) for c in carry],
    )
    conflict = (F.col("_lo") != F.col("_hi")) | ((F.col("_nv") > 0) & (F.col("_nv") < F.col("_n")))
    where = F.concat_ws("/", *[F.col(k).cast("string") for k in keys])
    check = F.when(conflict, F.raise_error(F.concat(F.lit("two different values for one slot: "), where)))
    return agg.where(F.coalesce(check.cast("boolean"), F.lit(True))).select(
        *keys, F.col("_hi").alias(value), *carry
    )


def spine_slots(
    obs: DataFrame, spine: DataFrame, exact: list[str], quarter: list[str], keys: tuple[str, ...] = ("area_code",)
) -> DataFrame:
    """Observations ``(keys…, series_id, month_date, value)`` on the spine months they may fill, repeats included.

    ``obs`` carries ``series_id``, ``obs_date`` and a parsed ``value``.  The
    spine is bounded (one row per month) and broadcast.
    """
    # One pass: each observation names the spine months it may fill (its own
    # month start, or the three months of its quarter) and is exploded once.
    q = F.trunc("obs_date", "quarter")
    quarter_months = F.sequence(q, F.add_months(q, 2), one_month())
    own_month = F.when(F.dayofmonth("obs_date") == 1, F.array(F.col("obs_date")))
    sid = F.col("series_id")
    months = F.when(sid.isin(quarter) if quarter else F.lit(False), quarter_months).when(
        sid.isin(exact) if exact else F.lit(False), own_month
    )
    slots = obs.where(sid.isin([*exact, *quarter])).select(*keys, "series_id", "value", F.explode(months).alias("month_date"))
    slots = slots.join(F.broadcast(spine.select("month_date")), "month_date", "left_semi")
    return slots.select(*keys, "series_id", "month_date", "value")


def pivot_slots(slots: DataFrame, keys: list[str], series: list[str]) -> DataFrame:
    """Long ``(keys…, series_id, value)`` to one row per key with one column per series.

    Repeats and conflicts are settled as by :func:`resolve_slots`, in the same
    aggregate: every task sends one row per key, however often a slot repeats.
    Rows without a series only make sure that their key is present.
    """
    aggregates = []
    for s in series:
        own = F.col("series_id") == s
        aggregates += [
            F.min(F.when(own, F.col("value"))).alias(f"_lo_{s}"),
            F.max(F.when(own, F.col("value"))).alias(s),
            F.bool_or(own & F.col("value").isNull()).alias(f"_missing_{s}"),
        ]
    wide = slots.groupBy(*keys).agg(*aggregates)
    conflicts = [
        F.when((F.col(f"_lo_{s}") != F.col(s)) | (F.col(f"_missing_{s}") & F.col(s).isNotNull()), F.lit(s)) for s in series
    ]
    conflict = F.coalesce(*conflicts)
    where = F.concat_ws("/", *[F.col(k).cast("string") for k in keys], conflict)
    check = F.when(conflict.isNotNull(), F.raise_error(F.concat(F.lit("two different values for one slot: "), where)))
    return wide.where(F.coalesce(check.cast("boolean"), F.lit(True))).select(*keys, *series)
