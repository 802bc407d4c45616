"""Numbering rows within groups of any size, without bringing a group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(rows: DataFrame, group: str, bucket: str, order: list[Column], name: str) -> DataFrame:
    """Number each group's rows from 0 without gaps, by ``bucket`` and then ``order``.

    ``bucket`` splits a group into parts that are counted first; a part's rows
    then start where the parts before it end.  Tasks hold single parts, so a
    group with a third of all rows is spread like the others.  Neither
    ``group`` nor ``bucket`` may be null.
    """
    parts = rows.groupBy(group, bucket).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(group, bucket, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(group, bucket).orderBy(*order)) - 1
    return rows.join(starts, [group, bucket]).withColumn(name, F.col("_start") + within).drop("_start")
