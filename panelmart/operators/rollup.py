"""Rollups with labelled subtotals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rollup_summary(
    df: DataFrame,
    dims: list[str],
    aggs: list[Column],
    all_labels: list[str],
    flag_names: list[str],
) -> DataFrame:
    """``GROUP BY ROLLUP(dims…)`` with a grouping flag per dimension and labelled totals.

    Each dimension shows its ``all_labels`` entry where it is rolled away, or
    where its own value is NULL; the flags (``1`` when rolled away) are what
    tell those two cases apart.  Dimensions come back as text.  Spark runs
    this as one Expand, a map-side partial aggregate, one shuffle and a final
    aggregate.
    """
    flags = [F.grouping(d).cast("int").alias(f) for d, f in zip(dims, flag_names)]
    g = df.rollup(*dims).agg(*aggs, *flags)
    labelled = {
        d: F.coalesce(F.col(d).cast("string"), F.lit(label)) for d, label in zip(dims, all_labels)
    }
    return g.withColumns(labelled)
