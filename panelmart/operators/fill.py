"""Forward fill: carry each column's last non-NULL value forward in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def forward_fill(df: DataFrame, order_col: str, cols: list[str], keys: tuple[str, ...] = ()) -> DataFrame:
    """Fill ``cols`` independently within each key, without limit; leading NULLs stay.

    All columns share one window, so Spark runs a single sort per key.  Give
    ``keys``: a window without them runs on one partition.  Within a key the
    rows are bounded by its calendar (one per month or day), so a window
    partition never grows with the data volume.
    """
    w = Window.partitionBy(*keys).orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    filled = {c: F.last(c, ignorenulls=True).over(w) for c in cols}
    return df.withColumns(filled)


def forward_fill_bucketed(
    df: DataFrame, order_col: str, col: str, keys: tuple[str, ...], bucket
) -> DataFrame:
    """Two-level fill for a key too long for one window partition.

    Rows are filled inside ``(keys, bucket)``; each bucket's last non-NULL value
    is then carried across buckets on a table with one row per bucket, joined
    back and used where the in-bucket fill is still NULL.  Equals
    :func:`forward_fill` on the same input.
    """
    b = df.withColumn("_bucket", bucket)
    inner = Window.partitionBy(*keys, "_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    b = b.withColumn("_in", F.last(col, ignorenulls=True).over(inner))
    tails = b.groupBy(*keys, "_bucket").agg(
        F.max_by(col, F.when(F.col(col).isNotNull(), F.col(order_col))).alias("_tail")
    )
    across = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    tails = tails.withColumn("_carry", F.last("_tail", ignorenulls=True).over(across)).drop("_tail")
    out = b.join(tails, [*keys, "_bucket"], "left")
    return out.withColumn(col, F.coalesce("_in", "_carry")).drop("_bucket", "_in", "_carry")
