"""How strongly each series goes with every other one, some months later."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelmart.operators.timeintel import month_number


def correlation(x: str, y: str):
    """Pearson correlation of two columns; NULL with fewer than two rows or where one side never changes.

    Built from means and moments that Spark merges across partitions, so no group is ever gathered.
    """
    changes = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    value = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(changes, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), value)))


def lead_lag(df: DataFrame, date_col: str, measures: list[str], keys: tuple[str, ...], months: int = 12) -> DataFrame:
    """Per key, ordered pair of measures and lead from 0 to ``months``: the number of month pairs and their correlation.

    A pair holds the leader's value of one month and the follower's of the
    month exactly that much later; both must have a value, and months that
    ``df`` lacks are not bridged.  Every month sees the few before it through
    one range window, so there is no self-join, and all steps share one
    partitioning by key.
    """
    values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    filled = F.filter(values, lambda v: v["value"].isNotNull())
    rows = df.select(*keys, month_number(date_col).alias("_month"), filled.alias("_values"))
    before = Window.partitionBy(*keys).orderBy("_month").rangeBetween(-months, 0)
    rows = rows.withColumn("_earlier", F.collect_list(F.struct("_month", "_values")).over(before))
    rows = rows.select(*keys, "_month", F.col("_values").alias("_followers"), F.inline("_earlier").alias("_from", "_leaders"))
    rows = rows.select(*keys, (F.col("_month") - F.col("_from")).cast("int").alias("lead_months"), "_followers", F.inline("_leaders").alias("leader", "_x"))
    rows = rows.select(*keys, "lead_months", "leader", "_x", F.inline("_followers").alias("follower", "_y"))
    pairs = rows.where(F.col("leader") != F.col("follower")).groupBy(*keys, "leader", "follower", "lead_months")
    return pairs.agg(F.count(F.lit(1)).alias("months"), correlation("_x", "_y").alias("correlation"))
