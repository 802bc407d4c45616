"""Enrichment from small dimensions: the market lookup and the event calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmart.session import broadcast_if_small


def apply_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    value: str,
    lookup_key: str | None = None,
    lookup_value: str | None = None,
    matched_col: str | None = None,
) -> DataFrame:
    """Update ``value`` from a lookup keyed on trimmed text, like SQL ``UPDATE … FROM``.

    A row matches when its ``key`` with spaces trimmed at both ends equals a
    lookup key with trailing spaces trimmed (case-sensitive; tabs are not
    spaces).  A matched row takes the lookup's value even when it is NULL;
    other rows keep theirs.  A key matching two lookup rows fails the job.
    The lookup is broadcast behind a size check.
    """
    lookup_key = lookup_key or key
    lookup_value = lookup_value or value
    dim = lookup.where(F.col(lookup_key).isNotNull()).groupBy(F.rtrim(lookup_key).alias("_lk")).agg(
        F.first(lookup_value).alias("_lv"), F.count(F.lit(1)).alias("_ln")
    )
    dim = broadcast_if_small(dim, bound=lookup)
    joined = df.join(dim, F.trim(F.col(key)) == F.col("_lk"), "left")
    matched = F.col("_lk").isNotNull()
    dup = F.when(
        matched & (F.col("_ln") > 1),
        F.raise_error(F.concat(F.lit("lookup key matches two rows: "), F.col("_lk"))),
    )
    out = joined.where(F.coalesce(dup.cast("boolean"), F.lit(True))).withColumn(
        value, F.when(matched, F.col("_lv")).otherwise(F.col(value))
    )
    if matched_col:
        out = out.withColumn(matched_col, matched)
    return out.select(*df.columns, *([matched_col] if matched_col else []))


def tag_events(df: DataFrame, events: DataFrame, year, how: str = "left", prefix: str = "") -> DataFrame:
    """Join each row to the event rows of its year (``year`` is a Column).

    Matching is on year only; two event rows in one year give two rows.
    Event columns come back as ``<prefix>event``, ``<prefix>description`` and
    ``<prefix>year``.  The calendar is broadcast behind a size check.
    """
    ev = broadcast_if_small(
        events.where(F.col("year").isNotNull()).select(
            F.col("year").alias(f"{prefix}year"),
            F.col("event").alias(f"{prefix}event"),
            F.col("description").alias(f"{prefix}description"),
        ),
        bound=events,
    )
    return df.join(ev, year == F.col(f"{prefix}year"), how)
