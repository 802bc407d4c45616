"""Every area's panel as it was known at the end of any past day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelmart.operators.spine import month_spine
from panelmart.plans.panel import WITHIN_MONTH, panel_by_area_from_spine
from panelmart.schemas import EXACT_SERIES, PANEL_SERIES
from panelmart.sources.responses import successful
from panelmart.sources.tables import read_table


def utc_day(time: Column) -> Column:
    """The calendar day of an instant in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86_400).cast("int"))


def panel_history(responses: DataFrame, static: DataFrame, calendar: DataFrame) -> DataFrame:
    """One panel per area and day (``known_on``) on which it had a successful fetch, free of later revisions.

    A fetch holds from its day until the series is fetched again, and static
    rows until it is first fetched.  So each fetch is matched to the days of its area that fall
    in that time.  An area on one such day is then an area of its own to
    the panel, and all of them are built in one pass.  What the panel's months can't use is
    dropped before rows are repeated for several days.
    """
    exact = F.col("series_id").isin(EXACT_SERIES)
    fetches = successful(responses).where(F.col("series_id").isin(PANEL_SERIES)).select(
        "area_code", "series_id", "fetched_at", "response_id", "http_status",
        F.filter("observations", lambda o: ~exact | ~F.coalesce(o["date"].rlike(WITHIN_MONTH), F.lit(False))).alias("observations"),
        utc_day(F.col("fetched_at")).alias("_from"),
    )
    days = successful(responses).select("area_code", utc_day(F.col("fetched_at")).alias("known_on")).distinct()
    days = days.withColumn("_area", F.concat_ws(" ", F.col("known_on").cast("string"), "area_code"))
    later = Window.partitionBy("area_code", "series_id").orderBy("fetched_at", "response_id")
    fetches = fetches.withColumn("_until", F.lead("_from").over(later))
    holds = (F.col("known_on") >= F.col("_from")) & (F.col("_until").isNull() | (F.col("known_on") < F.col("_until")))
    fetches = fetches.join(days, "area_code").where(holds)
    rows = static.where(~exact | ~F.coalesce(F.trim("date_text").rlike(WITHIN_MONTH), F.lit(False))).join(days, "area_code")
    panel = panel_by_area_from_spine(
        *(t.withColumn("area_code", F.col("_area")) for t in (fetches, rows)),
        month_spine(calendar),
        areas=days.select(F.col("_area").alias("area_code")),
    )
    return panel.select(
        F.substring("area_code", 12, 2**31 - 1).alias("area_code"),
        F.substring("area_code", 1, 10).cast("date").alias("known_on"),
        "observation_date",
        *PANEL_SERIES,
    )


def panel_history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel_history(*(read_table(spark, data_dir, t) for t in ("series_responses", "static_series", "calendar_dates")))
