"""Calendars: the monthly spine, the daily date table and key-by-month skeletons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmart.functions import is_blank, parse_iso_date



def one_month():
    return F.expr("INTERVAL 1 MONTH")


def one_day():
    return F.expr("INTERVAL 1 DAY")


def valid_dates(calendar: DataFrame, col: str = "observation_date") -> DataFrame:
    """Space-trimmed ``yyyy-MM-dd`` dates of a date file; blanks dropped, malformed text fails."""
    d = parse_iso_date(F.col(col), what="calendar date", trim=True)
    return calendar.where(~is_blank(col)).select(d.alias("date"))


def month_spine(calendar: DataFrame, col: str = "observation_date") -> DataFrame:
    """Distinct first-of-month dates of the date file.

    A month with no date in the file stays absent.  The result has at most
    one row per month of a four-digit year (under 120,000 rows whatever the
    input size), which is what lets joins broadcast it.
    """
    return valid_dates(calendar, col).select(F.trunc("date", "month").alias("month_date")).distinct()


def date_table(calendar: DataFrame, col: str = "observation_date") -> DataFrame:
    """Gap-free daily calendar from the first month to the last month of the date file."""
    bounds = valid_dates(calendar, col).agg(
        F.trunc(F.min("date"), "month").alias("lo"), F.last_day(F.max("date")).alias("hi")
    )
    days = bounds.select(F.explode(F.sequence("lo", "hi", one_day())).alias("date"))
    return days.select(
        "date",
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.month("date").alias("month"),
        F.trunc("date", "month").alias("month_start"),
    )


def keyed_spine(keys: DataFrame, spine: DataFrame, date_col: str = "month_date") -> DataFrame:
    """One row per key row and spine month.

    Each key row expands the spine's month range with ``sequence``; the spine's
    bounds enter as scalar subqueries and months absent from the spine are then
    dropped by a semi-join against the (bounded, broadcast) spine.
    """
    lo = spine.select(F.min(date_col)).scalar()
    hi = spine.select(F.max(date_col)).scalar()
    rows = keys.select(*keys.columns, F.explode(F.sequence(lo, hi, one_month())).alias(date_col))
    return rows.join(F.broadcast(spine.select(date_col)), date_col, "left_semi")
