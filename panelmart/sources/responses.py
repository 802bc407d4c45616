"""Landed API responses and static series files, turned into long observation rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmart.functions import is_blank, parse_numeral, parse_series_date
from panelmart.session import spread


def successful(responses: DataFrame, non_empty: bool = True) -> DataFrame:
    """Responses with HTTP 200 and an observation list (non-empty unless ``non_empty`` is off).

    The tests look only at the dates inside the array, so a plan that needs
    nothing else (choosing the winning fetch) reads just that nested field.
    """
    dates = F.col("observations.date")
    ok = (F.col("http_status") == 200) & dates.isNotNull()
    if non_empty:
        ok = ok & (F.size(dates) > 0)
    return responses.where(ok)


def flatten_observations(responses: DataFrame, keep: list[str]) -> DataFrame:
    """One row per element of ``observations``, text unchanged, with ``keep`` columns copied.

    ``inline`` turns the array of (date, value) structs into rows inside the
    scan's codegen stage; no shuffle is involved.
    """
    return spread(responses, "response_id").select(*keep, F.inline("observations")).withColumnRenamed(
        "date", "obs_date"
    ).withColumnRenamed("value", "value_text")


LANDED_COLUMNS = ["response_id", "area_code", "series_id", "realtime_start", "fetched_at"]


def land_responses(responses: DataFrame) -> DataFrame:
    """Long staging rows of every successful fetch: every vintage and repeat is kept."""
    return flatten_observations(successful(responses, non_empty=False), LANDED_COLUMNS)


def static_observations(static: DataFrame) -> DataFrame:
    """Static series rows typed: blank dates dropped, dates parsed per series format, values parsed."""
    rows = static.where(~is_blank("date_text"))
    return rows.select(
        "area_code",
        "series_id",
        parse_series_date(F.col("series_id"), F.col("date_text")).alias("obs_date"),
        parse_numeral("value_text").alias("value"),
    )
