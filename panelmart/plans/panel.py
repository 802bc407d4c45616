"""The monthly indicator panel: eight series of mixed frequency on one spine, forward-filled.

Plan shape: observation arrays are trimmed to the elements the spine can use
(month starts for exact-date series, everything for the quarterly match), so
daily series shrink about twentyfold, and only the newest fetch per (area,
series) of each task is shuffled.  One aggregate checks slots for conflicts and
pivots them, together with the area-by-spine skeleton, into one row per (area,
month), and all eight columns are filled by one window partitioned by area.  Rows per area are bounded by
the spine (one per month), so no window partition grows with the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelmart.operators.align import pivot_slots, resolve_slots, spine_slots
from panelmart.operators.enrich import tag_events
from panelmart.operators.fill import forward_fill, forward_fill_bucketed
from panelmart.operators.spine import keyed_spine, month_spine, one_day
from panelmart.plans import sqltext
from panelmart.plans.observations import SLOT, current_observations, current_staged
from panelmart.schemas import (
    DAILY_SERIES,
    EXACT_SERIES,
    NATIONAL_AREA,
    PANEL_SERIES,
    QUARTER_SERIES,
    RATE_CYCLE_COLUMNS,
)
from panelmart.sources.tables import read_table


# Dates that are real whatever the month and year, and not the first of a month.
WITHIN_MONTH = r"^[0-9]{4}-(0[1-9]|1[0-2])-(0[2-9]|1[0-9]|2[0-8])\z"


def _spine_elements(exact: list[str], quarter: list[str]):
    """Array filter dropping what alignment can't use: dates within a month, unless the series is quarterly.

    Malformed dates stay and stop the job when they are parsed.
    """
    q = F.col("series_id").isin(quarter) if quarter else F.lit(False)
    return lambda o: q | ~o["date"].rlike(WITHIN_MONTH)


def _spine_static(exact: list[str], quarter: list[str]):
    q = F.col("series_id").isin(quarter) if quarter else F.lit(False)
    return q | (F.dayofmonth("obs_date") == 1)


def panel_slots(
    responses: DataFrame, static: DataFrame | None, spine: DataFrame, exact: list[str], quarter: list[str]
) -> DataFrame:
    """Current observations ``(area_code, series_id, month_date, value)`` on spine months, repeats included."""
    cur = current_observations(
        responses,
        static,
        series=[*exact, *quarter],
        element_filter=_spine_elements(exact, quarter),
        static_filter=_spine_static(exact, quarter),
    )
    return spine_slots(cur, spine, exact, quarter)


def aligned_slots(
    responses: DataFrame,
    static: DataFrame | None,
    spine: DataFrame,
    exact: list[str] = EXACT_SERIES,
    quarter: list[str] = QUARTER_SERIES,
) -> DataFrame:
    """``(area_code, series_id, month_date, value)`` for spine months that carry an observation."""
    slots = panel_slots(responses, static, spine, exact, quarter)
    return resolve_slots(slots, ["area_code", "series_id", "month_date"])


def all_areas(responses: DataFrame, static: DataFrame | None) -> DataFrame:
    """Every area code found in the responses or the static files."""
    areas = responses.select("area_code")
    if static is not None:
        areas = areas.unionByName(static.select("area_code"))
    return areas.where(F.col("area_code").isNotNull()).distinct()


def _series_keys(areas: DataFrame, series: list[str]) -> DataFrame:
    return areas.select("area_code", F.explode(F.array(*[F.lit(s) for s in series])).alias("series_id"))


def panel_by_area(
    responses: DataFrame, static: DataFrame, calendar: DataFrame, series: list[str] = PANEL_SERIES
) -> DataFrame:
    """Filled panel, one row per (area_code, spine month), one column per series."""
    return panel_by_area_from_spine(responses, static, month_spine(calendar), series)


def panel_by_area_from_spine(
    responses: DataFrame,
    static: DataFrame,
    spine: DataFrame,
    series: list[str] = PANEL_SERIES,
    areas: DataFrame | None = None,
) -> DataFrame:
    """:func:`panel_by_area` over a given month spine (and, optionally, a given set of areas)."""
    exact = [s for s in series if s not in QUARTER_SERIES]
    quarter = [s for s in series if s in QUARTER_SERIES]
    slots = panel_slots(responses, static, spine, exact, quarter)
    areas = areas if areas is not None else all_areas(responses, static)
    skeleton = keyed_spine(areas, spine).select(
        "area_code", "month_date", F.lit(None).cast("string").alias("series_id"), F.lit(None).cast("double").alias("value")
    )
    wide = pivot_slots(skeleton.unionByName(slots), ["area_code", "month_date"], series)
    filled = forward_fill(wide, "month_date", series, keys=("area_code",))
    return filled.select("area_code", F.col("month_date").alias("observation_date"), *series)


def national_panel(
    responses: DataFrame,
    static: DataFrame,
    calendar: DataFrame | None,
    series: list[str] = PANEL_SERIES,
    area: str = NATIONAL_AREA,
    spine: DataFrame | None = None,
) -> DataFrame:
    """The filled panel of one area: one row per spine month even where no series has data.

    The area filter reaches both scans, so only that area's responses are read.
    Pass ``spine`` (a staged month spine) instead of ``calendar`` to reuse it.
    """
    responses = responses.where(F.col("area_code") == area)
    static = static.where(F.col("area_code") == area)
    spine = spine if spine is not None else month_spine(calendar)
    exact = [s for s in series if s not in QUARTER_SERIES]
    quarter = [s for s in series if s in QUARTER_SERIES]
    return filled_panel(panel_slots(responses, static, spine, exact, quarter), spine, series, area)


def staged_national_panel(landed: DataFrame, static: DataFrame, spine: DataFrame) -> DataFrame:
    """The filled national panel, from long staged observations and the staged spine."""
    landed, static = (df.where((F.col("area_code") == NATIONAL_AREA) & F.col("series_id").isin(PANEL_SERIES)) for df in (landed, static))
    slots = spine_slots(current_staged(landed, static), spine, EXACT_SERIES, QUARTER_SERIES)
    return filled_panel(slots, spine, PANEL_SERIES, NATIONAL_AREA)


def filled_panel(slots: DataFrame, spine: DataFrame, series: list[str], area: str) -> DataFrame:
    """One area's slots as a row per spine month, each series filled forward."""
    skeleton = spine.select(
        F.lit(area).alias("area_code"), "month_date", F.lit(None).cast("string").alias("series_id"), F.lit(None).cast("double").alias("value")
    )
    wide = pivot_slots(skeleton.unionByName(slots), ["area_code", "month_date"], series)
    filled = forward_fill(wide, "month_date", series, keys=("area_code",))
    return filled.select(F.col("month_date").alias("observation_date"), *series)


def align_exact(responses: DataFrame, static: DataFrame, calendar: DataFrame) -> DataFrame:
    """Exact-date series on the spine without filling: every (area, series, month), value or NULL."""
    spine = month_spine(calendar)
    slots = aligned_slots(responses, static, spine, EXACT_SERIES, [])
    keys = keyed_spine(_series_keys(all_areas(responses, static), EXACT_SERIES), spine)
    rows = keys.select("area_code", "series_id", "month_date", F.lit(None).cast("double").alias("value"))
    return rows.unionByName(slots).groupBy("area_code", "series_id", "month_date").agg(F.max("value").alias("value"))


def align_quarter(responses: DataFrame, calendar: DataFrame) -> DataFrame:
    """Annual federal interest spread over its quarter's spine months, for every responding area."""
    spine = month_spine(calendar)
    slots = aligned_slots(responses, None, spine, [], QUARTER_SERIES)
    keys = keyed_spine(all_areas(responses, None), spine)
    rows = keys.select("area_code", "month_date", F.lit(None).cast("double").alias("value"))
    return rows.unionByName(slots.select("area_code", "month_date", "value")).groupBy(
        "area_code", "month_date"
    ).agg(F.max("value").alias("value"))


def forward_fill_keyed(responses: DataFrame, static: DataFrame, calendar: DataFrame) -> DataFrame:
    """Long filled series: per (area, series) the last aligned value at or before each month."""
    spine = month_spine(calendar)
    slots = aligned_slots(responses, static, spine)
    keys = keyed_spine(_series_keys(all_areas(responses, static), PANEL_SERIES), spine)
    rows = keys.select("area_code", "series_id", "month_date", F.lit(None).cast("double").alias("value"))
    long = rows.unionByName(slots).groupBy("area_code", "series_id", "month_date").agg(F.max("value").alias("value"))
    return forward_fill(long, "month_date", ["value"], keys=("area_code", "series_id"))


def forward_fill_keyed_bucketed(responses: DataFrame, static: DataFrame, calendar: DataFrame) -> DataFrame:
    """:func:`forward_fill_keyed` computed with the two-level fill, one bucket per calendar year.

    Each (area, series, year) is filled on its own and year tails are carried
    across, so no window partition holds more than a year of one series.
    """
    spine = month_spine(calendar)
    slots = aligned_slots(responses, static, spine)
    keys = keyed_spine(_series_keys(all_areas(responses, static), PANEL_SERIES), spine)
    rows = keys.select("area_code", "series_id", "month_date", F.lit(None).cast("double").alias("value"))
    long = rows.unionByName(slots).groupBy("area_code", "series_id", "month_date").agg(F.max("value").alias("value"))
    return forward_fill_bucketed(long, "month_date", "value", ("area_code", "series_id"), F.year("month_date"))


def forward_fill_daily(
    responses: DataFrame, static: DataFrame, end: dt.date | str, series: list[str] = DAILY_SERIES
) -> DataFrame:
    """Business-day series per area: the last valid value carried over holidays and gaps.

    Each (area, series) runs from its earliest current observation through
    ``end``; weekend observations still seed the fill.  The slot check combines
    repeats before they move.  Its rows, one per slot, are then partitioned by
    (area, series): the start date (a window minimum), the business-day rows
    (generated next to each series' first observation) and the fill all run
    inside that partitioning.  Rows per key are bounded by the calendar span,
    not by the data volume.
    """
    keys = ("area_code", "series_id")
    slots = resolve_slots(current_observations(responses, static, series=series), SLOT)
    slots = slots.withColumn("_start", F.min("obs_date").over(Window.partitionBy(*keys)))
    stop = F.lit(str(end)).cast("date")
    days = F.when(
        (F.col("obs_date") == F.col("_start")) & (F.col("_start") <= stop),
        F.filter(F.sequence(F.col("_start"), stop, one_day()), lambda d: ~F.dayofweek(d).isin(1, 7)),
    )
    skeleton = F.transform(
        F.coalesce(days, F.array().cast("array<date>")),
        lambda d: F.struct(d.alias("obs_date"), F.lit(None).cast("double").alias("value"), F.lit(True).alias("_out")),
    )
    own = F.array(F.struct(F.col("obs_date"), F.col("value"), F.lit(False).alias("_out")))
    rows = slots.select(*keys, F.inline(F.concat(own, skeleton)))
    g = rows.groupBy(*SLOT).agg(F.max("value").alias("value"), F.bool_or("_out").alias("_out"))
    g = g.withColumn("is_filled", F.col("value").isNull())
    filled = forward_fill(g, "obs_date", ["value"], keys=keys)
    return filled.where("_out").select(*SLOT, "value", "is_filled")


def with_calendar_events(panel: DataFrame, events: DataFrame) -> DataFrame:
    """Panel rows with year, month and the event rows of their year (left join on year only)."""
    tagged = tag_events(panel, events, F.year("observation_date"), "left", prefix="_e_")
    return tagged.withColumns(
        {
            "year": F.year("observation_date"),
            "month": F.month("observation_date"),
            "crisis_event": F.col("_e_event"),
            "crisis_description": F.col("_e_description"),
        }
    )


# -- jobs over the input tables -------------------------------------------------


def _inputs(spark: SparkSession, data_dir: str):
    return (
        read_table(spark, data_dir, "series_responses"),
        read_table(spark, data_dir, "static_series"),
        read_table(spark, data_dir, "calendar_dates"),
    )


def indicator_panel_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return national_panel(*_inputs(spark, data_dir))


def indicator_panel_by_area_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel_by_area(*_inputs(spark, data_dir))


def align_exact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return align_exact(*_inputs(spark, data_dir))


def align_quarter_table(spark: SparkSession, data_dir: str) -> DataFrame:
    r, _, cal = _inputs(spark, data_dir)
    return align_quarter(r, cal)


def forward_fill_keyed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return forward_fill_keyed(*_inputs(spark, data_dir))


def forward_fill_bucketed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return forward_fill_keyed_bucketed(*_inputs(spark, data_dir))


def forward_fill_daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    r, s, _ = _inputs(spark, data_dir)
    dates = read_table(spark, data_dir, "calendar_dates")
    end = dates.agg(F.max(F.try_to_date("observation_date", "yyyy-MM-dd"))).first()[0]
    return forward_fill_daily(r, s, end)


def build_month_spine_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return month_spine(read_table(spark, data_dir, "calendar_dates"))


def build_date_table_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from panelmart.operators.spine import date_table

    return date_table(read_table(spark, data_dir, "calendar_dates"))


def economic_indicators_table(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = national_panel(*_inputs(spark, data_dir))
    tagged = with_calendar_events(panel, read_table(spark, data_dir, "economic_events"))
    return tagged.select(
        "observation_date", "year", "month", *PANEL_SERIES, "crisis_event", "crisis_description"
    )


def rate_cycles_table(spark: SparkSession, data_dir: str) -> DataFrame:
    series = [c for c in RATE_CYCLE_COLUMNS if c != "observation_date"]
    return national_panel(*_inputs(spark, data_dir), series=series).select(*RATE_CYCLE_COLUMNS)


def area_indicators_with_events_table(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = panel_by_area(*_inputs(spark, data_dir))
    tagged = with_calendar_events(panel, read_table(spark, data_dir, "economic_events"))
    return tagged.select(
        "area_code", "observation_date", "year", "month", *PANEL_SERIES, "crisis_event", "crisis_description"
    )


# -- reference SQL (DuckDB dialect); tests compare the plans above with these ------

_S = ", ".join(PANEL_SERIES)

INDICATOR_PANEL_SQL = f"""WITH {sqltext.panel_ctes(sqltext.NATIONAL)}
SELECT observation_date, {_S} FROM panel"""

INDICATOR_PANEL_BY_AREA_SQL = f"""WITH {sqltext.panel_ctes(sqltext.ALL_AREAS)}
SELECT area_code, observation_date, {_S} FROM panel"""

ECONOMIC_INDICATORS_SQL = f"""WITH {sqltext.panel_ctes(sqltext.NATIONAL)}
SELECT p.observation_date, CAST(year(p.observation_date) AS INTEGER) AS year, CAST(month(p.observation_date) AS INTEGER) AS month,
       {", ".join("p." + s for s in PANEL_SERIES)}, e.event AS crisis_event, e.description AS crisis_description
FROM panel p LEFT JOIN economic_events e ON year(p.observation_date) = e.year"""

AREA_INDICATORS_WITH_EVENTS_SQL = f"""WITH {sqltext.panel_ctes(sqltext.ALL_AREAS)}
SELECT p.area_code, p.observation_date, CAST(year(p.observation_date) AS INTEGER) AS year,
       CAST(month(p.observation_date) AS INTEGER) AS month,
       {", ".join("p." + s for s in PANEL_SERIES)}, e.event AS crisis_event, e.description AS crisis_description
FROM panel p LEFT JOIN economic_events e ON year(p.observation_date) = e.year"""

RATE_CYCLES_SQL = f"""WITH {sqltext.panel_ctes(sqltext.NATIONAL)}
SELECT {", ".join(RATE_CYCLE_COLUMNS)} FROM panel"""

BUILD_MONTH_SPINE_SQL = f"WITH {sqltext.SPINE_CTE} SELECT month_date FROM spine"

BUILD_DATE_TABLE_SQL = f"""WITH d AS (
    SELECT {sqltext.iso_date('trim(observation_date)')} AS d FROM calendar_dates
    WHERE observation_date IS NOT NULL AND trim(observation_date) <> ''
),
days AS (
    SELECT CAST(x AS DATE) AS date
    FROM generate_series(CAST((SELECT date_trunc('month', min(d)) FROM d) AS TIMESTAMP),
                         CAST((SELECT last_day(max(d)) FROM d) AS TIMESTAMP), INTERVAL 1 DAY) t(x)
)
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter,
       CAST(month(date) AS INTEGER) AS month, CAST(date_trunc('month', date) AS DATE) AS month_start
FROM days"""

_EXACT_LIST = ", ".join(f"('{s}')" for s in EXACT_SERIES)

ALIGN_EXACT_SQL = f"""WITH {sqltext.SPINE_CTE},
{sqltext.CURRENT_CTE},
slots AS (SELECT DISTINCT area_code, series_id, obs_date, value FROM cur),
areas AS ({sqltext.ALL_AREAS}),
series(series_id) AS (VALUES {_EXACT_LIST})
SELECT a.area_code, s.series_id, p.month_date,
       (SELECT v.value FROM slots v WHERE v.area_code = a.area_code AND v.series_id = s.series_id
        AND v.obs_date = p.month_date) AS value
FROM areas a CROSS JOIN series s CROSS JOIN spine p WHERE a.area_code IS NOT NULL"""

ALIGN_QUARTER_SQL = f"""WITH {sqltext.SPINE_CTE},
{sqltext.CURRENT_CTE},
slots AS (SELECT DISTINCT area_code, series_id, obs_date, value FROM live WHERE series_id = 'federal_interest_payments' AND obs_date IS NOT NULL),
areas AS (SELECT DISTINCT area_code FROM series_responses WHERE area_code IS NOT NULL)
SELECT a.area_code, p.month_date,
       (SELECT v.value FROM slots v WHERE v.area_code = a.area_code AND year(v.obs_date) = year(p.month_date)
        AND quarter(v.obs_date) = quarter(p.month_date)) AS value
FROM areas a CROSS JOIN spine p"""

FORWARD_FILL_KEYED_SQL = f"""WITH {sqltext.panel_ctes(sqltext.ALL_AREAS)}
SELECT area_code, series_id, observation_date AS month_date, value
FROM panel UNPIVOT INCLUDE NULLS (value FOR series_id IN ({_S}))"""

FORWARD_FILL_DAILY_SQL = f"""WITH {sqltext.CURRENT_CTE},
obs AS (SELECT DISTINCT area_code, series_id, obs_date, value FROM cur
        WHERE series_id IN ({", ".join("'" + s + "'" for s in DAILY_SERIES)})),
starts AS (SELECT area_code, series_id, min(obs_date) AS s FROM obs GROUP BY ALL),
days AS (
    SELECT st.area_code, st.series_id, CAST(x.d AS DATE) AS obs_date
    FROM starts st, LATERAL (SELECT unnest(generate_series(CAST(st.s AS TIMESTAMP), (SELECT max(TRY_CAST(observation_date AS TIMESTAMP)) FROM calendar_dates), INTERVAL 1 DAY)) AS d) x
    WHERE dayofweek(CAST(x.d AS DATE)) NOT IN (0, 6)
),
valid AS (SELECT * FROM obs WHERE value IS NOT NULL)
SELECT d.area_code, d.series_id, d.obs_date, v.value, e.obs_date IS NULL AS is_filled
FROM days d
ASOF LEFT JOIN valid v ON d.area_code = v.area_code AND d.series_id = v.series_id AND d.obs_date >= v.obs_date
LEFT JOIN valid e ON d.area_code = e.area_code AND d.series_id = e.series_id AND d.obs_date = e.obs_date"""
