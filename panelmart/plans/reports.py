"""Report pages as queries: event episodes, performance and drawdowns, rate cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelmart.operators.episodes import direction_phases, episode_years, event_episodes
from panelmart.operators.timeintel import to_long
from panelmart.operators.turning import turning_points
from panelmart.plans import sqltext
from panelmart.plans.companies import CRISIS_FUNDING_SQL, crisis_funding_table
from panelmart.plans.panel import national_panel, panel_by_area
from panelmart.schemas import PANEL_SERIES
from panelmart.session import broadcast_if_small
from panelmart.sources.tables import read_table

DRAWDOWN_SERIES = ["sp500", "nasdaq", "gold"]


def _episode_months(panel: DataFrame, events: DataFrame, measures: list[str]) -> DataFrame:
    """Non-NULL panel values of each measure tagged with every episode covering their year.

    The year range of an episode is exploded into years (one row per distinct
    event and year of the calendar, so the calendar's row count bounds it) and
    the range condition becomes an equi-join against a broadcast side.
    """
    long = to_long(panel, "observation_date", measures)
    years = broadcast_if_small(episode_years(event_episodes(events)), bound=events)
    return long.join(years, F.year("observation_date") == F.col("year")).drop("year")


def event_performance(panel: DataFrame, events: DataFrame, measures: list[str] = PANEL_SERIES) -> DataFrame:
    """First and last value of each series over each event episode, and their relative change."""
    m = _episode_months(panel, events, measures)
    d = "observation_date"
    g = m.groupBy("event", "start_year", "end_year", "measure").agg(
        F.min(d).alias("first_date"),
        F.min_by("value", d).alias("first_value"),
        F.max(d).alias("last_date"),
        F.max_by("value", d).alias("last_value"),
    )
    return g.withColumn(
        "change_pct", F.try_divide(F.col("last_value") - F.col("first_value"), F.col("first_value"))
    )


def drawdown_by_episode(panel: DataFrame, events: DataFrame, measures: list[str] = DRAWDOWN_SERIES) -> DataFrame:
    """Deepest fall from a running high within each episode, with its peak and trough months."""
    m = _episode_months(panel, events, measures)
    key = ["event", "start_year", "measure"]
    d = "observation_date"
    w = Window.partitionBy(*key).orderBy(d)
    whole = Window.partitionBy(*key)
    m = m.withColumn("_high", F.max("value").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    m = m.withColumn("_dd", F.try_divide(F.col("value"), F.col("_high")) - 1)
    m = m.withColumn("_min", F.min("_dd").over(whole))
    m = m.withColumn("_trough", F.min(F.when(F.col("_dd") == F.col("_min"), F.col(d))).over(whole))
    m = m.withColumn("_peak_value", F.max(F.when(F.col(d) == F.col("_trough"), F.col("_high"))).over(whole))
    return m.groupBy(*key).agg(
        F.first("_min").alias("max_drawdown"),
        F.min(F.when((F.col(d) <= F.col("_trough")) & (F.col("value") == F.col("_peak_value")), F.col(d))).alias(
            "peak_date"
        ),
        F.first("_trough").alias("trough_date"),
    ).select("event", "start_year", "measure", "max_drawdown", "peak_date", "trough_date")


def rate_cycle_phases(panel: DataFrame, rate_col: str = "interest_rate_10yr") -> DataFrame:
    """Rising and falling phases of the rate as runs of months moving one way."""
    return direction_phases(panel, "observation_date", rate_col)


def rate_turning_points(panel: DataFrame, rate_col: str = "interest_rate_10yr", threshold: float = 1.0) -> DataFrame:
    """Peaks and troughs of the rate confirmed by a reversal of at least ``threshold``."""
    keyed = panel.withColumn("_k", F.lit("national"))
    turns = turning_points(keyed, "_k", "observation_date", rate_col, threshold)
    return turns.select("turn_date", "turn_type", "rate")


def area_rate_turning_points(panel: DataFrame, rate_col: str = "interest_rate_10yr", threshold: float = 1.0) -> DataFrame:
    """Confirmed peaks and troughs of the rate for every area (one walk per area)."""
    turns = turning_points(panel, "area_code", "observation_date", rate_col, threshold)
    return turns.select(F.col("key").alias("area_code"), "turn_date", "turn_type", "rate")


def funding_by_episode(crisis: DataFrame, events: DataFrame) -> DataFrame:
    """Positive crisis-year funding per event episode and sector, with the sector's share of the episode.

    A crisis row belongs to the episode of its event name that covers its
    event year; episodes are exploded into their years so the match is an
    equi-join against a broadcast side.
    """
    years = broadcast_if_small(
        episode_years(event_episodes(events)).withColumnRenamed("event", "_ev"), bound=events
    )
    base = crisis.where(F.col("funding_total_usd") > 0)
    j = base.join(years, (F.col("crisis_event") == F.col("_ev")) & (F.col("event_year") == F.col("year")))
    g = j.groupBy(F.col("_ev").alias("event"), "start_year", "end_year", "gics_sector").agg(
        F.count(F.lit(1)).alias("company_count"), F.sum("funding_total_usd").alias("total_funding_usd")
    )
    ep = Window.partitionBy("event", "start_year")
    return g.withColumn(
        "share", F.try_divide(F.col("total_funding_usd").cast("double"), F.sum("total_funding_usd").over(ep))
    )


# -- jobs over the input tables -------------------------------------------------


def area_rate_turning_points_table(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = panel_by_area(
        read_table(spark, data_dir, "series_responses"),
        read_table(spark, data_dir, "static_series"),
        read_table(spark, data_dir, "calendar_dates"),
        series=["interest_rate_10yr"],
    )
    return area_rate_turning_points(panel)


def funding_by_episode_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return funding_by_episode(crisis_funding_table(spark, data_dir), read_table(spark, data_dir, "economic_events"))


def _panel(spark: SparkSession, data_dir: str, series=PANEL_SERIES) -> DataFrame:
    return national_panel(
        read_table(spark, data_dir, "series_responses"),
        read_table(spark, data_dir, "static_series"),
        read_table(spark, data_dir, "calendar_dates"),
        series=series,
    )


def event_episodes_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_episodes(read_table(spark, data_dir, "economic_events"))


def event_performance_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_performance(_panel(spark, data_dir), read_table(spark, data_dir, "economic_events"))


def drawdown_by_episode_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return drawdown_by_episode(
        _panel(spark, data_dir, DRAWDOWN_SERIES), read_table(spark, data_dir, "economic_events")
    )


def rate_cycle_phases_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return rate_cycle_phases(_panel(spark, data_dir, ["interest_rate_10yr"]))


def rate_turning_points_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return rate_turning_points(_panel(spark, data_dir, ["interest_rate_10yr"]))


# -- reference SQL (DuckDB dialect); tests compare the plans above with these ------

_PAIRS = "p AS (SELECT DISTINCT event, year FROM economic_events WHERE event IS NOT NULL AND year IS NOT NULL)"

EPISODES_CTE = f"""{_PAIRS},
starts AS (SELECT event, year FROM p WHERE NOT EXISTS (SELECT 1 FROM p q WHERE q.event = p.event AND q.year = p.year - 1)),
episodes AS (
    SELECT s.event, s.year AS start_year,
           (SELECT min(q.year) FROM p q WHERE q.event = s.event AND q.year >= s.year
              AND NOT EXISTS (SELECT 1 FROM p r WHERE r.event = q.event AND r.year = q.year + 1)) AS end_year
    FROM starts s
)"""

EVENT_EPISODES_SQL = f"""WITH {EPISODES_CTE}
SELECT event, start_year, end_year, CAST(end_year - start_year + 1 AS INTEGER) AS years FROM episodes"""


def _episode_months_sql(measures: list[str]) -> str:
    cols = ", ".join(measures)
    return f"""{sqltext.panel_ctes(sqltext.NATIONAL, measures)},
{EPISODES_CTE},
long AS (SELECT observation_date AS d, measure, value FROM panel UNPIVOT (value FOR measure IN ({cols}))),
m AS (SELECT e.event, e.start_year, e.end_year, l.measure, l.d, l.value
      FROM episodes e JOIN long l ON year(l.d) BETWEEN e.start_year AND e.end_year)"""


EVENT_PERFORMANCE_SQL = f"""WITH {_episode_months_sql(PANEL_SERIES)}
SELECT event, start_year, end_year, measure, min(d) AS first_date, arg_min(value, d) AS first_value,
       max(d) AS last_date, arg_max(value, d) AS last_value,
       CASE WHEN arg_min(value, d) = 0 THEN NULL
            ELSE (arg_max(value, d) - arg_min(value, d)) / arg_min(value, d) END AS change_pct
FROM m GROUP BY event, start_year, end_year, measure"""

DRAWDOWN_BY_EPISODE_SQL = f"""WITH {_episode_months_sql(DRAWDOWN_SERIES)},
r AS (SELECT *, max(value) OVER (PARTITION BY event, start_year, measure ORDER BY d ROWS UNBOUNDED PRECEDING) AS hi FROM m),
dd AS (SELECT *, value / hi - 1 AS dd FROM r),
t AS (SELECT event, start_year, measure, min(dd) AS mdd FROM dd GROUP BY ALL),
tr AS (SELECT x.event, x.start_year, x.measure, t.mdd, min(x.d) AS trough
       FROM dd x JOIN t USING (event, start_year, measure) WHERE x.dd = t.mdd GROUP BY ALL),
pk AS (SELECT tr.*, (SELECT x.hi FROM dd x WHERE x.event = tr.event AND x.start_year = tr.start_year
                     AND x.measure = tr.measure AND x.d = tr.trough) AS hi FROM tr)
SELECT event, start_year, measure, mdd AS max_drawdown,
       (SELECT min(x.d) FROM dd x WHERE x.event = pk.event AND x.start_year = pk.start_year AND x.measure = pk.measure
          AND x.d <= pk.trough AND x.value = pk.hi) AS peak_date,
       trough AS trough_date
FROM pk"""

FUNDING_BY_EPISODE_SQL = f"""WITH {EPISODES_CTE},
crisis_rows AS (
    SELECT * FROM ({CRISIS_FUNDING_SQL}) WHERE funding_total_usd > 0
),
g AS (
    SELECT e.event, e.start_year, e.end_year, c.gics_sector, count(*) AS company_count,
           CAST(sum(c.funding_total_usd) AS BIGINT) AS total_funding_usd
    FROM crisis_rows c JOIN episodes e ON c.crisis_event = e.event AND c.event_year BETWEEN e.start_year AND e.end_year
    GROUP BY ALL
)
SELECT g.*, CAST(total_funding_usd AS DOUBLE) / sum(total_funding_usd) OVER (PARTITION BY event, start_year) AS share FROM g"""

RATE_CYCLE_PHASES_SQL = f"""WITH {sqltext.panel_ctes(sqltext.NATIONAL, ["interest_rate_10yr"])},
r AS (SELECT observation_date AS d, interest_rate_10yr AS v,
             lag(interest_rate_10yr) OVER (ORDER BY observation_date) AS pv
      FROM panel WHERE interest_rate_10yr IS NOT NULL),
s AS (SELECT d, v, pv, sign(v - pv) AS sg FROM r WHERE pv IS NOT NULL),
firstdir AS (SELECT sg FROM s WHERE sg <> 0 ORDER BY d LIMIT 1),
dir AS (SELECT d, v, pv,
               coalesce((SELECT x.sg FROM s x WHERE x.d <= s.d AND x.sg <> 0 ORDER BY x.d DESC LIMIT 1),
                        (SELECT sg FROM firstdir)) AS dr
        FROM s),
b AS (SELECT *, CASE WHEN lag(dr) OVER (ORDER BY d) IS DISTINCT FROM dr THEN 1 ELSE 0 END AS brk FROM dir
      WHERE dr IS NOT NULL),
g AS (SELECT *, sum(brk) OVER (ORDER BY d ROWS UNBOUNDED PRECEDING) AS grp FROM b)
SELECT min(d) AS phase_start, max(d) AS phase_end,
       CASE WHEN min(dr) > 0 THEN 'rising' ELSE 'falling' END AS direction,
       CAST(count(*) AS INTEGER) AS months, arg_min(pv, d) AS start_rate, arg_max(v, d) AS end_rate
FROM g GROUP BY grp"""
