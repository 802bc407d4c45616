"""Current observations and the health of the series feeds.

A series is fetched from the API one or more times; each successful fetch is
a vintage.  The *current* observations of an (area, series) are those of its
newest successful fetch (latest ``fetched_at``, ties to the larger
``response_id``), or the area's static file rows when no fetch succeeded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelmart.functions import parse_iso_date, parse_numeral
from panelmart.operators.align import resolve_slots
from panelmart.plans import sqltext
from panelmart.sources.responses import (
    flatten_observations,
    land_responses,
    static_observations,
    successful,
)
from panelmart.sources.tables import read_table

SLOT = ["area_code", "series_id", "obs_date"]


def fetched_series(responses: DataFrame) -> DataFrame:
    """Every (area_code, series_id) with a successful fetch, read without the observed values."""
    return successful(responses).select("area_code", "series_id").distinct()


def latest_fetches(responses: DataFrame) -> DataFrame:
    """The newest of the given responses per (area_code, series_id), with its observations.

    A rank limited to the first place is applied in every task before rows
    move, so the arrays of older fetches stay where they were read.  A response
    landed twice stays twice.
    """
    newest = Window.partitionBy("area_code", "series_id").orderBy(F.desc("fetched_at"), F.desc("response_id"))
    rows = responses.select("area_code", "series_id", "fetched_at", "response_id", "observations")
    return rows.withColumn("_place", F.rank().over(newest)).where("_place = 1").drop("_place")


def current_staged(landed: DataFrame, static: DataFrame) -> DataFrame:
    """Current rows as by :func:`current_observations`, from long staging rows instead of responses.

    The newest fetch of every series is found first, by an aggregate that
    combines before it moves, and the rows of older ones are then dropped.
    """
    series = ["area_code", "series_id"]
    newest = landed.groupBy(*series).agg(F.max(F.struct("fetched_at", "response_id")).alias("_f"))
    newest = newest.select(*series, "_f.fetched_at", "_f.response_id")
    rows = landed.join(newest, [*series, "fetched_at", "response_id"], "left_semi")
    live = rows.select(
        "area_code",
        "series_id",
        parse_iso_date("obs_date", what="observation date").alias("obs_date"),
        parse_numeral("value_text").alias("value"),
        F.lit("live").alias("source"),
    )
    return _with_static(live, static, newest.select(*series))


def _with_static(live: DataFrame, static: DataFrame, fetched: DataFrame, static_filter=None) -> DataFrame:
    """Live rows, and the static rows of every series that was never ``fetched``."""
    # A static row without an area or a series belongs to no series.
    static = static.where(F.col("area_code").isNotNull() & F.col("series_id").isNotNull())
    fallback = static_observations(static)
    if static_filter is not None:
        fallback = fallback.where(static_filter)
    fallback = fallback.join(fetched, ["area_code", "series_id"], "left_anti").withColumn("source", F.lit("static"))
    return live.unionByName(fallback).where(F.col("obs_date").isNotNull())


def current_observations(
    responses: DataFrame,
    static: DataFrame,
    series: list[str] | None = None,
    element_filter=None,
    static_filter=None,
) -> DataFrame:
    """Current rows ``(area_code, series_id, obs_date, value, source)``, repeats not yet removed.

    ``series`` restricts the series read (pushed to the scans).
    ``element_filter`` trims each winning response's observation array before
    it is exploded, and ``static_filter`` filters the typed static rows; both
    run before any shuffle.
    """
    if series is not None:
        responses = responses.where(F.col("series_id").isin(series))
        if static is not None:
            static = static.where(F.col("series_id").isin(series))
    ok = successful(responses)
    if element_filter is not None:
        ok = ok.withColumn("observations", F.filter("observations", element_filter))
    live = latest_fetches(ok)
    # Parse inside the array, so each element is parsed once however many
    # filters later refer to its date.
    parsed = F.transform(
        "observations",
        lambda o: F.struct(
            parse_iso_date(o["date"], what="observation date").alias("obs_date"),
            parse_numeral(o["value"]).alias("value"),
        ),
    )
    live = live.select("area_code", "series_id", F.inline(parsed), F.lit("live").alias("source"))
    if static is None:
        return live.where(F.col("obs_date").isNotNull())
    return _with_static(live, static, fetched_series(responses), static_filter)


def series_with_fallback(responses: DataFrame, static: DataFrame) -> DataFrame:
    """One row per (area, series, date) of current observations, with their source."""
    cur = current_observations(responses, static)
    return resolve_slots(cur, SLOT, carry=("source",)).select(*SLOT, "value", "source")


def observation_conflicts(responses: DataFrame, static: DataFrame) -> DataFrame:
    """Slots whose current observations carry two or more rows, with the count of distinct values."""
    cur = current_observations(responses, static)
    g = cur.groupBy(*SLOT).agg(
        F.count(F.lit(1)).alias("row_count"),
        (F.count_distinct("value") + F.max(F.col("value").isNull().cast("int"))).cast("long").alias(
            "distinct_values"
        ),
    )
    return g.where(F.col("row_count") >= 2)


def series_coverage(responses: DataFrame, static: DataFrame) -> DataFrame:
    """Per area and series: source, date range, observation and missing counts, last valid date."""
    cur = series_with_fallback(responses, static)
    return cur.groupBy("area_code", "series_id").agg(
        F.first("source").alias("source"),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
        F.count(F.lit(1)).alias("observation_count"),
        F.count_if(F.col("value").isNull()).alias("missing_count"),
        F.max(F.when(F.col("value").isNotNull(), F.col("obs_date"))).alias("last_valid_date"),
    )


def unassigned_static_rows(static: DataFrame) -> DataFrame:
    """Static rows that name no area or no series and so belong to none, with how many carry a number."""
    return static.where(F.col("area_code").isNull() | F.col("series_id").isNull()).groupBy("area_code", "series_id").agg(
        F.count(F.lit(1)).alias("row_count"), F.count(parse_numeral("value_text")).alias("value_count")
    )


def failed_fetches(responses: DataFrame) -> DataFrame:
    """Fetch health per area and series: attempts, failures, usable fetch, last times."""
    r = responses.select("area_code", "series_id", "http_status", "fetched_at", F.col("observations.date").alias("_dates"))
    good = (F.col("http_status") == 200) & F.coalesce(F.size("_dates") > 0, F.lit(False))
    return r.groupBy("area_code", "series_id").agg(
        F.count(F.lit(1)).alias("fetch_count"),
        F.count_if(~good).alias("failed_count"),
        F.bool_or(good).alias("has_success"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.max(F.when(good, F.col("fetched_at"))).alias("last_success_at"),
    )


def parse_series_values(responses: DataFrame) -> DataFrame:
    """Every element of every successful response, with typed date and strictly parsed value."""
    flat = flatten_observations(
        successful(responses, non_empty=False), ["response_id", "series_id", "area_code"]
    )
    value = parse_numeral("value_text")
    return flat.select(
        "response_id",
        "series_id",
        "area_code",
        parse_iso_date("obs_date", what="observation date").alias("obs_date"),
        value.alias("value"),
        value.isNull().alias("is_missing"),
    )


def newest_per_slot(landed: DataFrame) -> DataFrame:
    """Per (area, series, date), the observation of the newest fetch holding that date.

    ``landed`` has the long staging columns.  ``max`` over a struct led by
    ``fetched_at`` then ``response_id`` picks the winner; it combines map-side
    and does not depend on the order or split in which rows arrive.
    """
    rows = landed.select(
        "area_code",
        "series_id",
        parse_iso_date("obs_date", what="observation date").alias("obs_date"),
        F.struct(
            F.col("fetched_at"),
            F.col("response_id"),
            parse_numeral("value_text").alias("value"),
        ).alias("_v"),
    ).where(F.col("obs_date").isNotNull())
    return rows.groupBy(*SLOT).agg(F.max("_v").alias("_v"))


def store_rows(slots: DataFrame) -> DataFrame:
    """Output columns of the observation store from ``newest_per_slot`` rows."""
    return slots.select(*SLOT, F.col("_v.value").alias("value"), F.col("_v.response_id").alias("response_id"))


def series_revisions(responses: DataFrame) -> DataFrame:
    """Per slot carried by two or more vintages: first and final value and whether it was revised.

    Vintages are ordered by (fetched_at, response_id); the slot's first value
    comes from the earliest fetch holding it and its final value from the
    newest.  All three picks are ``min``/``max`` over structs, so the
    aggregate combines map-side.
    """
    landed = land_responses(responses)
    rows = landed.select(
        "area_code",
        "series_id",
        parse_iso_date("obs_date", what="observation date").alias("obs_date"),
        "response_id",
        F.struct("fetched_at", "response_id", parse_numeral("value_text").alias("value")).alias("_v"),
    ).where(F.col("obs_date").isNotNull())
    g = rows.groupBy(*SLOT).agg(
        F.count_distinct("response_id").alias("vintages"),
        F.min("_v").alias("_first"),
        F.max("_v").alias("_last"),
        (F.count_distinct("_v.value") + F.max(F.col("_v.value").isNull().cast("int"))).cast("long").alias("distinct_values"),
    )
    return g.where(F.col("vintages") >= 2).select(
        *SLOT,
        "vintages",
        F.col("_first.value").alias("first_value"),
        F.col("_last.value").alias("final_value"),
        "distinct_values",
        (~F.col("_first.value").eqNullSafe(F.col("_last.value"))).alias("revised"),
    )


def revision_magnitude(revisions: DataFrame) -> DataFrame:
    """Per area and series: how many slots were revised and by how much, relative to the first value.

    ``mean_abs_revision`` and ``max_abs_revision`` are over revised slots whose
    first and final values are numbers and whose first value is not zero;
    ``last_revised_date`` is the latest revised slot.
    """
    rel = F.abs(F.try_divide(F.col("final_value") - F.col("first_value"), F.abs(F.col("first_value"))))
    return revisions.groupBy("area_code", "series_id").agg(
        F.count(F.lit(1)).alias("slots"),
        F.count_if("revised").alias("revised_slots"),
        F.avg(F.when(F.col("revised"), rel)).alias("mean_abs_revision"),
        F.max(F.when(F.col("revised"), rel)).alias("max_abs_revision"),
        F.max(F.when(F.col("revised"), F.col("obs_date"))).alias("last_revised_date"),
    )


# -- jobs over the input tables -------------------------------------------------


def revision_magnitude_by_series_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return revision_magnitude(series_revisions(read_table(spark, data_dir, "series_responses")))


def series_revisions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_revisions(read_table(spark, data_dir, "series_responses"))


def land_series_responses_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return land_responses(read_table(spark, data_dir, "series_responses"))


def series_with_fallback_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_with_fallback(
        read_table(spark, data_dir, "series_responses"), read_table(spark, data_dir, "static_series")
    )


def observation_conflicts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return observation_conflicts(
        read_table(spark, data_dir, "series_responses"), read_table(spark, data_dir, "static_series")
    )


def series_coverage_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_coverage(
        read_table(spark, data_dir, "series_responses"), read_table(spark, data_dir, "static_series")
    )


def unassigned_static_rows_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return unassigned_static_rows(read_table(spark, data_dir, "static_series"))


def failed_fetches_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return failed_fetches(read_table(spark, data_dir, "series_responses"))


def parse_series_values_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_series_values(read_table(spark, data_dir, "series_responses"))


def load_static_series_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct static file rows with a non-blank date, typed."""
    static = read_table(spark, data_dir, "static_series").distinct()
    return static_observations(static).select("area_code", "series_id", "obs_date", "value")


# -- reference SQL (DuckDB dialect); tests compare the plans above with these ------

LAND_SERIES_RESPONSES_SQL = """SELECT response_id, area_code, series_id, realtime_start, fetched_at,
       o.date AS obs_date, o.value AS value_text
FROM (SELECT *, unnest(observations) AS o FROM series_responses
      WHERE http_status = 200 AND observations IS NOT NULL)"""

PARSE_SERIES_VALUES_SQL = f"""SELECT response_id, series_id, area_code, {sqltext.iso_date('o.date')} AS obs_date,
       {sqltext.numeral('o.value')} AS value, {sqltext.numeral('o.value')} IS NULL AS is_missing
FROM (SELECT *, unnest(observations) AS o FROM series_responses
      WHERE http_status = 200 AND observations IS NOT NULL)"""

LOAD_STATIC_SERIES_SQL = f"""SELECT area_code, series_id,
       CAST(CASE WHEN series_id IS NULL THEN coalesce(try_strptime(trim(date_text), '%Y-%m-%d'),
                                                     strptime(trim(date_text), '%m/%d/%Y'))
                 WHEN series_id = 'gold' THEN strptime(trim(date_text), '%m/%d/%Y')
                 ELSE strptime(trim(date_text), '%Y-%m-%d') END AS DATE) AS obs_date,
       {sqltext.numeral('value_text')} AS value
FROM (SELECT DISTINCT series_id, area_code, date_text, value_text FROM static_series)
WHERE date_text IS NOT NULL AND trim(date_text) <> ''"""

SERIES_WITH_FALLBACK_SQL = f"""WITH {sqltext.CURRENT_CTE}
SELECT DISTINCT area_code, series_id, obs_date, value, source FROM cur"""

OBSERVATION_CONFLICTS_SQL = f"""WITH {sqltext.CURRENT_CTE}
SELECT area_code, series_id, obs_date, count(*) AS row_count,
       count(DISTINCT coalesce(CAST(value AS VARCHAR), '<null>')) AS distinct_values
FROM cur GROUP BY area_code, series_id, obs_date HAVING count(*) >= 2"""

SERIES_COVERAGE_SQL = f"""WITH {sqltext.CURRENT_CTE},
d AS (SELECT DISTINCT area_code, series_id, obs_date, value, source FROM cur)
SELECT area_code, series_id, min(source) AS source, min(obs_date) AS first_date, max(obs_date) AS last_date,
       count(*) AS observation_count, count(*) - count(value) AS missing_count,
       max(obs_date) FILTER (WHERE value IS NOT NULL) AS last_valid_date
FROM d GROUP BY area_code, series_id"""

UNASSIGNED_STATIC_ROWS_SQL = f"""SELECT area_code, series_id, count(*) AS row_count, count({sqltext.numeral('value_text')}) AS value_count
FROM static_series WHERE area_code IS NULL OR series_id IS NULL GROUP BY area_code, series_id"""

FAILED_FETCHES_SQL = """WITH r AS (
    SELECT *, (http_status = 200 AND coalesce(len(observations), 0) > 0) AS good FROM series_responses
)
SELECT area_code, series_id, count(*) AS fetch_count, count(*) FILTER (WHERE NOT good) AS failed_count,
       bool_or(good) AS has_success, max(fetched_at) AS last_fetched_at,
       max(fetched_at) FILTER (WHERE good) AS last_success_at
FROM r GROUP BY area_code, series_id"""

SERIES_REVISIONS_SQL = f"""WITH e AS (
    SELECT area_code, series_id, {sqltext.iso_date('o.date')} AS obs_date, {sqltext.numeral('o.value')} AS value,
           response_id, fetched_at
    FROM (SELECT *, unnest(observations) AS o FROM series_responses
          WHERE http_status = 200 AND observations IS NOT NULL)
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY area_code, series_id, obs_date ORDER BY fetched_at, response_id, value NULLS FIRST) AS up,
              row_number() OVER (PARTITION BY area_code, series_id, obs_date ORDER BY fetched_at DESC, response_id DESC, value DESC NULLS LAST) AS down
    FROM e WHERE obs_date IS NOT NULL
),
g AS (
    SELECT area_code, series_id, obs_date, count(DISTINCT response_id) AS vintages,
           count(DISTINCT coalesce(CAST(value AS VARCHAR), '<null>')) AS distinct_values,
           max(value) FILTER (WHERE up = 1) AS first_value, max(value) FILTER (WHERE down = 1) AS final_value
    FROM r GROUP BY ALL
)
SELECT area_code, series_id, obs_date, vintages, first_value, final_value, distinct_values,
       first_value IS DISTINCT FROM final_value AS revised
FROM g WHERE vintages >= 2"""

REVISION_MAGNITUDE_BY_SERIES_SQL = f"""WITH rev AS ({SERIES_REVISIONS_SQL}),
m AS (SELECT *, CASE WHEN first_value IS NULL OR final_value IS NULL OR first_value = 0 THEN NULL
                     ELSE abs((final_value - first_value) / abs(first_value)) END AS rel FROM rev)
SELECT area_code, series_id, count(*) AS slots, count(*) FILTER (WHERE revised) AS revised_slots,
       avg(rel) FILTER (WHERE revised) AS mean_abs_revision, max(rel) FILTER (WHERE revised) AS max_abs_revision,
       max(obs_date) FILTER (WHERE revised) AS last_revised_date
FROM m GROUP BY area_code, series_id"""

UPSERT_OBSERVATIONS_SQL = f"""WITH e AS (
    SELECT area_code, series_id, {sqltext.iso_date('o.date')} AS obs_date, {sqltext.numeral('o.value')} AS value,
           response_id, fetched_at
    FROM (SELECT *, unnest(observations) AS o FROM series_responses
          WHERE http_status = 200 AND observations IS NOT NULL)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY area_code, series_id, obs_date
                                 ORDER BY fetched_at DESC, response_id DESC, value DESC NULLS LAST) AS rn
    FROM e WHERE obs_date IS NOT NULL
)
SELECT area_code, series_id, obs_date, value, response_id FROM ranked WHERE rn = 1"""
