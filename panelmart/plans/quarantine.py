"""Input records that would stop a refresh or drop out of it unseen, counted and set aside."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmart.functions import is_blank, is_iso_date_text
from panelmart.functions.parsing import US_DATE
from panelmart.plans import sqltext
from panelmart.sources.staging import Staging
from panelmart.sources.tables import read_table

QUARANTINE = "quarantined_records"
NO_KEY, REPEATED_KEY, NO_DATE, BAD_DATE = "no key", "repeated key", "no date", "bad date"
INPUTS = ["static_series", "series_responses", "companies", "calendar_dates", "economic_events", "market_sectors"]


def date_reasons(column: str, real: Column | None = None) -> dict[str, Column]:
    """A text date is missing, or it is there but not ``real`` (by default, exactly yyyy-MM-dd)."""
    real = is_iso_date_text(column) if real is None else real
    return {NO_DATE: is_blank(column), BAD_DATE: ~is_blank(column) & ~real}


def is_us_date_text(column: str) -> Column:
    c = F.col(column)
    return F.coalesce(c.rlike(US_DATE) & F.try_to_date(c, "MM/dd/yyyy").isNotNull(), F.lit(False))


def checked_inputs(tables: dict[str, DataFrame]) -> dict[str, tuple[DataFrame, dict[str, Column]]]:
    """Per input table its records, and the reasons for which one is bad.

    A record of the landed responses is one observation of a successful fetch, with the response it came in.
    """
    static, responses, lookup = (tables[t] for t in ("static_series", "series_responses", "market_sectors"))
    gold = F.coalesce(F.col("series_id") == "gold", F.lit(False))
    observations = responses.where("http_status = 200").select(
        "response_id", "area_code", "series_id", "fetched_at", F.inline("observations")
    )
    key = F.rtrim("market")
    repeated = lookup.groupBy(key.alias("_key")).count().where("count > 1 and _key is not null").select("_key")
    lookup = lookup.join(repeated, key == F.col("_key"), "left")
    return {
        "static_series": (
            static,
            {NO_KEY: F.col("area_code").isNull() | F.col("series_id").isNull()}
            | date_reasons("date_text", F.when(gold, is_us_date_text("date_text")).otherwise(is_iso_date_text("date_text"))),
        ),
        "series_responses": (observations, date_reasons("date")),
        "companies": (tables["companies"], date_reasons("first_funding_at")),
        "calendar_dates": (tables["calendar_dates"], date_reasons("observation_date")),
        "economic_events": (tables["economic_events"], {NO_KEY: F.col("year").isNull()}),
        "market_sectors": (lookup, {NO_KEY: F.col("market").isNull(), REPEATED_KEY: F.col("_key").isNotNull()}),
    }


def set_aside(staging: Staging, tables: dict[str, DataFrame]) -> DataFrame:
    """Store every bad record whole, as JSON, with its table and each of its reasons; returns what is stored."""
    parts = []
    for name, (records, reasons) in checked_inputs(tables).items():
        met = F.filter(F.array(*[F.when(bad, F.lit(reason)) for reason, bad in reasons.items()]), lambda r: r.isNotNull())
        record = F.to_json(F.struct(*[c for c in records.columns if c != "_key"]), {"ignoreNullFields": "false"})
        bad = records.where(reduce(Column.__or__, reasons.values()))
        parts.append(bad.select(F.lit(name).alias("table_name"), F.explode(met).alias("reason"), record.alias("record")))
    staging.write(QUARANTINE, reduce(DataFrame.unionByName, parts))
    return staging.read(QUARANTINE)


def count_bad_records(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and reason, also where none is bad: all records, and those with the reason."""
    parts = []
    for name, (records, reasons) in checked_inputs(tables).items():
        counts = records.agg(F.count(F.lit(1)).alias("records"), *[F.count_if(bad).alias(reason) for reason, bad in reasons.items()])
        rows = F.inline(F.array(*[F.struct(F.lit(r).alias("reason"), "records", F.col(r).alias("bad_records")) for r in reasons]))
        parts.append(counts.select(F.lit(name).alias("table_name"), rows))
    return reduce(DataFrame.unionByName, parts)


def quarantine_bad_inputs_table(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Set the bad records of all inputs aside, in ``run_dir`` or a new staging area, and count them."""
    tables = {t: read_table(spark, data_dir, t) for t in INPUTS}
    set_aside(Staging(spark, run_dir) if run_dir else Staging.fresh(spark), tables)
    return count_bad_records(tables)


# -- reference SQL (DuckDB dialect); tests compare the plans above with these ------


def _counts_sql(table: str, source: str, reasons: dict[str, str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{reason}' AS reason, count(*) AS records, count(*) FILTER (WHERE {bad}) AS bad_records FROM {source}"
        for reason, bad in reasons.items()
    )


def _dates_sql(x: str, real: str | None = None) -> dict[str, str]:
    blank = f"({x} IS NULL OR {sqltext.ws_trim(x)} = '')"
    return {NO_DATE: blank, BAD_DATE: f"NOT {blank} AND NOT {real or sqltext.iso_valid(x)}"}


_US_VALID = "coalesce(regexp_full_match(date_text, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(date_text, '%m/%d/%Y') IS NOT NULL, false)"
_STATIC_VALID = f"CASE WHEN series_id = 'gold' THEN {_US_VALID} ELSE {sqltext.iso_valid('date_text')} END"

QUARANTINE_BAD_INPUTS_SQL = "\nUNION ALL\n".join(
    [
        _counts_sql("static_series", "static_series", {NO_KEY: "area_code IS NULL OR series_id IS NULL"} | _dates_sql("date_text", _STATIC_VALID)),
        _counts_sql("series_responses", "(SELECT unnest(observations) AS o FROM series_responses WHERE http_status = 200)", _dates_sql("o.date")),
        _counts_sql("companies", "companies", _dates_sql("first_funding_at")),
        _counts_sql("calendar_dates", "calendar_dates", _dates_sql("observation_date")),
        _counts_sql("economic_events", "economic_events", {NO_KEY: "year IS NULL"}),
        _counts_sql(
            "market_sectors",
            "market_sectors m",
            {NO_KEY: "market IS NULL", REPEATED_KEY: "(SELECT count(*) FROM market_sectors o WHERE rtrim(o.market) = rtrim(m.market)) > 1"},
        ),
    ]
)
