"""One related model for reports: marts stored beside the lookup tables that they share."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmart.functions import parse_iso_date
from panelmart.operators.spine import date_table
from panelmart.plans.refresh import InputStaging, mart_builders
from panelmart.plans.panel import national_panel
from panelmart.sources.staging import Staging
from panelmart.sources.tables import read_table

MARTS = ["economic_indicators", "rate_cycles", "crisis_funding", "funding_summary", "sector_rotation"]
# Mart, its column, and the lookup table and key that it refers to.
RELATIONS = [
    ("economic_indicators", "observation_date", "dates", "date"),
    ("rate_cycles", "observation_date", "dates", "date"),
    ("crisis_funding", "first_funding_at", "dates", "date"),
    ("crisis_funding", "gics_sector", "sectors", "gics_sector"),
    ("sector_rotation", "sector", "sectors", "gics_sector"),
    ("crisis_funding", "event_year", "event_years", "year"),
    ("sector_rotation", "year", "event_years", "year"),
]


def lookup_tables(calendar: DataFrame, sectors: DataFrame, events: DataFrame) -> dict[str, DataFrame]:
    """The shared lookup tables, each key once, so that a relation never multiplies a mart's rows."""
    return {
        "dates": date_table(calendar),
        "sectors": sectors.select("gics_sector").dropna().distinct(),
        "event_years": events.select("year").dropna().distinct(),
    }


def relation_losses(model: Staging) -> DataFrame:
    """Per relation of the stored model: the mart's rows, those without a value, and those whose value the lookup lacks."""
    parts = []
    for mart, column, lookup, key in RELATIONS:
        rows = model.read(mart).select(F.col(column).alias("value"))
        if key == "date" and dict(rows.dtypes)["value"] == "string":
            rows = rows.select(parse_iso_date("value", what=column).alias("value"))
        # Equal values are counted before they meet the lookup, so none weighs more than a row per task.
        values = rows.groupBy("value").agg(F.count(F.lit(1)).alias("n"))
        keys = model.read(lookup).select(F.col(key).alias("value"), F.lit(True).alias("known"))
        counted = values.join(keys, "value", "left").agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("mart_rows"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_rows"),
            F.coalesce(F.sum(F.when(F.col("value").isNotNull() & F.col("known").isNull(), F.col("n"))), F.lit(0)).alias("unmatched_rows"),
        )
        parts.append(counted.select(F.lit(mart).alias("mart"), F.lit(column).alias("column_name"), F.lit(lookup).alias("lookup"), "*"))
    return reduce(DataFrame.unionByName, parts)


def publish_report_model_table(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Store the marts and lookup tables, in ``run_dir`` or a new staging area, and check their relations."""
    model, source = Staging(spark, run_dir) if run_dir else Staging.fresh(spark), InputStaging(spark, data_dir)

    def panel() -> DataFrame:
        return national_panel(source.read("series_responses"), source.read("static_series"), None, spine=source.read("month_spine"))

    def mart(name: str) -> DataFrame:
        if not model.exists(name):
            model.write(name, builders[name]())
        return model.read(name)

    builders = mart_builders(source.read, panel, mart)
    for name in MARTS:
        mart(name)
    tables = (read_table(spark, data_dir, t) for t in ("calendar_dates", "market_sectors", "economic_events"))
    for name, rows in lookup_tables(*tables).items():
        model.write(name, rows)
    return relation_losses(model)
