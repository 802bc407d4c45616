"""Company funding beside the macro panel of the month it was first funded.

The panel has one row per spine month (bounded by the calendar, not by the
data), so it is the side that is broadcast; the company rows stream past it
without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelmart.plans import sqltext
from panelmart.plans.companies import UPDATED_COMPANIES_CTE, companies_clean, funding_date, is_country
from panelmart.plans.panel import national_panel
from panelmart.sources.tables import read_table

CONTEXT_SERIES = ["cpi", "interest_rate_10yr", "sp500"]


def funding_macro_context(companies: DataFrame, lookup: DataFrame, panel: DataFrame) -> DataFrame:
    """US companies with a valid first funding date, beside that month's rate, CPI and S&P 500."""
    c = companies_clean(companies.where(is_country("USA")), lookup)
    c = c.withColumn("_fd", funding_date()).where(F.col("_fd").isNotNull())
    c = c.select("permalink", "gics_sector", "funding_total_usd", F.trunc("_fd", "month").alias("funding_month"))
    p = F.broadcast(panel.select(F.col("observation_date").alias("funding_month"), *CONTEXT_SERIES))
    return c.join(p, "funding_month", "left").select(
        "permalink", "gics_sector", "funding_total_usd", "funding_month", *CONTEXT_SERIES
    )


def funding_by_rate_regime(context: DataFrame) -> DataFrame:
    """Positive US funding by whole-percent ten-year rate band and sector, with share of band."""
    base = context.where(F.col("funding_total_usd") > 0).withColumn(
        "rate_band", F.floor("interest_rate_10yr").cast("int")
    )
    g = base.groupBy("rate_band", "gics_sector").agg(
        F.count(F.lit(1)).alias("company_count"), F.sum("funding_total_usd").alias("total_funding_usd")
    )
    band = Window.partitionBy("rate_band")
    return g.withColumn(
        "share_of_band", F.try_divide(F.col("total_funding_usd").cast("double"), F.sum("total_funding_usd").over(band))
    )


def real_funding_by_year(context: DataFrame, panel: DataFrame) -> DataFrame:
    """Funding per year in nominal dollars and in dollars of the panel's latest priced month."""
    base_cpi = panel.where(F.col("cpi").isNotNull()).select(F.max_by("cpi", "observation_date")).scalar()
    base = context.where((F.col("funding_total_usd") > 0) & F.col("cpi").isNotNull())
    return base.groupBy(F.year("funding_month").alias("funding_year")).agg(
        F.count(F.lit(1)).alias("company_count"),
        F.sum("funding_total_usd").alias("nominal_total_usd"),
        F.sum(F.col("funding_total_usd") * base_cpi / F.col("cpi")).alias("real_total_usd"),
    )


# -- jobs over the input tables -------------------------------------------------


def _panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return national_panel(
        read_table(spark, data_dir, "series_responses"),
        read_table(spark, data_dir, "static_series"),
        read_table(spark, data_dir, "calendar_dates"),
        series=CONTEXT_SERIES,
    )


def _context(spark: SparkSession, data_dir: str, panel: DataFrame) -> DataFrame:
    return funding_macro_context(
        read_table(spark, data_dir, "companies"), read_table(spark, data_dir, "market_sectors"), panel
    )


def funding_macro_context_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _context(spark, data_dir, _panel(spark, data_dir))


def funding_by_rate_regime_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return funding_by_rate_regime(_context(spark, data_dir, _panel(spark, data_dir)))


def real_funding_by_year_table(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = _panel(spark, data_dir)
    return real_funding_by_year(_context(spark, data_dir, panel), panel)


# -- reference SQL (DuckDB dialect); tests compare the plans above with these ------

_CONTEXT_CTES = f"""{sqltext.panel_ctes(sqltext.NATIONAL, CONTEXT_SERIES)},
{UPDATED_COMPANIES_CTE},
ctx AS (
    SELECT u.permalink, u.gics_sector, u.funding_total_usd,
           CAST(date_trunc('month', {sqltext.iso_date('u.first_funding_at')}) AS DATE) AS funding_month
    FROM updated u
    WHERE rtrim(u.country_code) = 'USA' AND u.first_funding_at IS NOT NULL AND u.first_funding_at <> ''
),
context AS (
    SELECT c.*, p.cpi, p.interest_rate_10yr, p.sp500
    FROM ctx c LEFT JOIN panel p ON p.observation_date = c.funding_month
)"""

FUNDING_MACRO_CONTEXT_SQL = f"WITH {_CONTEXT_CTES} SELECT * FROM context"

FUNDING_BY_RATE_REGIME_SQL = f"""WITH {_CONTEXT_CTES},
g AS (SELECT CAST(floor(interest_rate_10yr) AS INTEGER) AS rate_band, gics_sector, count(*) AS company_count,
             CAST(sum(funding_total_usd) AS BIGINT) AS total_funding_usd
      FROM context WHERE funding_total_usd > 0 GROUP BY 1, 2)
SELECT g.*, CAST(total_funding_usd AS DOUBLE) /
       (SELECT sum(h.total_funding_usd) FROM g h WHERE h.rate_band IS NOT DISTINCT FROM g.rate_band) AS share_of_band
FROM g"""

REAL_FUNDING_BY_YEAR_SQL = f"""WITH {_CONTEXT_CTES},
base AS (SELECT arg_max(cpi, observation_date) AS b FROM panel WHERE cpi IS NOT NULL)
SELECT CAST(year(funding_month) AS INTEGER) AS funding_year, count(*) AS company_count,
       CAST(sum(funding_total_usd) AS BIGINT) AS nominal_total_usd,
       sum(funding_total_usd * (SELECT b FROM base) / cpi) AS real_total_usd
FROM context WHERE funding_total_usd > 0 AND cpi IS NOT NULL GROUP BY 1"""
