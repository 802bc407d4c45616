"""One row per company, from an export that repeats companies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmart.plans.companies import COMPANIES_CLEAN_SQL, companies_clean
from panelmart.schemas import COMPANY_NAMES
from panelmart.sources.staging import Staging
from panelmart.sources.tables import read_table

NAMELESS = "companies_without_permalink"


def company_master(clean: DataFrame) -> DataFrame:
    """For every permalink its row with the most funding, and how many different rows it has (``version_count``).

    Funding totals are cumulative, so the largest is the latest; among equals
    the latest ``last_funding_at`` wins, then the greatest row.  A row is
    taken whole, as the maximum of a struct.  Exact copies are removed first;
    both steps combine rows before they move, so a company repeated a million
    times costs no more than a few rows per task.
    """
    first = ["funding_total_usd", "last_funding_at"]
    whole = F.struct(*first, *[c for c in COMPANY_NAMES if c not in first])
    versions = clean.where(F.col("permalink").isNotNull()).select(*COMPANY_NAMES).distinct()
    best = versions.groupBy(F.col("permalink").alias("_key")).agg(F.max(whole).alias("_best"), F.count(F.lit(1)).alias("version_count"))
    return best.select(*[F.col(f"_best.{c}").alias(c) for c in COMPANY_NAMES], "version_count")


def company_master_table(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """The company master; rows without a permalink can't be told apart and are stored aside, in ``run_dir`` or a new staging area."""
    clean = companies_clean(read_table(spark, data_dir, "companies"), read_table(spark, data_dir, "market_sectors"))
    staging = Staging(spark, run_dir) if run_dir else Staging.fresh(spark)
    staging.write(NAMELESS, clean.where(F.col("permalink").isNull()))
    return company_master(clean)


# Reference SQL (DuckDB dialect) of the columns that don't depend on which of several equal rows is taken.
COMPANY_MASTER_SQL = f"""WITH v AS (SELECT DISTINCT * FROM ({COMPANIES_CLEAN_SQL}) WHERE permalink IS NOT NULL),
r AS (SELECT *, count(*) OVER (PARTITION BY permalink) AS version_count,
             row_number() OVER (PARTITION BY permalink ORDER BY funding_total_usd DESC NULLS LAST, last_funding_at DESC NULLS LAST) AS place
      FROM v)
SELECT permalink, funding_total_usd, last_funding_at, version_count FROM r WHERE place = 1"""
