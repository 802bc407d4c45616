"""Each sector's market returns in event years beside the shift of start-up funding towards it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmart.functions import parse_plain_decimal
from panelmart.plans.companies import UPDATED_COMPANIES_CTE, companies_clean, funding_date, is_country, positive_funding
from panelmart.plans.sqltext import iso_date
from panelmart.session import broadcast_if_small
from panelmart.sources.tables import read_table


def sector_playbook(clean: DataFrame, events: DataFrame, returns: DataFrame, country: str = "USA") -> DataFrame:
    """One row per sector with curated returns or funded companies; names compare exactly and NULL is one sector.

    Funding counts once for a company, however many events its first funding
    year has.  Shares are of all funding in event years and of all other funding.
    """
    years = broadcast_if_small(events.where(F.col("year").isNotNull()).select(F.col("year").alias("_event")).distinct(), bound=events)
    funded = clean.where(is_country(country) & positive_funding()).withColumn("_year", F.year(funding_date()))
    funded = funded.where(F.col("_year").isNotNull()).join(years, F.col("_year") == F.col("_event"), "left")
    usd = F.col("funding_total_usd")
    funding = funded.groupBy(F.col("gics_sector").alias("sector")).agg(
        F.sum(F.when(F.col("_event").isNotNull(), usd)).alias("_in_events"), F.sum(F.when(F.col("_event").isNull(), usd)).alias("_other")
    )
    rank = F.col("performance_rank")
    curated = returns.groupBy("sector").agg(
        F.avg(parse_plain_decimal("return_pct")).alias("mean_return"),
        F.count_if(rank.isin("Top", "Second Top")).alias("times_top"),
        F.count_if(rank.isin("Bottom", "Second Bottom")).alias("times_bottom"),
    )
    both = funding.unionByName(curated, allowMissingColumns=True).groupBy("sector")
    both = both.agg(*[F.max(c).alias(c) for c in ("mean_return", "times_top", "times_bottom", "_in_events", "_other")])
    totals = funding.agg(F.sum("_in_events").alias("_all_in_events"), F.sum("_other").alias("_all_other"))
    both = both.withColumn("_totals", totals.select(F.struct("*")).scalar()).select("*", "_totals.*")

    def share(part: str):
        return F.when(F.col(f"_all{part}").isNotNull(), F.coalesce(F.col(part), F.lit(0)) / F.col(f"_all{part}"))

    return both.select(
        "sector",
        "mean_return",
        F.coalesce("times_top", F.lit(0)).alias("times_top"),
        F.coalesce("times_bottom", F.lit(0)).alias("times_bottom"),
        share("_in_events").alias("event_share"),
        share("_other").alias("other_share"),
    ).withColumn("share_shift", F.col("event_share") - F.col("other_share"))


def sector_playbook_table(spark: SparkSession, data_dir: str) -> DataFrame:
    companies, lookup, events, returns = (
        read_table(spark, data_dir, t) for t in ("companies", "market_sectors", "economic_events", "sector_returns")
    )
    return sector_playbook(companies_clean(companies, lookup), events, returns)


# Reference SQL (DuckDB dialect); tests compare the plan above with it.
SECTOR_PLAYBOOK_SQL = f"""WITH {UPDATED_COMPANIES_CTE},
f AS (
    SELECT gics_sector AS sector, funding_total_usd AS usd,
           year({iso_date('first_funding_at')}) IN (SELECT year FROM economic_events WHERE year IS NOT NULL) AS in_event
    FROM updated
    WHERE rtrim(country_code) = 'USA' AND funding_total_usd > 0 AND first_funding_at IS NOT NULL AND first_funding_at <> ''
),
sectors AS (SELECT sector FROM f UNION SELECT sector FROM sector_returns),
shares AS (
    SELECT s.sector,
           coalesce((SELECT sum(usd) FROM f WHERE in_event AND f.sector IS NOT DISTINCT FROM s.sector), 0)
             / CAST((SELECT sum(usd) FROM f WHERE in_event) AS DOUBLE) AS event_share,
           coalesce((SELECT sum(usd) FROM f WHERE NOT in_event AND f.sector IS NOT DISTINCT FROM s.sector), 0)
             / CAST((SELECT sum(usd) FROM f WHERE NOT in_event) AS DOUBLE) AS other_share
    FROM sectors s
),
r AS (SELECT *, CASE WHEN regexp_full_match(trim(return_pct), '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST(trim(return_pct) AS DOUBLE) END AS v
      FROM sector_returns)
SELECT s.sector, (SELECT avg(v) FROM r WHERE r.sector IS NOT DISTINCT FROM s.sector) AS mean_return,
       (SELECT count(*) FROM r WHERE r.sector IS NOT DISTINCT FROM s.sector AND performance_rank IN ('Top', 'Second Top')) AS times_top,
       (SELECT count(*) FROM r WHERE r.sector IS NOT DISTINCT FROM s.sector AND performance_rank IN ('Bottom', 'Second Bottom')) AS times_bottom,
       event_share, other_share, event_share - other_share AS share_shift
FROM shares s"""
