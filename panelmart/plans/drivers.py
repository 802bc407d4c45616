"""How each sector's share of US start-up funding moves with interest rate, inflation and equities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelmart.operators.timeintel import with_prior_year, yoy_ratio
from panelmart.plans.macro_funding import CONTEXT_SERIES, funding_macro_context
from panelmart.plans.panel import national_panel
from panelmart.sources.tables import read_table

DRIVERS = ["rate", "inflation", "equities"]
# Determinant of the drivers' correlations below which they count as tied to each other.
TIED = 1e-10


def monthly_drivers(panel: DataFrame) -> DataFrame:
    """The rate, and the yearly changes of prices and equities, of every month that has all three."""
    wide = with_prior_year(panel, "observation_date", CONTEXT_SERIES)
    changes = wide.select(
        F.col("observation_date").alias("funding_month"),
        F.col("interest_rate_10yr").alias("rate"),
        yoy_ratio(F.col("cpi"), F.col("_prior_cpi")).alias("inflation"),
        yoy_ratio(F.col("sp500"), F.col("_prior_sp500")).alias("equities"),
    )
    return changes.dropna()


def sector_share_drivers(context: DataFrame, panel: DataFrame) -> DataFrame:
    """Least-squares fit of every sector's monthly funding share on the three drivers, months equally weighted.

    A sector without funding in a month has a share of 0 there, which adds
    nothing to the sums below, so no such rows are made.  All sectors share the same
    months; their fits come from one row of moments of the drivers and three sums
    per sector.  Coefficients are NULL where the drivers are tied to each other.
    """
    funded = context.where(F.col("funding_total_usd") > 0).groupBy("funding_month", "gics_sector").agg(F.sum("funding_total_usd").alias("usd"))
    month = Window.partitionBy("funding_month")
    shares = funded.withColumn("share", F.col("usd") / F.sum("usd").over(month)).join(F.broadcast(monthly_drivers(panel)), "funding_month")
    months = shares.select("funding_month", *DRIVERS).distinct().agg(
        F.count(F.lit(1)).alias("months"),
        *[F.avg(d).alias(f"mean_{d}") for d in DRIVERS],
        *[F.covar_pop(x, y).alias(f"{x}_{y}") for i, x in enumerate(DRIVERS) for y in DRIVERS[i:]],
    )
    rows = shares.withColumn("_moments", months.select(F.struct("*")).scalar()).select("*", "_moments.*")
    n = F.col("months")
    sectors = rows.groupBy("gics_sector", *months.columns).agg(
        (F.sum("share") / n).alias("mean"),
        (F.sum(F.col("share") ** 2) / n).alias("square"),
        ((F.count(F.lit(1)) == n) & (F.min("share") == F.max("share"))).alias("constant"),
        *[(F.sum(F.col("share") * (F.col(d) - F.col(f"mean_{d}"))) / n).alias(f"with_{d}") for d in DRIVERS],
    )
    # The symmetric matrix of the drivers' covariances, inverted by its cofactors.
    a, b, c, d, e, f = (F.col(m) for m in ("rate_rate", "rate_inflation", "rate_equities", "inflation_inflation", "inflation_equities", "equities_equities"))
    ab, ac, bc = c * e - b * f, b * e - c * d, b * c - a * e
    inverse = [[d * f - e * e, ab, ac], [ab, a * f - c * c, bc], [ac, bc, a * d - b * b]]
    determinant = a * inverse[0][0] + b * ab + c * ac
    unique = (n > len(DRIVERS)) & (determinant > TIED * a * d * f)
    together = [F.col(f"with_{x}") for x in DRIVERS]
    effects = [F.when(unique, F.try_divide(sum(i * t for i, t in zip(row, together)), determinant)) for row in inverse]
    base = F.col("mean") - sum(x * F.col(f"mean_{name}") for x, name in zip(effects, DRIVERS))
    explained = sum(x * t for x, t in zip(effects, together))
    return sectors.select(
        "gics_sector",
        "months",
        base.alias("base_share"),
        *[x.alias(name) for x, name in zip(effects, ("rate_effect", "inflation_effect", "equity_effect"))],
        F.when(~F.col("constant"), F.try_divide(explained, F.col("square") - F.col("mean") ** 2)).alias("r_squared"),
    )


def sector_share_drivers_table(spark: SparkSession, data_dir: str) -> DataFrame:
    responses, static, calendar, companies, lookup = (
        read_table(spark, data_dir, t) for t in ("series_responses", "static_series", "calendar_dates", "companies", "market_sectors")
    )
    panel = national_panel(responses, static, calendar, series=CONTEXT_SERIES)
    return sector_share_drivers(funding_macro_context(companies, lookup, panel), panel)
