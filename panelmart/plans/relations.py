"""How series move with each other and through the cycles of the policy rate, for every area."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelmart.operators.leadlag import lead_lag
from panelmart.operators.spine import month_spine, one_month
from panelmart.operators.timeintel import month_number, with_prior_year, yoy_ratio
from panelmart.operators.turning import turning_points
from panelmart.plans.measures import YOY_BY_AREA_SQL
from panelmart.plans.panel import panel_by_area
from panelmart.schemas import PANEL_SERIES
from panelmart.sources.tables import read_table

POLICY_RATE = "fed_funds"
CYCLE_MEASURES = ["sp500", "nasdaq", "gold"]


CONDITIONS = ["cpi", "interest_rate_10yr", "debt_to_gdp", "federal_interest_payments"]
OUTCOMES = ["sp500", "gold"]


def yearly_changes(panel: DataFrame, measures: list[str]) -> DataFrame:
    """Each measure's relative change over twelve months, one row per area and month."""
    wide = with_prior_year(panel, "observation_date", measures, keys=("area_code",))
    return wide.select("area_code", "observation_date", *[yoy_ratio(F.col(m), F.col(f"_prior_{m}")).alias(m) for m in measures])


def series_lead_lag(panel: DataFrame, measures: list[str] = PANEL_SERIES, months: int = 12) -> DataFrame:
    """Correlation of every series' yearly change with every other's up to ``months`` later, per area."""
    return lead_lag(yearly_changes(panel, measures), "observation_date", measures, ("area_code",), months)


def similar_periods(panel: DataFrame, conditions: list[str] = CONDITIONS, outcomes: list[str] = OUTCOMES, count: int = 5) -> DataFrame:
    """Each month's ``count`` most similar earlier months, and the yearly change of ``outcomes`` that followed them.

    Months compare by the yearly changes of ``conditions``, each in units of its
    deviation up to that month, so nothing later matters.  Candidates lie at
    least twelve months back.  A month sees them through a window over its
    area's calendar, which no amount of data makes longer, and keeps only the nearest.
    """
    changes = yearly_changes(panel, [*conditions, *outcomes]).withColumn("_month", month_number("observation_date"))
    area = Window.partitionBy("area_code").orderBy("_month")
    changes = changes.withColumns({f"_{o}_after": F.first(o).over(area.rangeBetween(12, 12)) for o in outcomes})
    rows = changes.where(reduce(Column.__and__, [F.col(c).isNotNull() for c in conditions]))
    so_far = area.rangeBetween(Window.unboundedPreceding, 0)
    candidate = F.struct("observation_date", *conditions, *[f"_{o}_after" for o in outcomes])
    rows = rows.withColumns(
        {f"_sd_{c}": F.stddev_pop(c).over(so_far) for c in conditions}
        | {"_earlier": F.collect_list(candidate).over(area.rangeBetween(Window.unboundedPreceding, -12))}
    )

    def compared(other: Column) -> Column:
        apart = [F.coalesce(F.try_divide(F.col(c) - other[c], F.col(f"_sd_{c}")), F.lit(0.0)) for c in conditions]
        distance = F.sqrt(reduce(Column.__add__, [a * a for a in apart]))
        after = [other[f"_{o}_after"].alias(f"{o}_after") for o in outcomes]
        return F.struct(F.round(distance, 9).alias("_near"), other["observation_date"].alias("similar_period"), distance.alias("distance"), *after)

    nearest = F.slice(F.sort_array(F.transform("_earlier", compared)), 1, count)
    out = rows.select("area_code", F.col("observation_date").alias("period"), F.posexplode(nearest).alias("_place", "_match"))
    return out.select(
        "area_code", "period", (F.col("_place") + 1).alias("similarity_rank"), "_match.similar_period", "_match.distance",
        *[f"_match.{o}_after" for o in outcomes],
    )


def rate_cycles_by_area(panel: DataFrame, last_month, rate: str = POLICY_RATE, threshold: float = 1.0) -> DataFrame:
    """Cycles of every area's policy rate: from each turning point to the next, the last one up to ``last_month``."""
    turns = turning_points(panel, "area_code", "observation_date", rate, threshold)
    following = F.lead("turn_date").over(Window.partitionBy("key").orderBy("turn_date"))
    return turns.withColumn("_next", following).select(
        F.col("key").alias("area_code"),
        F.col("turn_date").alias("cycle_start"),
        F.coalesce("_next", last_month).alias("cycle_end"),
        F.when(F.col("turn_type") == "trough", "rising").otherwise("falling").alias("direction"),
        F.col("_next").isNotNull().alias("complete"),
        F.col("rate").alias("start_rate"),
    )


def performance_by_rate_cycle(panel: DataFrame, last_month, measures: list[str] = CYCLE_MEASURES) -> DataFrame:
    """First and last value of each measure within every cycle of the area's policy rate, and its relative change.

    A cycle is expanded into its months, so months and cycles meet in an
    equi-join; the month of a turning point belongs to both cycles around it.
    """
    cycles = rate_cycles_by_area(panel, last_month)
    cycle = cycles.columns
    months = cycles.withColumn("observation_date", F.explode(F.sequence("cycle_start", "cycle_end", one_month())))
    in_cycle = months.join(panel, ["area_code", "observation_date"])

    def when(m):
        return F.when(F.col(m).isNotNull(), F.col("observation_date"))

    found = in_cycle.groupBy(*cycle).agg(
        F.max_by(POLICY_RATE, "observation_date").alias("end_rate"),
        *[F.min_by(m, when(m)).alias(f"_first_{m}") for m in measures],
        *[F.max_by(m, when(m)).alias(f"_last_{m}") for m in measures],
    )
    rows = F.array(
        *[
            F.struct(F.lit(m).alias("measure"), F.col(f"_first_{m}").alias("first_value"), F.col(f"_last_{m}").alias("last_value"))
            for m in measures
        ]
    )
    out = found.select(*cycle, "end_rate", F.inline(F.filter(rows, lambda r: r["first_value"].isNotNull())))
    return out.withColumn("change_pct", yoy_ratio(F.col("last_value"), F.col("first_value")))


# -- jobs over the input tables -------------------------------------------------


def _panel(spark: SparkSession, data_dir: str, series: list[str]) -> DataFrame:
    return panel_by_area(*(read_table(spark, data_dir, t) for t in ("series_responses", "static_series", "calendar_dates")), series)


def series_lead_lag_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_lead_lag(_panel(spark, data_dir, PANEL_SERIES))


def similar_periods_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return similar_periods(_panel(spark, data_dir, [*CONDITIONS, *OUTCOMES]))


def performance_by_rate_cycle_table(spark: SparkSession, data_dir: str) -> DataFrame:
    last_month = month_spine(read_table(spark, data_dir, "calendar_dates")).select(F.max("month_date")).scalar()
    out = performance_by_rate_cycle(_panel(spark, data_dir, [POLICY_RATE, *CYCLE_MEASURES]), last_month)
    return out.select(
        "area_code", "cycle_start", "cycle_end", "direction", "complete", "start_rate", "end_rate", "measure", "first_value",
        "last_value", "change_pct",
    )


# -- reference SQL (DuckDB dialect); tests compare the plans above with these ------

SERIES_LEAD_LAG_SQL = f"""WITH y AS MATERIALIZED (SELECT area_code, measure, period, yoy_pct FROM ({YOY_BY_AREA_SQL}) WHERE yoy_pct IS NOT NULL),
p AS (
    SELECT l.area_code, l.measure AS leader, f.measure AS follower, CAST(k.k AS INTEGER) AS lead_months, l.yoy_pct AS x, f.yoy_pct AS y
    FROM y l CROSS JOIN range(13) k(k)
    JOIN y f ON f.area_code = l.area_code AND f.measure <> l.measure AND f.period = CAST(l.period + to_months(CAST(k.k AS INTEGER)) AS DATE)
)
SELECT area_code, leader, follower, lead_months, count(*) AS months,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM p GROUP BY ALL"""
