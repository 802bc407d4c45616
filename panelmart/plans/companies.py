"""Company staging, enrichment and funding marts.

The company export is the one fact table that grows without bound.  Every
plan here scans it once, filters before any join (the country filter is
paired with a ``startswith`` so it reaches the Parquet scan), joins only the
small dimensions (market lookup, event calendar) by broadcast behind a size
check, and aggregates with map-side combining so that a hot market or
sector costs no more shuffle than a cold one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelmart.functions import int_avg, is_iso_date_text, parse_iso_date, parse_plain_decimal, strip_ws
from panelmart.operators.enrich import apply_lookup, tag_events
from panelmart.operators.rollup import rollup_summary
from panelmart.plans.sqltext import iso_date as _iso_date
from panelmart.plans.sqltext import iso_valid as _iso_valid
from panelmart.schemas import COMPANY_NAMES
from panelmart.session import broadcast_if_small
from panelmart.sources.tables import read_table

CRISIS_COLUMNS = [
    "name",
    "gics_sector",
    "market",
    "category_list",
    "funding_total_usd",
    "funding_rounds",
    "founded_year",
    "first_funding_at",
    "last_funding_at",
    "country_code",
    "status",
    "first_funding_year",
    "crisis_event",
    "crisis_description",
    "event_year",
]


def funding_date():
    """``first_funding_at`` as a DATE: NULL or empty gives NULL, other bad text fails the job."""
    return parse_iso_date(F.col("first_funding_at"), what="first_funding_at")


def is_country(code: str):
    """Country equality after trailing spaces, case-sensitive; the prefix test reaches the scan."""
    return F.col("country_code").startswith(code) & (F.rtrim("country_code") == code)


def positive_funding():
    return F.col("funding_total_usd") > 0


def sector_updated(companies: DataFrame, lookup: DataFrame | None, matched_col: str | None = None) -> DataFrame:
    """Companies with ``gics_sector`` set from the market lookup; ``market`` unchanged.

    ``lookup=None`` means the rows already carry the update (staged companies).
    """
    if lookup is None:
        return companies
    return apply_lookup(companies, lookup, "market", "gics_sector", matched_col=matched_col)


def companies_clean(companies: DataFrame, lookup: DataFrame) -> DataFrame:
    """The intermediate company view: sector updated, ``market`` trimmed of spaces."""
    return sector_updated(companies, lookup).withColumn("market", F.trim("market"))


def companies_with_events(companies: DataFrame, lookup: DataFrame, events: DataFrame) -> DataFrame:
    """Every staged company with the event(s) of its first funding year, kept when there is none."""
    c = sector_updated(companies, lookup)
    tagged = tag_events(c, events, F.year(funding_date()), "left", prefix="_e_")
    return tagged.select(*COMPANY_NAMES, F.col("_e_event").alias("event"), F.col("_e_description").alias("description"))


def crisis_funding(
    companies: DataFrame, lookup: DataFrame, events: DataFrame, country: str = "USA", keep: tuple[str, ...] = ()
) -> DataFrame:
    """Companies of one country first funded in an event year: one row per company and event.

    Further columns of ``companies`` come along if ``keep`` names them.
    """
    c = companies_clean(companies.where(is_country(country)), lookup)
    c = c.withColumn("first_funding_year", F.year(funding_date()))
    tagged = tag_events(c, events, F.col("first_funding_year"), "inner", prefix="_e_")
    return tagged.select(
        *CRISIS_COLUMNS[:11],
        "first_funding_year",
        F.col("_e_event").alias("crisis_event"),
        F.col("_e_description").alias("crisis_description"),
        F.col("_e_year").alias("event_year"),
        *keep,
    )


def status_is(label: str):
    return F.rtrim("status") == label


def funded_in_crisis(crisis: DataFrame) -> DataFrame:
    """The rows with positive funding."""
    # One condition, so that rows without funding have their dates checked too.
    return crisis.where(F.when(F.col("first_funding_year").isNotNull(), positive_funding()))


def funding_summary(crisis: DataFrame) -> DataFrame:
    """Positive funding by sector and year, with sector subtotals and a grand total, labelled."""
    f = F.col("funding_total_usd")
    return labelled_summary(
        funded_in_crisis(crisis),
        [
            F.count(F.lit(1)).alias("company_count"),
            F.sum(f).alias("total_funding_usd"),
            int_avg(f).alias("avg_funding_usd"),
            F.max(f).alias("max_funding_usd"),
            F.min(f).alias("min_funding_usd"),
            F.avg(F.col("funding_rounds").cast("double")).alias("avg_funding_rounds"),
            F.count_if(status_is("operating")).alias("still_operating"),
            F.count_if(status_is("acquired")).alias("acquired"),
            F.count_if(status_is("closed")).alias("closed"),
        ],
    )


def labelled_summary(base: DataFrame, aggregates: list[Column]) -> DataFrame:
    """The funding summary's rows and labels, with its measures given as ``aggregates`` over ``base``."""
    out = rollup_summary(
        base,
        ["gics_sector", "first_funding_year"],
        aggregates,
        ["ALL SECTORS", "ALL YEARS"],
        ["is_sector_subtotal", "is_year_subtotal"],
    )
    row_type = (
        F.when((F.col("is_sector_subtotal") == 1) & (F.col("is_year_subtotal") == 1), "Grand Total")
        .when(F.col("is_year_subtotal") == 1, "Sector Subtotal")
        .otherwise("Detail")
    )
    return out.select(
        "gics_sector",
        F.col("first_funding_year").alias("funding_year"),
        "company_count",
        "total_funding_usd",
        "avg_funding_usd",
        "max_funding_usd",
        "min_funding_usd",
        "avg_funding_rounds",
        "still_operating",
        "acquired",
        "closed",
        "is_sector_subtotal",
        "is_year_subtotal",
        row_type.alias("row_type"),
    )


def funding_drilldown(crisis: DataFrame) -> DataFrame:
    """Crisis-year funding by event, sector and status as stored."""
    f = F.col("funding_total_usd")
    return crisis.groupBy("crisis_event", "gics_sector", "status").agg(
        F.count(F.lit(1)).alias("company_count"),
        F.sum(f).alias("total_funding_usd"),
        F.count_if(f > 0).alias("positive_count"),
    )


def sector_share_in_events(crisis: DataFrame) -> DataFrame:
    """Each sector's share of positive funding within each event year, and its rank."""
    g = crisis.where(positive_funding()).groupBy("event_year", "crisis_event", "gics_sector").agg(
        F.count(F.lit(1)).alias("company_count"), F.sum("funding_total_usd").alias("total_funding_usd")
    )
    w = Window.partitionBy("event_year", "crisis_event")
    return g.select(
        "event_year",
        "crisis_event",
        "gics_sector",
        "company_count",
        "total_funding_usd",
        F.try_divide(F.col("total_funding_usd").cast("double"), F.sum("total_funding_usd").over(w)).alias("share"),
        F.rank().over(w.orderBy(F.desc("total_funding_usd"))).cast("int").alias("sector_rank"),
    )


def _funded_year(companies: DataFrame) -> DataFrame:
    """Rows with a valid first funding date (NULL and empty dropped, bad text fails) and its year."""
    d = funding_date()
    return companies.withColumn("_fd", d).where(F.col("_fd").isNotNull()).withColumn("funding_year", F.year("_fd"))


def funding_by_market_year(companies: DataFrame) -> DataFrame:
    """Company count and funding by space-trimmed market and first funding year."""
    f = F.col("funding_total_usd")
    base = _funded_year(companies.select("market", "funding_total_usd", "first_funding_at"))
    return base.groupBy(F.trim("market").alias("market"), "funding_year").agg(
        F.count(F.lit(1)).alias("company_count"),
        F.sum(f).alias("total_funding_usd"),
        F.count_if(f > 0).alias("funded_count"),
    )


def funding_by_country_year(companies: DataFrame) -> DataFrame:
    """Company count and positive funding by country (trailing spaces dropped) and year."""
    f = F.col("funding_total_usd")
    base = _funded_year(companies.select("country_code", "funding_total_usd", "first_funding_at"))
    return base.groupBy(F.rtrim("country_code").alias("country_code"), "funding_year").agg(
        F.count(F.lit(1)).alias("company_count"),
        F.count_if(f > 0).alias("funded_count"),
        F.sum(F.when(f > 0, f)).alias("total_funding_usd"),
    )


def us_funding_by_state(companies: DataFrame) -> DataFrame:
    """US company count and positive funding by state as stored and first funding year."""
    f = F.col("funding_total_usd")
    base = _funded_year(
        companies.where(is_country("USA")).select("state_code", "funding_total_usd", "first_funding_at")
    )
    pos = F.when(f > 0, f)
    return base.groupBy("state_code", "funding_year").agg(
        F.count(F.lit(1)).alias("company_count"),
        F.count_if(f > 0).alias("funded_count"),
        F.sum(pos).alias("total_funding_usd"),
        F.max(pos).alias("max_funding_usd"),
    )


def category_funding(companies: DataFrame) -> DataFrame:
    """Company rows and positive funding per category of the pipe-delimited category list."""
    f = F.col("funding_total_usd")
    pieces = F.filter(F.transform(F.split("category_list", r"\|"), lambda s: F.trim(s)), lambda s: s != "")
    cats = companies.select(F.explode(F.array_distinct(pieces)).alias("category"), f)
    return cats.groupBy("category").agg(
        F.count(F.lit(1)).alias("company_rows"), F.sum(F.when(f > 0, f)).alias("total_funding_usd")
    )


DATE_COLUMNS = ["founded_at", "first_funding_at", "last_funding_at"]


def company_date_audit(companies: DataFrame) -> DataFrame:
    """Null, empty, valid and malformed counts of each text date column.

    One pass computes all counts as a single global aggregate (combined
    map-side); only the three-row result is unpivoted.
    """
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for c in DATE_COLUMNS:
        col = F.col(c)
        empty = col.isNotNull() & (strip_ws(col) == "")
        valid = col.isNotNull() & is_iso_date_text(col)
        aggs += [
            F.count_if(col.isNull()).alias(f"{c}__null"),
            F.count_if(empty).alias(f"{c}__empty"),
            F.count_if(valid).alias(f"{c}__valid"),
        ]
    one = companies.select(*DATE_COLUMNS).agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"{c}__null").alias("null_count"),
                    F.col(f"{c}__empty").alias("empty_count"),
                    F.col(f"{c}__valid").alias("valid_count"),
                )
                for c in DATE_COLUMNS
            ]
        )
    )
    out = one.select("total_rows", rows.alias("r")).select("r.column_name", "total_rows", "r.null_count", "r.empty_count", "r.valid_count")
    return out.withColumn(
        "malformed_count", F.col("total_rows") - F.col("null_count") - F.col("empty_count") - F.col("valid_count")
    )


def unmapped_markets(companies: DataFrame, lookup: DataFrame) -> DataFrame:
    """Space-trimmed markets that match no lookup key, with affected rows and stale sectors."""
    keys = broadcast_if_small(
        lookup.where(F.col("market").isNotNull()).select(F.rtrim("market").alias("_lk")).distinct(), bound=lookup
    )
    c = companies.where(F.col("market").isNotNull()).select(F.trim("market").alias("market"), "gics_sector")
    miss = c.join(keys, F.col("market") == F.col("_lk"), "left_anti")
    return miss.groupBy("market").agg(
        F.count(F.lit(1)).alias("company_rows"), F.count("gics_sector").alias("with_stale_sector")
    )


def row_digest(columns: list[str]):
    """SHA-256 of a row's JSON form (NULL fields omitted, so NULLs compare equal).

    Two rows share a digest exactly when they are equal in every column (a
    collision is as unlikely as any SHA-256 collision), which lets equality
    of wide rows be decided on 32 bytes.
    """
    return F.sha2(F.to_json(F.struct(*columns)), 256)


def repeated_companies(companies: DataFrame) -> DataFrame:
    """Permalinks occurring more than once, and whether their rows are exact copies.

    Only the permalink and a digest of each row are shuffled, never the wide
    rows (URLs run to thousands of characters).  Exact copies collapse
    map-side in the first aggregate, so a permalink repeated millions of
    times costs one row per partition before the per-permalink aggregate.
    """
    keyed = companies.where(F.col("permalink").isNotNull()).select("permalink", row_digest(COMPANY_NAMES).alias("_d"))
    rows = keyed.groupBy("permalink", "_d").agg(F.count(F.lit(1)).alias("_n"))
    per = rows.groupBy("permalink").agg(
        F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per.where(F.col("row_count") >= 2).withColumn("conflicting", F.col("distinct_rows") > 1)


def time_to_first_funding(companies: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per sector: companies, median days from founding to first funding, and negative gaps.

    The exact median keeps one counter per distinct day count (a few tens of
    thousands at most), so memory does not grow with the number of rows.
    """
    c = sector_updated(companies.select("market", "gics_sector", "founded_at", "first_funding_at"), lookup)
    both = is_iso_date_text("founded_at") & is_iso_date_text("first_funding_at")
    days = F.datediff(F.to_date("first_funding_at", "yyyy-MM-dd"), F.to_date("founded_at", "yyyy-MM-dd"))
    base = c.where(both).select("gics_sector", days.alias("days"))
    return base.groupBy("gics_sector").agg(
        F.count(F.lit(1)).alias("companies"),
        F.median("days").cast("double").alias("median_days"),
        F.count_if(F.col("days") < 0).alias("negative_count"),
    )


def funding_gap_by_state(companies: DataFrame, events: DataFrame, country: str = "USA") -> DataFrame:
    """Per state: median months from first to last funding, for companies first funded in event years and others.

    The exact medians keep one counter per distinct number of months, so a
    state with a third of all rows takes no more memory than others.
    """
    first, last = funding_date(), parse_iso_date(F.col("last_funding_at"), what="last_funding_at")
    dated = companies.where(is_country(country)).select("state_code", first.alias("first"), last.alias("last"))
    dated = dated.where(F.col("first").isNotNull() & F.col("last").isNotNull())
    months = 12 * (F.year("last") - F.year("first")) + F.month("last") - F.month("first")
    gaps = dated.select("state_code", F.year("first").alias("year"), months.alias("months"))
    years = events.where(F.col("year").isNotNull()).select("year", F.lit(True).alias("in_event")).distinct()
    tagged = gaps.join(broadcast_if_small(years), "year", "left")
    event, other = F.col("in_event").isNotNull(), F.col("in_event").isNull()
    return tagged.groupBy("state_code").agg(
        F.count_if(event).alias("event_companies"),
        F.median(F.when(event, F.col("months"))).cast("double").alias("event_median_months"),
        F.count_if(other).alias("other_companies"),
        F.median(F.when(other, F.col("months"))).cast("double").alias("other_median_months"),
    ).withColumn("difference_months", F.col("event_median_months") - F.col("other_median_months"))


# Sketch size for distinct counts: 2^14 registers, about 0.8 % standard error;
# small groups are held as exact coupon lists.
HLL_LG_K = 14
# Rank accuracy of the percentile sketch: relative rank error 1 / 10,000.
PERCENTILE_ACCURACY = 10_000


def approx_distinct_companies(companies: DataFrame, lookup: DataFrame) -> DataFrame:
    """Sketch-estimated distinct permalinks per sector and first funding year.

    Each partition builds an HLL sketch per group and only sketches are
    shuffled, so a group holding a third of all rows costs a few kilobytes.
    """
    c = sector_updated(
        companies.select("permalink", "market", "gics_sector", "funding_total_usd", "first_funding_at"), lookup
    )
    base = c.where(positive_funding() & is_iso_date_text("first_funding_at")).withColumn(
        "funding_year", F.year(F.to_date("first_funding_at", "yyyy-MM-dd"))
    )
    return base.groupBy("gics_sector", "funding_year").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("permalink", HLL_LG_K)).alias("approx_companies")
    )


def approx_funding_percentiles(companies: DataFrame, lookup: DataFrame) -> DataFrame:
    """Exact count and sketch-based p50, p90, p99 of positive funding per sector."""
    c = sector_updated(companies.select("market", "gics_sector", "funding_total_usd"), lookup)
    base = c.where(positive_funding())
    g = base.groupBy("gics_sector").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("funding_total_usd", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY).alias("_p"),
    )
    return g.select(
        "gics_sector",
        "n",
        F.col("_p")[0].alias("p50"),
        F.col("_p")[1].alias("p90"),
        F.col("_p")[2].alias("p99"),
    )


def funding_velocity(companies: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per sector and first funding year: funding per round and how many raise again within two years.

    Base: companies with positive funding and a valid first funding date
    (sector from the lookup).  ``funding_per_round`` divides the funding of
    rows with at least one round by their rounds.  A company raises again
    within two years when its last funding date is valid, later than its
    first and no more than 24 months after it.
    """
    c = sector_updated(
        companies.select("market", "gics_sector", "funding_total_usd", "funding_rounds", "first_funding_at", "last_funding_at"),
        lookup,
    )
    c = _funded_year(c).where(positive_funding())
    last = F.when(is_iso_date_text("last_funding_at"), F.to_date("last_funding_at", "yyyy-MM-dd"))
    again = (last > F.col("_fd")) & (last <= F.add_months(F.col("_fd"), 24))
    rounds = F.col("funding_rounds")
    g = c.groupBy("gics_sector", "funding_year").agg(
        F.count(F.lit(1)).alias("company_count"),
        F.sum(F.when(rounds > 0, F.col("funding_total_usd"))).alias("_f"),
        F.sum(F.when(rounds > 0, rounds)).alias("_r"),
        F.count_if(F.coalesce(again, F.lit(False))).alias("raised_again_2y"),
    )
    return g.select(
        "gics_sector",
        "funding_year",
        "company_count",
        F.try_divide(F.col("_f").cast("double"), F.col("_r")).alias("funding_per_round"),
        "raised_again_2y",
        (F.col("raised_again_2y") / F.col("company_count")).alias("raised_again_share"),
    )


def follow_on_by_event(companies: DataFrame, lookup: DataFrame, events: DataFrame) -> DataFrame:
    """US companies with positive funding, split by whether their first funding year had an event.

    Per sector and ``crisis_year`` flag: companies, how many raised again
    within two years of their first funding (a valid last funding date later
    than the first and at most 24 months after it), and that share.
    """
    c = sector_updated(
        companies.where(is_country("USA")).select(
            "market", "gics_sector", "funding_total_usd", "first_funding_at", "last_funding_at", "country_code"
        ),
        lookup,
    )
    c = _funded_year(c).where(positive_funding())
    years = broadcast_if_small(
        events.where(F.col("year").isNotNull()).select(F.col("year").alias("_ey")).distinct(), bound=events
    )
    c = c.join(years, F.col("funding_year") == F.col("_ey"), "left").withColumn("crisis_year", F.col("_ey").isNotNull())
    last = F.when(is_iso_date_text("last_funding_at"), F.to_date("last_funding_at", "yyyy-MM-dd"))
    again = F.coalesce((last > F.col("_fd")) & (last <= F.add_months(F.col("_fd"), 24)), F.lit(False))
    g = c.groupBy("gics_sector", "crisis_year").agg(
        F.count(F.lit(1)).alias("company_count"), F.count_if(again).alias("raised_again_2y")
    )
    return g.withColumn("raised_again_share", F.col("raised_again_2y") / F.col("company_count"))


# -- curated sector returns ------------------------------------------------------

SECTOR_COLUMNS = ["year", "event", "sector", "return_pct", "performance_rank"]
CLEAN_RETURN = r"^-?[0-9]+(\.[0-9]+)?\z"


def sector_rotation(returns: DataFrame) -> DataFrame:
    """Curated sector returns passed through unchanged."""
    return returns.select(*SECTOR_COLUMNS)


def sector_leaders(returns: DataFrame) -> DataFrame:
    """Numeric return and its rank (1 = best, ties share) within each event year."""
    v = parse_plain_decimal("return_pct")
    r = returns.withColumn("return_value", v)
    w = Window.partitionBy("year", "event").orderBy(F.desc_nulls_last("return_value"))
    return r.select(
        "year",
        "event",
        "sector",
        "return_value",
        F.when(F.col("return_value").isNotNull(), F.rank().over(w)).cast("int").alias("leader_rank"),
        "performance_rank",
    )


def sector_return_parse_audit(returns: DataFrame, events: DataFrame) -> DataFrame:
    """Sector returns with unclean text or an event name unknown to the calendar in that year."""
    known = broadcast_if_small(
        events.select(F.col("year").alias("_y"), F.col("event").alias("_ev")).distinct().withColumn("_hit", F.lit(True)),
        bound=events,
    )
    j = returns.join(known, (F.col("year") == F.col("_y")) & (F.col("event") == F.col("_ev")), "left")
    bad = F.col("return_pct").isNull() | ~F.col("return_pct").rlike(CLEAN_RETURN)
    out = j.select(*SECTOR_COLUMNS[:4], bad.alias("bad_return"), F.col("_hit").isNull().alias("unknown_event"))
    return out.where(F.col("bad_return") | F.col("unknown_event"))


# -- jobs over the input tables -------------------------------------------------


def _c(spark, d):
    return read_table(spark, d, "companies")


def _l(spark, d):
    return read_table(spark, d, "market_sectors")


def _e(spark, d):
    return read_table(spark, d, "economic_events")


def apply_sector_lookup_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return sector_updated(_c(spark, data_dir), _l(spark, data_dir))


def companies_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return companies_clean(_c(spark, data_dir), _l(spark, data_dir))


def companies_with_events_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return companies_with_events(_c(spark, data_dir), _l(spark, data_dir), _e(spark, data_dir))


def crisis_funding_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return crisis_funding(_c(spark, data_dir), _l(spark, data_dir), _e(spark, data_dir))


def funding_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return funding_summary(crisis_funding_table(spark, data_dir))


def funding_drilldown_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return funding_drilldown(crisis_funding_table(spark, data_dir))


def sector_share_in_events_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return sector_share_in_events(crisis_funding_table(spark, data_dir))


def funding_by_market_year_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return funding_by_market_year(_c(spark, data_dir))


def funding_by_country_year_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return funding_by_country_year(_c(spark, data_dir))


def us_funding_by_state_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return us_funding_by_state(_c(spark, data_dir))


def category_funding_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_funding(_c(spark, data_dir))


def company_date_audit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return company_date_audit(_c(spark, data_dir))


def unmapped_markets_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return unmapped_markets(_c(spark, data_dir), _l(spark, data_dir))


def repeated_companies_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeated_companies(_c(spark, data_dir))


def time_to_first_funding_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return time_to_first_funding(_c(spark, data_dir), _l(spark, data_dir))


def approx_distinct_companies_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_companies(_c(spark, data_dir), _l(spark, data_dir))


def approx_funding_percentiles_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_funding_percentiles(_c(spark, data_dir), _l(spark, data_dir))


def funding_velocity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return funding_velocity(_c(spark, data_dir), _l(spark, data_dir))


def follow_on_by_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return follow_on_by_event(_c(spark, data_dir), _l(spark, data_dir), _e(spark, data_dir))


def funding_gap_by_state_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return funding_gap_by_state(_c(spark, data_dir), _e(spark, data_dir))


def sector_rotation_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return sector_rotation(read_table(spark, data_dir, "sector_returns"))


def sector_leaders_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return sector_leaders(read_table(spark, data_dir, "sector_returns"))


def sector_return_parse_audit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return sector_return_parse_audit(read_table(spark, data_dir, "sector_returns"), _e(spark, data_dir))


# -- reference SQL (DuckDB dialect); tests compare the plans above with these ------

_COLS = ", ".join(COMPANY_NAMES)
_COLS_C = ", ".join(f"c.{n}" for n in COMPANY_NAMES if n != "gics_sector")

# Companies after the sector update, written as a correlated lookup.
UPDATED_COMPANIES_CTE = f"""updated AS (
    SELECT {_COLS_C},
           CASE WHEN EXISTS (SELECT 1 FROM market_sectors m WHERE rtrim(m.market) = trim(c.market))
                THEN (SELECT m.gics_sector FROM market_sectors m WHERE rtrim(m.market) = trim(c.market))
                ELSE c.gics_sector END AS gics_sector
    FROM companies c
)"""

APPLY_SECTOR_LOOKUP_SQL = f"WITH {UPDATED_COMPANIES_CTE} SELECT {_COLS} FROM updated"

COMPANIES_CLEAN_SQL = f"""WITH {UPDATED_COMPANIES_CTE}
SELECT {_COLS.replace('market,', 'trim(market) AS market,', 1)} FROM updated"""

COMPANIES_WITH_EVENTS_SQL = f"""WITH {UPDATED_COMPANIES_CTE}
SELECT u.*, e.event, e.description
FROM updated u LEFT JOIN economic_events e ON year({_iso_date('u.first_funding_at')}) = e.year"""

_CRISIS_CTE = f"""{UPDATED_COMPANIES_CTE},
clean AS (SELECT * REPLACE (trim(market) AS market) FROM updated),
crisis AS (
    SELECT c.name, c.gics_sector, c.market, c.category_list, c.funding_total_usd, c.funding_rounds,
           c.founded_year, c.first_funding_at, c.last_funding_at, c.country_code, c.status,
           CAST(year({_iso_date('c.first_funding_at')}) AS INTEGER) AS first_funding_year,
           e.event AS crisis_event, e.description AS crisis_description, e.year AS event_year
    FROM clean c JOIN economic_events e ON year({_iso_date('c.first_funding_at')}) = e.year
    WHERE rtrim(c.country_code) = 'USA'
)"""

CRISIS_FUNDING_SQL = f"WITH {_CRISIS_CTE} SELECT * FROM crisis"

FUNDING_SUMMARY_SQL = f"""WITH {_CRISIS_CTE},
base AS (SELECT * FROM crisis WHERE funding_total_usd > 0),
agg AS (
    SELECT gics_sector AS s, first_funding_year AS y,
           count(*) AS company_count, CAST(sum(funding_total_usd) AS BIGINT) AS total_funding_usd,
           CAST(sum(funding_total_usd) // count(funding_total_usd) AS BIGINT) AS avg_funding_usd,
           max(funding_total_usd) AS max_funding_usd, min(funding_total_usd) AS min_funding_usd,
           avg(CAST(funding_rounds AS DOUBLE)) AS avg_funding_rounds,
           sum(CASE WHEN rtrim(status) = 'operating' THEN 1 ELSE 0 END) AS still_operating,
           sum(CASE WHEN rtrim(status) = 'acquired' THEN 1 ELSE 0 END) AS acquired,
           sum(CASE WHEN rtrim(status) = 'closed' THEN 1 ELSE 0 END) AS closed,
           CAST(grouping(gics_sector) AS INTEGER) AS is_sector_subtotal,
           CAST(grouping(first_funding_year) AS INTEGER) AS is_year_subtotal
    FROM base GROUP BY ROLLUP (gics_sector, first_funding_year)
)
SELECT coalesce(s, 'ALL SECTORS') AS gics_sector, coalesce(CAST(y AS VARCHAR), 'ALL YEARS') AS funding_year,
       company_count, total_funding_usd, avg_funding_usd, max_funding_usd, min_funding_usd, avg_funding_rounds,
       still_operating, acquired, closed, is_sector_subtotal, is_year_subtotal,
       CASE WHEN is_sector_subtotal = 1 AND is_year_subtotal = 1 THEN 'Grand Total'
            WHEN is_year_subtotal = 1 THEN 'Sector Subtotal' ELSE 'Detail' END AS row_type
FROM agg"""

FUNDING_DRILLDOWN_SQL = f"""WITH {_CRISIS_CTE}
SELECT crisis_event, gics_sector, status, count(*) AS company_count,
       CAST(sum(funding_total_usd) AS BIGINT) AS total_funding_usd,
       count(*) FILTER (WHERE funding_total_usd > 0) AS positive_count
FROM crisis GROUP BY crisis_event, gics_sector, status"""

SECTOR_SHARE_IN_EVENTS_SQL = f"""WITH {_CRISIS_CTE},
g AS (
    SELECT event_year, crisis_event, gics_sector, count(*) AS company_count,
           CAST(sum(funding_total_usd) AS BIGINT) AS total_funding_usd
    FROM crisis WHERE funding_total_usd > 0 GROUP BY event_year, crisis_event, gics_sector
)
SELECT g.*, CAST(total_funding_usd AS DOUBLE) / sum(total_funding_usd) OVER (PARTITION BY event_year, crisis_event) AS share,
       CAST(1 + (SELECT count(*) FROM g h WHERE h.event_year = g.event_year AND h.crisis_event = g.crisis_event
                 AND h.total_funding_usd > g.total_funding_usd) AS INTEGER) AS sector_rank
FROM g"""

FUNDING_BY_MARKET_YEAR_SQL = f"""SELECT trim(market) AS market, CAST(year({_iso_date('first_funding_at')}) AS INTEGER) AS funding_year,
       count(*) AS company_count, CAST(sum(funding_total_usd) AS BIGINT) AS total_funding_usd,
       count(*) FILTER (WHERE funding_total_usd > 0) AS funded_count
FROM companies WHERE first_funding_at IS NOT NULL AND first_funding_at <> ''
GROUP BY 1, 2"""

FUNDING_BY_COUNTRY_YEAR_SQL = f"""SELECT rtrim(country_code) AS country_code, CAST(year({_iso_date('first_funding_at')}) AS INTEGER) AS funding_year,
       count(*) AS company_count, count(*) FILTER (WHERE funding_total_usd > 0) AS funded_count,
       CAST(sum(funding_total_usd) FILTER (WHERE funding_total_usd > 0) AS BIGINT) AS total_funding_usd
FROM companies WHERE first_funding_at IS NOT NULL AND first_funding_at <> ''
GROUP BY 1, 2"""

US_FUNDING_BY_STATE_SQL = f"""SELECT state_code, CAST(year({_iso_date('first_funding_at')}) AS INTEGER) AS funding_year,
       count(*) AS company_count, count(*) FILTER (WHERE funding_total_usd > 0) AS funded_count,
       CAST(sum(funding_total_usd) FILTER (WHERE funding_total_usd > 0) AS BIGINT) AS total_funding_usd,
       max(funding_total_usd) FILTER (WHERE funding_total_usd > 0) AS max_funding_usd
FROM companies
WHERE rtrim(country_code) = 'USA' AND first_funding_at IS NOT NULL AND first_funding_at <> ''
GROUP BY 1, 2"""

CATEGORY_FUNDING_SQL = """WITH numbered AS (SELECT row_number() OVER () AS rid, category_list, funding_total_usd FROM companies),
pieces AS (
    SELECT rid, trim(p) AS category, funding_total_usd
    FROM (SELECT rid, unnest(string_split(category_list, '|')) AS p, funding_total_usd FROM numbered)
),
per_row AS (SELECT DISTINCT rid, category, funding_total_usd FROM pieces WHERE category <> '')
SELECT category, count(*) AS company_rows,
       CAST(sum(funding_total_usd) FILTER (WHERE funding_total_usd > 0) AS BIGINT) AS total_funding_usd
FROM per_row GROUP BY category"""

COMPANY_DATE_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE {c} IS NULL) AS null_count,
       count(*) FILTER (WHERE {c} IS NOT NULL AND regexp_full_match({c}, '\\s*')) AS empty_count,
       count(*) FILTER (WHERE {_iso_valid(c)}) AS valid_count,
       count(*) FILTER (WHERE {c} IS NOT NULL AND NOT regexp_full_match({c}, '\\s*') AND NOT {_iso_valid(c)}) AS malformed_count
FROM companies"""
    for c in DATE_COLUMNS
)

UNMAPPED_MARKETS_SQL = """SELECT trim(market) AS market, count(*) AS company_rows, count(gics_sector) AS with_stale_sector
FROM companies c
WHERE market IS NOT NULL AND NOT EXISTS (SELECT 1 FROM market_sectors m WHERE rtrim(m.market) = trim(c.market))
GROUP BY 1"""

REPEATED_COMPANIES_SQL = f"""WITH per AS (
    SELECT permalink, count(*) AS row_count,
           (SELECT count(*) FROM (SELECT DISTINCT {_COLS} FROM companies x WHERE x.permalink = c.permalink)) AS distinct_rows
    FROM companies c WHERE permalink IS NOT NULL GROUP BY permalink HAVING count(*) >= 2
)
SELECT permalink, row_count, distinct_rows, distinct_rows > 1 AS conflicting FROM per"""

TIME_TO_FIRST_FUNDING_SQL = f"""WITH {UPDATED_COMPANIES_CTE},
base AS (
    SELECT gics_sector, datediff('day', {_iso_date('founded_at')}, {_iso_date('first_funding_at')}) AS days
    FROM updated WHERE {_iso_valid('founded_at')} AND {_iso_valid('first_funding_at')}
)
SELECT gics_sector, count(*) AS companies, CAST(quantile_cont(days, 0.5) AS DOUBLE) AS median_days,
       count(*) FILTER (WHERE days < 0) AS negative_count
FROM base GROUP BY gics_sector"""

FUNDING_GAP_BY_STATE_SQL = f"""WITH dated AS (
    SELECT state_code, CAST({_iso_date('first_funding_at')} AS DATE) AS f, CAST({_iso_date('last_funding_at')} AS DATE) AS l
    FROM companies WHERE rtrim(country_code) = 'USA' AND {_iso_valid('first_funding_at')} AND {_iso_valid('last_funding_at')}
),
gaps AS (
    SELECT state_code, 12 * (year(l) - year(f)) + month(l) - month(f) AS months,
           year(f) IN (SELECT year FROM economic_events WHERE year IS NOT NULL) AS in_event
    FROM dated
),
medians AS (
    SELECT state_code, count(*) FILTER (WHERE in_event) AS event_companies,
           CAST(quantile_cont(months, 0.5) FILTER (WHERE in_event) AS DOUBLE) AS event_median_months,
           count(*) FILTER (WHERE NOT in_event) AS other_companies,
           CAST(quantile_cont(months, 0.5) FILTER (WHERE NOT in_event) AS DOUBLE) AS other_median_months
    FROM gaps GROUP BY state_code
)
SELECT *, event_median_months - other_median_months AS difference_months FROM medians"""

SECTOR_ROTATION_SQL = "SELECT year, event, sector, return_pct, performance_rank FROM sector_returns"

SECTOR_LEADERS_SQL = """WITH r AS (
    SELECT *, CASE WHEN regexp_full_match(trim(return_pct), '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST(trim(return_pct) AS DOUBLE) END AS return_value
    FROM sector_returns
)
SELECT year, event, sector, return_value,
       CASE WHEN return_value IS NOT NULL THEN CAST(1 + (SELECT count(*) FROM r q WHERE q.year IS NOT DISTINCT FROM r.year
            AND q.event IS NOT DISTINCT FROM r.event AND q.return_value > r.return_value) AS INTEGER) END AS leader_rank,
       performance_rank
FROM r"""

SECTOR_RETURN_PARSE_AUDIT_SQL = """SELECT * FROM (
    SELECT year, event, sector, return_pct,
           (return_pct IS NULL OR NOT regexp_full_match(return_pct, '-?[0-9]+(\\.[0-9]+)?')) AS bad_return,
           NOT EXISTS (SELECT 1 FROM economic_events e WHERE e.year = s.year AND e.event = s.event) AS unknown_event
    FROM sector_returns s
) WHERE bad_return OR unknown_event"""

FUNDING_VELOCITY_SQL = f"""WITH {UPDATED_COMPANIES_CTE},
b AS (
    SELECT gics_sector, CAST(year({_iso_date('first_funding_at')}) AS INTEGER) AS funding_year, funding_total_usd,
           funding_rounds, {_iso_date('first_funding_at')} AS fd,
           CASE WHEN {_iso_valid('last_funding_at')} THEN {_iso_date('last_funding_at')} END AS ld
    FROM updated
    WHERE first_funding_at IS NOT NULL AND first_funding_at <> '' AND funding_total_usd > 0
)
SELECT gics_sector, funding_year, count(*) AS company_count,
       CAST(sum(funding_total_usd) FILTER (WHERE funding_rounds > 0) AS DOUBLE)
         / nullif(sum(funding_rounds) FILTER (WHERE funding_rounds > 0), 0) AS funding_per_round,
       count(*) FILTER (WHERE ld > fd AND ld <= fd + INTERVAL 24 MONTH) AS raised_again_2y,
       CAST(count(*) FILTER (WHERE ld > fd AND ld <= fd + INTERVAL 24 MONTH) AS DOUBLE) / count(*) AS raised_again_share
FROM b GROUP BY 1, 2"""

FOLLOW_ON_BY_EVENT_SQL = f"""WITH {UPDATED_COMPANIES_CTE},
b AS (
    SELECT gics_sector, {_iso_date('first_funding_at')} AS fd,
           CASE WHEN {_iso_valid('last_funding_at')} THEN {_iso_date('last_funding_at')} END AS ld
    FROM updated
    WHERE rtrim(country_code) = 'USA' AND first_funding_at IS NOT NULL AND first_funding_at <> ''
      AND funding_total_usd > 0
),
f AS (
    SELECT gics_sector, EXISTS (SELECT 1 FROM economic_events e WHERE e.year = year(b.fd)) AS crisis_year,
           coalesce(ld > fd AND ld <= fd + INTERVAL 24 MONTH, false) AS again
    FROM b
)
SELECT gics_sector, crisis_year, count(*) AS company_count, count(*) FILTER (WHERE again) AS raised_again_2y,
       CAST(count(*) FILTER (WHERE again) AS DOUBLE) / count(*) AS raised_again_share
FROM f GROUP BY 1, 2"""
