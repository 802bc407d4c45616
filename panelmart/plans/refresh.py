"""The staging refresh, publishing of views, and the daily run.

Order of a full refresh: the four curated files, the month spine, the copy
of the company export, then the sector update on the staged companies.
Each step writes a new snapshot (see :mod:`panelmart.sources.staging`) and
appends one load-log row; a failed step is logged ``FAILED`` with zero rows,
its table keeps its previous snapshot, and the later steps still run.  The
steps are driver-side orchestration of Spark jobs; every row is read and
written by executors.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelmart.operators.spine import month_spine
from panelmart.plans.companies import (
    companies_with_events,
    crisis_funding,
    funding_summary,
    sector_rotation,
    sector_updated,
)
from panelmart.plans.panel import national_panel, staged_national_panel, with_calendar_events
from panelmart.schemas import COMPANIES, CURATED, LANDED, MONTH_SPINE, PANEL_SERIES, RATE_CYCLE_COLUMNS
from panelmart.session import new_run_dir
from panelmart.sources.csv_files import conform, read_csv
from panelmart.sources.responses import land_responses
from panelmart.sources.staging import Staging
from panelmart.sources.tables import read_table

EXTERNAL = "refresh_external_staging"
SPINE = "refresh_month_spine"
COPY = "copy_company_staging"
SECTOR = "apply_sector_lookup"
LAND = "land_series"
PUBLISH = "publish_mart"

OUTCOME = T.StructType(
    [
        T.StructField("procedure_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("error_message", T.StringType()),
    ]
)


STAGING_SCHEMAS = {**CURATED, "month_spine": MONTH_SPINE, "companies": COMPANIES, "series_observations": LANDED}
# The table that a logged step writes, where the log names its source.
WRITTEN = {"calendar_dates": "month_spine"}


def create_layers(staging: Staging) -> list[str]:
    """Declare every staging table with its typed schema (an empty first snapshot) if it is missing.

    Returns the tables it declared.  Views over staging can then be built
    before the first load, and read as empty.
    """
    made = []
    for name, schema in STAGING_SCHEMAS.items():
        if not staging.exists(name):
            staging.declare(name, schema)
            made.append(name)
    return made


class Stopped(Exception):
    """Raised when a refresh is stopped after a given number of steps."""


def _run_step(staging: Staging, procedure: str, table: str, work) -> dict:
    """Run one load step, log its outcome, and never let its failure escape."""
    try:
        rows = int(work())
        outcome = dict(procedure_name=procedure, table_name=table, status="SUCCESS", rows_loaded=rows, error_message=None)
    except Exception as e:
        msg = str(e).strip() or type(e).__name__
        outcome = dict(procedure_name=procedure, table_name=table, status="FAILED", rows_loaded=0, error_message=msg)
    staging.append_log([outcome])
    return outcome


def load_curated(staging: Staging, table: str, path: str) -> int:
    """Load one curated CSV into its staging table (see :func:`read_csv`)."""
    return staging.write(table, read_csv(staging.spark, path, CURATED[table]))["rows"]


def refresh_month_spine(staging: Staging, calendar: DataFrame) -> int:
    """Rebuild the month spine staging table from the date file."""
    return staging.write("month_spine", month_spine(calendar))["rows"]


def copy_company_staging(staging: Staging, companies: DataFrame) -> int:
    """Copy the company export into typed staging, every row kept."""
    return staging.write("companies", conform(companies, COMPANIES))["rows"]


def apply_sector_lookup(staging: Staging) -> int:
    """Set staged companies' sector from the staged market lookup; returns matched rows.

    Reads the current snapshot and writes the next one, so the update is never
    applied on top of itself: rerunning after a fresh copy gives the same rows.
    """
    updated = sector_updated(staging.loaded("companies"), staging.loaded("market_sectors"), matched_col="_matched")
    got = staging.write(
        "companies",
        updated,
        metrics={"matched": F.count_if(F.col("_matched"))},
        drop=("_matched",),
    )
    return got["matched"]


def refresh_external_staging(staging: Staging, files: dict[str, str]) -> list[dict]:
    """Load each curated file into its table, one logged outcome per table."""
    return [_run_step(staging, EXTERNAL, t, lambda t=t, p=p: load_curated(staging, t, p)) for t, p in files.items()]


def refresh_all(
    staging: Staging,
    files: dict[str, str],
    calendar: DataFrame,
    companies: DataFrame,
    stop_after: int | None = None,
) -> list[dict]:
    """The full staging refresh; ``stop_after`` stops it (raising :class:`Stopped`) after that many steps."""
    steps = [(EXTERNAL, t, (lambda t=t, p=p: load_curated(staging, t, p))) for t, p in files.items()]
    steps += [
        (SPINE, "calendar_dates", lambda: refresh_month_spine(staging, calendar)),
        (COPY, "companies", lambda: copy_company_staging(staging, companies)),
        (SECTOR, "companies", lambda: apply_sector_lookup(staging)),
    ]
    out = []
    for i, (proc, table, work) in enumerate(steps):
        if stop_after is not None and i >= stop_after:
            raise Stopped(f"refresh stopped after {stop_after} steps")
        out.append(_run_step(staging, proc, table, work))
    return out


def outcomes_frame(spark: SparkSession, outcomes: list[dict]) -> DataFrame:
    """Step outcomes as a DataFrame (a handful of rows, one per step)."""
    return spark.createDataFrame(
        [(o["procedure_name"], o["table_name"], o["status"], o["rows_loaded"], o["error_message"]) for o in outcomes],
        OUTCOME,
    )


STAGING_TABLES = ["economic_events", "sector_returns", "series_catalog", "market_sectors", "month_spine", "companies"]


def staging_row_counts(staging: Staging) -> DataFrame:
    """Row count of every staging table, as one lazily combined Spark job."""
    return staging.row_counts(STAGING_TABLES)


# -- views over current staging --------------------------------------------------

VIEW_ORDER = [
    "indicator_panel",
    "companies_clean",
    "companies_with_events",
    "crisis_funding",
    "sector_rotation",
    "funding_summary",
    "economic_indicators",
    "rate_cycles",
]


class InputStaging:
    """Read-only staging over a folder of input tables, for publishing views without a refresh.

    Companies come back with the sector update applied and the month spine is
    built from the date file, both lazily, so the views equal those over a
    refreshed staging area and nothing is written.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def read(self, name: str) -> DataFrame:
        if name == "companies":
            return sector_updated(
                read_table(self.spark, self.data_dir, "companies"), read_table(self.spark, self.data_dir, "market_sectors")
            )
        if name == "month_spine":
            return month_spine(read_table(self.spark, self.data_dir, "calendar_dates"))
        return read_table(self.spark, self.data_dir, name)


def publish_views(staging: InputStaging, responses: DataFrame, static: DataFrame) -> DataFrame:
    """Create or replace the eight views of this session in dependency order; returns each view's row count."""
    spark = staging.spark
    builders = mart_builders(
        staging.read, lambda: national_panel(responses, static, None, spine=staging.read("month_spine")), spark.table
    )
    for name in VIEW_ORDER:
        builders[name]().createOrReplaceTempView(name)
    counts = [
        spark.table(v).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(v).alias("view_name"), "row_count")
        for v in VIEW_ORDER
    ]
    return reduce(DataFrame.unionByName, counts)


def store_marts(staging: Staging, static: DataFrame) -> list[dict]:
    """Write the eight marts as staging tables, from staged tables alone; one logged outcome per mart.

    Later sessions read them with ``Staging(spark, root).read(name)``.  A mart
    that can't be built keeps its previous version, and so does every mart made
    from it; the others are written.  Staging tables whose last load failed count with
    their earlier content, but one that was never loaded fails its marts.
    """
    failed = set()

    def stored(name: str) -> DataFrame:
        if name in failed:
            raise LookupError(f"{name} was not published in this run")
        return staging.read(name)

    def panel() -> DataFrame:
        return staged_national_panel(staging.loaded("series_observations"), static, staging.loaded("month_spine"))

    builders = mart_builders(staging.loaded, panel, stored)
    outcomes = []
    for name in VIEW_ORDER:
        outcome = _run_step(staging, PUBLISH, name, lambda: staging.write(name, builders[name]())["rows"])
        outcomes.append(outcome)
        if outcome["status"] == "FAILED":
            failed.add(name)
    return outcomes


def mart_builders(
    table: Callable[[str], DataFrame], panel: Callable[[], DataFrame], mart: Callable[[str], DataFrame]
) -> dict[str, Callable[[], DataFrame]]:
    """How each mart is made from staging tables, the panel and, through ``mart``, the marts before it."""
    return {
        "indicator_panel": panel,
        "companies_clean": lambda: table("companies").withColumn("market", F.trim("market")),
        "companies_with_events": lambda: companies_with_events(table("companies"), None, table("economic_events")),
        "crisis_funding": lambda: crisis_funding(table("companies"), None, table("economic_events")),
        "sector_rotation": lambda: sector_rotation(table("sector_returns")),
        "funding_summary": lambda: funding_summary(mart("crisis_funding")),
        "economic_indicators": lambda: with_calendar_events(mart("indicator_panel"), table("economic_events")).select(
            "observation_date", "year", "month", *PANEL_SERIES, "crisis_event", "crisis_description"
        ),
        "rate_cycles": lambda: mart("indicator_panel").select(*RATE_CYCLE_COLUMNS),
    }


# -- jobs over the input tables -------------------------------------------------


def copy_tables(staging: Staging, data_dir: str, tables: list[str]) -> None:
    """Snapshot input tables into staging as they are (typed by their declared schemas)."""
    for t in tables:
        df = read_table(staging.spark, data_dir, t)
        schema = CURATED.get(t)
        staging.write(t, conform(df, schema) if schema is not None else df)


def refresh_company_staging_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy companies into a fresh staging area, then update sectors; one outcome per step."""
    staging = Staging.fresh(spark)
    copy_tables(staging, data_dir, ["market_sectors"])
    outcomes = [
        _run_step(staging, COPY, "companies", lambda: copy_company_staging(staging, read_table(spark, data_dir, "companies"))),
        _run_step(staging, SECTOR, "companies", lambda: apply_sector_lookup(staging)),
    ]
    return outcomes_frame(spark, outcomes).select("procedure_name", "table_name", "status", "rows_loaded")


def apply_sector_lookup_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage companies and the lookup, run the sector update, and return the staged result."""
    staging = Staging.fresh(spark)
    copy_tables(staging, data_dir, ["market_sectors"])
    copy_company_staging(staging, read_table(spark, data_dir, "companies"))
    apply_sector_lookup(staging)
    return staging.read("companies")


def build_month_spine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the spine staging table from the date file and return it."""
    staging = Staging.fresh(spark)
    refresh_month_spine(staging, read_table(spark, data_dir, "calendar_dates"))
    return staging.read("month_spine")


def land_series_responses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the long observation staging table from the landed responses and return it."""
    staging = Staging.fresh(spark)
    staging.write("series_observations", land_responses(read_table(spark, data_dir, "series_responses")))
    return staging.read("series_observations")


def publish_marts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the eight views over the input tables taken as current staging."""
    return publish_views(
        InputStaging(spark, data_dir),
        read_table(spark, data_dir, "series_responses"),
        read_table(spark, data_dir, "static_series"),
    )


def run_day(
    staging: Staging,
    responses: DataFrame,
    static: DataFrame,
    files: dict[str, str],
    calendar: DataFrame,
    companies: DataFrame,
) -> int:
    """Land the API series, refresh staging and store the marts; every step is logged.

    No failed step stops the later ones.  Returns the log id that the run's
    rows start from, for :func:`run_log` and :func:`run_report`.
    """
    start = staging.next_log_id()
    create_layers(staging)
    _run_step(staging, LAND, "series_observations", lambda: staging.write("series_observations", land_responses(responses))["rows"])
    refresh_all(staging, files, calendar, companies)
    store_marts(staging, static)
    return start


def run_log(staging: Staging, start: int) -> DataFrame:
    """The log's rows from ``start`` on."""
    return staging.log().where(F.col("log_id") >= start)


def run_report(staging: Staging, start: int) -> DataFrame:
    """The logged steps of a run, each with the rows that its table holds now (``readable_rows``).

    A failed step's table still holds what an earlier run wrote; NULL means that there is no such table.
    """
    written = F.coalesce(*[F.when(F.col("table_name") == logged, F.lit(t)) for logged, t in WRITTEN.items()], "table_name")
    counts = staging.row_counts([*STAGING_SCHEMAS, *VIEW_ORDER]).withColumnsRenamed(
        {"table_name": "_written", "row_count": "readable_rows"}
    )
    log = run_log(staging, start).withColumn("_written", written).join(F.broadcast(counts), "_written", "left")
    return log.select("procedure_name", "table_name", "status", "rows_loaded", "readable_rows", "error_message", "log_id")


def daily_run(
    staging: Staging,
    responses: DataFrame,
    static: DataFrame,
    files: dict[str, str],
    calendar: DataFrame,
    companies: DataFrame,
) -> DataFrame:
    """:func:`run_day`, then one outcome row per step, read from the log.

    The marts count as one step, ``publish``, with their number as its rows; it fails if one of them does.
    """
    log = run_log(staging, run_day(staging, responses, static, files, calendar, companies))
    is_mart = F.col("procedure_name") == PUBLISH
    steps = log.where(~is_mart).select("log_id", F.col("procedure_name").alias("step"), "table_name", "status", F.col("rows_loaded").alias("rows"))
    failed = F.count_if(F.col("status") == "FAILED") > 0
    publish = log.where(is_mart).agg(
        F.max("log_id").alias("log_id"),
        F.lit("publish").alias("step"),
        F.lit(None).cast("string").alias("table_name"),
        F.when(failed, "FAILED").otherwise("SUCCESS").alias("status"),
        F.when(failed, 0).otherwise(F.count(F.lit(1))).alias("rows"),
    )
    return steps.unionByName(publish).orderBy("log_id").drop("log_id")


def refresh_all_table(spark: SparkSession, data_dir: str, files: dict[str, str], run_dir: str | None = None) -> DataFrame:
    """Refresh the staging area in ``run_dir``, by default a new one; one outcome per step.

    ``files`` gives the path of each curated CSV file by table.
    """
    staging = Staging(spark, run_dir or new_run_dir(spark, "staging"))
    calendar, companies = (read_table(spark, data_dir, t) for t in ("calendar_dates", "companies"))
    return outcomes_frame(spark, refresh_all(staging, files, calendar, companies))


def daily_run_table(spark: SparkSession, data_dir: str, files: dict[str, str], run_dir: str | None = None) -> DataFrame:
    """The daily run on the staging area in ``run_dir``; arguments as for :func:`refresh_all_table`."""
    staging = Staging(spark, run_dir or new_run_dir(spark, "staging"))
    responses, static, calendar, companies = (
        read_table(spark, data_dir, t) for t in ("series_responses", "static_series", "calendar_dates", "companies")
    )
    return daily_run(staging, responses, static, files, calendar, companies)
