"""Declared schemas of the staging tables and the landed inputs.

Staging keeps data as received (text dates, text numbers); the intermediate
layer types it.  Schemas are declared, never inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

COMPANY_COLUMNS = [
    ("permalink", T.StringType()),
    ("name", T.StringType()),
    ("homepage_url", T.StringType()),
    ("category_list", T.StringType()),
    ("market", T.StringType()),
    ("funding_total_usd", T.LongType()),
    ("status", T.StringType()),
    ("country_code", T.StringType()),
    ("state_code", T.StringType()),
    ("region", T.StringType()),
    ("city", T.StringType()),
    ("funding_rounds", T.IntegerType()),
    ("founded_at", T.StringType()),
    ("founded_month", T.StringType()),
    ("founded_quarter", T.StringType()),
    ("founded_year", T.IntegerType()),
    ("first_funding_at", T.StringType()),
    ("last_funding_at", T.StringType()),
    ("gics_sector", T.StringType()),
]
COMPANIES = T.StructType([T.StructField(n, t) for n, t in COMPANY_COLUMNS])
COMPANY_NAMES = [n for n, _ in COMPANY_COLUMNS]

MARKET_SECTORS = T.StructType(
    [T.StructField("market", T.StringType()), T.StructField("gics_sector", T.StringType())]
)
ECONOMIC_EVENTS = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("event", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)
SECTOR_RETURNS = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("event", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("return_pct", T.StringType()),
        T.StructField("performance_rank", T.StringType()),
    ]
)
SERIES_CATALOG = T.StructType(
    [
        T.StructField("source_table", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)
CALENDAR_DATES = T.StructType([T.StructField("observation_date", T.StringType())])
MONTH_SPINE = T.StructType([T.StructField("month_date", T.DateType())])

# The curated files loaded by the external refresh, with their staging schemas.
CURATED = {
    "economic_events": ECONOMIC_EVENTS,
    "sector_returns": SECTOR_RETURNS,
    "series_catalog": SERIES_CATALOG,
    "market_sectors": MARKET_SECTORS,
}

OBSERVATION = T.StructType(
    [T.StructField("date", T.StringType()), T.StructField("value", T.StringType())]
)
SERIES_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("series_id", T.StringType()),
        T.StructField("area_code", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("realtime_start", T.StringType()),
        T.StructField("realtime_end", T.StringType()),
        T.StructField("units", T.StringType()),
        T.StructField("frequency", T.StringType()),
        T.StructField("observation_count", T.IntegerType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("observations", T.ArrayType(OBSERVATION)),
    ]
)
# One row per observation of a landed response.
LANDED = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("area_code", T.StringType()),
        T.StructField("series_id", T.StringType()),
        T.StructField("realtime_start", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("obs_date", T.StringType()),
        T.StructField("value_text", T.StringType()),
    ]
)
STATIC_SERIES = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("area_code", T.StringType()),
        T.StructField("date_text", T.StringType()),
        T.StructField("value_text", T.StringType()),
    ]
)
LOAD_LOG = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("procedure_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("executed_at", T.TimestampNTZType()),
    ]
)

# The eight panel series in output order, and how each meets the monthly spine.
PANEL_SERIES = [
    "cpi",
    "interest_rate_10yr",
    "sp500",
    "gold",
    "nasdaq",
    "debt_to_gdp",
    "dollar_index",
    "federal_interest_payments",
]
EXACT_SERIES = PANEL_SERIES[:7]
QUARTER_SERIES = ["federal_interest_payments"]
DAILY_SERIES = ["interest_rate_10yr", "sp500", "nasdaq", "dollar_index"]
# Level measures that time calculations apply to (never summed over time).
LEVEL_MEASURES = ["cpi", "gold", "sp500", "nasdaq"]
RATE_CYCLE_COLUMNS = ["observation_date", "cpi", "interest_rate_10yr", "sp500", "gold", "nasdaq"]
NATIONAL_AREA = "US"
