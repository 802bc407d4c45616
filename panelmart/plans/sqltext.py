r"""Reference SQL (DuckDB dialect) shared by the per-query reference statements.

Tests run these statements with every input table registered as a view of
the same name and compare their rows with the Spark plans.  They are written
in a different form on purpose: row_number instead of a max over a struct,
one left join per series instead of a single pivot, correlated lookups
instead of broadcast joins.
"""

from __future__ import annotations


def ws_trim(x: str) -> str:
    """SQL: text with leading and trailing white space removed."""
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def numeral(x: str) -> str:
    """SQL: strict numeral to DOUBLE, else NULL."""
    t = ws_trim(x)
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') "
        f"AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END)"
    )


def iso_valid(x: str) -> str:
    """SQL: the text is exactly a real yyyy-MM-dd date."""
    return f"coalesce(regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime({x}, '%Y-%m-%d') IS NOT NULL, false)"


def iso_date(x: str) -> str:
    """SQL: yyyy-MM-dd text to DATE (NULL for NULL or empty)."""
    return f"CAST(strptime(NULLIF({x}, ''), '%Y-%m-%d') AS DATE)"


SPINE_CTE = f"""spine AS (
    SELECT DISTINCT CAST(date_trunc('month', {iso_date('trim(observation_date)')}) AS DATE) AS month_date
    FROM calendar_dates
    WHERE observation_date IS NOT NULL AND trim(observation_date) <> ''
)"""

# Current observations: newest successful fetch per area and series, else static rows.
CURRENT_CTE = f"""ok AS (
    SELECT * FROM series_responses
    WHERE http_status = 200 AND observations IS NOT NULL AND len(observations) > 0
),
ranked AS (
    SELECT response_id, area_code, series_id,
           row_number() OVER (PARTITION BY area_code, series_id ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM ok
),
winner AS (SELECT response_id, area_code, series_id FROM ranked WHERE rn = 1),
live AS (
    SELECT r.area_code, r.series_id, {iso_date('o.date')} AS obs_date, {numeral('o.value')} AS value, 'live' AS source
    FROM (SELECT area_code, series_id, unnest(observations) AS o FROM ok WHERE response_id IN (SELECT response_id FROM winner)) r
),
stat AS (
    SELECT s.area_code, s.series_id,
           CAST(CASE WHEN s.series_id = 'gold' THEN strptime(trim(s.date_text), '%m/%d/%Y')
                     ELSE strptime(trim(s.date_text), '%Y-%m-%d') END AS DATE) AS obs_date,
           {numeral('s.value_text')} AS value, 'static' AS source
    FROM static_series s
    WHERE s.date_text IS NOT NULL AND trim(s.date_text) <> ''
      AND s.area_code IS NOT NULL AND s.series_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM winner w WHERE w.area_code = s.area_code AND w.series_id = s.series_id)
),
cur AS (
    SELECT * FROM live WHERE obs_date IS NOT NULL
    UNION ALL
    SELECT * FROM stat
)"""

EXACT = ["cpi", "interest_rate_10yr", "sp500", "gold", "nasdaq", "debt_to_gdp", "dollar_index"]
ALL_SERIES = EXACT + ["federal_interest_payments"]


def panel_ctes(areas_sql: str, series: list[str] = ALL_SERIES) -> str:
    """CTEs ending in ``panel(area_code, observation_date, <series>…)``: one left join per series, then fill."""
    joins = []
    cols = []
    for i, s in enumerate(series):
        a = f"j{i}"
        if s == "federal_interest_payments":
            cond = (
                f"{a}.area_code = g.area_code AND {a}.series_id = '{s}' "
                f"AND year({a}.obs_date) = year(g.month_date) AND quarter({a}.obs_date) = quarter(g.month_date)"
            )
        else:
            cond = f"{a}.area_code = g.area_code AND {a}.series_id = '{s}' AND {a}.obs_date = g.month_date"
        joins.append(f"LEFT JOIN slots {a} ON {cond}")
        cols.append(f"{a}.value AS {s}")
    fills = ",\n           ".join(
        f"last_value({s} IGNORE NULLS) OVER (PARTITION BY area_code ORDER BY month_date "
        f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {s}"
        for s in series
    )
    return f"""{SPINE_CTE},
{CURRENT_CTE},
slots AS (SELECT DISTINCT area_code, series_id, obs_date, value FROM cur),
areas AS ({areas_sql}),
grid AS (SELECT a.area_code, s.month_date FROM areas a CROSS JOIN spine s WHERE a.area_code IS NOT NULL),
raw AS (
    SELECT g.area_code, g.month_date, {", ".join(cols)}
    FROM grid g
    {chr(10).join('    ' + j for j in joins)}
),
panel AS (
    SELECT area_code, month_date AS observation_date,
           {fills}
    FROM raw
)"""


ALL_AREAS = "SELECT area_code FROM series_responses UNION SELECT area_code FROM static_series"
NATIONAL = "SELECT 'US' AS area_code"
