"""Builders of small made-up input tables for tests."""

from __future__ import annotations

import datetime as dt

from panelmart.schemas import COMPANY_NAMES, SERIES_RESPONSES, STATIC_SERIES

UTC = dt.timezone.utc


def responses(spark, rows):
    """rows: (response_id, series_id, area_code, fetched_at iso, http_status, [(date, value)…] or None)."""
    out = []
    for rid, sid, area, fetched, status, obs in rows:
        out.append(
            (
                rid,
                sid,
                area,
                dt.datetime.fromisoformat(fetched).replace(tzinfo=UTC),
                status,
                fetched[:10],
                fetched[:10],
                "u",
                "f",
                None if obs is None else len(obs),
                None if status == 200 else "error",
                None if obs is None else [{"date": d, "value": v} for d, v in obs],
            )
        )
    return spark.createDataFrame(out, SERIES_RESPONSES)


def static(spark, rows):
    return spark.createDataFrame(rows, STATIC_SERIES)


def calendar(spark, dates):
    return spark.createDataFrame([(d,) for d in dates], "observation_date string")


def companies(spark, rows):
    """rows: dicts with any subset of the 19 company columns (others NULL)."""
    full = [tuple(r.get(n) for n in COMPANY_NAMES) for r in rows]
    from panelmart.schemas import COMPANIES

    return spark.createDataFrame(full, COMPANIES)


def lookup(spark, pairs):
    return spark.createDataFrame(pairs, "market string, gics_sector string")


def events(spark, rows):
    return spark.createDataFrame(rows, "year int, event string, description string")


def month_starts(first: str, last: str) -> list[str]:
    """Every first-of-month from ``first`` to ``last`` as yyyy-MM-dd text."""
    y, m = int(first[:4]), int(first[5:7])
    out = []
    while f"{y:04d}-{m:02d}" <= last[:7]:
        out.append(f"{y:04d}-{m:02d}-01")
        m += 1
        if m == 13:
            y, m = y + 1, 1
    return out
