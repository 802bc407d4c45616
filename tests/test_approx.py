"""Sketch-based dashboards against exact brute-force answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from panelmart.plans import companies as C
from panelmart.sources.tables import read_table


def _base(spark, data_dir):
    c = C.sector_updated(read_table(spark, data_dir, "companies"), read_table(spark, data_dir, "market_sectors"))
    return c.where(F.col("funding_total_usd") > 0)


def test_distinct_companies_within_bounds(spark, sf001):
    base = _base(spark, sf001).where(C.is_iso_date_text("first_funding_at")).withColumn(
        "funding_year", F.year(F.to_date("first_funding_at"))
    )
    exact = {
        (r["gics_sector"], r["funding_year"]): r["n"]
        for r in base.groupBy("gics_sector", "funding_year").agg(F.count_distinct("permalink").alias("n")).collect()
    }
    approx = {(r["gics_sector"], r["funding_year"]): r["approx_companies"] for r in C.approx_distinct_companies_table(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for k, n in exact.items():
        if n < 100:
            assert approx[k] == n, k
        else:
            assert abs(approx[k] - n) <= 0.05 * n, k


def test_distinct_companies_exact_below_one_hundred(spark):
    rows = [(f"p{i}",) for i in range(99)] + [("p1",)] * 50 + [(None,)]
    df = spark.createDataFrame(rows, "permalink string")
    got = df.agg(F.hll_sketch_estimate(F.hll_sketch_agg("permalink", C.HLL_LG_K))).collect()[0][0]
    assert got == 99


def test_funding_percentiles_rank_error_within_one_percent(spark, sf001):
    got = {r["gics_sector"]: r for r in C.approx_funding_percentiles_table(spark, sf001).collect()}
    pdf = _base(spark, sf001).select("gics_sector", "funding_total_usd").toPandas()
    for sector, g in pdf.groupby("gics_sector", dropna=False):
        key = None if (isinstance(sector, float) and math.isnan(sector)) else sector
        vals = sorted(g["funding_total_usd"].tolist())
        n = len(vals)
        row = got[key]
        assert row["n"] == n
        assert row["p50"] <= row["p90"] <= row["p99"]
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = row[col]
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions, (key, col)
            target = math.ceil(q * n)
            assert min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9, (key, col)
