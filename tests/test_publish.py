"""Published views equal the jobs of the same name, and publishing twice changes nothing."""

from __future__ import annotations

from panelmart.plans import companies, panel, refresh

SAME_NAMED = {
    "indicator_panel": panel.indicator_panel_table,
    "companies_clean": companies.companies_clean_table,
    "companies_with_events": companies.companies_with_events_table,
    "crisis_funding": companies.crisis_funding_table,
    "sector_rotation": companies.sector_rotation_table,
    "funding_summary": companies.funding_summary_table,
    "economic_indicators": panel.economic_indicators_table,
    "rate_cycles": panel.rate_cycles_table,
}


def test_published_counts_match_the_jobs(spark, sf0001):
    counts = {r["view_name"]: r["row_count"] for r in refresh.publish_marts_table(spark, sf0001).collect()}
    assert list(counts) == refresh.VIEW_ORDER
    for name, job in SAME_NAMED.items():
        assert counts[name] == job(spark, sf0001).count(), name
        view = spark.table(name)
        want = job(spark, sf0001)
        assert view.exceptAll(want).count() == 0 and want.exceptAll(view).count() == 0, name
    again = {r["view_name"]: r["row_count"] for r in refresh.publish_marts_table(spark, sf0001).collect()}
    assert again == counts
