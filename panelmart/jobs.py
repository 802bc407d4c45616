"""Every job by name, for running from the command line or a scheduler.

Each entry takes (spark, data_dir), reads the input tables below
``data_dir`` and returns the result as a DataFrame.  Streams and refreshes
also take a ``run_dir`` in which later runs go on, and refreshes the paths of
the curated ``files``.
"""

from __future__ import annotations

from panelmart.plans import (
    companies,
    company_master,
    drivers,
    history,
    loads,
    macro_funding,
    measures,
    model,
    observations,
    panel,
    playbook,
    quarantine,
    refresh,
    relations,
    report_model,
    reports,
    suggestions,
)
from panelmart.streaming import alerts, land, latest
from panelmart.streaming import panel as stream_panel

JOBS = {
    "apply_sector_lookup": refresh.apply_sector_lookup_table,
    "companies_clean": companies.companies_clean_table,
    "companies_with_events": companies.companies_with_events_table,
    "crisis_funding": companies.crisis_funding_table,
    "funding_summary": companies.funding_summary_table,
    "funding_drilldown": companies.funding_drilldown_table,
    "sector_share_in_events": companies.sector_share_in_events_table,
    "funding_by_market_year": companies.funding_by_market_year_table,
    "funding_by_country_year": companies.funding_by_country_year_table,
    "us_funding_by_state": companies.us_funding_by_state_table,
    "category_funding": companies.category_funding_table,
    "company_date_audit": companies.company_date_audit_table,
    "unmapped_markets": companies.unmapped_markets_table,
    "repeated_companies": companies.repeated_companies_table,
    "time_to_first_funding": companies.time_to_first_funding_table,
    "funding_gap_by_state": companies.funding_gap_by_state_table,
    "funding_velocity": companies.funding_velocity_table,
    "follow_on_by_event": companies.follow_on_by_event_table,
    "approx_distinct_companies": companies.approx_distinct_companies_table,
    "approx_funding_percentiles": companies.approx_funding_percentiles_table,
    "company_outcome_model": model.company_outcome_model_table,
    "sector_rotation": companies.sector_rotation_table,
    "sector_leaders": companies.sector_leaders_table,
    "sector_return_parse_audit": companies.sector_return_parse_audit_table,
    "land_series_responses": refresh.land_series_responses_job,
    "parse_series_values": observations.parse_series_values_table,
    "load_static_series": observations.load_static_series_table,
    "series_with_fallback": observations.series_with_fallback_table,
    "observation_conflicts": observations.observation_conflicts_table,
    "series_coverage": observations.series_coverage_table,
    "failed_fetches": observations.failed_fetches_table,
    "unassigned_static_rows": observations.unassigned_static_rows_table,
    "series_revisions": observations.series_revisions_table,
    "revision_magnitude_by_series": observations.revision_magnitude_by_series_table,
    "upsert_observations": latest.upsert_observations_table,
    "build_month_spine": refresh.build_month_spine_job,
    "build_date_table": panel.build_date_table_table,
    "align_exact": panel.align_exact_table,
    "align_quarter": panel.align_quarter_table,
    "forward_fill_keyed": panel.forward_fill_keyed_table,
    "forward_fill_bucketed": panel.forward_fill_bucketed_table,
    "forward_fill_daily": panel.forward_fill_daily_table,
    "indicator_panel": panel.indicator_panel_table,
    "indicator_panel_by_area": panel.indicator_panel_by_area_table,
    "economic_indicators": panel.economic_indicators_table,
    "rate_cycles": panel.rate_cycles_table,
    "area_indicators_with_events": panel.area_indicators_with_events_table,
    "period_end_yearly": measures.period_end_yearly_table,
    "period_end_quarterly": measures.period_end_quarterly_table,
    "yoy_monthly": measures.yoy_monthly_table,
    "yoy_quarterly": measures.yoy_quarterly_table,
    "yoy_yearly": measures.yoy_yearly_table,
    "time_calculation_long": measures.time_calculation_long_table,
    "yoy_by_area": measures.yoy_by_area_table,
    "series_divergence": measures.series_divergence_table,
    "indicator_annual_summary": measures.indicator_annual_summary_table,
    "event_episodes": reports.event_episodes_table,
    "event_performance": reports.event_performance_table,
    "drawdown_by_episode": reports.drawdown_by_episode_table,
    "funding_by_episode": reports.funding_by_episode_table,
    "rate_cycle_phases": reports.rate_cycle_phases_table,
    "rate_turning_points": reports.rate_turning_points_table,
    "area_rate_turning_points": reports.area_rate_turning_points_table,
    "funding_macro_context": macro_funding.funding_macro_context_table,
    "funding_by_rate_regime": macro_funding.funding_by_rate_regime_table,
    "real_funding_by_year": macro_funding.real_funding_by_year_table,
    "company_master": company_master.company_master_table,
    "suggested_sectors": suggestions.suggested_sectors_table,
    "sector_playbook": playbook.sector_playbook_table,
    "series_lead_lag": relations.series_lead_lag_table,
    "performance_by_rate_cycle": relations.performance_by_rate_cycle_table,
    "similar_periods": relations.similar_periods_table,
    "sector_share_drivers": drivers.sector_share_drivers_table,
    "publish_report_model": report_model.publish_report_model_table,
    "panel_history": history.panel_history_table,
    "quarantine_bad_inputs": quarantine.quarantine_bad_inputs_table,
    "load_report": loads.load_report_table,
    "load_failures_by_table": loads.load_failures_by_table_table,
    "refresh_company_staging": refresh.refresh_company_staging_table,
    "refresh_all": refresh.refresh_all_table,
    "daily_run": refresh.daily_run_table,
    "publish_marts": refresh.publish_marts_table,
    "stream_land_responses": land.stream_land_responses_table,
    "stream_latest_vintage": latest.stream_latest_vintage_table,
    "stream_load_alerts": alerts.stream_load_alerts_table,
    "stream_panel_incremental": stream_panel.stream_panel_incremental_table,
}
