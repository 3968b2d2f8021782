"""Every job that has reference SQL returns exactly what the SQL returns (DuckDB)."""

from __future__ import annotations

import os

import pytest

from trafficscope.plans import delivery, requests, threats, traffic

from .conftest import duck, same_rows

CASES = [
    (traffic.summary_kpis_job, traffic.SUMMARY_KPIS_SQL),
    (traffic.traffic_distribution_job, traffic.TRAFFIC_DISTRIBUTION_SQL),
    (traffic.previous_period_kpis_job, traffic.PREVIOUS_PERIOD_KPIS_SQL),
    (traffic.daily_kpis_job, traffic.DAILY_KPIS_SQL),
    (traffic.filter_segment_job, traffic.FILTER_SEGMENT_SQL),
    (traffic.filter_time_range_job, traffic.FILTER_TIME_RANGE_SQL),
    (traffic.open_leads_job, traffic.OPEN_LEADS_SQL),
    (traffic.anomaly_score_job, traffic.ANOMALY_SCORE_SQL),
    (traffic.regional_performance_job, traffic.REGIONAL_PERFORMANCE_SQL),
    (traffic.kpi_signals_job, traffic.KPI_SIGNALS_SQL),
    (traffic.alert_counts_job, traffic.ALERT_COUNTS_SQL),
    (traffic.campaign_performance_job, traffic.CAMPAIGN_PERFORMANCE_SQL),
    (traffic.filter_options_job, traffic.FILTER_OPTIONS_SQL),
    (traffic.priority_opportunities_job, traffic.PRIORITY_OPPORTUNITIES_SQL),
    (traffic.regional_portfolio_job, traffic.REGIONAL_PORTFOLIO_SQL),
    (traffic.dashboard_summary_job, traffic.DASHBOARD_SUMMARY_SQL),
    (traffic.market_health_job, traffic.MARKET_HEALTH_SQL),
    (traffic.regional_insights_job, traffic.REGIONAL_INSIGHTS_SQL),
    (traffic.campaign_roi_job, traffic.CAMPAIGN_ROI_SQL),
    (traffic.efficiency_matrix_job, traffic.EFFICIENCY_MATRIX_SQL),
    (traffic.campaign_portfolio_job, traffic.CAMPAIGN_PORTFOLIO_SQL),
    (traffic.top_campaigns_job, traffic.TOP_CAMPAIGNS_SQL),
    (traffic.campaign_insights_job, traffic.CAMPAIGN_INSIGHTS_SQL),
    (delivery.publish_reports_job, delivery.PUBLISH_REPORTS_SQL),
    (traffic.campaign_attribution_job, traffic.CAMPAIGN_ATTRIBUTION_SQL),
    (traffic.country_call_lists_job, traffic.COUNTRY_CALL_LISTS_SQL),
    (threats.block_list_impact_job, threats.BLOCK_LIST_IMPACT_SQL),
    (traffic.lead_urgency_job, traffic.LEAD_URGENCY_SQL),
    (traffic.urgent_opportunities_job, traffic.URGENT_OPPORTUNITIES_SQL),
    (threats.threat_actions_job, threats.THREAT_ACTIONS_SQL),
    (traffic.country_kpi_trends_job, traffic.COUNTRY_KPI_TRENDS_SQL),
    (traffic.campaign_kpi_trends_job, traffic.CAMPAIGN_KPI_TRENDS_SQL),
    (traffic.hourly_traffic_profile_job, traffic.HOURLY_TRAFFIC_PROFILE_SQL),
    (traffic.ingest_traffic_log_job, traffic.INGEST_TRAFFIC_LOG_SQL),
    (traffic.dataset_profile_job, traffic.DATASET_PROFILE_SQL),
    (threats.select_bots_job, threats.SELECT_BOTS_SQL),
    (threats.bot_score_outliers_job, threats.BOT_SCORE_OUTLIERS_SQL),
    (threats.abuse_score_job, threats.ABUSE_SCORE_SQL),
    (threats.ip_threats_job, threats.IP_THREATS_SQL),
    (threats.threat_intel_build_job, threats.THREAT_INTEL_BUILD_SQL),
    (threats.top_threats_job, threats.TOP_THREATS_SQL),
    (threats.threat_summary_job, threats.THREAT_SUMMARY_SQL),
    (threats.threat_severity_job, threats.THREAT_SEVERITY_SQL),
    (threats.ip_scan_lookup_job, threats.IP_SCAN_LOOKUP_SQL),
    (requests.ingest_web_requests_job, requests.INGEST_WEB_REQUESTS_SQL),
    (requests.request_velocity_job, requests.REQUEST_VELOCITY_SQL),
    (requests.sessionize_requests_job, requests.SESSIONIZE_REQUESTS_SQL),
    (requests.calendar_features_job, requests.CALENDAR_FEATURES_SQL),
    (requests.bot_indicators_job, requests.BOT_INDICATORS_SQL),
    (requests.session_features_job, requests.SESSION_FEATURES_SQL),
    (requests.session_bot_share_job, requests.SESSION_BOT_SHARE_SQL),
    (requests.referrer_sources_job, requests.REFERRER_SOURCES_SQL),
    (requests.converting_pages_job, requests.CONVERTING_PAGES_SQL),
    (requests.erase_visitors_job, requests.ERASE_VISITORS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    df = job(spark, data_dir)
    result = duck(data_dir).execute(sql)
    assert df.columns == [d[0] for d in result.description]
    assert same_rows(df.collect(), result.fetchall())
