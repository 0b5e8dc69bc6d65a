"""Every job by name, for the command line and for tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loomwatch.plans import alarms, browse, dashboard, deliveries, estimates, exports, intake, loading, operations, reports

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "read_common": loading.read_common,
    "feed_layouts": loading.feed_layouts,
    "read_account_feed": loading.read_account_feed,
    "feed_passthrough_columns": loading.feed_passthrough_columns,
    "feed_status": loading.feed_status,
    "feed_line_checks": loading.feed_line_checks,
    "register_checks": loading.register_checks,
    "load_complaints": loading.load_complaints,
    "incremental_load": deliveries.incremental_load,
    "enrich_complaints": browse.enrich_complaints,
    "normalize_decision": browse.normalize_decision,
    "days_open": browse.days_open,
    "fill_customer": browse.fill_customer,
    "flag_repeats": browse.flag_repeats,
    "distinct_repeats": browse.distinct_repeats,
    "complaint_timeline": browse.complaint_timeline,
    "complaint_listing": browse.complaint_listing,
    "classify_severity": browse.classify_severity,
    "alert_key": browse.alert_key,
    "alert_key_by_record": browse.alert_key_by_record,
    "filter_complaints": browse.filter_complaints,
    "browse_account": browse.browse_account,
    "repeat_chains": browse.repeat_chains,
    "customer_spellings": browse.customer_spellings,
    "filter_date_range": browse.filter_date_range,
    "select_report_rows": browse.select_report_rows,
    "critical_list": browse.critical_list,
    "lookup_complaint": browse.lookup_complaint,
    "overdue_complaints": browse.overdue_complaints,
    "active_alarm_feed": browse.active_alarm_feed,
    "newly_critical": browse.newly_critical,
    "report_details": browse.report_details,
    "report_attachment": browse.report_attachment,
    "facet_values": browse.facet_values,
    "department_scorecard": dashboard.department_scorecard,
    "overview_kpis": dashboard.overview_kpis,
    "active_alarm_count": dashboard.active_alarm_count,
    "top_issue": dashboard.top_issue,
    "department_summary": dashboard.department_summary,
    "quality_rates": dashboard.quality_rates,
    "quality_score": dashboard.quality_score,
    "customer_summary": dashboard.customer_summary,
    "issue_risk": dashboard.issue_risk,
    "source_quality": dashboard.source_quality,
    "monthly_quality_trend": dashboard.monthly_quality_trend,
    "selection_kpis": dashboard.selection_kpis,
    "aging_buckets": dashboard.aging_buckets,
    "response_times": dashboard.response_times,
    "select_sources": reports.select_sources,
    "report_kpis": reports.report_kpis,
    "weekly_stats": reports.weekly_stats,
    "recent_week_stats": reports.recent_week_stats,
    "rank_issues": reports.rank_issues,
    "build_report": reports.build_report,
    "source_reports": reports.source_reports,
    "export_critical_list": exports.export_critical_list,
    "export_table": exports.export_table,
    "approx_distinct_customers": estimates.approx_distinct_customers,
    "approx_age_quantiles": estimates.approx_age_quantiles,
    "approx_top_issues": estimates.approx_top_issues,
    "shape_intake": intake.shape_intake,
    "validate_intake": intake.validate_intake,
    "assign_common_serials": intake.assign_common_serials,
    "assign_account_serials": intake.assign_account_serials,
    "reference_number": intake.reference_number,
    "intake_error_summary": intake.intake_error_summary,
    "register_complaints": intake.register_complaints,
    "complaints_after_intake": intake.complaints_after_intake,
    "daily_operations": operations.daily_operations,
    "route_alarms": alarms.route_alarms,
    "unalerted_groups": alarms.unalerted_groups,
    "alarm_digest": alarms.alarm_digest,
    "merge_alert_state": alarms.merge_alert_state,
    "alarm_log_summary": alarms.alarm_log_summary,
    "department_alarm_history": alarms.department_alarm_history,
    "read_alarm_log": alarms.read_alarm_log,
    "read_alert_state": alarms.read_alert_state,
    "alarm_check": alarms.alarm_check,
    "alarm_check_by_record": alarms.alarm_check_by_record,
    "alarm_replay": alarms.alarm_replay,
    "escalate_unanswered": alarms.escalate_unanswered,
    "alarm_log_after_checks": alarms.alarm_log_after_checks,
}
