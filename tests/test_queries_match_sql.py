"""Test that each query expressible in SQL returns the same rows and types as its DuckDB reference."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from tandemhours.insights import queries as insights
from tandemhours.insights import sql as insight_sql
from tandemhours.jobs import queries as jobs
from tandemhours.jobs import sql as job_sql
from tandemhours.plans import queries as steps
from tandemhours.plans import sql as step_sql
from tandemhours.quality import queries as quality
from tandemhours.quality import sql as quality_sql
from tandemhours.revisions import queries as revisions
from tandemhours.revisions import sql as revision_sql
from tandemhours.session import settings
from tandemhours.streaming import queries as streams
from tandemhours.streaming import sql as stream_sql
from tests.compare import assert_tables_equal, run_sql
from tests.conftest import LOW_SKEW_THRESHOLDS

SQL_BY_QUERY = {
    jobs.daily_report_run: job_sql.DAILY_REPORT_SQL,
    jobs.audit_daily_run: job_sql.RUN_FINDINGS_SQL,
    jobs.report_from_start_date: job_sql.QUARTER_REPORT_SQL,
    jobs.report_corrections: job_sql.REPORT_CORRECTIONS_SQL,
    jobs.extract_source_tables: job_sql.SOURCE_PROFILE_SQL,
    jobs.extract_hours_detail: job_sql.HOURS_DETAIL_SQL,
    jobs.extract_meeting_hours: job_sql.MEETING_HOURS_SQL,
    jobs.resume_extract: job_sql.RESUMED_DETAIL_SQL,
    jobs.raw_pull_calendar: job_sql.PULL_CALENDAR_SQL,
    jobs.transform_saved_pulls: job_sql.SAVED_PULL_SUMMARIES_SQL,
    jobs.merge_saved_stages: step_sql.SAVED_REPORTS_SQL,
    jobs.monthly_report_backfill: job_sql.MONTHLY_REPORTS_SQL,
    jobs.clean_location_mapping: job_sql.CLEAN_LOCATION_MAPPING_SQL,
    jobs.load_pull_files: job_sql.ACCEPTED_PULL_LINES_SQL,
    jobs.rejected_pull_lines: job_sql.REJECTED_PULL_LINES_SQL,
    jobs.archive_expired_pulls: job_sql.SHELVED_PULLS_SQL,
    jobs.replay_from_files: job_sql.REPLAYED_REPORTS_SQL,
    jobs.export_report_by_clinic: job_sql.CLINIC_SHEETS_SQL,
    steps.base_entries: step_sql.BASE_ENTRIES_SQL,
    steps.overlap_pairs: step_sql.OVERLAP_PAIRS_SQL,
    steps.overlap_by_pair: step_sql.OVERLAP_BY_PAIR_SQL,
    steps.provider_eligibility: step_sql.PROVIDER_ELIGIBILITY_SQL,
    steps.direct_totals: step_sql.DIRECT_TOTALS_SQL,
    steps.supervision_totals: step_sql.SUPERVISION_TOTALS_SQL,
    steps.direct_residual: step_sql.DIRECT_RESIDUAL_SQL,
    steps.supervision_residual: step_sql.SUPERVISION_RESIDUAL_SQL,
    steps.dedup_detail: step_sql.DEDUP_DETAIL_SQL,
    steps.supervisor_names: step_sql.SUPERVISOR_NAMES_SQL,
    steps.drop_supervisors: step_sql.DROP_SUPERVISORS_SQL,
    steps.collapse_supervisors: step_sql.COLLAPSE_SUPERVISORS_SQL,
    steps.provider_office_hours: step_sql.PROVIDER_OFFICE_HOURS_SQL,
    steps.clean_clinic_names: step_sql.CLEAN_CLINIC_NAMES_SQL,
    steps.clinic_counts: step_sql.CLINIC_COUNTS_SQL,
    steps.unreported_meeting_hours: step_sql.UNREPORTED_MEETINGS_SQL,
    steps.stale_location_ids: step_sql.LOOKUP_CONFLICTS_SQL,
    revisions.apply_billing_revisions: revision_sql.CURRENT_ENTRIES_SQL,
    revisions.billing_entry_history: revision_sql.ENTRY_HISTORY_SQL,
    revisions.incremental_overlap_refresh: revision_sql.REFRESHED_OVERLAP_SQL,
    revisions.restated_hours: revision_sql.RESTATED_HOURS_SQL,
    quality.stage_audit: quality_sql.TRANSFORM_METRICS_SQL,
    quality.high_hours_exceptions: quality_sql.HIGH_HOURS_SQL,
    quality.validate_billing_entries: quality_sql.BROKEN_RULES_SQL,
    quality.validate_saved_pulls: quality_sql.BROKEN_PULL_RULES_SQL,
    quality.duplicate_billing: quality_sql.DUPLICATE_BILLING_SQL,
    quality.reconcile_report_to_source: quality_sql.RECONCILIATION_SQL,
    quality.trace_entries_to_report: quality_sql.ENTRY_FATES_SQL,
    quality.row_count_drift: quality_sql.ROW_COUNT_DRIFT_SQL,
    quality.run_freshness: quality_sql.RUN_FRESHNESS_SQL,
    quality.late_entry_lag: quality_sql.LATE_ENTRY_LAG_SQL,
    quality.daily_volume_anomalies: quality_sql.VOLUME_ANOMALIES_SQL,
    quality.service_code_coverage: quality_sql.CODE_COVERAGE_SQL,
    quality.namesake_audit: quality_sql.NAMESAKES_SQL,
    quality.employee_name_near_matches: quality_sql.NEAR_MATCHES_SQL,
    insights.exact_supervision: insight_sql.EXACT_SUPERVISION_SQL,
    insights.unsupervised_segments: insight_sql.UNSUPERVISED_SEGMENTS_SQL,
    insights.provider_double_booking: insight_sql.DOUBLE_BOOKING_SQL,
    insights.peak_concurrency: insight_sql.PEAK_CONCURRENCY_SQL,
    insights.last_supervision_before_session: insight_sql.PREVIOUS_SUPERVISION_SQL,
    insights.month_to_date_series: insight_sql.MONTH_TO_DATE_SERIES_SQL,
    insights.window_edge_losses: insight_sql.WINDOW_EDGE_LOSSES_SQL,
    insights.supervisor_caseload: insight_sql.SUPERVISOR_CASELOAD_SQL,
    insights.hours_rollup: insight_sql.HOURS_ROLLUP_SQL,
    insights.clinic_scorecard: insight_sql.CLINIC_SCORECARD_SQL,
    insights.supervision_shortfall: insight_sql.SUPERVISION_SHORTFALL_SQL,
    insights.red_streaks: insight_sql.RED_STREAKS_SQL,
    insights.snapshot_diff: insight_sql.SNAPSHOT_DIFF_SQL,
    insights.allocate_meeting_hours: insight_sql.ALLOCATED_MEETING_HOURS_SQL,
    insights.care_team_components: insight_sql.CARE_TEAMS_SQL,
    insights.supervision_chains: insight_sql.SUPERVISION_CHAINS_SQL,
    streams.stream_billing_ingest: stream_sql.TIMELY_SESSIONS_SQL,
    streams.stream_overlap_pairs: stream_sql.TIMELY_PAIRS_SQL,
    streams.stream_meeting_hours: stream_sql.MONTHLY_MEETING_HOURS_SQL,
    streams.stream_revision_upsert: stream_sql.LATEST_REVISIONS_SQL,
    streams.stream_daily_report: stream_sql.MONTH_TO_DATE_REPORT_SQL,
    streams.stream_work_blocks: stream_sql.WORK_BLOCKS_SQL,
    streams.stream_high_hours_alert: stream_sql.HIGH_HOURS_ALERTS_SQL,
}

parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


def run_selected_queries(
    request, spark: SparkSession, data_dir: str
) -> dict[Callable, Future]:
    """Run the selected tests' queries concurrently, since a single query leaves most cores idle."""
    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]

    def run_query(query: Callable) -> pa.Table:
        return query(spark, data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {
            query: pool.submit(run_query, query) for query in reversed(selected_queries)
        }


@pytest.fixture(scope="module")
def sample_results(request, spark, small_dir):
    return run_selected_queries(request, spark, small_dir)


@pytest.fixture(scope="module")
def odd_results(request, spark, odd_dir):
    with settings(spark, LOW_SKEW_THRESHOLDS):
        return run_selected_queries(request, spark, odd_dir)


@parametrize_queries
def test_matches_sql_on_sample_tables(sample_results, small_dir, query):
    assert_tables_equal(
        sample_results[query].result(), run_sql(SQL_BY_QUERY[query], small_dir)
    )


@parametrize_queries
def test_matches_sql_on_edge_case_tables_with_hot_keys(odd_results, odd_dir, query):
    assert_tables_equal(
        odd_results[query].result(), run_sql(SQL_BY_QUERY[query], odd_dir)
    )
