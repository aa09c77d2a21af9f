"""Every report that plain SQL can state, checked against DuckDB on the same tables."""

from __future__ import annotations

import pytest

from ledgerlake import queries as q
from tests.compare import assert_same_rows

RATIO = ("avg_order_value", "unit_value")

CASES = [
    (q.row_count, q.ROW_COUNT_SQL),
    (q.grouped_sums, q.REGION_CATEGORY_SUMS_SQL),
    (q.ratio_of_sums, q.AVERAGE_ORDER_VALUE_SQL),
    (q.global_totals, q.SUMMARY_TOTALS_SQL),
    (q.distinct_count, q.DISTINCT_REGIONS_SQL),
    (q.region_reaggregate, q.REGION_TOTALS_SQL),
    (q.monthly_revenue, q.MONTHLY_REVENUE_SQL),
    (q.order_by_measure, q.ORDERED_REGIONS_SQL),
    (q.result_fetch, q.ORDERED_REGIONS_SQL),
    (q.extract_job, q.EXTRACT_RECORD_SQL),
    (q.transform_job, q.TRANSFORM_RECORD_SQL),
    (q.daily_etl, q.DAILY_ETL_STAGES_SQL),
    (q.incremental_daily_load, q.TABLE_AFTER_RELOADS_SQL),
    (q.schema_evolving_append, q.EVOLVED_TABLE_SQL),
    (q.daily_window_filter, q.PREVIOUS_DAY_ARRIVALS_SQL),
    (q.divide_round_query, q.UNIT_VALUE_SQL),
    (q.null_to_zero_query, q.REGION_TOTALS_ZERO_FILLED_SQL),
    (q.numeric_cast, q.BATCH_MEASURES_SQL),
    (q.utc_day_bounds, q.REQUEST_DAY_BOUNDS_SQL),
    (q.date_text, q.REQUEST_ISO_TEXT_SQL),
    (q.label_text, q.REQUEST_LABELS_SQL),
    (q.table_scan, q.RAW_TABLE_SQL),
    (q.table_replace, q.RAW_TABLE_SQL),
    (q.sql_over_view, q.REGION_CATEGORY_SUMMARY_SQL),
    (q.namespaced_tables, q.NAMESPACE_REPORT_SQL),
    (q.table_function, q.REGION_CATEGORY_SUMMARY_SQL),
    (q.project_rename, q.RENAMED_PROJECTION_SQL),
    (q.stream_summary, q.REGION_CATEGORY_SUMMARY_SQL),
    (q.stream_headline_metrics, q.HEADLINE_METRICS_SQL),
    (q.stream_daily_revenue, q.DAILY_REVENUE_SQL),
    (q.stream_day_partition_load, q.RAW_WITH_DAY_SQL),
    (q.validated_summary, q.VALID_ROWS_SUMMARY_SQL),
    (q.daily_summary, q.DAY_REGION_CATEGORY_SUMMARY_SQL),
    (q.window_summary, q.PREVIOUS_DAY_SUMMARY_SQL),
    (q.run_incremental_extract, q.INCREMENTAL_ARRIVALS_SQL),
    (q.validation_report, q.VALIDATION_OUTCOMES_SQL),
    (q.current_reload_per_day, q.CURRENT_RELOAD_PER_DAY_SQL),
    (q.summary_after_reloads, q.SUMMARY_AFTER_RELOADS_SQL),
    (q.channel_summary, q.CHANNEL_SUMMARY_SQL),
    (q.schema_rewrite, q.RENAMED_TABLE_SQL),
    (q.late_arrivals, q.LATE_ARRIVALS_SQL),
    (q.duplicate_report, q.DUPLICATE_REPORT_SQL),
    (q.reload_impact, q.RELOAD_IMPACT_SQL),
    (q.canonical_summary, q.CANONICAL_SUMMARY_SQL),
    (q.region_revenue_by_run, q.REGION_REVENUE_BY_RUN_SQL),
    (q.revenue_trend, q.REVENUE_TREND_SQL),
    (q.environment_diff, q.ENVIRONMENT_DIFF_SQL),
    (q.run_context, q.RUN_CONTEXT_SQL),
    (q.widen_column, q.WIDENED_TABLE_SQL),
    (q.expire_table_versions, q.TABLE_VERSIONS_SQL),
    (q.transaction_history, q.TRANSACTION_HISTORY_SQL),
    (q.table_profile, q.TABLE_PROFILE_SQL),
    (q.reload_batches, q.RELOAD_BATCHES_SQL),
    (q.summary_refresh, q.SUMMARY_CHANGES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_at_sf001(spark, sf01, query, sql):
    assert_same_rows(query(spark, sf01), sf01, sql, cent_columns=RATIO)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, query, sql):
    assert_same_rows(query(spark, odd), odd, sql, cent_columns=RATIO)
