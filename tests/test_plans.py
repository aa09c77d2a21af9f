"""Physical plans: filters reach the scan, only needed columns are read, aggregation combines map-side,
and no Python runs per row."""

from __future__ import annotations

import pytest

from ledgerlake import queries as q


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_arrival_window_is_pushed_to_the_scan(spark, sf01):
    plan = _formatted(q.daily_window_filter(spark, sf01))
    assert "PushedFilters" in plan
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert any("GreaterThanOrEqual(loaded_at" in line and "LessThan(loaded_at" in line for line in pushed), pushed


def test_summary_reads_only_the_columns_it_needs(spark, sf01):
    plan = _formatted(q.grouped_sums(spark, sf01))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and all("loaded_at" not in s and "date" not in s and "id:" not in s for s in schemas), schemas


def test_summary_aggregates_before_the_shuffle(spark, sf01):
    plan = _plan(q.grouped_sums(spark, sf01))
    assert "partial_sum" in plan
    assert plan.index("Exchange") < plan.rindex("partial_sum")


READ_ONLY_REPORTS = [
    q.row_count, q.grouped_sums, q.ratio_of_sums, q.global_totals, q.distinct_count, q.region_reaggregate,
    q.totals_of_rounded, q.monthly_revenue, q.order_by_measure, q.metric_tile, q.bar_dataset, q.line_dataset,
    q.pie_dataset, q.table_dataset, q.sales_dashboard, q.clean_validate, q.daily_window_filter, q.divide_round_query,
    q.display_round, q.null_to_zero_query, q.numeric_cast, q.utc_day_bounds, q.date_text, q.label_text,
    q.money_text_query, q.record_json_query, q.record_array, q.feed_parse_errors, q.sql_over_view,
    q.project_rename, q.approx_distinct_regions, q.approx_distinct_ids_by_region, q.validated_summary,
    q.daily_summary, q.window_summary, q.latest_version_per_id, q.validation_report, q.current_reload_per_day,
    q.summary_after_reloads, q.channel_summary, q.late_arrivals, q.duplicate_report, q.reload_impact,
    q.feed_deduplicated_summary, q.feed_summary, q.region_revenue_by_run,
]


@pytest.mark.parametrize("report", READ_ONLY_REPORTS, ids=[r.__name__ for r in READ_ONLY_REPORTS])
def test_no_python_in_the_plan(spark, odd, report):
    plan = _plan(report(spark, odd))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert python_node not in plan, (report.__name__, python_node)


def test_canonical_keys_run_python_only_on_aggregated_rows(spark, odd):
    plan = _plan(q.canonical_summary(spark, odd))
    python_at = plan.index("ArrowEvalPython")
    assert python_at < plan.index("partial_sum", python_at) < plan.index("FileScan", python_at)


def test_day_partitioned_writes_rebalance_on_the_day(spark, odd):
    from ledgerlake.operators.versions import with_sale_day
    from ledgerlake.sources.lakehouse import clustered_by
    from ledgerlake.sources.tables import RAW_TRANSACTIONS, read_table

    rows = with_sale_day(read_table(spark, odd, RAW_TRANSACTIONS))
    plan = _formatted(clustered_by(rows, ["day"]))
    assert "REBALANCE_PARTITIONS_BY_COL" in plan


def test_reload_joins_broadcast_the_per_day_side(spark, sf01):
    plan = _plan(q.summary_after_reloads(spark, sf01))
    assert plan.count("BroadcastHashJoin") == 2
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_reading_one_day_prunes_the_other_partitions(spark, lake, odd):
    from pyspark.sql import functions as F

    from ledgerlake.plans import loads
    from ledgerlake.sources.tables import RAW_TRANSACTIONS, read_table

    loads.load_by_day(lake, read_table(spark, odd, RAW_TRANSACTIONS), "sales.by_day")
    one_day = lake.table("sales.by_day").where(F.col("day") == F.lit("2024-03-01").cast("date"))
    plan = _formatted(one_day)
    filters = [line for line in plan.splitlines() if "PartitionFilters" in line]
    assert filters and any("day" in line and "2024-03-01" in line for line in filters), filters
