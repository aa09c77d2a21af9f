"""The five-row sales fixture and the edge fixture, end to end, against hand-worked results."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions.dates import sale_day
from ledgerlake.functions.text import money_text
from ledgerlake.operators import summary, validation, windows
from ledgerlake.plans import charts, jobs, loads
from ledgerlake.sources.literal import rows_to_table

RAW_SCHEMA = "id bigint, date string, region string, category string, orders bigint, revenue double"

GOLDEN = [
    (1, "2025-01-15", "us-east", "electronics", 142, 28450.00),
    (2, "2025-01-15", "us-west", "electronics", 98, 19600.00),
    (3, "2025-01-15", "us-east", "clothing", 215, 10750.00),
    (4, "2025-01-15", "eu-west", "electronics", 76, 15200.00),
    (5, "2025-01-15", "eu-west", "clothing", 134, 6700.00),
]
GOLDEN_AS_OF = date(2025, 1, 16)

EDGE = [
    (1, "2024-03-01", "north", "toys", 1, 100.00),
    (2, "2024-03-02", "north", "toys", 3, 30.00),
    (3, "2024-03-01", "south", "toys", 2, 2.01),
    (4, "2024-03-01", "south", "books", 0, 127.99),
    (5, "2024-03-01", None, "books", 4, 10.00),
    (6, "2024-02-29", "west", "books", None, None),
    (7, "2024-13-45", "east", "toys", 1, -5.00),
]

REGION_DATA = [("us-east", 39200.0, 357), ("eu-west", 21900.0, 210), ("us-west", 19600.0, 98)]


@pytest.fixture()
def golden(spark):
    return rows_to_table(spark, GOLDEN, ["id", "date", "region", "category", "orders", "revenue"])


@pytest.fixture()
def edge(spark):
    return spark.createDataFrame(EDGE, RAW_SCHEMA)


def _summary_rows(df):
    return {(r[0], r[1]): tuple(r[2:]) for r in summary.summarize(df).select(*summary.SUMMARY_COLUMNS).collect()}


# ---------------------------------------------------------------- golden rows
def test_golden_schema_is_inferred(golden):
    assert golden.schema.simpleString() == f"struct<{RAW_SCHEMA.replace(' ', ':').replace(',:', ',')}>"


def test_golden_summary(golden):
    assert _summary_rows(golden) == {
        ("us-east", "electronics"): (142, 28450.0, 200.35),
        ("us-west", "electronics"): (98, 19600.0, 200.0),
        ("us-east", "clothing"): (215, 10750.0, 50.0),
        ("eu-west", "electronics"): (76, 15200.0, 200.0),
        ("eu-west", "clothing"): (134, 6700.0, 50.0),
    }


def test_golden_region_chart_data_in_revenue_order(golden):
    data = charts.region_records(summary.region_rows(summary.summarize(golden))).first()["data"]
    assert [tuple(r) for r in data] == REGION_DATA


def test_golden_money_text(golden):
    total = summary.totals(summary.grouped_sums(golden))
    assert total.select(money_text("total_revenue")).first()[0] == "$80,700.00"


def test_golden_dashboard(golden):
    board = jobs.dashboard_from_summary(summary.summarize(golden), GOLDEN_AS_OF).orderBy("position").collect()
    assert [(r.position, r.type, r.title) for r in board] == [
        (1, "metric", "Total Revenue"),
        (2, "metric", "Total Orders"),
        (3, "bar", "Revenue by Region"),
        (4, "table", "Region Breakdown"),
    ]
    revenue, orders, bar, table = board
    assert (revenue.value, revenue.unit, revenue.label) == (80700.0, "USD", "As of 2025-01-16")
    assert (orders.value, orders.unit, orders.label) == (665.0, None, "As of 2025-01-16")
    assert bar.subtitle == "As of 2025-01-16 UTC time" and bar.x_key == "region"
    assert [tuple(s) for s in bar.series] == [
        ("revenue", "Revenue ($)", "#3b82f6"),
        ("orders", "Orders", "#10b981"),
    ]
    assert [tuple(r) for r in bar.data] == REGION_DATA
    assert table.columns == ["region", "revenue", "orders"]
    assert [tuple(r) for r in table.data] == REGION_DATA


def test_golden_dashboard_document(golden):
    board = jobs.dashboard_from_summary(summary.summarize(golden), GOLDEN_AS_OF)
    doc = json.loads(charts.dashboard_document(board).first()["document"])
    revenue, orders, bar, table = doc["charts"]
    assert revenue == {"type": "metric", "title": "Total Revenue", "value": 80700.0, "unit": "USD",
                       "label": "As of 2025-01-16"}
    assert orders == {"type": "metric", "title": "Total Orders", "value": 665.0, "label": "As of 2025-01-16"}
    assert bar["xKey"] == "region" and "x_key" not in bar
    assert bar["series"][0] == {"key": "revenue", "color": "#3b82f6", "label": "Revenue ($)"}
    assert bar["data"][0] == {"region": "us-east", "revenue": 39200.0, "orders": 357}
    assert set(table) == {"type", "title", "columns", "data"}


def test_golden_run_records(golden, lake):
    extract = jobs.extract(lake, golden).first().asDict()
    assert extract == {
        "status": "success",
        "records_extracted": 5,
        "table": "sales.raw_transactions",
        "execution_id": "local-run",
    }
    record = jobs.transform_stats(lake)
    assert record == {
        "status": "success",
        "records_input": 5,
        "records_output": 5,
        "metrics": {"total_revenue": 80700.0, "total_orders": 665, "unique_regions": 3},
        "execution_id": "local-run",
    }
    stored = lake.table(jobs.SUMMARY_TABLE)
    assert stored.columns == summary.SUMMARY_COLUMNS


def test_golden_daily_etl(golden, lake):
    stages = jobs.daily_etl(lake, golden, GOLDEN_AS_OF, "sales-reporting").orderBy("position").collect()
    assert [tuple(r) for r in stages] == [
        (1, "extract", "success", 5, 5, "local-run"),
        (2, "transform", "success", 5, 5, "local-run"),
        (3, "visualize", "success", 5, 4, "local-run"),
    ]
    doc = json.loads(lake.read_document("sales-reporting", jobs.DASHBOARD_VIZ_ID).first()["document"])
    assert len(doc["charts"]) == 4


def test_daily_etl_stages_run_alone(golden, lake):
    jobs.daily_etl(lake, golden, GOLDEN_AS_OF, "repo", stages=("extract",))
    only_transform = jobs.daily_etl(lake, golden, GOLDEN_AS_OF, "repo", stages=("transform",)).collect()
    assert [(r.stage, r.records_input, r.records_output) for r in only_transform] == [("transform", 5, 5)]


def test_daily_etl_stops_at_failing_stage(spark, golden, lake):
    jobs.daily_etl(lake, golden, GOLDEN_AS_OF, "repo")
    before = sorted(tuple(r) for r in lake.table(jobs.SUMMARY_TABLE).collect())
    broken = golden.withColumn("orders", F.assert_true(F.col("id") < 3).cast("bigint"))
    with pytest.raises(Exception):
        jobs.daily_etl(lake, broken, GOLDEN_AS_OF, "repo")
    # The failed extract kept the previous raw table, and transform never ran.
    assert lake.table("sales.raw_transactions").count() == 5
    assert sorted(tuple(r) for r in lake.table(jobs.SUMMARY_TABLE).collect()) == before


def test_run_context_comes_from_session_settings(spark, golden, lake):
    spark.conf.set("spark.workflow.executionId", "run-42")
    spark.conf.set("spark.workflow.environment", "production")
    try:
        run = jobs.RunContext.from_session(spark, "extract")
        assert jobs.extract(lake, golden, run=run).first()["execution_id"] == "run-42"
        tagged = jobs.tag_run(golden.agg(F.count("*").alias("rows_read")), run).first()
        assert tuple(tagged) == (5, "run-42", "daily_etl", "extract", "production")
    finally:
        spark.conf.unset("spark.workflow.executionId")
        spark.conf.unset("spark.workflow.environment")


# ------------------------------------------------------------------ edge rows
def test_edge_summary(edge):
    assert _summary_rows(edge) == {
        ("north", "toys"): (4, 130.0, 32.5),
        ("south", "toys"): (2, 2.01, 1.01),
        ("south", "books"): (0, 127.99, None),
        (None, "books"): (4, 10.0, 2.5),
        ("west", "books"): (None, None, None),
        ("east", "toys"): (1, -5.0, -5.0),
    }


def test_edge_totals(edge):
    metrics = summary.headline_metrics(summary.summarize(edge)).first()
    assert (round(metrics.total_revenue, 6), metrics.total_orders, metrics.unique_regions) == (265.0, 11, 4)


def test_edge_region_order(edge):
    data = charts.region_records(summary.raw_region_rows(edge)).first()["data"]
    assert [r.region for r in data] == ["north", "south", None, "east", "west"]
    assert data[-1].revenue is None and data[-1].orders is None


def test_edge_validation(edge):
    checked = {r.id: (list(r.reasons), r.is_valid) for r in validation.validate(edge).collect()}
    assert checked == {
        1: ([], True),
        2: ([], True),
        3: ([], True),
        4: ([], True),
        5: (["missing_key"], False),
        6: (["missing_measure"], False),
        7: (["bad_date", "negative_measure"], False),
    }
    report = {r.outcome: r.rows for r in validation.outcome_report(edge).collect()}
    assert report == {"missing_key": 1, "missing_measure": 1, "bad_date": 1, "negative_measure": 1, "valid": 4}


def test_edge_window(edge):
    stamped = edge.withColumn("loaded_at", sale_day("date").cast("timestamp_ntz"))
    kept = windows.previous_day_arrivals(stamped, datetime(2024, 3, 2, 2, 0), "loaded_at")
    assert sorted(r.id for r in kept.collect()) == [1, 3, 4, 5]
    kept = windows.previous_day_arrivals(stamped, datetime(2024, 3, 1, 2, 0), "loaded_at")
    assert [r.id for r in kept.collect()] == [6]


def test_edge_empty_input(spark):
    empty = spark.createDataFrame([], RAW_SCHEMA)
    assert summary.summarize(empty).count() == 0
    metrics = summary.headline_metrics(summary.summarize(empty)).first()
    assert (metrics.total_revenue, metrics.total_orders, metrics.unique_regions) == (0.0, 0, 0)
    board = jobs.dashboard_from_summary(summary.summarize(empty), date(2024, 3, 2)).orderBy("position").collect()
    assert [r.value for r in board[:2]] == [0.0, 0.0]
    assert board[2].data == [] and board[3].data == []


def test_edge_schema_evolution(spark, edge, lake):
    first = edge.where("id <= 4")
    later = edge.where("id > 4").withColumn("channel", F.lit("web"))
    lake.create_table(first, "sales.raw_transactions")
    lake.append_evolving(later, "sales.raw_transactions")
    rows = {r.id: r.channel for r in lake.table("sales.raw_transactions").collect()}
    assert rows == {1: None, 2: None, 3: None, 4: None, 5: "web", 6: "web", 7: "web"}


def test_edge_daily_reload(spark, edge, lake):
    name = "sales.raw_by_day"
    loads.load_by_day(lake, edge.where("id <= 6"), name)

    def table():
        return sorted(r.id for r in lake.table(name).collect())

    assert table() == [1, 2, 3, 4, 5, 6]
    requests = spark.createDataFrame(
        [(1, date(2024, 3, 1), datetime(2024, 3, 5, 9, 0), "same rows again")],
        "request_id bigint, day date, requested_at timestamp_ntz, reason string",
    )
    same_rows = edge.where("date = '2024-03-01'").withColumn("request_id", F.lit(1).cast("bigint"))
    loads.apply_reloads(lake, name, requests, same_rows)
    assert table() == [1, 2, 3, 4, 5, 6]
    loads.apply_reloads(lake, name, requests, same_rows)
    assert table() == [1, 2, 3, 4, 5, 6]
    # A later request for the same day with no rows empties that day only.
    later = requests.union(
        spark.createDataFrame(
            [(2, date(2024, 3, 1), datetime(2024, 3, 6, 9, 0), None)],
            "request_id bigint, day date, requested_at timestamp_ntz, reason string",
        )
    )
    emptied = loads.apply_reloads(lake, name, later, same_rows)
    assert emptied == [date(2024, 3, 1)]
    assert table() == [2, 6]


def test_jobs_on_an_empty_source(spark, lake):
    empty = spark.createDataFrame([], RAW_SCHEMA)
    assert jobs.extract(lake, empty).first().records_extracted == 0
    assert lake.table("sales.raw_transactions").count() == 0
    record = jobs.transform_stats(lake)
    assert (record["records_input"], record["records_output"]) == (0, 0)
    assert record["metrics"] == {"total_revenue": 0.0, "total_orders": 0, "unique_regions": 0}


def test_sale_day_accepts_only_real_days(spark):
    # Made-up date texts: real days, impossible days, other layouts, padding and junk.
    texts = {
        "2024-02-29": date(2024, 2, 29),
        " 2024-03-15 ": date(2024, 3, 15),
        "\t2000-02-29\n": date(2000, 2, 29),
        "9999-12-31": date(9999, 12, 31),
        "2023-02-29": None,
        "1900-02-29": None,
        "2024-04-31": None,
        "2024-13-45": None,
        "2024-00-10": None,
        "0000-01-01": None,
        "2024/03/15": None,
        "15/03/2024": None,
        "2024-3-15": None,
        "+024-03-15": None,
        "2024-03-15T00:00": None,
        "n/a": None,
        "": None,
    }
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "date string")
    got = {r.date: r.day for r in df.select("date", sale_day("date").alias("day")).collect()}
    assert got == texts | {None: None}


def test_empty_dashboard_document(spark):
    empty = spark.createDataFrame([], RAW_SCHEMA)
    board = jobs.dashboard_from_summary(summary.summarize(empty), date(2024, 3, 2))
    charts_ = json.loads(charts.dashboard_document(board).first()["document"])["charts"]
    assert [c["type"] for c in charts_] == ["metric", "metric", "bar", "table"]
    assert [c["value"] for c in charts_[:2]] == [0.0, 0.0]
    assert charts_[2]["data"] == [] and charts_[3]["data"] == []


def test_dashboard_document_keeps_null_values_inside_data(spark, edge):
    board = jobs.dashboard_from_summary(summary.summarize(edge), date(2024, 3, 2))
    bar = json.loads(charts.dashboard_document(board).first()["document"])["charts"][2]
    assert bar["data"][2] == {"region": None, "revenue": 10.0, "orders": 4}
    assert bar["data"][-1] == {"region": "west", "revenue": None, "orders": None}
    assert "unit" not in bar and "value" not in bar
