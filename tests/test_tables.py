"""Sinks: replacing, appending, reloading days and rewriting tables, including failures and reruns."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import jobs, loads
from ledgerlake.sources.lakehouse import Lakehouse
from ledgerlake.sources.tables import RAW_TRANSACTIONS, read_table

SCHEMA = "id bigint, date string, region string, category string, orders bigint, revenue double, loaded_at timestamp_ntz"


def _rows(spark):
    return spark.createDataFrame(
        [
            (1, "2024-03-01", "north", "toys", 1, 10.0, datetime(2024, 3, 2, 1, 0)),
            (1, "2024-03-01", "north", "toys", 1, 10.0, datetime(2024, 3, 2, 1, 0)),
            (2, "2024-03-02", "south", "books", 2, 20.0, datetime(2024, 3, 3, 1, 0)),
            (3, " 2024-03-02 ", None, "books", None, -3.0, datetime(2024, 3, 3, 23, 59, 59, 999999)),
            (4, "n/a", "west", "toys", 0, 4.0, datetime(2024, 3, 4, 0, 0)),
        ],
        SCHEMA,
    )


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_replace_creates_then_replaces_without_duplicates(spark, lake):
    rows = _rows(spark)
    assert lake.replace(rows, "sales.raw_transactions") == 5
    assert lake.replace(rows, "sales.raw_transactions") == 5
    stored = lake.table("sales.raw_transactions")
    assert stored.schema == rows.schema
    assert _sorted(stored) == _sorted(rows)


def test_replace_can_change_schema(spark, lake):
    lake.replace(_rows(spark), "sales.t")
    lake.replace(spark.range(3).withColumnRenamed("id", "n"), "sales.t")
    assert lake.table("sales.t").columns == ["n"]
    assert lake.table("sales.t").count() == 3


def test_failed_replace_keeps_previous_table(spark, lake):
    rows = _rows(spark)
    lake.replace(rows, "sales.raw_transactions")
    failing = rows.withColumn("orders", F.assert_true(F.col("id") < 3).cast("bigint"))
    with pytest.raises(Exception):
        lake.replace(failing, "sales.raw_transactions")
    assert _sorted(lake.table("sales.raw_transactions")) == _sorted(rows)


def test_extract_takes_table_name_from_first_argument(spark, lake):
    record = jobs.extract(lake, _rows(spark), "daily_raw", "ignored dataset").first()
    assert (record.records_extracted, record.table) == (5, "sales.daily_raw")
    assert lake.table("sales.daily_raw").count() == 5


def test_environments_are_isolated(spark, lake):
    production = Lakehouse(spark, lake.root, environment="production", tag=lake.tag)
    lake.create_namespace("analytics")
    lake.replace(_rows(spark), "sales.raw_transactions")
    assert lake.tables("sales") == ["raw_transactions"]
    assert production.tables("sales") == []
    production.replace(_rows(spark).limit(2), "sales.raw_transactions")
    assert lake.table("sales.raw_transactions").count() == 5
    assert production.table("sales.raw_transactions").count() == 2
    assert lake.location("sales.raw_transactions") != production.location("sales.raw_transactions")


def test_rewrite_renames_and_drops_under_the_same_name(spark, lake):
    lake.replace(_rows(spark), "sales.raw_transactions")
    lake.rewrite("sales.raw_transactions", rename={"category": "product_category"}, drop=("loaded_at",))
    table = lake.table("sales.raw_transactions")
    assert table.columns == ["id", "date", "region", "product_category", "orders", "revenue"]
    assert table.count() == 5


def test_failed_rewrite_keeps_previous_table(spark, lake):
    lake.replace(_rows(spark), "sales.raw_transactions")
    with pytest.raises(ValueError):
        lake.rewrite("sales.raw_transactions", rename={"no_such_column": "x"})
    assert "category" in lake.table("sales.raw_transactions").columns


def test_append_widens_and_adds_columns(spark, lake):
    lake.create_table(_rows(spark), "sales.raw_transactions")
    batch = spark.createDataFrame(
        [(9, "2024-03-05", "north", "toys", 7, 1.0, "web", 100)],
        "id bigint, date string, region string, category string, orders int, revenue double, "
        "channel string, batch_id bigint",
    )
    assert lake.append_evolving(batch, "sales.raw_transactions") == 1
    table = lake.table("sales.raw_transactions")
    assert dict(table.dtypes)["orders"] == "bigint"
    rows = {r.id: (r.orders, r.channel, r.batch_id, r.loaded_at) for r in table.collect()}
    assert rows[9] == (7, "web", 100, None)
    assert rows[2][1:3] == (None, None)
    assert table.count() == 6


def test_append_refuses_a_type_it_cannot_hold(spark, lake):
    lake.create_table(spark.createDataFrame([(1, 2)], "id bigint, orders int"), "sales.small")
    with pytest.raises(ValueError):
        lake.append_evolving(spark.createDataFrame([(1, 2)], "id bigint, orders bigint"), "sales.small")
    assert lake.table("sales.small").count() == 1


def test_incremental_extract_reruns_replace_their_day(spark, lake):
    rows = _rows(spark)
    for day in (date(2024, 3, 3), date(2024, 3, 4), date(2024, 3, 3)):
        jobs.run_incremental_extract(lake, rows, day, "sales.arrivals")
    table = lake.table("sales.arrivals")
    got = sorted((r.id, r.load_day) for r in table.collect())
    assert got == [(1, date(2024, 3, 2)), (1, date(2024, 3, 2)), (2, date(2024, 3, 3)), (3, date(2024, 3, 3))]
    # A run whose window is now empty empties its own day and nothing else.
    jobs.run_incremental_extract(lake, rows.where("id <> 2 AND id <> 3"), date(2024, 3, 4), "sales.arrivals")
    got = sorted((r.id, r.load_day) for r in lake.table("sales.arrivals").collect())
    assert got == [(1, date(2024, 3, 2)), (1, date(2024, 3, 2))]


def test_document_rerun_overwrites(spark, lake):
    first = spark.createDataFrame([('{"charts": [1]}',)], "document string")
    second = spark.createDataFrame([('{"charts": [2]}',)], "document string")
    lake.store_document(first, "repo", "viz")
    lake.store_document(second, "repo", "viz")
    stored = [json.loads(r.document) for r in lake.read_document("repo", "viz").collect()]
    assert stored == [{"charts": [2]}]


def test_reload_requests_on_real_rows_are_idempotent(spark, lake, odd):
    raw = read_table(spark, odd, RAW_TRANSACTIONS)
    requests = read_table(spark, odd, "reload_requests")
    restated = read_table(spark, odd, "restated_rows")
    once = loads.incremental_daily_load(lake, raw, requests, restated, name="sales.by_day")
    first = _sorted(once)
    loads.apply_reloads(lake, "sales.by_day", requests, restated)
    assert _sorted(lake.table("sales.by_day").select(*loads.DAY_TABLE_COLUMNS)) == first


def test_names_that_join_alike_stay_apart(spark, lake):
    one = Lakehouse(spark, lake.root, environment="prod", tag=lake.tag)
    other = Lakehouse(spark, lake.root, environment="prod_eu", tag=lake.tag)
    one.replace(spark.range(1), "eu_sales.rows")
    other.replace(spark.range(2), "sales.rows")
    assert (one.table("eu_sales.rows").count(), other.table("sales.rows").count()) == (1, 2)
    with pytest.raises(ValueError):
        one.replace(spark.range(1), "sales.my rows")
    for repo in ("sales-reporting", "Sales reporting"):
        one.store_document(spark.createDataFrame([(repo,)], "document string"), repo, "main")
    assert one.read_document("sales-reporting", "main").first().document == "sales-reporting"


def test_a_failed_rerun_keeps_the_stored_document(spark, lake):
    lake.store_document(spark.createDataFrame([("good",)], "document string"), "repo", "main")
    with pytest.raises(Exception, match="made to fail"):
        lake.store_document(spark.range(1).selectExpr("CAST(raise_error('made to fail') AS string) AS document"), "repo", "main")
    assert [r.document for r in lake.read_document("repo", "main").collect()] == ["good"]
