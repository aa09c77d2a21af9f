"""Changing stored tables: versions, wider columns, many days at once, and results that follow the changes."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from ledgerlake import queries as q
from ledgerlake.operators.profile import table_profile
from ledgerlake.plans import loads, reloads
from ledgerlake.sources.lakehouse import Lakehouse
from ledgerlake.sources.partitioned import PartitionedTable
from ledgerlake.sources.tables import RAW_TRANSACTIONS, RELOAD_REQUESTS, RESTATED_ROWS, read_table
from tests.compare import assert_same_rows, duckdb_rows

RAW = "id bigint, date string, region string, category string, orders bigint, revenue double"
REQUESTS = "request_id bigint, day date, requested_at timestamp_ntz, reason string"


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _fails(df, column):
    """The same rows, but writing them raises."""
    return df.withColumn(column, F.when(F.col(column).isNull() | F.col(column).isNotNull(), F.raise_error(F.lit("made to fail"))).cast(df.schema[column].dataType))


# -------------------------------------------------------------------- versions
def test_expiry_keeps_the_newest_and_the_one_in_use(spark, lake):
    made = []
    for n in range(5):
        lake.replace(spark.range(n), "sales.t")
        made.append(lake.version_in_use("sales.t"))
    lake.replace(spark.range(9), "sales.other")
    lake.replace(spark.range(8), "sales.other")
    assert lake.versions("sales.t") == made
    lake.restore_version("sales.t", made[1])
    assert lake.expire_versions("sales.t", keep=2) == [made[0], made[2]]
    assert lake.versions("sales.t") == [made[1], made[3], made[4]]
    assert lake.table("sales.t").count() == 1
    assert lake.expire_versions("sales.t", keep=2) == []
    assert len(lake.versions("sales.other")) == 2
    assert lake.expire_versions("sales.t", keep=0) == [made[3], made[4]]
    assert lake.table("sales.t").count() == 1
    with pytest.raises(ValueError):
        lake.expire_versions("sales.t", keep=-1)


def test_expiry_spares_what_others_wrote(spark, lake):
    for n in range(3):
        lake.replace(spark.range(n), "sales.t")
    other = Lakehouse(spark, lake.root, lake.environment, lake.tag)
    other.replace(spark.range(7), "sales.t")
    assert other.expire_versions("sales.t", keep=1) == []
    assert len(lake.versions("sales.t")) == 4


def test_a_failed_replace_makes_no_version(spark, lake):
    lake.replace(spark.range(3), "sales.t")
    with pytest.raises(Exception, match="made to fail"):
        lake.replace(_fails(spark.range(3), "id"), "sales.t")
    assert len(lake.versions("sales.t")) == 1
    assert lake.table("sales.t").count() == 3


# -------------------------------------------------------------------- widening
@pytest.mark.parametrize("store", ["replace", "create_table", "partitioned"])
def test_widening_keeps_values_name_and_layout(spark, lake, store):
    rows = spark.createDataFrame([(1, 2**31 - 1, 0.5), (1, None, None), (2, -(2**31), 1.5)], "k int, orders int, x float")
    if store == "replace":
        lake.replace(rows, "sales.t")
    else:
        lake.create_table(rows, "sales.t", ["k"] if store == "partitioned" else [])
    lake.widen("sales.t", {"orders": "bigint", "x": "double"})
    stored = lake.table("sales.t")
    assert dict(stored.dtypes) == {"k": "int", "orders": "bigint", "x": "double"}
    assert _sorted(stored.select("k", "orders", "x")) == _sorted(rows)
    if store != "replace":
        lake.append_evolving(spark.createDataFrame([(3, 2**40)], "k int, orders bigint"), "sales.t")
        assert lake.table("sales.t").where("k = 3").first().orders == 2**40
        partitions = [c.name for c in spark.catalog.listColumns(lake.qualified("sales.t")) if c.isPartition]
        assert partitions == (["k"] if store == "partitioned" else [])


@pytest.mark.parametrize(
    "stored,wider,fits",
    [
        ("int", "bigint", True), ("bigint", "int", False), ("bigint", "double", False), ("int", "double", True),
        ("int", "string", False), ("int", "decimal(10,0)", True), ("int", "decimal(10,2)", False),
        ("decimal(8,2)", "decimal(12,4)", True), ("decimal(8,2)", "decimal(9,4)", False),
        ("date", "timestamp_ntz", True), ("double", "float", False), ("string", "string", True),
    ],
)
def test_only_types_that_hold_every_value_are_wider(spark, lake, stored, wider, fits):
    lake.replace(spark.range(1).select(F.lit(None).cast(stored).alias("v")), "sales.t")
    if fits:
        lake.widen("sales.t", {"v": wider})
        assert lake.table("sales.t").dtypes == [("v", wider)]
    else:
        with pytest.raises(ValueError):
            lake.widen("sales.t", {"v": wider})
        assert lake.table("sales.t").dtypes == [("v", stored)]


def test_a_failed_widening_keeps_the_table(spark, lake, monkeypatch):
    rows = spark.createDataFrame([(1, 5)], "id int, orders int")
    lake.create_table(rows, "sales.t")
    read = lake.table
    monkeypatch.setattr(lake, "table", lambda name: _fails(read(name), "id"))
    with pytest.raises(Exception, match="made to fail"):
        lake.widen("sales.t", {"orders": "bigint"})
    monkeypatch.undo()
    assert lake.table("sales.t").dtypes == rows.dtypes
    assert _sorted(lake.table("sales.t")) == [(1, 5)]
    with pytest.raises(ValueError):
        lake.widen("sales.t", {"revenue": "double"})


# ------------------------------------------------------- changes of many days
def _days(spark, lake):
    rows = spark.createDataFrame(
        [(1, date(2024, 1, 1)), (2, date(2024, 1, 1)), (3, date(2024, 1, 2)), (4, None), (5, date(2024, 2, 1))],
        "id bigint, day date",
    )
    table = PartitionedTable(lake, "sales.days", "day")
    assert table.load(rows) == 5
    return table


def test_a_change_replaces_and_empties_days_together(spark, lake):
    table = _days(spark, lake)
    before = table.folders()
    new = spark.createDataFrame([(9, date(2024, 1, 2)), (8, date(2024, 3, 1))], "id bigint, day date")
    assert table.change(new, clear=["2024-01-01", "2024-01-02", None]) == {"2024-01-02", "2024-03-01"}
    assert sorted(r.id for r in table.table().collect()) == [5, 8, 9]
    after = PartitionedTable(lake, "sales.days", "day").folders()
    assert after["2024-02-01"] == before["2024-02-01"]  # not copied
    assert sorted(r.id for r in table.rows_of(["2024-01-02", "2024-02-01"]).collect()) == [5, 9]


def test_unreadable_days_are_a_partition(spark, lake):
    table = _days(spark, lake)
    assert [r.id for r in table.rows_of([None]).collect()] == [4]
    table.change(spark.createDataFrame([(6, None)], "id bigint, day date"))
    assert sorted(r.id for r in table.table().collect()) == [1, 2, 3, 5, 6]


def test_readers_of_a_table_see_no_half_change(spark, lake):
    table = _days(spark, lake)
    reader = table.table()
    with pytest.raises(Exception, match="made to fail"):
        table.change(_fails(table.table(), "id"), clear=["2024-02-01"])
    assert sorted(r.id for r in table.table().collect()) == [1, 2, 3, 4, 5]
    table.change(reader.limit(0), clear=["2024-01-01", "2024-01-02"])
    assert sorted(r.id for r in reader.collect()) == [1, 2, 3, 4, 5]  # planned before the change
    assert sorted(r.id for r in table.table().collect()) == [4, 5]


def test_partition_values_with_odd_characters(spark, lake):
    table = PartitionedTable(lake, "sales.regions", "region")
    names = ["amer east", "a/b=c", "it's", "100%", "café", "back\\slash", None]
    table.load(spark.createDataFrame(list(enumerate(names)), "id int, region string"))
    assert {r.id: r.region for r in table.table().collect()} == dict(enumerate(names))
    table.change(spark.createDataFrame([(9, "it's")], "id int, region string"), clear=["100%"])
    assert sorted(r.id for r in table.table().collect()) == [0, 1, 4, 5, 6, 9]


def test_an_empty_table_can_be_filled_later(spark, lake):
    table = PartitionedTable(lake, "sales.days", "day")
    assert table.load(spark.createDataFrame([], "id bigint, day date")) == 0
    assert table.table().count() == 0
    table.change(spark.createDataFrame([(1, date(2024, 1, 1))], "id bigint, day date"))
    assert table.table().count() == 1


def test_running_the_latest_batch_again_changes_nothing(spark, lake, odd):
    raw, requests, restated = (read_table(spark, odd, t) for t in (RAW_TRANSACTIONS, RELOAD_REQUESTS, RESTATED_ROWS))
    report = _sorted(reloads.reload_batches(lake, raw, requests, restated))
    table = _sorted(lake.table(reloads.DAY_TABLE))
    latest = max(r[0] for r in report)
    reloads.apply_batch(lake, requests, restated, latest)
    assert _sorted(lake.table(reloads.DAY_TABLE)) == table
    assert _sorted(reloads.batch_report(lake)) == report


def test_a_batch_empties_days_and_later_batches_win(spark, lake):
    raw = spark.createDataFrame(
        [(1, "2024-01-01", "n", "t", 1, 10.0), (2, "2024-01-02", "n", "t", 1, 20.0), (3, "?", "n", "t", 1, None)], RAW
    )
    requests = spark.createDataFrame(
        [
            (1, date(2024, 1, 1), datetime(2024, 2, 1), None),
            (2, date(2024, 1, 2), datetime(2024, 2, 9), None),
            (3, date(2024, 1, 2), datetime(2024, 2, 9), None),
            (4, date(2024, 1, 1), datetime(2024, 4, 1), None),
        ],
        REQUESTS,
    )
    restated = spark.createDataFrame(
        [(2, 7, "x", "n", "t", 1, 1.0), (4, 8, "2024-09-09", "n", "t", 1, 5.0), (4, 8, "2024-09-09", "n", "t", 1, 5.0)],
        f"request_id bigint, {RAW}",
    )
    report = reloads.reload_batches(lake, raw, requests, restated)
    assert _sorted(report) == [
        (date(2024, 2, 1), 2, 2, 0, 1, None),
        (date(2024, 4, 1), 1, 0, 2, 3, 10.0),
    ]


# ------------------------------------------------------------- stored results
def test_refresh_reads_only_changed_days(spark, lake, odd):
    raw, requests, restated = (read_table(spark, odd, t) for t in (RAW_TRANSACTIONS, RELOAD_REQUESTS, RESTATED_ROWS))
    loads.load_by_day(lake, raw, reloads.DAY_TABLE)
    reloads.store_summary(lake)
    loads.apply_reloads(lake, reloads.DAY_TABLE, requests, restated)
    days = loads.requested_days(requests)
    rows = PartitionedTable(lake, reloads.DAY_TABLE, "day")
    plan = rows.rows_of(days)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan
    reloads.store_summary(lake, days=days)
    refreshed = _sorted(lake.table(reloads.SUMMARY_TABLE).select("region", "product_category", "total_orders"))
    reloads.store_summary(lake)
    assert _sorted(lake.table(reloads.SUMMARY_TABLE).select("region", "product_category", "total_orders")) == refreshed


_EXACT_IDS_SQL = f"SELECT DISTINCT id, {q.SALE_DAY_SQL} AS day FROM raw_transactions WHERE {q.SALE_DAY_SQL} IS NOT NULL"


@pytest.mark.parametrize("folder", ["odd", "sf01"])
def test_distinct_ids_are_within_five_percent(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    rows = duckdb_rows(data_dir, _EXACT_IDS_SQL)[1]

    def exact(first, last):
        return len({i for i, day in rows if first <= day <= last})

    ranges = [
        (date(2024, 1, 1), date(2024, 12, 31)), (date(2024, 2, 10), date(2024, 5, 3)), (date(2024, 3, 5), date(2024, 3, 5)),
        (date(2024, 3, 1), date(2024, 3, 31)), (date(2024, 3, 31), date(2024, 3, 1)), (date(1990, 1, 1), date(1999, 1, 1)),
        (date(1, 1, 1), date(9999, 12, 31)), (date(2024, 3, 5), date(2024, 3, 5)),
    ]
    got = {(r.first_day, r.last_day): r.distinct_ids for r in q.distinct_ids_by_range(spark, data_dir, ranges).collect()}
    assert set(got) == set(ranges)
    for bounds, estimate in got.items():
        assert abs(estimate - exact(*bounds)) <= 0.05 * exact(*bounds), (bounds, estimate)
    months = {d.replace(day=1) for _, d in rows}
    every = q.distinct_ids_by_range(spark, data_dir).collect()
    assert len(every) == len(months) * (len(months) + 1) // 2
    for r in every:
        assert abs(r.distinct_ids - exact(r.first_day, r.last_day)) <= 0.05 * exact(r.first_day, r.last_day), r


# ------------------------------------------------------------------ small files
def test_merging_small_files_keeps_rows(spark, lake):
    rows = [(n, "n", "t", n, n / 2, None if n % 5 == 4 else date(2024, 1, 1 + n % 5)) for n in range(60)]
    schema = "id bigint, region string, category string, orders bigint, revenue double, day date"
    given = spark.createDataFrame(rows, schema).coalesce(1)
    lake.ensure_table(given.schema, "sales.days", partition_by=["day"])
    for part in range(4):
        lake.append_evolving(given.where(F.col("id") % 4 == part), "sales.days")

    def files():
        return {r.day: r["count"] for r in lake.files_by_partition("sales.days", "day").groupBy("day").count().collect()}

    before = lake.table("sales.days")
    types, stored = before.dtypes, _sorted(before)
    assert min(files().values()) > 1
    for per_file in (1, 5, 7, 12):
        assert lake.compact("sales.days", "day", per_file)
        assert set(files().values()) == {-(-12 // per_file)} and len(files()) == 5
        assert not lake.compact("sales.days", "day", per_file)
        assert lake.table("sales.days").dtypes == types and _sorted(lake.table("sales.days")) == stored


def test_merging_files_does_not_sort_their_rows(spark, lake, monkeypatch):
    """A task that sorted its rows would hold a whole file of them."""
    lake.ensure_table(spark.range(1).selectExpr("id", "id AS day").schema, "sales.days", partition_by=["day"])
    for _ in range(2):
        lake.append_evolving(spark.range(6).selectExpr("id", "id % 2 AS day"), "sales.days")
    seen, create, setting = [], lake.create_table, "spark.sql.maxConcurrentOutputFileWriters"
    monkeypatch.setattr(lake, "create_table", lambda *given: (seen.append(spark.conf.get(setting)), create(*given))[1])
    before = spark.conf.get(setting)
    assert lake.compact("sales.days", "day")
    assert seen == ["1"] and spark.conf.get(setting) == before
    assert sorted(r.id for r in lake.table("sales.days").collect()) == sorted([*range(6)] * 2)


def test_monthly_appends_are_merged_by_day(spark, odd):
    assert_same_rows(q.compact_table(spark, odd), odd, q.COMPACTED_DAYS_SQL)


# --------------------------------------------------------------------- profiles
def test_values_are_counted_one_column_at_a_time(spark):
    """No task holds the distinct values of all columns, and long texts count as they differ."""
    long = "x" * 40
    rows = [(0.0, long), (-0.0, long + "y"), (float("nan"), long), (float("nan"), None)]
    found = table_profile(spark.createDataFrame(rows, "number double, words string"), "t")
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [value") == 2
    assert {r.column_name: (r.distinct_values, r.top_rows) for r in found.collect()} == {"number": (2, 2), "words": (2, 2)}
