"""Streaming jobs stopped and restarted midway end with the same tables as one batch pass."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from ledgerlake import queries
from ledgerlake.operators.summary import SUMMARY_COLUMNS, summarize
from ledgerlake.sources import feed
from ledgerlake.sources.tables import RAW_TRANSACTIONS, TRANSACTION_FEED, read_table
from ledgerlake.streaming import jobs as streams


def _land(df, folder, order_by, parts=3):
    """Drop rows into a landing folder as a few files, in arrival order."""
    df.repartitionByRange(parts, order_by).sortWithinPartitions(order_by).write.mode("append").parquet(folder)


def _halves(df, column):
    """Rows up to the middle value of ``column`` and the rest (the test tables are small)."""
    values = sorted(r[0] for r in df.select(column).distinct().collect())
    cut = values[len(values) // 2]
    return df.where(F.col(column) <= F.lit(cut)), df.where(F.col(column) > F.lit(cut))


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _same_summary(got, want):
    """Summaries equal up to float noise; a ratio on a half cent may land on either neighbour."""
    def keyed(df):
        return {(r.region, r.product_category): r for r in df.collect()}

    g, w = keyed(got), keyed(want)
    assert set(g) == set(w)
    for key, row in w.items():
        other = g[key]
        assert other.total_orders == row.total_orders
        for column, tolerance in (("total_revenue", 1e-6), ("avg_order_value", 0.0100001)):
            a, b = other[column], row[column]
            assert (a is None and b is None) or abs(a - b) <= tolerance, (key, column, a, b)
    return True


def _run_in_two_parts(spark, lake, rows, order_by, start):
    """Land half the rows, run; land the rest, restart from the checkpoint, run; then run once more."""
    landing = f"{lake.root}/landing"
    first, second = _halves(rows, order_by)
    _land(first, landing, order_by)
    streams.run(start(landing))
    _land(second, landing, order_by)
    streams.run(start(landing))
    streams.run(start(landing))


def test_summary_stream_restarts_without_loss_or_double_counting(spark, lake, odd):
    raw = read_table(spark, odd, RAW_TRANSACTIONS)
    checkpoint = f"{lake.root}/checkpoints/summary"

    def start(landing):
        source = streams.file_stream(spark, landing, raw.schema, files_per_trigger=1)
        return streams.maintain_table(streams.summary_stream(source), lake, "sales.sales_summary", checkpoint)

    _run_in_two_parts(spark, lake, raw, "loaded_at", start)
    want = summarize(raw).select(*SUMMARY_COLUMNS)
    assert _same_summary(lake.table("sales.sales_summary"), want)


def test_headline_stream_matches_batch(spark, lake, odd):
    raw = read_table(spark, odd, RAW_TRANSACTIONS)
    checkpoint = f"{lake.root}/checkpoints/headline"

    def start(landing):
        source = streams.file_stream(spark, landing, raw.schema, files_per_trigger=1)
        return streams.maintain_table(
            streams.region_totals_stream(source), lake, "sales.headline", checkpoint,
            finish=streams.headline_from_regions,
        )

    _run_in_two_parts(spark, lake, raw, "loaded_at", start)
    got = lake.table("sales.headline").first()
    want = raw.agg(
        F.sum("revenue").alias("r"), F.sum("orders").alias("o"), F.count_distinct("region").alias("u")
    ).first()
    assert abs(got.total_revenue - want.r) <= 1e-6 * abs(want.r)
    assert (got.total_orders, got.unique_regions) == (want.o, want.u)


def test_late_rows_land_in_their_own_day_exactly_once(spark, lake, odd):
    raw = read_table(spark, odd, RAW_TRANSACTIONS)
    checkpoint = f"{lake.root}/checkpoints/by_day"
    path = f"{lake.root}/raw_by_day"

    def start(landing):
        source = streams.file_stream(spark, landing, raw.schema, files_per_trigger=1)
        return streams.append_to_files(streams.day_partitioned_rows(source), path, checkpoint, partition_by=("day",))

    _run_in_two_parts(spark, lake, raw, "loaded_at", start)
    stored = spark.read.parquet(path)
    columns = raw.columns + ["day"]
    assert _multiset(stored.select(*columns)) == _multiset(streams.day_partitioned_rows(raw).select(*columns))


def test_daily_revenue_stream_revises_days(spark, lake, odd):
    raw = read_table(spark, odd, RAW_TRANSACTIONS)
    checkpoint = f"{lake.root}/checkpoints/daily"

    def start(landing):
        source = streams.file_stream(spark, landing, raw.schema, files_per_trigger=1)
        return streams.maintain_table(streams.daily_revenue_stream(source), lake, "sales.daily", checkpoint)

    _run_in_two_parts(spark, lake, raw, "loaded_at", start)
    got = {r.sale_date: r for r in lake.table("sales.daily").collect()}
    want = {r.sale_date: r for r in streams.daily_revenue_stream(raw).collect()}
    assert set(got) == set(want)
    for day, row in want.items():
        assert got[day].orders == row.orders
        a, b = got[day].revenue, row.revenue
        assert (a is None and b is None) or abs(a - b) <= 1e-6 * max(1.0, abs(b))


def test_feed_stream_loads_each_message_once(spark, lake, odd):
    messages = read_table(spark, odd, TRANSACTION_FEED)
    checkpoint = f"{lake.root}/checkpoints/feed"
    path = f"{lake.root}/feed_messages"

    def start(landing):
        source = streams.file_stream(spark, landing, messages.schema, files_per_trigger=1)
        return streams.append_to_files(streams.parsed_feed_stream(source), path, checkpoint, partition_by=("outcome",))

    _run_in_two_parts(spark, lake, messages, "feed_offset", start)
    parsed = streams.parsed_feed_stream(messages).schema
    streams.register_feed_tables(lake, path, "sales.feed_transactions", "sales.feed_quarantine", parsed)
    loaded = lake.table("sales.feed_transactions")
    quarantined = lake.table("sales.feed_quarantine")
    assert _multiset(loaded) == _multiset(feed.accepted(feed.parse_feed(messages)))
    assert loaded.count() + quarantined.count() == messages.count()
    assert loaded.select("feed_offset").distinct().count() == loaded.count()


def test_table_stored_as_a_folder_streams_from_that_folder(spark, lake, odd):
    from ledgerlake import queries as q

    folder = f"{lake.root}/tables"
    raw = read_table(spark, odd, RAW_TRANSACTIONS)
    _land(raw, f"{folder}/raw_transactions.parquet", "loaded_at", parts=4)
    got = q.stream_summary(spark, folder)
    want = summarize(raw).select(*SUMMARY_COLUMNS)
    assert _same_summary(got, want)


def test_summary_stream_recovers_from_a_failed_batch(spark, lake, odd):
    import pytest

    raw = read_table(spark, odd, RAW_TRANSACTIONS)
    checkpoint = f"{lake.root}/checkpoints/failing"
    landing = f"{lake.root}/landing"
    _land(raw, landing, "loaded_at", parts=4)
    calls = []

    def fail_first(batch):
        calls.append(1)
        if len(calls) == 1:
            raise RuntimeError("the writer was lost")
        return batch

    def start(finish):
        source = streams.file_stream(spark, landing, raw.schema, files_per_trigger=1)
        return streams.maintain_table(streams.summary_stream(source), lake, "sales.sales_summary", checkpoint,
                                      finish=finish)

    with pytest.raises(Exception):
        streams.run(start(fail_first))
    assert not lake.exists("sales.sales_summary")
    streams.run(start(None))
    want = summarize(raw).select(*SUMMARY_COLUMNS)
    assert _same_summary(lake.table("sales.sales_summary"), want)


def test_summary_refreshes_on_a_timer_until_stopped(spark, lake, odd):
    import time

    raw = read_table(spark, odd, RAW_TRANSACTIONS)
    landing = f"{lake.root}/landing"
    first, second = _halves(raw, "loaded_at")
    _land(first, landing, "loaded_at")
    query = streams.keep_summary_current(
        spark, landing, raw.schema, lake, "sales.live_summary", f"{lake.root}/checkpoints/live", every="1 second"
    )
    try:
        query.processAllAvailable()
        assert _same_summary(lake.table("sales.live_summary"), summarize(first).select(*SUMMARY_COLUMNS))
        _land(second, landing, "loaded_at")
        deadline = time.time() + 120
        want = summarize(raw).select(*SUMMARY_COLUMNS)
        rows = want.count()
        while lake.table("sales.live_summary").agg({"total_orders": "sum"}).first()[0] != want.agg(
            {"total_orders": "sum"}
        ).first()[0] or lake.table("sales.live_summary").count() != rows:
            assert time.time() < deadline, "the summary did not catch up with the new files"
            query.processAllAvailable()
        assert _same_summary(lake.table("sales.live_summary"), want)
    finally:
        query.stop()


def test_a_file_that_lands_late_with_an_old_time_counts_once(spark, lake, odd, tmp_path):
    raw = read_table(spark, odd, RAW_TRANSACTIONS)
    checkpoint = f"{lake.root}/checkpoints/late"
    landing = tmp_path / "landing"
    first, second = _halves(raw, "loaded_at")

    def run():
        source = streams.file_stream(spark, str(landing), raw.schema)
        streams.run(streams.maintain_table(streams.summary_stream(source), lake, "sales.late", checkpoint))

    _land(first, str(landing), "loaded_at", parts=1)
    run()
    second.coalesce(1).write.parquet(str(tmp_path / "late"))
    (late,) = (tmp_path / "late").glob("*.parquet")
    month_ago = time.time() - 30 * 86400
    os.utime(late, (month_ago, month_ago))
    late.rename(landing / "late-rows")  # a name without suffix counts in batch reads too
    run()
    run()
    assert _same_summary(lake.table("sales.late"), summarize(raw).select(*SUMMARY_COLUMNS))


def test_streams_over_empty_input_give_empty_tables(spark, tmp_path, odd):
    for table in (RAW_TRANSACTIONS, TRANSACTION_FEED):
        read_table(spark, odd, table).limit(0).write.parquet(str(tmp_path / f"{table}.parquet"))
    assert queries.stream_day_partition_load(spark, str(tmp_path)).count() == 0
    assert queries.feed_stream_ingest(spark, str(tmp_path)).count() == 0
