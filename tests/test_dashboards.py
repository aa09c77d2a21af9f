"""A user's own charts, the dashboards of past runs, and the consolidated sales table, against plain Python."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from ledgerlake import queries as q
from ledgerlake.plans import charts, consolidation, history, jobs
from ledgerlake.sources.tables import CHANNEL_BATCHES, RAW_TRANSACTIONS, TRANSACTION_FEED, read_table
from tests.compare import duckdb_rows
from tests.test_feed import python_parse

RAW = "id bigint, date string, region string, category string, orders bigint, revenue double, loaded_at timestamp_ntz"


def _close(a, b) -> bool:
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k]) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(_close, a, b))
    if isinstance(a, float) or isinstance(b, float):
        return None not in (a, b) and abs(a - b) <= 1e-9 * max(abs(a), abs(b), 1)
    return a == b


# ----------------------------------------------------------------- user charts
def test_charts_hold_exactly_the_fields_given(spark):
    rows = spark.createDataFrame([("b", 2.5, None), ("a", None, date(2024, 1, 2))], "k string, v double, d date")
    total = spark.range(1).select(F.lit(None).cast("double").alias("v"))
    dashboard = charts.user_dashboard(
        [
            charts.UserChart("table", rows.orderBy("k"), columns=["k"]),
            charts.UserChart("metric", total, "Nothing", value="v", label="as ever"),
            charts.UserChart("line", rows.orderBy(F.desc("k")), "T", "S", x_key="k", series=[("v", "V", "#000000")]),
        ]
    )
    got = {r.position: json.loads(r.chart) for r in dashboard.collect()}
    assert got == {
        1: {
            "type": "table",
            "columns": ["k"],
            "data": [{"k": "a", "v": None, "d": "2024-01-02"}, {"k": "b", "v": 2.5, "d": None}],
        },
        2: {"type": "metric", "title": "Nothing", "value": None, "label": "as ever"},
        3: {
            "type": "line",
            "title": "T",
            "subtitle": "S",
            "xKey": "k",
            "series": [{"key": "v", "label": "V", "color": "#000000"}],
            "data": [{"k": "b", "v": 2.5, "d": None}, {"k": "a", "v": None, "d": "2024-01-02"}],
        },
    }


def test_charts_keep_the_order_of_many_rows(spark):
    rows = spark.range(0, 5000, 1, 16).orderBy(F.desc(F.col("id") % 97), "id")
    chart = json.loads(charts.user_dashboard([charts.UserChart("table", rows)]).first().chart)
    assert [r["id"] for r in chart["data"]] == sorted(range(5000), key=lambda i: (-(i % 97), i))


def test_impossible_charts_are_refused(spark):
    rows = spark.range(5)
    for bad in ({"type": "metric"}, {"type": "bar", "value": "id"}, {"type": "bar", "x_key": "day"}):
        with pytest.raises(ValueError):
            charts.UserChart(relation=rows, **bad)
    with pytest.raises(Exception, match="one row"):
        charts.user_dashboard([charts.UserChart("metric", rows, value="id")]).collect()
    with pytest.raises(Exception, match="at most"):
        charts.relation_records(rows, max_rows=4).collect()
    assert len(charts.relation_records(rows, max_rows=5).first().data) == 5
    assert charts.relation_records(rows.limit(0)).first().data == []


def test_a_lone_chart_is_its_own_document(spark, lake):
    chart = charts.UserChart("table", spark.range(2), "Ids")
    alone = jobs.publish_charts(lake, chart, "repo", "alone").first()
    assert json.loads(alone.chart) == {"type": "table", "title": "Ids", "data": [{"id": 0}, {"id": 1}]}
    assert json.loads(lake.read_document("repo", "alone").first().document) == json.loads(alone.chart)
    jobs.publish_charts(lake, [chart, chart], "repo", "both")
    stored = json.loads(lake.read_document("repo", "both").first().document)
    assert stored == {"charts": [json.loads(alone.chart)] * 2}


@pytest.mark.parametrize("folder", ["odd", "sf01"])
def test_channel_dashboard_matches_sql(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    by_channel = duckdb_rows(
        data_dir,
        "SELECT channel, SUM(revenue)::DOUBLE, SUM(orders)::BIGINT FROM channel_batches "
        "GROUP BY channel ORDER BY encode(channel) NULLS LAST",
    )[1]
    messages = duckdb_rows(data_dir, "SELECT strftime(received_at, '%Y-%m-%d') d, COUNT(*) FROM transaction_feed GROUP BY d ORDER BY d")[1]
    slices = [{"channel": c, "revenue": r, "orders": o} for c, r, o in by_channel]
    color = {"revenue": ("Revenue ($)", "#3b82f6"), "messages": ("Messages", "#10b981")}
    series = {k: [{"key": k, "label": label, "color": c}] for k, (label, c) in color.items()}
    want = [
        {"type": "metric", "title": "Channel Revenue", "unit": "USD", "value": sum(r or 0.0 for _, r, _ in by_channel)},
        {"type": "pie", "title": "Revenue by Channel", "xKey": "channel", "series": series["revenue"], "data": slices},
        {"type": "line", "title": "Feed Messages", "subtitle": "Per UTC day", "xKey": "day", "series": series["messages"],
         "data": [{"day": d, "messages": n} for d, n in messages]},
        {"type": "table", "title": "Channels", "data": slices},
    ]
    rows = sorted(q.custom_dashboard(spark, data_dir).collect())
    assert [r.position for r in rows] == [1, 2, 3, 4]
    assert _close([json.loads(r.chart) for r in rows], want)


# ---------------------------------------------------------- dashboards of runs
def _python_dashboard(rows, day):
    """The four charts as the run of ``day`` saw them."""
    seen = defaultdict(list)
    for region, orders, revenue, loaded in rows:
        if loaded.date() < day:
            seen[region].append((orders, revenue))

    def total(values):
        known = [v for v in values if v is not None]
        return sum(known) if known else None

    regions = [(r, total(v for _, v in x), total(o for o, _ in x)) for r, x in seen.items()]
    regions.sort(key=lambda r: (r[1] is None, -(r[1] or 0), r[0] is None, r[0] or ""))
    return regions


def test_every_run_day_has_the_dashboard_of_its_run(spark, odd):
    rows = duckdb_rows(odd, "SELECT region, orders, revenue, loaded_at FROM raw_transactions")[1]
    got = defaultdict(dict)
    for r in q.dashboard_history(spark, odd).collect():
        got[r.as_of][r.position] = r
    first, last = min(r[3] for r in rows).date(), max(r[3] for r in rows).date()
    days = [first + timedelta(days=n) for n in range(1, (last - first).days + 2)]
    assert sorted(got) == days
    for day in days[:: max(len(days) // 12, 1)] + [days[-1]]:
        want = _python_dashboard(rows, day)
        tile, orders, bar, table = (got[day][p] for p in (1, 2, 3, 4))
        data = [(d.region, d.revenue, d.orders) for d in bar.data]
        assert [d[0] for d in data] == [w[0] for w in want]
        assert all((a is None) == (b is None) and (a is None or abs(a - b) < 0.0051) for (_, a, _), (_, b, _) in zip(data, want))
        assert [d[2] for d in data] == [w[2] for w in want]
        assert table.data == bar.data
        assert abs(tile.value - sum(d[1] or 0 for d in data)) < 1e-6 * max(1, abs(tile.value))
        assert orders.value == sum(w[2] or 0 for w in want)
        assert (tile.label, orders.label, bar.subtitle) == (f"As of {day}", f"As of {day}", f"As of {day} UTC time")
        assert [tile.type, orders.type, bar.type, table.type] == ["metric", "metric", "bar", "table"]
        assert (tile.unit, orders.unit, bar.x_key, table.columns) == ("USD", None, "region", ["region", "revenue", "orders"])


def test_rerunning_a_day_replaces_its_own_dashboard(spark, lake):
    rows = [(n, "2024-01-01", "north", "toys", 1, 10.0, datetime(2024, 1, n, 12)) for n in (1, 3, 3, 5)]
    raw = spark.createDataFrame(rows, RAW)
    history.store_dashboards(lake, raw, *history.run_days(raw))

    def revenue():
        return {r.as_of.day: r.value for r in history.read_dashboards(lake).where("position = 1").collect()}

    assert revenue() == {2: 10.0, 3: 10.0, 4: 30.0, 5: 30.0, 6: 40.0}
    late = raw.union(spark.createDataFrame([(9, "2024-01-01", "south", "toys", 1, 0.5, datetime(2024, 1, 1, 1))], RAW))
    history.store_dashboards(lake, late, date(2024, 1, 4), date(2024, 1, 4))
    assert revenue() == {2: 10.0, 3: 10.0, 4: 30.5, 5: 30.0, 6: 40.0}


# --------------------------------------------------------- consolidated sources
def _day(text):
    try:
        text = (text or "").strip()
        return datetime.strptime(text, "%Y-%m-%d").date() if len(text) == 10 and text.isascii() else None
    except ValueError:
        return None


def _python_deliveries(data_dir):
    sale = "id, date, region, category, orders, revenue"
    for row in duckdb_rows(data_dir, f"SELECT {sale}, NULL, loaded_at FROM raw_transactions")[1]:
        yield RAW_TRANSACTIONS, *row
    for row in duckdb_rows(data_dir, f"SELECT {sale}, channel, batch_loaded_at FROM channel_batches")[1]:
        yield CHANNEL_BATCHES, *row
    for payload, received in duckdb_rows(data_dir, "SELECT payload, received_at FROM transaction_feed")[1]:
        yield TRANSACTION_FEED, *python_parse(payload)[1:], received


@pytest.mark.parametrize("folder", ["odd", "sf0001"])
def test_consolidated_rows_are_the_last_valid_deliveries(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    latest, n_rejected = defaultdict(set), 0
    for source, ident, text, region, category, orders, revenue, channel, arrived in _python_deliveries(data_dir):
        keys = all(k is not None and k.strip() for k in (region, category))
        if ident is None or orders is None or revenue is None or orders < 0 or revenue < 0 or not keys or _day(text) is None:
            n_rejected += 1
            continue
        row = (_day(text), region, category, orders, revenue, channel, source, arrived)
        newest = max((r[-1] for r in latest[ident]), default=arrived)
        if arrived >= newest:
            latest[ident] = {row} | (latest[ident] if arrived == newest else set())
    got = {r[0]: tuple(r)[1:] for r in q.consolidate_sources(spark, data_dir).collect()}
    assert got.keys() == latest.keys()
    assert [i for i, row in got.items() if row not in latest[i]] == []
    checked = consolidation.all_deliveries(*(read_table(spark, data_dir, t) for t in (RAW_TRANSACTIONS, TRANSACTION_FEED, CHANNEL_BATCHES)))
    assert checked.where("NOT is_valid").count() == n_rejected


def test_invalid_deliveries_are_quarantined_with_reasons(spark, lake):
    raw = spark.createDataFrame([(1, "2024-01-01", "north", "toys", 1, 10.0, datetime(2024, 1, 2))], RAW)
    batches = spark.createDataFrame(
        [(1, 7, "2024-01-01", "north", " ", None, 11.0, "web", datetime(2024, 6, 1))],
        "id bigint, batch_id bigint, date string, region string, category string, orders int, revenue double, "
        "channel string, batch_loaded_at timestamp_ntz",
    )
    # Made-up messages: a valid sale, a cut-off one and one without an id.
    payloads = ['{"id": "2", "date": "2024-02-01", "region": "n", "category": "c", "orders": 1, "revenue": 2, "channel": "app"}', '{"id": 1', '{"orders": -1}']
    feed = spark.createDataFrame(
        [(n, datetime(2024, 3, 1), "pos", p) for n, p in enumerate(payloads)],
        "feed_offset bigint, received_at timestamp_ntz, source string, payload string",
    )
    current = {r.id: r for r in consolidation.consolidate_sources(lake, raw, feed, batches).collect()}
    assert {i: (r.revenue, r.channel, r.source) for i, r in current.items()} == {
        1: (10.0, None, "raw_transactions"),
        2: (2.0, "app", "transaction_feed"),
    }
    rejected = lake.table(consolidation.QUARANTINE_TABLE).collect()
    assert sorted((r.source, r.feed_offset, r.payload, tuple(r.reasons)) for r in rejected if r.feed_offset is not None) == [
        ("transaction_feed", 1, payloads[1], ("malformed",)),
        ("transaction_feed", 2, payloads[2], ("missing_id", "missing_key", "missing_measure", "bad_date", "negative_measure")),
    ]
    assert [tuple(r.reasons) for r in rejected if r.feed_offset is None] == [("missing_key", "missing_measure")]
    again = {r.id: r for r in consolidation.consolidate_sources(lake, raw, feed, batches).collect()}
    assert again == current
