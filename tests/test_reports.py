"""Reports without a SQL statement of their own, checked against brute-force Python over the same rows."""

from __future__ import annotations

import json
import math
from collections import defaultdict

import pytest

from ledgerlake import queries as q
from ledgerlake.operators.ordering import ResultTooLarge
from ledgerlake.operators.summary import approx_distinct_count
from ledgerlake.sources.tables import RAW_TRANSACTIONS, read_table


def _raw_rows(spark, data_dir):
    return read_table(spark, data_dir, RAW_TRANSACTIONS).collect()


def _sum(values):
    values = [v for v in values if v is not None]
    return sum(values) if values else None


def _close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= rel * max(abs(a), abs(b), 1.0)


def _desc_nulls_last(value, key):
    return (value is None, -(value or 0.0), key is None, key or "")


@pytest.mark.parametrize("folder", ["odd", "sf01"])
def test_latest_version_per_id(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    newest = {}
    for r in _raw_rows(spark, data_dir):
        t = tuple(r)
        if r.id not in newest or r.loaded_at > newest[r.id][0]:
            newest[r.id] = (r.loaded_at, {t})
        elif r.loaded_at == newest[r.id][0]:
            newest[r.id][1].add(t)
    got = q.latest_version_per_id(spark, data_dir).collect()
    assert len(got) == len(newest)
    assert all(tuple(r) in newest[r.id][1] for r in got)


@pytest.mark.parametrize("folder", ["odd", "sf01"])
def test_approximate_distinct_counts_within_five_percent(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    rows = _raw_rows(spark, data_dir)
    regions = {r.region for r in rows if r.region is not None}
    estimate = q.approx_distinct_regions(spark, data_dir).first().unique_regions
    assert abs(estimate - len(regions)) <= 0.05 * len(regions)
    ids = defaultdict(set)
    for r in rows:
        ids[r.region].add(r.id)
    got = {r.region: r.distinct_ids for r in q.approx_distinct_ids_by_region(spark, data_dir).collect()}
    assert set(got) == set(ids)
    assert all(abs(got[k] - len(v)) <= 0.05 * len(v) for k, v in ids.items())


def test_current_reload_per_day(spark, odd):
    requests = read_table(spark, odd, "reload_requests").collect()
    restated = defaultdict(int)
    for r in read_table(spark, odd, "restated_rows").collect():
        restated[r.request_id] += 1
    by_day = defaultdict(list)
    for r in requests:
        by_day[r.day].append(r)
    want = {}
    for day, rs in by_day.items():
        current = max(rs, key=lambda r: (r.requested_at, r.request_id))
        want[day] = (current.request_id, restated[current.request_id], len(rs) - 1)
    got = {r.day: (r.request_id, r.restated_rows, r.superseded_requests) for r in
           q.current_reload_per_day(spark, odd).collect()}
    assert got == want


def test_result_fetch_refuses_more_rows_than_the_cap(spark, odd):
    regions = q.order_by_measure(spark, odd).count()
    assert q.result_fetch(spark, odd, cap=regions).count() == regions
    with pytest.raises(ResultTooLarge, match=f"cap={regions - 1}"):
        q.result_fetch(spark, odd, cap=regions - 1)


def test_pie_chart_slices(spark, odd):
    revenue = defaultdict(list)
    for r in _raw_rows(spark, odd):
        revenue[r.category].append(r.revenue)
    want = sorted(((k, _sum(v)) for k, v in revenue.items()), key=lambda kv: _desc_nulls_last(kv[1], kv[0]))
    chart = q.pie_dataset(spark, odd).first()
    assert (chart.type, chart.x_key) == ("pie", "product_category")
    got = [(d.product_category, d.revenue) for d in chart.data]
    assert [k for k, _ in got] == [k for k, _ in want]
    assert all(_close(a, b) for (_, a), (_, b) in zip(got, want))


def test_monthly_charts_in_month_order(spark, odd):
    from datetime import date

    months = defaultdict(list)
    for r in _raw_rows(spark, odd):
        text = (r.date or "").strip()
        try:
            if len(text) != 10 or text[4] != "-" or text[7] != "-" or not (text[:4] + text[5:7] + text[8:]).isdigit():
                raise ValueError
            day = date(int(text[:4]), int(text[5:7]), int(text[8:]))
        except ValueError:
            continue
        months[day.strftime("%Y-%m")].append(r.revenue)
    want = sorted((m, _sum(v)) for m, v in months.items())
    for chart, chart_type in ((q.line_dataset(spark, odd).first(), "line"),
                              (q.monthly_revenue_chart(spark, odd).first(), "bar")):
        assert (chart.type, chart.x_key) == (chart_type, "month")
        assert [tuple(s) for s in chart.series] == [("revenue", "Revenue ($)", "#3b82f6")]
        got = [(d.month, d.revenue) for d in chart.data]
        assert [m for m, _ in got] == [m for m, _ in want]
        assert all(_close(a, b) for (_, a), (_, b) in zip(got, want))
    assert q.monthly_revenue_chart(spark, odd).first().title == "Monthly Revenue"


def test_region_rows_rounded_for_display(spark, odd):
    sums = defaultdict(lambda: ([], []))
    for r in _raw_rows(spark, odd):
        sums[r.region][0].append(r.revenue)
        sums[r.region][1].append(r.orders)
    regions = [(k, _sum(rev), _sum(o)) for k, (rev, o) in sums.items()]
    regions.sort(key=lambda t: _desc_nulls_last(t[1], t[0]))
    data = q.record_array(spark, odd).first().data
    assert [d.region for d in data] == [k for k, _, _ in regions]
    assert [d.orders for d in data] == [o for _, _, o in regions]
    for d, (_, revenue, _) in zip(data, regions):
        assert d.revenue is None if revenue is None else math.isclose(d.revenue, round(revenue, 2), abs_tol=0.0100001)
    totals = q.totals_of_rounded(spark, odd).first()
    assert _close(totals.total_revenue, sum(d.revenue for d in data if d.revenue is not None))
    assert totals.total_orders == sum(d.orders for d in data if d.orders is not None)
    tile = q.metric_tile(spark, odd).first()
    assert (tile.type, tile.title, tile.unit, tile.label) == ("metric", "Total Revenue", "USD", "As of 2024-03-16")
    # Separate jobs may add the same doubles in another order; a cent either way per region is allowed.
    assert math.isclose(tile.value, totals.total_revenue, abs_tol=0.0100001 * len(data))


def test_record_json_round_trip(spark, odd):
    rows = _raw_rows(spark, odd)
    record = json.loads(q.record_json_query(spark, odd).first().record)
    assert record["status"] == "success" and record["execution_id"] == "local-run"
    assert record["records_input"] == len(rows)
    assert record["records_output"] == len({(r.region, r.category) for r in rows})
    metrics = record["metrics"]
    assert _close(metrics["total_revenue"], _sum(r.revenue for r in rows) or 0.0)
    assert metrics["total_orders"] == (_sum(r.orders for r in rows) or 0)
    assert metrics["unique_regions"] == len({r.region for r in rows if r.region is not None})


def test_dashboard_document_is_stored_and_parses(spark, odd):
    row = q.dashboard_json_sink(spark, odd).first()
    assert (row.repo_id, row.environment, row.viz_id) == ("sales-reporting", "development", "sales-dashboard-new")
    charts = json.loads(row.document)["charts"]
    assert [c["type"] for c in charts] == ["metric", "metric", "bar", "table"]
    bar = charts[2]
    assert bar["xKey"] == "region" and bar["subtitle"] == "As of 2024-03-16 UTC time"
    assert any(d["region"] is None for d in bar["data"])


def test_table_function_applies_a_user_step(spark, odd):
    got = q.table_function(spark, odd)
    assert got.columns == ["region", "product_category", "total_orders", "total_revenue", "avg_order_value"]
    assert got.count() == q.grouped_sums(spark, odd).count()


def test_namespaces_report(spark, odd):
    got = {(r.namespace): (r.table_count, r.row_count) for r in q.namespaced_tables(spark, odd).collect()}
    assert got == {"sales": (1, len(_raw_rows(spark, odd))), "analytics": (0, 0)}


def test_canonical_summary_merges_spelling_variants(spark):
    from ledgerlake.operators import keys, summary

    # Made-up rows: one region and one category spelt several ways, a decomposed accent, NULL and blank keys.
    rows = [
        ("amer-east", "toys", 1, 10.0),
        (" AMER-EAST", "Toys", 2, 20.0),
        ("amer_east\u00a0", "toys\u3000", 3, 30.0),
        ("caf\u00e9", "caf\u00e9  &  th\u00e9", 1, 1.0),
        ("cafe\u0301", "cafe\u0301 & the\u0301", 1, 2.0),
        (None, "toys", 1, 1.0),
        ("\t ", "toys", 0, 5.0),
    ]
    df = spark.createDataFrame(rows, "region string, category string, orders bigint, revenue double")
    got = {(r.region, r.product_category): (r.variants, r.total_orders, r.total_revenue, r.avg_order_value)
           for r in keys.canonical_summary(summary.grouped_sums(df)).collect()}
    assert got == {
        ("amer-east", "toys"): (3, 6, 60.0, 10.0),
        ("caf\u00e9", "caf\u00e9 & th\u00e9"): (2, 2, 3.0, 1.5),
        (None, "toys"): (2, 1, 6.0, 6.0),
    }


def _python_sale_day(text):
    from datetime import date

    t = (text or "").strip()
    if len(t) != 10 or t[4] != "-" or t[7] != "-" or not (t[:4] + t[5:7] + t[8:]).isdigit() or not t.isascii():
        return None
    try:
        return date(int(t[:4]), int(t[5:7]), int(t[8:]))
    except ValueError:
        return None


def test_clean_validate_reasons_per_row(spark, odd):
    want = []
    for r in _raw_rows(spark, odd):
        day = _python_sale_day(r.date)
        reasons = []
        if r.region is None or not r.region.strip() or r.category is None or not r.category.strip():
            reasons.append("missing_key")
        if r.orders is None or r.revenue is None:
            reasons.append("missing_measure")
        if day is None:
            reasons.append("bad_date")
        if (r.orders is not None and r.orders < 0) or (r.revenue is not None and r.revenue < 0):
            reasons.append("negative_measure")
        want.append(repr(tuple(r) + (day, reasons, not reasons)))
    got = [repr(tuple(r)[:-2] + (list(r.reasons), r.is_valid)) for r in q.clean_validate(spark, odd).collect()]
    assert sorted(got) == sorted(want)


def test_approximate_distinct_count_includes_the_empty_string(spark):
    rows = spark.createDataFrame([("",), ("a",), ("b",), (None,), ("a",)], "region string")
    assert approx_distinct_count(rows).first().unique_regions == 3
