"""Properties that hold for any input: random rows against plain Python, and agreement across grains."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlake import queries as q
from ledgerlake.operators import summary, validation
from ledgerlake.plans import jobs
from ledgerlake.sources.tables import RAW_TRANSACTIONS, read_table

SCHEMA = "id bigint, date string, region string, category string, orders bigint, revenue double"

# Made-up rows: few keys so groups merge, with NULLs, blanks, case variants, zero and negative measures.
rows = st.lists(
    st.tuples(
        st.integers(min_value=1, max_value=30),
        st.sampled_from(["2024-03-01", " 2024-03-02", "2024-02-30", "03/01/2024", None]),
        st.sampled_from(["north", "North", " north", "south", "", None]),
        st.sampled_from(["toys", "books", "  ", None]),
        st.one_of(st.none(), st.integers(min_value=-3, max_value=50)),
        st.one_of(st.none(), st.floats(min_value=-100, max_value=10_000, allow_nan=False).map(lambda v: round(v, 3))),
    ),
    max_size=40,
)


def _python_summary(data):
    groups = defaultdict(lambda: ([], []))
    for _, _, region, category, orders, revenue in data:
        groups[(region, category)][0].append(orders)
        groups[(region, category)][1].append(revenue)
    out = {}
    for key, (orders, revenue) in groups.items():
        o = [v for v in orders if v is not None]
        r = [v for v in revenue if v is not None]
        total_orders = sum(o) if o else None
        total_revenue = math.fsum(r) if r else None
        ratio = None
        if total_orders and total_revenue is not None:
            ratio = float((Decimal(total_revenue) / Decimal(total_orders)).quantize(Decimal("0.01"), ROUND_HALF_UP))
        out[key] = (total_orders, total_revenue, ratio)
    return out


@settings(max_examples=15, deadline=None)
@given(rows)
def test_summary_matches_python_on_random_rows(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    got = {(r.region, r.product_category): (r.total_orders, r.total_revenue, r.avg_order_value)
           for r in summary.summarize(df).collect()}
    want = _python_summary(data)
    assert set(got) == set(want)
    for key, (orders, revenue, ratio) in want.items():
        g_orders, g_revenue, g_ratio = got[key]
        assert g_orders == orders
        assert (g_revenue is None) == (revenue is None)
        if revenue is not None:
            assert math.isclose(g_revenue, revenue, rel_tol=1e-9, abs_tol=1e-6)
        assert (g_ratio is None) == (ratio is None)
        if ratio is not None:
            assert abs(g_ratio - ratio) <= 0.0100001


@settings(max_examples=15, deadline=None)
@given(rows)
def test_valid_plus_rejected_is_input(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    checked = validation.validate(df)
    valid = checked.where("is_valid").count()
    rejected = checked.where("NOT is_valid").count()
    assert valid + rejected == len(data)
    assert valid == validation.valid_rows(df).count()
    assert checked.where("is_valid AND size(reasons) > 0").count() == 0


def test_totals_agree_at_every_grain(spark, odd):
    raw = read_table(spark, odd, RAW_TRANSACTIONS)
    direct = raw.selectExpr("sum(orders) AS o", "sum(revenue) AS r").first()
    grains = [
        summary.totals(summary.grouped_sums(raw)),
        summary.totals(summary.region_rows(summary.grouped_sums(raw)), revenue="revenue", orders="orders"),
        summary.totals(q.daily_summary(spark, odd)),
        summary.totals(q.sql_over_view(spark, odd)),
    ]
    for total in grains:
        row = total.first()
        assert row.total_orders == direct.o
        assert math.isclose(row.total_revenue, direct.r, rel_tol=1e-9)


def test_summary_survives_repartitioning(spark, odd):
    raw = read_table(spark, odd, RAW_TRANSACTIONS)

    def keyed(df):
        return {(r.region, r.product_category): r for r in df.collect()}

    base = keyed(summary.summarize(raw))
    for shuffled in (raw.repartition(7, "id"), raw.repartition(3).sortWithinPartitions("revenue")):
        other = keyed(summary.summarize(shuffled))
        assert set(other) == set(base)
        for key, row in base.items():
            assert other[key].total_orders == row.total_orders
            # Float sums depend on the order of addition; a ratio on a half cent may round either way.
            for column, tolerance in (("total_revenue", 1e-6), ("avg_order_value", 0.0100001)):
                a, b = other[key][column], row[column]
                assert (a is None and b is None) or abs(a - b) <= tolerance


def test_day_by_day_loads_equal_one_window(spark, lake, odd):
    raw = read_table(spark, odd, RAW_TRANSACTIONS)
    first, days = date(2024, 6, 1), 6
    for offset in range(days):
        jobs.run_incremental_extract(lake, raw, first + timedelta(days=offset + 1), "sales.arrivals")
    loaded = sorted(repr(tuple(r)) for r in lake.table("sales.arrivals").select(*raw.columns).collect())
    start, end = datetime(2024, 6, 1), datetime(2024, 6, 1) + timedelta(days=days)
    window = raw.where((raw.loaded_at >= start) & (raw.loaded_at < end))
    assert loaded == sorted(repr(tuple(r)) for r in window.collect())


def _python_day(text):
    import re

    t = None if text is None else text.strip()
    if t is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t, flags=re.ASCII):
        return None
    try:
        return date(int(t[:4]), int(t[5:7]), int(t[8:]))
    except ValueError:
        return None


padding = st.text(alphabet=" \t\n\u00a0\u2003\u3000\u001f", max_size=3)
day_texts = st.one_of(
    st.tuples(padding, st.dates(min_value=date(1, 1, 1), max_value=date(9999, 12, 31)), padding).map(
        lambda t: t[0] + t[1].isoformat() + t[2]
    ),
    st.text(alphabet="0123456789-/ \u00a0", max_size=12),
    st.from_regex(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", fullmatch=True),
    st.none(),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(day_texts, min_size=1, max_size=60))
def test_sale_day_matches_python(spark, texts):
    from ledgerlake.functions.dates import sale_day

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, date string")
    got = {r.i: r.day for r in df.select("i", sale_day("date").alias("day")).collect()}
    assert [got[i] for i in range(len(texts))] == [_python_day(t) for t in texts]
