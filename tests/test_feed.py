"""Feed parsing, checked message by message against a plain-Python reading of the same payloads."""

from __future__ import annotations

import json
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlake.sources import feed
from ledgerlake.sources.tables import TRANSACTION_FEED, read_table

_INTEGER = re.compile(r"\s*[-+]?[0-9]+\s*")
_NUMBER = re.compile(r"\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*")


def _integer(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if -(2**63) <= v < 2**63 else None
    if isinstance(v, str) and _INTEGER.fullmatch(v):
        return int(v)
    return None


def _number(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and _NUMBER.fullmatch(v):
        return float(v)
    return None


def _text(v):
    return v if isinstance(v, str) else None


def python_parse(payload: str) -> tuple:
    """(outcome, id, date, region, category, orders, revenue, channel) by the feed's rules."""
    try:
        doc = json.loads(payload.strip())
    except ValueError:
        return (feed.MALFORMED,) + (None,) * 7
    if not isinstance(doc, dict):
        return (feed.MALFORMED,) + (None,) * 7
    ident = _integer(doc.get("id"))
    fields = (
        ident,
        _text(doc.get("date")),
        _text(doc.get("region")),
        _text(doc.get("category")),
        _integer(doc.get("orders")),
        _number(doc.get("revenue")),
        _text(doc.get("channel")),
    )
    return (feed.ACCEPTED if ident is not None else feed.MISSING_ID,) + fields


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or (math.isnan(a) and math.isnan(b))
    return a == b


# Made-up payloads for the test: every rule on one message each.
SAMPLES = [
    '{"id": 1, "date": "2024-03-01", "region": "amer-east", "category": "toys", "orders": 2, "revenue": 10.5}',
    '  {"revenue": "7.25", "orders": "3", "id": "42", "region": "caf\\u00e9"}\n',
    '{"id": 2, "orders": 1.5, "revenue": true, "region": 5, "category": null}',
    '{"id": "x1", "orders": 1}',
    '{"id": null}',
    '{"orders": 1}',
    '{"id": 3, "meta": {"a": [1, 2]}, "note": "long", "channel": "web"}',
    '{"id": 4, "orders": 1',
    "[1, 2, 3]",
    '\u00a0{"id": 6}\t',
    '"just text"',
    "",
    '{"id": 5, "revenue": 1e3, "orders": -4}',
    '{"id": 9223372036854775808}',
    '{"id": true}',
]


def test_samples_follow_the_rules(spark):
    rows = [(i, None, "test-source", p) for i, p in enumerate(SAMPLES)]
    df = spark.createDataFrame(rows, "feed_offset bigint, received_at timestamp_ntz, source string, payload string")
    got = {
        r.feed_offset: (r.outcome, r.id, r.date, r.region, r.category, r.orders, r.revenue, r.channel)
        for r in feed.parse_feed(df).collect()
    }
    for i, payload in enumerate(SAMPLES):
        want = python_parse(payload)
        assert all(_same(a, b) for a, b in zip(got[i], want)), (payload, got[i], want)


@pytest.mark.parametrize("folder", ["odd", "sf01"])
def test_every_message_matches_python(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    messages = read_table(spark, data_dir, TRANSACTION_FEED)
    parsed = feed.parse_feed(messages)
    got = {
        r.feed_offset: (r.outcome, r.id, r.date, r.region, r.category, r.orders, r.revenue, r.channel)
        for r in parsed.collect()
    }
    payloads = {r.feed_offset: r.payload for r in messages.select("feed_offset", "payload").collect()}
    assert len(got) == len(payloads)
    wrong = [
        (offset, payloads[offset], got[offset], python_parse(payloads[offset]))
        for offset in payloads
        if not all(_same(a, b) for a, b in zip(got[offset], python_parse(payloads[offset])))
    ]
    assert not wrong, wrong[:3]


def test_accepted_plus_rejected_is_input(spark, odd):
    parsed = feed.parse_feed(read_table(spark, odd, TRANSACTION_FEED))
    total = parsed.count()
    assert feed.accepted(parsed).count() + feed.rejected(parsed).count() == total
    reasons = {r.reason for r in feed.rejected(parsed).select("reason").distinct().collect()}
    assert reasons <= {feed.MALFORMED, feed.MISSING_ID}


@pytest.mark.parametrize("folder", ["odd", "sf01"])
def test_deduplicated_summary_counts_each_payload_once(spark, folder, request):
    from collections import defaultdict

    from ledgerlake import queries as q

    data_dir = request.getfixturevalue(folder)
    first = {}
    for r in read_table(spark, data_dir, TRANSACTION_FEED).collect():
        parsed = python_parse(r.payload)
        key = r.payload.strip()
        if parsed[0] == feed.ACCEPTED and (key not in first or r.feed_offset < first[key][0]):
            first[key] = (r.feed_offset, parsed)
    groups = defaultdict(lambda: [0, [], []])
    for _, parsed in first.values():
        g = groups[(parsed[3], parsed[4])]
        g[0] += 1
        g[1].append(parsed[5])
        g[2].append(parsed[6])
    got = {(r.region, r.product_category): r for r in q.feed_deduplicated_summary(spark, data_dir).collect()}
    assert set(got) == set(groups)
    for key, (messages, orders, revenue) in groups.items():
        row = got[key]
        orders = [o for o in orders if o is not None]
        revenue = [v for v in revenue if v is not None]
        assert row.messages == messages
        assert row.total_orders == (sum(orders) if orders else None)
        if revenue:
            assert math.isclose(row.total_revenue, sum(revenue), rel_tol=1e-9, abs_tol=1e-6)
        else:
            assert row.total_revenue is None


_values = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(2**70), max_value=2**70),
    st.floats(min_value=-1e12, max_value=1e12, allow_nan=False),
    st.text(max_size=6),
    st.sampled_from(["12", " 7 ", "+3", "1.5", "-0.25", "1e3", "abc", ""]),
    st.lists(st.integers(), max_size=2),
)
_messages = st.tuples(
    st.dictionaries(
        st.sampled_from(["id", "date", "region", "category", "orders", "revenue", "channel", "meta"]), _values
    ),
    st.booleans(),
    st.sampled_from(["", " ", "\n", "\u00a0"]),
    st.booleans(),
)


def _render(message):
    doc, ascii_only, pad, truncate = message
    text = pad + json.dumps(doc, ensure_ascii=ascii_only) + pad
    return text[: max(1, len(text) // 2)] if truncate else text


@settings(max_examples=10, deadline=None)
@given(st.lists(_messages, min_size=1, max_size=40))
def test_generated_payloads_follow_the_rules(spark, messages):
    # Made-up messages: random key order, types, nulls, padding and truncation.
    payloads = [_render(m) for m in messages]
    rows = [(i, None, "generated", p) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "feed_offset bigint, received_at timestamp_ntz, source string, payload string")
    got = {
        r.feed_offset: (r.outcome, r.id, r.date, r.region, r.category, r.orders, r.revenue, r.channel)
        for r in feed.parse_feed(df).collect()
    }
    for i, payload in enumerate(payloads):
        want = python_parse(payload)
        assert all(_same(a, b) for a, b in zip(got[i], want)), (payload, got[i], want)


@pytest.mark.parametrize(
    "payload",
    ['{"id":1}{"id":2}', '{"id":1} junk}', '{"id":1}]', '{"id":1}]}', '{"id":1},{"id":2}', '{"id":1}}', '{"id":1,"id":2}', "[1]"],
)
def test_anything_but_one_object_is_malformed(spark, payload):
    assert _outcome(spark, payload).outcome == feed.MALFORMED


@pytest.mark.parametrize("text", ["NaN", "Infinity", "1.5d", "12f", "0x1", ""])
def test_revenue_texts_that_are_no_numbers_are_null(spark, text):
    row = _outcome(spark, json.dumps({"id": 1, "revenue": text}))
    assert row.outcome == feed.ACCEPTED and row.revenue is None


def _outcome(spark, payload):
    messages = spark.createDataFrame([(1, None, "made-up", payload)], "feed_offset long, received_at timestamp_ntz, source string, payload string")
    return feed.parse_feed(messages).first()
