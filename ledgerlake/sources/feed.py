"""Parsing the raw JSON sales feed.

Each message's payload must be one JSON object whose ``id`` is a JSON integer
or a string holding one.  Fields are looked up by name through Spark's VARIANT
type, so key order, extra keys and missing keys need no special handling, and
each field's JSON type can be checked before it is used:

* ``date``, ``region``, ``category``, ``channel``: JSON strings only;
* ``orders``: a JSON integer or a string holding one;
* ``revenue``: any JSON number or a string holding one.

Anything else gives NULL.  An object that repeats a key is malformed.  Messages that fail are kept with a reason
(``malformed`` or ``missing_id``) so they can be quarantined, never dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.spaces import strip_white

ACCEPTED = "accepted"
MALFORMED = "malformed"
MISSING_ID = "missing_id"

PARSED_COLUMNS = [
    "feed_offset",
    "received_at",
    "source",
    "id",
    "date",
    "region",
    "category",
    "orders",
    "revenue",
    "channel",
]

_INTEGER_TEXT = r"^\s*[-+]?[0-9]+\s*$"
_NUMBER_TEXT = r"^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$"
_AFTER = 8150472963


def _json_type(value: Column) -> Column:
    """Type name of a VARIANT value: STRING, BIGINT, DECIMAL(p,s), DOUBLE, OBJECT<...>, VOID."""
    return F.schema_of_variant(value)


def _text_field(doc: Column, name: str) -> Column:
    value = F.variant_get(doc, f"$.{name}", "variant")
    return F.when(_json_type(value) == F.lit("STRING"), F.try_variant_get(value, "$", "string"))


def _integer_field(doc: Column, name: str) -> Column:
    value = F.variant_get(doc, f"$.{name}", "variant")
    kind = _json_type(value)
    as_text = F.try_variant_get(value, "$", "string")
    return (
        F.when(kind == F.lit("BIGINT"), F.try_variant_get(value, "$", "bigint"))
        .when((kind == F.lit("STRING")) & as_text.rlike(_INTEGER_TEXT), F.trim(as_text).try_cast("bigint"))
    )


def _number_field(doc: Column, name: str) -> Column:
    value = F.variant_get(doc, f"$.{name}", "variant")
    kind = _json_type(value)
    as_text = F.try_variant_get(value, "$", "string")
    is_number = (kind == F.lit("BIGINT")) | (kind == F.lit("DOUBLE")) | kind.startswith("DECIMAL")
    return (
        F.when(is_number, F.try_variant_get(value, "$", "double"))
        .when((kind == F.lit("STRING")) & as_text.rlike(_NUMBER_TEXT), F.trim(as_text).try_cast("double"))
    )


# The declared schema of a payload: each field is read by name and must have
# the JSON type its Spark type allows (see the readers above), never inferred
# from the data.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("orders", T.LongType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("channel", T.StringType()),
    ]
)

_READERS = {T.StringType: _text_field, T.LongType: _integer_field, T.DoubleType: _number_field}


def parse_feed(feed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse every message against ``MESSAGE_SCHEMA``; adds the parsed fields and ``outcome``.

    ``keep`` names further input columns to carry along.

    One row out per message in, so accepted plus rejected always equals input.
    """
    trimmed = strip_white("payload")
    # The parser ignores what follows the first value.  As the first of two
    # array elements, a payload with anything after its object does not parse
    # or moves the second element.
    pair = F.try_parse_json(F.concat(F.lit("["), trimmed, F.lit(f",{_AFTER}]")))
    alone = (F.try_variant_get("__pair", "$[1]", "bigint") == _AFTER) & F.variant_get("__pair", "$[2]", "variant").isNull()
    doc = F.when(alone, F.variant_get("__pair", "$[0]", "variant"))
    parsed = feed.withColumn("__pair", pair).withColumn("__doc", doc)
    doc = F.col("__doc")
    is_object = doc.isNotNull() & _json_type(doc).startswith("OBJECT")
    fields = [
        F.when(is_object, _READERS[type(f.dataType)](doc, f.name)).cast(f.dataType).alias(f.name)
        for f in MESSAGE_SCHEMA.fields
    ]
    out = parsed.select("feed_offset", "received_at", "source", *keep, *fields, is_object.alias("__is_object"))
    outcome = (
        F.when(~F.col("__is_object"), F.lit(MALFORMED))
        .when(F.col("id").isNull(), F.lit(MISSING_ID))
        .otherwise(F.lit(ACCEPTED))
    )
    return out.withColumn("outcome", outcome).drop("__is_object")


def accepted(parsed: DataFrame) -> DataFrame:
    """The accepted messages of parsed rows.

    Best applied to stored rows partitioned by ``outcome``, where the filter
    prunes partitions.  On a fresh parse Spark pushes the filter below the
    parsing projection and evaluates part of the parse twice.
    """
    return parsed.where(F.col("outcome") == F.lit(ACCEPTED)).select(*PARSED_COLUMNS)


def rejected(parsed: DataFrame) -> DataFrame:
    """The rejected messages with their reason; see ``accepted`` on where to apply it."""
    return parsed.where(F.col("outcome") != F.lit(ACCEPTED)).select(
        "feed_offset", "received_at", "source", F.col("outcome").alias("reason")
    )


def outcome_counts(parsed: DataFrame) -> DataFrame:
    """Messages per sending system and outcome."""
    return parsed.groupBy("source", "outcome").agg(F.count(F.lit(1)).alias("messages"))


def first_deliveries(feed: DataFrame) -> DataFrame:
    """Accepted messages with redeliveries removed: one row per distinct payload, at its earliest offset.

    A redelivery carries the same payload under a new offset.  Payloads are
    compared after trimming, through their SHA-256 digest, so the shuffle key
    is short and collisions are out of reach at any feed size; the minimum is
    a decomposable aggregate, so a payload delivered very many times still
    costs one partial row per task.
    """
    digested = feed.withColumn("__digest", F.sha2(strip_white("payload"), 256))
    rows = parse_feed(digested, keep=("__digest",))
    # Rejected messages become NULL, which the minimum skips.  Filtering them
    # out first would put the whole parse into a pushed-down filter as well.
    record = F.when(F.col("outcome") == F.lit(ACCEPTED), F.struct(*[F.col(c) for c in PARSED_COLUMNS]))
    earliest = rows.groupBy("__digest").agg(F.min(record).alias("m"))
    return earliest.where(F.col("m").isNotNull()).select("m.*")
