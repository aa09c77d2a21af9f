"""One clean sales table from the raw table, the JSON feed and the channel batches.

Every delivery of a transaction, from whichever source, is brought to the same
columns, checked and stored once.  The current row of a transaction is its valid
delivery that arrived last, so an invalid delivery never replaces a valid one.
Invalid deliveries and unreadable messages stay in a quarantine with their reasons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.validation import validate
from ledgerlake.sources.feed import MALFORMED, MISSING_ID, parse_feed
from ledgerlake.sources.lakehouse import Lakehouse
from ledgerlake.sources.tables import CHANNEL_BATCHES, RAW_TRANSACTIONS, TRANSACTION_FEED

CURRENT_TABLE = "sales.current_transactions"
QUARANTINE_TABLE = "sales.quarantine"
DELIVERIES_TABLE = "sales.deliveries"

SALE_COLUMNS = ["id", "date", "region", "category", "orders", "revenue", "channel"]
CURRENT_COLUMNS = ["id", "sale_date", "region", "category", "orders", "revenue", "channel", "source", "arrived_at"]
QUARANTINE_COLUMNS = ["source", "arrived_at", *SALE_COLUMNS, "feed_offset", "payload", "reasons"]


def all_deliveries(raw: DataFrame, feed: DataFrame, batches: DataFrame) -> DataFrame:
    """The deliveries of all three sources in the same columns, with ``sale_date``, ``reasons`` and ``is_valid``.

    ``reasons`` are those of row validation, preceded by ``malformed`` for a
    message that is not one JSON object and ``missing_id`` for a delivery
    without an id.  A malformed message has no other reason.  ``feed_offset``
    and ``payload`` are those of rejected messages, for their repair.
    """
    messages = parse_feed(feed, keep=["payload"]).withColumn("malformed", F.col("outcome") == MALFORMED)
    sources = {
        RAW_TRANSACTIONS: (raw, "loaded_at"),
        TRANSACTION_FEED: (messages, "received_at"),
        CHANNEL_BATCHES: (batches, "batch_loaded_at"),
    }
    deliveries = None
    for source, (rows, arrival) in sources.items():
        columns = [
            F.lit(source).alias("source"),
            F.col(arrival).alias("arrived_at"),
            *[(F.col(c) if c in rows.columns else F.lit(None).cast("string")).alias(c) for c in SALE_COLUMNS],
            (F.col("feed_offset") if rows is messages else F.lit(None).cast("bigint")).alias("feed_offset"),
            (F.col("payload") if rows is messages else F.lit(None).cast("string")).alias("payload"),
            (F.col("malformed") if rows is messages else F.lit(False)).alias("malformed"),
        ]
        rows = rows.select(*columns).withColumn("orders", F.col("orders").cast("bigint"))
        deliveries = rows if deliveries is None else deliveries.unionByName(rows)
    checked = validate(deliveries)
    no_id = F.when(F.col("id").isNull(), F.array(F.lit(MISSING_ID))).otherwise(F.array().cast("array<string>"))
    reasons = F.when(F.col("malformed"), F.array(F.lit(MALFORMED))).otherwise(F.concat(no_id, "reasons"))
    is_valid = F.col("is_valid") & F.col("id").isNotNull()
    return (
        checked.withColumn("reasons", reasons)
        .withColumn("is_valid", is_valid)
        .withColumn("payload", F.when(~F.col("is_valid"), F.col("payload")))
        .drop("malformed")
    )


def current_rows(deliveries: DataFrame) -> DataFrame:
    """Per id the valid delivery that arrived last, whole.

    Of several that arrived at the same moment the greatest by its other values
    counts, so that a rerun gives the same table.  Tasks first find the latest
    of their own rows, so an id delivered very many times costs each one row.
    """
    others = [c for c in CURRENT_COLUMNS if c != "id"]
    latest = F.max(F.struct("arrived_at", *[c for c in others if c != "arrived_at"])).alias("latest")
    return deliveries.groupBy("id").agg(latest).select(
        *[F.col(c) if c == "id" else F.col(f"latest.{c}") for c in CURRENT_COLUMNS]
    )


def consolidate_sources(lake: Lakehouse, raw: DataFrame, feed: DataFrame, batches: DataFrame) -> DataFrame:
    """Store every delivery once, the quarantine as a view of them, and the table of current rows; return the latter."""
    lake.create_table(all_deliveries(raw, feed, batches), DELIVERIES_TABLE, partition_by=["is_valid"])
    stored = lake.qualified(DELIVERIES_TABLE)
    lake.spark.sql(
        f"CREATE OR REPLACE VIEW {lake.qualified(QUARANTINE_TABLE)} AS "
        f"SELECT {', '.join(QUARANTINE_COLUMNS)} FROM {stored} WHERE NOT is_valid"
    )
    lake.replace(current_rows(lake.table(DELIVERIES_TABLE).where("is_valid")), CURRENT_TABLE)
    return lake.table(CURRENT_TABLE)
