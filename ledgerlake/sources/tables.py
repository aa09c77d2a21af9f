"""Reading the sales tables from a folder of Parquet files.

Each table is ``<folder>/<name>.parquet``.  Reads are lazy, so Catalyst prunes
columns and pushes filters into the Parquet scan of whatever a job selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_TRANSACTIONS = "raw_transactions"
TRANSACTION_FEED = "transaction_feed"
CHANNEL_BATCHES = "channel_batches"
RELOAD_REQUESTS = "reload_requests"
RESTATED_ROWS = "restated_rows"

RAW_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("orders", T.LongType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_offset", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("source", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of the folder as a batch DataFrame."""
    return spark.read.parquet(table_path(folder, name))


def read_raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RAW_TRANSACTIONS)
