"""Table maintenance jobs: day reloads, schema-evolving appends and schema rewrites."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.versions import current_requests, with_sale_day
from ledgerlake.operators.windows import arrived_between
from ledgerlake.sources.lakehouse import Lakehouse
from ledgerlake.sources.partitioned import PartitionedTable

DAY_TABLE_COLUMNS = ["id", "region", "category", "orders", "revenue", "day"]


def load_by_day(lake: Lakehouse, raw: DataFrame, name: str) -> int:
    """(Re)create ``name`` partitioned by sale ``day``; unreadable days sit under NULL."""
    return PartitionedTable(lake, name, "day").load(with_sale_day(raw).select(*DAY_TABLE_COLUMNS))


def apply_reloads(lake: Lakehouse, name: str, requests: DataFrame, restated: DataFrame) -> list[date]:
    """Replace each requested day of ``name`` with its current request's rows.

    A day whose current request brings no rows becomes empty.  Readers see all
    days change together, and a failure leaves every day as it was.  Other days
    are neither read nor written.  Applying the same requests again gives the
    same table.  Returns the days that were emptied.
    """
    current = current_requests(requests).select("day", "request_id")
    replacement = restated.join(current, "request_id", "inner").select(*DAY_TABLE_COLUMNS)
    days = requested_days(requests)
    filled = PartitionedTable(lake, name, "day").change(replacement, clear=days)
    return [date.fromisoformat(day) for day in days if day not in filled]


def requested_days(requests: DataFrame) -> list[str]:
    """The days that the requests name, one for each calendar day at most."""
    return sorted(row["day"].isoformat() for row in requests.select("day").distinct().collect())


def incremental_daily_load(
    lake: Lakehouse,
    raw: DataFrame,
    requests: DataFrame,
    restated: DataFrame,
    name: str = "sales.raw_by_day",
) -> DataFrame:
    """Load the raw rows by day, apply every reload request, and read the table back."""
    load_by_day(lake, raw, name)
    apply_reloads(lake, name, requests, restated)
    return lake.table(name).select(*DAY_TABLE_COLUMNS)


APPEND_COLUMNS = [
    "id",
    "date",
    "region",
    "category",
    "orders",
    "revenue",
    "loaded_at",
    "channel",
    "batch_id",
    "batch_loaded_at",
]


def schema_evolving_append(
    lake: Lakehouse, raw: DataFrame, batches: DataFrame, name: str = "sales.raw_transactions"
) -> DataFrame:
    """Store the raw rows, then append batches that carry extra columns and narrower types."""
    lake.create_table(raw, name)
    lake.append_evolving(batches, name)
    return lake.table(name).select(*APPEND_COLUMNS)


def schema_rewrite(
    lake: Lakehouse,
    raw: DataFrame,
    name: str = "sales.raw_transactions",
    rename: dict[str, str] | None = None,
    drop: tuple[str, ...] = ("loaded_at",),
) -> DataFrame:
    """Store the raw rows, then rename and drop columns by rewriting the table under its name."""
    lake.replace(raw, name)
    lake.rewrite(name, rename=rename if rename is not None else {"category": "product_category"}, drop=drop)
    return lake.table(name)


BATCH_COLUMNS = ["id", "date", "region", "category", "orders", "revenue", "channel"]


def widen_column(
    lake: Lakehouse, batches: DataFrame, raw: DataFrame, name: str = "sales.channel_transactions"
) -> DataFrame:
    """Store the channel batches, whose orders are 32-bit, then make room for the raw rows' 64-bit ones and append them."""
    lake.create_table(batches.select(*BATCH_COLUMNS), name)
    lake.widen(name, {"orders": "bigint"})
    lake.append_evolving(raw.select(*[c for c in BATCH_COLUMNS if c in raw.columns]), name)
    return lake.table(name).select(*BATCH_COLUMNS)


def arrivals_by_month(rows: DataFrame, arrival: str) -> Iterator[tuple[date, DataFrame]]:
    """Each calendar month in which rows arrived, oldest first, with its rows."""
    month = F.trunc(F.to_date(arrival), "month").alias("month")
    for row in rows.select(month).distinct().orderBy("month").collect():
        start = row["month"]
        end = date(start.year + start.month // 12, start.month % 12 + 1, 1)
        yield start, arrived_between(rows, start, end, arrival)


def replace_by_month(lake: Lakehouse, rows: DataFrame, arrival: str, name: str) -> dict[date, str]:
    """Replace ``name`` by each calendar month's arrivals in turn, oldest first; returns the version of each month."""
    made = {}
    for month, arrived in arrivals_by_month(rows, arrival):
        lake.replace(arrived, name)
        made[month] = lake.version_in_use(name)
    return made


def compact_table(lake: Lakehouse, raw: DataFrame, rows_per_file: int, name: str = "sales.raw_by_day") -> DataFrame:
    """Append each month's arrivals to a table by sale day, then merge the small files that this leaves.

    One row per day: what it holds afterwards, and its number of files before and after.
    """
    rows = with_sale_day(raw).select(*DAY_TABLE_COLUMNS)
    lake.ensure_table(rows.schema, name, partition_by=["day"])
    for _, arrived in arrivals_by_month(raw, "loaded_at"):
        lake.append_evolving(with_sale_day(arrived).select(*DAY_TABLE_COLUMNS), name)
    count = F.count(F.lit(1))
    # Stored, as the old files are no longer the table's after the merge.
    lake.replace(lake.files_by_partition(name, "day").groupBy("day").agg(count.alias("files_before")), f"{name}_files")
    lake.compact(name, "day", rows_per_file)
    after = lake.files_by_partition(name, "day").groupBy("day").agg(count.alias("files_after"))
    held = lake.table(name).groupBy("day").agg(
        count.alias("rows"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")
    )
    # NULL is a day of its own, which a plain join would lose.
    parts = [held, lake.table(f"{name}_files"), after]
    columns = ["rows", "orders", "revenue", "files_before", "files_after"]
    together = reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), parts)
    return together.groupBy("day").agg(*[F.max(c).alias(c) for c in columns])
