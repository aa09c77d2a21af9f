"""Reloads of many days, and the stored results that follow them without reading unchanged days.

The raw rows are kept by sale day.  What is derived from them is kept in pieces
that can be replaced and added up: sums for each day, and sketches of the ids of
each day and month.  After a reload only the changed days' pieces are made anew.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.summary import with_average_order_value
from ledgerlake.operators.versions import with_sale_day
from ledgerlake.plans.jobs import SUMMARY_TABLE
from ledgerlake.plans.loads import apply_reloads, load_by_day, requested_days
from ledgerlake.sources.lakehouse import Lakehouse
from ledgerlake.sources.partitioned import PartitionedTable

DAY_TABLE = "sales.raw_by_day"


# --------------------------------------------------------------- reload batches
def reload_batches(
    lake: Lakehouse, raw: DataFrame, requests: DataFrame, restated: DataFrame, name: str = DAY_TABLE
) -> DataFrame:
    """Store the raw rows by sale day, then apply each month's reload requests as one batch, oldest first.

    One row per batch tells what it did (see ``batch_report``).
    """
    load_by_day(lake, raw, name)
    log_days(lake, name, None, None)
    months = requests.select(_month("requested_at").alias("month")).distinct().orderBy("month").collect()
    for row in months:
        apply_batch(lake, requests, restated, row["month"], name)
    return batch_report(lake, name)


def apply_batch(
    lake: Lakehouse, requests: DataFrame, restated: DataFrame, month: date, name: str = DAY_TABLE
) -> None:
    """Apply the requests made in one month as a change that takes effect whole, and record it.

    Applying the latest batch again leaves the table and its record the same.
    """
    batch = requests.where(_month("requested_at") == F.lit(month))
    apply_reloads(lake, name, batch, restated)
    log_days(lake, name, month, requested_days(batch))


def log_days(lake: Lakehouse, name: str, month: date | None, days: list[str] | None) -> None:
    """Record the rows and revenue that some days, or all, hold after a batch (``month`` None: after the first load)."""
    table = PartitionedTable(lake, name, "day")
    log = PartitionedTable(lake, f"{name}_batches", "batch_month")
    rows = table.table() if days is None else table.rows_of(days)
    held = rows.groupBy("day").agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col("revenue").cast("double")).alias("revenue"))
    if days is not None:
        named = lake.spark.createDataFrame([(date.fromisoformat(d),) for d in days], "day date")
        held = named.join(held, "day", "left").select("day", F.coalesce("rows", F.lit(0)).alias("rows"), "revenue")
    entries = held.withColumn("batch_month", F.lit(month).cast("date"))
    if days is None:
        log.load(entries)
    else:
        log.change(entries)


def batch_report(lake: Lakehouse, name: str = DAY_TABLE) -> DataFrame:
    """Per batch: the days it names, the rows it removed and added there, and the whole table's rows and revenue after it.

    All from the record of batches, which has a row for each day and batch; the
    table itself is not read.
    """
    log = lake.table(f"{name}_batches")
    of_day = Window.partitionBy("day").orderBy(F.col("batch_month").asc_nulls_first())
    entries = log.select(
        "*",
        F.lag("rows").over(of_day).alias("rows_before"),
        F.lead("batch_month").over(of_day).alias("replaced_in"),
    )
    batches = (
        entries.where("batch_month IS NOT NULL")
        .groupBy("batch_month")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.coalesce(F.sum("rows_before"), F.lit(0)).cast("bigint").alias("rows_removed"),
            F.sum("rows").cast("bigint").alias("rows_added"),
        )
    )
    # Each entry counts in every month from its own to the one before it is replaced.
    span = log.agg(F.min("batch_month").alias("first_month"), F.max("batch_month").alias("last_month"))
    start = F.coalesce("batch_month", "first_month")
    end = F.coalesce(F.add_months("replaced_in", -1), "last_month")
    months = F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 MONTH")))
    tables = (
        entries.withColumn("all", F.lit(1))
        .join(F.broadcast(span.withColumn("all", F.lit(1))), "all")  # one row
        .select(F.explode(months).alias("batch_month"), "rows", "revenue")
        .groupBy("batch_month")
        .agg(F.sum("rows").cast("bigint").alias("table_rows"), F.sum("revenue").alias("table_revenue"))
    )
    return batches.join(tables, "batch_month").select(
        "batch_month", "days", "rows_removed", "rows_added", "table_rows", "table_revenue"
    )


# --------------------------------------------------------------- stored summary
def store_summary(lake: Lakehouse, name: str = DAY_TABLE, days: list[str] | None = None, summary: str = SUMMARY_TABLE) -> str:
    """Bring the stored region and category summary up to date; returns its version.

    ``days`` are those that changed since the last call; None builds everything.
    Only their rows are read.  The rest comes from each day's stored sums.
    """
    rows, sums = PartitionedTable(lake, name, "day"), PartitionedTable(lake, f"{name}_sums", "month")
    if days is None:
        sums.load(_day_sums(rows.table()))
    else:
        sums.change_days(_day_sums(rows.rows_of(days)), days)
    totals = sums.table().groupBy("region", F.col("category").alias("product_category")).agg(
        F.sum("total_orders").alias("total_orders"), F.sum("total_revenue").alias("total_revenue")
    )
    lake.replace(with_average_order_value(totals), summary)
    return lake.version_in_use(summary)


def _day_sums(rows: DataFrame) -> DataFrame:
    sums = rows.groupBy("day", "region", "category").agg(
        F.sum(F.col("orders").cast("bigint")).alias("total_orders"),
        F.sum(F.col("revenue").cast("double")).alias("total_revenue"),
    )
    return sums.withColumn("month", F.trunc("day", "month"))


def refresh_summary(
    lake: Lakehouse, raw: DataFrame, requests: DataFrame, restated: DataFrame, name: str = DAY_TABLE
) -> DataFrame:
    """Store raw rows and their summary, reload the requested days, refresh the summary, and show how its totals moved."""
    load_by_day(lake, raw, name)
    first = store_summary(lake, name)
    apply_reloads(lake, name, requests, restated)
    second = store_summary(lake, name, requested_days(requests))
    return summary_changes(lake.read_version(SUMMARY_TABLE, first), lake.read_version(SUMMARY_TABLE, second))


def summary_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Orders and revenue of each group in two versions of the summary; NULL where a version lacks the group."""
    both = before.withColumn("later", F.lit(False)).unionByName(after.withColumn("later", F.lit(True)))
    of = {"before": ~F.col("later"), "after": F.col("later")}
    return both.groupBy("region", "product_category").agg(
        *[
            F.sum(F.when(chosen, F.col(f"total_{measure}"))).alias(f"{measure}_{when}")
            for when, chosen in of.items()
            for measure in ("orders", "revenue")
        ]
    )


# ------------------------------------------------------- distinct ids of ranges
# Sketches of 2^14 registers estimate within 0.8 % (one standard deviation).
SKETCH_LOG_SIZE = 14


def store_id_sketches(lake: Lakehouse, raw: DataFrame, name: str = "sales.id_sketches") -> None:
    """Store a sketch of the distinct transaction ids of each sale day, and one of each month.

    ``raw`` may hold some months only; the others' sketches stay.  Rows without
    a readable sale day are left out.
    """
    days = (
        with_sale_day(raw)
        .where("day IS NOT NULL")
        .groupBy("day")
        .agg(F.hll_sketch_agg("id", SKETCH_LOG_SIZE).alias("sketch"))
        .withColumn("month", F.trunc("day", "month"))
    )
    table = PartitionedTable(lake, name, "month")
    store = table.change if lake.exists(name) else table.load
    store(days)
    months = lake.table(name).groupBy("month").agg(F.hll_union_agg("sketch").alias("sketch"))
    lake.replace(months, f"{name}_by_month")


def distinct_ids(lake: Lakehouse, ranges: DataFrame, name: str = "sales.id_sketches") -> DataFrame:
    """About how many distinct ids each range of sale days holds, from stored sketches alone.

    ``ranges`` has ``first_day`` and ``last_day``, both included.  A range is put
    together from the months that it covers whole and the single days beside
    them, so a long one needs few sketches.  A range without rows gives 0.
    """
    days, months = lake.table(name), lake.table(f"{name}_by_month")
    ranges = ranges.select("first_day", "last_day").distinct()
    stored = days.agg(F.min("day").alias("first_stored"), F.max("day").alias("last_stored")).withColumn("all", F.lit(1))
    bounded = (
        ranges.withColumn("all", F.lit(1))
        .join(F.broadcast(stored), "all")  # one row
        .select("first_day", "last_day", F.greatest("first_day", "first_stored").alias("a"), F.least("last_day", "last_stored").alias("b"))
        .where("a <= b")
    )
    each_day = bounded.select("first_day", "last_day", F.explode(F.sequence("a", "b")).alias("day"))
    month = F.trunc("day", "month")
    whole = (month >= F.col("first_day")) & (F.last_day("day") <= F.col("last_day"))
    pieces = each_day.select("first_day", "last_day", F.when(whole, month).alias("month"), F.when(~whole, F.col("day")).alias("day"))
    found = (
        pieces.where("month IS NOT NULL").drop("day").distinct().join(months, "month")
        .select("first_day", "last_day", "sketch")
        .unionByName(pieces.where("day IS NOT NULL").drop("month").join(days.select("day", "sketch"), "day").select("first_day", "last_day", "sketch"))
        .groupBy("first_day", "last_day")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("distinct_ids"))
    )
    return ranges.join(found, ["first_day", "last_day"], "left").select(
        "first_day", "last_day", F.coalesce("distinct_ids", F.lit(0.0)).alias("distinct_ids")
    )


def month_ranges(lake: Lakehouse, name: str = "sales.id_sketches") -> DataFrame:
    """Every range from the start of a month with sale days to the end of the same or a later one."""
    months = lake.table(f"{name}_by_month").agg(F.sort_array(F.collect_set("month")).alias("months"))
    first = months.select("months", F.explode("months").alias("first_day"))
    later = F.explode(F.filter("months", lambda m: m >= F.col("first_day")))
    return first.select("first_day", later.alias("month")).select("first_day", F.last_day("month").alias("last_day"))


def _month(moment: str) -> Column:
    return F.trunc(F.to_date(moment), "month")
