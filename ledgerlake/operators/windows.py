"""Arrival windows: the previous full UTC day before a run's as-of time."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import sale_day, window_for


def ntz_literal(moment: datetime) -> Column:
    """A zone-free timestamp literal; built from text so the session time zone cannot shift it."""
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def arrived_between(df: DataFrame, start: datetime, end: datetime, column: str = "loaded_at") -> DataFrame:
    """Rows with ``start <= column < end``; literal bounds reach the Parquet scan as pushed filters."""
    return df.where((F.col(column) >= ntz_literal(start)) & (F.col(column) < ntz_literal(end)))


def previous_day_arrivals(df: DataFrame, as_of: datetime | date, column: str = "loaded_at") -> DataFrame:
    """Rows that arrived during the full UTC day before ``as_of``'s day."""
    start, end = window_for(as_of)
    return arrived_between(df, start, end, column)


def lateness_by_sale_day(raw: DataFrame, day_text: str = "date", arrival: str = "loaded_at") -> DataFrame:
    """How late each sale day's rows arrived, to size the window a daily load must cover.

    ``days_late`` is the arrival day minus the sale day.  The daily run at
    02:00 picks up the previous day's arrivals, so rows arriving on the sale
    day or the day after are on time and later ones need a reload.  One row
    per parsed sale day (NULL for unreadable days, whose lateness is
    unknown); every aggregate is decomposable, so a hot day costs one partial
    row per task.
    """
    days_late = F.datediff(F.to_date(F.col(arrival)), sale_day(day_text))
    rows = raw.select(sale_day(day_text).alias("sale_date"), days_late.alias("days_late"), "revenue")
    late = F.col("days_late") > 1
    return rows.groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("days_late") <= 1, F.lit(1))).alias("on_time_rows"),
        F.count(F.when(late, F.lit(1))).alias("late_rows"),
        F.coalesce(F.sum(F.when(late, F.col("revenue").cast("double"))), F.lit(0.0)).alias("late_revenue"),
        F.max("days_late").alias("max_days_late"),
    )


def region_totals_by_run(raw: DataFrame, arrival: str = "loaded_at") -> DataFrame:
    """Region totals as each daily run saw them: cumulative over rows loaded before the run's day.

    The 02:00 run of day D sees every row loaded before D, so rows loaded on
    day A first count in the run of A + 1.  Rows are first summed per region
    and arrival day, which bounds the window's input by regions times days
    whatever the table's size, and a running sum per region then carries the
    totals forward.  One row per region and run day on which its total changed.
    """
    daily = raw.groupBy("region", F.date_add(F.to_date(F.col(arrival)), 1).alias("run_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("revenue").cast("double")).alias("revenue"),
        F.sum(F.col("orders").cast("bigint")).alias("orders"),
    )
    so_far = Window.partitionBy("region").orderBy("run_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "region",
        "run_day",
        F.sum("rows").over(so_far).cast("bigint").alias("rows"),
        F.sum("revenue").over(so_far).alias("revenue"),
        F.sum("orders").over(so_far).alias("orders"),
    )


def revenue_trend(raw: DataFrame) -> DataFrame:
    """Each region's revenue per sale day, over the seven days ending then, and on the same weekday a week before.

    Rows without a readable sale day are left out.  The windows run over one
    row per region and day, never over transactions.
    """
    rows = raw.select("region", "revenue", sale_day("date").alias("sale_date")).where("sale_date IS NOT NULL")
    daily = rows.groupBy("region", "sale_date").agg(F.sum(F.col("revenue").cast("double")).alias("revenue"))
    days = Window.partitionBy("region").orderBy(F.unix_date("sale_date"))
    return daily.select(
        "region",
        "sale_date",
        "revenue",
        F.sum("revenue").over(days.rangeBetween(-6, 0)).alias("revenue_7d"),
        F.sum("revenue").over(days.rangeBetween(-7, -7)).alias("revenue_week_earlier"),
    )
