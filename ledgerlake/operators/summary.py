"""Grouped sums, ratios of sums, roll-ups and headline totals.

Every aggregate here is decomposable (sums, counts, max_by), so Spark computes
a partial aggregate in each task before the shuffle.  A hot key, even one
holding a third of all rows, reaches the shuffle as one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerlake.functions.numbers import divide_round, null_to_zero

SUMMARY_KEYS = ("region", "category")
SUMMARY_COLUMNS = ["region", "product_category", "total_orders", "total_revenue", "avg_order_value"]


def grouped_sums(
    df: DataFrame,
    keys: Sequence[str] = SUMMARY_KEYS,
    orders: str = "orders",
    revenue: str = "revenue",
    row_count: str | None = None,
) -> DataFrame:
    """``total_orders`` and ``total_revenue`` per group; ``category`` is named ``product_category``.

    Group values are compared exactly as stored and NULL forms a group of its
    own.  Sums skip NULLs and are NULL only when every value is NULL.  With
    ``row_count``, a column of that name counts the input rows of each group.
    """
    named = [F.col(k).alias("product_category" if k == "category" else k) for k in keys]
    sums = [
        F.sum(F.col(orders).cast("bigint")).alias("total_orders"),
        F.sum(F.col(revenue).cast("double")).alias("total_revenue"),
    ]
    if row_count:
        sums.append(F.count(F.lit(1)).alias(row_count))
    return df.groupBy(*named).agg(*sums)


def with_average_order_value(sums: DataFrame) -> DataFrame:
    """Adds ``avg_order_value``: the ratio of the sums, never a mean of row ratios."""
    return sums.withColumn("avg_order_value", divide_round("total_revenue", "total_orders", 2))


def summarize(df: DataFrame, keys: Sequence[str] = SUMMARY_KEYS, row_count: str | None = None) -> DataFrame:
    """The sales summary: orders, revenue and average order value per group."""
    return with_average_order_value(grouped_sums(df, keys, row_count=row_count))


def average_order_value(df: DataFrame, keys: Sequence[str] = SUMMARY_KEYS) -> DataFrame:
    """Only the ratio of sums per group."""
    summary = summarize(df, keys)
    named = ["product_category" if k == "category" else k for k in keys]
    return summary.select(*named, "avg_order_value")


def region_rows(summary: DataFrame, revenue: str = "total_revenue", orders: str = "total_orders") -> DataFrame:
    """Roll a region-level-or-finer table up to one ``(region, revenue, orders)`` row per region."""
    return summary.groupBy("region").agg(
        F.sum(F.col(revenue).cast("double")).alias("revenue"),
        F.sum(F.col(orders).cast("bigint")).alias("orders"),
    )


def raw_region_rows(raw: DataFrame) -> DataFrame:
    """Region rows straight from transaction rows."""
    return region_rows(raw, revenue="revenue", orders="orders")


def totals(summary: DataFrame, revenue: str = "total_revenue", orders: str = "total_orders") -> DataFrame:
    """One row of revenue and order totals (NULL when there is nothing to add)."""
    return summary.agg(
        F.sum(F.col(revenue).cast("double")).alias("total_revenue"),
        F.sum(F.col(orders).cast("bigint")).alias("total_orders"),
    )


def headline_metrics(summary: DataFrame) -> DataFrame:
    """Totals with NULL read as zero, and the exact number of distinct non-NULL regions."""
    return summary.agg(
        null_to_zero(F.sum(F.col("total_revenue").cast("double")), 0.0).alias("total_revenue"),
        null_to_zero(F.sum(F.col("total_orders").cast("bigint")), 0).alias("total_orders"),
        F.count_distinct(F.col("region")).alias("unique_regions"),
    )


def distinct_count(df: DataFrame, column: str = "region", alias: str = "unique_regions") -> DataFrame:
    """Exact number of distinct non-NULL values, compared as stored."""
    return df.agg(F.count_distinct(F.col(column)).alias(alias))


def approx_distinct_count(
    df: DataFrame, column: str = "region", alias: str = "unique_regions", log_size: int = 14
) -> DataFrame:
    """HyperLogLog estimate of the distinct non-NULL values; a fixed-size sketch per task."""
    return df.agg(_estimate(df, column, log_size).alias(alias))


def approx_distinct_per_group(
    df: DataFrame, group: str, column: str, alias: str, log_size: int = 14
) -> DataFrame:
    """HyperLogLog estimate per group; sketches merge map-side, so hot groups stay cheap."""
    return df.groupBy(group).agg(_estimate(df, column, log_size).alias(alias))


def _estimate(df: DataFrame, column: str, log_size: int) -> Column:
    values = F.col(column)
    if isinstance(df.select(column).schema[0].dataType, StringType):
        values = F.concat(F.lit("="), values)  # sketches ignore empty strings
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(values, log_size)), F.lit(0).cast("bigint"))


# The region-category summary as SQL text over a relation named ``raw_data``.
# Passing the DataFrame as a keyword of ``spark.sql`` binds the name for this
# statement only, so no session-wide view is created or replaced.
SUMMARY_SQL = """
SELECT region,
       category AS product_category,
       SUM(orders) AS total_orders,
       SUM(revenue) AS total_revenue,
       ROUND(try_divide(SUM(revenue), SUM(orders)), 2) AS avg_order_value
FROM {raw_data}
GROUP BY region, category
"""
