"""Ordering aggregated rows and delivering them within a row cap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def order_by_measure(rows: DataFrame, measure: str = "revenue", key: str = "region") -> DataFrame:
    """Adds ``position`` 1..n: measure descending with NULL last, ties by key ascending, NULL last.

    Meant for aggregated rows (one per key).  The numbering window has no
    partition, so it runs in one task over those rows only.
    """
    order = Window.orderBy(F.col(measure).desc_nulls_last(), F.col(key).asc_nulls_last())
    ranked = rows.withColumn("position", F.row_number().over(order).cast("int"))
    return ranked.select("position", *[c for c in rows.columns])


class ResultTooLarge(RuntimeError):
    """A result had more rows than the caller allowed."""


def fetch_capped(rows: DataFrame, cap: int = 1000) -> DataFrame:
    """Deliver ``rows`` to the caller if there are at most ``cap`` of them, else raise ``ResultTooLarge``.

    The rows are fetched once, and never more than ``cap + 1`` of them, so
    the driver's memory is bounded by the cap and an oversized result is
    refused without computing all of it.  The fetched rows come back as a
    small local relation, so nothing is recomputed when the caller reads it.
    """
    if cap < 0:
        raise ValueError("cap must be non-negative")
    fetched = rows.limit(cap + 1).collect()
    if len(fetched) > cap:
        raise ResultTooLarge(f"result has more than cap={cap} rows")
    return rows.sparkSession.createDataFrame(fetched, rows.schema)
