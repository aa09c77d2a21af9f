"""Literal rows turned into a typed relation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def rows_to_table(spark: SparkSession, rows: Sequence[tuple], columns: Sequence[str]) -> DataFrame:
    """Build a relation from tuples and column names, inferring each column's type.

    Integers become ``bigint``, text ``string`` and fractional numbers
    ``double``; every column is nullable.  Types are inferred from all rows, so
    a ``None`` in the first row does not hide a column's type.
    """
    columns = list(columns)
    if not rows:
        return spark.createDataFrame([], ", ".join(f"`{c}` string" for c in columns))
    return spark.createDataFrame(list(rows), columns, samplingRatio=1.0)
