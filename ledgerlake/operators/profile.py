"""A profile of every column of a table: gaps, distinct values, the commonest value's share and extremes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Texts of up to so many bytes are counted as they are, longer ones by their digest.
_SHORT_TEXT = 32
_MEASURES = {
    "min_number": "double",
    "max_number": "double",
    "min_length": "bigint",
    "max_length": "bigint",
    "earliest": "timestamp_ntz",
    "latest": "timestamp_ntz",
}


def table_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column of ``df``.

    Columns: ``table_name, column_name, rows, nulls, distinct_values`` (not
    NULL), ``top_rows`` (those with the commonest value), the extremes of numbers
    and dates, and the shortest and longest text.  Extremes are NULL for columns of
    other types and for columns without values.  Each column is read twice: once for
    all extremes, and once to count its values, so a task holds those of one column only.
    """
    fields = df.schema.fields
    columns = [F.col(f"`{f.name}`") for f in fields]
    extremes = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[
            F.struct(F.count(c).alias("held"), *_extremes(c, f.dataType)).alias(f"c{n}")
            for n, (c, f) in enumerate(zip(columns, fields, strict=True))
        ],
    )
    each = F.array(*[F.struct(F.lit(n).alias("n"), F.lit(f.name).alias("column_name"), f"c{n}.*") for n, f in enumerate(fields)])
    found = extremes.select("rows", F.inline(each))

    distinct = reduce(DataFrame.unionByName, [_counted(df, c, f.dataType, n) for n, (c, f) in enumerate(zip(columns, fields, strict=True))])
    none = F.lit(0).cast("bigint")
    return found.join(distinct, "n", "left").select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        "rows",
        (F.col("rows") - F.col("held")).alias("nulls"),
        F.coalesce("distinct_values", none).alias("distinct_values"),
        F.coalesce("top_rows", none).alias("top_rows"),
        *_MEASURES,
    )


def _extremes(column: Column, kind: T.DataType) -> list[Column]:
    given = {}
    if isinstance(kind, T.NumericType):
        given = {"min_number": F.min(column), "max_number": F.max(column)}
    elif isinstance(kind, T.StringType):
        given = {"min_length": F.min(F.length(column)), "max_length": F.max(F.length(column))}
    elif isinstance(kind, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        given = {"earliest": F.min(column), "latest": F.max(column)}
    return [given.get(name, F.lit(None)).cast(t).alias(name) for name, t in _MEASURES.items()]


def _counted(df: DataFrame, column: Column, kind: T.DataType, n: int) -> DataFrame:
    """``n, distinct_values, top_rows`` of one column."""
    counts = df.select(_as_key(column, kind).alias("value")).where("value IS NOT NULL")
    counts = counts.groupBy("value").agg(F.count(F.lit(1)).alias("times"))
    return counts.agg(F.lit(n).alias("n"), F.count(F.lit(1)).alias("distinct_values"), F.max("times").alias("top_rows"))


def _as_key(column: Column, kind: T.DataType) -> Column:
    """A short value to group by for each value, equal for equal values only."""
    if isinstance(kind, (T.NumericType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType)):
        return column  # grouping takes 0.0 and -0.0 as one value, and NaN as one
    if isinstance(kind, T.BinaryType):
        return F.sha2(column, 256)
    if isinstance(kind, (T.ArrayType, T.MapType, T.StructType, T.VariantType)):
        column = F.when(column.isNotNull(), F.to_json(F.struct(column), {"ignoreNullFields": "false"}))
    text = column.cast("string").cast("binary")
    # No text holds the byte FF, so none equals a digest.
    digest = F.concat(F.unhex(F.sha2(text, 256)), F.lit(b"\xff"))
    return F.when(F.octet_length(text) > _SHORT_TEXT, digest).otherwise(text)
