"""Nested records: JSON text and ordered arrays of structs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def record_json(record: Column, keep_nulls: bool = True) -> Column:
    """Serialise a struct as JSON; NULL fields are written as ``null`` unless dropped."""
    return F.to_json(record, {"ignoreNullFields": "false" if keep_nulls else "true"})


def descending_nulls_last_key(measure: Column, tie: Column) -> Column:
    """Sort key for 'measure descending, NULL last; tie ascending, NULL last'.

    Ascending order of this struct gives the wanted order, so it can sort an
    array with ``sort_array`` without a global sort of the rows.
    """
    return F.struct(
        measure.isNull().alias("m_null"),
        (-measure).alias("m_neg"),
        tie.isNull().alias("t_null"),
        tie.alias("t"),
    )


def ordered_records(sort_key: Column, record: Column) -> Column:
    """Aggregate: collect the non-NULL ``record`` values into one array ordered by ``sort_key``.

    ``collect_list`` has no defined order, so the key travels with each record
    and the array is sorted after collection.
    """
    pair = F.when(record.isNotNull(), F.struct(sort_key.alias("k"), record.alias("r")))
    pairs = F.sort_array(F.collect_list(pair))
    return F.transform(pairs, lambda p: p["r"])


def struct_of(columns: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in columns])
