"""Intermediate results as written tables, so that later steps neither repeat earlier work nor lose it with an executor."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.sources.storage import delete_folder, run_root

#: Spark's setting for deleting a query's shuffle files at its end.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


#: The folders made in each open ``temporary_tables``, innermost last.
_made: ContextVar[tuple[list[str], ...]] = ContextVar("made", default=())


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete what is ``stored`` within at the end; results that are still to be read must be ``lasting``."""
    made: list[str] = []
    token = _made.set((*_made.get(), made))
    try:
        yield
    finally:
        _made.reset(token)
        for folder in made:
            delete_folder(spark, folder)


def stored(df: DataFrame, name: str, lasting: bool = False) -> DataFrame:
    """``df`` written as Parquet in the session's shared folder and read back.

    The shuffle files of the write go at once: nothing reads them again.  A
    ``lasting`` table outlives the innermost ``temporary_tables``, though not the one around it.
    """
    spark = df.sparkSession
    folder = run_root(spark, "llm")
    path = f"{folder}/{name}-{uuid.uuid4().hex}"
    scopes = _made.get()[: -1 if lasting else None]
    if scopes:
        scopes[-1].append(folder)
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        # Zstandard makes smaller files than the default codec, and needs no memory outside the heap for each.
        df.write.option("compression", "zstd").parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
