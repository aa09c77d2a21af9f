"""Row validation: every row gets its list of reasons; none is dropped.

Rules, checked in this order and each reported at most once:

* ``missing_key``: region or category is NULL or blank after trimming;
* ``missing_measure``: orders or revenue is NULL;
* ``bad_date``: the date text is not a real ``yyyy-MM-dd`` day after trimming;
* ``negative_measure``: orders or revenue is below zero.

Zero orders are valid.  Text values are never changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.dates import sale_day
from ledgerlake.functions.spaces import is_blank

MISSING_KEY = "missing_key"
MISSING_MEASURE = "missing_measure"
BAD_DATE = "bad_date"
NEGATIVE_MEASURE = "negative_measure"
VALID = "valid"
REASONS = (MISSING_KEY, MISSING_MEASURE, BAD_DATE, NEGATIVE_MEASURE)
OUTCOMES = (MISSING_KEY, MISSING_MEASURE, BAD_DATE, NEGATIVE_MEASURE, VALID)



def rule_columns(df: DataFrame) -> dict[str, Column]:
    """One boolean column per rule (true when the rule is broken)."""
    day = sale_day("date")
    return {
        MISSING_KEY: is_blank("region") | is_blank("category"),
        MISSING_MEASURE: F.col("orders").isNull() | F.col("revenue").isNull(),
        BAD_DATE: day.isNull(),
        NEGATIVE_MEASURE: F.coalesce(F.col("orders") < 0, F.lit(False))
        | F.coalesce(F.col("revenue") < 0, F.lit(False)),
    }


def validate(df: DataFrame) -> DataFrame:
    """Adds ``sale_date``, ``reasons`` (array, in rule order) and ``is_valid``.

    ``reasons`` concatenates one-element arrays, one per broken rule; unlike
    filtering NULLs out of an array with a lambda, this stays in generated code.
    """
    rules = rule_columns(df)
    no_reason = F.array().cast("array<string>")
    reasons = F.concat(*[F.when(rules[r], F.array(F.lit(r))).otherwise(no_reason) for r in REASONS])
    return (
        df.withColumn("sale_date", sale_day("date"))
        .withColumn("reasons", reasons)
        .withColumn("is_valid", ~_any(rules.values()))
    )


def _any(conditions) -> Column:
    combined = None
    for cond in conditions:
        combined = cond if combined is None else (combined | cond)
    return combined


def valid_rows(df: DataFrame) -> DataFrame:
    """Only the rows that break no rule, values as stored."""
    return df.where(~_any(rule_columns(df).values()))


def outcome_report(df: DataFrame) -> DataFrame:
    """Rows per outcome: exactly one row for each rule and for ``valid``.

    One pass with conditional counts, then the single result row is turned
    into five; a row with several reasons counts under each.
    """
    rules = rule_columns(df)
    any_broken = _any(rules.values())
    counts = df.agg(
        *[F.count(F.when(rules[r], F.lit(1))).alias(r) for r in REASONS],
        F.count(F.when(~any_broken, F.lit(1))).alias(VALID),
    )
    stacked = F.explode(
        F.array(*[F.struct(F.lit(o).alias("outcome"), F.col(o).cast("bigint").alias("rows")) for o in OUTCOMES])
    )
    return counts.select(stacked.alias("o")).select("o.outcome", "o.rows")
