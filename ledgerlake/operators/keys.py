"""Canonical region and category keys, for reports that merge spelling variants.

Source systems send the same region as ``amer-east``, ``AMER-EAST``,
`` amer-east`` or ``emea_isles``, and the same category with a decomposed
accent next to the composed one.  The canonical key is the text in Unicode
normal form C, trimmed of white space and lower-cased; region codes also
write runs of white space or underscores as one hyphen, categories write runs
of white space as one space.

Spark has no Unicode normalisation function, so the key is computed by a
small Arrow-batched Python function.  It runs on the already aggregated rows
(one per stored key), never on the transaction rows, and the merged groups
are re-aggregated from their sums.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from ledgerlake.functions.numbers import divide_round

# Runs of white space (and, in region codes, underscores) and what replaces them.
REGION_GAPS = (r"[\s_]+", "-")
CATEGORY_GAPS = (r"\s+", " ")


def canonical_text(value: str | None, gaps: tuple[str, str]) -> str | None:
    """NFC, trimmed of white space, lower-cased, runs of ``gaps[0]`` written as ``gaps[1]``."""
    if value is None:
        return None
    return re.sub(gaps[0], gaps[1], unicodedata.normalize("NFC", value).strip().lower())


def _canonical_udf(gaps: tuple[str, str]):
    """An Arrow-batched version of ``canonical_text``.

    The function is built here, not at module level, so that it travels to the
    executors by value and needs nothing from this package there.
    """
    pattern, replacement = gaps

    def canonical(values: pd.Series) -> pd.Series:
        import re as re_
        import unicodedata as ud

        gap = re_.compile(pattern)

        def one(v: str) -> str:
            return gap.sub(replacement, ud.normalize("NFC", v).strip().lower())

        return values.map(one, na_action="ignore")

    return pandas_udf(canonical, T.StringType())


canonical_region = _canonical_udf(REGION_GAPS)
canonical_category = _canonical_udf(CATEGORY_GAPS)


def canonical_summary(
    sums: DataFrame,
    keys: Sequence[str] = ("region", "product_category"),
) -> DataFrame:
    """Merge summary rows whose keys differ only in spelling; re-derive the ratio from the merged sums.

    ``sums`` is a summary with ``total_orders`` and ``total_revenue`` per key
    (at most a few thousand rows); blank keys become NULL.
    """
    canon = {"region": canonical_region, "product_category": canonical_category}
    named = []
    for k in keys:
        key = canon[k](F.col(k)) if k in canon else F.col(k)
        named.append(F.when(F.length(key) > 0, key).alias(k))
    merged = sums.groupBy(*named).agg(
        F.sum("total_orders").alias("total_orders"),
        F.sum("total_revenue").alias("total_revenue"),
        F.count(F.lit(1)).alias("variants"),
    )
    return merged.withColumn("avg_order_value", divide_round("total_revenue", "total_orders", 2)).select(
        *keys, "variants", "total_orders", "total_revenue", "avg_order_value"
    )
