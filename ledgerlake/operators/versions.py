"""Latest versions of transactions and current reload requests.

``max_by`` is a decomposable aggregate, so picking the newest row per key does
a partial aggregate in every task instead of sorting all rows by key and time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import sale_day


def latest_version_per_id(df: DataFrame, key: str = "id", version: str = "loaded_at") -> DataFrame:
    """One row per key: the row with the greatest ``version`` (exact repeats collapse)."""
    others = [c for c in df.columns if c != key]
    newest = F.max_by(F.struct(*[F.col(c) for c in others]), F.col(version))
    return df.groupBy(key).agg(newest.alias("__row")).select(key, *[F.col(f"__row.{c}").alias(c) for c in others])


def current_requests(requests: DataFrame) -> DataFrame:
    """Per requested day: the current request (latest ``requested_at``, then larger id).

    Returns ``day``, ``request_id`` and ``superseded_requests``.
    """
    order = F.struct(F.col("requested_at"), F.col("request_id"))
    return requests.groupBy("day").agg(
        F.max_by(F.col("request_id"), order).alias("request_id"),
        (F.count(F.lit(1)) - 1).cast("bigint").alias("superseded_requests"),
    )


def current_reload_per_day(requests: DataFrame, restated: DataFrame) -> DataFrame:
    """Current request per day with the number of replacement rows it brings (0: day empties)."""
    current = current_requests(requests)
    per_request = restated.groupBy("request_id").agg(F.count(F.lit(1)).alias("restated_rows"))
    return current.join(per_request, "request_id", "left").select(
        "day",
        "request_id",
        F.coalesce(F.col("restated_rows"), F.lit(0)).cast("bigint").alias("restated_rows"),
        "superseded_requests",
    )


def with_sale_day(raw: DataFrame, name: str = "day") -> DataFrame:
    return raw.withColumn(name, sale_day("date"))


def rows_after_reloads(raw: DataFrame, requests: DataFrame, restated: DataFrame) -> DataFrame:
    """Raw rows with each requested day replaced by its current request's rows.

    Raw rows keep their parsed sale ``day``; rows whose day is NULL or never
    requested pass through.  Replacement rows are stored under the request's
    day whatever their own date text says.  The requested days go to every task,
    so raw rows are not shuffled; there is one for each calendar day at most,
    a few thousand in ten years.
    """
    current = current_requests(requests).select("day", "request_id")
    kept = with_sale_day(raw).join(F.broadcast(current.select("day")), "day", "left_anti")
    replacement = restated.join(current, "request_id", "inner").select(
        "id", "date", "region", "category", "orders", "revenue", "day"
    )
    columns = ["id", "date", "region", "category", "orders", "revenue", "day"]
    return kept.select(*columns).unionByName(replacement.select(*columns))


def duplicate_report(df: DataFrame, key: str = "id") -> DataFrame:
    """One row: rows, distinct rows, exact repeats, distinct keys and keys restated with other values.

    Rows are first collapsed by their full content (shuffled on a hash of the
    whole row, so many versions of one hot key still spread over tasks), then
    counted per key with map-side partial counts.
    """
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    per_key = versions.groupBy(key).agg(
        F.count(F.lit(1)).alias("__versions"), F.sum("__copies").alias("__rows")
    )
    return per_key.agg(
        F.coalesce(F.sum("__rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("__versions"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.coalesce(F.sum(F.col("__rows") - F.col("__versions")), F.lit(0)).cast("bigint").alias("repeated_rows"),
        F.count(F.lit(1)).cast("bigint").alias("ids"),
        F.count(F.when(F.col("__versions") > 1, F.lit(1))).cast("bigint").alias("restated_ids"),
    )


def reload_impact(raw: DataFrame, requests: DataFrame, restated: DataFrame) -> DataFrame:
    """Per requested day: what the table holds now and what the current reload will put there.

    Both sides are aggregated to one row per day before they meet, so the
    joins are between a few hundred rows whatever the table's size.
    """
    current = current_requests(requests).select("day", "request_id")
    before = with_sale_day(raw).groupBy("day").agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.sum(F.col("revenue").cast("double")).alias("revenue_before"),
    )
    after = (
        restated.join(current, "request_id", "inner")
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("rows_after"), F.sum(F.col("revenue").cast("double")).alias("revenue_after"))
    )
    joined = current.join(before, "day", "left").join(after, "day", "left")
    return joined.select(
        "day",
        "request_id",
        F.coalesce("rows_before", F.lit(0)).cast("bigint").alias("rows_before"),
        "revenue_before",
        F.coalesce("rows_after", F.lit(0)).cast("bigint").alias("rows_after"),
        "revenue_after",
    )


def table_diff(production: DataFrame, development: DataFrame) -> DataFrame:
    """Rows that occur a different number of times in two tables of the same columns, with both numbers.

    Both tables are counted in one aggregate over whole rows, which finds NULLs
    equal and combines repeated rows before the shuffle.
    """
    columns = production.columns
    both = production.withColumn("__developed", F.lit(0)).unionByName(development.withColumn("__developed", F.lit(1)))
    counts = both.groupBy(*columns).agg(
        F.sum(1 - F.col("__developed")).cast("bigint").alias("production_rows"),
        F.sum("__developed").cast("bigint").alias("development_rows"),
    )
    return counts.where("production_rows <> development_rows")


HISTORY_VALUES = ["date", "region", "category", "orders", "revenue"]


def version_history(deliveries: DataFrame, arrival: str = "arrived_at", values: Sequence[str] = HISTORY_VALUES) -> DataFrame:
    """Every version of each id with the time in which it held: ``id, version, values, valid_from, valid_to``.

    A delivery that repeats the values in force makes no version.  Of several
    deliveries at one moment the greatest counts, by orders, revenue, region,
    category and date.  They are put together before the shuffle, so repeats
    cost little.
    """
    rank = [c for c in ("orders", "revenue", "region", "category", "date") if c in values]
    rank += [c for c in values if c not in rank]
    moments = deliveries.groupBy("id", F.col(arrival).alias("valid_from")).agg(F.max(F.struct(*rank)).alias("held"))
    in_order = Window.partitionBy("id").orderBy("valid_from")
    first = F.row_number().over(in_order) == 1
    changed = moments.withColumn("new", first | ~F.col("held").eqNullSafe(F.lag("held").over(in_order))).where("new")
    return changed.select(
        "id",
        F.row_number().over(in_order).alias("version"),
        *[F.col(f"held.{c}").alias(c) for c in values],
        "valid_from",
        F.lead("valid_from").over(in_order).alias("valid_to"),
    )
