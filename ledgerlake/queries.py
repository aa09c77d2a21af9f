"""Ready-to-run sales reports over a folder of Parquet tables.

Every function here takes ``(spark, data_dir)``, reads the tables it needs
from ``data_dir`` and returns a DataFrame.  Jobs that store tables write them
under a fresh folder in the session's shared checkpoint location and read the
stored result back, so the returned rows are what a reader of the table sees.

Run parameters (the as-of time, the repository id) default to the values
below and can be overridden by keyword.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.dates import day_text, iso_timestamp_text, previous_day_bounds, sale_day
from ledgerlake.functions.numbers import as_double, as_long, divide_round, null_to_zero, round_half_even_exact
from ledgerlake.functions.records import record_json
from ledgerlake.functions.text import as_of_label, as_of_subtitle, money_text, qualified_name
from ledgerlake.operators import keys, ordering, profile, summary, validation, versions, windows
from ledgerlake.plans import charts, consolidation, history, jobs, loads, reloads
from ledgerlake.sources import feed as feed_source
from ledgerlake.sources.lakehouse import Lakehouse
from ledgerlake.sources.storage import run_root, run_tag
from ledgerlake.sources.tables import (
    CHANNEL_BATCHES,
    RAW_COLUMNS,
    RAW_TRANSACTIONS,
    RELOAD_REQUESTS,
    RESTATED_ROWS,
    TRANSACTION_FEED,
    read_table,
    table_path,
)
from ledgerlake.streaming import jobs as streams

# The daily run happens at 02:00 UTC; reports default to this run.
DEFAULT_AS_OF = datetime(2024, 3, 16, 2, 0, 0)
DEFAULT_REPO_ID = "sales-reporting"
DEFAULT_ENVIRONMENT = "development"
# Days replayed by the incremental extract, out of order and with a repeat.
DEFAULT_INCREMENTAL_DAYS = (date(2024, 3, 2), date(2024, 3, 1), date(2024, 3, 2), date(2024, 3, 5))
SOURCE_TABLES = (RAW_TRANSACTIONS, TRANSACTION_FEED, CHANNEL_BATCHES, RELOAD_REQUESTS, RESTATED_ROWS)
RAW_NAME = f"{jobs.SALES}.{jobs.RAW_TABLE}"


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RAW_TRANSACTIONS)


def _lake(spark: SparkSession, job: str, environment: str = DEFAULT_ENVIRONMENT) -> Lakehouse:
    return Lakehouse(spark, run_root(spark, job), environment=environment, tag=run_tag())


def _as_of_day(as_of: datetime | date) -> date:
    return as_of.date() if isinstance(as_of, datetime) else as_of


def _region_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.region_records(summary.raw_region_rows(_raw(spark, data_dir)))


# ------------------------------------------------------------------ aggregates
def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in the raw table, repeats and NULL-bearing rows included."""
    return _raw(spark, data_dir).agg(F.count(F.lit(1)).alias("rows"))


def grouped_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.grouped_sums(_raw(spark, data_dir))


def ratio_of_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.average_order_value(_raw(spark, data_dir))


def global_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals over the region-category summary (equal to totals over the raw rows)."""
    return summary.totals(summary.grouped_sums(_raw(spark, data_dir)))


def distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.distinct_count(_raw(spark, data_dir), "region", "unique_regions")


def approx_distinct_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.approx_distinct_count(_raw(spark, data_dir), "region", "unique_regions")


def approx_distinct_ids_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.approx_distinct_per_group(_raw(spark, data_dir), "region", "id", "distinct_ids")


def region_reaggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region rows rolled up from the region-category summary."""
    return summary.region_rows(summary.grouped_sums(_raw(spark, data_dir)))


def totals_of_rounded(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.rounded_totals(_region_data(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.monthly_revenue(_raw(spark, data_dir))


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary per parsed sale day, region and category."""
    rows = _raw(spark, data_dir).withColumn("sale_date", sale_day("date"))
    return summary.summarize(rows, ("sale_date", "region", "category"))


def validated_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.summarize(validation.valid_rows(_raw(spark, data_dir))).select(*summary.SUMMARY_COLUMNS)


def window_summary(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Summary of the rows that arrived during the previous UTC day."""
    arrived = windows.previous_day_arrivals(_raw(spark, data_dir), as_of)
    return summary.summarize(arrived).select(*summary.SUMMARY_COLUMNS)


def summary_after_reloads(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = versions.rows_after_reloads(
        _raw(spark, data_dir),
        read_table(spark, data_dir, RELOAD_REQUESTS),
        read_table(spark, data_dir, RESTATED_ROWS),
    )
    return summary.summarize(rows).select(*summary.SUMMARY_COLUMNS)


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each region's daily revenue moves, stored as a table for analysts."""
    lake = _lake(spark, "revenue_trend")
    lake.create_namespace("analytics")
    lake.replace(windows.revenue_trend(_raw(spark, data_dir)), "analytics.revenue_trend")
    return lake.table("analytics.revenue_trend")


def environment_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """What applying the day reloads in development changes against the table in production."""
    raw = _raw(spark, data_dir)
    reloaded = versions.rows_after_reloads(
        raw, read_table(spark, data_dir, RELOAD_REQUESTS), read_table(spark, data_dir, RESTATED_ROWS)
    )
    tables = {"production": raw.withColumn("day", sale_day("date")), "development": reloaded}
    stored = []
    for environment, rows in tables.items():
        lake = _lake(spark, "environment_diff", environment)
        lake.create_namespace(jobs.SALES)
        lake.replace(rows.select("id", "day", "region", "category", "orders", "revenue"), RAW_NAME)
        stored.append(lake.table(RAW_NAME))
    return versions.table_diff(*stored)


def channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary by region, category and sales channel over raw rows plus channel batches."""
    raw = _raw(spark, data_dir).select("region", "category", "orders", "revenue", F.lit(None).cast("string").alias("channel"))
    batches = read_table(spark, data_dir, CHANNEL_BATCHES).select("region", "category", "orders", "revenue", "channel")
    rows = raw.unionByName(batches.withColumn("orders", F.col("orders").cast("bigint")))
    return summary.summarize(rows, ("region", "category", "channel")).select(
        "region", "product_category", "channel", "total_orders", "total_revenue", "avg_order_value"
    )


# --------------------------------------------------------------- orderings etc.
def order_by_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    return ordering.order_by_measure(summary.raw_region_rows(_raw(spark, data_dir)))


def result_fetch(spark: SparkSession, data_dir: str, cap: int = 1000) -> DataFrame:
    return ordering.fetch_capped(order_by_measure(spark, data_dir), cap)


def latest_version_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.latest_version_per_id(_raw(spark, data_dir)).select(*RAW_COLUMNS)


def current_reload_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.current_reload_per_day(
        read_table(spark, data_dir, RELOAD_REQUESTS), read_table(spark, data_dir, RESTATED_ROWS)
    )


# ------------------------------------------------------------------ projections
def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    return _raw(spark, data_dir).select(
        "region", F.col("category").alias("product_category"), "orders", "revenue"
    )


def daily_window_filter(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return windows.previous_day_arrivals(_raw(spark, data_dir), as_of).select(*RAW_COLUMNS)


def clean_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row with its reasons; valid and rejected rows stored as two tables.

    One write partitioned by ``is_valid`` stores both; the valid table and the
    quarantine table are its two partitions.
    """
    lake = _lake(spark, "clean_validate")
    checked = validation.validate(_raw(spark, data_dir))
    lake.create_table(checked, "sales.validated_transactions", partition_by=["is_valid"])
    base = lake.qualified("sales.validated_transactions")
    lake.spark.sql(
        f"CREATE OR REPLACE VIEW {lake.qualified('sales.valid_transactions')} AS SELECT * FROM {base} WHERE is_valid"
    )
    lake.spark.sql(
        f"CREATE OR REPLACE VIEW {lake.qualified('sales.rejected_transactions')} AS "
        f"SELECT * FROM {base} WHERE NOT is_valid"
    )
    stored = lake.table("sales.valid_transactions").unionByName(lake.table("sales.rejected_transactions"))
    return stored.select(*RAW_COLUMNS, "sale_date", "reasons", "is_valid")


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.outcome_report(_raw(spark, data_dir))


# ----------------------------------------------------------- scalar functions
def divide_round_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _raw(spark, data_dir).select("id", divide_round("revenue", "orders", 2).alias("unit_value"))


def display_round(spark: SparkSession, data_dir: str) -> DataFrame:
    regions = summary.raw_region_rows(_raw(spark, data_dir))
    return regions.select("region", round_half_even_exact("revenue", 2).alias("display_revenue"))


def null_to_zero_query(spark: SparkSession, data_dir: str) -> DataFrame:
    regions = summary.raw_region_rows(_raw(spark, data_dir))
    return regions.select(
        "region",
        null_to_zero("revenue", 0.0).alias("revenue"),
        null_to_zero("orders", 0).cast("bigint").alias("orders"),
    )


def numeric_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    batches = read_table(spark, data_dir, CHANNEL_BATCHES)
    return batches.select("id", "batch_id", as_long("orders").alias("orders"), as_double("revenue").alias("revenue"))


def utc_day_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_table(spark, data_dir, RELOAD_REQUESTS)
    start, end = previous_day_bounds("requested_at")
    return requests.select("request_id", start.alias("window_start"), end.alias("window_end"))


def date_text(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_table(spark, data_dir, RELOAD_REQUESTS)
    return requests.select(
        "request_id",
        iso_timestamp_text("requested_at").alias("requested_text"),
        day_text("day").alias("day_text"),
    )


def label_text(spark: SparkSession, data_dir: str, table: str = jobs.RAW_TABLE) -> DataFrame:
    requests = read_table(spark, data_dir, RELOAD_REQUESTS)
    day = F.to_date("requested_at")
    return requests.select(
        "request_id",
        as_of_label(day).alias("label"),
        as_of_subtitle(day).alias("subtitle"),
        qualified_name(jobs.SALES, table).alias("table_name"),
    )


def money_text_query(spark: SparkSession, data_dir: str) -> DataFrame:
    regions = summary.raw_region_rows(_raw(spark, data_dir))
    return regions.select("region", money_text("revenue").alias("revenue_text"))


def record_json_query(spark: SparkSession, data_dir: str, execution_id: str = "local-run") -> DataFrame:
    """The transform run record as JSON, computed in one pass over the raw rows."""
    raw = _raw(spark, data_dir)
    groups = raw.groupBy("region", "category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("revenue").cast("double")).alias("total_revenue"),
        F.sum(F.col("orders").cast("bigint")).alias("total_orders"),
    )
    record = groups.agg(
        F.lit("success").alias("status"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("records_input"),
        F.count(F.lit(1)).cast("bigint").alias("records_output"),
        null_to_zero(F.sum("total_revenue"), 0.0).alias("total_revenue"),
        null_to_zero(F.sum("total_orders"), 0).cast("bigint").alias("total_orders"),
        F.count_distinct("region").cast("bigint").alias("unique_regions"),
        F.lit(execution_id).alias("execution_id"),
    )
    return jobs.transform_record_json(record)


def record_array(spark: SparkSession, data_dir: str) -> DataFrame:
    return _region_data(spark, data_dir)


# ----------------------------------------------------------------------- charts
def metric_tile(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return charts.metric_tile(_region_data(spark, data_dir), _as_of_day(as_of))


def bar_dataset(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return charts.bar_dataset(_region_data(spark, data_dir), _as_of_day(as_of))


def table_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.table_dataset(_region_data(spark, data_dir))


def line_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.line_dataset(_raw(spark, data_dir))


def pie_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.pie_dataset(_raw(spark, data_dir))


def monthly_revenue_chart(
    spark: SparkSession, data_dir: str, repo_id: str = DEFAULT_REPO_ID, viz_id: str = "monthly-revenue"
) -> DataFrame:
    """Publish the monthly revenue bar chart as a single chart document; return the chart."""
    lake = _lake(spark, "monthly_revenue_chart")
    chart = charts.monthly_revenue_chart(_raw(spark, data_dir))
    document = chart.select(
        record_json(
            F.struct("type", "title", F.col("x_key").alias("xKey"), "series", "data"), keep_nulls=True
        ).alias("document")
    )
    lake.store_document(document, repo_id, viz_id)
    stored = lake.read_document(repo_id, viz_id)
    parsed = stored.select(
        F.from_json(
            "document",
            "type string, title string, xKey string, "
            "series array<struct<key:string,label:string,color:string>>, "
            "data array<struct<month:string,revenue:double>>",
        ).alias("c")
    )
    return parsed.select("c.type", "c.title", F.col("c.xKey").alias("x_key"), "c.series", "c.data")


def sales_dashboard(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return jobs.dashboard_from_summary(summary.grouped_sums(_raw(spark, data_dir)), _as_of_day(as_of))


def dashboard_json_sink(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    repo_id: str = DEFAULT_REPO_ID,
    environment: str = DEFAULT_ENVIRONMENT,
    viz_id: str = jobs.DASHBOARD_VIZ_ID,
) -> DataFrame:
    """Store the dashboard document under repository, environment and viz id; return it."""
    lake = _lake(spark, "dashboard_json_sink", environment)
    dashboard = sales_dashboard(spark, data_dir, as_of)
    lake.store_document(charts.dashboard_document(dashboard), repo_id, viz_id)
    stored = lake.read_document(repo_id, viz_id)
    return stored.select(
        F.lit(repo_id).alias("repo_id"), F.lit(environment).alias("environment"), F.lit(viz_id).alias("viz_id"), "document"
    )


def dashboard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard of every daily run that the raw rows have seen, read back from the stored documents."""
    lake, raw = _lake(spark, "dashboard_history"), _raw(spark, data_dir)
    history.store_dashboards(lake, raw, *history.run_days(raw))
    return history.read_dashboards(lake)


def channel_charts(batches: DataFrame, feed: DataFrame) -> list[charts.UserChart]:
    """A dashboard of what the channels sold and how many feed messages came each day."""
    by_channel = batches.groupBy("channel").agg(
        F.sum(F.col("revenue").cast("double")).alias("revenue"), F.sum(F.col("orders").cast("bigint")).alias("orders")
    )
    in_order = by_channel.orderBy(F.asc_nulls_last("channel"))
    messages = feed.groupBy(day_text(F.to_date("received_at")).alias("day")).agg(F.count(F.lit(1)).alias("messages"))
    revenue, counted = [charts.REVENUE_SERIES], [("messages", "Messages", charts.ORDERS_SERIES[2])]
    total = by_channel.agg(F.sum("revenue").alias("revenue"))
    return [
        charts.UserChart("metric", total, "Channel Revenue", value="revenue", unit="USD"),
        charts.UserChart("pie", in_order, "Revenue by Channel", x_key="channel", series=revenue),
        charts.UserChart("line", messages.orderBy("day"), "Feed Messages", "Per UTC day", x_key="day", series=counted),
        charts.UserChart("table", in_order, "Channels"),
    ]


def custom_dashboard(
    spark: SparkSession,
    data_dir: str,
    user_charts: list[charts.UserChart] | None = None,
    repo_id: str = DEFAULT_REPO_ID,
    viz_id: str = "channel-dashboard",
) -> DataFrame:
    """Publish a user's charts, or those of the sales channels, under a viz id; return the stored charts."""
    if user_charts is None:
        user_charts = channel_charts(*(read_table(spark, data_dir, t) for t in (CHANNEL_BATCHES, TRANSACTION_FEED)))
    return jobs.publish_charts(_lake(spark, "custom_dashboard"), user_charts, repo_id, viz_id)


# ------------------------------------------------------------------------- jobs
def extract_job(
    spark: SparkSession, data_dir: str, *args: str, execution_id: str | None = None
) -> DataFrame:
    """Replace ``sales.<table>`` with the raw rows; positional args are the table and dataset names."""
    table = args[0] if args else jobs.RAW_TABLE
    dataset = args[1] if len(args) > 1 else None
    lake = _lake(spark, "extract_job")
    run = jobs.RunContext.from_session(spark, "extract")
    if execution_id:
        run = jobs.RunContext(execution_id=execution_id, task="extract")
    return jobs.extract(lake, _raw(spark, data_dir), table, dataset, run)


def transform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = _lake(spark, "transform_job")
    lake.replace(_raw(spark, data_dir), RAW_NAME)
    return jobs.transform(lake, RAW_NAME, jobs.SUMMARY_TABLE, jobs.RunContext.from_session(spark, "transform"))


def daily_etl(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, repo_id: str = DEFAULT_REPO_ID
) -> DataFrame:
    lake = _lake(spark, "daily_etl")
    run = jobs.RunContext.from_session(spark, "daily_etl")
    return jobs.daily_etl(lake, _raw(spark, data_dir), _as_of_day(as_of), repo_id, run)


def run_context(spark: SparkSession, data_dir: str, task: str = "extract") -> DataFrame:
    """The rows a task read, tagged with the run identity found in the session's settings."""
    read = _raw(spark, data_dir).agg(F.count(F.lit(1)).alias("rows_read"))
    return jobs.tag_run(read, jobs.RunContext.from_session(spark, task))


def table_scan(spark: SparkSession, data_dir: str, name: str = RAW_NAME) -> DataFrame:
    """Store the raw rows under ``name`` and read the whole table back by name in SQL."""
    lake = _lake(spark, "table_scan")
    lake.replace(_raw(spark, data_dir), name)
    return spark.sql(f"SELECT * FROM {lake.qualified(name)}")


def table_replace(spark: SparkSession, data_dir: str, name: str = RAW_NAME) -> DataFrame:
    """Write the raw rows into ``name`` twice; the second write replaces the first."""
    lake = _lake(spark, "table_replace")
    raw = _raw(spark, data_dir)
    lake.replace(raw, name)
    lake.replace(raw, name)
    return lake.table(name)


def sql_over_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The region-category summary written as SQL text over the named raw relation."""
    return spark.sql(summary.SUMMARY_SQL, raw_data=_raw(spark, data_dir))


def namespaced_tables(
    spark: SparkSession,
    data_dir: str,
    environment: str = DEFAULT_ENVIRONMENT,
    namespaces: tuple[str, ...] = ("sales", "analytics"),
) -> DataFrame:
    """Create the declared namespaces in one environment and store the raw table there.

    Reports tables and rows per namespace; other environments are untouched.
    """
    lake = _lake(spark, "namespaced_tables", environment)
    for namespace in namespaces:
        lake.create_namespace(namespace)
    lake.replace(_raw(spark, data_dir), RAW_NAME)
    # One row per table from the catalog listing, unioned with the stored rows'
    # counts; nothing is counted on the driver.
    per_table = [
        lake.table(f"{namespace}.{t}").agg(
            F.lit(namespace).alias("namespace"), F.lit(1).cast("bigint").alias("tables"), F.count(F.lit(1)).alias("rows")
        )
        for namespace in namespaces
        for t in lake.tables(namespace)
    ]
    declared = spark.createDataFrame([(n, 0, 0) for n in namespaces], "namespace string, tables bigint, rows bigint")
    for counted in per_table:
        declared = declared.unionByName(counted)
    return declared.groupBy("namespace").agg(
        F.sum("tables").cast("bigint").alias("table_count"), F.sum("rows").cast("bigint").alias("row_count")
    ).select(F.lit(environment).alias("environment"), "namespace", "table_count", "row_count")


def table_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user's step, ``summarize`` with its grouping keys as a positional argument."""
    return jobs.table_function(_raw(spark, data_dir), summary.summarize, ("region", "category"))


def run_incremental_extract(
    spark: SparkSession, data_dir: str, days: tuple[date, ...] = DEFAULT_INCREMENTAL_DAYS
) -> DataFrame:
    """Run the incremental extract for each day in turn and read the loaded table back."""
    lake = _lake(spark, "run_incremental_extract")
    raw = _raw(spark, data_dir)
    table = "sales.raw_arrivals"
    for day in days:
        jobs.run_incremental_extract(lake, raw, day, table)
    return lake.table(table).select(*RAW_COLUMNS, "load_day")


def incremental_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = _lake(spark, "incremental_daily_load")
    table = loads.incremental_daily_load(
        lake,
        _raw(spark, data_dir),
        read_table(spark, data_dir, RELOAD_REQUESTS),
        read_table(spark, data_dir, RESTATED_ROWS),
    )
    return table.select("id", "day", "region", "category", "orders", "revenue")


def schema_evolving_append(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = _lake(spark, "schema_evolving_append")
    return loads.schema_evolving_append(lake, _raw(spark, data_dir), read_table(spark, data_dir, CHANNEL_BATCHES))


def schema_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = _lake(spark, "schema_rewrite")
    return loads.schema_rewrite(lake, _raw(spark, data_dir)).select(
        "id", "date", "region", "product_category", "orders", "revenue"
    )


def widen_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """The channel batches with their orders widened to 64 bits, and the raw rows appended."""
    lake = _lake(spark, "widen_column")
    return loads.widen_column(lake, read_table(spark, data_dir, CHANNEL_BATCHES), _raw(spark, data_dir))


def consolidate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current row of every transaction, whichever source delivered it."""
    feed, batches = (read_table(spark, data_dir, t) for t in (TRANSACTION_FEED, CHANNEL_BATCHES))
    return consolidation.consolidate_sources(_lake(spark, "consolidate_sources"), _raw(spark, data_dir), feed, batches)


def expire_table_versions(spark: SparkSession, data_dir: str, keep: int = 3) -> DataFrame:
    """Replace a table by each month's arrivals in turn, restore its first version, expire old ones, and list all.

    ``rows`` are read back from the versions that are left.
    """
    lake = _lake(spark, "expire_table_versions")
    made = loads.replace_by_month(lake, _raw(spark, data_dir), "loaded_at", RAW_NAME)
    if not made:
        return spark.createDataFrame([], _VERSION_SCHEMA)
    lake.restore_version(RAW_NAME, next(iter(made.values())))
    lake.expire_versions(RAW_NAME, keep)
    kept, in_use = set(lake.versions(RAW_NAME)), lake.version_in_use(RAW_NAME)
    rows = [(n, month, v == in_use, v in kept) for n, (month, v) in enumerate(made.items(), start=1)]
    listed = spark.createDataFrame(rows, "version int, loaded_month date, is_current boolean, is_kept boolean")
    counts = None
    for n, version in enumerate(made.values(), start=1):
        if version in kept:
            stored = lake.read_version(RAW_NAME, version).agg(F.lit(n).alias("version"), F.count(F.lit(1)).alias("rows"))
            counts = stored if counts is None else counts.unionByName(stored)
    return listed.join(counts, "version", "left").select(*[f.split()[0] for f in _VERSION_SCHEMA.split(", ")])


_VERSION_SCHEMA = "version int, loaded_month date, is_current boolean, is_kept boolean, rows bigint"


def compact_table(spark: SparkSession, data_dir: str, rows_per_file: int = 5_000_000) -> DataFrame:
    """What merging the small files of monthly appends does to each day of the table."""
    return loads.compact_table(_lake(spark, "compact_table"), _raw(spark, data_dir), rows_per_file)


def transaction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each transaction and when it held, stored as a table."""
    lake, columns = _lake(spark, "transaction_history"), ["id", *versions.HISTORY_VALUES]
    raw = _raw(spark, data_dir).select(*columns, F.col("loaded_at").alias("arrived_at"))
    batches = read_table(spark, data_dir, CHANNEL_BATCHES).select(*columns, F.col("batch_loaded_at").alias("arrived_at"))
    lake.replace(versions.version_history(raw.unionByName(batches)), "sales.transaction_history")
    return lake.table("sales.transaction_history")


def reload_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each month's batch of day reloads did to the table."""
    requests, restated = (read_table(spark, data_dir, t) for t in (RELOAD_REQUESTS, RESTATED_ROWS))
    return reloads.reload_batches(_lake(spark, "reload_batches"), _raw(spark, data_dir), requests, restated)


def summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the stored summary moved when it was refreshed after the day reloads."""
    requests, restated = (read_table(spark, data_dir, t) for t in (RELOAD_REQUESTS, RESTATED_ROWS))
    return reloads.refresh_summary(_lake(spark, "summary_refresh"), _raw(spark, data_dir), requests, restated)


def distinct_ids_by_range(
    spark: SparkSession, data_dir: str, ranges: list[tuple[date, date]] | None = None
) -> DataFrame:
    """About how many distinct transactions each range of sale days holds; by default all ranges of whole months."""
    lake = _lake(spark, "distinct_ids_by_range")
    reloads.store_id_sketches(lake, _raw(spark, data_dir))
    if ranges is None:
        return reloads.distinct_ids(lake, reloads.month_ranges(lake))
    return reloads.distinct_ids(lake, spark.createDataFrame(ranges, "first_day date, last_day date"))


# ------------------------------------------------------------------------- feed
def feed_parse_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_source.outcome_counts(feed_source.parse_feed(read_table(spark, data_dir, TRANSACTION_FEED)))


def _extract_feed(spark: SparkSession, data_dir: str, lake: Lakehouse) -> None:
    parsed = feed_source.parse_feed(read_table(spark, data_dir, TRANSACTION_FEED))
    lake.create_table(parsed, "sales.feed_messages", partition_by=["outcome"])
    base = lake.qualified("sales.feed_messages")
    spark.sql(
        f"CREATE OR REPLACE VIEW {lake.qualified('sales.feed_transactions')} AS "
        f"SELECT {', '.join(feed_source.PARSED_COLUMNS)} FROM {base} WHERE outcome = '{feed_source.ACCEPTED}'"
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {lake.qualified('sales.feed_quarantine')} AS "
        f"SELECT feed_offset, received_at, source, outcome AS reason FROM {base} "
        f"WHERE outcome <> '{feed_source.ACCEPTED}'"
    )


def feed_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed once; accepted rows and quarantined messages land in two tables."""
    lake = _lake(spark, "feed_extract_job")
    _extract_feed(spark, data_dir, lake)
    return lake.table("sales.feed_transactions")


def feed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the accepted feed rows, then summarise the stored rows."""
    lake = _lake(spark, "feed_summary")
    _extract_feed(spark, data_dir, lake)
    return summary.summarize(lake.table("sales.feed_transactions")).select(*summary.SUMMARY_COLUMNS)


# -------------------------------------------------------------------- streaming
# Files taken per micro-batch: bounds a batch's size and how much a restart redoes.
STREAM_FILES_PER_TRIGGER = 64


def _stream_source(
    spark: SparkSession, data_dir: str, table: str, files_per_trigger: int | None = STREAM_FILES_PER_TRIGGER
) -> DataFrame:
    """Stream one table of the folder: its own folder of files, or its single file."""
    path = table_path(data_dir, table)
    schema = spark.read.parquet(path).schema
    if streams.is_folder(spark, path):
        return streams.file_stream(spark, path, schema, files_per_trigger=files_per_trigger)
    return streams.file_stream(spark, data_dir, schema, f"{table}.parquet", files_per_trigger)


def _run_twice(start) -> None:
    """Run to the end of the available input, then restart from the checkpoint once more.

    The second run finds nothing new, which shows a restart neither loses nor
    repeats rows.
    """
    for _ in range(2):
        streams.run(start())


def stream_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = _lake(spark, "stream_summary")
    checkpoint = f"{lake.root}/checkpoints/summary"
    _run_twice(
        lambda: streams.maintain_table(
            streams.summary_stream(_stream_source(spark, data_dir, RAW_TRANSACTIONS)),
            lake,
            jobs.SUMMARY_TABLE,
            checkpoint,
        )
    )
    return lake.table(jobs.SUMMARY_TABLE)


def stream_headline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = _lake(spark, "stream_headline_metrics")
    checkpoint = f"{lake.root}/checkpoints/headline"
    _run_twice(
        lambda: streams.maintain_table(
            streams.region_totals_stream(_stream_source(spark, data_dir, RAW_TRANSACTIONS)),
            lake,
            "sales.headline_metrics",
            checkpoint,
            finish=streams.headline_from_regions,
        )
    )
    return lake.table("sales.headline_metrics")


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = _lake(spark, "stream_daily_revenue")
    checkpoint = f"{lake.root}/checkpoints/daily"
    _run_twice(
        lambda: streams.maintain_table(
            streams.daily_revenue_stream(_stream_source(spark, data_dir, RAW_TRANSACTIONS)),
            lake,
            "sales.daily_revenue",
            checkpoint,
        )
    )
    return lake.table("sales.daily_revenue")


def stream_day_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = _lake(spark, "stream_day_partition_load")
    path = lake.location("sales.raw_by_day")
    checkpoint = f"{lake.root}/checkpoints/by_day"
    _run_twice(
        lambda: streams.append_to_files(
            streams.day_partitioned_rows(_stream_source(spark, data_dir, RAW_TRANSACTIONS)),
            path,
            checkpoint,
            partition_by=("day",),
            cluster=True,
        )
    )
    raw = read_table(spark, data_dir, RAW_TRANSACTIONS)
    streams.register_view(lake, "sales.raw_by_day", path, streams.day_partitioned_rows(raw).schema)
    return lake.table("sales.raw_by_day").select(*RAW_COLUMNS, "day")


def feed_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = _lake(spark, "feed_stream_ingest")
    path = lake.location("sales.feed_messages")
    checkpoint = f"{lake.root}/checkpoints/feed"
    _run_twice(
        lambda: streams.append_to_files(
            streams.parsed_feed_stream(_stream_source(spark, data_dir, TRANSACTION_FEED)),
            path,
            checkpoint,
            partition_by=("outcome",),
        )
    )
    parsed = streams.parsed_feed_stream(read_table(spark, data_dir, TRANSACTION_FEED))
    streams.register_feed_tables(lake, path, "sales.feed_transactions", "sales.feed_quarantine", parsed.schema)
    return lake.table("sales.feed_transactions")


def feed_deduplicated_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed summary with each redelivered payload counted once, at its first delivery."""
    once = feed_source.first_deliveries(read_table(spark, data_dir, TRANSACTION_FEED))
    return summary.summarize(once, row_count="messages").select(
        "region", "product_category", "messages", "total_orders", "total_revenue", "avg_order_value"
    )


# ------------------------------------------------------------------ data quality
def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sale day: rows, rows on time for the daily run, late rows and revenue, and the worst delay."""
    return windows.lateness_by_sale_day(_raw(spark, data_dir))


def region_revenue_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region totals as each daily run knew them, from the rows loaded before its day."""
    return windows.region_totals_by_run(_raw(spark, data_dir))


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeats and restated transaction ids in the raw table."""
    return versions.duplicate_report(_raw(spark, data_dir))


def reload_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested day: rows and revenue stored now, and what the current reload brings."""
    return versions.reload_impact(
        _raw(spark, data_dir),
        read_table(spark, data_dir, RELOAD_REQUESTS),
        read_table(spark, data_dir, RESTATED_ROWS),
    )


def table_profile(spark: SparkSession, data_dir: str, tables: tuple[str, ...] = SOURCE_TABLES) -> DataFrame:
    """Gaps, distinct values, commonest values and extremes of every column of some tables."""
    profiles = [profile.table_profile(read_table(spark, data_dir, t), t) for t in tables]
    return reduce(DataFrame.unionByName, profiles)


def canonical_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The region and category summary with spelling variants of a key merged into one row."""
    return keys.canonical_summary(summary.grouped_sums(_raw(spark, data_dir)))


# ------------------------------------------------------------------------------
# The result of each report that plain SQL can state, written as a DuckDB
# statement over views named after the tables.  Tests compare each report with
# its statement; doubles are compared with a tolerance and ratios may differ
# by one cent where the exact quotient sits on a half cent.

# The white space trimmed from text, as a regular expression class.
WHITE_SPACE_CHARS = (
    "\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
)
WHITE_SPACE_CLASS = f"[{WHITE_SPACE_CHARS}]"

# Sale day: trimmed text that is exactly yyyy-MM-dd and names a real day.
SALE_DAY_SQL = (
    f"try_strptime(nullif(regexp_extract(date, '^{WHITE_SPACE_CLASS}*([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})"
    f"{WHITE_SPACE_CLASS}*$', 1), ''), '%Y-%m-%d')::DATE"
)

_ARRIVAL_START = (DEFAULT_AS_OF.replace(hour=0, minute=0, second=0, microsecond=0)).isoformat(sep=" ")


def _summary_sql(source: str, keys: str = "region, category", named: str = "region, category AS product_category") -> str:
    return f"""
SELECT {named},
       SUM(orders)::BIGINT AS total_orders,
       SUM(revenue)::DOUBLE AS total_revenue,
       ROUND(SUM(revenue)::DOUBLE / NULLIF(SUM(orders), 0)::DOUBLE, 2) AS avg_order_value
FROM {source}
GROUP BY {keys}"""


ROW_COUNT_SQL = "SELECT COUNT(*)::BIGINT AS rows FROM raw_transactions"

REGION_CATEGORY_SUMS_SQL = """
SELECT region, category AS product_category,
       SUM(orders)::BIGINT AS total_orders, SUM(revenue)::DOUBLE AS total_revenue
FROM raw_transactions GROUP BY region, category"""

REGION_CATEGORY_SUMMARY_SQL = _summary_sql("raw_transactions")

AVERAGE_ORDER_VALUE_SQL = f"SELECT region, product_category, avg_order_value FROM ({REGION_CATEGORY_SUMMARY_SQL})"

SUMMARY_TOTALS_SQL = f"""
SELECT SUM(total_revenue)::DOUBLE AS total_revenue, SUM(total_orders)::BIGINT AS total_orders
FROM ({REGION_CATEGORY_SUMS_SQL})"""

DISTINCT_REGIONS_SQL = "SELECT COUNT(DISTINCT region)::BIGINT AS unique_regions FROM raw_transactions"

REGION_TOTALS_SQL = """
SELECT region, SUM(revenue)::DOUBLE AS revenue, SUM(orders)::BIGINT AS orders
FROM raw_transactions GROUP BY region"""

REGION_TOTALS_ZERO_FILLED_SQL = f"""
SELECT region, COALESCE(revenue, 0.0) AS revenue, COALESCE(orders, 0)::BIGINT AS orders
FROM ({REGION_TOTALS_SQL})"""

ORDERED_REGIONS_SQL = f"""
SELECT (ROW_NUMBER() OVER (ORDER BY revenue DESC NULLS LAST, region ASC NULLS LAST))::INTEGER AS position,
       region, revenue, orders
FROM ({REGION_TOTALS_SQL})"""

MONTHLY_REVENUE_SQL = f"""
SELECT strftime({SALE_DAY_SQL}, '%Y-%m') AS month, SUM(revenue)::DOUBLE AS revenue
FROM raw_transactions GROUP BY 1"""

PREVIOUS_DAY_ARRIVALS_SQL = f"""
SELECT id, date, region, category, orders, revenue, loaded_at FROM raw_transactions
WHERE loaded_at >= TIMESTAMP '{_ARRIVAL_START}' - INTERVAL 1 DAY AND loaded_at < TIMESTAMP '{_ARRIVAL_START}'"""

PREVIOUS_DAY_SUMMARY_SQL = _summary_sql(f"({PREVIOUS_DAY_ARRIVALS_SQL})")

UNIT_VALUE_SQL = """
SELECT id, ROUND(revenue / NULLIF(orders, 0)::DOUBLE, 2) AS unit_value FROM raw_transactions"""

BATCH_MEASURES_SQL = """
SELECT id, batch_id, orders::BIGINT AS orders, revenue::DOUBLE AS revenue FROM channel_batches"""

REQUEST_DAY_BOUNDS_SQL = """
SELECT request_id,
       (date_trunc('day', requested_at) - INTERVAL 1 DAY)::TIMESTAMP AS window_start,
       date_trunc('day', requested_at)::TIMESTAMP AS window_end
FROM reload_requests"""

REQUEST_ISO_TEXT_SQL = """
SELECT request_id,
       strftime(requested_at, '%Y-%m-%dT%H:%M:%S')
         || CASE WHEN epoch_us(requested_at) % 1000000 <> 0
                 THEN '.' || lpad(CAST(epoch_us(requested_at) % 1000000 AS VARCHAR), 6, '0') ELSE '' END
         AS requested_text,
       strftime(day, '%Y-%m-%d') AS day_text
FROM reload_requests"""

REQUEST_LABELS_SQL = """
SELECT request_id,
       'As of ' || strftime(requested_at, '%Y-%m-%d') AS label,
       'As of ' || strftime(requested_at, '%Y-%m-%d') || ' UTC time' AS subtitle,
       'sales.raw_transactions' AS table_name
FROM reload_requests"""

RENAMED_PROJECTION_SQL = "SELECT region, category AS product_category, orders, revenue FROM raw_transactions"

RAW_TABLE_SQL = "SELECT id, date, region, category, orders, revenue, loaded_at FROM raw_transactions"

RENAMED_TABLE_SQL = "SELECT id, date, region, category AS product_category, orders, revenue FROM raw_transactions"

_VALID_ROW_SQL = f"""
    region IS NOT NULL AND NOT regexp_full_match(region, '{WHITE_SPACE_CLASS}*')
    AND category IS NOT NULL AND NOT regexp_full_match(category, '{WHITE_SPACE_CLASS}*')
    AND orders IS NOT NULL AND revenue IS NOT NULL AND orders >= 0 AND revenue >= 0
    AND {SALE_DAY_SQL} IS NOT NULL"""

VALID_ROWS_SUMMARY_SQL = _summary_sql(f"(SELECT * FROM raw_transactions WHERE {_VALID_ROW_SQL})")

DAY_REGION_CATEGORY_SUMMARY_SQL = _summary_sql(
    f"(SELECT *, {SALE_DAY_SQL} AS sale_date FROM raw_transactions)",
    keys="sale_date, region, category",
    named="sale_date, region, category AS product_category",
)

VALIDATION_OUTCOMES_SQL = f"""
WITH flags AS (
  SELECT (region IS NULL OR regexp_full_match(region, '{WHITE_SPACE_CLASS}*')
          OR category IS NULL OR regexp_full_match(category, '{WHITE_SPACE_CLASS}*')) AS missing_key,
         (orders IS NULL OR revenue IS NULL) AS missing_measure,
         ({SALE_DAY_SQL} IS NULL) AS bad_date,
         (COALESCE(orders < 0, false) OR COALESCE(revenue < 0, false)) AS negative_measure
  FROM raw_transactions)
SELECT 'missing_key' AS outcome, COUNT(*) FILTER (WHERE missing_key)::BIGINT AS rows FROM flags
UNION ALL SELECT 'missing_measure', COUNT(*) FILTER (WHERE missing_measure)::BIGINT FROM flags
UNION ALL SELECT 'bad_date', COUNT(*) FILTER (WHERE bad_date)::BIGINT FROM flags
UNION ALL SELECT 'negative_measure', COUNT(*) FILTER (WHERE negative_measure)::BIGINT FROM flags
UNION ALL SELECT 'valid', COUNT(*) FILTER (WHERE NOT (missing_key OR missing_measure OR bad_date OR negative_measure))::BIGINT
FROM flags"""

_CURRENT_REQUESTS_SQL = """
SELECT day, request_id, superseded_requests FROM (
  SELECT day, request_id,
         ROW_NUMBER() OVER (PARTITION BY day ORDER BY requested_at DESC, request_id DESC) AS rn,
         (COUNT(*) OVER (PARTITION BY day) - 1)::BIGINT AS superseded_requests
  FROM reload_requests) WHERE rn = 1"""

CURRENT_RELOAD_PER_DAY_SQL = f"""
SELECT c.day, c.request_id,
       (SELECT COUNT(*) FROM restated_rows r WHERE r.request_id = c.request_id)::BIGINT AS restated_rows,
       c.superseded_requests
FROM ({_CURRENT_REQUESTS_SQL}) c"""

_ROWS_AFTER_RELOADS_SQL = f"""
SELECT id, region, category, orders, revenue, day FROM (
  SELECT id, region, category, orders, revenue, {SALE_DAY_SQL} AS day FROM raw_transactions)
WHERE day IS NULL OR day NOT IN (SELECT day FROM reload_requests)
UNION ALL
SELECT r.id, r.region, r.category, r.orders, r.revenue, c.day
FROM restated_rows r JOIN ({_CURRENT_REQUESTS_SQL}) c ON r.request_id = c.request_id"""

SUMMARY_AFTER_RELOADS_SQL = _summary_sql(f"({_ROWS_AFTER_RELOADS_SQL})")

TABLE_AFTER_RELOADS_SQL = f"SELECT id, day, region, category, orders, revenue FROM ({_ROWS_AFTER_RELOADS_SQL})"

ENVIRONMENT_DIFF_SQL = f"""
SELECT id, day, region, category, orders, revenue,
       SUM(p)::BIGINT AS production_rows, SUM(1 - p)::BIGINT AS development_rows
FROM (SELECT id, {SALE_DAY_SQL} AS day, region, category, orders, revenue, 1 AS p FROM raw_transactions
      UNION ALL SELECT id, day, region, category, orders, revenue, 0 AS p FROM ({_ROWS_AFTER_RELOADS_SQL}))
GROUP BY ALL HAVING SUM(p) <> SUM(1 - p)"""

SUMMARY_CHANGES_SQL = f"""
SELECT region, category AS product_category,
       SUM(orders) FILTER (NOT later)::BIGINT AS orders_before, SUM(revenue) FILTER (NOT later)::DOUBLE AS revenue_before,
       SUM(orders) FILTER (later)::BIGINT AS orders_after, SUM(revenue) FILTER (later)::DOUBLE AS revenue_after
FROM (SELECT region, category, orders, revenue, false AS later FROM raw_transactions
      UNION ALL SELECT region, category, orders, revenue, true FROM ({_ROWS_AFTER_RELOADS_SQL}))
GROUP BY region, category"""

RELOAD_BATCHES_SQL = f"""
WITH asked AS (
  SELECT day, date_trunc('month', requested_at)::DATE AS month, request_id FROM reload_requests
  QUALIFY ROW_NUMBER() OVER (PARTITION BY day, month ORDER BY requested_at DESC, request_id DESC) = 1),
entries AS (
  SELECT a.month, a.day, COUNT(r.id) AS rows, SUM(r.revenue) AS revenue
  FROM asked a LEFT JOIN restated_rows r ON r.request_id = a.request_id GROUP BY ALL
  UNION ALL
  SELECT DATE '0001-01-01', {SALE_DAY_SQL} AS day, COUNT(*), SUM(revenue) FROM raw_transactions GROUP BY ALL),
months AS (SELECT DISTINCT month FROM asked),
held AS (
  SELECT m.month, e.day, e.rows, e.revenue FROM months m JOIN entries e ON e.month <= m.month
  QUALIFY ROW_NUMBER() OVER (PARTITION BY m.month, e.day ORDER BY e.month DESC) = 1),
held_before AS (
  SELECT m.month, e.day, e.rows FROM months m JOIN entries e ON e.month < m.month
  QUALIFY ROW_NUMBER() OVER (PARTITION BY m.month, e.day ORDER BY e.month DESC) = 1)
SELECT m.month AS batch_month,
       (SELECT COUNT(*) FROM asked a WHERE a.month = m.month)::BIGINT AS days,
       (SELECT COALESCE(SUM(h.rows), 0) FROM held_before h JOIN asked a USING (month, day)
        WHERE h.month = m.month)::BIGINT AS rows_removed,
       (SELECT SUM(e.rows) FROM entries e WHERE e.month = m.month)::BIGINT AS rows_added,
       (SELECT SUM(h.rows) FROM held h WHERE h.month = m.month)::BIGINT AS table_rows,
       (SELECT SUM(h.revenue) FROM held h WHERE h.month = m.month)::DOUBLE AS table_revenue
FROM months m"""

# Days of up to five million rows are one file each after the merge, and one for each month of arrivals before.
COMPACTED_DAYS_SQL = f"""
SELECT day, COUNT(*)::BIGINT AS rows, SUM(orders)::BIGINT AS orders, SUM(revenue)::DOUBLE AS revenue,
       COUNT(DISTINCT month)::BIGINT AS files_before, 1::BIGINT AS files_after
FROM (SELECT {SALE_DAY_SQL} AS day, date_trunc('month', loaded_at) AS month, orders, revenue FROM raw_transactions)
GROUP BY day"""

TRANSACTION_HISTORY_SQL = """
WITH deliveries AS (
  SELECT id, date, region, category, orders, revenue, loaded_at AS moment FROM raw_transactions
  UNION ALL SELECT id, date, region, category, orders, revenue, batch_loaded_at FROM channel_batches),
moments AS (
  SELECT * FROM deliveries QUALIFY ROW_NUMBER() OVER (PARTITION BY id, moment ORDER BY orders DESC NULLS LAST,
    revenue DESC NULLS LAST, encode(region) DESC NULLS LAST, encode(category) DESC NULLS LAST, encode(date) DESC NULLS LAST) = 1),
changes AS (
  SELECT *, ROW_NUMBER() OVER w = 1 OR (date, region, category, orders, revenue) IS DISTINCT FROM
            (LAG(date) OVER w, LAG(region) OVER w, LAG(category) OVER w, LAG(orders) OVER w, LAG(revenue) OVER w) AS new
  FROM moments WINDOW w AS (PARTITION BY id ORDER BY moment))
SELECT id, (ROW_NUMBER() OVER w)::INT AS version, date, region, category, orders, revenue, moment AS valid_from,
       LEAD(moment) OVER w AS valid_to
FROM changes WHERE new WINDOW w AS (PARTITION BY id ORDER BY moment)"""


def _profile_sql(table: str, columns: dict[str, str]) -> str:
    """The profile of one table, whose columns are each a number, a text or a time."""
    rows = []
    for name, kind in columns.items():
        number = (f"MIN({name})::DOUBLE", f"MAX({name})::DOUBLE") if kind == "number" else ("NULL::DOUBLE",) * 2
        length = (f"MIN(length({name}))::BIGINT", f"MAX(length({name}))::BIGINT") if kind == "text" else ("NULL::BIGINT",) * 2
        time = (f"MIN({name})::TIMESTAMP", f"MAX({name})::TIMESTAMP") if kind == "time" else ("NULL::TIMESTAMP",) * 2
        most = f"SELECT MAX(n) FROM (SELECT COUNT(*) AS n FROM {table} WHERE {name} IS NOT NULL GROUP BY {name})"
        rows.append(
            f"SELECT '{table}' AS table_name, '{name}' AS column_name, COUNT(*)::BIGINT AS rows, "
            f"(COUNT(*) - COUNT({name}))::BIGINT AS nulls, COUNT(DISTINCT {name})::BIGINT AS distinct_values, "
            f"COALESCE(({most}), 0)::BIGINT AS top_rows, {number[0]} AS min_number, {number[1]} AS max_number, "
            f"{length[0]} AS min_length, {length[1]} AS max_length, {time[0]} AS earliest, {time[1]} AS latest FROM {table}"
        )
    return " UNION ALL ".join(rows)


_SALE = {"id": "number", "date": "text", "region": "text", "category": "text", "orders": "number", "revenue": "number"}
TABLE_PROFILE_SQL = " UNION ALL ".join(
    [
        _profile_sql(RAW_TRANSACTIONS, _SALE | {"loaded_at": "time"}),
        _profile_sql(TRANSACTION_FEED, {"feed_offset": "number", "received_at": "time", "source": "text", "payload": "text"}),
        _profile_sql(CHANNEL_BATCHES, _SALE | {"batch_id": "number", "channel": "text", "batch_loaded_at": "time"}),
        _profile_sql(RELOAD_REQUESTS, {"request_id": "number", "day": "time", "requested_at": "time", "reason": "text"}),
        _profile_sql(RESTATED_ROWS, _SALE | {"request_id": "number"}),
    ]
)

WIDENED_TABLE_SQL = """
SELECT id, date, region, category, orders::BIGINT AS orders, revenue, channel FROM channel_batches
UNION ALL
SELECT id, date, region, category, orders, revenue, NULL::VARCHAR FROM raw_transactions"""

# Of the versions, the three newest and the first, which was restored, are kept.
TABLE_VERSIONS_SQL = """
SELECT version, loaded_month, version = 1 AS is_current, kept AS is_kept, CASE WHEN kept THEN n END AS rows
FROM (SELECT *, version = 1 OR version > COUNT(*) OVER () - 3 AS kept
      FROM (SELECT ROW_NUMBER() OVER (ORDER BY loaded_month)::INT AS version, loaded_month, n
            FROM (SELECT date_trunc('month', loaded_at)::DATE AS loaded_month, COUNT(*) AS n
                  FROM raw_transactions GROUP BY ALL)))"""

REVENUE_TREND_SQL = f"""
WITH daily AS (
  SELECT region, {SALE_DAY_SQL} AS sale_date, SUM(revenue)::DOUBLE AS revenue
  FROM raw_transactions WHERE {SALE_DAY_SQL} IS NOT NULL GROUP BY ALL)
SELECT d.region, d.sale_date, ANY_VALUE(d.revenue) AS revenue, SUM(e.revenue) FILTER (d.sale_date - e.sale_date < 7) AS revenue_7d,
       SUM(e.revenue) FILTER (d.sale_date - e.sale_date = 7) AS revenue_week_earlier
FROM daily d JOIN daily e ON d.region IS NOT DISTINCT FROM e.region AND d.sale_date - e.sale_date BETWEEN 0 AND 7
GROUP BY d.region, d.sale_date"""

CHANNEL_SUMMARY_SQL = _summary_sql(
    """(SELECT region, category, orders, revenue, NULL::VARCHAR AS channel FROM raw_transactions
        UNION ALL SELECT region, category, orders::BIGINT, revenue, channel FROM channel_batches)""",
    keys="region, category, channel",
    named="region, category AS product_category, channel",
)

EVOLVED_TABLE_SQL = """
SELECT id, date, region, category, orders, revenue, loaded_at,
       NULL::VARCHAR AS channel, NULL::BIGINT AS batch_id, NULL::TIMESTAMP AS batch_loaded_at
FROM raw_transactions
UNION ALL
SELECT id, date, region, category, orders::BIGINT, revenue, NULL::TIMESTAMP, channel, batch_id, batch_loaded_at
FROM channel_batches"""

INCREMENTAL_ARRIVALS_SQL = "\nUNION ALL\n".join(
    f"""SELECT id, date, region, category, orders, revenue, loaded_at, DATE '{d.fromordinal(d.toordinal() - 1)}' AS load_day
FROM raw_transactions
WHERE loaded_at >= TIMESTAMP '{d.fromordinal(d.toordinal() - 1)} 00:00:00' AND loaded_at < TIMESTAMP '{d} 00:00:00'"""
    for d in sorted(set(DEFAULT_INCREMENTAL_DAYS))
)

HEADLINE_METRICS_SQL = """
SELECT COALESCE(SUM(revenue), 0.0)::DOUBLE AS total_revenue, COALESCE(SUM(orders), 0)::BIGINT AS total_orders,
       COUNT(DISTINCT region)::BIGINT AS unique_regions
FROM raw_transactions"""

DAILY_REVENUE_SQL = f"""
SELECT {SALE_DAY_SQL} AS sale_date, SUM(revenue)::DOUBLE AS revenue, SUM(orders)::BIGINT AS orders
FROM raw_transactions GROUP BY 1"""

RAW_WITH_DAY_SQL = f"""
SELECT id, date, region, category, orders, revenue, loaded_at, {SALE_DAY_SQL} AS day FROM raw_transactions"""

EXTRACT_RECORD_SQL = """
SELECT 'success' AS status, COUNT(*)::BIGINT AS records_extracted, 'sales.raw_transactions' AS "table",
       'local-run' AS execution_id
FROM raw_transactions"""

TRANSFORM_RECORD_SQL = f"""
SELECT 'success' AS status,
       (SELECT COUNT(*) FROM raw_transactions)::BIGINT AS records_input,
       COUNT(*)::BIGINT AS records_output,
       COALESCE(SUM(total_revenue), 0.0)::DOUBLE AS total_revenue,
       COALESCE(SUM(total_orders), 0)::BIGINT AS total_orders,
       COUNT(DISTINCT region)::BIGINT AS unique_regions,
       'local-run' AS execution_id
FROM ({REGION_CATEGORY_SUMS_SQL})"""

DAILY_ETL_STAGES_SQL = f"""
WITH raw AS (SELECT COUNT(*)::BIGINT AS n FROM raw_transactions),
     groups AS (SELECT COUNT(*)::BIGINT AS n FROM ({REGION_CATEGORY_SUMS_SQL}))
SELECT 1::INTEGER AS position, 'extract' AS stage, 'success' AS status, raw.n AS records_input,
       raw.n AS records_output, 'local-run' AS execution_id FROM raw
UNION ALL SELECT 2, 'transform', 'success', raw.n, groups.n, 'local-run' FROM raw, groups
UNION ALL SELECT 3, 'visualize', 'success', groups.n, 4::BIGINT, 'local-run' FROM groups"""

NAMESPACE_REPORT_SQL = """
SELECT 'development' AS environment, 'sales' AS namespace, 1::BIGINT AS table_count, COUNT(*)::BIGINT AS row_count
FROM raw_transactions
UNION ALL SELECT 'development', 'analytics', 0::BIGINT, 0::BIGINT"""

LATE_ARRIVALS_SQL = f"""
SELECT sale_date, COUNT(*)::BIGINT AS rows,
       COUNT(*) FILTER (WHERE days_late <= 1)::BIGINT AS on_time_rows,
       COUNT(*) FILTER (WHERE days_late > 1)::BIGINT AS late_rows,
       COALESCE(SUM(revenue) FILTER (WHERE days_late > 1), 0.0)::DOUBLE AS late_revenue,
       MAX(days_late)::INTEGER AS max_days_late
FROM (SELECT {SALE_DAY_SQL} AS sale_date,
             date_diff('day', {SALE_DAY_SQL}, CAST(loaded_at AS DATE)) AS days_late, revenue
      FROM raw_transactions)
GROUP BY 1"""

DUPLICATE_REPORT_SQL = """
WITH versions AS (
  SELECT id, COUNT(*) AS copies FROM raw_transactions
  GROUP BY id, date, region, category, orders, revenue, loaded_at),
per_id AS (SELECT id, COUNT(*) AS versions, SUM(copies) AS n FROM versions GROUP BY id)
SELECT COALESCE(SUM(n), 0)::BIGINT AS rows, COALESCE(SUM(versions), 0)::BIGINT AS distinct_rows,
       COALESCE(SUM(n - versions), 0)::BIGINT AS repeated_rows, COUNT(*)::BIGINT AS ids,
       COUNT(*) FILTER (WHERE versions > 1)::BIGINT AS restated_ids
FROM per_id"""

RELOAD_IMPACT_SQL = f"""
WITH cur AS ({_CURRENT_REQUESTS_SQL}),
before AS (SELECT {SALE_DAY_SQL} AS day, COUNT(*) AS n, SUM(revenue) AS rev FROM raw_transactions GROUP BY 1),
after AS (SELECT c.day, COUNT(*) AS n, SUM(r.revenue) AS rev
          FROM restated_rows r JOIN cur c ON r.request_id = c.request_id GROUP BY 1)
SELECT c.day, c.request_id, COALESCE(b.n, 0)::BIGINT AS rows_before, b.rev::DOUBLE AS revenue_before,
       COALESCE(a.n, 0)::BIGINT AS rows_after, a.rev::DOUBLE AS revenue_after
FROM cur c LEFT JOIN before b ON b.day = c.day LEFT JOIN after a ON a.day = c.day"""


def _canonical_key_sql(column: str, gap_class: str, gap: str) -> str:
    trimmed = f"regexp_replace(nfc_normalize({column}), '^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$', '', 'g')"
    return f"NULLIF(regexp_replace(lower({trimmed}), '{gap_class}+', '{gap}', 'g'), '')"


CANONICAL_SUMMARY_SQL = f"""
WITH keyed AS (
  SELECT {_canonical_key_sql("region", f"[{WHITE_SPACE_CHARS}_]", "-")} AS region,
         {_canonical_key_sql("product_category", WHITE_SPACE_CLASS, " ")} AS product_category,
         total_orders, total_revenue
  FROM ({REGION_CATEGORY_SUMS_SQL}))
SELECT region, product_category, COUNT(*)::BIGINT AS variants,
       SUM(total_orders)::BIGINT AS total_orders, SUM(total_revenue)::DOUBLE AS total_revenue,
       ROUND(SUM(total_revenue)::DOUBLE / NULLIF(SUM(total_orders), 0)::DOUBLE, 2) AS avg_order_value
FROM keyed GROUP BY 1, 2"""

REGION_REVENUE_BY_RUN_SQL = """
SELECT region, run_day,
       SUM(n) OVER w::BIGINT AS rows, SUM(rev) OVER w::DOUBLE AS revenue, SUM(o) OVER w::BIGINT AS orders
FROM (SELECT region, CAST(loaded_at AS DATE) + 1 AS run_day, COUNT(*) AS n, SUM(revenue) AS rev, SUM(orders) AS o
      FROM raw_transactions GROUP BY 1, 2)
WINDOW w AS (PARTITION BY region ORDER BY run_day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

RUN_CONTEXT_SQL = """
SELECT COUNT(*)::BIGINT AS rows_read, 'local-run' AS execution_id, 'daily_etl' AS pipeline, 'extract' AS task,
       'development' AS environment
FROM raw_transactions"""
