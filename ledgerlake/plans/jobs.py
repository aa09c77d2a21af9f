"""The daily sales jobs: extract, transform, visualize, and the chain of all three.

Each stage reads what the previous one stored, by table name, and returns a
small run record.  A stage raises on failure; because every stage writes a
new table version before repointing the name, a failed stage leaves the
earlier outputs as they were and a rerun produces the same tables.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.records import record_json
from ledgerlake.operators.summary import SUMMARY_COLUMNS, headline_metrics, region_rows, summarize
from ledgerlake.operators.windows import previous_day_arrivals
from ledgerlake.plans.charts import (
    UserChart,
    charts_document,
    dashboard_document,
    region_records,
    sales_dashboard,
    user_dashboard,
)
from ledgerlake.sources.lakehouse import Lakehouse

SALES = "sales"
RAW_TABLE = "raw_transactions"
SUMMARY_TABLE = f"{SALES}.sales_summary"
DASHBOARD_VIZ_ID = "sales-dashboard-new"

# Run settings a scheduler may place in the Spark configuration.
CONTEXT_KEYS = {
    "execution_id": ("spark.workflow.executionId", "local-run"),
    "pipeline": ("spark.workflow.pipelineName", "daily_etl"),
    "task": ("spark.workflow.taskName", None),
    "environment": ("spark.workflow.environment", "development"),
}


@dataclass(frozen=True)
class RunContext:
    """Identity of one run; only ``execution_id`` reaches the results."""

    execution_id: str = "local-run"
    pipeline: str = "daily_etl"
    task: str = ""
    environment: str = "development"

    @classmethod
    def from_session(cls, spark: SparkSession, task: str) -> RunContext:
        values = {}
        for field, (key, default) in CONTEXT_KEYS.items():
            values[field] = spark.conf.get(key, default if default is not None else task)
        return cls(**values)


def tag_run(df: DataFrame, run: RunContext) -> DataFrame:
    """Add the run's identity (execution id, pipeline, task, environment) as literal columns."""
    return df.withColumns(
        {
            "execution_id": F.lit(run.execution_id),
            "pipeline": F.lit(run.pipeline),
            "task": F.lit(run.task),
            "environment": F.lit(run.environment),
        }
    )


def table_function(df: DataFrame, fn: Callable[..., DataFrame], *args, **kwargs) -> DataFrame:
    """Apply a user's table-to-table step with positional arguments."""
    return df.transform(fn, *args, **kwargs)


def _one_row(spark: SparkSession, schema: T.StructType, values: tuple) -> DataFrame:
    return spark.createDataFrame([values], schema)


EXTRACT_SCHEMA = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField("records_extracted", T.LongType()),
        T.StructField("table", T.StringType()),
        T.StructField("execution_id", T.StringType()),
    ]
)

TRANSFORM_SCHEMA = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField("records_input", T.LongType()),
        T.StructField("records_output", T.LongType()),
        T.StructField("total_revenue", T.DoubleType()),
        T.StructField("total_orders", T.LongType()),
        T.StructField("unique_regions", T.LongType()),
        T.StructField("execution_id", T.StringType()),
    ]
)


def extract(
    lake: Lakehouse,
    source: DataFrame,
    table: str = RAW_TABLE,
    dataset: str | None = None,
    run: RunContext | None = None,
) -> DataFrame:
    """Replace ``sales.<table>`` with exactly the source rows; return the run record.

    ``dataset`` names the source for the caller's logs and has no effect.
    Rows are counted while they are written, so the source is read once.
    """
    run = run or RunContext(task="extract")
    name = f"{SALES}.{table}"
    written = lake.replace(source, name)
    return _one_row(lake.spark, EXTRACT_SCHEMA, ("success", written, name, run.execution_id))


def transform_stats(
    lake: Lakehouse,
    source_table: str = f"{SALES}.{RAW_TABLE}",
    target_table: str = SUMMARY_TABLE,
    run: RunContext | None = None,
) -> dict:
    """Summarise the raw table into the summary table; return the run record as a dict.

    The raw table is read once: the summary rows written and the raw rows
    behind them are both counted while the summary is written.  The metrics
    are computed from the stored summary, which is orders of magnitude
    smaller than the raw table.
    """
    run = run or RunContext(task="transform")
    raw = lake.table(source_table)
    summary = summarize(raw, row_count="__rows")
    written = lake.replace_observed(
        summary, target_table, {"records_input": F.sum("__rows")}, columns=SUMMARY_COLUMNS
    )
    records_input, records_output = written["records_input"], written["rows"]
    metrics = headline_metrics(lake.table(target_table)).first()
    return {
        "status": "success",
        "records_input": int(records_input),
        "records_output": int(records_output),
        "metrics": {
            "total_revenue": float(metrics["total_revenue"]),
            "total_orders": int(metrics["total_orders"]),
            "unique_regions": int(metrics["unique_regions"]),
        },
        "execution_id": run.execution_id,
    }


def transform(
    lake: Lakehouse,
    source_table: str = f"{SALES}.{RAW_TABLE}",
    target_table: str = SUMMARY_TABLE,
    run: RunContext | None = None,
) -> DataFrame:
    """The transform stage with its run record flattened into one row."""
    r = transform_stats(lake, source_table, target_table, run)
    m = r["metrics"]
    values = (
        r["status"],
        r["records_input"],
        r["records_output"],
        m["total_revenue"],
        m["total_orders"],
        m["unique_regions"],
        r["execution_id"],
    )
    return _one_row(lake.spark, TRANSFORM_SCHEMA, values)


def transform_record_json(record: DataFrame) -> DataFrame:
    """Serialise a flattened transform record with nested metrics; NULL fields are kept."""
    nested = F.struct(
        F.col("status"),
        F.col("records_input"),
        F.col("records_output"),
        F.struct(F.col("total_revenue"), F.col("total_orders"), F.col("unique_regions")).alias("metrics"),
        F.col("execution_id"),
    )
    return record.select(F.col("execution_id"), record_json(nested).alias("record"))


def dashboard_from_summary(summary: DataFrame, as_of: date) -> DataFrame:
    """The four dashboard charts from a region-category summary."""
    return sales_dashboard(region_records(region_rows(summary)), as_of)


def visualize(
    lake: Lakehouse,
    as_of: date,
    repo_id: str,
    summary_table: str = SUMMARY_TABLE,
    viz_id: str = DASHBOARD_VIZ_ID,
) -> tuple[int, DataFrame]:
    """Store the dashboard document for ``viz_id``; return the chart count and the stored row."""
    dashboard = dashboard_from_summary(lake.table(summary_table), as_of)
    document = dashboard_document(dashboard)
    lake.store_document(document, repo_id, viz_id)
    stored = lake.read_document(repo_id, viz_id)
    return 4, stored


def publish_charts(lake: Lakehouse, charts: UserChart | list[UserChart], repo_id: str, viz_id: str) -> DataFrame:
    """Store a user's charts as one document under ``viz_id``; return ``position`` and ``chart`` as stored.

    A list gives ``{"charts": [...]}``; a chart that is not in a list is stored alone, as its own object.
    """
    if isinstance(charts, UserChart):
        lake.store_document(user_dashboard([charts]).select(F.col("chart").alias("document")), repo_id, viz_id)
        return lake.read_document(repo_id, viz_id).select(F.lit(1).alias("position"), F.col("document").alias("chart"))
    lake.store_document(charts_document(user_dashboard(charts)), repo_id, viz_id)
    # The charts differ in their fields, so each is taken from the document as it stands there.
    stored = F.variant_get(F.parse_json("document"), "$.charts", "array<variant>")
    rows = lake.read_document(repo_id, viz_id).select(F.posexplode(stored).alias("n", "c"))
    return rows.select((F.col("n") + 1).alias("position"), F.to_json("c").alias("chart"))


STAGE_SCHEMA = T.StructType(
    [
        T.StructField("position", T.IntegerType()),
        T.StructField("stage", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("records_input", T.LongType()),
        T.StructField("records_output", T.LongType()),
        T.StructField("execution_id", T.StringType()),
    ]
)

STAGES = ("extract", "transform", "visualize")


def daily_etl(
    lake: Lakehouse,
    source: DataFrame,
    as_of: date,
    repo_id: str,
    run: RunContext | None = None,
    stages: tuple[str, ...] = STAGES,
    source_rows: int | None = None,
) -> DataFrame:
    """Run the chosen stages in order; a stage starts only after the one before succeeded.

    One row per stage that ran: position, stage, status, records in and out,
    and the execution id.  A failing stage raises and later stages do not run.
    """
    run = run or RunContext(task="daily_etl")
    unknown = [s for s in stages if s not in STAGES]
    if unknown:
        raise ValueError(f"unknown stages: {unknown}")
    report: list[tuple] = []
    raw_name = f"{SALES}.{RAW_TABLE}"
    for position, stage in enumerate(STAGES, start=1):
        if stage not in stages:
            continue
        if stage == "extract":
            written = lake.replace(source, raw_name)
            rows_in = written if source_rows is None else source_rows
            report.append((position, stage, "success", rows_in, written, run.execution_id))
        elif stage == "transform":
            stats = transform_stats(lake, raw_name, SUMMARY_TABLE, run)
            report.append(
                (position, stage, "success", stats["records_input"], stats["records_output"], run.execution_id)
            )
        else:
            summary_rows = lake.table(SUMMARY_TABLE).count()
            charts, _ = visualize(lake, as_of, repo_id)
            report.append((position, stage, "success", summary_rows, charts, run.execution_id))
    return lake.spark.createDataFrame(report, STAGE_SCHEMA)


def run_incremental_extract(
    lake: Lakehouse,
    source: DataFrame,
    as_of: date | datetime,
    table: str = f"{SALES}.raw_arrivals",
    arrival_column: str = "loaded_at",
) -> None:
    """Load the rows that arrived in the previous UTC day before ``as_of``.

    The target is partitioned by ``load_day`` (the window's first day).  A run
    replaces exactly its own day's partition, so rerunning a day never
    duplicates rows and other days stay untouched; an empty window empties the
    day.
    """
    day = as_of.date() if isinstance(as_of, datetime) else as_of
    schema = T.StructType(source.schema.fields + [T.StructField("load_day", T.DateType())])
    lake.ensure_table(schema, table, partition_by=["load_day"])
    window_rows = previous_day_arrivals(source, day, arrival_column)
    start = date.fromordinal(day.toordinal() - 1)
    lake.overwrite_partition(window_rows, table, "load_day", f"DATE'{start.isoformat()}'")
