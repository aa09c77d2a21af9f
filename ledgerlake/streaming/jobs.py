"""Structured Streaming versions of the sales jobs.

Sources are folders that the source systems drop Parquet files into; a glob
filter picks one table's files.  Every query keeps its progress in a
checkpoint folder, so it can be stopped at any point and restarted with the
same checkpoint: the offsets log makes each file count exactly once.

Sinks are exactly-once as well:

* appends go to Spark's file sink, whose metadata log hides any file from a
  batch that did not commit;
* running aggregates are kept in the state store and, after every trigger,
  their complete result replaces the output table through ``foreachBatch``.
  A replayed batch writes the same complete result again, so replays are
  harmless.

Nothing is dropped for lateness: late rows update their own sale day.  The
aggregated state is one row per group (region and category, region, or sale
day), so it grows with the number of groups, not with the rows streamed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.functions.dates import sale_day
from ledgerlake.operators.summary import SUMMARY_COLUMNS, summarize
from ledgerlake.sources.feed import ACCEPTED, PARSED_COLUMNS, parse_feed, rejected
from ledgerlake.sources.feed import accepted as accepted_rows
from ledgerlake.sources.lakehouse import Lakehouse, clustered_by

_NO_FILE_IS_TOO_OLD = "36500d"


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    file_glob: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of ``folder``, oldest first: all of them, or those that match ``file_glob``.

    A file counts whenever it lands, however old its modification time is.
    For that the checkpoint remembers every file ever read, about 100 bytes
    for each; start a new checkpoint once old files have left the folder.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", _NO_FILE_IS_TOO_OLD)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a folder, on whatever file system the path's scheme selects."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())


def run(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish, surfacing its error if it failed."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
    return query


def _writer(stream: DataFrame, checkpoint: str, trigger: dict | None):
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True}))


# --------------------------------------------------------- complete aggregates
def _replace_each_batch(lake: Lakehouse, name: str, finish: Callable[[DataFrame], DataFrame] | None):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        lake.replace(finish(batch) if finish else batch, name)

    return write_batch


def maintain_table(
    aggregate: DataFrame,
    lake: Lakehouse,
    name: str,
    checkpoint: str,
    trigger: dict | None = None,
    finish: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Keep ``name`` equal to a streaming aggregate (optionally post-processed by ``finish``)."""
    writer = _writer(aggregate, checkpoint, trigger).outputMode("complete")
    return writer.foreachBatch(_replace_each_batch(lake, name, finish)).start()


def summary_stream(raw: DataFrame) -> DataFrame:
    """Running region and category summary of streamed raw rows."""
    return summarize(raw).select(*SUMMARY_COLUMNS)


def region_totals_stream(raw: DataFrame) -> DataFrame:
    """Running revenue and orders per region; the state is one row per region value."""
    return raw.groupBy("region").agg(
        F.sum(F.col("revenue").cast("double")).alias("revenue"),
        F.sum(F.col("orders").cast("bigint")).alias("orders"),
    )


def headline_from_regions(regions: DataFrame) -> DataFrame:
    """Totals (0 when nothing to add) and the distinct non-NULL regions, from region rows."""
    return regions.agg(
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(F.sum("orders"), F.lit(0).cast("bigint")).alias("total_orders"),
        F.count("region").cast("bigint").alias("unique_regions"),
    )


def daily_revenue_stream(raw: DataFrame) -> DataFrame:
    """Running revenue and orders per parsed sale day (NULL for unreadable days)."""
    return raw.groupBy(sale_day("date").alias("sale_date")).agg(
        F.sum(F.col("revenue").cast("double")).alias("revenue"),
        F.sum(F.col("orders").cast("bigint")).alias("orders"),
    )


# ---------------------------------------------------------------- file appends
def append_to_files(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: tuple[str, ...] = (),
    trigger: dict | None = None,
    cluster: bool = False,
) -> StreamingQuery:
    """Append streamed rows to Parquet files at ``path``, exactly once across restarts.

    ``cluster`` is for many partition values, such as sale days.
    """
    if partition_by and cluster:
        # Each micro-batch writes few files per partition value instead of
        # one per task and value.
        stream = clustered_by(stream, partition_by)
    writer = _writer(stream, checkpoint, trigger).outputMode("append").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.option("path", path).start()


def day_partitioned_rows(raw: DataFrame) -> DataFrame:
    """Raw rows with their parsed sale ``day`` for a day-partitioned table."""
    return raw.withColumn("day", sale_day("date"))


def parsed_feed_stream(feed: DataFrame) -> DataFrame:
    """Parsed feed messages, each tagged with its ``outcome``."""
    return parse_feed(feed)


def has_rows(spark: SparkSession, path: str) -> bool:
    """Whether a stream has committed any file at ``path``; one over empty input commits none."""
    try:
        return bool(spark.read.parquet(path).columns)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND" or "infer schema" in str(error):
            return False
        raise


def register_view(lake: Lakehouse, name: str, path: str, schema: T.StructType) -> None:
    """Name the rows committed at ``path`` in the lakehouse; without any, an empty table of ``schema``."""
    if not has_rows(lake.spark, path):
        lake.replace(lake.spark.createDataFrame([], schema), name)
        return
    namespace, _ = lake.split(name)
    lake.create_namespace(namespace)
    lake.spark.sql(f"CREATE OR REPLACE VIEW {lake.qualified(name)} AS SELECT * FROM parquet.`{path}`")


def register_feed_tables(
    lake: Lakehouse, path: str, accepted: str, quarantine: str, parsed_schema: T.StructType
) -> None:
    """Accepted rows and quarantined messages as two tables over one outcome-partitioned sink."""
    if not has_rows(lake.spark, path):
        parsed = lake.spark.createDataFrame([], parsed_schema)
        lake.replace(accepted_rows(parsed), accepted)
        lake.replace(rejected(parsed), quarantine)
        return
    namespace, _ = lake.split(accepted)
    lake.create_namespace(namespace)
    lake.spark.sql(
        f"CREATE OR REPLACE VIEW {lake.qualified(accepted)} AS SELECT {', '.join(PARSED_COLUMNS)} "
        f"FROM parquet.`{path}` WHERE outcome = '{ACCEPTED}'"
    )
    lake.spark.sql(
        f"CREATE OR REPLACE VIEW {lake.qualified(quarantine)} AS "
        f"SELECT feed_offset, received_at, source, outcome AS reason "
        f"FROM parquet.`{path}` WHERE outcome <> '{ACCEPTED}'"
    )


def keep_summary_current(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    lake: Lakehouse,
    name: str,
    checkpoint: str,
    every: str = "1 minute",
    files_per_trigger: int | None = 64,
) -> StreamingQuery:
    """Start the region and category summary as a long-running stream that refreshes ``name`` every ``every``.

    This is the dashboard's feed: new files in ``landing`` are folded into the
    running summary at each trigger and the table is replaced with the new
    totals.  The caller stops the returned query; a restart with the same
    checkpoint resumes where it stopped.
    """
    source = file_stream(spark, landing, schema, files_per_trigger=files_per_trigger)
    return maintain_table(summary_stream(source), lake, name, checkpoint, trigger={"processingTime": every})
