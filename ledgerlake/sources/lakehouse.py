"""Tables in declared namespaces, kept apart per environment.

The lakehouse maps a logical name such as ``sales.raw_transactions`` in an
environment such as ``development`` to a Spark catalog database
(``development_sales``) and to folders under one shared storage root.

Two kinds of table are kept:

* **Replaceable tables** (``replace``).  Every write goes to a fresh version
  folder; only after it has fully succeeded is the catalog name repointed at it
  with ``CREATE OR REPLACE VIEW``.  A failed write therefore leaves the
  previous table in place, and a rerun never duplicates rows.  Schemas may
  change freely between versions, which is how renames and drops are done.
* **Managed Parquet tables** (``create_table``).  These can be partitioned,
  appended to and have columns added, and single partitions can be replaced
  with ``INSERT OVERWRITE`` while the rest stay untouched.

Tables partitioned by day whose changes must take effect together are kept by
``ledgerlake.sources.partitioned``.

Old versions of a replaceable table stay until ``expire_versions`` removes them.
A lakehouse deletes only folders that it has written itself; what earlier runs
left behind is up to the storage's retention policy.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.sources.storage import delete_folder, file_exists, folders_in

_NAME = re.compile(r"[a-z0-9]+(_[a-z0-9]+)*")


def _clean(part: str) -> str:
    """A part of a table's name as it is; names that would need changes could meet others, so they are refused."""
    if not _NAME.fullmatch(part):
        raise ValueError(f"names are lower-case letters, digits and single underscores between them, not {part!r}")
    return part


def _folder(text: str) -> str:
    """A folder name for any text, another one for each: other characters become their code between underscores."""
    return re.sub(r"[^a-z0-9-]", lambda m: f"_{ord(m[0]):x}_", text) or "_"


_VERSION_PROPERTY = "ledgerlake.version"


def _version_tag() -> str:
    return f"v{int(time.time() * 1000)}_{uuid.uuid4().hex[:8]}"


def _ddl_type(data_type: T.DataType) -> str:
    return data_type.simpleString()


#: Spark's setting for how many files of a partitioned table a task may write at once, instead of sorting its rows.
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


class Lakehouse:
    """A catalog of sales tables under ``root`` for one environment.

    ``tag`` is appended to database names so that independent runs sharing one
    Spark session (for example parallel tests) never see each other's tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        environment: str = "development",
        tag: str | None = None,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.environment = environment
        self.tag = _clean(tag) if tag else None
        self._written: set[str] = set()

    # ----------------------------------------------------------------- names
    def database(self, namespace: str) -> str:
        parts = [_clean(self.environment), _clean(namespace)]
        if self.tag:
            parts.append(self.tag)
        return "__".join(parts)

    @staticmethod
    def split(name: str) -> tuple[str, str]:
        namespace, _, table = name.partition(".")
        if not table:
            raise ValueError(f"table name must be namespace.table, got {name!r}")
        return namespace, table

    def qualified(self, name: str) -> str:
        namespace, table = self.split(name)
        return f"`{self.database(namespace)}`.`{_clean(table)}`"

    def location(self, name: str) -> str:
        namespace, table = self.split(name)
        return f"{self.root}/{_clean(self.environment)}/{_clean(namespace)}/{_clean(table)}"

    # ------------------------------------------------------------- namespaces
    def create_namespace(self, namespace: str) -> str:
        """Create the namespace in this environment if it is absent."""
        db = self.database(namespace)
        path = f"{self.root}/{_clean(self.environment)}/{_clean(namespace)}"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{path}'")
        return db

    def tables(self, namespace: str) -> list[str]:
        db = self.database(namespace)
        if not self.spark.catalog.databaseExists(db):
            return []
        return sorted(t.name for t in self.spark.catalog.listTables(db))

    def exists(self, name: str) -> bool:
        namespace, table = self.split(name)
        return self.spark.catalog.tableExists(f"`{self.database(namespace)}`.`{_clean(table)}`")

    def table(self, name: str) -> DataFrame:
        """Read a whole table by its logical name."""
        return self.spark.table(self.qualified(name))

    def new_version(self, name: str) -> str:
        """A fresh folder for the next version of ``name``, whose namespace is created if it is absent."""
        namespace, _ = self.split(name)
        self.create_namespace(namespace)
        path = f"{self.location(name)}/{_version_tag()}"
        self._written.add(path)
        return path

    # ------------------------------------------------------ replaceable tables
    def replace(self, df: DataFrame, name: str) -> int:
        """Create or replace ``name`` with the rows and schema of ``df``.

        Returns the number of rows written, counted while writing.
        """
        return int(self.replace_observed(df, name)["rows"])

    def replace_observed(
        self,
        df: DataFrame,
        name: str,
        metrics: dict[str, Column] | None = None,
        columns: Sequence[str] | None = None,
    ) -> dict:
        """Replace ``name`` with ``df`` and return aggregates observed during the same write.

        ``rows`` (rows written) is always observed; ``metrics`` adds named
        aggregates over ``df``.  When ``columns`` is given, only those columns
        are stored, so helper columns can feed a metric without reaching the
        table.  A metric over no rows is 0 rather than NULL.
        """
        path = self.new_version(name)
        observed = Observation(f"written_{uuid.uuid4().hex}")
        wanted = {"rows": F.count(F.lit(1))} | dict(metrics or {})
        watched = df.observe(observed, *[m.alias(k) for k, m in wanted.items()])
        if columns is not None:
            watched = watched.select(*columns)
        watched.write.mode("errorifexists").parquet(path)
        values = observed.get
        self.restore_version(name, path.rsplit("/", 1)[-1])
        return {k: values.get(k) or 0 for k in wanted}

    def versions(self, name: str) -> list[str]:
        """The complete stored versions of a replaceable table, oldest first."""
        folders = folders_in(self.spark, self.location(name))
        return [f.rsplit("/", 1)[-1] for f in folders if file_exists(self.spark, f"{f}/_SUCCESS")]

    def version_in_use(self, name: str) -> str:
        """The version that ``name`` points to."""
        properties = self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)}").collect()
        version = {p["key"]: p["value"] for p in properties}.get(_VERSION_PROPERTY)
        if version is None:
            raise ValueError(f"{name} is not a replaceable table")
        return version

    def read_version(self, name: str, version: str) -> DataFrame:
        """One version's rows, whichever version the name points to."""
        return self.spark.read.parquet(f"{self.location(name)}/{version}")

    def restore_version(self, name: str, version: str) -> None:
        """Point ``name`` at one of its stored versions, as after a bad load."""
        path = f"{self.location(name)}/{version}"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(name)} TBLPROPERTIES ('{_VERSION_PROPERTY}' = '{version}') "
            f"AS SELECT * FROM parquet.`{path}`"
        )

    def expire_versions(self, name: str, keep: int = 3) -> list[str]:
        """Delete versions of a replaceable table but the ``keep`` newest and the one in use.

        Returns the deleted versions.  Versions that another lakehouse object
        wrote stay, as do those of all other tables.
        """
        if keep < 0:
            raise ValueError(f"keep must not be negative, got {keep}")
        versions, in_use = self.versions(name), self.version_in_use(name)
        old = [v for v in versions[: max(len(versions) - keep, 0)] if v != in_use]
        expired = [v for v in old if f"{self.location(name)}/{v}" in self._written]
        for version in expired:
            delete_folder(self.spark, f"{self.location(name)}/{version}")
        return expired

    def rewrite(self, name: str, rename: dict[str, str] | None = None, drop: Sequence[str] = ()) -> int:
        """Rename and drop columns by rewriting the table into a new version."""
        current = self.table(name)
        rename = rename or {}
        missing = [c for c in list(rename) + list(drop) if c not in current.columns]
        if missing:
            raise ValueError(f"columns not in {name}: {missing}")
        kept = [F.col(c).alias(rename.get(c, c)) for c in current.columns if c not in set(drop)]
        return self.replace(current.select(*kept), name)

    def widen(self, name: str, types: dict[str, str]) -> int:
        """Give columns wider types, such as ``{"orders": "bigint"}``, by rewriting the table under its name.

        Every stored value must fit the new type exactly; other changes are
        refused before anything is written.  A rewrite that fails leaves the
        table as it was.
        """
        table = self.table(name)
        missing = [c for c in types if c not in table.columns]
        if missing:
            raise ValueError(f"columns not in {name}: {missing}")
        wanted = {c: T.DataType.fromDDL(t) for c, t in types.items()}
        for column, wider in wanted.items():
            if not _fits(table.schema[column].dataType, wider):
                raise ValueError(
                    f"{name}.{column}: not all {table.schema[column].dataType.simpleString()} values fit "
                    f"{wider.simpleString()}"
                )
        widened = table.select(*[F.col(c).cast(wanted[c]).alias(c) if c in wanted else F.col(c) for c in table.columns])
        if self._is_view(name):
            self.version_in_use(name)  # raises for views over anything else
            return self.replace(widened, name)
        partitions = [c.name for c in self.spark.catalog.listColumns(self.qualified(name)) if c.isPartition]
        return self.create_table(widened, name, partitions, cluster=bool(partitions))

    # ---------------------------------------------------------- managed tables
    def create_table(
        self,
        df: DataFrame,
        name: str,
        partition_by: Sequence[str] = (),
        cluster: bool = False,
    ) -> int:
        """(Re)create a managed Parquet table holding ``df``, optionally partitioned.

        ``cluster`` shuffles rows by the partition columns first (see
        ``clustered_by``); worth it when there are many partition values, such
        as days, and not for a handful, where each task writes few files anyway.

        The new table is written to a fresh folder before the name is moved to
        it, so a failed load leaves the previous definition readable.  The new
        definition is built under a staging name and then renamed over the old
        one; between that drop and rename a reader may find no table, a gap
        that replaceable tables (``replace``) do not have.
        Partition overwrites on this table are dynamic: an ``INSERT OVERWRITE``
        replaces only the partitions its rows fall in.
        """
        path = self.new_version(name)
        columns = [c for c in df.columns if c not in set(partition_by)] + list(partition_by)
        ordered = df.select(*columns)
        observed = Observation(f"written_{uuid.uuid4().hex}")
        clustered = clustered_by(ordered, partition_by) if cluster else ordered
        writer = clustered.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        written = int(observed.get.get("rows", 0) or 0)
        schema = ", ".join(f"`{f.name}` {_ddl_type(f.dataType)}" for f in ordered.schema.fields)
        partitioned = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
        qualified = self.qualified(name)
        # The new definition is complete, partitions included, under a staging
        # name before the old one goes; the swap is two catalog statements.
        namespace, table = self.split(name)
        staging = self.qualified(f"{namespace}.{table}_{path.rsplit('/', 1)[-1]}")
        self.spark.sql(
            f"CREATE TABLE {staging} ({schema}) USING parquet {partitioned} "
            f"LOCATION '{path}' OPTIONS (partitionOverwriteMode 'dynamic')"
        )
        if partition_by:
            self.spark.sql(f"ALTER TABLE {staging} RECOVER PARTITIONS")
        if self._is_view(name):
            self.spark.sql(f"DROP VIEW IF EXISTS {qualified}")
        self.drop_unless_view(name)
        self.spark.sql(f"ALTER TABLE {staging} RENAME TO {qualified}")
        return written

    def files_by_partition(self, name: str, partition: str) -> DataFrame:
        """``partition, file, rows``: the data files of a managed table that hold rows; no column is read."""
        return self.table(name).groupBy(partition, F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("rows"))

    def compact(self, name: str, partition: str, rows_per_file: int = 5_000_000) -> bool:
        """Put the rows of each partition of a managed table into as few files as ``rows_per_file`` allows.

        Rows, columns and types stay as they are.  The new files take over once
        they are complete, so a failure leaves the old ones in use.  Returns
        whether there was anything to do.
        """
        files = self.files_by_partition(name, partition)
        wanted = F.ceil(F.sum("rows") / rows_per_file).cast("bigint")
        sizes = files.groupBy(partition).agg(F.count(F.lit(1)).alias("files"), wanted.alias("wanted"))
        # A row for each partition value, numbered through so that each new file is one task's.
        plan = sizes.select("*", (F.sum("wanted").over(Window.orderBy(partition)) - F.col("wanted")).alias("first_file"))
        total, changes = plan.agg(F.sum("wanted"), F.sum((F.col("files") != F.col("wanted")).cast("int"))).first()
        if not changes:
            return False
        earlier = Window.partitionBy(partition).orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
        starts = files.withColumn("start", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
        same = starts[partition].eqNullSafe(plan[partition])
        starts = starts.join(plan, same).select(starts["file"].alias("__file"), "start", "first_file")
        table = self.table(name)
        placed = table.select("*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__row"))
        target = F.col("first_file") + F.floor((F.col("start") + F.col("__row")) / rows_per_file)
        dealt = placed.join(starts, "__file").repartitionById(total, target.cast("int"))
        # Each task writes one file, so it need not hold and sort its rows by partition first.
        before = self.spark.conf.get(_OPEN_FILES)
        self.spark.conf.set(_OPEN_FILES, "1")
        try:
            self.create_table(dealt.select(*table.columns), name, [partition])
        finally:
            self.spark.conf.set(_OPEN_FILES, before)
        return True

    def drop_unless_view(self, name: str) -> None:
        """Free a name that a catalog table holds; its files stay."""
        if self.exists(name) and not self._is_view(name):
            self.spark.sql(f"DROP TABLE {self.qualified(name)}")

    def _is_view(self, name: str) -> bool:
        namespace, table = self.split(name)
        db = self.database(namespace)
        if not self.spark.catalog.databaseExists(db):
            return False
        return any(t.name == _clean(table) and t.tableType == "VIEW" for t in self.spark.catalog.listTables(db))

    def overwrite_partitions(self, df: DataFrame, name: str) -> None:
        """Replace exactly the partitions that ``df``'s rows fall in."""
        table = self.table(name)
        aligned = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in table.schema.fields])
        self.spark.sql(f"INSERT OVERWRITE TABLE {self.qualified(name)} SELECT * FROM {{src}}", src=aligned)

    def ensure_table(self, schema: T.StructType, name: str, partition_by: Sequence[str] = ()) -> None:
        """Create an empty managed Parquet table if ``name`` does not exist yet."""
        if self.exists(name):
            return
        namespace, _ = self.split(name)
        self.create_namespace(namespace)
        fields = [f for f in schema.fields if f.name not in set(partition_by)]
        fields += [schema[c] for c in partition_by]
        columns = ", ".join(f"`{f.name}` {_ddl_type(f.dataType)}" for f in fields)
        partitioned = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
        path = f"{self.location(name)}/{_version_tag()}"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({columns}) USING parquet {partitioned} "
            f"LOCATION '{path}' OPTIONS (partitionOverwriteMode 'dynamic')"
        )

    def overwrite_partition(self, df: DataFrame | None, name: str, column: str, value: str) -> None:
        """Replace one partition with ``df``'s rows, or make it empty when ``df`` is None.

        ``value`` is a SQL literal such as ``DATE'2024-01-31'``.  Unlike a
        dynamic overwrite, this also empties the partition when no rows come.
        """
        table = self.table(name)
        data_fields = [f for f in table.schema.fields if f.name != column]
        data_columns = ", ".join(f"`{f.name}`" for f in data_fields)
        target = f"INSERT OVERWRITE TABLE {self.qualified(name)} PARTITION (`{column}` = {value})"
        if df is None:
            # An empty relation of the table's data columns; reading the target
            # itself here would make Spark refuse to overwrite it.
            df = self.spark.createDataFrame([], T.StructType(data_fields))
        aligned = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in data_fields])
        self.spark.sql(f"{target} SELECT {data_columns} FROM {{src}}", src=aligned)

    def empty_partition(self, name: str, column: str, value: str) -> None:
        """Make one partition empty (``value`` is a SQL literal such as ``DATE'2024-01-31'``)."""
        self.overwrite_partition(None, name, column, value)

    def append_evolving(self, df: DataFrame, name: str) -> int:
        """Append ``df``, first adding the columns the table lacks.

        Columns missing from ``df`` are appended as NULL.  A narrower incoming
        type (``int`` into ``bigint``) is widened; a type the table cannot hold
        without a rewrite raises before anything is written.
        """
        table = self.table(name)
        current = {f.name: f.dataType for f in table.schema.fields}
        for field in df.schema.fields:
            if field.name in current:
                widened = _common_type(current[field.name], field.dataType)
                if widened != current[field.name]:
                    raise ValueError(
                        f"{name}.{field.name} is {current[field.name].simpleString()} and cannot hold "
                        f"{field.dataType.simpleString()} in place; widen the column first"
                    )
        added = [f for f in df.schema.fields if f.name not in current]
        if added:
            columns = ", ".join(f"`{f.name}` {_ddl_type(f.dataType)}" for f in added)
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} ADD COLUMNS ({columns})")
            self.spark.catalog.refreshTable(self.qualified(name))
        target = self.table(name).schema
        aligned = df.select(
            *[
                (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                for f in target.fields
            ]
        )
        observed = Observation(f"appended_{uuid.uuid4().hex}")
        aligned.observe(observed, F.count(F.lit(1)).alias("rows")).write.insertInto(self.qualified(name))
        self.spark.catalog.refreshTable(self.qualified(name))
        return int(observed.get.get("rows", 0) or 0)

    # ------------------------------------------------------------- documents
    def document_path(self, repo_id: str, viz_id: str) -> str:
        return f"{self.root}/documents/{_folder(repo_id)}/{_folder(self.environment)}/{_folder(viz_id)}"

    def store_document(self, document: DataFrame, repo_id: str, viz_id: str) -> str:
        """Store a one-row ``document`` column as text under repository, environment and id.

        A rerun adds a version; readers get the newest complete one, so a rerun
        that fails leaves the last document in place.
        """
        path = self.document_path(repo_id, viz_id)
        document.select("document").coalesce(1).write.text(f"{path}/version={_version_tag()}")
        return path

    def read_document(self, repo_id: str, viz_id: str) -> DataFrame:
        versions = self.spark.read.text(self.document_path(repo_id, viz_id))
        return versions.agg(F.max_by("value", "version").alias("document"))


def clustered_by(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Arrange rows so that each write task covers few partition values, in files of a sensible size.

    Without this, every input split writes one small file into every
    partition it touches: rows stored in arrival order carry late sales for
    dozens of days, so a day-partitioned load would leave tasks times days
    files.  The rebalance hint shuffles rows by the partition columns and lets
    adaptive execution size the shuffle from what it measured: small
    partitions are merged, and a hot partition value (even a third of all
    rows) is split across several tasks instead of landing on one.  Unlike
    range partitioning it needs no sampling pass over the input.
    """
    if not partition_by:
        return df
    return df.hint("rebalance", *partition_by)


_INTEGRAL_RANK = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 3, T.LongType: 4}
# Decimal digits of each integer type's largest value.
_INTEGRAL_DIGITS = {T.ByteType: 3, T.ShortType: 5, T.IntegerType: 10, T.LongType: 19}


def _fits(stored: T.DataType, wider: T.DataType) -> bool:
    """Whether ``wider`` holds every value of ``stored`` exactly."""
    rank = _INTEGRAL_RANK.get(type(stored))
    if stored == wider:
        return True
    if isinstance(wider, T.DecimalType):
        if isinstance(stored, T.DecimalType):
            return wider.scale >= stored.scale and wider.precision - wider.scale >= stored.precision - stored.scale
        return bool(rank) and wider.precision - wider.scale >= _INTEGRAL_DIGITS[type(stored)]
    if isinstance(wider, T.DoubleType):
        return isinstance(stored, T.FloatType) or (bool(rank) and rank <= 3)
    if isinstance(wider, T.TimestampNTZType):
        return isinstance(stored, T.DateType)
    return bool(rank) and rank < _INTEGRAL_RANK.get(type(wider), 0)


def _common_type(table_type: T.DataType, incoming: T.DataType) -> T.DataType:
    """The type a column needs to hold both values; equal to ``table_type`` when no change is needed."""
    if table_type == incoming or isinstance(incoming, T.NullType):
        return table_type
    t_rank = _INTEGRAL_RANK.get(type(table_type))
    i_rank = _INTEGRAL_RANK.get(type(incoming))
    if t_rank and i_rank:
        return table_type if t_rank >= i_rank else incoming
    if isinstance(table_type, T.DoubleType) and (i_rank or isinstance(incoming, T.FloatType)):
        return table_type
    return incoming
