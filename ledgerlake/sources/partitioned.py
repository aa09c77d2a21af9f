"""A partitioned table whose changes take effect whole or not at all.

Spark's own catalog tables change one partition after another, so a reader, or
a failure, can meet half a change.  Here the table's name is a view over a list
of partitions, each with a folder of its own.  A change writes the partitions it
touches to new folders, lists those together with the folders of all others
under a new name, and points the view at that list in one statement.  Rows of
untouched partitions are neither read nor copied, and a change that fails leaves
the table as it was.

The list holds one line for each partition value, such as a calendar day, so it
stays small however large the table is.  One job at a time may change a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.sources.lakehouse import Lakehouse, clustered_by
from ledgerlake.sources.storage import folders_in

_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
_LIST_PROPERTY = "ledgerlake.partitions"
_PARTITIONS_PER_STATEMENT = 500


class PartitionedTable:
    """The table ``name`` of ``lake``, partitioned by ``column``.

    Partition values appear here as text (a day as ``yyyy-MM-dd``) or None.
    """

    def __init__(self, lake: Lakehouse, name: str, column: str) -> None:
        self.lake, self.spark, self.name, self.column = lake, lake.spark, name, column
        self._known: tuple[str, dict[str | None, str]] = ("", {})

    def table(self) -> DataFrame:
        return self.lake.table(self.name)

    def folders(self) -> dict[str | None, str]:
        """The folder of each partition that has rows."""
        properties = self.spark.sql(f"SHOW TBLPROPERTIES {self.lake.qualified(self.name)}").collect()
        listed = {p["key"]: p["value"] for p in properties}.get(_LIST_PROPERTY)
        if listed is None:
            raise ValueError(f"{self.name} was not stored as a partitioned table")
        if self._known[0] != listed:
            rows = self.spark.read.parquet(listed).collect()
            self._known = (listed, {r["value"]: r["folder"] for r in rows})
        return dict(self._known[1])

    def load(self, df: DataFrame) -> int:
        """Create or replace the whole table with ``df``; returns the number of its rows."""
        rows, written = self._write(df)
        self._publish(df.schema, written)
        return rows

    def change(self, df: DataFrame, clear: Iterable[str | None] = ()) -> set[str | None]:
        """Replace the partitions that ``df`` has rows for, and empty the others named in ``clear``.

        Returns the partitions that ``df`` has rows for.
        """
        table = self.table()
        aligned = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in table.schema.fields])
        folders = self.folders()
        _, written = self._write(aligned)
        kept = {value: folder for value, folder in folders.items() if value not in set(clear)}
        self._publish(table.schema, kept | written)
        return set(written)

    def rows_of(self, values: Iterable[str | None]) -> DataFrame:
        """The rows of some partitions; no other partition is read."""
        values = set(values)
        wanted = F.col(self.column).isin([F.lit(v).cast(self.table().schema[self.column].dataType) for v in values if v is not None])
        return self.table().where(wanted | F.col(self.column).isNull() if None in values else wanted)

    def change_days(self, df: DataFrame, days: Iterable[str], day: str = "day") -> None:
        """Replace the rows of some days in a table of small results that is partitioned by month.

        Months keep such tables in few files.  The rows of the months' other days are copied as they are.
        """
        days = set(days)
        months = {f"{d[:7]}-01" for d in days}
        named = F.col(day).isin([F.lit(d).cast("date") for d in days])
        others = self.rows_of(months).where(~named)
        self.change(others.unionByName(df), clear=months)

    def _write(self, df: DataFrame) -> tuple[int, dict[str | None, str]]:
        path = self.lake.new_version(self.name)
        observed = Observation(f"written_{uuid.uuid4().hex}")
        counted = clustered_by(df, [self.column]).observe(observed, F.count(F.lit(1)).alias("rows"))
        counted.write.mode("errorifexists").partitionBy(self.column).parquet(path)
        written = {}
        for folder in folders_in(self.spark, path):
            value = unquote(folder.rsplit("/", 1)[-1].partition("=")[2])
            written[None if value == _NULL_FOLDER else value] = folder
        return int(observed.get.get("rows", 0) or 0), written

    def _publish(self, schema: T.StructType, folders: dict[str | None, str]) -> None:
        """Point the table's name at exactly these partitions."""
        path = self.lake.new_version(self.name)
        listed = self.spark.createDataFrame(sorted(folders.items(), key=str), "value string, folder string")
        listed.coalesce(1).write.parquet(f"{path}/list")
        columns = [f for f in schema.fields if f.name != self.column] + [schema[self.column]]
        declared = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns)
        partitions = self.lake.qualified(f"{self.name}_{path.rsplit('/', 1)[-1]}")
        self.spark.sql(
            f"CREATE TABLE {partitions} ({declared}) USING parquet PARTITIONED BY (`{self.column}`) LOCATION '{path}/none'"
        )
        clauses = [
            f"PARTITION (`{self.column}` = {_literal(value)}) LOCATION {_literal(folder)}" for value, folder in folders.items()
        ]
        for i in range(0, len(clauses), _PARTITIONS_PER_STATEMENT):
            self.spark.sql(f"ALTER TABLE {partitions} ADD {' '.join(clauses[i : i + _PARTITIONS_PER_STATEMENT])}")
        self.lake.drop_unless_view(self.name)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.lake.qualified(self.name)} "
            f"TBLPROPERTIES ('{_LIST_PROPERTY}' = '{path}/list') AS SELECT * FROM {partitions}"
        )
        self._known = (f"{path}/list", dict(folders))


def _literal(text: str | None) -> str:
    if text is None:
        return "NULL"
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
