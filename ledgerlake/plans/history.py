"""The sales dashboard of every daily run, kept so that one day can be compared with another.

The run of a day sees all rows loaded before that day began.  Many runs are made
up for at once: rows are summed per region and arrival day, totals are carried
forward to the days without arrivals, and each day's charts become one document.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.windows import region_totals_by_run
from ledgerlake.plans.charts import dashboard_document, dashboard_from_document, region_records, sales_dashboard
from ledgerlake.sources.lakehouse import Lakehouse
from ledgerlake.sources.partitioned import PartitionedTable

DASHBOARDS_TABLE = "analytics.sales_dashboards"


def run_days(raw: DataFrame, arrival: str = "loaded_at") -> tuple[date, date] | None:
    """The first and last run that new rows could change: the days after the earliest and the latest arrival."""
    day = F.date_add(F.to_date(arrival), 1)
    first, last = raw.agg(F.min(day), F.max(day)).first()
    return None if first is None else (first, last)


def region_data_by_day(raw: DataFrame, first: date, last: date) -> DataFrame:
    """Per day from ``first`` to ``last``: ``as_of`` and the region rows that its run saw, in revenue order."""
    changes = region_totals_by_run(raw)
    next_change = F.lead("run_day").over(Window.partitionBy("region").orderBy("run_day"))
    start = F.greatest("run_day", F.lit(first))
    end = F.least(F.coalesce(F.date_sub(next_change, 1), F.lit(last)), F.lit(last))
    held = changes.select("region", "revenue", "orders", start.alias("start"), end.alias("end")).where("start <= end")
    daily = held.select(F.explode(F.sequence("start", "end")).alias("as_of"), "region", "revenue", "orders")
    return region_records(daily, by=["as_of"])


def store_dashboards(lake: Lakehouse, raw: DataFrame, first: date, last: date, name: str = DASHBOARDS_TABLE) -> None:
    """Store one ``{"charts": [...]}`` document for each run day from ``first`` to ``last``.

    Other days' documents stay as they are.  Running a day again replaces its own.
    """
    charts = sales_dashboard(region_data_by_day(raw, first, last), F.col("as_of"), by=["as_of"])
    documents = dashboard_document(charts, by=["as_of"])
    documents = documents.withColumn("month", F.trunc("as_of", "month"))
    table = PartitionedTable(lake, name, "month")
    if not lake.exists(name):
        table.load(documents)
        return
    days = [(first + timedelta(days=n)).isoformat() for n in range((last - first).days + 1)]
    table.change_days(documents, days, day="as_of")


def read_dashboards(lake: Lakehouse, name: str = DASHBOARDS_TABLE) -> DataFrame:
    """The charts of all stored days, four rows for each ``as_of``."""
    return dashboard_from_document(lake.table(name), by=["as_of"])
