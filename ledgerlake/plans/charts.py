"""Chart datasets, the sales dashboard and dashboards of a user's own charts.

A chart is a spec (type, title, keys, series) plus its data, an ordered list
of records.  ``chart`` builds one from any relation; the sales charts below are
calls of it.  The sales datasets are built by one aggregation whose final step
packs the already-aggregated rows into a sorted array, so no global sort and no
driver-side loop is involved.  Drawing the charts is left to the viewer.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.dates import month_text, sale_day
from ledgerlake.functions.numbers import round_half_even_exact
from ledgerlake.functions.records import descending_nulls_last_key, ordered_records, record_json
from ledgerlake.functions.text import as_of_label, as_of_subtitle

# Series of the region bar chart: (key, label, color).
REVENUE_SERIES = ("revenue", "Revenue ($)", "#3b82f6")
ORDERS_SERIES = ("orders", "Orders", "#10b981")

REGION_COLUMNS = ["region", "revenue", "orders"]

SERIES_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("key", T.StringType()),
            T.StructField("label", T.StringType()),
            T.StructField("color", T.StringType()),
        ]
    )
)
REGION_DATA_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("region", T.StringType()),
            T.StructField("revenue", T.DoubleType()),
            T.StructField("orders", T.LongType()),
        ]
    )
)


def series(*entries: tuple[str, str, str]) -> Column:
    return F.array(
        *[F.struct(F.lit(k).alias("key"), F.lit(lbl).alias("label"), F.lit(c).alias("color")) for k, lbl, c in entries]
    )


METRIC = "metric"

# Rows that one chart may hold; a chart is a single record, built by one task.
MAX_CHART_ROWS = 10_000


def relation_records(relation: DataFrame, max_rows: int = MAX_CHART_ROWS) -> DataFrame:
    """One row whose ``data`` lists all rows of ``relation`` as records, in the relation's order.

    Raises when there are more than ``max_rows`` rows; none is ever dropped.
    """
    # The numbers rise along the relation's order, which collecting does not keep.
    numbered = relation.limit(max_rows + 1).select(F.monotonically_increasing_id().alias("n"), F.struct("*").alias("r"))
    data = numbered.agg(ordered_records(F.col("n"), F.col("r")).alias("data"))
    too_many = F.raise_error(F.lit(f"a chart holds {max_rows} rows at most; aggregate the relation first"))
    return data.select(F.when(F.size("data") > max_rows, too_many).otherwise(F.col("data")).alias("data"))


def chart(
    source: DataFrame,
    chart_type: str,
    title: str | None = None,
    subtitle: Column | None = None,
    value: Column | None = None,
    unit: str | None = None,
    label: Column | None = None,
    x_key: str | None = None,
    series_of: Sequence[tuple[str, str, str]] | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row with exactly the fields given, and the ``data`` of the one-row ``source`` unless it is a metric."""
    fields = {
        "type": F.lit(chart_type),
        "title": None if title is None else F.lit(title),
        "subtitle": subtitle,
        "value": value,
        "unit": None if unit is None else F.lit(unit),
        "label": label,
        "x_key": None if x_key is None else F.lit(x_key),
        "series": None if series_of is None else series(*series_of),
        "columns": None if columns is None else F.array(*[F.lit(c) for c in columns]),
        "data": None if chart_type == METRIC else F.col("data"),
    }
    return source.select(*[column.alias(name) for name, column in fields.items() if column is not None])


@dataclass(frozen=True)
class UserChart:
    """A chart of any relation: its rows in their order or, for a metric, the ``value`` column of its only row."""

    type: str
    relation: DataFrame
    title: str | None = None
    subtitle: str | None = None
    value: str | None = None
    unit: str | None = None
    label: str | None = None
    x_key: str | None = None
    series: Sequence[tuple[str, str, str]] | None = None
    columns: Sequence[str] | None = None

    def __post_init__(self) -> None:
        if (self.type == METRIC) != (self.value is not None):
            raise ValueError("metrics, and no other charts, name their value column")
        named = [self.x_key, self.value, *(s[0] for s in self.series or ()), *(self.columns or ())]
        missing = [c for c in named if c is not None and c not in self.relation.columns]
        if missing:
            raise ValueError(f"{self.title or self.type}: the relation has no columns {missing}")

    def row(self) -> DataFrame:
        """The chart as one row of typed fields."""
        text = {k: None if v is None else F.lit(v) for k, v in (("subtitle", self.subtitle), ("label", self.label))}
        spec = {"title": self.title, "unit": self.unit, "x_key": self.x_key, "series_of": self.series, "columns": self.columns}
        if self.type != METRIC:
            return chart(relation_records(self.relation), self.type, **text, **spec)
        only = self.relation.limit(2).agg(F.collect_list(F.struct(self.value)).alias("rows"))
        value = F.when(F.size("rows") == 1, F.element_at("rows", 1)[self.value]).otherwise(
            F.raise_error(F.lit(f"the metric {self.title!r} needs a relation of one row"))
        )
        return chart(only, self.type, value=value, **text, **spec)


def user_dashboard(charts: Sequence[UserChart]) -> DataFrame:
    """One row per chart: its ``position`` from 1 and the ``chart`` as a JSON object of the fields given."""
    if not charts:
        raise ValueError("a dashboard needs a chart")
    rows = []
    for position, user_chart in enumerate(charts, start=1):
        row = user_chart.row()
        fields = [F.col(c).alias("xKey" if c == "x_key" else c) for c in row.columns]
        rows.append(row.select(F.lit(position).alias("position"), record_json(F.struct(*fields)).alias("chart")))
    dashboard = rows[0]
    for row in rows[1:]:
        dashboard = dashboard.unionByName(row)
    return dashboard


def charts_document(charts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row, or one for each group of ``by``: ``document`` = ``{"charts": [...]}`` of the ``chart`` texts by ``position``."""
    texts = F.transform(F.sort_array(F.collect_list(F.struct("position", "chart"))), lambda c: c["chart"])
    return charts.groupBy(*by).agg(F.concat(F.lit('{"charts":['), F.array_join(texts, ","), F.lit("]}")).alias("document"))


def _day(as_of: date) -> Column:
    return F.lit(as_of.isoformat()).cast("date")


# ------------------------------------------------------------------ region data
def region_records(region_rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row, or one for each group of ``by``, whose ``data`` lists ``{region, revenue, orders}`` in revenue order.

    Revenue is rounded for display (exact binary value, ties to even) but the
    order uses the unrounded value: descending, NULL last, ties by region
    ascending with NULL last.  An empty input gives an empty list.
    """
    key = descending_nulls_last_key(F.col("revenue"), F.col("region"))
    record = F.struct(
        F.col("region").alias("region"),
        round_half_even_exact(F.col("revenue"), 2).alias("revenue"),
        F.col("orders").cast("bigint").alias("orders"),
    )
    return region_rows.groupBy(*by).agg(ordered_records(key, record).alias("data"))


def _sum_field(data: Column, field: str, zero: Column) -> Column:
    """Add one field over the array in its order, skipping NULLs (0 when none)."""
    return F.aggregate(data, zero, lambda acc, x: acc + F.coalesce(x[field], zero))


def rounded_totals(region_data: DataFrame) -> DataFrame:
    """Headline totals added from the already rounded region values, not rounded again."""
    data = F.col("data")
    return region_data.select(
        _sum_field(data, "revenue", F.lit(0.0)).alias("total_revenue"),
        _sum_field(data, "orders", F.lit(0).cast("bigint")).alias("total_orders"),
    )


# ---------------------------------------------------------------------- charts
def metric_tile(region_data: DataFrame, as_of: date) -> DataFrame:
    """Total revenue tile: ``type, title, value, unit, label``."""
    total = _sum_field(F.col("data"), "revenue", F.lit(0.0))
    return chart(region_data, METRIC, "Total Revenue", value=total, unit="USD", label=as_of_label(_day(as_of)))


def bar_dataset(region_data: DataFrame, as_of: date) -> DataFrame:
    """Revenue-by-region bar chart with revenue and orders series."""
    subtitle = as_of_subtitle(_day(as_of))
    both = [REVENUE_SERIES, ORDERS_SERIES]
    return chart(region_data, "bar", "Revenue by Region", subtitle=subtitle, x_key="region", series_of=both)


def table_dataset(region_data: DataFrame) -> DataFrame:
    """Region breakdown table with its column list."""
    return chart(region_data, "table", "Region Breakdown", columns=REGION_COLUMNS)


def monthly_revenue(raw: DataFrame, keep_unknown: bool = True) -> DataFrame:
    """Revenue per ``yyyy-MM`` month of the sale day; NULL month for unreadable days."""
    month = month_text(sale_day("date")).alias("month")
    rows = raw.groupBy(month).agg(F.sum(F.col("revenue").cast("double")).alias("revenue"))
    return rows if keep_unknown else rows.where(F.col("month").isNotNull())


def month_series_chart(raw: DataFrame, chart_type: str, title: str) -> DataFrame:
    """A one-series chart of revenue along calendar months, in month order."""
    months = monthly_revenue(raw)
    # Rows of unreadable days have a NULL month; a NULL record is not collected,
    # so they drop out without a filter that Spark would push below the
    # aggregate and evaluate per transaction row.
    record = F.when(F.col("month").isNotNull(), F.struct(F.col("month"), F.col("revenue")))
    data = months.agg(ordered_records(F.col("month"), record).alias("data"))
    return chart(data, chart_type, title, x_key="month", series_of=[REVENUE_SERIES])


def line_dataset(raw: DataFrame) -> DataFrame:
    return month_series_chart(raw, "line", "Revenue by Month")


def monthly_revenue_chart(raw: DataFrame) -> DataFrame:
    """The single published chart of monthly revenue, drawn as bars."""
    return month_series_chart(raw, "bar", "Monthly Revenue")


def pie_dataset(raw: DataFrame) -> DataFrame:
    """One revenue slice per product category, largest first."""
    slices = raw.groupBy(F.col("category").alias("product_category")).agg(
        F.sum(F.col("revenue").cast("double")).alias("revenue")
    )
    key = descending_nulls_last_key(F.col("revenue"), F.col("product_category"))
    record = F.struct(F.col("product_category"), F.col("revenue"))
    data = slices.agg(ordered_records(key, record).alias("data"))
    return chart(data, "pie", "Revenue by Category", x_key="product_category", series_of=[REVENUE_SERIES])


# ------------------------------------------------------------------- dashboard
_CHART_TYPES = {
    "type": T.StringType(),
    "title": T.StringType(),
    "subtitle": T.StringType(),
    "value": T.DoubleType(),
    "unit": T.StringType(),
    "label": T.StringType(),
    "x_key": T.StringType(),
    "series": SERIES_TYPE,
    "columns": T.ArrayType(T.StringType()),
    "data": REGION_DATA_TYPE,
}
DASHBOARD_COLUMNS = ["position", *_CHART_TYPES]


def _chart(position: int, **given: Column) -> Column:
    """One chart of the dashboard; fields that are not given are NULL."""
    fields = [given.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in _CHART_TYPES.items()]
    return F.struct(F.lit(position).alias("position"), *fields)


def sales_dashboard(region_data: DataFrame, as_of: date | Column, by: Sequence[str] = ()) -> DataFrame:
    """The four charts in order: revenue tile, orders tile, region bar chart, region table.

    With several rows of ``region_data``, told apart by the columns ``by``, there are four charts for each.
    """
    data = F.col("data")
    day = as_of if isinstance(as_of, Column) else _day(as_of)
    revenue, orders = _sum_field(data, "revenue", F.lit(0.0)), _sum_field(data, "orders", F.lit(0).cast("bigint"))
    bars = {"x_key": F.lit("region"), "series": series(REVENUE_SERIES, ORDERS_SERIES), "data": data}
    listed = F.array(*[F.lit(c) for c in REGION_COLUMNS])
    label = as_of_label(day)
    charts = F.array(
        _chart(1, type=F.lit(METRIC), title=F.lit("Total Revenue"), value=revenue, unit=F.lit("USD"), label=label),
        _chart(2, type=F.lit(METRIC), title=F.lit("Total Orders"), value=orders, label=label),
        _chart(3, type=F.lit("bar"), title=F.lit("Revenue by Region"), subtitle=as_of_subtitle(day), **bars),
        _chart(4, type=F.lit("table"), title=F.lit("Region Breakdown"), columns=listed, data=data),
    )
    return region_data.select(*by, F.inline(charts)).select(*by, *DASHBOARD_COLUMNS)


def _chart_json(row_fields: list[Column], data: Column | None) -> Column:
    """JSON of one chart: absent fields left out, but NULLs inside ``data`` kept as null."""
    head = record_json(F.struct(*row_fields), keep_nulls=False)
    if data is None:
        return head
    body = F.regexp_replace(head, r"\}$", "")
    return F.concat(body, F.lit(',"data":'), record_json(data, keep_nulls=True), F.lit("}"))


def dashboard_document(dashboard: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row, or one for each group of ``by``: ``document`` = ``{"charts": [...]}`` in dashboard order.

    Each chart keeps only its own fields (``xKey`` for the bar chart's key).
    """
    series_json = F.transform(F.col("series"), lambda s: F.struct(s["key"], s["color"], s["label"]))
    fields = [
        F.col("type"),
        F.col("title"),
        F.col("subtitle"),
        F.col("value"),
        F.col("unit"),
        F.col("label"),
        F.col("x_key").alias("xKey"),
        series_json.alias("series"),
        F.col("columns"),
    ]
    text = F.when(F.col("data").isNull(), _chart_json(fields, None)).otherwise(_chart_json(fields, F.col("data")))
    return charts_document(dashboard.select(*by, "position", text.alias("chart")), by)


def dashboard_from_document(documents: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The charts of stored sales dashboards again, in the columns that they were made from."""
    fields = [f"{'xKey' if c == 'x_key' else c} {t.simpleString()}" for c, t in _CHART_TYPES.items()]
    charts = F.from_json("document", f"charts array<struct<{', '.join(fields)}>>")["charts"]
    rows = documents.select(*by, F.posexplode(charts).alias("n", "c"))
    return rows.select(*by, (F.col("n") + 1).alias("position"), "c.*").withColumnRenamed("xKey", "x_key")
