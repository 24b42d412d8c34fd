"""The general read path: filtered, projected, ordered reads of any table.

``query_data`` applies key, time and expression filters, a projection, an
optional distinct, an order and a page to a DataFrame. Given a Parquet
scan, every filter is a plain predicate on scan columns, so Catalyst pushes
it into the scan (row-group skipping, partition pruning on ``year=`` or
``date=`` folders) and the projection prunes the columns read.

Conventions: ``None`` means "no filter" and an empty list means "no rows";
both ends of a time range are inclusive; the entity and time columns are
always kept; the default order is time, then entity, so results are
deterministic; distinct applies before the page.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

def filter_keys(df: DataFrame, column: str, values: Sequence | None) -> DataFrame:
    """Rows whose ``column`` is one of ``values`` (None: all rows; []: none)."""
    if values is None:
        return df
    values = list(values)
    if not values:
        return df.where(F.lit(False))
    return df.where(F.col(column).isin(values))


def filter_time(df: DataFrame, column: str, start=None, end=None) -> DataFrame:
    """Rows with ``start <= column <= end``; either end may be open."""
    c = F.col(column)
    if start is not None:
        df = df.where(c >= F.lit(start))
    if end is not None:
        df = df.where(c <= F.lit(end))
    return df


def filter_json_key(df: DataFrame, column: str, key: str, present: bool = True) -> DataFrame:
    """Rows whose JSON object in ``column`` has (or lacks) a non-null ``key``."""
    has = F.get_json_object(F.col(column), f"$.{key}").isNotNull()
    return df.where(has if present else ~has)


def order_page(df: DataFrame, order: Sequence[Column | str], limit: int | None = None, offset: int = 0) -> DataFrame:
    """Multi-key sort with an optional page; ascending keys put nulls first."""
    df = df.orderBy(*order)
    if offset:
        df = df.offset(offset)
    return df.limit(limit) if limit is not None else df


def query_data(
    df: DataFrame,
    ids: Sequence[str] | None = None,
    codes: Sequence[str] | None = None,
    columns: Sequence[str] | None = None,
    start=None,
    end=None,
    filters: Sequence[Column] | None = None,
    order: Sequence[Column | str] | None = None,
    limit: int | None = None,
    offset: int = 0,
    distinct: bool = False,
    entity_field: str = "sec_code",
    time_field: str = "trade_date",
    code_field: str | None = None,
) -> DataFrame:
    """One read: entity ids and codes (``code_field``, defaulting to the
    entity column), an inclusive time range, extra predicates ANDed, a
    projection that always keeps the entity and time columns, distinct,
    order (time then entity by default) and a page."""
    df = filter_keys(df, entity_field, ids)
    df = filter_keys(df, code_field or entity_field, codes)
    df = filter_time(df, time_field, start, end)
    for p in filters or ():
        df = df.where(p)
    if columns is not None:
        keep = [c for c in (entity_field, time_field) if c in df.columns and c not in columns]
        df = df.select(*keep, *columns)
    if distinct:
        df = df.distinct()
    if order is None:
        order = [c for c in (time_field, entity_field) if c in df.columns]
    if order or limit is not None or offset:
        df = order_page(df, order, limit, offset)
    return df


def read_table(spark: SparkSession, path: str | Sequence[str], schema: StructType | str | None = None, **query) -> DataFrame:
    """Read Parquet at ``path`` (a file, a folder of yearly or ``date=``
    partitions, or several paths whose schemas drifted) and apply
    ``query_data``. With a declared schema, columns a file lacks read as
    null; without one, schemas of the files are merged."""
    reader = spark.read
    reader = reader.schema(schema) if schema is not None else reader.option("mergeSchema", "true")
    paths = [path] if isinstance(path, str) else list(path)
    return query_data(reader.parquet(*paths), **query)


def union_panels(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack tables of different schemas by column name; missing columns
    are null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def load_panel(data: DataFrame, universe: DataFrame, entity_field: str = "sec_code") -> DataFrame:
    """Rows of ``data`` for the entities in ``universe`` (a semi join; a
    universe of listed securities is small and is broadcast by the
    optimiser's size check)."""
    return data.join(universe.select(entity_field).distinct(), entity_field, "left_semi")


def latest_per_entity(df: DataFrame, n: int, entity_field: str = "sec_code", time_field: str = "trade_date") -> DataFrame:
    """The last n rows of each entity. The rank filter becomes a per-task
    group limit ahead of the exchange, so only n rows per entity and task
    are shuffled."""
    w = Window.partitionBy(entity_field).orderBy(F.col(time_field).desc())
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).drop("_r")


def count_group(df: DataFrame, column: str | None = None, filters: Sequence[Column] | None = None) -> DataFrame:
    """Filtered row count, or the count per value of ``column``."""
    for p in filters or ():
        df = df.where(p)
    if column is None:
        return df.agg(F.count(F.lit(1)).alias("count"))
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("count"))


def trading_calendar(index_bars: DataFrame, index_code: str | None = None) -> DataFrame:
    """Trading days: the distinct dates of a benchmark index's bars (all
    indexes when none is named)."""
    if index_code is not None:
        index_bars = index_bars.where(F.col("index_code") == index_code)
    return index_bars.select("trade_date").distinct()


def recent_trade_dates(calendar: DataFrame, n: int, as_of=None) -> DataFrame:
    """The last n trading days on or before ``as_of`` (or overall)."""
    cal = filter_time(calendar, "trade_date", None, as_of)
    return cal.orderBy(F.col("trade_date").desc()).limit(n)


__all__ = [
    "count_group", "filter_json_key", "filter_keys", "filter_time", "latest_per_entity", "load_panel",
    "order_page", "query_data", "read_table", "recent_trade_dates", "trading_calendar", "union_panels",
]
