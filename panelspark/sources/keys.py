"""Key hygiene for landed tables: repeated keys, open bars and wide
layouts.

Vendors resend rows, restate them, and sometimes deliver a bar before its
interval closes. These helpers settle such rows per key with window or
aggregate operators that pre-aggregate on the map side where they can, so a
key sent many times never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dedup_keys(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], policy: str = "last",
               id_col: str | None = None) -> DataFrame:
    """Settle rows that share ``keys``.

    ``last`` keeps the row greatest by ``order``, ``first`` the smallest;
    both are a ``max(struct)`` per key, which combines on the map side.
    ``all`` keeps every row and makes ``id_col`` unique by appending an md5
    of the row's content to the second and later rows of a key."""
    keys = list(keys)
    if policy in ("last", "first"):
        rest = [c for c in df.columns if c not in keys]
        order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
        sort = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)], *[F.col(c) for c in rest])
        pick = F.max(sort) if policy == "last" else F.min(sort)
        return df.groupBy(*keys).agg(pick.alias("_w")).select(*keys, *[F.col("_w")[c].alias(c) for c in rest]).select(*df.columns)
    if policy == "all":
        w = Window.partitionBy(*keys).orderBy(*order)
        digest = F.md5(F.to_json(F.struct(*[F.col(c) for c in df.columns])))
        n = F.row_number().over(w)
        return df.withColumn(id_col, F.when(n == 1, F.col(id_col)).otherwise(F.concat_ws("_", F.col(id_col), digest)))
    raise ValueError(f"unknown policy {policy!r}")


def replace_open_bar(bars: DataFrame, entity: str, bar_time: str, arrived: str, bucket: Column) -> DataFrame:
    """Of several bars landed for one interval (``bucket``) of an entity,
    keep the one that arrived last: an open bar is replaced by its final
    revision."""
    return dedup_keys(bars.withColumn("_bucket", bucket), [entity, "_bucket"], [arrived, bar_time], "last").drop("_bucket")


def unpivot_wide(wide: DataFrame, index: str, name: str = "sec_code", value: str = "value") -> DataFrame:
    """A date-by-entity matrix to long (index, entity, value) rows, nulls
    dropped."""
    cols = [c for c in wide.columns if c != index]
    long = wide.unpivot([index], cols, name, value)
    return long.where(F.col(value).isNotNull())


def pivot_wide(df: DataFrame, index: str, column: str, value: str, values: Sequence | None = None) -> DataFrame:
    """Long rows to one column per value of ``column`` (given ``values``
    avoid a pass to discover them)."""
    g = df.groupBy(index)
    p = g.pivot(column, list(values)) if values is not None else g.pivot(column)
    return p.agg(F.first(value, ignorenulls=True))


__all__ = ["dedup_keys", "pivot_wide", "replace_open_bar", "unpivot_wide"]
