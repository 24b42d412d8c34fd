"""Point-in-time (as-of) joins.

Spark has no as-of join, and an inequality join is quadratic per key. The
left and right rows are instead unioned, sorted once per key, and each left
row takes the last right payload at or before it (``last(..., ignorenulls)``
over a running frame). The payload travels as one struct, so nulls inside
the matched row stay null instead of reaching back to older rows. Cost is
one shuffle on the key plus a sort, linear in both inputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asof_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_time: str | Column,
    right_time: str | Column,
    payload: Sequence[str | Column],
    name: str = "asof",
    right_order: Sequence[str | Column] = (),
    strict: bool = False,
    forward_fallback: bool = False,
) -> DataFrame:
    """Attach to every left row the latest right row at or before its time.

    ``payload`` columns of the matched right row arrive as struct ``name``.
    ``right_order`` breaks ties among right rows with equal time (the last in
    ascending order wins). ``strict`` excludes right rows at the same time.
    With ``forward_fallback``, a left row with no earlier right row takes
    the earliest later one instead. Left rows are returned unchanged.
    """
    on = list(on)
    lt = F.col(left_time) if isinstance(left_time, str) else left_time
    rt = F.col(right_time) if isinstance(right_time, str) else right_time
    pay = F.struct(*[F.col(p) if isinstance(p, str) else p for p in payload])
    orders = [F.col(o) if isinstance(o, str) else o for o in right_order]
    right_rows = right.select(
        *[F.col(k) for k in on],
        rt.alias("__t"),
        F.lit(2 if strict else 0).alias("__side"),
        *[o.alias(f"__o{i}") for i, o in enumerate(orders)],
        pay.alias("__pay"),
    )
    pay_type = right_rows.schema["__pay"].dataType
    left_rows = left.select(
        "*",
        lt.alias("__t"),
        F.lit(1).alias("__side"),
        F.lit(None).cast(pay_type).alias("__pay"),
    )
    union = left_rows.unionByName(right_rows, allowMissingColumns=True)
    order = ["__t", "__side", *[f"__o{i}" for i in range(len(orders))]]
    base = Window.partitionBy(*on).orderBy(*order)
    back = F.last("__pay", ignorenulls=True).over(
        base.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    if forward_fallback:
        # With no right row at or before it, every right row of the key is
        # later, so the earliest later one is the key's first right row: a
        # whole-partition frame computed once, not a frame per row.
        first = F.first("__pay", ignorenulls=True).over(
            base.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        back = F.coalesce(back, first)
    out = union.withColumn(name, back).where(F.col("__side") == 1)
    return out.select(*left.columns, name)


def asof_forward(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_time: str | Column,
    right_time: str | Column,
    payload: Sequence[str | Column],
    name: str = "asof",
) -> DataFrame:
    """Attach the earliest right row at or after each left row's time."""
    on = list(on)
    lt = F.col(left_time) if isinstance(left_time, str) else left_time
    rt = F.col(right_time) if isinstance(right_time, str) else right_time
    right_rows = right.select(
        *[F.col(k) for k in on],
        rt.alias("__t"),
        F.lit(1).alias("__side"),
        F.struct(*[F.col(p) if isinstance(p, str) else p for p in payload]).alias("__pay"),
    )
    pay_type = right_rows.schema["__pay"].dataType
    left_rows = left.select(
        "*",
        lt.alias("__t"),
        F.lit(0).alias("__side"),
        F.lit(None).cast(pay_type).alias("__pay"),
    )
    union = left_rows.unionByName(right_rows, allowMissingColumns=True)
    # Walk the key backwards in time with a running frame (linear), so the
    # last right row seen is the earliest one at or after the left row.
    spec = (
        Window.partitionBy(*on)
        .orderBy(F.desc("__t"), F.desc("__side"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    out = union.withColumn(name, F.last("__pay", ignorenulls=True).over(spec))
    return out.where(F.col("__side") == 0).select(*left.columns, name)


def asof_join_many(
    left: DataFrame,
    on: Sequence[str],
    left_time: str | Column,
    rights: Sequence[tuple[str, DataFrame, str | Column, Sequence[str | Column], Sequence[str | Column]]],
    strict: bool = False,
) -> DataFrame:
    """Several as-of joins on the same key in one sort.

    ``rights`` holds ``(name, df, time, payload, order)`` tuples; each left
    row gets struct ``name`` with the payload of that source's latest row at
    or before its time (``order`` breaks ties, the last wins). ``payload`` is
    a list of columns, or one struct column that may be null on rows that
    should not match. All sources share one exchange and one sort on the key.
    Several entries may name the same DataFrame; list each payload once per
    DataFrame by passing a dict ``{name: struct column}`` as payload.
    """
    on = list(on)
    lt = F.col(left_time) if isinstance(left_time, str) else left_time
    parts = []
    types = {}
    for j, (name, df, rtime, payload, order) in enumerate(rights):
        rt = F.col(rtime) if isinstance(rtime, str) else rtime
        if isinstance(payload, dict):
            pays = dict(payload)
        elif isinstance(payload, Column):
            pays = {name: payload}
        else:
            pays = {name: F.struct(*[F.col(p) if isinstance(p, str) else p for p in payload])}
        sel = df.select(
            *[F.col(k) for k in on],
            rt.alias("__t"),
            F.lit(2 if strict else 0).alias("__side"),
            *[(F.col(o) if isinstance(o, str) else o).alias(f"__o{j}_{i}") for i, o in enumerate(order)],
            *[c.alias(f"__p_{n}") for n, c in pays.items()],
        )
        for n in pays:
            types[n] = sel.schema[f"__p_{n}"].dataType
        parts.append(sel)
    lrows = left.select(
        "*", lt.alias("__t"), F.lit(1).alias("__side"),
        *[F.lit(None).cast(t).alias(f"__p_{n}") for n, t in types.items()],
    )
    union = lrows
    for p in parts:
        union = union.unionByName(p, allowMissingColumns=True)
    order_cols = [c for c in union.columns if c.startswith("__o")]
    spec = (
        Window.partitionBy(*on)
        .orderBy("__t", "__side", *order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    out = union.select(
        "*", *[F.last(f"__p_{n}", ignorenulls=True).over(spec).alias(n) for n in types]
    ).where(F.col("__side") == 1)
    return out.select(*left.columns, *types.keys())
