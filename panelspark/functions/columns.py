"""Null-safe maths and rolling-window helpers.

NaN and null both mean "missing" in landed data, so numbers are cleaned to
null on entry. Rolling values are missing until the frame holds ``n``
non-missing rows, which Spark's partial frames would otherwise hide.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_double(c: Column | str) -> Column:
    """NaN to null, so that comparisons and aggregates skip it."""
    c = _col(c).cast("double")
    return F.when(~F.isnan(c), c)


def safe_div(a: Column, b: Column) -> Column:
    """a / b, null when b is null or 0."""
    return F.when(b != 0, a / b)


def strict_greatest(*cols: Column) -> Column:
    """greatest() that is null when any input is null."""
    out = F.greatest(*cols)
    for c in cols:
        out = F.when(c.isNotNull(), out)
    return out


def series_window(entity: str = "sec_code", time: str = "trade_date") -> WindowSpec:
    """One security's bars in time order."""
    return Window.partitionBy(entity).orderBy(time)


def trailing(spec: WindowSpec, n: int) -> WindowSpec:
    """This row and the n-1 before it."""
    return spec.rowsBetween(-(n - 1), 0)


def full(agg: Callable[[Column], Column], c: Column | str, n: int, spec: WindowSpec) -> Column:
    """agg over the last n rows, null unless all n rows exist and are non-null."""
    c = _col(c)
    frame = trailing(spec, n)
    return F.when(F.count(c).over(frame) == n, agg(c).over(frame))


def rolling_mean(c: Column | str, n: int, spec: WindowSpec) -> Column:
    return full(F.avg, c, n, spec)


def rolling_sum(c: Column | str, n: int, spec: WindowSpec) -> Column:
    return full(F.sum, c, n, spec)


def rolling_max(c: Column | str, n: int, spec: WindowSpec) -> Column:
    return full(F.max, c, n, spec)


def rolling_min(c: Column | str, n: int, spec: WindowSpec) -> Column:
    return full(F.min, c, n, spec)


def rolling_std_pop(c: Column | str, n: int, spec: WindowSpec) -> Column:
    return full(F.stddev_pop, c, n, spec)


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round like NumPy: scale, round half-even on the binary value, unscale.

    Spark's ``bround`` rounds the shortest decimal text of a double, which
    disagrees with NumPy and DuckDB whenever that text ends in an exact 5
    but the stored value is slightly above or below it."""
    scale = float(10 ** digits)
    return F.rint(_col(c) * scale) / scale
