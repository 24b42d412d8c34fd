"""Window primitives over one entity's rows in time order.

These are the building blocks of the indicator library: shifts and
changes, rolling statistics that stay null until their frame is full,
weighted and deviation means, conditions held over a frame, distances to
events and extremes, and rebasing. Each is a Spark expression evaluated by
the window operator, so any number of them over the same ``spec`` share
one exchange and one sort. Functions that need the bar's position take a
DataFrame and add a column; everything else returns a Column.

Missing inputs are null (turn NaN into null on entry with
``clean_double``); a frame with a null in it yields null, as a frame that
does not exist yet does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from panelspark.functions.columns import _col, full, safe_div, trailing


def running(spec: WindowSpec) -> WindowSpec:
    """From the first row through this one."""
    return spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)


# ------------------------------------------------------------ shifts

def shift(c: Column | str, n: int, spec: WindowSpec) -> Column:
    """The value n rows earlier (null before the start)."""
    return F.lag(_col(c), n).over(spec)


def diff(c: Column | str, n: int, spec: WindowSpec) -> Column:
    """This value minus the value n rows earlier."""
    return _col(c) - shift(c, n, spec)


def pct_change(c: Column | str, n: int, spec: WindowSpec) -> Column:
    """Relative change against n rows earlier; null on a zero base."""
    base = shift(c, n, spec)
    return safe_div(_col(c) - base, base)


# ---------------------------------------------------- rolling statistics

def _frame_values(c: Column | str, n: int, spec: WindowSpec) -> Column:
    return F.collect_list(_col(c)).over(trailing(spec, n))


def _when_full(c: Column | str, n: int, spec: WindowSpec, value: Column) -> Column:
    return F.when(F.count(_col(c)).over(trailing(spec, n)) == n, value)


def weighted_average(c: Column | str, n: int, spec: WindowSpec) -> Column:
    """Linearly weighted mean of the last n values, weights 1..n with the
    newest heaviest."""
    values = _frame_values(c, n, spec)
    weighted = F.aggregate(
        F.transform(values, lambda x, i: x * (i + 1)), F.lit(0.0), lambda acc, x: acc + x
    )
    return _when_full(c, n, spec, weighted / (n * (n + 1) / 2.0))


def mean_abs_deviation(c: Column | str, n: int, spec: WindowSpec) -> Column:
    """Mean distance of the last n values from their own mean."""
    values = _frame_values(c, n, spec)
    mean = F.avg(_col(c)).over(trailing(spec, n))
    dev = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + F.abs(x - mean))
    return _when_full(c, n, spec, dev / n)


def bars_since_extreme(c: Column | str, n: int, spec: WindowSpec, highest: bool = True) -> Column:
    """Rows from the highest (or lowest) of the last n values to this row;
    the latest occurrence wins a tie."""
    values = F.reverse(_frame_values(c, n, spec))
    target = F.array_max(values) if highest else F.array_min(values)
    return _when_full(c, n, spec, (F.array_position(values, target) - 1).cast("int"))


# ------------------------------------------------------------ conditions

def _truth(cond: Column) -> Column:
    """A comparison with a missing side counts as false."""
    return F.coalesce(cond, F.lit(False))


def count_true(cond: Column, n: int, spec: WindowSpec) -> Column:
    """How many of the last n rows satisfy ``cond`` (null until n rows exist)."""
    hits = _truth(cond).cast("int")
    frame = trailing(spec, n)
    return F.when(F.count(F.lit(1)).over(frame) == n, F.sum(hits).over(frame))


def every(cond: Column, n: int, spec: WindowSpec) -> Column:
    """All of the last n rows satisfy ``cond``."""
    return count_true(cond, n, spec) == n


def exist(cond: Column, n: int, spec: WindowSpec) -> Column:
    """At least one of the last n rows satisfies ``cond``."""
    return count_true(cond, n, spec) > 0


def held_between(cond: Column, a: int, b: int, spec: WindowSpec) -> Column:
    """``cond`` held on every row from a rows ago through b rows ago
    (a > b >= 0); false until a+1 rows exist."""
    ready = F.count(F.lit(1)).over(spec.rowsBetween(-a, 0)) == a + 1
    held = F.bool_and(_truth(cond)).over(spec.rowsBetween(-a, -b))
    return ready & F.coalesce(held, F.lit(False))


def crosses_above(a: Column | str, b: Column | str, spec: WindowSpec) -> Column:
    """a > b on this row and not on the previous one (false on row one)."""
    above = _truth(_col(a) > _col(b))
    return above & ~F.coalesce(F.lag(above).over(spec), F.lit(True))


def value_when(cond: Column, x: Column | str, spec: WindowSpec) -> Column:
    """x on the latest row where ``cond`` held (carried forward)."""
    return F.last(F.when(_truth(cond), _col(x)), ignorenulls=True).over(running(spec))


def nth_last(c: Column | str, n: int, entity: str, time: str) -> Column:
    """The entity's n-th last value (1 = latest), on every one of its rows."""
    w = Window.partitionBy(entity).orderBy(F.col(time).desc()).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return F.nth_value(_col(c), n).over(w)


def rebase(c: Column | str, scale: float, entity: str, time: str) -> Column:
    """The series scaled so that its first non-zero value equals ``scale``;
    a series that is all zero or missing is left as it is."""
    w = Window.partitionBy(entity).orderBy(time).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    first = F.first(F.when(_col(c) != 0, _col(c)), ignorenulls=True).over(w)
    return F.when(first.isNull(), _col(c)).otherwise(_col(c) * (F.lit(scale) / first))


def range_overlap(high: Column | str, low: Column | str, n: int, spec: WindowSpec) -> Column:
    """The price band common to the last n bars as struct(low, high);
    (0, 0) when they share no band, null until n bars exist."""
    lo = full(F.max, low, n, spec)
    hi = full(F.min, high, n, spec)
    band = F.when(lo <= hi, F.struct(lo.alias("low"), hi.alias("high"))).otherwise(
        F.struct(F.lit(0.0).alias("low"), F.lit(0.0).alias("high"))
    )
    return F.when(lo.isNotNull() & hi.isNotNull(), band)


# ----------------------------------------------- distances to events

def with_bar_number(df: DataFrame, spec: WindowSpec, out: str = "_bar") -> DataFrame:
    """Adds the 1-based row position within the entity."""
    return df.withColumn(out, F.row_number().over(spec))


def bars_since(df: DataFrame, cond: Column, spec: WindowSpec, out: str) -> DataFrame:
    """Adds ``out``: rows since ``cond`` last held (0 on such a row); before
    the first such row, the 1-based row number."""
    df = with_bar_number(df.withColumn("_hit", _truth(cond)), spec)
    last_hit = F.max(F.when(F.col("_hit"), F.col("_bar"))).over(running(spec))
    return df.withColumn(out, (F.col("_bar") - F.coalesce(last_hit, F.lit(0))).cast("int")).drop("_hit", "_bar")


def bars_since_first(df: DataFrame, cond: Column, n: int, spec: WindowSpec, out: str) -> DataFrame:
    """Adds ``out``: rows since the first row of the last n where ``cond``
    held; 0 when none did or fewer than n rows exist."""
    df = with_bar_number(df.withColumn("_hit", _truth(cond)), spec)
    first_hit = F.min(F.when(F.col("_hit"), F.col("_bar"))).over(trailing(spec, n))
    value = F.when((F.col("_bar") >= n) & first_hit.isNotNull(), F.col("_bar") - first_hit).otherwise(0)
    return df.withColumn(out, value.cast("int")).drop("_hit", "_bar")


def streak_length(df: DataFrame, cond: Column, spec: WindowSpec, out: str) -> DataFrame:
    """Adds ``out``: length of the current run of rows where ``cond`` holds
    (0 on a row where it does not)."""
    df = with_bar_number(df.withColumn("_hit", _truth(cond)), spec)
    last_miss = F.max(F.when(~F.col("_hit"), F.col("_bar"))).over(running(spec))
    return df.withColumn(out, (F.col("_bar") - F.coalesce(last_miss, F.lit(0))).cast("int")).drop("_hit", "_bar")


__all__ = [
    "bars_since", "bars_since_extreme", "bars_since_first", "count_true", "crosses_above", "diff",
    "every", "exist", "held_between", "mean_abs_deviation", "nth_last", "pct_change", "range_overlap",
    "rebase", "running", "shift", "streak_length", "value_when", "variable_extreme", "weighted_average",
    "with_bar_number",
]
