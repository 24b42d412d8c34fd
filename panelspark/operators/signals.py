"""Signals, runs and screens over per-security bar series.

Runs ("streaks") are numbered with a running sum of "value changed", which
needs only the per-security window already used by the indicators; a second
window partitioned by (security, run) reuses the same exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.columns import series_window, trailing

KEYS = ["sec_code", "trade_date"]


def crossovers(ma: DataFrame, fast: str = "ma5", slow: str = "ma20") -> DataFrame:
    """Bars where ``fast`` crosses above ('up') or below ('down') ``slow``.
    A first bar, or one whose previous bar has null means, never crosses."""
    w = series_window()
    above = F.col(fast) > F.col(slow)
    below = F.col(fast) < F.col(slow)
    prev_above = F.lag(above).over(w)
    prev_below = F.lag(below).over(w)
    direction = (
        F.when(above & (prev_above == F.lit(False)), F.lit("up"))
        .when(below & (prev_below == F.lit(False)), F.lit("down"))
    )
    return ma.select(*KEYS, direction.alias("direction")).where(F.col("direction").isNotNull())


def aligned(columns=("ma5", "ma10", "ma20", "ma60")) -> Column:
    """Each mean strictly above the next; false while any is null."""
    cond = F.lit(True)
    for a, b in zip(columns[:-1], columns[1:]):
        cond = cond & (F.col(a) > F.col(b))
    return F.coalesce(cond, F.lit(False))


def run_ids(df: DataFrame, value: str, name: str = "run") -> DataFrame:
    """Numbers the runs of equal consecutive ``value`` per security."""
    w = series_window()
    changed = ~F.col(value).eqNullSafe(F.lag(value).over(w))
    changed = F.coalesce(changed, F.lit(True))
    return df.withColumn(name, F.sum(changed.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))


def signed_streak(bars: DataFrame) -> DataFrame:
    """+k after k rising closes in a row, -k after k falling, 0 when flat or
    on the first bar."""
    w = series_window()
    d = F.signum(F.col("close") - F.lag("close").over(w)).cast("int")
    df = run_ids(bars.select(*KEYS, "close", d.alias("d")), "d")
    pos = F.row_number().over(Window.partitionBy("sec_code", "run").orderBy("trade_date"))
    streak = F.when(F.col("d").isin(1, -1), F.col("d") * pos).otherwise(F.lit(0))
    return df.select(*KEYS, streak.cast("int").alias("streak"))


def drop_repeats(df: DataFrame, column: str) -> DataFrame:
    """Keeps the first row of each run of equal values per security."""
    df = df.withColumn("_prev", F.lag(column).over(series_window()))
    return df.where(F.col("_prev").isNull() | ~F.col(column).eqNullSafe(F.col("_prev"))).drop("_prev")


def signal_events(signals: DataFrame, signal: str = "signal") -> DataFrame:
    """True/false/null signal series to open (true) and close (false) events:
    nulls dropped, only changes kept (the first kept row counts). due_date is
    the security's next bar after the event."""
    w = series_window()
    with_due = signals.withColumn("due_date", F.lead("trade_date").over(w))
    kept = with_due.where(F.col(signal).isNotNull()).withColumn("_prev", F.lag(signal).over(w))
    return kept.where(F.col("_prev").isNull() | (F.col(signal) != F.col("_prev"))).select(
        *KEYS, F.col(signal).alias("signal"), "due_date"
    )


def reversal_after(df: DataFrame, live: str = "live", dead_bars: int = 5) -> DataFrame:
    """Rows where ``live`` is 1 after at least ``dead_bars`` bars of -1
    (nulls break the run)."""
    frame = series_window().rowsBetween(-dead_bars, -1)
    df = df.withColumn("_dead", F.count_if(F.col(live) == -1).over(frame))
    return df.where((F.col(live) == 1) & (F.col("_dead") == dead_bars)).drop("_dead")


def ma_regime(ma: DataFrame, fast: str = "ma5", slow: str = "ma10") -> DataFrame:
    """live = 1 if fast > slow else -1 (null in warm-up); per run of equal
    live: count = live * position in the run; area = running sum of
    (fast - slow) / close within the run."""
    live = F.when(F.col(fast).isNotNull() & F.col(slow).isNotNull(), F.when(F.col(fast) > F.col(slow), 1).otherwise(-1))
    df = run_ids(ma.select(*KEYS, "close", fast, slow, live.alias("live")), "live")
    wr = Window.partitionBy("sec_code", "run").orderBy("trade_date")
    pos = F.row_number().over(wr)
    area = F.sum((F.col(fast) - F.col(slow)) / F.col("close")).over(wr.rowsBetween(Window.unboundedPreceding, 0))
    return df.select(
        *KEYS,
        F.col("live").cast("int").alias("live"),
        F.when(F.col("live").isNotNull(), F.col("live") * pos).cast("int").alias("count"),
        F.when(F.col("live").isNotNull(), area).alias("area"),
    )


def cooldown(triggers: DataFrame, n: int = 5) -> DataFrame:
    """A true trigger survives if no surviving trigger fired in the previous
    n bars of its security.

    Only the trigger rows' bar numbers matter, so per security they are
    gathered in order and folded with a higher-order ``aggregate`` on the
    JVM: the group is at most one security's trigger count. ``triggers``
    has sec_code, trade_date, bar (the bar number) for true triggers only.
    """
    gathered = triggers.groupBy("sec_code").agg(
        F.sort_array(F.collect_list(F.struct("bar", "trade_date"))).alias("hits")
    )
    init = F.struct(F.lit(-(10**9)).cast("bigint").alias("last"), F.array().cast("array<date>").alias("kept"))

    def step(acc: Column, x: Column) -> Column:
        fire = x["bar"] - acc["last"] > n
        return F.when(
            fire, F.struct(x["bar"].cast("bigint").alias("last"), F.array_append(acc["kept"], x["trade_date"]).alias("kept"))
        ).otherwise(acc)

    folded = gathered.select("sec_code", F.aggregate("hits", init, step)["kept"].alias("kept"))
    return folded.select("sec_code", F.explode("kept").alias("trade_date"))


def bar_numbers(df: DataFrame) -> DataFrame:
    return df.withColumn("bar", F.row_number().over(series_window()))


def any_in_last(flag: Column, n: int) -> Column:
    """True if ``flag`` held on this bar or any of the n-1 before it."""
    return F.coalesce(F.bool_or(F.coalesce(flag, F.lit(False))).over(trailing(series_window(), n)), F.lit(False))


def agree_across_levels(days: DataFrame, levels: dict[str, DataFrame]) -> DataFrame:
    """Targets per security and day from signals on several bar levels.

    Each level DataFrame has sec_code, bar_end (the day its bar finishes)
    and side ('long'/'short'). A day takes each level's last finished bar
    at or before it (one shared sort per security); the target is long if
    every level is long, short if any level is short."""
    from panelspark.operators.asof import asof_join_many

    joined = asof_join_many(
        days, ["sec_code"], "trade_date",
        [(name, df, "bar_end", ["side"], []) for name, df in levels.items()],
    )
    sides = [F.col(f"{n}.side") for n in levels]
    all_long = F.lit(True)
    any_short = F.lit(False)
    for s in sides:
        all_long = all_long & F.coalesce(s == "long", F.lit(False))
        any_short = any_short | F.coalesce(s == "short", F.lit(False))
    target = F.when(any_short, F.lit("short")).when(all_long, F.lit("long"))
    return joined.select("sec_code", "trade_date", target.alias("target")).where(F.col("target").isNotNull())
