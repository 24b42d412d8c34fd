"""Trade-ledger analytics over a given table of fills for many accounts.

Positions are a true recurrence (closing never takes a quantity below zero,
and the average cost resets when a side goes flat), so they are walked per
(account, security) with ``applyInPandas``; such a group holds one
account's fills in one security. Cash, equity and breaches are running sums
and as-of joins on the JVM.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.operators.asof import asof_join

from pyspark import cloudpickle

# Kernels travel with each task by value, so executors need not have this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COSTS = 0.001

POSITION_SCHEMA = (
    "fill_id bigint, account string, sec_code string, fill_ts timestamp_ntz, order_type string, "
    "order_price double, order_amount double, initial_cash double, long_qty double, short_qty double, "
    "avg_long double, avg_short double, available_long double, closed_qty double, avg_short_before double"
)


def _positions_kernel(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values(["fill_ts", "fill_id"], kind="mergesort").reset_index(drop=True)
    n = len(pdf)
    long_q = np.zeros(n)
    short_q = np.zeros(n)
    avg_l = np.full(n, np.nan)
    avg_s = np.full(n, np.nan)
    avail = np.zeros(n)
    closed = np.zeros(n)
    avg_s_before = np.full(n, np.nan)
    lq = sq = 0.0
    al = as_ = np.nan
    lpq = lqq = spq = sqq = 0.0
    day = None
    opened_today = 0.0
    for i, row in enumerate(pdf.itertuples(index=False)):
        d = row.fill_ts.date()
        if d != day:
            day, opened_today = d, 0.0
        q, p, kind = float(row.order_amount), float(row.order_price), row.order_type
        avg_s_before[i] = as_
        if kind == "order_long":
            if lq <= 0:
                lpq = lqq = 0.0
            lpq, lqq = lpq + p * q, lqq + q
            al = lpq / lqq
            lq += q
            opened_today += q
        elif kind == "order_short":
            if sq <= 0:
                spq = sqq = 0.0
            spq, sqq = spq + p * q, sqq + q
            as_ = spq / sqq
            sq += q
        elif kind == "order_close_long":
            closed[i] = min(q, lq)
            lq -= closed[i]
        elif kind == "order_close_short":
            closed[i] = min(q, sq)
            sq -= closed[i]
        long_q[i], short_q[i], avg_l[i], avg_s[i] = lq, sq, al, as_
        avail[i] = max(0.0, lq - opened_today)
    out = pdf.copy()
    out["long_qty"], out["short_qty"] = long_q, short_q
    out["avg_long"], out["avg_short"] = avg_l, avg_s
    out["available_long"], out["closed_qty"], out["avg_short_before"] = avail, closed, avg_s_before
    return out


def positions_by_scan(fills: DataFrame) -> DataFrame:
    """The same result as :func:`positions`, walked fill by fill in pandas
    per (account, security); kept as the brute-force version the window
    form is tested against."""
    return fills.groupBy("account", "sec_code").applyInPandas(_positions_kernel, POSITION_SCHEMA)


def _side(df: DataFrame, side: str, open_type: str, close_type: str) -> DataFrame:
    """Quantity, closed amount and average cost of one side, with windows.

    A quantity that closing never takes below zero is the running sum of
    signed fills minus the running minimum of that sum (floored at zero), so
    it needs no row-by-row walk. An opening fill on a flat side starts a new
    cost segment; the average is taken over the segment's opening fills and
    carried forward between them."""
    w = Window.partitionBy("account", "sec_code").orderBy("fill_ts", "fill_id")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    t, q, p = F.col("order_type"), F.col("order_amount"), F.col("order_price")
    is_open = t == open_type
    signed = F.when(is_open, q).when(t == close_type, -q).otherwise(F.lit(0.0))
    df = df.withColumn(f"_s_{side}", F.sum(signed).over(run))
    floor = F.least(F.lit(0.0), F.min(f"_s_{side}").over(run))
    df = df.withColumn(f"{side}_qty", F.col(f"_s_{side}") - floor)
    prev = F.coalesce(F.lag(f"{side}_qty").over(w), F.lit(0.0))
    df = df.withColumn(f"_prev_{side}", prev)
    df = df.withColumn(
        f"_closed_{side}", F.when(t == close_type, F.col(f"_prev_{side}") - F.col(f"{side}_qty")).otherwise(F.lit(0.0))
    )
    starts = F.when(is_open & (F.col(f"_prev_{side}") <= 0), 1).otherwise(0)
    df = df.withColumn(f"_seg_{side}", F.sum(starts).over(run))
    seg = Window.partitionBy("account", "sec_code", f"_seg_{side}").orderBy("fill_ts", "fill_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cost = F.sum(F.when(is_open, p * q)).over(seg) / F.sum(F.when(is_open, q)).over(seg)
    df = df.withColumn(f"_avg_at_{side}", F.when(is_open, cost))
    df = df.withColumn(f"avg_{side}", F.last(f"_avg_at_{side}", ignorenulls=True).over(run))
    return df


def positions(fills: DataFrame) -> DataFrame:
    """Running long and short quantity after each fill, average opening
    cost per side since it was last flat, and the long quantity available
    under T+1 (not opened on the same calendar day).

    Everything is a window over (account, security) in fill order, which
    Spark sorts and streams, so even an account holding most of the fills
    is processed without gathering its group in memory."""
    df = _side(fills, "long", "order_long", "order_close_long")
    df = _side(df, "short", "order_short", "order_close_short")
    w = Window.partitionBy("account", "sec_code").orderBy("fill_ts", "fill_id")
    day = Window.partitionBy("account", "sec_code", F.to_date("fill_ts")).orderBy("fill_ts", "fill_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    opened_today = F.sum(F.when(F.col("order_type") == "order_long", F.col("order_amount")).otherwise(0.0)).over(day)
    closed = F.when(F.col("order_type") == "order_close_long", F.col("_closed_long")).when(
        F.col("order_type") == "order_close_short", F.col("_closed_short")
    ).otherwise(F.lit(0.0))
    return df.select(
        "fill_id", "account", "sec_code", "fill_ts", "order_type", "order_price", "order_amount", "initial_cash",
        "long_qty", "short_qty", "avg_long", "avg_short",
        F.greatest(F.lit(0.0), F.col("long_qty") - opened_today).alias("available_long"),
        closed.alias("closed_qty"),
        F.lag("avg_short").over(w).alias("avg_short_before"),
    )


def _cash_flow(costs: float) -> Column:
    """What a fill adds to its account's cash."""
    q, p, t = F.col("order_amount"), F.col("order_price"), F.col("order_type")
    c = F.col("closed_qty")
    return (
        F.when(t.isin("order_long", "order_short"), -q * p * (1 + costs))
        .when(t == "order_close_long", c * p * (1 - costs))
        .when(t == "order_close_short", F.when(c > 0, 2 * c * F.col("avg_short_before") - c * p * (1 + costs)).otherwise(0.0))
        .otherwise(F.lit(0.0))
    )


def daily_cash(pos: DataFrame, costs: float = COSTS) -> DataFrame:
    """``account, day, initial_cash, before, cash``: an account's cash before and after each day with fills.

    Fills are summed by day first, so the running sum of an account takes one
    row a day, however many fills it has."""
    days = pos.groupBy("account", F.to_date("fill_ts").alias("day")).agg(F.sum(_cash_flow(costs)).alias("flow"), F.max("initial_cash").alias("initial_cash"))
    run = Window.partitionBy("account").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    after = F.col("initial_cash") + F.sum("flow").over(run)
    return days.select("account", "day", "initial_cash", (after - F.col("flow")).alias("before"), after.alias("cash"))


def cash(pos: DataFrame, costs: float = COSTS) -> DataFrame:
    """Account cash after each fill, starting from the account's initial
    cash: openings pay q*p*(1+costs); closing a long receives q*p*(1-costs);
    closing a short receives 2*q*avg - q*p*(1+costs), q being the quantity
    actually closed and avg the short cost before the fill. Each day of an
    account is summed apart, from its cash before that day."""
    fills = pos.select("fill_id", "account", "fill_ts", "initial_cash", F.to_date("fill_ts").alias("day"), _cash_flow(costs).alias("flow"))
    run = Window.partitionBy("account", "day").orderBy("fill_ts", "fill_id").rowsBetween(Window.unboundedPreceding, 0)
    return fills.join(daily_cash(pos, costs).select("account", "day", "before"), ["account", "day"]).select(
        "fill_id", "account", "fill_ts", "initial_cash", (F.col("before") + F.sum("flow").over(run)).alias("cash"))


def _grid(firsts: DataFrame, keys: list[str], cal: DataFrame) -> DataFrame:
    """Each key's trading days from its first fill to the calendar's end.
    ``cal`` has trade_date and day_no and is bounded by the calendar, so it
    is broadcast; the range join streams into a partial aggregate, so only
    one start row per key leaves each task."""
    last_no = cal.agg(F.max("day_no")).scalar()
    start = firsts.join(F.broadcast(cal), cal.trade_date >= F.col("first_day")).groupBy(*keys).agg(F.min("day_no").alias("a"))
    return start.select(*keys, F.explode(F.sequence("a", F.lit(last_no))).alias("day_no")).join(F.broadcast(cal), "day_no")


def latest_closes(closes: DataFrame, cal: DataFrame) -> DataFrame:
    """``sec_code, day_no, close``: the last close on or before each trading day, from a security's first bar on.

    Each close fills the days up to the next one, so any number of accounts can
    look it up by security and day."""
    numbered = closes.join(F.broadcast(cal), "trade_date").select("sec_code", "day_no", "close")
    upto = F.lead("day_no").over(Window.partitionBy("sec_code").orderBy("day_no")) - 1
    last_no = cal.agg(F.max("day_no")).scalar()
    return numbered.withColumn("upto", upto).select("sec_code", F.explode(F.sequence("day_no", F.coalesce("upto", last_no))).alias("day_no"), "close")


def daily_positions(pos: DataFrame, closes: DataFrame, cal: DataFrame) -> DataFrame:
    """End-of-day position and the last close on or before each trading day,
    per account and security, from its first fill on."""
    eod = pos.withColumn("day", F.to_date("fill_ts"))
    firsts = eod.groupBy("account", "sec_code").agg(F.min("day").alias("first_day"))
    grid = _grid(firsts, ["account", "sec_code"], cal)
    with_pos = asof_join(
        grid, eod, on=["account", "sec_code"], left_time="trade_date", right_time="day",
        payload=["long_qty", "short_qty", "avg_long", "avg_short"], name="p", right_order=["fill_ts", "fill_id"],
    )
    with_close = with_pos.join(latest_closes(closes, cal), ["sec_code", "day_no"], "left")
    return with_close.select(
        "account", "sec_code", "trade_date",
        F.col("p.long_qty").alias("long_qty"), F.col("p.short_qty").alias("short_qty"),
        F.col("p.avg_long").alias("avg_long"), F.col("p.avg_short").alias("avg_short"),
        "close",
    )


def equity(daily: DataFrame, cash_days: DataFrame, cal: DataFrame) -> DataFrame:
    """Daily cash, position value, equity and profit rate per account, from ``daily_positions`` and ``daily_cash``.
    Long value is q*C; short value q*(2*avg - C)."""
    value = F.coalesce(F.col("long_qty") * F.col("close"), F.lit(0.0)) + F.when(
        F.col("short_qty") > 0, F.col("short_qty") * (2 * F.col("avg_short") - F.col("close"))
    ).otherwise(F.lit(0.0))
    values = daily.groupBy("account", "trade_date").agg(F.sum(value).alias("value"))
    firsts = cash_days.groupBy("account").agg(F.min("day").alias("first_day"), F.max("initial_cash").alias("initial_cash"))
    grid = _grid(firsts.select("account", "first_day"), ["account"], cal)
    with_cash = asof_join(
        grid, cash_days, on=["account"], left_time="trade_date", right_time="day",
        payload=["cash"], name="k",
    )
    df = with_cash.join(values, ["account", "trade_date"], "left").join(firsts.select("account", "initial_cash"), "account")
    eq = F.col("k.cash") + F.coalesce("value", F.lit(0.0))
    return df.select(
        "account", "trade_date", F.col("k.cash").alias("cash"), F.coalesce("value", F.lit(0.0)).alias("value"),
        eq.alias("equity"), (eq / F.col("initial_cash") - 1).alias("profit_rate"),
    )


def breaches(daily: DataFrame, take_profit: float = 0.2, stop_loss: float = -0.1) -> DataFrame:
    """Long position-days at or past take-profit or stop-loss."""
    pnl = F.col("close") / F.col("avg_long") - 1
    kind = F.when(pnl >= take_profit, F.lit("take_profit")).when(pnl <= stop_loss, F.lit("stop_loss"))
    return daily.where(F.col("long_qty") > 0).select("account", "sec_code", "trade_date", pnl.alias("pnl"), kind.alias("kind")).where(
        F.col("kind").isNotNull()
    )
