"""Broker-seat disclosures: event returns, success rates and rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.columns import safe_div, series_window
from panelspark.operators.asof import asof_forward


def event_returns(events: DataFrame, bars: DataFrame, horizons: Sequence[int] = (3, 5, 10)) -> DataFrame:
    """Return over the next h bars from the first bar on or after each
    event day: close h bars later over that bar's close, minus 1; null when
    the history is too short (only that event is affected)."""
    w = series_window()
    ahead = bars.select(
        "sec_code", "trade_date", "close", *[F.lead("close", h).over(w).alias(f"c{h}") for h in horizons]
    )
    joined = asof_forward(
        events, ahead, on=["sec_code"], left_time="trade_date", right_time="trade_date",
        payload=["close", *[f"c{h}" for h in horizons]], name="b",
    )
    return joined.select(
        *events.columns, *[(F.col(f"b.c{h}") / F.col("b.close") - 1).alias(f"ret{h}") for h in horizons]
    )


def seat_success(returns: DataFrame, horizons: Sequence[int] = (3, 5, 10)) -> DataFrame:
    """Per seat: events, share of positive returns per horizon (null if none), and good =
    rate3 > 0.4 and rate5 > 0.3 and rate10 > 0.3 (null rates fail)."""
    aggs = [F.count(F.lit(1)).alias("events")]
    for h in horizons:
        r = F.col(f"ret{h}")
        aggs.append(safe_div(F.count_if(r > 0), F.count(r)).alias(f"rate{h}"))
    df = returns.groupBy("seat").agg(*aggs)
    good = (F.col("rate3") > 0.4) & (F.col("rate5") > 0.3) & (F.col("rate10") > 0.3)
    return df.withColumn("good", F.coalesce(good, F.lit(False)))


def top_seats(buys: DataFrame, ranks: Sequence[int] = (1, 2, 3), top: int = 10) -> DataFrame:
    """Most frequent seats per rank (ties by seat), unioned with the best
    rank where each seat appears and its count there."""
    counts = buys.where(F.col("seat_rank").isin(*ranks)).groupBy("seat_rank", "seat").agg(F.count(F.lit(1)).alias("times"))
    r = F.row_number().over(Window.partitionBy("seat_rank").orderBy(F.desc("times"), "seat"))
    best = counts.withColumn("r", r).where(F.col("r") <= top)
    pick = best.groupBy("seat").agg(F.min(F.struct("seat_rank", "times")).alias("b"))
    return pick.select("seat", F.col("b.seat_rank").cast("int").alias("seat_rank"), F.col("b.times").alias("times"))


def reason_counts(disclosures: DataFrame, top: int = 20) -> DataFrame:
    """Disclosure reasons split on '+', counted once per disclosure; the
    most frequent, ties by reason."""
    parts = F.array_distinct(F.filter(F.transform(F.split("reason", r"\+"), lambda x: F.trim(x)), lambda x: x != ""))
    exploded = disclosures.select(F.explode(parts).alias("reason"))
    counted = exploded.groupBy("reason").agg(F.count(F.lit(1)).alias("times"))
    return counted.orderBy(F.desc("times"), "reason").limit(top)
