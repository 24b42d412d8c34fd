"""Expected bar times from a trading calendar and session hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.dates import week_friday

#: Mainland continuous-trading sessions, local time (start, end).
MAINLAND_SESSIONS = [("09:30", "11:30"), ("13:00", "15:00")]

#: Intraday bar levels and their length in minutes.
LEVEL_MINUTES = {"1m": 1, "5m": 5, "15m": 15, "30m": 30, "1h": 60}


def _minutes(hhmm: str) -> int:
    h, m = hhmm.split(":")
    return int(h) * 60 + int(m)


def session_grid(days: DataFrame, level: str, sessions=MAINLAND_SESSIONS) -> DataFrame:
    """Expected bar times for trading days (column ``trade_date``).

    Intraday levels step through each session with both ends included;
    '1d' gives each day at midnight; '1wk' the Friday of each week that has
    a trading day."""
    if level == "1d":
        return days.select(F.to_timestamp_ntz(F.date_format("trade_date", "yyyy-MM-dd")).alias("bar_time"))
    if level == "1wk":
        fri = days.select(week_friday("trade_date").alias("d")).distinct()
        return fri.select(F.to_timestamp_ntz(F.date_format("d", "yyyy-MM-dd")).alias("bar_time"))
    step = LEVEL_MINUTES[level]
    spans = F.array(*[F.struct(F.lit(_minutes(a)).alias("a"), F.lit(_minutes(b)).alias("b")) for a, b in sessions])
    per_session = days.select("trade_date", F.explode(spans).alias("s"))
    minutes = per_session.select(
        "trade_date", F.explode(F.sequence(F.col("s.a"), F.col("s.b"), F.lit(step))).alias("m")
    )
    midnight = F.to_timestamp_ntz(F.date_format("trade_date", "yyyy-MM-dd"))
    return minutes.select(F.timestamp_add("MINUTE", F.col("m"), midnight).alias("bar_time"))


def period_table(spark: SparkSession, start: str, end: str, kind: str = "month") -> DataFrame:
    """One row per calendar month or quarter touching [start, end], with
    its first and last day (clipped to the range)."""
    step = {"month": 1, "quarter": 3}[kind]
    unit = "month" if kind == "month" else "quarter"
    s, e = F.lit(start).cast("date"), F.lit(end).cast("date")
    first = F.trunc(s, unit)
    df = spark.range(1).select(F.explode(F.sequence(first, e, F.expr(f"INTERVAL {step} MONTH"))).alias("p"))
    last = F.date_sub(F.add_months("p", step), 1)
    return df.select(
        F.greatest("p", s).alias("period_start"), F.least(last, e).alias("period_end"),
        F.year("p").alias("year"), (F.month("p") if kind == "month" else F.quarter("p")).alias(kind),
    )

