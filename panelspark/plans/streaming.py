"""Live-feed jobs: each runs Structured Streaming queries over the landed
quote feed until the source is drained (``availableNow``) and returns the
committed result tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.plans.inputs import clean_bars, raw
from panelspark.session import work_dir
from panelspark.streaming import quotes as qs


def _ingest(spark: SparkSession, data_dir: str) -> str:
    root = work_dir(spark, "quotes")
    feed = f"{data_dir}/quote_feed.parque[t]"  # as a pattern, the stream reads one file as well as a folder of part files
    qs.run_quote_ingest(spark, feed, root, os.path.join(root, "_checkpoints", "ingest"))
    return root


def quotes_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed, routed and de-duplicated quotes; bad messages quarantined."""
    root = _ingest(spark, data_dir)
    return qs.read_quote_table(spark, root, "stock").unionByName(qs.read_quote_table(spark, root, "index"))


def stream_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute bars of stock quotes, revised as more quotes of a minute arrive."""
    root = _ingest(spark, data_dir)
    return qs.run_minute_bars(spark, root, os.path.join(root, "minutes"), os.path.join(root, "_checkpoints", "minutes"))


def stream_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stocks that moved 3% or more within a five-minute window."""
    root = _ingest(spark, data_dir)
    return qs.surges(qs.run_window_moves(spark, root, os.path.join(root, "moves"), os.path.join(root, "_checkpoints", "moves")))


def previous_closes(bars: DataFrame, days: DataFrame) -> DataFrame:
    """Per quote day, each security's clean close on the previous trading
    day of the bar calendar. Days are few, the calendar bounded."""
    cal = bars.select(F.col("trade_date").alias("prev_day")).distinct()
    prev = days.join(F.broadcast(cal), F.col("prev_day") < F.col("trade_date")).groupBy("trade_date").agg(F.max("prev_day").alias("prev_day"))
    known = prev.collect()  # as values, they let the scan skip all other days before any bar is cleaned
    closes = bars.where(F.col("trade_date").isin([r["prev_day"] for r in known])).select(
        F.col("trade_date").alias("prev_day"), "sec_code", F.col("close").alias("prev_close")
    )
    prev = bars.sparkSession.createDataFrame(known, "trade_date date, prev_day date")
    return closes.join(F.broadcast(prev), "prev_day").select("sec_code", "trade_date", "prev_close")


def stream_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, securities among the five best or worst at any minute."""
    root, bars = _ingest(spark, data_dir), clean_bars(spark, data_dir)
    return qs.run_movers(spark, root, os.path.join(root, "movers"), os.path.join(root, "_checkpoints", "movers"), lambda days: previous_closes(bars, days))


def volume_vs_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trading day and minute of the quote feed, the market's volume so
    far against the same point of the previous trading day (the feed
    carries cumulative volume, not money turnover)."""
    feed = raw(spark, data_dir, "quote_feed")
    return qs.volume_vs_prior(qs.minute_bars(qs.valid_quotes(feed)))

