"""Strategies tried on past bars."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators import backtest as bt
from panelspark.operators.recurrences import macd
from panelspark.plans.inputs import adjusted_bars, calendar
from panelspark.session import work_dir


def backtest(spark: SparkSession, data_dir: str, year: int = 2025, cash: float = 1_000_000.0) -> DataFrame:
    """Daily equity of one account that trades turns of the MACD state for a year.

    Filled orders and each day's positions are written beside the result."""
    bars = adjusted_bars(spark, data_dir).select("sec_code", "trade_date", "close")
    signals = bt.turns(macd(bars)).join(bars, ["sec_code", "trade_date"]).select("sec_code", "trade_date", "close", "buy", "sell")
    root = work_dir(spark, "backtest")
    bt.run_account(signals, calendar(spark, data_dir).where(F.year("trade_date") == year), cash).write.parquet(os.path.join(root, "days"))
    days = spark.read.parquet(os.path.join(root, "days"))
    for name in ("orders", "positions"):
        days.select("trade_date", F.inline(name)).write.parquet(os.path.join(root, name))
    equity = F.col("cash") + F.col("value")
    return days.select("trade_date", "cash", "value", equity.alias("equity"), F.size("positions").cast("long").alias("positions"),
                       F.size("orders").cast("long").alias("orders"), (equity / cash - 1).alias("profit_rate"))
