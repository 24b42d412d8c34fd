"""Trade-ledger jobs over the fill table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelspark.operators import ledger as lg
from panelspark.operators import trips
from panelspark.plans.inputs import clean_bars, raw
from panelspark.plans.market import _numbered_calendar
from panelspark.sources import ingest


def _positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return lg.positions(ingest.fill_table(raw(spark, data_dir, "order_fills")))


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = clean_bars(spark, data_dir)
    cal = _numbered_calendar(bars.select("trade_date").distinct())
    return lg.daily_positions(_positions(spark, data_dir), bars.select("sec_code", "trade_date", "close"), cal)


def ledger_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running long and short position per fill with average costs."""
    return _positions(spark, data_dir).select(
        "fill_id", "account", "sec_code", "fill_ts", "long_qty", "short_qty", "avg_long", "avg_short", "available_long"
    )


def ledger_cash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account cash after each fill, costs included."""
    return lg.cash(_positions(spark, data_dir)).select("fill_id", "account", "cash")


def ledger_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily account cash, position value, equity and profit rate."""
    bars = clean_bars(spark, data_dir)
    cal = _numbered_calendar(bars.select("trade_date").distinct())
    pos = _positions(spark, data_dir)
    daily = lg.daily_positions(pos, bars.select("sec_code", "trade_date", "close"), cal)
    return lg.equity(daily, lg.daily_cash(pos), cal)


def ledger_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long position-days at or past take-profit (+20%) or stop-loss (-10%)."""
    return lg.breaches(_daily(spark, data_dir))


def round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's trades from opening to closing, with their return and best and worst point."""
    return trips.round_trips(_positions(spark, data_dir), clean_bars(spark, data_dir))
