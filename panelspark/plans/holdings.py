"""Fund holdings jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators import holdings as ho
from panelspark.plans.fundamentals import _valuation
from panelspark.plans.inputs import clean_bars, raw
from panelspark.sources import ingest


def _holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.holdings_table(raw(spark, data_dir, "fund_holdings"))


def holdings_asof(spark: SparkSession, data_dir: str, as_of: str = "2025-06-30") -> DataFrame:
    """Latest published holdings per fund as of a date."""
    df = ho.holdings_asof(_holdings(spark, data_dir), F.lit(as_of).cast("date"))
    return df.select("fund_code", "sec_code", "report_date", "shares", "proportion")


def top_fund_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 50 securities by fund-held value in recent reports."""
    return ho.top_fund_holdings(_holdings(spark, data_dir)).select("sec_code", "held_value", "funds", "rank")


def portfolio_valuation(spark: SparkSession, data_dir: str, as_of: str = "2025-06-30") -> DataFrame:
    """Fund-level equal-weight and weighted PE and PB."""
    d = F.lit(as_of).cast("date")
    held = ho.holdings_asof(_holdings(spark, data_dir), d)
    day = clean_bars(spark, data_dir).where(F.col("trade_date") <= d).agg(F.max("trade_date")).scalar()
    val = _valuation(spark, data_dir).where(F.col("trade_date") == day).select("sec_code", "pe_ttm", "pb")
    return ho.portfolio_valuation(held, val)
