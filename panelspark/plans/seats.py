"""Seat disclosure jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators import seats as se
from panelspark.plans.inputs import adjusted_bars, clean_bars, raw
from panelspark.plans.market import top_monthly_frame
from panelspark.plans.ingest import SEAT_ROWS_SQL
from panelspark.plans.inputs import ADJUSTED_BARS_CTE, with_ctes
from panelspark.sources import ingest


def _buys(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.seat_rows(raw(spark, data_dir, "seat_disclosures")).where(F.col("side") == "buy")


def _event_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    events = _buys(spark, data_dir).where(F.col("rate") >= 5).select("seat", "sec_code", "trade_date").distinct()
    return se.event_returns(events, adjusted_bars(spark, data_dir))


def seat_event_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """3-, 5- and 10-bar returns after each heavy seat buy."""
    return _event_returns(spark, data_dir)


def seat_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seat, the share of buy events followed by a gain."""
    return se.seat_success(_event_returns(spark, data_dir))


def top_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent buying seats on rising disclosure days, by rank."""
    return se.top_seats(_buys(spark, data_dir).where(F.col("change_pct") > 0))


def winner_seats(spark: SparkSession, data_dir: str, top: int = 30) -> DataFrame:
    """Seats that bought each month's top movers from day 16 of the month
    through the last bar date."""
    last = clean_bars(spark, data_dir).agg(F.max("trade_date")).scalar()
    winners = top_monthly_frame(spark, data_dir).where(F.col("rank") <= top).select("month", "sec_code")
    buys = _buys(spark, data_dir).select("sec_code", "trade_date", "seat")
    hits = winners.join(buys, "sec_code").where(
        (F.col("trade_date") >= F.date_add("month", 15)) & (F.col("trade_date") <= last)
    )
    return hits.groupBy("month", "seat").agg(F.count(F.lit(1)).alias("buys"))


def hot_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent disclosure reasons."""
    return se.reason_counts(raw(spark, data_dir, "seat_disclosures").distinct())


# ------------------------------------------------------------------ oracles

_SEATS_CTE = ",\nseat_rows AS (" + SEAT_ROWS_SQL + "\n)"

SEAT_EVENT_RETURNS_SQL = with_ctes(
    ADJUSTED_BARS_CTE + _SEATS_CTE + """,
ev AS (SELECT DISTINCT seat, sec_code, trade_date FROM seat_rows WHERE side = 'buy' AND rate >= 5),
ahead AS (
  SELECT sec_code, trade_date, close, lead(close, 3) OVER w AS c3, lead(close, 5) OVER w AS c5, lead(close, 10) OVER w AS c10
  FROM adjusted_bars WINDOW w AS (PARTITION BY sec_code ORDER BY trade_date)
)""",
    """SELECT e.seat, e.sec_code, e.trade_date, a.c3 / a.close - 1 AS ret3, a.c5 / a.close - 1 AS ret5, a.c10 / a.close - 1 AS ret10
       FROM ev e ASOF LEFT JOIN ahead a ON e.sec_code = a.sec_code AND e.trade_date <= a.trade_date""",
)

HOT_REASONS_SQL = """
SELECT reason, count(*) AS times FROM (
  SELECT DISTINCT d.rid, trim(r.part) AS reason
  FROM (SELECT row_number() OVER () AS rid, reason FROM (SELECT DISTINCT * FROM seat_disclosures)) d,
       unnest(string_split(d.reason, '+')) AS r(part)
) WHERE reason <> '' GROUP BY 1 ORDER BY times DESC, reason LIMIT 20"""

TOP_SEATS_SQL = with_ctes(
    _SEATS_CTE,
    """SELECT seat, arg_min(seat_rank, seat_rank)::INT AS seat_rank, arg_min(times, seat_rank) AS times FROM (
         SELECT seat_rank, seat, times, row_number() OVER (PARTITION BY seat_rank ORDER BY times DESC, seat) AS r FROM (
           SELECT seat_rank, seat, count(*) AS times FROM seat_rows
           WHERE side = 'buy' AND change_pct > 0 AND seat_rank IN (1, 2, 3) GROUP BY 1, 2))
       WHERE r <= 10 GROUP BY 1""",
)
