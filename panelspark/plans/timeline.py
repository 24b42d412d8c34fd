"""Everything known about chosen securities, by date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.symbols import normalize_code
from panelspark.operators.stats import limit_flags
from panelspark.plans.inputs import raw
from panelspark.sources import ingest

TIMELINE = "sec_code string, event_date date, kind string, item string, value double"


def security_timeline(spark: SparkSession, data_dir: str, codes: Sequence[str] = ("600000", " 600001.sh ", "000001"), start: str = "2019-01-01", end: str = "2025-12-31") -> DataFrame:
    """Dividends, reports, limit days, disclosed seats and news of the securities ``codes`` from ``start`` to ``end``.

    Codes may be written in any form that the tables use. They are compared in
    every scan, before anything is cleaned or shuffled. Limit days follow from
    the whole history, so ``start`` does not change them.
    """
    if not codes:
        return spark.createDataFrame([], TIMELINE)
    wanted = [r[0] for r in spark.createDataFrame([(c,) for c in codes], "code string").select(normalize_code("code")).distinct().collect() if r[0]]
    landed = lambda name, code="sec_code": raw(spark, data_dir, name).where(normalize_code(code).isin(wanted))
    event = lambda day, kind, item, value: ["sec_code", F.col(day).cast("date").alias("event_date"), kind.alias("kind"), item.alias("item"), value.cast("double").alias("value")]
    none = F.lit("")

    dividends = ingest.dividend_table(landed("dividends")).select(*event("ex_date", F.lit("dividend"), F.col("row_id"), F.col("cash_per_share")))
    filed, _ = ingest.report_table({name: landed(name, "MARKET_CODE") for name in ("balance_sheets", "income_statements", "cash_flows")})
    reports = filed.select(*event("pub_date", F.lit("report"), F.date_format("report_date", "yyyy-MM-dd"), F.col("net_profit_parent")))
    flags = limit_flags(ingest.bars(landed("daily_bars"))).where("is_limit_up or is_limit_down")
    limits = flags.select(*event("trade_date", F.when(F.col("is_limit_up"), "limit_up").otherwise("limit_down"), none, F.col("change")))
    seats = ingest.seat_rows(landed("seat_disclosures")).select(*event("trade_date", F.lit("seat"), F.concat("side", F.col("seat_rank").cast("string")), F.col("net")))
    articles = landed("news").groupBy(normalize_code("sec_code").alias("sec_code"), "news_id").agg(F.min("published_at").alias("at"))
    news = articles.select(*event("at", F.lit("news"), F.col("news_id").cast("string"), F.lit(None)))
    events = dividends.unionByName(reports).unionByName(limits).unionByName(seats).unionByName(news)
    return events.where(F.col("event_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
