"""Statements, trailing measures, valuations and dividends.

Every lookup of a report is point-in-time: a value is visible from its
publication day, never from its period end, so no figure appears before it
was published.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.columns import round_half_even, safe_div
from panelspark.functions.dates import day_number, month_index
from panelspark.operators.asof import asof_join, asof_join_many

TTM_MEASURES = {"oper_rev": "rev_ttm", "net_profit_parent": "profit_ttm", "net_op_cash_flows": "ocf_ttm"}


def latest_versions(reports: DataFrame) -> DataFrame:
    """Per (security, period) the row with the latest publication day."""
    cols = [c for c in reports.columns if c not in ("sec_code", "report_date", "pub_date")]
    w = F.max(F.struct("pub_date", *cols)).alias("w")
    return reports.groupBy("sec_code", "report_date").agg(w).select(
        "sec_code", "report_date", F.col("w.pub_date").alias("pub_date"), *[F.col(f"w.{c}").alias(c) for c in cols]
    )


def _same_month_back(c: str, months: int | Column, w) -> Column:
    return F.max(c).over(w.rangeBetween(-months, -months))


def ttm(latest: DataFrame, measures: dict[str, str] = TTM_MEASURES) -> DataFrame:
    """Trailing twelve months per report: the annual value at year end, else
    YTD + last annual - last year's same period (null if either is missing).

    Earlier periods are found with range frames on a month index, which is
    exact when quarters are missing and needs one window per security
    instead of two self-joins."""
    df = latest.withColumn("_mi", month_index("report_date")).withColumn("_m", F.month("report_date"))
    w = Window.partitionBy("sec_code").orderBy("_mi")
    cols = []
    for src, dst in measures.items():
        prev_same = _same_month_back(src, 12, w)
        prev_annual = (
            F.when(F.col("_m") == 3, _same_month_back(src, 3, w))
            .when(F.col("_m") == 6, _same_month_back(src, 6, w))
            .when(F.col("_m") == 9, _same_month_back(src, 9, w))
        )
        value = F.when(F.col("_m") == 12, F.col(src)).otherwise(F.col(src) + prev_annual - prev_same)
        cols.append(value.alias(dst))
    return df.select("sec_code", "report_date", "pub_date", *cols)


def asof_reports(bars: DataFrame, reports: DataFrame, payload: Sequence[str]) -> DataFrame:
    """Each bar with the latest report row published on or before its day;
    on equal publication days the later period wins."""
    return asof_join(
        bars, reports, on=["sec_code"], left_time="trade_date", right_time="pub_date",
        payload=["report_date", "pub_date", *payload], name="r", right_order=["report_date"],
    )


def daily_valuation(bars: DataFrame, reports: DataFrame, ttm_rows: DataFrame) -> DataFrame:
    """Market cap (close x as-of share capital) and PE, PE TTM, PB, PS, PCF,
    each rounded to 2 dp; days without share capital are dropped.

    Three point-in-time lookups (latest report, latest year-end report,
    latest trailing measures) share one sort per security."""
    year_end = F.when(F.month("report_date") == 12, F.struct("net_profit_parent"))
    joined = asof_join_many(
        bars.select("sec_code", "trade_date", "close"), ["sec_code"], "trade_date",
        [
            ("r", reports, "pub_date", {"r": F.struct("cap_stk", "equity"), "y": year_end}, ["report_date"]),
            ("t", ttm_rows, "pub_date", ["profit_ttm", "rev_ttm", "ocf_ttm"], ["report_date"]),
        ],
    )
    shares = F.col("r.cap_stk")
    cap = F.col("close") * shares

    def ratio(divisor: Column) -> Column:
        return round_half_even(safe_div(cap, divisor), 2)

    return joined.where(shares.isNotNull()).select(
        "sec_code", "trade_date",
        cap.alias("market_cap"),
        ratio(F.col("y.net_profit_parent")).alias("pe"),
        ratio(F.col("t.profit_ttm")).alias("pe_ttm"),
        ratio(F.col("r.equity")).alias("pb"),
        ratio(F.col("t.rev_ttm")).alias("ps"),
        ratio(F.col("t.ocf_ttm")).alias("pcf"),
        shares.alias("shares"),
        "close",
    )


def float_cap(bars: DataFrame, versions: DataFrame) -> DataFrame:
    """Float cap and turnover ratio from the float shares of the latest
    master version updated by the end of each day (else the earliest)."""
    day_end = F.to_timestamp_ntz(F.date_format(F.date_add("trade_date", 1), "yyyy-MM-dd"))
    v = versions.withColumn("_len", F.length("sec_name"))
    joined = asof_join(
        bars.select("sec_code", "trade_date", "close", "volume"), v, on=["sec_code"],
        left_time=day_end, right_time="updated_at", payload=["float_shares"], name="v",
        right_order=["_len", "sec_name"], strict=True, forward_fallback=True,
    )
    fs = F.col("v.float_shares")
    return joined.select(
        "sec_code", "trade_date",
        F.when(fs != 0, F.col("close") * fs).alias("float_cap"),
        safe_div(F.col("volume"), fs).alias("turnover_ratio"),
    )


def dividend_yield(bars: DataFrame, dividends: DataFrame, days: int = 365) -> DataFrame:
    """Cash per share with ex-date in (t - days, t], over the close.
    Securities without any dividend row get null; others 0 when nothing
    falls in the window. Bars and dividend events share one range frame."""
    b = bars.select("sec_code", "trade_date", "close", F.lit(0.0).alias("cash"), F.lit(False).alias("is_div"))
    d = dividends.select(
        "sec_code", F.col("ex_date").alias("trade_date"), F.lit(None).cast("double").alias("close"),
        F.col("cash_per_share").alias("cash"), F.lit(True).alias("is_div"),
    )
    u = b.unionByName(d).withColumn("_d", day_number("trade_date"))
    per_sec = Window.partitionBy("sec_code")
    window_sum = F.sum("cash").over(per_sec.orderBy("_d").rangeBetween(-(days - 1), 0))
    has_div = F.max(F.col("is_div").cast("int")).over(per_sec) == 1
    cash = F.when(has_div, window_sum)
    return u.select("sec_code", "trade_date", "close", "is_div", cash.alias("cash_12m")).where(~F.col("is_div")).select(
        "sec_code", "trade_date", "cash_12m", safe_div(F.col("cash_12m"), F.col("close")).alias("dividend_yield")
    )


def passing_reports(latest: DataFrame) -> DataFrame:
    """Reports that pass the quality test: ROE per elapsed quarter >= 2%,
    revenue and profit growth >= 5% on the same period a year earlier,
    operating cash / revenue >= 0.1, sales cash / revenue >= 0.3 and debt
    ratio <= 0.6. Null inputs fail."""
    df = latest.withColumn("_mi", month_index("report_date"))
    w = Window.partitionBy("sec_code").orderBy("_mi").rangeBetween(-12, -12)
    prev_rev = F.max("oper_rev").over(w)
    prev_profit = F.max("net_profit_parent").over(w)
    quarters = F.month("report_date") / 3
    roe = safe_div(F.col("net_profit_parent"), F.col("equity"))
    rev_growth = safe_div(F.col("oper_rev") - prev_rev, prev_rev)
    profit_growth = safe_div(F.col("net_profit_parent") - prev_profit, prev_profit)
    ok = (
        (roe >= 0.02 * quarters)
        & (rev_growth >= 0.05)
        & (profit_growth >= 0.05)
        & (safe_div(F.col("net_op_cash_flows"), F.col("oper_rev")) >= 0.1)
        & (safe_div(F.col("cash_from_sales"), F.col("oper_rev")) >= 0.3)
        & (safe_div(F.col("tot_liab"), F.col("tot_assets")) <= 0.6)
    )
    return df.withColumn("_ok", F.coalesce(ok, F.lit(False))).where("_ok").select("sec_code", "report_date", "pub_date")


def fill_publication_time(reports: DataFrame, sibling: DataFrame, keys=("sec_code", "report_date")) -> DataFrame:
    """Where a report's publication day is missing or only repeats its
    period end, take the sibling table's publication day for the same
    security and period."""
    sib = sibling.groupBy(*keys).agg(F.max("pub_date").alias("_sib_pub"))
    pub = F.col("pub_date")
    needs = pub.isNull() | (pub == F.col("report_date"))
    return reports.join(sib, list(keys), "left").withColumn(
        "pub_date", F.when(needs & F.col("_sib_pub").isNotNull(), F.col("_sib_pub")).otherwise(pub)
    ).drop("_sib_pub")


def fill_yearly_totals(yearly: DataFrame, details: DataFrame, measure: str, entity: str = "sec_code",
                       year: str = "year") -> DataFrame:
    """Fill a null yearly total with the sum of that year's detail rows."""
    sums = details.groupBy(entity, year).agg(F.sum(measure).alias("_detail"))
    return yearly.join(sums, [entity, year], "left").withColumn(measure, F.coalesce(F.col(measure), F.col("_detail"))).drop("_detail")

