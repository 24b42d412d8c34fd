"""Fund holdings as of a date, fund-held value and portfolio valuation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.dates import quarter_end_before


def holdings_asof(holdings: DataFrame, as_of: Column) -> DataFrame:
    """Latest published holdings per fund as of a date.

    A fund's latest report published by ``as_of`` is used; if it is a
    top-ten-only quarter (03-31 or 09-30), the latest earlier full report
    (06-30 or 12-31) is added and, per security, the newest report wins.
    Fund-level bounds are small aggregates joined back on the fund.
    """
    pub = holdings.where(F.col("pub_date").isNotNull() & (F.col("pub_date") <= as_of))
    full = F.month("report_date").isin(6, 12)
    last = pub.groupBy("fund_code").agg(F.max("report_date").alias("last_report"))
    df = pub.join(last, "fund_code")
    prior_full = (
        df.where(full & (F.col("report_date") < F.col("last_report")))
        .groupBy("fund_code").agg(F.max("report_date").alias("base_report"))
    )
    df = df.join(prior_full, "fund_code", "left")
    partial_last = ~F.month("last_report").isin(6, 12)
    used = (F.col("report_date") == F.col("last_report")) | (
        partial_last & (F.col("report_date") == F.col("base_report"))
    )
    chosen = df.where(used)
    w = F.max(F.struct("report_date", "shares", "proportion", "market_cap")).alias("w")
    return chosen.groupBy("fund_code", "sec_code").agg(w).select(
        "fund_code", "sec_code", "w.report_date", "w.shares", "w.proportion", "w.market_cap"
    )


def top_fund_holdings(holdings: DataFrame, top: int = 50) -> DataFrame:
    """Securities ranked by fund-held market value in the reports published
    by the latest publication day, from the second-last quarter end before
    it on; ties by code."""
    pub = holdings.where(F.col("pub_date").isNotNull())
    as_of = pub.agg(F.max("pub_date")).scalar()
    cut = quarter_end_before(as_of, 1)
    rows = pub.where((F.col("report_date") >= cut) & (F.col("pub_date") <= as_of))
    agg = rows.groupBy("sec_code").agg(
        F.sum("market_cap").alias("held_value"), F.count_distinct("fund_code").alias("funds")
    )
    # An ordered limit: a top-k per partition, then a merge of ``top`` rows;
    # only those are numbered.
    order = [F.desc_nulls_last("held_value"), F.col("sec_code")]
    picked = agg.orderBy(*order).limit(top)
    return picked.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def portfolio_valuation(holdings: DataFrame, valuation: DataFrame, ratios=("pe_ttm", "pb")) -> DataFrame:
    """Per fund and ratio x: equal-weight sum|x|/sum sign(x) and weighted
    sum w*x / sum w*sign(x), w = holding value over the fund's total. A
    ratio is null unless the weight of members with x is in (0.8, 1.2) and
    under 20% of members lack x, or when its divisor is 0."""
    per_fund = Window.partitionBy("fund_code")
    mc = F.coalesce(F.col("market_cap"), F.lit(0.0))
    df = holdings.join(valuation, "sec_code", "left").withColumn(
        "w", F.when(F.sum(mc).over(per_fund) != 0, mc / F.sum(mc).over(per_fund))
    )
    aggs = [F.count(F.lit(1)).alias("members")]
    for x in ratios:
        has = F.col(x).isNotNull()
        aggs += [
            F.sum(F.abs(x)).alias(f"{x}_abs"),
            F.sum(F.signum(x)).alias(f"{x}_sign"),
            F.sum(F.col("w") * F.col(x)).alias(f"{x}_wx"),
            F.sum(F.col("w") * F.signum(x)).alias(f"{x}_wsign"),
            F.sum(F.when(has, F.col("w"))).alias(f"{x}_wtot"),
            F.count_if(~has).alias(f"{x}_missing"),
        ]
    agg = df.groupBy("fund_code").agg(*aggs)
    out = [F.col("fund_code")]
    names = {"pe_ttm": "pe", "pb": "pb"}
    for x in ratios:
        ok = (
            (F.col(f"{x}_wtot") > 0.8) & (F.col(f"{x}_wtot") < 1.2)
            & (F.col(f"{x}_missing") < 0.2 * F.col("members"))
        )
        eq = F.when(ok & (F.col(f"{x}_sign") != 0), F.col(f"{x}_abs") / F.col(f"{x}_sign"))
        wt = F.when(ok & (F.col(f"{x}_wsign") != 0), F.col(f"{x}_wx") / F.col(f"{x}_wsign"))
        out += [eq.alias(f"{names.get(x, x)}_eq"), wt.alias(f"{names.get(x, x)}_weighted")]
    return agg.select(*out)
