"""Point-in-time fundamentals: reports on bars, trailing measures,
valuations, dividends and the quality screen."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.columns import safe_div
from panelspark.functions.dates import quarter_end_before
from panelspark.operators import fundamentals as fu
from panelspark.plans.inputs import (
    CLEAN_BARS_CTE,
    _int_date_sql,
    _norm_code_sql,
    _num_sql,
    clean_bars,
    master,
    raw,
    reports,
    with_ctes,
)
from panelspark.sources import ingest


def asof_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bar with the latest statement figures published by its day."""
    bars = clean_bars(spark, data_dir).select("sec_code", "trade_date")
    df = fu.asof_reports(bars, reports(spark, data_dir), ["oper_rev", "net_profit_parent", "equity"])
    return df.select(
        "sec_code", "trade_date",
        *[F.col(f"r.{c}").alias(c) for c in ("report_date", "pub_date", "oper_rev", "net_profit_parent", "equity")],
    )


def _ttm_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = fu.latest_versions(reports(spark, data_dir, ("income_statements", "cash_flows")))
    return fu.ttm(latest)


def ttm_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing-twelve-month revenue, profit and operating cash flow."""
    return _ttm_rows(spark, data_dir)


def _valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    return fu.daily_valuation(clean_bars(spark, data_dir), reports(spark, data_dir), _ttm_rows(spark, data_dir))


def daily_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily market cap and PE, PE TTM, PB, PS, PCF."""
    return _valuation(spark, data_dir).select("sec_code", "trade_date", "market_cap", "pe", "pe_ttm", "pb", "ps", "pcf")


def float_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily float cap and turnover ratio from as-of float shares."""
    versions = ingest.security_versions(raw(spark, data_dir, "securities"))
    return fu.float_cap(clean_bars(spark, data_dir), versions)


def _dividends(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.dividend_table(raw(spark, data_dir, "dividends"))


def dividend_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing one-year cash dividend yield per security and day."""
    return fu.dividend_yield(clean_bars(spark, data_dir), _dividends(spark, data_dir))


def dividend_screen(spark: SparkSession, data_dir: str, floor: float = 0.03) -> DataFrame:
    """Non-ST securities whose yield on the last day exceeds ``floor``,
    with the payout ratio against trailing profit."""
    bars = clean_bars(spark, data_dir)
    last = bars.agg(F.max("trade_date")).scalar()
    today = bars.where(F.col("trade_date") == last)
    y = fu.dividend_yield(today, _dividends(spark, data_dir)).where(F.col("dividend_yield") > floor)
    v = _valuation(spark, data_dir).where(F.col("trade_date") == last)
    non_st = master(spark, data_dir).where(~F.col("is_st")).select("sec_code")
    df = y.join(v, ["sec_code", "trade_date"]).join(non_st, "sec_code", "left_semi")
    profit = safe_div(F.col("market_cap"), F.col("pe_ttm"))
    payout = F.when(profit > 0, F.col("cash_12m") * F.col("shares") / profit)
    return df.select("sec_code", "dividend_yield", "pe_ttm", payout.alias("payout"))


def quality_company(spark: SparkSession, data_dir: str, years=(2021, 2022, 2023, 2024, 2025), window_days: int = 1095, need: int = 8) -> DataFrame:
    """Per year-end day, securities with at least ``need`` passing reports
    published in the previous ``window_days`` days."""
    passing = fu.passing_reports(fu.latest_versions(reports(spark, data_dir)))
    days = spark.createDataFrame([(f"{y}-12-31",) for y in years], "d string").select(F.col("d").cast("date").alias("as_of"))
    hits = passing.join(
        F.broadcast(days),
        (F.col("pub_date") > F.date_sub("as_of", window_days)) & (F.col("pub_date") <= F.col("as_of")),
    )
    counted = hits.groupBy("as_of", "sec_code").agg(F.count(F.lit(1)).alias("passing"))
    return counted.where(F.col("passing") >= need)


def recent_report(spark: SparkSession, data_dir: str, as_of: str = "2025-10-15", max_step: int = 2) -> DataFrame:
    """Rows of the newest quarter (up to ``max_step`` quarters back from the
    one before ``as_of``'s) that has any report published by ``as_of``."""
    d = F.lit(as_of).cast("date")
    candidates = [quarter_end_before(d, s) for s in range(max_step + 1)]
    r = reports(spark, data_dir, ("income_statements",)).where(
        (F.col("pub_date") <= d) & F.col("report_date").isin(*candidates)
    )
    newest = r.agg(F.max("report_date")).scalar()
    rows = r.where(F.col("report_date") == newest)
    latest = rows.groupBy("sec_code").agg(F.max(F.struct("pub_date", "report_date", "oper_rev", "net_profit_parent")).alias("w"))
    return latest.select("sec_code", "w.report_date", "w.pub_date", "w.oper_rev", "w.net_profit_parent")


# ------------------------------------------------------------------ oracles

def _reports_cte(tables=("balance_sheets", "income_statements", "cash_flows"), name: str = "reports") -> str:
    """DuckDB CTEs ``<name>_<table>`` (versions) and ``<name>`` (merged)."""
    parts = []
    for t in tables:
        m = ingest.STATEMENT_MEASURES[t]
        cols = ", ".join(f"max({_num_sql(src)}) AS {dst}" for src, dst in m.items())
        parts.append(
            f"""{name}_{t} AS (
  SELECT * FROM (
    SELECT {_norm_code_sql('MARKET_CODE')} AS sec_code, {_int_date_sql('REPORTING_PERIOD')} AS report_date,
           {_int_date_sql('CASE WHEN ANN_DATE <> 0 THEN ANN_DATE END')} AS pub_date, {cols}
    FROM {t} WHERE starts_with(lower(trim(STATEMENT_TYPE)), 'consolidated') GROUP BY 1, 2, 3)
  WHERE pub_date IS NOT NULL AND report_date IS NOT NULL
)"""
        )
    keys = " UNION ".join(f"SELECT sec_code, report_date, pub_date FROM {name}_{t}" for t in tables)
    joins = "\n".join(
        f"ASOF LEFT JOIN {name}_{t} ON k.sec_code = {name}_{t}.sec_code AND k.report_date = {name}_{t}.report_date "
        f"AND k.pub_date >= {name}_{t}.pub_date"
        for t in tables
    )
    measures = ", ".join(
        (f"{name}_{t}.{dst}" if t in tables else f"CAST(NULL AS DOUBLE) AS {dst}")
        for t in ingest.STATEMENT_MEASURES for dst in ingest.STATEMENT_MEASURES[t].values()
    )
    label = (
        "CASE month(k.report_date) WHEN 3 THEN 'season1' WHEN 6 THEN 'half_year' WHEN 9 THEN 'season3' "
        "WHEN 12 THEN 'year' END AS report_period"
    )
    parts.append(
        f"""{name} AS (
  SELECT k.sec_code, k.report_date, k.pub_date, {label}, {measures}
  FROM ({keys}) k
  {joins}
)"""
    )
    return ",\n".join(parts)


def _latest_cte(tables, name: str = "reports", latest: str = "latest") -> str:
    return _reports_cte(tables, name) + f""",
{latest} AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY sec_code, report_date ORDER BY pub_date DESC) AS rn FROM {name}) WHERE rn = 1)"""


def _ttm_select(latest: str) -> str:
    return f"""SELECT l.sec_code, l.report_date, l.pub_date,
         CASE WHEN month(l.report_date) = 12 THEN l.oper_rev ELSE l.oper_rev + a.oper_rev - p.oper_rev END AS rev_ttm,
         CASE WHEN month(l.report_date) = 12 THEN l.net_profit_parent
              ELSE l.net_profit_parent + a.net_profit_parent - p.net_profit_parent END AS profit_ttm,
         CASE WHEN month(l.report_date) = 12 THEN l.net_op_cash_flows
              ELSE l.net_op_cash_flows + a.net_op_cash_flows - p.net_op_cash_flows END AS ocf_ttm
       FROM {latest} l
       LEFT JOIN {latest} p ON p.sec_code = l.sec_code AND p.report_date = (l.report_date - INTERVAL 1 YEAR)::DATE
       LEFT JOIN {latest} a ON a.sec_code = l.sec_code AND a.report_date = make_date(year(l.report_date) - 1, 12, 31)"""


REPORT_TABLE_SQL = with_ctes(
    _reports_cte(),
    "SELECT sec_code, report_date, pub_date, report_period, " + ", ".join(ingest.REPORT_MEASURES) + " FROM reports",
)

TTM_SQL = with_ctes(_latest_cte(("income_statements", "cash_flows")), _ttm_select("latest"))

ASOF_REPORTS_SQL = with_ctes(
    CLEAN_BARS_CTE + ",\n" + _reports_cte() + """,
per_pub AS (
  SELECT sec_code, pub_date, max(report_date) AS report_date,
         arg_max_null(oper_rev, report_date) AS oper_rev, arg_max_null(net_profit_parent, report_date) AS net_profit_parent,
         arg_max_null(equity, report_date) AS equity
  FROM reports GROUP BY 1, 2
)""",
    """SELECT b.sec_code, b.trade_date, r.report_date, r.pub_date, r.oper_rev, r.net_profit_parent, r.equity
       FROM clean_bars b ASOF LEFT JOIN per_pub r ON b.sec_code = r.sec_code AND b.trade_date >= r.pub_date""",
)

_DIVIDENDS_CTE = f""",
divs AS (
  SELECT DISTINCT {_norm_code_sql('sec_code')} AS sec_code, {_int_date_sql('announce_date')} AS announce_date,
         {_int_date_sql('record_date')} AS record_date, {_int_date_sql('ex_date')} AS ex_date,
         {_int_date_sql('pay_date')} AS pay_date, cash_per_share, bonus_per_10
  FROM dividends WHERE lower(trim(progress)) = 'done' AND ex_date IS NOT NULL
)"""

DIVIDEND_YIELD_SQL = with_ctes(
    CLEAN_BARS_CTE + _DIVIDENDS_CTE,
    """SELECT b.sec_code, b.trade_date, c.cash AS cash_12m, CASE WHEN b.close <> 0 THEN c.cash / b.close END AS dividend_yield
       FROM clean_bars b LEFT JOIN (
         SELECT b2.sec_code, b2.trade_date, coalesce(sum(d.cash_per_share), 0.0) AS cash
         FROM clean_bars b2 LEFT JOIN divs d ON d.sec_code = b2.sec_code
           AND d.ex_date > b2.trade_date - INTERVAL 365 DAY AND d.ex_date <= b2.trade_date
         WHERE b2.sec_code IN (SELECT sec_code FROM divs)
         GROUP BY 1, 2
       ) c USING (sec_code, trade_date)""",
)


def _r2(x: str) -> str:
    return f"round_even(100 * ({x}), 0) / 100"


DAILY_VALUATION_SQL = with_ctes(
    CLEAN_BARS_CTE + ",\n" + _reports_cte() + ",\n"
    + _latest_cte(("income_statements", "cash_flows"), name="ttm_reports", latest="ttm_latest")
    + ",\nttm AS (" + _ttm_select("ttm_latest") + """),
rp AS (SELECT sec_code, pub_date, arg_max_null(cap_stk, report_date) AS cap_stk, arg_max_null(equity, report_date) AS equity
       FROM reports GROUP BY 1, 2),
yp AS (SELECT sec_code, pub_date, arg_max_null(net_profit_parent, report_date) AS np
       FROM reports WHERE month(report_date) = 12 GROUP BY 1, 2),
tp AS (SELECT sec_code, pub_date, arg_max_null(profit_ttm, report_date) AS pt, arg_max_null(rev_ttm, report_date) AS rt,
              arg_max_null(ocf_ttm, report_date) AS ot FROM ttm GROUP BY 1, 2),
v AS (
  SELECT b.sec_code, b.trade_date, b.close * rp.cap_stk AS cap, rp.equity, yp.np, tp.pt, tp.rt, tp.ot, rp.cap_stk
  FROM clean_bars b
  ASOF LEFT JOIN rp ON b.sec_code = rp.sec_code AND b.trade_date >= rp.pub_date
  ASOF LEFT JOIN yp ON b.sec_code = yp.sec_code AND b.trade_date >= yp.pub_date
  ASOF LEFT JOIN tp ON b.sec_code = tp.sec_code AND b.trade_date >= tp.pub_date
)""",
    f"""SELECT sec_code, trade_date, cap AS market_cap,
              CASE WHEN np <> 0 THEN {_r2('cap / np')} END AS pe,
              CASE WHEN pt <> 0 THEN {_r2('cap / pt')} END AS pe_ttm,
              CASE WHEN equity <> 0 THEN {_r2('cap / equity')} END AS pb,
              CASE WHEN rt <> 0 THEN {_r2('cap / rt')} END AS ps,
              CASE WHEN ot <> 0 THEN {_r2('cap / ot')} END AS pcf
       FROM v WHERE cap_stk IS NOT NULL""",
)
