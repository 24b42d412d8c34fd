"""Ingest jobs: landed vendor tables to canonical tables.

Jobs that own a stored table write it (with its quarantine beside it) into a
fresh folder under the session's shared checkpoint folder and return the
committed table read back, so the result is what a reader of the table sees.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.plans.inputs import CLEAN_BARS_CTE, MASTER_CTE, _int_date_sql, _norm_code_sql, _num_sql, raw, with_ctes
from panelspark.session import work_dir
from panelspark.sources import ingest
from panelspark.sources.partitions import read_partitions, write_partitions

BAR_KEYS = ["sec_code", "trade_date"]


def ingest_bars_to(spark: SparkSession, data_dir: str, table_root: str) -> DataFrame:
    """Clean landed daily bars into a bar table partitioned by year, with
    bad rows written to ``<table_root>/quarantine`` with their reason."""
    clean, quarantine = ingest.clean_bars(raw(spark, data_dir, "daily_bars"))
    quarantine.write.mode("errorifexists").parquet(os.path.join(table_root, "quarantine"))
    clean, path = clean.withColumn("year", F.year("trade_date")), os.path.join(table_root, "bars")
    write_partitions(clean, path, "year", BAR_KEYS)
    return read_partitions(spark, path, clean.schema)


def bars_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean daily bars: one valid row per security and trading day."""
    return ingest_bars_to(spark, data_dir, work_dir(spark, "bars_ingest")).drop("year")


def adjust_factors_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward factors, one per security and date; written as a table."""
    factors = ingest.clean_factors(raw(spark, data_dir, "adjust_factors"))
    path = os.path.join(work_dir(spark, "adjust_factors"), "factors")
    factors.repartition("sec_code").sortWithinPartitions("sec_code", "trade_date").write.parquet(path)
    return spark.read.parquet(path)


def securities_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current security master; written as a table."""
    master = ingest.security_master(raw(spark, data_dir, "securities"))
    path = os.path.join(work_dir(spark, "securities"), "master")
    master.write.parquet(path)
    return spark.read.parquet(path)


def statements_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One report table of consolidated figures keyed by security, period
    and publication day; unusable dates are quarantined."""
    tables = {t: raw(spark, data_dir, t) for t in ("balance_sheets", "income_statements", "cash_flows")}
    reports, quarantine = ingest.report_table(tables)
    root = work_dir(spark, "statements")
    quarantine.write.parquet(os.path.join(root, "quarantine"))
    reports.write.partitionBy("report_period").parquet(os.path.join(root, "reports"))
    out = spark.read.parquet(os.path.join(root, "reports"))
    return out.select("sec_code", "report_date", "pub_date", "report_period", *ingest.REPORT_MEASURES)


def dividends_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed dividend plans; written as a table."""
    df = ingest.dividend_table(raw(spark, data_dir, "dividends"))
    path = os.path.join(work_dir(spark, "dividends"), "dividends")
    df.write.parquet(path)
    return spark.read.parquet(path)


def holdings_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fund holdings keyed by fund, security and period; written as a table."""
    df = ingest.holdings_table(raw(spark, data_dir, "fund_holdings"))
    path = os.path.join(work_dir(spark, "holdings"), "holdings")
    df.write.parquet(path)
    return spark.read.parquet(path)


def fills_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade fills, one row per fill id; written as a table."""
    df = ingest.fill_table(raw(spark, data_dir, "order_fills"))
    path = os.path.join(work_dir(spark, "fills"), "fills")
    df.write.parquet(path)
    return spark.read.parquet(path)


def seats_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seat disclosures as one row per security-day, side and rank."""
    return ingest.seat_rows(raw(spark, data_dir, "seat_disclosures"))


# ------------------------------------------------------------------ oracles

CLEAN_BARS_SQL = with_ctes(
    CLEAN_BARS_CTE,
    "SELECT sec_code, trade_date, open, high, low, close, volume, amount, turnover_rate, landed_at FROM clean_bars",
)

FACTOR_TABLE_SQL = f"""
SELECT {_norm_code_sql('sec_code')} AS sec_code, {_int_date_sql('trade_date')} AS trade_date, max(hfq_factor) AS hfq_factor
FROM adjust_factors WHERE hfq_factor > 0 AND lower(CAST(hfq_factor AS VARCHAR)) NOT IN ('nan', '-nan') GROUP BY 1, 2"""

SECURITY_MASTER_SQL = with_ctes(
    MASTER_CTE,
    """SELECT entity_id, sec_code, code, exchange, sec_name, board, list_date, delist_date, industry, total_shares,
              float_shares, is_st FROM master""",
)

HOLDINGS_TABLE_SQL = f"""
SELECT fund_code, fund_name, sec_code, report_date, pub_date, shares, market_cap, proportion FROM (
  SELECT *, row_number() OVER (PARTITION BY fund_code, sec_code, report_date
                               ORDER BY pub_date DESC NULLS LAST, market_cap DESC NULLS LAST, shares DESC, proportion DESC) AS rn
  FROM (SELECT upper(trim(fund_code)) AS fund_code, trim(fund_name) AS fund_name, {_norm_code_sql('sec_code')} AS sec_code,
               {_int_date_sql('report_period')} AS report_date, {_int_date_sql('report_date')} AS pub_date,
               {_num_sql('shares')} AS shares, {_num_sql('market_cap')} AS market_cap, {_num_sql('proportion')} AS proportion
        FROM fund_holdings)
) WHERE rn = 1"""

FILL_TABLE_SQL = f"""
SELECT fill_id, account, sec_code, fill_ts, order_type, order_price, order_amount, initial_cash FROM (
  SELECT *, row_number() OVER (PARTITION BY fill_id ORDER BY order_price DESC, order_amount DESC) AS rn
  FROM (SELECT fill_id, account, {_norm_code_sql('sec_code')} AS sec_code, fill_ts, lower(trim(order_type)) AS order_type,
               order_price, order_amount, initial_cash FROM order_fills)
) WHERE rn = 1"""

SEAT_ROWS_SQL = f"""
SELECT sec_code, trade_date, side, seat_rank, seat, amount_in, amount_out, amount_in - amount_out AS net, rate, reason, change_pct
FROM (
  {" UNION ALL ".join(
      f"SELECT {_norm_code_sql('sec_code')} AS sec_code, {_int_date_sql('trade_date')} AS trade_date, '{side}' AS side, "
      f"{k} AS seat_rank, trim({p}) AS seat, {_num_sql(p + '_in')} AS amount_in, {_num_sql(p + '_out')} AS amount_out, "
      f"{_num_sql(p + '_rate')} AS rate, reason, {_num_sql('change_pct')} AS change_pct FROM (SELECT DISTINCT * FROM seat_disclosures)"
      for side, k, p in [("buy", k, f"dep{k}") for k in range(1, 6)] + [("sell", k, f"dep_{k}") for k in range(1, 6)]
  )}
) WHERE seat IS NOT NULL"""

DIVIDEND_TABLE_SQL = f"""
WITH d AS (
  SELECT DISTINCT {_norm_code_sql('sec_code')} AS sec_code, {_int_date_sql('announce_date')} AS announce_date,
         {_int_date_sql('record_date')} AS record_date, {_int_date_sql('ex_date')} AS ex_date,
         {_int_date_sql('pay_date')} AS pay_date, cash_per_share, bonus_per_10, plan_text
  FROM dividends WHERE lower(trim(progress)) = 'done' AND ex_date IS NOT NULL
), v AS (
  SELECT sec_code, announce_date, record_date, ex_date, pay_date, cash_per_share, bonus_per_10, min(plan_text) AS plan_text
  FROM d GROUP BY ALL
), k AS (
  SELECT *, count(*) OVER (PARTITION BY sec_code, announce_date, ex_date) AS n,
         sec_code || '_' || coalesce(strftime(announce_date, '%Y-%m-%d'), 'null') || '_' || coalesce(strftime(ex_date, '%Y-%m-%d'), 'null') AS base
  FROM v
)
SELECT CASE WHEN n > 1 THEN base || '_' || substr(md5(coalesce(plan_text, '')), 1, 8) ELSE base END AS row_id,
       sec_code, announce_date, record_date, ex_date, pay_date, cash_per_share, bonus_per_10
FROM k"""

def _report_table_sql() -> str:
    from panelspark.plans.fundamentals import REPORT_TABLE_SQL

    return REPORT_TABLE_SQL
