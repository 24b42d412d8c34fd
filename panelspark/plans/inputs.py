"""Canonical inputs shared by the jobs, built lazily from landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.dates import int_to_date
from panelspark.operators.adjust import adjust_backward
from panelspark.sources import ingest
from panelspark.sources.tables import read_raw


def raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_raw(spark, data_dir, name)


def _yyyymmdd(d: str) -> int:
    return int(d.replace("-", ""))


def clean_bars(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """One valid raw bar per security and trading day, optionally only for
    days in [start, end]. The range is applied to the landed integer date,
    so it reaches the Parquet scan as a pushed filter (row groups outside it
    are skipped); cleaning is per day, so it commutes with the filter."""
    landed = raw(spark, data_dir, "daily_bars")
    if start is not None:
        landed = landed.where(F.col("trade_date") >= _yyyymmdd(start))
    if end is not None:
        landed = landed.where(F.col("trade_date") <= _yyyymmdd(end))
    return ingest.bars(landed)


def factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.clean_factors(raw(spark, data_dir, "adjust_factors"))


def adjusted_bars(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Backward-adjusted clean bars: the series every indicator uses. A date
    range limits the bars read; factors are read whole because a bar's
    factor may come from before (or, at listing, after) the range."""
    return adjust_backward(clean_bars(spark, data_dir, start, end), factors(spark, data_dir))


def master(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.security_master(raw(spark, data_dir, "securities"))


def reports(spark: SparkSession, data_dir: str, tables=("balance_sheets", "income_statements", "cash_flows")) -> DataFrame:
    return ingest.report_table({t: raw(spark, data_dir, t) for t in tables})[0]


def calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading days: the distinct dates of the benchmark index bars."""
    return raw(spark, data_dir, "index_bars").select(int_to_date("trade_date").alias("trade_date")).distinct()


def last_trade_date(bars: DataFrame):
    """The last trading day in a bar table, as a scalar subquery column."""
    return bars.agg(F.max("trade_date")).scalar()


# ------------------------------------------------------------------ oracles
# DuckDB SQL over the landed tables (registered as views under their names)
# that states the same results independently of Spark; tests compare each
# job with its statement. Fragments below are common table expressions.

def _norm_code_sql(c: str) -> str:
    u = f"upper(trim({c}))"
    return (
        f"CASE WHEN contains({u}, '.') THEN {u} ELSE {u} || '.' || CASE "
        f"WHEN TRY_CAST({u} AS BIGINT) BETWEEN 600000 AND 799999 THEN 'SH' "
        f"WHEN TRY_CAST({u} AS BIGINT) >= 400000 THEN 'BJ' ELSE 'SZ' END END"
    )


def _int_date_sql(c: str) -> str:
    return f"TRY_STRPTIME(lpad(CAST({c} AS VARCHAR), 8, '0'), '%Y%m%d')::DATE"


def _num_sql(c: str) -> str:
    # NaN read from Parquet is not always caught by isnan(); its text is.
    return f"CASE WHEN lower(CAST({c} AS VARCHAR)) NOT IN ('nan', '-nan') THEN {c} END"


CLEAN_BARS_CTE = f"""
landed_bars AS (
  SELECT {_norm_code_sql('sec_code')} AS sec_code, {_int_date_sql('trade_date')} AS trade_date,
         {_num_sql('open')} AS open, {_num_sql('high')} AS high, {_num_sql('low')} AS low,
         {_num_sql('close')} AS close, {_num_sql('volume')} AS volume, {_num_sql('amount')} AS amount,
         {_num_sql('turnover_rate')} AS turnover_rate, landed_at
  FROM daily_bars
),
clean_bars AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY sec_code, trade_date ORDER BY landed_at DESC, volume DESC, close DESC) AS rn
    FROM landed_bars
    WHERE trade_date IS NOT NULL AND open > 0 AND high > 0 AND low > 0 AND close > 0 AND high >= low
  ) WHERE rn = 1
)"""

ADJUSTED_BARS_CTE = CLEAN_BARS_CTE + f""",
clean_factors AS (
  SELECT {_norm_code_sql('sec_code')} AS sec_code, {_int_date_sql('trade_date')} AS trade_date, max(hfq_factor) AS hfq_factor
  FROM adjust_factors WHERE hfq_factor > 0 AND lower(CAST(hfq_factor AS VARCHAR)) NOT IN ('nan', '-nan') GROUP BY 1, 2
),
first_factor AS (SELECT sec_code, arg_min(hfq_factor, trade_date) AS f0 FROM clean_factors GROUP BY 1),
factored AS (
  SELECT b.*, coalesce(x.hfq_factor, ff.f0, 1.0) AS f
  FROM clean_bars b
  ASOF LEFT JOIN clean_factors x ON b.sec_code = x.sec_code AND b.trade_date >= x.trade_date
  LEFT JOIN first_factor ff ON b.sec_code = ff.sec_code
),
adjusted_bars AS (
  SELECT sec_code, trade_date, f AS hfq_factor, open * f AS open, high * f AS high, low * f AS low,
         close * f AS close, volume / f AS volume, amount, turnover_rate
  FROM factored
)"""

CHANGES_CTE = """,
changes AS (
  SELECT *, close / lag(close) OVER (PARTITION BY sec_code ORDER BY trade_date) - 1 AS change,
         lag(close) OVER (PARTITION BY sec_code ORDER BY trade_date) AS prev_close
  FROM clean_bars
),
flags AS (
  SELECT *,
    CASE WHEN regexp_matches(split_part(sec_code, '.', 1), '^(82|83|87|88|920)') THEN 0.29
         WHEN regexp_matches(split_part(sec_code, '.', 1), '^(300|301|688)') THEN 0.19 ELSE 0.09 END AS lim,
    regexp_matches(split_part(sec_code, '.', 1), '^(82|83|87|88|920|300|301|688)') AS wide
  FROM changes
),
limit_flags AS (
  SELECT sec_code, trade_date, change, amount, close, prev_close,
    coalesce(CASE WHEN wide THEN change >= lim ELSE change > 0.09 END, false) AS is_limit_up,
    coalesce(CASE WHEN wide THEN -change >= lim ELSE -change > 0.09 END, false) AS is_limit_down,
    coalesce(CASE WHEN change IS NOT NULL THEN close >= 0.98 * prev_close * (1 + ceil(lim * 10) / 10) END, false) AS near_limit_up
  FROM flags
)"""

MASTER_CTE = f""",
master AS (
  SELECT sec_code, bare AS code, lower(split_part(sec_code, '.', 2)) AS exchange, sec_name, board,
         CASE WHEN list_date <> 0 THEN {_int_date_sql('list_date')} END AS list_date,
         CASE WHEN delist_date <> 0 THEN {_int_date_sql('delist_date')} END AS delist_date,
         trim(industry) AS industry, total_shares, float_shares,
         coalesce(regexp_matches(upper(sec_name), '^(ST|\\*ST)'), false) AS is_st,
         'stock_' || lower(split_part(sec_code, '.', 2)) || '_' || bare AS entity_id
  FROM (
    SELECT *, split_part(sec_code, '.', 1) AS bare, row_number() OVER (
      PARTITION BY sec_code ORDER BY updated_at DESC, length(sec_name) DESC, sec_name DESC) AS rn
    FROM (
      SELECT {_norm_code_sql('sec_code')} AS sec_code, regexp_replace(trim(sec_name), '\\s+', ' ', 'g') AS sec_name,
             board, list_date, delist_date, industry, {_num_sql('total_shares')} AS total_shares,
             {_num_sql('float_shares')} AS float_shares, updated_at
      FROM securities
    )
  ) WHERE rn = 1
)"""


CALENDAR_CTE = f""",
calendar AS (SELECT DISTINCT {_int_date_sql('trade_date')} AS trade_date FROM index_bars)"""


def with_ctes(ctes: str, body: str) -> str:
    """A full statement from CTE fragments and a final query."""
    return "WITH " + ctes.strip().lstrip(",") + "\n" + body
