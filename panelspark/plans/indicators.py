"""Indicator jobs over backward-adjusted daily bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelspark.operators import indicators as ind
from panelspark.operators import recurrences as rec
from panelspark.operators.ranges import turnover_stretches
from panelspark.plans.inputs import ADJUSTED_BARS_CTE, adjusted_bars, with_ctes


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Means of the last 5-250 adjusted closes and of 5 volumes per bar."""
    df = ind.moving_averages(adjusted_bars(spark, data_dir))
    return df.select("sec_code", "trade_date", "ma5", "ma10", "ma20", "ma60", "ma120", "ma250", "vol_ma5")


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """MACD diff, dea and histogram with live and bull states."""
    return rec.macd(adjusted_bars(spark, data_dir))


def kdj(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stochastic K, D and J over nine bars."""
    return rec.kdj(ind.raw_stochastic(adjusted_bars(spark, data_dir), 9))


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative strength index for 6, 12 and 24 bars."""
    return rec.rsi(adjusted_bars(spark, data_dir))


def bollinger(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-bar Bollinger bands at two population deviations."""
    return ind.bollinger(adjusted_bars(spark, data_dir))


def atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """True range and its 14-bar mean."""
    return ind.atr(adjusted_bars(spark, data_dir), 14).select("sec_code", "trade_date", "tr", "atr14")


def williams_r(spark: SparkSession, data_dir: str) -> DataFrame:
    """Williams %R for 10 and 6 bars."""
    return ind.williams_r(adjusted_bars(spark, data_dir))


def obv(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-balance volume in units of 10,000."""
    return ind.obv(adjusted_bars(spark, data_dir))


def vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running volume-weighted typical price."""
    return ind.vwap(adjusted_bars(spark, data_dir))


def cci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commodity channel index over 14 bars."""
    return ind.cci(adjusted_bars(spark, data_dir))


def dmi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directional movement PDI, MDI, ADX, ADXR."""
    return ind.dmi(adjusted_bars(spark, data_dir))


def rolling_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-bar least-squares slope of close and the fitted current value."""
    return ind.rolling_regression(adjusted_bars(spark, data_dir))


def bars_since_high(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aroon up and down over 25 bars."""
    return ind.bars_since_extremes(adjusted_bars(spark, data_dir), 25)


def parabolic_sar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parabolic stop-and-reverse, step 2%, cap 20%."""
    return rec.parabolic_sar(adjusted_bars(spark, data_dir))


def turnover_cost_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bar, the price range and mean cost over the latest stretch in which the whole float changed hands."""
    return turnover_stretches(adjusted_bars(spark, data_dir))


def supertrend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supertrend bands and direction at 3 ten-bar ATRs."""
    return rec.supertrend(adjusted_bars(spark, data_dir))


def signal_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """MACD live state as open (true) and close (false) events."""
    from pyspark.sql import functions as F

    from panelspark.operators.signals import signal_events as events

    m = macd(spark, data_dir)
    sig = m.select("sec_code", "trade_date", F.when(F.col("live") == 1, True).when(F.col("live") == -1, False).alias("signal"))
    return events(sig)


def macd_reversal(spark: SparkSession, data_dir: str) -> DataFrame:
    """First bullish MACD bar after at least five bearish ones."""
    from panelspark.operators.signals import reversal_after

    return reversal_after(macd(spark, data_dir)).select("sec_code", "trade_date", "diff")


# ------------------------------------------------------------------ oracles

def _frame(n: int) -> str:
    return f"(PARTITION BY sec_code ORDER BY trade_date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"


def _full_avg(x: str, n: int) -> str:
    return f"CASE WHEN count({x}) OVER {_frame(n)} = {n} THEN avg({x}) OVER {_frame(n)} END"


def _exact_avg(x: str, n: int) -> str:
    return (
        f"CASE WHEN count({x}) OVER {_frame(n)} = {n} "
        f"THEN CAST(avg(CAST({x} AS DECIMAL(38,12))) OVER {_frame(n)} AS DOUBLE) END"
    )


MOVING_AVERAGES_SQL = with_ctes(
    ADJUSTED_BARS_CTE,
    "SELECT sec_code, trade_date, "
    + ", ".join(f"{_exact_avg('close', n)} AS ma{n}" for n in (5, 10, 20, 60, 120, 250))
    + f", {_exact_avg('volume', 5)} AS vol_ma5 FROM adjusted_bars",
)

TRUE_RANGE_SQL = with_ctes(
    ADJUSTED_BARS_CTE + """,
tr AS (
  SELECT sec_code, trade_date,
    CASE WHEN p IS NOT NULL THEN greatest(high - low, abs(high - p), abs(low - p)) END AS tr
  FROM (SELECT *, lag(close) OVER (PARTITION BY sec_code ORDER BY trade_date) AS p FROM adjusted_bars)
)""",
    f"SELECT sec_code, trade_date, tr, {_full_avg('tr', 14)} AS atr14 FROM tr",
)

BALANCE_VOLUME_SQL = with_ctes(
    ADJUSTED_BARS_CTE,
    """SELECT sec_code, trade_date, sum(s) OVER (PARTITION BY sec_code ORDER BY trade_date
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / 10000.0 AS obv
       FROM (SELECT *, CASE WHEN close > lag(close) OVER w THEN volume WHEN close < lag(close) OVER w THEN -volume
                  ELSE 0.0 END AS s FROM adjusted_bars WINDOW w AS (PARTITION BY sec_code ORDER BY trade_date))""",
)

RUNNING_VWAP_SQL = with_ctes(
    ADJUSTED_BARS_CTE,
    """SELECT sec_code, trade_date, CASE WHEN sv <> 0 THEN stv / sv END AS vwap FROM (
         SELECT *, sum((high + low + close) / 3 * volume) OVER w AS stv, sum(volume) OVER w AS sv FROM adjusted_bars
         WINDOW w AS (PARTITION BY sec_code ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))""",
)

WILLIAMS_SQL = with_ctes(
    ADJUSTED_BARS_CTE,
    "SELECT sec_code, trade_date, "
    + ", ".join(
        f"round_even(1000 * (CASE WHEN count(high) OVER {_frame(n)} = {n} AND max(high) OVER {_frame(n)} <> min(low) OVER {_frame(n)} "
        f"THEN 100 * (max(high) OVER {_frame(n)} - close) / (max(high) OVER {_frame(n)} - min(low) OVER {_frame(n)}) END), 0) / 1000 AS wr{n}"
        for n in (10, 6)
    )
    + " FROM adjusted_bars",
)

BANDS_SQL = with_ctes(
    ADJUSTED_BARS_CTE + f""",
b AS (
  SELECT sec_code, trade_date, {_full_avg('close', 20)} AS m,
         CASE WHEN count(close) OVER {_frame(20)} = 20 THEN stddev_pop(close) OVER {_frame(20)} END AS sd
  FROM adjusted_bars
)""",
    """SELECT sec_code, trade_date, mid, upper, lower, CASE WHEN mid <> 0 THEN (upper - lower) / mid END AS width
       FROM (SELECT sec_code, trade_date, round_even(1000 * m, 0) / 1000 AS mid,
                    round_even(1000 * (m + 2 * sd), 0) / 1000 AS upper, round_even(1000 * (m - 2 * sd), 0) / 1000 AS lower
             FROM b)""",
)
