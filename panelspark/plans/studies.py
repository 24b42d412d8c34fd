"""Further technical-study jobs over backward-adjusted daily bars.

Each job reads the landed bars and factors, adjusts them, and returns one
row per security and bar with the study's lines. Window-only studies run
entirely in JVM window operators after one exchange on ``sec_code``;
recurrences run per security in ``applyInPandas``. Beside the jobs are
DuckDB statements of the window-only results, used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators import oscillators as osc
from panelspark.operators import smoothers as sm
from panelspark.plans.inputs import ADJUSTED_BARS_CTE, adjusted_bars, with_ctes


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return adjusted_bars(spark, data_dir)


def bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent distance of the close from its 6-, 12- and 24-bar means."""
    return osc.bias(_bars(spark, data_dir))


def psy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rising closes over 12 bars and its 6-bar mean."""
    return osc.psy(_bars(spark, data_dir))


def bbi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the 3-, 6-, 12- and 20-bar moving averages."""
    return osc.bbi(_bars(spark, data_dir))


def donchian(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-bar highest high, lowest low and midpoint."""
    return osc.donchian(_bars(spark, data_dir), 20)


def volume_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """26-bar volume on rising bars over volume on other bars."""
    return osc.volume_ratio(_bars(spark, data_dir))


def cr(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-bar CR momentum against the previous typical price."""
    return osc.cr(_bars(spark, data_dir))


def emv(spark: SparkSession, data_dir: str) -> DataFrame:
    """14-bar ease of movement and its 9-bar mean."""
    return osc.emv(_bars(spark, data_dir))


def dpo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detrended price against the 20-bar mean 10 bars back, and its mean."""
    return osc.dpo(_bars(spark, data_dir))


def brar(spark: SparkSession, data_dir: str) -> DataFrame:
    """26-bar AR and BR sentiment ratios."""
    return osc.brar(_bars(spark, data_dir))


def dfma(spark: SparkSession, data_dir: str) -> DataFrame:
    """10-bar minus 50-bar close mean, and its 10-bar mean."""
    return osc.dfma(_bars(spark, data_dir))


def momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """12-bar absolute and percent change of the close with 6-bar means."""
    return osc.momentum(_bars(spark, data_dir))


def mass_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """25-bar mass index of the 9-bar range means, and its 6-bar mean."""
    return osc.mass_index(_bars(spark, data_dir))


def mfi(spark: SparkSession, data_dir: str) -> DataFrame:
    """14-bar money flow index."""
    return osc.mfi(_bars(spark, data_dir))


def asi(spark: SparkSession, data_dir: str) -> DataFrame:
    """26-bar accumulation swing index and its 10-bar mean."""
    return osc.asi(_bars(spark, data_dir))


def vortex(spark: SparkSession, data_dir: str) -> DataFrame:
    """14-bar positive and negative vortex lines."""
    return osc.vortex(_bars(spark, data_dir))


def hull_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-bar Hull moving average of the close."""
    return osc.hull_average(_bars(spark, data_dir))


def cmf(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-bar Chaikin money flow."""
    return osc.cmf(_bars(spark, data_dir))


def pvt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running price-volume trend."""
    return osc.pvt(_bars(spark, data_dir))


def choppiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """14-bar choppiness index."""
    return osc.choppiness(_bars(spark, data_dir))


def ulcer_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """14-bar ulcer index of closing drawdowns."""
    return osc.ulcer_index(_bars(spark, data_dir))


def cmo(spark: SparkSession, data_dir: str) -> DataFrame:
    """14-bar Chande momentum oscillator."""
    return osc.cmo(_bars(spark, data_dir))


def coppock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coppock curve: 10-bar weighted mean of the 14- and 11-bar changes."""
    return osc.coppock(_bars(spark, data_dir))


def keltner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keltner channel: EMA(TP, 20) +- 2 ATR(10)."""
    return sm.keltner(_bars(spark, data_dir))


def trix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent change of a triple 12-bar EMA and its 20-bar mean."""
    return sm.trix(_bars(spark, data_dir))


def expma(spark: SparkSession, data_dir: str) -> DataFrame:
    """12- and 50-bar exponential means of the close."""
    return sm.expma(_bars(spark, data_dir))


def force_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """13-bar EMA of the close change times volume."""
    return sm.force_index(_bars(spark, data_dir))


def chaikin_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """10-bar change of the 10-bar EMA of the daily range."""
    return sm.chaikin_volatility(_bars(spark, data_dir))


def fisher(spark: SparkSession, data_dir: str) -> DataFrame:
    """9-bar Fisher transform and its signal line."""
    return sm.fisher(_bars(spark, data_dir))


def xs_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-band channel at 102% / 98% of MA5 and +-7% of a dynamic mean."""
    return sm.xs_channel(_bars(spark, data_dir))


def dsma(spark: SparkSession, data_dir: str) -> DataFrame:
    """40-bar deviation-scaled moving average of the close."""
    return sm.dsma(_bars(spark, data_dir))


def sar_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parabolic stop on the previous 10-bar extremes, step 2%, cap 20%."""
    return sm.sar_window(_bars(spark, data_dir))


def sar_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parabolic stop with a running extreme, step 2%, cap 20%."""
    return sm.sar_running(_bars(spark, data_dir))


def record_high_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bar, how many earlier bars in a row had a lower high; at an
    all-time high, every earlier bar."""
    return sm.record_span(_bars(spark, data_dir), "high", True, "span")


def bars_to_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bar, the fewest trailing trading bars whose turnover rates add
    up to one whole float; 0 when the history is too short. Bars without a
    positive turnover rate (suspended or unreported) are not trading bars
    here."""
    bars = _bars(spark, data_dir).where(F.col("turnover_rate") > 0)
    return sm.bars_to_sum(bars, "turnover_rate", 1.0)


# ------------------------------------------------------------------ oracles

W = "(PARTITION BY sec_code ORDER BY trade_date)"


def _fr(n: int) -> str:
    return f"(PARTITION BY sec_code ORDER BY trade_date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"


def _full(agg: str, x: str, n: int) -> str:
    return f"CASE WHEN count({x}) OVER {_fr(n)} = {n} THEN {agg}({x}) OVER {_fr(n)} END"


def _div(a: str, b: str) -> str:
    return f"CASE WHEN ({b}) <> 0 THEN ({a}) / ({b}) END"


def _r3(x: str) -> str:
    return f"round_even(({x}) * 1000, 0) / 1000"


def _exact_mean(x: str, n: int) -> str:
    return (
        f"CASE WHEN count({x}) OVER {_fr(n)} = {n} "
        f"THEN CAST(avg(CAST({x} AS DECIMAL(38,12))) OVER {_fr(n)} AS DOUBLE) END"
    )


def _stmt(ctes: str, body: str) -> str:
    return with_ctes(ADJUSTED_BARS_CTE + ctes, body)


BIAS_SQL = _stmt(
    f""",
m AS (SELECT sec_code, trade_date, close, {_exact_mean('close', 6)} AS m6, {_exact_mean('close', 12)} AS m12,
             {_exact_mean('close', 24)} AS m24 FROM adjusted_bars)""",
    "SELECT sec_code, trade_date, "
    + ", ".join(f"{_r3(_div(f'close - m{n}', f'm{n}') + ' * 100')} AS bias{n}" for n in (6, 12, 24))
    + " FROM m",
)

PSY_SQL = _stmt(
    f""",
u AS (SELECT sec_code, trade_date, CASE WHEN close > lag(close) OVER {W} THEN 1 ELSE 0 END AS up FROM adjusted_bars),
p AS (SELECT sec_code, trade_date,
             CASE WHEN count(*) OVER {_fr(12)} = 12 THEN sum(up) OVER {_fr(12)} / 12 * 100 END AS p FROM u)""",
    f"SELECT sec_code, trade_date, {_r3('p')} AS psy, {_r3(_full('avg', 'p', 6))} AS psy_ma FROM p",
)

BBI_SQL = _stmt(
    "",
    "SELECT sec_code, trade_date, ("
    + " + ".join(_full("avg", "close", n) for n in (3, 6, 12, 20))
    + ") / 4 AS bbi FROM adjusted_bars",
)

DONCHIAN_SQL = _stmt(
    f""",
d AS (SELECT sec_code, trade_date, {_full('max', 'high', 20)} AS upper, {_full('min', 'low', 20)} AS lower FROM adjusted_bars)""",
    "SELECT sec_code, trade_date, upper, (upper + lower) / 2 AS mid, lower FROM d",
)

VOLUME_RATIO_SQL = _stmt(
    f""",
s AS (SELECT sec_code, trade_date,
             CASE WHEN close > lag(close) OVER {W} THEN volume ELSE 0.0 END AS u,
             CASE WHEN close <= lag(close) OVER {W} THEN volume ELSE 0.0 END AS d FROM adjusted_bars)""",
    f"SELECT sec_code, trade_date, {_div(_full('sum', 'u', 26), _full('sum', 'd', 26))} * 100 AS vr FROM s",
)

CR_SQL = _stmt(
    f""",
t AS (SELECT *, lag(high + low + close) OVER {W} / 3 AS mid FROM adjusted_bars),
s AS (SELECT sec_code, trade_date, CASE WHEN mid IS NOT NULL THEN greatest(high - mid, 0.0) END AS u,
             CASE WHEN mid IS NOT NULL THEN greatest(mid - low, 0.0) END AS d FROM t)""",
    f"SELECT sec_code, trade_date, {_div(_full('sum', 'u', 20), _full('sum', 'd', 20))} * 100 AS cr FROM s",
)

DPO_SQL = _stmt(
    f""",
m AS (SELECT sec_code, trade_date, close, {_full('avg', 'close', 20)} AS ma FROM adjusted_bars),
d AS (SELECT sec_code, trade_date, close - lag(ma, 10) OVER {W} AS dpo FROM m)""",
    f"SELECT sec_code, trade_date, dpo, {_full('avg', 'dpo', 6)} AS dpo_ma FROM d",
)

BRAR_SQL = _stmt(
    f""",
t AS (SELECT *, lag(close) OVER {W} AS pc FROM adjusted_bars),
s AS (SELECT sec_code, trade_date, high - open AS ho, open - low AS ol,
             CASE WHEN pc IS NOT NULL THEN greatest(high - pc, 0.0) END AS hc,
             CASE WHEN pc IS NOT NULL THEN greatest(pc - low, 0.0) END AS cl FROM t)""",
    f"""SELECT sec_code, trade_date, {_div(_full('sum', 'ho', 26), _full('sum', 'ol', 26))} * 100 AS ar,
              {_div(_full('sum', 'hc', 26), _full('sum', 'cl', 26))} * 100 AS br FROM s""",
)

DFMA_SQL = _stmt(
    f""",
d AS (SELECT sec_code, trade_date, {_full('avg', 'close', 10)} - {_full('avg', 'close', 50)} AS dif FROM adjusted_bars)""",
    f"SELECT sec_code, trade_date, dif, {_full('avg', 'dif', 10)} AS dif_ma FROM d",
)

MOMENTUM_SQL = _stmt(
    f""",
t AS (SELECT sec_code, trade_date, close, lag(close, 12) OVER {W} AS b FROM adjusted_bars),
m AS (SELECT sec_code, trade_date, close - b AS mtm, {_div('100 * (close - b)', 'b')} AS roc FROM t)""",
    f"SELECT sec_code, trade_date, mtm, {_full('avg', 'mtm', 6)} AS mtm_ma, roc, {_full('avg', 'roc', 6)} AS roc_ma FROM m",
)

MFI_SQL = _stmt(
    f""",
t AS (SELECT *, (high + low + close) / 3 AS tp FROM adjusted_bars),
s AS (SELECT sec_code, trade_date,
             CASE WHEN tp > lag(tp) OVER {W} THEN tp * volume ELSE 0.0 END AS u,
             CASE WHEN tp < lag(tp) OVER {W} THEN tp * volume ELSE 0.0 END AS d FROM t),
r AS (SELECT sec_code, trade_date, {_full('sum', 'u', 14)} AS su, {_full('sum', 'd', 14)} AS sd FROM s)""",
    f"SELECT sec_code, trade_date, {_div('100 * su', 'su + sd')} AS mfi FROM r",
)

ASI_SQL = _stmt(
    f""",
t AS (SELECT sec_code, trade_date, close, open,
             abs(high - lag(close) OVER {W}) AS a, abs(low - lag(close) OVER {W}) AS b,
             abs(high - lag(low) OVER {W}) AS c, abs(lag(close) OVER {W} - lag(open) OVER {W}) AS dd,
             close - lag(open) OVER {W} + (close - open) / 2 AS x FROM adjusted_bars),
s AS (SELECT sec_code, trade_date,
             {_div('16 * x', "CASE WHEN a > b AND a > c THEN a + b / 2 + dd / 4 WHEN b > c AND b > a THEN b + a / 2 + dd / 4 ELSE c + dd / 4 END")}
               * (CASE WHEN a IS NOT NULL AND b IS NOT NULL THEN greatest(a, b) END) AS si FROM t),
q AS (SELECT sec_code, trade_date, {_full('sum', 'si', 26)} AS asi FROM s)""",
    f"SELECT sec_code, trade_date, asi, {_full('avg', 'asi', 10)} AS asit FROM q",
)

VORTEX_SQL = _stmt(
    f""",
t AS (SELECT sec_code, trade_date,
             CASE WHEN lag(close) OVER {W} IS NOT NULL THEN greatest(high - low, abs(high - lag(close) OVER {W}),
                  abs(low - lag(close) OVER {W})) END AS tr,
             abs(high - lag(low) OVER {W}) AS p, abs(low - lag(high) OVER {W}) AS m FROM adjusted_bars)""",
    f"""SELECT sec_code, trade_date, {_div(_full('sum', 'p', 14), _full('sum', 'tr', 14))} AS vi_plus,
              {_div(_full('sum', 'm', 14), _full('sum', 'tr', 14))} AS vi_minus FROM t""",
)

CMF_SQL = _stmt(
    f""",
t AS (SELECT sec_code, trade_date, volume,
             coalesce({_div('(close - low) - (high - close)', 'high - low')}, 0.0) * volume AS mv FROM adjusted_bars)""",
    f"SELECT sec_code, trade_date, {_div(_full('sum', 'mv', 20), _full('sum', 'volume', 20))} AS cmf FROM t",
)

PVT_SQL = _stmt(
    f""",
t AS (SELECT sec_code, trade_date,
             coalesce({_div(f'close - lag(close) OVER {W}', f'lag(close) OVER {W}')}, 0.0) * volume AS pv FROM adjusted_bars)""",
    f"""SELECT sec_code, trade_date, sum(pv) OVER (PARTITION BY sec_code ORDER BY trade_date
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pvt FROM t""",
)

CMO_SQL = _stmt(
    f""",
t AS (SELECT sec_code, trade_date, close - lag(close) OVER {W} AS d FROM adjusted_bars),
s AS (SELECT sec_code, trade_date, CASE WHEN d > 0 THEN d ELSE 0.0 END AS u, CASE WHEN d < 0 THEN -d ELSE 0.0 END AS dn FROM t),
r AS (SELECT sec_code, trade_date, {_full('sum', 'u', 14)} AS su, {_full('sum', 'dn', 14)} AS sd FROM s)""",
    f"SELECT sec_code, trade_date, {_div('100 * (su - sd)', 'su + sd')} AS cmo FROM r",
)

ULCER_SQL = _stmt(
    f""",
t AS (SELECT sec_code, trade_date, close, {_full('max', 'close', 14)} AS hi FROM adjusted_bars),
d AS (SELECT sec_code, trade_date, {_div('close - hi', 'hi')} * 100 AS dd FROM t),
q AS (SELECT sec_code, trade_date, dd * dd AS sq FROM d)""",
    f"SELECT sec_code, trade_date, sqrt({_full('sum', 'sq', 14)} / 14) AS ui FROM q",
)

CHOPPINESS_SQL = _stmt(
    f""",
t AS (SELECT sec_code, trade_date, high, low,
             CASE WHEN lag(close) OVER {W} IS NOT NULL THEN greatest(high - low, abs(high - lag(close) OVER {W}),
                  abs(low - lag(close) OVER {W})) END AS tr FROM adjusted_bars),
s AS (SELECT sec_code, trade_date, {_div(_full('sum', 'tr', 14), f"{_full('max', 'high', 14)} - {_full('min', 'low', 14)}")} AS ratio FROM t)""",
    "SELECT sec_code, trade_date, CASE WHEN ratio > 0 THEN 100 * log10(ratio) / log10(14) END AS chop FROM s",
)


__all__ = [
    "asi", "bars_to_turnover", "bbi", "bias", "brar", "chaikin_volatility", "choppiness", "cmf", "cmo", "coppock",
    "cr", "dfma", "donchian", "dpo", "dsma", "emv", "expma", "fisher", "force_index", "hull_average", "keltner",
    "mass_index", "mfi", "momentum", "psy", "pvt", "record_high_span", "sar_running", "sar_window", "trix",
    "ulcer_index", "volume_ratio", "vortex", "xs_channel",
]
