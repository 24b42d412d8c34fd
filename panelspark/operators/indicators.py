"""Technical indicators built from window aggregates.

All frames are per security in bar order (``series_window``); a bar is a
row, calendar gaps do not count. Stacked indicators share one exchange on
``sec_code`` because every window uses the same partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.columns import (
    full,
    rolling_max,
    rolling_mean,
    rolling_min,
    rolling_std_pop,
    rolling_sum,
    round_half_even,
    safe_div,
    series_window,
    strict_greatest,
    trailing,
)

KEYS = ["sec_code", "trade_date"]


def prefix_means(df: DataFrame, column: str, lengths: Sequence[int], prefix: str) -> DataFrame:
    """Adds ``{prefix}{n}``: the mean of the last n values of ``column``,
    null unless all n rows exist and are non-null.

    One running sum and one running count serve every length; each mean is
    then a difference of two running values n rows apart (``lag``), so the
    cost is linear in the rows whatever the lengths, where a sliding frame
    would re-aggregate n rows per output row. The running sum is kept in
    DECIMAL so that the difference is exact: equal means stay equal, and a
    long history does not erode precision."""
    w = series_window()
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = F.col(column).cast("decimal(38,12)")
    cs, cn, rn = f"_cs_{column}", f"_cn_{column}", f"_rn_{column}"
    df = df.select(
        "*",
        F.sum(F.coalesce(x, F.lit(0).cast("decimal(38,12)"))).over(run).alias(cs),
        F.count(x).over(run).alias(cn),
        F.row_number().over(w).alias(rn),
    )
    cols = []
    for n in lengths:
        before_s = F.when(F.col(rn) > n, F.lag(cs, n).over(w)).when(F.col(rn) == n, F.lit(0).cast("decimal(38,12)"))
        before_n = F.when(F.col(rn) > n, F.lag(cn, n).over(w)).when(F.col(rn) == n, F.lit(0))
        full_frame = (F.col(cn) - before_n) == n
        mean = ((F.col(cs) - before_s) / F.lit(n)).cast("double")
        cols.append(F.when(full_frame, mean).alias(f"{prefix}{n}"))
    return df.select("*", *cols).drop(cs, cn, rn)


def moving_averages(
    bars: DataFrame,
    windows: Sequence[int] = (5, 10, 20, 60, 120, 250),
    vol_windows: Sequence[int] = (5,),
) -> DataFrame:
    """Adds ``maN`` of close and ``vol_maN`` of volume (full frames only)."""
    df = prefix_means(bars, "close", windows, "ma")
    return prefix_means(df, "volume", vol_windows, "vol_ma") if vol_windows else df


def true_range(bars: DataFrame) -> DataFrame:
    """Adds ``tr`` = max(H-L, |H-C[1]|, |L-C[1]|), null on the first bar."""
    prev = F.lag("close").over(series_window())
    tr = strict_greatest(
        F.col("high") - F.col("low"),
        F.abs(F.col("high") - prev),
        F.abs(F.col("low") - prev),
    )
    return bars.withColumn("tr", tr)


def atr(bars: DataFrame, n: int = 14) -> DataFrame:
    """True range and its n-bar simple mean."""
    return true_range(bars).withColumn(f"atr{n}", rolling_mean("tr", n, series_window()))


def _round3(c):
    return round_half_even(c, 3)


def bollinger(bars: DataFrame, n: int = 20, width: float = 2.0) -> DataFrame:
    """Mean of n closes +- width population deviations, 3 dp; band width."""
    mid = rolling_mean("close", n, series_window())
    sd = rolling_std_pop("close", n, series_window())
    df = bars.select(*KEYS, mid.alias("_mid"), sd.alias("_sd"))
    upper = _round3(F.col("_mid") + width * F.col("_sd"))
    lower = _round3(F.col("_mid") - width * F.col("_sd"))
    mid3 = _round3(F.col("_mid"))
    return df.select(
        *KEYS, mid3.alias("mid"), upper.alias("upper"), lower.alias("lower"),
        safe_div(upper - lower, mid3).alias("width"),
    )


def williams_r(bars: DataFrame, lengths: Sequence[int] = (10, 6)) -> DataFrame:
    """100*(HHV H - C)/(HHV H - LLV L), 3 dp; null when the range is 0."""
    cols = []
    for n in lengths:
        hh = rolling_max("high", n, series_window())
        ll = rolling_min("low", n, series_window())
        cols.append(_round3(safe_div(100 * (hh - F.col("close")), hh - ll)).alias(f"wr{n}"))
    return bars.select(*KEYS, *cols)


def obv(bars: DataFrame) -> DataFrame:
    """Running volume signed by the close move, in units of 10,000."""
    prev = F.lag("close").over(series_window())
    signed = (
        F.when(F.col("close") > prev, F.col("volume"))
        .when(F.col("close") < prev, -F.col("volume"))
        .otherwise(F.lit(0.0))
    )
    run = series_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return bars.select(*KEYS, signed.alias("_s")).select(
        *KEYS, (F.sum("_s").over(run) / 10000.0).alias("obv")
    )


def vwap(bars: DataFrame) -> DataFrame:
    """Running sum of TP*V over running sum of V since the first bar."""
    tp = (F.col("high") + F.col("low") + F.col("close")) / 3
    run = series_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return bars.select(
        *KEYS,
        safe_div(F.sum(tp * F.col("volume")).over(run), F.sum("volume").over(run)).alias("vwap"),
    )


def cci(bars: DataFrame, n: int = 14) -> DataFrame:
    """(TP - mean TP) / (0.015 * mean absolute deviation of the n TP)."""
    tp = (F.col("high") + F.col("low") + F.col("close")) / 3
    frame = trailing(series_window(), n)
    df = bars.select(*KEYS, tp.alias("tp"))
    mean = F.avg("tp").over(frame)
    values = F.collect_list("tp").over(frame)
    df = df.select(
        *KEYS, "tp", mean.alias("m"), values.alias("v"), F.count("tp").over(frame).alias("c")
    )
    mad = F.aggregate("v", F.lit(0.0), lambda acc, x: acc + F.abs(x - F.col("m"))) / n
    return df.select(
        *KEYS,
        F.when(F.col("c") == n, safe_div(F.col("tp") - F.col("m"), 0.015 * mad)).alias("cci"),
    )


def dmi(bars: DataFrame, n: int = 14, m: int = 6) -> DataFrame:
    """PDI, MDI over n bars; ADX as the m-bar mean of DX; ADXR."""
    up = F.col("high") - F.lag("high").over(series_window())
    dn = F.lag("low").over(series_window()) - F.col("low")
    df = true_range(bars).select(*KEYS, "tr", up.alias("up"), dn.alias("dn"))
    dmp = F.when(F.col("up").isNull() | F.col("dn").isNull(), None).when(
        (F.col("up") > 0) & (F.col("up") > F.col("dn")), F.col("up")
    ).otherwise(F.lit(0.0))
    dmm = F.when(F.col("up").isNull() | F.col("dn").isNull(), None).when(
        (F.col("dn") > 0) & (F.col("dn") > F.col("up")), F.col("dn")
    ).otherwise(F.lit(0.0))
    df = df.select(*KEYS, "tr", dmp.alias("dmp"), dmm.alias("dmm"))
    str_ = rolling_sum("tr", n, series_window())
    df = df.select(
        *KEYS,
        safe_div(100 * rolling_sum("dmp", n, series_window()), str_).alias("pdi"),
        safe_div(100 * rolling_sum("dmm", n, series_window()), str_).alias("mdi"),
    )
    dx = safe_div(100 * F.abs(F.col("pdi") - F.col("mdi")), F.col("pdi") + F.col("mdi"))
    df = df.select(*KEYS, "pdi", "mdi", dx.alias("dx"))
    df = df.select(*KEYS, "pdi", "mdi", rolling_mean("dx", m, series_window()).alias("adx"))
    return df.select(
        *KEYS, "pdi", "mdi", "adx", ((F.col("adx") + F.lag("adx", m).over(series_window())) / 2).alias("adxr")
    )


def rolling_regression(bars: DataFrame, n: int = 20) -> DataFrame:
    """Least-squares slope of close on bar number over n bars, and the
    fitted value at the current bar. Slope is shift-invariant in x, so the
    running bar number serves as x."""
    rn = F.row_number().over(series_window()).cast("double")
    df = bars.select(*KEYS, "close", rn.alias("x"))
    frame = trailing(series_window(), n)
    ok = F.count("close").over(frame) == n
    slope = F.regr_slope("close", "x").over(frame)
    icpt = F.regr_intercept("close", "x").over(frame)
    return df.select(
        *KEYS,
        F.when(ok, slope).alias("slope"),
        F.when(ok, icpt + slope * F.col("x")).alias("fitted"),
    )


def bars_since_extremes(bars: DataFrame, n: int = 25) -> DataFrame:
    """Bars since the highest high and lowest low of the last n+1 bars (the
    latest wins ties) and the Aroon lines derived from them."""
    rn = F.row_number().over(series_window())
    df = bars.select(*KEYS, "high", "low", rn.alias("rn"))
    frame = trailing(series_window(), n + 1)
    ok = F.count("high").over(frame) == n + 1
    hi = F.max(F.struct(F.col("high"), F.col("rn"))).over(frame)["rn"]
    lo = F.max(F.struct(-F.col("low"), F.col("rn"))).over(frame)["rn"]
    df = df.select(
        *KEYS,
        F.when(ok, F.col("rn") - hi).cast("int").alias("since_high"),
        F.when(ok, F.col("rn") - lo).cast("int").alias("since_low"),
    )
    return df.select(
        *KEYS, "since_high", "since_low",
        (100.0 * (n - F.col("since_high")) / n).alias("aroon_up"),
        (100.0 * (n - F.col("since_low")) / n).alias("aroon_down"),
    )


def raw_stochastic(bars: DataFrame, n: int = 9) -> DataFrame:
    """RSV = 100*(C - LLV L)/(HHV H - LLV L); 0 when the range is 0."""
    hh = rolling_max("high", n, series_window())
    ll = rolling_min("low", n, series_window())
    rsv = F.when(hh.isNotNull() & ll.isNotNull(), F.coalesce(safe_div(100 * (F.col("close") - ll), hh - ll), F.lit(0.0)))
    return bars.select(*KEYS, rsv.alias("rsv"))


__all__ = [
    "atr", "bars_since_extremes", "bollinger", "cci", "dmi", "full", "moving_averages",
    "obv", "raw_stochastic", "rolling_regression", "true_range", "vwap", "williams_r",
]
