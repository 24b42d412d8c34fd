"""Recurrences that no window aggregate expresses exactly.

An exponential average depends on every earlier bar, so it is computed per
security with ``groupBy("sec_code").applyInPandas``: Spark shuffles bars by
security and hands each task one security's history sorted by date, which
the vectorised pandas ``ewm`` kernel walks once. A security's history is
bounded by the trading calendar (about 250 bars a year), so one group always
fits a task. Only the key, the date and the inputs cross to Python.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyspark import cloudpickle

# Kernels travel with each task by value, so executors need not have this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KEYS = ["sec_code", "trade_date"]


def _ema(x: pd.Series, alpha: float) -> pd.Series:
    """y1 = x1; y = alpha*x + (1-alpha)*y[1] (leading nulls skipped)."""
    return x.ewm(alpha=alpha, adjust=False).mean()


def _sorted(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.sort_values("trade_date", kind="mergesort").reset_index(drop=True)


# --------------------------------------------------------------------- MACD

def _macd_kernel(fast: int, slow: int, signal: int):
    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = _sorted(pdf)
        c = pdf["close"].astype("float64")
        diff = _ema(c, 2 / (fast + 1)) - _ema(c, 2 / (slow + 1))
        dea = _ema(diff, 2 / (signal + 1))
        macd = 2 * (diff - dea)
        warm = np.arange(len(pdf)) < slow - 1
        diff = diff.mask(warm)
        dea = dea.mask(warm)
        macd = macd.mask(warm)
        known = diff.notna() & dea.notna()
        live = pd.Series(np.where(diff > dea, 1, -1), dtype="Int32").where(known)
        bull = pd.Series((diff > 0) & (dea > 0), dtype="boolean").where(known)
        return pd.DataFrame({
            "sec_code": pdf["sec_code"], "trade_date": pdf["trade_date"],
            "diff": diff, "dea": dea, "macd": macd, "live": live, "bull": bull,
        })
    return kernel


def macd(bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9) -> DataFrame:
    """diff = EMA(C, fast) - EMA(C, slow); dea = EMA(diff, signal);
    macd = 2*(diff - dea). Null on the first slow-1 bars, which still seed
    the averages. live = 1 if diff > dea else -1; bull = diff > 0 and dea > 0.
    """
    return bars.select(*KEYS, "close").groupBy("sec_code").applyInPandas(
        _macd_kernel(fast, slow, signal),
        "sec_code string, trade_date date, diff double, dea double, macd double, live int, bull boolean",
    )


# ---------------------------------------------------------------------- KDJ

def _kdj_kernel(m1: int, m2: int):
    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = _sorted(pdf)
        k = _ema(pdf["rsv"].astype("float64"), 1 / m1)
        d = _ema(k, 1 / m2)
        return pd.DataFrame({
            "sec_code": pdf["sec_code"], "trade_date": pdf["trade_date"],
            "k": k, "d": d, "j": 3 * k - 2 * d,
        })
    return kernel


def kdj(rsv: DataFrame, m1: int = 3, m2: int = 3) -> DataFrame:
    """K smooths RSV and D smooths K with weight 1/m, seeded by the first
    RSV; J = 3K - 2D. ``rsv`` has sec_code, trade_date, rsv."""
    return rsv.groupBy("sec_code").applyInPandas(
        _kdj_kernel(m1, m2), "sec_code string, trade_date date, k double, d double, j double"
    )


# ---------------------------------------------------------------------- RSI

def _rsi_kernel(lengths):
    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = _sorted(pdf)
        c = pdf["close"].astype("float64")
        d = c.diff()
        out = {"sec_code": pdf["sec_code"], "trade_date": pdf["trade_date"]}
        idx = np.arange(len(pdf))
        for n in lengths:
            gain = _ema(d.clip(lower=0), 1 / n)
            move = _ema(d.abs(), 1 / n)
            r = (100 * gain / move.where(move != 0)).round(3)
            out[f"rsi{n}"] = r.mask(idx < n)
        return pd.DataFrame(out)
    return kernel


def rsi(bars: DataFrame, lengths=(6, 12, 24)) -> DataFrame:
    """100 * smoothed gain / smoothed absolute move (weight 1/N, seeded by
    the first change), 3 dp; null in the first N bars or when move is 0."""
    schema = "sec_code string, trade_date date, " + ", ".join(f"rsi{n} double" for n in lengths)
    return bars.select(*KEYS, "close").groupBy("sec_code").applyInPandas(_rsi_kernel(lengths), schema)


# ------------------------------------------------------- parabolic SAR

def _sar_kernel(step: float, cap: float):
    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = _sorted(pdf)
        h = pdf["high"].to_numpy("float64")
        lo = pdf["low"].to_numpy("float64")
        n = len(pdf)
        sar = np.full(n, np.nan)
        side = np.zeros(n, dtype="int32")
        if n >= 2:
            long = h[1] >= h[0]
            ep = h[1] if long else lo[1]
            s = lo[0] if long else h[0]
            af = step
            sar[1], side[1] = s, 1 if long else -1
            for i in range(2, n):
                s = s + af * (ep - s)
                if long:
                    s = min(s, lo[i - 1], lo[i - 2])
                    if lo[i] < s:
                        long, s, ep, af = False, ep, lo[i], step
                    elif h[i] > ep:
                        ep, af = h[i], min(af + step, cap)
                else:
                    s = max(s, h[i - 1], h[i - 2])
                    if h[i] > s:
                        long, s, ep, af = True, ep, h[i], step
                    elif lo[i] < ep:
                        ep, af = lo[i], min(af + step, cap)
                sar[i], side[i] = s, 1 if long else -1
        return pd.DataFrame({
            "sec_code": pdf["sec_code"], "trade_date": pdf["trade_date"],
            "sar": sar, "side": pd.Series(side, dtype="Int32").where(~np.isnan(sar)),
        })
    return kernel


def parabolic_sar(bars: DataFrame, step: float = 0.02, cap: float = 0.2) -> DataFrame:
    """Parabolic stop with a running extreme: the stop moves toward the
    extreme by an acceleration that grows by ``step`` on each new extreme up
    to ``cap``; it never enters the last two bars' range and flips side on
    the bar that breaches it, restarting at the old extreme. side is 1 long,
    -1 short; the first bar has no stop."""
    return bars.select(*KEYS, "high", "low").groupBy("sec_code").applyInPandas(
        _sar_kernel(step, cap), "sec_code string, trade_date date, sar double, side int"
    )


# ---------------------------------------------------------------- supertrend

def _trailing_stops(middle: np.ndarray, reach: np.ndarray, close: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A stop that trails the price at ``reach`` from the middle, and its side: 1 below, -1 above.

    On its side the stop never moves away from the price. The bar whose close
    passes it starts a new stop on the other side.
    """
    stop, side = np.full(len(close), np.nan), np.zeros(len(close), "int32")
    at, now = int(np.isnan(reach).sum()), 1
    while at < len(close):
        line = np.maximum.accumulate(now * middle[at:] - reach[at:])
        held = int(np.argmax(np.r_[now * close[at:] < line, True]))
        stop[at:at + held], side[at:at + held] = now * line[:held], now
        at, now = at + held, -now
    return stop, side


def supertrend(bars: DataFrame, n: int = 10, mult: float = 3.0) -> DataFrame:
    """Bands at the high-low midpoint plus and minus ``mult`` mean true ranges
    of ``n`` bars, and the trailing stop made of them: under the price while
    ``direction`` is 1, over it while -1. It starts under the price on bar
    ``n``; all values are null before."""
    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = _sorted(pdf)
        high, low, close = (pdf[c].astype("float64") for c in ("high", "low", "close"))
        span = np.fmax(high, close.shift()) - np.fmin(low, close.shift())
        reach, middle = (mult * span.rolling(n).mean()).to_numpy(), ((high + low) / 2).to_numpy()
        stop, side = _trailing_stops(middle, reach, close.to_numpy())
        return pd.DataFrame({
            "sec_code": pdf["sec_code"], "trade_date": pdf["trade_date"], "upper": middle + reach, "lower": middle - reach,
            "supertrend": stop, "direction": pd.Series(side, dtype="Int32").where(side != 0),
        })

    found = bars.select(*KEYS, "high", "low", "close").groupBy("sec_code").applyInPandas(
        kernel, "sec_code string, trade_date date, upper double, lower double, supertrend double, direction int")
    return found.select(*KEYS, *(F.when(~F.isnan(c), F.col(c)).alias(c) for c in ("upper", "lower", "supertrend")), "direction")
