"""Studies and window primitives against brute-force loops over a small
hand-built panel: two securities of different lengths, one of them with a
flat bar (high = low) and one too short for the longer frames."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelspark.functions import windows as wf
from panelspark.functions.columns import series_window
from panelspark.operators import oscillators as osc

SCHEMA = "sec_code string, trade_date date, open double, high double, low double, close double, volume double, turnover_rate double"


def _series(seed: int, n: int, flat_at: int | None = None):
    rng = np.random.default_rng(seed)
    close = np.round(10 + np.cumsum(rng.normal(0, 0.3, n)), 2)
    high = np.round(close + rng.uniform(0.01, 0.5, n), 2)
    low = np.round(close - rng.uniform(0.01, 0.5, n), 2)
    open_ = np.round(np.clip(close + rng.normal(0, 0.2, n), low, high), 2)
    volume = rng.integers(1000, 5000, n).astype(float)
    turnover = np.round(rng.uniform(0.05, 0.4, n), 3)
    if flat_at is not None:
        open_[flat_at] = high[flat_at] = low[flat_at] = close[flat_at]
    return open_, high, low, close, volume, turnover


PANEL = {"A.SH": _series(1, 70), "B.SZ": _series(2, 12, flat_at=5)}
START = dt.date(2024, 1, 1)


@pytest.fixture(scope="module")
def bars(spark):
    rows = []
    for code, (o, h, lo, c, v, t) in PANEL.items():
        for i in range(len(c)):
            rows.append((code, START + dt.timedelta(days=i), float(o[i]), float(h[i]), float(lo[i]), float(c[i]), float(v[i]), float(t[i])))
    return spark.createDataFrame(rows, SCHEMA)


def _got(df, col):
    out = {}
    for r in df.collect():
        out.setdefault(r.sec_code, {})[(r.trade_date - START).days] = r[col]
    return {k: [v[i] for i in range(len(v))] for k, v in out.items()}


def _check(got, want, rel=1e-9):
    assert len(got) == len(want)
    for i, (g, w) in enumerate(zip(got, want)):
        wnan = w is None or (isinstance(w, float) and math.isnan(w))
        if wnan:
            assert g is None or (isinstance(g, float) and math.isnan(g)), (i, g, w)
        else:
            assert g is not None and abs(g - w) <= rel * max(1.0, abs(w)), (i, g, w)


def _frame(x, i, n):
    return x[i - n + 1:i + 1] if i >= n - 1 else None


def _mean(x, n):
    return [float(np.mean(_frame(x, i, n))) if i >= n - 1 and not np.isnan(_frame(x, i, n)).any() else math.nan for i in range(len(x))]


def _wma(x, n):
    w = np.arange(1, n + 1)
    return [float(np.dot(_frame(x, i, n), w) / w.sum()) if i >= n - 1 and not np.isnan(_frame(x, i, n)).any() else math.nan for i in range(len(x))]


def _ema(x, span):
    a = 2 / (span + 1)
    y = np.full(len(x), math.nan)
    prev = math.nan
    for i, xi in enumerate(x):
        if math.isnan(xi):
            y[i] = prev
            continue
        prev = xi if math.isnan(prev) else a * xi + (1 - a) * prev
        y[i] = prev
    return y


def _lag(x, k=1):
    if k >= len(x):
        return np.full(len(x), math.nan)
    return np.concatenate([np.full(k, math.nan), x[:-k]]) if k else x


def _tr(h, lo, c):
    pc = _lag(c)
    tr = np.maximum(np.maximum(h - lo, np.abs(h - pc)), np.abs(lo - pc))
    return tr


@pytest.mark.parametrize("code", list(PANEL))
def test_window_studies(spark, bars, code):
    o, h, lo, c, v, _ = PANEL[code]
    b = bars.where(F.col("sec_code") == code)
    # EMV
    rng = h - lo
    vol = np.array(_mean(v, 14)) / v
    mid = 100 * (h + lo - _lag(h + lo)) / (h + lo)
    e = np.array(_mean(mid * vol * rng / np.array(_mean(rng, 14)), 14))
    _check(_got(osc.emv(b), "emv")[code], list(e))
    _check(_got(osc.emv(b), "emv_ma")[code], _mean(e, 9))
    # mass index
    a = np.array(_mean(rng, 9))
    r = a / np.array(_mean(a, 9))
    mass = [float(np.sum(_frame(r, i, 25))) if i >= 24 and not np.isnan(_frame(r, i, 25)).any() else math.nan for i in range(len(r))]
    _check(_got(osc.mass_index(b), "mass")[code], mass)
    # Hull average and Coppock use linear weights
    raw = 2 * np.array(_wma(c, 10)) - np.array(_wma(c, 20))
    _check(_got(osc.hull_average(b), "hma")[code], _wma(raw, 4))
    def roc(k):
        return 100 * (c - _lag(c, k)) / _lag(c, k)

    _check(_got(osc.coppock(b), "coppock")[code], _wma(roc(14) + roc(11), 10))


def _flat_bars(spark, highs, lows):
    """Made-up bars of one security, a day each; the close is the low."""
    rows = [("X.SH", START + dt.timedelta(i), float(h), float(lo), float(lo)) for i, (h, lo) in enumerate(zip(highs, lows))]
    return spark.createDataFrame(rows, "sec_code string, trade_date date, high double, low double, close double")


def test_window_primitives(spark, bars):
    w = series_window()
    df = bars.select(
        "sec_code", "trade_date", "close", "high", "low",
        wf.weighted_average("close", 5, w).alias("wma"),
        wf.mean_abs_deviation("close", 5, w).alias("mad"),
        wf.bars_since_extreme("high", 6, w).alias("since_hi"),
        wf.count_true(F.col("close") > F.lag("close").over(w), 4, w).alias("ups"),
        wf.held_between(F.col("close") > 10, 3, 1, w).alias("held"),
        wf.value_when(F.col("close") > F.col("open"), "close", w).alias("last_up"),
        wf.nth_last("close", 2, "sec_code", "trade_date").alias("second_last"),
        wf.rebase("close", 100.0, "sec_code", "trade_date").alias("rebased"),
        wf.range_overlap("high", "low", 3, w).alias("band"),
        wf.pct_change("close", 2, w).alias("chg2"),
    )
    df = wf.bars_since(df, F.col("close") > 11, w, "since_hot")
    df = wf.bars_since_first(df, F.col("close") > 11, 5, w, "since_first")
    df = wf.streak_length(df, F.col("close") > F.lag("close").over(w), w, "run")
    rows = {}
    for r in df.collect():
        rows.setdefault(r.sec_code, {})[(r.trade_date - START).days] = r
    for code, (o, h, lo, c, v, _) in PANEL.items():
        got = rows[code]
        n = len(c)
        _check([got[i].wma for i in range(n)], _wma(c, 5))
        for i in range(n):
            r = got[i]
            if i >= 4:
                f = c[i - 4:i + 1]
                assert r.mad == pytest.approx(float(np.mean(np.abs(f - f.mean()))))
            else:
                assert r.mad is None
            if i >= 3:
                assert r.ups == sum(1 for j in range(i - 3, i + 1) if j > 0 and c[j] > c[j - 1])
            else:
                assert r.ups is None
            if i >= 5:
                f = list(h[i - 5:i + 1])
                assert r.since_hi == list(reversed(f)).index(max(f))
            assert r.held == (i >= 3 and all(c[j] > 10 for j in range(i - 3, i)))
            ups = [j for j in range(i + 1) if c[j] > o[j]]
            assert r.last_up == (c[ups[-1]] if ups else None)
            assert r.second_last == c[n - 2]
            first = next(x for x in c if x != 0)
            assert r.rebased == pytest.approx(c[i] * 100.0 / first)
            if i >= 2:
                bl, bh = max(lo[i - 2:i + 1]), min(h[i - 2:i + 1])
                assert (r.band.low, r.band.high) == ((bl, bh) if bl <= bh else (0.0, 0.0))
                assert r.chg2 == pytest.approx((c[i] - c[i - 2]) / c[i - 2])
            else:
                assert r.band is None
            hot = [j for j in range(i + 1) if c[j] > 11]
            assert r.since_hot == (i - hot[-1] if hot else i + 1)
            in_frame = [j for j in range(max(0, i - 4), i + 1) if c[j] > 11]
            assert r.since_first == (i - in_frame[0] if i >= 4 and in_frame else 0)
            k = 0
            while k < i and c[i - k] > c[i - k - 1]:
                k += 1
            assert r.run == k
