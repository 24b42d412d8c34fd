"""Swing structure: turns, strokes and price zones per security.

The structure depends on the whole path (contained bars are merged in the
running direction before turns are found), so each security's bars are
walked once with ``applyInPandas``. Turns are emitted as append-only events
with the day they were confirmed, so no signal uses a bar before it exists.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Kernels travel with each task by value, so executors need not have this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STROKE_SCHEMA = (
    "sec_code string, turn_date date, kind string, value double, change double, length int, "
    "slope double, confirmed_at date"
)
ZONE_SCHEMA = "sec_code string, start_date date, end_date date, low double, high double, width double"


def _merge_contained(h: np.ndarray, lo: np.ndarray):
    """Merge bars contained in their neighbour, in the running direction.
    Returns merged (high, low, index of the bar holding the extreme, last
    original index)."""
    mh, ml, mi, last = [h[0]], [lo[0]], [0], [0]
    up = True
    for i in range(1, len(h)):
        ph, pl = mh[-1], ml[-1]
        contained = (h[i] <= ph and lo[i] >= pl) or (h[i] >= ph and lo[i] <= pl)
        if contained and len(mh) > 0:
            if up:
                nh, nl = max(ph, h[i]), max(pl, lo[i])
                ext = i if h[i] >= ph else mi[-1]
            else:
                nh, nl = min(ph, h[i]), min(pl, lo[i])
                ext = i if lo[i] <= pl else mi[-1]
            mh[-1], ml[-1], mi[-1], last[-1] = nh, nl, ext, i
        else:
            up = h[i] > ph
            mh.append(h[i])
            ml.append(lo[i])
            mi.append(i)
            last.append(i)
    return np.array(mh), np.array(ml), np.array(mi), np.array(last)


def _strokes(pdf: pd.DataFrame, min_gap: int) -> pd.DataFrame:
    pdf = pdf.sort_values("trade_date", kind="mergesort").reset_index(drop=True)
    code = pdf["sec_code"].iloc[0]
    dates = pdf["trade_date"].to_numpy()
    h = pdf["high"].to_numpy("float64")
    lo = pdf["low"].to_numpy("float64")
    if len(pdf) < 3:
        return pd.DataFrame(columns=STROKE_SCHEMA_COLS)
    mh, ml, mi, last = _merge_contained(h, lo)
    turns = []  # (merged index, kind, value, original index, confirmed original index)
    for k in range(1, len(mh) - 1):
        kind = None
        if mh[k] > mh[k - 1] and mh[k] > mh[k + 1]:
            kind, value = "top", mh[k]
        elif ml[k] < ml[k - 1] and ml[k] < ml[k + 1]:
            kind, value = "bottom", ml[k]
        if kind is None:
            continue
        cand = (k, kind, value, int(mi[k]), int(last[k + 1]))
        if not turns:
            turns.append(cand)
            continue
        pk, pkind, pval = turns[-1][0], turns[-1][1], turns[-1][2]
        if kind == pkind:
            better = value > pval if kind == "top" else value < pval
            if better:
                turns[-1] = cand
        elif k - pk >= min_gap and ((kind == "top" and value > pval) or (kind == "bottom" and value < pval)):
            turns.append(cand)
    rows = []
    prev = None
    for k, kind, value, oi, ci in turns:
        change = value - prev[2] if prev else None
        length = oi - prev[3] if prev else None
        rows.append((code, dates[oi], kind, value, change, length, change / length if prev and length else None, dates[ci]))
        prev = (k, kind, value, oi)
    if prev is not None:
        end = len(pdf) - 1
        cur = float(pdf["close"].iloc[end])
        length = end - prev[3]
        rows.append((code, dates[end], "current", cur, cur - prev[2], length, (cur - prev[2]) / length if length else None, dates[end]))
    out = pd.DataFrame(rows, columns=STROKE_SCHEMA_COLS)
    out["length"] = out["length"].astype("Int32")
    return out


STROKE_SCHEMA_COLS = ["sec_code", "turn_date", "kind", "value", "change", "length", "slope", "confirmed_at"]


def strokes(bars: DataFrame, min_gap: int = 4) -> DataFrame:
    """Confirmed swing turns per security: tops and bottoms of merged bars
    that alternate with at least ``min_gap`` merged bars between them (a
    more extreme turn of the same kind replaces the last one), each with its
    value, change and length from the previous turn, slope, and the day it
    was confirmed; plus one 'current' row for the move in progress."""
    return bars.select("sec_code", "trade_date", "high", "low", "close").groupBy("sec_code").applyInPandas(
        lambda pdf: _strokes(pdf, min_gap), STROKE_SCHEMA
    )


def _zones(pdf: pd.DataFrame) -> pd.DataFrame:
    pts = pdf[pdf["kind"] != "current"].sort_values("turn_date", kind="mergesort").reset_index(drop=True)
    rows = []
    i = 0
    while i + 3 < len(pts):
        a, b, c, d = (pts.loc[i + j] for j in range(4))
        low = max(min(a.value, b.value), min(c.value, d.value))
        high = min(max(a.value, b.value), max(c.value, d.value))
        if low < high:
            rows.append((a.sec_code, a.turn_date, d.turn_date, low, high, abs(high - low) / abs(low) if low else None))
            i += 3
        else:
            i += 1
    return pd.DataFrame(rows, columns=["sec_code", "start_date", "end_date", "low", "high", "width"])


def zones(stroke_points: DataFrame) -> DataFrame:
    """Price zones where legs one and three of four successive turns
    overlap; after a zone the next search starts at its last turn, else the
    window slides by one turn. width = |high - low| / |low|."""
    return stroke_points.groupBy("sec_code").applyInPandas(_zones, ZONE_SCHEMA)


MERGED_SCHEMA = (
    "sec_code string, start_date date, end_date date, known_at date, low double, high double, width double, "
    "level int, span int"
)


def _merge_zones(pdf: pd.DataFrame) -> pd.DataFrame:
    z = pdf.sort_values(["end_date", "start_date"], kind="mergesort").reset_index(drop=True)
    rows = []
    cur = None
    for r in z.itertuples(index=False):
        if cur is not None and r.low <= cur["high"] and cur["low"] <= r.high:
            cur = {
                **cur, "end_date": r.end_date, "known_at": r.known_at, "low": min(cur["low"], r.low),
                "high": max(cur["high"], r.high), "level": cur["level"] + 1, "span": cur["span"] + r.span,
            }
        else:
            cur = {
                "start_date": r.start_date, "end_date": r.end_date, "known_at": r.known_at, "low": r.low,
                "high": r.high, "level": 1, "span": r.span,
            }
        width = abs(cur["high"] - cur["low"]) / abs(cur["low"]) if cur["low"] else None
        rows.append((r.sec_code, cur["start_date"], cur["end_date"], cur["known_at"], cur["low"], cur["high"],
                     width, cur["level"], cur["span"]))
    return pd.DataFrame(rows, columns=[c.split()[0] for c in MERGED_SCHEMA.split(", ")])


def merged_zones(zone_rows: DataFrame) -> DataFrame:
    """Successive zones of a security merged while their price ranges
    overlap: the union range, how many zones it holds (``level``) and their
    summed ``span`` in bars. One row per zone with the merged zone as it
    stands after that zone, known from ``known_at``. ``zone_rows`` has the
    zone columns plus ``known_at`` and ``span``; a security has a few
    zones a year, so one group is small."""
    return zone_rows.groupBy("sec_code").applyInPandas(_merge_zones, MERGED_SCHEMA)


#: Zone classes: a merged zone is narrow at width <= 0.4; its level is low
#: at <= 3 merged zones; a midpoint move above +0.5 is a big rise.
NARROW_WIDTH = 0.4
LOW_LEVEL = 3
BIG_MOVE = 0.5

STATE_SCHEMA = "sec_code string, known_at date, end_date date, good boolean, trending boolean"


def _zone_states(pdf: pd.DataFrame) -> pd.DataFrame:
    z = pdf.sort_values(["known_at", "end_date"], kind="mergesort").reset_index(drop=True)
    recent: list = []
    rows = []
    for r in z.itertuples(index=False):
        state = (r.low, r.high, r.width, r.level)
        if recent and r.low <= recent[-1][1] and recent[-1][0] <= r.high:
            recent[-1] = state
        else:
            recent = (recent + [state])[-5:]
        good = trending = None
        if len(recent) == 5:
            mids = [(a + b) / 2 for a, b, _, _ in recent]
            big_up = [bool(m0) and (m1 - m0) / m0 > BIG_MOVE for m0, m1 in zip(mids, mids[1:])]
            narrow = [w is not None and not np.isnan(w) and w <= NARROW_WIDTH for _, _, w, _ in recent]
            low_level = recent[4][3] <= LOW_LEVEL
            good = not any(big_up) and narrow[3] and narrow[4] and not low_level
            trending = not any(big_up[:3]) and narrow[3] and narrow[4] and low_level
        rows.append((r.sec_code, r.known_at, r.end_date, good, trending))
    return pd.DataFrame(rows, columns=["sec_code", "known_at", "end_date", "good", "trending"])


def zone_states(merged: DataFrame) -> DataFrame:
    """After each merged-zone update, classify the last five merged zones
    (an update that overlaps the latest one replaces it). ``good``: no big
    rise between them, the last two narrow and the last above the low
    level; ``trending``: no big rise before the last move, the last two
    narrow and the last at the low level. Null until five zones exist."""
    return merged.groupBy("sec_code").applyInPandas(_zone_states, STATE_SCHEMA)


SEGMENT_SCHEMA = (
    "sec_code string, turn_date date, confirmed_at date, direction string, value double, change double, "
    "bars int, slope double"
)


def _segments(pdf: pd.DataFrame) -> pd.DataFrame:
    pts = pdf[pdf["kind"] != "current"].sort_values("turn_date", kind="mergesort").reset_index(drop=True)
    rows = []
    window: list = []
    state = None
    prev = None
    for r in pts.itertuples(index=False):
        window.append(r)
        if len(window) < 4:
            continue
        a, b, c, d = window
        if a.kind == "top":
            lo1, hi1, lo3, hi3, found = b.value, a.value, d.value, c.value, "down"
        else:
            lo1, hi1, lo3, hi3, found = a.value, b.value, c.value, d.value, "up"
        new = found if max(lo1, lo3) <= min(hi1, hi3) else state
        if new != state:
            state = new
            change = bars = slope = None
            if prev is not None:
                change = (a.value - prev[1]) / abs(prev[1]) if prev[1] else None
                bars = int(a.bar - prev[0])
                slope = change / bars if change is not None and bars else None
            # The segment is known once the fourth turn is confirmed.
            rows.append((a.sec_code, a.turn_date, d.confirmed_at, state, a.value, change, bars, slope))
            prev = (a.bar, a.value)
            window = window[-1:]
        else:
            window = window[1:]
    return pd.DataFrame(rows, columns=[c.split()[0] for c in SEGMENT_SCHEMA.split(", ")])


def segments(turns: DataFrame) -> DataFrame:
    """Segments from confirmed turns: four successive turns start a segment
    at their first turn when the ranges of strokes one and three overlap
    and the direction this implies (down after a top, up after a bottom)
    differs from the current one; then only the last turn is kept, else
    the window slides by one turn. Each segment point carries its value and
    the change, bars and slope from the previous one, and the day it became
    known. ``turns`` are stroke rows with a ``bar`` number."""
    return turns.groupBy("sec_code").applyInPandas(_segments, SEGMENT_SCHEMA)

