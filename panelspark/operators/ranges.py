"""Extremes over stretches of any length, a different one for each bar.

A table of maxima over 1, 2, 4, ... bars answers every stretch with two
look-ups, so a history of n bars takes n log n memory and time, however long
the stretches are.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def stretch_maxima(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Largest of the last ``lengths[i]`` values up to ``i``; NaN where a length is not in 1 to i + 1 or a value is missing."""
    levels = [np.asarray(values, "float64")]
    while 2 ** len(levels) <= len(values):
        half = 2 ** (len(levels) - 1)
        levels.append(np.maximum(levels[-1][:-half], levels[-1][half:]))  # keeps NaN
    end = np.arange(len(values))
    found = np.full(len(values), np.nan)
    with np.errstate(invalid="ignore"):
        fits = (lengths >= 1) & (lengths <= end + 1)
    size = np.where(fits, lengths, 1).astype(np.int64)
    level = np.frexp(size)[1] - 1
    for k in np.unique(level[fits]):
        at = np.flatnonzero(fits & (level == k))
        found[at] = np.maximum(levels[k][at - size[at] + 1], levels[k][at - 2 ** k + 1])
    return found


def variable_extreme(bars: DataFrame, column: str, length: str | Column, name: str, highest: bool = True) -> DataFrame:
    """``sec_code, trade_date, name``: highest (or lowest) of the last ``length`` values, a length per bar.

    Null when the history is shorter than the length, the length is missing or
    below 1, or a value in the stretch is missing.
    """
    sign = 1 if highest else -1

    def find(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("trade_date", kind="stable")
        best = sign * stretch_maxima(sign * rows["_value"].to_numpy("float64", na_value=np.nan), rows["_length"].to_numpy("float64", na_value=np.nan))
        return pd.DataFrame({"sec_code": rows["sec_code"], "trade_date": rows["trade_date"], name: pd.Series(best, rows.index)})

    length = F.col(length) if isinstance(length, str) else length
    df = bars.select("sec_code", "trade_date", F.col(column).cast("double").alias("_value"), length.cast("double").alias("_length"))
    found = df.groupBy("sec_code").applyInPandas(find, f"sec_code string, trade_date date, `{name}` double")
    return found.withColumn(name, F.when(~F.isnan(name), F.col(name)))


def turnover_stretches(bars: DataFrame) -> DataFrame:
    """Per bar, the latest stretch in which the whole float changed hands.

    ``bars``: the fewest latest bars whose turnover rates add up to 1, with
    their ``highest`` high and ``lowest`` low, ``cost`` (mean close weighted by
    volume) and ``place`` of the close between the two. Rates that are null or
    negative count as 0; all is null where the history does not reach 1.
    """
    def find(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("trade_date", kind="stable")
        high, low, close, volume, rate = (rows[c].to_numpy("float64", na_value=np.nan) for c in ("high", "low", "close", "volume", "turnover_rate"))
        sales = np.where(volume > 0, volume, 0)
        before = np.r_[0.0, np.cumsum(np.where(rate > 0, rate, 0))]
        # the last start from which the rates add up to 1, compared at six decimals
        start = np.searchsorted(before, before[1:] - 1 + 5e-7, "right") - 1
        length = np.where(start >= 0, np.arange(1, len(rows) + 1) - start, np.nan)
        at, paid, sold = np.maximum(start, 0), np.r_[0.0, np.cumsum(close * sales)], np.r_[0.0, np.cumsum(sales)]
        top, bottom = stretch_maxima(high, length), -stretch_maxima(-low, length)
        with np.errstate(divide="ignore", invalid="ignore"):
            cost = np.where((start >= 0) & (sold[1:] > sold[at]), (paid[1:] - paid[at]) / (sold[1:] - sold[at]), np.nan)
            place = np.where(top > bottom, (close - bottom) / (top - bottom), np.nan)
        return pd.DataFrame({"sec_code": rows["sec_code"].to_numpy(), "trade_date": rows["trade_date"].to_numpy(), "bars": length, "highest": top, "lowest": bottom, "cost": cost, "place": place})

    values = ["bars", "highest", "lowest", "cost", "place"]
    found = bars.select("sec_code", "trade_date", "high", "low", "close", "volume", "turnover_rate").groupBy("sec_code").applyInPandas(
        find, "sec_code string, trade_date date, " + ", ".join(f"{v} double" for v in values))
    known = [F.when(~F.isnan(v), F.col(v)).alias(v) for v in values]
    return found.select("sec_code", "trade_date", known[0].cast("int").alias("bars"), *known[1:])
