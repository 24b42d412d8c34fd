"""Technical studies that are pure window programs over daily bars.

Every study takes bars with ``sec_code, trade_date, open, high, low,
close, volume`` and returns the keys with its lines. Frames run per
security in bar order, so all of them repartition bars once on
``sec_code`` and stay inside JVM window operators; a study built on
another (a mean of a rolling sum, a weighted mean of a weighted mean) is a
second window pass over the same partitioning, not a second shuffle.

Rolling values are null until their frame holds n non-null inputs. A
comparison with a missing side counts as false; a zero divisor gives null.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions.columns import (
    rolling_max,
    rolling_mean,
    rolling_min,
    rolling_sum,
    round_half_even,
    safe_div,
    series_window,
    strict_greatest,
)
from panelspark.functions.windows import count_true, running, weighted_average
from panelspark.operators.indicators import prefix_means, true_range

KEYS = ["sec_code", "trade_date"]


def _w():
    return series_window()


def _lag(c: str | Column, n: int = 1) -> Column:
    return F.lag(c, n).over(_w())


def _round3(c: Column) -> Column:
    return round_half_even(c, 3)


def _tp() -> Column:
    return (F.col("high") + F.col("low") + F.col("close")) / 3


def _positive_part(c: Column) -> Column:
    """max(0, c), null when c is."""
    return F.when(c.isNotNull(), F.greatest(c, F.lit(0.0)))


def bias(bars: DataFrame, lengths: Sequence[int] = (6, 12, 24)) -> DataFrame:
    """Percent distance of the close from each n-bar mean, 3 dp."""
    df = prefix_means(bars.select(*KEYS, "close"), "close", lengths, "_m")
    return df.select(
        *KEYS,
        *[_round3(safe_div(F.col("close") - F.col(f"_m{n}"), F.col(f"_m{n}")) * 100).alias(f"bias{n}") for n in lengths],
    )


def psy(bars: DataFrame, n: int = 12, m: int = 6) -> DataFrame:
    """Percent of the last n bars that closed higher than the bar before,
    and its m-bar mean; both 3 dp."""
    rising = F.col("close") > _lag("close")
    df = bars.select(*KEYS, (count_true(rising, n, _w()) / n * 100).alias("_psy"))
    return df.select(
        *KEYS, _round3(F.col("_psy")).alias("psy"), _round3(rolling_mean("_psy", m, _w())).alias("psy_ma")
    )


def bbi(bars: DataFrame, lengths: Sequence[int] = (3, 6, 12, 20)) -> DataFrame:
    """Mean of the close's moving averages over the given lengths."""
    means = [rolling_mean("close", n, _w()) for n in lengths]
    total = means[0]
    for m in means[1:]:
        total = total + m
    return bars.select(*KEYS, (total / len(lengths)).alias("bbi"))


def donchian(bars: DataFrame, n: int = 20) -> DataFrame:
    """Highest high, lowest low and their midpoint over n bars."""
    df = bars.select(*KEYS, rolling_max("high", n, _w()).alias("upper"), rolling_min("low", n, _w()).alias("lower"))
    return df.select(*KEYS, "upper", ((F.col("upper") + F.col("lower")) / 2).alias("mid"), "lower")


def volume_ratio(bars: DataFrame, n: int = 26) -> DataFrame:
    """100 x volume on rising bars over volume on flat or falling bars,
    summed over n bars; the first bar counts on neither side."""
    prev = _lag("close")
    up = F.when(F.coalesce(F.col("close") > prev, F.lit(False)), F.col("volume")).otherwise(0.0)
    down = F.when(F.coalesce(F.col("close") <= prev, F.lit(False)), F.col("volume")).otherwise(0.0)
    df = bars.select(*KEYS, up.alias("_u"), down.alias("_d"))
    return df.select(*KEYS, (safe_div(rolling_sum("_u", n, _w()), rolling_sum("_d", n, _w())) * 100).alias("vr"))


def cr(bars: DataFrame, n: int = 20) -> DataFrame:
    """100 x sum of max(0, H - TP[1]) over sum of max(0, TP[1] - L)."""
    mid = _lag(F.col("high") + F.col("low") + F.col("close")) / 3
    df = bars.select(*KEYS, _positive_part(F.col("high") - mid).alias("_u"), _positive_part(mid - F.col("low")).alias("_d"))
    return df.select(*KEYS, (safe_div(rolling_sum("_u", n, _w()), rolling_sum("_d", n, _w())) * 100).alias("cr"))


def emv(bars: DataFrame, n: int = 14, m: int = 9) -> DataFrame:
    """Ease of movement: the n-bar mean of the midpoint move (percent of
    H+L) scaled by relative volume and relative range, and its m-bar mean."""
    hl = F.col("high") + F.col("low")
    rng = F.col("high") - F.col("low")
    df = bars.select(
        *KEYS,
        safe_div(rolling_mean("volume", n, _w()), F.col("volume")).alias("_vol"),
        safe_div(100 * (hl - _lag(hl)), hl).alias("_mid"),
        rng.alias("_rng"),
        rolling_mean(rng, n, _w()).alias("_mrng"),
    )
    df = df.select(*KEYS, safe_div(F.col("_mid") * F.col("_vol") * F.col("_rng"), F.col("_mrng")).alias("_e"))
    df = df.select(*KEYS, rolling_mean("_e", n, _w()).alias("emv"))
    return df.select(*KEYS, "emv", rolling_mean("emv", m, _w()).alias("emv_ma"))


def dpo(bars: DataFrame, n: int = 20, shift: int = 10, m: int = 6) -> DataFrame:
    """Close minus the n-bar mean as it was ``shift`` bars earlier, and its
    m-bar mean."""
    df = bars.select(*KEYS, "close", rolling_mean("close", n, _w()).alias("_ma"))
    df = df.select(*KEYS, (F.col("close") - _lag("_ma", shift)).alias("dpo"))
    return df.select(*KEYS, "dpo", rolling_mean("dpo", m, _w()).alias("dpo_ma"))


def brar(bars: DataFrame, n: int = 26) -> DataFrame:
    """AR = 100 x sum(H - O) / sum(O - L); BR = the same against the
    previous close with each term floored at 0."""
    pc = _lag("close")
    df = bars.select(
        *KEYS,
        (F.col("high") - F.col("open")).alias("_ho"),
        (F.col("open") - F.col("low")).alias("_ol"),
        _positive_part(F.col("high") - pc).alias("_hc"),
        _positive_part(pc - F.col("low")).alias("_cl"),
    )
    return df.select(
        *KEYS,
        (safe_div(rolling_sum("_ho", n, _w()), rolling_sum("_ol", n, _w())) * 100).alias("ar"),
        (safe_div(rolling_sum("_hc", n, _w()), rolling_sum("_cl", n, _w())) * 100).alias("br"),
    )


def dfma(bars: DataFrame, short: int = 10, long: int = 50, m: int = 10) -> DataFrame:
    """Difference of the short and long close means, and its m-bar mean."""
    df = bars.select(*KEYS, (rolling_mean("close", short, _w()) - rolling_mean("close", long, _w())).alias("dif"))
    return df.select(*KEYS, "dif", rolling_mean("dif", m, _w()).alias("dif_ma"))


def momentum(bars: DataFrame, n: int = 12, m: int = 6) -> DataFrame:
    """Change of the close over n bars, absolute (mtm) and in percent
    (roc), each with its m-bar mean."""
    base = _lag("close", n)
    df = bars.select(*KEYS, (F.col("close") - base).alias("mtm"), safe_div(100 * (F.col("close") - base), base).alias("roc"))
    return df.select(
        *KEYS, "mtm", rolling_mean("mtm", m, _w()).alias("mtm_ma"), "roc", rolling_mean("roc", m, _w()).alias("roc_ma")
    )


def mass_index(bars: DataFrame, n1: int = 9, n2: int = 25, m: int = 6) -> DataFrame:
    """Sum over n2 bars of the range's n1-bar mean over that mean's own
    n1-bar mean, and its m-bar mean."""
    df = bars.select(*KEYS, rolling_mean(F.col("high") - F.col("low"), n1, _w()).alias("_a"))
    df = df.select(*KEYS, safe_div(F.col("_a"), rolling_mean("_a", n1, _w())).alias("_r"))
    df = df.select(*KEYS, rolling_sum("_r", n2, _w()).alias("mass"))
    return df.select(*KEYS, "mass", rolling_mean("mass", m, _w()).alias("mass_ma"))


def mfi(bars: DataFrame, n: int = 14) -> DataFrame:
    """Money flow index: 100 x money flow on rising typical price over the
    flow on rising plus falling typical price, summed over n bars."""
    tp = _tp()
    prev = _lag(tp)
    flow = tp * F.col("volume")
    up = F.when(F.coalesce(tp > prev, F.lit(False)), flow).otherwise(0.0)
    down = F.when(F.coalesce(tp < prev, F.lit(False)), flow).otherwise(0.0)
    df = bars.select(*KEYS, up.alias("_u"), down.alias("_d"))
    df = df.select(*KEYS, rolling_sum("_u", n, _w()).alias("_su"), rolling_sum("_d", n, _w()).alias("_sd"))
    return df.select(*KEYS, safe_div(100 * F.col("_su"), F.col("_su") + F.col("_sd")).alias("mfi"))


def asi(bars: DataFrame, n: int = 26, m: int = 10) -> DataFrame:
    """Accumulation swing index: the n-bar sum of the swing index
    16 x (C - O[1] + (C - O)/2) x max(a, b) / R, and its m-bar mean.
    a = |H - C[1]|, b = |L - C[1]|, c = |H - L[1]|, d = |C[1] - O[1]|;
    R = a + b/2 + d/4 when a is strictly largest, b + a/2 + d/4 when b
    is, else c + d/4."""
    lc, lo, ll = _lag("close"), _lag("open"), _lag("low")
    df = bars.select(
        *KEYS, "close", "open",
        F.abs(F.col("high") - lc).alias("_a"), F.abs(F.col("low") - lc).alias("_b"),
        F.abs(F.col("high") - ll).alias("_c"), F.abs(lc - lo).alias("_dd"),
        (F.col("close") - lo + (F.col("close") - F.col("open")) / 2).alias("_x"),
    )
    a, b, c, d = F.col("_a"), F.col("_b"), F.col("_c"), F.col("_dd")
    r = (
        F.when(F.coalesce((a > b) & (a > c), F.lit(False)), a + b / 2 + d / 4)
        .when(F.coalesce((b > c) & (b > a), F.lit(False)), b + a / 2 + d / 4)
        .otherwise(c + d / 4)
    )
    si = safe_div(16 * F.col("_x"), r) * strict_greatest(a, b)
    df = df.select(*KEYS, si.alias("_si"))
    df = df.select(*KEYS, rolling_sum("_si", n, _w()).alias("asi"))
    return df.select(*KEYS, "asi", rolling_mean("asi", m, _w()).alias("asit"))


def vortex(bars: DataFrame, n: int = 14) -> DataFrame:
    """Sum of |H - L[1]| and of |L - H[1]| over the sum of true range."""
    df = true_range(bars).select(
        *KEYS, "tr", F.abs(F.col("high") - _lag("low")).alias("_p"), F.abs(F.col("low") - _lag("high")).alias("_m")
    )
    s = rolling_sum("tr", n, _w())
    return df.select(
        *KEYS,
        safe_div(rolling_sum("_p", n, _w()), s).alias("vi_plus"),
        safe_div(rolling_sum("_m", n, _w()), s).alias("vi_minus"),
    )


def hull_average(bars: DataFrame, n: int = 20) -> DataFrame:
    """WMA(2 WMA(C, n/2) - WMA(C, n), sqrt n), lengths rounded down."""
    half, root = int(n / 2), int(math.sqrt(n))
    raw = 2 * weighted_average("close", half, _w()) - weighted_average("close", n, _w())
    df = bars.select(*KEYS, raw.alias("_raw"))
    return df.select(*KEYS, weighted_average("_raw", root, _w()).alias("hma"))


def cmf(bars: DataFrame, n: int = 20) -> DataFrame:
    """Chaikin money flow: volume-weighted mean over n bars of the close's
    place in its range, ((C - L) - (H - C)) / (H - L); a flat or
    incomplete bar counts 0."""
    place = F.coalesce(
        safe_div((F.col("close") - F.col("low")) - (F.col("high") - F.col("close")), F.col("high") - F.col("low")),
        F.lit(0.0),
    )
    df = bars.select(*KEYS, (place * F.col("volume")).alias("_mv"), "volume")
    return df.select(*KEYS, safe_div(rolling_sum("_mv", n, _w()), rolling_sum("volume", n, _w())).alias("cmf"))


def pvt(bars: DataFrame) -> DataFrame:
    """Price-volume trend: running sum of the close's relative change
    times volume, the first bar (and any unknown change) adding 0."""
    change = F.coalesce(safe_div(F.col("close") - _lag("close"), _lag("close")), F.lit(0.0))
    df = bars.select(*KEYS, (change * F.col("volume")).alias("_pv"))
    return df.select(*KEYS, F.sum("_pv").over(running(_w())).alias("pvt"))


def choppiness(bars: DataFrame, n: int = 14) -> DataFrame:
    """100 log10(sum of true range / (HHV H - LLV L)) / log10 n."""
    df = true_range(bars).select(
        *KEYS, rolling_sum("tr", n, _w()).alias("_s"),
        (rolling_max("high", n, _w()) - rolling_min("low", n, _w())).alias("_r"),
    )
    ratio = safe_div(F.col("_s"), F.col("_r"))
    return df.select(*KEYS, F.when(ratio > 0, 100 * F.log10(ratio) / math.log10(n)).alias("chop"))


def ulcer_index(bars: DataFrame, n: int = 14) -> DataFrame:
    """Root mean square over n bars of the percent drawdown from the
    n-bar closing high."""
    hi = rolling_max("close", n, _w())
    df = bars.select(*KEYS, (safe_div(F.col("close") - hi, hi) * 100).alias("_dd"))
    return df.select(*KEYS, F.sqrt(rolling_sum(F.col("_dd") * F.col("_dd"), n, _w()) / n).alias("ui"))


def cmo(bars: DataFrame, n: int = 14) -> DataFrame:
    """Chande momentum: 100 (gains - losses) / (gains + losses) over n
    bars; the first bar adds nothing to either."""
    d = F.col("close") - _lag("close")
    up = F.when(F.coalesce(d > 0, F.lit(False)), d).otherwise(0.0)
    down = F.when(F.coalesce(d < 0, F.lit(False)), -d).otherwise(0.0)
    df = bars.select(*KEYS, up.alias("_u"), down.alias("_d"))
    df = df.select(*KEYS, rolling_sum("_u", n, _w()).alias("_su"), rolling_sum("_d", n, _w()).alias("_sd"))
    return df.select(*KEYS, safe_div(100 * (F.col("_su") - F.col("_sd")), F.col("_su") + F.col("_sd")).alias("cmo"))


def coppock(bars: DataFrame, n1: int = 14, n2: int = 11, m: int = 10) -> DataFrame:
    """Weighted m-bar mean of the n1- and n2-bar percent changes summed."""
    def roc(k: int) -> Column:
        base = _lag("close", k)
        return safe_div(100 * (F.col("close") - base), base)

    df = bars.select(*KEYS, (roc(n1) + roc(n2)).alias("_s"))
    return df.select(*KEYS, weighted_average("_s", m, _w()).alias("coppock"))


__all__ = [
    "asi", "bbi", "bias", "brar", "choppiness", "cmf", "cmo", "coppock", "cr", "dfma", "donchian", "dpo",
    "emv", "hull_average", "mass_index", "mfi", "momentum", "psy", "pvt", "ulcer_index", "volume_ratio", "vortex",
]
