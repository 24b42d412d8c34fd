"""Price adjustment of raw bars by backward (hfq) factors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.operators.asof import asof_join

PRICES = ["open", "high", "low", "close"]


def adjust_backward(bars: DataFrame, factors: DataFrame) -> DataFrame:
    """Backward-adjusted bars.

    Each bar takes the factor of the latest factor row at or before its
    date, else the earliest later one, else 1. Prices are multiplied by it,
    volume divided; amount and turnover rate are unchanged.
    """
    joined = asof_join(
        bars, factors, on=["sec_code"], left_time="trade_date", right_time="trade_date",
        payload=["hfq_factor"], name="f", forward_fallback=True,
    )
    f = F.coalesce(F.col("f.hfq_factor"), F.lit(1.0))
    return joined.select(
        "sec_code", "trade_date",
        f.alias("hfq_factor"),
        *[(F.col(p) * f).alias(p) for p in PRICES],
        (F.col("volume") / f).alias("volume"),
        "amount", "turnover_rate",
    )


def adjust_forward(bars: DataFrame, factors: DataFrame) -> DataFrame:
    """Forward-adjusted bars: the latest bar of each security is its raw bar.

    Backward-adjusted prices are divided by the factor on the security's
    latest bar, volume multiplied by it.
    """
    back = adjust_backward(bars, factors)
    whole = Window.partitionBy("sec_code").orderBy("trade_date").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    latest = F.last("hfq_factor").over(whole)
    return back.select(
        "sec_code", "trade_date",
        *[(F.col(p) / latest).alias(p) for p in PRICES],
        (F.col("volume") * latest).alias("volume"),
        "amount", "turnover_rate",
    )
