"""Swing structure and multi-level target jobs over adjusted bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.columns import rolling_mean, series_window
from panelspark.functions.dates import week_friday
from panelspark.operators import indicators as ind
from panelspark.operators import signals as sig
from panelspark.operators import swing
from panelspark.operators.asof import asof_join
from panelspark.plans.inputs import adjusted_bars


def swing_strokes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed swing turns per security with stroke value, change, length
    and slope, and the move in progress."""
    return swing.strokes(adjusted_bars(spark, data_dir))


def swing_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap zones of legs one and three of successive swing turns."""
    return swing.zones(swing.strokes(adjusted_bars(spark, data_dir)))


def _zones_with_spans(spark: SparkSession, data_dir: str):
    """Zones with the bar count between their first and last turn and the
    day their last turn was confirmed."""
    bars = adjusted_bars(spark, data_dir)
    turns = swing.strokes(bars)
    z = swing.zones(turns)
    numbers = bars.select("sec_code", "trade_date", F.row_number().over(series_window()).alias("bar"))
    first = numbers.select("sec_code", F.col("trade_date").alias("start_date"), F.col("bar").alias("b0"))
    last = numbers.select("sec_code", F.col("trade_date").alias("end_date"), F.col("bar").alias("b1"))
    known = turns.where(F.col("kind") != "current").select(
        "sec_code", F.col("turn_date").alias("end_date"), F.col("confirmed_at").alias("known_at")
    )
    z = z.join(first, ["sec_code", "start_date"]).join(last, ["sec_code", "end_date"]).join(known, ["sec_code", "end_date"], "left")
    return bars, z.select(
        "sec_code", "start_date", "end_date", F.coalesce("known_at", "end_date").alias("known_at"),
        "low", "high", "width", (F.col("b1") - F.col("b0")).cast("int").alias("span"),
    )


def swing_merged_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per security, successive overlapping swing zones merged into one
    range, with its width, level (zones merged) and span in bars."""
    _, z = _zones_with_spans(spark, data_dir)
    return swing.merged_zones(z)


def swing_range(spark: SparkSession, data_dir: str, max_width: float = 0.5, min_level: int = 2,
                min_span: int = 120, near: float = 0.1) -> DataFrame:
    """Bars trading in a wide-based range: the current merged zone (as known
    on that day) is at most 50% wide, merges at least two zones and spans
    at least 120 bars, and the close is within 10% of its lower or upper
    edge."""
    bars, z = _zones_with_spans(spark, data_dir)
    merged = swing.merged_zones(z)
    joined = asof_join(
        bars.select("sec_code", "trade_date", "close"), merged, on=["sec_code"], left_time="trade_date",
        right_time="known_at", payload=["low", "high", "width", "level", "span"], name="z", right_order=["end_date"],
    )
    c, lo, hi = F.col("close"), F.col("z.low"), F.col("z.high")
    near_edge = ((c <= (1 + near) * hi) & (c >= (1 - near) * hi)) | ((c <= (1 + near) * lo) & (c >= (1 - near) * lo))
    ok = (F.col("z.width") <= max_width) & (F.col("z.level") >= min_level) & (F.col("z.span") >= min_span) & near_edge
    return joined.where(F.coalesce(ok, F.lit(False))).select(
        "sec_code", "trade_date", "close", F.col("z.low").alias("zone_low"), F.col("z.high").alias("zone_high"),
        F.col("z.level").alias("level"), F.col("z.span").alias("span"),
    )


def swing_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bar, the pattern of the security's last five merged swing zones
    as known that day: ``good`` (no big rise, recent zones narrow, the last
    one merged from more than three) and ``trending`` (the same but the last
    move free and the last zone young). Bars before five zones exist are
    left out."""
    bars, z = _zones_with_spans(spark, data_dir)
    states = swing.zone_states(swing.merged_zones(z))
    joined = asof_join(
        bars.select("sec_code", "trade_date"), states, on=["sec_code"], left_time="trade_date",
        right_time="known_at", payload=["good", "trending"], name="s", right_order=["end_date"],
    )
    return joined.where(F.col("s.good").isNotNull()).select(
        "sec_code", "trade_date", F.col("s.good").alias("good"), F.col("s.trending").alias("trending")
    )


def swing_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per security, swing segments built from confirmed turns: each
    segment point with its direction, value, change, bar count and slope
    from the previous point, and the day it became known."""
    bars = adjusted_bars(spark, data_dir)
    turns = swing.strokes(bars)
    numbers = bars.select("sec_code", F.col("trade_date").alias("turn_date"), F.row_number().over(series_window()).alias("bar"))
    return swing.segments(turns.join(numbers, ["sec_code", "turn_date"]))


def multi_level_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily targets where the daily and weekly levels agree: daily long
    when MA5 > MA20 (short when below); weekly long when the week's close is
    above its 5-week mean (short when below), taken from the last finished
    week. Long if long on both levels, short if short on either."""
    bars = adjusted_bars(spark, data_dir)
    daily = ind.moving_averages(bars, (5, 20), ()).select(
        "sec_code", F.col("trade_date").alias("bar_end"),
        F.when(F.col("ma5") > F.col("ma20"), "long").when(F.col("ma5") < F.col("ma20"), "short").alias("side"),
    )
    weeks = bars.groupBy("sec_code", week_friday("trade_date").alias("week")).agg(
        F.max_by("close", "trade_date").alias("close"), F.max("trade_date").alias("last_day")
    )
    w = series_window("sec_code", "week")
    weekly = weeks.select(
        "sec_code", "week", "close", rolling_mean("close", 5, w).alias("ma5w"),
    ).select(
        "sec_code", F.col("week").alias("bar_end"),
        F.when(F.col("close") > F.col("ma5w"), "long").when(F.col("close") < F.col("ma5w"), "short").alias("side"),
    )
    days = bars.select("sec_code", "trade_date")
    return sig.agree_across_levels(days, {"d1": daily, "w1": weekly})
