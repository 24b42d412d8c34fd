"""Trades from opening to closing a position."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TRIP = ["account", "sec_code", "side", "trip"]


def round_trips(positions: DataFrame, closes: DataFrame) -> DataFrame:
    """One row per trip: the fills of one account, security and side from the
    fill that lifts the position above 0 to the one that brings it back to 0.

    ``positions`` holds the running quantities after each fill; ``closes`` is
    ``sec_code, trade_date, close``. An open trip lasts to the last close.
    Prices are weighted by quantity; closing orders beyond the position do not
    count. Returns are null where the entry price is 0.
    """
    kind = F.col("order_type")
    side = F.when(kind.isin("order_long", "order_close_long"), "long").when(kind.isin("order_short", "order_close_short"), "short")
    opening = kind.isin("order_long", "order_short")
    fills = positions.select(
        "account", "sec_code", side.alias("side"), "fill_ts", "fill_id", "order_price",
        F.when(opening, F.col("order_amount")).otherwise(0.0).alias("opened"),
        F.when(opening, 0.0).otherwise(F.col("closed_qty")).alias("closed"),
        F.when(side == "long", F.col("long_qty")).otherwise(F.col("short_qty")).alias("held"),
    ).where("side is not null")
    order = Window.partitionBy("account", "sec_code", "side").orderBy("fill_ts", "fill_id")
    before = F.coalesce(F.lag("held").over(order), F.lit(0.0))
    fills = fills.withColumn("before", before).where("before > 0 or held > 0")
    fills = fills.withColumn("trip", F.sum(F.when(F.col("before") <= 0, 1).otherwise(0)).over(order).cast("int"))
    trips = fills.groupBy(*TRIP).agg(
        F.min("fill_ts").alias("opened_at"),
        F.max(F.when(F.col("held") <= 0, F.col("fill_ts"))).alias("closed_at"),
        F.sum("opened").alias("qty"),
        F.try_divide(F.sum(F.col("order_price") * F.col("opened")), F.sum("opened")).alias("entry"),
        F.try_divide(F.sum(F.col("order_price") * F.col("closed")), F.sum("closed")).alias("exit"),
    )
    # the highest and lowest close on the way; each trip's days go straight into its two extremes
    spans = trips.select(*TRIP, F.to_date("opened_at").alias("_from"), F.to_date("closed_at").alias("_to"))
    passed = spans.join(closes.select("sec_code", "trade_date", "close"), "sec_code").where("trade_date >= _from and (_to is null or trade_date <= _to)")
    extremes = passed.groupBy(*TRIP).agg(F.max("close").alias("_high"), F.min("close").alias("_low"))

    long = F.col("side") == "long"
    gain = lambda price: F.when(F.col("entry") != 0, F.when(long, price / F.col("entry") - 1).otherwise(1 - price / F.col("entry")))
    return trips.join(extremes, TRIP, "left").select(
        *TRIP, "opened_at", "closed_at", "qty", "entry", "exit",
        F.when(F.col("closed_at").isNotNull(), gain(F.col("exit"))).alias("ret"),
        gain(F.when(long, F.col("_high")).otherwise(F.col("_low"))).alias("best"),
        gain(F.when(long, F.col("_low")).otherwise(F.col("_high"))).alias("worst"),
    )
