"""Daily changes, limit flags and cross-sectional statistics.

Per-security work is partitioned by ``sec_code``; cross-sections are
partitioned by ``trade_date``. A trading day's cross-section is bounded by
the number of listed securities, so per-day windows and exact percentiles
stay small however long the history grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.functions.columns import safe_div, series_window
from panelspark.functions.symbols import limit_is_inclusive, price_limit

KEYS = ["sec_code", "trade_date"]

#: Monthly-return band edges: [lo, hi) bands between consecutive cuts.
RETURN_CUTS = [-1.0, -0.5, -0.2, 0.0, 0.2, 0.5, 1.0, 1000.0]


def with_change(bars: DataFrame) -> DataFrame:
    """Adds ``change`` = close / previous close of the security - 1."""
    prev = F.lag("close").over(series_window())
    return bars.withColumn("change", F.col("close") / prev - 1).withColumn("prev_close", prev)


def limit_flags(bars: DataFrame) -> DataFrame:
    """Limit-up, limit-down and near-limit flags by board rule.

    Wide-limit boards (0.29 and 0.19) hit at change >= limit; the main
    boards at change > 0.09. near_limit_up: close >= 0.98 * previous close *
    (1 + the limit rounded up to 0.1, 0.2 or 0.3). A null change gives false.
    """
    df = with_change(bars)
    limit = price_limit("sec_code")
    inclusive = limit_is_inclusive("sec_code")
    ch = F.col("change")
    up = F.when(inclusive, ch >= limit).otherwise(ch > 0.09)
    down = F.when(inclusive, -ch >= limit).otherwise(-ch > 0.09)
    rounded = F.ceil(limit * 10) / 10
    near = F.col("close") >= 0.98 * F.col("prev_close") * (1 + rounded)
    return df.select(
        "*",
        F.coalesce(up, F.lit(False)).alias("is_limit_up"),
        F.coalesce(down, F.lit(False)).alias("is_limit_down"),
        F.coalesce(F.when(ch.isNotNull(), near), F.lit(False)).alias("near_limit_up"),
    )


def market_breadth(flags: DataFrame, max_abs_change: float = 0.31, flat_is_down: bool = True) -> DataFrame:
    """Per day: rises, falls (flat counts as down by default), limit counts,
    turnover and mean change, over rows with |change| <= max_abs_change."""
    rows = flags.where(F.col("change").isNotNull() & (F.abs("change") <= max_abs_change))
    down = F.col("change") <= 0 if flat_is_down else F.col("change") < 0
    return rows.groupBy("trade_date").agg(
        F.count_if(F.col("change") > 0).alias("up"),
        F.count_if(down).alias("down"),
        F.count_if("is_limit_up").alias("limit_up"),
        F.count_if("is_limit_down").alias("limit_down"),
        F.sum("amount").alias("turnover"),
        F.avg("change").alias("avg_change"),
    )


def advance_decline(changes: DataFrame) -> DataFrame:
    """Per day: risers / all other bars (null changes count as others)."""
    agg = changes.groupBy("trade_date").agg(
        F.count_if(F.col("change") > 0).alias("risers"), F.count(F.lit(1)).alias("n")
    )
    others = F.col("n") - F.col("risers")
    return agg.select("trade_date", "risers", others.alias("others"), safe_div(F.col("risers").cast("double"), others).alias("ratio"))


def monthly_returns(bars: DataFrame, price: str = "close") -> DataFrame:
    """Per security and calendar month: last / first close - 1 (0 when the
    first close is 0). min_by/max_by pre-aggregate on the map side."""
    month = F.trunc("trade_date", "month").alias("month")
    agg = bars.groupBy("sec_code", month).agg(
        F.min_by(price, "trade_date").alias("first"), F.max_by(price, "trade_date").alias("last")
    )
    ret = F.when(F.col("first") == 0, F.lit(0.0)).otherwise(F.col("last") / F.col("first") - 1)
    return agg.select("sec_code", "month", ret.alias("ret"))


def return_buckets(returns: DataFrame, cuts: Sequence[float] = RETURN_CUTS) -> DataFrame:
    """Per month and band [lo, hi): number of securities. Returns outside
    every band are not counted; empty bands give no row."""
    lo = F.lit(None).cast("double")
    hi = F.lit(None).cast("double")
    for a, b in zip(cuts[:-1], cuts[1:]):
        inside = (F.col("ret") >= a) & (F.col("ret") < b)
        lo = F.when(inside, F.lit(a)).otherwise(lo)
        hi = F.when(inside, F.lit(b)).otherwise(hi)
    return (
        returns.select("month", "sec_code", lo.alias("lo"), hi.alias("hi"))
        .where(F.col("lo").isNotNull())
        .groupBy("month", "lo", "hi")
        .agg(F.count(F.lit(1)).alias("securities"))
    )


def rank_score(df: DataFrame, column: str, by: str = "trade_date") -> DataFrame:
    """Average rank of non-null values (ties share the mean of their ranks)
    over the number of non-null values in the cross-section; nulls score null.

    Both windows partition by ``by`` (the tie window adds the value), so one
    exchange serves both."""
    x = F.col(column)
    section = Window.partitionBy(by)
    rank = F.rank().over(section.orderBy(x.asc_nulls_last()))
    ties = F.count(F.lit(1)).over(Window.partitionBy(by, column))
    n = F.count(x).over(section)
    score = F.when(x.isNotNull(), (rank + (ties - 1) / 2.0) / n)
    return df.withColumn("score", score)


def quantile_score(df: DataFrame, column: str, levels: Sequence[float] = (0, 0.25, 0.5, 0.75, 1), by: str = "trade_date") -> DataFrame:
    """The highest level whose interpolated cross-section quantile the value
    reaches; the lowest level scores its own value (0). Nulls score null.
    Exact percentiles per day, then a join back on the day."""
    q = df.groupBy(by).agg(F.percentile(column, list(levels)).alias("_q"))
    joined = df.join(q, by, "left")
    score = F.lit(None).cast("double")
    for i, level in enumerate(levels):
        score = F.when(F.col(column) >= F.col("_q")[i], F.lit(float(level))).otherwise(score)
    return joined.withColumn("score", F.when(F.col(column).isNotNull(), F.coalesce(score, F.lit(float(levels[0]))))).drop("_q")


def streak_lengths(flags: DataFrame, flag: str = "is_limit_up") -> DataFrame:
    """Adds ``streak``: consecutive bars ending here with ``flag`` true."""
    w = series_window()
    rn = F.row_number().over(w)
    df = flags.withColumn("_rn", rn)
    last_break = F.max(F.when(~F.col(flag), F.col("_rn"))).over(w.rowsBetween(Window.unboundedPreceding, 0))
    return df.withColumn(
        "streak", F.when(F.col(flag), F.col("_rn") - F.coalesce(last_break, F.lit(0))).otherwise(F.lit(0))
    ).drop("_rn")


def limit_ladder(flags: DataFrame) -> DataFrame:
    """Per day with a limit-up: count, longest streak, and the sum over
    heights h of h times the securities at h (the sum of streaks)."""
    s = streak_lengths(flags).where("is_limit_up")
    return s.groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("limit_ups"),
        F.max("streak").cast("int").alias("max_streak"),
        F.sum("streak").cast("bigint").alias("weighted"),
    )


def histogram(values: DataFrame, column: str, bins: int = 20) -> DataFrame:
    """Equal-width bins between the smallest and largest value, numbered
    1..bins; bin i covers [lo_i, hi_i) and the last also holds the maximum.
    Empty bins are included with count 0. The bounds are scalar subqueries."""
    spark = values.sparkSession
    x = values.select(F.col(column).alias("x")).where(F.col("x").isNotNull())
    stats = x.agg(F.min("x").alias("mn"), F.max("x").alias("mx"))
    mn = stats.select("mn").scalar()
    mx = stats.select("mx").scalar()
    width = (mx - mn) / bins
    idx = F.when(width > 0, F.least(F.floor((F.col("x") - mn) / width) + 1, F.lit(bins))).otherwise(F.lit(1))
    counts = x.groupBy(idx.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        "bin",
        (mn + (F.col("bin") - 1) * width).alias("lo"),
        (mn + F.col("bin") * width).alias("hi"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
    )


def cap_band(bars: DataFrame) -> DataFrame:
    """Cap = amount / turnover rate, in bands small [0, 4e9], mid (4e9,
    15e9], large (15e9, 50e9], huge above; a cut belongs to the lower band."""
    cap = safe_div(F.col("amount"), F.col("turnover_rate"))
    c = F.col("cap")
    band = (
        F.when(c <= 4e9, F.lit("small"))
        .when(c <= 15e9, F.lit("mid"))
        .when(c <= 50e9, F.lit("large"))
        .otherwise(F.lit("huge"))
    )
    return bars.select("sec_code", "trade_date", cap.alias("cap")).where(F.col("cap").isNotNull()).withColumn(
        "band", F.when(F.col("cap") >= 0, band)
    ).where(F.col("band").isNotNull())


def pivot_by(df: DataFrame, index: str, column: str, values: Sequence[str], value: str) -> DataFrame:
    """Wide table with one column per listed value (no discovery pass)."""
    return df.groupBy(index).pivot(column, list(values)).agg(F.first(value))


def first_in_group(df: DataFrame, group: str, order: Column) -> DataFrame:
    return df.withColumn("_r", F.row_number().over(Window.partitionBy(group).orderBy(order))).where("_r = 1").drop("_r")


def empty_like(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)
