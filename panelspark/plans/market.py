"""Market jobs over clean and adjusted daily bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.functions.columns import series_window
from panelspark.functions.dates import int_to_date, week_friday
from panelspark.functions.symbols import normalize_code
from panelspark.operators import indicators as ind
from panelspark.operators import signals as sig
from panelspark.operators import stats
from panelspark.operators.adjust import adjust_backward as _adjust_backward
from panelspark.operators.adjust import adjust_forward as _adjust_forward
from panelspark.operators.screens import top_fraction
from panelspark.plans.inputs import (
    ADJUSTED_BARS_CTE,
    CALENDAR_CTE,
    CHANGES_CTE,
    CLEAN_BARS_CTE,
    MASTER_CTE,
    adjusted_bars,
    calendar,
    clean_bars,
    factors,
    master,
    raw,
    with_ctes,
)

KEYS = ["sec_code", "trade_date"]


# ------------------------------------------------------------- adjustment

def adjust_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw clean bars times the as-of backward factor."""
    df = _adjust_backward(clean_bars(spark, data_dir), factors(spark, data_dir))
    return df.select(*KEYS, "hfq_factor", "open", "high", "low", "close", "volume", "amount")


def adjust_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-adjusted bars whose latest bar equals the raw bar."""
    df = _adjust_forward(clean_bars(spark, data_dir), factors(spark, data_dir))
    return df.select(*KEYS, "open", "high", "low", "close", "volume")


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly (labelled by the week's Friday) and monthly (labelled by the
    month's last day) bars from clean daily bars, in one aggregation."""
    bars = clean_bars(spark, data_dir)
    levels = F.explode(
        F.array(
            F.struct(F.lit("1wk").alias("level"), week_friday("trade_date").alias("bucket")),
            F.struct(F.lit("1mon").alias("level"), F.last_day("trade_date").alias("bucket")),
        )
    )
    tagged = bars.select("*", levels.alias("b")).select("*", "b.level", "b.bucket")
    return tagged.groupBy("sec_code", "level", "bucket").agg(
        F.min_by("open", "trade_date").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "trade_date").alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("amount").alias("amount"),
        F.count(F.lit(1)).alias("bars"),
    )


# -------------------------------------------------------- changes, breadth

def _flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.limit_flags(clean_bars(spark, data_dir))


def limit_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily change and limit-up, limit-down, near-limit flags."""
    return _flags(spark, data_dir).select(
        *KEYS, F.col("change").alias("change_pct"), "is_limit_up", "is_limit_down", "near_limit_up"
    )


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rising, falling and limit counts, turnover and mean change."""
    return stats.market_breadth(_flags(spark, data_dir))


def advance_decline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, risers over all other bars."""
    return stats.advance_decline(stats.with_change(clean_bars(spark, data_dir)))


def return_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, securities per monthly-return band."""
    return stats.return_buckets(stats.monthly_returns(adjusted_bars(spark, data_dir)))


def limit_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: limit-ups, the longest limit-up streak and the weighted count."""
    return stats.limit_ladder(_flags(spark, data_dir))


def return_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty equal-width bins of the last trading day's changes."""
    flags = _flags(spark, data_dir)
    last = flags.agg(F.max("trade_date")).scalar()
    return stats.histogram(flags.where(F.col("trade_date") == last), "change", 20)


def rank_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, average rank of turnover rate over the non-null count."""
    return stats.rank_score(clean_bars(spark, data_dir), "turnover_rate").select(*KEYS, "score")


def quantile_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the highest quartile level the turnover rate reaches."""
    return stats.quantile_score(clean_bars(spark, data_dir), "turnover_rate").select(*KEYS, "score")


def cap_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market cap from turnover and turnover rate, banded."""
    return stats.cap_band(clean_bars(spark, data_dir))


# ------------------------------------------------------------ grids, shape

def _numbered_calendar(cal: DataFrame) -> DataFrame:
    """Trading days with their sequence number. The calendar holds one row
    per trading day (a few hundred a year), so numbering it in one window
    is bounded by the calendar, not by the data."""
    return cal.withColumn("day_no", F.row_number().over(Window.orderBy("trade_date")))


def fill_gaps(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Security-by-trading-day grid from each security's first to last bar;
    a missing day takes the last close up to ``limit`` grid days back."""
    bars = clean_bars(spark, data_dir)
    cal = F.broadcast(_numbered_calendar(calendar(spark, data_dir)))
    numbered = bars.join(cal, "trade_date")
    span = numbered.groupBy("sec_code").agg(F.min("day_no").alias("a"), F.max("day_no").alias("b"))
    grid = span.select("sec_code", F.explode(F.sequence("a", "b")).alias("day_no")).join(cal, "day_no")
    joined = grid.join(bars.select(*KEYS, "close", "volume"), KEYS, "left")
    w = Window.partitionBy("sec_code").orderBy("trade_date")
    carried = F.last("close", ignorenulls=True).over(w.rowsBetween(-limit, 0))
    has_bar = F.col("volume").isNotNull() | F.col("close").isNotNull()
    return joined.select(
        *KEYS,
        F.when(has_bar, F.col("close")).otherwise(carried).alias("close"),
        F.when(has_bar, F.col("volume")).when(carried.isNotNull(), F.lit(0.0)).alias("volume"),
        (~has_bar & carried.isNotNull()).alias("filled"),
    )


def pivot_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per trading day; per board, the close of the board's
    security with the smallest code."""
    boards = ["main", "growth", "star", "north"]
    firsts = master(spark, data_dir).groupBy("board").agg(F.min("sec_code").alias("sec_code"))
    bars = clean_bars(spark, data_dir)
    picked = bars.join(F.broadcast(firsts), "sec_code")
    wide = picked.groupBy("trade_date").pivot("board", boards).agg(F.first("close"))
    days = bars.select("trade_date").distinct()
    return days.join(wide, "trade_date", "left").select("trade_date", *[F.col(b).alias(b) for b in boards])


def index_relative(spark: SparkSession, data_dir: str, index_code: str = "000901.SH") -> DataFrame:
    """Adjusted close relative to a benchmark index, rebased to 1 on each
    security's first common day."""
    idx = raw(spark, data_dir, "index_bars").where(normalize_code("index_code") == index_code).select(
        int_to_date("trade_date").alias("trade_date"), F.col("close").alias("index_close")
    )
    df = adjusted_bars(spark, data_dir).select(*KEYS, "close").join(idx, "trade_date")
    w = Window.partitionBy("sec_code").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    c0 = F.first("close").over(w)
    i0 = F.first("index_close").over(w)
    return df.select(*KEYS, ((F.col("close") / c0) / (F.col("index_close") / i0)).alias("rel"))


def pack_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per security with its dates and raw closes in time order."""
    packed = clean_bars(spark, data_dir).groupBy("sec_code").agg(
        F.sort_array(F.collect_list(F.struct("trade_date", "close"))).alias("p")
    )
    return packed.select(
        "sec_code", F.col("p.trade_date").alias("dates"), F.col("p.close").alias("closes"),
        F.size("p").cast("bigint").alias("bars"),
    )


# ------------------------------------------------------------------ signals

def _ma(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.moving_averages(adjusted_bars(spark, data_dir), (5, 10, 20, 60, 120, 250), (5, 20))


def crossover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars where MA5 crosses above or below MA20."""
    return sig.crossovers(_ma(spark, data_dir), "ma5", "ma20")


def ma_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether MA5 > MA10 > MA20 > MA60 holds on each bar."""
    return _ma(spark, data_dir).select(*KEYS, sig.aligned().alias("aligned"))


def up_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed length of the current run of rising or falling closes."""
    return sig.signed_streak(adjusted_bars(spark, data_dir))


def drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars whose raw close differs from the previous bar's close."""
    return sig.drop_repeats(clean_bars(spark, data_dir).select(*KEYS, "close"), "close")


def _breakout(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _ma(spark, data_dir)
    c = F.col("close")
    up = (F.col("ma20") < c) & (c < 1.15 * F.col("ma20")) & (F.col("ma60") < c) & (c < 1.1 * F.col("ma60"))
    liquid = (F.col("amount") > 3e8) & (F.col("turnover_rate") > 0.02)
    trigger = up & liquid & (F.col("volume") > 2 * F.col("vol_ma20"))
    return df.withColumn("trigger", F.coalesce(trigger, F.lit(False)))


def volume_breakout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars breaking above MA20 and MA60 on heavy, liquid volume."""
    return _breakout(spark, data_dir).where("trigger").select(*KEYS, "close", "amount")


def cooldown_signal(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Breakout triggers that mute themselves for the next n bars."""
    b = sig.bar_numbers(_breakout(spark, data_dir)).where("trigger").select(*KEYS, "bar")
    return sig.cooldown(b, n)


def _last_day_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjusted bars with means, raw changes and limit flags."""
    ma = _ma(spark, data_dir)
    flags = _flags(spark, data_dir).select(*KEYS, "change", "is_limit_up")
    return ma.join(flags, KEYS)


def trending_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """On the last day: a big liquid up day in the last 20 bars, liquid now,
    above MA20 and with means stacked MA10 > 20 > 60 > 120 > 250."""
    df = _last_day_view(spark, data_dir)
    big = (F.col("change") > 0.08) & (F.col("amount") >= 5e8)
    df = df.withColumn("recent_big", sig.any_in_last(big, 20))
    last = df.agg(F.max("trade_date")).scalar()
    now = df.where(F.col("trade_date") == last)
    cond = (
        F.col("recent_big") & (F.col("amount") >= 5e8) & (F.col("close") > F.col("ma20"))
        & (F.col("ma10") > F.col("ma20")) & (F.col("ma20") > F.col("ma60"))
        & (F.col("ma60") > F.col("ma120")) & (F.col("ma120") > F.col("ma250"))
    )
    return now.where(F.coalesce(cond, F.lit(False))).select("sec_code", "close", "amount")


def active_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """On the last day: a limit-up in the last 10 bars, close above MA10
    and turnover of at least 5e8."""
    df = _last_day_view(spark, data_dir).withColumn("recent_limit", sig.any_in_last(F.col("is_limit_up"), 10))
    last = df.agg(F.max("trade_date")).scalar()
    now = df.where(F.col("trade_date") == last)
    cond = F.col("recent_limit") & (F.col("close") > F.col("ma10")) & (F.col("amount") >= 5e8)
    return now.where(F.coalesce(cond, F.lit(False))).select("sec_code", "close", "amount")


def combine_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long where MA alignment holds and the amount rank score is >= 0.8;
    short where it fails and the score is <= 0.2."""
    df = _ma(spark, data_dir).select(*KEYS, "amount", sig.aligned().alias("f"))
    df = stats.rank_score(df, "amount")
    side = F.when(F.col("f") & (F.col("score") >= 0.8), F.lit("long")).when(
        ~F.col("f") & (F.col("score") <= 0.2), F.lit("short")
    )
    return df.select(*KEYS, side.alias("side")).where(F.col("side").isNotNull())


def ma_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of MA5 above or below MA10 with signed length and area."""
    return sig.ma_regime(_ma(spark, data_dir))


# --------------------------------------------------------------- rankings

def _period_scores(bars: DataFrame) -> DataFrame:
    agg = bars.groupBy("sec_code").agg(
        F.min_by("close", "trade_date").alias("first"), F.max_by("close", "trade_date").alias("last")
    )
    score = F.when(F.col("first") == 0, F.lit(0.0)).otherwise((F.col("last") - F.col("first")) / F.abs("first"))
    return agg.select("sec_code", score.alias("score")).where(F.col("score").isNotNull())


def period_score(spark: SparkSession, data_dir: str, start: str = "2025-01-01", end: str = "2025-12-31", pct: float = 0.1) -> DataFrame:
    """First-to-last change of adjusted close in a date range; the best and
    worst floor(n*pct) securities, each side taken as an ordered limit."""
    bars = adjusted_bars(spark, data_dir, start, end)
    picked = top_fraction(_period_scores(bars), "score", pct, names=("top", "bottom"))
    return picked.select("sec_code", "score", "side")


def top_monthly_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    rets = stats.monthly_returns(adjusted_bars(spark, data_dir))
    per_month = Window.partitionBy("month")
    n = F.count(F.lit(1)).over(per_month)
    rank = F.row_number().over(per_month.orderBy(F.desc("ret"), "sec_code"))
    ranked = rets.select("month", "sec_code", "ret", n.alias("n"), rank.alias("rank"))
    return ranked.where((F.col("n") >= 10) & (F.col("rank") <= F.floor(F.col("n") / 10))).select(
        "month", "sec_code", "ret", F.col("rank").cast("int").alias("rank")
    )


def top_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the top tenth of securities by monthly return."""
    return top_monthly_frame(spark, data_dir)


def top_multi_period(spark: SparkSession, data_dir: str, lookbacks=(5, 10, 20, 60), top: int = 20) -> DataFrame:
    """Among securities liquid in the last week, the union of the top
    gainers over several look-backs, each labelled with its shortest one.

    Look-backs count trading days of the clean bars' calendar; all of them
    are scored in one pass by joining bars to a small table of
    (look-back, start day)."""
    clean = clean_bars(spark, data_dir)
    last = clean.agg(F.max("trade_date")).scalar()
    liquid = clean.where(
        (F.col("trade_date") >= F.date_sub(last, 7)) & (F.col("trade_date") <= last)
        & (F.col("amount") >= 1e8) & (F.col("turnover_rate") >= 0.02)
    ).select("sec_code").distinct()
    cal = _numbered_calendar(clean.select("trade_date").distinct())
    last_no = cal.where(F.col("trade_date") == last).select("day_no").scalar()
    wanted = spark.createDataFrame([(lb,) for lb in lookbacks], "lookback int").withColumn("day_no", last_no - F.col("lookback"))
    starts = wanted.join(cal, "day_no").select("lookback", F.col("trade_date").alias("start"))
    earliest = starts.agg(F.min("start")).scalar()
    bars = adjusted_bars(spark, data_dir).where(F.col("trade_date") >= earliest).join(liquid, "sec_code", "left_semi")
    spans = bars.join(F.broadcast(starts), (F.col("trade_date") >= F.col("start")) & (F.col("trade_date") <= last))
    agg = spans.groupBy("lookback", "sec_code").agg(
        F.min_by("close", "trade_date").alias("first"), F.max_by("close", "trade_date").alias("last")
    )
    score = F.when(F.col("first") == 0, F.lit(0.0)).otherwise((F.col("last") - F.col("first")) / F.abs("first"))
    ranked = agg.select("lookback", "sec_code", score.alias("score")).withColumn(
        "r", F.row_number().over(Window.partitionBy("lookback").orderBy(F.desc("score"), "sec_code"))
    )
    return ranked.where(F.col("r") <= top).groupBy("sec_code").agg(F.min("lookback").cast("int").alias("first_lookback"))


# ------------------------------------------------------ universe, industry

def universe_filter(spark: SparkSession, data_dir: str, target: str = "2025-12-31") -> DataFrame:
    """Securities listed at least a year before the target, not delisted by
    it, not ST and without 退 or PT in the name."""
    t = F.lit(target).cast("date")
    m = master(spark, data_dir)
    cond = (
        (F.col("list_date") <= F.date_sub(t, 365))
        & (F.col("delist_date").isNull() | (F.col("delist_date") > t))
        & ~F.col("is_st")
        & ~F.col("sec_name").contains("退")
        & ~F.col("sec_name").contains("PT")
    )
    return m.where(F.coalesce(cond, F.lit(False))).select("sec_code", "list_date")


def industry_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and industry: members, risers, turnover, mean change, and
    0-based position by turnover, then members, then name."""
    m = master(spark, data_dir).select(
        "sec_code", F.coalesce(F.lower(F.trim("industry")), F.lit("other")).alias("industry")
    )
    m = m.withColumn("industry", F.when(F.col("industry") == "", F.lit("other")).otherwise(F.col("industry")))
    flags = _flags(spark, data_dir).join(m, "sec_code", "left").withColumn(
        "industry", F.coalesce("industry", F.lit("other"))
    )
    agg = flags.groupBy("trade_date", "industry").agg(
        F.count(F.lit(1)).alias("members"),
        F.count_if(F.col("change") > 0).alias("up"),
        F.sum("amount").alias("turnover"),
        F.avg("change").alias("avg_change"),
    )
    rank = F.row_number().over(Window.partitionBy("trade_date").orderBy(F.desc("turnover"), F.desc("members"), "industry")) - 1
    return agg.withColumn("rank", rank.cast("int"))


# ---------------------------------------------------------- bar bookkeeping

def listing_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """List date (master, else first bar), last bar, and delisted state."""
    bars = clean_bars(spark, data_dir)
    as_of = bars.agg(F.max("trade_date")).scalar()
    span = bars.groupBy("sec_code").agg(F.min("trade_date").alias("first_bar"), F.max("trade_date").alias("last_bar"))
    m = master(spark, data_dir).select("sec_code", "list_date", "delist_date")
    df = m.join(span, "sec_code", "full")
    delisted = (F.datediff(F.lit(as_of), F.col("last_bar")) > 200) | (F.col("delist_date") <= as_of)
    return df.select(
        "sec_code", F.coalesce("list_date", "first_bar").alias("list_date"), "last_bar",
        F.coalesce(delisted, F.lit(False)).alias("delisted"),
    )


def completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar trading day: clean bars and whether the count reaches
    0.9 times the median daily count."""
    counts = clean_bars(spark, data_dir).groupBy("trade_date").agg(F.count(F.lit(1)).alias("bars"))
    days = calendar(spark, data_dir).join(counts, "trade_date", "left").select(
        "trade_date", F.coalesce("bars", F.lit(0)).cast("bigint").alias("bars")
    )
    median = days.agg(F.percentile("bars", 0.5)).scalar()
    return days.withColumn("complete", F.col("bars") >= 0.9 * median)


def missing_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per security: the trading days still to fetch after its last bar (or
    from its listing) up to the last calendar day or its delisting."""
    cal = F.broadcast(_numbered_calendar(calendar(spark, data_dir)))
    as_of = cal.agg(F.max("trade_date")).scalar()
    first_day = cal.agg(F.min("trade_date")).scalar()
    last_bar = clean_bars(spark, data_dir).groupBy("sec_code").agg(F.max("trade_date").alias("last_bar"))
    m = master(spark, data_dir).select("sec_code", "list_date", "delist_date").join(last_bar, "sec_code", "full")
    begin = F.when(F.col("last_bar").isNotNull(), F.date_add("last_bar", 1)).otherwise(F.coalesce("list_date", first_day))
    df = m.select("sec_code", begin.alias("from_day"), "delist_date")
    start = df.join(cal, cal.trade_date >= df.from_day).groupBy("sec_code").agg(
        F.min("trade_date").alias("start_date"), F.min("day_no").alias("start_no"), F.max("delist_date").alias("delist_date")
    )
    end_cap = df.where(F.col("delist_date").isNotNull()).join(cal, cal.trade_date < df.delist_date).groupBy("sec_code").agg(
        F.max("trade_date").alias("before_delist"), F.max("day_no").alias("before_no")
    )
    as_of_no = cal.where(F.col("trade_date") == as_of).select("day_no").scalar()
    out = start.join(end_cap, "sec_code", "left").select(
        "sec_code", "start_date", "start_no",
        F.when(F.col("delist_date").isNull(), F.lit(as_of)).otherwise(F.col("before_delist")).alias("end_date"),  # null if delisted before the calendar
        F.least(as_of_no, F.coalesce("before_no", as_of_no)).alias("end_no"),
    )
    return out.where(F.col("start_date") <= F.col("end_date")).select(
        "sec_code", "start_date", "end_date", (F.col("end_no") - F.col("start_no") + 1).cast("bigint").alias("missing_days")
    )


# ------------------------------------------------------------------ oracles

ADJUSTED_BARS_SQL = with_ctes(
    ADJUSTED_BARS_CTE,
    "SELECT sec_code, trade_date, hfq_factor, open, high, low, close, volume, amount FROM adjusted_bars",
)

FORWARD_ADJUSTED_SQL = with_ctes(
    ADJUSTED_BARS_CTE,
    """SELECT sec_code, trade_date, open / lf AS open, high / lf AS high, low / lf AS low, close / lf AS close,
              volume * lf AS volume
       FROM (SELECT *, last_value(hfq_factor) OVER (PARTITION BY sec_code ORDER BY trade_date
                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS lf FROM adjusted_bars)""",
)

WEEKLY_MONTHLY_BARS_SQL = with_ctes(
    CLEAN_BARS_CTE,
    """SELECT sec_code, level, bucket, arg_min(open, trade_date) AS open, max(high) AS high, min(low) AS low,
              arg_max(close, trade_date) AS close, sum(volume) AS volume, sum(amount) AS amount, count(*) AS bars
       FROM (SELECT *, '1wk' AS level, (date_trunc('week', trade_date) + INTERVAL 4 DAY)::DATE AS bucket FROM clean_bars
             UNION ALL SELECT *, '1mon', last_day(trade_date) FROM clean_bars)
       GROUP BY 1, 2, 3""",
)

LIMIT_FLAGS_SQL = with_ctes(
    CLEAN_BARS_CTE + CHANGES_CTE,
    "SELECT sec_code, trade_date, change AS change_pct, is_limit_up, is_limit_down, near_limit_up FROM limit_flags",
)

MARKET_BREADTH_SQL = with_ctes(
    CLEAN_BARS_CTE + CHANGES_CTE,
    """SELECT trade_date, count(*) FILTER (WHERE change > 0) AS up, count(*) FILTER (WHERE change <= 0) AS down,
              count(*) FILTER (WHERE is_limit_up) AS limit_up, count(*) FILTER (WHERE is_limit_down) AS limit_down,
              sum(amount) AS turnover, avg(change) AS avg_change
       FROM limit_flags WHERE change IS NOT NULL AND abs(change) <= 0.31 GROUP BY 1""",
)

ADVANCE_DECLINE_SQL = with_ctes(
    CLEAN_BARS_CTE + CHANGES_CTE,
    """SELECT trade_date, risers, n - risers AS others, CASE WHEN n - risers <> 0 THEN risers / (n - risers) END AS ratio
       FROM (SELECT trade_date, count(*) FILTER (WHERE change > 0) AS risers, count(*) AS n FROM changes GROUP BY 1)""",
)

_MONTHLY_RETURNS_CTE = """,
monthly AS (
  SELECT sec_code, date_trunc('month', trade_date)::DATE AS month,
         CASE WHEN arg_min(close, trade_date) = 0 THEN 0.0
              ELSE arg_max(close, trade_date) / arg_min(close, trade_date) - 1 END AS ret
  FROM adjusted_bars GROUP BY 1, 2
)"""

RETURN_BUCKETS_SQL = with_ctes(
    ADJUSTED_BARS_CTE + _MONTHLY_RETURNS_CTE,
    """SELECT month, lo, hi, count(*) AS securities FROM monthly
       JOIN (VALUES (-1.0, -0.5), (-0.5, -0.2), (-0.2, 0.0), (0.0, 0.2), (0.2, 0.5), (0.5, 1.0), (1.0, 1000.0)) AS b(lo, hi)
         ON ret >= lo AND ret < hi
       GROUP BY 1, 2, 3""",
)

LIMIT_LADDER_SQL = with_ctes(
    CLEAN_BARS_CTE + CHANGES_CTE,
    """SELECT trade_date, count(*) AS limit_ups, max(streak)::INT AS max_streak, sum(streak)::BIGINT AS weighted FROM (
         SELECT *, sum(CASE WHEN is_limit_up THEN 1 ELSE 0 END) OVER (PARTITION BY sec_code, grp ORDER BY trade_date) AS streak FROM (
           SELECT *, sum(CASE WHEN is_limit_up THEN 0 ELSE 1 END) OVER (PARTITION BY sec_code ORDER BY trade_date) AS grp
           FROM limit_flags))
       WHERE is_limit_up GROUP BY 1""",
)

TURNOVER_RATE_RANK_SCORE_SQL = with_ctes(
    CLEAN_BARS_CTE,
    """SELECT sec_code, trade_date,
              CASE WHEN turnover_rate IS NOT NULL THEN
                (rank() OVER (PARTITION BY trade_date ORDER BY turnover_rate NULLS LAST)
                 + (count(*) OVER (PARTITION BY trade_date, turnover_rate) - 1) / 2.0)
                / count(turnover_rate) OVER (PARTITION BY trade_date) END AS score
       FROM clean_bars""",
)

TURNOVER_RATE_QUANTILE_SCORE_SQL = with_ctes(
    CLEAN_BARS_CTE,
    """SELECT b.sec_code, b.trade_date,
              CASE WHEN b.turnover_rate IS NULL THEN NULL
                   WHEN b.turnover_rate >= q[5] THEN 1.0 WHEN b.turnover_rate >= q[4] THEN 0.75
                   WHEN b.turnover_rate >= q[3] THEN 0.5 WHEN b.turnover_rate >= q[2] THEN 0.25 ELSE 0.0 END AS score
       FROM clean_bars b LEFT JOIN (
         SELECT trade_date, quantile_cont(turnover_rate, [0, 0.25, 0.5, 0.75, 1]) AS q FROM clean_bars GROUP BY 1
       ) USING (trade_date)""",
)

CAP_BAND_SQL = with_ctes(
    CLEAN_BARS_CTE,
    """SELECT sec_code, trade_date, cap, CASE WHEN cap <= 4e9 THEN 'small' WHEN cap <= 15e9 THEN 'mid'
              WHEN cap <= 50e9 THEN 'large' ELSE 'huge' END AS band
       FROM (SELECT sec_code, trade_date, CASE WHEN turnover_rate <> 0 THEN amount / turnover_rate END AS cap FROM clean_bars)
       WHERE cap >= 0""",
)

PACKED_CLOSES_SQL = with_ctes(
    CLEAN_BARS_CTE,
    """SELECT sec_code, list(trade_date ORDER BY trade_date) AS dates, list(close ORDER BY trade_date) AS closes,
              count(*) AS bars FROM clean_bars GROUP BY 1""",
)

BOARD_FIRST_CLOSES_SQL = with_ctes(
    CLEAN_BARS_CTE + MASTER_CTE,
    """SELECT d.trade_date,
              max(CASE WHEN f.board = 'main' THEN b.close END) AS main,
              max(CASE WHEN f.board = 'growth' THEN b.close END) AS growth,
              max(CASE WHEN f.board = 'star' THEN b.close END) AS star,
              max(CASE WHEN f.board = 'north' THEN b.close END) AS north
       FROM (SELECT DISTINCT trade_date FROM clean_bars) d
       LEFT JOIN clean_bars b ON b.trade_date = d.trade_date
        AND b.sec_code IN (SELECT min(sec_code) FROM master GROUP BY board)
       LEFT JOIN (SELECT board, min(sec_code) AS sec_code FROM master GROUP BY board) f ON f.sec_code = b.sec_code
       GROUP BY 1""",
)

_MA_CTE = """,
ma AS (
  SELECT *,
    CASE WHEN count(close) OVER w5 = 5 THEN CAST(avg(CAST(close AS DECIMAL(38,12))) OVER w5 AS DOUBLE) END AS ma5,
    CASE WHEN count(close) OVER w10 = 10 THEN CAST(avg(CAST(close AS DECIMAL(38,12))) OVER w10 AS DOUBLE) END AS ma10,
    CASE WHEN count(close) OVER w20 = 20 THEN CAST(avg(CAST(close AS DECIMAL(38,12))) OVER w20 AS DOUBLE) END AS ma20,
    CASE WHEN count(close) OVER w60 = 60 THEN CAST(avg(CAST(close AS DECIMAL(38,12))) OVER w60 AS DOUBLE) END AS ma60,
    CASE WHEN count(close) OVER w120 = 120 THEN CAST(avg(CAST(close AS DECIMAL(38,12))) OVER w120 AS DOUBLE) END AS ma120,
    CASE WHEN count(close) OVER w250 = 250 THEN CAST(avg(CAST(close AS DECIMAL(38,12))) OVER w250 AS DOUBLE) END AS ma250,
    CASE WHEN count(volume) OVER w5 = 5 THEN CAST(avg(CAST(volume AS DECIMAL(38,12))) OVER w5 AS DOUBLE) END AS vol_ma5
  FROM adjusted_bars
  WINDOW w5 AS (PARTITION BY sec_code ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
         w10 AS (PARTITION BY sec_code ORDER BY trade_date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
         w20 AS (PARTITION BY sec_code ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w60 AS (PARTITION BY sec_code ORDER BY trade_date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW),
         w120 AS (PARTITION BY sec_code ORDER BY trade_date ROWS BETWEEN 119 PRECEDING AND CURRENT ROW),
         w250 AS (PARTITION BY sec_code ORDER BY trade_date ROWS BETWEEN 249 PRECEDING AND CURRENT ROW)
)"""

MA5_MA20_CROSSOVER_SQL = with_ctes(
    ADJUSTED_BARS_CTE + _MA_CTE,
    """SELECT sec_code, trade_date, direction FROM (
         SELECT sec_code, trade_date,
           CASE WHEN ma5 > ma20 AND lag(ma5 > ma20) OVER w = false THEN 'up'
                WHEN ma5 < ma20 AND lag(ma5 < ma20) OVER w = false THEN 'down' END AS direction
         FROM ma WINDOW w AS (PARTITION BY sec_code ORDER BY trade_date))
       WHERE direction IS NOT NULL""",
)

MA_STACK_SQL = with_ctes(
    ADJUSTED_BARS_CTE + _MA_CTE,
    "SELECT sec_code, trade_date, coalesce(ma5 > ma10 AND ma10 > ma20 AND ma20 > ma60, false) AS aligned FROM ma",
)

CLOSE_CHANGE_ROWS_SQL = with_ctes(
    CLEAN_BARS_CTE,
    """SELECT sec_code, trade_date, close FROM (
         SELECT *, lag(close) OVER (PARTITION BY sec_code ORDER BY trade_date) AS p FROM clean_bars)
       WHERE p IS NULL OR close <> p""",
)

TOP_MONTHLY_TENTH_SQL = with_ctes(
    ADJUSTED_BARS_CTE + _MONTHLY_RETURNS_CTE,
    """SELECT month, sec_code, ret, rank::INT AS rank FROM (
         SELECT *, count(*) OVER (PARTITION BY month) AS n,
                row_number() OVER (PARTITION BY month ORDER BY ret DESC, sec_code) AS rank FROM monthly)
       WHERE n >= 10 AND rank <= floor(n / 10)""",
)

YEAR_SCORE_EXTREMES_SQL = with_ctes(
    ADJUSTED_BARS_CTE,
    """SELECT sec_code, score, CASE WHEN t <= k THEN 'top' ELSE 'bottom' END AS side FROM (
         SELECT *, floor(count(*) OVER () * 0.1) AS k,
                row_number() OVER (ORDER BY score DESC, sec_code) AS t,
                row_number() OVER (ORDER BY score ASC, sec_code) AS b
         FROM (SELECT sec_code, CASE WHEN arg_min(close, trade_date) = 0 THEN 0.0
                 ELSE (arg_max(close, trade_date) - arg_min(close, trade_date)) / abs(arg_min(close, trade_date)) END AS score
               FROM adjusted_bars WHERE trade_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' GROUP BY 1))
       WHERE t <= k OR b <= k""",
)

DAILY_COMPLETENESS_SQL = with_ctes(
    CLEAN_BARS_CTE + CALENDAR_CTE + """,
days AS (
  SELECT c.trade_date, count(b.sec_code) AS bars
  FROM calendar c LEFT JOIN clean_bars b ON b.trade_date = c.trade_date GROUP BY 1
)""",
    "SELECT trade_date, bars, bars >= 0.9 * (SELECT quantile_cont(bars, 0.5) FROM days) AS complete FROM days",
)

ELIGIBLE_UNIVERSE_SQL = with_ctes(
    MASTER_CTE,
    """SELECT sec_code, list_date FROM master
       WHERE list_date <= DATE '2025-12-31' - INTERVAL 365 DAY AND (delist_date IS NULL OR delist_date > DATE '2025-12-31')
         AND NOT is_st AND NOT contains(sec_name, '退') AND NOT contains(sec_name, 'PT')""",
)


# ------------------------------------------------------- sessions, custom

def session_grid(spark: SparkSession, data_dir: str, levels=("1m", "5m", "15m", "30m", "1h", "1d", "1wk")) -> DataFrame:
    """Expected bar times of the mainland market between the first and last
    day of the quote feed, for each bar level: trading days come from the
    benchmark calendar, sessions 09:30-11:30 and 13:00-15:00 with both ends
    included, weekly bars on Fridays."""
    from panelspark.operators.sessions import session_grid as grid

    feed_days = raw(spark, data_dir, "quote_feed").agg(
        F.min(F.to_date("published_at")).alias("a"), F.max(F.to_date("published_at")).alias("b")
    )
    days = calendar(spark, data_dir).join(
        F.broadcast(feed_days), (F.col("trade_date") >= F.col("a")) & (F.col("trade_date") <= F.col("b"))
    ).select("trade_date")
    out = None
    for level in levels:
        g = grid(days, level).select(F.lit("cn").alias("market"), F.lit(level).alias("level"), "bar_time")
        out = g if out is None else out.unionByName(g)
    return out


def custom_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user function applied per security: each adjusted close's distance
    below its running peak (the panel form is ``transform_panel``)."""
    from panelspark.operators.custom import drawdown, transform_each

    return transform_each(
        adjusted_bars(spark, data_dir).select(*KEYS, "close"), drawdown,
        "sec_code string, trade_date date, drawdown double",
    )
