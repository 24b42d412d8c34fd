"""Screen, top-k and read jobs over the landed tables.

Signals per security and bar (MACD states, Bollinger band breaks, closes
falling below a mean, liquid moving-average stacks), per-day top movers,
the last bars of each security, the trading calendar and each industry's
share of the day's turnover. Beside them are DuckDB statements of their
results, used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.functions.columns import rolling_mean, rolling_std_pop, safe_div, series_window
from panelspark.operators import recurrences as rec
from panelspark.operators import screens as sc
from panelspark.operators import stats
from panelspark.operators.indicators import moving_averages, prefix_means
from panelspark.operators.tags import group_breadth, tag_by_industry
from panelspark.plans.inputs import (
    ADJUSTED_BARS_CTE,
    CALENDAR_CTE,
    CHANGES_CTE,
    CLEAN_BARS_CTE,
    MASTER_CTE,
    adjusted_bars,
    calendar,
    clean_bars,
    master,
    raw,
    with_ctes,
)
from panelspark.plans.ingest import HOLDINGS_TABLE_SQL
from panelspark.plans import market
from panelspark.plans.market import industry_composition
from panelspark.sources import ingest
from panelspark.sources.query import latest_per_entity

KEYS = ["sec_code", "trade_date"]


def macd_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bar: MACD bull state, bull for ten bars running, and fast line
    above slow."""
    return sc.macd_signals(rec.macd(adjusted_bars(spark, data_dir)))


def band_signal(spark: SparkSession, data_dir: str, n: int = 20, width: float = 2.0) -> DataFrame:
    """Per bar: true when the adjusted close is under the lower 20-bar
    Bollinger band, false over the upper one, with band width and place."""
    w = series_window()
    bars = adjusted_bars(spark, data_dir).select(
        *KEYS, "close", rolling_mean("close", n, w).alias("mid"), rolling_std_pop("close", n, w).alias("_sd")
    )
    bands = bars.select(
        *KEYS, "close", "mid",
        (F.col("mid") + width * F.col("_sd")).alias("upper"), (F.col("mid") - width * F.col("_sd")).alias("lower"),
    )
    return sc.band_signal(bands)


def fall_below(spark: SparkSession, data_dir: str, n: int = 10, interval: int = 3) -> DataFrame:
    """A sell signal (false) on bars ending three closes in a row under the
    10-bar mean; null elsewhere."""
    bars = prefix_means(adjusted_bars(spark, data_dir).select(*KEYS, "close"), "close", (n,), "ma")
    return sc.fall_below(bars, f"ma{n}", interval)


def liquid_alignment(spark: SparkSession, data_dir: str, turnover_floor: float = 3e8) -> DataFrame:
    """Bars where MA5 > MA10 > MA250 of the adjusted close and the day's
    turnover exceeds 300 million."""
    ma = moving_averages(adjusted_bars(spark, data_dir), (5, 10, 250), ())
    return sc.liquid_alignment(ma, ["ma5", "ma10", "ma250"], turnover_floor)


def daily_top_gainers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Per trading day, the ten securities with the largest close-to-close
    change, ranked 1 to 10 (ties by code)."""
    changes = stats.with_change(clean_bars(spark, data_dir))
    return sc.top_movers(changes, "change", n).select("trade_date", "rank", "sec_code", "change")


def latest_bars(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The last ten clean bars of every security."""
    bars = clean_bars(spark, data_dir).select(*KEYS, "open", "high", "low", "close", "volume", "amount")
    return latest_per_entity(bars, n)


def trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trading calendar: every date with benchmark index bars."""
    return calendar(spark, data_dir)


def industry_turnover_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and industry, the industry's share of the day's turnover."""
    comp = industry_composition(spark, data_dir).select("trade_date", "industry", "turnover")
    return sc.share_of_total(comp, "turnover", "trade_date")


def breakout_by_cap(spark: SparkSession, data_dir: str, memory: int = 60, turnover_floor: float = 5e8) -> DataFrame:
    """Bars in a liquid breakout on long means, with the liquidity floor set
    by size: the adjusted close within 15% above MA120 or within 10% above
    MA250; turnover above 500 million; turnover rate above 2% for a cap
    (turnover / turnover rate) up to 15 billion and above 1% beyond; and a
    trigger (that state on more than twice the 30-bar mean volume) on this
    bar or one of the previous ``memory`` bars."""
    w = series_window()
    bars = moving_averages(adjusted_bars(spark, data_dir), (120, 250), (30,))
    c = F.col("close")
    up = ((F.col("ma120") < c) & (c < 1.15 * F.col("ma120"))) | ((F.col("ma250") < c) & (c < 1.1 * F.col("ma250")))
    cap = safe_div(F.col("amount"), F.col("turnover_rate"))
    rate_floor = F.when(cap <= 15e9, F.lit(0.02)).otherwise(F.lit(0.01))
    liquid = (F.col("amount") > turnover_floor) & (F.col("turnover_rate") > rate_floor)
    state = F.coalesce(up & liquid, F.lit(False))
    df = bars.select(*KEYS, "close", "amount", state.alias("_state"),
                     F.coalesce(F.col("volume") > 2 * F.col("vol_ma30"), F.lit(False)).alias("_heavy"))
    recent = F.max((F.col("_state") & F.col("_heavy")).cast("int")).over(w.rowsBetween(-memory, 0)) == 1
    return df.withColumn("_recent", recent).where(F.col("_state") & F.col("_recent")).select(*KEYS, "close", "amount")


def fund_follow_signal(spark: SparkSession, data_dir: str, buy_above: float = 0.05, sell_below: float = -0.5) -> DataFrame:
    """Per security and half-year or annual report: shares held by all
    funds, the change against the previous such report, and a signal, true
    (follow in) above +5% and false (follow out) below -50%. Only the full
    reports (06-30 and 12-31) are compared, since quarter reports list the
    top ten holdings only."""
    h = ingest.holdings_table(raw(spark, data_dir, "fund_holdings"))
    full = h.where(F.month("report_date").isin(6, 12))
    held = full.groupBy("sec_code", "report_date").agg(F.sum("shares").alias("fund_shares"))
    prev = F.lag("fund_shares").over(Window.partitionBy("sec_code").orderBy("report_date"))
    df = held.select("sec_code", "report_date", "fund_shares", (safe_div(F.col("fund_shares"), prev) - 1).alias("change"))
    signal = F.when(F.col("change") > buy_above, F.lit(True)).when(F.col("change") < sell_below, F.lit(False))
    return df.select("sec_code", "report_date", "fund_shares", "change", signal.alias("signal"))


def system_pools(spark: SparkSession, data_dir: str, top: int = 30) -> DataFrame:
    """The standing pools of the last trading day, one row per pool and
    member: ``short`` (the top 30 gainers of any 1- to 19-day look-back,
    today's limit-ups, and the active and trending screens), ``long`` (the
    top 30 of any 20- to 49-day look-back), ``breakout`` (today's volume and
    cap-banded breakouts), ``short_long`` (the two lists together) and
    ``all`` (every list)."""
    from panelspark.plans import market

    last = clean_bars(spark, data_dir).agg(F.max("trade_date")).scalar()
    short_top = market.top_multi_period(spark, data_dir, tuple(range(1, 20)), top).select("sec_code")
    long_top = market.top_multi_period(spark, data_dir, tuple(range(20, 50)), top).select("sec_code")
    flags = stats.limit_flags(clean_bars(spark, data_dir))
    limit_up = flags.where((F.col("trade_date") == F.lit(last)) & F.col("is_limit_up")).select("sec_code")
    short = (
        short_top.unionByName(limit_up)
        .unionByName(market.active_screen(spark, data_dir).select("sec_code"))
        .unionByName(market.trending_screen(spark, data_dir).select("sec_code"))
    )
    breakout = (
        market.volume_breakout(spark, data_dir).where(F.col("trade_date") == F.lit(last)).select("sec_code")
        .unionByName(breakout_by_cap(spark, data_dir).where(F.col("trade_date") == F.lit(last)).select("sec_code"))
    )

    def pool(name: str, members: DataFrame) -> DataFrame:
        return members.distinct().select(F.lit(name).alias("pool"), F.lit(last).alias("pool_date"), "sec_code")

    lists = {"short": short, "long": long_top, "breakout": breakout}
    out = [pool(n, m) for n, m in lists.items()]
    out.append(pool("short_long", short.unionByName(long_top)))
    out.append(pool("all", short.unionByName(long_top).unionByName(breakout)))
    result = out[0]
    for p in out[1:]:
        result = result.unionByName(p)
    return result


def pool_quotes(spark: SparkSession, data_dir: str, pool: str = "all") -> DataFrame:
    """Members of a standing pool on its day with their quote (close,
    change, turnover, turnover rate), name, main tag (from industry) and
    limit flags. Pool members are few; the quote side is one day's
    cross-section, filtered before the join."""
    members = system_pools(spark, data_dir).where(F.col("pool") == pool)
    day = members.agg(F.max("pool_date")).scalar()
    flags = stats.limit_flags(clean_bars(spark, data_dir)).where(F.col("trade_date") == F.lit(day))
    m = master(spark, data_dir)
    quotes = flags.join(members.select("sec_code"), "sec_code", "left_semi")
    return (
        quotes.join(m.select("sec_code", "sec_name"), "sec_code", "left")
        .join(tag_by_industry(m).withColumnRenamed("tag", "main_tag"), "sec_code", "left")
        .select(
            F.lit(pool).alias("pool"), "trade_date", "sec_code", "sec_name", "main_tag", "close", "change", "amount",
            "turnover_rate", "is_limit_up", "is_limit_down", "near_limit_up",
        )
    )


def tag_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and main tag (each security's industry as its tag, else
    'other'): members, risers, fallers (flat counts as down), limit-up and
    limit-down counts, turnover, mean change and 0-based position by
    turnover."""
    flags = stats.limit_flags(clean_bars(spark, data_dir))
    return group_breadth(flags, tag_by_industry(master(spark, data_dir)), "tag")


# ------------------------------------------------------------------ oracles

def _fr(n: int) -> str:
    return f"(PARTITION BY sec_code ORDER BY trade_date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"


def _exact_mean(x: str, n: int) -> str:
    return (
        f"CASE WHEN count({x}) OVER {_fr(n)} = {n} "
        f"THEN CAST(avg(CAST({x} AS DECIMAL(38,12))) OVER {_fr(n)} AS DOUBLE) END"
    )


BAND_SIGNAL_SQL = with_ctes(
    ADJUSTED_BARS_CTE + f""",
b AS (SELECT sec_code, trade_date, close,
             CASE WHEN count(close) OVER {_fr(20)} = 20 THEN avg(close) OVER {_fr(20)} END AS mid,
             CASE WHEN count(close) OVER {_fr(20)} = 20 THEN stddev_pop(close) OVER {_fr(20)} END AS sd FROM adjusted_bars),
c AS (SELECT sec_code, trade_date, close, mid, mid + 2 * sd AS upper, mid - 2 * sd AS lower FROM b)""",
    """SELECT sec_code, trade_date,
              CASE WHEN close < lower THEN true WHEN close > upper THEN false END AS signal,
              CASE WHEN mid <> 0 THEN (upper - lower) / mid END AS width,
              CASE WHEN upper - lower <> 0 THEN (close - lower) / (upper - lower) END AS position FROM c""",
)

FALL_BELOW_SQL = with_ctes(
    ADJUSTED_BARS_CTE + f""",
m AS (SELECT sec_code, trade_date, close, {_exact_mean('close', 10)} AS ma10 FROM adjusted_bars),
u AS (SELECT sec_code, trade_date, CASE WHEN close < ma10 THEN 1 ELSE 0 END AS under FROM m)""",
    f"""SELECT sec_code, trade_date,
              CASE WHEN count(*) OVER {_fr(3)} = 3 AND sum(under) OVER {_fr(3)} = 3 THEN false END AS signal FROM u""",
)

LIQUID_ALIGNMENT_SQL = with_ctes(
    ADJUSTED_BARS_CTE + f""",
m AS (SELECT sec_code, trade_date, amount, {_exact_mean('close', 5)} AS ma5, {_exact_mean('close', 10)} AS ma10,
             {_exact_mean('close', 250)} AS ma250 FROM adjusted_bars)""",
    "SELECT sec_code, trade_date, coalesce(amount > 3e8 AND ma5 > ma10 AND ma10 > ma250, false) AS filter_result FROM m",
)

DAILY_TOP_GAINERS_SQL = with_ctes(
    CLEAN_BARS_CTE + """,
c AS (SELECT sec_code, trade_date, close / lag(close) OVER (PARTITION BY sec_code ORDER BY trade_date) - 1 AS change
      FROM clean_bars),
r AS (SELECT *, row_number() OVER (PARTITION BY trade_date ORDER BY change DESC, sec_code) AS rank
      FROM c WHERE change IS NOT NULL)""",
    "SELECT trade_date, rank, sec_code, change FROM r WHERE rank <= 10",
)

LATEST_BARS_SQL = with_ctes(
    CLEAN_BARS_CTE + """,
r AS (SELECT *, row_number() OVER (PARTITION BY sec_code ORDER BY trade_date DESC) AS r FROM clean_bars)""",
    "SELECT sec_code, trade_date, open, high, low, close, volume, amount FROM r WHERE r <= 10",
)

TRADING_DAYS_SQL = with_ctes(CALENDAR_CTE, "SELECT trade_date FROM calendar")

BREAKOUT_BY_CAP_SQL = with_ctes(
    ADJUSTED_BARS_CTE + f""",
m AS (SELECT sec_code, trade_date, close, amount, turnover_rate, volume, {_exact_mean('close', 120)} AS ma120,
             {_exact_mean('close', 250)} AS ma250, {_exact_mean('volume', 30)} AS vol_ma30 FROM adjusted_bars),
s AS (SELECT *,
             coalesce(((ma120 < close AND close < 1.15 * ma120) OR (ma250 < close AND close < 1.1 * ma250))
                      AND amount > 5e8
                      AND turnover_rate > CASE WHEN (CASE WHEN turnover_rate <> 0 THEN amount / turnover_rate END) <= 15e9
                                               THEN 0.02 ELSE 0.01 END, false) AS st,
             coalesce(volume > 2 * vol_ma30, false) AS heavy FROM m),
r AS (SELECT *, max(CASE WHEN st AND heavy THEN 1 ELSE 0 END)
                  OVER (PARTITION BY sec_code ORDER BY trade_date ROWS BETWEEN 60 PRECEDING AND CURRENT ROW) AS rec FROM s)""",
    "SELECT sec_code, trade_date, close, amount FROM r WHERE st AND rec = 1",
)

FUND_FOLLOW_SQL = f"""
WITH h AS ({HOLDINGS_TABLE_SQL}),
held AS (SELECT sec_code, report_date, sum(shares) AS fund_shares FROM h WHERE month(report_date) IN (6, 12) GROUP BY 1, 2),
c AS (SELECT *, CASE WHEN lag(fund_shares) OVER w <> 0 THEN fund_shares / lag(fund_shares) OVER w END - 1 AS change
      FROM held WINDOW w AS (PARTITION BY sec_code ORDER BY report_date))
SELECT sec_code, report_date, fund_shares, change,
       CASE WHEN change > 0.05 THEN true WHEN change < -0.5 THEN false END AS signal FROM c
"""


__all__ = [
    "band_signal", "breakout_by_cap", "fund_follow_signal", "pool_quotes", "system_pools", "tag_breadth", "daily_top_gainers", "fall_below", "industry_turnover_share", "latest_bars",
    "liquid_alignment", "macd_signals", "trading_days",
]

TAG_BREADTH_SQL = with_ctes(
    CLEAN_BARS_CTE + CHANGES_CTE + MASTER_CTE + """,
t AS (SELECT sec_code, CASE WHEN lower(trim(industry)) IS NULL OR lower(trim(industry)) = '' THEN 'other'
                            ELSE lower(trim(industry)) END AS tag FROM master),
j AS (SELECT f.*, coalesce(t.tag, 'other') AS tag FROM limit_flags f LEFT JOIN t USING (sec_code)),
a AS (SELECT trade_date, tag, count(*) AS members, count(*) FILTER (WHERE change > 0) AS up,
             count(*) FILTER (WHERE change <= 0) AS down, count(*) FILTER (WHERE is_limit_up) AS limit_up,
             count(*) FILTER (WHERE is_limit_down) AS limit_down, sum(amount) AS turnover, avg(change) AS mean_change
      FROM j GROUP BY 1, 2)""",
    """SELECT *, CAST(row_number() OVER (PARTITION BY trade_date ORDER BY turnover DESC, members DESC, tag) - 1 AS INT) AS position
       FROM a""",
)

