"""Jobs on money flows, money supply, intraday turnover, news and named seats,
and the general read of a canonical table."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.functions.columns import clean_double, safe_div
from panelspark.functions.dates import int_to_date
from panelspark.functions.symbols import normalize_code
from panelspark.plans.inputs import CLEAN_BARS_CTE, MASTER_CTE, _int_date_sql, _norm_code_sql, _num_sql, clean_bars, master, raw, with_ctes
from panelspark.session import work_dir
from panelspark.sources.query import query_data

SIZES = ["main", "huge", "big", "medium", "small"]

#: Words that count as a mention of each topic in a lower-cased news title.
TOPICS = {
    "chips": ["芯片", "半导体", "chip", "semiconductor"],
    "robots": ["机器人", "robot"],
    "batteries": ["锂电", "电池", "battery", "lithium"],
    "energy": ["光伏", "风电", "solar", "wind power"],
    "medicine": ["疫苗", "创新药", "vaccine", "drug"],
    "artificial intelligence": ["人工智能", "大模型", "data centre", "artificial intelligence"],
}


# ------------------------------------------------------------ general read

def read_records(
    table: DataFrame, securities: DataFrame, codes: Sequence[str] | None = None,
    exchanges: Sequence[str] | None = None, **conditions,
) -> DataFrame:
    """Rows of any canonical table by code, exchange and the conditions of ``query_data``.

    Codes match after normalisation; an empty list gives no rows. Exchanges
    are looked up in the security master.
    """
    if codes is not None:
        table = table.where(F.col("sec_code").isin([normalize_code(F.lit(c)) for c in codes]) if codes else F.lit(False))
    if exchanges is not None:
        table = table.join(securities.where(F.col("exchange").isin(list(exchanges))).select("sec_code"), "sec_code", "left_semi")
    return query_data(table, **conditions)


def query_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shenzhen bars of the first half of 2024 on which at least 5% of the float changed hands."""
    start, end = "2024-01-01", "2024-06-30"
    return read_records(
        clean_bars(spark, data_dir, start, end), master(spark, data_dir), exchanges=["sz"],
        filters=[F.col("turnover_rate") >= 0.05], columns=["sec_code", "trade_date", "close", "turnover_rate"],
    )


# --------------------------------------------------------------- rankings

def liquidity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most and least traded tenth of securities in 2025, by mean and sum
    of money traded and of turnover rate. One row per security is ranked."""
    measures = ["amount", "turnover_rate"]
    bars = clean_bars(spark, data_dir, "2025-01-01", "2025-12-31")
    scores = bars.groupBy("sec_code").agg(*[f(m).alias(f"{m}_{name}") for m in measures for name, f in (("mean", F.avg), ("sum", F.sum))])
    each = [F.struct(F.lit(m).alias("measure"), F.lit(k).alias("method"), F.col(f"{m}_{k}").alias("score")) for m in measures for k in ("mean", "sum")]
    long = scores.select("sec_code", F.inline(F.array(*each))).where("score is not null")
    one = Window.partitionBy("measure", "method")
    tenth = F.floor(F.count("*").over(one) / 10)
    ranked = long.select(
        "*", tenth.alias("tenth"), F.row_number().over(one.orderBy(F.desc("score"), "sec_code")).alias("high"),
        F.row_number().over(one.orderBy("score", "sec_code")).alias("low"),
    )
    side = F.when(F.col("high") <= F.col("tenth"), "top").when(F.col("low") <= F.col("tenth"), "bottom")
    return ranked.select("measure", "method", "sec_code", "score", side.alias("side")).where("side is not null")


def seat_signals(spark: SparkSession, data_dir: str, seat: str = "Institutional Seat") -> DataFrame:
    """A buy signal on every day that ``seat`` is the first buyer of a security."""
    rows = raw(spark, data_dir, "seat_disclosures").where(F.trim("dep1") == seat)
    return rows.select(normalize_code("sec_code").alias("sec_code"), int_to_date("trade_date").alias("trade_date"), F.lit("long").alias("side")).distinct()


# ------------------------------------------------------------ money flows

def money_flow_table(landed: DataFrame) -> DataFrame:
    """Vendor money flows as money and fractions, one row per security and day.

    Rows with a missing value are left out; of repeats the one with the
    largest main inflow stays. The net rate is null without a main inflow or rate.
    """
    numbers = [f"net_{kind}_{s}" for kind in ("amount", "pct") for s in SIZES]
    rows = landed.select(normalize_code("sec_code").alias("sec_code"), int_to_date("trade_date").alias("trade_date"), *[clean_double(c).alias(c) for c in numbers]).dropna()
    best = rows.groupBy("sec_code", "trade_date").agg(F.max(F.struct(*numbers)).alias("r"))
    flows = best.select(
        "sec_code", "trade_date", *[(F.col(f"r.net_amount_{s}") * 10_000).alias(f"{s}_inflow") for s in SIZES],
        *[(F.col(f"r.net_pct_{s}") / 100).alias(f"{s}_rate") for s in SIZES],
    )
    net = F.col("huge_inflow") + F.col("big_inflow") + F.col("medium_inflow") + F.col("small_inflow")
    traded = safe_div(F.col("main_inflow"), F.col("main_rate"))
    return flows.withColumn("net_inflow", net).withColumn("net_rate", safe_div(F.col("net_inflow"), traded))


def net_money_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored money flow table."""
    path = os.path.join(work_dir(spark, "money_flow"), "table")
    money_flow_table(raw(spark, data_dir, "money_flows")).write.parquet(path)
    return spark.read.parquet(path)


def index_money_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and board, inflows summed over its securities and inflow rates averaged."""
    flows = money_flow_table(raw(spark, data_dir, "money_flows")).join(master(spark, data_dir).select("sec_code", "board"), "sec_code")
    return flows.groupBy("trade_date", "board").agg(
        F.count("*").alias("securities"), *[F.sum(f"{s}_inflow").alias(f"{s}_inflow") for s in SIZES], *[F.avg(f"{s}_rate").alias(f"{s}_rate") for s in SIZES])


def macro_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, growth of M1 less growth of M2 in percentage points; null where either is missing."""
    rows = raw(spark, data_dir, "money_supply")
    month = F.try_to_date(F.concat_ws("-", F.regexp_extract("month", r"(\d{4})\D+(\d{1,2})", 1), F.regexp_extract("month", r"(\d{4})\D+(\d{1,2})", 2)), "yyyy-M")
    growth = lambda c: F.max(F.trim(c).try_cast("double")).alias(c)
    return (rows.groupBy(month.alias("month")).agg(growth("m1_yoy"), growth("m2_yoy")).where("month is not null")
            .withColumn("spread", F.col("m1_yoy") - F.col("m2_yoy")))


# ------------------------------------------------------- intraday turnover

def turnover_vs_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per minute, the market's money turnover so far against the same minute of the previous day.

    The first snapshot of a security in a minute counts. Minutes after the
    close compare with the previous day's close; a missing minute gives null.
    The first day compares with itself.
    """
    quotes = raw(spark, data_dir, "minute_quotes").where("change_pct between -0.31 and 0.31")
    money = F.coalesce(clean_double("turnover"), F.lit(0.0))
    first = quotes.groupBy(normalize_code("sec_code").alias("sec_code"), F.date_trunc("minute", "quote_time").cast("timestamp_ntz").alias("minute")).agg(
        F.min(F.struct("quote_time", (-money).alias("less"))).alias("s"))
    minutes = first.groupBy("minute").agg(F.sum(-F.col("s.less")).alias("turnover")).withColumn("day", F.to_date("minute")).withColumn("clock", F.date_format("minute", "HH:mm"))
    days = minutes.select("day").distinct().select("day", F.lag("day").over(Window.orderBy("day")).alias("day_before"))  # bounded by the calendar
    earlier = minutes.select(F.col("day").alias("day_before"), F.col("clock").alias("compared"), F.col("turnover").alias("before"))
    both = minutes.join(days, "day").withColumn("compared", F.least("clock", F.lit("15:00"))).join(earlier, ["day_before", "compared"], "left")
    before = F.when(F.col("day_before").isNull(), F.col("turnover")).otherwise(F.col("before"))
    return both.select("minute", "turnover", before.alias("pre_turnover"), (F.col("turnover") - before).alias("turnover_change"))


# ------------------------------------------------------------------- news

def _recent(news: DataFrame, days: int) -> DataFrame:
    """News of the ``days`` days up to the newest title."""
    last = news.agg(F.max("published_at")).scalar()
    return news.where(F.col("published_at") > last - F.make_dt_interval(F.lit(days)))


def topic_members(news: DataFrame, securities: DataFrame, topics: Mapping[str, Sequence[str]], days: int = 60, threshold: int = 3) -> DataFrame:
    """``topic, sec_code, hits``: securities whose recent titles mention a topic often enough.

    Every security without such a topic is in ``other`` with its mentions of
    all topics. A title that is sent twice counts once.
    """
    titles = _recent(news, days).select("news_id", normalize_code("sec_code").alias("sec_code"), F.lower("title").alias("title")).distinct()
    hits = lambda words: F.sum(F.regexp_count("title", F.lit("|".join(rf"\Q{w.lower()}\E" for w in words))))
    counted = titles.groupBy("sec_code").agg(*[hits(words).alias(f"t{k}") for k, words in enumerate(topics.values())])
    every = securities.select("sec_code").join(counted, "sec_code", "left").na.fill(0)
    each = F.array(*[F.struct(F.lit(name).alias("topic"), F.col(f"t{k}").cast("long").alias("hits")) for k, name in enumerate(topics)])
    member = F.filter(each, lambda t: t["hits"] >= threshold)
    total = F.aggregate(each, F.lit(0).cast("long"), lambda a, t: a + t["hits"])
    other = F.array(F.struct(F.lit("other").alias("topic"), total.alias("hits")))
    return every.select("sec_code", F.inline(F.when(F.size(member) > 0, member).otherwise(other))).select("topic", "sec_code", "hits")


def news_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Securities by topic of their news titles of the last 60 days."""
    return topic_members(raw(spark, data_dir, "news"), master(spark, data_dir), TOPICS)


def suggestion_stats(spark: SparkSession, data_dir: str, days: int = 10) -> DataFrame:
    """Per suggested tag, its mentions and distinct securities in the last ``days`` days of news.

    An article counts once, however many securities carry it.
    """
    articles = _recent(raw(spark, data_dir, "news"), days).dropDuplicates(["news_id"])
    listed = F.concat(*[F.coalesce(c, F.array().cast(articles.schema[c].dataType)) for c in ("up", "down")])
    items = articles.select("news_id", F.posexplode(listed).alias("place", "item")).where("item.tag is not null")
    named = items.select("news_id", "place", "item.tag", F.explode_outer("item.stocks").alias("stock"))
    return named.groupBy("tag").agg(
        F.countDistinct("news_id", "place").alias("mentions"), F.countDistinct(normalize_code("stock.sec_code")).alias("securities"))


# ------------------------------------------------------------------ oracles

RECORDS_SQL = with_ctes(CLEAN_BARS_CTE + MASTER_CTE, """
SELECT sec_code, trade_date, close, turnover_rate FROM clean_bars
WHERE sec_code IN (SELECT sec_code FROM master WHERE exchange = 'sz')
  AND trade_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30' AND turnover_rate >= 0.05""")

LIQUIDITY_RANKING_SQL = with_ctes(CLEAN_BARS_CTE, """, year AS (SELECT * FROM clean_bars WHERE year(trade_date) = 2025), scores AS (
  SELECT 'amount' AS measure, 'mean' AS method, sec_code, avg(amount) AS score FROM year GROUP BY ALL
  UNION ALL SELECT 'amount', 'sum', sec_code, sum(amount) FROM year GROUP BY ALL
  UNION ALL SELECT 'turnover_rate', 'mean', sec_code, avg(turnover_rate) FROM year GROUP BY ALL
  UNION ALL SELECT 'turnover_rate', 'sum', sec_code, sum(turnover_rate) FROM year GROUP BY ALL
), ranked AS (
  SELECT *, count(*) OVER (PARTITION BY measure, method) // 10 AS tenth,
         row_number() OVER (PARTITION BY measure, method ORDER BY score DESC, sec_code) AS high,
         row_number() OVER (PARTITION BY measure, method ORDER BY score, sec_code) AS low
  FROM scores WHERE score IS NOT NULL
)
SELECT measure, method, sec_code, score, CASE WHEN high <= tenth THEN 'top' ELSE 'bottom' END AS side
FROM ranked WHERE high <= tenth OR low <= tenth""")

SEAT_SIGNALS_SQL = f"""
SELECT DISTINCT {_norm_code_sql('sec_code')} AS sec_code, {_int_date_sql('trade_date')} AS trade_date, 'long' AS side
FROM seat_disclosures WHERE trim(dep1) = 'Institutional Seat'"""

_FLOW_NUMBERS = [f"net_{kind}_{s}" for kind in ("amount", "pct") for s in SIZES]
NET_MONEY_FLOW_SQL = f"""
WITH landed AS (
  SELECT {_norm_code_sql('sec_code')} AS sec_code, {_int_date_sql('trade_date')} AS trade_date, {', '.join(f'{_num_sql(c)} AS {c}' for c in _FLOW_NUMBERS)}
  FROM money_flows
), flows AS (
  SELECT * FROM landed WHERE sec_code IS NOT NULL AND trade_date IS NOT NULL AND {' AND '.join(f'{c} IS NOT NULL' for c in _FLOW_NUMBERS)}
  QUALIFY row_number() OVER (PARTITION BY sec_code, trade_date ORDER BY net_amount_main DESC) = 1
), money AS (
  SELECT sec_code, trade_date, {', '.join(f'net_amount_{s} * 10000 AS {s}_inflow' for s in SIZES)}, {', '.join(f'net_pct_{s} / 100 AS {s}_rate' for s in SIZES)}
  FROM flows
)
SELECT *, huge_inflow + big_inflow + medium_inflow + small_inflow AS net_inflow,
       CASE WHEN main_inflow <> 0 AND main_rate <> 0 THEN (huge_inflow + big_inflow + medium_inflow + small_inflow) / (main_inflow / main_rate) END AS net_rate
FROM money"""

TURNOVER_VS_PRIOR_SQL = f"""
WITH snapshots AS (
  SELECT date_trunc('minute', quote_time) AS minute, coalesce({_num_sql('turnover')}, 0) AS turnover FROM minute_quotes
  WHERE change_pct BETWEEN -0.31 AND 0.31
  QUALIFY row_number() OVER (PARTITION BY {_norm_code_sql('sec_code')}, date_trunc('minute', quote_time) ORDER BY quote_time, coalesce({_num_sql('turnover')}, 0) DESC) = 1
), minutes AS (SELECT minute, sum(turnover) AS turnover FROM snapshots GROUP BY 1),
days AS (SELECT day, lag(day) OVER (ORDER BY day) AS before FROM (SELECT DISTINCT minute::DATE AS day FROM minutes))
SELECT m.minute, m.turnover, CASE WHEN d.before IS NULL THEN m.turnover ELSE p.turnover END AS pre_turnover,
       m.turnover - CASE WHEN d.before IS NULL THEN m.turnover ELSE p.turnover END AS turnover_change
FROM minutes m JOIN days d ON m.minute::DATE = d.day
LEFT JOIN minutes p ON p.minute = d.before + least(m.minute::TIME, TIME '15:00:00')"""
