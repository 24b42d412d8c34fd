"""Theme-tag jobs over the security master and daily bars."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.symbols import normalize_code
from panelspark.operators import stats
from panelspark.operators import tags as tg
from panelspark.plans.inputs import clean_bars, master, raw
from panelspark.session import work_dir
from panelspark.sources import ingest


def tag_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the industry tags leading the day's limit-up pool by
    turnover and float size, with their leading streak and tier."""
    m = master(spark, data_dir)
    flags = stats.limit_flags(clean_bars(spark, data_dir)).where("is_limit_up")
    pool = flags.join(m.select("sec_code", "float_shares"), "sec_code", "left").select(
        F.col("trade_date").alias("pool_date"), "sec_code", "amount",
        F.coalesce(F.col("close") * F.col("float_shares"), F.lit(0.0)).alias("size"),
    )
    return tg.tag_leaders(pool, tg.industry_tags(m))


def tag_apply_changes(spark: SparkSession, data_dir: str, keep_current: bool = False) -> DataFrame:
    """Tag history from the master's versions: each security starts with
    the industry of its first version, and every later version is a change;
    history accumulates and the latest becomes active."""
    v = ingest.security_versions(raw(spark, data_dir, "securities")).select(
        "sec_code", tg.tag_text(F.col("industry")).alias("tag"), F.col("updated_at").alias("set_at"),
        F.lit(False).alias("set_by_user"),
    ).distinct()
    first = v.groupBy("sec_code").agg(F.min("set_at").alias("first_at"))
    v = v.join(first, "sec_code")
    current = v.where(F.col("set_at") == F.col("first_at")).drop("first_at")
    changes = v.where(F.col("set_at") > F.col("first_at")).drop("first_at")
    return tg.apply_tag_changes(current, changes, keep_current)


def fuzzy_tag_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw vendor industry labels matched to the cleaned industry catalogue
    by shared characters; labels that match nothing become new tags."""
    m = master(spark, data_dir)
    catalogue = m.select(tg.tag_text(F.col("industry")).alias("tag")).distinct()
    aliases = raw(spark, data_dir, "securities").select(F.col("industry").alias("alias")).where(
        F.col("alias").isNotNull()
    ).distinct()
    return tg.fuzzy_match(aliases, catalogue)


def tag_events(news: DataFrame) -> DataFrame:
    """``sec_code, kind, tag, at``: the tags that articles suggest for the stocks they name, in order of publication.

    An article counts once, by its row with the smallest code."""
    articles = news.groupBy("news_id").agg(F.min_by(F.struct("published_at", "up"), F.struct("sec_code", "published_at")).alias("n"))
    items = articles.select("news_id", "n.published_at", F.posexplode("n.up").alias("place", "item"))
    kind = F.when(F.col("item.tag_type") == "main_tag", "main").when(F.col("item.tag_type") == "sub_tag", "sub")
    named = items.select(kind.alias("kind"), F.col("item.tag").alias("tag"), F.struct("published_at", "news_id", "place").alias("at"), F.explode("item.stocks").alias("stock"))
    return named.where("kind is not null and tag is not null and stock.sec_code is not null").select(normalize_code("stock.sec_code").alias("sec_code"), "kind", "tag", "at")


def tag_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every security's theme tags: its industry, then what the news suggested, with 'Chips' taken out of use.

    The tag table is written and read back."""
    start = master(spark, data_dir).select("sec_code", F.coalesce("industry", F.lit("other")).alias("main_tag"))
    tags = tg.replay_tag_events(start, tag_events(raw(spark, data_dir, "news")), {"Solar": "Energy", "Vaccines": "Health"}, "Chips")
    path = os.path.join(work_dir(spark, "tag_upkeep"), "tags")
    tags.write.parquet(path)
    return spark.read.schema(tags.schema).parquet(path)
