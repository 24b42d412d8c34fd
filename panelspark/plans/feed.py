"""What the live feed's messages hold."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from panelspark.plans.inputs import raw
from panelspark.session import work_dir
from panelspark.sources.messages import field_report, parse_messages


def land_messages(feed: DataFrame, root: str) -> None:
    """Write good messages with all their fields to ``<root>/messages`` and the others, as they came, to ``<root>/quarantine``."""
    parsed = parse_messages(feed)
    parsed.where("message is not null").drop("payload").write.parquet(os.path.join(root, "messages"))
    parsed.where("message is null").drop("message").write.parquet(os.path.join(root, "quarantine"))


def feed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which fields the feed's messages carry, of what type and since when, also fields nobody declared."""
    root = work_dir(spark, "feed_fields")
    land_messages(raw(spark, data_dir, "quote_feed"), root)
    return field_report(spark.read.parquet(os.path.join(root, "messages")))
