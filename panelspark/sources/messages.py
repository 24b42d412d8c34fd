"""Messages kept whole: every field of a JSON payload, declared or not.

A payload becomes one ``VARIANT`` value, so fields that a producer adds later
are stored and can be queried without a change of schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def json_object(text: Column) -> Column:
    """The text as a variant if it is exactly one JSON object, else null.

    Repeated field names make it null. The parser stops at the end of the
    first value, so text after the object is found by parsing it inside a list
    and inside an object: only ``,`` may follow a value in both, and then the
    list holds more than one.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"m":'), text, F.lit("}")))
    value = F.try_variant_get(listed, "$[0]", "variant")
    whole = named.isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull()
    return F.when(whole & F.schema_of_variant(value).startswith("OBJECT"), value)


def parse_messages(feed: DataFrame, payload: str = "payload") -> DataFrame:
    """Adds ``message``, the payload with all its fields, null for a bad payload."""
    return feed.withColumn("message", json_object(F.col(payload)))


def json_type(value: Column) -> Column:
    """'string', 'number', 'boolean', 'object', 'array' or 'null', as the value is written in JSON."""
    kind = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    plain = F.when(kind == "VOID", "null").when(kind.isin("STRING", "BOOLEAN", "OBJECT", "ARRAY"), F.lower(kind))
    return plain.otherwise("number")


def field_report(messages: DataFrame, by: str = "topic", at: str = "published_at") -> DataFrame:
    """Per ``by``, top-level field and JSON type: messages with it, their share of all, and the first and last time.

    ``messages`` holds good messages only. Counts are summed before they are
    shuffled, so a topic with most of the messages is no single task's work.
    """
    fields = messages.select(by, at, "message").lateralJoin(messages.sparkSession.tvf.variant_explode(F.col("message").outer()))
    found = fields.groupBy(by, F.col("key").alias("field"), json_type(F.col("value")).alias("type")).agg(
        F.count(F.lit(1)).alias("messages"), F.min(at).alias("first_seen"), F.max(at).alias("last_seen"))
    totals = messages.groupBy(F.col(by).alias("_by")).agg(F.count(F.lit(1)).alias("_all"))
    return found.join(totals, F.col(by).eqNullSafe(F.col("_by"))).select(
        by, "field", "type", "messages", (F.col("messages") / F.col("_all")).alias("share"), "first_seen", "last_seen")
