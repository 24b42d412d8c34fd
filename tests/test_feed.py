"""Messages with all their fields, and the dated table of chosen securities."""

import datetime as dt
import json

from pyspark.sql import functions as F

from panelspark.plans import timeline
from panelspark.plans.feed import feed_fields
from panelspark.sources.messages import field_report, parse_messages
from tests.support import duck

AT = dt.datetime(2025, 1, 2, 9, 30)


def unique_fields(pairs):
    if len({k for k, _ in pairs}) < len(pairs):
        raise ValueError("repeated name")
    return dict(pairs)


def plain_types(payload):
    """Field names and JSON types by Python's own parser; None for a bad payload."""
    try:
        message = json.loads(payload, object_pairs_hook=unique_fields, parse_constant=lambda c: 1 / 0)
    except (ValueError, TypeError, ZeroDivisionError):
        return None
    names = {str: "string", bool: "boolean", int: "number", float: "number", dict: "object", list: "array", type(None): "null"}
    return {(k, names[type(v)]) for k, v in message.items()} if isinstance(message, dict) else None


def test_messages_are_one_object_each(spark):
    # made-up payloads, most of them broken on purpose
    payloads = ['{"a":1} x', '{"a":1}{"b":2}', '{"a":1}]', '{"a":1}}', '{"a":1},{"b":2}', '{"a":1},"b":2', '{"a":1,"a":2}', "", " ", "[1]", "5", None, "{'a':1}", '{"a":1', '{"a":NaN}',
                '{}', ' {"A":"1", "a":1}\n', '{"x":null,"y":[1],"z":{"q":1},"t":true,"f":1.5}', '{"a": "]"}', '{"a b.c": 2e3}']
    feed = spark.createDataFrame([("t", p, AT + dt.timedelta(minutes=i)) for i, p in enumerate(payloads)], "topic string, payload string, published_at timestamp_ntz")
    messages = parse_messages(feed)
    assert [r.good for r in messages.orderBy("published_at").select(F.col("message").isNotNull().alias("good")).collect()] == [plain_types(p) is not None for p in payloads]
    good = [(plain_types(p), i) for i, p in enumerate(payloads) if plain_types(p) is not None]
    want = {}
    for fields, i in good:
        for field in fields:
            want.setdefault(field, []).append(AT + dt.timedelta(minutes=i))
    got = {(r.field, r.type): (r.messages, r.share, r.first_seen, r.last_seen) for r in field_report(messages.where("message is not null")).collect()}
    assert got == {k: (len(v), len(v) / len(good), min(v), max(v)) for k, v in want.items()}


def test_feed_report_equals_a_plain_count(spark, odd):
    rows = duck(odd).execute("select topic, payload from quote_feed").fetchall()
    want = {}
    for topic, payload in rows:
        for field in plain_types(payload) or ():
            want[(topic, *field)] = want.get((topic, *field), 0) + 1
    assert {(r.topic, r.field, r.type): r.messages for r in feed_fields(spark, odd).collect()} == want


def test_timeline_takes_codes_in_any_form(spark, odd):
    whole = timeline.security_timeline(spark, odd, ["600000", "000001.SZ"])
    rows = set(whole.collect())
    assert set(timeline.security_timeline(spark, odd, [" 600000.sh ", "600000", "000001", "999999", None]).collect()) == rows
    assert {r.kind for r in rows} == {"dividend", "report", "limit_up", "limit_down", "seat", "news"}
    late = timeline.security_timeline(spark, odd, ["600000", "000001"], "2025-06-01", "2025-06-30").collect()
    assert set(late) == {r for r in rows if dt.date(2025, 6, 1) <= r.event_date <= dt.date(2025, 6, 30)} and late
    none = timeline.security_timeline(spark, odd, [])
    assert none.count() == 0 and none.dtypes == whole.dtypes
