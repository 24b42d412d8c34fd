"""Theme tags against a replay of all changes one by one."""

import pytest

from panelspark.functions.symbols import normalize_code
from panelspark.operators import tags as tg
from panelspark.plans import tags
from panelspark.plans.inputs import master
from tests.support import data_dir


def replayed(start, events):
    """``events``: (at, sec_code, kind, tag)."""
    state = {code: [industry, None, [industry]] for code, industry in start}

    def apply(code, tag):
        state[code][0] = tag
        if tag not in state[code][2]:
            state[code][2].append(tag)

    for _, code, kind, tag in sorted(events, key=lambda e: e[0]):
        if code in state and kind == "main_tag":
            apply(code, tag)
        elif code in state and kind == "sub_tag":
            state[code][1] = tag
    for code, (_, sub, _) in list(state.items()):
        if sub in ("Solar", "Vaccines"):
            apply(code, {"Solar": "Energy", "Vaccines": "Health"}[sub])
    for held in state.values():
        held[2] = [t for t in held[2] if t != "Chips"]
        if held[0] == "Chips":
            held[0] = held[2][0] if held[2] else None
    return {code: tuple(held) for code, held in state.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_tag_upkeep_equals_a_replay(spark, scale):
    folder = data_dir(scale)
    news = spark.read.parquet(f"{folder}/news.parquet")
    articles = {}
    for r in news.select("news_id", "sec_code", "published_at", "up").collect():
        if r.news_id not in articles or (r.sec_code, r.published_at) < (articles[r.news_id].sec_code, articles[r.news_id].published_at):
            articles[r.news_id] = r
    events = [((a.published_at, a.news_id, k), s.sec_code, item.tag_type, item.tag) for a in articles.values() for k, item in enumerate(a.up or []) if item.tag for s in item.stocks or [] if s and s.sec_code]
    codes = {e[1] for e in events}
    known = {r.raw: r.code for r in spark.createDataFrame([(c,) for c in codes], "raw string").select("raw", normalize_code("raw").alias("code")).collect()} if codes else {}
    start = [(r.sec_code, r.industry if r.industry is not None else "other") for r in master(spark, folder).collect()]
    want = replayed(start, [(at, known[c], kind, tag) for at, c, kind, tag in events])
    got = {r.sec_code: (r.main_tag, r.sub_tag, r.main_tags) for r in tags.tag_upkeep(spark, folder).collect()}
    assert got == want and any(len(held[2]) > 1 for held in got.values())


def test_replay_with_a_deleted_last_tag_and_returning_tags(spark):
    start = spark.createDataFrame([("a", "Chips"), ("b", "Steel"), ("c", "Chips")], "sec_code string, main_tag string")
    events = [("b", "main", "Chips", 1), ("b", "main", "Steel", 2), ("b", "sub", "Solar", 3), ("c", "main", "Oil", 1), ("c", "main", "Chips", 2), ("x", "main", "Oil", 1)]
    found = tg.replay_tag_events(start, spark.createDataFrame(events, "sec_code string, kind string, tag string, at int"), {"Solar": "Energy"}, "Chips")
    assert {r.sec_code: (r.main_tag, r.sub_tag, r.main_tags) for r in found.collect()} == {"a": (None, None, []), "b": ("Energy", "Solar", ["Steel", "Energy"]), "c": ("Oil", None, ["Oil"])}


def test_aliases_need_two_shared_characters(spark):
    aliases = spark.createDataFrame([("Steel ",), ("xyz",), ("s",), ("",), (None,), ("teal",)], "alias string")
    catalogue = spark.createDataFrame([("steel",), ("zinc",), ("tea",), ("tea",)], "tag string")
    found = {r.alias: (r.tag, r.shared, r.is_new) for r in tg.fuzzy_match(aliases, catalogue).collect()}
    # "teal" shares t, e and l with steel, and t, e and a with tea: the first by name wins
    assert found == {"Steel ": ("steel", 4, False), "xyz": ("xyz", 0, True), "s": ("s", 0, True), "": ("", 0, True), None: (None, 0, True), "teal": ("steel", 3, False)}
