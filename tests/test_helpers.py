"""Text, time and key helpers, and the user extension surface, on small
hand-built rows."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelspark.functions import text as tx
from panelspark.operators import custom as cu
from panelspark.sources import keys as ks


def test_number_and_label_parsing(spark):
    rows = [("1,234.5",), ("3.2万",), ("1.5亿",), ("2万亿",), ("12.5%",), ("--",), ("不变",), ("",), ("abc",), (None,)]
    df = spark.createDataFrame(rows, "t string").select("t", tx.parse_number("t").alias("n"))
    got = [r.n for r in df.collect()]
    assert got[:5] == [pytest.approx(1234.5), pytest.approx(32000.0), pytest.approx(1.5e8), pytest.approx(2e12), pytest.approx(0.125)]
    assert got[5:] == [None] * 5
    labels = spark.createDataFrame([("首板",), ("5天3板",), ("",), (None,), ("连板",)], "t string")
    assert [r.d for r in labels.select(tx.streak_days("t").alias("d")).collect()] == [1, 3, 1, 1, None]


def test_time_parsing_and_labels(spark):
    rows = [("20240105 09:31:00",), ("20240105",), ("2024-01-05 13:00:00",), ("1704418260000",), ("1704418260",)]
    df = spark.createDataFrame(rows, "t string").select(tx.to_timestamp_any("t").alias("ts"))
    got = [r.ts for r in df.collect()]
    assert got[0] == dt.datetime(2024, 1, 5, 9, 31) and got[1] == dt.datetime(2024, 1, 5)
    assert got[2] == dt.datetime(2024, 1, 5, 13, 0)
    # 1704418260 is 2024-01-05 01:31 UTC, 09:31 in UTC+8
    assert got[3] == dt.datetime(2024, 1, 5, 9, 31) and got[4] == dt.datetime(2024, 1, 5, 9, 31)
    t = spark.createDataFrame([(dt.datetime(2024, 1, 5, 9, 31, 20), 0.1234, 2.5e9, ["a", "b"])], "ts timestamp, r double, m double, l array<string>")
    r = t.select(
        tx.in_session("ts").alias("open"), tx.in_session(F.lit(dt.datetime(2024, 1, 5, 12, 0))).alias("lunch"),
        tx.in_session(F.lit(dt.datetime(2024, 1, 5, 9, 20)), with_auction=True).alias("auction"),
        tx.before_open(F.lit(dt.datetime(2024, 1, 5, 9, 0))).alias("early"),
        tx.bucket_start("ts", "5m").alias("b5"), tx.on_boundary("ts", "1m").alias("edge"),
        tx.percent_text("r").alias("pct"), tx.hundred_million_text("m").alias("yi"), tx.joined_list("l").alias("j"),
        tx.row_id(F.lit("stock_sh_600000"), "ts").alias("id"),
    ).first()
    assert r.open and not r.lunch and r.auction and r.early and not r.edge
    assert r.b5 == dt.datetime(2024, 1, 5, 9, 30)
    assert (r.pct, r.yi, r.j, r.id) == ("12.34%", "25.00亿", "a;b", "stock_sh_600000_2024-01-05")


def test_key_policies(spark):
    df = spark.createDataFrame(
        [("A", 1, 10, 1.0), ("A", 1, 11, 2.0), ("B", 1, 10, 3.0), ("A", 2, 10, 4.0)],
        "k string, d int, seq int, v double",
    )
    last = {(r.k, r.d): r.v for r in ks.dedup_keys(df, ["k", "d"], ["seq"], "last").collect()}
    first = {(r.k, r.d): r.v for r in ks.dedup_keys(df, ["k", "d"], ["seq"], "first").collect()}
    assert last == {("A", 1): 2.0, ("B", 1): 3.0, ("A", 2): 4.0}
    assert first[("A", 1)] == 1.0
    ids = df.withColumn("id", F.concat_ws("_", "k", F.col("d").cast("string")))
    kept = ks.dedup_keys(ids, ["k", "d"], ["seq"], "all", "id").collect()
    assert len(kept) == 4 and len({r.id for r in kept}) == 4
    bars = spark.createDataFrame(
        [("A", dt.datetime(2024, 1, 5, 9, 31), dt.datetime(2024, 1, 5, 9, 31, 30), 1.0),
         ("A", dt.datetime(2024, 1, 5, 9, 31), dt.datetime(2024, 1, 5, 9, 32, 1), 2.0)],
        "sec_code string, bar_time timestamp, landed timestamp, close double",
    )
    final = ks.replace_open_bar(bars, "sec_code", "bar_time", "landed", tx.bucket_start("bar_time", "1m")).collect()
    assert [r.close for r in final] == [2.0]
    wide = spark.createDataFrame([(1, 1.0, None), (2, 2.0, 3.0)], "d int, A double, B double")
    long = ks.unpivot_wide(wide, "d")
    assert sorted((r.d, r.sec_code, r.value) for r in long.collect()) == [(1, "A", 1.0), (2, "A", 2.0), (2, "B", 3.0)]
    back = {r.d: (r.A, r.B) for r in ks.pivot_wide(long, "d", "sec_code", "value", ["A", "B"]).collect()}
    assert back == {1: (1.0, None), 2: (2.0, 3.0)}


def _running_total(fresh: pd.DataFrame, saved: pd.DataFrame) -> pd.DataFrame:
    fresh = fresh.sort_values("d")
    start = saved["total"].iloc[saved["d"].argmax()] if len(saved) else 0.0
    return pd.DataFrame({"k": fresh["k"], "d": fresh["d"], "total": start + fresh["v"].cumsum()})


def test_fold_resumes_from_earlier_output(spark):
    rows = [("A", d, float(d)) for d in range(1, 7)] + [("B", d, 1.0) for d in range(1, 4)]
    df = spark.createDataFrame(rows, "k string, d int, v double")
    schema = "k string, d int, total double"
    empty = spark.createDataFrame([], schema)
    whole = {(r.k, r.d): r.total for r in cu.accumulate(df, empty, _running_total, schema, "k").collect()}
    first = cu.accumulate(df.where("d <= 3"), empty, _running_total, schema, "k")
    rest = cu.accumulate(df.where("d > 3"), first, _running_total, schema, "k")
    resumed = {(r.k, r.d): r.total for r in first.unionByName(rest).collect()}
    assert resumed == whole and whole[("A", 6)] == 21.0 and whole[("B", 3)] == 3.0


def _zscore(pdf: pd.DataFrame) -> pd.DataFrame:
    x = pdf["v"]
    return pd.DataFrame({"k": pdf["k"], "d": pdf["d"], "z": (x - x.mean()) / x.std(ddof=0)})


def test_scorer_and_pipeline(spark):
    df = spark.createDataFrame([("A", 1, 1.0), ("B", 1, 3.0), ("A", 2, 5.0), ("B", 2, 5.0)], "k string, d int, v double")
    z = {(r.k, r.d): r.z for r in cu.score_each_day(df, _zscore, "k string, d int, z double", by="d").collect()}
    assert z[("A", 1)] == pytest.approx(-1.0) and z[("B", 1)] == pytest.approx(1.0) and pd.isna(z[("A", 2)])
    pipe = cu.FactorPipeline(lambda x: x.withColumn("twice", F.col("v") * 2), signal=F.col("twice") > 4, score=F.col("v") / 10, keys=("k", "d"))
    out = {(r.k, r.d): (r.filter_result, r.score_result) for r in pipe.run(df).collect()}
    assert out[("A", 1)] == (False, pytest.approx(0.1)) and out[("A", 2)] == (True, pytest.approx(0.5))


def test_tag_upkeep_and_pools(spark):
    from panelspark.operators import tags as tg

    master = spark.createDataFrame([("A", "Banks "), ("B", None), ("C", "media")], "sec_code string, industry string")
    mapping = spark.createDataFrame([("banks", "finance")], "industry string, main_tag string")
    current = spark.createDataFrame([("C", "games", True)], "sec_code string, tag string, active boolean")
    got = {r.sec_code: r.tag for r in tg.tag_by_industry(master, current, mapping).collect()}
    assert got == {"A": "finance", "B": "other", "C": "games"}
    assert {r.sec_code: r.tag for r in tg.tag_by_industry(master, current, mapping, force=True).collect()}["C"] == "other"
    t0 = dt.datetime(2024, 1, 1)
    tags = spark.createDataFrame(
        [("A", "x", t0, t0, 1, False, False), ("A", "y", t0, t0, 2, True, False), ("B", "y", t0, t0, 1, True, True),
         ("C", "z", t0, t0, 1, True, False)],
        "sec_code string, tag string, first_set timestamp, last_set timestamp, seq int, active boolean, set_by_user boolean",
    )
    after = {(r.sec_code, r.tag): r.active for r in tg.delete_tag(tags, "y").collect()}
    assert after == {("A", "x"): True, ("B", "other"): True, ("C", "z"): True}
    d1, d2 = dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    pools = spark.createDataFrame([("hot", d1, "A"), ("hot", d2, "A"), ("cold", d1, "B")], "pool string, pool_date date, sec_code string")
    new = spark.createDataFrame([("C",), ("A",)], "sec_code string")
    over = sorted((r.pool, r.pool_date, r.sec_code) for r in tg.pool_merge(pools, new.where("sec_code = 'C'"), "hot", d1).collect())
    assert over == [("cold", d1, "B"), ("hot", d1, "C"), ("hot", d2, "A")]
    app = tg.pool_merge(pools, new, "hot", d1, "append")
    assert app.where("pool = 'hot' AND pool_date = '2024-01-02'").count() == 2
    assert tg.pool_merge(pools, None, "hot", d1, "delete").count() == 1
    flags = spark.createDataFrame(
        [("A", d1, 0.1, True, False, 10.0), ("B", d1, -0.02, False, False, 5.0), ("C", d1, 0.0, False, False, 1.0)],
        "sec_code string, trade_date date, change double, is_limit_up boolean, is_limit_down boolean, amount double",
    )
    groups = spark.createDataFrame([("A", "g1"), ("B", "g1")], "sec_code string, tag string")
    b = {r.tag: r for r in tg.group_breadth(flags, groups).collect()}
    assert (b["g1"].members, b["g1"].up, b["g1"].down, b["g1"].limit_up, b["g1"].turnover, b["g1"].position) == (2, 1, 1, 1, 15.0, 0)
    assert b["other"].down == 1 and b["other"].position == 1


def test_period_table_and_report_fills(spark):
    from panelspark.operators.fundamentals import fill_publication_time, fill_yearly_totals
    from panelspark.operators.sessions import period_table

    months = period_table(spark, "2024-01-15", "2024-03-10").collect()
    assert [(r.period_start, r.period_end, r.month) for r in months] == [
        (dt.date(2024, 1, 15), dt.date(2024, 1, 31), 1), (dt.date(2024, 2, 1), dt.date(2024, 2, 29), 2),
        (dt.date(2024, 3, 1), dt.date(2024, 3, 10), 3),
    ]
    assert [r.quarter for r in period_table(spark, "2024-02-01", "2024-12-31", "quarter").collect()] == [1, 2, 3, 4]
    q1, q2 = dt.date(2024, 3, 31), dt.date(2024, 6, 30)
    reps = spark.createDataFrame([("A", q1, None), ("A", q2, q2), ("B", q1, dt.date(2024, 4, 20))], "sec_code string, report_date date, pub_date date")
    sib = spark.createDataFrame([("A", q1, dt.date(2024, 4, 25)), ("A", q2, dt.date(2024, 8, 20)), ("B", q1, dt.date(2024, 4, 1))],
                                "sec_code string, report_date date, pub_date date")
    got = {(r.sec_code, r.report_date): r.pub_date for r in fill_publication_time(reps, sib).collect()}
    assert got == {("A", q1): dt.date(2024, 4, 25), ("A", q2): dt.date(2024, 8, 20), ("B", q1): dt.date(2024, 4, 20)}
    yearly = spark.createDataFrame([("A", 2023, None), ("A", 2024, 7.0)], "sec_code string, year int, raised double")
    details = spark.createDataFrame([("A", 2023, 1.0), ("A", 2023, 2.0), ("A", 2024, 9.0)], "sec_code string, year int, raised double")
    assert {r.year: r.raised for r in fill_yearly_totals(yearly, details, "raised").collect()} == {2023: 3.0, 2024: 7.0}


def test_merged_zones_by_hand(spark):
    from panelspark.operators.swing import merged_zones

    d = [dt.date(2024, 1, i) for i in range(1, 10)]
    zones = spark.createDataFrame(
        [("A", d[0], d[2], d[3], 10.0, 12.0, 0.2, 20), ("A", d[2], d[4], d[5], 11.0, 13.0, 0.18, 30),
         ("A", d[4], d[6], d[7], 20.0, 21.0, 0.05, 10), ("B", d[0], d[1], d[1], 5.0, 6.0, 0.2, 5)],
        "sec_code string, start_date date, end_date date, known_at date, low double, high double, width double, span int",
    )
    got = {(r.sec_code, r.end_date): (r.start_date, r.low, r.high, r.level, r.span) for r in merged_zones(zones).collect()}
    assert got[("A", d[2])] == (d[0], 10.0, 12.0, 1, 20)
    assert got[("A", d[4])] == (d[0], 10.0, 13.0, 2, 50)
    assert got[("A", d[6])] == (d[4], 20.0, 21.0, 1, 10)
    assert got[("B", d[1])] == (d[0], 5.0, 6.0, 1, 5)


def test_zone_states_by_hand(spark):
    from panelspark.operators.swing import zone_states

    d = [dt.date(2024, 1, i) for i in range(1, 12)]
    rows = [
        ("A", d[0], d[0], 10.0, 11.0, 0.1, 1), ("A", d[1], d[1], 12.0, 13.0, 0.08, 1), ("A", d[2], d[2], 14.0, 15.0, 0.07, 1),
        ("A", d[3], d[3], 16.0, 17.0, 0.06, 1), ("A", d[4], d[4], 18.0, 19.0, 0.05, 4),
        # overlaps the latest zone: replaces it
        ("A", d[5], d[5], 18.0, 19.5, 0.08, 5),
        # a big rise into a young zone
        ("A", d[6], d[6], 40.0, 41.0, 0.02, 1),
    ]
    z = spark.createDataFrame(rows, "sec_code string, known_at date, end_date date, low double, high double, width double, level int")
    got = {r.known_at: (r.good, r.trending) for r in zone_states(z).collect()}
    assert got[d[3]] == (None, None)
    assert got[d[4]] == (True, False) and got[d[5]] == (True, False)
    assert got[d[6]] == (False, True)


def test_segments_by_hand(spark):
    from panelspark.operators.swing import segments

    d = [dt.date(2024, 2, i) for i in range(1, 12)]
    # made-up turns: a falling zigzag whose first and third strokes overlap,
    # then a rising one
    turns = [("top", 20.0), ("bottom", 15.0), ("top", 18.0), ("bottom", 12.0), ("top", 16.0), ("bottom", 14.0),
             ("top", 22.0), ("bottom", 17.0), ("top", 25.0)]
    rows = [("A", d[i], d[i + 1], kind, v, i * 5 + 1) for i, (kind, v) in enumerate(turns)]
    df = spark.createDataFrame(rows, "sec_code string, turn_date date, confirmed_at date, kind string, value double, bar int")
    got = [(r.turn_date, r.direction, r.value, r.bars) for r in segments(df).orderBy("turn_date").collect()]
    assert got[0] == (d[0], "down", 20.0, None)
    assert got[1][1] == "up" and got[1][0] > d[0] and got[1][3] == (got[1][0] - d[0]).days * 5


def test_concepts_remap_and_options(spark):
    from panelspark.operators import tags as tg

    rel = spark.createDataFrame([("chips", "tech"), ("cloud", "tech"), ("beer", "other"), ("solar", "energy")], "sub_tag string, main_tag string")
    concepts = spark.createDataFrame([("A", "Chips"), ("A", "unknown"), ("B", "beer"), ("C", "solar")], "sec_code string, concept string")
    user = spark.createDataFrame([("C", "utilities", True)], "sec_code string, tag string, set_by_user boolean")
    got = sorted((r.sec_code, r.kind, r.tag) for r in tg.tag_by_concept(concepts, rel, user).collect())
    assert got == [("A", "main", "tech"), ("A", "sub", "chips"), ("B", "sub", "beer"), ("C", "sub", "solar")]
    new_rel = {r.sub_tag: r.main_tag for r in tg.tag_remap(rel, "tech", ["chips", "ai"]).collect()}
    assert new_rel == {"chips": "tech", "cloud": "other", "beer": "other", "solar": "energy", "ai": "tech"}
    subs = spark.createDataFrame([("A", "cloud"), ("B", "nothing")], "sec_code string, tag string")
    assert {r.sec_code: r.tag for r in tg.main_from_sub(subs, rel).collect()} == {"A": "tech", "B": "other"}
    t0 = dt.datetime(2024, 1, 1)
    tags = spark.createDataFrame([("A", "z", t0, t0, 1, True, False), ("A", "b", t0, t0, 2, False, False)],
                                 "sec_code string, tag string, first_set timestamp, last_set timestamp, seq int, active boolean, set_by_user boolean")
    cat = spark.createDataFrame([("a",), ("b",), ("c",), ("z",)], "tag string")
    assert [r.tag for r in tg.tag_options(tags, cat, "A").orderBy("option").collect()] == ["z", "b", "a", "c"]


def test_volume_against_prior_day(spark):
    from panelspark.streaming.quotes import volume_vs_prior

    def t(day, hm):
        return dt.datetime(2024, 3, day, int(hm[:2]), int(hm[3:]))

    # made-up minute bars: cumulative day volume per security
    rows = [
        ("A", t(4, "09:30"), 100.0), ("A", t(4, "09:31"), 150.0), ("B", t(4, "09:31"), 40.0), ("A", t(4, "15:02"), 170.0),
        ("A", t(5, "09:30"), 50.0), ("B", t(5, "09:32"), 30.0),
    ]
    m = spark.createDataFrame(rows, "sec_code string, minute timestamp_ntz, last_volume double")
    got = {(r.minute.day, r.minute.strftime("%H:%M")): (r.volume, r.prev_volume, r.change) for r in volume_vs_prior(m).collect()}
    assert got[(4, "09:30")] == (100.0, None, 0.0)
    assert got[(4, "09:31")] == (190.0, None, 0.0)
    assert got[(4, "15:00")] == (210.0, None, 0.0)
    assert got[(5, "09:30")] == (50.0, 100.0, pytest.approx(-0.5))
    assert got[(5, "09:32")] == (80.0, 190.0, pytest.approx(80 / 190 - 1))
