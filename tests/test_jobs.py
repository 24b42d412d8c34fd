"""Jobs without a fixed statement, checked against brute-force versions,
round trips, properties or held-out accuracy."""

import datetime as dt
import os
import shutil
import tempfile

import numpy as np
from pyspark.sql import functions as F

from panelspark.operators import signals as sig
from panelspark.operators import tags as tg
from panelspark.operators.sessions import session_grid
from panelspark.plans import indicators, market, streaming, structure
from panelspark.plans.inputs import adjusted_bars
from panelspark.streaming import quotes as qs
from panelspark.sources.tables import read_raw


def test_session_grid_hours(spark):
    days = spark.createDataFrame([(dt.date(2020, 6, 17),)], "trade_date date")
    times = sorted(r.bar_time.strftime("%H:%M") for r in session_grid(days, "1h").collect())
    assert times == ["09:30", "10:30", "11:30", "13:00", "14:00", "15:00"]
    assert session_grid(days, "1m").count() == 242
    fri = session_grid(days, "1wk").first().bar_time
    assert fri == dt.datetime(2020, 6, 19)


def test_agree_across_levels(spark):
    d = dt.date(2024, 1, 3)
    days = spark.createDataFrame([("A", d), ("B", d), ("C", d)], "sec_code string, trade_date date")
    daily = spark.createDataFrame([("A", d, "long"), ("B", d, "long"), ("C", d, "short")], "sec_code string, bar_end date, side string")
    weekly = spark.createDataFrame(
        [("A", dt.date(2023, 12, 29), "long"), ("B", dt.date(2023, 12, 29), "short"), ("C", dt.date(2024, 1, 5), "long")],
        "sec_code string, bar_end date, side string",
    )
    out = {r.sec_code: r.target for r in sig.agree_across_levels(days, {"d": daily, "w": weekly}).collect()}
    assert out == {"A": "long", "B": "short", "C": "short"}


def test_tag_leaders_streak_and_tier(spark):
    rows = []
    for i, d in enumerate([dt.date(2024, 1, 2), dt.date(2024, 1, 3), dt.date(2024, 1, 4)]):
        rows += [(d, "A", 100.0, 1.0), (d, "B", 50.0 if i != 1 else 500.0, 1.0)]
    pool = spark.createDataFrame(rows, "pool_date date, sec_code string, amount double, size double")
    tags = spark.createDataFrame([("A", "banks"), ("B", "media")], "sec_code string, tag string")
    out = {(r.pool_date.day, r.tag): r for r in tg.tag_leaders(pool, tags, leaders=1).collect()}
    assert out[(2, "banks")].position == 0 and out[(2, "banks")].streak == 1 and out[(2, "banks")].tier == 1
    assert out[(3, "media")].leader and out[(3, "banks")].tier == 2 and out[(3, "banks")].streak == 0
    assert out[(4, "banks")].streak == 1


def test_fuzzy_match(spark):
    # made-up aliases and catalogue
    aliases = spark.createDataFrame([("BANKING ",), ("xyz",), ("med",)], "alias string")
    cat = spark.createDataFrame([("banking",), ("media",), ("bank",)], "tag string")
    out = {r.alias: (r.tag, r.is_new) for r in tg.fuzzy_match(aliases, cat).collect()}
    assert out["BANKING "] == ("banking", False)
    assert out["xyz"] == ("xyz", True)
    assert out["med"] == ("media", False)


def test_tag_changes_accumulate(spark):
    t = dt.datetime(2024, 1, 1)
    cur = spark.createDataFrame([("A", "banks", t, False)], "sec_code string, tag string, set_at timestamp_ntz, set_by_user boolean")
    chg = spark.createDataFrame(
        [("A", "media", t + dt.timedelta(days=2), True), ("A", "auto", t + dt.timedelta(days=1), False)],
        "sec_code string, tag string, set_at timestamp_ntz, set_by_user boolean",
    )
    out = {r.tag: r for r in tg.apply_tag_changes(cur, chg).collect()}
    assert [out[k].seq for k in ("banks", "auto", "media")] == [1, 2, 3]
    assert out["media"].active and not out["banks"].active
    kept = {r.tag: r.active for r in tg.apply_tag_changes(cur, chg, keep_current=True).collect()}
    assert kept == {"banks": True, "auto": False, "media": False}


def test_custom_transform_equals_pandas(spark, sf001):
    got = market.custom_transform(spark, sf001).toPandas().sort_values(["sec_code", "trade_date"]).reset_index(drop=True)
    bars = adjusted_bars(spark, sf001).select("sec_code", "trade_date", "close").toPandas()
    bars = bars.sort_values(["sec_code", "trade_date"]).reset_index(drop=True)
    want = bars["close"] / bars.groupby("sec_code")["close"].cummax() - 1
    assert np.allclose(got["drawdown"], want)


def test_swing_turns_alternate(spark, sf001):
    pts = structure.swing_strokes(spark, sf001).where(F.col("kind") != "current").toPandas()
    assert len(pts) > 0
    for _, g in pts.sort_values("turn_date").groupby("sec_code"):
        kinds = list(g["kind"])
        assert all(a != b for a, b in zip(kinds, kinds[1:]))
        assert (g["confirmed_at"] >= g["turn_date"]).all()
        vals = list(g["value"])
        for k, a, b in zip(kinds[1:], vals, vals[1:]):
            assert (b > a) if k == "top" else (b < a)


def test_swing_zones_are_overlaps(spark, sf001):
    z = structure.swing_zones(spark, sf001).toPandas()
    assert (z["low"] < z["high"]).all() and (z["start_date"] < z["end_date"]).all()


def test_sar_and_supertrend_stay_on_their_side(spark, sf001):
    bars = adjusted_bars(spark, sf001).select("sec_code", "trade_date", "high", "low", "close")
    sar = indicators.parabolic_sar(spark, sf001).join(bars, ["sec_code", "trade_date"]).where("sar is not null").toPandas()
    longs = sar[sar.side == 1]
    shorts = sar[sar.side == -1]
    assert (longs.sar <= longs.low + 1e-9).mean() > 0.99
    assert (shorts.sar >= shorts.high - 1e-9).mean() > 0.99
    st = indicators.supertrend(spark, sf001).join(bars, ["sec_code", "trade_date"]).where("direction is not null").toPandas()
    assert (st.direction * st.close >= st.direction * st.supertrend - 1e-9).all() and set(st.direction) == {1, -1}


def test_quote_stream_restart_equals_batch(spark, sf001):
    """The feed lands in two drops; the second run resumes from the
    checkpoint and the committed tables equal the batch result."""
    root = tempfile.mkdtemp(prefix="feed-")
    land = os.path.join(root, "landing")
    feed = read_raw(spark, sf001, "quote_feed")
    cut = feed.approxQuantile("msg_offset", [0.5], 0.0)[0]
    feed.where(F.col("msg_offset") < cut).write.parquet(os.path.join(land, "part1"))
    out = os.path.join(root, "out")
    ckpt = os.path.join(root, "ckpt")
    src = os.path.join(root, "src")
    os.makedirs(src)
    for f in os.listdir(os.path.join(land, "part1")):
        if f.endswith(".parquet"):
            shutil.copy(os.path.join(land, "part1", f), os.path.join(src, "a-" + f))
    qs.run_quote_ingest(spark, src, out, ckpt)
    feed.where(F.col("msg_offset") >= cut).write.parquet(os.path.join(land, "part2"))
    for f in os.listdir(os.path.join(land, "part2")):
        if f.endswith(".parquet"):
            shutil.copy(os.path.join(land, "part2", f), os.path.join(src, "b-" + f))
    qs.run_quote_ingest(spark, src, out, ckpt)
    got = qs.read_quote_table(spark, out, "stock").unionByName(qs.read_quote_table(spark, out, "index"))
    want = qs.valid_quotes(feed)
    assert sorted(got.collect()) == sorted(want.collect())


def test_minute_bars_stream_equals_batch(spark, sf001):
    got = streaming.stream_minute_bars(spark, sf001)
    want = qs.minute_bars(qs.valid_quotes(read_raw(spark, sf001, "quote_feed")))
    assert sorted(got.collect()) == sorted(want.collect())


def test_surges_stream_equals_batch(spark, sf001):
    got = streaming.stream_surges(spark, sf001)
    want = qs.surges(qs.window_moves(qs.valid_quotes(read_raw(spark, sf001, "quote_feed"))))
    assert sorted(got.collect()) == sorted(want.collect())


def late_feed(spark, folder):
    """A made-up feed in three drops: quotes of old minutes, a redelivery and a changed window come late."""
    def message(offset, code, clock, price, again=0):
        payload = f'{{"entity_type":"stock","code":"{code}","p":{price},"v":{offset - again},"t":"20250106 {clock}"}}'
        return offset, "quotes.stock", code, payload, dt.datetime(2025, 1, 6, 10)

    drops = [
        [message(1, "600000.SH", "09:30:05", 10.0), message(2, "600001.SH", "09:31:00", 5.0), message(3, "600000.SH", "09:33:00", 10.1)],
        [message(4, "600000.SH", "09:36:00", 11.0), message(5, "600000.SH", "09:30:05", 10.0, again=4), message(6, "600001.SH", "09:34:59", 5.5)],
        [message(7, "600000.SH", "09:34:00", 9.0), message(8, "600001.SH", "09:41:00", 4.0), message(9, "600001.SH", "09:42:00", 4.4)],
    ]
    for k, rows in enumerate(drops):
        spark.createDataFrame(rows, "msg_offset long, topic string, msg_key string, payload string, published_at timestamp_ntz").coalesce(1).write.parquet(f"{folder}/drop{k}")
        yield f"{folder}/drop*"


def test_late_quotes_revise_bars_windows_and_pools(spark):
    root = tempfile.mkdtemp(prefix="late-")
    closes = spark.createDataFrame([("600000.SH", dt.date(2025, 1, 6), 10.0), ("600001.SH", dt.date(2025, 1, 6), 5.0)], "sec_code string, trade_date date, prev_close double")
    previous = lambda days: closes.join(days, "trade_date")
    for k, feed in enumerate(late_feed(spark, root)):
        qs.run_quote_ingest(spark, feed, f"{root}/quotes", f"{root}/c0")
        bars = qs.run_minute_bars(spark, f"{root}/quotes", f"{root}/bars", f"{root}/c1")
        moves = qs.run_window_moves(spark, f"{root}/quotes", f"{root}/moves", f"{root}/c2")
        pools = qs.run_movers(spark, f"{root}/quotes", f"{root}/pools", f"{root}/c3", previous, top=1)
        stored = qs.read_quote_table(spark, f"{root}/quotes", "stock")
        assert sorted(r.msg_offset for r in stored.collect()) == [[1, 2, 3], [1, 2, 3, 4, 6], [1, 2, 3, 4, 6, 7, 8, 9]][k]
        assert sorted(bars.collect()) == sorted(qs.minute_bars(stored).collect())
        assert sorted(moves.collect()) == sorted(qs.window_moves(stored).collect())
        assert sorted(pools.select("sec_code", "trade_date", "pool").collect()) == sorted(qs.movers(bars, closes, 1).select("sec_code", "trade_date", "pool").collect())
    finished = spark.read.parquet(f"{root}/moves/finished").where("sec_code = '600000.SH' and minute(start) = 30").orderBy("batch_id")
    # appended once the feed had passed its end, and again after a late quote
    assert [(r.batch_id, r["last"].price) for r in finished.collect()] == [(1, 10.1), (2, 9.0)]


def test_system_pools_are_unions_of_their_lists(spark, sf001):
    from panelspark.plans import screens

    rows = screens.system_pools(spark, sf001).collect()
    pools = {}
    for r in rows:
        pools.setdefault(r.pool, set()).add(r.sec_code)
    assert len({r.pool_date for r in rows}) == 1
    assert pools["short_long"] == pools["short"] | pools.get("long", set())
    assert pools["all"] == pools["short"] | pools.get("long", set()) | pools.get("breakout", set())
    assert len(rows) == sum(len(v) for v in pools.values())


def test_top_fund_holdings_equals_a_full_ranking(spark, sf001):
    from pyspark.sql import Window

    from panelspark.functions.dates import quarter_end_before
    from panelspark.plans import holdings

    h = holdings._holdings(spark, sf001)
    pub = h.where(F.col("pub_date").isNotNull())
    as_of = pub.agg(F.max("pub_date")).scalar()
    rows = pub.where((F.col("report_date") >= quarter_end_before(as_of, 1)) & (F.col("pub_date") <= as_of))
    agg = rows.groupBy("sec_code").agg(F.sum("market_cap").alias("held_value"), F.count_distinct("fund_code").alias("funds"))
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("held_value"), "sec_code")).cast("int")
    want = agg.withColumn("rank", rank).where("rank <= 50").select("sec_code", "held_value", "funds", "rank")
    assert sorted(holdings.top_fund_holdings(spark, sf001).collect()) == sorted(want.collect())


def test_quote_feed_in_part_files_equals_one_file(spark, sf001):
    from panelspark.plans import streaming

    parts = tempfile.mkdtemp(prefix="feed-parts-")
    read_raw(spark, sf001, "quote_feed").repartition(3).write.parquet(os.path.join(parts, "quote_feed.parquet"))
    one, several = (streaming.quotes_stream_ingest(spark, folder) for folder in (sf001, parts))
    assert one.count() == several.count() > 0
    assert one.exceptAll(several.select(one.columns)).isEmpty()


def test_messages_are_parsed_once_whatever_is_filtered(spark, sf001):
    good = qs.parse_quotes(read_raw(spark, sf001, "quote_feed")).where("reason is null")
    plan = good._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1


def test_bad_messages_all_reach_quarantine_and_quotes_come_once(spark):
    """A made-up feed in two drops, with bad messages and redeliveries within a drop and across drops."""
    root = tempfile.mkdtemp(prefix="bad-")
    good = '{"code":"600000.SH","p":10.0,"t":"20250106 09:30:05"}'
    index = '{"entity_type":"index","code":"000001.SH","p":"3000","t":"20250106 09:30:05"}'
    for k, payloads in enumerate([["{broken", good, "{broken", good, index], [good, "{broken", index, good.replace("10.0", "10.5")]]):
        rows = [(10 * k + i, "quotes", "", p, dt.datetime(2025, 1, 6, 10)) for i, p in enumerate(payloads)]
        spark.createDataFrame(rows, "msg_offset long, topic string, msg_key string, payload string, published_at timestamp_ntz").write.parquet(f"{root}/drop{k}")
        qs.run_quote_ingest(spark, f"{root}/drop*", f"{root}/out", f"{root}/ckpt")
    kept = {table: sorted(r.msg_offset for r in qs.read_quote_table(spark, f"{root}/out", table).collect()) for table in ("stock", "index", "quarantine")}
    assert kept == {"stock": [1, 13], "index": [4], "quarantine": [0, 2, 11]}
    bad = spark.read.parquet(f"{root}/out/feed").where("table = 'quarantine'").select("payload", "reason").distinct().collect()
    assert [tuple(r) for r in bad] == [("{broken", "unparsable")]


def test_quotes_of_a_minute_are_shuffled_to_one_place_and_sorted_once(spark, sf001):
    """So whatever sums up minutes finds the quotes of each side by side."""
    plan = qs.first_deliveries(qs.parse_quotes(read_raw(spark, sf001, "quote_feed")))._jdf.queryExecution().executedPlan().toString()
    above, _, below = plan.partition("Exchange hashpartitioning(sec_code")
    assert "Aggregate" in above and below and "Sort" not in below and "Exchange" not in below


def test_a_batch_may_bring_a_new_day_and_more_of_an_old_one(spark):
    """A made-up feed in two drops; the second revises a bar of the first day and opens another day."""
    root = tempfile.mkdtemp(prefix="days-")
    for k, quotes in enumerate([[("06 09:30:05", 10.0), ("06 09:31:00", 10.2)], [("06 09:30:50", 9.5), ("07 09:30:01", 11.0), ("07 09:30:02", 12.0)]]):
        rows = [(10 * k + i, "quotes.stock", "", f'{{"code":"600000.SH","p":{p},"t":"202501{t}"}}', dt.datetime(2025, 1, 7, 10)) for i, (t, p) in enumerate(quotes)]
        spark.createDataFrame(rows, "msg_offset long, topic string, msg_key string, payload string, published_at timestamp_ntz").write.parquet(f"{root}/drop{k}")
        qs.run_quote_ingest(spark, f"{root}/drop*", f"{root}/quotes", f"{root}/c0")
        bars = qs.run_minute_bars(spark, f"{root}/quotes", f"{root}/bars", f"{root}/c1")
    got = {(r.minute.day, r.minute.minute): (r.open, r.high, r.low, r.close, r.quotes) for r in bars.collect()}
    assert got == {(6, 30): (10.0, 10.0, 9.5, 9.5, 2), (6, 31): (10.2, 10.2, 10.2, 10.2, 1), (7, 30): (11.0, 12.0, 11.0, 12.0, 2)}
