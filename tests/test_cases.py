"""Small hand-built inputs with known answers: warm-up, ties, nulls, zero
divisors and security boundaries."""

import datetime as dt
import math
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelspark.functions.columns import rolling_mean, series_window
from panelspark.functions.symbols import normalize_code
from panelspark.operators import fundamentals as fu
from panelspark.operators import ledger as lg
from panelspark.operators import recurrences as rec
from panelspark.operators import signals as sig
from panelspark.operators import stats
from panelspark.operators.adjust import adjust_backward
from panelspark.operators.asof import asof_join
from panelspark.sources import ingest
from panelspark.sources.csv_files import read_csv, write_csv

D0 = dt.date(2024, 1, 1)


def day(i):
    return D0 + dt.timedelta(days=i)


def series(spark, values, code="600000.SH", col="close"):
    rows = [(code, day(i), None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"sec_code string, trade_date date, {col} double")


def ordered(df, *cols):
    return [tuple(r) for r in df.orderBy("sec_code", "trade_date").select(*cols).collect()]


def test_normalize_code(spark):
    df = spark.createDataFrame(
        [(" 600123 ",), ("000456",), ("830001",), ("430001",), ("600123.sh",), ("300750.SZ",), (None,)], "c string"
    )
    got = [r[0] for r in df.select(normalize_code("c")).collect()]
    assert got == ["600123.SH", "000456.SZ", "830001.BJ", "430001.BJ", "600123.SH", "300750.SZ", None]


def test_rank_score_averages_ties(spark):
    df = series(spark, [1, 2, 2, None, 5]).withColumn("trade_date", F.lit(D0)).withColumn(
        "sec_code", F.monotonically_increasing_id().cast("string")
    )
    got = sorted(((r.close, r.score) for r in stats.rank_score(df, "close").collect()), key=lambda t: (t[0] is None, t[0] or 0))
    assert got == [(1.0, 0.25), (2.0, 0.625), (2.0, 0.625), (5.0, 1.0), (None, None)]


def test_quantile_score_levels(spark):
    df = spark.createDataFrame([(str(i), D0, float(v)) for i, v in enumerate([1, 2, 3, 4, 5])], "sec_code string, trade_date date, x double")
    got = {r.x: r.score for r in stats.quantile_score(df, "x").collect()}
    assert got == {1.0: 0.0, 2.0: 0.25, 3.0: 0.5, 4.0: 0.75, 5.0: 1.0}


def test_moving_average_needs_full_frame(spark):
    df = series(spark, [1, 2, 3, None, 5])
    got = [r[0] for r in df.select(rolling_mean("close", 2, series_window()).alias("m")).orderBy(F.lit(1)).collect()]
    out = ordered(df.select("sec_code", "trade_date", rolling_mean("close", 2, series_window()).alias("m")), "m")
    assert [r[0] for r in out] == [None, 1.5, 2.5, None, None]
    assert len(got) == 5


def test_windows_stop_at_security_boundary(spark):
    a = series(spark, [1, 2, 3], "600000.SH")
    b = series(spark, [10, 20, 30], "600001.SH")
    out = ordered(a.unionByName(b).select("sec_code", "trade_date", rolling_mean("close", 2, series_window()).alias("m")), "m")
    assert [r[0] for r in out] == [None, 1.5, 2.5, None, 15.0, 25.0]


def test_cooldown_mutes_following_bars(spark):
    flags = [True, True, True, True, False]
    df = spark.createDataFrame([("600000.SH", day(i), i + 1) for i, f in enumerate(flags) if f], "sec_code string, trade_date date, bar int")
    got = sorted(r.trade_date for r in sig.cooldown(df, 2).collect())
    assert got == [day(0), day(3)]


def test_ema_seed_and_gap():
    s = rec._ema(pd.Series([1.0, 2.0, 3.0, 4.0]), 2 / 4)
    assert list(s) == [1.0, 1.5, 2.25, 3.125]
    g = rec._ema(pd.Series([1.0, None, 3.0]), 0.25)
    assert g[0] == 1.0 and g[1] == 1.0 and math.isclose(g[2], 1.615385, rel_tol=1e-5)


def test_macd_masks_warm_up_but_keeps_seed(spark):
    df = series(spark, [10 + (i % 7) for i in range(40)])
    out = rec.macd(df).orderBy("trade_date").collect()
    assert all(r.diff is None for r in out[:25])
    assert all(r.diff is not None and r.live in (1, -1) for r in out[25:])
    closes = pd.Series([10.0 + (i % 7) for i in range(40)])
    diff = closes.ewm(span=12, adjust=False).mean() - closes.ewm(span=26, adjust=False).mean()
    assert math.isclose(out[39].diff, diff.iloc[39], rel_tol=1e-12)


def test_ttm_from_year_to_date(spark):
    rows = [
        ("600000.SH", dt.date(2023, 3, 31), dt.date(2023, 4, 20), 20.0),
        ("600000.SH", dt.date(2023, 12, 31), dt.date(2024, 3, 20), 100.0),
        ("600000.SH", dt.date(2024, 3, 31), dt.date(2024, 4, 20), 30.0),
        ("600001.SH", dt.date(2023, 12, 31), dt.date(2024, 3, 20), 100.0),
        ("600001.SH", dt.date(2024, 3, 31), dt.date(2024, 4, 20), 30.0),
    ]
    df = spark.createDataFrame(rows, "sec_code string, report_date date, pub_date date, oper_rev double")
    got = {(r.sec_code, r.report_date): r.rev_ttm for r in fu.ttm(df, {"oper_rev": "rev_ttm"}).collect()}
    assert got[("600000.SH", dt.date(2024, 3, 31))] == 110.0
    assert got[("600000.SH", dt.date(2023, 12, 31))] == 100.0
    assert got[("600001.SH", dt.date(2024, 3, 31))] is None


def test_asof_join_keeps_nulls_of_matched_row(spark):
    left = spark.createDataFrame([("a", day(i)) for i in range(1, 6)], "k string, t date")
    right = spark.createDataFrame([("a", day(2), 7.0), ("a", day(4), None)], "k string, t date, v double")
    out = asof_join(left, right, ["k"], "t", "t", ["v"], name="r").orderBy("t").collect()
    assert [r.r.v if r.r is not None else None for r in out] == [None, 7.0, 7.0, None, None]


def test_adjust_backward_fills_back_and_forward(spark):
    bars = spark.createDataFrame(
        [("600000.SH", day(i), c, c, c, c, 100.0, 1000.0, 0.01) for i, c in enumerate([10.0, 10.0, 5.0])],
        "sec_code string, trade_date date, open double, high double, low double, close double, volume double, amount double, turnover_rate double",
    )
    raw = spark.createDataFrame(
        [("600000", 20240101, None), ("600000.sh", 20240102, 1.0), ("600000", 20240103, 2.0)],
        "sec_code string, trade_date int, hfq_factor double",
    )
    out = adjust_backward(bars, ingest.clean_factors(raw)).orderBy("trade_date").collect()
    assert [r.close for r in out] == [10.0, 10.0, 10.0]
    assert [r.volume for r in out] == [100.0, 100.0, 50.0]


def test_dividend_counts_for_364_days(spark):
    bars = spark.createDataFrame([("600000.SH", day(i), 10.0) for i in (0, 364, 365)], "sec_code string, trade_date date, close double")
    divs = spark.createDataFrame([("600000.SH", day(0), 1.0)], "sec_code string, ex_date date, cash_per_share double")
    nodiv = spark.createDataFrame([("600001.SH", day(0), 10.0)], "sec_code string, trade_date date, close double")
    out = {(r.sec_code, r.trade_date): r.cash_12m for r in fu.dividend_yield(bars.unionByName(nodiv), divs).collect()}
    assert out[("600000.SH", day(364))] == 1.0
    assert out[("600000.SH", day(365))] == 0.0
    assert out[("600001.SH", day(0))] is None


def test_signal_events_drop_nulls_and_repeats(spark):
    rows = [("A", day(0), True), ("A", day(1), None), ("A", day(2), True), ("A", day(3), False), ("B", day(0), False)]
    df = spark.createDataFrame(rows, "sec_code string, trade_date date, signal boolean")
    out = [(r.sec_code, r.trade_date, r.signal, r.due_date) for r in sig.signal_events(df).orderBy("sec_code", "trade_date").collect()]
    assert out == [("A", day(0), True, day(1)), ("A", day(3), False, None), ("B", day(0), False, None)]


def test_drop_repeats_keeps_run_starts(spark):
    out = sig.drop_repeats(series(spark, [1, 2, 2, 3, 4, 4, 5]), "close").orderBy("trade_date").collect()
    assert [r.close for r in out] == [1.0, 2.0, 3.0, 4.0, 5.0]


def test_limit_flag_boundaries(spark):
    rows = [
        ("300001.SZ", day(0), 10.0), ("300001.SZ", day(1), 11.95),
        ("600001.SH", day(0), 10.0), ("600001.SH", day(1), 10.89),
        ("600002.SH", day(0), 10.0), ("600002.SH", day(1), 11.0),
        ("830001.BJ", day(0), 10.0), ("830001.BJ", day(1), 7.0),
    ]
    df = spark.createDataFrame(rows, "sec_code string, trade_date date, close double")
    out = {r.sec_code: r for r in stats.limit_flags(df).where(F.col("trade_date") == day(1)).collect()}
    assert out["300001.SZ"].is_limit_up and out["300001.SZ"].near_limit_up
    assert not out["600001.SH"].is_limit_up and out["600001.SH"].near_limit_up
    assert out["600002.SH"].is_limit_up
    assert out["830001.BJ"].is_limit_down and not out["830001.BJ"].is_limit_up
    first = stats.limit_flags(df).where(F.col("trade_date") == day(0)).collect()
    assert not any(r.is_limit_up or r.is_limit_down or r.near_limit_up for r in first)


def test_clean_bars_pick_latest_landing_and_quarantine(spark):
    ts = dt.datetime(2024, 1, 5)
    rows = [
        # made-up vendor rows: a repeat, a restatement landing later, and bad rows
        ("600000", 20240102, 10.0, 11.0, 9.0, 10.5, 100.0, 1.0, None, ts),
        ("600000", 20240102, 10.0, 11.0, 9.0, 10.5, 100.0, 1.0, None, ts),
        ("600000.SH ", 20240102, 10.0, 11.0, 9.0, 10.8, 90.0, 1.0, 0.01, ts + dt.timedelta(days=3)),
        ("600000", 20240103, 10.0, 9.0, 11.0, 10.0, 100.0, 1.0, 0.01, ts),
        ("600000", 20240104, None, 11.0, 9.0, 10.0, 100.0, 1.0, 0.01, ts),
        ("600000", 20240105, 10.0, float("nan"), 9.0, 10.0, 100.0, 1.0, 0.01, ts),
    ]
    raw = spark.createDataFrame(rows, ingest_schema())
    clean, quarantine = ingest.clean_bars(raw)
    out = clean.collect()
    assert len(out) == 1 and out[0].close == 10.8 and out[0].sec_code == "600000.SH"
    assert sorted(r.reason for r in quarantine.collect()) == ["high_below_low", "missing_price", "missing_price"]


def ingest_schema():
    from panelspark.sources.tables import raw_schema

    return raw_schema("daily_bars")


def test_positions_never_go_below_zero(spark):
    t = dt.datetime(2024, 1, 2, 10)
    rows = [
        (1, "acc", "600000.SH", t, "order_long", 10.0, 100.0, 1e6),
        (2, "acc", "600000.SH", t + dt.timedelta(hours=1), "order_long", 12.0, 100.0, 1e6),
        (3, "acc", "600000.SH", t + dt.timedelta(days=1), "order_close_long", 13.0, 500.0, 1e6),
        (4, "acc", "600000.SH", t + dt.timedelta(days=2), "order_long", 20.0, 10.0, 1e6),
    ]
    from panelspark.sources.tables import raw_schema

    fills = spark.createDataFrame(rows, raw_schema("order_fills"))
    pos = {r.fill_id: r for r in lg.positions(fills).collect()}
    assert pos[2].long_qty == 200.0 and pos[2].avg_long == 11.0 and pos[2].available_long == 0.0
    assert pos[3].long_qty == 0.0 and pos[3].closed_qty == 200.0
    assert pos[4].avg_long == 20.0
    cash = {r.fill_id: r.cash for r in lg.cash(lg.positions(fills)).collect()}
    assert math.isclose(cash[3], 1e6 - 2200 * 1.001 + 200 * 13.0 * 0.999)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_csv_round_trip(spark):
    # made-up names with commas, quotes, Chinese text, empty and null fields
    rows = [("600000.SH", 'Alpha, "Beta"', "上海", dt.date(2020, 1, 2), None), ("000001.SZ", "", None, None, 1.5)]
    df = spark.createDataFrame(rows, "sec_code string, sec_name string, industry string, list_date date, total_shares double")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())


def test_resample_week_label_is_friday(spark):
    from panelspark.functions.dates import week_friday

    df = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 1, 7),), (dt.date(2024, 1, 8),)], "d date")
    assert [r[0] for r in df.select(week_friday("d")).collect()] == [dt.date(2024, 1, 5), dt.date(2024, 1, 5), dt.date(2024, 1, 12)]


def test_report_period_steps(spark):
    from panelspark.functions.dates import quarter_end_before

    df = spark.createDataFrame([(dt.date(2019, 1, 1),)], "d date")
    got = [df.select(quarter_end_before("d", s)).first()[0] for s in range(4)]
    assert got == [dt.date(2018, 12, 31), dt.date(2018, 9, 30), dt.date(2018, 6, 30), dt.date(2018, 3, 31)]


@pytest.mark.parametrize("n", [1, 3])
def test_histogram_includes_empty_bins(spark, n):
    df = spark.createDataFrame([(float(v),) for v in [0, 0, 1, 10] * n], "x double")
    out = stats.histogram(df, "x", 20).orderBy("bin").collect()
    assert len(out) == 20 and sum(r["count"] for r in out) == 4 * n
    assert out[0]["count"] == 2 * n and out[2]["count"] == n and out[-1]["count"] == n and out[1]["count"] == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_window_positions_equal_fill_by_fill_walk(spark, scale):
    from panelspark.plans.inputs import raw
    from tests.support import data_dir

    fills = ingest.fill_table(raw(spark, data_dir(scale), "order_fills"))
    cols = ["long_qty", "short_qty", "avg_long", "avg_short", "available_long", "closed_qty", "avg_short_before"]
    a = {r.fill_id: r for r in lg.positions(fills).collect()}
    b = {r.fill_id: r for r in lg.positions_by_scan(fills).collect()}
    assert a.keys() == b.keys()
    for k in b:
        for c in cols:
            x, y = getattr(a[k], c), getattr(b[k], c)
            nx = x is None or math.isnan(x)
            ny = y is None or math.isnan(y)
            assert nx == ny and (nx or math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)), (k, c, x, y)


def test_seat_without_any_return_has_null_rates(spark):
    from panelspark.operators.seats import seat_success

    rows = [("a", None, None, None), ("b", 0.1, -0.1, 0.2), ("b", 0.2, None, 0.1)]
    found = {r.seat: r for r in seat_success(spark.createDataFrame(rows, "seat string, ret3 double, ret5 double, ret10 double")).collect()}
    assert (found["a"].events, found["a"].rate3, found["a"].good) == (1, None, False)
    assert (found["b"].rate3, found["b"].rate5, found["b"].rate10, found["b"].good) == (1.0, 0.0, 1.0, False)


def test_retention_keeps_one_row_of_each_redelivered_quote(spark, sf001):
    from panelspark.plans.store import retention_delete
    from panelspark.streaming.quotes import parse_quotes

    feed = parse_quotes(spark.read.parquet(f"{sf001}/quote_feed.parquet"))
    last = feed.selectExpr("max(to_date(quote_time))").first()[0]
    valid = feed.where(feed.reason.isNull() & (feed.quote_time >= last)).select("payload").distinct().count()
    assert retention_delete(spark, sf001).count() == valid + feed.where("reason is not null").count()
