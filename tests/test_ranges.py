"""Stretches of any length, trailing stops and account sums, against plain loops and answers worked out by hand."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelspark.operators import ledger as lg
from panelspark.operators import ranges
from panelspark.operators import recurrences as rec

BARS = "sec_code string, trade_date date, high double, low double, close double, volume double, turnover_rate double"


def day(i):
    return dt.date(2024, 1, 1) + dt.timedelta(days=i)


def test_stretch_maxima_equal_a_plain_loop():
    draw = random.Random(2)
    for n in (0, 1, 2, 7, 64, 65):
        values = np.array([draw.choice([1.0, 2.0, -3.0, draw.random(), np.nan if draw.random() < 0.2 else 0.0]) for _ in range(n)])
        lengths = np.array([draw.choice([np.nan, 0, -1, 1, 2, 5, n, n + 1, i + 1]) for i in range(n)], float)
        for i, (found, k) in enumerate(zip(ranges.stretch_maxima(values, lengths), lengths)):
            want = max(values[i + 1 - int(k):i + 1]) if 1 <= k <= i + 1 and not np.isnan(values[i + 1 - int(k):i + 1]).any() else np.nan
            assert found == want or np.isnan(found) and np.isnan(want)


def test_variable_extreme_takes_a_length_per_bar(spark):
    rows = [("a", day(0), 3.0, 1), ("a", day(1), 1.0, 2), ("a", day(2), None, 1), ("a", day(3), 2.0, 4), ("a", day(4), 4.0, None), ("b", day(0), 7.0, 2)]
    bars = spark.createDataFrame(rows, "sec_code string, trade_date date, close double, k int")
    found = {(r.sec_code, (r.trade_date - day(0)).days): r.least for r in ranges.variable_extreme(bars, "close", "k", "least", highest=False).collect()}
    assert found == {("a", 0): 3.0, ("a", 1): 1.0, ("a", 2): None, ("a", 3): None, ("a", 4): None, ("b", 0): None}


def test_stretches_in_which_the_float_changed_hands(spark):
    draw = random.Random(8)
    rates = {"x": [0.5, 0.4, 0.6, 1.2], "y": [draw.choice([0.0, 0.3, 0.1, None, 0.7, -0.2]) for _ in range(90)], "z": [0.1] * 10}
    rows = {code: [(code, day(i), 10.0 + draw.randint(0, 9), 5.0 + draw.randint(0, 4), 9.0, draw.choice([0.0, 100.0, 50.0]), r) for i, r in enumerate(rs)] for code, rs in rates.items()}
    every = [r for rs in rows.values() for r in rs]
    found = {(r.sec_code, r.trade_date): r for r in ranges.turnover_stretches(spark.createDataFrame(every, BARS)).collect()}
    assert len(found) == len(every)
    assert [found["x", day(i)].bars for i in range(4)] == [None, None, 2, 1]
    for code, rs in rows.items():
        for i in range(len(rs)):
            got, k = found[code, day(i)], next((k for k in range(1, i + 2) if round(sum(max(r[6] or 0, 0) for r in rs[i + 1 - k:i + 1]), 6) >= 1), None)
            assert got.bars == k
            if k is None:
                assert got.highest is got.lowest is got.cost is got.place is None
                continue
            part = rs[i + 1 - k:i + 1]
            sold = sum(r[5] for r in part)
            assert (got.highest, got.lowest) == (max(r[2] for r in part), min(r[3] for r in part))
            assert got.cost == (pytest.approx(sum(r[4] * r[5] for r in part) / sold) if sold else None)
            assert got.place == pytest.approx((9.0 - got.lowest) / (got.highest - got.lowest))


def test_supertrend_by_hand(spark):
    prices = [(11, 9, 10), (12, 10, 11), (13, 11, 12), (10, 8, 8.5), (9, 7, 8), (14, 12, 13)]
    bars = spark.createDataFrame([("a", day(i), *map(float, p), 0.0, 0.0) for i, p in enumerate(prices)], BARS)
    found = rec.supertrend(bars, 1, 1.0).orderBy("trade_date").collect()
    assert [r.lower for r in found] == [8, 9, 10, 5, 6, 7] and [r.upper for r in found] == [12, 13, 14, 13, 10, 19]
    assert [(r.supertrend, r.direction) for r in found] == [(8, 1), (9, 1), (10, 1), (13, -1), (10, -1), (7, 1)]
    short = rec.supertrend(bars, 10, 3.0).collect()
    assert len(short) == 6 and all(r.supertrend is None and r.direction is None for r in short)


def test_account_value_follows_fills_and_closes(spark):
    fills = spark.createDataFrame([
        (1, "p", "a", dt.datetime(2024, 1, 2, 10), "order_long", 10.0, 100.0, 5000.0),
        (2, "p", "a", dt.datetime(2024, 1, 2, 11), "order_close_long", 12.0, 50.0, 5000.0),
        (3, "p", "b", dt.datetime(2024, 1, 4, 10), "order_short", 20.0, 10.0, 5000.0),
        (4, "q", "a", dt.datetime(2024, 1, 3, 10), "order_long", 11.0, 10.0, 200.0),
    ], "fill_id long, account string, sec_code string, fill_ts timestamp_ntz, order_type string, order_price double, order_amount double, initial_cash double")
    cal = spark.createDataFrame([(day(i), i) for i in range(5)], "trade_date date, day_no int")
    closes = spark.createDataFrame([("a", day(0), 9.0), ("a", day(1), 12.0), ("a", day(3), 14.0), ("b", day(3), 18.0)], "sec_code string, trade_date date, close double")
    pos = lg.positions(fills)
    cash = {r.fill_id: r.cash for r in lg.cash(pos).collect()}
    want = {1: 5000 - 1000 * 1.001, 2: 5000 - 1000 * 1.001 + 600 * 0.999, 3: 5000 - 1000 * 1.001 + 600 * 0.999 - 200 * 1.001, 4: 200 - 110 * 1.001}
    assert cash == pytest.approx(want)
    got = {(r.account, r.trade_date): r for r in lg.equity(lg.daily_positions(pos, closes, cal), lg.daily_cash(pos), cal).collect()}
    # p holds 50 a from day 1; day 2 has no close of a, so that of day 1 counts
    assert {k: r.value for k, r in got.items()} == pytest.approx({("p", day(1)): 600, ("p", day(2)): 600, ("p", day(3)): 700 + 10 * (40 - 18), ("p", day(4)): 700 + 10 * (40 - 18), ("q", day(2)): 120, ("q", day(3)): 140, ("q", day(4)): 140})
    assert got["p", day(2)].cash == pytest.approx(want[2]) and got["p", day(4)].equity == pytest.approx(want[3] + 920)
