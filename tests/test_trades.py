"""Round trips, resumed folds, the account walk and rank classes against plain loops."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelspark.operators import backtest as bt
from panelspark.operators import folds
from panelspark.plans import backtest, ledger
from panelspark.plans.inputs import clean_bars, raw
from panelspark.sources import ingest

D0 = dt.date(2025, 1, 1)


def day(i):
    return D0 + dt.timedelta(days=i)


def plain_trips(fills, closes):
    """Every trip, fill by fill."""
    trips, open_now, counts = {}, {}, {}
    for f in sorted(fills, key=lambda f: (f.fill_ts, f.fill_id)):
        key = (f.account, f.sec_code, "long" if f.order_type.endswith("long") else "short")
        trip = open_now.get(key)
        if "close" not in f.order_type:
            if trip is None:
                counts[key] = counts.get(key, 0) + 1
                trip = open_now[key] = trips[(*key, counts[key])] = {"from": f.fill_ts, "to": None, "held": 0.0, "in": [], "out": []}
            trip["in"].append((f.order_amount, f.order_price))
            trip["held"] += f.order_amount
        elif trip is not None:
            amount = min(trip["held"], f.order_amount)
            trip["out"].append((amount, f.order_price))
            trip["held"] -= amount
            if trip["held"] == 0:
                trip["to"] = f.fill_ts
                del open_now[key]
    mean = lambda xs: sum(q * p for q, p in xs) / sum(q for q, _ in xs) if xs else None
    for key, t in trips.items():
        entry, leave = mean(t["in"]), mean(t["out"])
        gain = lambda c: c / entry - 1 if key[2] == "long" else 1 - c / entry
        passed = [gain(c) for d, c in closes.get(key[1], []) if t["from"].date() <= d and (t["to"] is None or d <= t["to"].date())]
        yield key, (t["from"], t["to"], sum(q for q, _ in t["in"]), entry, leave, gain(leave) if t["to"] else None, max(passed, default=None), min(passed, default=None))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_round_trips_equal_a_walk_over_the_fills(spark, folder, request):
    data = request.getfixturevalue(folder)
    closes = {}
    for r in clean_bars(spark, data).select("sec_code", "trade_date", "close").collect():
        closes.setdefault(r.sec_code, []).append((r.trade_date, r.close))
    want = dict(plain_trips(ingest.fill_table(raw(spark, data, "order_fills")).collect(), closes))
    got = {tuple(r[:4]): tuple(r[4:]) for r in ledger.round_trips(spark, data).collect()}
    assert got.keys() == want.keys() and any(v[1] is None for v in got.values())
    for key, values in want.items():
        assert all(a == b or (isinstance(b, float) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)) for a, b in zip(got[key], values)), key


def test_a_fold_goes_on_from_its_saved_state(spark, tmp_path):
    rows = [(code, day(i), float(c)) for code, values in {"a": [10, 12, 9, 8, 7, 9], "b": [5, 5, 4], None: [3, 1]}.items() for i, c in enumerate(values)]
    bars = spark.createDataFrame(rows, "sec_code string, trade_date date, close double")
    run = lambda some, path: folds.resume_fold(some, f"{tmp_path}/{path}", folds.fall_cycles, folds.FALL_CYCLE_OUTPUT, folds.FALL_CYCLE_STATE)
    order = lambda df: sorted(map(tuple, df.collect()), key=str)
    whole = order(run(bars, "whole"))
    assert [(r[2], r[4]) for r in whole if r[0] == "a"] == [(10, 1), (12, 1), (12, 1), (8, 2), (8, 2), (9, 2)]
    run(bars.where(F.col("trade_date") < day(2)), "parts")
    run(bars.where((F.col("trade_date") < day(4)) & (F.col("sec_code") == "a")), "parts")  # holds rows seen before
    assert order(run(bars, "parts")) == whole
    assert order(run(bars, "parts")) == whole and order(run(bars.limit(0), "parts")) == whole
    assert order(run(bars.limit(0), "none")) == []


def test_account_sells_before_it_buys(spark):
    quotes = [("a", 0, 10.0, True, False), ("b", 0, 20.0, True, False), ("a", 1, 11.0, False, False), ("c", 1, 5.0, True, False), ("b", 2, 13.0, False, False), ("a", 2, 12.0, True, True), ("d", 2, 4.0, True, False)]
    signals = spark.createDataFrame([(c, day(i), p, b, s) for c, i, p, b, s in quotes], "sec_code string, trade_date date, close double, buy boolean, sell boolean")
    days = spark.createDataFrame([(day(i),) for i in range(4)], "trade_date date")
    got = bt.run_account(signals, days, cash=1000.0).orderBy("trade_date").collect()
    filled = [[(o.sec_code, o.side, o.shares) for o in r.orders] for r in got]
    # b is sold for its loss of 35 %, a by its signal; neither is bought again that day
    assert filled == [[("a", "buy", 9.0), ("b", "buy", 4.0)], [("c", "buy", 82.0)], [("a", "sell", 9.0), ("b", "sell", 4.0), ("d", "buy", 72.0)], []]
    assert got[0].cash == pytest.approx(1000 - (90 + 80) * 1.002) and got[1].value == pytest.approx(9 * 11 + 4 * 20 + 82 * 5)
    assert got[3].cash == got[2].cash and [p.sec_code for p in got[3].positions] == ["c", "d"]


def test_backtest_has_a_row_for_every_trading_day(spark, odd):
    rows = backtest.backtest(spark, odd).orderBy("trade_date").collect()
    assert len(rows) > 200 and len({r.trade_date for r in rows}) == len(rows) and sum(r.orders for r in rows) > 10
    assert all(r.equity == r.cash + r.value and r.cash >= 0 for r in rows)
