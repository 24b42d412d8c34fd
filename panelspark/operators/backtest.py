"""A trading strategy over one cash account, day by day.

Each day's orders depend on the cash that earlier ones left, so the account is
walked in order. Spark first reduces the market to what it can touch: a few
buy candidates a day, and the closes of those securities.
"""

from __future__ import annotations

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# The walk travels with each task by value, so executors need not have this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COST = 0.002
ACCOUNT_DAYS = (
    "trade_date date, cash double, value double, orders array<struct<sec_code: string, side: string, price: double, shares: double>>, "
    "positions array<struct<sec_code: string, shares: double, purchase_price: double, close: double>>")


def turns(states: DataFrame) -> DataFrame:
    """Adds ``buy`` and ``sell``: whether ``live`` turned to 1 or to -1 on a security's bar."""
    before = F.lag("live").over(Window.partitionBy("sec_code").orderBy("trade_date"))
    turned = lambda a, b: F.coalesce((before == a) & (F.col("live") == b), F.lit(False))
    return states.withColumn("buy", turned(-1, 1)).withColumn("sell", turned(1, -1))


def trade_days(days: list[dict], cash: float, stop: float, gain: float) -> list[dict]:
    """Walk an account over ``days``, each with its ``quotes`` in order of code; see :func:`run_account`."""
    held, out = {}, []  # shares, purchase price and latest close by code
    for day in days:
        quotes, orders = {q["sec_code"]: q for q in day["quotes"] or []}, []
        for code in held.keys() & quotes.keys():
            held[code]["close"] = quotes[code]["close"]
        before = set(held)
        for code in sorted(before & quotes.keys()):
            price, bought = quotes[code]["close"], held[code]["purchase_price"]
            if quotes[code]["sell"] or not stop < price / bought - 1 < gain:
                shares = held.pop(code)["shares"]
                cash += shares * price * (1 - COST)
                orders.append({"sec_code": code, "side": "sell", "price": price, "shares": shares})
        wanted = [code for code, q in quotes.items() if q["pick"] and code not in before]
        part = 0.2 if not before else 0.5 if len(before) <= 10 else 1.0
        for code in sorted(wanted):
            price = quotes[code]["close"]
            shares = float(cash * part / len(wanted) // (price * (1 + COST)))
            if shares > 0:
                cash -= shares * price * (1 + COST)
                held[code] = {"shares": shares, "purchase_price": price, "close": price}
                orders.append({"sec_code": code, "side": "buy", "price": price, "shares": shares})
        out.append({"trade_date": day["trade_date"], "cash": cash, "value": sum(p["shares"] * p["close"] for p in held.values()),
                    "orders": orders, "positions": [{"sec_code": code} | held[code] for code in sorted(held)]})
    return out


def run_account(signals: DataFrame, calendar: DataFrame, cash: float = 1_000_000.0, picks: int = 10, stop: float = -0.3, gain: float = 3.0) -> DataFrame:
    """The account after each day of ``calendar``, with the day's filled orders and its positions.

    ``signals`` has ``sec_code, trade_date, close, buy, sell``. Positions with a
    sale signal, or whose return leaves (``stop``, ``gain``), are sold first.
    Then the day's first ``picks`` buy signals by code, less securities held
    that morning, share a part of the cash: a fifth with no positions, half with
    up to ten, else all. Only securities picked on some day travel to the
    account's task, so it holds at most ``picks`` times the days squared rows.
    """
    signals = signals.join(F.broadcast(calendar), "trade_date").where("close > 0")
    first = Window.partitionBy("trade_date").orderBy("sec_code")
    picked = signals.where("buy").withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= picks).select("sec_code", "trade_date", F.lit(True).alias("pick"))
    quotes = signals.join(picked.select("sec_code").distinct(), "sec_code").join(picked, ["sec_code", "trade_date"], "left")
    quote = F.struct("sec_code", "close", "sell", F.coalesce("pick", F.lit(False)).alias("pick"))
    days = calendar.join(quotes.groupBy("trade_date").agg(F.collect_list(quote).alias("quotes")), "trade_date", "left")
    schema = to_arrow_schema(StructType.fromDDL(ACCOUNT_DAYS))

    def walk(table: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(trade_days(table.sort_by("trade_date").to_pylist(), cash, stop, gain), schema=schema)

    return days.groupBy().applyInArrow(walk, ACCOUNT_DAYS)
