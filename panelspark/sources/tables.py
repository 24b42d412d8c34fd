"""Declared schemas of the landed tables and a reader that applies them.

Reading with a declared schema skips inference (a full listing and footer
read per file at scale) and fixes the types the cleaning code relies on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_D = "double"
_S = "string"
_I = "int"

RAW_SCHEMAS: dict[str, str] = {
    "securities": (
        "sec_code string, sec_name string, exchange string, board string, list_date int, "
        "delist_date int, industry string, total_shares double, float_shares double, "
        "updated_at timestamp_ntz"
    ),
    "index_bars": (
        "index_code string, index_name string, trade_date int, open double, high double, "
        "low double, close double, volume double, amount double"
    ),
    "daily_bars": (
        "sec_code string, trade_date int, open double, high double, low double, close double, "
        "volume double, amount double, turnover_rate double, landed_at timestamp_ntz"
    ),
    "adjust_factors": "sec_code string, trade_date int, hfq_factor double",
    "dividends": (
        "sec_code string, announce_date int, record_date int, ex_date int, pay_date int, "
        "cash_per_share double, bonus_per_10 double, plan_text string, progress string"
    ),
    "balance_sheets": (
        "MARKET_CODE string, ANN_DATE int, REPORTING_PERIOD int, STATEMENT_TYPE string, "
        "TOT_ASSETS double, TOT_LIAB double, TOT_SHRHLDR_EQY_EXCL_MIN_INT double, CAP_STK double, "
        "ACCT_RCV double, TOT_CUR_ASSETS double, TOT_CUR_LIAB double, INVENTORIES double"
    ),
    "income_statements": (
        "MARKET_CODE string, ANN_DATE int, REPORTING_PERIOD int, STATEMENT_TYPE string, "
        "OPER_REV double, TOT_OPER_COST double, OPER_PROFIT double, "
        "NET_PROFIT_INCL_MIN_INT_INC double, NET_PROFIT_EXCL_MIN_INT_INC double, BASIC_EPS double"
    ),
    "cash_flows": (
        "MARKET_CODE string, ANN_DATE int, REPORTING_PERIOD int, STATEMENT_TYPE string, "
        "NET_CASH_FLOWS_OPER_ACT double, CASH_RECP_SG_AND_RS double, NET_CASH_FLOWS_INV_ACT double, "
        "NET_CASH_FLOWS_FNC_ACT double"
    ),
    "quote_feed": (
        "msg_offset bigint, topic string, msg_key string, payload string, published_at timestamp_ntz"
    ),
    "seat_disclosures": (
        "sec_code string, trade_date int, reason string, change_pct double, turnover double, "
        + ", ".join(
            f"{name} string, {name}_in double, {name}_out double, {name}_rate double"
            for name in [f"dep{k}" for k in range(1, 6)] + [f"dep_{k}" for k in range(1, 6)]
        )
    ),
    "fund_holdings": (
        "fund_code string, fund_name string, sec_code string, report_period int, report_date int, "
        "shares double, market_cap double, proportion double"
    ),
    "order_fills": (
        "fill_id bigint, account string, sec_code string, fill_ts timestamp_ntz, order_type string, "
        "order_price double, order_amount double, initial_cash double"
    ),
    "minute_quotes": "sec_code string, quote_time timestamp_ntz, price double, change_pct double, turnover double",
    "money_flows": "sec_code string, trade_date int, " + ", ".join(
        f"net_{kind}_{size} double" for kind in ("amount", "pct") for size in ("main", "huge", "big", "medium", "small")
    ),
    "money_supply": "month string, m2 double, m2_yoy string, m1 double, m1_yoy string, m0 double, m0_yoy string",
    "news": "news_id bigint, sec_code string, published_at timestamp_ntz, title string, " + ", ".join(
        f"{way} array<struct<tag: string, tag_type: string, stocks: array<struct<sec_code: string, name: string>>>>"
        for way in ("up", "down")
    ),
}


def raw_schema(name: str) -> StructType:
    return StructType.fromDDL(RAW_SCHEMAS[name])


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table under its declared schema."""
    return spark.read.schema(raw_schema(name)).parquet(table_path(data_dir, name))
