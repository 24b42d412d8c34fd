"""Cleaning of landed vendor tables into canonical, keyed tables.

Each function takes the raw DataFrame and returns the canonical one; the
ones with bad rows also return a quarantine DataFrame with a reason. Winners
among repeated or restated rows are chosen with ``max(struct(...))`` per key,
an aggregate that Spark pre-combines on the map side, so a key that was sent
many times never reaches one task whole.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.columns import clean_double
from panelspark.functions.dates import int_to_date, report_period_label
from panelspark.functions.symbols import bare_code, entity_id, exchange_of, normalize_code

BAR_VALUES = ["open", "high", "low", "close", "volume", "amount", "turnover_rate"]
BAR_COLUMNS = ["sec_code", "trade_date", *BAR_VALUES, "landed_at"]


# ---------------------------------------------------------------- daily bars

def conform_bars(raw: DataFrame) -> DataFrame:
    """Normalise codes and dates; NaN becomes null; adds a quarantine reason."""
    df = raw.select(
        normalize_code("sec_code").alias("sec_code"),
        int_to_date("trade_date").alias("trade_date"),
        *[clean_double(c).alias(c) for c in BAR_VALUES],
        F.col("landed_at"),
    )
    prices = [F.col(c) for c in ("open", "high", "low", "close")]
    missing = F.lit(False)
    for p in prices:
        missing = missing | p.isNull()
    non_positive = F.lit(False)
    for p in prices:
        non_positive = non_positive | (p <= 0)
    reason = (
        F.when(F.col("trade_date").isNull(), F.lit("bad_date"))
        .when(missing, F.lit("missing_price"))
        .when(non_positive, F.lit("non_positive_price"))
        .when(F.col("high") < F.col("low"), F.lit("high_below_low"))
    )
    return df.withColumn("reason", reason)


def clean_bars(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw daily bars to one valid row per security and day, plus quarantine.

    Per (sec_code, trade_date) the valid row with the latest ``landed_at``
    wins; remaining ties go to the larger volume, then the larger close.
    """
    df = conform_bars(raw)
    quarantine = df.where(F.col("reason").isNotNull())
    valid = df.where(F.col("reason").isNull())
    winner = F.max(
        F.struct("landed_at", "volume", "close", "open", "high", "low", "amount", "turnover_rate")
    ).alias("w")
    clean = valid.groupBy("sec_code", "trade_date").agg(winner).select(
        "sec_code", "trade_date",
        *[F.col(f"w.{c}").alias(c) for c in BAR_VALUES],
        F.col("w.landed_at").alias("landed_at"),
    )
    return clean, quarantine


def bars(raw: DataFrame) -> DataFrame:
    """Clean daily bars only."""
    return clean_bars(raw)[0]


# ------------------------------------------------------- adjustment factors

def clean_factors(raw: DataFrame) -> DataFrame:
    """One positive backward factor per security and date; the larger wins."""
    f = clean_double("hfq_factor")
    return (
        raw.select(
            normalize_code("sec_code").alias("sec_code"),
            int_to_date("trade_date").alias("trade_date"),
            f.alias("hfq_factor"),
        )
        .where((F.col("hfq_factor") > 0) & F.col("trade_date").isNotNull())
        .groupBy("sec_code", "trade_date")
        .agg(F.max("hfq_factor").alias("hfq_factor"))
    )


# ---------------------------------------------------------- security master

def _clean_name(c: Column) -> Column:
    return F.regexp_replace(F.trim(c), r"\s+", " ")


def security_versions(raw: DataFrame) -> DataFrame:
    """Every master version with a normalised code (for as-of lookups)."""
    return raw.select(
        normalize_code("sec_code").alias("sec_code"),
        _clean_name(F.col("sec_name")).alias("sec_name"),
        "board", "list_date", "delist_date", "industry",
        clean_double("total_shares").alias("total_shares"),
        clean_double("float_shares").alias("float_shares"),
        "updated_at",
    )


def security_master(raw: DataFrame) -> DataFrame:
    """The current master: per code the latest version wins.

    Ties on ``updated_at`` go to the longer, then the larger, name. The
    exchange comes from the code suffix, never the raw column.
    """
    v = security_versions(raw).withColumn("name_len", F.length("sec_name"))
    latest = v.groupBy("sec_code").agg(
        F.max(
            F.struct(
                "updated_at", "name_len", "sec_name", "board", "list_date", "delist_date",
                "industry", "total_shares", "float_shares",
            )
        ).alias("w")
    )
    name = F.col("w.sec_name")
    return latest.select(
        entity_id("sec_code").alias("entity_id"),
        "sec_code",
        bare_code("sec_code").alias("code"),
        exchange_of("sec_code").alias("exchange"),
        name.alias("sec_name"),
        F.col("w.board").alias("board"),
        int_to_date(F.when(F.col("w.list_date") != 0, F.col("w.list_date"))).alias("list_date"),
        int_to_date(F.when(F.col("w.delist_date") != 0, F.col("w.delist_date"))).alias("delist_date"),
        F.trim(F.col("w.industry")).alias("industry"),
        F.col("w.total_shares").alias("total_shares"),
        F.col("w.float_shares").alias("float_shares"),
        F.coalesce(F.upper(name).rlike(r"^(ST|\*ST)"), F.lit(False)).alias("is_st"),
    )


# --------------------------------------------------------------- statements

#: Vendor statement columns and their canonical names, per statement.
STATEMENT_MEASURES: dict[str, dict[str, str]] = {
    "balance_sheets": {
        "TOT_ASSETS": "tot_assets",
        "TOT_LIAB": "tot_liab",
        "TOT_SHRHLDR_EQY_EXCL_MIN_INT": "equity",
        "CAP_STK": "cap_stk",
        "ACCT_RCV": "acct_rcv",
        "TOT_CUR_ASSETS": "tot_cur_assets",
        "TOT_CUR_LIAB": "tot_cur_liab",
        "INVENTORIES": "inventories",
    },
    "income_statements": {
        "OPER_REV": "oper_rev",
        "TOT_OPER_COST": "tot_oper_cost",
        "OPER_PROFIT": "oper_profit",
        "NET_PROFIT_INCL_MIN_INT_INC": "net_profit",
        "NET_PROFIT_EXCL_MIN_INT_INC": "net_profit_parent",
        "BASIC_EPS": "basic_eps",
    },
    "cash_flows": {
        "NET_CASH_FLOWS_OPER_ACT": "net_op_cash_flows",
        "CASH_RECP_SG_AND_RS": "cash_from_sales",
        "NET_CASH_FLOWS_INV_ACT": "net_inv_cash_flows",
        "NET_CASH_FLOWS_FNC_ACT": "net_fin_cash_flows",
    },
}

REPORT_MEASURES = [m for table in STATEMENT_MEASURES.values() for m in table.values()]


def _pick(df: DataFrame, name: str) -> Column:
    """A column matched ignoring case."""
    for c in df.columns:
        if c.lower() == name.lower():
            return F.col(f"`{c}`")
    raise KeyError(name)


def conform_statement(raw: DataFrame, kind: str) -> DataFrame:
    """One vendor statement: consolidated rows, canonical names, a reason."""
    measures = STATEMENT_MEASURES[kind]
    stype = F.lower(F.trim(_pick(raw, "STATEMENT_TYPE")))
    ann = _pick(raw, "ANN_DATE")
    df = raw.where(stype.startswith("consolidated")).select(
        normalize_code(_pick(raw, "MARKET_CODE")).alias("sec_code"),
        int_to_date(_pick(raw, "REPORTING_PERIOD")).alias("report_date"),
        int_to_date(F.when(ann != 0, ann)).alias("pub_date"),
        ann.alias("raw_ann_date"),
        *[clean_double(_pick(raw, src)).alias(dst) for src, dst in measures.items()],
    )
    reason = (
        F.when(F.col("pub_date").isNull(), F.lit("bad_publication_date"))
        .when(F.col("report_date").isNull(), F.lit("bad_period"))
    )
    return df.withColumn("reason", reason).withColumn("statement", F.lit(kind))


def statement_versions(raw: DataFrame, kind: str) -> tuple[DataFrame, DataFrame]:
    """Versions of one statement: per (sec_code, report_date, pub_date) each
    measure takes its largest non-null value. Returns (versions, quarantine)."""
    df = conform_statement(raw, kind)
    quarantine = df.where(F.col("reason").isNotNull())
    measures = list(STATEMENT_MEASURES[kind].values())
    versions = (
        df.where(F.col("reason").isNull())
        .groupBy("sec_code", "report_date", "pub_date")
        .agg(*[F.max(m).alias(m) for m in measures])
    )
    return versions, quarantine


def report_table(statements: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Merge statements into one report table keyed by security, period and
    publication day.

    ``statements`` maps a statement name (``balance_sheets``,
    ``income_statements``, ``cash_flows``) to its raw DataFrame. An output row
    exists for every publication day of any statement for that period; each
    statement contributes its latest version published on or before that day,
    taken whole (its nulls stay null). One window per (security, period)
    carries each statement's version forward as a struct.
    """
    parts = []
    quarantines = []
    for kind, raw in statements.items():
        versions, quarantine = statement_versions(raw, kind)
        quarantines.append(quarantine.select("statement", "sec_code", "report_date", "raw_ann_date", "reason"))
        measures = list(STATEMENT_MEASURES[kind].values())
        parts.append(
            versions.select(
                "sec_code", "report_date", "pub_date",
                *[
                    (F.struct(*measures) if k == kind else F.lit(None).cast(_struct_type(k))).alias(k)
                    for k in statements
                ],
            )
        )
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    spec = (
        Window.partitionBy("sec_code", "report_date")
        .orderBy("pub_date")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carried = union.select(
        "sec_code", "report_date", "pub_date",
        *[F.last(k, ignorenulls=True).over(spec).alias(k) for k in statements],
    )
    keyed = carried.groupBy("sec_code", "report_date", "pub_date").agg(
        *[F.first(k, ignorenulls=True).alias(k) for k in statements]
    )
    cols = []
    for kind in STATEMENT_MEASURES:
        for m in STATEMENT_MEASURES[kind].values():
            cols.append((F.col(f"{kind}.{m}") if kind in statements else F.lit(None).cast("double")).alias(m))
    reports = keyed.select(
        "sec_code", "report_date", "pub_date",
        report_period_label("report_date").alias("report_period"),
        *cols,
    )
    quarantine = quarantines[0]
    for q in quarantines[1:]:
        quarantine = quarantine.unionByName(q)
    return reports, quarantine


def _struct_type(kind: str) -> str:
    return "struct<" + ",".join(f"{m}:double" for m in STATEMENT_MEASURES[kind].values()) + ">"


# ---------------------------------------------------------------- dividends

def dividend_table(raw: DataFrame) -> DataFrame:
    """Completed dividend plans, one row per security, announcement and ex-date.

    Rows equal on key and values collapse. Keys that still repeat keep every
    row, told apart by the first 8 hex digits of the plan text's MD5.
    """
    df = raw.where(
        (F.lower(F.trim("progress")) == "done") & F.col("ex_date").isNotNull()
    ).select(
        normalize_code("sec_code").alias("sec_code"),
        int_to_date("announce_date").alias("announce_date"),
        int_to_date("record_date").alias("record_date"),
        int_to_date("ex_date").alias("ex_date"),
        int_to_date("pay_date").alias("pay_date"),
        F.col("cash_per_share"),
        F.col("bonus_per_10"),
        F.col("plan_text"),
    )
    values = ["sec_code", "announce_date", "record_date", "ex_date", "pay_date", "cash_per_share", "bonus_per_10"]
    distinct = df.groupBy(*values).agg(F.min("plan_text").alias("plan_text"))
    per_key = Window.partitionBy("sec_code", "announce_date", "ex_date")
    base_id = F.concat_ws("_", "sec_code", _date_text("announce_date"), _date_text("ex_date"))
    return distinct.withColumn("n", F.count(F.lit(1)).over(per_key)).select(
        F.when(
            F.col("n") > 1,
            F.concat(base_id, F.lit("_"), F.substring(F.md5(F.coalesce("plan_text", F.lit(""))), 1, 8)),
        ).otherwise(base_id).alias("row_id"),
        *values,
    )


def _date_text(c: str) -> Column:
    return F.coalesce(F.date_format(c, "yyyy-MM-dd"), F.lit("null"))


# ----------------------------------------------------------------- holdings

def holdings_table(raw: DataFrame) -> DataFrame:
    """Fund holdings keyed by fund, security and period end; latest
    publication wins (a null publication day counts as oldest)."""
    df = raw.select(
        F.upper(F.trim("fund_code")).alias("fund_code"),
        F.trim("fund_name").alias("fund_name"),
        normalize_code("sec_code").alias("sec_code"),
        int_to_date("report_period").alias("report_date"),
        int_to_date("report_date").alias("pub_date"),
        clean_double("shares").alias("shares"),
        clean_double("market_cap").alias("market_cap"),
        clean_double("proportion").alias("proportion"),
    )
    w = F.max(
        F.struct(
            F.col("pub_date").isNotNull().alias("has_pub"), "pub_date", "market_cap", "shares",
            "proportion", "fund_name",
        )
    ).alias("w")
    return df.groupBy("fund_code", "sec_code", "report_date").agg(w).select(
        "fund_code",
        F.col("w.fund_name").alias("fund_name"),
        "sec_code", "report_date",
        F.col("w.pub_date").alias("pub_date"),
        F.col("w.shares").alias("shares"),
        F.col("w.market_cap").alias("market_cap"),
        F.col("w.proportion").alias("proportion"),
    )


# -------------------------------------------------------------------- fills

def fill_table(raw: DataFrame) -> DataFrame:
    """One row per fill id; of re-sent fills the largest price wins."""
    df = raw.select(
        "fill_id", "account",
        normalize_code("sec_code").alias("sec_code"),
        "fill_ts",
        F.lower(F.trim("order_type")).alias("order_type"),
        "order_price", "order_amount", "initial_cash",
    )
    w = F.max(F.struct("order_price", "order_amount", "fill_ts", "account", "sec_code", "order_type", "initial_cash"))
    return df.groupBy("fill_id").agg(w.alias("w")).select(
        "fill_id",
        F.col("w.account").alias("account"),
        F.col("w.sec_code").alias("sec_code"),
        F.col("w.fill_ts").alias("fill_ts"),
        F.col("w.order_type").alias("order_type"),
        F.col("w.order_price").alias("order_price"),
        F.col("w.order_amount").alias("order_amount"),
        F.col("w.initial_cash").alias("initial_cash"),
    )


# -------------------------------------------------------------------- seats

def seat_rows(raw: DataFrame) -> DataFrame:
    """Seat disclosures to one row per security-day, side and rank.

    Exact repeated disclosures count once. Buyers ``dep1..dep5`` are side
    'buy', sellers ``dep_1..dep_5`` side 'sell'; rank is the group number.
    """
    groups = [("buy", k, f"dep{k}") for k in range(1, 6)] + [("sell", k, f"dep_{k}") for k in range(1, 6)]
    entries = F.array(
        *[
            F.struct(
                F.lit(side).alias("side"),
                F.lit(rank).alias("seat_rank"),
                F.trim(F.col(p)).alias("seat"),
                clean_double(f"{p}_in").alias("amount_in"),
                clean_double(f"{p}_out").alias("amount_out"),
                clean_double(f"{p}_rate").alias("rate"),
            )
            for side, rank, p in groups
        ]
    )
    return (
        raw.distinct()
        .select(
            normalize_code("sec_code").alias("sec_code"),
            int_to_date("trade_date").alias("trade_date"),
            "reason",
            clean_double("change_pct").alias("change_pct"),
            F.inline(entries),
        )
        .where(F.col("seat").isNotNull())
        .select(
            "sec_code", "trade_date", "side", "seat_rank", "seat", "amount_in", "amount_out",
            (F.col("amount_in") - F.col("amount_out")).alias("net"),
            "rate", "reason", "change_pct",
        )
    )


def md5_prefix(text: str) -> str:
    """First 8 hex digits of a text's MD5 (the same rule as ``row_id``)."""
    return hashlib.md5(text.encode("utf-8")).hexdigest()[:8]
