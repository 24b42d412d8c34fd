"""Column expressions for vendor text, report formatting and time labels.

Landed vendor tables carry numbers as display text ("1,234.5万", "12.3%",
"--") and times in several encodings. These expressions turn them into
typed values inside the JVM, so a cleaning pass over a large table stays a
projection in the scan's stage. Unparsable values become null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelspark.functions.columns import _col

# Display texts that mean "no value": unchanged, two dashes, one dash, new entry.
NONE_TEXTS = ["不变", "--", "-", "新进"]
# Unit suffixes and their scale: ten thousand, hundred million, trillion.
UNIT_SCALES = [("万亿", 1e12), ("亿", 1e8), ("万", 1e4)]
# Label of a first limit-up day in a streak column.
FIRST_BOARD = "首板"


def _try_double(c: Column) -> Column:
    return c.try_cast("double")


def parse_percent(c: Column | str) -> Column:
    """'12.5%' -> 0.125; null for the no-value texts or unparsable text."""
    t = F.trim(_col(c))
    num = F.regexp_replace(F.regexp_replace(t, "%", ""), ",", "")
    return F.when(~t.isin(NONE_TEXTS), _try_double(num) / 100)


def parse_number(c: Column | str) -> Column:
    """Display text to a number: thousands separators dropped, a trailing
    万 / 亿 / 万亿 scales by 1e4 / 1e8 / 1e12, a percent sign divides by 100;
    the no-value texts, empty text and unparsable text give null."""
    t = F.trim(_col(c))
    out = None
    for suffix, scale in UNIT_SCALES:
        stem = F.regexp_replace(F.regexp_replace(t, f"{suffix}$", ""), ",", "")
        branch = _try_double(stem) * scale
        cond = t.endswith(suffix)
        out = F.when(cond, branch) if out is None else out.when(cond, branch)
    plain = _try_double(F.regexp_replace(t, ",", ""))
    value = out.when(t.contains("%"), parse_percent(t)).otherwise(plain)
    return F.when(t.isNull() | (t == "") | t.isin(NONE_TEXTS), F.lit(None).cast("double")).otherwise(value)


def streak_days(c: Column | str) -> Column:
    """Length of a limit-up streak from its label: the last integer in it,
    or 1 when the label is empty or marks a first limit-up day."""
    t = F.trim(_col(c))
    digits = F.regexp_extract(t, r"(\d+)\D*$", 1)
    first = t.isNull() | (t == "") | (t == FIRST_BOARD)
    return F.when(first, F.lit(1)).otherwise(F.when(digits != "", digits.cast("int")))


def to_timestamp_any(c: Column | str, zone: str = "Asia/Shanghai") -> Column:
    """A timestamp from ISO text, YYYYMMDD, 'YYYYMMDD HH:MM:SS', or epoch
    seconds or milliseconds (taken as UTC and shown in ``zone``), as a
    zone-free local timestamp."""
    t = F.trim(_col(c).cast("string"))
    digits = t.rlike(r"^\d+$")
    n = t.try_cast("long")
    epoch = F.when(digits & (F.length(t) >= 12), n / 1000.0).when(digits & (F.length(t) >= 9) & (F.length(t) <= 11), n.cast("double"))
    from_epoch = F.from_utc_timestamp(F.timestamp_seconds(epoch), zone).cast("timestamp_ntz")
    text = F.coalesce(
        F.try_to_timestamp(t, F.lit("yyyyMMdd HH:mm:ss")),
        F.try_to_timestamp(t, F.lit("yyyyMMdd")),
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss")),
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss")),
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd")),
    ).cast("timestamp_ntz")
    return F.when(epoch.isNotNull(), from_epoch).otherwise(text)


def percent_text(c: Column | str) -> Column:
    """0.1234 -> '12.34%'."""
    return F.format_string("%.2f%%", _col(c) * 100)


def hundred_million_text(c: Column | str) -> Column:
    """A money amount in units of 1e8, two decimals, with the unit sign."""
    return F.format_string("%.2f亿", _col(c) / 1e8)


def joined_list(c: Column | str, sep: str = ";") -> Column:
    """A list (or a list of lists) as one separated string."""
    col = _col(c)
    return F.array_join(col, sep)


def row_id(entity: Column | str, ts: Column | str, daily: bool = True) -> Column:
    """A stable row id: entity and day, or entity and ISO time with
    milliseconds for intraday levels."""
    fmt = "yyyy-MM-dd" if daily else "yyyy-MM-dd'T'HH:mm:ss.SSS"
    return F.concat_ws("_", _col(entity), F.date_format(_col(ts), fmt))


# Trading sessions per market as (start, end) in local clock time.
SESSIONS = {
    "cn": [("09:30", "11:30"), ("13:00", "15:00")],
    "hk": [("09:30", "12:00"), ("13:00", "16:00")],
    "us": [("09:30", "16:00")],
}
# Opening auction start in the mainland and Hong Kong markets.
AUCTION_START = "09:15"


def _hm(ts: Column) -> Column:
    return F.date_format(ts, "HH:mm")


def in_session(ts: Column | str, market: str = "cn", with_auction: bool = False) -> Column:
    """The local time falls inside a trading session of ``market``, both
    ends included; optionally from the opening auction."""
    hm = _hm(_col(ts))
    parts = []
    for i, (a, b) in enumerate(SESSIONS[market]):
        start = AUCTION_START if with_auction and i == 0 and market != "us" else a
        parts.append((hm >= start) & (hm <= b))
    out = parts[0]
    for p in parts[1:]:
        out = out | p
    return out & (F.dayofweek(_col(ts)).between(2, 6))


def before_open(ts: Column | str, market: str = "cn") -> Column:
    return _hm(_col(ts)) < SESSIONS[market][0][0]


def after_close(ts: Column | str, market: str = "cn") -> Column:
    return _hm(_col(ts)) > SESSIONS[market][-1][1]


def bucket_start(ts: Column | str, level: str) -> Column:
    """Start of the bar interval holding ``ts`` at a level such as '1m',
    '5m', '30m', '1h', '1d', '1wk', '1mon'."""
    t = _col(ts)
    if level.endswith("mon"):
        return F.date_trunc("month", t)
    if level.endswith("wk"):
        return F.date_trunc("week", t)
    if level.endswith("d"):
        return F.date_trunc("day", t)
    seconds = int(level[:-1]) * (3600 if level.endswith("h") else 60)
    epoch = F.unix_timestamp(t.cast("timestamp"))
    return F.timestamp_seconds(epoch - F.pmod(epoch, F.lit(seconds)))


def on_boundary(ts: Column | str, level: str) -> Column:
    """``ts`` is exactly the start of its interval."""
    return _col(ts).cast("timestamp") == bucket_start(ts, level).cast("timestamp")


__all__ = [
    "after_close", "before_open", "bucket_start", "hundred_million_text", "in_session", "joined_list",
    "on_boundary", "parse_number", "parse_percent", "percent_text", "row_id", "streak_days", "to_timestamp_any",
]
