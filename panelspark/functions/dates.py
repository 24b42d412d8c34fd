"""Date helpers: vendor integer dates, report periods and quarter ends."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_to_date(c: Column | str) -> Column:
    """``YYYYMMDD`` integer to a date; 0, null or impossible dates give null."""
    return F.try_to_date(F.lpad(_col(c).cast("string"), 8, "0"), "yyyyMMdd")


def report_period_label(report_date: Column | str) -> Column:
    """season1, half_year, season3 or year from the month of the period end."""
    m = F.month(_col(report_date))
    return (
        F.when(m == 3, F.lit("season1"))
        .when(m == 6, F.lit("half_year"))
        .when(m == 9, F.lit("season3"))
        .when(m == 12, F.lit("year"))
    )


def quarter_end_before(d: Column | str, step: int = 0) -> Column:
    """The quarter end before ``d``'s quarter, moved ``step`` quarters back."""
    start = F.trunc(_col(d), "quarter")
    return F.date_sub(F.add_months(start, -3 * step), 1)


def month_index(d: Column | str) -> Column:
    """Months since year 0, so that range frames can step by whole months."""
    d = _col(d)
    return F.year(d) * 12 + F.month(d)


def day_number(d: Column | str) -> Column:
    """Days since 1970-01-01, for range frames measured in calendar days."""
    return F.unix_date(_col(d))


def week_friday(d: Column | str) -> Column:
    """The Friday of ``d``'s Monday-to-Sunday week."""
    return F.date_add(F.date_trunc("week", _col(d)).cast("date"), 4)
