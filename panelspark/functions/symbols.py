"""Security symbols: ``code.EXCHANGE`` normalisation and entity ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_code(c: Column | str) -> Column:
    """Trim and upper-case a code; add the exchange suffix when it is missing.

    A bare code gets ``SH`` for 600000-799999, else ``BJ`` from 400000 up,
    else ``SZ``. A code that already has a suffix keeps it.
    """
    c = F.col(c) if isinstance(c, str) else c
    s = F.upper(F.trim(c))
    n = s.try_cast("bigint")
    suffix = (
        F.when((n >= 600000) & (n <= 799999), F.lit("SH"))
        .when(n >= 400000, F.lit("BJ"))
        .otherwise(F.lit("SZ"))
    )
    return F.when(s.contains("."), s).otherwise(F.concat(s, F.lit("."), suffix))


def bare_code(sec_code: Column | str) -> Column:
    """The digits before the exchange suffix."""
    sec_code = F.col(sec_code) if isinstance(sec_code, str) else sec_code
    return F.split(sec_code, r"\.", 2).getItem(0)


def exchange_of(sec_code: Column | str) -> Column:
    """Lower-case exchange from the suffix (``sh``, ``sz``, ``bj``)."""
    sec_code = F.col(sec_code) if isinstance(sec_code, str) else sec_code
    return F.lower(F.split(sec_code, r"\.", 2).getItem(1))


def entity_id(sec_code: Column | str, entity_type: str = "stock") -> Column:
    """``type_exchange_code``, the id used across entity tables."""
    return F.concat_ws("_", F.lit(entity_type), exchange_of(sec_code), bare_code(sec_code))


def price_limit(sec_code: Column | str) -> Column:
    """Daily price limit by board, read from the code prefix.

    0.29 for codes starting 82, 83, 87, 88 or 920 (north board); 0.19 for
    300, 301 or 688 (growth and star boards); 0.09 for the rest.
    """
    code = bare_code(sec_code)
    wide = code.rlike("^(82|83|87|88|920)")
    mid = code.rlike("^(300|301|688)")
    return F.when(wide, F.lit(0.29)).when(mid, F.lit(0.19)).otherwise(F.lit(0.09))


def limit_is_inclusive(sec_code: Column | str) -> Column:
    """Wide-limit boards hit their limit at >=; main boards need > 0.09."""
    code = bare_code(sec_code)
    return code.rlike("^(82|83|87|88|920|300|301|688)")
