"""User functions over the bar panel: on the whole panel, or per security."""

from __future__ import annotations

import sys
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Kernels travel with each task by value, so executors need not have this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def transform_panel(df: DataFrame, fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """A DataFrame-to-DataFrame user function over the whole panel; it runs
    as part of the same plan (Catalyst sees through it)."""
    return df.transform(fn)


def transform_each(
    df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str,
    key: str = "sec_code", order: str = "trade_date",
) -> DataFrame:
    """A pandas user function on each security's rows, sorted by ``order``;
    Spark groups the rows by ``key`` and runs one call per security."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return fn(pdf.sort_values(order, kind="mergesort").reset_index(drop=True))

    return df.groupBy(key).applyInPandas(run, schema)


def drawdown(pdf: pd.DataFrame) -> pd.DataFrame:
    """Distance of each close below the running peak (an example kernel)."""
    return pd.DataFrame({
        "sec_code": pdf["sec_code"], "trade_date": pdf["trade_date"],
        "drawdown": pdf["close"] / pdf["close"].cummax() - 1,
    })


def score_each_day(
    df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str, by: str = "trade_date",
) -> DataFrame:
    """A pandas user scorer on each day's cross-section. One group is one
    day's listed securities, so its size is bounded by the listing, not by
    the history."""
    return df.groupBy(by).applyInPandas(fn, schema)


def accumulate(
    new_rows: DataFrame, earlier: DataFrame, fn: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    schema: str, key: str = "sec_code",
) -> DataFrame:
    """A user fold that resumes from its earlier output: for each security,
    ``fn(new rows, earlier output rows)`` returns the output rows to add.
    Both sides are shuffled once by ``key`` and co-grouped, so a security
    without earlier output starts from an empty frame and one without new
    rows adds nothing."""
    empty = to_arrow_schema(StructType.fromDDL(schema)).empty_table().to_pandas()

    def run(fresh: pd.DataFrame, saved: pd.DataFrame) -> pd.DataFrame:
        return empty if fresh.empty else fn(fresh, saved)

    return new_rows.groupBy(key).cogroup(earlier.groupBy(key)).applyInPandas(run, schema)


class FactorPipeline:
    """Transform, optionally fold, then extract a signal: the usual shape of
    a factor job. ``transform`` maps bars to factor columns (any DataFrame
    function, so Catalyst plans it with the rest); ``accumulate`` is an
    optional ``(new, earlier) -> DataFrame`` step; ``signal`` is a Column
    that becomes ``filter_result``, and ``score`` one that becomes
    ``score_result``. ``run`` returns the keys with both."""

    def __init__(self, transform: Callable[[DataFrame], DataFrame], signal=None, score=None,
                 accumulate: Callable[[DataFrame, DataFrame | None], DataFrame] | None = None,
                 keys: tuple[str, ...] = ("sec_code", "trade_date")):
        self.transform, self.signal, self.score, self.fold, self.keys = transform, signal, score, accumulate, keys

    def run(self, bars: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
        df = bars.transform(self.transform)
        if self.fold is not None:
            df = self.fold(df, earlier)
        cols = [F.col(k) for k in self.keys]
        cols.append((self.signal if self.signal is not None else F.lit(None).cast("boolean")).alias("filter_result"))
        cols.append((self.score if self.score is not None else F.lit(None).cast("double")).alias("score_result"))
        return df.select(*cols)
