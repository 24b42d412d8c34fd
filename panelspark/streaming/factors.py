"""Indicators kept current on a stream of bars, resuming from saved state.

``applyInPandasWithState`` keeps, per security, the exponential averages
and the bar count; each micro-batch continues them from the checkpointed
state, so a restarted query neither recomputes history nor repeats output.
Bars must arrive in date order per security; a bar not newer than the saved
state is ignored (recompute such a security in batch).
"""

from __future__ import annotations

import sys

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pyspark import cloudpickle

# Kernels travel with each task by value, so executors need not have this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BAR_SCHEMA = "sec_code string, trade_date date, close double"
OUTPUT_SCHEMA = "sec_code string, trade_date date, diff double, dea double, macd double, live int, bull boolean"
STATE_SCHEMA = "bars long, fast double, slow double, dea double, last_date date"


def _macd_state_fn(fast: int, slow: int, signal: int):
    af, as_, ad = 2 / (fast + 1), 2 / (slow + 1), 2 / (signal + 1)

    def fn(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(pdfs)).sort_values("trade_date", kind="mergesort")
        if state.exists:
            bars, ef, es, dea, last = state.get
        else:
            bars, ef, es, dea, last = 0, np.nan, np.nan, np.nan, None
        if last is not None:
            pdf = pdf[pdf["trade_date"] > last]
        pdf = pdf.drop_duplicates("trade_date", keep="last")
        rows = []
        for d, c in zip(pdf["trade_date"], pdf["close"].astype("float64")):
            if bars == 0:
                ef = es = c
            else:
                ef = af * c + (1 - af) * ef
                es = as_ * c + (1 - as_) * es
            diff = ef - es
            dea = diff if bars == 0 else ad * diff + (1 - ad) * dea
            bars += 1
            last = d
            if bars >= slow:
                rows.append((key[0], d, diff, dea, 2 * (diff - dea), 1 if diff > dea else -1, bool(diff > 0 and dea > 0)))
            else:
                rows.append((key[0], d, None, None, None, None, None))
        if last is not None:
            state.update((bars, ef, es, dea, last))
        out = pd.DataFrame(rows, columns=["sec_code", "trade_date", "diff", "dea", "macd", "live", "bull"])
        out["live"] = out["live"].astype("Int32")
        out["bull"] = out["bull"].astype("boolean")
        yield out

    return fn


def run_macd_stream(
    spark: SparkSession, source_dir: str, sink_root: str, checkpoint: str,
    fast: int = 12, slow: int = 26, signal: int = 9,
) -> None:
    """Consume new bar files in ``source_dir`` until drained, appending MACD
    rows (null in the first slow-1 bars of a security) to ``sink_root`` in
    folders named by batch id."""
    bars = spark.readStream.schema(BAR_SCHEMA).parquet(source_dir)
    out = bars.groupBy("sec_code").applyInPandasWithState(
        _macd_state_fn(fast, slow, signal), OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(sink_root, f"batch_id={batch_id}"))

    q = out.writeStream.outputMode("append").foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def read_stream_output(spark: SparkSession, sink_root: str) -> DataFrame:
    return spark.read.schema(OUTPUT_SCHEMA + ", batch_id int").parquet(sink_root).drop("batch_id")
