"""Stateful rules over each key's rows that go on from their saved state.

A rule maps the state so far and the next row to an output row and a new
state. Rows stream through it in order, so a key with a long history needs no
more memory than a short one. Outputs and states lie in one table that each
run appends to, in a single commit: a run that fails leaves nothing behind.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

# Rules travel with each task by value, so executors need not have this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Rule = Callable[[dict | None, dict], tuple[dict, dict]]


def _stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def resume_fold(rows: DataFrame, path: str, rule: Rule, output: str, state: str, key: str = "sec_code", order: str = "trade_date") -> DataFrame:
    """Run ``rule`` over the rows later than each key's saved state; returns the output rows of all runs.

    ``output`` and ``state`` declare the fields that the rule returns. Before a
    key's first row its state is None. Rows up to the last one seen of their key
    are passed over, so a run without later rows changes nothing. Rows with a
    null ``order`` take no part; those with equal ``order`` come in any order.
    """
    spark = rows.sparkSession
    kinds = {f.name: f.dataType for f in rows.schema}
    schema = StructType([StructField(key, kinds[key]), StructField(order, kinds[order]),
                         StructField("output", StructType.fromDDL(output)), StructField("state", StructType.fromDDL(state))])
    arrow = to_arrow_schema(schema)
    saved = _stored(spark, path, schema).where("state is not null").groupBy(key).agg(F.max(order).alias(order), F.max_by("state", order).alias("_state"))
    # a key's saved state sorts before its rows
    feed = rows.where(F.col(order).isNotNull()).unionByName(saved, allowMissingColumns=True)
    feed = feed.repartition(key).sortWithinPartitions(key, F.col("_state").isNull(), order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = at = now = seen = None  # the latest output row, and the present key with its state and last saved row
        started = False
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                before = row.pop("_state")
                if not started or row[key] != at:
                    if last:
                        done.append(last | {"state": now})
                    started, last, at, now, seen = True, None, row[key], None, None
                if before is not None:
                    now, seen = before, row[order]
                elif seen is None or row[order] > seen:
                    if last:
                        done.append(last)
                    result, now = rule(now, row)
                    last = {key: at, order: row[order], "output": result, "state": None}
            yield pa.RecordBatch.from_pylist(done, schema=arrow)
        if last:
            yield pa.RecordBatch.from_pylist([last | {"state": now}], schema=arrow)

    feed.mapInArrow(run, schema).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path).select(key, order, "output.*")


def fall_cycles(state: dict | None, bar: dict, fall: float = 0.2) -> tuple[dict, dict]:
    """A rule: the highest close of the cycle so far and the distance below it; a fall of ``fall`` ends the cycle."""
    cycle, peak = (state["cycle"], state["peak"]) if state else (1, None)
    peak = bar["close"] if peak is None else max(peak, bar["close"])
    drop = round(bar["close"] / peak - 1, 6)
    after = {"cycle": cycle + 1, "peak": None} if drop <= -fall else {"cycle": cycle, "peak": peak}
    return {"peak": peak, "drop": drop, "cycle": cycle}, after


FALL_CYCLE_OUTPUT = "peak double, drop double, cycle int"
FALL_CYCLE_STATE = "cycle int, peak double"
