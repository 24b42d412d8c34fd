"""Shards of near equal size whose largest is as small as contiguous cuts allow.

Documents with equal texts stay together. They fall into a fixed number of
ordered units by a hash of the text, so the sizes that the cuts are planned on
are as few for a petabyte as for a megabyte.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.running import total_before

UNIT_BITS = 16


def shards_needed(ends: np.ndarray, capacity: int, most: int) -> int:
    """How many shards of ``capacity`` a greedy walk fills; stops beyond ``most``. ``ends``: running total of sizes."""
    at, used = 0, 0
    while at < len(ends) and used <= most:
        at = int(np.searchsorted(ends, (ends[at - 1] if at else 0) + capacity, "right"))
        used += 1
    return used


def least_capacity(sizes: np.ndarray, shards: int) -> int:
    """The smallest largest shard over all ways to cut ordered ``sizes`` into ``shards`` runs."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    low, high = max(-(-total // shards), int(max(sizes, default=0))), total
    while low < high:
        middle = (low + high) // 2
        if shards_needed(ends, middle, shards) <= shards:
            high = middle
        else:
            low = middle + 1
    return low


def cut_contiguous(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each unit: contiguous runs within the least capacity, as even as it leaves room for."""
    capacity, ends = least_capacity(sizes, shards), np.concatenate([[0], np.cumsum(sizes)])
    must = [len(sizes)]  # where each shard may start at the earliest, so that the rest still fits
    for _ in range(shards):
        must.append(int(np.searchsorted(ends, ends[must[-1]] - capacity, "left")))
    out, at = np.empty(len(sizes), np.int32), 0
    for k in range(shards):
        left = shards - k
        aim = ends[at] + (ends[-1] - ends[at]) / left
        cut = int(np.searchsorted(ends, aim))
        if cut > at + 1 and aim - ends[cut - 1] < ends[min(cut, len(sizes))] - aim:
            cut -= 1
        last = int(np.searchsorted(ends, ends[at] + capacity, "right")) - 1
        cut = max(min(cut, last), must[left - 1], at) if left > 1 else len(sizes)
        out[at:cut], at = k, cut
    return out


def assign_shards(docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Add ``size`` (UTF-8 bytes of the text plus 1), ``shard`` and ``slot`` to every row.

    Input columns of these names are replaced.
    ``slot`` numbers a shard's rows from 0 without gaps. Null texts count as
    one group of size 1 each; repeated rows each get a slot; an empty table
    stays empty. A group larger than a fair share gets a shard to itself.
    """
    text = F.col(text_column)
    sized = docs.drop("size", "shard", "slot").withColumn("size", F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1).withColumn("_unit", F.shiftrightunsigned(F.xxhash64(text), 64 - UNIT_BITS))
    units = sized.groupBy("_unit").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()  # at most 2**UNIT_BITS rows
    total, rows = sum(u["size"] for u in units), sum(u["rows"] for u in units)
    units.sort(key=lambda u: (-u["size"] if u["size"] * shards > total else 0, u["_unit"]))
    placed = cut_contiguous(np.array([u["size"] for u in units], np.int64), shards).tolist()
    plan = docs.sparkSession.createDataFrame([(u["_unit"], k) for u, k in zip(units, placed)], "_unit long, shard int")
    sharded = sized.join(F.broadcast(plan), "_unit").drop("_unit")
    return total_before(sharded, "shard", [id_column, "size"], F.lit(1), "slot", max(32, rows // 100_000))


def write_shards(sharded: DataFrame, path: str) -> None:
    """One folder ``shard=K`` for each shard, its rows spread over files of bounded size."""
    sharded.write.partitionBy("shard").parquet(path)
