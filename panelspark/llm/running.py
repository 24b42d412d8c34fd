"""Running totals over groups of any size, without a task per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def total_before(df: DataFrame, group: str, order: list[str], value: Column, name: str, cells: int) -> DataFrame:
    """Add the sum of ``value`` over the rows of the same ``group`` that stand before each row.

    Rows are ordered by a hash of the ``order`` columns, then by these columns
    themselves, so a group is dealt over ``cells`` tasks: each sums its own
    cell and adds the totals of the cells before. ``group`` must not be null.
    Rows that agree in ``order`` and ``value`` may swap places.
    """
    dealt = df.withColumn("_hash", F.xxhash64(*order)).withColumn("_cell", F.pmod("_hash", F.lit(cells)).cast("int")).withColumn("_value", value.cast("long"))
    earlier = Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    totals = dealt.groupBy(group, "_cell").agg(F.sum("_value").alias("_total")).select(group, "_cell", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(group, "_cell").orderBy("_hash", *order, "_value").rowsBetween(Window.unboundedPreceding, -1)
    return (dealt.join(totals, [group, "_cell"]).withColumn(name, F.col("_offset") + F.coalesce(F.sum("_value").over(inside), F.lit(0)))
            .drop("_hash", "_cell", "_value", "_offset"))
