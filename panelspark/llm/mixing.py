"""A curriculum over sources: how much of each is read, and when.

Every source has a target (words to read) and a weight that runs linearly from
one value to another over training. The integral of the weight is the share of
the target consumed so far; inverting it at a document's place in its source's
stream gives the moment at which the document is due. A stream repeats its
source until the target is met, and the last document is cut there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.llm.running import total_before

WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Targets for ``source, source_size``: ``share`` of all sizes, dealt by weight.

    Weights repeat over the sources in code-point order, null last. No target
    exceeds ``most`` times its source; what is cut there goes to the others by
    weight. Sources of equal limit settle together, so one pass over the
    sources in the order in which they reach theirs finds the common level.
    The windows see one row for each source.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = (sizes.withColumn("_source", rank).withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("_source") % len(weights)).cast("int") + 1))
              .withColumn("_most", F.col("source_size") * float(most)).withColumn("_all", F.sum("source_size").over(Window.partitionBy()) * float(share)))
    full = Window.orderBy(F.col("_most") / F.col("weight"), "_source")
    before, after = full.rowsBetween(Window.unboundedPreceding, -1), full.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("_all") - F.coalesce(F.sum("_most").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    levelled = ranked.withColumn("_level", level).withColumn("_level", F.min(F.when(F.col("_level") * F.col("weight") <= F.col("_most"), F.struct(F.col("_most") / F.col("weight"), F.col("_level").alias("at")))).over(Window.partitionBy())["at"])
    return levelled.withColumn("target", F.coalesce(F.least("_most", F.col("_level") * F.col("weight")), F.col("_most"))).drop("_most", "_all", "_level")


def due(share: Column, start: Column, end: Column) -> Column:
    """The moment, from 0 to 1, at which a weight running from ``start`` to ``end`` has spent ``share`` of its integral."""
    return F.when(start == end, share).otherwise((F.sqrt(start * start + (end * end - start * start) * share) - start) / (end - start))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: int = 2, end_weight: float = 2.0) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``passes`` to every document.

    ``passes`` lists each reading of the document: ``position`` from 0 to 1
    and ``words`` read. It is empty for documents that the mix leaves out and
    for texts without words. A source's readings add up to its target, rounded
    down. Input columns of the added names are replaced. Equal rows may swap their places; reruns agree.
    """
    sized = docs.drop("size", "source_size", "target", "passes", "weight", "position").withColumn("size", count_words(F.col("text")))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_rows"))
    targets = source_targets(sizes, weights, share, most)
    placed = sized.join(targets.withColumnRenamed("source", "_name"), F.col("source").eqNullSafe(F.col("_name"))).drop("_name")
    running = total_before(placed, "_source", ["doc_id", "size"], F.col("size"), "_before", 64)

    def reading(k: int) -> Column:
        begin = F.col("_before") + F.lit(k) * F.col("source_size")
        words = F.least(F.col("size"), F.floor("target") - begin)
        return F.when((words > 0) & (F.col("size") > 0), F.struct(due(begin / F.col("target"), F.col("weight"), F.lit(float(end_weight))).alias("position"), words.cast("long").alias("words")))

    return running.withColumn("passes", F.filter(F.array(*map(reading, range(most))), lambda x: x.isNotNull())).drop("_before", "_source", "_rows", "weight")


def training_order(mixed: DataFrame) -> DataFrame:
    """One row for each reading, sorted by ``position`` over all partitions; a text read in part is cut after its words."""
    readings = mixed.withColumn("_pass", F.explode("passes")).withColumn("position", F.col("_pass.position"))
    pattern = F.concat(F.lit(r"^(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++){"), F.col("_pass.words").cast("string"), F.lit("}+"))
    cut = F.when(F.col("_pass.words") == F.col("size"), F.col("text")).otherwise(F.regexp_substr(F.col("text"), pattern))
    return readings.withColumn("text", cut).drop("_pass", "passes").repartitionByRange("position").sortWithinPartitions("position")
