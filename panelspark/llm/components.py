"""Connected components of a link table, as Spark jobs of bounded depth."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from panelspark.llm.session import stored


def components(links: DataFrame, most_rounds: int = 40) -> DataFrame:
    """``node, component`` for every node of ``links (a, b)``; a component is named by its smallest node.

    Alternates two contractions: every node sends its larger neighbours to its
    smallest one, then itself and its smaller neighbours. Both keep components
    whole, never add edges and end, after few rounds, in stars around the
    smallest nodes. Minima are aggregated before each join, so the neighbours
    of a popular node need not meet in one task.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges, state = stored_with_digest(edges, "links")
    for _ in range(most_rounds):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        wide = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        small = wide.groupBy("u").agg(F.min("v").alias("m"))
        near = wide.join(small, "u")
        before = state
        edges, state = stored_with_digest(near.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").unionByName(small.select("u", F.col("m").alias("v"))).distinct(), "links")
        if before == state:
            break
    else:
        raise RuntimeError(f"components did not settle in {most_rounds} rounds")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def stored_with_digest(edges: DataFrame, name: str) -> tuple[DataFrame, tuple]:
    """The stored edges with their count and a sum of hashes, taken while they are written."""
    digest = Observation()
    kept = stored(edges.observe(digest, F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("hash")), name)
    return kept, (digest.get["rows"], digest.get["hash"])


def joined(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes (node, component)`` after further ``links (a, b)``, whose nodes may be new.

    Only the classes that the links touch are searched again.
    """
    named = links
    for end in ("a", "b"):
        known = classes.select(F.col("node").alias(end), F.col("component").alias("_known"))
        named = named.join(known, end, "left").withColumn(f"_{end}", F.coalesce("_known", end)).drop("_known")
    named = stored(named, "class-links")
    if named.isEmpty():
        return classes
    merged = components(named.select(F.col("_a").alias("a"), F.col("_b").alias("b")))
    every = classes.unionByName(named.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("_a").alias("component")), F.struct(F.col("b").alias("node"), F.col("_b").alias("component")))).alias("_end")).select("_end.*")).distinct()
    return every.join(merged.select(F.col("node").alias("component"), F.col("component").alias("_merged")), "component", "left").select("node", F.coalesce("_merged", "component").alias("component"))
