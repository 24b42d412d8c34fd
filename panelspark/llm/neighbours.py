"""Approximate nearest neighbours through a few random projections.

Vectors are projected onto a handful of normally distributed directions. The
squared distance of two projections, over the squared distance of the vectors,
follows a chi-square law, so a neighbour at distance ``d`` rarely lies farther
than a known multiple of ``d`` in the projection. A kd-tree over the projections deals
the vectors out to tasks, and smaller ones index them there; a query verifies projected neighbours in order of distance and stops
once the chi-square test says that the rest holds no better one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.llm.session import ship_package

FOUND = "query_key long, vec_id long, score double"


def chi_square_bound(freedom: int, chance: float) -> float:
    """The value that a chi-square variable of an even ``freedom`` stays below with this ``chance``."""
    def below(x: float) -> float:
        return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(freedom // 2))

    low, high = 0.0, 1e3
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < chance else (low, middle)
    return high


class Boxes:
    """A kd-tree's leaves over projected points: their boxes and members."""

    def __init__(self, points: np.ndarray, leaf: int):
        self.members, stack = [], [np.arange(len(points))]
        self.splits: list[tuple[int, float, int, int]] = []
        while stack:
            rows = stack.pop()
            spread = np.ptp(points[rows], axis=0) if len(rows) else np.zeros(1)
            if len(rows) <= leaf or spread.max() == 0:
                self.members.append(rows)
                continue
            order = rows[np.argsort(points[rows, int(spread.argmax())], kind="stable")]
            stack += [order[:len(order) // 2], order[len(order) // 2:]]
        self.low = np.array([points[m].min(0) for m in self.members if len(m)])
        self.high = np.array([points[m].max(0) for m in self.members if len(m)])

    def distances(self, point: np.ndarray) -> np.ndarray:
        """Squared distance from a point to every box."""
        gap = np.maximum(np.maximum(self.low - point, point - self.high), 0)
        return (gap * gap).sum(1)


def nearest(vectors: np.ndarray, boxes: Boxes, queries: np.ndarray, query_points: np.ndarray, known: np.ndarray, k: int, bound: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its rows of ``vectors`` that may be among the ``k`` nearest, and their distances.

    ``boxes`` indexes the projected vectors. ``known`` is a distance within which
    each query surely has ``k`` neighbours, infinite if unknown.
    """
    for q, (query, point, limit) in enumerate(zip(queries, query_points, known)):
        gaps = boxes.distances(point)
        rows, found = np.zeros(0, np.int64), np.zeros(0)
        for b in np.argsort(gaps, kind="stable"):
            if gaps[b] > bound * limit * limit:
                break
            members = boxes.members[b]
            away = np.sqrt(((vectors[members] - query) ** 2).sum(1))
            near = away <= limit
            rows, found = np.concatenate([rows, members[near]]), np.concatenate([found, away[near]])
            if len(found) > k:
                limit = min(limit, float(np.partition(found, k - 1)[k - 1]))
                keep = found <= limit
                rows, found = rows[keep], found[keep]
        yield q, rows, found


class Cells:
    """The whole projected space, cut like a kd-tree into regions with near equal shares of a sample."""

    def __init__(self, sample: np.ndarray, count: int):
        self.low, self.high = [], []
        edge = np.full(sample.shape[1], np.inf)
        self.tree = self._cut(sample, -edge, edge, count)

    def _cut(self, points: np.ndarray, low: np.ndarray, high: np.ndarray, count: int) -> int | tuple:
        if count > 1 and len(points) > 1:
            axis = int(np.ptp(points, axis=0).argmax())
            at = float(np.median(points[:, axis]))
            right = points[:, axis] >= at
            if right.any() and not right.all():
                upper, lower = low.copy(), high.copy()
                upper[axis] = lower[axis] = at
                return axis, at, self._cut(points[~right], low, lower, count // 2), self._cut(points[right], upper, high, count - count // 2)
        self.low.append(low)
        self.high.append(high)
        return len(self.low) - 1

    def place(self, points: np.ndarray) -> np.ndarray:
        """The region that each point lies in."""
        out, stack = np.zeros(len(points), np.int64), [(self.tree, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            if isinstance(node, int):
                out[rows] = node
            else:
                right = points[rows, node[0]] >= node[1]
                stack += [(node[2], rows[~right]), (node[3], rows[right])]
        return out

    def within(self, point: np.ndarray, squared: float) -> np.ndarray:
        """The regions no farther from a point than this squared distance."""
        gap = np.maximum(np.maximum(np.array(self.low) - point, point - np.array(self.high)), 0)
        return np.flatnonzero((gap * gap).sum(1) <= squared)


def usable(vector: str) -> F.Column:
    """Not null, not all zero, and every component a finite number."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(finite(x), F.lit(False))) & F.exists(vector, lambda x: x != 0), F.lit(False))


@dataclass
class Space:
    """Projections and regions for vectors of every length."""

    directions: int
    seed: int
    cells: dict[int, Cells]

    def project(self, vectors: np.ndarray) -> np.ndarray:
        size = vectors.shape[1]
        return vectors @ np.random.default_rng([self.seed, size]).standard_normal((size, self.directions))

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """Regions of vectors of one length; all of a length that the sample does not hold share one."""
        cells = self.cells.get(vectors.shape[1])
        return cells.place(self.project(vectors)) if cells else np.zeros(len(vectors), np.int64)


def by_length(batch: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """The rows of a batch with their vectors as one array for each length."""
    for _, rows in batch.groupby(batch["v"].map(len), sort=False):
        yield rows, np.stack(rows["v"])


def learn_space(points: DataFrame, rows: int, block_rows: int, sample_rows: int, directions: int, seed: int) -> Space:
    """Cut the space for ``rows`` vectors by a sample of at most ``sample_rows``; only its projections reach the driver."""
    bare = Space(directions, seed, {})

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for some, vectors in by_length(batch):
                yield pd.DataFrame({"size": vectors.shape[1], "point": list(bare.project(vectors))})

    chosen = points.select("v").orderBy(F.xxhash64("v")).limit(sample_rows).mapInPandas(project, "size int, point array<double>").toPandas()
    cut = lambda some: Cells(np.stack(some), round(rows / block_rows * len(some) / len(chosen)))
    return Space(directions, seed, {int(size): cut(some) for size, some in chosen.groupby("size")["point"]})


def search_blocks(points: DataFrame, asked: DataFrame, space: Space, parts: int, k: int, bound: float) -> DataFrame:
    """``query_key, vec_id, score``: each query's nearest in every block that its ``reach`` touches.

    ``points`` has distinct vectors ``v`` and their ``ids``; ``asked`` has ``v,
    query_key, reach``, a null reach meaning the query's own region alone. A block
    is a region of the space, or one of ``parts`` equal shares of it. Each task
    holds one block's vectors and lets the queries stream past them.
    """
    shared = points.sparkSession.sparkContext.broadcast(space)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows, vectors in by_length(batch):
                yield rows.assign(size=vectors.shape[1], cell=shared.value.place(vectors))

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows, vectors in by_length(batch):
                cells, points = shared.value.cells.get(vectors.shape[1]), shared.value.project(vectors)
                for at in range(0, len(rows), 64):  # a few queries at a time, as each may go to every region
                    some, reach = rows.iloc[at:at + 64], rows["reach"].to_numpy()[at:at + 64]
                    own = shared.value.place(vectors[at:at + 64])
                    to = [own[i:i + 1] if np.isnan(r) or cells is None else cells.within(points[at + i], bound * r * r) for i, r in enumerate(reach)]
                    yield some.loc[some.index.repeat([len(t) for t in to])].assign(size=vectors.shape[1], cell=np.concatenate(to))

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, held, ids, base = None, [], [], None
        for batch in batches:
            for key, rows in batch.groupby(["size", "cell", "part"], sort=False):
                if key != block:
                    block, held, ids, base = key, [], [], None
                mine, theirs = rows[rows["query_key"].isna()], rows[rows["query_key"].notna()]
                if len(mine):
                    held.append(np.stack(mine["v"]))
                    ids.extend(mine["ids"])
                if not len(theirs) or not held:
                    continue
                if base is None:
                    base = np.concatenate(held)
                    index = Boxes(shared.value.project(base), 256)
                look, keys = np.stack(theirs["v"]), theirs["query_key"].to_numpy(np.int64)
                known = theirs["reach"].fillna(np.inf).to_numpy(float)
                out = [(keys[q], i, d) for q, found, away in nearest(base, index, look, shared.value.project(look), known, k, bound) for r, d in zip(found, away) for i in ids[r]]
                yield pd.DataFrame(out, columns=["query_key", "vec_id", "score"])

    part = F.pmod(F.xxhash64("v"), F.lit(parts)).cast("int")
    stored = points.mapInPandas(place, "v array<double>, ids array<long>, size int, cell long").withColumn("part", part)
    sent = asked.mapInPandas(send, "v array<double>, query_key long, reach double, size int, cell long").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    block = ["size", "cell", "part"]
    dealt = stored.unionByName(sent, allowMissingColumns=True).repartition(*block).sortWithinPartitions(*block, F.col("query_key").isNotNull())
    found = dealt.mapInPandas(verify, FOUND)
    return found.withColumn("_n", F.row_number().over(Window.partitionBy("query_key").orderBy("score", "vec_id"))).where(F.col("_n") <= k).drop("_n")


def search(vectors: DataFrame, queries: DataFrame, k: int = 10, directions: int = 8, chance: float = 0.97, sample_rows: int = 20_000, block_rows: int = 16_384, seed: int = 11) -> DataFrame:
    """``query_id, rank, vec_id, score`` of each query's ``k`` nearest vectors but itself.

    Both inputs have ``vec_id, embedding``. Equal vectors are searched once and
    ties go to smaller ids. Unusable vectors take no part; others are compared
    with those of their length. The projected space is cut into regions of about
    ``block_rows`` vectors by a sample of at most ``sample_rows``; every row is
    indexed. A first search, among an eighth of a region's size in the query's own
    region, says how near its neighbours surely are; the second goes to those
    regions alone that the chi-square test does not rule out. A neighbour is
    missed with a chance of at most ``1 - chance``.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    clean = lambda df: df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v")).where(usable("v") & F.col("vec_id").isNotNull())
    points, asked = clean(vectors), clean(queries)
    rows = points.count()
    if not rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    space = learn_space(points, rows, block_rows, sample_rows, directions, seed)
    # where the sample is too small to cut as many regions as needed, they are dealt out in parts
    parts = max(1, round(rows / block_rows / sum(len(c.low) for c in space.cells.values())))
    bound = chi_square_bound(directions, chance)

    def distinct(df: DataFrame) -> DataFrame:
        # of equal vectors, only the k + 1 smallest ids can be in a result
        few = df.withColumn("_n", F.row_number().over(Window.partitionBy("v").orderBy("vec_id"))).where(F.col("_n") <= k + 1)
        return few.groupBy("v").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))

    wanted = asked.groupBy("v").agg(F.min("vec_id").alias("query_key"))
    pilot = distinct(points.where(F.pmod(F.xxhash64("v", F.lit(seed)), F.lit(8 * parts)) == 0))
    # one more than k, for a query finds itself
    first = search_blocks(pilot, wanted.withColumn("reach", F.lit(None).cast("double")), space, 1, k + 1, bound)
    known = first.groupBy("query_key").agg(F.when(F.count(F.lit(1)) > k, F.max("score") * (1 + 1e-12)).alias("reach"))
    reached = wanted.join(known, "query_key", "left").select("v", "query_key", F.coalesce("reach", F.lit(float("inf"))).alias("reach"))
    best = search_blocks(distinct(points), reached, space, parts, k + 1, bound)
    results = best.groupBy("query_key").agg(F.sort_array(F.collect_list(F.struct("score", "vec_id"))).alias("hits"))
    answered = asked.join(wanted, "v").select(F.col("vec_id").alias("query_id"), "query_key").join(results, "query_key")
    others = F.slice(F.filter("hits", lambda h: h["vec_id"] != F.col("query_id")), 1, k)
    return answered.select("query_id", F.posexplode(others).alias("_at", "_hit")).select("query_id", (F.col("_at") + 1).alias("rank"), "_hit.vec_id", "_hit.score")
