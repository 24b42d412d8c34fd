"""Vectors as short codes: each part of a vector becomes the number of its nearest codebook entry.

The nearest entry is found by equal-average search. Entries are sorted by the
sum of their components. For two vectors of ``d`` components, the squared gap
of their sums over ``d`` is never more than their squared distance, so a search
that expands outward from a part's own sum ends once that value strictly
exceeds the best distance on both sides. All arithmetic is in whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.session import ship_package, stored

ROWS = 256  #: parts of near equal sums that are searched together
STEP = 24  #: entries added on each side at a time
_FAR = np.iinfo(np.int64).max


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of all pairs of whole-number vectors."""
    most = max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0))
    if 4 * points.shape[1] * float(most) ** 2 < 2 ** 53:  # doubles hold every term exactly
        points, entries = points.astype(np.float64), entries.astype(np.float64)
    return ((points * points).sum(1)[:, None] - 2 * (points @ entries.T) + (entries * entries).sum(1)).astype(np.int64)


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each point the number of its nearest entry, the lowest of equally near ones, and the squared distance."""
    size = points.shape[1]
    by_sum = np.argsort(entries.sum(1), kind="stable")
    entries, sums, own = entries[by_sum], entries.sum(1)[by_sum], points.sum(1)
    where, best = np.zeros(len(points), np.int64), np.full(len(points), _FAR)

    def beyond(gap: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Whether gap * gap / size > limit, for whole numbers."""
        gap = np.maximum(gap, 0)
        return (gap * gap - 1) // size >= limit

    order = np.argsort(own, kind="stable")
    for start in range(0, len(points), ROWS):
        rows = order[start:start + ROWS]
        mine, point, near, found = own[rows], points[rows], best[rows], where[rows]
        low = high = int(np.searchsorted(sums, mine[len(mine) // 2]))
        while True:
            left = low - STEP if low > 0 and not beyond(mine - sums[low - 1], near).all() else low
            right = high + STEP if high < len(sums) and not beyond(sums[high] - mine, near).all() else high
            left, right = max(left, 0), min(right, len(sums))
            if (left, right) == (low, high):
                break
            fresh = np.r_[left:low, high:right]
            away = squared_distances(point, entries[fresh])
            least = away.min(1)
            first = np.where(away == least[:, None], by_sum[fresh], len(sums)).min(1)
            better = (least < near) | ((least == near) & (first < found))
            near, found = np.where(better, least, near), np.where(better, first, found)
            low, high = left, right
        best[rows], where[rows] = near, found
    return where, best


@dataclass
class Codebooks:
    entries: list[np.ndarray]  #: per part, one row of whole numbers per entry
    size: int  #: components of a whole vector

    def digest(self) -> str:
        """SHA-256 of all components in order, as decimal numbers with commas."""
        return hashlib.sha256(",".join(str(x) for book in self.entries for x in book.ravel().tolist()).encode()).hexdigest()

    def split(self, units: pa.Array) -> np.ndarray:
        """Parts by rows by components of vectors stored as 32-bit numbers."""
        whole = np.frombuffer(b"".join(units.to_pylist()), np.int32).reshape(-1, len(self.entries), self.size // len(self.entries))
        limit = (1 << 29) // whole.shape[2]
        return np.clip(whole, -limit, limit).astype(np.int64).transpose(1, 0, 2)


def whole_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id, label, units``: components times ``scale``, rounded down, as 32-bit numbers.

    Rows whose vector is null or holds a null or non-finite component are
    dropped. Larger results than 32 bits hold are cut to that range.
    """
    ship_package(vectors.sparkSession)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.is_valid(batch["embedding"]))
            length = pc.list_value_length(batch["embedding"]).to_numpy(zero_copy_only=False).astype(np.int64)
            value = batch["embedding"].flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
            bad = np.bincount(np.repeat(np.arange(len(length)), length)[~np.isfinite(value)], minlength=len(length)) > 0
            with np.errstate(invalid="ignore"):
                units = np.clip(np.floor(value * scale), -2 ** 31, 2 ** 31 - 1)
            units = np.where(np.isfinite(units), units, 0).astype(np.int32)
            first = np.r_[0, np.cumsum(length)]
            cut = pa.array([None if b else units[i:j].tobytes() for b, i, j in zip(bad, first, first[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], cut], ["vec_id", "label", "units"]).filter(pa.array(~bad))

    return vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>")).mapInArrow(convert, "vec_id long, label long, units binary")


def fitting(units: DataFrame, books: Codebooks) -> F.Column:
    return F.octet_length("units") == 4 * books.size


def first_codebooks(units: DataFrame, parts: int, count: int) -> Codebooks | None:
    """The parts of the ``count`` vectors with the smallest ids; equal ids in order of their components.

    The first of them decides the length of vectors that get codes. None if
    it cannot be cut into equal parts.
    """
    ordered = lambda df: df.orderBy(F.col("vec_id").asc_nulls_last(), "units")
    first = ordered(units).first()
    size = len(first["units"]) // 4 if first else 0
    if not size or size % parts:
        return None
    books = Codebooks([np.zeros(0)] * parts, size)
    chosen = ordered(units.where(fitting(units, books))).limit(count).collect()
    return Codebooks(list(books.split(pa.array([r["units"] for r in chosen]))), size)


def improved(units: DataFrame, books: Codebooks) -> Codebooks:
    """Each entry replaced by the mean, rounded down, of the parts nearest to it; entries without any stay.

    Every task sends one row of sums per part and entry.
    """
    width = books.size // len(books.entries)
    names = [f"sum_{k}" for k in range(width)]
    shared = units.sparkSession.sparkContext.broadcast(books)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = shared.value
        total = [np.zeros((len(book), width + 1), np.int64) for book in books.entries]
        for batch in batches:
            for part, book, into in zip(books.split(batch["units"]), books.entries, total):
                np.add.at(into, nearest_entries(part, book)[0], np.c_[part, np.ones(len(part), np.int64)])
        for k, into in enumerate(total):
            used = np.flatnonzero(into[:, -1])
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(used), k)), pa.array(used), *(pa.array(np.ascontiguousarray(c)) for c in into[used].T)], ["part", "entry", *names, "rows"])

    schema = "part long, entry long, " + ", ".join(f"{n} long" for n in names) + ", rows long"
    found = units.where(fitting(units, books)).select("units").mapInArrow(sums, schema).groupBy("part", "entry").agg(*(F.sum(n).alias(n) for n in [*names, "rows"]))
    entries = [book.copy() for book in books.entries]
    for row in found.collect():  # at most one row per entry
        entries[row["part"]][row["entry"]] = [row[n] // row["rows"] for n in names]
    return Codebooks(entries, books.size)


def encode_vectors(vectors: DataFrame, parts: int = 4, count: int = 256, rounds: int = 4) -> tuple[DataFrame, Codebooks | None]:
    """``vec_id, label, code, errors`` of every usable vector, and the codebooks.

    Codebooks start from the vectors with the smallest ids and improve
    ``rounds`` times over all rows. ``code`` has one entry number per part and
    ``errors`` its squared distance, both null for vectors whose length is not
    that of the vector with the smallest id. Repeated rows are coded each.
    """
    units = stored(whole_vectors(vectors), "whole-vectors")
    books = first_codebooks(units, parts, count)
    if books is None:
        return units.select("vec_id", "label", F.lit(None).cast("array<long>").alias("code"), F.lit(None).cast("array<long>").alias("errors")), None
    for _ in range(rounds):
        books = improved(units, books)
    shared = units.sparkSession.sparkContext.broadcast(books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = shared.value
        listed = lambda found, n: pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * len(books.entries)), pa.array(np.stack(found, 1).ravel()))
        for batch in batches:
            found = [nearest_entries(part, book) for part, book in zip(books.split(batch["units"]), books.entries)]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], *(listed([f[k] for f in found], len(batch)) for k in (0, 1))], ["vec_id", "label", "code", "errors"])

    coded = units.where(fitting(units, books)).mapInArrow(encode, "vec_id long, label long, code array<long>, errors array<long>")
    others = units.where(~fitting(units, books)).select("vec_id", "label", F.lit(None).cast("array<long>").alias("code"), F.lit(None).cast("array<long>").alias("errors"))
    return stored(coded.unionByName(others), "vector-codes"), books
