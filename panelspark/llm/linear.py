"""Sparse hashed features of documents and the plumbing around linear text models.

A *view* is a function from ``Words`` to ``(doc, feature)`` pairs, where
features are 64-bit hashes. ``sparse_rows`` folds them into a fixed number of
columns. Models are plain weight vectors, small enough to ship to every task;
scoring is a sparse dot product per document over its whole text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.session import ship_package
from panelspark.llm.words import Words, find_words, text_blocks

Rows = tuple[np.ndarray, np.ndarray, np.ndarray]  #: row starts, column numbers, values


def sparse_rows(docs: int, doc: np.ndarray, feature: np.ndarray, bits: int, damp: Callable) -> Rows:
    """Counts of each document's features in ``2**bits`` columns, damped and scaled to length one."""
    key = (doc.astype(np.uint64) << np.uint64(bits)) | (feature >> np.uint64(64 - bits))
    key, count = np.unique(key, return_counts=True)
    row = (key >> np.uint64(bits)).astype(np.int64)
    value = damp(count.astype(np.float64))
    norm = np.sqrt(np.bincount(row, value * value, minlength=docs))
    return np.searchsorted(row, np.arange(docs + 1)), (key & np.uint64((1 << bits) - 1)).astype(np.int32), (value / norm[row]).astype(np.float32)


def dot_rows(rows: Rows, weights: np.ndarray) -> np.ndarray:
    first, column, value = rows
    doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
    return np.bincount(doc, weights[column] * value, minlength=len(first) - 1)


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def sample_ids(labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``doc_id, label`` of at most ``rows`` ids, chosen by a hash of the id.

    The sample bounds what training reads, whatever the table's size. Null
    ids and labels are left out; of repeated ids the largest label counts.
    """
    return (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(label).alias("label"))
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))


def texts_of(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """``doc_id, text, label`` of a bounded choice of ids; the ids travel, not the texts."""
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def collect_rows(sample: DataFrame, featurize: Callable[[Words], Rows], lower: bool = False) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Labels and feature rows of a bounded sample, in an order that does not depend on tasks."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_blocks(batch["text"]):
                first, column, value = featurize(find_words(data, offsets, lower))
                cut = lambda x: [x[a:b].tobytes() for a, b in zip(first, first[1:])]
                some = batch.slice(part.start, part.stop - part.start)
                yield pa.RecordBatch.from_arrays([some["doc_id"].cast(pa.int64()), some["label"].cast(pa.int64()), pa.array(cut(column), pa.binary()), pa.array(cut(value), pa.binary())], ["doc_id", "label", "columns", "amounts"])

    ship_package(sample.sparkSession)
    got = sample.select("doc_id", "label", "text").mapInArrow(extract, "doc_id long, label long, columns binary, amounts binary").collect()
    got.sort(key=lambda r: (hash_order(r.doc_id), r.doc_id, bytes(r.columns)))
    return np.array([r.label for r in got], np.int64), [(np.frombuffer(r["columns"], np.int32), np.frombuffer(r["amounts"], np.float32)) for r in got]


def hash_order(doc_id: int) -> int:
    """A fixed shuffle of training rows."""
    return (doc_id * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) >> 17 & 0xFFFFFFFF


def map_scores(docs: DataFrame, names: str, score: Callable[[Words], list[np.ndarray]], keep: list[str], lower: bool = False) -> DataFrame:
    """``docs`` columns ``keep`` plus the arrays that ``score`` returns for each document's words.

    ``names`` declares the added columns (``"score double"``); columns of these names are replaced.
    """
    ship_package(docs.sparkSession)
    keep = [name for name in keep if name not in {x.split()[0] for x in names.split(",")}]
    kept = docs.select(*keep, *([] if "text" in keep else ["text"]))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.select(*keep).schema.fields) + ", " + names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_blocks(batch["text"]):
                some = batch.slice(part.start, part.stop - part.start)
                found = score(find_words(data, offsets, lower))
                yield pa.RecordBatch.from_arrays([*(some[name] for name in keep), *map(pa.array, found)], [*keep, *(x.split()[0] for x in names.split(","))])

    return kept.mapInArrow(run, schema)
