"""Ranked lexical search over impact-sorted lists that are only read in sequence.

Documents are searched in blocks. In a block, every term lists its documents
by falling impact, which is the term's weight times its damped frequency. A
search reads the lists of its terms side by side. What was read so far is a
document's lower score; the impacts last read of its other terms add up to its
upper score. Documents whose upper score falls below the k-th best lower score
drop out, and reading goes on until the two scores of all others agree. So
members, ties and scores are exact, and a block hands on k documents a search.

Weights need counts over all documents, which a first pass gathers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.llm.session import ship_package, stored
from panelspark.llm.words import Words, find_words, text_blocks

FOUND = "item long, doc_id long, score long"
BLOCK = 8 << 20  #: bytes of text that are searched at once
_NO_ID = np.iinfo(np.int64).max  #: stands for a null id, which comes last among ties
_GAPS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def find_terms(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Runs of ASCII letters, digits and all other scripts' characters, with A-Z folded."""
    return find_words(data, offsets, lower=True, gaps=_GAPS)


@dataclass
class Searches:
    """A block of searches: their ids, and all their terms as sorted hashes."""

    ids: list[int | None]
    terms: np.ndarray
    wanted: list[np.ndarray]  #: per search the numbers of its terms

    def counts(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document, term number and frequency of all asked terms."""
        at = np.minimum(np.searchsorted(self.terms, words.hash), len(self.terms) - 1)
        hit = self.terms[at] == words.hash
        key, often = np.unique(words.doc[hit] * len(self.terms) + at[hit], return_counts=True)
        return key // len(self.terms), key % len(self.terms), often


def blocks_of_searches(items: DataFrame, most_items: int, most_terms: int) -> Iterator[Searches]:
    """All searches in blocks of bounded size; rows that share an id are one search for the terms of all."""

    def block(ids: list, hashes: list[np.ndarray]) -> Searches:
        terms = np.unique(np.concatenate(hashes))
        return Searches(ids, terms, [np.searchsorted(terms, h) for h in hashes])

    ids, hashes = [], []
    for row in items.groupBy("item_id").agg(F.array_join(F.collect_list("text"), " ").alias("text")).toLocalIterator():
        data = np.frombuffer(row["text"].encode(), np.uint8)
        found = np.unique(find_terms(data, np.array([0, len(data)])).hash)
        if len(found):
            ids.append(row["item_id"])
            hashes.append(found)
        if len(ids) >= most_items or sum(map(len, hashes)) >= most_terms:
            yield block(ids, hashes)
            ids, hashes = [], []
    if ids:
        yield block(ids, hashes)


@dataclass
class Corpus:
    docs: int  #: documents with a term
    terms: int  #: all their terms, with repeats
    weight: np.ndarray  #: of each asked term


def corpus_counts(docs: DataFrame, searches: Searches) -> Corpus:
    """Counts over all documents; every task sends one row per asked term."""
    shared = docs.sparkSession.sparkContext.broadcast(searches)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches, every = shared.value, np.zeros(2, np.int64)
        holding = np.zeros(len(searches.terms), np.int64)
        for batch in batches:
            for _, data, offsets in text_blocks(batch["text"]):
                words = find_terms(data, offsets)
                every += [(words.counts > 0).sum(), len(words.start)]
                holding += np.bincount(searches.counts(words)[1], minlength=len(holding))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-2, len(holding))), pa.array(np.r_[every, holding])], ["term", "rows"])

    found = {r["term"]: r["n"] for r in docs.select("text").mapInArrow(tally, "term long, rows long").groupBy("term").agg(F.sum("rows").alias("n")).collect()}
    count = found.get(-2, 0)
    weight = [math.floor(1000 * math.log((2 * count + 2) / (2 * found.get(t, 0) + 1))) for t in range(len(searches.terms))]
    return Corpus(count, found.get(-1, 0), np.array(weight, np.int64))


@dataclass
class Lists:
    """The impact-sorted lists of one block of documents, end to end."""

    doc: np.ndarray
    impact: np.ndarray
    first: np.ndarray  #: where each term's list begins

    @classmethod
    def build(cls, words: Words, searches: Searches, corpus: Corpus) -> Lists:
        doc, term, often = searches.counts(words)
        damp = 50 + 50 * words.counts * corpus.docs // max(corpus.terms, 1)
        impact = corpus.weight[term] * (1_000_000_000 * often // (1000 * often + 20 * damp[doc]))
        order = np.lexsort((-impact, term))
        return cls(doc[order], impact[order], np.searchsorted(term[order], np.arange(len(searches.terms) + 1)))

    def best(self, terms: np.ndarray, docs: int, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that can be among the ``k`` best or reach ``floor``, with their exact scores."""
        begin, length = self.first[terms], np.diff(self.first)[terms]
        begin, length = begin[length > 0], length[length > 0]
        none = np.zeros(0, np.int64)
        if not len(length) or self.impact[begin].sum() < floor:
            return none, none
        # all lists side by side: first the head of each, then their second rows, and so on
        row = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
        which = np.repeat(np.arange(len(length)), length)
        order = np.argsort(row, kind="stable")
        at, which, row = (begin[which] + row)[order], which[order], row[order]
        lower, unread = np.zeros(docs, np.int64), np.ones((len(length), docs), bool)
        alive, depth, read = np.arange(docs), 0, 0
        while read < len(at) and len(alive):
            depth = max(4 * k, 2 * depth)
            upto = int(np.searchsorted(row, depth))
            doc, part = self.doc[at[read:upto]], which[read:upto]
            np.add.at(lower, doc, self.impact[at[read:upto]])
            unread[part, doc] = False
            read = upto
            last = np.where(length > depth, self.impact[begin + np.minimum(depth, length) - 1], 0)
            open_impact = last @ unread[:, alive]
            score = lower[alive]
            bar = max(floor, 1, int(np.partition(score, -k)[-k]) if len(score) >= k else 0)
            stays = score + open_impact >= bar
            alive = alive[stays]
            if not open_impact[stays].any():
                break
        return alive, lower[alive]


def search(docs: DataFrame, items: DataFrame, k: int = 50, most_items: int = 2000, most_terms: int = 1 << 20) -> DataFrame:
    """``item_id, rank, doc_id, score`` of the ``k`` best documents for each item, over whole texts.

    ``docs`` has ``doc_id, text`` and ``items`` has ``item_id, text``. Equal
    scores go by id, null ids last; a score must be above 0. Null texts hold
    no terms, and repeated rows count each. Items are searched in blocks of at
    most ``most_items``, each a pass over the documents, so what a task holds
    does not grow with either table.
    """
    spark = docs.sparkSession
    ship_package(spark)
    best = [_search_block(docs, searches, k) for searches in blocks_of_searches(items.select("item_id", "text"), most_items, most_terms)]
    found = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for part in best:
        found = found.unionByName(part)
    return found


def _search_block(docs: DataFrame, searches: Searches, k: int) -> DataFrame:
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((searches, corpus_counts(docs, searches)))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches, corpus = shared.value
        top = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(searches.ids)
        for batch in batches:
            ids = batch["doc_id"].fill_null(_NO_ID).to_numpy()
            for rows, data, offsets in text_blocks(batch["text"], BLOCK):
                words, own = find_terms(data, offsets), ids[rows]
                lists = Lists.build(words, searches, corpus)
                for i, terms in enumerate(searches.wanted):
                    known, scores = top[i]
                    doc, score = lists.best(terms, len(own), k, int(scores[-1]) if len(scores) == k else 0)
                    if len(doc):
                        known, scores = np.r_[known, own[doc]], np.r_[scores, score]
                        order = np.lexsort((known, -scores))[:k]
                        top[i] = known[order], scores[order]
        item = np.repeat(np.arange(len(top)), [len(d) for d, _ in top])
        doc, score = (np.concatenate(x) for x in zip(*top))
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(doc, mask=doc == _NO_ID), pa.array(score)], ["item", "doc_id", "score"])

    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, FOUND).withColumn("_task", F.spark_partition_id() % 64)
    place = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last()))
    # first the best of some tasks each, so that no item gathers the rows of all tasks in one place
    some = found.withColumn("_rank", place("item", "_task")).where(F.col("_rank") <= k)
    ranked = some.withColumn("rank", place("item")).where(F.col("rank") <= k)
    names = spark.createDataFrame(list(enumerate(searches.ids)), "item long, item_id long")
    return stored(ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"), "ranked-documents")
