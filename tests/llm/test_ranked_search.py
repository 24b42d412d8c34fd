"""Ranked search against scores of all documents, worked out one by one."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from panelspark.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
fold = lambda text: re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def plain_ranking(docs, items, k):
    terms = [Counter(TERM.findall(fold(text or ""))) for _, text in docs]
    holding = Counter(t for c in terms for t in c)
    count, total = sum(map(bool, terms)), sum(c.total() for c in terms)
    out = []
    for item, text in items:
        scored = []
        for (doc, _), c in zip(docs, terms):
            m = 50 + 50 * c.total() * count // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(TERM.findall(fold(text or ""))) if t in c)
            if score > 0:
                scored.append((-score, doc is None, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def corpus():
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdé", k=draw.randint(1, 3))) for _ in range(80)]
    text = lambda n: "".join(draw.choice(words).title() + draw.choice(" ,-\n") for _ in range(n))
    docs = [(i, text(draw.choice([1, 3, 20, 90]))) for i in range(500)]
    docs[3:8] = [(3, None), (4, ""), (5, " .- "), (6, "a b " * 20_000), (7, "日本語 naïve2 x")]
    docs += [(1000 + i, docs[20][1]) for i in range(70)] + [docs[9], (None, docs[10][1])]
    items = [(i, text(12)) for i in range(12)] + [(12, None), (13, "--"), (14, docs[20][1]), (15, "not there"), (16, "日本語 NAÏVE2 naïve2")]
    return docs, items


@pytest.mark.parametrize("k, most_items, block", [(50, 2000, 8 << 20), (3, 5, 2000)])
def test_ranking_equals_scores_of_all_documents(spark, corpus, monkeypatch, k, most_items, block):
    docs, items = corpus
    monkeypatch.setattr(ranked_search, "BLOCK", block)
    table = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, score string").repartition(4)
    found = ranked_search.search(table, spark.createDataFrame(items, "item_id long, text string"), k, most_items).collect()
    assert sorted(map(tuple, found), key=str) == plain_ranking(docs, items, k)


def test_empty_tables_give_no_ranks(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert ranked_search.search(docs, items).count() == 0
    assert ranked_search.search(docs, items.limit(0)).count() == 0
