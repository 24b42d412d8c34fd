"""The language network: slopes against differences, whole texts, held-out accuracy."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from panelspark.llm import jobs, language_id
from tests.support import data_dir


def test_slopes_equal_differences_of_the_loss():
    draw = np.random.default_rng(1)
    cell = {k: w.astype(np.float64) for k, w in language_id.LanguageModel.fresh(["a"], 4, draw).cells[0].items()}
    length = np.array([7, 7, 3])
    codes = draw.integers(0, 5, (7, 3)).astype(np.uint8)
    weigh = draw.standard_normal((7, 3, 4)) * (np.arange(7)[:, None] < length)[..., None]
    loss = lambda: float((language_id.advance(cell, codes, length) * weigh).sum())
    trace = []
    language_id.advance(cell, codes, length, trace)
    grown = language_id.backpropagate(cell, codes, trace, weigh)
    for name, w in cell.items():
        at = (int(codes[1, 0]), 2) if name.endswith("_in") else (1, 2)
        w[at] += 1e-3
        up = loss()
        w[at] -= 2e-3
        assert abs((up - loss()) / 2e-3 - grown[name][at]) < 2e-3
        w[at] += 1e-3


def test_windows_cover_every_byte_once():
    offsets = np.array([0, 0, 5, 1000, 1000, 1128])
    doc, start, length = language_id.cut_windows(offsets)
    covered = np.concatenate([np.arange(s, s + n) for s, n in zip(start, length)])
    assert sorted(covered) == list(range(1128)) and length.max() <= language_id.WINDOW and (np.diff(length) <= 0).all()
    assert all(offsets[d] <= s and s + n <= offsets[d + 1] for d, s, n in zip(doc, start, length))


def test_small_languages_leave_their_share_to_others():
    assert language_id.equal_share([100, 10, 1000], 210) == 100
    assert language_id.equal_share([3, 4], 100) == 4 and language_id.equal_share([], 5) == 0


def test_odd_texts_get_a_defined_language(spark):
    texts = [None, "", " \n ", "12 + 3", "!", "the words and the others " * 9000, "der die und das ", "x"]
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(texts)] + [(None, "the", "", "")], "doc_id long, text string, score string, lang_pred string")
    model = language_id.fit([b"the words and the others of them", "der die und das für über".encode(), b""], ["en", "de", "fr"], steps=60)
    found = {r.doc_id: r for r in language_id.predict_language(docs, model, docs.columns).collect()}
    assert len(found) == len(texts) + 1 and [found[i].lang_pred for i in range(7)] == ["und"] * 5 + ["en", "de"]
    assert all(0 <= r.score <= 1 for r in found.values())
    assert {r.lang_pred for r in language_id.predict_language(docs, None, ["doc_id"]).collect()} == {"und"}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert language_id.train_language(unlabelled) is None and language_id.train_language(unlabelled.limit(0)) is None
    assert language_id.predict_language(docs.limit(0), model, ["doc_id"]).count() == 0


def test_held_out_documents_are_recognised(spark):
    folder = data_dir("sf0.01")
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = jobs.predicted_languages(spark, folder).collect()
    assert len(found) == len(truth)
    apart = [r for r in found if r.held_out and truth[r.doc_id]]
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in apart]) >= 0.98
