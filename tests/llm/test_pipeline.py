"""The corpus pipeline as a whole, and the order that its last stage keeps."""

from __future__ import annotations

import corpus_pipeline
from panelspark.llm.session import stored
from tests.support import data_dir


def test_sequences_follow_the_order_of_the_mix(spark):
    # made-up texts that fill a sequence each, so every document begins one
    docs = spark.createDataFrame([(i, f"{i} word " * 1500, "en", "ab"[i % 2], 0) for i in range(40)], "doc_id long, text string, lang string, source string, n_chars long")
    mixed = stored(corpus_pipeline.mix(spark, docs, ""), "mixed")
    assert mixed.columns == docs.columns
    order = [r.doc_id for r in mixed.selectExpr("doc_id", "_metadata.file_name as f", "_metadata.row_index as r").orderBy("f", "r").collect()]
    pieces = corpus_pipeline.pack(spark, mixed, "").where("start = 0 and length(ids) = 8192").orderBy("sequence_id").collect()
    begun = [r.doc_id for r in pieces]
    assert len(begun) > 30 and begun == [d for d in order if d in set(begun)][:len(begun)]


def test_all_stages_over_a_whole_table(spark):
    folder = data_dir("sf0.01")
    packed = corpus_pipeline.run(spark, folder)
    known = {r.doc_id for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect()}
    filled = {}
    for r in packed.select("doc_id", "sequence_id", "offset", "ids").collect():
        assert r.doc_id in known
        filled.setdefault(r.sequence_id, []).append((r.offset, len(r.ids) // 4))
    for pieces in filled.values():
        pieces.sort()
        assert [at for at, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
    sizes = sorted(sum(n for _, n in pieces) for pieces in filled.values())
    assert len(sizes) > 100 and sizes[len(sizes) // 10] == sizes[-1] == 2048
