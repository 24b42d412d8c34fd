"""The corpus operators over the tables of a data folder.

Each job takes ``(spark, data_dir)`` and returns one row per document, page or
piece, with digests of the operator's output that are cheap to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm import language_id, mixing, neighbours, packing, page_text, personal_data, quality_model, quality_rules, ranked_search, sharding, shingle_join, toxicity, vector_codes


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(doc_id: Column, parts: int = 5, part: int = 0) -> Column:
    """One of ``parts`` shares of the ids, kept from training, by the CRC of the id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of near equal bytes, equal texts together."""
    sharded = sharding.assign_shards(table(spark, data_dir, "documents").select("doc_id", "text"), 8)
    return sharded.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as token sequences of 2048: where each piece of a document lies."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = packing.pack_documents(table(spark, data_dir, "documents"), path)
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a curriculum over all sources takes of each document."""
    mixed = mixing.mix_sources(table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    taken = F.aggregate("passes", F.lit(0).cast("long"), lambda a, x: a + x["words"])
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"), F.get("passes", F.lit(0))["position"].alias("position")).repartitionByRange("position", F.xxhash64("doc_id")).sortWithinPartitions("position")  # the hash deals out documents without a position


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by a model that never saw the held-out fifth."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = quality_model.train_quality(docs, labels.where(~held_out(F.col("doc_id"))))
    return quality_model.score_quality(docs, model, ["doc_id"]).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from confirmed toxic ones outside the held-out fifth."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.1
    model = toxicity.train_toxicity(docs.where(~held_out(F.col("doc_id"))), labels.where("toxic = 1"), prior)
    return toxicity.score_toxicity(docs, model, ["doc_id"]).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts and the verdict on every document; labelled good text is the trusted reference."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    judged = quality_rules.judge_quality(docs.select("doc_id", "text"), labels.where("quality = 1"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "likelihood_ratio")


def personal_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the defined spans, and all spans."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = personal_data.add_spans(docs, personal_data.train_spans(docs))
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *map(count, personal_data.KINDS[:4]), F.sha2(listed("base_spans"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page, without what surrounds it."""
    pages = page_text.extract_main_text(table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector, searched among all."""
    vectors = table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return neighbours.search(vectors, vectors.where("vec_id % 100 = 0"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates of every document, over its whole text."""
    return shingle_join.duplicate_classes(table(spark, data_dir, "documents").select("doc_id", "text"))


def vector_code_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector as four codebook numbers, with its coding error and that of its label.

    Errors are summed per label before they are joined, so a common label is no single task's work.
    """
    coded, books = vector_codes.encode_vectors(table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label"))
    rows = coded.select("vec_id", "label", F.array_join(F.transform("code", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "").alias("code"), F.aggregate("errors", F.lit(0).cast("long"), lambda a, x: a + x).alias("error"))
    labels = rows.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = F.lit(books.digest() if books else None).cast("string")
    return rows.join(labels, F.col("label").eqNullSafe(F.col("_label"))).select("vec_id", "code", "error", "label_error", digest.alias("codebooks_sha256"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best by its terms."""
    return ranked_search.search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document by a network that never saw the held-out third."""
    docs, apart = table(spark, data_dir, "documents"), held_out(F.col("doc_id"), 3, 1)
    model = language_id.train_language(docs.where(~apart))
    return language_id.predict_language(docs, model, ["doc_id"]).select("doc_id", apart.alias("held_out"), "lang_pred", "score")
