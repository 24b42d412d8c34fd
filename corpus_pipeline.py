"""From raw documents to packed training sequences, in five stages.

Every stage is a function of ``(spark, docs, data_dir)``; its result is
written as Parquet and read again as the next one's ``docs``. All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm import mixing, packing, personal_data, quality_model, shingle_join
from panelspark.llm.session import stored


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier, trained on the labelled ones, rejects."""
    model = quality_model.train_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return quality_model.score_quality(docs, model, docs.columns).where("score >= 0.3").drop("score")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of every class of near-duplicates keep one row: that with the smallest id, or any if none has an id.

    A hash of id and text tells rows apart, as ids may be null or shared. Only
    hashes of rows that go or repeat are joined to the texts, so most texts
    need not be shuffled.
    """
    key = F.xxhash64("doc_id", "text")
    classes = shingle_join.duplicate_classes(docs.select(key.alias("doc_id"), "text")).select(F.col("doc_id").alias("_key"), "component_id").distinct()
    rows = docs.groupBy(key.alias("_key")).agg(F.min("doc_id").alias("_id"), F.count("*").alias("_rows"))
    members = stored(classes.join(rows, "_key"), "class-members")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("_id").isNull().alias("_none"), "_id", "_key")).alias("_first")).select("_first._key", F.lit(True).alias("_first"))
    listed = members.join(first, "_key", "left").where("_first is null or _rows > 1").select("_key", F.coalesce("_first", F.lit(False)).alias("_stays"))
    marked = docs.withColumn("_key", key).join(stored(listed, "removed-or-repeated"), "_key", "left")
    repeated = marked.where("_stays").dropDuplicates(["_key"])
    return marked.where("_stays is null").unionByName(repeated).select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets."""
    found = personal_data.add_spans(docs, personal_data.train_spans(docs))
    hidden = found.withColumn("text", personal_data.redact(F.col("text"), F.col("spans")))
    return hidden.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat, cut and order the documents by the sources' curriculum."""
    readings = mixing.training_order(mixing.mix_sources(docs))
    return readings.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of 2048, as pieces of documents with their ids.

    ``docs`` is read from files, whose numbers and rows hold the order that the
    source mix gave them. Sequences are filled and numbered in that order; those
    made of what was left over at the end of each task come last.
    """
    part = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("long")
    placed = docs.select("doc_id", "text", part.alias("_part"), F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    ordered = placed.repartitionByRange("_part", "_file", "_row").sortWithinPartitions("_part", "_file", "_row")
    return packing.pack_documents(ordered, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [("quality classifier", keep_good), ("near-duplicates", keep_one_of_each), ("personal data", hide_personal_data), ("source mix", mix), ("packing", pack)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``; each result is stored in the shared checkpoint folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
