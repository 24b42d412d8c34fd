"""Rule-based quality verdicts and a hashed n-gram likelihood ratio.

Everything runs as DataFrame expressions. A document passes if its word count
and repetition keep to fixed limits and if its n-grams look no less like
trusted text than like the corpus at large: the mean log ratio of the two
multinomials over hashed n-grams must reach a threshold, the same for all.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
BUCKETS = 1 << 14
ID_CELLS = 1 << 22  #: hash bits that rule out most ids


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def split_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def repeated_words(words: Column, width: int = 5) -> Column:
    """How many words lie in runs of ``width`` words that occur twice or more."""
    def covered(at: Column) -> Column:
        return F.aggregate(F.transform(at, lambda p, i: F.least(F.lit(width), F.coalesce(F.get(at, i + 1), p + width) - p)), F.lit(0), lambda a, x: a + x)

    def doubles(runs: Column) -> Column:
        ordered = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(ordered, lambda s: F.filter(s, lambda x, k: F.coalesce(x["h"] == F.get(s, k - 1)["h"], F.lit(False)) | F.coalesce(x["h"] == F.get(s, k + 1)["h"], F.lit(False))))
        return let(F.sort_array(F.transform(twice, lambda x: x["i"])), covered)

    def runs(h: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(h) - width), lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(width))))

    counted = let(let(F.transform(words, lambda w: F.xxhash64(w)), runs), lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(doubles(r)))
    return F.when(F.size(words) < width, 0).otherwise(counted).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    return let(F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD)), lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def hashed_ngrams(text: Column) -> Column:
    """Buckets of a text's words and of its 2-grams of word forms (capitals, small letters, digits, signs)."""
    half = BUCKETS // 2
    form = F.regexp_replace(F.regexp_replace(F.regexp_replace(text, r"\p{Ll}+", "a"), r"\p{Lu}+", "A"), "[0-9]+", "9")
    plain = F.transform(split_words(text), lambda w: F.pmod(F.xxhash64(w), F.lit(half)).cast("int"))
    pairs = let(split_words(form), lambda f: F.transform(f, lambda w, i: (F.pmod(F.xxhash64(w, F.get(f, i + 1)), F.lit(half)) + half).cast("int")))
    return F.concat(plain, pairs)


def possibly_in(ids: DataFrame) -> Column:
    """False for most ``doc_id`` that ``ids`` lacks, true for all that it has, from one hash bit each.

    The bits take half a megabyte whatever the number of ids.
    """
    cell = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(ID_CELLS))
    bits = [0] * (ID_CELLS // 64)
    found = ids.select((cell / 64).cast("int").alias("word"), (cell % 64).cast("int").alias("bit"))
    for row in found.groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).collect():
        bits[row["word"]] = row["bits"]
    known = F.split(F.lit(",".join(map(str, bits))), ",").cast("array<long>")
    return F.coalesce(F.getbit(F.get(known, (cell / 64).cast("int")), (cell % 64).cast("int")) == 1, F.lit(False))


def log_ratios(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """Per bucket, the log of its share in trusted documents over its share in all of them.

    ``trusted`` lists ``doc_id`` of the reference set, of any size. All documents
    are counted; every task first sums its own buckets. Only rows that may be
    trusted meet the list, as two bytes per n-gram and by the same kind of join
    at every size. Counts are smoothed towards the corpus, so an unseen bucket
    weighs little.
    """
    listed = trusted.select(F.col("doc_id").cast("long")).where("doc_id is not null").distinct()
    grams = docs.select(F.col("doc_id").cast("long"), hashed_ngrams(F.coalesce("text", F.lit(""))).cast("array<short>").alias("grams"), possibly_in(listed).alias("_maybe"))
    others = grams.where("not _maybe").select("grams", F.lit(None).cast("int").alias("_good"))
    near = grams.where("_maybe").join(listed.withColumn("_good", F.lit(1)).hint("merge"), "doc_id", "left").select("grams", "_good")
    # the outer form, as the plain one has Spark work out the n-grams once more to test for empty lists
    counts = (others.unionByName(near).select(F.explode_outer("grams").alias("bucket"), "_good").where("bucket is not null").groupBy("bucket")
              .agg(F.count("*").alias("every"), F.count("_good").alias("good")).collect())
    every, good = sum(r["every"] for r in counts), sum(r["good"] for r in counts)
    out = [0.0] * BUCKETS
    for r in counts if good else []:
        share = r["every"] / every
        out[r["bucket"]] = math.log((r["good"] + 20 * share * BUCKETS / 100) / (good + 20 * BUCKETS / 100) / share)
    return out


def judge_quality(docs: DataFrame, trusted: DataFrame, threshold: float = -0.5, least_words: int = 10, most_repeated: int = 20) -> DataFrame:
    """Add the counts, ``likelihood_ratio``, ``base_failed`` and ``kept`` to every document.

    A null text counts as empty and fails for want of words. Input columns of
    the added names are replaced.
    """
    added = {"n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "likelihood_ratio", "base_failed", "kept"}
    docs = docs.drop(*added)
    ratios = F.split(F.lit(",".join(f"{x:.5g}" for x in log_ratios(docs, trusted))), ",").cast("array<double>")
    text = F.coalesce("text", F.lit(""))

    def measures(words: Column) -> Column:
        return F.struct(F.size(words).cast("long").alias("n_words"), F.aggregate(words, F.lit(0).cast("long"), lambda a, w: a + F.length(w)).alias("word_chars"), repeated_words(words).alias("n_repeat_words"))

    mean = let(hashed_ngrams(text), lambda b: F.try_divide(F.aggregate(b, F.lit(0.0), lambda a, k: a + F.get(ratios, k)), F.size(b)))
    out = docs.withColumn("_m", let(split_words(text), measures)).select(
        *docs.columns, "_m.n_words", "_m.word_chars",
        (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
        repeated_lines(text).alias("n_dup_lines"), "_m.n_repeat_words", F.coalesce(mean, F.lit(0.0)).alias("likelihood_ratio"))
    return (out.withColumn("base_failed", (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words")))
            .withColumn("kept", ~F.col("base_failed") & (F.col("likelihood_ratio") >= threshold)))
