"""Importance resampling of documents towards a target text collection.

Every run of one to `ngram` consecutive words is a feature, hashed into a bucket. A bucket gains
weight when the target texts use it more than the documents do, and documents are drawn without
replacement with a chance that grows with the gains of their features.

Much of a corpus is the same lines over and over. Texts are therefore cut at newlines, and the
features of each distinct line are computed once, stored, and counted as often as the line occurs.
Runs of words that cross a newline belong to no line; they are taken from the ends of the lines
and added separately.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qualstar.operators.numbering import number_rows
from qualstar.session import stored
from qualstar.sources.tables import read_table

#: ASCII digits and letters (lower-cased before), and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000


@dataclass
class FeatureTables:
    """lines: key_a, key_b, n_words, buckets, occurrences per distinct line with words.
    places: doc_id, key_a, key_b of every such line in every document (null keys if it has none).
    crossing: doc_id and buckets of runs across newlines; None for single words."""

    lines: DataFrame
    places: DataFrame
    crossing: DataFrame | None


def _lines() -> Column:
    """The lines of `text` that have words, with A to Z lower-cased."""
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return F.filter(F.split(lower, "\n"), lambda line: line.rlike(WORD))


def _words(line: Column) -> Column:
    return F.regexp_extract_all(line, F.lit(WORD), F.lit(0))


def _bucket(feature: Column, buckets: int) -> Column:
    return (F.crc32(feature) % buckets).cast("int")


def _runs(words: Column, length: int) -> Column:
    """All runs of `length` consecutive words, joined by a space."""
    starts = F.when(F.size(words) >= length, F.sequence(F.lit(1), F.size(words) - length + 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda at: F.array_join(F.slice(words, at, length), " "))


def _crossing_runs(ngram: int, buckets: int) -> tuple[Column, Column]:
    """Buckets of the runs of up to `ngram` words of `text` that cross a newline. Of every line
    only the first and last words matter; a run too short to span a line can't reach both."""
    edge = ngram - 1

    def ends(line: Column, place: Column) -> Column:
        words = _words(line)
        short = F.when(F.size(words) <= 2 * edge, words).otherwise(
            F.concat(F.slice(words, 1, edge), F.array(F.lit("")), F.slice(words, -edge, edge))
        )
        return F.transform(short, lambda word: F.struct(word.alias("word"), place.alias("line")))

    joint = F.col("joint")

    def across(length: int) -> Column:
        starts = F.when(F.size(joint) >= length, F.sequence(F.lit(1), F.size(joint) - length + 1)).otherwise(F.array().cast("array<int>"))
        kept = F.filter(starts, lambda at: F.get(joint, at - 1)["line"] != F.get(joint, at + length - 2)["line"])
        return F.transform(kept, lambda at: _bucket(F.array_join(F.slice(joint, at, length)["word"], " "), buckets))

    return F.flatten(F.transform(_lines(), ends)).alias("joint"), F.concat(*map(across, range(2, ngram + 1))).alias("buckets")


def feature_tables(texts: DataFrame, ngram: int = 1, buckets: int = BUCKETS) -> FeatureTables:
    """Features of `texts` (doc_id, text), computed once per distinct line."""

    def key(line: Column) -> list[Column]:  # 128 bits, so that different lines never meet in practice
        return [F.xxhash64(line).alias("key_a"), F.xxhash64(F.lit(1), line).alias("key_b")]

    distinct = texts.select(F.explode(_lines()).alias("line")).groupBy("line").agg(F.count("*").alias("occurrences"))
    split = distinct.select(*key(F.col("line")), _words(F.col("line")).alias("words"), "occurrences")
    words = F.col("words")
    features = F.concat(words, *(_runs(words, n) for n in range(2, ngram + 1)))
    hashed = F.transform(features, lambda run: _bucket(run, buckets)).alias("buckets")
    lines = split.select("key_a", "key_b", F.size(words).alias("n_words"), hashed, "occurrences")
    keys = F.transform(_lines(), lambda line: F.struct(*key(line)))
    places = texts.select("doc_id", F.explode_outer(keys).alias("key")).select("doc_id", "key.key_a", "key.key_b")
    crossing = None
    if ngram > 1:
        joint, found = _crossing_runs(ngram, buckets)
        crossing = stored(texts.select("doc_id", joint).select("doc_id", found), "crossing")
    return FeatureTables(stored(lines, "lines"), places, crossing)


def bucket_counts(tables: FeatureTables) -> dict[int, int]:
    """How often every bucket occurs in all texts; at most one entry per bucket."""
    counted = tables.lines.select(F.explode("buckets").alias("bucket"), "occurrences")
    if tables.crossing is not None:
        counted = counted.union(tables.crossing.select(F.explode("buckets"), F.lit(1).cast("long")))
    return {r.bucket: r.n for r in counted.groupBy("bucket").agg(F.sum("occurrences").alias("n")).collect()}


def bucket_gains(own: dict[int, int], target: dict[int, int], buckets: int = BUCKETS) -> list[int]:
    """Per bucket the logarithm, in thousandths, of its share in the target over its share in
    the documents, each count one higher than it is."""
    own_total, target_total = float(sum(own.values()) + buckets), float(sum(target.values()) + buckets)
    return [
        math.floor(1000 * math.log((target.get(b, 0) + 1) * own_total / ((own.get(b, 0) + 1) * target_total))) for b in range(buckets)
    ]


def _sum_of_gains(gains: list[int]) -> Column:
    # One literal that Spark parses once; it has as many numbers as there are buckets.
    table = F.split(F.lit(",".join(map(str, gains))), ",").cast("array<long>")
    return F.aggregate("buckets", F.lit(0).cast("long"), lambda total, bucket: total + F.get(table, bucket))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, ngram: int = 1, least_words: int = 20, seed: int = 2024, buckets: int = BUCKETS
) -> DataFrame:
    """Draw `percent` of the documents that have `least_words` words, favouring those like `target`.

    `docs` needs doc_id and text, `target` needs text; other columns are ignored. Returns per
    document doc_id, n_features, weight (the gains of its features), score (weight plus random
    noise that depends on seed and doc_id alone) and rank: 1, 2, ... by falling score, then by
    doc_id, and null for those not drawn. A null or empty text has no features and weight 0.
    Rows of the same doc_id are scored as one document; without a doc_id there is no score and
    no draw. Equal texts have equal weights. An empty target favours rare words.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    tables = feature_tables(texts, ngram, buckets)
    wanted = feature_tables(target.select(F.lit(0).alias("doc_id"), F.col("text").cast("string")), ngram, buckets)
    gain = _sum_of_gains(bucket_gains(bucket_counts(tables), bucket_counts(wanted), buckets))

    # Stored, so that Spark can split the places of a line that a third of all documents share.
    line_weights = stored(tables.lines.select("key_a", "key_b", "n_words", F.size("buckets").alias("n_features"), gain.alias("weight")), "line-weights")
    parts = tables.places.join(line_weights, ["key_a", "key_b"], "left").select("doc_id", "n_words", "n_features", "weight")
    if tables.crossing is not None:
        parts = parts.union(tables.crossing.select("doc_id", F.lit(0), F.size("buckets"), gain))
    totals = parts.groupBy("doc_id").agg(*(F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("n_words", "n_features", "weight")))

    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0)))
    scored = stored(totals.withColumn("score", F.col("weight") + noise), "scores")
    able = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    drawn = percent * scored.where(able).count() // 100
    ranked = number_rows(scored, [F.when(able, F.col("score")).desc_nulls_last(), F.col("doc_id")], "rank")
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of all documents, drawn to resemble the benchmark texts."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
