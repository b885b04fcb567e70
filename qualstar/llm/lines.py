"""Deleting repeated runs of lines, by winnowing over line hashes.

From every line starts a gram: the shortest run of lines with at least `run_chars` characters. Of
the grams that start within `run_chars` characters of each other, the one with the smallest hash
is a fingerprint. So every repeated run of twice that length holds a fingerprint, as does every
repeated line that is long enough by itself. A fingerprint that occurs again is joined to its
first occurrence, the match is extended both ways over equal lines, and the later run is deleted.
The extension needs to look no further than the next fingerprint can be, so each fingerprint
carries the hashes around it and no document is joined to another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qualstar.session import stored
from qualstar.sources.tables import read_table

#: Characters of the shortest run that counts as repeated, its line feeds included.
RUN_CHARS = 50


def fingerprints(docs: DataFrame, run_chars: int = RUN_CHARS) -> DataFrame:
    """Selected grams: gram (hash), doc_id, line (from 0), n_lines, and the line hashes shortly
    before (nearest last) and after it."""
    split = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "content"))
    rows = split.select("doc_id", "line", F.xxhash64("content").alias("hash"), (F.length("content") + 1).cast("long").alias("chars"))
    in_order = Window.partitionBy("doc_id").orderBy("line")
    rows = rows.withColumn("at", F.sum("chars").over(in_order) - F.col("chars"))
    by_place = Window.partitionBy("doc_id").orderBy("at")
    near = 3 * run_chars
    # Lines that start within run_chars of this one; they reach that length unless the text ends.
    rows = rows.withColumns(
        {
            "own": F.collect_list("hash").over(by_place.rangeBetween(0, run_chars - 1)),
            "length": F.sum("chars").over(by_place.rangeBetween(0, run_chars - 1)),
            "before": F.collect_list("hash").over(by_place.rangeBetween(-near, -1)),
            "ahead": F.collect_list("hash").over(by_place.rangeBetween(0, near)),
        }
    )
    rows = rows.withColumn("gram", F.when(F.col("length") >= run_chars, F.xxhash64("own")))
    least = F.min(F.when(F.col("gram").isNotNull(), F.struct("gram", "line"))).over(by_place.rangeBetween(0, run_chars - 1))
    back = Window.partitionBy("doc_id").orderBy("at").rangeBetween(-(run_chars - 1), 0)
    rows = rows.withColumn("least", least["line"]).withColumn("chosen", F.collect_set("least").over(back))
    n_lines = F.size("own")
    after = F.when(F.size("ahead") > n_lines, F.slice("ahead", n_lines + 1, F.size("ahead"))).otherwise(F.array().cast("array<bigint>"))
    return rows.where(F.array_contains("chosen", F.col("line"))).select("gram", "doc_id", "line", n_lines.alias("n_lines"), "before", after.alias("after"))


def _common_prefix(a: Column, b: Column) -> Column:
    """Number of leading elements in which two arrays agree."""
    differ = F.array_position(F.zip_with(a, b, lambda x, y: ~x.eqNullSafe(y)), True)
    return F.when(differ > 0, differ - 1).otherwise(F.size(a))


def repeated_runs(docs: DataFrame, run_chars: int = RUN_CHARS) -> DataFrame:
    """Runs of lines that also start earlier, in a smaller doc_id or higher up in the same
    document: doc_id, first_line and last_line. Runs may overlap."""
    # Both are stored, so that Spark shuffles them for the join alone and can split a frequent gram.
    found = stored(fingerprints(docs, run_chars), "line-fingerprints")
    place = F.struct("doc_id", "line")
    first = found.groupBy("gram").agg(F.min(F.struct("doc_id", "line", "before", "after")).alias("first"), F.count("*").alias("n")).where("n > 1")
    again = found.join(stored(first.drop("n"), "first-lines"), "gram").where(place > F.struct("first.doc_id", "first.line"))
    up = _common_prefix(F.reverse("before"), F.reverse("first.before"))
    down = _common_prefix(F.col("after"), F.col("first.after"))
    return again.select("doc_id", (F.col("line") - up).alias("first_line"), (F.col("line") + F.col("n_lines") - 1 + down).alias("last_line"))


def drop_repeated_runs(docs: DataFrame, run_chars: int = RUN_CHARS) -> DataFrame:
    """Delete every run of lines that repeats an earlier one of at least `run_chars` characters.

    `docs` needs doc_id (unique) and text; all other columns are kept. Lines end at a line feed
    and are equal if all their characters are. Documents whose text is left without any line are
    dropped; null and empty texts are kept as they are.
    """
    runs = repeated_runs(docs.select("doc_id", "text"), run_chars).distinct()
    # Overlapping runs become pieces that follow each other: lines kept before a piece, lines in it.
    earlier = Window.partitionBy("doc_id").orderBy("first_line", "last_line").rowsBetween(Window.unboundedPreceding, -1)
    begin = F.coalesce(F.max("last_line").over(earlier) + 1, F.lit(0))
    pieces = runs.withColumn("begin", begin).where("last_line >= begin").select(
        "doc_id", F.greatest("first_line", "begin").alias("first_line"), "last_line", "begin"
    )
    piece = F.struct("first_line", (F.col("first_line") - F.col("begin")).alias("kept"), (F.col("last_line") - F.col("first_line") + 1).alias("deleted"))
    runs = pieces.groupBy("doc_id").agg(F.array_sort(F.collect_list(piece)).alias("_runs"))
    joined = docs.join(runs, "doc_id", "left")
    marks = F.flatten(
        F.transform("_runs", lambda r: F.concat(F.array_repeat(F.lit(False), r["kept"].cast("int")), F.array_repeat(F.lit(True), r["deleted"].cast("int"))))
    )
    # Lines after the last piece have no mark.
    kept = F.array_compact(F.zip_with(F.split("text", "\n"), marks, lambda line, mark: F.when(~F.coalesce(mark, F.lit(False)), line)))
    cleaned = joined.withColumn("_kept", F.when(F.col("_runs").isNotNull(), kept))
    return (
        cleaned.where("_kept is null or size(_kept) > 0")
        .withColumn("text", F.when(F.col("_kept").isNull(), F.col("text")).otherwise(F.array_join("_kept", "\n")))
        .select(*docs.columns)
    )


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with any text left after repeated runs of lines are deleted."""
    return drop_repeated_runs(read_table(spark, data_dir, "documents"))
