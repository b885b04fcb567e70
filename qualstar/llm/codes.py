"""Compression of vectors into short codes: one codebook per part of the vector.

A vector is cut into equal parts, and each part is replaced by the number of the nearest entry in
the codebook of its position. The codebooks are fitted to all parts by Lloyd's method in whole
numbers, so that results never depend on the order of sums.

While fitting, the parts stay cached in partitions by (position, entry, salt). An entry's members are
summed where they are, and a round moves only those parts whose nearest entry has changed. The
salt spreads an entry that holds most of the parts over many partitions. If an executor is lost,
Spark computes its members again.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qualstar.session import stored
from qualstar.sources.tables import read_table

SCALE = 4096
#: Scaled numbers up to this size have exact 64-bit squared distances for vectors of any usual length.
LARGEST = 1 << 26


def scaled_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, label and the vector as whole numbers, for vectors of finite numbers only."""
    number = F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), number.alias("embedding"))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST // SCALE))
    return rows.where(usable).select("vec_id", "label", F.transform("embedding", lambda x: F.floor(x * SCALE)).alias("vector"))


def nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per part the first of the nearest entries and the squared distance to it."""
    best, entry = np.full(len(parts), np.iinfo(np.int64).max), np.zeros(len(parts), np.int32)
    for k, centre in enumerate(book):
        apart = ((parts - centre) ** 2).sum(axis=1)
        closer = apart < best
        best[closer], entry[closer] = apart[closer], k
    return entry, best


def _numbers(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _nearest_entry(codebooks: np.ndarray) -> Column:
    """The nearest entry to `part` in the codebook of its `position`."""

    @F.arrow_udf("int")
    def assign(positions: pa.Array, parts: pa.Array) -> pa.Array:
        position, numbers = positions.to_numpy(), _numbers(parts)
        entry = np.zeros(len(position), np.int32)
        for p in np.unique(position):
            entry[position == p] = nearest(numbers[position == p], codebooks[p])[0]
        return pa.array(entry)

    return assign("position", "part")


def fit_codebooks(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> np.ndarray:
    """Codebooks by position, entry and place within the part, from vec_id and a `vector` of whole
    numbers, all of one length. They start as the parts of the smallest vec_ids."""
    first = vectors.orderBy("vec_id", "vector").limit(entries).select("vector").collect()
    books = np.array([r.vector for r in first], np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    width = books.shape[2]

    owner = ["position", "entry", "salt"]
    salts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda p: F.slice("vector", p * width + 1, width))
    members = vectors.select(F.pmod(F.xxhash64("vec_id"), F.lit(salts)).cast("int").alias("salt"), F.posexplode(cut).alias("position", "part"))
    members = members.withColumn("entry", _nearest_entry(books)).repartition(*owner).persist()
    sums = [F.sum(F.get("part", F.lit(i))).alias(str(i)) for i in range(width)]
    for done in range(1, rounds + 1):
        # Summed where the members are: a partition sends on one row per entry.
        totals = members.groupBy("position", "entry").agg(F.count("*").alias("n"), *sums).collect()
        renewed = books.copy()
        for r in totals:
            renewed[r.position, r.entry] = [r[str(i)] // r.n for i in range(width)]
        if done > 1:
            earlier.unpersist()
        settled, books, earlier = (renewed == books).all(), renewed, members
        if settled or done == rounds:  # once nothing changes, later rounds change nothing
            break
        judged = members.withColumn("next", _nearest_entry(books))
        stay = judged.where("next = entry").select(*members.columns)
        move = judged.where("next != entry").withColumn("entry", F.col("next")).select(*members.columns)
        # A union has the partitions of both sides; without merging them, every round would have more tasks than the last.
        members = stay.union(move.repartition(*owner)).coalesce(salts).persist()
    members.unpersist()
    return books


def encode(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Add code (two hex digits per part) and error (squared distance to the coded vector)."""
    parts = len(codebooks)

    @F.arrow_udf("code string, error long")
    def coded(lists: pa.Array) -> pa.Array:
        found = [nearest(part, book) for part, book in zip(np.split(_numbers(lists), parts, axis=1), codebooks)]
        codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
        error = sum(apart for _, apart in found)
        return pa.StructArray.from_arrays([pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(error)], ["code", "error"])

    return vectors.withColumn("coded", coded("vector")).select(*vectors.columns, "coded.code", "coded.error")


def compress(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> DataFrame:
    """Fit codebooks to all vectors and code every vector with them.

    `vectors` needs vec_id, embedding (array of numbers) and label; other columns are ignored.
    Returns per vector vec_id, code, error, label_error (error summed over all vectors of equal
    label; missing labels are equal) and codebooks_sha256, a digest of all entries.
    Left out are vectors that are null, that hold a null, NaN or infinite number or one beyond
    16384, and those of another length than the vector of the smallest vec_id, or all if `parts`
    does not divide it. Repeated rows are coded each, and weigh as often as they occur. With fewer
    vectors than entries, the codebooks are as short as the table.
    """
    if entries > 256:
        raise ValueError("a code has two hex digits per part, so a codebook has 256 entries at most")
    scaled = scaled_vectors(vectors)
    length = scaled.agg(F.min_by(F.size("vector"), F.struct("vec_id", "vector"))).first()[0]
    if not length or length % parts:
        return scaled.limit(0).selectExpr("vec_id", "'' code", "0L error", "0L label_error", "'' codebooks_sha256")
    scaled = scaled.where(F.size("vector") == length)
    books = fit_codebooks(scaled, parts, entries, rounds)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()

    coded = stored(encode(scaled, books).drop("vector"), "codes")
    by_label = stored(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    # A missing label equals a missing one; stored sides let Spark split a label with many vectors.
    joined = coded.join(by_label, coded["label"].eqNullSafe(by_label["label"]))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of eight parts with 16 entries each for all embeddings."""
    return compress(read_table(spark, data_dir, "embeddings"))
