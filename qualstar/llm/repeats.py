"""Removing repeated byte strings across documents, exactly.

Every window of `length` bytes belongs to the smallest hash among the short grams inside it, so
equal windows belong to equal grams wherever they stand. Consecutive windows that belong to the
same gram make a segment, and only segments are shuffled: about one for 30 bytes. A segment that
occurs again as a whole is a repeat in all its windows, which settles the inside of long copies.
What is left are different segments that share a gram, at the edges of copies. Their windows are
compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qualstar.llm.shingles import mix
from qualstar.llm.text_bytes import CHUNK_BYTES, byte_chunks
from qualstar.session import checkpoint_root
from qualstar.sources.tables import read_table

LENGTH = 100
GRAM = 40
#: Lists of spans are broadcast to the texts up to this many spans and documents in all (about
#: 130 MB); beyond it the join shuffles.
BROADCAST_SPANS = 4_000_000
_STEP = 0x9E3779B97F4A7C15
_powers: list[np.ndarray] = []


def _step_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash's step and of its inverse, modulo 2**64."""
    if not _powers or len(_powers[0]) < n:
        steps = [np.full(max(n, CHUNK_BYTES + 1), s, np.uint64) for s in (_STEP, pow(_STEP, -1, 1 << 64))]
        for s in steps:
            s[0] = 1
        _powers[:] = [np.cumprod(s, dtype=np.uint64) for s in steps]
    return _powers[0][:n], _powers[1][:n]


class Hashes:
    """Hashes of any strings data[a:b], from sums over all bytes before a place."""

    def __init__(self, data: np.ndarray):
        step, self.back = _step_powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * step[:-1], out=self.sums[1:])

    def of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return mix((self.sums[b] - self.sums[a]) * self.back[a])

    def all(self, length: int) -> np.ndarray:
        return mix((self.sums[length:] - self.sums[:-length]) * self.back[: len(self.sums) - length])


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every `width` neighbours."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _segments(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Per segment its text, first window, number of windows, gram and hash."""
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hashes = Hashes(data)
    grams = hashes.all(GRAM)
    # Half hash, half place: the leftmost of equal grams wins.
    ranked = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    owner = (_smallest(ranked, length - GRAM + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    last = np.repeat(offsets[1:] - length, np.diff(offsets))[: len(owner)]
    place = np.arange(len(owner))
    whole = place <= last
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | ~whole[:-1]
    first = np.flatnonzero(new & whole)
    stop = np.flatnonzero(np.append((new | ~whole)[1:], True) & whole) + 1
    text = np.searchsorted(offsets, first, side="right") - 1
    content = mix(hashes.of(first, stop - 1 + length) + (owner[first] - first).astype(np.uint64))
    return text, first - offsets[text], stop - first, grams[owner[first]].view(np.int64), content.view(np.int64)


def _index(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, low = batch.column("doc_id").to_numpy(), 0
        for data, offsets in byte_chunks(batch.column("text")):
            text, start, n, gram, content = _segments(data, offsets, length)
            yield pa.record_batch({"gram": gram, "content": content, "doc_id": ids[low + text], "start": start, "n": n})
            low += len(offsets) - 1


def _windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Hash of every window of the listed segments."""
    for batch in batches:
        for doc_id, text, parts in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("parts").to_pylist()):
            hashes = Hashes(np.frombuffer(text.as_py().encode(), np.uint8))
            at = np.concatenate([np.arange(p["start"], p["start"] + p["n"]) for p in parts])
            yield pa.record_batch({"hash": hashes.of(at, at + length).view(np.int64), "doc_id": np.full(len(at), doc_id), "start": at})


def _with_spans(docs: DataFrame, spans: DataFrame, column: str, how: str) -> DataFrame:
    few = (spans.agg(F.sum(F.size(column) + 1)).first()[0] or 0) <= BROADCAST_SPANS
    return docs.join(F.broadcast(spans) if few else spans, "doc_id", how)


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Maximal runs of bytes covered by strings of `length` bytes that also start earlier, in a
    smaller doc_id or at an earlier place of the same text: doc_id, first and stop (bytes)."""
    checkpoint_root(docs.sparkSession)
    index = docs.mapInArrow(lambda b: _index(b, length), "gram long, content long, doc_id long, start long, n long")
    alike = Window.partitionBy("gram")
    place = Window.partitionBy("gram", "content").orderBy("doc_id", "start")
    shared = (
        index.withColumns({"low": F.min("content").over(alike), "high": F.max("content").over(alike), "place": F.row_number().over(place)})
        .where("low < high or place > 1")
        .select("doc_id", "start", "n", (F.col("place") > 1).alias("again"))
        .checkpoint()
    )
    edges = shared.where("not again").groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("parts"))
    windows = _with_spans(docs, edges.checkpoint(), "parts", "inner").mapInArrow(lambda b: _windows(b, length), "hash long, doc_id long, start long")
    later = Window.partitionBy("hash").orderBy("doc_id", "start")
    windows = windows.withColumn("place", F.row_number().over(later)).where("place > 1").select("doc_id", "start", F.lit(1).cast("long").alias("n"))
    covered = shared.where("again").select("doc_id", "start", "n").union(windows)
    # Join the overlapping and touching ones of a document.
    before = Window.partitionBy("doc_id").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    covered = covered.select("doc_id", "start", (F.col("start") + F.col("n") + length - 1).alias("stop"))
    apart = F.coalesce(F.col("start") > F.max("stop").over(before), F.lit(True)).cast("int")
    run = F.sum("apart").over(Window.partitionBy("doc_id").orderBy("start", "stop"))
    return covered.withColumn("apart", apart).withColumn("run", run).groupBy("doc_id", "run").agg(F.min("start").alias("first"), F.max("stop").alias("stop")).drop("run")


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut out of every text the bytes that `repeated_spans` finds.

    `docs` needs doc_id (unique) and text; other columns are ignored. Returns doc_id, n_bytes,
    spans (first, stop) and kept, the remaining UTF-8 bytes (a cut may split a character). A
    null text is empty; texts shorter than `length` bytes are never cut.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    spans = repeated_spans(docs, length).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("first", "stop"))).alias("spans")).checkpoint()

    @F.pandas_udf("binary")
    def keep(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, cuts in zip(texts, spans):
            data, at, parts = text.encode(), 0, []
            for cut in cuts if cuts is not None else ():
                parts.append(data[at : cut["first"]])
                at = cut["stop"]
            out.append(b"".join([*parts, data[at:]]))
        return pd.Series(out)

    found = _with_spans(docs, spans, "spans", "left")
    uncut = F.col("text").cast("binary")
    return found.select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.coalesce("spans", F.array().cast("array<struct<first:bigint,stop:bigint>>")).alias("spans"),
        F.when(F.col("spans").isNull(), uncut).otherwise(keep("text", "spans")).alias("kept"),
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is cut from every document, and a digest of what is left."""
    cut = remove_repeats(read_table(spark, data_dir, "documents"))
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
