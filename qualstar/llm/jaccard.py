"""Near-duplicate documents: an exact Jaccard join on word shingles.

The universe of shingles is hashed into as many segments as the size of a set calls for.
Two sets that are similar enough differ in few shingles, and each of these spoils one
segment at most, so by the pigeonhole principle some segments hold the same subset in both.
The subsets are indexed by their hash. Each set keeps only its cheapest subsets, those that
the fewest sets share, and just so many that similar sets must still meet in one. Sets that
meet are then compared exactly, in blocks, and only a spanning forest of their links leaves
a block, so a large group of near copies never turns into all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qualstar.llm.shingles import mix, shingle_sets
from qualstar.operators.groups import component_labels
from qualstar.session import checkpoint_root, stored
from qualstar.sources.tables import read_table

#: Sets up to this size are indexed by single shingles: segments would be too few to rely on.
SMALL_SET = 60
#: Mean shingles in a segment for the largest sets of a band. A similar pair differs in at
#: most 2/7 of the larger set; at 2.2 a set fills over 40 % as many segments as it has shingles.
SEGMENT_SHINGLES = 2.2
#: Most documents in a block; a larger group is dealt over pairs of blocks.
BLOCK = 1000
#: Candidate ids are broadcast up to this many rows (16 MB); beyond it the join shuffles.
BROADCAST_ROWS = 1_000_000


def _bands() -> np.ndarray:
    """Lower bounds of the size bands. Each is half as large again as the one below, so a set
    of at least 3/4 of another's size lies in the same band or in the next one."""
    low = [1]
    while low[-1] < 1 << 40:
        low.append(low[-1] * 3 // 2 + 1)
    return np.array(low)


BANDS = _bands()


def _signatures(shingles: np.ndarray, band: int) -> np.ndarray:
    """Hashes of the subsets that the segments of `band` cut out of a set."""
    top = int(BANDS[band + 1])
    if top <= SMALL_SET:
        return mix(shingles + np.uint64(1))
    segments = np.uint64(top / SEGMENT_SHINGLES)
    spread = mix(shingles)
    # The high half picks the segment for any practical number of segments.
    segment = ((spread >> np.uint64(32)) * segments) >> np.uint64(32)
    order = np.argsort(segment, kind="stable")
    segment = segment[order]
    first = np.flatnonzero(np.append(True, segment[1:] != segment[:-1]))
    return mix(np.add.reduceat(mix(spread[order]), first) + mix(segment[first] + np.uint64(band << 40)))


def _index(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """(signature, set_key, spare) of every document; spare = 64 * (subsets that may be left out) + band."""
    for batch in batches:
        found: list[tuple[np.ndarray, np.uint64, int]] = []
        held = 0
        for shingles in shingle_sets(batch.column("text"), width):
            n = len(shingles)
            if not n:
                continue
            key = _key(shingles)
            band = int(np.searchsorted(BANDS, n, side="right")) - 1
            # Also the next band's segments, if a set there can be similar.
            for b in (band, band + 1) if 4 * n >= 3 * BANDS[band + 1] else (band,):
                signatures = _signatures(shingles, b)
                differ = min(n // 3, (n + int(BANDS[b + 1]) - 1) // 7)
                found.append((signatures, key, 64 * max(0, len(signatures) - differ - 1) + b))
                held += len(signatures)
            if held > 500_000:
                yield _index_batch(found)
                found, held = [], 0
        if found:
            yield _index_batch(found)


def _index_batch(found: list[tuple[np.ndarray, np.uint64, int]]) -> pa.RecordBatch:
    sizes = [len(x) for x, _, _ in found]
    return pa.record_batch(
        {
            "signature": np.concatenate([x for x, _, _ in found]).view(np.int64),
            "set_key": np.repeat(np.array([k for _, k, _ in found], np.uint64), sizes).view(np.int64),
            "spare": np.repeat(np.array([s for _, _, s in found], np.int64), sizes),
        }
    )


def _key(shingles: np.ndarray) -> np.uint64:
    return mix(np.add.reduce(mix(shingles ^ np.uint64(0x5851F42D4C957F2D))) + np.uint64(len(shingles)))


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [(len(x), int(_key(x).view(np.int64)) if len(x) else None) for x in shingle_sets(batch.column("text"), width)]
        yield pa.record_batch(
            {
                "doc_id": batch.column("doc_id"),
                "n_shingles": pa.array([n for n, _ in sets], pa.int64()),
                "set_key": pa.array([k for _, k in sets], pa.int64()),
            }
        )


def _links_in_block(docs: pd.DataFrame, width: int, similarity: int) -> pd.DataFrame:
    """A spanning forest of the links between the documents of one block, or of two."""
    sets = list(shingle_sets(pa.array(docs["text"], pa.large_string()), width))
    sizes = np.array([len(x) for x in sets])
    ids, side = docs["doc_id"].to_numpy(), docs["side"].to_numpy()
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, code, shared = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    wanted = shared[code] > 1
    owner, code = owner[wanted], code[wanted]
    begins = np.searchsorted(owner, np.arange(len(sets) + 1))
    group = np.arange(len(sets))
    links = []
    two = side.min() != side.max()
    for x in np.flatnonzero(side == 0):
        apart = (group != group[x]) & (side == 1 if two else np.arange(len(sets)) > x)
        if not apart.any():
            continue
        mark = np.zeros(len(shared), bool)
        mark[code[begins[x] : begins[x + 1]]] = True
        common = np.bincount(owner[mark[code]], minlength=len(sets))
        for y in np.flatnonzero(apart & (100 * common >= similarity * (sizes + sizes[x] - common))):
            if group[y] != group[x]:
                links.append((ids[x], ids[y]))
                group[group == group[y]] = group[x]
    return pd.DataFrame(links, columns=["a", "b"]).astype("int64")


def near_duplicates(docs: DataFrame, width: int = 5, similarity: int = 75) -> DataFrame:
    """Group the documents whose shingle sets are linked by a Jaccard similarity of at least
    `similarity` percent (75 or more), directly or through others.

    `docs` needs doc_id (unique, not null) and text; other columns are ignored. Returns per
    document doc_id, n_shingles (size of its set) and component_id, the smallest doc_id of its
    group. Null, empty or blank texts have an empty set and stand alone. Repeated texts share a
    set and so a group. An empty table gives an empty result.
    """
    if similarity < 75:
        raise ValueError("the index holds pairs of 75 percent similarity or more")
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sets = docs.mapInArrow(lambda b: _sets(b, width), "doc_id long, n_shingles long, set_key long").checkpoint()
    keys = sets.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("doc_id"))

    index = docs.select("text").mapInArrow(lambda b: _index(b, width), "signature long, set_key long, spare long")
    alike = Window.partitionBy("signature")
    shared = (
        index.withColumns({"low": F.min("set_key").over(alike), "high": F.max("set_key").over(alike), "n": F.count("*").over(alike)})
        .where("low < high")
        .dropDuplicates(["signature", "set_key"])
        .select("signature", "set_key", "spare", "n")
    )
    costly = Window.partitionBy("set_key", "spare").orderBy(F.desc("n"), "signature")
    kept = shared.withColumn("place", F.row_number().over(costly)).where("place > shiftright(spare, 6)")
    meets = (
        kept.select("signature", "set_key", F.min("set_key").over(alike).alias("hub"))
        .where("hub < set_key")
        .select("hub", "set_key")
        .distinct()
        .checkpoint()
    )
    members = meets.union(meets.select("hub", "hub").distinct())
    members = members.join(keys, "set_key").select("hub", "doc_id").checkpoint()

    # Stored, so that the join with it can split a large group.
    sizes = stored(members.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")), "group-sizes")
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    placed = members.join(sizes, "hub").select("hub", "doc_id", block.alias("own"), other.alias("other"))
    placed = placed.select(
        "hub", "doc_id", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), (F.col("own") > F.col("other")).cast("int").alias("side")
    )
    wanted = members.select("doc_id").distinct()
    few = wanted.count() <= BROADCAST_ROWS
    texts = docs.join(F.broadcast(wanted) if few else wanted, "doc_id")
    links = (
        placed.join(texts, "doc_id")
        .groupBy("hub", "i", "j")
        .applyInPandas(lambda block: _links_in_block(block, width, similarity), "a long, b long")
    )
    labels = component_labels(links, "a", "b").withColumnRenamed("node", "doc_id")
    groups = keys.join(labels, "doc_id", "left").select("set_key", F.coalesce("component", "doc_id").alias("component_id"))
    return sets.join(groups, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: five-word shingles, 75 percent similarity."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
