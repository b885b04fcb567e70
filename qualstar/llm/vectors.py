"""Near-duplicate embeddings through an inverted multi-index.

Vectors are scaled to length one and cut into halves. Each half has its own codebook, and the
pairs of codes form a grid of cells. Every vector is stored in the cell of its nearest codes. It
then visits cells in order of the least distance that a vector inside can have, and stops when
that exceeds the distance of the wanted similarity, so no partner is missed. Vectors that meet
in a cell are compared exactly, in blocks. A block returns the number of links of each vector and
a spanning forest of them, never all pairs.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualstar.operators.groups import component_labels
from qualstar.session import checkpoint_root
from qualstar.sources.tables import read_table

#: Vectors that the codebooks are fitted on at most, picked by a hash of vec_id.
TRAINING_VECTORS = 20_000
#: Vectors of a label to a cell that the size of the codebooks aims at.
CELL_VECTORS = 400
MOST_CODES = 1024
BLOCK = 1000


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_codebook(points: np.ndarray, codes: int, rounds: int = 12) -> np.ndarray:
    """Centres of `codes` clusters of the points (Lloyd's method from a spread of the points)."""
    centres = points[np.linspace(0, len(points) - 1, min(codes, len(points))).astype(int)]
    for _ in range(rounds):
        nearest = (centres**2).sum(1) - 2 * points @ centres.T
        code = nearest.argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, code, points)
        n = np.bincount(code, minlength=len(centres))
        centres = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], centres)
    return np.unique(centres, axis=0)


def _least_distances(half: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest code of every point, and per code the square of the least distance from the
    point to any place that is nearer to that code."""
    squares = (half**2).sum(1)[:, None] + (codebook**2).sum(1) - 2 * half @ codebook.T
    own = squares.argmin(1)
    between = np.array([((codebook - code) ** 2).sum(1) for code in codebook])
    apart = np.sqrt(np.maximum(between, 1e-30))[own]
    ahead = np.maximum(squares - squares[np.arange(len(half)), own][:, None], 0) / (2 * apart)
    ahead[np.arange(len(half)), own] = 0
    return own, ahead**2


def visit_cells(first: np.ndarray, second: np.ndarray, reach: float) -> Iterator[tuple[int, int]]:
    """Cells of the grid, nearest first, whose squared distances sum to `reach` at most: a
    multi-sequence traversal of the two sorted lists of squared distances."""
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap = [(first[a[0]] + second[b[0]], 0, 0)]
    while heap and heap[0][0] <= reach:
        _, i, j = heapq.heappop(heap)
        yield int(a[i]), int(b[j])
        if j + 1 < len(b):
            heapq.heappush(heap, (first[a[i]] + second[b[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (first[a[i + 1]] + second[b[0]], i + 1, 0))


def _links_in_block(rows: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Per asking vector its links to the stored ones, and a spanning forest of all links."""
    vectors = _unit(np.stack(rows["vector"].to_numpy()).astype(np.float64))
    ids, copies, asks = rows["vec_id"].to_numpy(), rows["copies"].to_numpy(), rows["asks"].to_numpy()
    query, stored = np.flatnonzero(asks), np.flatnonzero(~asks)
    if not len(query) or not len(stored):
        return pd.DataFrame({"a": [], "n": [], "b": []}).astype("int64")
    near = (vectors[query] @ vectors[stored].T >= cosine) & (ids[query][:, None] != ids[stored])
    out = [(ids[query[k]], copies[stored[near[k]]].sum(), ids[query[k]]) for k in np.flatnonzero(near.any(1))]
    node = np.unique(ids, return_inverse=True)[1]
    group = np.arange(len(ids))
    for k in np.flatnonzero(near.any(1)):
        asking, partners = query[k], stored[near[k]]
        # One partner of each group is enough to join them all.
        for partner in partners[np.unique(group[node[partners]], return_index=True)[1]]:
            if group[node[partner]] != group[node[asking]]:
                out.append((ids[asking], 0, ids[partner]))
                group[group == group[node[partner]]] = group[node[asking]]
    return pd.DataFrame(out, columns=["a", "n", "b"]).astype("int64")


def near_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Link the vectors of equal label whose cosine similarity is at least `cosine`.

    `vectors` needs vec_id (unique), embedding (array of numbers) and label. Returns per vector
    vec_id, n_links (other vectors linked to it directly), component_id (the smallest vec_id
    reached by links) and kept (whether that is itself). A vector stands alone if it or its label
    is null, if it is zero or empty, or if it holds a null, NaN or infinite number; vectors of
    different length are not compared. Equal vectors are compared once and counted in full.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"), F.col("label").cast("string"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = rows.where(F.col("label").isNotNull() & (F.size("vector") > 0) & finite & F.exists("vector", lambda x: x != 0))
    texts = usable.select("vec_id", "label", "vector", F.xxhash64("label", "vector").alias("key"), F.hash("vector").alias("check"))
    same = ["key", "check"]
    first = texts.groupBy(*same).agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")).checkpoint()
    chosen = texts.join(first.select(F.col("first").alias("vec_id"), "copies"), "vec_id")
    chosen = chosen.select("vec_id", "label", "vector", "copies").checkpoint()

    lengths = [r.n for r in chosen.select(F.size("vector").alias("n")).distinct().collect()]
    # Only vectors of one label meet, so the largest label decides how fine the grid must be.
    largest = chosen.groupBy("label").count().agg(F.max("count")).first()[0]
    codebooks = {}
    for n in lengths:
        sample = chosen.where(F.size("vector") == n).orderBy(F.xxhash64("vec_id")).limit(TRAINING_VECTORS).select("vector").toPandas()
        points = _unit(np.stack(sample["vector"].to_numpy()).astype(np.float64))
        codes = int(min(MOST_CODES, max(2, (largest / CELL_VECTORS) ** 0.5)))
        codebooks[n] = fit_codebook(points[:, : n // 2], codes), fit_codebook(points[:, n // 2 :], codes)
    shared = spark.sparkContext.broadcast(codebooks)
    reach = 2 * (1 - cosine) + 1e-9  # squared distance of unit vectors at that cosine

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for n, rows in batch.groupby(batch["vector"].map(len)):
                points = _unit(np.stack(rows["vector"].to_numpy()).astype(np.float64))
                (own1, ahead1), (own2, ahead2) = (
                    _least_distances(part, book) for part, book in zip((points[:, : n // 2], points[:, n // 2 :]), shared.value[n])
                )
                for k, (vec_id, label) in enumerate(zip(rows["vec_id"], rows["label"])):
                    out.append((vec_id, label, n, int(own1[k]), int(own2[k]), False))
                    out += [(vec_id, label, n, i, j, True) for i, j in visit_cells(ahead1[k], ahead2[k], reach)]
            yield pd.DataFrame(out, columns=["vec_id", "label", "size", "i", "j", "asks"])

    cell = ["label", "size", "i", "j"]
    placed = chosen.select("vec_id", "label", "vector").mapInPandas(place, "vec_id long, label string, size int, i int, j int, asks boolean").checkpoint()
    blocks = placed.groupBy(*cell).agg(
        F.ceil(F.count_if("asks") / BLOCK).alias("asking"), F.ceil(F.count_if(~F.col("asks")) / BLOCK).alias("storing")
    )
    # Every block of asking vectors meets every block of stored ones.
    own = F.when(F.col("asks"), F.col("asking")).otherwise(F.col("storing"))
    across = F.when(F.col("asks"), F.col("storing")).otherwise(F.col("asking"))
    dealt = placed.join(blocks.where("asking > 0 and storing > 0"), cell).select(
        "vec_id", *cell, "asks", F.pmod(F.xxhash64("vec_id"), own).alias("own"), F.explode(F.sequence(F.lit(1).cast("long"), across)).alias("across")
    )
    ask_block = F.when(F.col("asks"), F.col("own")).otherwise(F.col("across") - 1).alias("p")
    store_block = F.when(F.col("asks"), F.col("across") - 1).otherwise(F.col("own")).alias("q")
    met = dealt.select("vec_id", *cell, "asks", ask_block, store_block).join(chosen.select("vec_id", "vector", "copies"), "vec_id")
    found = met.groupBy(*cell, "p", "q").applyInPandas(lambda rows: _links_in_block(rows, cosine), "a long, n long, b long").checkpoint()

    groups = component_labels(found, "a", "b").select(F.col("node").alias("first"), "component")
    links = found.groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("n"))
    per_text = first.join(groups, "first", "left").join(links, "first", "left").select(
        *same, (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id")
    )
    linked = texts.select("vec_id", *same).join(per_text, same).select("vec_id", "n_links", "component_id")
    return rows.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at a cosine of 0.98."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))
