"""Mixing sources to target weights by fitting a subset of documents to a word budget.

Each source gets a share of the words by weight. As often as the whole source fits into its
share, every document is taken. The rest of the share is a budget to be met by a subset: the
documents are counted by exact size, a bounded-knapsack programme over these counts decides how
many documents of each size to take, and a seeded order decides which.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qualstar.session import checkpoint_root
from qualstar.sources.tables import read_table

WEIGHTS = (3, 1, 2)
TOTAL_PERCENT = 150
MOST_REPEATS = 2
#: Parts that the seeded order of each size is dealt into, so that no size is ranked in one task.
HASH_PARTS = 1024
#: Largest budget left to the exact programme; the part above it is met in proportion to the counts.
EXACT_BUDGET = 1 << 17


def source_targets(sizes: list[tuple[str | None, int]], weights: tuple = WEIGHTS) -> dict[str | None, float]:
    """Words wanted of every (source, words it has). The sources, by code point and null last,
    weigh `weights` in turn and share 150 % of all words. A target stops at twice its source's
    words, and the excess is shared anew among the others until none is above."""
    ordered = sorted(sizes, key=lambda x: (x[0] is None, x[0] or ""))
    weigh = {s: weights[k % len(weights)] for k, (s, _) in enumerate(ordered)}
    most = {s: float(MOST_REPEATS * n) for s, n in ordered}
    left = TOTAL_PERCENT / 100 * sum(n for _, n in ordered)
    targets: dict[str | None, float] = {}
    open_sources = list(weigh)
    while open_sources:
        each = left / sum(weigh[s] for s in open_sources)
        full = [s for s in open_sources if each * weigh[s] > most[s]]
        for s in full or open_sources:
            targets[s] = most[s] if full else each * weigh[s]
        left -= sum(most[s] for s in full)
        open_sources = [s for s in open_sources if s not in targets]
    return targets


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size to take so that their words come as near to `budget` as
    they can without passing it. `sizes` are distinct and above 0."""
    total = int((sizes * counts).sum())
    if budget >= total:
        return counts.copy()
    # Most of a large budget is met by the same share of every size, which keeps the source's mix.
    share = max(0.0, (budget - EXACT_BUDGET) / total)
    taken = np.floor(counts * share).astype(np.int64)
    left = budget - int((sizes * taken).sum())
    for k in np.argsort(-sizes, kind="stable"):  # what rounding left over
        if left <= EXACT_BUDGET:
            break
        more = min(int(counts[k] - taken[k]), -(-(left - EXACT_BUDGET) // int(sizes[k])), left // int(sizes[k]))
        taken[k] += more
        left -= more * int(sizes[k])
    # Bit w of `reached` is set if w words can be met; each size counts in powers of two.
    reached, steps = 1, []
    within = (1 << (left + 1)) - 1
    for k in np.flatnonzero((counts > taken) & (sizes <= left)).tolist():
        rest, part = min(int(counts[k] - taken[k]), left // int(sizes[k])), 1
        while rest:
            part = min(part, rest)
            steps.append((k, part, reached))
            reached |= (reached << (part * int(sizes[k]))) & within
            rest, part = rest - part, part * 2
            if reached >> left:
                break
        if reached >> left:
            break
    at = reached.bit_length() - 1
    for k, part, before in reversed(steps):
        if not before >> at & 1:
            taken[k] += part
            at -= part * int(sizes[k])
    return taken


def mix_sources(docs: DataFrame, weights: tuple = WEIGHTS, seed: int = 17) -> DataFrame:
    """How often the mix takes every document.

    `docs` needs doc_id (unique), text and source; null is a source of its own. Returns doc_id,
    size (words of its text, 0 if null), source_size, target (words wanted of its source) and
    repeats. One row per source and size passes through the driver or a task, never one per
    document. The same rows and seed give the same mix in any partitioning.
    """
    checkpoint_root(docs.sparkSession)
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    part = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(HASH_PARTS)).cast("int")
    sized = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), size.alias("size"), part.alias("part")).checkpoint()
    counted = sized.groupBy("source", "size").agg(F.count("*").alias("n")).checkpoint()
    totals = counted.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("words"))
    words = {r.source: r.words for r in totals.collect()}
    targets = source_targets(list(words.items()), weights)
    whole = {s: int(t // words[s]) if words[s] else 0 for s, t in targets.items()}

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        source = rows["source"].iloc[0]
        source = None if pd.isna(source) else source
        rows = rows.sort_values("size", ignore_index=True)
        rows["take"] = fit_budget(rows["size"].to_numpy(), rows["n"].to_numpy(), round(targets[source]) - whole[source] * words[source])
        return rows[["source", "size", "take"]]

    plan = counted.where("size > 0").groupBy("source").applyInPandas(choose, "source string, size long, take long").where("take > 0")

    # The first `take` documents of a source and size, by part and then by hash within the part.
    parts = sized.join(plan.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")) & (sized["size"] == plan["size"]))
    parts = parts.select("doc_id", "source", sized["size"], "part", "take")
    earlier = Window.partitionBy("source", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.groupBy("source", "size", "part", "take").agg(F.count("*").alias("n"))
    before = before.withColumn("room", F.col("take") - F.coalesce(F.sum("n").over(earlier), F.lit(0))).where("room > 0")
    before = before.select(F.col("source").alias("s"), F.col("size").alias("w"), F.col("part").alias("p"), "room")
    at = F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("w")) & (F.col("part") == F.col("p"))
    order = Window.partitionBy("source", "size", "part").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id")
    picked = parts.join(before, at).withColumn("place", F.row_number().over(order)).where("place <= room")
    picked = picked.select("doc_id", F.lit(1).alias("extra"))

    shares = docs.sparkSession.createDataFrame(
        [(s, int(words[s]), float(t), whole[s]) for s, t in targets.items()], "s string, source_size long, target double, whole int"
    )
    return (
        sized.join(F.broadcast(shares), F.col("source").eqNullSafe(F.col("s")))
        .join(picked, "doc_id", "left")
        .select("doc_id", "size", "source_size", "target", (F.col("whole") + F.coalesce("extra", F.lit(0))).cast("int").alias("repeats"))
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents, with the words taken of each."""
    mix = mix_sources(read_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))
