import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from conftest import data_dir

from qualstar.llm import codes


def brute_force(rows, parts=8, entries=16, rounds=6):
    usable = [r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])]
    kept = sorted(((i, [math.floor(4096 * x) for x in v], label) for i, v, label in usable), key=lambda r: r[:2])
    width = len(kept[0][1]) // parts
    cut = [[v[p * width : (p + 1) * width] for _, v, _ in kept] for p in range(parts)]
    books = [own[:entries] for own in cut]

    def assign(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            members = {}
            for part in cut[p]:
                members.setdefault(assign(part, books[p])[1], []).append(part)
            books[p] = [[sum(c) // len(members[k]) for c in zip(*members[k])] if k in members else e for k, e in enumerate(books[p])]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    found, by_label = [], Counter()
    for n, (i, _, label) in enumerate(kept):
        best = [assign(cut[p][n], books[p]) for p in range(parts)]
        found.append((i, "".join(f"{k:02x}" for _, k in best), sum(d for d, _ in best), label))
        by_label[label] += found[-1][2]
    return sorted((i, code, error, by_label[label], digest) for i, code, error, label in found)


def test_matches_brute_force_on_the_table(spark):
    table = spark.read.parquet(data_dir("sf0.01") + "/embeddings.parquet").select("vec_id", "embedding", "label")
    assert sorted(map(tuple, codes.compress(table).collect())) == brute_force([tuple(r) for r in table.collect()])


def test_odd_vectors(spark):
    rng = np.random.default_rng(5)
    rows = [(k, rng.normal(size=16).round(1).tolist(), k % 3 if k % 4 else None) for k in range(60)]
    rows += [(100 + k, rows[0][1], 1) for k in range(150)]  # one entry holds most parts
    rows += [(0, rows[0][1], 0), (300, None, 1), (301, [], 1), (302, [None] * 16, 1), (303, [float("nan")] * 16, 1), (304, [float("-inf")] * 16, 2)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, part string")
    got = sorted(map(tuple, codes.compress(table.repartition(6), parts=4, entries=5, rounds=3).collect()))
    assert got == brute_force(rows, 4, 5, 3)
    few = table.where("vec_id < 3")
    assert sorted(map(tuple, codes.compress(few).collect())) == brute_force([r for r in rows if r[0] < 3])


def test_only_parts_that_change_entry_are_shuffled(spark, monkeypatch):
    shuffled, frame = [], type(spark.range(0))
    repartition = frame.repartition
    monkeypatch.setattr(frame, "repartition", lambda df, *keys: shuffled.append(df.count()) or repartition(df, *keys))
    codes.fit_codebooks(codes.scaled_vectors(spark.read.parquet(data_dir("sf0.01") + "/embeddings.parquet")), rounds=3)
    assert shuffled[0] == 8 * 500 and 0 < shuffled[1] < shuffled[0] and shuffled[2] < shuffled[1]


def test_rounds_do_not_add_partitions(spark, monkeypatch):
    cached, frame = [], type(spark.range(0))
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda df: cached.append(df.rdd.getNumPartitions()) or persist(df))
    adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        codes.fit_codebooks(codes.scaled_vectors(spark.read.parquet(data_dir("sf0.01") + "/embeddings.parquet")), rounds=4)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)
    assert len(cached) == 4 and set(cached) == {int(spark.conf.get("spark.sql.shuffle.partitions"))}


@pytest.mark.parametrize("vector", [None, [1.0, 2.0, 3.0]])
def test_nothing_to_code(spark, vector):
    schema = "vec_id long, embedding array<double>, label int"
    assert codes.compress(spark.createDataFrame([(1, vector, 1)], schema)).collect() == []
    assert codes.compress(spark.createDataFrame([], schema)).collect() == []
