import math

import numpy as np
from conftest import data_dir

from qualstar.llm import vectors


def brute_force(rows, cosine=0.98):
    """(n_links, component_id) of every vector from all pairs."""
    good = {}
    for vec_id, v, label in rows:
        if label is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v):
            good.setdefault((label, len(v)), []).append((vec_id, np.array(v, float) / np.linalg.norm(np.array(v, float))))
    links, group = {r[0]: 0 for r in rows}, {r[0]: r[0] for r in rows}
    for members in good.values():
        m = np.stack([v for _, v in members])
        for a, b in zip(*np.nonzero(np.triu(m @ m.T >= cosine, 1))):
            a, b = members[a][0], members[b][0]
            links[a] += 1
            links[b] += 1
            low, high = sorted((group[a], group[b]))
            if low != high:
                group = {k: low if x == high else x for k, x in group.items()}
    return {k: (links[k], group[k]) for k in links}


def check(spark, rows):
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<float>, label int, n_links int").repartition(5)
    got = vectors.near_vectors(table).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == brute_force(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_matches_brute_force_on_the_table(spark):
    rows = spark.read.parquet(data_dir("sf0.1") + "/embeddings.parquet").select("vec_id", "embedding", "label").collect()
    check(spark, [tuple(r) for r in rows])


def test_odd_vectors_and_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 7)
    rng = np.random.default_rng(1)
    base = rng.normal(size=(6, 10)).astype(np.float32)
    rows = [(100 + k, (base[k % 6] + rng.normal(size=10).astype(np.float32) * 0.08).tolist(), k % 2) for k in range(150)]
    rows += [(k, base[0].tolist(), 1) for k in range(20)]
    rows += [(30, None, 1), (31, [], 1), (32, [0.0] * 10, 1), (33, [float("nan")] * 10, 1), (34, [None] + [1.0] * 9, 1), (35, base[0].tolist(), None)]
    rows += [(36, [1.0, 2.0, 3.0], 1), (37, [2.0, 4.0, 6.0], 1), (38, [5.0], 1), (39, [float("inf")] * 10, 0)]
    check(spark, rows)


def test_empty_table(spark):
    assert vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []
