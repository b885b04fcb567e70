import itertools

import numpy as np
from conftest import data_dir

from qualstar.llm import mixing


def test_budget_is_met_as_well_as_any_subset():
    rng = np.random.default_rng(3)
    for _ in range(60):
        sizes = rng.choice(np.arange(1, 40), 5, replace=False)
        counts = rng.integers(1, 4, 5)
        budget = int(rng.integers(0, (sizes * counts).sum() + 1))
        taken = mixing.fit_budget(sizes, counts, budget)
        assert ((taken >= 0) & (taken <= counts)).all()
        sums = {int((sizes * np.array(c)).sum()) for c in itertools.product(*(range(n + 1) for n in counts))}
        assert (taken * sizes).sum() == max(s for s in sums if s <= budget)


def test_large_budget_is_exact():
    sizes, counts = np.arange(1, 3000), np.full(2999, 50)
    taken = mixing.fit_budget(sizes, counts, 91_234_567)
    assert (taken * sizes).sum() == 91_234_567 and (taken <= counts).all()


def test_targets_stop_at_twice_a_source():
    got = mixing.source_targets([("b", 100), ("a", 10), (None, 90)])
    assert got["a"] == 20 and abs(sum(got.values()) - 300) < 1e-9 and got["b"] < got[None] <= 180
    assert mixing.source_targets([("a", 0)]) == {"a": 0.0}


def test_mix_of_documents(spark):
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet")
    odd = spark.createDataFrame([(-1, None, None, None, 0), (-2, "", None, "src1", 0), (-3, "a b", None, None, 3)], docs.schema)
    docs = docs.union(odd)
    rows = mixing.mix_sources(docs).collect()
    again = mixing.mix_sources(docs.repartition(7)).collect()
    assert sorted(rows) == sorted(again) and len(rows) == docs.count()
    source = {r.doc_id: r.source for r in docs.select("doc_id", "source").collect()}
    words = {}
    for r in rows:
        assert 0 <= r.repeats <= 2
        target, taken = words.get(source[r.doc_id], (r.target, 0))
        words[source[r.doc_id]] = target, taken + r.size * r.repeats
    for target, taken in words.values():
        assert abs(target - taken) <= max(2, 0.001 * target)


def test_empty_table(spark):
    assert mixing.mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []
