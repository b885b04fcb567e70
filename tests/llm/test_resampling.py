import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from conftest import data_dir

from qualstar.llm import resampling


def brute_force(docs, target, percent, ngram, least_words=20, buckets=10_000):
    def features(text):
        words = re.findall(resampling.WORD, re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i : i + n]) for n in range(1, ngram + 1) for i in range(len(words) - n + 1)]
        return len(words), Counter(zlib.crc32(r.encode()) % buckets for r in runs)

    found = {d: features(text) for d, text in docs}
    own, wanted = sum((f for _, f in found.values()), Counter()), sum((features(t)[1] for t in target), Counter())
    s, t = own.total() + buckets, wanted.total() + buckets
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * s / ((own[b] + 1) * t))) for b in range(buckets)]
    rows = {}
    for d, (n, f) in found.items():
        h = int(hashlib.sha256(f"2024:{d}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] * k for b, k in f.items())
        rows[d] = [f.total(), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = sorted((d for d, (n, _) in found.items() if n >= least_words), key=lambda d: (-rows[d][2], d))
    for rank, d in enumerate(able[: percent * len(able) // 100], 1):
        rows[d][3] = rank
    return {d: tuple(r) for d, r in rows.items()}


def result(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


@pytest.mark.parametrize("ngram", [1, 3])
def test_matches_brute_force(spark, ngram):
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet")
    target = spark.read.parquet(data_dir("sf0.01") + "/benchmark.parquet")
    got = result(resampling.resample(docs.repartition(5), target, ngram=ngram))
    assert got == brute_force([(r.doc_id, r.text) for r in docs.collect()], [r.text for r in target.collect()], 10, ngram)


@pytest.mark.parametrize("ngram", [1, 2, 4])
def test_odd_texts(spark, ngram):
    texts = [None, "", "\n\n", "...", "one", "ÀB Ünï\n\ncode 12\r\nA_b", "a\nb\nc d\n\ne f g h i j k\nl", "a b c\n" * 30, "same line here\n" * 9, "x " * 500]
    rows = list(enumerate(texts)) + [(100 + k, texts[7]) for k in range(20)]
    docs = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, weight string")
    target = spark.createDataFrame([("a b\nc d",), (None,)], "text string")
    got = result(resampling.resample(docs, target, percent=50, ngram=ngram, least_words=3))
    assert got == brute_force(rows, ["a b\nc d", None], 50, ngram, least_words=3)


def test_missing_and_repeated_ids(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "c"), (None, "a")], "doc_id long, text string")
    got = result(resampling.resample(docs, docs.limit(0), percent=100, least_words=1))
    assert got[1][0] == 3 and got[1][3] == 1 and got[None][2:] == (None, None)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(empty, empty).collect() == []
