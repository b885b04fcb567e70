"""Language identification by prediction with partial matching over bytes.

Per language, the bytes seen after every context of up to three bytes are counted. A byte that
followed its context is coded by its share there; any other costs an escape and is coded in the
next shorter context, at last as one of 256. The counts are frozen after training, so the code
length of a byte depends on its context alone. Only contexts that occur are stored: per length
a sorted list of them, with the bits of every language. A text belongs to the language that
codes it in the fewest bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qualstar.llm.text_bytes import byte_chunks
from qualstar.sources.tables import read_table

#: Whole documents that each language is learned from at most, picked by a hash of doc_id.
TRAINING_DOCUMENTS = 3000
#: Parts that the hash deals the documents of a language into.
HASH_PARTS = 256
CONTEXT = 3
UNKNOWN = "und"
_SPACE = 32


@dataclass
class Level:
    """What follows the contexts of one length. A gram is a context and the byte after it, as one
    number. `bits` and `escapes` have a row per language and a column per gram or context."""

    grams: np.ndarray
    bits: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray


@dataclass
class LanguageModel:
    """languages, and the levels of their context trees from no context to the longest."""

    languages: list[str]
    levels: list[Level]


def _grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per run of texts every byte with the three before it, spaces before a text's start, and
    the offsets of the texts. Texts are lower-cased."""
    for data, offsets in byte_chunks(pc.utf8_lower(texts.fill_null(""))):
        starts = offsets[:-1]
        grams = data.astype(np.uint32)
        for back in range(1, CONTEXT + 1):
            earlier = np.full(len(data), _SPACE, np.uint8)
            earlier[back:] = data[: max(0, len(data) - back)]
            for k in range(back):
                earlier[starts[np.diff(offsets) > k] + k] = _SPACE
            grams |= earlier.astype(np.uint32) << np.uint32(8 * back)
        yield grams, offsets


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = batch.column("lang")
        for language in pc.unique(languages).to_pylist():
            texts = batch.column("text").filter(pc.equal(languages, language))
            for packed, _ in _grams(texts):
                grams, n = np.unique(packed, return_counts=True)
                yield pa.record_batch(
                    {"lang": pa.array([language] * len(grams), pa.string()), "gram": grams.astype(np.int64), "n": n.astype(np.int64)}
                )


def _levels(language: np.ndarray, gram: np.ndarray, n: np.ndarray, languages: int) -> list[Level]:
    """Context trees of all languages from their counts of the longest grams."""
    levels: list[Level] = []
    for length in range(CONTEXT + 1):
        grams, place = np.unique(gram & np.uint32((1 << 8 * (length + 1)) - 1), return_inverse=True)
        seen = np.bincount(language * len(grams) + place, n, languages * len(grams)).reshape(languages, len(grams))
        contexts, first, own = np.unique(grams >> np.uint32(8), return_index=True, return_inverse=True)
        total = np.add.reduceat(seen, first, axis=1)
        kinds = np.add.reduceat((seen > 0).astype(np.float64), first, axis=1)
        # Escape by the number of kinds seen; a context never seen passes on to the shorter one.
        escapes = np.where(kinds > 0, np.log2(np.maximum(total + kinds, 1) / np.maximum(kinds, 1)), 0.0)
        if levels:
            shorter = levels[-1].bits[:, np.searchsorted(levels[-1].grams, grams & np.uint32((1 << 8 * length) - 1))]
        else:
            escapes += 8
            shorter = 0.0
        coded = np.log2(np.maximum((total + kinds)[:, own], 1) / np.maximum(seen, 1))
        levels.append(Level(grams, np.where(seen > 0, coded, escapes[:, own] + shorter), contexts, escapes))
    return levels


def train(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn every non-null `lang` from at most `documents` whole texts of it. `labelled` needs
    doc_id, text and lang; null texts are left out. Without rows, the model knows no language."""
    rows = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    # Whole parts are taken while there is room, so only the last part of a language is ranked.
    parted = rows.select("doc_id", "lang", F.pmod(F.xxhash64("doc_id"), F.lit(HASH_PARTS)).alias("part"))
    earlier = Window.partitionBy("lang").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    room = parted.groupBy("lang", "part").agg(F.count("*").alias("n"))
    room = room.select("lang", "part", (documents - F.coalesce(F.sum("n").over(earlier), F.lit(0))).alias("room")).where("room > 0")
    order = Window.partitionBy("lang", "part").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = parted.join(F.broadcast(room), ["lang", "part"]).withColumn("place", F.row_number().over(order)).where("place <= room")
    sample = rows.join(F.broadcast(picked.select("doc_id")), "doc_id").select("lang", "text")
    counted = sample.mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    if counted.empty:
        return LanguageModel([], [])
    number, languages = pd.factorize(counted["lang"], sort=True)
    levels = _levels(number, counted["gram"].to_numpy(np.uint32), counted["n"].to_numpy(np.int64), len(languages))
    return LanguageModel(list(languages), levels)


def _find(keys: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the keys in a sorted table, and which of the keys are there."""
    place = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return place, table[place] == keys


def code_lengths(grams: np.ndarray, model: LanguageModel) -> Iterator[np.ndarray]:
    """Bits of every gram's last byte after the others, language by language."""
    steps = []
    left = np.arange(len(grams))
    for length in range(CONTEXT, -1, -1):
        level = model.levels[length]
        keys = grams[left] & np.uint32((1 << 8 * (length + 1)) - 1)
        place, known = _find(keys, level.grams)
        steps.append((left[known], level.bits, place[known]))
        left, keys = left[~known], keys[~known]
        place, known = _find(keys >> np.uint32(8), level.contexts)
        steps.append((left[known], level.escapes, place[known]))
    for k in range(len(model.languages)):
        bits = np.zeros(len(grams))
        for rows, table, place in steps:
            bits[rows] += table[k][place]
        yield bits


def _predict(texts: pa.Array, model: LanguageModel) -> tuple[list[str], list[float]]:
    names, scores = [], []
    for grams, offsets in _grams(texts):
        filled = np.flatnonzero(np.diff(offsets))
        bits = np.zeros((len(model.languages), len(offsets) - 1))
        if len(filled):
            for k, coded in enumerate(code_lengths(grams, model)):
                bits[k, filled] = np.add.reduceat(coded, offsets[filled])
        best = bits.argmin(axis=0)
        names += [model.languages[k] for k in best]
        scores += (1 / np.exp2(np.maximum(bits.min(axis=0) - bits, -1000)).sum(axis=0)).tolist()
    return names, scores


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per document doc_id, lang_pred and score, the probability of that language among the
    known ones. A text that is null or has no letter is `und` with score 0. Of languages that code
    a text equally well, the first by name is taken. Repeated rows each give a row. Texts are read
    whole, whatever their length. Other columns than doc_id and text are ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_string())
            lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            if shared.value.languages:
                names, scores = _predict(texts, shared.value)
            else:
                names, scores, lettered = [UNKNOWN] * len(texts), [0.0] * len(texts), lettered & False
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "lang_pred": pa.array([n if ok else UNKNOWN for n, ok in zip(names, lettered)], pa.string()),
                    "score": pa.array([s if ok else 0.0 for s, ok in zip(scores, lettered)], pa.float64()),
                }
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(score, "doc_id long, lang_pred string, score double")


def held_out() -> Column:
    """One document in five, by a checksum of its id, is kept from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    found = predict(docs, train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
