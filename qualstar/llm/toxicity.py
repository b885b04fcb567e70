"""Toxicity by a weighted grammar of insulting and threatening clauses.

Words are first turned into a few symbols: insults (strong or mild), threats, targets, negations
and words that report speech. Small transducers then read the symbols of a clause and rewrite
them: an insult that is denied or only reported changes into another symbol, and one that meets a
target counts as aimed. The transducers are composed into one table, and only clauses that hold an
insult or a threat are read at all. The weights of what the grammar finds come from labelled documents.

Insults are mostly learned: word beginnings, and whole words, that labelled toxic documents use
far more often than clean ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualstar.llm.language import held_out
from qualstar.sources.tables import read_table

#: Labelled documents of each kind that the model is fitted on (about; picked by a hash of doc_id).
TRAINING_DOCUMENTS = 10_000
#: Insults are words that toxic documents use this many times as often; strong ones, that many times.
LEAST_RATIO, STRONG_RATIO = 8, 150
SHORTEST, LONGEST = 3, 10  # letters of a word beginning
SLICE_BYTES = 1 << 22

# Words known without labels, in English, German, French and Spanish.
INSULTS = "idiot moron imbecile scum bastard idioten trottel abschaum dummkopf connard abruti crétin idiota imbécil estúpido cabrón"
THREATS = "kill hurt murder stab strangle töten umbringen verprügeln tuer frapper égorger matar golpear degollar"
TARGETS = "you your yourself he she him her they them du dich dir ihr euch tu te toi vous tú ti usted ustedes"
NEGATIONS = "not no never isn aren wasn don doesn didn won nicht kein keine nie pas jamais nunca ni"
REPORTS = "said says called wrote claimed told sagte sagt nannte schrieb behauptete dit écrit appelé dijo dice llamó escribió"

PLAIN, STRONG, MILD, THREAT, TARGET, NEGATION, REPORT, END = range(8)
#: What the grammar writes: hits, the same hits when aimed at someone, and what does not count as one.
AIMED_STRONG, AIMED_MILD, AIMED_THREAT, AIM, DENIED, REPORTED = range(8, 14)
SYMBOLS = 14
HITS = (STRONG, MILD, THREAT)
AIMED = {STRONG: AIMED_STRONG, MILD: AIMED_MILD, THREAT: AIMED_THREAT}
NEGATED_WORDS = 3

#: Weights before any label is seen: bias, strong and mild hits, their density, aimed, denied or reported.
PRIOR = np.array([-4.0, 4.0, 1.0, 1.0, 1.0, 1.0, 0.0])

#: Next state and symbol written, by state and symbol read. A clause starts in state 0.
Transducer = list[list[tuple[int, int]]]


def negation() -> Transducer:
    """Hits within a few words after a negation are denied. The state counts the words left."""
    table = []
    for left in range(NEGATED_WORDS + 1):
        row = [(max(left - 1, 0), s) for s in range(SYMBOLS)]
        row[NEGATION] = (NEGATED_WORDS, NEGATION)
        if left:
            for s in HITS:
                row[s] = (left - 1, DENIED)
        table.append(row)
    return table


def reported_speech() -> Transducer:
    """Hits after a word that reports speech are reported."""
    before, after = ([(state, s) for s in range(SYMBOLS)] for state in (0, 1))
    before[REPORT] = (1, REPORT)
    for s in HITS:
        after[s] = (1, REPORTED)
    return [before, after]


def aiming() -> Transducer:
    """A hit is aimed when its clause has a target before or after it. State 1 has seen a target,
    2 an insult, 3 a threat, and 4 a hit with its target."""
    table = [[(state, s) for s in range(SYMBOLS)] for state in range(5)]
    table[0][TARGET], table[2][TARGET], table[3][TARGET] = (1, TARGET), (4, AIM), (4, AIMED_THREAT)
    for s in HITS:
        table[1][s] = table[4][s] = (4, AIMED[s])
    table[0][STRONG], table[0][MILD] = (2, STRONG), (2, MILD)
    table[0][THREAT] = table[2][THREAT] = (3, THREAT)
    return table


def compose(first: Transducer, second: Transducer) -> Transducer:
    """One transducer that writes what `second` makes of the output of `first`."""
    table = []
    for row in first:
        for other in second:
            table.append([(to * len(second) + other[s][0], other[s][1]) for to, s in row])
    return table


GRAMMAR = compose(compose(negation(), reported_speech()), aiming())


@dataclass
class ToxicityModel:
    """Symbols of whole words and of word beginnings, and the weights of what the grammar finds."""

    words: dict[str, int]
    beginnings: dict[str, int]
    weights: np.ndarray

    def symbol(self, word: str) -> int:
        found = self.words.get(word)
        if found is None:
            for n in range(SHORTEST, min(len(word), LONGEST) + 1):
                if word[:n] in self.beginnings:
                    return self.beginnings[word[:n]]
        return found or PLAIN


def known_words() -> dict[str, int]:
    lists = {STRONG: INSULTS, THREAT: THREATS, TARGET: TARGETS, NEGATION: NEGATIONS, REPORT: REPORTS}
    return {word: symbol for symbol, words in lists.items() for word in words.split()} | {".": END}


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Runs of whole texts of a few megabytes; a longer text comes alone."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    low = 0
    while low < len(texts):
        before = ends[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
        yield texts.slice(low, high - low)
        low = high


def findings(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """Per text the numbers that the weights apply to."""
    out = [np.zeros((0, len(PRIOR)))]
    for part in _slices(texts.cast(pa.large_string())):
        marked = pc.replace_substring_regex(pc.utf8_lower(part.fill_null("")), r"[.!?;\n]+", " . ")
        lists = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.replace_substring_regex(marked, r"[^\p{L}\p{N}.]+", " ")))
        words = lists.flatten().dictionary_encode()
        symbols = np.array([model.symbol(w) for w in words.dictionary.to_pylist()], np.int8)[words.indices.to_numpy()]
        starts = np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy()))
        n_words = np.maximum(np.diff(np.append(0, np.cumsum(symbols != END))[starts]), 1)

        counts = np.zeros((len(part), SYMBOLS))
        bounds = np.union1d(starts, np.flatnonzero(symbols == END))
        hits = np.flatnonzero((symbols >= STRONG) & (symbols <= THREAT))
        for k in np.unique(np.searchsorted(bounds, hits, side="right") - 1).tolist():
            found = counts[np.searchsorted(starts, bounds[k], side="right") - 1]
            state = 0
            for s in symbols[bounds[k] : bounds[k + 1]].tolist():
                state, written = GRAMMAR[state][s]
                found[written] += 1
        # A threat counts when it is aimed; "kill the lights" is none.
        strong = counts[:, STRONG] + counts[:, AIMED_STRONG] + counts[:, AIMED_THREAT]
        mild = counts[:, MILD] + counts[:, AIMED_MILD]
        aimed = counts[:, AIMED_STRONG] + counts[:, AIMED_THREAT] + counts[:, AIMED_MILD] + counts[:, AIM]
        excused = counts[:, DENIED] + counts[:, REPORTED]
        columns = [strong, mild, 100 * strong / n_words, 100 * mild / n_words, aimed, excused]
        out.append(np.column_stack([np.ones(len(part)), *map(np.log1p, columns)]))
    return np.concatenate(out)


def _probability(found: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip((found * weights).sum(axis=1), -30, 30)))


def fit_weights(found: np.ndarray, toxic: np.ndarray, each: np.ndarray) -> np.ndarray:
    """Logistic regression; `each` says how many documents a row stands for. Few rows leave the
    weights near their values without labels."""
    weights = PRIOR.copy()
    for _ in range(30):
        p = _probability(found, weights)
        slope = found.T @ (each * (toxic - p)) - 0.1 * (weights - PRIOR)
        bend = (found * (each * p * (1 - p))[:, None]).T @ found + 0.1 * np.eye(len(weights))
        weights = weights + np.clip(np.linalg.solve(bend, slope), -2, 2)
    return weights


def learn_insults(labelled: DataFrame) -> tuple[dict[str, int], dict[str, int]]:
    """Words and word beginnings that toxic documents use far more often, from text and toxic.
    A word counts once per document, so that one document repeating itself does not decide."""
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))
    uses = labelled.select("toxic", F.explode(words).alias("word")).groupBy("word")
    uses = uses.agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("clean")).where(F.length("word") >= SHORTEST)
    total = uses.agg(F.sum("toxic"), F.sum("clean")).first()
    documents = labelled.where("toxic = 1").count()
    if not total[0] or not total[1]:
        return {}, {}
    cut = F.transform(F.sequence(F.lit(SHORTEST), F.least(F.length("word"), F.lit(LONGEST))), lambda n: F.substring("word", F.lit(1), n))
    # A whole word is marked by a space, which makes it one letter longer than its last beginning.
    beginnings = uses.select("toxic", "clean", F.explode(F.concat(cut, F.array(F.concat("word", F.lit(" "))))).alias("start"))
    ratio = (F.sum("toxic") + 0.5) / (F.sum("clean") + 0.5) * (total[1] / total[0])
    telling = beginnings.groupBy("start").agg(F.sum("toxic").alias("n"), ratio.alias("ratio"))
    rows = telling.where((F.col("n") >= max(5, 0.015 * documents)) & (F.col("ratio") >= LEAST_RATIO)).collect()
    # At most one row for every (document, word) pair in 1.5 % of the toxic documents fitted on.

    # "tra" is no insult if nearly all its uses are "trash": keep the longest beginning that explains them.
    longer = {}
    for r in rows:
        longer[r.start[:-1]] = max(longer.get(r.start[:-1], 0), r.n)
    closed = {r.start: STRONG if r.ratio >= STRONG_RATIO else MILD for r in rows if longer.get(r.start, 0) < 0.9 * r.n}
    first = {s: kind for s, kind in closed.items() if not any(s[:n] in closed for n in range(SHORTEST, len(s)))}
    return {s[:-1]: kind for s, kind in first.items() if s[-1] == " "}, {s: kind for s, kind in first.items() if s[-1] != " "}


def train(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Fit the model to `docs` (doc_id, text) by `labels` (doc_id, toxic: 1 or 0, others ignored).
    About `documents` of each kind are used. Without labels, only the words known beforehand count."""
    known = labels.select("doc_id", F.col("toxic").cast("int")).where("toxic in (0, 1)")
    sizes = {r.toxic: r.n for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    parts = {kind: min(1.0, documents / n) for kind, n in sizes.items()}
    share = F.when(F.col("toxic") == 1, parts.get(1, 1.0)).otherwise(parts.get(0, 1.0))
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    # Broadcast: about `documents` ids of each kind.
    rows = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(picked), "doc_id").select("text", "toxic")
    rows = rows.where("text is not null").persist()
    words, beginnings = learn_insults(rows)
    model = ToxicityModel(words | known_words(), beginnings, PRIOR)
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def collect_findings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = findings(batch.column("text"), shared.value)
            yield pa.record_batch({"toxic": batch.column("toxic"), "found": pa.array(list(found), pa.list_(pa.float64()))})

    sample = rows.mapInArrow(collect_findings, "toxic int, found array<double>").toPandas()
    rows.unpersist()
    if len(sample):
        toxic = sample["toxic"].to_numpy(np.float64)
        each = np.where(toxic == 1, 1 / parts.get(1, 1.0), 1 / parts.get(0, 1.0))
        model.weights = fit_weights(np.stack(sample["found"].to_numpy()), toxic, each)
    return model


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per document doc_id, score (0 to 1, the chance that it is toxic) and predicted (1 from 0.5).

    Whole texts count, however long. A null or empty text scores like one without insults. Equal
    texts have equal scores, repeated rows are scored each, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chance = _probability(findings(batch.column("text"), shared.value), shared.value.weights)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": chance, "predicted": (chance >= 0.5).astype(np.int32)})

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(judge, "doc_id long, score double, predicted int")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = train(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    return score(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
