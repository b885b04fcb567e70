"""Packing tokenised documents into sequences of fixed length.

Documents are tokenised, closed with an end id and cut only where they exceed a sequence. The
pieces are then dealt at random into groups of bounded size, and each group is packed on its
own: best fit first, then a local search over the bins that are not full. It moves a piece, or
exchanges one or two pieces for one, whenever that raises the sum of squared fills. This drains
the emptier bins into the fuller ones until some are empty.
"""

from __future__ import annotations

import os
import string
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from qualstar.session import checkpoint_root, stored
from qualstar.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_ID = 1
#: Pieces packed together; a group leaves about one sequence partly empty.
GROUP_PIECES = 30_000
_TOKENIZER = "word_bpe_49k.json"
#: Words that a worker process remembers, give or take those of one batch.
_CACHED_WORDS = 1_600_000
_BATCH_CHARS = 1 << 21


class WordIds:
    """Ids of words as little-endian 32-bit integers, remembered per word.

    The tokenizer drops white space and never joins what it separates, so words can be encoded
    one by one. It also keeps letters apart from punctuation and gives each run of letters an id
    that ends it, so new words are encoded many at a time without what trails them.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.words: dict[str, bytes] = {}
        self.letters: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn_letters(self, runs: list[str]) -> None:
        for k in range(0, len(runs), 1000):
            part = runs[k : k + 1000]
            ids = self._encode(" ".join(part))
            ends = np.flatnonzero(self.last[ids]) + 1
            if len(ends) == len(part):
                held, stops = ids.tobytes(), (4 * ends).tolist()
                self.letters.update((run, held[a:b]) for run, a, b in zip(part, [0, *stops], stops))
            else:  # a letter that lower case turns into more than letters
                self.letters.update((run, self._encode(run).tobytes()) for run in part)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of every text."""
        if len(self.words) > _CACHED_WORDS:
            self.words.clear()
        if len(self.letters) > _CACHED_WORDS:
            self.letters.clear()
        split = [text.replace("\n", " ").split(" ") for text in texts]
        words = list(chain.from_iterable(split))
        found = list(map(self.words.get, words))
        missing = [k for k, ids in enumerate(found) if ids is None]
        new = {words[k] for k in missing}
        parts = {}
        for word in new:
            run = word.rstrip(string.punctuation)
            if run.isalpha():
                parts[word] = run.lower() if run.isascii() else run, word[len(run) :]
        self._learn_letters(list({run for run, _ in parts.values()}.difference(self.letters)))
        tails = {tail: self._encode(tail).tobytes() for tail in {tail for _, tail in parts.values()}}
        for word in new:
            if word in parts:
                run, tail = parts[word]
                self.words[word] = self.letters[run] + tails[tail]
            else:
                self.words[word] = self._encode(word).tobytes()
        for k in missing:
            found[k] = self.words[words[k]]
        ends = list(accumulate(map(len, split)))
        return [b"".join(found[a:b]) for a, b in zip([0, *ends], ends)]


_word_ids: dict[str, WordIds] = {}


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Tokenise every document, close it with `end_id` and cut it every `capacity` ids.

    `tokenizer` is the path of a tokenizer file that all executors can read. Returns doc_id,
    piece (from 0), start (ids of the document before the piece), length and ids (little-endian
    32-bit integers). A null or empty text is one piece holding only `end_id`.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _word_ids:  # kept by the worker process from task to task
            _word_ids[tokenizer] = WordIds(tokenizer)
        words = _word_ids[tokenizer]
        for batch in batches:
            doc_ids, texts = batch.column("doc_id").to_pylist(), batch.column("text")
            ends = np.cumsum(pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False))
            low = 0
            while low < len(doc_ids):
                done = ends[low - 1] if low else 0
                high = max(low + 1, int(np.searchsorted(ends, done + _BATCH_CHARS)))
                encoded = words.encode([text or "" for text in texts[low:high].to_pylist()])
                yield _pieces(
                    [
                        (doc_id, piece, at // 4, len(ids[at : at + 4 * capacity]) // 4, ids[at : at + 4 * capacity])
                        for doc_id, ids in zip(doc_ids[low:high], (ids + end for ids in encoded))
                        for piece, at in enumerate(range(0, len(ids), 4 * capacity))
                    ]
                )
                low = high

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}
    return pa.record_batch({k: pa.array(x, kind) for (k, kind), x in zip(kinds.items(), zip(*rows))})


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of piece numbers: the longest piece first, each into the fullest bin that takes it."""
    bins: list[list[int]] = []
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set if a bin has exactly r ids of room
    for k in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[k])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            into = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, into = capacity, len(bins)
            bins.append([])
        bins[into].append(k)
        if room > size:
            by_room.setdefault(room - size, []).append(into)
            rooms |= 1 << (room - size)
    return bins


def _exchange(full: list[int], low: list[int], room: int, lengths: np.ndarray) -> tuple[list[int], list[int]] | None:
    """The pieces to hand from `low` to `full` and back so that `full` gains most, within `room`."""
    best, found = 0, None
    sizes = sorted((int(lengths[k]), k) for k in low)
    plain = [s for s, _ in sizes]
    for back, returned in [(0, []), *((int(lengths[k]), [k]) for k in full)]:
        at = bisect_right(plain, back + room) - 1
        if at >= 0 and plain[at] - back > best:
            best, found = plain[at] - back, ([sizes[at][1]], returned)
        if returned:
            a, b = 0, len(sizes) - 1
            while a < b:  # two for one
                gain = plain[a] + plain[b] - back
                if gain > room:
                    b -= 1
                    continue
                if gain > best:
                    best, found = gain, ([sizes[a][1], sizes[b][1]], returned)
                a += 1
        if best == room:
            break
    return found


def improve(bins: list[list[int]], lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Drain the emptier of the underfull bins into the fuller ones until no exchange raises the
    sum of squared fills, or no fewer bins are possible."""
    fill = [int(lengths[b].sum()) for b in bins]
    least = -(-sum(fill) // capacity)
    done = [b for b, f in zip(bins, fill) if f == capacity]
    under = sorted((b for b, f in zip(bins, fill) if f < capacity), key=lambda b: int(lengths[b].sum()))
    while under and len(done) + len(under) > least:
        low = under.pop(0)
        for full in sorted(under, key=lambda b: -int(lengths[b].sum())):
            while low and (swap := _exchange(full, low, capacity - int(lengths[full].sum()), lengths)):
                given, returned = swap
                low[:] = [k for k in low if k not in given] + returned
                full[:] = [k for k in full if k not in returned] + given
            if not low:
                break
        if low:
            done.append(low)
        done += [b for b in under if lengths[b].sum() == capacity]
        under = sorted((b for b in under if lengths[b].sum() < capacity), key=lambda b: int(lengths[b].sum()))
    return done + under


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place every piece in a sequence of at most `capacity` ids.

    `pieces` needs doc_id, piece and length (1 to `capacity`); all other columns are kept. Adds
    sequence_id and offset, the piece's place in its sequence; the pieces of a sequence follow
    each other without gaps. Repeated rows are packed like any others.
    """
    checkpoint_root(pieces.sparkSession)
    pieces = pieces.checkpoint()
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def place(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece"], ignore_index=True)
        lengths = rows["length"].to_numpy()
        bins = improve(best_fit(lengths, capacity), lengths, capacity)
        order = np.concatenate([np.array(b) for b in bins])
        sequence = np.repeat(np.arange(len(bins)), [len(b) for b in bins])
        ends = np.cumsum(lengths[order])
        starts = ends - lengths[order]
        first = np.flatnonzero(np.append(True, np.diff(sequence) > 0))
        out = rows.iloc[order].reset_index(drop=True)
        out["sequence_id"] = (int(key[0]) << 32) + sequence
        out["offset"] = starts - starts[first][sequence]
        return out

    return (
        pieces.groupBy(F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).alias("pack_group"))
        .applyInPandas(place, schema)
    )


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents; per piece the checksum of its ids instead of the ids themselves."""
    packed = pack_texts(read_table(spark, data_dir, "documents"), tokenizer_dir)
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def pack_texts(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise documents and place their pieces in sequences: the columns of `token_pieces`, the
    ids among them, with those of `pack`. Documents may repeat. The folder of the tokenizer files
    defaults to the environment variable TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], _TOKENIZER)
    # Packing needs the lengths alone; the ids are joined to the places by a number of the row, as
    # the pieces of repeated documents share doc_id and piece.
    pieces = stored(token_pieces(docs, path).withColumn("_row", F.monotonically_increasing_id()), "token-pieces")
    placed = pack(pieces.drop("ids"))
    # The places are the small side: hashing them spares a sort of the ids.
    return placed.hint("shuffle_hash").join(pieces.select("_row", "ids"), "_row").drop("_row")
