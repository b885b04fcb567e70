import os
import zlib
from collections import defaultdict

import numpy as np
from conftest import data_dir
from tokenizers import Tokenizer

import corpus_pipeline
from qualstar.llm import packing


def test_round_trip_on_documents(spark):
    """Every piece holds the ids of its place, and sequences are gapless, within bounds and few."""
    docs = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").select("doc_id", "text")
    odd = [(-1, None), (-2, ""), (-3, " \n "), (-4, "áb<|endoftext|>C d\te  f\r\ng it's x́ y"), (-5, "long " * 9000), (-6, "İstanbul ΟΔΟΣ οδος, ﬁn don't. 'tis l'été,' a,,b ½ x² 第一 end|")]
    docs = docs.union(spark.createDataFrame(odd, docs.schema))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    wanted = {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1] for r in docs.collect()}
    rows = packing.pack_texts(docs).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = wanted[r.doc_id][r.start : r.start + r.length]
        assert r.ids == np.array(ids, "<u4").tobytes()
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.piece, r.start, r.length))
    for doc_id, ids in wanted.items():
        at = 0
        for n, (piece, start, length) in enumerate(sorted(pieces[doc_id])):
            assert (piece, start) == (n, at)
            at += length
        assert at == len(ids)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 4096
    assert len(sequences) <= -(-sum(map(len, wanted.values())) // 4096) + 1


def test_last_stage_keeps_the_ids_of_repeated_documents(spark):
    docs = [(1, "one two three"), (2, "word " * 5000), (1, "one two three"), (2, "word " * 5000), (None, "no number")]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    sequences = defaultdict(dict)
    for r in corpus_pipeline.pack_sequences(spark, docs, "").collect():
        assert len(r.ids) == 4 * r.length and r.offset not in sequences[r.sequence_id]
        sequences[r.sequence_id][r.offset] = r.ids
    ids = np.frombuffer(b"".join(places[at] for places in sequences.values() for at in sorted(places)), "<u4")
    wanted = [i for r in docs.collect() for i in [*tokenizer.encode(r.text, add_special_tokens=False).ids, 1]]
    assert sorted(ids.tolist()) == sorted(wanted)


def test_checksums_of_documents(spark):
    path = data_dir("sf0.001")
    ids = packing.pack_texts(spark.read.parquet(path + "/documents.parquet")).collect()
    sums = {(r.doc_id, r.piece): r.ids_crc32 for r in packing.packed_documents(spark, path).collect()}
    assert sums == {(r.doc_id, r.piece): zlib.crc32(r.ids) for r in ids}


def test_local_search_empties_bins():
    lengths = np.array([6, 6, 5, 5, 4, 4, 3, 3, 2, 2])
    bins = packing.improve([[0], [1], [2], [3], [4], [5], [6, 7], [8, 9]], lengths, 10)
    assert sorted(k for b in bins for k in b) == list(range(10))
    assert len(bins) == 4 and all(lengths[b].sum() <= 10 for b in bins)


def test_empty_table(spark):
    assert packing.pack_texts(spark.createDataFrame([], "doc_id long, text string")).collect() == []
