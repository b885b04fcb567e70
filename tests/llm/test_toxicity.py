import pyarrow as pa
import pytest
from conftest import data_dir

from qualstar.llm import toxicity
from qualstar.llm.language import held_out

UNTRAINED = toxicity.ToxicityModel(toxicity.known_words(), {}, toxicity.PRIOR)


def chances(*texts):
    return toxicity._probability(toxicity.findings(pa.array(texts, pa.string()), UNTRAINED), toxicity.PRIOR).tolist()


def test_clauses_decide_not_words():
    # Made-up sentences for the test.
    aimed, bare, denied, reported, next_clause = chances(
        "you are an idiot", "what an idiot", "you are not an idiot", "he said you are an idiot", "that was not all. you are an idiot"
    )
    assert aimed > bare > 0.5 > max(denied, reported) and next_clause > 0.5
    threat, lights, after = chances("I will kill you", "kill the lights", "Idiots? An idiot, you are!")
    assert threat > 0.5 > lights and after > 0.5


def test_composed_grammar_equals_a_cascade():
    cascade = [toxicity.negation(), toxicity.reported_speech(), toxicity.aiming()]
    for code in range(7**4):
        symbols = [code // 7**k % 7 for k in range(4)]
        state, got = 0, []
        for s in symbols:
            state, written = toxicity.GRAMMAR[state][s]
            got.append(written)
        for transducer in cascade:
            state, passed = 0, []
            for s in symbols:
                state, written = transducer[state][s]
                passed.append(written)
            symbols = passed
        assert got == symbols


def test_long_and_odd_texts_are_scored_alike(monkeypatch):
    texts = [None, "", " . ", "idiot", "x " * 5000 + "you idiot", "Ein Trottel!\nДурак ты", "idiot " * 3000]
    whole = chances(*texts)
    monkeypatch.setattr(toxicity, "SLICE_BYTES", 10)
    assert chances(*texts) == whole == [chances(t)[0] for t in texts]
    assert whole[0] == whole[1] == whole[2] < 0.5 < whole[3]


@pytest.mark.parametrize("scale", ["sf0.1"])
def test_held_out_accuracy(spark, scale):
    docs = spark.read.parquet(data_dir(scale) + "/documents.parquet")
    labels = spark.read.parquet(data_dir(scale) + "/labels.parquet")
    scored = toxicity.document_toxicity(spark, data_dir(scale))
    assert scored.count() == docs.count()
    rows = scored.where("held_out").join(labels, "doc_id").select("toxic", "predicted").collect()
    toxic = [r.predicted for r in rows if r.toxic == 1]
    clean = [r.predicted for r in rows if r.toxic == 0]
    assert sum(toxic) >= 0.85 * len(toxic) and sum(clean) <= 0.02 * len(clean)


def test_few_and_no_labels(spark):
    docs = spark.createDataFrame([(1, "you idiot", "x"), (2, None, "y"), (2, "fine", "z"), (None, "well", "z")], "doc_id long, text string, score string")
    for rows in ([], [(1, 1)], [(2, 0), (1, None), (9, 1)]):
        model = toxicity.train(docs, spark.createDataFrame(rows, "doc_id long, toxic int"))
        got = toxicity.score(docs, model).collect()
        assert len(got) == 4 and max(got, key=lambda r: r.score).doc_id == 1
    assert toxicity.score(docs.limit(0), model).collect() == []
    assert docs.where(held_out()).count() <= 4
