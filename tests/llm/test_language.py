import math
from collections import Counter, defaultdict

import pyarrow as pa
from conftest import data_dir

from qualstar.llm import language


def test_held_out_accuracy(spark):
    found = language.document_languages(spark, data_dir("sf0.01"))
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").select("doc_id", "lang", "text")
    rows = found.join(docs, "doc_id").where("held_out and lang_pred <> 'und' and lang is not null").collect()
    assert len(rows) > 150
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.98


def test_odd_texts_and_empty_training(spark):
    docs = spark.createDataFrame(
        [(1, None, None), (2, "", None), (3, "12 ... 34", "aa"), (4, "abab abab", "aa"), (5, "xyxy xyxy", "bb"), (6, "b", None)],
        "doc_id long, text string, lang string",
    )
    model = language.train(docs)
    got = {r.doc_id: r.lang_pred for r in language.predict(docs, model).collect()}
    assert got == {1: "und", 2: "und", 3: "und", 4: "aa", 5: "bb", 6: "aa"}
    none = language.predict(docs, language.train(docs.where("false"))).collect()
    assert {(r.lang_pred, r.score) for r in none} == {("und", 0.0)}
    assert language.predict(docs.where("false"), model).collect() == []


def test_code_lengths_match_a_context_tree(spark):
    """The sorted tables give the bits of a walk down a tree of counted contexts, per language."""
    # Texts made up for this test.
    texts = {"x": ["abracadabra, 42!", "abra cab 7", "Ça déjà été"], "y": ["щука і їжак 42", "cab été", "їжа"]}
    rows = [(i, t, lang) for lang in texts for i, t in enumerate(texts[lang], 10 * ord(lang))]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.languages == ["x", "y"]
    queries = ["cabbra 42", "щуки ïжак", "", "q", "été déjà — 77"]
    found = list(language._grams(pa.array(queries)))
    for k, lang in enumerate(model.languages):
        tree = defaultdict(Counter)
        for text in texts[lang]:
            data = b"   " + text.lower().encode()
            for i in range(3, len(data)):
                for n in range(4):
                    tree[data[i - n : i]][data[i]] += 1

        def bits(data, i):
            total = 0.0
            for n in (3, 2, 1, 0):
                seen = tree.get(data[i - n : i])
                if seen:
                    everything = sum(seen.values()) + len(seen)
                    if seen[data[i]]:
                        return total - math.log2(seen[data[i]] / everything)
                    total -= math.log2(len(seen) / everything)
            return total + 8

        wanted = [bits(b"   " + q.encode(), i + 3) for q in queries for i in range(len(q.encode()))]
        got = [x for grams, _ in found for x in list(language.code_lengths(grams, model))[k]]
        assert len(got) == len(wanted) and all(math.isclose(a, b, abs_tol=1e-9) for a, b in zip(got, wanted))


def test_related_languages_in_cyrillic(spark):
    """Sentences written for this test."""
    russian = [
        "Сегодня утром дети пошли в школу, а родители поехали на работу.",
        "Мы хотели купить хлеб и молоко, но магазин был уже закрыт.",
        "Эта книга лежит на столе, которую я читал вчера вечером.",
        "Летом здесь очень жарко, и все люди едут к морю.",
    ]
    ukrainian = [
        "Сьогодні вранці діти пішли до школи, а батьки поїхали на роботу.",
        "Ми хотіли купити хліб і молоко, але крамниця була вже зачинена.",
        "Ця книга лежить на столі, яку я читав учора ввечері.",
        "Влітку тут дуже спекотно, і всі люди їдуть до моря.",
    ]
    rows = [(i, t, "ru") for i, t in enumerate(russian)] + [(10 + i, t, "uk") for i, t in enumerate(ukrainian)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [(1, "Вчера дети читали книгу в школе."), (2, "Учора діти читали книгу в школі."), (3, "Люди едут на работу утром."), (4, "Люди їдуть на роботу вранці.")]
    found = language.predict(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {1: "ru", 2: "uk", 3: "ru", 4: "uk"}
