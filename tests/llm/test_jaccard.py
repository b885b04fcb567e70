import re

from qualstar.llm.jaccard import near_duplicates


def brute_force(rows, width=5, similarity=75):
    """Component of every document by comparing all pairs of shingle sets."""
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        grams = {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if len(words) >= width else {tuple(words)} - {()}
        sets[doc_id] = grams
    label = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {d: low if x == high else x for d, x in label.items()}
    return {d: (len(sets[d]), label[d]) for d in sets}


def odd_documents():
    """Texts made up for this test: chains of edits, copies, blanks and shared passages."""
    base = [f"w{i * 7919 % 1000}" for i in range(300)]
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "one two"), (5, "One  TWO"), (6, "ÉTÉ one two three four"), (7, "été one two three four")]
    rows += [(10 + k, " ".join(base[: 300 - 12 * k] + [f"x{k}y{i}" for i in range(12 * k)])) for k in range(12)]
    rows += [(40 + k, " ".join(base[100:160] + [f"u{k}v{i}" for i in range(40 + k)])) for k in range(12)]
    rows += [(60 + k, " ".join(base[k : k + 24 + k % 3])) for k in range(8)] + [(80 + k, "the same text " * 30) for k in range(5)]
    return rows


def test_matches_brute_force_on_odd_documents(spark):
    rows = odd_documents()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component_id string").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == brute_force(rows)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
