"""Repeated passages against a comparison of all windows, on made-up texts."""

import random

from loanbook.llm import repeats as rp


def plain_removal(rows, window):
    """Kept words and number of words for each row, by looking every window up in all documents."""
    place = {None: float("inf")}
    first = {}
    for doc, text in rows:
        words = (text or "").split()
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            first[key] = min(first.get(key, float("inf")), place.get(doc, doc))
    result = []
    for doc, text in rows:
        words = (text or "").split()
        drop = set()
        for i in range(len(words) - window + 1):
            if first[tuple(words[i:i + window])] < place.get(doc, doc):
                drop |= set(range(i, i + window))
        result.append((doc, len(words), len(drop), " ".join(w for i, w in enumerate(words) if i not in drop)))
    return result


def order(rows):
    return sorted(rows, key=repr)


def test_removal_equals_a_comparison_of_all_windows(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)] + ["É", "the", "The"]
    passages = [[rng.choice(vocabulary) for _ in range(n)] for n in (9, 10, 11, 25, 60, 200)] + [["same"] * 40]
    rows = []
    for doc in rng.sample(range(-50, 1000), 150):
        words = []
        for _ in range(rng.randint(0, 5)):
            words += [rng.choice(vocabulary) for _ in range(rng.randint(0, 20))]
            passage = rng.choice(passages)
            cut = rng.randint(0, 3)
            words += passage[cut:] if rng.random() < 0.7 else passage[:len(passage) // 2] + ["edit"] + passage[len(passage) // 2:]
        rows.append((doc, rng.choice([" ", "\n", "  "]).join(words)))
    rows += [(rows[3][0], rows[3][1]), (rows[4][0], rows[5][1]), (None, rows[6][1]), (None, rows[6][1]), (2000, None), (2001, "")]
    docs = spark.createDataFrame([(d, t, 1, "x") for d, t in rows], "doc_id long, text string, first int, source string").repartition(4)
    found = rp.remove_repeats(docs, window_words=10).collect()
    assert order((r.doc_id, r.n_words, r.n_removed, r.text) for r in found) == order(plain_removal(rows, 10))
    texts = {}
    for doc, text in rows:
        texts.setdefault(doc, []).append((text or "").split())
    for row in found:
        for p in row.passages:
            words = {tuple(t[p["first"]:p["first"] + p["n"]]) for t in texts[row.doc_id]}
            source = {tuple(t[p["source_first"]:p["source_first"] + p["n"]]) for t in texts[p["source"]]}
            assert p["n"] >= 10 and words & source


def test_text_ids_long_texts_and_empty_tables(spark):
    long_text = " ".join(f"word{i}" for i in range(60_000))
    docs = spark.createDataFrame([("a", long_text), ("b", "start " + long_text)], "name string, body string")
    found = {r.name: r for r in rp.remove_repeats(docs, "name", "body").collect()}
    assert found["a"].n_removed == 0 and found["b"].text == "start"
    assert [tuple(p) for p in found["b"].passages] == [(1, 60_000, "a", 0)]
    assert rp.remove_repeats(docs.limit(0), "name", "body").collect() == []
