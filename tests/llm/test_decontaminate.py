"""Benchmark passages in documents against a plain search, on made-up texts."""

import random
import re

from loanbook.llm.decontaminate import build_automaton, find_items, scan

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(text, items, size):
    words, hit, names = plain_words(text), set(), set()
    for name, item in items:
        known = plain_words(item)
        for i in range(max(1, len(known) - size + 1) if known else 0):
            window = known[i:i + size]
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    names.add(name)
    return len(words), len(hit), sorted(names)


def test_scan_equals_a_plain_search():
    rng = random.Random(3)
    words = ["ab", "é", "x1", "Ab", "ünï"]
    items = [(str(n), " ".join(rng.choices(words, k=rng.randint(0, 9)))) for n in range(12)]
    automaton = build_automaton(items, 4)
    for _ in range(300):
        text = "".join(w + rng.choice([" ", ", ", "\n--"]) for w in rng.choices(words, k=rng.randint(0, 40)))
        n, passages, names = scan(automaton, text)
        assert (n, sum(p["last"] - p["first"] + 1 for p in passages), names) == plain_search(text, items, 4)
        for p in passages:
            assert plain_words(text[p["start"]:p["end"]]) == plain_words(text)[p["first"]:p["last"] + 1]
            assert text[p["start"]:p["end"]] == text[p["start"]:p["end"]].strip(" ,-\n")


def test_blocks_of_items_give_the_same_result_and_odd_rows_are_defined(spark):
    rng = random.Random(4)
    words = ["one", "two", "three", "four"]
    items = [(n, " ".join(rng.choices(words, k=8))) for n in range(9)] + [(None, "one two"), (50, None), (51, ""), (8, "two two")]
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(30)] + [None, "", "?!", "one two " * 5000]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[0]])), "doc_id long, text string").withColumnRenamed("doc_id", "found")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = docs.withColumnRenamed("found", "n")
    whole = {r.n: r.found for r in find_items(docs, benchmark, window_words=5).collect()}
    assert {r.n: r.found for r in find_items(docs, benchmark, window_words=5, block_bytes=100).collect()} == whole
    known = [(str(n), t) for n, t in items if n is not None]
    for n, text in enumerate(texts[:-1]):
        assert (whole[n].n_words, whole[n].n_hit, whole[n]["items"]) == plain_search(text, known, 5)
    assert whole[30].n_words == 0 and whole[30].passages == [] and whole[33].n_words == 10_000
    nothing = find_items(docs, benchmark.limit(0)).collect()
    assert len(nothing) == len(texts) + 1 and not any(r.found.n_hit for r in nothing)
    assert find_items(docs.limit(0), benchmark).count() == 0
