"""Collocations against a plain count over made-up texts."""

import random
import re
from collections import Counter

import pytest

from loanbook.llm import phrases as ph

MARKS = r"[.,;:!?\x0A-\x0D]"


def plain_collocations(rows, min_count, max_words, covered_percent, top):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(MARKS, lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            own = counts.setdefault(lang or "und", Counter())
            own.update(tuple(words[i:i + k]) for k in range(1, max_words + 1) for i in range(len(words) - k + 1))
    result = set()
    for lang, own in counts.items():
        good = {p: a for p, a in own.items() if len(p) > 1 and a >= min_count}
        rows = []
        for p, a in good.items():
            inside = any(len(q) > len(p) and 100 * b >= covered_percent * a and any(q[i:i + len(p)] == p for i in range(len(q)))
                         for q, b in good.items())
            score, cut = min((1000 * a * totals[lang] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
            if not inside:
                rows.append((-score, -a, " ".join(p).encode(), own[p[:cut]], own[p[cut:]]))
        result |= {(lang, i + 1, p.decode(), -a, left, right, totals[lang], -score)
                   for i, (score, a, p, left, right) in enumerate(sorted(rows)[:top])}
    return result


@pytest.mark.parametrize("covered", [100, 60])
def test_collocations_equal_a_plain_count(spark, monkeypatch, covered):
    monkeypatch.setattr(ph, "BLOCK_BYTES", 3000)
    rng = random.Random(3)
    words = ["New", "york", "CITY", "é", "É", "the", "x\x1cy", "a", "𝔘", "of"]
    rows = [(rng.choice(["en", "de", None]), "".join(rng.choice(words) + rng.choice([" ", " ", "\t", "  ", ". ", "\n", ","])
                                                    for _ in range(rng.choice([0, 1, 30, 60])))) for _ in range(200)]
    rows += [("en", None), ("en", "New York City of the a " * 500), (None, "")] + [("de", "the new york city.")] * 40
    docs = spark.createDataFrame([(lang, text, 1) for lang, text in rows], "lang string, text string, n int").repartition(3)
    found = ph.mine_collocations(docs, min_count=12, max_words=4, covered_percent=covered, top=40).collect()
    assert {tuple(r) for r in found} == plain_collocations(rows, 12, 4, covered, 40)


def test_an_empty_table_has_no_collocations(spark):
    assert ph.mine_collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
