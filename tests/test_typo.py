"""Both typo searches equal a brute-force search over all key pairs."""

import difflib
import random

from loanbook.operators import typo


def _levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _keys():
    """Made-up references for the test: near copies with hyphens, typos, lower case and cuts."""
    rng = random.Random(7)
    base = ["".join(rng.choice("ABCDE0123456789") for _ in range(rng.randint(6, 14))) for _ in range(60)]
    left, right = [], []
    for k in base:
        left.append(k)
        op = rng.randint(0, 4)
        if op == 0:
            right.append(k[:3] + "-" + k[3:])
        elif op == 1:
            right.append(k[:-1] + rng.choice("XYZ"))
        elif op == 2:
            right.append(k.lower())
        elif op == 3:
            right.append(k[1:])
        else:
            right.append("".join(rng.choice("ABCDE0123456789") for _ in range(len(k))))
    right += ["UTR-" + "1" * 9, "", "Ā" + left[0][1:]]  # odd keys: shared prefix, empty, non-ASCII
    return left, right


def _best_by_ratio(left, right):
    expected = []
    for a in sorted({k for k in left if k}):
        scored = [(difflib.SequenceMatcher(None, a, b, autojunk=False).ratio(), b) for b in {k for k in right if k}]
        scored = [s for s in scored if s[0] >= 0.85]
        if scored:
            best = max(s for s, _ in scored)
            expected.append((-best, a, min(b for s, b in scored if s == best), round(best, 3)))
    return [(a, b, s) for _, a, b, s in sorted(expected)]


def _search(spark, left, right, limit):
    keys = [spark.createDataFrame([(k,) for k in side], "key string") for side in (left, right)]
    return [tuple(r) for r in typo.typo_pairs(*keys, 0.85, limit).collect()]


def test_ratio_search_equals_brute_force(spark):
    left, right = _keys()
    left, right = [*left, None, "", "A", "AB", "ABC"], [*right, None, "A", "BA", "ABCD"]
    expected = _best_by_ratio(left, right)
    assert sorted(_search(spark, left, right, None)) == sorted(expected)
    assert _search(spark, left, right, 5) == expected[:5]
    assert _search(spark, left, [], None) == []


def test_long_references_with_many_errors_equal_brute_force(spark):
    """Made-up references of 40 characters that share a bank code and a date, with up to six errors."""
    rng = random.Random(9)
    left = ["HDFCR520260630" + "".join(rng.choice("0123456789") for _ in range(26)) for _ in range(80)]
    right = []
    for key in left:
        chars = list(key)
        for _ in range(rng.randint(1, 8)):
            at = rng.randrange(len(chars))
            chars[at:at + rng.randint(0, 1)] = rng.choice(["", "7", "-"])
        right.append("".join(chars))
    expected = _best_by_ratio(left, right)
    assert len(expected) > 50
    assert sorted(_search(spark, left, right, None)) == sorted(expected)


def test_edit_search_equals_brute_force(spark):
    left, right = _keys()
    lk = spark.createDataFrame([(k,) for k in left], "key string")
    rk = spark.createDataFrame([(k,) for k in right], "key string")
    got = sorted(tuple(r) for r in typo.typo_pairs_edit(lk, rk, 2).collect())
    expected = []
    for a in sorted(set(left)):
        scored = [(_levenshtein(a, b), b) for b in set(right)]
        scored = [s for s in scored if 1 <= s[0] <= 2]
        if scored:
            d = min(s for s, _ in scored)
            expected.append((a, min(b for s, b in scored if s == d), d))
    assert got == sorted(expected)


def test_only_close_references_are_compared_when_all_are_alike(spark):
    """Made-up references of one bank and day: each has one partner that lacks a character."""
    left = [f"HDFCR20260630{i * 10_101:08d}" for i in range(300)]
    keys = spark.createDataFrame([(False, k, 21) for k in left] + [(True, k[:4] + k[5:], 20) for k in left], "right boolean, key string, size int")
    met = typo._meet_by_deletion(keys, {(False, 21, 1), (True, 20, 0)})
    assert sorted(map(tuple, met.collect())) == [(k, k[:4] + k[5:]) for k in left]
