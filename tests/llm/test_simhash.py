"""Near-duplicate groups against brute force, on made-up texts."""

import random

import numpy as np
from xxhash import xxh64_intdigest

from loanbook.llm import simhash as sh
from loanbook.llm.components import connected_components


def groups_by_brute_force(prints: dict[int, int], radius: int) -> dict[int, int]:
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= radius and group[a] > group[b]:
                    group[a], changed = group[b], True
    return group


def test_fingerprint_is_the_majority_of_each_hash_bit():
    text = "One\ttwo  THREE one two three É one"
    words = ["one", "two", "three", "one", "two", "three", "É", "one"]
    hashes = [xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(6)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert sh.simhash(text, 3) == expected
    assert sh.simhash("One two", 3) == xxh64_intdigest(b"one two", 42)
    assert sh.simhash(None, 3) == sh.simhash(" \n", 3) == 0


def test_bit_planes_find_every_close_pair_within_a_group():
    rng = random.Random(1)
    prints, groups = [], []
    for group in range(30):
        base = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 9, 40])):
            prints.append(base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))))
            groups.append(group)
    for radius in (0, 1, 2, 3, 5):
        first, second = sh.close_lanes(np.array(prints, np.uint64), np.array(groups), radius)
        expected = {(i, j) for i in range(len(prints)) for j in range(i + 1, len(prints))
                    if groups[i] == groups[j] and (prints[i] ^ prints[j]).bit_count() <= radius}
        assert set(zip(first.tolist(), second.tolist())) == expected


def test_links_connect_close_fingerprints_even_in_large_groups(spark, monkeypatch):
    monkeypatch.setattr(sh, "GROUP_ROWS", 20)
    monkeypatch.setattr(sh, "BLOCK_ROWS", 64)
    rng = random.Random(2)
    prints = {rng.getrandbits(64) for _ in range(100)}
    crowd = rng.getrandbits(64)
    prints |= {crowd ^ (rng.getrandbits(12) << 20) for _ in range(150)}
    for p in list(prints)[:60]:
        prints.add(p ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    ids = dict(enumerate(sorted(prints)))
    table = spark.createDataFrame([(int(np.uint64(p).astype(np.int64)),) for p in prints], "fingerprint long")
    found = connected_components(sh.fingerprint_links(table, 2)).collect()
    expected = groups_by_brute_force(ids, 2)
    component = {r.node % (1 << 64): r.component for r in found}
    for a in ids:
        for b in ids:
            together = component.get(ids[a], ids[a]) == component.get(ids[b], ids[b])
            assert together == (expected[a] == expected[b])


def test_odd_rows_have_defined_groups(spark):
    long_text = " ".join(f"word{i}" for i in range(30_000))
    rows = [(7, None, "x"), (3, "", "x"), (5, "same text here", "x"), (9, "same text here", "x"), (9, "same text here", "x"),
            (None, "same text here", "x"), (11, long_text, None), (12, long_text + " end", None), (20, "quite different words", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    found = sorted(((r.doc_id, r.component_id, r.fingerprint) for r in sh.near_duplicates(docs).collect()), key=str)
    assert [(d, c) for d, c, _ in found] == sorted(
        [(7, 3), (3, 3), (5, 5), (9, 5), (9, 5), (None, 5), (11, 11), (12, 11), (20, 20)], key=str)
    assert {f for d, _, f in found if d in (3, 7)} == {"0" * 16}
    assert sh.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(1, i) for i in range(2, 90)] + [(200, 200)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 1 for i in range(1, 90)}
