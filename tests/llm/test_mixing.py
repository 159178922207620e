"""Source targets, flows and the documents chosen for them, on made-up tables."""

import random

from loanbook.llm.mixing import cheapest_flow, mix_sources, source_targets, word_count


def test_targets_stop_at_the_cap_and_pass_the_excess_on():
    targets = source_targets({"b": 100, "a": 10, None: 90}, (5, 2, 1), 1.5, 2)
    assert targets == {"a": 20.0, "b": 280 * 2 / 3, None: 280 / 3}
    assert source_targets({"a": 0, "b": 10}, (5, 2), 1.5, 2) == {"a": 0.0, "b": 15.0}
    assert source_targets({}, (1,), 1.5, 2) == {}


def test_flow_repeats_as_little_as_the_quotas_allow():
    taken = cheapest_flow({("a",): 100, ("a", "b"): 50, ("b",): 10}, {"a": 120, "b": 60}, 2)
    assert sum(taken.values()) == 180
    assert taken[("a",)] in range(100, 121) and sum(min(t, w) for t, w in zip(taken.values(), (100, 50, 10))) == 160
    assert cheapest_flow({("a",): 5}, {"a": 100}, 2) == {("a",): 10}
    assert cheapest_flow({("a",): 5, (): 3}, {"b": 1}, 2) == {("a",): 0, (): 0}


def test_words_taken_meet_the_quotas_and_reruns_agree(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice([0, 3, 50, 900]), rng.choice([["a"], ["b"], ["a", "b"], [None]])) for i in range(400)]
    rows += [(400, None, ["a"]), (401, 10, None), (402, 7, ["unknown"]), (None, 5, ["b"])] + [(5, 40, ["b"])] * 3
    docs = spark.createDataFrame(rows, "doc_id long, size long, sources array<string>").selectExpr("*", "1 as _size", "2 as taken")
    quotas = {"a": 40_000, "b": 70_000, None: 5_000}
    mixed = mix_sources(docs, quotas).collect()
    assert len(mixed) == len(rows) and mixed[0]._size == 1
    assert all(0 <= r.taken <= 2 * (r["size"] or 0) for r in mixed)
    assert abs(sum(r.taken for r in mixed if r.sources == [None]) - 5_000) <= 3
    assert abs(sum(r.taken for r in mixed) - 115_000) <= 9
    assert all(r.taken == 0 for r in mixed if r.doc_id in (400, 401, 402))
    again = mix_sources(docs.repartition(7), quotas).collect()
    assert sorted(map(str, again)) == sorted(map(str, mixed))
    assert mix_sources(docs.limit(0), quotas).count() == 0


def test_words_are_runs_between_ascii_white_space(spark):
    texts = spark.createDataFrame([(" a b \n c\x1c ",), ("",), (None,), ("x " * 50_000,)], "t string")
    assert [r.n for r in texts.select(word_count(texts.t).alias("n")).collect()] == [2, 0, 0, 50_000]
