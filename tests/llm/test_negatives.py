"""Hard negatives against a comparison of all pairs, on made-up vectors."""

import math
import random

import pytest
from pyspark.sql import functions as F

from loanbook.llm import negatives as hn


def plain_negatives(rows, positives, negatives):
    good = [(i, label, [math.floor(256 * x) for x in vector]) for i, label, vector in rows
            if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)]
    result = []
    for a, (anchor, label, vector) in enumerate(good):
        if anchor % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, other)), i, other_label == label)
                        for b, (i, other_label, other) in enumerate(good) if a != b)
        for score, positive, _ in [s for s in scored if s[2]][:positives]:
            fitting = [(n, i) for n, i, same in scored if not same and 30 * -score <= 100 * -n <= 90 * -score][:negatives]
            result += [(anchor, positive, rank, i, -score, -n) for rank, (n, i) in enumerate(fitting, 1)]
    return sorted(result)


@pytest.mark.parametrize("size", [1.0, 2e6])
def test_negatives_equal_a_comparison_of_all_pairs(spark, monkeypatch, size):
    for name, value in (("TASK_QUERIES", 20), ("TASK_ROWS", 150), ("BLOCK", 16), ("CLUSTERS", 4)):
        monkeypatch.setattr(hn, name, value)
    rng = random.Random(4)
    centres = [[rng.gauss(0, size) for _ in range(6)] for _ in range(5)]
    rows = [(i, rng.randrange(3), [x + rng.gauss(0, size / 4) for x in rng.choice(centres)]) for i in range(400)]
    rows += [(1000 + i, 2, rows[10][2]) for i in range(60)]
    rows += [(rows[20][0], *rows[20][1:])] * 2 + [(30, 1, rows[3][2]), (2000, 1, [0.0] * 6), (2010, 1, [1.0, 2.0]), (2020, 1, [])]
    rows += [(None, 1, [1.0] * 6), (40, None, [1.0] * 6), (50, 1, None), (60, 1, [1.0, None]), (70, 1, [float("nan")]), (80, 2, [float("inf"), 1.0])]
    table = spark.createDataFrame([(*r, 7) for r in rows], "vec_id long, label int, embedding array<double>, row int").repartition(3)
    found = hn.mine_negatives(table, F.col("vec_id") % 10 == 0, positives=3, negatives=4).collect()
    assert sorted(tuple(r) for r in found) == plain_negatives(rows, 3, 4)


def test_without_anchors_or_rows_nothing_is_found(spark):
    table = spark.createDataFrame([(1, 1, [1.0])], "vec_id long, label int, embedding array<double>")
    assert hn.mine_negatives(table, F.lit(None).cast("boolean")).collect() == []
    assert hn.mine_negatives(table.limit(0), F.lit(True)).collect() == []
