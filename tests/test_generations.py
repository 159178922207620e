"""Stream state keeps its totals and stays cheap to read, however many batches came."""

from pyspark.sql import functions as F

from loanbook.streaming.generations import FAN, add_batch, covering_parts, read_state


def test_every_batch_is_covered_once_by_few_parts():
    for batches in (1, 7, 8, 9, 63, 64, 65, 1000):
        held = [b for generation, last in covering_parts(batches) for b in range(last - FAN**generation + 1, last + 1)]
        assert sorted(held) == list(range(batches))
        assert len(covering_parts(batches)) <= 28


def test_totals_after_many_batches_and_a_replay(spark, tmp_path):
    def merge(rows):
        return rows.groupBy("key").agg(F.sum("n").alias("n"))

    def add(batch_id):
        rows = spark.createDataFrame([("all", 1), (f"even {batch_id % 2 == 0}", 10)], "key string, n long")
        add_batch(str(tmp_path), batch_id, {"counts": (rows, merge)})

    for batch_id in range(FAN + 2):
        add(batch_id)
    for batch_id in (FAN + 1, FAN - 1):
        add(batch_id)
    found = read_state(spark, str(tmp_path), {"counts": merge})["counts"]
    assert {r.key: r.n for r in found.collect()} == {"all": 10, "even True": 50, "even False": 50}
    assert len(covering_parts(FAN + 2)) == 3
