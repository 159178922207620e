"""A key that holds most rows is split over tasks when the rows meet an aggregate."""

import pytest
from pyspark.sql import functions as F

from loanbook.operators.recon import recon_duplicates

SPLIT = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
         "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
         "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5", "spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def splitting(spark):
    before = {k: spark.conf.get(k, None) for k in SPLIT}
    for key, value in SPLIT.items():
        spark.conf.set(key, value)
    yield spark
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_a_hot_reference_is_split_when_duplicates_are_found(splitting):
    rows = splitting.range(0, 60_000, 1, 8).select(
        F.lit("ledger").alias("side"), F.when(F.col("id") % 3 > 0, F.lit("HOT")).otherwise(F.col("id").cast("string")).alias("key"),
        F.rand(1).alias("amount"))
    found = recon_duplicates(rows)
    assert len(found.collect()) == 40_000
    assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
