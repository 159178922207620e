"""Session helpers: recommended settings and the shared working folder.

Jobs that write (report packs, quarantine tables, intermediate tables, stream
checkpoints) put their output under the folder named by the session setting
``spark.checkpoint.dir``, which every executor must be able to reach. It is set
when the session is built; no job changes it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings that suit these jobs: adaptive execution coalesces small shuffle
#: partitions, converts joins to broadcast only when the measured side is
#: small, and splits skewed join partitions (the pooled master loan).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_local_session(app_name: str = "loanbook", cores: str = "*", shuffle_partitions: int = 8,
                        checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with the recommended settings (tests and benchmarks).

    ``checkpoint_dir`` is the working folder; leave it out where Spark's own
    defaults already name one.
    """
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The working folder that all executors share, from ``spark.checkpoint.dir``."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("build the session with spark.checkpoint.dir set to a folder that all executors share")
    return configured.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def save_step(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it from there.

    Later steps start from the files, so a lost executor costs no earlier work
    and nothing is computed twice. The table stays until its folder is deleted.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_keys(rows: DataFrame, keys: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Join ``rows`` to ``keys``, a table aggregated by the join columns, so that a hot key is split.

    Joined directly, the rows would follow the aggregation's partitioning, where
    adaptive execution cannot split a key that holds many of them. Saved first,
    the aggregate is an input like any other: it is broadcast when its measured
    size allows, and otherwise each crowded partition of ``rows`` is split.
    """
    return rows.join(save_step(keys, "join-keys"), on, how)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin rows over the cluster when ``df`` has fewer partitions than cores.

    Small inputs (a single Parquet row group, or a shuffle that adaptive
    execution coalesced into one partition) would otherwise run CPU-heavy
    row work such as text parsing or variant generation in one task. Large
    inputs already have enough partitions and are returned unchanged, so no
    shuffle is added at scale.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
