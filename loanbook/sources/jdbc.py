"""Relational sources: read a table in parallel ranges of a numeric key, and
load a DataFrame into a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def key_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict | None = None):
    """(min, max) of ``column``, computed by the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties or {}).first()
    return row[0], row[1]


def jdbc_scan(spark: SparkSession, url: str, table: str, column: str = "id", num_partitions: int = 8,
              properties: dict | None = None, schema: T.StructType | None = None) -> DataFrame:
    """Read ``table`` split into ``num_partitions`` ranges of ``column`` between its bounds.

    Every row is read exactly once: Spark's range predicates cover values
    below the lower and above the upper bound in the first and last ranges.
    With ``schema`` the columns are cast back to declared types.
    """
    props = dict(properties or {})
    lo, hi = key_bounds(spark, url, table, column, props)
    if lo is None:
        df = spark.read.jdbc(url, table, properties=props)
    else:
        df = spark.read.jdbc(url, table, column=column, lowerBound=int(lo), upperBound=int(hi) + 1,
                             numPartitions=max(1, int(num_partitions)), properties=props)
    if schema is None:
        return df
    by_upper = {c.upper(): c for c in df.columns}
    return df.select(*[df[by_upper.get(f.name.upper(), f.name)].cast(f.dataType).alias(f.name) for f in schema.fields])


def jdbc_load(df: DataFrame, url: str, table: str, mode: str = "overwrite", batch_size: int = 5000,
              properties: dict | None = None) -> None:
    """Write ``df`` into ``table`` in batches of ``batch_size`` rows per round trip."""
    df.write.option("batchsize", batch_size).jdbc(url, table, mode=mode, properties=properties or {})
