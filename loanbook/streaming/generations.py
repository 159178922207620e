"""Per-batch state of a stream, merged into ever larger generations.

Every batch adds one small part to each table. Each time ``FAN`` parts of a
generation are complete, they are also written as one part of the next, so a
reader opens a number of parts that grows with the logarithm of the batches.
A part's place follows from its batch number alone: a batch that is replayed
after a failure writes the same parts again and changes nothing. Merged parts
stay on disk, since an earlier reader may still be using them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

#: Parts of one generation that make up a part of the next.
FAN = 8

Merge = Callable[[DataFrame], DataFrame]


def _part(state: str, table: str, generation: int, last: int) -> str:
    return f"{state}/{table}/generation={generation}/last={last}"


def add_batch(state: str, batch_id: int, tables: dict[str, tuple[DataFrame, Merge]]) -> None:
    """Store a batch's part of every table, with the generations that it completes, then mark the batch as done.

    ``tables`` maps each name to the batch's rows and to the function that merges rows of several batches.
    """
    for table, (rows, merge) in tables.items():
        spark = rows.sparkSession
        rows.write.mode("overwrite").parquet(_part(state, table, 0, batch_id))
        generation, width = 1, FAN
        while (batch_id + 1) % width == 0:
            step = width // FAN
            parts = [_part(state, table, generation - 1, batch_id - i * step) for i in range(FAN)]
            merge(spark.read.schema(rows.schema).parquet(*parts)).write.mode("overwrite").parquet(_part(state, table, generation, batch_id))
            generation, width = generation + 1, width * FAN
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{state}/done/{batch_id}")
    marker.getFileSystem(spark._jsc.hadoopConfiguration()).create(marker).close()


def covering_parts(batches: int) -> list[tuple[int, int]]:
    """The fewest parts (generation, last batch) that hold the first ``batches`` batches once each."""
    parts, generation = [], 0
    while batches:
        width = FAN ** generation
        while batches % (width * FAN):
            parts.append((generation, batches - 1))
            batches -= width
        generation += 1
    return parts


def read_state(spark: SparkSession, state: str, merges: dict[str, Merge]) -> dict[str, DataFrame]:
    """Every table of ``merges`` over all batches that are done."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{state}/done/*")
    done = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    batches = 1 + max((int(f.getPath().getName()) for f in done), default=-1)
    if not batches:
        raise FileNotFoundError(f"no batch has been stored in {state} yet")
    return {table: merge(spark.read.parquet(*[_part(state, table, *part) for part in covering_parts(batches)]))
            for table, merge in merges.items()}
