"""Writing results: one table, a pack of named sections with a manifest, a
split by column value, and loads into catalog tables.

Row counts are taken by an ``Observation`` on the write itself, so a section
is computed once whether or not its count is reported.
"""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FORMATS = ("parquet", "csv", "json")


def _flatten_for_csv(df: DataFrame) -> DataFrame:
    """CSV holds only scalars: arrays, maps and structs are written as JSON text."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            c = F.to_json(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def export_result(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> int:
    """Write one result with its header (CSV) or schema (Parquet, JSON); returns its row count.

    By default an existing target is an error rather than replaced.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}; choose from {FORMATS}")
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if fmt == "csv":
        _flatten_for_csv(observed).write.mode(mode).option("header", True).csv(path)
    elif fmt == "json":
        observed.write.mode(mode).json(path)
    else:
        observed.write.mode(mode).parquet(path)
    return int(obs.get["rows"])


def write_sections(sections: list[tuple[str, DataFrame]], folder: str, fmt: str = "parquet",
                   parallel: int = 4) -> list[tuple[str, int]]:
    """Write each named section to ``folder/<position>_<name>``; returns (name, rows) in order.

    Sections are independent Spark jobs, so up to ``parallel`` of them are
    submitted at once from driver threads; small sections then share the
    cluster instead of waiting for each other.
    """
    def write(item):
        position, (name, df) = item
        return name, export_result(df, os.path.join(folder, f"{position:02d}_{name}"), fmt)

    items = list(enumerate(sections, start=1))
    if parallel <= 1 or len(items) <= 1:
        return [write(i) for i in items]
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        return list(pool.map(write, items))


def split_by_column(df: DataFrame, column: str, folder: str) -> DataFrame:
    """Write one output folder per distinct value of ``column`` (exact text; NULL is its own group).

    The partition folder is named from the value with a ``v:`` prefix, so an
    empty string and NULL stay apart. Rows are gathered by value before the write,
    so a small group is one file and a large one a few of even size. Returns
    (value, rows) per group, counted from the row counts that the files record.
    """
    value = F.col(f"`{column}`")
    key = F.when(value.isNotNull(), F.concat(F.lit("v:"), value.cast("string")))
    (df.withColumn("split_value", key).hint("rebalance", "split_value")
     .write.mode("errorifexists").partitionBy("split_value").parquet(folder))
    written = df.sparkSession.read.schema("split_value string").parquet(folder)
    return written.groupBy("split_value").agg(F.count("*").alias("rows")).select(
        F.substring("split_value", 3, 2**31 - 1).cast(df.schema[column].dataType).alias(column), "rows")


LOAD_MODES = {"replace": "overwrite", "append": "append", "fail": "errorifexists"}


def load_table(spark: SparkSession, df: DataFrame, table: str, mode: str = "replace") -> DataFrame:
    """Load ``df`` into a catalog table, replacing, appending, or failing when it exists.

    Returns (table_name, mode, rows_loaded).
    """
    if mode not in LOAD_MODES:
        raise ValueError(f"unknown mode {mode!r}; choose from {sorted(LOAD_MODES)}")
    if mode == "fail" and spark.catalog.tableExists(table):
        raise ValueError(f"table {table!r} already exists")
    obs = Observation(f"load_{uuid.uuid4().hex[:8]}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(LOAD_MODES[mode]).saveAsTable(table)
    return spark.createDataFrame([(table, mode, int(obs.get["rows"]))],
                                 "table_name string, mode string, rows_loaded bigint")


def ensure_database(spark: SparkSession, name: str, location: str) -> None:
    """A database whose tables live under ``location`` (a shared folder)."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
