"""Compare two extracts of the same table by a key: rows on one side only and
changed cells for keys on both sides.

Keys compare exactly as stored. Rows with a null key are ignored, exact
repeated rows count once, and a key carrying two different rows on one side
is an error. Cells compare after trimming white space, case-sensitively,
with NULL equal to NULL and different from every string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.text import trim_unicode


def distinct_keyed(df: DataFrame, key: str) -> DataFrame:
    """Distinct rows with a non-null key; raises when one key has two different rows."""
    rows = df.filter(F.col(f"`{key}`").isNotNull()).dropDuplicates()
    clash = rows.groupBy(f"`{key}`").count().filter(F.col("count") > 1).limit(1).collect()
    if clash:
        raise ValueError(f"key {clash[0][0]!r} has more than one distinct row on one side")
    return rows


def diff_rows(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """(side, row...) for keys present on only one side."""
    lk = left.select(F.col(f"`{key}`").alias("_k"))
    rk = right.select(F.col(f"`{key}`").alias("_k"))
    only_left = left.join(rk, F.col(f"`{key}`") == F.col("_k"), "left_anti")
    only_right = right.join(lk, F.col(f"`{key}`") == F.col("_k"), "left_anti")
    return (only_left.select(F.lit("left").alias("side"), *[F.col(f"`{c}`") for c in left.columns])
            .unionByName(only_right.select(F.lit("right").alias("side"), *[F.col(f"`{c}`") for c in right.columns])))


def diff_cells(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """(key, column_name, left_value, right_value) for every changed shared cell."""
    shared = [c for c in left.columns if c != key and c in right.columns]
    l = left.select(F.col(f"`{key}`").alias("_k"), *[F.col(f"`{c}`").alias(f"l{i}") for i, c in enumerate(shared)])
    r = right.select(F.col(f"`{key}`").alias("_k"), *[F.col(f"`{c}`").alias(f"r{i}") for i, c in enumerate(shared)])
    joined = l.join(r, "_k", "inner")
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"l{i}").cast("string").alias("left_value"),
                               F.col(f"r{i}").cast("string").alias("right_value"))
                      for i, c in enumerate(shared)])
    exploded = joined.select(F.col("_k").alias(key), F.inline(cells))
    changed = ~trim_unicode(F.col("left_value")).eqNullSafe(trim_unicode(F.col("right_value")))
    return exploded.filter(changed)
