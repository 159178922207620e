"""Exact quantiles without gathering a group's values into one task.

Linear interpolation between order statistics (rank ``p (n - 1)``, as numpy
and pandas do). Spark's exact ``percentile`` merges a map of all of a group's
distinct values in one place; here a ``percentile_approx`` sketch first
brackets each target rank (its rank error is at most ``n / accuracy``). All
values below a bracket become one row that holds their number, as do those
above it, so only the distinct values inside the bracket (about
``6 n / accuracy`` per group) are ranked to find the exact order statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 10_000
_MARGIN = 3.0


def exact_quantiles(df: DataFrame, keys: list[str], value: str, probs: list[float],
                    accuracy: int = ACCURACY) -> DataFrame:
    """(keys..., n, q0, q1, ...): exact interpolated quantiles of ``value`` per group.

    Null values and rows with a null key are ignored; a group without values has
    no row. Without ``keys`` all rows form one group, whose brackets are read
    first and enter the plan as constants.
    """
    vals = (df.select(*[F.col(f"`{c}`") for c in keys], F.col(f"`{value}`").cast("double").alias("_v"))
            .filter(F.col("_v").isNotNull()))
    edges = [min(max(p + side * _MARGIN / accuracy, 0.0), 1.0) for p in probs for side in (-1, 1)]
    stats = vals.groupBy(*keys).agg(F.count("*").alias("n"), F.percentile_approx("_v", edges, accuracy).alias("_edges"))
    if keys:
        marked = vals.join(stats, keys)
    else:
        n, found = stats.first()
        marked = vals.withColumns({"n": F.lit(n).cast("long"), "_edges": F.array(*map(F.lit, found or [0.0] * len(edges)))})
    brackets = F.array(*[F.struct(F.lit(i).alias("i"), F.col("_edges")[2 * i].alias("low"), F.col("_edges")[2 * i + 1].alias("high"))
                         for i in range(len(probs))])
    side = F.when(F.col("_v") < F.col("_b.low"), -1).when(F.col("_v") > F.col("_b.high"), 1).otherwise(0)
    counted = (marked.select(*keys, "n", "_v", F.explode(brackets).alias("_b"))
               .select(*keys, "n", "_v", F.col("_b.i").alias("_i"), side.alias("_side"))
               .groupBy(*keys, "n", "_i", "_side", F.when(F.col("_side") == 0, F.col("_v")).alias("_inside"))
               .agg(F.count("*").alias("_count"), F.when(F.col("_side") == 1, F.min("_v")).otherwise(F.max("_v")).alias("_v")))
    running = F.sum("_count").over(Window.partitionBy(*keys, "_i").orderBy("_side", "_inside"))
    ranked = counted.withColumn("_end", running - 1).withColumn("_start", F.col("_end") - F.col("_count") + 1)

    def at(i: int, rank: Column) -> Column:
        return F.max(F.when((F.col("_i") == i) & rank.between(F.col("_start"), F.col("_end")), F.col("_v")))

    quantiles = []
    for i, p in enumerate(probs):
        place = F.lit(p) * (F.col("n") - 1)
        lower, upper = at(i, F.floor(place)), at(i, F.ceil(place))
        # From the middle outwards, so that a median is the plain mean of its two values.
        off_middle = place - F.floor(place) - 0.5
        quantiles.append(((lower + upper) / 2 + off_middle * (upper - lower)).alias(f"q{i}"))
    return ranked.groupBy(*keys, "n").agg(*quantiles)
