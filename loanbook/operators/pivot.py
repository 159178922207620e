"""Pivots with totals: one-dimension group summaries, two-dimension crosstabs,
and TOTAL rows appended to report tables.

Group rows and the TOTAL row come from one ``rollup`` pass, and TOTAL
aggregates all input rows (not the group results). Crosstabs stay in long form,
one row for each pair, so they may have any number of columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.functions.amounts import with_amounts
from loanbook.functions.numeric import r2, ratio, round_half_even
from loanbook.operators.stats import exact_quantiles
from loanbook.session import save_step

TOTAL = "TOTAL"
BLANK = "(blank)"
AGGREGATES = ["sum", "average", "median", "count", "count_distinct", "minimum", "maximum"]
#: Parts into which a crosstab's column groups are dealt to pair them with its row groups.
PAIR_PARTS = 64


def _group_key(c: str) -> Column:
    return F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(BLANK))


def _prepare(df: DataFrame, dims: dict[str, str], value: str, aggregates: list[str]) -> DataFrame:
    """The dimensions under their new names with ``_raw`` and its parsed amount ``_v``, each cell parsed once."""
    if df.isEmpty():
        raise ValueError("no rows to summarise")
    for c in (*dims.values(), value):
        if c not in df.columns:
            raise ValueError(f"unknown column {c!r}")
    unknown = [a for a in aggregates if a not in AGGREGATES]
    if unknown:
        raise ValueError(f"unknown aggregates {unknown}")
    cells = df.select(*[_group_key(c).alias(name) for name, c in dims.items()], F.col(f"`{value}`").alias("_raw"))
    return save_step(with_amounts(cells, {"_v": "_raw"}), "pivot-cells")


def _plain(aggregates: list[str]) -> list[Column]:
    """Every one of ``aggregates`` but the median, over the columns of ``_prepare``."""
    exprs = {
        "sum": F.coalesce(r2(F.sum("_v")), F.lit(0.0)),
        # Summing in another order moves the last digits of a mean; half a cent must round alike all the same.
        "average": r2(F.round(F.avg("_v"), 9)),
        "count": F.count("_raw"),
        "count_distinct": F.countDistinct("_raw"),
        "minimum": r2(F.min("_v")),
        "maximum": r2(F.max("_v")),
    }
    return [exprs[a].alias(a) for a in aggregates if a != "median"]


def group_summary(df: DataFrame, group_by: str, value: str, aggregates: list[str] | None = None,
                  approx_median: bool = False) -> DataFrame:
    """Per group (null as ``(blank)``) and for all rows (``TOTAL``): the seven summaries of ``value``.

    Sum, average, median, minimum and maximum run over parsed amounts; count
    and count_distinct over the non-null raw values. The median is exact
    (:func:`loanbook.operators.stats.exact_quantiles`, which never gathers a
    large group in one task); ``approx_median`` uses ``percentile_approx``.
    """
    aggregates = aggregates or AGGREGATES
    prepared = _prepare(df, {"_g": group_by}, value, aggregates)
    # The grouping mark tells the row of all groups from a group that is itself named TOTAL.
    label = F.when(F.col("_t") == 1, F.lit(TOTAL)).otherwise(F.col("_g")).alias("_g")
    rolled = prepared.rollup("_g").agg(F.grouping("_g").alias("_t"), *_plain(aggregates)).withColumn("_g", label)
    if "median" in aggregates:
        if approx_median:
            med = prepared.rollup("_g").agg(F.percentile_approx("_v", 0.5, 100000).alias("m"), F.grouping("_g").alias("_t"))
            med = med.select(label, "_t", "m")
        else:
            mark = F.lit(0).cast("tinyint")
            med = exact_quantiles(prepared, ["_g"], "_v", [0.5]).select("_g", mark.alias("_t"), F.col("q0").alias("m")).unionByName(
                exact_quantiles(prepared, [], "_v", [0.5]).select(F.lit(TOTAL).alias("_g"), (mark + 1).cast("tinyint").alias("_t"), F.col("q0").alias("m")))
        rolled = rolled.join(med.select("_g", "_t", r2("m").alias("median")), ["_g", "_t"], "left")
    return rolled.select(F.col("_g").alias(group_by), (F.col("_t") == 1).alias("is_total"), *aggregates)


def every_pair(df: DataFrame, row: str, column: str) -> DataFrame:
    """Each value of ``row`` beside each value of ``column``.

    Every row value meets each part of the column values once, so the pairs are built in many tasks.
    """
    rows = df.select(row).distinct().withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PAIR_PARTS - 1))))
    columns = df.select(column).distinct().withColumn("_part", F.pmod(F.hash(column), F.lit(PAIR_PARTS)))
    return rows.join(columns, "_part").drop("_part")


def crosstab(df: DataFrame, row_dim: str, col_dim: str, value: str, aggregates: list[str] | None = None) -> DataFrame:
    """``aggregates`` of ``value`` (the sum unless given) for every pair of a row group and a column
    group, plus a TOTAL row per column group: (row_dim, col_dim, is_total, aggregates...).

    TOTAL rows aggregate the column's input rows, not its cells. Pairs without
    rows, and cells without a value to aggregate, hold 0. Aggregates are defined
    as in :func:`group_summary`.
    """
    if row_dim == col_dim:
        raise ValueError("the two dimensions must differ")
    aggregates = aggregates or ["sum"]
    prepared = _prepare(df, {"_r": row_dim, "_c": col_dim}, value, aggregates)

    def summarised(keys: list[str]) -> DataFrame:
        found = prepared.groupBy(*keys).agg(F.count("*").alias("_rows"), *_plain(aggregates))
        if "median" in aggregates:
            medians = exact_quantiles(prepared, keys, "_v", [0.5])
            found = found.join(medians.select(*keys, r2("q0").alias("median")), keys, "left")
        return found

    cells = every_pair(prepared, "_r", "_c").join(summarised(["_r", "_c"]), ["_r", "_c"], "left").withColumn("_total", F.lit(False))
    totals = summarised(["_c"]).withColumns({"_r": F.lit(TOTAL), "_total": F.lit(True)})
    shown = [F.col("_r").alias(row_dim), F.col("_c").alias(col_dim), F.col("_total").alias("is_total"),
             *[F.coalesce(F.col(a), F.lit(0)).alias(a) for a in aggregates]]
    return cells.select(*shown).unionByName(totals.select(*shown))


def with_total(df: DataFrame, label_col: str, sum_cols: list[str],
               ratios: dict[str, tuple[str, str, int]] | None = None) -> DataFrame:
    """Append a TOTAL row that sums ``sum_cols`` and recomputes each ratio
    ``name -> (numerator, denominator, places)`` from the totals."""
    ratios = ratios or {}
    totals = df.agg(*[F.sum(c).alias(c) for c in sum_cols])
    exprs = []
    for f in df.schema.fields:
        c = f.name
        if c == label_col:
            exprs.append(F.lit(TOTAL).alias(c))
        elif c in sum_cols:
            v = F.coalesce(F.col(c), F.lit(0))
            exprs.append((r2(v) if isinstance(f.dataType, T.DoubleType) else v).cast(f.dataType).alias(c))
        elif c in ratios:
            num, den, places = ratios[c]
            exprs.append(round_half_even(ratio(F.col(num), F.col(den)), places).alias(c))
        else:
            exprs.append(F.lit(None).cast(f.dataType).alias(c))
    base = df.withColumn("is_total", F.lit(False))
    total_row = totals.select(*exprs).withColumn("is_total", F.lit(True))
    ordered = [label_col, "is_total"] + [c for c in df.columns if c != label_col]
    return base.select(*ordered).unionByName(total_row.select(*ordered))
