"""Two-source reconciliation: match ledger receipts to bank statement lines by
reference, classify every reference, and explain the net difference.

Both sides are stacked into one (side, key, amount) table, so a single
aggregation on the key computes the per-side row counts and sums; partial
aggregation keeps a hot reference from overloading one task. Sums are taken
over whole millionths so they do not depend on the order rows arrive in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.functions.amounts import with_amounts
from loanbook.functions.numeric import r1, r2
from loanbook.functions.text import trim_unicode
from loanbook.session import join_keys

LEFT, RIGHT = "Ledger", "Statement"
MATCHED, MISMATCH, ONLY_LEFT, ONLY_RIGHT = "matched", "amount_mismatch", "only_left", "only_right"


def _micros(c: Column) -> Column:
    return F.rint(c * F.lit(1e6)).cast("decimal(28,0)")


def _from_micros(c: Column) -> Column:
    return c.cast("double") / F.lit(1e6)


def _side(df: DataFrame, key: str, amount: str, name: str) -> DataFrame:
    dtype = df.schema[amount].dataType
    raw = F.col(f"`{amount}`")
    if isinstance(dtype, T.NumericType) and not isinstance(dtype, T.BooleanType):
        parsed = raw.cast("double")
    else:
        parsed = raw.cast("string").try_cast("double")
    return df.select(F.lit(name).alias("side"), key_expr(F.col(f"`{key}`")).alias("key"), parsed.alias("amount"))


#: What the headers of a key and of an amount column contain.
KEY_HINTS, AMOUNT_HINTS = ("utr", "ref", "txn", "id"), ("amount", "amt")


def shared_column(left: DataFrame, right: DataFrame, hints: Sequence[str]) -> str:
    """The first column of ``left`` whose header contains one of ``hints``, ignoring case; ``right`` must have it too."""
    found = next((c for c in left.columns if any(h in c.lower() for h in hints)), None)
    if found is None:
        raise ValueError(f"no column header contains any of {list(hints)}")
    if found not in right.columns:
        raise ValueError(f"the right side has no column {found!r}")
    return found


def compare_amounts(left: DataFrame, right: DataFrame, key: str | None = None, amount: str | None = None,
                    tolerance: float = 1.0) -> tuple[DataFrame, DataFrame]:
    """One row per key on either side with both amounts and a status, and the left rows without a key.

    Without ``key`` or ``amount``, the columns are found from the left headers.
    Text amounts are read by the money grammar; a side's amount is the sum of
    its readable ones, null if there are none. Status is ``only_left``,
    ``only_right``, ``no_amount`` (on both sides, but without a left amount),
    ``matched`` or ``amount_mismatch``.
    """
    key = key or shared_column(left, right, KEY_HINTS)
    amount = amount or shared_column(left, right, AMOUNT_HINTS)

    def keyed(rows: DataFrame) -> DataFrame:
        return rows.withColumn("_key", key_expr(F.col(f"`{key}`")))

    def summed(rows: DataFrame, name: str) -> DataFrame:
        cells = with_amounts(keyed(rows).filter("_key is not null").select("_key", F.col(f"`{amount}`").alias("_raw")), {"_value": "_raw"})
        return cells.select("_key", F.lit(name).alias("_side"), _micros(F.col("_value")).alias("_u"))

    def side(name: str) -> list[Column]:
        own = F.col("_side") == name
        return [F.count_if(own).alias(f"_{name}_rows"), F.sum(F.when(own, F.col("_u"))).alias(f"_{name}")]

    both = summed(left, "left").unionByName(summed(right, "right")).groupBy("_key").agg(*side("left"), *side("right"))
    difference = r2(_from_micros(F.col("_left") - F.col("_right")))
    status = (F.when(F.col("_right_rows") == 0, ONLY_LEFT).when(F.col("_left_rows") == 0, ONLY_RIGHT)
              .when(F.col("_left").isNull(), "no_amount").when(F.abs(difference) <= tolerance, MATCHED).otherwise(MISMATCH))
    compared = both.select(F.col("_key").alias(key), r2(_from_micros(F.col("_left"))).alias("left_amount"),
                           r2(_from_micros(F.col("_right"))).alias("right_amount"), difference.alias("difference"), status.alias("status"))
    return compared, keyed(left).filter("_key is null").drop("_key")


def recon_prepare(left: DataFrame, right: DataFrame, key: str | None = None, amount: str | None = None,
                  left_name: str = LEFT, right_name: str = RIGHT,
                  right_key: str | None = None, right_amount: str | None = None) -> DataFrame:
    """Both sides as (side, key, amount): key trimmed (null when blank), amount numeric.

    Without ``key`` or ``amount``, the columns are found from the left headers.

    A null or non-numeric amount on either side is an error, raised before
    anything is matched; the check is one counting job over both sides.
    """
    key = key or shared_column(left, right, KEY_HINTS)
    amount = amount or shared_column(left, right, AMOUNT_HINTS)
    stacked = _side(left, key, amount, left_name).unionByName(
        _side(right, right_key or key, right_amount or amount, right_name))
    bad = stacked.agg(F.count_if(F.col("amount").isNull() | F.isnan("amount")).alias("n")).first()["n"]
    if bad:
        raise ValueError(f"{bad} reconciliation rows have a missing or non-numeric amount")
    return stacked


def key_totals(prepared: DataFrame, left_name: str = LEFT) -> DataFrame:
    """Per non-null key: rows and exact sums on each side (one shuffle for both sides)."""
    is_left = F.col("side") == left_name
    return (prepared.filter(F.col("key").isNotNull())
            .groupBy("key").agg(
                F.count_if(is_left).alias("left_rows"),
                F.count_if(~is_left).alias("right_rows"),
                F.sum(F.when(is_left, _micros(F.col("amount"))).otherwise(F.lit(0))).alias("_lu"),
                F.sum(F.when(~is_left, _micros(F.col("amount"))).otherwise(F.lit(0))).alias("_ru")))


def _classify(base: DataFrame, tolerance: float, keep: Sequence[str] = ()) -> DataFrame:
    """Status and rounded amounts from (key, left_rows, right_rows, _lu, _ru), after the columns to ``keep``."""
    diff = r2(_from_micros(F.col("_lu") - F.col("_ru")))
    both = (F.col("left_rows") > 0) & (F.col("right_rows") > 0)
    status = (F.when(both & (F.abs(diff) <= F.lit(float(tolerance))), MATCHED)
              .when(both, MISMATCH)
              .when(F.col("left_rows") > 0, ONLY_LEFT)
              .otherwise(ONLY_RIGHT))
    return base.select(*keep, "key", F.col("left_rows").cast("long"), F.col("right_rows").cast("long"),
                       r2(_from_micros(F.col("_lu"))).alias("left_amount"),
                       r2(_from_micros(F.col("_ru"))).alias("right_amount"),
                       diff.alias("difference"), status.alias("status"), "_lu", "_ru")


def _reconcile_base(prepared: DataFrame, tolerance: float, left_name: str) -> DataFrame:
    is_left = F.col("side") == left_name
    nulls = prepared.filter(F.col("key").isNull()).select(
        "key",
        F.when(is_left, 1).otherwise(0).cast("long").alias("left_rows"),
        F.when(is_left, 0).otherwise(1).cast("long").alias("right_rows"),
        F.when(is_left, _micros(F.col("amount"))).otherwise(F.lit(0)).alias("_lu"),
        F.when(is_left, F.lit(0)).otherwise(_micros(F.col("amount"))).alias("_ru"))
    return _classify(key_totals(prepared, left_name).unionByName(nulls), tolerance)


def key_expr(c: Column) -> Column:
    """A reconciliation key: trimmed text, NULL when blank."""
    k = trim_unicode(c.cast("string"))
    return F.when(k != "", k)


def side_totals(side: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """One side's (key, rows, sum_u) per non-null key, plus one row per null-key row.

    These totals merge by addition, so they can be kept per batch of a stream.
    With ``within``, each combination of those columns has totals of its own.
    """
    nonnull = (side.filter(F.col("key").isNotNull()).groupBy(*within, "key")
               .agg(F.count("*").alias("rows"), F.sum(_micros(F.col("amount"))).alias("sum_u")))
    nulls = side.filter(F.col("key").isNull()).select(
        *within, "key", F.lit(1).cast("long").alias("rows"), _micros(F.col("amount")).alias("sum_u"))
    return nonnull.unionByName(nulls)


def merge_totals(totals: DataFrame) -> DataFrame:
    """Add up side totals kept in pieces (null-key rows stay separate)."""
    nonnull = (totals.filter(F.col("key").isNotNull()).groupBy("key")
               .agg(F.sum("rows").alias("rows"), F.sum("sum_u").alias("sum_u")))
    return nonnull.unionByName(totals.filter(F.col("key").isNull()).select("key", "rows", "sum_u"))


def reconcile_totals(left: DataFrame, right: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """:func:`reconcile` from per-key side totals instead of rows."""
    stacked = (left.select("key", F.col("rows").alias("left_rows"), F.lit(0).cast("long").alias("right_rows"),
                           F.col("sum_u").alias("_lu"), F.lit(0).cast("long").alias("_ru"))
               .unionByName(right.select("key", F.lit(0).cast("long").alias("left_rows"),
                                         F.col("rows").alias("right_rows"), F.lit(0).cast("long").alias("_lu"),
                                         F.col("sum_u").alias("_ru"))))
    nonnull = (stacked.filter(F.col("key").isNotNull()).groupBy("key")
               .agg(*[F.sum(c).alias(c) for c in ("left_rows", "right_rows", "_lu", "_ru")]))
    base = nonnull.unionByName(stacked.filter(F.col("key").isNull()))
    return _classify(base, tolerance).drop("_lu", "_ru")


def refreshed_by_file(left: DataFrame, earlier: DataFrame, arrived: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """The reconciliation rows that each newly arrived file changes, as they stand once that file is in.

    ``left`` and ``earlier`` are side totals: of the other side, and of the files
    before these. ``arrived`` has side totals per ``file`` and its time ``landed``;
    files count in order of time and name. All files are handled at once: a key
    adds up its own files, so keys that no new file names cost nothing.
    """
    order = ["landed", "file"]
    so_far = Window.partitionBy("key").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    named = arrived.filter(F.col("key").isNotNull())
    known = earlier.filter(F.col("key").isNotNull()).join(named.select("key").distinct(), "key", "left_semi")
    before = known.groupBy("key").agg(F.sum("rows").alias("_rows"), F.sum("sum_u").alias("_sum"))
    other = left.filter(F.col("key").isNotNull()).select("key", F.col("rows").alias("_left"), F.col("sum_u").alias("_left_sum"))

    def plus(a: str, b: Column) -> Column:
        return F.coalesce(F.col(a), F.lit(0)) + b

    current = (named.join(before, "key", "left").join(other, "key", "left")
               .select(*order, "key", plus("_left", F.lit(0)).alias("left_rows"),
                       plus("_rows", F.sum("rows").over(so_far)).alias("right_rows"),
                       plus("_left_sum", F.lit(0)).alias("_lu"), plus("_sum", F.sum("sum_u").over(so_far)).alias("_ru")))
    nameless = arrived.filter(F.col("key").isNull()).select(
        *order, "key", F.lit(0).alias("left_rows"), F.col("rows").alias("right_rows"), F.lit(0).alias("_lu"), F.col("sum_u").alias("_ru"))
    return _classify(current.unionByName(nameless), tolerance, order).drop("_lu", "_ru")


def reconcile(prepared: DataFrame, tolerance: float = 1.0, left_name: str = LEFT) -> DataFrame:
    """One row per key on either side (and per null-key row) with counts, sums and status."""
    return _reconcile_base(prepared, tolerance, left_name).drop("_lu", "_ru")


def key_counts(prepared: DataFrame) -> DataFrame:
    """Per (side, non-null key): rows, exact sum and the smallest amount."""
    return (prepared.filter(F.col("key").isNotNull()).groupBy("side", "key")
            .agg(F.count("*").alias("n"), F.sum(_micros(F.col("amount"))).alias("_su"),
                 F.min("amount").alias("first_amount")))


def recon_duplicates(prepared: DataFrame) -> DataFrame:
    """Every row whose non-null key occurs on two or more rows of its own side.

    Repeated keys are found by an aggregation, and the rows are recovered with a
    semi join that splits a hot key (see ``join_keys``).
    """
    repeated = key_counts(prepared).filter(F.col("n") >= 2).select("side", "key")
    return join_keys(prepared, repeated, ["side", "key"], "left_semi").select("side", "key", "amount")


def recon_summary(prepared: DataFrame, reconciled: DataFrame, left_name: str = LEFT) -> DataFrame:
    """One row of class counts, duplicate rows per side, side totals, net difference and match rate."""
    is_left = F.col("side") == left_name
    totals = prepared.select(
        F.when(is_left, _micros(F.col("amount"))).alias("_lt"),
        F.when(~is_left, _micros(F.col("amount"))).alias("_rt"))
    classes = reconciled.select(F.col("status").alias("_status"))
    dups = (key_counts(prepared).filter(F.col("n") >= 2)
            .select(F.when(F.col("side") == left_name, F.col("n")).alias("_dl"),
                    F.when(F.col("side") != left_name, F.col("n")).alias("_dr")))
    stacked = totals.unionByName(classes, allowMissingColumns=True).unionByName(dups, allowMissingColumns=True)
    agg = stacked.agg(
        *[F.count_if(F.col("_status") == s).alias(s) for s in (MATCHED, MISMATCH, ONLY_LEFT, ONLY_RIGHT)],
        F.coalesce(F.sum("_dl"), F.lit(0)).alias("duplicate_rows_left"),
        F.coalesce(F.sum("_dr"), F.lit(0)).alias("duplicate_rows_right"),
        F.coalesce(F.sum("_lt"), F.lit(0)).alias("_lt"), F.coalesce(F.sum("_rt"), F.lit(0)).alias("_rt"))
    both = F.col(MATCHED) + F.col(MISMATCH)
    return agg.select(
        *[F.col(s).cast("long").alias(s) for s in (MATCHED, MISMATCH, ONLY_LEFT, ONLY_RIGHT)],
        F.col("duplicate_rows_left").cast("long"), F.col("duplicate_rows_right").cast("long"),
        r2(_from_micros(F.col("_lt"))).alias("left_total"),
        r2(_from_micros(F.col("_rt"))).alias("right_total"),
        r2(_from_micros(F.col("_lt") - F.col("_rt"))).alias("net_difference"),
        r1(F.when(both > 0, F.col(MATCHED) * 100.0 / both).otherwise(0.0)).alias("match_rate_pct"))


#: Cause labels, what each means, and the advice attached to it.
CAUSE_ADVICE = {
    "missing_in_statement": "Receipts booked in the ledger with no statement line: check unposted or bounced credits.",
    "missing_in_ledger": "Statement credits with no ledger entry: post the receipts or identify the payer.",
    "amount_mismatch": "References on both sides with different totals: look for short credits, charges or keying errors.",
    "duplicates": "References repeated on one side: check double postings and reversals before adjusting.",
}


def recon_root_causes(prepared: DataFrame, tolerance: float = 1.0, left_name: str = LEFT) -> DataFrame:
    """Up to four causes of the net difference with records, impact and share.

    Duplicates are reported as overlapping: their money already sits inside
    the per-key sums of the other causes.
    """
    base = _reconcile_base(prepared, tolerance, left_name)
    per_status = base.select(
        F.when(F.col("status") == ONLY_LEFT, F.col("_lu")).alias("_ol"),
        F.when(F.col("status") == ONLY_RIGHT, F.col("_ru")).alias("_or"),
        F.when(F.col("status") == MISMATCH, F.col("_lu") - F.col("_ru")).alias("_mm"),
        F.col("status").alias("_st"))
    dup = (key_counts(prepared).filter(F.col("n") >= 2)
           .select((F.col("n") - 1).alias("_dn"),
                   (F.when(F.col("side") == left_name, F.lit(1)).otherwise(F.lit(-1))
                    * (F.col("_su") - _micros(F.col("first_amount")))).alias("_dx")))
    agg = per_status.unionByName(dup, allowMissingColumns=True).agg(
        F.count_if(F.col("_st") == ONLY_LEFT).alias("n_ol"), F.sum("_ol").alias("i_ol"),
        F.count_if(F.col("_st") == ONLY_RIGHT).alias("n_or"), F.sum("_or").alias("i_or"),
        F.count_if(F.col("_st") == MISMATCH).alias("n_mm"), F.sum("_mm").alias("i_mm"),
        F.sum("_dn").alias("n_dup"), F.sum("_dx").alias("i_dup"))

    def cause(name, records, impact_u, overlapping):
        return F.struct(F.lit(name).alias("cause"), F.coalesce(records, F.lit(0)).cast("long").alias("records"),
                        r2(_from_micros(F.coalesce(impact_u, F.lit(0)))).alias("impact"),
                        F.lit(overlapping).alias("overlapping"), F.lit(CAUSE_ADVICE[name]).alias("advice"))

    causes = F.array(
        cause("missing_in_statement", F.col("n_ol"), F.col("i_ol"), False),
        cause("missing_in_ledger", F.col("n_or"), -F.col("i_or"), False),
        cause("amount_mismatch", F.col("n_mm"), F.col("i_mm"), False),
        cause("duplicates", F.col("n_dup"), F.col("i_dup"), True))
    listed = agg.select(F.inline(F.filter(causes, lambda c: c["records"] > 0)))
    total = F.sum(F.abs(F.col("impact"))).over(Window.partitionBy())
    return listed.select(
        "cause", "records", "impact",
        r1(F.when(total > 0, F.abs(F.col("impact")) * 100.0 / total).otherwise(0.0)).alias("share_pct"),
        "overlapping", "advice")


def recon_residual(summary: DataFrame, causes: DataFrame) -> DataFrame:
    """How much of the net difference the non-overlapping causes explain, and whether the rest matters."""
    stacked = summary.select(F.col("net_difference").alias("_net")).unionByName(
        causes.filter(~F.col("overlapping")).select(F.col("impact").alias("_imp")), allowMissingColumns=True)
    agg = stacked.agg(F.first("_net", ignorenulls=True).alias("net"),
                      r2(F.coalesce(F.sum("_imp"), F.lit(0.0))).alias("explained"))
    unexplained = r2(F.col("net") - F.col("explained"))
    flagged = F.abs(unexplained) > F.greatest(F.lit(0.01), F.lit(0.001) * F.abs(F.col("net")))
    narrative = F.when(
        flagged, F.format_string("%.2f of the net difference %.2f is not explained by missing or mismatched "
                                 "references; review the tolerated differences.", unexplained, F.col("net"))
    ).otherwise(F.format_string("The causes explain the net difference of %.2f; the remainder %.2f is within "
                                "tolerance.", F.col("net"), unexplained))
    return agg.select("net", "explained", unexplained.alias("unexplained"), flagged.alias("flagged"),
                      narrative.alias("narrative"))


def unmatched_keys(reconciled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Non-null keys present only on the left, and only on the right."""
    keys = reconciled.filter(F.col("key").isNotNull())
    return (keys.filter(F.col("status") == ONLY_LEFT).select("key"),
            keys.filter(F.col("status") == ONLY_RIGHT).select("key"))
