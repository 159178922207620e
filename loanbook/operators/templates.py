"""One-click MIS templates over raw loan exports.

An export is first mapped onto role columns (:func:`conform`): roles are
found from the stripped, lower-cased headers by hint, exact matches before
substring matches; money passes through the amount grammar and missing
numbers become 0, missing text takes a default label. The template sections
are then single aggregations. Totals come from ``rollup``, so each group row
and the TOTAL row are produced by one pass, and ratios in a TOTAL row are
recomputed from the totals rather than added up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.amounts import parse_amount, with_amounts
from loanbook.functions.dates import parse_export_timestamp, trimmed_text
from loanbook.functions.numeric import pct, r0, r1, r2, ratio
from loanbook.operators.cleaning import drop_blank_rows

TOTAL = "TOTAL"

#: Role hints per template, in the order they are tried. Number roles parse
#: as amounts; text roles keep the stored text; dpd becomes a whole number.
TEMPLATE_ROLES = {
    "daily_disbursement": {
        "amount": ["loan_amount", "disbursed_amount", "principal", "amount"],
        "branch": ["branch", "city", "region", "location"],
        "product": ["product", "scheme", "loan_type"],
        "date": ["disbursed_date", "disbursal", "date"],
    },
    "collection_dpd": {
        "dpd": ["dpd", "past_due", "overdue_days"],
        "outstanding": ["outstanding", "balance", "pos"],
        "branch": ["branch", "city", "region"],
        "due": ["emi_due", "amount_due", "demand"],
        "paid": ["emi_paid", "amount_paid", "collected"],
    },
    "portfolio_health": {
        "outstanding": ["outstanding", "balance", "pos", "loan_amount", "principal"],
        "dpd": ["dpd", "past_due"],
        "branch": ["branch", "city", "region"],
        "product": ["product", "scheme", "loan_type"],
        "name": ["customer_name", "name", "borrower"],
        "id": ["loan_id", "account", "id"],
    },
}
REQUIRED_ROLES = {"daily_disbursement": "amount", "collection_dpd": "dpd", "portfolio_health": "outstanding"}

#: Every role of the three templates, used to conform an export once for all of them.
ALL_ROLES = {
    "id": ["loan_id", "account", "id"],
    "name": ["customer_name", "name", "borrower"],
    "branch": ["branch", "city", "region", "location"],
    "product": ["product", "scheme", "loan_type"],
    "date": ["disbursed_date", "disbursal", "date"],
    "amount": ["loan_amount", "disbursed_amount", "principal", "amount"],
    "outstanding": ["outstanding", "balance", "pos"],
    "due": ["emi_due", "amount_due", "demand"],
    "paid": ["emi_paid", "amount_paid", "collected"],
    "dpd": ["dpd", "past_due", "overdue_days"],
}
NUMBER_ROLES = ["amount", "outstanding", "due", "paid", "dpd"]
TEXT_DEFAULTS = {"branch": "(all)", "product": "(all)", "name": "(unknown)", "id": "—"}


def find_role(columns: list[str], hints: list[str]) -> str | None:
    """The column for a role: first an exact header match, then a substring match."""
    norm = [(c, c.strip().lower()) for c in columns]
    for hint in hints:
        for c, n in norm:
            if n == hint:
                return c
    for hint in hints:
        for c, n in norm:
            if hint in n:
                return c
    return None


def conform(df: DataFrame, roles: dict[str, list[str]] | None = None, keep: list[str] | None = None,
            required: str | None = None) -> DataFrame:
    """Project an export onto role columns (id, name, branch, product, date, amount,
    outstanding, due, paid, dpd, as far as ``roles`` names them)."""
    roles = roles or ALL_ROLES
    found = {role: find_role(df.columns, hints) for role, hints in roles.items()}
    if required and found.get(required) is None:
        raise ValueError(f"no column found for the required role {required!r}")
    numbers = {f"__role_{r}": found[r] for r in NUMBER_ROLES if r in roles and found[r] is not None}
    parsed = with_amounts(df, numbers)
    out: list[Column] = [F.col(f"`{c}`") for c in (keep or [])]
    for role in ["id", "name", "branch", "product", "date", "amount", "outstanding", "due", "paid", "dpd"]:
        if role not in roles:
            continue
        src = found[role]
        if role in NUMBER_ROLES:
            value = F.coalesce(F.col(f"__role_{role}"), F.lit(0.0)) if src else F.lit(0.0)
            if role == "dpd":
                value = F.coalesce(value.try_cast("int"), F.lit(0))
            out.append(value.alias(role))
        elif role == "date":
            out.append((F.col(f"`{src}`").cast("string") if src else F.lit(None).cast("string")).alias("date"))
        else:
            text = F.col(f"`{src}`").cast("string") if src else F.lit(None).cast("string")
            out.append(F.coalesce(text, F.lit(TEXT_DEFAULTS[role])).alias(role))
    return parsed.select(*out)


def template_input(exports: DataFrame, data_columns: list[str]) -> DataFrame:
    """Template input: blank rows dropped."""
    return drop_blank_rows(exports, data_columns)


def _rollup(df: DataFrame, dim: str, *aggs: Column, keys: list[str] | None = None) -> DataFrame:
    """One row per value of ``dim`` plus a TOTAL row (``is_total``), per group of ``keys``.

    Without keys this is one ``rollup``; with keys, grouping sets (keys, dim)
    and (keys) give each group's rows and its own TOTAL in the same pass.
    """
    keys = keys or []
    if keys:
        rolled = df.groupingSets([[*keys, dim], keys], *keys, dim).agg(*aggs, F.grouping(dim).alias("_g"))
    else:
        rolled = df.rollup(dim).agg(*aggs, F.grouping(dim).alias("_g"))
    return rolled.withColumns({
        "is_total": F.col("_g") == 1,
        dim: F.when(F.col("_g") == 1, F.lit(TOTAL)).otherwise(F.col(dim)),
    }).drop("_g")


def top_k_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int, salt_buckets: int = 16) -> DataFrame:
    """The first ``k`` rows of each group of ``keys`` under ``order``.

    Rows are first ranked within (group, salt) pieces, keeping ``k`` per
    piece, then the survivors (at most ``salt_buckets * k`` per group) are
    ranked again; a large group is never sorted in one task.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), F.lit(salt_buckets)))
    first = salted.withColumn("_r", F.row_number().over(Window.partitionBy(*keys, "_salt").orderBy(*order)))
    kept = first.filter(F.col("_r") <= k).drop("_r", "_salt")
    second = kept.withColumn("_r", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return second.filter(F.col("_r") <= k).drop("_r")


def disbursement_by_branch(conformed: DataFrame, keys: list[str] | None = None) -> DataFrame:
    rolled = _rollup(conformed, "branch", F.sum("amount").alias("d"), F.count("*").alias("loans"), keys=keys)
    return rolled.select(*(keys or []), "branch", "is_total", r2("d").alias("disbursed"), "loans",
                         r0(ratio("d", "loans")).alias("avg_ticket"))


def disbursement_by_product(conformed: DataFrame, keys: list[str] | None = None) -> DataFrame:
    rolled = _rollup(conformed, "product", F.sum("amount").alias("d"), F.count("*").alias("loans"), keys=keys)
    return rolled.select(*(keys or []), "product", "is_total", r2("d").alias("disbursed"), "loans")


def disbursement_trend(conformed: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Amount and count per disbursal day; text that does not parse forms one NULL group."""
    day = F.to_date(parse_export_timestamp(F.col("_t"), trimmed=True))
    return (conformed.withColumn("_t", trimmed_text(F.col("date"))).groupBy(*(keys or []), day.alias("date"))
            .agg(F.sum("amount").alias("d"), F.count("*").alias("loans"))
            .select(*(keys or []), "date", r2("d").alias("disbursed"), "loans"))


def disbursement_kpis(conformed: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Total, count, average ticket and the branch with the largest total (ties to the smaller name)."""
    keys = keys or []
    per_branch = conformed.groupBy(*keys, "branch").agg(F.sum("amount").alias("d"), F.count("*").alias("n"))
    best = per_branch.select(*keys, F.struct((-r2("d")).alias("nd"), F.col("branch").alias("b")).alias("_best"),
                             F.col("d").alias("_d"), F.col("n").alias("_n"))
    agg = best.groupBy(*keys).agg(F.sum("_d").alias("t"), F.sum("_n").alias("n"), F.min("_best").alias("best"))
    return agg.select(*keys, r2(F.coalesce(F.col("t"), F.lit(0.0))).alias("total_disbursed"),
                      F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("loans"),
                      r2(ratio("t", "n")).alias("avg_ticket"), F.col("best.b").alias("top_branch"))


#: Arrears buckets of a conformed export: current is zero or negative days past due.
DPD_MATRIX_BUCKETS = [("current", None, 0), ("dpd_1_30", 1, 30), ("dpd_31_60", 31, 60),
                      ("dpd_61_90", 61, 90), ("dpd_90_plus", 91, None)]


def _bucket(lo: int | None, hi: int | None) -> Column:
    d = F.col("dpd")
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (d >= lo)
    if hi is not None:
        cond = cond & (d <= hi)
    return cond


def dpd_matrix(conformed: DataFrame, keys: list[str] | None = None) -> DataFrame:
    keys = keys or []
    rolled = _rollup(conformed, "branch",
                     *[F.count_if(_bucket(lo, hi)).alias(name) for name, lo, hi in DPD_MATRIX_BUCKETS], keys=keys)
    return rolled.select(*keys, "branch", "is_total",
                         *[F.col(n).cast("long").alias(n) for n, _, _ in DPD_MATRIX_BUCKETS])


def par_kpis(conformed: DataFrame, keys: list[str] | None = None) -> DataFrame:
    keys = keys or []
    agg = (conformed.groupBy(*keys) if keys else conformed).agg(
        F.count_if(F.col("dpd") > 0).alias("overdue_accounts"),
        F.sum("outstanding").alias("t"),
        F.sum(F.when(F.col("dpd") > 30, F.col("outstanding")).otherwise(0.0)).alias("o30"),
        F.sum(F.when(F.col("dpd") > 90, F.col("outstanding")).otherwise(0.0)).alias("o90"),
        F.sum("due").alias("due"), F.sum("paid").alias("paid"))
    return agg.select(*keys, F.col("overdue_accounts").cast("long"),
                      r1(pct("o30", "t")).alias("par30_pct"), r1(pct("o90", "t")).alias("par90_pct"),
                      F.when(F.col("due") > 0, r1(pct("paid", "due"))).alias("efficiency_pct"))


def collection_efficiency(conformed: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Due, paid and efficiency per branch with TOTAL; empty unless the total due is positive."""
    keys = keys or []
    rolled = _rollup(conformed, "branch", F.sum("due").alias("du"), F.sum("paid").alias("pa"), keys=keys)
    total_due = F.max(F.when(F.col("is_total"), F.col("du"))).over(Window.partitionBy(*keys))
    return (rolled.withColumn("_td", total_due).filter(F.col("_td") > 0)
            .select(*keys, "branch", "is_total", r2("du").alias("due"), r2("pa").alias("paid"),
                    r1(pct("pa", "du")).alias("efficiency_pct")))


def concentration(conformed: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Outstanding, count and share per branch and per product, with a TOTAL row per dimension."""
    parts, keys = [], keys or []
    for dim in ("branch", "product"):
        rolled = _rollup(conformed, dim, F.sum("outstanding").alias("o"), F.count("*").alias("loans"), keys=keys)
        total = F.max(F.when(F.col("is_total"), F.col("o"))).over(Window.partitionBy(*keys))
        parts.append(rolled.select(*keys, F.lit(dim).alias("dimension"), F.col(dim).alias("value"), "is_total",
                                   r2("o").alias("outstanding"), "loans",
                                   r1(pct("o", total)).alias("share_pct")))
    return parts[0].unionByName(parts[1])


def portfolio_kpis(conformed: DataFrame, keys: list[str] | None = None) -> DataFrame:
    keys = keys or []
    agg = conformed.groupBy(*keys).agg(F.sum("outstanding").alias("b"), F.count("*").alias("n"),
                        F.sum(F.when(F.col("dpd") > 30, F.col("outstanding")).otherwise(0.0)).alias("o30"))
    return agg.select(*keys, r2(F.coalesce(F.col("b"), F.lit(0.0))).alias("book_size"), F.col("n").alias("accounts"),
                      r1(pct("o30", "b")).alias("par30_pct"), r2(ratio("b", "n")).alias("avg_exposure"))


def worst_accounts(rows: DataFrame, dpd: Column, limit: int = 50, keys: list[str] | None = None) -> DataFrame:
    """The rows with the highest positive DPD (per group of ``keys``), every original column kept."""
    order = [F.col("_dpd").desc(), F.col("loan_id").asc_nulls_last(), F.col("source_file").asc()]
    late = rows.withColumn("_dpd", dpd).filter(F.col("_dpd") > 0)
    if keys:
        return top_k_per_group(late, keys, order, int(limit)).drop("_dpd")
    return late.orderBy(*order).limit(int(limit)).drop("_dpd")


def top_exposures(conformed: DataFrame, limit: int = 20, keys: list[str] | None = None) -> DataFrame:
    order = [F.col("outstanding").desc(), F.col("id").asc()]
    largest = top_k_per_group(conformed, keys, order, int(limit)) if keys else conformed.orderBy(*order).limit(int(limit))
    return (largest.select(*(keys or []), F.col("id").alias("loan_id"), F.col("name").alias("customer"), "branch", "outstanding", "dpd"))
