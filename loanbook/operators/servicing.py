"""Loan-servicing rules applied to the book: the annuity schedule, a loan's
status from its repayment record, and monthly collection targets from dues.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.numeric import r2
from loanbook.operators.calendar import as_date, month_key, month_start, next_month_start

ACTIVE, CLOSED, NPA = "active", "closed", "npa"
#: Misses since the last full payment that make a loan non-performing.
NPA_MISSES = 3


def emi_amount(principal, rate, months):
    """Equal monthly instalment: ``P m g / (g - 1)`` with ``m = rate / 1200``, ``g = (1 + m)^n``;
    ``P / n`` when the rate is not positive; rounded half to even to paise."""
    p = principal.cast("double")
    m = rate / F.lit(1200.0)
    g = F.pow(F.lit(1.0) + m, months.cast("double"))
    return r2(F.when(m <= 0, p / months).otherwise(p * m * g / (g - F.lit(1.0))))


def emi_schedule(loans: DataFrame, horizon: dt.date | None = None) -> DataFrame:
    """One row per loan and instalment 1..n, due k calendar months after disbursal
    (clamped to month end), with the annuity EMI. ``horizon`` optionally stops the schedule."""
    n = F.col("tenure_months")
    rows = (loans.filter(n > 0)
            .select(F.col("id").alias("loan_id"), "disbursed_on",
                    emi_amount(F.col("principal"), F.col("interest_rate"), n).alias("emi"),
                    F.explode(F.sequence(F.lit(1), n)).alias("installment_no"))
            .select("loan_id", F.col("installment_no").cast("int"),
                    F.add_months(F.col("disbursed_on"), F.col("installment_no")).alias("due_date"), "emi"))
    if horizon is not None:
        rows = rows.filter(F.col("due_date") <= F.lit(horizon))
    return rows


def derive_loan_status(loans: DataFrame, payments: DataFrame, as_of) -> DataFrame:
    """Status from instalments: closed once paid instalments reach the tenure, otherwise
    npa after three misses since the last full payment, otherwise active.

    A full payment covers the amount due; a miss pays nothing; part payments
    neither count nor reset. Full payments and misses are both summed up per loan
    (misses per due date) before they meet, so a loan with very many instalments
    is counted in many tasks.
    """
    as_of = as_date(as_of)
    past = payments.filter(F.col("due_date") <= F.lit(as_of))
    per_loan = payments.groupBy("loan_id").agg(F.count_if(F.col("amount_paid") > 0).alias("paid_installments"))
    last_full = (past.filter(F.col("amount_paid") >= F.col("amount_due"))
                 .groupBy("loan_id").agg(F.max("due_date").alias("last_full")))
    misses = (past.filter(F.col("amount_paid") == 0).groupBy("loan_id", "due_date").agg(F.count("*").alias("missed"))
              .join(last_full, "loan_id", "left")
              .filter(F.col("last_full").isNull() | (F.col("due_date") > F.col("last_full")))
              .groupBy("loan_id").agg(F.sum("missed").alias("misses")))
    joined = (loans.select(F.col("id").alias("loan_id"), "tenure_months", F.col("status").alias("stored_status"))
              .join(per_loan, "loan_id", "left").join(misses, "loan_id", "left"))
    paid = F.coalesce(F.col("paid_installments"), F.lit(0)).cast("long")
    missed = F.coalesce(F.col("misses"), F.lit(0)).cast("long")
    derived = (F.when(paid >= F.col("tenure_months"), CLOSED)
               .when(missed >= NPA_MISSES, NPA).otherwise(ACTIVE))
    return joined.select("loan_id", paid.alias("paid_installments"), missed.alias("misses"),
                         derived.alias("derived_status"), "stored_status",
                         (~derived.eqNullSafe(F.col("stored_status"))).alias("changed"))


def derive_collection_targets(branches: DataFrame, loans: DataFrame, payments: DataFrame, as_of,
                              factor: float = 1.0, months_back: int = 6) -> DataFrame:
    """Per branch and month (the ``as_of`` month and ``months_back`` before it):
    ``factor`` times the amount due on the branch's loans that month, 0 when none."""
    as_of = as_date(as_of)
    months = [month_start(as_of)]
    for _ in range(months_back):
        months.insert(0, month_start(months[0] - dt.timedelta(days=1)))
    first, end = months[0], next_month_start(as_of)
    keys = [month_key(m) for m in months]
    dues = (payments.filter((F.col("due_date") >= F.lit(first)) & (F.col("due_date") < F.lit(end)))
            .groupBy("loan_id", F.date_format("due_date", "yyyy-MM").alias("month"))
            .agg(F.sum("amount_due").alias("due")))
    per_branch = (dues.join(loans.select(F.col("id").alias("loan_id"), "branch_id"), "loan_id")
                  .groupBy("branch_id", "month").agg(F.sum("due").alias("due")))
    grid = branches.select(F.col("id").alias("branch_id"),
                           F.explode(F.array(*[F.lit(k) for k in keys])).alias("month"))
    return (grid.join(per_branch, ["branch_id", "month"], "left")
            .select("branch_id", "month",
                    r2(F.lit(float(factor)) * F.coalesce(F.col("due").cast("double"), F.lit(0.0))).alias("target_amount")))
