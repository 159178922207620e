"""Arrears over the book's whole history: roll rates between month ends and vintage curves.

Neither builds a row per instalment and month end. An instalment only yields rows
for the month ends at which it was late, and loans that were never late are counted,
not listed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.operators.calendar import as_date

#: Unpaid money up to this amount is a rounding difference, not arrears.
SLACK = 0.005


def _owed(paid: bool) -> Column:
    due = F.col("amount_due")
    return (due - F.coalesce("amount_paid", F.lit(0)) if paid else due) > SLACK


def _months(first: Column, last: Column) -> Column:
    """The month ends from the month of ``first`` to that of ``last``; none if they are the wrong way round."""
    starts = F.sequence(F.trunc(first, "MM"), F.trunc(last, "MM"), F.expr("interval 1 month"))
    return F.transform(F.when(F.trunc(first, "MM") <= F.trunc(last, "MM"), starts), F.last_day)


def arrears_bucket(days: Column) -> Column:
    return (F.when(days > 90, "90+").when(days > 60, "61-90").when(days > 30, "31-60").when(days > 0, "1-30")
            .otherwise("current"))


def dpd_migration(loans: DataFrame, payments: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """How many loans moved from each arrears bucket to each other between consecutive month ends.

    ``first`` and ``last`` are month ends. Money counts from its paid date on, and never
    without one. A loan counts from the first month end on or after its disbursal.
    Returns (month, from_bucket, to_bucket, loans, pct of the loans in from_bucket).
    """
    first, last = F.lit(as_date(first)), F.lit(as_date(last))
    settled = F.col("paid_date").isNotNull() & ~_owed(paid=True)
    until = F.when(settled, F.least(F.date_sub("paid_date", 1), last)).otherwise(last)
    late = (payments.filter(F.col("due_date") < last)
            .select("*", F.explode(_months(F.greatest(F.date_add("due_date", 1), first), until)).alias("at"))
            .filter((F.col("at") > F.col("due_date"))
                    & F.when(F.col("paid_date") <= F.col("at"), _owed(paid=True)).otherwise(_owed(paid=False))))
    # A late instalment marks the loan's state at the end of one move and at the start of the next.
    ends = F.array(F.struct(F.col("at").alias("month_end"), F.col("due_date").alias("to_due"), F.lit(None).cast("date").alias("from_due")),
                   F.struct(F.last_day(F.date_add("at", 1)).alias("month_end"), F.lit(None).cast("date").alias("to_due"),
                            F.col("due_date").alias("from_due")))
    states = (late.select("loan_id", F.inline(ends)).filter(F.col("month_end").between(F.date_add(first, 1), last))
              .groupBy("loan_id", "month_end").agg(F.min("to_due").alias("to_due"), F.min("from_due").alias("from_due")))
    earlier = F.last_day(F.add_months("month_end", -1))
    moves = (states.join(loans.select(F.col("id").alias("loan_id"), "disbursed_on"), "loan_id")
             .filter(F.col("disbursed_on") <= earlier)
             .groupBy("month_end", arrears_bucket(F.datediff(earlier, "from_due")).alias("from_bucket"),
                      arrears_bucket(F.datediff("month_end", "to_due")).alias("to_bucket"))
             .agg(F.count("*").alias("loans")))
    # All other loans stayed current.
    book = (loans.groupBy(F.greatest(F.last_day("disbursed_on"), first).alias("since")).agg(F.count("*").alias("loans"))
            .select(F.explode(_months(F.date_add("since", 1), last)).alias("month_end"), "loans"))
    steady = (book.unionByName(moves.select("month_end", (-F.col("loans")).alias("loans")))
              .groupBy("month_end").agg(F.sum("loans").alias("loans"))
              .select("month_end", F.lit("current").alias("from_bucket"), F.lit("current").alias("to_bucket"), "loans"))
    total = F.sum("loans").over(Window.partitionBy("month", "from_bucket"))
    return (moves.unionByName(steady).filter(F.col("loans") > 0)
            .select(F.date_format("month_end", "yyyy-MM").alias("month"), "from_bucket", "to_bucket", "loans")
            .withColumn("pct", 100.0 * F.col("loans") / total))


def vintage_arrears(loans: DataFrame, payments: DataFrame, last: dt.date, late_days: int = 30) -> DataFrame:
    """Per month of disbursal and months since: loans, and those ever more than ``late_days`` past due by then.

    Covers every month end up to ``last``. Money counts from its paid date on, and never without one.
    """
    deadline = F.date_add("due_date", late_days + 1)
    first_late = (F.when(F.when(F.col("paid_date") <= deadline, _owed(paid=True)).otherwise(_owed(paid=False)), deadline)
                  .when((F.col("paid_date") > deadline) & _owed(paid=True), F.col("paid_date")))
    turned = payments.groupBy("loan_id").agg(F.min(first_late).alias("late_on"))
    cohort, last = F.trunc("disbursed_on", "MM"), F.lit(as_date(last))
    age = F.when(F.col("late_on").isNotNull(),
                 F.greatest(F.months_between(F.trunc("late_on", "MM"), "cohort").cast("int"), F.lit(0)))
    by_age = (loans.select(F.col("id").alias("loan_id"), cohort.alias("cohort")).join(turned, "loan_id", "left")
              .groupBy("cohort", age.alias("age")).agg(F.count("*").alias("n")))
    # From here on there is one row per cohort and age.
    ages = F.sequence(F.lit(0), F.months_between(F.trunc(last, "MM"), "cohort").cast("int"))
    grid = by_age.groupBy("cohort").agg(F.sum("n").alias("loans")).filter(F.last_day("cohort") <= last).select(
        "cohort", "loans", F.explode(ages).alias("months_on_book")).filter(
        F.last_day(F.add_months("cohort", F.col("months_on_book"))) <= last)
    so_far = Window.partitionBy("cohort").orderBy("months_on_book")
    found = grid.join(by_age.filter("age is not null").withColumnRenamed("age", "months_on_book"),
                      ["cohort", "months_on_book"], "left").withColumn(
        "late_loans", F.coalesce(F.sum("n").over(so_far), F.lit(0)))
    return found.select(F.date_format("cohort", "yyyy-MM").alias("cohort"), "months_on_book", "loans", "late_loans",
                        (100.0 * F.col("late_loans") / F.col("loans")).alias("late_pct"))


def targets_against_dues(targets: DataFrame, loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Stored monthly targets beside the instalments due, per branch and month that has either.

    Dues are summed per loan and month before loans are joined. Repeated target rows count once.
    """
    dues = payments.groupBy("loan_id", F.date_format("due_date", "yyyy-MM").alias("month")).agg(F.sum("amount_due").alias("due"))
    derived = (dues.join(loans.select(F.col("id").alias("loan_id"), "branch_id"), "loan_id")
               .groupBy("branch_id", "month").agg(F.sum("due").alias("due")))
    both = targets.distinct().join(derived, ["branch_id", "month"], "full")
    stored, due = F.col("target_amount"), F.coalesce("due", F.lit(0).cast("decimal(38,2)"))
    return both.select(
        "branch_id", "month", stored.cast("double").alias("stored_target"), due.cast("double").alias("derived_target"),
        (stored - due).cast("double").alias("difference"),
        F.when(due != 0, 100.0 * stored.cast("double") / due.cast("double")).alias("ratio_pct"))
