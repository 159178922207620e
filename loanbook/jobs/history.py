"""History jobs: roll rates, vintage curves and targets beside scheduled dues."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from loanbook.jobs import REPORT_DATE
from loanbook.operators import history as hs
from loanbook.sources.book import load_book

#: The first month end of the book.
FIRST_MONTH_END = dt.date(2023, 1, 31)


def dpd_migration(spark: SparkSession, path: str, first=FIRST_MONTH_END, last=REPORT_DATE) -> DataFrame:
    book = load_book(spark, path)
    return hs.dpd_migration(book.loans, book.payments, first, last)


def vintage_arrears(spark: SparkSession, path: str, last=REPORT_DATE) -> DataFrame:
    book = load_book(spark, path)
    return hs.vintage_arrears(book.loans, book.payments, last)


def collection_targets_vs_derived(spark: SparkSession, path: str) -> DataFrame:
    book = load_book(spark, path)
    return hs.targets_against_dues(book.collection_targets, book.loans, book.payments)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB). It looks at every loan on every month end.

DPD_MIGRATION_SQL = """
WITH ends AS (SELECT last_day(m::DATE) AS t FROM range(DATE '2023-01-01', DATE '2026-07-01', INTERVAL 1 MONTH) r(m)),
late AS (
  SELECT loan_id, t, max(date_diff('day', due_date, t)) AS dpd FROM payments JOIN ends ON due_date < t
  WHERE amount_due - CASE WHEN paid_date <= t THEN amount_paid ELSE 0 END > 0.005 GROUP BY ALL),
state AS (
  SELECT l.rowid_, l.disbursed_on, ends.t, CASE WHEN dpd IS NULL OR dpd <= 0 THEN 'current' WHEN dpd <= 30 THEN '1-30'
    WHEN dpd <= 60 THEN '31-60' WHEN dpd <= 90 THEN '61-90' ELSE '90+' END AS bucket
  FROM (SELECT *, row_number() OVER () AS rowid_ FROM loans) l CROSS JOIN ends LEFT JOIN late ON late.loan_id = l.id AND late.t = ends.t),
moves AS (
  SELECT disbursed_on, t, lag(t) OVER w AS before, bucket AS to_bucket, lag(bucket) OVER w AS from_bucket
  FROM state WINDOW w AS (PARTITION BY rowid_ ORDER BY t))
SELECT strftime(t, '%Y-%m') AS month, from_bucket, to_bucket, count(*) AS loans,
  100.0 * count(*) / sum(count(*)) OVER (PARTITION BY strftime(t, '%Y-%m'), from_bucket) AS pct
FROM moves WHERE disbursed_on <= before GROUP BY t, from_bucket, to_bucket
"""

VINTAGE_ARREARS_SQL = """
WITH ages AS (
  SELECT l.id, date_trunc('month', disbursed_on)::DATE AS cohort, k::INT AS k,
    last_day((date_trunc('month', disbursed_on) + to_months(k::INT))::DATE) AS t
  FROM loans l CROSS JOIN range(0, 60) r(k)),
late AS (
  SELECT loan_id, min(CASE
    WHEN amount_due - CASE WHEN paid_date <= due_date + 31 THEN amount_paid ELSE 0 END > 0.005 THEN due_date + 31
    WHEN amount_due - amount_paid > 0.005 THEN greatest(paid_date, due_date + 31) END) AS since
  FROM payments GROUP BY loan_id)
SELECT strftime(cohort, '%Y-%m') AS cohort, k AS months_on_book, count(*) AS loans,
  count(*) FILTER (since <= t) AS late_loans, 100.0 * count(*) FILTER (since <= t) / count(*) AS late_pct
FROM ages LEFT JOIN late ON loan_id = id WHERE t <= DATE '2026-06-30' GROUP BY ages.cohort, k
"""

COLLECTION_TARGETS_VS_DERIVED_SQL = """
WITH derived AS (
  SELECT branch_id, strftime(due_date, '%Y-%m') AS month, sum(amount_due) AS due
  FROM payments JOIN loans ON loans.id = loan_id GROUP BY ALL)
SELECT branch_id, month, target_amount::DOUBLE AS stored_target, coalesce(due, 0)::DOUBLE AS derived_target,
  (target_amount - coalesce(due, 0))::DOUBLE AS difference,
  100.0 * target_amount::DOUBLE / nullif(due, 0)::DOUBLE AS ratio_pct
FROM (SELECT DISTINCT * FROM collection_targets) FULL JOIN derived USING (branch_id, month)
"""
