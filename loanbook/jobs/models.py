"""Model and servicing jobs: forecasts, anomalies, segments, risk scores,
instalment schedules, derived statuses and derived collection targets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from loanbook.jobs import REPORT_DATE
from loanbook.jobs.portfolio import daily_collections_sql
from loanbook.operators import models as md
from loanbook.operators import portfolio as pf
from loanbook.operators import servicing as sv
from loanbook.session import save_step
from loanbook.sources.book import load_book


def collections_forecast(spark: SparkSession, path: str, as_of=REPORT_DATE) -> DataFrame:
    return md.collections_forecast(load_book(spark, path), as_of)


def collections_forecast_by_branch(spark: SparkSession, path: str, as_of=REPORT_DATE) -> DataFrame:
    return md.collections_forecast_by_branch(load_book(spark, path), as_of)


def collection_anomalies(spark: SparkSession, path: str, as_of=REPORT_DATE, days: int = 90) -> DataFrame:
    return md.collection_anomalies(pf.daily_collections(load_book(spark, path), days, as_of))


def segment_features(spark: SparkSession, path: str, as_of=REPORT_DATE) -> DataFrame:
    return md.segment_features(load_book(spark, path), as_of)


def customer_segments(spark: SparkSession, path: str, as_of=REPORT_DATE) -> DataFrame:
    features = save_step(md.segment_features(load_book(spark, path), as_of), "segment-features")
    return md.customer_segments(features)


def segment_profile(spark: SparkSession, path: str, as_of=REPORT_DATE) -> DataFrame:
    features = save_step(md.segment_features(load_book(spark, path), as_of), "segment-features")
    return md.segment_profile(md.customer_segments(features), features)


def risk_features(spark: SparkSession, path: str, as_of=REPORT_DATE) -> DataFrame:
    return md.risk_features(load_book(spark, path), as_of)


def loan_risk_scores(spark: SparkSession, path: str, as_of=REPORT_DATE) -> DataFrame:
    return md.loan_risk_scores(load_book(spark, path), as_of)


def risk_diagnostics(spark: SparkSession, path: str, as_of=REPORT_DATE) -> DataFrame:
    return md.risk_diagnostics(load_book(spark, path), as_of)


def emi_schedule(spark: SparkSession, path: str) -> DataFrame:
    return sv.emi_schedule(load_book(spark, path).loans)


def derive_loan_status(spark: SparkSession, path: str, as_of=REPORT_DATE) -> DataFrame:
    book = load_book(spark, path)
    return sv.derive_loan_status(book.loans, book.payments, as_of)


def derive_collection_targets(spark: SparkSession, path: str, as_of=REPORT_DATE, factor: float = 1.0) -> DataFrame:
    book = load_book(spark, path)
    return sv.derive_collection_targets(book.branches, book.loans, book.payments, as_of, factor)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), as_of 2026-06-30.

def _r(x: str, n: int) -> str:
    return f"round_even(({x}) * {10 ** n}, 0) / {10 ** n}"


EMI_SCHEDULE_SQL = f"""
SELECT l.id AS loan_id, CAST(k AS INTEGER) AS installment_no,
       CAST(l.disbursed_on + to_months(CAST(k AS INTEGER)) AS DATE) AS due_date,
       {_r("CASE WHEN l.interest_rate / 1200 <= 0 THEN CAST(l.principal AS DOUBLE) / l.tenure_months "
           "ELSE CAST(l.principal AS DOUBLE) * (l.interest_rate / 1200) * pow(1 + l.interest_rate / 1200, l.tenure_months) "
           "/ (pow(1 + l.interest_rate / 1200, l.tenure_months) - 1) END", 2)} AS emi
FROM loans l, generate_series(1, l.tenure_months) t(k) WHERE l.tenure_months > 0"""

DERIVE_LOAN_STATUS_SQL = """
WITH past AS (SELECT * FROM payments WHERE due_date <= DATE '2026-06-30'),
lf AS (SELECT loan_id, max(due_date) AS last_full FROM past WHERE amount_paid >= amount_due GROUP BY loan_id),
m AS (SELECT p.loan_id, count(*) AS misses FROM past p LEFT JOIN lf ON lf.loan_id = p.loan_id
      WHERE p.amount_paid = 0 AND (lf.last_full IS NULL OR p.due_date > lf.last_full) GROUP BY p.loan_id),
pi AS (SELECT loan_id, count(*) FILTER (WHERE amount_paid > 0) AS paid_installments FROM payments GROUP BY loan_id),
d AS (SELECT l.id AS loan_id, coalesce(pi.paid_installments, 0) AS paid_installments, coalesce(m.misses, 0) AS misses,
             CASE WHEN coalesce(pi.paid_installments, 0) >= l.tenure_months THEN 'closed'
                  WHEN coalesce(m.misses, 0) >= 3 THEN 'npa' ELSE 'active' END AS derived_status,
             l.status AS stored_status
      FROM loans l LEFT JOIN pi ON pi.loan_id = l.id LEFT JOIN m ON m.loan_id = l.id)
SELECT loan_id, CAST(paid_installments AS BIGINT) AS paid_installments, CAST(misses AS BIGINT) AS misses,
       derived_status, stored_status, derived_status IS DISTINCT FROM stored_status AS changed FROM d"""

DERIVE_COLLECTION_TARGETS_SQL = f"""
WITH months AS (SELECT * FROM (VALUES ('2025-12'), ('2026-01'), ('2026-02'), ('2026-03'), ('2026-04'),
                                      ('2026-05'), ('2026-06')) v(month)),
d AS (SELECT l.branch_id, strftime(p.due_date, '%Y-%m') AS month, sum(p.amount_due) AS due
      FROM payments p JOIN loans l ON p.loan_id = l.id
      WHERE p.due_date BETWEEN DATE '2025-12-01' AND DATE '2026-06-30' GROUP BY 1, 2)
SELECT b.id AS branch_id, m.month, {_r('coalesce(CAST(d.due AS DOUBLE), 0)', 2)} AS target_amount
FROM branches b CROSS JOIN months m LEFT JOIN d ON d.branch_id = b.id AND d.month = m.month"""

_PAST_STATUS = """(SELECT p.loan_id, l.status, l.principal, CAST(p.amount_due AS DOUBLE) AS amount_due,
    CAST(p.amount_paid AS DOUBLE) AS amount_paid, p.paid_date,
    CAST(greatest(p.amount_due - p.amount_paid, 0) AS DOUBLE) AS unpaid,
    CASE WHEN p.due_date < DATE '2026-06-30' AND greatest(p.amount_due - p.amount_paid, 0) > 0.005
         THEN CAST(DATE '2026-06-30' - p.due_date AS INTEGER) ELSE 0 END AS dpd
  FROM payments p JOIN loans l ON p.loan_id = l.id JOIN branches b ON l.branch_id = b.id
  WHERE p.due_date <= DATE '2026-06-30')"""

SEGMENT_FEATURES_SQL = f"""
SELECT loan_id, sum(unpaid) AS outstanding, max(dpd) AS max_dpd, count(*) AS installments,
       CASE WHEN sum(amount_due) > 0 THEN least(greatest(sum(amount_paid) / sum(amount_due), 0), 1.5) ELSE 0 END
         AS paid_ratio
FROM {_PAST_STATUS} s GROUP BY loan_id"""

RISK_FEATURES_SQL = f"""
SELECT loan_id, avg(CASE WHEN dpd > 0 OR paid_date IS NULL THEN 1.0 ELSE 0.0 END) AS late_ratio,
       avg(dpd) AS avg_dpd, max(dpd) AS max_dpd, sum(unpaid) / greatest(sum(amount_due), 1) AS unpaid_ratio,
       CAST(any_value(principal) AS DOUBLE) / 100000 AS ticket, any_value(status) AS status,
       CASE WHEN any_value(status) = 'npa' THEN 1 ELSE 0 END AS label
FROM {_PAST_STATUS} s GROUP BY loan_id"""

_SERIES = f"(SELECT date, collected, CAST(date - DATE '2026-04-01' AS DOUBLE) AS x FROM ({daily_collections_sql(90)}) d)"

COLLECTIONS_FORECAST_SQL = f"""
WITH s AS {_SERIES},
l AS (SELECT regr_slope(collected, x) AS slope, regr_intercept(collected, x) AS intercept FROM s),
f AS (SELECT isodow(date) - 1 AS weekday, avg(collected) AS ya, avg(l.intercept + l.slope * x) AS ta FROM s, l GROUP BY 1),
fx AS (SELECT weekday, CASE WHEN ta > 0 THEN least(greatest(ya / ta, 0.3), 2.0) ELSE 1.0 END AS factor FROM f),
fut AS (SELECT CAST(DATE '2026-04-01' + CAST(x AS INTEGER) AS DATE) AS date, x FROM generate_series(91, 120) t(x))
SELECT fut.date, CAST(isodow(fut.date) - 1 AS INTEGER) AS weekday, l.intercept + l.slope * fut.x AS trend,
       coalesce(fx.factor, 1.0) AS factor,
       {_r('greatest(0, (l.intercept + l.slope * fut.x) * coalesce(fx.factor, 1.0))', 2)} AS predicted
FROM fut CROSS JOIN l LEFT JOIN fx ON fx.weekday = isodow(fut.date) - 1"""

COLLECTION_ANOMALIES_SQL = f"""
WITH s AS {_SERIES}, m AS (SELECT median(collected) AS med FROM s),
d AS (SELECT median(abs(collected - m.med)) AS mad FROM s, m),
z AS (SELECT s.date, s.collected,
             {_r('0.6745 * (s.collected - m.med) / CASE WHEN d.mad = 0 THEN 1 ELSE d.mad END', 2)} AS z FROM s, m, d)
SELECT date, collected, z FROM z WHERE abs(z) >= 2.5"""
