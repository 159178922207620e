"""Portfolio jobs over the lending book, with reference SQL for DuckDB.

The SQL constants state each result independently of the Spark plan, over
views named after the tables; the test suite runs both and compares them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanbook.jobs import REPORT_DATE
from loanbook.operators import models as md
from loanbook.operators import portfolio as pf
from loanbook.sources.book import load_book
from loanbook.sources.sql import run_sql

WINDOW_DAYS = 30


def loans_enriched(spark: SparkSession, path: str) -> DataFrame:
    return pf.loans_enriched(load_book(spark, path))


def installment_status(spark: SparkSession, path: str, as_of=REPORT_DATE) -> DataFrame:
    return pf.installment_status(load_book(spark, path), as_of)


def loan_outstanding(spark: SparkSession, path: str, as_of=REPORT_DATE) -> DataFrame:
    return pf.loan_outstanding(load_book(spark, path), as_of)


def portfolio_kpis(spark: SparkSession, path: str, as_of=REPORT_DATE) -> DataFrame:
    return pf.portfolio_kpis(load_book(spark, path), as_of)


def kpi_summary(spark: SparkSession, path: str, as_of=REPORT_DATE) -> DataFrame:
    return pf.kpi_summary(pf.portfolio_kpis(load_book(spark, path), as_of))


def branch_ranking(spark: SparkSession, path: str, as_of=REPORT_DATE) -> DataFrame:
    return pf.branch_ranking(load_book(spark, path), as_of)


def efficiency_by_branch(spark: SparkSession, path: str, as_of=REPORT_DATE) -> DataFrame:
    return pf.efficiency_by_branch(pf.branch_ranking(load_book(spark, path), as_of))


def branch_leaderboard(spark: SparkSession, path: str, as_of=REPORT_DATE, measure: str = "efficiency",
                       direction: str = "best", n: int = 5) -> DataFrame:
    return pf.branch_leaderboard(pf.branch_ranking(load_book(spark, path), as_of), measure, direction, n)


def dpd_buckets(spark: SparkSession, path: str, as_of=REPORT_DATE) -> DataFrame:
    return pf.dpd_buckets(load_book(spark, path), as_of)


def product_mix(spark: SparkSession, path: str) -> DataFrame:
    return pf.product_mix(load_book(spark, path))


def region_rollup(spark: SparkSession, path: str) -> DataFrame:
    return pf.region_rollup(load_book(spark, path))


def portfolio_by_branch(spark: SparkSession, path: str) -> DataFrame:
    return pf.portfolio_by_branch(load_book(spark, path))


def product_by_branch(spark: SparkSession, path: str) -> DataFrame:
    return pf.product_by_branch(load_book(spark, path))


def npa_loans(spark: SparkSession, path: str) -> DataFrame:
    return pf.npa_loans(load_book(spark, path))


def activity_window(spark: SparkSession, path: str, as_of=REPORT_DATE, days: int = WINDOW_DAYS) -> DataFrame:
    return pf.activity_window(load_book(spark, path), days, as_of)


def collections_by_branch(spark: SparkSession, path: str, as_of=REPORT_DATE, days: int = WINDOW_DAYS) -> DataFrame:
    return pf.collections_by_branch(load_book(spark, path), days, as_of)


def collections_by_mode(spark: SparkSession, path: str, as_of=REPORT_DATE, days: int = WINDOW_DAYS) -> DataFrame:
    return pf.collections_by_mode(load_book(spark, path), days, as_of)


def disbursement_by_branch(spark: SparkSession, path: str, as_of=REPORT_DATE, days: int = WINDOW_DAYS) -> DataFrame:
    return pf.disbursement_by_branch(load_book(spark, path), days, as_of)


def disbursement_by_product(spark: SparkSession, path: str, as_of=REPORT_DATE,
                            days: int = WINDOW_DAYS) -> DataFrame:
    return pf.disbursement_by_product(load_book(spark, path), days, as_of)


def daily_collections(spark: SparkSession, path: str, as_of=REPORT_DATE, days: int = 90) -> DataFrame:
    return pf.daily_collections(load_book(spark, path), days, as_of)


def collections_this_month(spark: SparkSession, path: str, as_of=REPORT_DATE) -> DataFrame:
    return pf.collections_this_month(load_book(spark, path), as_of)


def collections_trend(spark: SparkSession, path: str, as_of=REPORT_DATE, days: int = 60) -> DataFrame:
    return pf.collections_trend(load_book(spark, path), as_of, days)


def officer_productivity(spark: SparkSession, path: str, as_of=REPORT_DATE) -> DataFrame:
    return pf.officer_productivity(load_book(spark, path), as_of)


#: The first starter query of the SQL workspace: open loans and principal per branch.
STARTER_PORTFOLIO_SQL = """
SELECT b.name AS branch, count(*) AS loans, CAST(bround(sum(l.principal), 0) AS DOUBLE) AS principal
FROM loans l JOIN branches b ON l.branch_id = b.id
WHERE l.status <> :closed
GROUP BY b.name"""


def sql_query(spark: SparkSession, path: str, sql: str = STARTER_PORTFOLIO_SQL,
              args: dict | None = None) -> DataFrame:
    """Run SQL over temporary views of the five book tables (default: the portfolio starter query)."""
    book = load_book(spark, path)
    views = {"branches": book.branches, "officers": book.officers, "loans": book.loans,
             "payments": book.payments, "collection_targets": book.collection_targets}
    return run_sql(spark, sql, views, args if args is not None else {"closed": "closed"}).rows


def collection_anomalies_by_branch(spark: SparkSession, path: str, as_of=REPORT_DATE, days: int = 90) -> DataFrame:
    """Robust z-score anomaly days of every branch name, each from its own zero-filled daily series."""
    series = pf.daily_collections_by_branch(load_book(spark, path), days, as_of)
    return md.collection_anomalies(series, keys=["branch"])


def top_overdue_loans(spark: SparkSession, path: str, as_of=REPORT_DATE, limit: int = 200) -> DataFrame:
    return pf.top_overdue_loans(load_book(spark, path), as_of, limit)


def overdue_installments(spark: SparkSession, path: str, as_of=REPORT_DATE, limit: int = 100) -> DataFrame:
    return pf.overdue_installments(load_book(spark, path), as_of, limit)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) at as_of 2026-06-30. Rounding half to even is written
# round_even(x * 10^n, 0) / 10^n so both engines round the same doubles alike.

_KNOWN_LOANS = "(SELECT l.*, b.name AS branch, b.region FROM loans l JOIN branches b ON l.branch_id = b.id)"

_STATUS = f"""(SELECT p.id AS payment_id, p.loan_id, l.branch_id, l.branch, l.product, l.status,
       p.due_date, CAST(p.amount_due AS DOUBLE) AS amount_due, p.paid_date,
       CAST(p.amount_paid AS DOUBLE) AS amount_paid, p.mode,
       CAST(greatest(p.amount_due - p.amount_paid, 0) AS DOUBLE) AS unpaid,
       CASE WHEN p.due_date < DATE '2026-06-30' AND greatest(p.amount_due - p.amount_paid, 0) > 0.005
            THEN CAST(DATE '2026-06-30' - p.due_date AS INTEGER) ELSE 0 END AS dpd
  FROM payments p JOIN {_KNOWN_LOANS} l ON p.loan_id = l.id)"""

LOANS_ENRICHED_SQL = f"""
SELECT id, branch_id, officer_id, customer_name, product, CAST(principal AS DOUBLE) AS principal,
       interest_rate, tenure_months, CAST(emi AS DOUBLE) AS emi, disbursed_on, status, branch, region
FROM {_KNOWN_LOANS} t"""

INSTALLMENT_STATUS_SQL = f"SELECT * FROM {_STATUS} s"

LOAN_OUTSTANDING_SQL = f"""
SELECT l.id AS loan_id, CAST(l.principal AS DOUBLE) AS principal,
       CAST(coalesce(p.paid, 0) AS DOUBLE) AS paid,
       1 + l.interest_rate / 100.0 * l.tenure_months / 12.0 AS factor,
       greatest(CAST(l.principal AS DOUBLE) - CAST(coalesce(p.paid, 0) AS DOUBLE)
                / (1 + l.interest_rate / 100.0 * l.tenure_months / 12.0), 0.0) AS outstanding
FROM {_KNOWN_LOANS} l
LEFT JOIN (SELECT loan_id, sum(amount_paid) AS paid FROM payments
           WHERE due_date <= DATE '2026-06-30' GROUP BY loan_id) p ON p.loan_id = l.id"""

DPD_BUCKETS_SQL = f"""
WITH s AS {_STATUS},
b AS (SELECT * FROM (VALUES ('1-30', 1, 1, 30), ('31-60', 2, 31, 60), ('61-90', 3, 61, 90),
                            ('90+', 4, 91, 1000000000)) v(bucket, ord, lo, hi))
SELECT b.bucket, CAST(count(s.dpd) AS BIGINT) AS installments,
       round_even(coalesce(sum(s.unpaid), 0) * 100, 0) / 100 AS amount
FROM b LEFT JOIN s ON s.dpd BETWEEN b.lo AND b.hi
GROUP BY b.bucket, b.ord ORDER BY b.ord"""

BRANCH_RANKING_SQL = f"""
WITH s AS {_STATUS},
g AS (SELECT branch,
        round_even(sum(CASE WHEN due_date BETWEEN DATE '2026-06-01' AND DATE '2026-06-30'
                            THEN amount_due ELSE 0 END) * 100, 0) / 100 AS due_mtd,
        round_even(sum(CASE WHEN due_date <= DATE '2026-06-30'
                             AND paid_date BETWEEN DATE '2026-06-01' AND DATE '2026-06-30'
                            THEN amount_paid ELSE 0 END) * 100, 0) / 100 AS collected_mtd,
        round_even(sum(CASE WHEN dpd > 0 THEN unpaid ELSE 0 END) * 100, 0) / 100 AS overdue,
        count(*) FILTER (WHERE due_date BETWEEN DATE '2026-06-01' AND DATE '2026-06-30') AS n_due
      FROM s GROUP BY branch),
e AS (SELECT branch, due_mtd, collected_mtd, overdue,
        round_even(CASE WHEN due_mtd = 0 THEN 0 ELSE 100 * collected_mtd / due_mtd END * 10, 0) / 10
          AS efficiency_pct,
        round_even(CASE WHEN due_mtd + overdue = 0 THEN 0 ELSE 100 * overdue / (due_mtd + overdue) END * 10, 0) / 10
          AS overdue_pct
      FROM g WHERE n_due > 0),
f AS (SELECT *, round_even((0.6 * efficiency_pct + 0.4 * (100 - overdue_pct)) * 10, 0) / 10 AS score FROM e)
SELECT CAST(row_number() OVER (ORDER BY score DESC, branch) AS INTEGER) AS rank, branch, due_mtd,
       collected_mtd, overdue, efficiency_pct, overdue_pct, score
FROM f"""

EFFICIENCY_BY_BRANCH_SQL = f"SELECT rank, branch, efficiency_pct FROM ({BRANCH_RANKING_SQL}) r"

BRANCH_LEADERBOARD_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY efficiency_pct DESC, branch) AS INTEGER) AS position,
       branch, efficiency_pct
FROM ({BRANCH_RANKING_SQL}) r ORDER BY efficiency_pct DESC, branch LIMIT 5"""

PRODUCT_MIX_SQL = f"""
WITH g AS (SELECT product, count(*) AS loans, CAST(sum(principal) AS DOUBLE) AS p
           FROM {_KNOWN_LOANS} l WHERE status <> 'closed' GROUP BY product)
SELECT product, CAST(loans AS BIGINT) AS loans, round_even(p * 100, 0) / 100 AS principal,
       round_even(CASE WHEN sum(p) OVER () = 0 THEN 0 ELSE 100 * p / sum(p) OVER () END * 10, 0) / 10 AS share_pct
FROM g"""

REGION_ROLLUP_SQL = f"""
SELECT region, round_even(CAST(sum(principal) AS DOUBLE) * 100, 0) / 100 AS principal,
       CAST(count(*) AS BIGINT) AS loans
FROM {_KNOWN_LOANS} l WHERE status <> 'closed' GROUP BY region"""

PORTFOLIO_BY_BRANCH_SQL = f"""
SELECT branch, CAST(count(*) AS BIGINT) AS loans, round_even(CAST(sum(principal) AS DOUBLE), 0) AS principal
FROM {_KNOWN_LOANS} l WHERE status <> 'closed' GROUP BY branch"""

PRODUCT_BY_BRANCH_SQL = f"""
WITH o AS (SELECT * FROM {_KNOWN_LOANS} l WHERE status <> 'closed'),
grid AS (SELECT b.branch, p.product FROM (SELECT DISTINCT branch FROM o) b, (SELECT DISTINCT product FROM o) p)
SELECT grid.branch, grid.product,
       round_even(coalesce(CAST(sum(o.principal) AS DOUBLE), 0), 0) AS principal
FROM grid LEFT JOIN o ON o.branch = grid.branch AND o.product = grid.product
GROUP BY grid.branch, grid.product"""

NPA_LOANS_SQL = f"""
SELECT id AS loan_id, branch, customer_name, product, CAST(principal AS DOUBLE) AS principal, disbursed_on
FROM {_KNOWN_LOANS} l WHERE status = 'npa'"""

ACTIVITY_WINDOW_SQL = f"""
SELECT p.id AS payment_id, p.loan_id, l.branch, p.paid_date, CAST(p.amount_paid AS DOUBLE) AS amount_paid, p.mode
FROM payments p JOIN {_KNOWN_LOANS} l ON p.loan_id = l.id
WHERE p.paid_date BETWEEN DATE '2026-05-31' AND DATE '2026-06-30'"""

COLLECTIONS_BY_BRANCH_SQL = f"""
SELECT branch, round_even(sum(amount_paid) * 100, 0) / 100 AS collected, CAST(count(*) AS BIGINT) AS receipts
FROM ({ACTIVITY_WINDOW_SQL}) a GROUP BY branch"""

COLLECTIONS_BY_MODE_SQL = f"""
SELECT mode, round_even(sum(amount_paid) * 100, 0) / 100 AS collected, CAST(count(*) AS BIGINT) AS receipts
FROM ({ACTIVITY_WINDOW_SQL}) a GROUP BY mode"""

_DISBURSED_WINDOW = f"""(SELECT * FROM {_KNOWN_LOANS} l
  WHERE disbursed_on BETWEEN DATE '2026-05-31' AND DATE '2026-06-30')"""

DISBURSEMENT_BY_BRANCH_SQL = f"""
SELECT branch, round_even(CAST(sum(principal) AS DOUBLE) * 100, 0) / 100 AS disbursed,
       CAST(count(*) AS BIGINT) AS loans,
       round_even(CAST(sum(principal) AS DOUBLE) / count(*) * 100, 0) / 100 AS avg_ticket
FROM {_DISBURSED_WINDOW} d GROUP BY branch"""

DISBURSEMENT_BY_PRODUCT_SQL = f"""
SELECT product, round_even(CAST(sum(principal) AS DOUBLE) * 100, 0) / 100 AS disbursed,
       CAST(count(*) AS BIGINT) AS loans
FROM {_DISBURSED_WINDOW} d GROUP BY product"""


def daily_collections_sql(days: int) -> str:
    """Zero-filled daily collections for the ``days + 1`` dates ending 2026-06-30."""
    return f"""
WITH cal AS (SELECT CAST(d AS DATE) AS date
             FROM generate_series(DATE '2026-06-30' - INTERVAL {int(days)} DAY, DATE '2026-06-30',
                                  INTERVAL 1 DAY) t(d)),
s AS {_STATUS}
SELECT cal.date, round_even(coalesce(sum(s.amount_paid), 0) * 100, 0) / 100 AS collected
FROM cal LEFT JOIN s ON s.paid_date = cal.date GROUP BY cal.date"""


DAILY_COLLECTIONS_SQL = daily_collections_sql(90)

COLLECTIONS_THIS_MONTH_SQL = """
SELECT paid_date AS day, round_even(CAST(sum(amount_paid) AS DOUBLE), 0) AS collected
FROM payments WHERE paid_date BETWEEN DATE '2026-06-01' AND DATE '2026-06-30' GROUP BY paid_date"""

COLLECTIONS_TREND_SQL = f"""
WITH d AS ({daily_collections_sql(60)}),
i AS (SELECT *, CAST(date - DATE '2026-05-01' AS INTEGER) AS i FROM d)
SELECT 60 AS days, round_even(sum(collected) * 100, 0) / 100 AS total,
       round_even(avg(collected) FILTER (WHERE i < 30) * 100, 0) / 100 AS first_mean,
       round_even(avg(collected) FILTER (WHERE i >= 31) * 100, 0) / 100 AS last_mean,
       CASE WHEN avg(collected) FILTER (WHERE i >= 31) >= avg(collected) FILTER (WHERE i < 30)
            THEN 'up' ELSE 'down' END AS direction
FROM i"""

OFFICER_PRODUCTIVITY_SQL = """
SELECT o.id AS officer_id, o.name AS officer, b.name AS branch, o.role,
       round_even(coalesce((SELECT CAST(sum(p.amount_paid) AS DOUBLE) FROM payments p JOIN loans l ON p.loan_id = l.id
                            WHERE l.officer_id = o.id
                              AND p.paid_date BETWEEN DATE '2026-06-01' AND DATE '2026-06-30'), 0) * 100, 0) / 100
         AS collected,
       CAST((SELECT count(DISTINCT l.id) FROM loans l WHERE l.officer_id = o.id) AS BIGINT) AS loans
FROM officers o JOIN branches b ON o.branch_id = b.id"""

TOP_OVERDUE_LOANS_SQL = f"""
SELECT loan_id, branch, product, round_even(sum(unpaid) * 100, 0) / 100 AS overdue_amount,
       max(dpd) AS max_dpd, CAST(count(*) AS BIGINT) AS installments
FROM {_STATUS} s WHERE dpd > 0 GROUP BY loan_id, branch, product
ORDER BY sum(unpaid) DESC, loan_id LIMIT 200"""

OVERDUE_INSTALLMENTS_SQL = f"""
SELECT p.id AS payment_id, p.loan_id, l.branch, p.due_date, CAST(p.amount_due - p.amount_paid AS DOUBLE) AS unpaid
FROM payments p JOIN {_KNOWN_LOANS} l ON p.loan_id = l.id
WHERE p.due_date < DATE '2026-06-30' AND p.amount_paid < p.amount_due
ORDER BY unpaid DESC, payment_id LIMIT 100"""

PORTFOLIO_KPIS_SQL = f"""
WITH o AS ({LOAN_OUTSTANDING_SQL}),
l AS (SELECT k.*, o.outstanding, o.factor FROM {_KNOWN_LOANS} k JOIN o ON o.loan_id = k.id),
s AS {_STATUS},
a AS (SELECT
   (SELECT sum(outstanding) FROM l WHERE status <> 'closed') AS portfolio,
   (SELECT count(*) FROM l WHERE status = 'active') AS active_loans,
   (SELECT count(*) FROM l WHERE status = 'npa') AS npa_loans,
   (SELECT sum(outstanding) FROM l WHERE status = 'npa') AS npa,
   (SELECT CAST(sum(principal) AS DOUBLE) FROM l
     WHERE disbursed_on BETWEEN DATE '2026-06-01' AND DATE '2026-06-30') AS disb_now,
   (SELECT CAST(sum(principal) AS DOUBLE) FROM l
     WHERE disbursed_on BETWEEN DATE '2026-05-01' AND DATE '2026-05-31') AS disb_prev,
   (SELECT sum(amount_due) FROM s WHERE due_date BETWEEN DATE '2026-06-01' AND DATE '2026-06-30') AS due,
   (SELECT sum(amount_paid) FROM s WHERE due_date <= DATE '2026-06-30'
     AND paid_date BETWEEN DATE '2026-06-01' AND DATE '2026-06-30') AS collected,
   (SELECT CAST(sum(target_amount) AS DOUBLE) FROM collection_targets WHERE month = '2026-06') AS target,
   (SELECT sum(unpaid) FROM s WHERE dpd > 0) AS overdue,
   (SELECT avg(factor) FROM l) AS mean_factor),
z AS (SELECT coalesce(portfolio, 0) AS portfolio, active_loans, npa_loans, coalesce(npa, 0) AS npa,
             coalesce(disb_now, 0) AS disb_now, coalesce(disb_prev, 0) AS disb_prev, coalesce(due, 0) AS due,
             coalesce(collected, 0) AS collected, coalesce(target, 0) AS target, coalesce(overdue, 0) AS overdue,
             coalesce(mean_factor, 1.0) AS mean_factor FROM a)
SELECT round_even(portfolio * 100, 0) / 100 AS portfolio_outstanding,
       CAST(active_loans AS BIGINT) AS active_loans, CAST(npa_loans AS BIGINT) AS npa_loans,
       round_even(npa * 100, 0) / 100 AS npa_amount,
       round_even(disb_now * 100, 0) / 100 AS disbursed_mtd,
       round_even(due * 100, 0) / 100 AS due_mtd,
       round_even(collected * 100, 0) / 100 AS collected_mtd,
       round_even(CASE WHEN due = 0 THEN 0 ELSE 100 * collected / due END * 10, 0) / 10 AS efficiency_mtd,
       round_even(target * 100, 0) / 100 AS target_mtd,
       round_even(CASE WHEN target = 0 THEN 0 ELSE 100 * collected / target END * 10, 0) / 10 AS target_achievement,
       round_even(overdue * 100, 0) / 100 AS overdue_amount,
       round_even(CASE WHEN portfolio = 0 THEN 0 ELSE 100 * overdue / portfolio END * 100, 0) / 100 AS par_pct,
       round_even(collected * (1 - 1 / mean_factor) * 100, 0) / 100 AS interest_collected_mtd,
       round_even(CASE WHEN disb_prev = 0 THEN 0 ELSE 100 * (disb_now - disb_prev) / disb_prev END * 10, 0) / 10
         AS growth_mom_pct
FROM z"""

KPI_SUMMARY_SQL = f"""
WITH k AS ({PORTFOLIO_KPIS_SQL})
SELECT * FROM (
  SELECT 1 AS position, 'portfolio_outstanding' AS kpi, CAST(portfolio_outstanding AS DOUBLE) AS value FROM k
  UNION ALL SELECT 2, 'active_loans', CAST(active_loans AS DOUBLE) FROM k
  UNION ALL SELECT 3, 'npa_loans', CAST(npa_loans AS DOUBLE) FROM k
  UNION ALL SELECT 4, 'npa_amount', npa_amount FROM k
  UNION ALL SELECT 5, 'disbursed_mtd', disbursed_mtd FROM k
  UNION ALL SELECT 6, 'due_mtd', due_mtd FROM k
  UNION ALL SELECT 7, 'collected_mtd', collected_mtd FROM k
  UNION ALL SELECT 8, 'efficiency_mtd', efficiency_mtd FROM k
  UNION ALL SELECT 9, 'target_achievement', target_achievement FROM k
  UNION ALL SELECT 10, 'overdue_amount', overdue_amount FROM k
  UNION ALL SELECT 11, 'par_pct', par_pct FROM k
  UNION ALL SELECT 12, 'growth_mom_pct', growth_mom_pct FROM k) t"""

SQL_QUERY_SQL = f"""
SELECT branch, loans, round_even(principal, 0) AS principal FROM ({PORTFOLIO_BY_BRANCH_SQL}) p"""

COLLECTION_ANOMALIES_BY_BRANCH_SQL = """
WITH lb AS (SELECT l.id, b.name AS branch FROM loans l JOIN branches b ON l.branch_id = b.id),
br AS (SELECT DISTINCT lb.branch FROM lb WHERE lb.id IN (SELECT loan_id FROM payments)),
cal AS (SELECT CAST(d AS DATE) AS date FROM generate_series(DATE '2026-04-01', DATE '2026-06-30', INTERVAL 1 DAY) t(d)),
daily AS (SELECT lb.branch, p.paid_date AS date, CAST(sum(p.amount_paid) AS DOUBLE) AS c
          FROM payments p JOIN lb ON p.loan_id = lb.id
          WHERE p.paid_date BETWEEN DATE '2026-04-01' AND DATE '2026-06-30' GROUP BY 1, 2),
s AS (SELECT br.branch, cal.date, round_even(coalesce(daily.c, 0) * 100, 0) / 100 AS collected
      FROM br CROSS JOIN cal LEFT JOIN daily ON daily.branch = br.branch AND daily.date = cal.date),
m AS (SELECT branch, median(collected) AS med FROM s GROUP BY branch),
d AS (SELECT s.branch, median(abs(s.collected - m.med)) AS mad FROM s JOIN m USING (branch) GROUP BY s.branch),
z AS (SELECT s.branch, s.date, s.collected,
             round_even(0.6745 * (s.collected - m.med) / CASE WHEN d.mad = 0 THEN 1 ELSE d.mad END * 100, 0) / 100 AS z
      FROM s JOIN m USING (branch) JOIN d USING (branch))
SELECT branch, date, collected, z FROM z WHERE abs(z) >= 2.5"""
