"""Scorecard jobs: health score, insights, per-branch health and the executive brief."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanbook.jobs import REPORT_DATE
from loanbook.jobs.portfolio import PORTFOLIO_KPIS_SQL
from loanbook.operators import portfolio as pf
from loanbook.operators import scorecard as sc
from loanbook.plans.sinks import write_sections
from loanbook.session import fresh_dir
from loanbook.sources.book import load_book


def health_score(spark: SparkSession, path: str, as_of=REPORT_DATE) -> DataFrame:
    return sc.health_score(pf.portfolio_kpis(load_book(spark, path), as_of))


def insights(spark: SparkSession, path: str, as_of=REPORT_DATE) -> DataFrame:
    return sc.executive_sections(load_book(spark, path), as_of)["insights"]


def branch_health_scores(spark: SparkSession, path: str, as_of=REPORT_DATE) -> DataFrame:
    return sc.branch_health_scores(load_book(spark, path), as_of)


def executive_brief(spark: SparkSession, path: str, as_of=REPORT_DATE) -> DataFrame:
    """Write the brief's six sections to a new folder and return its one-row summary."""
    sections = sc.executive_sections(load_book(spark, path), as_of)
    folder = fresh_dir(spark, "executive-brief")
    write_sections(list(sections.items()), folder)
    written = {name: spark.read.schema(df.schema).parquet(f"{folder}/{i:02d}_{name}")
               for i, (name, df) in enumerate(sections.items(), start=1)}
    return sc.brief_summary(written, as_of)


def _health_sql(source: str, extra: str = "") -> str:
    return f"""
WITH k AS ({source}),
c AS (SELECT {extra} least(efficiency_mtd, 110) / 110 * 100 AS efficiency_component,
             greatest(0, 100 - 8 * par_pct) AS quality_component,
             least(target_achievement, 120) / 120 * 100 AS achievement_component,
             least(greatest(growth_mom_pct + 25, 0), 50) / 50 * 100 AS growth_component FROM k),
s AS (SELECT *, round_even((0.35 * efficiency_component + 0.35 * quality_component
        + 0.15 * achievement_component + 0.15 * growth_component) * 10, 0) / 10 AS score FROM c)
SELECT * EXCLUDE (score), score,
       CASE WHEN score >= 90 THEN 'A+' WHEN score >= 80 THEN 'A' WHEN score >= 70 THEN 'B'
            WHEN score >= 60 THEN 'C' ELSE 'D' END AS grade FROM s"""


HEALTH_SCORE_SQL = _health_sql(PORTFOLIO_KPIS_SQL)

_BRANCH_KPIS = """
WITH pp AS (SELECT loan_id, sum(amount_paid) AS paid FROM payments WHERE due_date <= DATE '2026-06-30'
            GROUP BY loan_id),
l AS (SELECT l.*, b.name AS branch,
        greatest(CAST(l.principal AS DOUBLE) - CAST(coalesce(pp.paid, 0) AS DOUBLE)
                 / (1 + l.interest_rate / 100.0 * l.tenure_months / 12.0), 0.0) AS outstanding
      FROM loans l JOIN branches b ON l.branch_id = b.id LEFT JOIN pp ON pp.loan_id = l.id),
s AS (SELECT p.*, l.branch_id, greatest(p.amount_due - p.amount_paid, 0) AS unpaid,
        CASE WHEN p.due_date < DATE '2026-06-30' AND greatest(p.amount_due - p.amount_paid, 0) > 0.005
             THEN 1 ELSE 0 END AS late
      FROM payments p JOIN l ON p.loan_id = l.id),
t AS (SELECT branch_id, CAST(sum(target_amount) AS DOUBLE) AS target FROM collection_targets
      WHERE month = '2026-06' GROUP BY branch_id),
g AS (SELECT l.branch_id, any_value(l.branch) AS branch,
        coalesce(sum(outstanding) FILTER (WHERE status <> 'closed'), 0) AS portfolio,
        coalesce(CAST(sum(principal) FILTER (WHERE disbursed_on BETWEEN DATE '2026-06-01' AND DATE '2026-06-30')
          AS DOUBLE), 0) AS dn,
        coalesce(CAST(sum(principal) FILTER (WHERE disbursed_on BETWEEN DATE '2026-05-01' AND DATE '2026-05-31')
          AS DOUBLE), 0) AS dp
      FROM l GROUP BY l.branch_id),
m AS (SELECT branch_id,
        CAST(coalesce(sum(amount_due) FILTER (WHERE due_date BETWEEN DATE '2026-06-01' AND DATE '2026-06-30'), 0)
          AS DOUBLE) AS due,
        CAST(coalesce(sum(amount_paid) FILTER (WHERE due_date <= DATE '2026-06-30'
          AND paid_date BETWEEN DATE '2026-06-01' AND DATE '2026-06-30'), 0) AS DOUBLE) AS collected,
        CAST(coalesce(sum(unpaid) FILTER (WHERE late = 1), 0) AS DOUBLE) AS overdue
      FROM s GROUP BY branch_id)
SELECT g.branch_id, g.branch,
  round_even(CASE WHEN coalesce(m.due, 0) = 0 THEN 0 ELSE 100 * m.collected / m.due END * 10, 0) / 10 AS efficiency_mtd,
  round_even(CASE WHEN g.portfolio = 0 THEN 0 ELSE 100 * coalesce(m.overdue, 0) / g.portfolio END * 100, 0) / 100
    AS par_pct,
  round_even(CASE WHEN coalesce(t.target, 0) = 0 THEN 0 ELSE 100 * coalesce(m.collected, 0) / t.target END * 10, 0)
    / 10 AS target_achievement,
  round_even(CASE WHEN g.dp = 0 THEN 0 ELSE 100 * (g.dn - g.dp) / g.dp END * 10, 0) / 10 AS growth_mom_pct
FROM g LEFT JOIN m ON m.branch_id = g.branch_id LEFT JOIN t ON t.branch_id = g.branch_id"""

BRANCH_HEALTH_SCORES_SQL = f"""
SELECT branch_id, branch, efficiency_mtd, par_pct, target_achievement, growth_mom_pct, score, grade
FROM ({_health_sql(_BRANCH_KPIS, "branch_id, branch, efficiency_mtd, par_pct, target_achievement, growth_mom_pct,")}) h"""
