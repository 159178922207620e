"""Reconciliation jobs: ledger_entries (left, Ledger) against bank_lines
(right, Statement) by the ``utr`` reference, tolerance 1.0."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanbook.operators import recon as rc
from loanbook.operators import typo
from loanbook.plans import packs
from loanbook.session import fresh_dir
from loanbook.sources.recon import load_bank_lines, load_ledger

TOLERANCE = 1.0


def prepared(spark: SparkSession, path: str) -> DataFrame:
    return rc.recon_prepare(load_ledger(spark, path), load_bank_lines(spark, path), "utr", "amount")


def recon_prepare(spark: SparkSession, path: str) -> DataFrame:
    return prepared(spark, path)


def reconcile(spark: SparkSession, path: str, tolerance: float = TOLERANCE) -> DataFrame:
    return rc.reconcile(prepared(spark, path), tolerance)


def recon_duplicates(spark: SparkSession, path: str) -> DataFrame:
    return rc.recon_duplicates(prepared(spark, path))


def recon_summary(spark: SparkSession, path: str, tolerance: float = TOLERANCE) -> DataFrame:
    p = prepared(spark, path)
    return rc.recon_summary(p, rc.reconcile(p, tolerance))


def recon_root_causes(spark: SparkSession, path: str, tolerance: float = TOLERANCE) -> DataFrame:
    return rc.recon_root_causes(prepared(spark, path), tolerance)


def recon_residual(spark: SparkSession, path: str, tolerance: float = TOLERANCE) -> DataFrame:
    p = prepared(spark, path)
    return rc.recon_residual(rc.recon_summary(p, rc.reconcile(p, tolerance)), rc.recon_root_causes(p, tolerance))


def recon_typo_pairs(spark: SparkSession, path: str, threshold: float = 0.85, limit: int = 50) -> DataFrame:
    left, right = rc.unmatched_keys(rc.reconcile(prepared(spark, path), TOLERANCE))
    return typo.typo_pairs(left, right, threshold, limit)


def recon_typo_pairs_edit(spark: SparkSession, path: str, max_edits: int = 2) -> DataFrame:
    left, right = rc.unmatched_keys(rc.reconcile(prepared(spark, path), TOLERANCE))
    return typo.typo_pairs_edit(left, right, max_edits)


def merge_statements(spark: SparkSession, path: str) -> DataFrame:
    return packs.statement_pack(load_bank_lines(spark, path), fresh_dir(spark, "statement"))


MERGE_STATEMENTS_SQL = """
WITH lines AS (SELECT DISTINCT ON (statement_file, line_no) * FROM bank_lines),
files AS (SELECT statement_file, min(received_at) AS arrived FROM bank_lines GROUP BY 1),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY value_date, utr, narration, amount, statement_file ORDER BY line_no) AS occurrence
  FROM lines JOIN files USING (statement_file)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY value_date, utr, narration, amount, occurrence
                               ORDER BY arrived, statement_file) AS place
  FROM numbered)
SELECT value_date, utr, narration, amount, occurrence, statement_file, arrived AS received_at FROM ranked WHERE place = 1
"""

_PREPARED = """(SELECT 'Ledger' AS side, CASE WHEN trim(utr) <> '' THEN trim(utr) END AS key, amount FROM ledger_entries
  UNION ALL
  SELECT 'Statement', CASE WHEN trim(utr) <> '' THEN trim(utr) END, amount FROM bank_lines)"""

RECON_PREPARE_SQL = f"SELECT * FROM {_PREPARED} p"

_BASE = f"""(WITH p AS {_PREPARED},
g AS (SELECT key, count(*) FILTER (WHERE side = 'Ledger') AS left_rows,
             count(*) FILTER (WHERE side = 'Statement') AS right_rows,
             coalesce(sum(amount) FILTER (WHERE side = 'Ledger'), 0) AS ls,
             coalesce(sum(amount) FILTER (WHERE side = 'Statement'), 0) AS rs
      FROM p WHERE key IS NOT NULL GROUP BY key
      UNION ALL
      SELECT key, CASE WHEN side = 'Ledger' THEN 1 ELSE 0 END, CASE WHEN side = 'Ledger' THEN 0 ELSE 1 END,
             CASE WHEN side = 'Ledger' THEN amount ELSE 0 END, CASE WHEN side = 'Ledger' THEN 0 ELSE amount END
      FROM p WHERE key IS NULL)
SELECT key, CAST(left_rows AS BIGINT) AS left_rows, CAST(right_rows AS BIGINT) AS right_rows,
       round_even(ls * 100, 0) / 100 AS left_amount, round_even(rs * 100, 0) / 100 AS right_amount,
       round_even((ls - rs) * 100, 0) / 100 AS difference,
       CASE WHEN left_rows > 0 AND right_rows > 0 AND abs(round_even((ls - rs) * 100, 0) / 100) <= 1.0 THEN 'matched'
            WHEN left_rows > 0 AND right_rows > 0 THEN 'amount_mismatch'
            WHEN left_rows > 0 THEN 'only_left' ELSE 'only_right' END AS status,
       ls, rs
FROM g)"""

RECONCILE_SQL = f"SELECT key, left_rows, right_rows, left_amount, right_amount, difference, status FROM {_BASE} b"

_DUP_KEYS = f"""(SELECT side, key, count(*) AS n, sum(amount) AS s, min(amount) AS first_amount
  FROM {_PREPARED} p WHERE key IS NOT NULL GROUP BY side, key HAVING count(*) >= 2)"""

RECON_DUPLICATES_SQL = f"""
SELECT p.side, p.key, p.amount FROM {_PREPARED} p JOIN {_DUP_KEYS} d ON p.side = d.side AND p.key = d.key"""

RECON_SUMMARY_SQL = f"""
WITH b AS {_BASE}, p AS {_PREPARED}, d AS {_DUP_KEYS},
c AS (SELECT count(*) FILTER (WHERE status = 'matched') AS matched,
             count(*) FILTER (WHERE status = 'amount_mismatch') AS amount_mismatch,
             count(*) FILTER (WHERE status = 'only_left') AS only_left,
             count(*) FILTER (WHERE status = 'only_right') AS only_right FROM b),
t AS (SELECT coalesce(sum(amount) FILTER (WHERE side = 'Ledger'), 0) AS lt,
             coalesce(sum(amount) FILTER (WHERE side = 'Statement'), 0) AS rt FROM p),
dd AS (SELECT coalesce(sum(n) FILTER (WHERE side = 'Ledger'), 0) AS dl,
              coalesce(sum(n) FILTER (WHERE side = 'Statement'), 0) AS dr FROM d)
SELECT CAST(matched AS BIGINT) AS matched, CAST(amount_mismatch AS BIGINT) AS amount_mismatch,
       CAST(only_left AS BIGINT) AS only_left, CAST(only_right AS BIGINT) AS only_right,
       CAST(dl AS BIGINT) AS duplicate_rows_left, CAST(dr AS BIGINT) AS duplicate_rows_right,
       round_even(lt * 100, 0) / 100 AS left_total, round_even(rt * 100, 0) / 100 AS right_total,
       round_even((lt - rt) * 100, 0) / 100 AS net_difference,
       round_even(CASE WHEN matched + amount_mismatch = 0 THEN 0
                       ELSE 100.0 * matched / (matched + amount_mismatch) END * 10, 0) / 10 AS match_rate_pct
FROM c, t, dd"""

_CAUSES = f"""(WITH b AS {_BASE}, d AS {_DUP_KEYS},
raw AS (
  SELECT 'missing_in_statement' AS cause, count(*) AS records, sum(ls) AS impact, false AS overlapping, 1 AS o
    FROM b WHERE status = 'only_left'
  UNION ALL SELECT 'missing_in_ledger', count(*), -sum(rs), false, 2 FROM b WHERE status = 'only_right'
  UNION ALL SELECT 'amount_mismatch', count(*), sum(ls - rs), false, 3 FROM b WHERE status = 'amount_mismatch'
  UNION ALL SELECT 'duplicates', coalesce(sum(n - 1), 0),
     coalesce(sum(CASE WHEN side = 'Ledger' THEN s - first_amount ELSE first_amount - s END), 0), true, 4 FROM d),
r AS (SELECT cause, CAST(records AS BIGINT) AS records, round_even(impact * 100, 0) / 100 AS impact, overlapping
      FROM raw WHERE records > 0)
SELECT cause, records, impact,
       round_even(CASE WHEN sum(abs(impact)) OVER () = 0 THEN 0
                       ELSE 100 * abs(impact) / sum(abs(impact)) OVER () END * 10, 0) / 10 AS share_pct,
       overlapping FROM r)"""

RECON_ROOT_CAUSES_SQL = f"SELECT cause, records, impact, share_pct, overlapping FROM {_CAUSES} c"

RECON_RESIDUAL_SQL = f"""
WITH s AS ({RECON_SUMMARY_SQL}), c AS {_CAUSES},
e AS (SELECT round_even(coalesce((SELECT sum(impact) FROM c WHERE NOT overlapping), 0) * 100, 0) / 100 AS explained)
SELECT s.net_difference AS net, e.explained, round_even((s.net_difference - e.explained) * 100, 0) / 100 AS unexplained,
       abs(round_even((s.net_difference - e.explained) * 100, 0) / 100) > greatest(0.01, 0.001 * abs(s.net_difference))
         AS flagged
FROM s, e"""

_UNMATCHED = f"""(SELECT key, status FROM {_BASE} b WHERE key IS NOT NULL AND status IN ('only_left', 'only_right'))"""

RECON_TYPO_PAIRS_EDIT_SQL = f"""
WITH u AS {_UNMATCHED},
c AS (SELECT l.key AS left_key, r.key AS right_key, levenshtein(l.key, r.key) AS distance
      FROM u l, u r WHERE l.status = 'only_left' AND r.status = 'only_right'
        AND abs(length(l.key) - length(r.key)) <= 2),
f AS (SELECT * FROM c WHERE distance BETWEEN 1 AND 2)
SELECT left_key, arg_min(right_key, (distance, right_key)) AS right_key, CAST(min(distance) AS INTEGER) AS distance
FROM f GROUP BY left_key"""
