"""Data-quality jobs: profiles, duplicates, outliers, issues and scores of the
bank statement lines, the raw MIS exports and the instalment table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanbook.operators import quality as qa
from loanbook.session import spread
from loanbook.sources.book import load_book
from loanbook.sources.exports import load_exports
from loanbook.sources.recon import BANK_LINES, load_bank_lines


def profile_columns(spark: SparkSession, path: str) -> DataFrame:
    return qa.profile_columns(load_bank_lines(spark, path))


def profile_basic(spark: SparkSession, path: str) -> DataFrame:
    return qa.profile_basic(qa.profile_columns(load_bank_lines(spark, path)))


def duplicate_row_count(spark: SparkSession, path: str) -> DataFrame:
    return qa.duplicate_row_count(load_bank_lines(spark, path))


def iqr_outliers(spark: SparkSession, path: str) -> DataFrame:
    return qa.iqr_outliers(load_bank_lines(spark, path))


def quality_issues(spark: SparkSession, path: str) -> DataFrame:
    lines = load_bank_lines(spark, path)
    return qa.quality_issues(lines, qa.profile_columns(lines), qa.duplicate_row_count(lines), qa.iqr_outliers(lines))


def quality_score(spark: SparkSession, path: str) -> DataFrame:
    lines = load_bank_lines(spark, path)
    profile, dups = qa.profile_columns(lines), qa.duplicate_row_count(lines)
    issues = qa.quality_issues(lines, profile, dups, qa.iqr_outliers(lines))
    return qa.quality_report(lines, profile, dups, issues)


def mixed_type_columns(spark: SparkSession, path: str) -> DataFrame:
    return qa.mixed_type_columns(spread(load_exports(spark, path)))


def composite_quality_score(spark: SparkSession, path: str) -> DataFrame:
    return qa.composite_quality_score(spread(load_exports(spark, path)))


def profile_columns_approx(spark: SparkSession, path: str) -> DataFrame:
    return qa.profile_columns_approx(load_book(spark, path).payments)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over bank_lines and loan_exports.

def _r(x: str, n: int) -> str:
    return f"round_even(({x}) * {10 ** n}, 0) / {10 ** n}"


def _text(name: str, kind: str) -> str:
    if kind == "timestamp":
        return f"strftime({name}, '%Y-%m-%d %H:%M:%S')"
    return f"CAST({name} AS VARCHAR)"


_BANK_KINDS = {f.name: ("timestamp" if f.dataType.simpleString().startswith("timestamp") else
                        "numeric" if f.dataType.simpleString() in ("int", "bigint", "double") else "other")
               for f in BANK_LINES.fields}


def _profile_sql() -> str:
    parts = []
    for i, f in enumerate(BANK_LINES.fields):
        c, kind = f.name, _BANK_KINDS[f.name]
        num = kind == "numeric"
        parts.append(f"""
SELECT {i} AS ord, '{c}' AS column_name, '{f.dataType.simpleString()}' AS data_type,
  (SELECT count(*) FROM bank_lines) AS rows,
  (SELECT count({c}) FROM bank_lines) AS non_null,
  (SELECT count(DISTINCT {c}) FROM bank_lines) AS distinct_values,
  (SELECT list(v ORDER BY n DESC, v) FROM (SELECT {_text(c, kind)} AS v, count(*) AS n FROM bank_lines
     WHERE {c} IS NOT NULL GROUP BY 1 ORDER BY n DESC, v LIMIT 3)) AS top3,
  (SELECT max(n) FROM (SELECT count(*) AS n FROM bank_lines WHERE {c} IS NOT NULL GROUP BY {c})) AS top_count,
  {f"(SELECT min({c})::DOUBLE FROM bank_lines)" if num else "NULL::DOUBLE"} AS min_value,
  {f"(SELECT max({c})::DOUBLE FROM bank_lines)" if num else "NULL::DOUBLE"} AS max_value,
  {f"(SELECT {_r(f'avg({c}::DOUBLE)', 4)} FROM bank_lines)" if num else "NULL::DOUBLE"} AS mean_value""")
    body = " UNION ALL ".join(parts)
    return f"""
WITH p AS ({body})
SELECT column_name, data_type, rows, non_null, rows - non_null AS missing,
  {_r('CASE WHEN rows = 0 THEN 0 ELSE 100.0 * (rows - non_null) / rows END', 1)} AS missing_pct,
  distinct_values,
  {_r('CASE WHEN non_null = 0 THEN 0 ELSE 100.0 * distinct_values / non_null END', 1)} AS distinct_pct,
  top3[1] AS top_value, top_count, top3, min_value, max_value, mean_value
FROM p"""


PROFILE_COLUMNS_SQL = _profile_sql()

PROFILE_BASIC_SQL = f"""
SELECT column_name, data_type, rows, missing, missing_pct, distinct_values AS unique_values, top_value AS sample
FROM ({PROFILE_COLUMNS_SQL}) p"""

DUPLICATE_ROW_COUNT_SQL = """
SELECT count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM bank_lines)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bank_lines)) AS duplicate_rows
FROM bank_lines"""

_NUMERIC = [c for c, k in _BANK_KINDS.items() if k == "numeric"]

IQR_OUTLIERS_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
  CASE WHEN q3 = q1 THEN 0 ELSE (SELECT count(*) FROM bank_lines
    WHERE {c} < q1 - 1.5 * (q3 - q1) OR {c} > q3 + 1.5 * (q3 - q1)) END AS outliers
FROM (SELECT quantile_cont({c}::DOUBLE, 0.25) AS q1, quantile_cont({c}::DOUBLE, 0.75) AS q3, count({c}) AS n
      FROM bank_lines) q WHERE n >= 4""" for c in _NUMERIC)

_EXPORT_TEXT = ["source_file", "loan_id", "customer_name", "disbursed_date", "branch", "product", "segment",
                "loan_amount", "outstanding", "emi_due", "emi_paid", "dpd"]
_WS = r"[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]"

MIXED_TYPE_COLUMNS_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS column_name, count({c}) AS non_null,
  CASE WHEN count({c}) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE regexp_full_match(
    regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g'), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'))
    / count({c}) END AS numeric_share,
  CASE WHEN count({c}) = 0 THEN false ELSE
    count(*) FILTER (WHERE regexp_full_match(regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g'),
      '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')) / count({c}) BETWEEN 0.05 AND 0.95
    AND count(*) FILTER (WHERE regexp_full_match(regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g'),
      '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')) / count({c}) NOT IN (0.05, 0.95) END AS mixed
FROM loan_exports""" for c in _EXPORT_TEXT)

COMPOSITE_QUALITY_SCORE_SQL = f"""
WITH m AS ({MIXED_TYPE_COLUMNS_SQL}),
a AS (SELECT count(*) AS rows, {' + '.join(f'count({c})' for c in ['source_file', 'extracted_at'] + _EXPORT_TEXT[1:])}
        AS filled FROM loan_exports),
d AS (SELECT count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM loan_exports)),
c AS (SELECT 100.0 * filled / (rows * 13) AS comp, 100.0 * distinct_rows / rows AS uniq,
             (SELECT 100.0 * count(*) FILTER (WHERE NOT mixed) / count(*) FROM m) AS cons FROM a, d),
s AS (SELECT *, {_r('0.45 * comp + 0.35 * uniq + 0.20 * cons', 1)} AS score FROM c)
SELECT {_r('comp', 1)} AS completeness_pct, {_r('uniq', 1)} AS uniqueness_pct, {_r('cons', 1)} AS consistency_pct,
       score, CASE WHEN score >= 90 THEN 'A' WHEN score >= 75 THEN 'B' WHEN score >= 60 THEN 'C'
                   WHEN score >= 40 THEN 'D' ELSE 'F' END AS grade
FROM s"""
