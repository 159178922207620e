"""Jobs over the raw MIS exports (``loan_exports``): amount normalisation,
cleaning steps, role conforming, the one-click templates, pivots and the
comparison of two month-end extracts.

"The June export" is the 2026-06-30 extract, taken on 2026-07-01; the May
extract was taken on 2026-06-01.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.jobs import REPORT_DATE
from loanbook.operators import cleaning as cl
from loanbook.operators import diff as df_
from loanbook.operators import pivot as pv
from loanbook.operators import portfolio as pf
from loanbook.operators import templates as tp
from loanbook.functions.amounts import parse_amount, parse_amount_columns
from loanbook.session import save_step, spread
from loanbook.sources.book import load_book
from loanbook.sources.exports import DATA_COLUMNS, FILE_COLUMNS, MONEY_COLUMNS, extract_of, load_exports

JUNE_EXTRACT = dt.date(2026, 7, 1)
MAY_EXTRACT = dt.date(2026, 6, 1)


def exports_for_parsing(spark: SparkSession, path: str) -> DataFrame:
    """The exports, spread over the cluster when the files are few: every job here parses text per cell."""
    return spread(load_exports(spark, path))


def june_rows(spark: SparkSession, path: str) -> DataFrame:
    """The June extract with blank rows dropped: the input of pivots and templates."""
    return cl.drop_blank_rows(spread(extract_of(load_exports(spark, path), JUNE_EXTRACT)), DATA_COLUMNS)


def june_conformed(spark: SparkSession, path: str) -> DataFrame:
    rows = june_rows(spark, path)
    if rows.isEmpty():
        raise ValueError("the June extract has no rows")
    return tp.conform(rows)


# --- amounts and cleaning ---------------------------------------------------

def normalise_amounts(spark: SparkSession, path: str) -> DataFrame:
    """The exports with money as numbers; the counts of parsed and rejected values go to a new folder beside it."""
    exports = exports_for_parsing(spark, path)
    save_step(amount_parse_counts(exports), "amount-parse-counts")
    return parse_amount_columns(exports, MONEY_COLUMNS)


def amount_parse_counts(exports: DataFrame, columns: list[str] = MONEY_COLUMNS) -> DataFrame:
    """Side output of the amount normalisation: (column_name, parsed, rejected) over non-null inputs."""
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.count_if(F.col(c).isNotNull() & parse_amount(F.col(c)).isNotNull()).alias(f"p{i}"),
                 F.count_if(F.col(c).isNotNull() & parse_amount(F.col(c)).isNull()).alias(f"r{i}")]
    return exports.agg(*aggs).select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"p{i}").alias("parsed"), F.col(f"r{i}").alias("rejected"))
        for i, c in enumerate(columns)])))


def conform_export(spark: SparkSession, path: str) -> DataFrame:
    return tp.conform(june_rows(spark, path))


def standardise_headers(spark: SparkSession, path: str) -> DataFrame:
    return cl.standardise_headers(load_exports(spark, path))[0]


def drop_blank_rows(spark: SparkSession, path: str) -> DataFrame:
    return cl.drop_blank_rows(load_exports(spark, path), DATA_COLUMNS)


def normalise_whitespace(spark: SparkSession, path: str) -> DataFrame:
    return cl.normalise_whitespace(exports_for_parsing(spark, path))


def drop_duplicate_rows(spark: SparkSession, path: str) -> DataFrame:
    return cl.drop_duplicate_rows(load_exports(spark, path))


def infer_date_columns(spark: SparkSession, path: str) -> DataFrame:
    return cl.infer_date_columns(exports_for_parsing(spark, path))[0]


# --- pivots -----------------------------------------------------------------

def group_summary(spark: SparkSession, path: str) -> DataFrame:
    return pv.group_summary(june_rows(spark, path), "branch", "outstanding")


def crosstab(spark: SparkSession, path: str) -> DataFrame:
    return pv.crosstab(june_rows(spark, path), "branch", "product", "outstanding").withColumnRenamed("sum", "value")


def crosstab_aggregates(spark: SparkSession, path: str) -> DataFrame:
    """Average, median, extremes and counts of outstanding money for every branch and product."""
    return pv.crosstab(june_rows(spark, path), "branch", "product", "outstanding",
                       ["average", "median", "minimum", "maximum", "count", "count_distinct"])


def with_total(spark: SparkSession, path: str, as_of=REPORT_DATE, days: int = 30) -> DataFrame:
    table = pf.disbursement_by_branch(load_book(spark, path), days, as_of)
    return pv.with_total(table, "branch", ["disbursed", "loans"], {"avg_ticket": ("disbursed", "loans", 2)})


# --- templates ----------------------------------------------------------------

def export_disbursement_by_branch(spark: SparkSession, path: str) -> DataFrame:
    return tp.disbursement_by_branch(june_conformed(spark, path))


def export_disbursement_by_product(spark: SparkSession, path: str) -> DataFrame:
    return tp.disbursement_by_product(june_conformed(spark, path))


def export_disbursement_trend(spark: SparkSession, path: str) -> DataFrame:
    return tp.disbursement_trend(june_conformed(spark, path))


def export_disbursement_kpis(spark: SparkSession, path: str) -> DataFrame:
    return tp.disbursement_kpis(june_conformed(spark, path))


def export_dpd_matrix(spark: SparkSession, path: str) -> DataFrame:
    return tp.dpd_matrix(june_conformed(spark, path))


def export_par_kpis(spark: SparkSession, path: str) -> DataFrame:
    return tp.par_kpis(june_conformed(spark, path))


def export_collection_efficiency(spark: SparkSession, path: str) -> DataFrame:
    return tp.collection_efficiency(june_conformed(spark, path))


def export_concentration(spark: SparkSession, path: str) -> DataFrame:
    return tp.concentration(june_conformed(spark, path))


def export_portfolio_kpis(spark: SparkSession, path: str) -> DataFrame:
    return tp.portfolio_kpis(june_conformed(spark, path))


def export_worst_accounts(spark: SparkSession, path: str) -> DataFrame:
    rows = june_rows(spark, path)
    dpd_col = tp.find_role(rows.columns, tp.TEMPLATE_ROLES["collection_dpd"]["dpd"])
    dpd = F.coalesce(parse_amount(F.col(dpd_col)).try_cast("int"), F.lit(0))
    return tp.worst_accounts(rows, dpd)


def export_top_exposures(spark: SparkSession, path: str) -> DataFrame:
    return tp.top_exposures(june_conformed(spark, path))


# --- extract comparison -------------------------------------------------------

def extract_sides(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    exports = load_exports(spark, path)
    left = extract_of(exports, MAY_EXTRACT).drop(*FILE_COLUMNS)
    right = extract_of(exports, JUNE_EXTRACT).drop(*FILE_COLUMNS)
    return df_.distinct_keyed(left, "loan_id"), df_.distinct_keyed(right, "loan_id")


def diff_rows(spark: SparkSession, path: str) -> DataFrame:
    return df_.diff_rows(*extract_sides(spark, path), "loan_id")


def diff_cells(spark: SparkSession, path: str) -> DataFrame:
    return df_.diff_cells(*extract_sides(spark, path), "loan_id")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB). The amount grammar is restated step by step as a
# chain of CTEs; RE2 has no look-ahead, so the currency prefix keeps the
# character after it with a back-reference.

_WS = r"[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]"


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def amount_sql(source: str, cols: list[str], keep: str = "*") -> str:
    """SELECT over ``source`` with ``cols`` replaced by parsed amounts (DuckDB)."""
    steps = []
    s0 = ", ".join(f"{_trim(f'CAST({c} AS VARCHAR)')} AS t_{c}" for c in cols)
    steps.append(f"a0 AS (SELECT {keep}, {s0} FROM {source})")
    s1 = ", ".join(f"regexp_matches(t_{c}, '[0-9]') AS d_{c}, "
                   f"lower(regexp_extract(t_{c}, '(?i){_WS}*(cr|dr)\\.?$', 1)) AS sx_{c}, "
                   f"{_trim(f'regexp_replace(t_{c}, {chr(39)}(?i){_WS}*(cr|dr)\\.?${chr(39)}, {chr(39)}{chr(39)})')} AS u_{c}"
                   for c in cols)
    steps.append(f"a1 AS (SELECT *, {s1} FROM a0)")
    s2 = ", ".join(f"(starts_with(u_{c}, '(') AND ends_with(u_{c}, ')')) AS e_{c}" for c in cols)
    steps.append(f"a2 AS (SELECT *, {s2} FROM a1)")
    s3 = ", ".join(f"CASE WHEN e_{c} THEN {_trim(f'substr(u_{c}, 2, length(u_{c}) - 2)')} ELSE u_{c} END AS v_{c}"
                   for c in cols)
    steps.append(f"a3 AS (SELECT *, {s3} FROM a2)")
    s4 = ", ".join(f"regexp_replace(v_{c}, '(?i)^(rs\\.?|inr|npr|bdt|usd|eur|gbp|[₹$€£₨]){_WS}*([0-9(.+-])', '\\2')"
                   f" AS w_{c}" for c in cols)
    steps.append(f"a4 AS (SELECT *, {s4} FROM a3)")
    s5 = ", ".join(f"replace(replace(replace(CASE WHEN ends_with(w_{c}, '%') THEN "
                   f"{_trim(f'left(w_{c}, length(w_{c}) - 1)')} ELSE w_{c} END, ',', ''), ' ', ''), '_', '') AS x_{c}"
                   for c in cols)
    steps.append(f"a5 AS (SELECT *, {s5} FROM a4)")
    s6 = ", ".join(f"CASE WHEN d_{c} AND regexp_full_match(x_{c}, '[+-]?[0-9]*(\\.[0-9]+)?') "
                   f"AND regexp_matches(x_{c}, '[0-9]') THEN "
                   f"(CASE WHEN (sx_{c} = 'dr') <> e_{c} THEN -1 ELSE 1 END) * TRY_CAST(x_{c} AS DOUBLE) END AS p_{c}"
                   for c in cols)
    steps.append(f"a6 AS (SELECT *, {s6} FROM a5)")
    return "WITH " + ",\n".join(steps) + "\nSELECT * FROM a6"


_EXPORT_COLS = ["source_file", "extracted_at"] + DATA_COLUMNS
_NOT_BLANK = " OR ".join(f"{c} IS NOT NULL" for c in DATA_COLUMNS)
_JUNE = ("(SELECT * FROM loan_exports WHERE extracted_at >= TIMESTAMP '2026-07-01 00:00:00' "
         f"AND extracted_at < TIMESTAMP '2026-07-02 00:00:00' AND ({_NOT_BLANK}))")

NORMALISE_AMOUNTS_SQL = (f"SELECT {', '.join(f'p_{c} AS {c}' if c in MONEY_COLUMNS else c for c in _EXPORT_COLS)} "
                         f"FROM ({amount_sql('loan_exports', MONEY_COLUMNS)}) z")

DROP_BLANK_ROWS_SQL = f"SELECT * FROM loan_exports WHERE {_NOT_BLANK}"

DROP_DUPLICATE_ROWS_SQL = "SELECT DISTINCT * FROM loan_exports"

STANDARDISE_HEADERS_SQL = "SELECT * FROM loan_exports"

NORMALISE_WHITESPACE_SQL = "SELECT source_file, extracted_at, " + ", ".join(
    f"regexp_replace({_trim(c)}, '{_WS}+', ' ', 'g') AS {c}" for c in DATA_COLUMNS) + " FROM loan_exports"
NORMALISE_WHITESPACE_SQL = NORMALISE_WHITESPACE_SQL.replace(
    "SELECT source_file, extracted_at,",
    f"SELECT regexp_replace({_trim('source_file')}, '{_WS}+', ' ', 'g') AS source_file, extracted_at,")

_CONFORMED = f"""(SELECT coalesce(loan_id, '—') AS id, coalesce(customer_name, '(unknown)') AS name,
  coalesce(branch, '(all)') AS branch, coalesce(product, '(all)') AS product, disbursed_date AS date,
  coalesce(p_loan_amount, 0) AS amount, coalesce(p_outstanding, 0) AS outstanding,
  coalesce(p_emi_due, 0) AS due, coalesce(p_emi_paid, 0) AS paid, CAST(trunc(coalesce(p_dpd, 0)) AS INTEGER) AS dpd
FROM ({amount_sql(_JUNE, ['loan_amount', 'outstanding', 'emi_due', 'emi_paid', 'dpd'])}) z)"""

CONFORM_EXPORT_SQL = f"SELECT * FROM {_CONFORMED} c"


def _r(x: str, n: int) -> str:
    return f"round_even(({x}) * {10 ** n}, 0) / {10 ** n}"


EXPORT_DISBURSEMENT_BY_BRANCH_SQL = f"""
SELECT branch, false AS is_total, {_r('sum(amount)', 2)} AS disbursed, count(*) AS loans,
       {_r('sum(amount) / count(*)', 0)} AS avg_ticket FROM {_CONFORMED} c GROUP BY branch
UNION ALL
SELECT 'TOTAL', true, {_r('sum(amount)', 2)}, count(*), {_r('sum(amount) / count(*)', 0)} FROM {_CONFORMED} c"""

EXPORT_DISBURSEMENT_BY_PRODUCT_SQL = f"""
SELECT product, false AS is_total, {_r('sum(amount)', 2)} AS disbursed, count(*) AS loans
FROM {_CONFORMED} c GROUP BY product
UNION ALL SELECT 'TOTAL', true, {_r('sum(amount)', 2)}, count(*) FROM {_CONFORMED} c"""

_DPD_BUCKETS_SQL = ("count(*) FILTER (WHERE dpd <= 0) AS current, "
                    "count(*) FILTER (WHERE dpd BETWEEN 1 AND 30) AS dpd_1_30, "
                    "count(*) FILTER (WHERE dpd BETWEEN 31 AND 60) AS dpd_31_60, "
                    "count(*) FILTER (WHERE dpd BETWEEN 61 AND 90) AS dpd_61_90, "
                    "count(*) FILTER (WHERE dpd >= 91) AS dpd_90_plus")

EXPORT_DPD_MATRIX_SQL = f"""
SELECT branch, false AS is_total, {_DPD_BUCKETS_SQL} FROM {_CONFORMED} c GROUP BY branch
UNION ALL SELECT 'TOTAL', true, {_DPD_BUCKETS_SQL} FROM {_CONFORMED} c"""

EXPORT_PAR_KPIS_SQL = f"""
SELECT count(*) FILTER (WHERE dpd > 0) AS overdue_accounts,
  {_r("CASE WHEN coalesce(sum(outstanding), 0) = 0 THEN 0 ELSE 100 * coalesce(sum(outstanding) FILTER (WHERE dpd > 30), 0) / sum(outstanding) END", 1)} AS par30_pct,
  {_r("CASE WHEN coalesce(sum(outstanding), 0) = 0 THEN 0 ELSE 100 * coalesce(sum(outstanding) FILTER (WHERE dpd > 90), 0) / sum(outstanding) END", 1)} AS par90_pct,
  CASE WHEN sum(due) > 0 THEN {_r('100 * sum(paid) / sum(due)', 1)} END AS efficiency_pct
FROM {_CONFORMED} c"""

EXPORT_COLLECTION_EFFICIENCY_SQL = f"""
WITH g AS (SELECT branch, false AS is_total, sum(due) AS du, sum(paid) AS pa FROM {_CONFORMED} c GROUP BY branch
           UNION ALL SELECT 'TOTAL', true, sum(due), sum(paid) FROM {_CONFORMED} c)
SELECT branch, is_total, {_r('du', 2)} AS due, {_r('pa', 2)} AS paid,
       {_r('CASE WHEN du = 0 THEN 0 ELSE 100 * pa / du END', 1)} AS efficiency_pct
FROM g WHERE (SELECT du FROM g WHERE is_total) > 0"""

EXPORT_CONCENTRATION_SQL = f"""
WITH c AS {_CONFORMED},
g AS (SELECT 'branch' AS dimension, branch AS value, false AS is_total, sum(outstanding) AS o, count(*) AS loans
      FROM c GROUP BY branch
      UNION ALL SELECT 'product', product, false, sum(outstanding), count(*) FROM c GROUP BY product
      UNION ALL SELECT 'branch', 'TOTAL', true, sum(outstanding), count(*) FROM c
      UNION ALL SELECT 'product', 'TOTAL', true, sum(outstanding), count(*) FROM c),
t AS (SELECT sum(outstanding) AS total FROM c)
SELECT dimension, value, is_total, {_r('o', 2)} AS outstanding, loans,
       {_r('CASE WHEN t.total = 0 THEN 0 ELSE 100 * o / t.total END', 1)} AS share_pct FROM g, t"""

EXPORT_PORTFOLIO_KPIS_SQL = f"""
SELECT {_r('coalesce(sum(outstanding), 0)', 2)} AS book_size, count(*) AS accounts,
  {_r("CASE WHEN coalesce(sum(outstanding), 0) = 0 THEN 0 ELSE 100 * coalesce(sum(outstanding) FILTER (WHERE dpd > 30), 0) / sum(outstanding) END", 1)} AS par30_pct,
  {_r('CASE WHEN count(*) = 0 THEN 0 ELSE sum(outstanding) / count(*) END', 2)} AS avg_exposure
FROM {_CONFORMED} c"""

EXPORT_DISBURSEMENT_KPIS_SQL = f"""
WITH c AS {_CONFORMED}, b AS (SELECT branch, {_r('sum(amount)', 2)} AS d FROM c GROUP BY branch)
SELECT {_r('coalesce(sum(amount), 0)', 2)} AS total_disbursed, count(*) AS loans,
       {_r('CASE WHEN count(*) = 0 THEN 0 ELSE sum(amount) / count(*) END', 2)} AS avg_ticket,
       (SELECT branch FROM b ORDER BY d DESC, branch LIMIT 1) AS top_branch
FROM c"""

EXPORT_TOP_EXPOSURES_SQL = f"""
SELECT id AS loan_id, name AS customer, branch, outstanding, dpd FROM {_CONFORMED} c
ORDER BY outstanding DESC, id LIMIT 20"""

EXPORT_WORST_ACCOUNTS_SQL = f"""
WITH z AS ({amount_sql(_JUNE, ['dpd'], keep='*')})
SELECT {', '.join(_EXPORT_COLS)} FROM z
WHERE CAST(trunc(coalesce(p_dpd, 0)) AS INTEGER) > 0
ORDER BY CAST(trunc(coalesce(p_dpd, 0)) AS INTEGER) DESC, loan_id ASC NULLS LAST, source_file LIMIT 50"""

_OUT = f"(SELECT coalesce(branch, '(blank)') AS g, p_outstanding AS v, outstanding AS raw FROM ({amount_sql(_JUNE, ['outstanding'])}) z)"
_SUMMARY_AGGS = (f"coalesce({_r('sum(v)', 2)}, 0) AS sum, {_r('round(avg(v), 9)', 2)} AS average, {_r('median(v)', 2)} AS median, "
                 f"count(raw) AS count, count(DISTINCT raw) AS count_distinct, {_r('min(v)', 2)} AS minimum, "
                 f"{_r('max(v)', 2)} AS maximum")

GROUP_SUMMARY_SQL = f"""
SELECT g AS branch, false AS is_total, {_SUMMARY_AGGS} FROM {_OUT} o GROUP BY g
UNION ALL SELECT 'TOTAL', true, {_SUMMARY_AGGS} FROM {_OUT} o"""

_CT = f"(SELECT coalesce(branch, '(blank)') AS r, coalesce(product, '(blank)') AS c, p_outstanding AS v, outstanding AS raw FROM ({amount_sql(_JUNE, ['outstanding'])}) z)"

CROSSTAB_SQL = f"""
WITH x AS {_CT}, grid AS (SELECT r, c FROM (SELECT DISTINCT r FROM x) a, (SELECT DISTINCT c FROM x) b)
SELECT grid.r AS branch, grid.c AS product, false AS is_total,
       coalesce({_r('sum(x.v)', 2)}, 0) AS value
FROM grid LEFT JOIN x ON x.r = grid.r AND x.c = grid.c GROUP BY grid.r, grid.c
UNION ALL SELECT 'TOTAL', c, true, coalesce({_r('sum(v)', 2)}, 0) FROM x GROUP BY c"""

_CT_AGGS = ", ".join([f"coalesce({_r(f, 2)}, 0) AS {name}" for f, name in (
    ("round(avg(v), 9)", "average"), ("median(v)", "median"), ("min(v)", "minimum"), ("max(v)", "maximum"))]
    + ["count(raw) AS count", "count(DISTINCT raw) AS count_distinct"])

CROSSTAB_AGGREGATES_SQL = f"""
WITH x AS {_CT}, grid AS (SELECT r, c FROM (SELECT DISTINCT r FROM x) a, (SELECT DISTINCT c FROM x) b)
SELECT grid.r AS branch, grid.c AS product, false AS is_total, {_CT_AGGS}
FROM grid LEFT JOIN x ON x.r = grid.r AND x.c = grid.c GROUP BY grid.r, grid.c
UNION ALL SELECT 'TOTAL', c, true, {_CT_AGGS} FROM x GROUP BY c"""

_EXTRACT = ("(SELECT DISTINCT " + ", ".join(DATA_COLUMNS) + " FROM loan_exports WHERE extracted_at >= TIMESTAMP '{d} 00:00:00' "
            "AND extracted_at < TIMESTAMP '{d} 00:00:00' + INTERVAL 1 DAY AND loan_id IS NOT NULL)")
_LEFT = _EXTRACT.format(d="2026-06-01")
_RIGHT = _EXTRACT.format(d="2026-07-01")

DIFF_ROWS_SQL = f"""
SELECT 'left' AS side, * FROM {_LEFT} l WHERE loan_id NOT IN (SELECT loan_id FROM {_RIGHT} r)
UNION ALL
SELECT 'right', * FROM {_RIGHT} r WHERE loan_id NOT IN (SELECT loan_id FROM {_LEFT} l)"""

DIFF_CELLS_SQL = f"""
WITH l AS {_LEFT}, r AS {_RIGHT},
u AS (SELECT l.loan_id, c.column_name, c.left_value, c.right_value
      FROM l JOIN r ON l.loan_id = r.loan_id,
      LATERAL (VALUES {', '.join(f"('{c}', l.{c}, r.{c})" for c in DATA_COLUMNS if c != 'loan_id')})
        c(column_name, left_value, right_value))
SELECT * FROM u WHERE {_trim('left_value')} IS DISTINCT FROM {_trim('right_value')}"""
