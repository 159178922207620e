"""Book ingestion: read the five lending tables with declared types, validate
keys, required values, domains and references, write the accepted rows as
conformed tables and quarantine the rest with the first rule they failed.

Parents are validated and written before their children, and children are
checked against the written parent keys, so each reference check reads a
finished table rather than re-running the parent's validation. Rows are joined
only to the keys that fail a check, so a large table is neither sorted nor
moved to find the few rows that it rejects.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.plans.sinks import export_result
from loanbook.session import join_keys, save_step
from loanbook.sources.book import BOOK_SCHEMAS, read_table

STATUSES = ["active", "closed", "npa"]
#: Key columns per table.
KEYS = {"branches": ["id"], "officers": ["id"], "loans": ["id"], "payments": ["id"],
        "collection_targets": ["branch_id", "month"]}
#: Columns that may be NULL.
NULLABLE = {"paid_date", "mode"}
#: Money columns that may not be negative.
NON_NEGATIVE = {"payments": ["amount_due", "amount_paid"], "loans": ["principal"],
                "collection_targets": ["target_amount"]}
#: Reference checks in order: (table, column, parent table).
REFERENCES = [("officers", "branch_id", "branches"), ("collection_targets", "branch_id", "branches"),
              ("loans", "branch_id", "branches"), ("loans", "officer_id", "officers"),
              ("payments", "loan_id", "loans")]
#: Tables in the order they are validated, parents first.
ORDER = ["branches", "officers", "collection_targets", "loans", "payments"]
#: Keys that one task counts, so that its memory does not grow with the table.
KEYS_PER_TASK = 1_000_000


def _repeated(df: DataFrame, keys: list[str], rows: int) -> DataFrame:
    """The keys of more than one row, marked ``_dup``; nearly all are unique, so none are counted before they are dealt out."""
    dealt = df.select(*keys).dropna().repartition(rows // KEYS_PER_TASK + 1, *keys)
    return dealt.groupBy(*keys).agg(F.count("*").alias("_n")).filter("_n > 1").select(*keys, F.lit(True).alias("_dup"))


def _unknown(df: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """The values of ``column`` that are no ``id`` of ``parent``, marked ``_unknown_`` and the column's name."""
    named = df.select(column).dropna().distinct()
    return named.join(parent.select(F.col("id").alias(column)), column, "left_anti").withColumn(f"_unknown_{column}", F.lit(True))


def _rules(df: DataFrame, table: str, parents: dict[str, DataFrame], rows: int) -> DataFrame:
    keys = KEYS[table]
    key_null = F.lit(False)
    for k in keys:
        key_null = key_null | F.col(k).isNull()
    cur = join_keys(df, _repeated(df, keys, rows), keys, "left")
    checks: list[tuple[str, Column]] = [("null_key", key_null), ("duplicate_key", F.coalesce(F.col("_dup"), F.lit(False)))]
    required = F.lit(False)
    for f in BOOK_SCHEMAS[table].fields:
        if f.name not in NULLABLE and f.name not in keys:
            required = required | F.col(f.name).isNull()
    checks.append(("null_value", required))
    if table == "loans":
        checks.append(("bad_status", ~F.col("status").isin(STATUSES)))
    if table == "collection_targets":
        checks.append(("bad_month", ~F.col("month").rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])$")))
    if table in NON_NEGATIVE:
        neg = F.lit(False)
        for c in NON_NEGATIVE[table]:
            neg = neg | (F.col(c) < 0)
        checks.append(("negative_amount", neg))
    for child, column, parent in REFERENCES:
        if child != table:
            continue
        cur = join_keys(cur, _unknown(df, column, parents[parent]), column, "left")
        checks.append((f"unknown_{column}", F.col(column).isNull() | F.col(f"_unknown_{column}")))
    rule = None
    for name, cond in checks:
        cond = F.coalesce(cond, F.lit(False))
        rule = F.when(cond, F.lit(name)) if rule is None else rule.when(cond, F.lit(name))
    return cur.withColumn("_rule", rule)


def ingest_book(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Validate and write the book; returns (table_name, rows_read, rows_accepted, rows_rejected)."""
    parents: dict[str, DataFrame] = {}
    counts = []
    for table in ORDER:
        df = read_table(spark, source, table, BOOK_SCHEMAS[table])
        cols, rows = df.columns, df.count()
        checked = save_step(_rules(df, table, parents, rows), f"checked-{table}")
        accepted = checked.filter(F.col("_rule").isNull()).select(*cols)
        rejected = checked.filter(F.col("_rule").isNotNull()).select(
            F.lit(table).alias("table_name"), F.col("_rule").alias("rule"),
            F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("row"))
        out = os.path.join(folder, "conformed", table)
        n_ok = export_result(accepted, out)
        n_bad = export_result(rejected, os.path.join(folder, "quarantine", table))
        parents[table] = spark.read.parquet(out)
        counts.append((table, rows, n_ok, n_bad))
    return spark.createDataFrame(counts, "table_name string, rows_read bigint, rows_accepted bigint, "
                                         "rows_rejected bigint")
