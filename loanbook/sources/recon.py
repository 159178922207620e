"""The two sides of the receipts reconciliation: loan-system ledger and bank statement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from loanbook.sources.book import read_table

LEDGER_ENTRIES = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("utr", T.StringType()),
    T.StructField("loan_id", T.LongType()),
    T.StructField("branch_id", T.LongType()),
    T.StructField("value_date", T.DateType()),
    T.StructField("posted_at", T.TimestampNTZType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("mode", T.StringType()),
    T.StructField("narration", T.StringType()),
])
BANK_LINES = T.StructType([
    T.StructField("statement_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("value_date", T.DateType()),
    T.StructField("utr", T.StringType()),
    T.StructField("narration", T.StringType()),
    T.StructField("amount", T.DoubleType()),
])


def load_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ledger_entries", LEDGER_ENTRIES)


def load_bank_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bank_lines", BANK_LINES)
