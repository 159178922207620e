"""Overlapping bank statements merged into one, so that no line counts as money twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.session import join_keys

#: Lines that agree in these columns, as stored, show the same transaction.
TRANSACTION = ["value_date", "utr", "narration", "amount"]


def merge_statements(lines: DataFrame) -> DataFrame:
    """One row per transaction of ``lines`` (statement_file, line_no, received_at and the transaction's columns).

    Lines of one file are different transactions even when they look the same, so a
    transaction occurs as often as in the file that holds most of its lines. Each
    occurrence names the earliest file that has it (then the smaller name). Rows that
    share file and line number are one line, and a file loaded again changes nothing.
    """
    arrivals = lines.groupBy("statement_file").agg(F.min("received_at").alias("received_at"))
    in_file = (lines.dropDuplicates(["statement_file", "line_no"])
               .groupBy(*TRANSACTION, "statement_file").agg(F.count("*").alias("n")))
    seen = join_keys(in_file, arrivals, "statement_file").withColumn(
        "occurrence", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n"))))
    first = F.min(F.struct("received_at", "statement_file")).alias("first")
    return (seen.groupBy(*TRANSACTION, "occurrence").agg(first)
            .select(*TRANSACTION, "occurrence", "first.statement_file", "first.received_at"))
