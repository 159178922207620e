"""Raw month-end MIS exports: every data column is text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.sources.book import read_table

FILE_COLUMNS = ["source_file", "extracted_at"]
DATA_COLUMNS = ["loan_id", "customer_name", "disbursed_date", "branch", "product", "segment",
                "loan_amount", "outstanding", "emi_due", "emi_paid", "dpd"]
LOAN_EXPORTS = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("extracted_at", T.TimestampNTZType())]
    + [T.StructField(c, T.StringType()) for c in DATA_COLUMNS])
MONEY_COLUMNS = ["loan_amount", "outstanding", "emi_due", "emi_paid"]


def load_exports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "loan_exports", LOAN_EXPORTS)


def extract_of(exports: DataFrame, extracted_on: dt.date) -> DataFrame:
    """Rows of the extract taken on one calendar day (a range filter, so it reaches the scan)."""
    start = dt.datetime.combine(extracted_on, dt.time())
    end = start + dt.timedelta(days=1)
    ts = F.col("extracted_at")
    return exports.filter((ts >= F.lit(start).cast("timestamp_ntz")) & (ts < F.lit(end).cast("timestamp_ntz")))
