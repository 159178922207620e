"""The lending book: five related tables with declared schemas.

``payments`` holds one row per scheduled instalment, future and unpaid
ones included. Money is DECIMAL(18,2) so sums do not depend on how rows
are partitioned.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

BRANCHES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("opened_on", T.DateType()),
])
OFFICERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("branch_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("role", T.StringType()),
])
LOANS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("branch_id", T.LongType()),
    T.StructField("officer_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("principal", MONEY),
    T.StructField("interest_rate", T.DoubleType()),
    T.StructField("tenure_months", T.IntegerType()),
    T.StructField("emi", MONEY),
    T.StructField("disbursed_on", T.DateType()),
    T.StructField("status", T.StringType()),
])
PAYMENTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("loan_id", T.LongType()),
    T.StructField("due_date", T.DateType()),
    T.StructField("amount_due", MONEY),
    T.StructField("paid_date", T.DateType()),
    T.StructField("amount_paid", MONEY),
    T.StructField("mode", T.StringType()),
])
COLLECTION_TARGETS = T.StructType([
    T.StructField("branch_id", T.LongType()),
    T.StructField("month", T.StringType()),
    T.StructField("target_amount", MONEY),
])

BOOK_SCHEMAS = {
    "branches": BRANCHES,
    "officers": OFFICERS,
    "loans": LOANS,
    "payments": PAYMENTS,
    "collection_targets": COLLECTION_TARGETS,
}


def read_table(spark: SparkSession, folder: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, projected and cast onto ``schema`` when given."""
    df = spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
    if schema is None:
        return df
    return df.select(*[df[f"`{f.name}`"].cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class Book:
    branches: DataFrame
    officers: DataFrame
    loans: DataFrame
    payments: DataFrame
    collection_targets: DataFrame


def load_book(spark: SparkSession, folder: str) -> Book:
    """The five book tables from Parquet files named after them in ``folder``."""
    return Book(**{name: read_table(spark, folder, name, schema)
                   for name, schema in BOOK_SCHEMAS.items()})
