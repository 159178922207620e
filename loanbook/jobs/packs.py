"""Jobs that write: report packs, the reconciliation and template packs, the
cleaned export, the extract comparison, the quality pack, the book ingest,
table loads and splits. Each run writes into a new folder under the
session's shared folder and returns its manifest or summary as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.jobs import REPORT_DATE
from loanbook.jobs.exports import JUNE_EXTRACT, MAY_EXTRACT, june_rows
from loanbook.jobs.recon import TOLERANCE, prepared
from loanbook.plans import ingest, packs, reports, sinks
from loanbook.session import fresh_dir, spread
from loanbook.sources.book import load_book
from loanbook.sources.exports import DATA_COLUMNS, FILE_COLUMNS, extract_of, load_exports
from loanbook.sources.recon import load_bank_lines

#: The sections of the example custom report, in the user's order.
CUSTOM_SECTIONS = ["branch_ranking", "dpd_buckets", "top_overdue_loans", "collections_by_mode"]


def catalog_report(spark: SparkSession, path: str, as_of=REPORT_DATE, days: int = 30) -> DataFrame:
    rows = reports.catalog_report(load_book(spark, path), fresh_dir(spark, "catalog"), days, as_of)
    return spark.createDataFrame(rows, "report string, position int, section string, rows bigint")


def custom_report(spark: SparkSession, path: str, as_of=REPORT_DATE, days: int = 30,
                  sections: list[str] | None = None) -> DataFrame:
    rows = reports.custom_report(load_book(spark, path), sections or CUSTOM_SECTIONS,
                                 fresh_dir(spark, "custom"), days, as_of)
    return spark.createDataFrame(rows, "position int, section string, rows bigint")


def recon_export_vs_book(spark: SparkSession, path: str, tolerance: float = TOLERANCE) -> DataFrame:
    """Loan amounts of the June export against the book's principals, with the key and amount found from the headers."""
    exported = extract_of(load_exports(spark, path), JUNE_EXTRACT).select(*DATA_COLUMNS).distinct()
    loans = load_book(spark, path).loans.select(F.concat(F.lit("LN"), F.col("id")).alias("loan_id"), F.col("principal").alias("loan_amount"))
    compared = packs.compare_amounts_pack(exported, loans, fresh_dir(spark, "export-vs-book"), tolerance=tolerance)
    return compared.select("loan_id", F.col("left_amount").alias("export_amount"), F.col("right_amount").alias("book_amount"),
                           "difference", "status")


def period_pack(spark: SparkSession, path: str, as_of=REPORT_DATE, period: str = "monthly") -> DataFrame:
    rows = reports.period_pack(load_book(spark, path), fresh_dir(spark, f"{period}-pack"), as_of, period)
    return spark.createDataFrame(rows, "section string, rows bigint")


def recon_report(spark: SparkSession, path: str, tolerance: float = TOLERANCE) -> DataFrame:
    rows = packs.recon_pack(prepared(spark, path), fresh_dir(spark, "recon"), tolerance)
    return spark.createDataFrame(rows, "section string, rows bigint")


def export_template_report(spark: SparkSession, path: str) -> DataFrame:
    manifest, _ = packs.template_pack(spark, june_rows(spark, path), fresh_dir(spark, "templates"))
    return manifest


def clean_export(spark: SparkSession, path: str) -> DataFrame:
    return packs.clean_pack(spread(load_exports(spark, path)), fresh_dir(spark, "clean"), keep_columns=FILE_COLUMNS)


def compare_extracts(spark: SparkSession, path: str) -> DataFrame:
    exports = load_exports(spark, path)
    left = extract_of(exports, MAY_EXTRACT).drop(*FILE_COLUMNS)
    right = extract_of(exports, JUNE_EXTRACT).drop(*FILE_COLUMNS)
    return packs.compare_pack(spark, left, right, "loan_id", fresh_dir(spark, "compare"))


def quality_report(spark: SparkSession, path: str) -> DataFrame:
    return packs.quality_pack(load_bank_lines(spark, path), fresh_dir(spark, "quality"))


def book_ingest(spark: SparkSession, path: str) -> DataFrame:
    return ingest.ingest_book(spark, path, fresh_dir(spark, "ingest"))


def load_table(spark: SparkSession, path: str, mode: str = "replace", table: str = "mis_june") -> DataFrame:
    """Load the June extract into ``loanbook_tables.<table>``, a database kept in the shared folder.

    The database gets a new folder when this session first creates it, so
    files left by earlier sessions never collide with its tables.
    """
    sinks.ensure_database(spark, "loanbook_tables", fresh_dir(spark, "warehouse"))
    rows = extract_of(load_exports(spark, path), JUNE_EXTRACT)
    result = sinks.load_table(spark, rows, f"loanbook_tables.{table}", mode)
    return result.withColumn("table_name", result["table_name"].substr(len("loanbook_tables.") + 1, 1000))


def export_result(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Write the branch ranking as one result file set (CSV with a header by default); return its row count."""
    from loanbook.jobs.portfolio import branch_ranking
    rows = sinks.export_result(branch_ranking(spark, path), fresh_dir(spark, "export"), fmt)
    return spark.createDataFrame([("branch_ranking", fmt, rows)], "result string, format string, rows bigint")


def split_by_column(spark: SparkSession, path: str, column: str = "branch") -> DataFrame:
    return sinks.split_by_column(load_exports(spark, path), column, fresh_dir(spark, f"split-{column}"))


__all__ = ["catalog_report", "custom_report", "period_pack", "recon_report", "export_template_report",
           "clean_export", "compare_extracts", "quality_report", "book_ingest", "load_table", "split_by_column",
           "DATA_COLUMNS"]
