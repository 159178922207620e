"""A list of reports, templates and saved pivots, refreshed for every export file that lands."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from loanbook.functions.amounts import parse_amount, with_amounts
from loanbook.functions.numeric import r2
from loanbook.operators import templates as tp
from loanbook.operators.pivot import BLANK, TOTAL
from loanbook.session import save_step
from loanbook.streaming.jobs import _run, _trigger, parquet_stream, rows_by_file, write_by_file

FILE = ["source_file"]
LOG = "source_file string, report string, status string, input_rows long, total double"


def _worst_accounts(rows: DataFrame) -> DataFrame:
    """The export rows with the most days past due in each file, with all their columns."""
    column = tp.find_role(rows.columns, tp.TEMPLATE_ROLES["collection_dpd"]["dpd"])
    days = F.coalesce(parse_amount(F.col(f"`{column}`"), rows.schema[column].dataType).try_cast("int"), F.lit(0))
    return tp.worst_accounts(rows, days, keys=FILE)


#: Sections of each template, and the role whose sum the run log shows.
TEMPLATES: dict[str, tuple[str, dict[str, Callable]]] = {
    "daily_disbursement": ("amount", {
        "export_disbursement_by_branch": tp.disbursement_by_branch, "export_disbursement_by_product": tp.disbursement_by_product,
        "export_disbursement_trend": tp.disbursement_trend, "export_disbursement_kpis": tp.disbursement_kpis}),
    "collection_dpd": ("outstanding", {
        "export_par_kpis": tp.par_kpis, "export_dpd_matrix": tp.dpd_matrix,
        "export_collection_efficiency": tp.collection_efficiency}),
    "portfolio_health": ("outstanding", {
        "export_concentration": tp.concentration, "export_portfolio_kpis": tp.portfolio_kpis,
        "export_top_exposures": lambda conformed, keys: tp.top_exposures(conformed, keys=keys)}),
}


@dataclass(frozen=True)
class Pivot:
    """A saved pivot: the sum of an amount column per value of another column."""

    name: str
    group_by: str
    value: str


def _template(rows: DataFrame, name: str) -> tuple[DataFrame, str, dict[str, DataFrame]]:
    """A template's input, the column to total, and its sections, each per file."""
    role, sections = TEMPLATES[name]
    conformed = save_step(tp.conform(rows, tp.TEMPLATE_ROLES[name], keep=FILE, required=tp.REQUIRED_ROLES[name]), "conformed")
    built = {section: build(conformed, keys=FILE) for section, build in sections.items()}
    return conformed, role, built | ({"export_worst_accounts": _worst_accounts(rows)} if name == "collection_dpd" else {})


def _pivot(rows: DataFrame, pivot: Pivot) -> tuple[DataFrame, str, dict[str, DataFrame]]:
    """A pivot's input, the column to total, and its one section with a TOTAL row for each file."""
    missing = {pivot.group_by, pivot.value} - set(rows.columns)
    if missing:
        raise ValueError(f"unknown columns {sorted(missing)}")
    group = F.coalesce(F.col(f"`{pivot.group_by}`").cast("string"), F.lit(BLANK))
    cells = save_step(with_amounts(rows.select(*FILE, group.alias("group"), F.col(f"`{pivot.value}`").alias("raw")), {"value": "raw"}), "pivot")
    total = F.grouping("group") == 1
    section = cells.groupingSets([[*FILE, "group"], FILE], *FILE, "group").agg(
        total.alias("is_total"), F.coalesce(r2(F.sum("value")), F.lit(0.0)).alias("sum"))
    label = F.when(F.col("is_total"), F.lit(TOTAL)).otherwise(F.col("group"))
    return cells, "value", {pivot.name: section.select(*FILE, label.alias(pivot.group_by), "is_total", "sum")}


def refresh_reports(files: DataFrame, output: str, batch_id: int, data_columns: list[str], reports: Sequence[str | Pivot]) -> None:
    """Write each report's sections for every file in ``files`` and one log row per file and report.

    Blank rows are dropped first; a file without other rows has failed. So has a
    report that lacks a column it needs; the other reports go on. A repeated
    batch replaces what its first run wrote.
    """
    rows, counts = rows_by_file(files, data_columns)
    landed = max(1, counts.count())
    log = []
    for report in reports:
        title = f"builder:{report.name}" if isinstance(report, Pivot) else f"template:{report}"
        try:
            cells, column, sections = _pivot(rows, report) if isinstance(report, Pivot) else _template(rows, report)
            write_by_file(sections, os.path.join(output, "sections", title.replace(":", "-")), batch_id, landed)
            totals = cells.groupBy(*FILE).agg(r2(F.coalesce(F.sum(column), F.lit(0.0))).alias("total"))
        except ValueError:
            totals = counts.select(*FILE).limit(0).withColumn("total", F.lit(None).cast("double"))
        log.append(counts.join(totals, FILE, "left").select(
            *FILE, F.lit(title).alias("report"), F.when(F.col("total").isNull(), "failed").otherwise("ok").alias("status"),
            "input_rows", "total"))
    reduce(DataFrame.unionByName, log).write.mode("overwrite").parquet(os.path.join(output, "log", f"batch_id={batch_id}"))


def run_report_suite(spark: SparkSession, folder: str, schema: T.StructType, output: str, checkpoint: str, data_columns: list[str],
                     reports: Sequence[str | Pivot], max_files_per_trigger: int | None = None, available_now: bool = True,
                     processing_time: str | None = None) -> StreamingQuery:
    """Refresh ``reports``, names of ``TEMPLATES`` and pivots, for each export file that lands in ``folder``."""
    unknown = [r for r in reports if not isinstance(r, Pivot) and r not in TEMPLATES]
    if unknown or not reports:
        raise ValueError(f"unknown reports {unknown}; choose from {sorted(TEMPLATES)}" if unknown else "no reports to refresh")
    writer = (parquet_stream(spark, folder, schema, max_files_per_trigger).writeStream
              .foreachBatch(lambda batch, batch_id: refresh_reports(batch, output, batch_id, data_columns, reports))
              .option("checkpointLocation", checkpoint))
    return _run(_trigger(writer, available_now, processing_time).start(), available_now, processing_time)


def read_suite_log(spark: SparkSession, output: str) -> DataFrame:
    """One row per file and report: ``source_file, report, status, input_rows, total``."""
    return spark.read.schema(LOG).parquet(os.path.join(output, "log")).drop("batch_id")
