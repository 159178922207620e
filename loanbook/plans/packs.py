"""Writing packs for reconciliation, templates, cleaning, extract comparison
and data quality. Each validates its inputs before writing anything."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions.amounts import parse_amount
from loanbook.operators import cleaning as cl
from loanbook.operators import diff as df_
from loanbook.operators import quality as qa
from loanbook.operators import recon as rc
from loanbook.operators import templates as tp
from loanbook.operators.statements import merge_statements
from loanbook.plans.sinks import export_result, write_sections


def recon_pack(prepared: DataFrame, folder: str, tolerance: float = 1.0, fmt: str = "parquet") -> list[tuple[str, int]]:
    """Reconcile, explain and write the eight sections; returns (section, rows).

    ``prepared`` comes from :func:`loanbook.operators.recon.recon_prepare`,
    which has already refused null or non-numeric amounts. The stacked sides
    are persisted so that every section reads them once.
    """
    prepared = prepared.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        reconciled = rc.reconcile(prepared, tolerance).persist(StorageLevel.MEMORY_AND_DISK)
        summary = rc.recon_summary(prepared, reconciled)
        causes = rc.recon_root_causes(prepared, tolerance)
        sections = [("summary", summary)]
        for status in (rc.MATCHED, rc.MISMATCH, rc.ONLY_LEFT, rc.ONLY_RIGHT):
            sections.append((status, reconciled.filter(F.col("status") == status)))
        sections += [("duplicates", rc.recon_duplicates(prepared)), ("root_causes", causes),
                     ("residual", rc.recon_residual(summary, causes))]
        manifest = write_sections(sections, folder, fmt)
        reconciled.unpersist()
        return manifest
    finally:
        prepared.unpersist()


#: The three templates and their sections, in order.
TEMPLATE_SECTIONS = {
    "daily_disbursement": ["export_disbursement_kpis", "export_disbursement_by_branch",
                           "export_disbursement_by_product", "export_disbursement_trend"],
    "collection_dpd": ["export_par_kpis", "export_dpd_matrix", "export_collection_efficiency",
                       "export_worst_accounts"],
    "portfolio_health": ["export_portfolio_kpis", "export_concentration", "export_top_exposures"],
}


def template_sections(rows: DataFrame, template: str) -> tuple[list[tuple[str, DataFrame]], list[str]]:
    """The sections of one template over export rows (blank rows already dropped), and notes."""
    conformed = tp.conform(rows, tp.TEMPLATE_ROLES[template], required=tp.REQUIRED_ROLES[template])
    notes: list[str] = []
    if template == "daily_disbursement":
        sections = [("export_disbursement_kpis", tp.disbursement_kpis(conformed)),
                    ("export_disbursement_by_branch", tp.disbursement_by_branch(conformed)),
                    ("export_disbursement_by_product", tp.disbursement_by_product(conformed))]
        if tp.find_role(rows.columns, tp.TEMPLATE_ROLES[template]["date"]) is None:
            notes.append("export_disbursement_trend skipped: no date column")
        else:
            sections.append(("export_disbursement_trend", tp.disbursement_trend(conformed)))
        return sections, notes
    if template == "collection_dpd":
        sections = [("export_par_kpis", tp.par_kpis(conformed)), ("export_dpd_matrix", tp.dpd_matrix(conformed))]
        total_due = conformed.agg(F.sum("due")).first()[0] or 0.0
        if total_due > 0:
            sections.append(("export_collection_efficiency", tp.collection_efficiency(conformed)))
        else:
            notes.append("export_collection_efficiency skipped: total due is not positive")
        dpd_col = tp.find_role(rows.columns, tp.TEMPLATE_ROLES[template]["dpd"])
        dpd = F.coalesce(parse_amount(F.col(f"`{dpd_col}`"), rows.schema[dpd_col].dataType).try_cast("int"), F.lit(0))
        sections.append(("export_worst_accounts", tp.worst_accounts(rows, dpd)))
        return sections, notes
    if template == "portfolio_health":
        return [("export_portfolio_kpis", tp.portfolio_kpis(conformed)),
                ("export_concentration", tp.concentration(conformed)),
                ("export_top_exposures", tp.top_exposures(conformed))], notes
    raise ValueError(f"unknown template {template!r}; choose from {sorted(TEMPLATE_SECTIONS)}")


def template_pack(spark: SparkSession, rows: DataFrame, folder: str, templates: list[str] | None = None,
                  fmt: str = "parquet") -> tuple[DataFrame, list[str]]:
    """Run the templates over export rows (blank rows dropped first) and write every section.

    Returns the manifest (template, section, rows) and the notes of skipped sections.
    """
    if rows.isEmpty():
        raise ValueError("the export has no rows")
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        manifest, notes = [], []
        for template in templates or list(TEMPLATE_SECTIONS):
            sections, skipped = template_sections(rows, template)
            notes += [f"{template}: {n}" for n in skipped]
            for name, count in write_sections(sections, os.path.join(folder, template), fmt):
                manifest.append((template, name, count))
        if notes:
            spark.createDataFrame([(n,) for n in notes], "note string").coalesce(1).write.mode("errorifexists") \
                .json(os.path.join(folder, "notes"))
        return spark.createDataFrame(manifest, "template string, section string, rows bigint"), notes
    finally:
        rows.unpersist()


def clean_pack(exports: DataFrame, folder: str, keep_columns: list[str] | None = None) -> DataFrame:
    """Clean an export in five steps, write the cleaned table and return the audit."""
    result = cl.clean_with_audit(exports, keep_columns=keep_columns)
    try:
        export_result(result.cleaned, os.path.join(folder, "cleaned"))
        audit = result.audit
        export_result(audit, os.path.join(folder, "audit"))
        return audit
    finally:
        result.release()


def compare_pack(spark: SparkSession, left: DataFrame, right: DataFrame, key: str, folder: str) -> DataFrame:
    """Write rows on one side only and changed cells; one row of counts and ``identical``."""
    left = df_.distinct_keyed(left, key)
    right = df_.distinct_keyed(right, key)
    rows = df_.diff_rows(left, right, key)
    cells = df_.diff_cells(left, right, key)
    n_rows = export_result(rows, os.path.join(folder, "rows_on_one_side"))
    n_cells = export_result(cells, os.path.join(folder, "changed_cells"))
    per_side = {r["side"]: r["n"] for r in
                spark.read.parquet(os.path.join(folder, "rows_on_one_side")).groupBy("side")
                .agg(F.count("*").alias("n")).collect()}
    only_left, only_right = per_side.get("left", 0), per_side.get("right", 0)
    assert only_left + only_right == n_rows
    return spark.createDataFrame([(only_left, only_right, n_cells, only_left == 0 and only_right == 0 and n_cells == 0)],
                                 "only_left bigint, only_right bigint, changed_cells bigint, identical boolean")


def compare_amounts_pack(left: DataFrame, right: DataFrame, folder: str, key: str | None = None,
                         amount: str | None = None, tolerance: float = 1.0) -> DataFrame:
    """Compare amounts by key, write the rows of each status and set aside left rows without a key."""
    compared, keyless = rc.compare_amounts(left, right, key, amount, tolerance)
    compared.write.partitionBy("status").parquet(os.path.join(folder, "compared"))
    export_result(keyless, os.path.join(folder, "without_key"))
    return compared.sparkSession.read.schema(compared.schema).parquet(os.path.join(folder, "compared"))


def statement_pack(lines: DataFrame, folder: str) -> DataFrame:
    """Write the merged statement and how many repeated lines it leaves out; returns the statement."""
    merged = export_result(merge_statements(lines), os.path.join(folder, "statement"))
    count = lines.select("statement_file", "line_no").distinct().agg(F.count("*").alias("lines"))
    export_result(count.select("lines", F.lit(merged).alias("transactions"), (F.col("lines") - merged).alias("repeated")),
                  os.path.join(folder, "summary"))
    return lines.sparkSession.read.parquet(os.path.join(folder, "statement"))


def file_quality_pack(files: DataFrame, folder: str) -> DataFrame:
    """Score every file of ``files`` (see ``quality_by_file``) and write the issues found in each."""
    scores, issues = qa.quality_by_file(files, "source_file")
    export_result(issues, os.path.join(folder, "issues"))
    return scores


def quality_pack(df: DataFrame, folder: str) -> DataFrame:
    """Profile, issues and score of a table, each written as a section; returns the score row."""
    profile = qa.profile_columns(df).persist(StorageLevel.MEMORY_AND_DISK)
    dups = qa.duplicate_row_count(df).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        issues = qa.quality_issues(df, profile, dups, qa.iqr_outliers(df)).persist(StorageLevel.MEMORY_AND_DISK)
        score = qa.quality_report(df, profile, dups, issues)
        write_sections([("profile", profile), ("issues", issues), ("score", score)], folder)
        result = df.sparkSession.read.parquet(os.path.join(folder, "03_score"))
        issues.unpersist()
        return result
    finally:
        profile.unpersist()
        dups.unpersist()
