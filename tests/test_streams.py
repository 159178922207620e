"""Statement files that arrive one after the other; their lines are made up for the test."""

import os

import pytest
from loanbook.operators import templates as tp
from loanbook.operators.pivot import group_summary
from loanbook.streaming import suite

SCHEMA_DDL = "utr string, amount double"


def _land(folder, name, lines, second, header="utr,amount"):
    path = folder / name
    path.write_text("\n".join([header, *lines]) + "\n")
    os.utime(path, (1_700_000_000 + second,) * 2)


def test_any_template_or_pivot_is_refreshed_per_file(spark, tmp_path):
    """Made-up exports: two files with rows, one with blank rows only; the last lands after a restart."""
    columns = ["source_file", "loan_id", "branch", "product", "loan_amount", "disbursed_date", "outstanding", "dpd"]
    files = {"a": [("a", "L1", "North", "Gold", "1,000.00", "2026-01-02", "900", "40"), ("a", "L2", "South", None, "500", "x", "n/a", "0"), ("a",) + (None,) * 7],
             "b": [("b", "L3", "North", "Gold", "7", "2026-01-02", "6", "5")], "c": [("c",) + (None,) * 7]}
    schema = ", ".join(f"{c} string" for c in columns)
    reports = [*suite.TEMPLATES, suite.Pivot("owed", "product", "outstanding"), suite.Pivot("lost", "no_such_column", "outstanding")]
    out = str(tmp_path / "out")
    for names in (("a", "c"), ("b",)):
        for name in names:
            spark.createDataFrame(files[name], schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "landing"))
        suite.run_report_suite(spark, str(tmp_path / "landing"), spark.createDataFrame([], schema).schema, out,
                               str(tmp_path / "checkpoint"), columns[1:], reports)
    log = {(r.source_file, r.report): (r.status, r.input_rows, r.total) for r in suite.read_suite_log(spark, out).collect()}
    totals = {"template:daily_disbursement": (1500.0, 7.0), "template:collection_dpd": (900.0, 6.0),
              "template:portfolio_health": (900.0, 6.0), "builder:owed": (900.0, 6.0)}
    assert log == {**{(f, r): ("ok", n, t[i]) for r, t in totals.items() for i, (f, n) in enumerate([("a", 2), ("b", 1)])},
                   **{("c", r): ("failed", 0, None) for r in [*totals, "builder:lost"]},
                   ("a", "builder:lost"): ("failed", 2, None), ("b", "builder:lost"): ("failed", 1, None)}

    def section(report, name):
        return spark.read.parquet(f"{out}/sections/{report}/{name}").filter("source_file = 'a'").drop("source_file", "batch_id")

    rows = spark.createDataFrame(files["a"][:2], schema)
    whole = tp.conform(rows, tp.TEMPLATE_ROLES["portfolio_health"])
    for name, expected in (("export_concentration", tp.concentration(whole)), ("export_top_exposures", tp.top_exposures(whole)),
                           ("export_portfolio_kpis", tp.portfolio_kpis(whole))):
        assert sorted(section("template-portfolio_health", name).collect()) == sorted(expected.collect())
    whole = tp.conform(rows, tp.TEMPLATE_ROLES["daily_disbursement"])
    for name, expected in (("export_disbursement_by_branch", tp.disbursement_by_branch(whole)),
                           ("export_disbursement_kpis", tp.disbursement_kpis(whole)), ("export_disbursement_trend", tp.disbursement_trend(whole))):
        assert sorted(section("template-daily_disbursement", name).collect(), key=str) == sorted(expected.collect(), key=str)
    assert sorted(section("builder-owed", "owed").collect()) == sorted(group_summary(rows, "product", "outstanding", ["sum"]).collect())


def test_sections_of_many_files_are_written_by_several_tasks(spark, tmp_path):
    """Made-up exports of one row each, and one that is blank."""
    rows = spark.range(40).selectExpr("concat('export_', id) AS source_file", "if(id = 7, null, 'Gold') AS product", "if(id = 7, null, '1,500.00') AS paid")
    suite.refresh_reports(rows, str(tmp_path), 0, ["product", "paid"], [suite.Pivot("owed", "product", "paid")])
    parts = {folder.name: [part.name[:10] for part in folder.glob("*.parquet")]
             for folder in (tmp_path / "sections" / "builder-owed" / "owed" / "batch_id=0").glob("source_file=*")}
    assert len(parts) == 39 and {len(names) for names in parts.values()} == {1}
    assert len({names[0] for names in parts.values()}) > 1
    log = {r.source_file: (r.status, r.input_rows, r.total) for r in suite.read_suite_log(spark, str(tmp_path)).collect()}
    assert log == {f"export_{i}": ("failed", 0, None) if i == 7 else ("ok", 1, 1500.0) for i in range(40)}
