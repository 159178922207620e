"""Report packs write every section and their manifests count the rows of the
matching queries; bad section lists are refused before anything is written."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from loanbook.jobs import packs, portfolio
from loanbook.plans import reports
from loanbook.plans import ingest
from loanbook.plans.ingest import ingest_book
from loanbook.sources.book import BOOK_SCHEMAS, load_book


def test_custom_report_validates_first(spark, sf001, tmp_path):
    book = load_book(spark, sf001)
    with pytest.raises(ValueError):
        reports.custom_report(book, [], str(tmp_path / "a"))
    with pytest.raises(ValueError):
        reports.custom_report(book, ["branch_ranking", "nope"], str(tmp_path / "b"))
    assert not os.path.exists(tmp_path / "b")


def test_custom_report_manifest(spark, sf001):
    manifest = {r.section: r.rows for r in packs.custom_report(spark, sf001).collect()}
    assert manifest["dpd_buckets"] == 4 and manifest["top_overdue_loans"] == 200
    assert manifest["branch_ranking"] == portfolio.branch_ranking(spark, sf001).count()


def test_period_pack_counts(spark, sf001):
    manifest = {r.section: r.rows for r in packs.period_pack(spark, sf001).collect()}
    assert manifest["summary"] == 1 and manifest["dpd_buckets"] == 4 and manifest["daily_collections"] == 181
    assert manifest["kpis"] == 12


def test_recon_pack_counts(spark, sf001):
    manifest = {r.section: r.rows for r in packs.recon_report(spark, sf001).collect()}
    assert manifest["summary"] == 1 and manifest["residual"] == 1 and len(manifest) == 8


def test_template_pack_and_compare(spark, sf001):
    manifest = [(r.template, r.section) for r in packs.export_template_report(spark, sf001).collect()]
    assert len(manifest) == 11
    cmp = packs.compare_extracts(spark, sf001).first()
    assert cmp.identical is False and cmp.only_left + cmp.only_right > 0


def test_ingest_counts_add_up(spark, sf001):
    for r in packs.book_ingest(spark, sf001).collect():
        assert r.rows_read == r.rows_accepted + r.rows_rejected


def test_load_table_modes(spark, sf001):
    first = packs.load_table(spark, sf001, "replace", "mis_june_test").first()
    again = packs.load_table(spark, sf001, "append", "mis_june_test").first()
    assert again.rows_loaded == first.rows_loaded
    assert spark.table("loanbook_tables.mis_june_test").count() == 2 * first.rows_loaded
    with pytest.raises(ValueError):
        packs.load_table(spark, sf001, "fail", "mis_june_test")


def test_split_writes_each_value_to_few_files(spark, sf001, tmp_path):
    from loanbook.plans.sinks import split_by_column
    from loanbook.sources.exports import load_exports
    rows = load_exports(spark, sf001)
    found = {r.branch: r.rows for r in split_by_column(rows, "branch", str(tmp_path / "split")).collect()}
    assert found == {r.branch: r["count"] for r in rows.groupBy("branch").count().collect()} and None in found
    files = list((tmp_path / "split").glob("*/*.parquet"))
    assert len(found) <= len(files) <= 2 * len(found)


def test_each_rejected_row_of_a_book_is_set_aside_with_its_rule(spark, tmp_path):
    """A made-up book in which one row breaks each rule."""
    day, one = dt.date(2026, 1, 1), Decimal(1)
    rows = {
        "branches": [(1, "A", "X", "North", day), (None, "B", "X", "North", day), (2, None, "X", "North", day)],
        "officers": [(1, 1, "O", "Field Officer"), (2, 2, "P", "Field Officer"), (3, 1, "Q", "R"), (3, 1, "Q", "R")],
        "collection_targets": [(1, "2026-01", one), (1, "2026-13", one), (1, "2026-02", -one)],
        "loans": [(1, 1, 1, "C", "Gold", one, 1.0, 12, one, day, "active"), (2, 1, 1, "C", "Gold", one, 1.0, 12, one, day, "lost"),
                  (3, 1, 2, "C", "Gold", one, 1.0, 12, one, day, "npa")],
        "payments": [(1, 1, day, one, None, Decimal(0), None), (2, 3, day, one, None, Decimal(0), None)]}
    for table, values in rows.items():
        spark.createDataFrame(values, BOOK_SCHEMAS[table]).write.parquet(f"{tmp_path}/book/{table}.parquet")
    counts = {r.table_name: tuple(r)[1:] for r in ingest_book(spark, f"{tmp_path}/book", f"{tmp_path}/out").collect()}
    assert counts == {"branches": (3, 1, 2), "officers": (4, 1, 3), "collection_targets": (3, 1, 2), "loans": (3, 1, 2), "payments": (2, 1, 1)}
    aside = {t: sorted(r.rule for r in spark.read.parquet(f"{tmp_path}/out/quarantine/{t}").collect()) for t in rows}
    assert aside == {"branches": ["null_key", "null_value"], "officers": ["duplicate_key"] * 2 + ["unknown_branch_id"],
                     "collection_targets": ["bad_month", "negative_amount"], "loans": ["bad_status", "unknown_officer_id"],
                     "payments": ["unknown_loan_id"]}
    for table in rows:
        kept = spark.read.parquet(f"{tmp_path}/out/conformed/{table}").collect()
        assert [tuple(r) for r in kept] == [rows[table][0]]


def test_valid_instalments_are_not_sorted_to_check_their_loans(spark):
    """Against more loans than a broadcast takes, only the unknown ones are joined to the instalments."""
    payments = spark.range(20_000).selectExpr(
        "id", "id + 5 AS loan_id", "date'2026-01-01' AS due_date", "1.5BD AS amount_due", "date'2026-01-02' AS paid_date",
        "1.5BD AS amount_paid", "'cash' AS mode")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    try:
        checked = ingest._rules(payments, "payments", {"loans": spark.range(20_000)}, 20_000)
        assert "SortMergeJoin" not in checked._jdf.queryExecution().executedPlan().toString()
        assert {tuple(r) for r in checked.filter("_rule is not null").select("id", "_rule").collect()} == {
            (i, "unknown_loan_id") for i in range(19_995, 20_000)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
