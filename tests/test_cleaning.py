"""Cleaning steps, the audit, and extract comparison on small tables."""

import datetime as dt

import pytest

from loanbook.operators import cleaning as cl
from loanbook.operators import diff


def test_clean_audit_counts_each_change(spark):
    # Receipts made up for the test: one padded desk, one receipt listed twice, dates in text.
    df = spark.createDataFrame(
        [("R-17", "14-Mar-2025", "North  desk", 3), ("R-18", "02-Apr-2025", "South desk", 4), ("R-19", "30-Apr-2025", "East desk", 4),
         ("R-18", "02-Apr-2025", "South desk", 4)], "`Receipt No` string, posted string, `DESK` string, copies int")
    result = cl.clean_with_audit(df)
    rows = {r.receipt_no: r for r in result.cleaned.collect()}
    assert result.cleaned.columns == ["receipt_no", "posted", "desk", "copies"] and len(rows) == result.cleaned.count() == 3
    assert rows["R-17"].desk == "North desk" and rows["R-19"].posted == dt.datetime(2025, 4, 30)
    audit = {(r.step, r.column_name): r.affected for r in result.audit.collect()}
    assert audit == {("standardise_headers", "receipt_no"): 1, ("standardise_headers", "desk"): 1, ("normalise_whitespace", "desk"): 1,
                     ("drop_duplicate_rows", None): 1, ("infer_date_columns", "posted"): 3}
    result.release()


@pytest.mark.parametrize("text", ["2025-03-14", "03/14/2025", "14-Mar-2025", "2025-03-14 00:00:00"])
def test_every_date_layout_is_recognised(spark, text):
    converted, parsed = cl.infer_date_columns(spark.createDataFrame([(text,), (None,)], "seen string"))
    assert parsed == {"seen": 1} and converted.first().seen == dt.datetime(2025, 3, 14)


def test_no_changes_row(spark):
    df = spark.createDataFrame([("a",), ("b",)], "x string")
    audit = [tuple(r) for r in cl.clean_with_audit(df).audit.collect()]
    assert audit == [("no_changes", None, 0)]


def test_header_collision_is_an_error(spark):
    df = spark.createDataFrame([(1, 2)], "`A b` long, ` a_b` long")
    with pytest.raises(ValueError, match="both become"):
        cl.standardise_headers(df)


def test_whitespace_is_idempotent_and_unicode_aware(spark):
    df = spark.createDataFrame([("  a \t b ",), ("   ",), (None,)], "x string")
    once = cl.normalise_whitespace(df)
    assert [r.x for r in once.collect()] == ["a b", "", None]
    assert [r.x for r in cl.normalise_whitespace(once).collect()] == ["a b", "", None]


def test_blank_rows_keep_empty_strings(spark):
    df = spark.createDataFrame([("f", None, None), ("f", "", None), ("f", None, "x")], "file string, a string, b string")
    assert cl.drop_blank_rows(df, ["a", "b"]).count() == 2


def test_diff_rows_and_cells(spark):
    left = spark.createDataFrame([("1", "a"), ("2", "b")], "id string, v string")
    right = spark.createDataFrame([("2", "B"), ("3", "c")], "id string, v string")
    rows = sorted((r.side, r.id) for r in diff.diff_rows(left, right, "id").collect())
    assert rows == [("left", "1"), ("right", "3")]
    cells = [tuple(r) for r in diff.diff_cells(left, right, "id").collect()]
    assert cells == [("2", "v", "b", "B")]


def test_diff_cells_trim_and_nulls(spark):
    left = spark.createDataFrame([("1", " a ", None, None)], "id string, v string, w string, z string")
    right = spark.createDataFrame([("1", "a", "", None)], "id string, v string, w string, z string")
    assert [r.column_name for r in diff.diff_cells(left, right, "id").collect()] == ["w"]


def test_side_output_counts(spark):
    df = spark.createDataFrame([("a", None), ("a", None), (None, None), ("b", "x")], "k string, v string")
    assert cl.duplicate_rows_removed(df) == 1
    assert cl.blank_row_count(df, ["k", "v"]) == 1
    assert {r.column_name: r.affected for r in cl.whitespace_changes(
        spark.createDataFrame([(" a",), ("b",)], "k string")).collect()} == {"k": 1}
