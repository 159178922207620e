"""Profiles, rules and scores on small tables with worked answers."""

import csv

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.operators import quality as qa


def _desk_balances(spark):
    """Balances made up for the test: a repeated code and row, a missing and a padded office, one odd balance."""
    rows = [("K1", 40.0, "North", "INR"), ("K2", 42.0, " South", "INR"), ("K3", 44.0, "South", "INR"), ("K3", 45.0, "East", "INR"),
            ("K3", 47.0, None, "INR"), ("K6", -900.0, "East", "INR"), ("K7", 41.0, "West", "INR"), ("K7", 41.0, "West", "INR")]
    return spark.createDataFrame(rows, "txn_code string, balance double, office string, unit string")


def test_rules_fire_and_score(spark):
    df = _desk_balances(spark)
    profile, dups, outl = qa.profile_columns(df), qa.duplicate_row_count(df), qa.iqr_outliers(df)
    issues = qa.quality_issues(df, profile, dups, outl, missing_alert_pct=20.0)
    assert {(r.rule, r.column_name): r["count"] for r in issues.collect()} == {
        ("duplicate_keys", "txn_code"): 3, ("constant_column", "unit"): 8, ("negative_amount", "balance"): 1,
        ("outliers", "balance"): 1, ("whitespace", "office"): 1, ("duplicate_rows", "(row)"): 1}
    # 31 of 32 cells filled, 7 of 8 rows distinct, validity 1 - 0.10 - 5 * 0.03.
    score = qa.quality_report(df, profile, dups, issues).first()
    assert (score.alerts, score.watches, score.score, score.grade) == (1, 5, 89.1, "B")


def test_outliers_and_duplicates(spark):
    fees = spark.createDataFrame([(v,) for v in (3.5, 4.0, -70.0, 4.5, 4.0, 5.0, 3.0)], "fee double")
    assert qa.iqr_outliers(fees).first().outliers == 1
    visits = spark.createDataFrame([("mon", 8), ("tue", 8), ("mon", 8), ("mon", 9), ("mon", 8)], "day string, hour int")
    assert tuple(qa.duplicate_row_count(visits).first()) == (5, 3, 2)


def test_composite_score(spark):
    df = spark.createDataFrame([(7, "12"), (8, "n.a"), (9, None), (9, "31")], "shelf int, stock string")
    r = qa.composite_quality_score(df).first()
    assert (r.completeness_pct, r.uniqueness_pct, r.consistency_pct) == (87.5, 100.0, 0.0)
    assert (r.score, r.grade) == (74.4, "C")


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "a long, b string")
    p, d = qa.profile_columns(empty), qa.duplicate_row_count(empty)
    issues = qa.quality_issues(empty, p, d, qa.iqr_outliers(empty))
    r = qa.quality_report(empty, p, d, issues).first()
    assert (r.score, r.grade) == (100.0, "A")
    c = qa.composite_quality_score(empty).first()
    assert (c.score, c.grade) == (0.0, "F")


def test_profile_text_forms(spark):
    import datetime as dt
    df = spark.createDataFrame([(1e-5, dt.datetime(2026, 1, 2, 3, 4, 5)), (1.5e7, None), (0.1, None)],
                               "x double, t timestamp_ntz")
    top = {r.column_name: r.top3 for r in qa.profile_columns(df).collect()}
    assert sorted(top["x"]) == ["0.00001", "0.1", "15000000.0"]
    assert top["t"] == ["2026-01-02 03:04:05"]


def test_top_values_are_found_without_sorting_all_values(spark):
    df = spark.createDataFrame([("b", 1), ("a", 1), ("c", 2), ("c", 3), (None, None)], "name string, n int")
    profile = qa.profile_columns(df)
    assert "SortAggregate" not in profile._jdf.queryExecution().toString()
    assert [(r.column_name, r.top_count, r.top3) for r in profile.collect()] == [("name", 2, ["c", "a", "b"]), ("n", 2, ["1", "2", "3"])]


def test_counting_is_shared_by_more_tasks_as_tables_grow(spark, monkeypatch):
    monkeypatch.setattr(qa, "CELLS_PER_TASK", 100)
    df = spark.range(0, 400, 1, 1).selectExpr("id div 2 AS code", "'INR' AS unit", "nullif(id % 4, 3) AS office")
    counts = qa.value_counts(df)
    assert counts.rdd.getNumPartitions() == 13
    found = {(r.column_name, r.value): r.n for r in counts.collect()}
    assert found == {("unit", "INR"): 400} | {("office", str(i)): 100 for i in range(3)} | {("code", str(i)): 2 for i in range(200)}
    assert tuple(qa.duplicate_row_count(df).first()) == (400, 400, 0)
    assert tuple(qa.duplicate_row_count(df.select("code", "unit")).first()) == (400, 200, 200)
