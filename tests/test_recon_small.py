"""Reconciliation on small hand-made sides with known answers."""

import pytest
from pyspark.sql import functions as F

from loanbook.operators import recon as rc
from loanbook.operators import typo
from loanbook.plans import packs

# Ledger and statement lines made up for these tests: two references agree, one differs by 5.50,
# the ledger alone has two (one of them posted three times) and the statement alone has two.
LEDGER = [("N-400", 12.0), ("N-401", 640.0), ("N-402", 85.5), ("N-403", 1200.0)] + [("N-404", 30.0)] * 3
BANK = [("N-402", 80.0), ("N-409", 410.0), ("N-401", 640.0), ("N-410", 15.0), ("N-400", 12.0)]


def _sides(spark, rich=False):
    ledger = LEDGER + ([("REF 7730A", 500.0)] if rich else [])
    bank = BANK + ([("REF7730A", 500.0)] if rich else [])
    left = spark.createDataFrame(ledger, "utr string, amount double")
    right = spark.createDataFrame(bank, "utr string, amount double")
    return rc.recon_prepare(left, right)


def _status_counts(reconciled):
    return {r["status"]: r["count"] for r in reconciled.groupBy("status").count().collect()}


def test_basic_classes(spark):
    p = _sides(spark)
    counts = _status_counts(rc.reconcile(p, 0.0))
    assert counts == {"matched": 2, "amount_mismatch": 1, "only_left": 2, "only_right": 2}
    dups = rc.recon_duplicates(p).collect()
    assert sorted((r.side, r.key) for r in dups) == [("Ledger", "N-404")] * 3


def test_tolerance_absorbs_small_differences(spark):
    counts = _status_counts(rc.reconcile(_sides(spark), 6.0))
    assert counts["matched"] == 3 and "amount_mismatch" not in counts


def test_rich_summary_causes_and_residual(spark):
    p = _sides(spark, rich=True)
    summary = rc.recon_summary(p, rc.reconcile(p, 0.0)).first()
    assert (summary.left_total, summary.right_total, summary.net_difference) == (2527.5, 1657.0, 870.5)
    assert summary.match_rate_pct == pytest.approx(200 / 3, abs=0.05)
    causes = {r.cause: r for r in rc.recon_root_causes(p, 0.0).collect()}
    assert causes["missing_in_statement"].impact == 1790.0
    assert causes["missing_in_ledger"].impact == -925.0
    assert causes["duplicates"].impact == 60.0 and causes["duplicates"].overlapping
    assert causes["amount_mismatch"].impact == 5.5
    assert [causes[c].share_pct for c in ("missing_in_statement", "missing_in_ledger", "duplicates",
                                           "amount_mismatch")] == [64.4, 33.3, 2.2, 0.2]
    residual = rc.recon_residual(rc.recon_summary(p, rc.reconcile(p, 0.0)), rc.recon_root_causes(p, 0.0)).first()
    assert (residual.net, residual.explained, residual.unexplained, residual.flagged) == (870.5, 870.5, 0.0, False)


def test_typo_pair(spark):
    p = _sides(spark, rich=True)
    left, right = rc.unmatched_keys(rc.reconcile(p, 0.0))
    pairs = [tuple(r) for r in typo.typo_pairs(left, right).collect()]
    assert pairs == [("REF 7730A", "REF7730A", 0.941)]


def test_missing_amount_is_an_error(spark):
    left = spark.createDataFrame([("N-1", None)], "utr string, amount double")
    right = spark.createDataFrame([("N-1", 1.0)], "utr string, amount double")
    with pytest.raises(ValueError, match="missing or non-numeric"):
        rc.recon_prepare(left, right)


def test_null_keys_never_match(spark):
    left = spark.createDataFrame([(None, 5.0), ("  ", 6.0)], "utr string, amount double")
    right = spark.createDataFrame([(None, 5.0)], "utr string, amount double")
    out = rc.reconcile(rc.recon_prepare(left, right)).collect()
    assert sorted(r.status for r in out) == ["only_left", "only_left", "only_right"]
    assert all(r.key is None for r in out)


def test_stream_totals_equal_row_reconciliation(spark):
    p = _sides(spark, rich=True)
    left = rc.side_totals(p.filter(F.col("side") == "Ledger").select("key", "amount"))
    right = p.filter(F.col("side") == "Statement").select("key", "amount")
    first = F.col("key").isin("N-401", "N-402")
    pieces = rc.side_totals(right.filter(first)).unionByName(rc.side_totals(right.filter(~first)))
    a = sorted(tuple(r) for r in rc.reconcile_totals(left, rc.merge_totals(pieces), 0.0).collect())
    b = sorted(tuple(r) for r in rc.reconcile(p, 0.0).collect())
    assert a == b


def test_totals_of_a_very_large_book(spark):
    left = spark.createDataFrame([(f"R{i}", 5e12 + i) for i in range(4)], "utr string, amount double")
    p = rc.recon_prepare(left, left.filter("utr <> 'R3'"))
    reconciled = rc.reconcile(p, 0.0)
    summary = rc.recon_summary(p, reconciled).first()
    assert (summary.left_total, summary.right_total, summary.net_difference) == (20_000_000_000_006.0, 15_000_000_000_003.0, 5_000_000_000_003.0)
    causes = rc.recon_root_causes(p, 0.0)
    assert {r.cause: r.impact for r in causes.collect()}["missing_in_statement"] == 5_000_000_000_003.0
    assert rc.recon_residual(rc.recon_summary(p, reconciled), causes).first().unexplained == 0.0


def test_amounts_are_compared_by_columns_found_from_the_headers(spark, tmp_path):
    left = spark.createDataFrame(
        [(" L1 ", "1,000.00", "x"), ("L1", "Rs 5", "y"), ("L2", "n/a", "x"), ("L3", "70", "x"), ("L4", "1", "x"), (" ", "9", "x"), (None, "8", "x")],
        "Loan_ID string, Loan_Amount string, amount_note string")
    right = spark.createDataFrame([("L1", 1005.5), ("L2", 3.0), ("L3", 75.0), ("L5", None)], "Loan_ID string, Loan_Amount double")
    found = packs.compare_amounts_pack(left, right, str(tmp_path / "pack")).select("Loan_ID", "left_amount", "right_amount", "difference", "status")
    assert sorted(tuple(r) for r in found.collect()) == [
        ("L1", 1005.0, 1005.5, -0.5, "matched"), ("L2", None, 3.0, None, "no_amount"), ("L3", 70.0, 75.0, -5.0, "amount_mismatch"),
        ("L4", 1.0, None, None, "only_left"), ("L5", None, None, None, "only_right")]
    assert spark.read.parquet(str(tmp_path / "pack" / "without_key")).count() == 2
    for bad in (left.drop("Loan_ID"), left.withColumnRenamed("Loan_ID", "txn_no")):
        with pytest.raises(ValueError):
            rc.compare_amounts(bad, right)
