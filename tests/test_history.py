"""Roll rates, vintage curves and merged statements on small worked examples."""

import datetime as dt
from decimal import Decimal

from loanbook.operators import history as hs
from loanbook.operators.statements import merge_statements
from loanbook.sources.book import LOANS, PAYMENTS
from loanbook.sources.recon import BANK_LINES


def _loans(spark, *disbursed):
    return spark.createDataFrame([(i, 1, 1, "c", "Gold", Decimal(100), 9.0, 12, Decimal(10), day, "active")
                                  for i, day in enumerate(disbursed, start=1)], LOANS)


def _payments(spark, *rows):
    return spark.createDataFrame([(i, loan, due, Decimal(10), paid_on, Decimal(paid), None)
                                  for i, (loan, due, paid_on, paid) in enumerate(rows, start=1)], PAYMENTS)


def test_loans_move_into_arrears_and_back(spark):
    loans = _loans(spark, dt.date(2023, 1, 5), dt.date(2023, 1, 31), dt.date(2023, 2, 1))
    payments = _payments(spark, (1, dt.date(2023, 2, 27), dt.date(2023, 3, 31), 10), (2, dt.date(2023, 2, 28), None, 0),
                         (9, dt.date(2023, 1, 1), None, 0))
    rows = hs.dpd_migration(loans, payments, dt.date(2023, 1, 31), dt.date(2023, 4, 30)).collect()
    assert {(r.month, r.from_bucket, r.to_bucket, r.loans, r.pct) for r in rows} == {
        ("2023-02", "current", "1-30", 1, 50.0), ("2023-02", "current", "current", 1, 50.0),
        ("2023-03", "1-30", "current", 1, 100.0), ("2023-03", "current", "31-60", 1, 50.0),
        ("2023-03", "current", "current", 1, 50.0),
        ("2023-04", "31-60", "61-90", 1, 100.0), ("2023-04", "current", "current", 2, 100.0)}


def test_payment_on_the_31st_day_is_not_late(spark):
    loans = _loans(spark, dt.date(2023, 1, 5), dt.date(2023, 1, 6), dt.date(2023, 1, 7))
    due = dt.date(2023, 2, 1)
    payments = _payments(spark, (1, due, due + dt.timedelta(31), 10), (2, due, due + dt.timedelta(32), 10))
    rows = hs.vintage_arrears(loans, payments, dt.date(2023, 4, 30)).orderBy("months_on_book").collect()
    assert [(r.cohort, r.months_on_book, r.loans, r.late_loans) for r in rows] == [
        ("2023-01", 0, 3, 0), ("2023-01", 1, 3, 0), ("2023-01", 2, 3, 1), ("2023-01", 3, 3, 1)]


def test_overlapping_statements_count_a_transaction_once(spark):
    day, early, late = dt.date(2026, 1, 1), dt.datetime(2026, 1, 8), dt.datetime(2026, 1, 15)
    lines = [("b", 1, late, day, None, "cash", 5.0), ("b", 2, late, day, None, "cash", 5.0),
             ("a", 7, early, day, None, "cash", 5.0), ("a", 7, early, day, None, "cash", 5.0),
             ("b", 3, late, day, "u1", "cash", 5.0)]
    rows = merge_statements(spark.createDataFrame(lines, BANK_LINES)).collect()
    assert {(r.utr, r.occurrence, r.statement_file, r.received_at) for r in rows} == {
        (None, 1, "a", early), (None, 2, "b", late), ("u1", 1, "b", late)}
    assert merge_statements(spark.createDataFrame([], BANK_LINES)).count() == 0
