"""Portfolio rules on a tiny hand-built book: DPD bucket edges, an instalment
due on the reporting date, over- and prepayments, a loan without instalments,
an idle officer, a branch with nothing due, and an empty book."""

import datetime as dt
from decimal import Decimal as D

import pytest

from loanbook.operators import portfolio as pf
from loanbook.operators import scorecard as sc
from loanbook.sources.book import BOOK_SCHEMAS, Book

AS_OF = dt.date(2026, 6, 30)


def _book(spark, payments):
    branches = [(1, "Alpha", "A", "North", dt.date(2020, 1, 1)), (2, "Beta", "B", "South", dt.date(2020, 1, 1))]
    officers = [(10, 1, "Officer One", "Field Officer"), (11, 1, "Officer Idle", "Credit Analyst")]
    loans = [(100, 1, 10, "Borrower A", "Gold", D("1000.00"), 12.0, 12, D("88.85"), dt.date(2025, 1, 10), "active"),
             (101, 2, 10, "Borrower B", "Personal", D("500.00"), 0.0, 6, D("83.33"), dt.date(2026, 6, 5), "npa"),
             (102, 9, 10, "Unknown branch", "Gold", D("50.00"), 10.0, 6, D("8.00"), dt.date(2026, 6, 5), "active")]
    targets = [(1, "2026-06", D("100.00")), (2, "2026-05", D("50.00"))]
    mk = lambda name, rows: spark.createDataFrame(rows, BOOK_SCHEMAS[name])
    return Book(mk("branches", branches), mk("officers", officers), mk("loans", loans),
                mk("payments", payments), mk("collection_targets", targets))


def _pay(i, days_before, due, paid, paid_on=None, mode=None):
    return (i, 100, AS_OF - dt.timedelta(days=days_before), D(due), paid_on, D(paid), mode)


PAYMENTS = [
    _pay(1, 0, "10.00", "0.00"),                      # due on as_of: not overdue yet
    _pay(2, 1, "10.00", "0.00"),
    _pay(3, 30, "10.00", "4.00", AS_OF, "UPI"),       # part payment stays overdue
    _pay(4, 31, "10.00", "0.00"),
    _pay(5, 60, "10.00", "0.00"),
    _pay(6, 61, "10.00", "0.00"),
    _pay(7, 90, "10.00", "0.00"),
    _pay(8, 91, "10.00", "0.00"),
    _pay(9, 100, "10.00", "15.00", AS_OF - dt.timedelta(days=20), "Cash"),   # overpayment
    (10, 100, AS_OF + dt.timedelta(days=30), D("10.00"), AS_OF - dt.timedelta(days=2), D("10.00"), "NACH"),  # prepaid
]


def test_dpd_bucket_edges(spark):
    book = _book(spark, PAYMENTS)
    buckets = [tuple(r) for r in pf.dpd_buckets(book, AS_OF).collect()]
    assert buckets == [("1-30", 2, 16.0), ("31-60", 2, 20.0), ("61-90", 2, 20.0), ("90+", 1, 10.0)]
    status = {r.payment_id: r.dpd for r in pf.installment_status(book, AS_OF).collect()}
    assert status[1] == 0 and status[2] == 1 and status[8] == 91 and status[9] == 0 and status[10] == 0


def test_kpis_prepayment_and_unknown_branch(spark):
    book = _book(spark, PAYMENTS)
    k = pf.portfolio_kpis(book, AS_OF).first()
    assert k.active_loans == 1 and k.npa_loans == 1          # the unknown-branch loan is left out
    assert k.collected_mtd == 19.0                            # part payment and overpayment; not the prepaid one
    assert k.overdue_amount == 66.0 and k.target_mtd == 100.0
    daily = {r.date: r.collected for r in pf.daily_collections(book, 30, AS_OF).collect()}
    assert daily[AS_OF - dt.timedelta(days=2)] == 10.0 and len(daily) == 31


def test_idle_officer_and_branch_without_dues(spark):
    book = _book(spark, PAYMENTS)
    officers = {r.officer: (r.collected, r.loans) for r in pf.officer_productivity(book, AS_OF).collect()}
    assert officers["Officer Idle"] == (0.0, 0)
    assert [r.branch for r in pf.branch_ranking(book, AS_OF).collect()] == ["Alpha"]


def test_empty_book(spark):
    book = _book(spark, [])
    book = Book(book.branches.limit(0), book.officers.limit(0), book.loans.limit(0), book.payments,
                book.collection_targets.limit(0))
    k = pf.portfolio_kpis(book, AS_OF).first()
    assert k.portfolio_outstanding == 0.0 and k.active_loans == 0 and k.efficiency_mtd == 0.0
    assert [r.installments for r in pf.dpd_buckets(book, AS_OF).collect()] == [0, 0, 0, 0]
    assert pf.branch_ranking(book, AS_OF).count() == 0
    brief = sc.brief_summary(sc.executive_sections(book, AS_OF), AS_OF).first()
    assert brief.best_branch is None and brief.grade is not None


def test_leaderboard_directions(spark):
    ranking = spark.createDataFrame([(1, "A", 10.0, 90.0, 5.0), (2, "B", 20.0, 80.0, 1.0), (3, "C", 5.0, 95.0, 9.0)],
                                    "rank int, branch string, collected_mtd double, efficiency_pct double, overdue double")
    best = [r.branch for r in pf.branch_leaderboard(ranking, "efficiency", "best", 2).collect()]
    worst = [r.branch for r in pf.branch_leaderboard(ranking, "overdue", "worst", 2).collect()]
    assert best == ["C", "A"] and worst == ["C", "A"]
    with pytest.raises(ValueError):
        pf.branch_leaderboard(ranking, "npa")


def test_products_a_branch_lacks_are_zero_in_both_forms(spark, sf0001):
    from loanbook.sources.book import load_book
    book = load_book(spark, sf0001)
    pairs = {(r.branch, r.product): r.principal for r in pf.product_by_branch(book).collect()}
    matrix = [r.asDict() for r in pf.product_by_branch(book, wide=True).collect()]
    assert pairs == {(r["branch"], p): v for r in matrix for p, v in r.items() if p != "branch"}
    assert 0.0 in pairs.values()
