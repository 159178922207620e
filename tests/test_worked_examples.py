"""Small worked examples for the disbursal trend, segment profiles, approximate profiles and the report catalogue."""

import datetime as dt

from loanbook.jobs import packs, portfolio
from loanbook.operators import models as md
from loanbook.operators import quality as qa
from loanbook.operators import templates as tp
from loanbook.plans.reports import REPORTS


def test_disbursal_dates_that_do_not_parse_form_one_group(spark):
    rows = spark.createDataFrame(
        [("2026-01-05", 10.0), ("01/05/2026", 5.5), (" 05-Jan-2026 ", 1.0), ("TBD", 2.0), ("31/02/2025", 3.0), (None, 4.0),
         ("2026-01-06", 0.125)], "date string, amount double")
    found = {tuple(r) for r in tp.disbursement_trend(rows).collect()}
    assert found == {(dt.date(2026, 1, 5), 16.5, 3), (dt.date(2026, 1, 6), 0.12, 1), (None, 9.0, 3)}


def test_segments_get_the_first_label_that_fits(spark):
    features = spark.createDataFrame(
        [(1, 10.0, 60, 1.0), (2, 20.0, 15, 1.0), (3, 1.0, 0, 0.9), (4, 2.0, 0, 1.0), (5, 3.0, 10, 0.9)],
        "loan_id long, outstanding double, max_dpd int, paid_ratio double")
    segments = spark.createDataFrame([(1, 3), (2, 2), (3, 1), (4, 1), (5, 0)], "loan_id long, segment int")
    found = {r.segment: (r.loans, r.avg_outstanding, r.avg_dpd, r.avg_paid_ratio, r.label)
             for r in md.segment_profile(segments, features).collect()}
    assert found == {3: (1, 10.0, 60.0, 1.0, "High Risk"), 2: (1, 20.0, 15.0, 1.0, "Watchlist"),
                     1: (2, 1.5, 0.0, 0.95, "Prime"), 0: (1, 3.0, 10.0, 0.9, "Stable")}


def test_approximate_profile_is_close(spark):
    rows = spark.range(4000).selectExpr("id % 1000 AS n", "IF(id % 4 = 0, NULL, 'x') AS t")
    found = {r[0]: r.asDict() for r in qa.profile_columns_approx(rows).collect()}
    assert found["n"]["missing"] == 0 and found["t"]["missing"] == 1000
    assert abs(found["n"]["distinct_values"] - 1000) <= 100 and found["t"]["distinct_values"] == 1
    assert abs(found["n"]["median"] - 500) <= 10


def test_catalogue_writes_every_section_in_order(spark, sf0001):
    rows = packs.catalog_report(spark, sf0001).collect()
    found = {name: [r.section for r in sorted(rows, key=lambda r: r.position) if r.report == name] for name in REPORTS}
    assert found == REPORTS
    counts = {r.section: r.rows for r in rows}
    assert counts["product_by_branch"] == portfolio.product_by_branch(spark, sf0001).count()
    assert counts["kpi_summary"] == 12 and counts["dpd_buckets"] == 4
