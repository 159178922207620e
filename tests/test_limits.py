"""Very large totals, cells out of range, and sessions without a working folder."""

import datetime as dt

import pytest

from loanbook.jobs.scorecard import executive_brief
from loanbook.operators import scorecard as sc
from loanbook.operators import templates as tp
from loanbook.session import fresh_dir, shared_dir


def test_days_past_due_beyond_an_integer_count_as_zero(spark):
    rows = spark.createDataFrame([("a", "99999999999"), ("b", "12.0"), ("c", "late")], "branch string, dpd string")
    found = {r.branch: r.dpd for r in tp.conform(rows, {r: tp.ALL_ROLES[r] for r in ("branch", "dpd")}).collect()}
    assert found == {"a": 0, "b": 12, "c": 0}


def test_risk_alert_without_ranked_branches_names_none(spark):
    kpis = spark.createDataFrame([(50.0, 99.0, 1.0, 0.0, 0.0)],
                                 "par_pct double, efficiency_mtd double, due_mtd double, growth_mom_pct double, target_achievement double")
    ranking = spark.createDataFrame([], "rank int, branch string, efficiency_pct double, overdue double")
    found = sc.insights(kpis, ranking, spark.createDataFrame([], "product string, share_pct double")).collect()
    assert [(r.rule, r.subject) for r in found] == [("par_high", None)] and found[0].detail.startswith("Portfolio at risk is 50.00%")


def test_brief_delivers_six_sections(spark, sf001, monkeypatch):
    folder = fresh_dir(spark, "brief-test")
    monkeypatch.setattr("loanbook.jobs.scorecard.fresh_dir", lambda *_: folder)
    assert executive_brief(spark, sf001).first().as_of == dt.date(2026, 6, 30)
    names = ("kpis", "branch_ranking", "dpd_buckets", "product_mix", "health", "insights")
    assert all(spark.read.parquet(f"{folder}/{i:02d}_{n}").count() for i, n in enumerate(names, 1))


def test_the_working_folder_is_never_made_up(spark):
    assert shared_dir(spark) == spark.conf.get("spark.checkpoint.dir")

    class Unset:
        class conf:
            get = staticmethod(lambda name, default: default)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(Unset())
