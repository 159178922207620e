"""Physical plans stay native: no Python UDF in the book queries, no cartesian
products, and filters and column pruning reach the Parquet scan."""

import pytest

from loanbook.jobs import exports, portfolio, quality, recon


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [portfolio.portfolio_kpis, portfolio.branch_ranking, portfolio.dpd_buckets,
                                 portfolio.daily_collections, recon.reconcile, exports.export_dpd_matrix,
                                 exports.group_summary, exports.crosstab_aggregates, quality.iqr_outliers,
                                 quality.profile_columns])
def test_no_python_or_cartesian(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_filters_and_pruning_reach_scan(spark, sf001):
    plan = _plan(portfolio.collections_this_month(spark, sf001))
    assert "PushedFilters: [IsNotNull(paid_date), GreaterThanOrEqual(paid_date" in plan
    assert "ReadSchema: struct<paid_date:date,amount_paid:decimal(18,2)>" in plan


def test_brief_reads_the_book_once(spark, sf001):
    from loanbook.jobs import scorecard
    df = scorecard.executive_brief(spark, sf001)
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    assert "payments.parquet" not in plan and "loans.parquet" not in plan
