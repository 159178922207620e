"""Model invariants: the risk model reaches the penalised optimum, segments are
stable k-means partitions, forecasts are never negative."""

import numpy as np
from pyspark.sql import functions as F

from loanbook.jobs import models as jm
from loanbook.operators import models as md
from loanbook.operators.kmeans import fit_centers


def test_risk_scores_match_exact_optimum(spark, sf001):
    feats = jm.risk_features(spark, sf001).toPandas()
    cols = md.RISK_FEATURES
    x = feats[cols].astype(float).values
    sd = x.std(axis=0)
    sd[sd == 0] = 1
    z = np.hstack([np.ones((len(x), 1)), (x - x.mean(axis=0)) / sd])
    y = feats["label"].values.astype(float)
    w = np.zeros(z.shape[1])
    penalty = np.r_[0, np.ones(len(cols))]
    for _ in range(60):
        p = 1 / (1 + np.exp(-z @ w))
        w -= np.linalg.solve(z.T @ (z * (p * (1 - p))[:, None]) + np.diag(penalty), z.T @ (p - y) + penalty * w)
    exact = dict(zip(feats.loan_id, np.round(100 / (1 + np.exp(-z @ w)), 1)))
    scores = jm.loan_risk_scores(spark, sf001).collect()
    assert scores and all(r.status != "closed" for r in scores)
    assert all(abs(r.risk_score - exact[r.loan_id]) <= max(0.1, 0.05 * exact[r.loan_id]) for r in scores)
    diag = jm.risk_diagnostics(spark, sf001).collect()
    assert [r.position for r in diag] == [1, 2, 3] and diag[0].separation > 0


def test_segments_are_stable_partitions(spark, sf001):
    feats = jm.segment_features(spark, sf001)
    seg = md.customer_segments(feats)
    pts = md.standardise(feats, md.SEGMENT_FEATURES).join(seg, "loan_id").toPandas()
    zc = [f"z_{c}" for c in md.SEGMENT_FEATURES]
    assert sorted(pts.segment.unique()) == [0, 1, 2, 3]
    cent = pts.groupby("segment")[zc].mean().sort_index().values
    d = ((pts[zc].values[:, None, :] - cent[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(d)), pts.segment.values]
    assert (own <= d.min(axis=1) + 1e-7).all()
    out = pts.groupby("segment")["outstanding"].mean().values
    assert list(out) == sorted(out)


def test_segments_find_the_best_of_many_starts(spark):
    rng = np.random.default_rng(3)
    points = np.vstack([rng.normal(c, 0.3, (60, 3)) for c in ((0, 0, 0), (9, 0, 0), (0, 9, 0), (9, 9, 3))])
    df = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(points)], "id long, a double, b double, c double")
    centers = fit_centers(df.repartition(5), "id", ["a", "b", "c"], k=4, starts=5, seed=1)
    expected = points.reshape(4, 60, 3).mean(axis=1)
    assert np.allclose(sorted(map(tuple, centers)), sorted(map(tuple, expected)), atol=1e-6)
    same = spark.createDataFrame([(i, 1.0, float(i % 2), 0.0) for i in range(9)], df.schema)
    assert len(fit_centers(same, "id", ["a", "b", "c"], k=4, starts=2, seed=1)) == 2


def test_models_read_the_instalments_once(spark, sf0001):
    for job in (jm.loan_risk_scores, jm.risk_diagnostics, jm.segment_profile):
        plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert "payments.parquet" not in plan, job.__name__


def test_forecast_never_negative_and_covers_horizon(spark, sf001):
    rows = jm.collections_forecast(spark, sf001).collect()
    assert len(rows) == 30 and all(r.predicted >= 0 for r in rows)
    assert all(0.3 <= r.factor <= 2.0 or r.factor == 1.0 for r in rows)
    per_branch = jm.collections_forecast_by_branch(spark, sf001)
    counts = per_branch.groupBy("branch").count().select(F.min("count"), F.max("count")).first()
    assert tuple(counts) == (30, 30)


def test_risk_scores_after_an_observed_write(spark, sf001, tmp_path):
    from loanbook.plans.sinks import export_result
    export_result(spark.range(3), str(tmp_path / "observed"))
    assert jm.loan_risk_scores(spark, sf001).count() > 0
