"""Statistical models over the book: a collections forecast, robust anomaly
flags, k-means borrower segments and a logistic NPA risk score.

The forecast and anomaly rules run over a daily series (one row per day and
optional group key), so their windows are over aggregated rows only; the
per-group versions forecast every branch in one plan. The segment and risk
models train with Spark MLlib on one row per loan.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.numeric import r1, r2, r3
from loanbook.operators import portfolio as pf
from loanbook.operators.calendar import as_date
from loanbook.operators.kmeans import fit_centers, nearest
from loanbook.session import save_step
from loanbook.sources.book import Book

#: Weekday factors are clipped to this range.
FACTOR_MIN, FACTOR_MAX = 0.3, 2.0
#: Scales a median absolute deviation to a standard deviation under normality.
MAD_SCALE = 0.6745


def forecast(series: DataFrame, keys: list[str], first: dt.date, horizon_days: int = 30) -> DataFrame:
    """Straight-line trend with weekday factors over a daily ``(keys, date, collected)`` series.

    ``x`` counts days from ``first``. The factor of a weekday is mean actual
    over mean trend on that weekday's history days, clipped to [0.3, 2.0], and
    1 when the mean trend is not positive. Returns (keys, date, weekday,
    trend, factor, predicted) for the ``horizon_days`` days after the series.
    """
    group = Window.partitionBy(*keys) if keys else Window.partitionBy()
    hist = series.withColumn("x", F.datediff("date", F.lit(first)).cast("double"))
    hist = hist.withColumns({"slope": F.regr_slope("collected", "x").over(group),
                             "intercept": F.regr_intercept("collected", "x").over(group),
                             "n": F.max("x").over(group)})
    hist = hist.withColumn("trend", F.col("intercept") + F.col("slope") * F.col("x"))
    factors = (hist.groupBy(*keys, F.weekday("date").alias("weekday"))
               .agg(F.avg("collected").alias("ya"), F.avg("trend").alias("ta")))
    factors = factors.withColumn("factor", F.when(F.col("ta") > 0, F.least(F.greatest(
        F.col("ya") / F.col("ta"), F.lit(FACTOR_MIN)), F.lit(FACTOR_MAX))).otherwise(F.lit(1.0)))
    lines = hist.groupBy(*keys).agg(F.first("slope").alias("slope"), F.first("intercept").alias("intercept"),
                                    F.max("x").alias("last_x"))
    future = (lines.select(*keys, "slope", "intercept",
                           F.explode(F.sequence(F.col("last_x").cast("int") + 1,
                                                F.col("last_x").cast("int") + horizon_days)).alias("x"))
              .withColumns({"date": F.date_add(F.lit(first), F.col("x")),
                            "trend": F.col("intercept") + F.col("slope") * F.col("x")}))
    future = future.withColumn("weekday", F.weekday("date"))
    out = future.join(factors.select(*keys, "weekday", "factor"), keys + ["weekday"], "left")
    factor = F.coalesce(F.col("factor"), F.lit(1.0))
    return out.select(*keys, "date", F.col("weekday").cast("int"), "trend", factor.alias("factor"),
                      r2(F.greatest(F.lit(0.0), F.col("trend") * factor)).alias("predicted"))


def forecast_summary(series: DataFrame, predictions: DataFrame, keys: list[str], first: dt.date) -> DataFrame:
    """Side outputs of the forecast: the slope and the total of unrounded predictions."""
    x = F.datediff("date", F.lit(first)).cast("double")
    slopes = series.groupBy(*keys).agg(F.regr_slope("collected", x).alias("slope"))
    totals = predictions.groupBy(*keys).agg(
        F.sum(F.greatest(F.lit(0.0), F.col("trend") * F.col("factor"))).alias("total"))
    return slopes.join(totals, keys, "left") if keys else slopes.unionByName(totals, allowMissingColumns=True).agg(
        F.first("slope", ignorenulls=True).alias("slope"), F.first("total", ignorenulls=True).alias("total"))


def collections_forecast(book: Book, as_of, history_days: int = 90, horizon_days: int = 30) -> DataFrame:
    first = as_date(as_of) - dt.timedelta(days=history_days)
    return forecast(pf.daily_collections(book, history_days, as_of), [], first, horizon_days)


def collections_forecast_by_branch(book: Book, as_of, history_days: int = 90, horizon_days: int = 30) -> DataFrame:
    first = as_date(as_of) - dt.timedelta(days=history_days)
    return forecast(pf.daily_collections_by_branch(book, history_days, as_of), ["branch"], first, horizon_days)


def collection_anomalies(series: DataFrame, z_threshold: float = 2.5, keys: list[str] | None = None) -> DataFrame:
    """Days whose robust z-score ``0.6745 (x - median) / MAD`` reaches the threshold (MAD 0 becomes 1)."""
    keys = keys or []
    group = Window.partitionBy(*keys) if keys else Window.partitionBy()
    with_med = series.withColumn("_med", F.median("collected").over(group))
    with_mad = with_med.withColumn("_mad", F.median(F.abs(F.col("collected") - F.col("_med"))).over(group))
    mad = F.when(F.col("_mad") == 0, F.lit(1.0)).otherwise(F.col("_mad"))
    z = r2(F.lit(MAD_SCALE) * (F.col("collected") - F.col("_med")) / mad)
    return (with_mad.withColumn("z", z).filter(F.abs(F.col("z")) >= z_threshold)
            .select(*keys, "date", "collected", "z"))


def _per_loan(book: Book, as_of, *aggregates: Column) -> DataFrame:
    """``aggregates`` over each loan's instalments due by ``as_of``, with the loan's ``branch``, ``status`` and ``ticket``.

    Instalments are summed per loan before loans are joined, so a loan with very
    many of them is spread over the tasks that read them. Money is in doubles.
    """
    as_of = as_date(as_of)
    due = book.payments.filter(F.col("due_date") <= F.lit(as_of)).select(
        "loan_id", "paid_date", F.col("amount_due").cast("double"), F.col("amount_paid").cast("double"),
        pf.unpaid_expr().cast("double").alias("unpaid"), pf.dpd_expr(as_of).alias("dpd"))
    loans = pf.enriched_loans(book).select(
        F.col("id").alias("loan_id"), "branch", "status", (F.col("principal").cast("double") / 100000.0).alias("ticket"))
    return due.groupBy("loan_id").agg(*aggregates).join(loans, "loan_id")


def segment_features(book: Book, as_of) -> DataFrame:
    """Per loan over instalments due by ``as_of``: unpaid sum, worst DPD, count, paid ratio in [0, 1.5]."""
    agg = _per_loan(
        book, as_of, F.sum("unpaid").alias("outstanding"), F.max("dpd").alias("max_dpd"), F.count("*").alias("installments"),
        F.sum("amount_paid").alias("_paid"), F.sum("amount_due").alias("_due"))
    ratio = F.when(F.col("_due") > 0, F.least(F.greatest(F.col("_paid") / F.col("_due"), F.lit(0.0)), F.lit(1.5)))
    return agg.select("loan_id", "outstanding", F.col("max_dpd").cast("int"), "installments",
                      F.coalesce(ratio, F.lit(0.0)).alias("paid_ratio"))


def standardise(df: DataFrame, features: list[str]) -> DataFrame:
    """Add ``z_<feature>`` = (x - mean) / population deviation (1 when the feature is constant).

    The means and deviations are one aggregation; they reach each row through
    a window over the whole (one-row-per-loan) table's statistics row.
    """
    stats = df.agg(*[F.avg(c).alias(f"m_{c}") for c in features],
                   *[F.stddev_pop(c).alias(f"s_{c}") for c in features]).first()
    out = df
    for c in features:
        sd = stats[f"s_{c}"]
        sd = 1.0 if sd is None or sd == 0 else float(sd)
        out = out.withColumn(f"z_{c}", (F.col(c).cast("double") - F.lit(float(stats[f"m_{c}"] or 0.0))) / F.lit(sd))
    return out


SEGMENT_FEATURES = ["outstanding", "max_dpd", "paid_ratio"]


def customer_segments(features: DataFrame, k: int = 4, starts: int = 10, seed: int = 42) -> DataFrame:
    """K-means segments (0..k-1, by centroid outstanding ascending) on standardised features.

    The best of ``starts`` random starts wins, and every loan sits in the segment
    whose member mean is nearest. Fewer than ``k`` loans is an error.
    """
    n = features.count()
    if n < k:
        raise ValueError(f"need at least {k} loans to form {k} segments, got {n}")
    dims = [f"z_{c}" for c in SEGMENT_FEATURES]
    points = save_step(standardise(features, SEGMENT_FEATURES).select("loan_id", *dims), "segment-points")
    # Outstanding is the first dimension.
    centers = np.array(sorted(map(tuple, fit_centers(points, "loan_id", dims, k, starts, seed))))
    return points.select("loan_id", nearest(dims, centers).cast("int").alias("segment"))


def segment_label(avg_dpd: Column, avg_paid_ratio: Column) -> Column:
    return (F.when(avg_dpd >= 60, "High Risk").when(avg_dpd >= 15, "Watchlist")
            .when(avg_paid_ratio >= 0.95, "Prime").otherwise("Stable"))


def segment_profile(segments: DataFrame, features: DataFrame) -> DataFrame:
    """Per segment: size, rounded mean features and a business label."""
    agg = (segments.join(features, "loan_id").groupBy("segment")
           .agg(F.count("*").alias("loans"), r2(F.avg("outstanding")).alias("avg_outstanding"),
                r2(F.avg("max_dpd")).alias("avg_dpd"), r2(F.avg("paid_ratio")).alias("avg_paid_ratio")))
    return agg.withColumn("label", segment_label(F.col("avg_dpd"), F.col("avg_paid_ratio")))


RISK_FEATURES = ["late_ratio", "avg_dpd", "max_dpd", "unpaid_ratio", "ticket"]


def risk_features(book: Book, as_of) -> DataFrame:
    """Per loan over instalments due by ``as_of``: lateness, DPD, unpaid share, ticket size and the NPA label."""
    return _risk_rows(book, as_of).drop("branch")


def _risk_rows(book: Book, as_of) -> DataFrame:
    late = (F.col("dpd") > 0) | F.col("paid_date").isNull()
    agg = _per_loan(
        book, as_of, F.avg(F.when(late, 1.0).otherwise(0.0)).alias("late_ratio"), F.avg("dpd").alias("avg_dpd"),
        F.max("dpd").alias("max_dpd"), F.sum("unpaid").alias("_unpaid"), F.sum("amount_due").alias("_due"))
    return agg.select(
        "loan_id", "late_ratio", "avg_dpd", F.col("max_dpd").cast("int"),
        (F.col("_unpaid") / F.greatest(F.col("_due"), F.lit(1.0))).alias("unpaid_ratio"), "ticket", "branch", "status",
        F.when(F.col("status") == "npa", 1).otherwise(0).alias("label"))


def fit_risk_model(features: DataFrame):
    """Logistic regression minimising total log-loss + 0.5 |w|^2 on standardised features.

    MLlib minimises mean loss + regParam / 2 |w|^2, so regParam = 1 / n with
    its own standardisation off; the intercept is not penalised. Returns the
    fitted model and the standardised, vectorised training rows.
    """
    counts = features.groupBy("label").count().collect()
    if len(counts) < 2:
        raise ValueError("the book has a single label class; the risk model cannot be trained")
    n = sum(r["count"] for r in counts)
    z = standardise(features, RISK_FEATURES)
    points = VectorAssembler(inputCols=[f"z_{c}" for c in RISK_FEATURES], outputCol="features").transform(z)
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=1.0 / n, elasticNetParam=0.0,
                            standardization=False, fitIntercept=True, maxIter=200, tol=1e-9)
    model = lr.fit(points.withColumn("label", F.col("label").cast("double")))
    if model.summary.totalIterations >= lr.getMaxIter():
        raise RuntimeError(f"the risk model did not converge within {lr.getMaxIter()} iterations")
    return model, points


def risk_probabilities(features: DataFrame) -> tuple[DataFrame, list[float]]:
    """Training rows with ``p``, the fitted NPA probability, and the coefficients.

    The probability is computed with native column expressions from the
    fitted weights, so scoring runs in generated code without the model object.
    """
    model, points = fit_risk_model(features)
    coefs = [float(x) for x in model.coefficients]
    margin = F.lit(float(model.intercept))
    for c, w in zip(RISK_FEATURES, coefs):
        margin = margin + F.lit(w) * F.col(f"z_{c}")
    scored = points.drop("features").withColumn("p", F.lit(1.0) / (F.lit(1.0) + F.exp(-margin)))
    return scored, coefs


def loan_risk_scores(book: Book, as_of) -> DataFrame:
    """Risk score 0-100 for every open loan of the training book, highest first.

    Features are saved once; scaling, training and scoring all start from them.
    """
    scored, _ = risk_probabilities(save_step(_risk_rows(book, as_of), "risk-features"))
    return (scored.filter(F.col("status") != "closed")
            .select("loan_id", "branch", "status", r1(F.col("p") * 100.0).alias("risk_score")))


def risk_diagnostics(book: Book, as_of) -> DataFrame:
    """In-sample separation (mean p of NPAs minus the rest) and the three strongest features."""
    scored, coefs = risk_probabilities(save_step(_risk_rows(book, as_of), "risk-features"))
    spark = scored.sparkSession
    ranked = sorted(zip(RISK_FEATURES, coefs), key=lambda t: (-abs(t[1]), t[0]))[:3]
    top = spark.createDataFrame([(i + 1, f, c) for i, (f, c) in enumerate(ranked)],
                                "position int, feature string, coefficient double")
    sep = scored.agg((F.avg(F.when(F.col("label") == 1, F.col("p"))) -
                      F.avg(F.when(F.col("label") == 0, F.col("p")))).alias("separation"))
    stacked = top.unionByName(sep, allowMissingColumns=True)
    w = Window.partitionBy()
    return (stacked.withColumn("separation", r3(F.max("separation").over(w)))
            .filter(F.col("position").isNotNull())
            .select("position", "feature", "coefficient",
                    F.when(F.col("coefficient") > 0, "raises").otherwise("lowers").alias("direction"),
                    "separation"))
