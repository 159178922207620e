"""Management scorecards: the health score, threshold-rule insights and the
one-row executive brief.

Everything here reads small aggregates (one KPI row, one row per branch
name, one row per product). One-row inputs are combined by stacking them
with ``unionByName`` and reducing with one aggregation, never by a cross join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.numeric import pct, r1, r2
from loanbook.operators import portfolio as pf
from loanbook.operators.calendar import (as_date, between, month_end, month_key, month_start,
                                         previous_month_start)
from loanbook.session import shared_dir
from loanbook.sources.book import Book


#: Default alert thresholds: PAR above 5%, efficiency under 90%, a product
#: above 40% of the book, and an efficiency spread between branches over 15 points.
PAR_ALERT_PCT = 5.0
EFFICIENCY_ALERT_PCT = 90.0
CONCENTRATION_WATCH_PCT = 40.0
SPREAD_WATCH_PCT = 15.0


def _grade(score: Column) -> Column:
    return (F.when(score >= 90, "A+").when(score >= 80, "A").when(score >= 70, "B")
            .when(score >= 60, "C").otherwise("D"))


def health_components(efficiency: Column, par: Column, achievement: Column, growth: Column) -> list[Column]:
    """The four 0-100 components from rounded KPIs, then the r1 weighted score and grade."""
    eff = F.least(efficiency, F.lit(110.0)) / 110.0 * 100.0
    quality = F.greatest(F.lit(0.0), F.lit(100.0) - F.lit(8.0) * par)
    ach = F.least(achievement, F.lit(120.0)) / 120.0 * 100.0
    grow = F.least(F.greatest(growth + F.lit(25.0), F.lit(0.0)), F.lit(50.0)) / 50.0 * 100.0
    score = r1(F.lit(0.35) * eff + F.lit(0.35) * quality + F.lit(0.15) * ach + F.lit(0.15) * grow)
    return [eff.alias("efficiency_component"), quality.alias("quality_component"),
            ach.alias("achievement_component"), grow.alias("growth_component"),
            score.alias("score"), _grade(score).alias("grade")]


def health_score(kpis: DataFrame) -> DataFrame:
    """One row: the four components, the weighted score and the grade."""
    return kpis.select(*health_components(F.col("efficiency_mtd"), F.col("par_pct"),
                                          F.col("target_achievement"), F.col("growth_mom_pct")))


def branch_health_scores(book: Book, as_of, facts: DataFrame | None = None) -> DataFrame:
    """The health score of every branch id from its own month-to-date KPIs and target."""
    as_of = as_date(as_of)
    facts = facts if facts is not None else pf.loan_facts(book, as_of)
    first, last = month_start(as_of), month_end(as_of)
    prev_first, prev_last = previous_month_start(as_of), first - dt.timedelta(days=1)
    per_branch = facts.groupBy("branch_id").agg(
        F.first("branch").alias("branch"),
        (F.sum(F.when(F.col("status") != "closed", F.rint(F.col("outstanding") * 1e6).cast("decimal(28,0)"))).cast("double") / 1e6)
        .alias("portfolio"),
        F.sum(F.when(between(F.col("disbursed_on"), first, last), F.col("principal"))).cast("double").alias("dn"),
        F.sum(F.when(between(F.col("disbursed_on"), prev_first, prev_last), F.col("principal")))
        .cast("double").alias("dp"),
        F.sum("due_mtd").cast("double").alias("due"),
        F.sum("collected_mtd").cast("double").alias("collected"),
        F.sum("overdue").cast("double").alias("overdue"))
    targets = (book.collection_targets.filter(F.col("month") == month_key(as_of))
               .groupBy(F.col("branch_id").alias("_tb")).agg(F.sum("target_amount").cast("double").alias("target")))
    joined = per_branch.join(targets, F.col("branch_id") == F.col("_tb"), "left").na.fill(
        0.0, ["portfolio", "dn", "dp", "due", "collected", "overdue", "target"])
    kpis = joined.select(
        "branch_id", "branch",
        r1(pct("collected", "due")).alias("efficiency_mtd"),
        r2(pct("overdue", "portfolio")).alias("par_pct"),
        r1(pct("collected", "target")).alias("target_achievement"),
        r1(pct(F.col("dn") - F.col("dp"), "dp")).alias("growth_mom_pct"))
    comps = health_components(F.col("efficiency_mtd"), F.col("par_pct"), F.col("target_achievement"),
                              F.col("growth_mom_pct"))
    return kpis.select("branch_id", "branch", "efficiency_mtd", "par_pct", "target_achievement",
                       "growth_mom_pct", comps[4], comps[5])


def _one_row(kpis: DataFrame, ranking: DataFrame, mix: DataFrame) -> DataFrame:
    """KPIs, ranking and product mix reduced to a single row of the facts the rules read."""
    rank_part = ranking.select(
        F.struct(F.col("overdue").cast("double").alias("o"), F.col("branch").alias("b")).alias("_ob"),
        F.struct(F.col("rank").alias("r"), F.col("branch").alias("b")).alias("_rb"),
        F.col("efficiency_pct").alias("_eff"))
    mix_part = mix.select(F.struct((-F.col("share_pct")).alias("s"), F.col("product").alias("p")).alias("_sp"))
    kpi_cols = ["par_pct", "efficiency_mtd", "due_mtd", "growth_mom_pct", "target_achievement"]
    stacked = (kpis.select(*kpi_cols)
               .unionByName(rank_part, allowMissingColumns=True)
               .unionByName(mix_part, allowMissingColumns=True))
    by_overdue = F.sort_array(F.collect_list(
        F.when(F.col("_ob").isNotNull(), F.struct((-F.col("_ob.o")).alias("o"), F.col("_ob.b").alias("b")))))
    return stacked.agg(
        *[F.first(c, ignorenulls=True).alias(c) for c in kpi_cols],
        F.nullif(F.concat_ws(", ", F.slice(F.transform(by_overdue, lambda x: x["b"]), 1, 3)), F.lit("")).alias("top_overdue"),
        F.count("_rb").alias("ranked"),
        (F.max("_eff") - F.min("_eff")).alias("spread"),
        F.min("_rb").alias("first_rb"), F.max("_rb").alias("last_rb"),
        F.min("_sp").alias("top_sp"))


def insights(kpis: DataFrame, ranking: DataFrame, mix: DataFrame) -> DataFrame:
    """Fired threshold rules in fixed order: (position, rule, severity, subject, detail)."""
    facts = _one_row(kpis, ranking, mix)
    top_share = -F.col("top_sp.s")
    top_product = F.col("top_sp.p")

    def rule(name, severity, fired, subject, detail):
        return F.struct(F.lit(name).alias("rule"), F.lit(severity).alias("severity"),
                        subject.cast("string").alias("subject"), detail.alias("detail"),
                        F.coalesce(fired, F.lit(False)).alias("fired"))

    none = F.lit(None).cast("string")
    rules = [
        rule("par_high", "alert", F.col("par_pct") > PAR_ALERT_PCT, F.col("top_overdue"),
             F.concat(F.format_string("Portfolio at risk is %.2f%%, above %.1f%%", F.col("par_pct"), F.lit(PAR_ALERT_PCT)),
                      F.coalesce(F.concat(F.lit("; most overdue money sits in "), F.col("top_overdue")), F.lit("")), F.lit("."))),
        rule("efficiency_low", "alert",
             (F.col("efficiency_mtd") < EFFICIENCY_ALERT_PCT) & (F.col("due_mtd") > 0), none,
             F.format_string("Month-to-date collection efficiency is %.1f%%, below %.1f%%.",
                             F.col("efficiency_mtd"), F.lit(EFFICIENCY_ALERT_PCT))),
        rule("product_concentration", "watch", top_share > CONCENTRATION_WATCH_PCT, top_product,
             F.format_string("%s is %.1f%% of the open book.", top_product, top_share)),
        rule("growth_negative", "watch", F.col("growth_mom_pct") < 0, none,
             F.format_string("Disbursal fell %.1f%% against last month.", -F.col("growth_mom_pct"))),
        rule("efficiency_spread", "watch", (F.col("ranked") >= 2) & (F.col("spread") > SPREAD_WATCH_PCT),
             F.concat_ws(", ", F.col("first_rb.b"), F.col("last_rb.b")),
             F.format_string("Branch efficiency spans %.1f points, from %s to %s.",
                             F.col("spread"), F.col("first_rb.b"), F.col("last_rb.b"))),
        rule("target_met", "good", F.col("target_achievement") >= 100, none,
             F.format_string("Collections reached %.1f%% of the month's target.", F.col("target_achievement"))),
    ]
    fired = F.filter(F.array(*rules), lambda r: r["fired"])
    clear = rule("all_clear", "good", F.lit(True), none, F.lit("No threshold was crossed."))
    final = F.when(F.size(fired) > 0, fired).otherwise(F.array(clear))
    return (facts.select(F.posexplode(final).alias("pos", "r"))
            .select((F.col("pos") + 1).cast("int").alias("position"), "r.rule", "r.severity", "r.subject",
                    "r.detail"))


def executive_sections(book: Book, as_of, facts: DataFrame | None = None) -> dict[str, DataFrame]:
    """The brief's six sections, all derived from one per-loan base.

    Without ``facts`` the base is computed once and checkpointed into the
    shared folder, so the book is read once for every section and a lost
    executor does not force the payments to be read again.
    """
    if facts is None:
        shared_dir(book.loans.sparkSession)
        facts = pf.loan_facts(book, as_of).checkpoint(eager=True)
    kpis = pf.portfolio_kpis(book, as_of, facts)
    ranking = pf.branch_ranking(book, as_of, facts)
    mix = pf.product_mix(book, facts)
    return {
        "kpis": kpis,
        "branch_ranking": ranking,
        "dpd_buckets": pf.dpd_buckets(book, as_of, facts),
        "product_mix": mix,
        "health": health_score(kpis),
        "insights": insights(kpis, ranking, mix),
    }


def brief_summary(sections: dict[str, DataFrame], as_of) -> DataFrame:
    """One row: health score and grade, best branch, alert and watch counts, three KPIs."""
    as_of = as_date(as_of)
    kpis = sections["kpis"].select("portfolio_outstanding", "par_pct", "efficiency_mtd")
    health = sections["health"].select(F.col("score").alias("health_score"), "grade")
    best = sections["branch_ranking"].filter(F.col("rank") == 1).select(F.col("branch").alias("best_branch"))
    counts = sections["insights"].select(
        F.when(F.col("severity") == "alert", 1).alias("_alert"),
        F.when(F.col("severity") == "watch", 1).alias("_watch"))
    stacked = (kpis.unionByName(health, allowMissingColumns=True)
               .unionByName(best, allowMissingColumns=True)
               .unionByName(counts, allowMissingColumns=True))
    return stacked.agg(
        F.lit(as_of).alias("as_of"),
        F.first("health_score", ignorenulls=True).alias("health_score"),
        F.first("grade", ignorenulls=True).alias("grade"),
        F.first("best_branch", ignorenulls=True).alias("best_branch"),
        F.count("_alert").cast("int").alias("alerts"),
        F.count("_watch").cast("int").alias("watches"),
        F.first("portfolio_outstanding", ignorenulls=True).alias("portfolio_outstanding"),
        F.first("par_pct", ignorenulls=True).alias("par_pct"),
        F.first("efficiency_mtd", ignorenulls=True).alias("efficiency_mtd"))
