"""Portfolio views over the lending book: instalment status, outstanding
balances, headline KPIs, branch rankings, arrears buckets and breakdowns.

Most measures come from one per-loan summary of ``payments``
(:func:`loan_activity`). Spark computes it as a partial aggregation on each
map task followed by one shuffle on ``loan_id``, so a pooled account holding
a large share of the instalments collapses to one row per task before it is
shuffled. The per-loan rows are then joined to branch-enriched loans
(:func:`loan_facts`), and KPIs, rankings and buckets are small aggregations
of that base. "Open" means any status other than ``closed``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.numeric import pct, r0, r1, r2, ratio
from loanbook.operators.calendar import (as_date, between, calendar, month_end, month_key,
                                         month_start, previous_month_start, window_bounds)
from loanbook.operators.pivot import every_pair
from loanbook.sources.book import Book

DPD_BUCKETS = ["1-30", "31-60", "61-90", "90+"]


def _money(c: str) -> Column:
    return F.col(c).cast("double")


def enriched_loans(book: Book) -> DataFrame:
    """Loans whose branch exists, with ``branch`` (name) and ``region``.

    The branch table is a small dimension; adaptive execution broadcasts it
    when its measured size is under the broadcast threshold.
    """
    branches = book.branches.select(F.col("id").alias("_bid"), F.col("name").alias("branch"), "region")
    return book.loans.join(branches, F.col("branch_id") == F.col("_bid"), "inner").drop("_bid")


def loans_enriched(book: Book) -> DataFrame:
    """Every loan with a known branch, money as double, plus branch name and region."""
    return enriched_loans(book).select(
        "id", "branch_id", "officer_id", "customer_name", "product",
        _money("principal").alias("principal"), "interest_rate", "tenure_months",
        _money("emi").alias("emi"), "disbursed_on", "status", "branch", "region")


def unpaid_expr() -> Column:
    return F.greatest(F.col("amount_due") - F.col("amount_paid"), F.lit(0).cast("decimal(18,2)"))


def dpd_expr(as_of: dt.date) -> Column:
    """Days past due at ``as_of``: positive only for a shortfall on an instalment due before it."""
    late = (F.col("due_date") < F.lit(as_of)) & (unpaid_expr() > F.lit(0.005))
    return F.when(late, F.datediff(F.lit(as_of), F.col("due_date"))).otherwise(F.lit(0)).cast("int")


def installment_status(book: Book, as_of) -> DataFrame:
    """Each instalment of a known loan and branch with its unpaid amount and DPD."""
    as_of = as_date(as_of)
    loans = enriched_loans(book).select(F.col("id").alias("_lid"), "branch_id", "branch", "product", "status")
    pays = book.payments.join(loans, F.col("loan_id") == F.col("_lid"), "inner")
    return pays.select(
        F.col("id").alias("payment_id"), "loan_id", "branch_id", "branch", "product", "status",
        "due_date", _money("amount_due").alias("amount_due"), "paid_date",
        _money("amount_paid").alias("amount_paid"), "mode",
        unpaid_expr().cast("double").alias("unpaid"), dpd_expr(as_of).alias("dpd"))


def loan_activity(payments: DataFrame, as_of) -> DataFrame:
    """One row per loan id summarising its instalments at ``as_of``.

    Columns: paid_past (paid on instalments due by as_of), due_mtd and
    due_mtd_count (due this month up to as_of), collected_mtd (paid this
    calendar month on instalments due by as_of), overdue and overdue_count
    (shortfalls with DPD > 0), max_dpd, and the count and unpaid sum of each
    DPD bucket.
    """
    as_of = as_date(as_of)
    first, last = month_start(as_of), month_end(as_of)
    past = F.col("due_date") <= F.lit(as_of)
    due_now = between(F.col("due_date"), first, as_of)
    paid_now = past & between(F.col("paid_date"), first, last)
    dpd = dpd_expr(as_of)
    unpaid = unpaid_expr()
    zero = F.lit(0).cast("decimal(18,2)")

    def bucket(lo: int, hi: int | None) -> Column:
        cond = dpd >= lo if hi is None else (dpd >= lo) & (dpd <= hi)
        return cond

    aggs = [
        F.sum(F.when(past, F.col("amount_paid")).otherwise(zero)).alias("paid_past"),
        F.sum(F.when(due_now, F.col("amount_due")).otherwise(zero)).alias("due_mtd"),
        F.count_if(due_now).alias("due_mtd_count"),
        F.sum(F.when(paid_now, F.col("amount_paid")).otherwise(zero)).alias("collected_mtd"),
        F.sum(F.when(dpd > 0, unpaid).otherwise(zero)).alias("overdue"),
        F.count_if(dpd > 0).alias("overdue_count"),
        F.max(dpd).alias("max_dpd"),
    ]
    for i, (lo, hi) in enumerate([(1, 30), (31, 60), (61, 90), (91, None)], start=1):
        aggs.append(F.count_if(bucket(lo, hi)).alias(f"b{i}_count"))
        aggs.append(F.sum(F.when(bucket(lo, hi), unpaid).otherwise(zero)).alias(f"b{i}_amount"))
    return payments.groupBy("loan_id").agg(*aggs)


def loan_facts(book: Book, as_of) -> DataFrame:
    """Branch-enriched loans with their :func:`loan_activity` (zeros for loans without instalments)."""
    activity = loan_activity(book.payments, as_of)
    loans = enriched_loans(book)
    joined = loans.join(activity, loans["id"] == activity["loan_id"], "left").drop("loan_id")
    fills = {c: 0 for c in activity.columns if c != "loan_id"}
    factor = F.lit(1.0) + F.col("interest_rate") / 100.0 * F.col("tenure_months") / 12.0
    return (joined.na.fill(fills)
            .withColumn("factor", factor)
            .withColumn("outstanding",
                        F.greatest(_money("principal") - _money("paid_past") / F.col("factor"), F.lit(0.0))))


def loan_outstanding(book: Book, as_of, facts: DataFrame | None = None) -> DataFrame:
    """Principal outstanding per loan: ``max(principal - paid / f, 0)``, f = 1 + rate/100 * tenure/12."""
    facts = facts if facts is not None else loan_facts(book, as_of)
    return facts.select(F.col("id").alias("loan_id"), _money("principal").alias("principal"),
                        _money("paid_past").alias("paid"), "factor", "outstanding")


def _micros(c: Column) -> Column:
    """Money as whole millionths, so that sums of doubles do not depend on order."""
    return F.rint(c * F.lit(1e6)).cast("decimal(28,0)")


def portfolio_kpis(book: Book, as_of, facts: DataFrame | None = None) -> DataFrame:
    """The fourteen headline measures as one row.

    The loan base and the month's collection targets are stacked with
    ``unionByName`` and reduced by one global aggregation, so no join is needed
    to bring the target in.
    """
    as_of = as_date(as_of)
    facts = facts if facts is not None else loan_facts(book, as_of)
    first, last = month_start(as_of), month_end(as_of)
    prev_first = previous_month_start(as_of)
    prev_last = first - dt.timedelta(days=1)
    open_ = F.col("status") != "closed"
    base = facts.select(
        F.when(open_, _micros(F.col("outstanding"))).alias("portfolio_u"),
        F.when(F.col("status") == "npa", _micros(F.col("outstanding"))).alias("npa_u"),
        (F.col("status") == "active").alias("is_active"),
        (F.col("status") == "npa").alias("is_npa"),
        F.when(between(F.col("disbursed_on"), first, last), F.col("principal")).alias("disb_now"),
        F.when(between(F.col("disbursed_on"), prev_first, prev_last), F.col("principal")).alias("disb_prev"),
        "due_mtd", "collected_mtd", "overdue", "factor")
    targets = (book.collection_targets.filter(F.col("month") == month_key(as_of))
               .select(F.col("target_amount").alias("target")))
    stacked = base.unionByName(targets, allowMissingColumns=True)
    totals = stacked.agg(
        (F.sum("portfolio_u").cast("double") / 1e6).alias("portfolio"),
        F.count_if(F.col("is_active")).alias("active_loans"),
        F.count_if(F.col("is_npa")).alias("npa_loans"),
        (F.sum("npa_u").cast("double") / 1e6).alias("npa"),
        F.sum("disb_now").cast("double").alias("disb_now"),
        F.sum("disb_prev").cast("double").alias("disb_prev"),
        F.sum("due_mtd").cast("double").alias("due"),
        F.sum("collected_mtd").cast("double").alias("collected"),
        F.sum("target").cast("double").alias("target"),
        F.sum("overdue").cast("double").alias("overdue"),
        F.avg("factor").alias("mean_factor"),
    ).na.fill(0.0, ["portfolio", "npa", "disb_now", "disb_prev", "due", "collected", "target", "overdue"])
    mean_factor = F.coalesce(F.col("mean_factor"), F.lit(1.0))
    return totals.select(
        r2("portfolio").alias("portfolio_outstanding"),
        F.col("active_loans").cast("long").alias("active_loans"),
        F.col("npa_loans").cast("long").alias("npa_loans"),
        r2("npa").alias("npa_amount"),
        r2("disb_now").alias("disbursed_mtd"),
        r2("due").alias("due_mtd"),
        r2("collected").alias("collected_mtd"),
        r1(pct("collected", "due")).alias("efficiency_mtd"),
        r2("target").alias("target_mtd"),
        r1(pct("collected", "target")).alias("target_achievement"),
        r2("overdue").alias("overdue_amount"),
        r2(pct("overdue", "portfolio")).alias("par_pct"),
        r2(F.col("collected") * (F.lit(1.0) - F.lit(1.0) / mean_factor)).alias("interest_collected_mtd"),
        r1(pct(F.col("disb_now") - F.col("disb_prev"), "disb_prev")).alias("growth_mom_pct"),
    )


#: The catalogue's twelve headline measures, in report order.
KPI_SUMMARY_MEASURES = [
    "portfolio_outstanding", "active_loans", "npa_loans", "npa_amount", "disbursed_mtd",
    "due_mtd", "collected_mtd", "efficiency_mtd", "target_achievement", "overdue_amount",
    "par_pct", "growth_mom_pct",
]


def kpi_summary(kpis: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """The KPI row as (position, kpi, value) rows."""
    measures = measures or KPI_SUMMARY_MEASURES
    entries = [F.struct(F.lit(i).alias("position"), F.lit(m).alias("kpi"),
                        F.col(m).cast("double").alias("value"))
               for i, m in enumerate(measures, start=1)]
    return kpis.select(F.inline(F.array(*entries)))


def branch_ranking(book: Book, as_of, facts: DataFrame | None = None) -> DataFrame:
    """Branches (by name) ranked by ``0.6 * efficiency + 0.4 * (100 - overdue share)``.

    A name ranks only when some instalment of its loans falls due this month
    up to ``as_of``. The final window runs over one row per branch name.
    """
    facts = facts if facts is not None else loan_facts(book, as_of)
    per_branch = (facts.groupBy("branch")
                  .agg(F.sum("due_mtd").cast("double").alias("due"),
                       F.sum("collected_mtd").cast("double").alias("collected"),
                       F.sum("overdue").cast("double").alias("overdue_u"),
                       F.sum("due_mtd_count").alias("n_due"))
                  .filter(F.col("n_due") > 0))
    scored = per_branch.select(
        "branch", r2("due").alias("due_mtd"), r2("collected").alias("collected_mtd"),
        r2("overdue_u").alias("overdue"))
    scored = scored.withColumns({
        "efficiency_pct": r1(pct("collected_mtd", "due_mtd")),
        "overdue_pct": r1(pct("overdue", F.col("due_mtd") + F.col("overdue"))),
    })
    scored = scored.withColumn(
        "score", r1(F.lit(0.6) * F.col("efficiency_pct") + F.lit(0.4) * (F.lit(100.0) - F.col("overdue_pct"))))
    rank = F.row_number().over(Window.orderBy(F.col("score").desc(), F.col("branch").asc()))
    return scored.select(rank.cast("int").alias("rank"), "branch", "due_mtd", "collected_mtd", "overdue",
                         "efficiency_pct", "overdue_pct", "score")


def efficiency_by_branch(ranking: DataFrame) -> DataFrame:
    return ranking.select("rank", "branch", "efficiency_pct")


#: Leaderboard measures and the columns of the branch ranking they read.
LEADERBOARD_MEASURES = {"collections": "collected_mtd", "efficiency": "efficiency_pct", "overdue": "overdue"}


def branch_leaderboard(ranking: DataFrame, measure: str = "efficiency", direction: str = "best",
                       n: int = 5) -> DataFrame:
    """Top or bottom ``n`` branches on one ranking measure.

    Best is highest first for collections and efficiency and lowest first for
    overdue; worst is the reverse. Ties go to the smaller branch name.
    """
    if measure not in LEADERBOARD_MEASURES:
        raise ValueError(f"unknown measure {measure!r}; choose from {sorted(LEADERBOARD_MEASURES)}")
    if direction not in ("best", "worst"):
        raise ValueError("direction must be 'best' or 'worst'")
    column = LEADERBOARD_MEASURES[measure]
    descending = (direction == "best") != (measure == "overdue")
    order = F.col(column).desc() if descending else F.col(column).asc()
    top = ranking.orderBy(order, F.col("branch").asc()).limit(int(n))
    position = F.row_number().over(Window.orderBy(order, F.col("branch").asc()))
    return top.select(position.cast("int").alias("position"), "branch",
                      F.col(column).alias(LEADERBOARD_MEASURES[measure]))


def dpd_buckets(book: Book, as_of, facts: DataFrame | None = None) -> DataFrame:
    """Overdue instalments and unpaid money in 1-30, 31-60, 61-90 and 90+ days; always four rows."""
    facts = facts if facts is not None else loan_facts(book, as_of)
    sums = facts.agg(*[F.sum(f"b{i}_count").alias(f"n{i}") for i in range(1, 5)],
                     *[F.sum(f"b{i}_amount").cast("double").alias(f"a{i}") for i in range(1, 5)])
    rows = [F.struct(F.lit(label).alias("bucket"),
                     F.coalesce(F.col(f"n{i}"), F.lit(0)).cast("long").alias("installments"),
                     r2(F.coalesce(F.col(f"a{i}"), F.lit(0.0))).alias("amount"))
            for i, label in enumerate(DPD_BUCKETS, start=1)]
    return sums.select(F.inline(F.array(*rows)))


def _open_loans(book: Book) -> DataFrame:
    return enriched_loans(book).filter(F.col("status") != "closed")


def product_mix(book: Book, loans: DataFrame | None = None) -> DataFrame:
    """Open loans per product: count, principal and share of open principal.

    ``loans`` may be any branch-enriched loan rows (such as :func:`loan_facts`),
    so a report that already holds them does not read the loan table again.
    """
    source = (loans if loans is not None else enriched_loans(book)).filter(F.col("status") != "closed")
    per_product = (source.groupBy("product")
                   .agg(F.count("*").alias("loans"), F.sum("principal").cast("double").alias("p")))
    total = F.sum("p").over(Window.partitionBy())
    return per_product.select("product", "loans", r2("p").alias("principal"),
                              r1(pct("p", total)).alias("share_pct"))


def region_rollup(book: Book) -> DataFrame:
    """Open principal and loan count per region."""
    return (_open_loans(book).groupBy("region")
            .agg(F.sum("principal").cast("double").alias("p"), F.count("*").alias("loans"))
            .select("region", r2("p").alias("principal"), "loans"))


def portfolio_by_branch(book: Book) -> DataFrame:
    """Open loans and whole-number principal per branch name."""
    return (_open_loans(book).groupBy("branch")
            .agg(F.count("*").alias("loans"), F.sum("principal").cast("double").alias("p"))
            .select("branch", "loans", r0("p").alias("principal")))


def product_by_branch(book: Book, wide: bool = False) -> DataFrame:
    """Open principal for every (branch name, product) pair, zero-filled, whole numbers.

    ``wide`` turns the pairs into a matrix with one column per product.
    """
    sums = _open_loans(book).groupBy("branch", "product").agg(F.sum("principal").cast("double").alias("p"))
    pairs = every_pair(sums, "branch", "product").join(sums, ["branch", "product"], "left").select(
        "branch", "product", r0(F.coalesce("p", F.lit(0.0))).alias("principal"))
    return pairs.groupBy("branch").pivot("product").agg(F.first("principal")) if wide else pairs


def npa_loans(book: Book) -> DataFrame:
    """Non-performing loans with branch, borrower, product, principal and disbursal date."""
    return (enriched_loans(book).filter(F.col("status") == "npa")
            .select(F.col("id").alias("loan_id"), "branch", "customer_name", "product",
                    _money("principal").alias("principal"), "disbursed_on"))


def _paid_between(book: Book, first: dt.date, last: dt.date) -> DataFrame:
    return book.payments.filter(between(F.col("paid_date"), first, last))


def activity_window(book: Book, days: int, as_of) -> DataFrame:
    """Receipts paid in ``[as_of - days, as_of]`` on known loans, with branch."""
    first, last = window_bounds(days, as_of)
    loans = enriched_loans(book).select(F.col("id").alias("_lid"), "branch")
    pays = _paid_between(book, first, last)
    return (pays.join(loans, F.col("loan_id") == F.col("_lid"), "inner")
            .select(F.col("id").alias("payment_id"), "loan_id", "branch", "paid_date",
                    _money("amount_paid").alias("amount_paid"), "mode"))


def _receipts_by(book: Book, first: dt.date, last: dt.date, keys: list[str]) -> DataFrame:
    """Receipts paid between two dates, pre-aggregated per loan and ``keys`` before
    meeting the loan table, then joined to branch-enriched loans."""
    pays = _paid_between(book, first, last)
    per_loan = pays.groupBy("loan_id", *keys).agg(F.sum("amount_paid").alias("amt"),
                                                 F.count("*").alias("n"))
    loans = enriched_loans(book).select(F.col("id").alias("_lid"), "branch", "officer_id")
    return per_loan.join(loans, F.col("loan_id") == F.col("_lid"), "inner")


def collections_by_branch(book: Book, days: int, as_of) -> DataFrame:
    first, last = window_bounds(days, as_of)
    return (_receipts_by(book, first, last, []).groupBy("branch")
            .agg(F.sum("amt").cast("double").alias("c"), F.sum("n").alias("receipts"))
            .select("branch", r2("c").alias("collected"), F.col("receipts").cast("long")))


def collections_by_mode(book: Book, days: int, as_of) -> DataFrame:
    """Per payment mode exactly as stored; a null mode is its own group."""
    first, last = window_bounds(days, as_of)
    return (_receipts_by(book, first, last, ["mode"]).groupBy("mode")
            .agg(F.sum("amt").cast("double").alias("c"), F.sum("n").alias("receipts"))
            .select("mode", r2("c").alias("collected"), F.col("receipts").cast("long")))


def _disbursed_window(book: Book, days: int, as_of) -> DataFrame:
    first, last = window_bounds(days, as_of)
    return enriched_loans(book).filter(between(F.col("disbursed_on"), first, last))


def disbursement_by_branch(book: Book, days: int, as_of) -> DataFrame:
    return (_disbursed_window(book, days, as_of).groupBy("branch")
            .agg(F.sum("principal").cast("double").alias("d"), F.count("*").alias("loans"))
            .select("branch", r2("d").alias("disbursed"), "loans", r2(ratio("d", "loans")).alias("avg_ticket")))


def disbursement_by_product(book: Book, days: int, as_of) -> DataFrame:
    return (_disbursed_window(book, days, as_of).groupBy("product")
            .agg(F.sum("principal").cast("double").alias("d"), F.count("*").alias("loans"))
            .select("product", r2("d").alias("disbursed"), "loans"))


def daily_collections(book: Book, days: int, as_of, loan_filter: DataFrame | None = None) -> DataFrame:
    """Money collected per day over ``[as_of - days, as_of]``, zero-filled.

    Receipts are summed per (loan, day) before meeting the loan table, then
    per day; the calendar of ``days + 1`` dates is generated from the bounds.
    """
    first, last = window_bounds(days, as_of)
    per_loan_day = (_paid_between(book, first, last).groupBy("loan_id", "paid_date")
                    .agg(F.sum("amount_paid").alias("amt")))
    known = (loan_filter if loan_filter is not None else enriched_loans(book)).select(F.col("id").alias("_lid"))
    per_day = (per_loan_day.join(known, F.col("loan_id") == F.col("_lid"), "left_semi")
               .groupBy("paid_date").agg(F.sum("amt").cast("double").alias("c")))
    days_df = calendar(book.payments.sparkSession, first, last)
    return (days_df.join(per_day, days_df["date"] == per_day["paid_date"], "left")
            .select("date", r2(F.coalesce(F.col("c"), F.lit(0.0))).alias("collected")))


def daily_collections_by_branch(book: Book, days: int, as_of) -> DataFrame:
    """Per branch name with any instalment, its own zero-filled daily series.

    Per-day sums of each branch are gathered into one map of at most
    ``days + 1`` day slots per branch and expanded over the calendar again,
    so no (branch x date) cross join is needed.
    """
    first, last = window_bounds(days, as_of)
    n = (last - first).days + 1
    per_loan_day = (_paid_between(book, first, last).groupBy("loan_id", "paid_date")
                    .agg(F.sum("amount_paid").alias("amt")))
    loans = enriched_loans(book).select(F.col("id").alias("_lid"), "branch")
    branches = (loans.join(book.payments.select("loan_id").distinct(), F.col("_lid") == F.col("loan_id"), "left_semi")
                .select("branch").distinct())
    per_branch_day = (per_loan_day.join(loans, F.col("loan_id") == F.col("_lid"), "inner")
                      .groupBy("branch", "paid_date").agg(F.sum("amt").cast("double").alias("c")))
    slots = (per_branch_day.withColumn("slot", F.datediff(F.col("paid_date"), F.lit(first)))
             .groupBy("branch").agg(F.map_from_entries(F.collect_list(F.struct("slot", "c"))).alias("m")))
    return (branches.join(slots, "branch", "left")
            .select("branch", "m", F.posexplode(F.array_repeat(F.lit(0), n)).alias("slot", "_z"))
            .select("branch", F.date_add(F.lit(first), F.col("slot")).alias("date"),
                    r2(F.coalesce(F.element_at(F.col("m"), F.col("slot")), F.lit(0.0))).alias("collected")))


def collections_this_month(book: Book, as_of) -> DataFrame:
    """Whole-number collections per paid day from the month start to ``as_of``; empty days omitted."""
    as_of = as_date(as_of)
    return (_paid_between(book, month_start(as_of), as_of).groupBy("paid_date")
            .agg(F.sum("amount_paid").cast("double").alias("c"))
            .select(F.col("paid_date").alias("day"), r0("c").alias("collected")))


def collections_trend(book: Book, as_of, days: int = 60) -> DataFrame:
    """Total of the last ``days + 1`` days and the means of the first and last halves."""
    days = max(7, min(365, int(days)))
    first, _ = window_bounds(days, as_of)
    n = days + 1
    half = n // 2
    series = daily_collections(book, days, as_of).withColumn("i", F.datediff(F.col("date"), F.lit(first)))
    stats = series.agg(F.sum("collected").alias("total"),
                       F.avg(F.when(F.col("i") < half, F.col("collected"))).alias("fm"),
                       F.avg(F.when(F.col("i") >= n - half, F.col("collected"))).alias("lm"))
    return stats.select(F.lit(days).cast("int").alias("days"), r2("total").alias("total"),
                        r2("fm").alias("first_mean"), r2("lm").alias("last_mean"),
                        F.when(F.col("lm") >= F.col("fm"), "up").otherwise("down").alias("direction"))


def officer_productivity(book: Book, as_of) -> DataFrame:
    """Per officer of a known branch: money collected in the ``as_of`` month
    on their loans, and loans ever assigned (idle officers show zeros)."""
    as_of = as_date(as_of)
    first, last = month_start(as_of), month_end(as_of)
    branches = book.branches.select(F.col("id").alias("_bid"), F.col("name").alias("branch"))
    officers = book.officers.join(branches, F.col("branch_id") == F.col("_bid"), "inner")
    per_loan = (_paid_between(book, first, last).groupBy("loan_id")
                .agg(F.sum("amount_paid").alias("amt")))
    loans = book.loans.select(F.col("id").alias("_lid"), F.col("officer_id").alias("_oid"))
    per_officer = (loans.join(per_loan, F.col("_lid") == F.col("loan_id"), "left")
                   .groupBy("_oid").agg(F.sum("amt").cast("double").alias("c"),
                                        F.countDistinct("_lid").alias("n")))
    joined = officers.join(per_officer, F.col("id") == F.col("_oid"), "left")
    return joined.select(F.col("id").alias("officer_id"), F.col("name").alias("officer"), "branch", "role",
                         r2(F.coalesce(F.col("c"), F.lit(0.0))).alias("collected"),
                         F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("loans"))


def top_overdue_loans(book: Book, as_of, limit: int = 200, branch: str | None = None,
                      facts: DataFrame | None = None) -> DataFrame:
    """The loans with the most overdue money; ``branch`` filters by name ignoring case."""
    facts = facts if facts is not None else loan_facts(book, as_of)
    rows = facts.filter(F.col("overdue_count") > 0)
    if branch is not None:
        rows = rows.filter(F.lower(F.col("branch")) == branch.lower())
    top = rows.orderBy(F.col("overdue").desc(), F.col("id").asc()).limit(int(limit))
    return top.select(F.col("id").alias("loan_id"), "branch", "product",
                      r2(F.col("overdue").cast("double")).alias("overdue_amount"),
                      F.col("max_dpd").cast("int").alias("max_dpd"),
                      F.col("overdue_count").cast("long").alias("installments"))


def overdue_installments(book: Book, as_of, limit: int = 100) -> DataFrame:
    """The largest shortfalls on instalments due before ``as_of``."""
    as_of = as_date(as_of)
    loans = enriched_loans(book).select(F.col("id").alias("_lid"), "branch")
    short = (book.payments.filter((F.col("due_date") < F.lit(as_of)) & (F.col("amount_paid") < F.col("amount_due")))
             .join(loans, F.col("loan_id") == F.col("_lid"), "inner")
             .withColumn("unpaid", (F.col("amount_due") - F.col("amount_paid")).cast("double")))
    return (short.orderBy(F.col("unpaid").desc(), F.col("id").asc()).limit(int(limit))
            .select(F.col("id").alias("payment_id"), "loan_id", "branch", "due_date", "unpaid"))
