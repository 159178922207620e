"""Management report packs over the lending book.

The catalogue has thirteen sections; six fixed reports and any user-ordered
list draw from it. A pack computes the per-loan base once, persists it for
the duration of the writes and releases it afterwards.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from loanbook.operators import portfolio as pf
from loanbook.operators import scorecard as sc
from loanbook.plans.sinks import write_sections
from loanbook.sources.book import Book


@dataclass
class PackContext:
    """What sections share: the book, the window, the reporting date and the per-loan base.

    A section used by several reports of one run is built once and persisted
    (:meth:`section`); :meth:`release` drops everything the run persisted.
    """
    book: Book
    days: int
    as_of: object
    facts: DataFrame
    built: dict = field(default_factory=dict)

    def section(self, section_id: str) -> DataFrame:
        if section_id not in self.built:
            self.built[section_id] = SECTIONS[section_id](self).persist(StorageLevel.MEMORY_AND_DISK)
        return self.built[section_id]

    def release(self) -> None:
        for df in self.built.values():
            df.unpersist()
        self.built.clear()
        self.facts.unpersist()


Section = Callable[[PackContext], DataFrame]

#: The catalogue's sections by id.
SECTIONS: dict[str, Section] = {
    "kpi_summary": lambda c: pf.kpi_summary(pf.portfolio_kpis(c.book, c.as_of, c.facts)),
    "daily_collections": lambda c: pf.daily_collections(c.book, c.days, c.as_of),
    "collections_by_branch": lambda c: pf.collections_by_branch(c.book, c.days, c.as_of),
    "collections_by_mode": lambda c: pf.collections_by_mode(c.book, c.days, c.as_of),
    "disbursement_by_branch": lambda c: pf.disbursement_by_branch(c.book, c.days, c.as_of),
    "disbursement_by_product": lambda c: pf.disbursement_by_product(c.book, c.days, c.as_of),
    "dpd_buckets": lambda c: pf.dpd_buckets(c.book, c.as_of, c.facts),
    "branch_ranking": lambda c: pf.branch_ranking(c.book, c.as_of, c.facts),
    "top_overdue_loans": lambda c: pf.top_overdue_loans(c.book, c.as_of, facts=c.facts),
    "region_rollup": lambda c: pf.region_rollup(c.book),
    "product_by_branch": lambda c: pf.product_by_branch(c.book),
    "officer_productivity": lambda c: pf.officer_productivity(c.book, c.as_of),
    "product_mix": lambda c: pf.product_mix(c.book, c.facts),
}

#: The six catalogue reports and their sections, in order.
REPORTS: dict[str, list[str]] = {
    "collections": ["kpi_summary", "daily_collections", "collections_by_branch", "collections_by_mode"],
    "disbursement": ["kpi_summary", "disbursement_by_branch", "disbursement_by_product"],
    "recovery": ["kpi_summary", "dpd_buckets", "branch_ranking", "top_overdue_loans"],
    "branch": ["branch_ranking", "region_rollup", "product_by_branch"],
    "employee": ["officer_productivity"],
    "product": ["product_mix", "product_by_branch", "disbursement_by_product"],
}

#: Days of daily collections in each period pack.
PERIOD_DAYS = {"daily": 14, "weekly": 60, "monthly": 180}


def _context(book: Book, days: int, as_of) -> PackContext:
    facts = pf.loan_facts(book, as_of).persist(StorageLevel.MEMORY_AND_DISK)
    return PackContext(book, days, as_of, facts)


def validate_sections(section_ids: list[str]) -> None:
    if not section_ids:
        raise ValueError("the section list is empty")
    unknown = [s for s in section_ids if s not in SECTIONS]
    if unknown:
        raise ValueError(f"unknown sections {unknown}; valid ids are {sorted(SECTIONS)}")


def build_report(book: Book, report_id: str, folder: str, days: int = 30, as_of=None, fmt: str = "parquet",
                 context: PackContext | None = None) -> list[tuple[int, str, int]]:
    """Write one catalogue report; returns (position, section, rows)."""
    if report_id not in REPORTS:
        raise ValueError(f"unknown report {report_id!r}; choose from {sorted(REPORTS)}")
    return custom_report(book, REPORTS[report_id], folder, days, as_of, fmt, context)


def custom_report(book: Book, section_ids: list[str], folder: str, days: int = 30, as_of=None,
                  fmt: str = "parquet", context: PackContext | None = None) -> list[tuple[int, str, int]]:
    """Write a user-ordered list of sections (a section may repeat); the list is
    validated before anything is computed. Returns (position, section, rows)."""
    validate_sections(section_ids)
    own = context is None
    ctx = context or _context(book, days, as_of)
    try:
        manifest = write_sections([(s, ctx.section(s)) for s in section_ids], folder, fmt)
    finally:
        if own:
            ctx.release()
    return [(i, name, rows) for i, (name, rows) in enumerate(manifest, start=1)]


def catalog_report(book: Book, folder: str, days: int = 30, as_of=None, fmt: str = "parquet",
                   report_ids: list[str] | None = None) -> list[tuple[str, int, str, int]]:
    """Write the catalogue reports into ``folder/<report>``; returns (report, position, section, rows)."""
    ids = report_ids or list(REPORTS)
    for r in ids:
        if r not in REPORTS:
            raise ValueError(f"unknown report {r!r}; choose from {sorted(REPORTS)}")
    ctx = _context(book, days, as_of)
    try:
        out = []
        for r in ids:
            for position, section, rows in build_report(book, r, os.path.join(folder, r), days, as_of, fmt, ctx):
                out.append((r, position, section, rows))
        return out
    finally:
        ctx.release()


def period_pack(book: Book, folder: str, as_of, period: str = "monthly", fmt: str = "parquet") -> list[tuple[str, int]]:
    """The executive brief's sections plus daily collections over the period's days.

    KPIs stay month-to-date whatever the period. Returns (section, rows).
    """
    if period not in PERIOD_DAYS:
        raise ValueError(f"unknown period {period!r}; choose from {sorted(PERIOD_DAYS)}")
    ctx = _context(book, PERIOD_DAYS[period], as_of)
    try:
        kpis = pf.portfolio_kpis(book, as_of, ctx.facts)
        ranking = pf.branch_ranking(book, as_of, ctx.facts)
        mix = pf.product_mix(book, ctx.facts)
        sections = {"kpis": kpis, "branch_ranking": ranking, "dpd_buckets": pf.dpd_buckets(book, as_of, ctx.facts),
                    "product_mix": mix, "health": sc.health_score(kpis), "insights": sc.insights(kpis, ranking, mix)}
        return write_sections([
            ("summary", sc.brief_summary(sections, as_of)),
            ("kpis", pf.kpi_summary(kpis)),
            ("branch_ranking", ranking),
            ("dpd_buckets", sections["dpd_buckets"]),
            ("product_mix", mix),
            ("insights", sections["insights"]),
            ("daily_collections", pf.daily_collections(book, PERIOD_DAYS[period], as_of)),
        ], folder, fmt)
    finally:
        ctx.facts.unpersist()
