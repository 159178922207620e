"""Cleaning of raw tabular exports: headers, blank rows, white space, repeated
rows and date columns, plus an audit of what each step changed.

Each step is a lazy DataFrame transformation. The counts that feed the audit
are separate small aggregations, run only when asked for.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.functions.dates import parse_export_timestamp, trimmed_text
from loanbook.functions.text import collapse_whitespace, trim_unicode

#: Share of non-blank values that must parse before a text column becomes a timestamp.
DATE_PARSE_SHARE = 0.9


def _q(name: str) -> str:
    return f"`{name}`"


def standard_header(name: str) -> str:
    return name.strip().lower().replace(" ", "_")


def standardise_headers(df: DataFrame) -> tuple[DataFrame, int]:
    """Strip and lower-case column names, spaces to ``_``; fails when two names collide.

    Returns the renamed DataFrame and the number of renamed headers.
    """
    new = [standard_header(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, n in zip(df.columns, new):
        if n in seen:
            raise ValueError(f"headers {seen[n]!r} and {old!r} both become {n!r}")
        seen[n] = old
    renamed = sum(1 for old, n in zip(df.columns, new) if old != n)
    return df.toDF(*new), renamed


def is_blank_row(columns: list[str]):
    """True when every one of ``columns`` is NULL (empty strings count as values)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(_q(c)).isNull()
    return cond


def drop_blank_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop rows in which every data column is NULL."""
    columns = columns or df.columns
    return df.filter(~is_blank_row(columns))


def blank_row_count(df: DataFrame, columns: list[str] | None = None) -> int:
    columns = columns or df.columns
    return df.agg(F.count_if(is_blank_row(columns))).first()[0]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def normalise_whitespace(df: DataFrame) -> DataFrame:
    """Trim text cells and collapse inner white-space runs to one space (Unicode aware)."""
    return df.withColumns({c: collapse_whitespace(F.col(_q(c))) for c in string_columns(df)})


def whitespace_changes(df: DataFrame) -> DataFrame:
    """(column_name, affected): cells per text column that normalisation changes."""
    cols = string_columns(df)
    if not cols:
        return df.sparkSession.createDataFrame([], "column_name string, affected bigint")
    counts = df.agg(*[F.count_if(F.col(_q(c)) != collapse_whitespace(F.col(_q(c)))).alias(f"c{i}")
                      for i, c in enumerate(cols)])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").cast("long").alias("affected"))
        for i, c in enumerate(cols)])))


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Keep one row of each group of rows equal in every column (NULL equals NULL)."""
    return df.dropDuplicates()


def duplicate_rows_removed(df: DataFrame) -> int:
    """Side output of :func:`drop_duplicate_rows`: rows minus distinct rows, in one aggregation."""
    groups = df.groupBy(*[F.col(_q(c)) for c in df.columns]).agg(F.count("*").alias("_n"))
    return int(groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0))).first()[0])


def date_parse_rates(df: DataFrame, columns: list[str] | None = None) -> dict[str, tuple[int, int]]:
    """Per text column: (values that parse as dates, non-null non-blank values), in one job."""
    cols = columns if columns is not None else string_columns(df)
    if not cols:
        return {}
    trimmed = df.select(*[trimmed_text(F.col(_q(c))).alias(f"t{i}") for i, c in enumerate(cols)])
    aggs = []
    for i, c in enumerate(cols):
        t = F.col(f"t{i}")
        aggs.append(F.count_if(parse_export_timestamp(t, trimmed=True).isNotNull()).alias(f"p{i}"))
        aggs.append(F.count_if(t != "").alias(f"n{i}"))
    row = trimmed.agg(*aggs).first()
    return {c: (row[f"p{i}"], row[f"n{i}"]) for i, c in enumerate(cols)}


def date_columns_to_convert(rates: dict[str, tuple[int, int]], share: float = DATE_PARSE_SHARE) -> list[str]:
    return [c for c, (parsed, total) in rates.items() if total > 0 and parsed >= share * total]


def infer_date_columns(df: DataFrame, share: float = DATE_PARSE_SHARE,
                       rates: dict[str, tuple[int, int]] | None = None) -> tuple[DataFrame, dict[str, int]]:
    """Convert text columns where at least ``share`` of non-blank values parse as dates.

    Returns the converted DataFrame and, per converted column, how many values parsed.
    """
    rates = rates if rates is not None else date_parse_rates(df)
    convert = date_columns_to_convert(rates, share)
    out = df.withColumns({c: trimmed_text(F.col(_q(c))) for c in convert})
    out = out.withColumns({c: parse_export_timestamp(F.col(_q(c)), trimmed=True) for c in convert})
    return out, {c: rates[c][0] for c in convert}


@dataclass
class CleanResult:
    cleaned: DataFrame
    audit: DataFrame
    persisted: DataFrame | None = None

    def release(self) -> None:
        """Drop the persisted intermediate rows once the cleaned table is written."""
        if self.persisted is not None:
            self.persisted.unpersist()


AUDIT_SCHEMA = "step string, column_name string, affected bigint"


def clean_with_audit(df: DataFrame, keep_columns: list[str] | None = None, standardise: bool = True,
                     drop_blank: bool = True, whitespace: bool = True, dedupe: bool = True,
                     parse_dates: bool = True) -> CleanResult:
    """Run the five steps in order, each switchable, and list what each changed.

    ``keep_columns`` are excluded from the blank-row test (file name columns,
    for example). The de-duplicated rows are persisted for the date-rate scan
    and the caller's write, so the shuffle runs once; callers release them
    with ``result.release()``.
    """
    spark = df.sparkSession
    audit: list[tuple[str, str | None, int]] = []
    cur = df
    if standardise:
        cur, _ = standardise_headers(cur)
        for old, new in zip(df.columns, cur.columns):
            if old != new:
                audit.append(("standardise_headers", new, 1))
    keep = {standard_header(c) if standardise else c for c in (keep_columns or [])}
    data_cols = [c for c in cur.columns if c not in keep]
    rows_in = None
    persisted = None
    if drop_blank or whitespace:
        ws_cols = string_columns(cur)
        blank = is_blank_row(data_cols)
        aggs = [F.count("*").alias("_rows"), F.count_if(blank).alias("_blank")]
        kept = ~blank if drop_blank else F.lit(True)
        aggs += [F.count_if(kept & (F.col(_q(c)) != collapse_whitespace(F.col(_q(c))))).alias(f"w{i}")
                 for i, c in enumerate(ws_cols)]
        row = cur.agg(*aggs).first()
        rows_in = row["_rows"]
        if drop_blank:
            cur = drop_blank_rows(cur, data_cols)
            if row["_blank"]:
                audit.append(("drop_blank_rows", None, row["_blank"]))
            rows_in -= row["_blank"]
        if whitespace:
            cur = normalise_whitespace(cur)
            for i, c in enumerate(ws_cols):
                if row[f"w{i}"]:
                    audit.append(("normalise_whitespace", c, row[f"w{i}"]))
    if dedupe:
        if rows_in is None:
            rows_in = cur.count()
        cur = drop_duplicate_rows(cur).persist(StorageLevel.MEMORY_AND_DISK)
        persisted = cur
        removed = rows_in - cur.count()
        if removed:
            audit.append(("drop_duplicate_rows", None, removed))
    if parse_dates:
        cur, parsed = infer_date_columns(cur)
        for c, n in parsed.items():
            audit.append(("infer_date_columns", c, n))
    if not audit:
        audit.append(("no_changes", None, 0))
    return CleanResult(cur, spark.createDataFrame(audit, AUDIT_SCHEMA), persisted)
