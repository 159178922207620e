"""Data-quality profiling: column profiles, duplicate rows, outliers, rule-based
issues and two quality scores.

The profile works on one long ``(column_name, value)`` table: every cell is
rendered as text and value frequencies come from one aggregation over all
columns together. Rows are dealt out in pieces of a bounded number of cells and
counted there first, so a task's memory does not grow with the table, and a
value that fills a column is not gathered in one task. Top values
are found with ``min`` over ``(-count, value)`` structs, one for each column
over the whole table of counts: grouped by column, Spark would sort all values
first. Per-batch value counts are mergeable by addition, which is what the
streaming profile stores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.functions.numeric import r1, r4
from loanbook.functions.text import has_outer_whitespace, trim_unicode
from loanbook.operators.stats import exact_quantiles
from loanbook.session import save_step

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType, T.FloatType, T.DoubleType)

#: Name hints (case-insensitive substrings) for columns that should hold unique keys.
KEY_HINTS = ["id", "utr", "ref", "txn", "transaction", "account", "email", "pan", "code"]
#: Name hints for money columns where a negative value deserves a look.
AMOUNT_HINTS = ["amount", "amt", "value", "balance", "principal", "emi", "paid", "due"]
MISSING_ALERT_PCT = 20.0
#: Cells or counts that one task adds up, so that its memory does not grow with the table.
CELLS_PER_TASK = 1_000_000


def _q(c: str) -> Column:
    return F.col(f"`{c}`")


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC_TYPES)


def plain_double_text(c: Column) -> Column:
    """A double as text in its shortest exact form, without exponent, with a decimal point."""
    s = c.cast("string")
    pat = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
    sign = F.regexp_extract(s, pat, 1)
    frac = F.regexp_extract(s, pat, 3)
    digits = F.concat(F.regexp_extract(s, pat, 2), F.when(frac == "0", F.lit("")).otherwise(frac))
    e = F.regexp_extract(s, pat, 4).cast("int")
    n = F.length(digits)
    positive = F.when(n <= e + 1, F.concat(F.rpad(digits, e + 1, "0"), F.lit(".0"))).otherwise(
        F.concat(F.substring(digits, F.lit(1), e + 1), F.lit("."), F.substring(digits, e + 2, F.lit(1 << 30))))
    negative = F.concat(F.lit("0."), F.repeat(F.lit("0"), -e - 1), digits)
    sci = F.concat(sign, F.when(e >= 0, positive).otherwise(negative))
    return F.when(s.contains("E"), sci).otherwise(s)


def value_text(c: Column, dtype: T.DataType) -> Column:
    """Cell text for profiles: plain integers, exact doubles, ISO dates and timestamps, strings as is."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return plain_double_text(c.cast("double"))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return c.cast("string")


def _tasks(df: DataFrame) -> int:
    """How many tasks share the cells of ``df``."""
    return df.count() * len(df.columns) // CELLS_PER_TASK + 1


def sum_counts(counts: DataFrame, keys: list[str], tasks: int | None = None) -> DataFrame:
    """(keys, n): the sum of ``n`` for each key, where every key has few rows."""
    dealt = counts.repartition(tasks or _tasks(counts), *keys)
    return dealt.groupBy(*keys).agg(F.sum("n").alias("n"))


def value_counts(df: DataFrame) -> DataFrame:
    """(column_name, value, n): frequency of every non-null cell text, all columns together."""
    tasks = _tasks(df)
    texts = df.select(*[value_text(_q(f.name), f.dataType).alias(f"c{i}") for i, f in enumerate(df.schema.fields)])
    dealt = texts.withColumn("piece", F.pmod(F.xxhash64(*texts.columns), F.lit(32 * tasks))).repartition(tasks, "piece")
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("value")) for i, c in enumerate(df.columns)])
    counted = (dealt.select("piece", F.inline(cells)).filter(F.col("value").isNotNull())
               .groupBy("piece", "column_name", "value").agg(F.count("*").alias("n")))
    return sum_counts(counted, ["column_name", "value"], tasks)


def numeric_stats(df: DataFrame) -> DataFrame:
    """(column_name, rows, min, max, sum, count) per column; numbers only for numeric columns."""
    aggs = [F.count("*").alias("_rows")]
    numeric = [f.name for f in df.schema.fields if is_numeric(f.dataType)]
    for i, c in enumerate(numeric):
        v = _q(c).cast("double")
        aggs += [F.min(v).alias(f"mn{i}"), F.max(v).alias(f"mx{i}"), F.sum(v).alias(f"s{i}"),
                 F.count(v).alias(f"n{i}")]
    row = df.agg(*aggs)
    idx = {c: i for i, c in enumerate(numeric)}
    entries = []
    for f in df.schema.fields:
        if f.name in idx:
            i = idx[f.name]
            vals = [F.col(f"mn{i}"), F.col(f"mx{i}"), F.col(f"s{i}"), F.col(f"n{i}")]
        else:
            vals = [F.lit(None).cast("double")] * 3 + [F.lit(None).cast("long")]
        entries.append(F.struct(F.lit(f.name).alias("column_name"), F.col("_rows").alias("rows"),
                                vals[0].alias("min_value"), vals[1].alias("max_value"),
                                vals[2].alias("sum_value"), vals[3].alias("num_count")))
    return row.select(F.inline(F.array(*entries)))


def _top(vc: DataFrame, columns: list[str], places: int) -> list[dict[str, tuple[int, str]]]:
    """For each place from the first, every column's ``(-n, value)`` there: most frequent values first, ties by text."""
    found: list[dict[str, tuple[int, str]]] = []
    entry = F.struct((-F.col("n")).alias("nn"), "value")
    for _ in range(places):
        best = []
        for i, c in enumerate(columns):
            left = F.col("column_name") == c
            if found:
                if c not in found[-1]:
                    continue
                nn, value = found[-1][c]
                left = left & (entry > F.struct(F.lit(nn).alias("nn"), F.lit(value).alias("value")))
            best.append(F.min(F.when(left, entry)).alias(str(i)))
        row = vc.agg(*best).first().asDict() if best else {}
        found.append({columns[int(i)]: tuple(t) for i, t in row.items() if t is not None})
    return found


def profile_from_counts(schema: T.StructType, vc: DataFrame, stats: DataFrame) -> DataFrame:
    """Assemble the column profile from value counts and numeric stats (both mergeable).

    The counts are saved once; what remains of them is a row for each column.
    """
    spark = vc.sparkSession
    vc = save_step(vc, "value-counts")
    per_col = save_step(vc.groupBy("column_name").agg(F.sum("n").alias("non_null"), F.count("*").alias("distinct_values")), "column-counts")
    stats = save_step(stats, "column-stats")
    tops = _top(vc, schema.fieldNames(), 3)
    columns = spark.createDataFrame(
        [(f.name, f.dataType.simpleString(), i, *(place.get(f.name) for place in tops)) for i, f in enumerate(schema.fields)],
        "column_name string, data_type string, ord int, " + ", ".join(f"t{i} struct<nn: bigint, value: string>" for i in (1, 2, 3)))
    out = columns.join(stats, "column_name", "left").join(per_col, "column_name", "left")
    non_null = F.coalesce(F.col("non_null"), F.lit(0)).cast("long")
    missing = F.col("rows") - non_null
    top3 = F.filter(F.array(F.col("t1.value"), F.col("t2.value"), F.col("t3.value")), lambda x: x.isNotNull())
    return out.orderBy("ord").select(
        "column_name", "data_type", F.col("rows").cast("long").alias("rows"), non_null.alias("non_null"),
        missing.cast("long").alias("missing"),
        r1(F.when(F.col("rows") > 0, missing * 100.0 / F.col("rows")).otherwise(0.0)).alias("missing_pct"),
        F.coalesce(F.col("distinct_values"), F.lit(0)).cast("long").alias("distinct_values"),
        r1(F.when(non_null > 0, F.col("distinct_values") * 100.0 / non_null).otherwise(0.0)).alias("distinct_pct"),
        F.col("t1.value").alias("top_value"), (-F.col("t1.nn")).cast("long").alias("top_count"),
        top3.alias("top3"),
        F.col("min_value"), F.col("max_value"),
        r4(F.when(F.col("num_count") > 0, F.col("sum_value") / F.col("num_count"))).alias("mean_value"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Exact per-column profile: completeness, distinctness, top values, numeric range and mean."""
    return profile_from_counts(df.schema, value_counts(df), numeric_stats(df))


def profile_basic(profile: DataFrame) -> DataFrame:
    """The quick profile: type, missing values, distinct values and the most frequent value."""
    return profile.select("column_name", "data_type", "rows", "missing", "missing_pct",
                          F.col("distinct_values").alias("unique_values"), F.col("top_value").alias("sample"))


def row_hash(df: DataFrame) -> Column:
    """A 256-bit digest of a whole row, NULLs kept distinct from empty strings."""
    return F.sha2(F.to_json(F.struct(*[_q(c) for c in df.columns]), {"ignoreNullFields": "false"}), 256)


def duplicate_row_count(df: DataFrame) -> DataFrame:
    """(rows, distinct_rows, duplicate_rows) with rows compared in every column."""
    columns = [_q(c) for c in df.columns]
    groups = df.repartition(_tasks(df), *columns).groupBy(*columns).agg(F.count("*").alias("n"))
    agg = groups.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), F.count("*").alias("distinct_rows"))
    return agg.select(F.col("rows").cast("long"), F.col("distinct_rows").cast("long"),
                      (F.col("rows") - F.col("distinct_rows")).cast("long").alias("duplicate_rows"))


def iqr_outliers(df: DataFrame, approx: bool = False) -> DataFrame:
    """Per numeric column with at least four values: quartiles, fences and the outliers beyond them.

    Quartiles interpolate linearly between order statistics and are exact
    (:func:`loanbook.operators.stats.exact_quantiles`); ``approx=True`` uses
    ``percentile_approx`` instead.
    """
    numeric = [f.name for f in df.schema.fields if is_numeric(f.dataType)]
    spark = df.sparkSession
    if not numeric:
        return spark.createDataFrame([], "column_name string, q1 double, q3 double, lower_fence double, "
                                         "upper_fence double, outliers bigint")
    cells = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), _q(c).cast("double").alias("v"))
                                         for c in numeric]))).filter(F.col("v").isNotNull())
    if approx:
        quart = cells.groupBy("column_name").agg(F.count("*").alias("n"),
                                                 F.percentile_approx("v", [0.25, 0.75], 10000).alias("q"))
        quart = quart.select("column_name", "n", F.col("q")[0].alias("q0"), F.col("q")[1].alias("q1"))
    else:
        quart = exact_quantiles(cells, ["column_name"], "v", [0.25, 0.75])
    fences = quart.filter(F.col("n") >= 4).select("column_name", "n", F.col("q0").alias("q1"), F.col("q1").alias("q3"))
    fences = fences.withColumns({
        "lower_fence": F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")),
        "upper_fence": F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))})
    counted = (cells.join(F.broadcast(fences.select("column_name", "lower_fence", "upper_fence",
                                                    (F.col("q3") > F.col("q1")).alias("_spread"))),
                          "column_name")
               .groupBy("column_name")
               .agg(F.count_if(F.col("_spread") & ((F.col("v") < F.col("lower_fence"))
                                                   | (F.col("v") > F.col("upper_fence")))).alias("outliers")))
    return (fences.join(counted, "column_name", "left")
            .select("column_name", "q1", "q3", "lower_fence", "upper_fence",
                    F.coalesce(F.col("outliers"), F.lit(0)).cast("long").alias("outliers")))


def _name_has(name: str, hints: list[str]) -> bool:
    low = name.lower()
    return any(h in low for h in hints)


def column_checks(df: DataFrame) -> DataFrame:
    """(column_name, negatives, padded): negative values of money-named numeric columns and
    text cells with leading or trailing white space, in one pass."""
    aggs, entries = [], []
    for i, f in enumerate(df.schema.fields):
        neg = (F.count_if(_q(f.name) < 0) if is_numeric(f.dataType) and _name_has(f.name, AMOUNT_HINTS)
               else F.lit(0).cast("long"))
        pad = (F.count_if(has_outer_whitespace(_q(f.name))) if isinstance(f.dataType, T.StringType)
               else F.lit(0).cast("long"))
        aggs += [neg.alias(f"neg{i}"), pad.alias(f"pad{i}")]
        entries.append(F.struct(F.lit(f.name).alias("column_name"), F.col(f"neg{i}").alias("negatives"),
                                F.col(f"pad{i}").alias("padded")))
    return df.agg(*aggs).select(F.inline(F.array(*entries)))


def quality_issues(df: DataFrame, profile: DataFrame, duplicates: DataFrame, outliers: DataFrame,
                   checks: DataFrame | None = None, missing_alert_pct: float = MISSING_ALERT_PCT) -> DataFrame:
    """Findings of the eight rules as (severity, rule, column_name, count, detail)."""
    checks = checks if checks is not None else column_checks(df)
    key_cols = [c for c in df.columns if _name_has(c, KEY_HINTS)]
    base = (profile.join(checks, "column_name", "left")
            .join(outliers.select("column_name", F.col("outliers").alias("_out")), "column_name", "left"))
    missing_pct = F.when(F.col("rows") > 0, F.col("missing") * 100.0 / F.col("rows")).otherwise(0.0)
    empty = (F.col("rows") > 0) & (F.col("missing") == F.col("rows"))
    is_key = F.col("column_name").isin(key_cols) if key_cols else F.lit(False)

    def finding(severity, rule, fired, count, detail):
        return F.struct(F.lit(severity).alias("severity"), F.lit(rule).alias("rule"),
                        F.col("column_name").alias("column_name"), count.cast("long").alias("count"),
                        detail.alias("detail"), F.coalesce(fired, F.lit(False)).alias("fired"))

    rules = F.array(
        finding("alert", "empty_column", empty, F.col("missing"), F.lit("Every value is missing.")),
        finding("watch", "high_missing", (~empty) & (F.col("missing") > 0) & (missing_pct >= missing_alert_pct),
                F.col("missing"), F.format_string("%.1f%% of values are missing.", missing_pct)),
        finding("watch", "constant_column", (F.col("rows") > 1) & (F.col("distinct_values") == 1), F.col("rows"),
                F.lit("Only one distinct value.")),
        finding("alert", "duplicate_keys", is_key & (F.col("non_null") > F.col("distinct_values")),
                F.col("non_null") - F.col("distinct_values"),
                F.lit("A key-like column repeats values.")),
        finding("watch", "negative_amount", F.col("negatives") > 0, F.col("negatives"),
                F.lit("An amount column holds negative values.")),
        finding("watch", "outliers", F.col("_out") > 0, F.col("_out"),
                F.lit("Values lie beyond 1.5 interquartile ranges from the quartiles.")),
        finding("watch", "whitespace", F.col("padded") > 0, F.col("padded"),
                F.lit("Text values have leading or trailing white space.")),
    )
    per_column = base.select(F.inline(F.filter(rules, lambda r: r["fired"]))).drop("fired")
    dup_rows = duplicates.filter(F.col("duplicate_rows") > 0).select(
        F.lit("watch").alias("severity"), F.lit("duplicate_rows").alias("rule"), F.lit("(row)").alias("column_name"),
        F.col("duplicate_rows").cast("long").alias("count"),
        F.format_string("%d rows repeat another row exactly.", F.col("duplicate_rows")).alias("detail"))
    return dup_rows.unionByName(per_column)


def _grade(score: Column, bands: list[tuple[float, str]], last: str) -> Column:
    out = None
    for cut, label in bands:
        out = F.when(score >= cut, label) if out is None else out.when(score >= cut, label)
    return out.otherwise(last)


def quality_report(df: DataFrame, profile: DataFrame, duplicates: DataFrame, issues: DataFrame) -> DataFrame:
    """Score = r1(100 * (0.5 completeness + 0.25 uniqueness + 0.25 validity)); A-F grade.

    An empty table (no rows or no columns) scores 100, grade A.
    """
    n_cols = len(df.columns)
    cells = profile.agg(F.sum("rows").alias("cells"), F.sum("non_null").alias("filled"))
    counts = issues.agg(F.count_if(F.col("severity") == "alert").alias("alerts"),
                        F.count_if(F.col("severity") == "watch").alias("watches"))
    stacked = (cells.unionByName(duplicates.select("rows", "distinct_rows"), allowMissingColumns=True)
               .unionByName(counts, allowMissingColumns=True))
    agg = stacked.agg(*[F.first(c, ignorenulls=True).alias(c)
                        for c in ["cells", "filled", "rows", "distinct_rows", "alerts", "watches"]])
    empty = (F.coalesce(F.col("rows"), F.lit(0)) == 0) | F.lit(n_cols == 0)
    completeness = F.when(empty, 1.0).otherwise(F.col("filled") / F.col("cells"))
    uniqueness = F.when(empty, 1.0).otherwise(F.col("distinct_rows") / F.col("rows"))
    alerts = F.coalesce(F.col("alerts"), F.lit(0))
    watches = F.coalesce(F.col("watches"), F.lit(0))
    validity = F.when(empty, 1.0).otherwise(F.greatest(F.lit(0.0), 1.0 - 0.10 * alerts - 0.03 * watches))
    score = F.when(empty, 100.0).otherwise(
        r1(100.0 * (0.5 * completeness + 0.25 * uniqueness + 0.25 * validity)))
    return agg.select(
        completeness.cast("double").alias("completeness"), uniqueness.cast("double").alias("uniqueness"),
        validity.cast("double").alias("validity"), alerts.cast("int").alias("alerts"),
        watches.cast("int").alias("watches"), score.alias("score"),
        _grade(score, [(90, "A"), (80, "B"), (70, "C"), (60, "D")], "F").alias("grade"))


#: A plain number: optional sign, digits with an optional fraction or a fraction alone, optional exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def mixed_type_columns(df: DataFrame, low: float = 0.05, high: float = 0.95) -> DataFrame:
    """Per text column: non-null values, the share that are plain numbers, and whether it is mixed."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not cols:
        return df.sparkSession.createDataFrame([], "column_name string, non_null bigint, numeric_share double, "
                                                   "mixed boolean")
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.count(_q(c)).alias(f"n{i}"), F.count_if(trim_unicode(_q(c)).rlike(PLAIN_NUMBER)).alias(f"k{i}")]
    row = df.agg(*aggs)
    out = row.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").cast("long").alias("non_null"),
                 F.when(F.col(f"n{i}") > 0, F.col(f"k{i}") / F.col(f"n{i}")).otherwise(0.0).alias("numeric_share"))
        for i, c in enumerate(cols)])))
    return out.withColumn("mixed", (F.col("numeric_share") > low) & (F.col("numeric_share") < high))


def composite_quality_score(df: DataFrame) -> DataFrame:
    """r1(0.45 completeness + 0.35 uniqueness + 0.20 consistency) in percent; A/B/C/D from 90/75/60/40."""
    n_cols = len(df.columns)
    spark = df.sparkSession
    if n_cols == 0:
        return spark.createDataFrame([(0.0, 0.0, 100.0, 0.0, "F", "The table is empty.")],
                                     "completeness_pct double, uniqueness_pct double, consistency_pct double, "
                                     "score double, grade string, notes string")
    filled = df.agg(F.count("*").alias("rows"),
                    sum([F.count(_q(c)) for c in df.columns], F.lit(0)).alias("filled"))
    distinct = duplicate_row_count(df).select(F.col("distinct_rows"))
    mixed = mixed_type_columns(df).agg(F.count("*").alias("text_cols"), F.count_if("mixed").alias("mixed_cols"))
    stacked = filled.unionByName(distinct, allowMissingColumns=True).unionByName(mixed, allowMissingColumns=True)
    agg = stacked.agg(*[F.first(c, ignorenulls=True).alias(c)
                        for c in ["rows", "filled", "distinct_rows", "text_cols", "mixed_cols"]])
    rows = F.coalesce(F.col("rows"), F.lit(0))
    completeness = F.when(rows > 0, 100.0 * F.col("filled") / (rows * n_cols)).otherwise(0.0)
    uniqueness = F.when(rows > 0, 100.0 * F.col("distinct_rows") / rows).otherwise(0.0)
    consistency = F.when(F.col("text_cols") > 0,
                         100.0 * (F.col("text_cols") - F.col("mixed_cols")) / F.col("text_cols")).otherwise(100.0)
    score = F.when(rows > 0, r1(0.45 * completeness + 0.35 * uniqueness + 0.20 * consistency)).otherwise(0.0)
    notes = F.concat_ws(" ", F.when(completeness < 95, F.lit("Completeness is below 95%.")),
                        F.when(uniqueness < 100, F.lit("Some rows are exact repeats.")),
                        F.when(rows == 0, F.lit("The table is empty.")))
    return agg.select(r1(completeness).alias("completeness_pct"), r1(uniqueness).alias("uniqueness_pct"),
                      r1(consistency).alias("consistency_pct"), score.alias("score"),
                      _grade(score, [(90, "A"), (75, "B"), (60, "C"), (40, "D")], "F").alias("grade"),
                      F.when(notes != "", notes).alias("notes"))


def quality_by_file(rows: DataFrame, file_col: str) -> tuple[DataFrame, DataFrame]:
    """Quality of each file in a stack of text files: its score, and its issues.

    Score and rules are those of :func:`quality_report` and :func:`quality_issues`
    for a table of text columns, applied to every file alone in one pass over all.
    """
    columns = [c for c in rows.columns if c != file_col]
    cells = rows.select(_q(file_col).alias("file"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), _q(c).alias("value")) for c in columns])))
    values = cells.groupBy("file", "column_name", "value").agg(F.count("*").alias("n"))
    profile = save_step(values.groupBy("file", "column_name").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).alias("non_null"),
        F.count("value").alias("distinct_values"),
        F.sum(F.when(has_outer_whitespace(F.col("value")), F.col("n")).otherwise(0)).alias("padded")), "file-profile")
    repeated = save_step(rows.groupBy(*[_q(c) for c in rows.columns]).agg(F.count("*").alias("n")).groupBy(_q(file_col).alias("file"))
                         .agg(F.sum("n").alias("rows"), F.count("*").alias("distinct_rows")), "file-rows")
    missing = F.col("rows") - F.col("non_null")
    is_key = F.col("column_name").isin([c for c in columns if _name_has(c, KEY_HINTS)])
    rules = [("alert", "empty_column", missing == F.col("rows"), missing),
             ("watch", "high_missing", (F.col("non_null") > 0) & (missing > 0) & (missing * 100.0 / F.col("rows") >= MISSING_ALERT_PCT), missing),
             ("watch", "constant_column", (F.col("rows") > 1) & (F.col("distinct_values") == 1), F.col("rows")),
             ("alert", "duplicate_keys", is_key & (F.col("non_null") > F.col("distinct_values")), F.col("non_null") - F.col("distinct_values")),
             ("watch", "whitespace", F.col("padded") > 0, F.col("padded"))]
    found = F.array(*[F.struct(F.lit(severity).alias("severity"), F.lit(rule).alias("rule"), count.alias("count"), fired.alias("fired"))
                      for severity, rule, fired, count in rules])
    issues = profile.select("file", "column_name", F.inline(F.filter(found, lambda r: r["fired"]))).drop("fired").unionByName(
        repeated.filter("rows > distinct_rows").select("file", F.lit("(row)").alias("column_name"), F.lit("watch").alias("severity"),
                                                       F.lit("duplicate_rows").alias("rule"), (F.col("rows") - F.col("distinct_rows")).alias("count")))
    filled = profile.groupBy("file").agg((F.sum("non_null") / F.sum("rows")).alias("completeness"))
    counts = issues.groupBy("file").agg(F.count_if(F.col("severity") == "alert").alias("alerts"), F.count_if(F.col("severity") == "watch").alias("watches"))
    unique = F.col("distinct_rows") / F.col("rows")
    alerts, watches = (F.coalesce(F.col(c), F.lit(0)) for c in ("alerts", "watches"))
    validity = F.greatest(F.lit(0.0), 1.0 - 0.10 * alerts - 0.03 * watches)
    score = r1(100.0 * (0.5 * F.col("completeness") + 0.25 * unique + 0.25 * validity))
    scores = repeated.join(filled, "file").join(counts, "file", "left").select(
        F.col("file").alias(file_col), "rows", (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"), "completeness",
        unique.alias("uniqueness"), alerts.cast("int").alias("alerts"), watches.cast("int").alias("watches"), score.alias("score"),
        _grade(score, [(90, "A"), (80, "B"), (70, "C"), (60, "D")], "F").alias("grade"))
    return scores, issues.withColumnRenamed("file", file_col)


def profile_columns_approx(df: DataFrame, rsd: float = 0.02, accuracy: int = 10000) -> DataFrame:
    """Exact null counts, approximate distinct counts and approximate quartiles (dates as epoch days)."""
    aggs, entries = [F.count("*").alias("_rows")], []
    for i, f in enumerate(df.schema.fields):
        c = _q(f.name)
        aggs += [F.count(c).alias(f"n{i}"), F.approx_count_distinct(c, rsd).alias(f"d{i}")]
        if is_numeric(f.dataType) or isinstance(f.dataType, T.DateType):
            v = F.unix_date(c) if isinstance(f.dataType, T.DateType) else c.cast("double")
            aggs.append(F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}"))
            qs = [F.col(f"q{i}")[k].cast("double") for k in range(3)]
        else:
            qs = [F.lit(None).cast("double")] * 3
        entries.append(F.struct(F.lit(f.name).alias("column_name"), F.col("_rows").alias("rows"),
                                F.col(f"n{i}").alias("non_null"), (F.col("_rows") - F.col(f"n{i}")).alias("missing"),
                                F.col(f"d{i}").cast("long").alias("distinct_values"),
                                qs[0].alias("q1"), qs[1].alias("median"), qs[2].alias("q3")))
    return df.agg(*aggs).select(F.inline(F.array(*entries)))
