"""Ad-hoc SQL over named DataFrames, in Spark's SQL dialect."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass
class SqlResult:
    rows: DataFrame
    row_count: int | None = None
    truncated: bool = False


def run_sql(spark: SparkSession, sql: str, views: dict[str, DataFrame], args: dict | None = None,
            preview: int | None = None) -> SqlResult:
    """Register ``views`` as temporary views and run ``sql`` with named parameters ``args``.

    Without ``preview`` the full result stays lazy. With ``preview = n`` at most
    ``n + 1`` rows are fetched, so the caller learns whether the result was cut.
    Empty SQL is an error.
    """
    if not sql or not sql.strip():
        raise ValueError("the SQL text is empty")
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    result = spark.sql(sql, args=args or None)
    if preview is None:
        return SqlResult(result)
    head = result.limit(int(preview) + 1).collect()
    truncated = len(head) > preview
    rows = spark.createDataFrame(head[:preview], result.schema)
    return SqlResult(rows, len(head[:preview]), truncated)
