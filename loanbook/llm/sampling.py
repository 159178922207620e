"""Repeatable bounded samples for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, key: Column, size: int) -> DataFrame:
    """About ``size`` of ``rows``, chosen by a hash of ``key``; all of them when there are fewer.

    The same rows come back on every run, whatever their order or partitions.
    """
    total = rows.count()
    if total <= size:
        return rows
    return rows.filter(F.pmod(F.xxhash64(key), F.lit(1_000_003)) < int(1_000_003 * size / total))
