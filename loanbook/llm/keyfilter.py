"""A filter of fixed size that tells which keys may be in a table of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a filter, a power of two: 16 MB, whatever the number of keys.
FILTER_BITS = 1 << 27


def fit_filter(keys: DataFrame, bits: int = FILTER_BITS) -> np.ndarray:
    """A filter over the 64-bit hashes in the only column of ``keys``.

    Its size is fixed, so it can be sent to every task. A fuller filter lets
    more foreign keys through, but never loses a key of the table.
    """
    slots = keys.select(keys[keys.columns[0]].bitwiseAND(F.lit(bits - 1)).alias("slot"))
    filled = (slots.groupBy(F.shiftright("slot", 6).alias("place"))
              .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 AS int))")).alias("bits")).toArrow())
    words = np.zeros(bits // 64, dtype=np.int64)
    words[filled["place"].to_numpy()] = filled["bits"].to_numpy()
    return words


def may_contain(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each 64-bit hash, whether it can be one of the filter's keys."""
    slots = keys & np.int64(len(words) * 64 - 1)
    return (words[slots >> 6] >> (slots & 63) & 1).astype(bool)
