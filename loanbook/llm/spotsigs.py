"""Document fingerprints from word chains that follow common words (SpotSigs)."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

#: Words after which a chain starts: articles and forms of "to be" in English, German, French and Spanish,
#: and the mark put where a line starts.
ANCHORS = frozenset(w.encode() for w in ("a an the is are was were be der die das ein eine ist sind war le la les un une est sont "
                     "el los las una es son era \x01").split())
#: Function words of the same languages; with the anchors, they never belong to a chain.
COMMON = ANCHORS | frozenset(w.encode() for w in (
    "of and to in that it for on with as by at from or this to not und in zu den mit von dem des im auf für als auch "
    "sich nicht et de des du que en au aux pour par dans sur avec qui pas ce y de del que en se por con para su al no lo").split())

#: Maps A-Z to a-z and ASCII marks to spaces, byte for byte; line ends stay.
PLAIN = bytes(b if b > 127 or chr(b).isalnum() or b == 10 else 32 for b in range(256)).lower()


def signatures(text: str | None) -> set[int]:
    """Hashes of the text's signatures: an anchor and the next two content words.

    The start of every line counts as an anchor too, so a text without common
    words has signatures. A chain may run past the end of its line. Null, empty
    and wordless texts have none.
    """
    plain = (text or "").lower().encode("utf-8", "surrogatepass").translate(PLAIN)
    words = (b"\n" + plain).replace(b"\n", b" \x01 ").split()
    found: set[bytes] = set()
    first = second = b""
    for word in reversed(words):
        if word not in COMMON:
            first, second = word, first
        elif first and word in ANCHORS:
            found.add(b" ".join((word, first, second)))
    return set(map(xxh32_intdigest, found))


def pack(hashes: set[int]) -> str:
    """A set of signature hashes as text: eight hex digits each, in order."""
    return np.sort(np.fromiter(hashes, dtype=">u4", count=len(hashes))).astype(">u4").tobytes().hex()


def fingerprint(text: Column) -> Column:
    """The signature set of a text column as a string; equal texts have equal fingerprints."""

    @F.pandas_udf("string")
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([pack(signatures(t)) for t in texts], dtype=object)

    return packed(text)


def jaccard(a: str, b: str, least: float = 0.0) -> float:
    """Share of signatures that two fingerprints have in common.

    The smaller set's length over the larger's bounds the result; pairs that
    cannot reach ``least`` by it get 0 without being compared. Two empty
    fingerprints are alike.
    """
    if a == b:
        return 1.0
    if min(len(a), len(b)) < least * max(len(a), len(b)) or not a or not b:
        return 0.0
    x, y = (np.frombuffer(bytes.fromhex(s), dtype=">u4") for s in (a, b))
    shared = len(np.intersect1d(x, y, assume_unique=True))
    return shared / (len(x) + len(y) - shared)


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """``jaccard`` of two fingerprint columns."""

    @F.pandas_udf("double")
    def compared(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([jaccard(x, y, least) for x, y in zip(left, right)], dtype="float64")

    return compared(a, b)
