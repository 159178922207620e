"""Find passages of test items in documents with one Aho-Corasick automaton."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Maps A-Z to a-z and every ASCII character other than letters and digits to a space, byte for byte.
NORMAL = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Item text in one automaton; more items make further automata, each scanned in turn.
BLOCK_BYTES = 32 << 20

MATCHES = "n_words long, hits array<struct<first:int,last:int,start:int,end:int>>, items array<string>"


def normal_words(text: str | None) -> list[bytes]:
    """A text's words: runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").translate(NORMAL).split()


def windows(text: str | None, size: int) -> set[bytes]:
    """All runs of ``size`` consecutive words; a shorter text that has words is one window."""
    words = normal_words(text)
    return {b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} - {b""}


def build_automaton(items: list[tuple[str, str]], size: int) -> ahocorasick.Automaton:
    """An automaton over the windows of ``(item id, text)`` pairs, each with its word count and items."""
    owners: dict[bytes, set[str]] = {}
    for item, text in items:
        for window in windows(text, size):
            owners.setdefault(window, set()).add(item)
    automaton = ahocorasick.Automaton()
    for window, ids in owners.items():
        automaton.add_word(f" {window.decode('latin-1')} ", (window.count(b" ") + 1, frozenset(ids)))
    automaton.make_automaton()
    return automaton


def scan(automaton: ahocorasick.Automaton, text: str | None) -> tuple[int, list[dict[str, int]], list[str]]:
    """Number of words, passages found, and ids of the items they come from.

    A passage joins all overlapping and adjoining windows. It has the numbers of
    its first and last word, and where it starts and ends in the original text,
    in characters.
    """
    words = normal_words(text)
    if not words or not len(automaton):
        return len(words), [], []
    normal = b" " + b" ".join(words) + b" "
    found = list(automaton.iter(normal.decode("latin-1")))
    if not found:
        return len(words), [], []
    spaces = np.flatnonzero(np.frombuffer(normal, np.uint8) == 32)
    last = np.searchsorted(spaces, [end for end, _ in found]) - 1
    first = last - np.array([n for _, (n, _) in found]) + 1
    hit = np.zeros(len(words) + 2, dtype=np.int64)
    np.add.at(hit, first + 1, 1)
    np.add.at(hit, last + 2, -1)
    edges = np.flatnonzero(np.diff((np.cumsum(hit) > 0).astype(np.int8)))
    original = text.encode("utf-8", "surrogatepass")
    places = [m.span() for m in re.finditer(rb"[^ ]+", original.translate(NORMAL))]
    chars = np.cumsum((np.frombuffer(original, np.uint8) & 0xC0) != 0x80)
    passages = [{"first": int(a), "last": int(b) - 1,
                 "start": int(chars[places[a][0]]) - 1, "end": int(chars[places[b - 1][1] - 1])}
                for a, b in edges.reshape(-1, 2)]
    return len(words), passages, sorted(frozenset().union(*(ids for _, (_, ids) in found)))


def _scanner(items, size: int):
    """``scan`` over Arrow batches; every worker task builds the automaton once from the broadcast items."""

    @F.pandas_udf(MATCHES)
    def scanned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        look = partial(scan, build_automaton(items.value, size))
        for texts in batches:
            yield pd.DataFrame([look(t) for t in texts], columns=["n_words", "hits", "items"])

    return scanned


def find_items(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id: str = "item_id",
               item_text: str = "text", window_words: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with a ``found`` struct: ``n_words``, ``n_hit``, ``passages`` and ``items``.

    A passage is a run of words covered by windows of ``window_words`` words that
    some item also has; it carries its ``start`` and ``end`` in the original
    text. ``items`` lists the ids of those items as strings, in order, each once.
    Null texts have no words. Repeated items and items that share windows are all
    named; items without an id or without words are never found. A column already
    called ``found`` is replaced. Without items, nothing is found.

    The items reach the executors in blocks of about ``block_bytes``, one
    automaton each, so neither a task nor the driver holds more than a block of
    a large collection at once; documents are read once in any case.
    """
    spark = docs.sparkSession
    known = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).dropna()
    total = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(total // block_bytes) + 1
    scans = []
    for block in range(blocks):
        part = known if blocks == 1 else known.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block)
        scans.append(_scanner(spark.sparkContext.broadcast([tuple(r) for r in part.toLocalIterator()]), window_words))
    names = [f"_scan_{i}" for i in range(blocks)]
    scanned = docs.withColumns({n: s(F.col(text_col)) for n, s in zip(names, scans)})
    if blocks == 1:
        hits, ids = F.col("_scan_0.hits"), F.col("_scan_0.items")
    else:
        hits = _merged(F.array_sort(F.concat(*[F.col(f"{n}.hits") for n in names])))
        ids = F.array_sort(F.array_distinct(F.concat(*[F.col(f"{n}.items") for n in names])))
    scanned = scanned.withColumn("_hits", hits).withColumn("_ids", ids)
    n_hit = F.aggregate("_hits", F.lit(0).cast("long"), lambda n, h: n + h["last"] - h["first"] + 1)
    return scanned.withColumn("found", F.struct(
        F.col("_scan_0.n_words").alias("n_words"), n_hit.alias("n_hit"),
        F.transform("_hits", lambda h: F.struct(h["start"], h["end"])).alias("passages"),
        F.col("_ids").alias("items"))).drop(*names, "_hits", "_ids")


def _merged(hits):
    """Join passages of several automata that overlap or adjoin; ``hits`` are in order."""
    empty = F.filter(hits, lambda h: F.lit(False))

    def add(done, h):
        top = F.element_at(done, -1)
        joined = F.struct(top["first"].alias("first"), F.greatest(top["last"], h["last"]).alias("last"),
                          top["start"].alias("start"), F.greatest(top["end"], h["end"]).alias("end"))
        return (F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["last"] + 1 >= h["first"]),
                       F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined)))
                .otherwise(F.concat(done, F.array(h))))

    return F.aggregate(hits, empty, add)
