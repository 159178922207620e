"""Near-duplicate documents by SimHash, compared through vertical bit planes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from loanbook.llm.components import connected_components
from loanbook.session import join_keys, save_step

#: Candidate groups above this many fingerprints are divided by further bits.
GROUP_ROWS = 1024
#: Groups that still agree in all but this many bits cannot grow beyond 65,536 fingerprints.
FREE_BITS = 16
#: Lanes compared at once; whole groups are packed together up to this width.
BLOCK_ROWS = 8192


def simhash(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for null or a text without words.

    A-Z are lower-cased, words are runs of characters other than ASCII white
    space, and a text of fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, shingles), repeat(42)), dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 65536):
        part = hashes[start:start + 65536]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """``simhash`` of a text column, as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        values = np.fromiter((simhash(t, shingle_words) for t in texts), dtype=np.uint64, count=len(texts))
        return pd.Series(values.view(np.int64))

    return hashed(text)


def close_lanes(fingerprints: np.ndarray, groups: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs within one group that differ in at most ``radius`` bits.

    Bit ``b`` of all fingerprints forms one plane, held as a long integer with a
    lane for each fingerprint. A shift by ``s`` lines every fingerprint up with
    its ``s``-th successor, so a few bitwise operations add one more bit to all
    distances. The counters are carry-save and start so that they overflow just
    above the radius; a shift is abandoned when every lane has overflowed.
    """
    n = len(fingerprints)
    width = (n + 7) // 8

    def plane(bits: np.ndarray) -> int:
        return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")

    full = (1 << n) - 1
    planes = [p for p in (plane((fingerprints >> np.uint64(b)) & np.uint64(1)) for b in range(64)) if p not in (0, full)]
    adjoining = plane(np.append(groups[1:] == groups[:-1], False))
    size = max(1, radius.bit_length())
    spare = (1 << size) - 1 - radius
    first, second = [], []
    reach, shift = full, 0
    while True:
        reach &= adjoining >> shift
        shift += 1
        if not reach:
            break
        live = reach
        counters = [live if spare >> j & 1 else 0 for j in range(size)]
        for p in planes:
            carry = (p ^ (p >> shift)) & live
            for j in range(size):
                counters[j], carry = counters[j] ^ carry, counters[j] & carry
            live &= ~carry
            if not live:
                break
        if live:
            lanes = np.flatnonzero(np.unpackbits(np.frombuffer(live.to_bytes(width, "little"), np.uint8), bitorder="little"))
            first.append(lanes)
            second.append(lanes + shift)
    if not first:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(first), np.concatenate(second)


def spanning_links(first: np.ndarray, second: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """One link from every linked lane to the lowest lane it is connected with."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[first], root[second])
        before = root.copy()
        np.minimum.at(root, first, low)
        np.minimum.at(root, second, low)
        np.minimum.at(root, before[first], low)
        np.minimum.at(root, before[second], low)
        root = root[root]
        if np.array_equal(root, before):
            members = np.flatnonzero(root != np.arange(n))
            return members, root[members]


def _link_blocks(radius: int):
    """Link the fingerprints of each candidate group, over rows sorted by group."""

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(rows: list[np.ndarray]) -> pa.RecordBatch:
            masks, keys, prints = (np.concatenate(c) for c in zip(*rows))
            new = np.append(True, (masks[1:] != masks[:-1]) | (keys[1:] != keys[:-1]))
            members, roots = spanning_links(*close_lanes(prints.view(np.uint64), np.cumsum(new), radius), len(prints))
            return pa.RecordBatch.from_arrays([pa.array(prints[members]), pa.array(prints[roots])], names=["a", "b"])

        waiting: list[np.ndarray] = []
        for batch in batches:
            columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
            masks, keys, _ = columns
            if not len(masks):
                continue
            starts = np.flatnonzero(np.append(
                not waiting or masks[0] != waiting[-1][0][-1] or keys[0] != waiting[-1][1][-1],
                (masks[1:] != masks[:-1]) | (keys[1:] != keys[:-1])))
            done = 0
            held = sum(len(w[0]) for w in waiting)
            for at, following in zip(starts, np.append(starts[1:], len(masks))):
                if held + following - done > BLOCK_ROWS and (held or at > done):
                    if at > done:
                        waiting.append([c[done:at] for c in columns])
                    if waiting:
                        yield links(waiting)
                    waiting, held, done = [], 0, at
            waiting.append([c[done:] for c in columns])
        if waiting:
            yield links(waiting)

    return linked


def _masks(free: int, radius: int) -> list[int]:
    """Bit masks of which one at least is equal in any two values with up to ``radius`` differing ``free`` bits.

    The free bits are cut into ``radius + 2`` blocks. At least two blocks have no
    difference, so every pair of blocks makes one mask.
    """
    bits = [b for b in range(64) if free >> b & 1]
    blocks = [sum(1 << b for b in part.tolist()) for part in np.array_split(np.array(bits), radius + 2)]
    return [x | y for x, y in combinations(blocks, 2)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints within ``radius`` bits.

    ``prints`` has one ``fingerprint`` column without repeats. Candidates agree in
    a set of bits that any close pair must share. Groups above ``GROUP_ROWS`` are
    divided again by their remaining bits, so no group grows with the corpus, and
    a group returns its spanning links rather than all its pairs.
    """
    every_bit = (1 << 64) - 1
    rows = prints.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    masks = {0: _masks(every_bit, radius)}
    ready = None
    while True:
        options = F.create_map(*[x for m, parts in masks.items() for x in (
            F.lit(_signed(m)), F.array(*[F.lit(_signed(m | p)) for p in parts]))])
        rows = (rows.select("fingerprint", F.explode(options[F.col("mask")]).alias("mask"))
                .withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask"))))
        known = {m | p for m, parts in masks.items() for p in parts}
        sizes = rows.groupBy("mask", "key").agg(F.count("*").alias("size")).filter("size > 1")
        sized = join_keys(rows, sizes, ["mask", "key"])
        last = 64 - min(m.bit_count() for m in known) <= FREE_BITS
        fit = (sized if last else sized.filter(F.col("size") <= GROUP_ROWS)).select("mask", "key", "fingerprint")
        ready = fit if ready is None else ready.unionByName(fit)
        if last:
            break
        rows = sized.filter(F.col("size") > GROUP_ROWS).select("fingerprint", "mask")
        masks = {m: _masks(every_bit & ~m, radius) for m in known}
    return (ready.repartition("mask", "key").sortWithinPartitions("mask", "key", "fingerprint")
            .mapInArrow(_link_blocks(radius), "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest id reachable over such links, the
    document's own included. Equal texts share a fingerprint and are linked
    once, through it. Null and empty texts have fingerprint zero. Repeated rows
    stay repeated. Null ids count only when a component has no other id. Other
    columns are ignored; an empty table gives an empty result.
    """
    prints = save_step(docs.select(F.col(id_col).alias("id"),
                                   fingerprint(F.col(text_col), shingle_words).alias("fingerprint")), "simhash")
    distinct = save_step(prints.groupBy("fingerprint").agg(F.min("id").alias("id")), "simhash-distinct")
    found = connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits))
    grouped = (distinct.join(found, distinct["fingerprint"] == found["node"], "left")
               .select("fingerprint", "id", F.coalesce("component", "fingerprint").alias("component")))
    lowest = grouped.groupBy("component").agg(F.min("id").alias("component_id"))
    members = save_step(join_keys(grouped.select("fingerprint", "component"), lowest, "component")
                        .select("fingerprint", "component_id"), "simhash-components")
    return prints.join(members, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
