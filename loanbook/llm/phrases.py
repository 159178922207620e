"""Word collocations by set-oriented mining of sorted occurrence relations."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest, xxh64_intdigest

from loanbook.llm.keyfilter import fit_filter, may_contain
from loanbook.session import save_step

#: A byte that no text contains; it stands for the end of a piece.
END = b"\xff"
#: Maps A-Z to a-z, the marks that end a piece to ``END``, and a tab to a space.
PIECES = bytes(255 if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b for b in range(256)).lower()
#: Text in one block of the occurrence relation.
BLOCK_BYTES = 2 << 20

RELATION = "lang string, total long, phrases array<binary>, places binary"


def _blocks(texts: pa.Array, size: int) -> Iterator[pa.Array]:
    """Cut an array of texts into runs of about ``size`` bytes; a longer text is a run of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        limit = (ends[start - 1] if start else 0) + size
        stop = max(start + 1, int(np.searchsorted(ends, limit, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


class Block(NamedTuple):
    """Occurrences of phrases of one length in some texts: at each place the number of the phrase that starts there, or -1."""

    lang: str
    total: int
    phrases: list[bytes]
    places: np.ndarray


def _read_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """The single words of all texts."""
    for batch in batches:
        langs, texts = batch.column("lang"), batch.column("text").cast(pa.binary())
        for lang in pc.unique(langs).to_pylist():
            for block in _blocks(texts.filter(pc.equal(langs, lang)), BLOCK_BYTES):
                words = END.join(block.to_pylist() + [b""]).translate(PIECES).replace(END, b" \xff ").split()
                codes = defaultdict(count().__next__)
                codes[END] = -1
                places = np.fromiter(map(codes.__getitem__, words), np.int32, len(words))
                del codes[END]
                yield Block(lang, int((places >= 0).sum()), list(codes), places)


def _join_adjacent(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """Phrases one word longer, from two that start at places next to each other."""
    for batch in batches:
        for lang, total, phrases, places in zip(*(batch.column(c) for c in ("lang", "total", "phrases", "places"))):
            phrases, places = phrases.values.to_pylist(), np.frombuffer(zstandard.decompress(places.as_buffer()), np.int32)
            starts = np.flatnonzero((places[:-1] >= 0) & (places[1:] >= 0))
            pairs, group = np.unique(places[starts].astype(np.int64) * len(phrases) + places[starts + 1], return_inverse=True)
            first, second = np.divmod(pairs, max(1, len(phrases)))
            last = [p[p.rfind(b" ") + 1:] for p in phrases]
            longer = np.full(len(places), -1, np.int32)
            longer[starts] = group
            yield Block(lang.as_py(), total.as_py(), [phrases[a] + b" " + last[b] for a, b in zip(first.tolist(), second.tolist())], longer)


def _count(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
    """How often each phrase stands in each block."""
    for lang, _, phrases, places in blocks:
        counts = np.bincount(places[places >= 0], minlength=len(phrases))
        yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(phrases)), pa.array(phrases, pa.binary()), pa.array(counts)],
                                         names=["lang", "phrase", "n"])


def _keep(blocks: Iterator[Block], frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The blocks with only the occurrences of phrases that may be frequent.

    Places are compressed, so a block takes as little room as it has occurrences left.
    """
    for lang, total, phrases, places in blocks:
        known = np.append(may_contain(frequent, phrase_keys(repeat(lang), phrases)), False)
        numbers = np.where(known, np.cumsum(known) - 1, -1).astype(np.int32)
        kept = [phrases[i] for i in np.flatnonzero(known).tolist()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang]), pa.array([total]), pa.ListArray.from_arrays([0, len(kept)], pa.array(kept, pa.binary())),
             pa.array([zstandard.compress(numbers[places].tobytes(), 1)], pa.binary())], names=["lang", "total", "phrases", "places"])


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = phrase_keys(batch.column("lang").to_pylist(), batch.column("phrase").to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array(keys)], names=["key"])


def phrase_keys(langs: Iterable[str], phrases: list[bytes]) -> np.ndarray:
    """Hashes of phrases in their languages."""
    salts = {}
    return np.fromiter((xxh64_intdigest(p, salts.get(lang) or salts.setdefault(lang, xxh32_intdigest(lang) + 1))
                        for lang, p in zip(langs, phrases)), np.uint64, len(phrases)).view(np.int64)


def frequent_phrases(docs: DataFrame, min_count: int, max_words: int) -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, words, n`` for phrases with ``min_count`` occurrences, and ``lang, total`` of all words.

    The occurrences of all frequent phrases of one length form a relation sorted
    by position, stored in blocks. A phrase one word longer is made of two that
    start at adjacent places, so a block joins with itself. The counts of all
    blocks are grouped, and only occurrences of frequent phrases are stored for
    the next join. A filter of fixed size picks them; infrequent phrases that
    slip through are counted and dropped like any other.
    """
    spark = docs.sparkSession
    relation, read, found = docs, _read_words, None
    for words in range(1, max_words + 1):
        counted = relation.mapInArrow(lambda b, read=read: _count(read(b)), "lang string, phrase binary, n long")
        level = save_step(counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count), f"frequent-{words}")
        rows = level.select("lang", F.col("phrase").cast("string").alias("phrase"), F.lit(words).alias("words"), "n")
        found = rows if found is None else found.unionByName(rows)
        if words < max_words:
            frequent = spark.sparkContext.broadcast(fit_filter(level.mapInArrow(_keys, "key long")))
            relation = save_step(relation.mapInArrow(lambda b, read=read, frequent=frequent: _keep(read(b), frequent.value), RELATION),
                                 f"occurrences-{words}")
        if words == 1:
            totals, read = relation.groupBy("lang").agg(F.sum("total").alias("total")), _join_adjacent
    return found, totals


def mine_collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = 100,
                      max_words: int = 5, covered_percent: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` collocations of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Words are runs of characters other than spaces and tabs, A-Z lower-cased;
    phrases of 2 to ``max_words`` words do not cross ``. , ; : ! ?`` or a line
    end. A phrase with ``a`` occurrences is cut in two where that makes its score
    ``floor(1000 * a * n / (l * r))`` lowest, the earliest such place; ``l`` and
    ``r`` count both parts and ``n`` all words of the language. Phrases inside a
    longer frequent one with ``covered_percent`` of their occurrences or more are
    left out. Ties in score go to the more frequent phrase, then by its bytes.

    Null texts are empty, and a null language is ``und``. Repeated rows count
    each time; other columns are ignored; an empty table gives an empty result.
    """
    named = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found, totals = frequent_phrases(named, min_count, max_words)
    candidates = found.filter("words > 1").withColumn("split", F.split("phrase", " "))

    def part(start, length):
        return F.array_join(F.slice("split", start, length), " ")

    cuts = (candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
            .select("lang", "phrase", "words", F.col("n").alias("a"), "cut", part(F.lit(1), F.col("cut")).alias("left"),
                    part(F.col("cut") + 1, F.col("words") - F.col("cut")).alias("right")))
    lefts = found.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    rights = found.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    exact = "CAST(1000 * CAST(a AS DECIMAL(18,0)) * CAST(total AS DECIMAL(15,0)) AS DECIMAL(38,0))"
    scored = (cuts.join(lefts, ["lang", "left"]).join(rights, ["lang", "right"]).join(totals, "lang")
              .withColumn("score", F.expr(f"{exact} DIV (CAST(l AS DECIMAL(18,0)) * CAST(r AS DECIMAL(18,0)))"))
              .groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(F.min(F.struct("score", "cut", "l", "r")).alias("lowest")))
    inner = (candidates.filter("words > 2")
             .select("lang", "split", "words", "n", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("length"))
             .select("*", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("length") + 1)).alias("start"))
             .groupBy("lang", part(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("n").alias("longer")))
    kept = scored.join(inner, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("lowest.score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score"))
