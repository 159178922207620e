"""Remove passages that repeat earlier documents, by compacting a De Bruijn graph of word windows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from loanbook.llm.keyfilter import fit_filter, may_contain
from loanbook.session import save_step

#: Two odd bases of running sums modulo 2^64, and their inverses.
BASES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
INVERSES = np.array([pow(int(b), -1, 1 << 64) for b in BASES], np.uint64)


class Runs:
    """128-bit hashes of any run of a text's words."""

    def __init__(self, words: list[bytes]):
        each = np.frombuffer(b"".join(map(xxh3_128_digest, words)), "<u8").reshape(-1, 2).T
        powers, self.undo = (np.cumprod(np.repeat(b[:, None], len(words), axis=1), axis=1, dtype=np.uint64) for b in (BASES, INVERSES))
        self.sums = np.zeros((2, len(words) + 1), np.uint64)
        np.cumsum(each * powers, axis=1, dtype=np.uint64, out=self.sums[:, 1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray, half: int | slice = slice(None)) -> np.ndarray:
        """Hashes of the words from ``starts`` up to before ``ends``; ``half`` picks one of both halves."""
        return (self.sums[half, ends] - self.sums[half, starts]) * self.undo[half, starts]


def window_marks(runs: Runs, n_words: int, window: int) -> np.ndarray:
    """For each window of words, the lowest hash of the shorter runs in it.

    The mark depends on the window's words alone, so equal windows have equal
    marks, and neighbouring windows mostly share theirs.
    """
    short = window // 3 + 1
    starts = np.arange(n_words - short + 1)
    lowest = runs.hashes(starts, starts + short, 0)
    lowest = (lowest ^ (lowest >> np.uint64(32))) * BASES[1]
    lowest ^= lowest >> np.uint64(29)
    width, reach = window - short + 1, 1
    while 2 * reach <= width:
        lowest = np.minimum(lowest[:-reach], lowest[reach:])
        reach *= 2
    if width > reach:
        lowest = np.minimum(lowest[:reach - width], lowest[width - reach:])
    return lowest.view(np.int64)


def _read(batch: pa.RecordBatch, window: int) -> Iterator[tuple[int, Runs, np.ndarray]]:
    """Row number, hashes and marks of each text that has a whole window."""
    for row, text in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
        words = (text or b"").split()
        if len(words) >= window:
            runs = Runs(words)
            yield row, runs, window_marks(runs, len(words), window)


def _marks(window: int):
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [np.unique(m) for _, _, m in _read(batch, window)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(marks or [np.zeros(0, np.int64)]))], names=["mark"])

    return found


def _paths(window: int, repeated):
    """Runs of neighbouring windows that share a repeated mark, each as one path of the graph."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, shared, firsts, sizes, keys, edges = [], [], [], [], [], []
            for row, runs, marks in _read(batch, window):
                known = may_contain(repeated.value, marks)
                if not known.any():
                    continue
                cuts = np.flatnonzero(np.append(True, marks[1:] != marks[:-1]))
                ends = np.append(cuts[1:], len(marks))
                cuts, ends = cuts[known[cuts]], ends[known[cuts]]
                starts = np.flatnonzero(known)
                windows = runs.hashes(starts, starts + window).T.tobytes()
                offsets = np.append(0, np.cumsum(ends - cuts)) * 16
                whole = runs.hashes(cuts, ends + window - 1).T.tobytes()
                rows += [row] * len(cuts)
                shared.append(marks[cuts])
                firsts.append(cuts)
                sizes.append(ends - cuts)
                keys += [whole[i:i + 16] for i in range(0, len(whole), 16)]
                edges += [windows[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            if rows:
                taken = batch.select(["place", "digest"]).take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [*taken.columns, pa.array(np.concatenate(shared)), pa.array(np.concatenate(firsts), pa.int32()),
                     pa.array(np.concatenate(sizes), pa.int32()), pa.array(keys, pa.binary()), pa.array(edges, pa.binary())],
                    names=["place", "digest", "mark", "first", "windows", "path", "edges"])

    return found


def _open(chosen):
    """The single windows of the chosen paths."""

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(may_contain(chosen.value, batch.column("key").to_numpy())))
            edges = batch.column("edges").to_pylist()
            sizes = np.array([len(e) // 16 for e in edges], np.int64)
            rows = np.repeat(np.arange(len(edges)), sizes)
            steps = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            taken = batch.select(["place", "digest"]).take(pa.array(rows))
            halves = np.frombuffer(b"".join(edges), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [*taken.columns, pa.array(batch.column("first").to_numpy()[rows] + steps, pa.int32()),
                 pa.array(halves[:, 0].copy()), pa.array(halves[:, 1].copy())], names=["place", "digest", "first", "high", "low"])

    return opened


def repeated_runs(texts: DataFrame, window: int) -> DataFrame:
    """Runs of words that also start in an earlier place: ``place, digest, first, n, source``.

    ``texts`` has ``place``, which orders documents, ``digest`` and ``text``.
    Every window of words is an edge of a De Bruijn graph. Neighbouring windows
    that share a mark form a path; those whose mark no other document has are
    left out by a filter. Equal paths are then joined as wholes. Only where a
    mark leads to different paths does the graph branch; there the first document
    of each path is opened and its single windows are joined. So many copies of
    a text cost one, and text without branches is never opened. ``source`` tells
    the first place and the word where the same words start.
    """
    spark = texts.sparkSession
    place = texts.schema["place"].dataType.simpleString()
    marks = texts.select("text").mapInArrow(_marks(window), "mark long").groupBy("mark").count().filter("count > 1")
    repeated = spark.sparkContext.broadcast(fit_filter(marks.select("mark")))
    paths = save_step(
        texts.mapInArrow(_paths(window, repeated),
                         f"place {place}, digest long, mark long, first int, windows int, path binary, edges binary")
        .withColumn("key", F.xxhash64(F.monotonically_increasing_id())), "paths")
    source = F.struct("place", "first")
    origins = save_step(paths.groupBy("path", "mark").agg(F.min(source).alias("source")), "path-origins")
    traced = paths.drop("edges", "mark").join(origins, "path")
    whole = traced.filter(F.col("source.place") < F.col("place")).select(
        "place", "digest", "first", (F.col("windows") + window - 1).alias("n"), "source")

    branches = origins.groupBy("mark").count().filter("count > 1")
    chosen = traced.filter(F.col("source.place") == F.col("place")).join(branches, "mark", "left_semi").select("key")
    edges = save_step(paths.select("place", "digest", "first", "edges", "key").mapInArrow(
        _open(spark.sparkContext.broadcast(fit_filter(chosen))),
        f"place {place}, digest long, first int, high long, low long"), "edges")
    origins = save_step(edges.groupBy("high", "low").agg(F.min(source).alias("source"), F.max("place").alias("latest"))
                        .filter(F.col("source.place") < F.col("latest")).drop("latest"), "edge-origins")
    single = edges.join(origins, ["high", "low"]).filter(F.col("source.place") < F.col("place"))
    return whole.unionByName(single.select("place", "digest", "first", F.lit(window).alias("n"), "source"))


def _join_runs(runs: list[dict]) -> list[dict]:
    """Runs in order, those with continuing coordinates in the same source as one."""
    joined: list[dict] = []
    for run in sorted(runs, key=lambda r: (r["first"], -r["n"])):
        last = joined[-1] if joined else None
        start, n = run["first"], run["n"]
        if last and run["source"] == last["source"] and start <= last["first"] + last["n"] \
                and start - run["source_first"] == last["first"] - last["source_first"]:
            last["n"] = max(last["n"], start + n - last["first"])
        else:
            joined.append(dict(run))
    return joined


def _without_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        totals, removed, kept, passages = [], [], [], []
        for text, runs in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("runs").to_pylist()):
            words = (text or b"").split()
            totals.append(len(words))
            passages.append(_join_runs(runs or []))
            drop = np.zeros(len(words), bool)
            for run in passages[-1]:
                drop[run["first"]:run["first"] + run["n"]] = True
            removed.append(int(drop.sum()))
            kept.append(b" ".join([w for w, d in zip(words, drop.tolist()) if not d] if removed[-1] else words))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(kept, pa.binary()).cast(pa.string()), pa.array(passages, batch.schema.field("runs").type)],
            names=["id", "n_words", "n_removed", "text", "passages"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window_words: int = 50) -> DataFrame:
    """Per document: its id, ``n_words``, ``n_removed``, the ``text`` left and the removed ``passages``.

    A word is removed when ``window_words`` or more words in a row around it also
    stand in a document with a smaller id. Passages are judged on the documents
    as given, so a word may go because of a passage that is itself removed
    elsewhere. A passage has the number of its ``first`` word, ``n`` words, and
    the ``source`` document and word where the same words stand. Runs of words
    are compared by 128-bit hashes.

    Words are runs of characters other than ASCII white space; the text left is
    joined by single spaces. Null texts have no words. Rows that share an id do
    not repeat each other; null ids come after all others. Repeated rows stay
    repeated. Other columns are ignored; an empty table gives an empty result.
    """
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(F.col(text_col)).alias("digest"))
    places = named.select(F.struct(F.col("id").isNull().alias("unnamed"), "id").alias("place"), "digest", "text")
    found = repeated_runs(places, window_words).select(
        "place", "digest", F.struct("first", "n", F.col("source.place.id").alias("source"), F.col("source.first").alias("source_first")).alias("run"))
    runs = (found.groupBy("place", "digest").agg(F.collect_set("run").alias("runs"))
            .select(F.col("place.id").alias("_id"), F.col("digest").alias("_digest"), "runs"))
    joined = named.join(runs, named["id"].eqNullSafe(runs["_id"]) & (named["digest"] == runs["_digest"]), "left")
    fields = joined.schema
    schema = (f"id {fields['id'].dataType.simpleString()}, n_words long, n_removed long, text string, "
              f"passages {fields['runs'].dataType.simpleString()}")
    return joined.select("id", "text", "runs").mapInArrow(_without_runs, schema).withColumnRenamed("id", id_col)
