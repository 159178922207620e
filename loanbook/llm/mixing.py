"""Mix overlapping sources to target weights by a minimum-cost flow."""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.session import save_step

#: Bits of the document order that one pass over the boundary bins resolves, and passes.
PASS_BITS, PASSES = 10, 5


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""

    @F.pandas_udf("long")
    def counted(texts: pd.Series) -> pd.Series:
        return pd.Series([len((t or "").encode("utf-8", "surrogatepass").split()) for t in texts], dtype="int64")

    return counted(text)


def source_targets(sizes: Mapping[str | None, int], weights: Sequence[float], share: float,
                   max_repeats: int) -> dict[str | None, float]:
    """How many words each source should give.

    Sources in code-point order, null last, take ``weights`` in turn and divide
    ``share`` of all words by them. None may give more than ``max_repeats`` times
    its own words; what it cannot give goes to the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_sources, targets = share * sum(sizes.values()), list(order), {}
    while open_sources:
        unit = left / sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if unit * weight[s] > max_repeats * sizes[s]]
        if not full:
            return targets | {s: unit * weight[s] for s in open_sources}
        for s in full:
            targets[s] = float(max_repeats * sizes[s])
            left -= targets[s]
            open_sources.remove(s)
    return targets


def cheapest_flow(patterns: Mapping[tuple, int], quotas: Mapping[str | None, int], max_repeats: int) -> dict[tuple, int]:
    """Words to take from the documents of each membership pattern.

    ``patterns`` maps a tuple of sources to the words of the documents in exactly
    those. Words flow from a pattern to any of its sources up to their quotas.
    The ``n``-th use of the same words costs ``n``, so repeats are spread as thinly
    as the quotas allow; where quotas cannot all be met, as much as possible flows.
    """
    ends: list[int] = []
    room: list[int] = []
    cost: list[int] = []
    edges: dict[object, list[int]] = {"start": [], "end": []}
    nodes: list[object] = []

    def connect(a: object, b: object, capacity: int, price: int) -> None:
        for tail, head, r, c in ((a, b, capacity, price), (b, a, 0, -price)):
            edges.setdefault(tail, []).append(len(ends))
            ends.append(len(nodes))
            nodes.append(head)
            room.append(r)
            cost.append(c)

    for pattern, words in patterns.items():
        for use in range(1, max_repeats + 1):
            connect("start", ("pattern", pattern), words, use)
        for source in pattern:
            connect(("pattern", pattern), ("source", source), words * max_repeats, 0)
    for source, quota in quotas.items():
        connect(("source", source), "end", quota, 0)
    while True:
        price, via, queue = {"start": 0}, {}, deque(["start"])
        while queue:
            node = queue.popleft()
            for e in edges[node]:
                head = nodes[e]
                if room[e] and price[node] + cost[e] < price.get(head, float("inf")):
                    price[head], via[head] = price[node] + cost[e], e
                    queue.append(head)
        if "end" not in price:
            break
        path, node = [], "end"
        while node != "start":
            path.append(via[node])
            node = nodes[via[node] ^ 1]
        amount = min(room[e] for e in path)
        for e in path:
            room[e] -= amount
            room[e ^ 1] += amount
    taken = dict.fromkeys(patterns, 0)
    for e in edges["start"]:
        taken[nodes[e][1]] += room[e ^ 1]
    return taken


def bounded_rows(rows: DataFrame, most: int = 100_000) -> list:
    """All ``rows``; more than ``most`` are an error, since the flow is planned in one place."""
    found = rows.limit(most + 1).collect()
    if len(found) > most:
        raise ValueError(f"more than {most} different sources or sets of sources: group them before mixing")
    return found


def mix_sources(docs: DataFrame, quotas: Mapping[str | None, int], id_col: str = "doc_id", size_col: str = "size",
                sources_col: str = "sources", max_repeats: int = 2, seed: int = 0) -> DataFrame:
    """``docs`` with ``taken``: how many of a document's words the mix uses, repeats counted.

    ``sources_col`` is an array of the sources a document belongs to and
    ``size_col`` its number of words. Documents with the same sources are
    interchangeable: a flow over these patterns, of which there are few, decides how often each is
    used. All of its documents are taken that many whole times, and one part of
    them once more, in an order drawn from ``seed`` and the id. The last document
    of that part gives only the words still missing; rows that share its id
    give equal shares. Reruns choose alike, whatever the partitions.

    A document of size null or 0, or with sources that have no quota, takes 0.
    Repeated rows count each time. A column called ``taken`` is replaced.
    """
    spark = docs.sparkSession
    bits = PASS_BITS * PASSES
    sources = F.array_sort(F.array_distinct(F.coalesce(F.col(sources_col), F.array().cast("array<string>"))))
    rows = docs.select(
        F.struct(*[c for c in docs.columns if c != "taken"]).alias("doc"), F.to_json(sources).alias("_pattern"),
        F.coalesce(F.col(size_col), F.lit(0)).cast("long").alias("_size"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 64 - bits).alias("_place"))
    places = save_step(rows.drop("doc"), "mix-places")
    words = {r["_pattern"]: r["words"] for r in bounded_rows(places.groupBy("_pattern").agg(F.sum("_size").alias("words")))}
    usable = {p: tuple(s for s in json.loads(p) if s in quotas) for p, n in sorted(words.items()) if n}
    by_pattern: dict[tuple, int] = {}
    for p, sources in usable.items():
        by_pattern[sources] = by_pattern.get(sources, 0) + words[p]
    taken = cheapest_flow(by_pattern, quotas, max_repeats)
    plan = []
    for p, sources in usable.items():
        share = taken[sources] * words[p] // by_pattern[sources]
        plan.append((p, share // words[p], share % words[p]))
    # One row for each pattern, all of which the driver has just seen: small enough for every task.
    wanted = F.broadcast(spark.createDataFrame(plan, "_pattern string, _times long, _rest long"))
    bounds = wanted.filter("_rest > 0").select("_pattern", F.lit(0).cast("long").alias("_prefix"), F.col("_rest").alias("_left"))
    running = Window.partitionBy("_pattern").orderBy("_bin")
    for level in range(1, PASSES + 1):
        inside = places.join(F.broadcast(bounds), "_pattern").filter(
            F.shiftright("_place", bits - PASS_BITS * (level - 1)) == F.col("_prefix"))
        bins = inside.groupBy("_pattern", F.shiftright("_place", bits - PASS_BITS * level).alias("_bin")).agg(
            F.sum("_size").alias("_words"), F.first("_left").alias("_left"))
        bounds = save_step(
            bins.withColumn("_until", F.sum("_words").over(running))
            .filter("_until >= _left and _until - _words < _left")
            .select("_pattern", F.col("_bin").alias("_prefix"), (F.col("_left") - F.col("_until") + F.col("_words")).alias("_left"),
                    "_words"), "mix-bounds").select("_pattern", "_prefix", "_left", *(["_words"] if level == PASSES else []))
    once_more = (F.when(F.col("_place") < F.col("_prefix"), F.col("_size"))
                 .when(F.col("_place") == F.col("_prefix"), F.floor(F.col("_size") * F.col("_left") / F.col("_words")))
                 .otherwise(0))
    return (rows.join(wanted, "_pattern", "left").join(F.broadcast(bounds), "_pattern", "left")
            .withColumn("taken", (F.coalesce(F.col("_times") * F.col("_size"), F.lit(0)) + F.coalesce(once_more, F.lit(0))).cast("long"))
            .select("doc.*", "taken"))
