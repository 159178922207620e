"""Hard negatives by exact inner-product search over lists that clusters of anchors share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.session import save_step

#: Queries and rows that meet in one task.
TASK_QUERIES, TASK_ROWS = 8192, 32768
#: Clusters of the queries in a task, and steps to find them.
CLUSTERS, STEPS = 16, 5
#: Members of a cluster and rows of its list that are multiplied at once.
BLOCK = 1024
#: Largest products that doubles hold exactly.
EXACT = 2.0 ** 52
LOWEST, HIGHEST = -(2 ** 63) + 1, 2 ** 63 - 1


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of integers as the rows of a matrix, filled up with zeros."""
    joined = vectors.combine_chunks()
    lengths = joined.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(joined), width), np.int64)
    rows[np.arange(width) < lengths[:, None]] = joined.flatten().to_numpy(zero_copy_only=False)
    return rows


def cluster(directions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors grouped around a few directions: the group of each, and the groups' centres."""
    centres = directions[np.linspace(0, len(directions) - 1, min(CLUSTERS, len(directions))).astype(int)]
    for _ in range(STEPS):
        group = np.argmax(directions @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, group, directions)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.maximum(length, 1e-300), centres)
    return np.argmax(directions @ centres.T, axis=1), centres


def _unit(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    length = np.linalg.norm(vectors.astype(np.float64), axis=1)
    return vectors / np.maximum(length, 1e-300)[:, None], length


def search(queries: pa.Table, rows: pa.Table, best: int, same_label: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query its ``best`` rows within its limits: positions of query and row, and the scores.

    The rows are sorted once for each cluster of queries, by the highest product
    that their length and their angle to the cluster allow. A member walks down
    this list until the bound is below its limit and below all that it holds.
    """
    width = max(int(np.max(t["vector"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False))) for t in (queries, rows))
    wanted, given = matrix(queries["vector"], width), matrix(rows["vector"], width)
    (directions, lengths), (others, sizes) = _unit(wanted), _unit(given)
    if lengths.max() * sizes.max() < EXACT:
        wanted, given = wanted.astype(np.float64), given.astype(np.float64)
    own, labels = (t["label"].to_numpy() for t in (queries, rows))
    anchors, ids, numbers = queries["anchor"].to_numpy(), rows["id"].to_numpy(), rows["row"].to_numpy()
    low, high = queries["low"].to_numpy(), queries["high"].to_numpy()
    groups, centres = cluster(directions)
    results = []
    for g in np.unique(groups):
        members = np.flatnonzero(groups == g)
        spread = np.arccos(np.clip(directions[members] @ centres[g], -1, 1)).max()
        angles = np.arccos(np.clip(others @ centres[g], -1, 1))
        bounds = sizes * np.cos(np.maximum(angles - spread, 0))
        order = np.argsort(-bounds, kind="stable")
        for start in range(0, len(members), BLOCK):
            walking = members[start:start + BLOCK]
            need = dict.fromkeys(walking.tolist(), LOWEST)
            held = [np.zeros(0, np.int64)] * 3
            for at in range(0, len(order), BLOCK):
                least = np.array([need[m] for m in walking.tolist()])
                reach = lengths[walking] * bounds[order[at]]
                still = reach + 1e-6 * (np.abs(reach) + 1) >= np.maximum(least, low[walking])
                walking, least = walking[still], least[still]
                if not len(walking):
                    break
                part = order[at:at + BLOCK]
                scores = (wanted[walking] @ given[part].T).astype(np.int64)
                fits = (own[walking][:, None] == labels[part]) == same_label
                fits &= (anchors[walking][:, None] != numbers[part]) & (scores >= np.maximum(least, low[walking])[:, None])
                fits &= scores <= high[walking][:, None]
                if len(part) > best:
                    top = np.partition(np.where(fits, scores, LOWEST), -best, axis=1)[:, -best]
                    fits &= scores >= top[:, None]
                q, r = np.nonzero(fits)
                if not len(q):
                    continue
                held = [np.concatenate(pair) for pair in zip(held, (walking[q], part[r], scores[q, r]))]
                ranked = np.lexsort((ids[held[1]], -held[2], held[0]))
                held = [h[ranked] for h in held]
                firsts = np.flatnonzero(np.append(True, held[0][1:] != held[0][:-1]))
                rank = np.arange(len(ranked)) - np.repeat(firsts, np.diff(np.append(firsts, len(ranked))))
                held = [h[rank < best] for h in held]
                full = rank[rank < best] == best - 1
                need.update(zip(held[0][full].tolist(), held[2][full].tolist()))
            results.append(held)
    return tuple(np.concatenate(c) for c in zip(*results))


def best_matches(queries: DataFrame, rows: DataFrame, best: int, same_label: bool) -> DataFrame:
    """``query, rank, id, row, score``: for each query the ``best`` rows by inner product.

    ``queries`` has ``query``, the row number ``anchor`` that is left out,
    ``label``, ``vector`` and the limits ``low`` and ``high`` of a score. Both
    tables are dealt into parts of bounded size, and every part of one meets
    every part of the other in a task of its own.
    """
    parts, lanes = queries.count() // TASK_QUERIES + 1, rows.count() // TASK_ROWS + 1

    def dealt(table: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return (table.withColumn(own, F.pmod(F.monotonically_increasing_id(), F.lit(n)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1).cast("long")))))

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            q = r = scores = np.zeros(0, np.int64)
        else:
            q, r, scores = search(left, right, best, same_label)
        return pa.table({"query": left["query"].take(pa.array(q)), "id": right["id"].take(pa.array(r)),
                         "row": right["row"].take(pa.array(r)), "score": pa.array(scores)})

    found = (dealt(queries, "part", parts, "lane", lanes).groupBy("part", "lane")
             .cogroup(dealt(rows, "lane", lanes, "part", parts).groupBy("part", "lane"))
             .applyInArrow(meet, "query long, id long, row long, score long"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id", "row")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)


def mine_negatives(vectors: DataFrame, anchors: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", scale: int = 256, positives: int = 5, negatives: int = 10,
                   low_percent: int = 30, high_percent: int = 90) -> DataFrame:
    """Rows of other labels that are near an anchor, but clearly less so than its positives.

    Components are multiplied by ``scale`` and rounded down, so scores, the inner
    products, are exact integers; they have to fit 64 bits. An anchor, a row that
    meets the condition ``anchors``, has as positives its best ``positives``
    other rows of the same label. For each, the best ``negatives`` rows of other
    labels with a score from ``low_percent`` to ``high_percent`` of the
    positive's are returned: ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``. Ties go to the smaller id.

    Rows with a null id, label or vector, or with a null or non-finite component,
    take no part. Rows that share an id are rows of their own. A shorter vector
    counts as filled up with zeros. Other columns are ignored; an empty table
    gives an empty result.
    """
    vector = F.col(vector_col)
    usable = (F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & vector.isNotNull()
              & F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x)))
    rows = save_step(vectors.filter(usable).select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"),
        F.col(label_col).cast("long").alias("label"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
        F.coalesce(anchors, F.lit(False)).alias("is_anchor")), "vectors")
    wanted = rows.filter("is_anchor").select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id"), "label", "vector")
    every = wanted.select(F.col("anchor").alias("query"), "anchor", "label", "vector", F.lit(LOWEST).alias("low"), F.lit(HIGHEST).alias("high"))
    near = best_matches(every, rows, positives, same_label=True).select(
        F.col("query").alias("anchor"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    limits = {"low": f"(CAST(positive_score AS DECIMAL(19,0)) * {low_percent} + 99) DIV 100",
              "high": f"CAST(positive_score AS DECIMAL(19,0)) * {high_percent} DIV 100"}
    pairs = save_step(near.filter("positive_score >= 0").join(wanted, "anchor").select(
        F.monotonically_increasing_id().alias("query"), "*", *[F.expr(e).alias(c) for c, e in limits.items()]), "anchor-positives")
    found = best_matches(pairs.select("query", "anchor", "label", "vector", "low", "high"), rows, negatives, same_label=False)
    return found.join(pairs.drop("vector"), "query").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
