"""K-means over a table of points, with all random starts advanced together.

Every pass reads the points once for all starts that have not settled yet. Tasks
turn their rows into sums per start and cluster, so what is shuffled and what the
driver holds depends on the number of clusters, never on the number of points.
Sums are whole billionths, so they don't depend on how the rows are spread.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Coordinates are sums of these steps.
STEP = 1e-9


def nearest(dims: list[str], centers: np.ndarray) -> Column:
    """The number of the nearest center, ties to the lower number."""
    distances = [sum([(F.col(c) - F.lit(float(x))) ** 2 for c, x in zip(dims, center)], F.lit(0.0)) for center in centers]
    best, least = F.lit(0), distances[0]
    for i, distance in enumerate(distances[1:], start=1):
        best = F.when(distance < least, F.lit(i)).otherwise(best)
        least = F.least(least, distance)
    return best


def _squared_distances(x: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return sum((x[:, j, None] - centers[:, j]) ** 2 for j in range(x.shape[1]))


def spread_seeds(points: DataFrame, key: str, dims: list[str], k: int, starts: int, seed: int) -> list[np.ndarray]:
    """``k`` points for each start, each drawn with a chance that grows with its squared distance to those before.

    One pass draws the next point of all starts: each row gets an exponential
    waiting time from a hash of its key, divided by its weight, and the shortest
    wins. A start gets fewer points if there are fewer than ``k`` different ones.
    """
    chosen = [np.empty((0, len(dims))) for _ in range(starts)]

    def winners(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x, rows = batch[dims].to_numpy(dtype=float), []
            for s, centers in enumerate(chosen):
                weight = _squared_distances(x, centers).min(axis=1) if len(centers) else np.ones(len(x))
                chance = (batch[f"draw{s}"].to_numpy() + 0.5) / float(1 << 52)
                wait = np.divide(-np.log(chance), weight, out=np.full(len(x), np.inf), where=weight > 0)
                first = wait.argmin()
                if np.isfinite(wait[first]):
                    rows.append((s, wait[first], *x[first]))
            yield pd.DataFrame(rows, columns=["start", "wait", *dims])

    schema = "start int, wait double, " + ", ".join(f"{c} double" for c in dims)
    for turn in range(k):
        draws = [F.pmod(F.xxhash64(key, F.lit(seed), F.lit(s), F.lit(turn)), F.lit(1 << 52)).alias(f"draw{s}")
                 for s in range(starts)]
        found = (points.select(*dims, *draws).mapInPandas(winners, schema)
                 .groupBy("start").agg(F.min(F.struct("wait", *dims)).alias("first")).collect())
        for row in found:
            chosen[row["start"]] = np.vstack([chosen[row["start"]], [row["first"][c] for c in dims]])
    return chosen


def _cluster_sums(points: DataFrame, dims: list[str], running: dict[int, np.ndarray]) -> DataFrame:
    """Per start and cluster: members, sum of squared distances to the center, and coordinate sums."""
    columns = ["start", "cluster", "members", "cost", *dims]

    def partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = batch.to_numpy(dtype=float)
            steps = np.rint(x / STEP).astype(np.int64)
            rows = []
            for start, centers in running.items():
                distances = _squared_distances(x, centers)
                cluster = distances.argmin(axis=1)
                for c in np.unique(cluster):
                    own = cluster == c
                    rows.append((start, c, own.sum(), distances[own, c].sum(), *steps[own].sum(axis=0)))
            yield pd.DataFrame(rows, columns=columns)

    schema = "start int, cluster int, members bigint, cost double, " + ", ".join(f"{c} bigint" for c in dims)
    return points.select(*dims).mapInPandas(partial_sums, schema).groupBy("start", "cluster").agg(
        F.sum("members").alias("members"), F.sum("cost").alias("cost"),
        *[F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in dims])


def _advance(points: DataFrame, dims: list[str], running: dict[int, np.ndarray]) -> dict[int, tuple[int, float, np.ndarray]]:
    """Per start: centers without points, sum of squared distances, and the mean of the points nearest to each center."""
    sums: dict[int, list] = {s: [] for s in running}
    for row in _cluster_sums(points, dims, running).collect():
        sums[row["start"]].append(row)
    moved = {}
    for s, rows in sums.items():
        means = running[s].copy()
        for r in rows:
            means[r["cluster"]] = [float(r[c]) * STEP / r["members"] for c in dims]
        moved[s] = (len(means) - len(rows), sum(r["cost"] for r in rows), means)
    return moved


def fit_centers(points: DataFrame, key: str, dims: list[str], k: int, starts: int, seed: int,
                slack: float = 1e-3, max_passes: int = 500) -> np.ndarray:
    """The centers with the least sum of squared distances over all ``starts``, in no particular order.

    A start rests once a pass lowers its sum by no more than the share ``slack``. The
    best one then goes on until a pass leaves its centers as they were, which the exact
    sums make certain when no point changes cluster. Read ``points`` from a saved table:
    every pass reads it again. Centers are fewer than ``k`` if fewer points differ.
    """
    centers = dict(enumerate(spread_seeds(points, key, dims, k, starts, seed)))
    reached = dict.fromkeys(centers, (k, np.inf))
    running = set(centers)
    while running:
        for s, (empty, cost, means) in _advance(points, dims, {s: centers[s] for s in running}).items():
            if reached[s][1] - cost <= slack * cost:
                running.remove(s)
            centers[s], reached[s] = means, (empty, cost)
    best = min(centers, key=lambda s: (reached[s], s))
    for _ in range(max_passes):
        means = _advance(points, dims, {best: centers[best]})[best][2]
        if np.array_equal(means, centers[best]):
            return means
        centers[best] = means
    raise RuntimeError(f"the clusters did not settle within {max_passes} passes")
