"""Typo search between unmatched reconciliation references.

Two searches, both exact over all keys:

* :func:`typo_pairs_edit` finds, for each left key, the nearest right key
  within ``max_edits`` single-character edits. Two strings within k edits
  share a string reachable from each by at most k deletions, so candidates
  come from an equi-join on deletion variants; Spark's bounded
  ``levenshtein`` then confirms the distance.
* :func:`typo_pairs` ranks pairs by the Ratcliff/Obershelp ratio
  ``2M / (len a + len b)``, best pairs first: close pairs are searched with a
  high threshold, and only left keys without one are searched further down.
  A pair above a threshold has ``M`` characters in common, in order, so few
  deletions turn both keys into the same string. Where these are few enough,
  candidates come from an equi-join on deletion variants: its size grows with
  the number of keys and of true pairs, however alike all keys are. For longer
  keys or lower thresholds, candidates come from short substrings: ``M``
  matched characters lie in few unbroken runs, so such a pair shares a known
  number of them, among these one of the rarest of both keys. The exact ratio
  is scored on candidates in an Arrow-batched UDF.

Deletion variants are joined on 64-bit hashes; a collision only adds a
candidate, which the exact check then rejects.
"""

from __future__ import annotations

import difflib
import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.functions.numeric import r3
from loanbook.session import save_step, shared_dir, spread


def _delete_at(s: Column, i: Column) -> Column:
    """``s`` without its character at 0-based position ``i``."""
    return F.concat(F.substring(s, F.lit(1), i), F.substring(s, i + 2, F.lit(1 << 30)))


def deletion_variants(df: DataFrame, key: str, deletions: str, keep_all_levels: bool) -> DataFrame:
    """Rows of ``df`` with a ``variant`` column: every way of deleting ``deletions``
    characters from ``key`` (or up to that many when ``keep_all_levels``).

    Deletions are taken at non-decreasing positions of the shrinking string,
    so each combination of positions is produced once; each round is a narrow
    explode, with no shuffle.
    """
    max_d = df.agg(F.max(deletions)).first()[0] or 0
    cur = df.withColumn("variant", F.col(key)).withColumn("_last", F.lit(0))
    frames = []
    for level in range(1, int(max_d) + 1):
        frames.append(cur if keep_all_levels else cur.filter(F.col(deletions) < level))
        positions = F.sequence(F.col("_last"), F.length("variant") - 1)
        cur = (cur.filter((F.col(deletions) >= level) & (F.length("variant") > F.col("_last")))
               .withColumn("_pos", F.explode(positions))
               .withColumn("variant", _delete_at(F.col("variant"), F.col("_pos")))
               .withColumn("_last", F.col("_pos")).drop("_pos"))
    frames.append(cur)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.drop("_last")


def _settled(keys: DataFrame) -> DataFrame:
    """The distinct keys written to the shared checkpoint folder and spread over the cluster.

    Planning the search reads the keys several times (lengths, deletion
    counts); the checkpoint keeps those reads from recomputing the
    reconciliation that produced the keys.
    """
    shared_dir(keys.sparkSession)
    return spread(keys.checkpoint(eager=True))


def typo_pairs_edit(left_keys: DataFrame, right_keys: DataFrame, max_edits: int = 2) -> DataFrame:
    """For each left key, the right key at the smallest edit distance within ``max_edits``
    (ties to the smaller right key): (left_key, right_key, distance)."""
    left = _settled(left_keys.select(F.col("key").alias("left_key")).distinct()).withColumn("_d", F.lit(max_edits))
    right = _settled(right_keys.select(F.col("key").alias("right_key")).distinct()).withColumn("_d", F.lit(max_edits))
    lv = deletion_variants(left, "left_key", "_d", True).select("left_key", F.xxhash64("variant").alias("vh"))
    rv = deletion_variants(right, "right_key", "_d", True).select("right_key", F.xxhash64("variant").alias("vh"))
    cand = lv.join(rv, "vh").select("left_key", "right_key").distinct()
    dist = F.levenshtein("left_key", "right_key", max_edits)
    scored = cand.withColumn("distance", dist).filter((F.col("distance") >= 1) & (F.col("distance") <= max_edits))
    best = scored.groupBy("left_key").agg(F.min(F.struct("distance", "right_key")).alias("b"))
    return best.select("left_key", F.col("b.right_key").alias("right_key"), F.col("b.distance").cast("int").alias("distance"))


def ratcliff_obershelp(a: str, b: str) -> float:
    """2M / (len a + len b) with M the recursively matched characters, no character ignored."""
    return difflib.SequenceMatcher(None, a, b, autojunk=False).ratio()


@F.pandas_udf(T.DoubleType())
def _ratio_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([ratcliff_obershelp(x, y) for x, y in zip(a, b)], dtype="float64")


#: Thresholds searched before the one asked for, best pairs first.
CLOSE = (0.95, 0.9)
#: Most deletion variants of a key to join on; pairs that need more are found by their substrings.
MOST_VARIANTS = 300
#: Longest substrings to join on.
LONGEST = 4


def _matched(la: int, lb: int, threshold: float) -> int | None:
    """Fewest characters that keys of two lengths match in above the threshold; null when they can't reach it."""
    matched = math.ceil(threshold * (la + lb) / 2 - 1e-9)
    return matched if 0 < matched <= min(la, lb) else None


def _shared_substrings(la: int, lb: int, threshold: float) -> tuple[int, int] | None:
    """Length of the substrings to join keys of two lengths on, and how many a pair above the threshold shares.

    Null when no pair of these lengths can reach the threshold. Such a pair has
    at least ``matched`` characters in common and ``la + lb - 2 * matched`` others,
    each of which breaks the matched characters into one more run at most.
    """
    matched = _matched(la, lb, threshold)
    if matched is None:
        return None
    runs = la + lb - 2 * matched + 1
    return next((q, matched - runs * (q - 1)) for q in range(LONGEST, 0, -1) if q == 1 or matched - runs * (q - 1) >= 3)


def _substrings(keys: DataFrame, plan: DataFrame) -> DataFrame:
    """``keys`` once for each substring length ``q`` they need, with ``parts``: their substrings, repeats numbered."""
    wanted = keys.join(F.broadcast(plan), ["right", "size"])
    cut = F.transform(F.sequence(F.lit(1), F.col("size") - F.col("q") + 1), lambda i: F.substring("key", i, F.col("q")))
    return wanted.withColumn("cut", cut).withColumn("parts", F.transform(
        "cut", lambda part, i: F.concat(part, F.lit("#"), F.size(F.filter(F.slice("cut", 1, i + 1), lambda x: x == part))))).drop("cut")


def _meet_by_deletion(keys: DataFrame, deletions: set[tuple[bool, int, int]]) -> DataFrame:
    """Pairs of keys that become equal by deleting characters, as many as ``deletions`` has for a side and size."""
    wanted = keys.join(F.broadcast(keys.sparkSession.createDataFrame(sorted(deletions), "right boolean, size int, deleted int")), ["right", "size"])
    variants = deletion_variants(wanted, "key", "deleted", False).select("right", "key", F.xxhash64("variant").alias("variant")).distinct()
    left = variants.filter(~F.col("right")).select(F.col("key").alias("left_key"), "variant")
    right = variants.filter("right").select(F.col("key").alias("right_key"), "variant")
    return left.join(right, "variant").select("left_key", "right_key").distinct()


def _meet_by_substring(keys: DataFrame, plan: list[tuple[int, int, int, int]]) -> DataFrame:
    """Pairs of keys that share enough substrings: ``plan`` has left size, right size, substring length and number."""
    spark, prefixes = keys.sparkSession, {}
    for la, lb, q, common in plan:
        for side, size in ((False, la), (True, lb)):
            prefixes[side, size, q] = max(prefixes.get((side, size, q), 0), size - q + 1 - common + 1)
    wanted = spark.createDataFrame([(*k, n) for k, n in prefixes.items()], "right boolean, size int, q int, prefix int")
    cut = _substrings(keys, wanted)
    every = cut.select("right", "key", "size", "q", "prefix", F.explode("parts").alias("part"))
    rarity = save_step(every.groupBy("q", "part").agg(F.count("*").alias("n")), "typo-rarity")
    ranked = save_step(
        every.join(rarity, ["q", "part"]).groupBy("right", "key", "size", "q", "prefix")
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("n", "part"))), lambda x: x["part"]).alias("parts")), "typo-keys")

    def side(right: bool, name: str) -> DataFrame:
        rare = F.slice("parts", 1, F.col("prefix"))
        return ranked.filter(F.col("right") == right).select(
            F.col("key").alias(f"{name}_key"), F.col("size").alias(f"{name}_size"), "q", F.col("parts").alias(f"{name}_parts"),
            rare.alias(f"{name}_rare"), F.explode(rare).alias("part"))

    lengths = F.broadcast(spark.createDataFrame(plan, "left_size int, right_size int, q int, common int"))
    return (side(False, "left").join(side(True, "right"), ["q", "part"]).join(lengths, ["left_size", "right_size", "q"])
            .filter((F.element_at(F.array_intersect("left_rare", "right_rare"), 1) == F.col("part"))
                    & (F.size(F.array_intersect("left_parts", "right_parts")) >= F.col("common")))
            .select("left_key", "right_key"))


def _pairs_above(keys: DataFrame, threshold: float) -> DataFrame | None:
    """``left_key, right_key, sim`` for all pairs with a ratio of ``threshold`` or more; ``keys`` has ``right, key, size``."""
    # One row for each side and length of a key: as many as there are lengths, whatever the number of keys.
    sizes = keys.select("right", "size").distinct().collect()
    plan, deletions = [], set()
    for la in sorted(r["size"] for r in sizes if not r["right"]):
        for lb in sorted(r["size"] for r in sizes if r["right"]):
            matched = _matched(la, lb, threshold)
            if matched is None:
                continue
            if max(math.comb(la, matched), math.comb(lb, matched)) <= MOST_VARIANTS:
                deletions |= {(False, la, la - matched), (True, lb, lb - matched)}
            else:
                plan.append((la, lb, *_shared_substrings(la, lb, threshold)))
    met = [*([_meet_by_deletion(keys, deletions)] if deletions else []), *([_meet_by_substring(keys, plan)] if plan else [])]
    if not met:
        return None
    pairs = met[0] if len(met) == 1 else met[0].unionByName(met[1]).distinct()
    return (spread(save_step(pairs, "typo-candidates")).withColumn("sim", _ratio_udf("left_key", "right_key"))
            .filter(F.col("sim") >= threshold - 1e-12))


def typo_pairs(left_keys: DataFrame, right_keys: DataFrame, threshold: float = 0.85,
               limit: int | None = 50) -> DataFrame:
    """For each left key the most similar right key with ratio >= ``threshold``
    (ties to the smaller right key); the ``limit`` best pairs, ties by left key.

    Null and empty keys have no partner. With a ``limit``, the search ends as soon
    as that many left keys have a partner above the threshold searched so far.
    """
    sides = [k.select(F.lit(right).alias("right"), "key", F.length("key").alias("size")).filter("size > 0").distinct()
             for right, k in ((False, left_keys), (True, right_keys))]
    keys = spread(save_step(sides[0].unionByName(sides[1]), "typo-sides"))
    best = keys.select(F.col("key").alias("left_key"), F.col("key").alias("right_key"), F.lit(0.0).alias("sim")).limit(0)
    for level in [*(c for c in CLOSE if c > threshold), threshold]:
        pairs = _pairs_above(keys, level)
        if pairs is None:
            continue
        found = save_step(pairs.groupBy("left_key").agg(F.min(F.struct((-F.col("sim")).alias("ns"), "right_key")).alias("b"))
                          .select("left_key", F.col("b.right_key").alias("right_key"), (-F.col("b.ns")).alias("sim")), "typo-pairs")
        best = best.unionByName(found)
        if limit is not None and best.count() >= limit:
            break
        keys = keys.join(found.select(F.lit(False).alias("right"), F.col("left_key").alias("key")), ["right", "key"], "left_anti")
    if limit is not None:
        best = best.orderBy(F.desc("sim"), "left_key").limit(int(limit))
    return best.select("left_key", "right_key", r3("sim").alias("similarity"))
