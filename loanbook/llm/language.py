"""Language identification by the nearest of several TF-IDF centroids per language."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.session import save_step

#: Number of n-gram buckets in a vector.
BUCKETS = 4096
#: Characters read at once, so that a very long text needs no more memory than this.
CHUNK = 1 << 20
#: Fewest learnt texts from which a limit for texts of one length is taken.
BAND_TEXTS = 30


def gram_counts(text: str | None) -> np.ndarray | None:
    """How often the character pairs and triples of a text fall into each bucket; None without letters.

    Letters are lower-cased and every run of other characters counts as one space.
    """
    if not text or not any(map(str.isalpha, text)):
        return None
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for start in range(0, len(text), CHUNK):
        points = np.frombuffer(text[start:start + CHUNK].lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
        marks = (points < 97) | ((points > 122) & (points < 170))
        points = np.where(marks, np.uint32(32), points)
        points = points[~(marks & np.append(False, marks[:-1]))]
        if len(points) < 3:
            points = np.concatenate([points, np.full(3 - len(points), 32, np.uint32)])
        pairs = points[:-1] * np.uint32(0x9E3779B1) ^ points[1:] * np.uint32(0x85EBCA77)
        triples = pairs[:-1] * np.uint32(31) ^ points[2:] * np.uint32(0xC2B2AE3D)
        for grams in (pairs, triples):
            counts += np.bincount((grams ^ grams >> np.uint32(15)) * np.uint32(0x27D4EB2F) >> np.uint32(20), minlength=BUCKETS)
    return counts


@dataclass(frozen=True)
class LanguageModel:
    """Inverse document frequencies, unit centroids with their languages, and how far a text may be.

    ``max_distances`` has a limit for each number of binary digits in a text's
    count of n-grams; the last one holds for all longer texts.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    max_distances: np.ndarray

    def vectors(self, counts: list[np.ndarray]) -> np.ndarray:
        """Unit TF-IDF vectors, term frequencies damped by a logarithm."""
        weighted = np.log1p(np.stack(counts)) * self.idf
        return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-12)

    def nearest(self, text: str | None) -> tuple[str, float, int, bool]:
        """Language, cosine with its nearest centroid, length band, and whether the text is too far away for its length."""
        counts = gram_counts(text)
        if counts is None or not self.languages:
            return "und", 0.0, 0, counts is None
        cosines = self.centroids @ self.vectors([counts])[0]
        best = int(np.argmax(cosines))
        score = float(min(max(cosines[best], 0.0), 1.0))
        band = int(counts.sum()).bit_length()
        limit = float(self.max_distances[min(band, len(self.max_distances) - 1)])
        return self.languages[best], score, band, 1 - score > limit + 1e-9


def nearest_language(model: LanguageModel, text_col: str, rows: DataFrame):
    """``LanguageModel.nearest`` of a text column, as a struct column.

    Texts are compared in small batches, so that long ones need little memory.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)
    named = F.udf(lambda text: shared.value.nearest(text), "lang string, score double, band int, rejected boolean", useArrow=False)
    return named(F.col(text_col))


def length_limits(learnt: Iterable[tuple[int, int, float]]) -> np.ndarray:
    """How far a text of each length band may be, from the ``band, texts, distance`` of the texts learnt from.

    Short texts are far from every centroid even in a known language, so each
    band has its own limit. Bands of fewer than ``BAND_TEXTS`` texts share one
    with the next longer band, the longest with the one before. Texts shorter
    than all learnt ones have no limit.
    """
    groups: list[tuple[int, int, float]] = []
    for band, texts, distance in sorted(learnt):
        if groups and groups[-1][1] < BAND_TEXTS:
            start, held, far = groups.pop()
            groups.append((start, held + texts, max(far, distance)))
        else:
            groups.append((band, texts, distance))
    if len(groups) > 1 and groups[-1][1] < BAND_TEXTS:
        (_, texts, distance), (start, held, far) = groups.pop(), groups.pop()
        groups.append((start, held + texts, max(far, distance)))
    limits = np.full(groups[-1][0] + 1, np.inf)
    for start, _, far in groups:
        limits[start:] = far
    return limits


def fit_languages(labelled: DataFrame, clusters: int = 4, rows_per_language: int = 1000) -> LanguageModel:
    """Learn a model from ``text`` and ``lang``; rows with a null language or no letters are skipped.

    About ``rows_per_language`` different texts of each language are used. Their
    vectors are clustered by cosine into up to ``clusters`` centroids a language.
    A text is rejected when it is farther from its nearest centroid than 99.9% of
    the texts of its length that were learnt from (see ``length_limits``). Without any usable row the model knows no language
    and rejects only texts without letters.
    """
    known = labelled.filter("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("place"))
    totals = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.approx_count_distinct("place").alias("n")).collect()}

    @F.pandas_udf("array<float>")
    def frequencies(texts: pd.Series) -> pd.Series:
        return pd.Series([None if c is None else np.log1p(c).astype(np.float32) for c in map(gram_counts, texts)])

    share = F.lit(1.0)
    for lang, n in totals.items():
        share = F.when(F.col("lang") == lang, F.lit(min(1.0, rows_per_language / n))).otherwise(share)
    chosen = known.filter(F.pmod("place", F.lit(1_000_003)) < share * 1_000_003).dropDuplicates(["lang", "place"])
    sample = save_step(chosen.withColumn("frequencies", frequencies("text")).dropna(), "language-sample")
    vectors = sample.select("lang", array_to_vector("frequencies").alias("counts"))
    languages = sorted(r.lang for r in sample.select("lang").distinct().collect())
    if not languages:
        return LanguageModel(np.ones(BUCKETS), np.zeros((0, BUCKETS)), (), np.zeros(1))
    idf = IDF(inputCol="counts").fit(vectors).idf.toArray() + 1.0
    weighted = ElementwiseProduct(scalingVec=Vectors.dense(idf), inputCol="counts", outputCol="features").transform(vectors)
    centroids, owners = [], []
    for lang in languages:
        own = weighted.filter(F.col("lang") == lang)
        if clusters == 1:
            found = [own.select(Summarizer.mean(F.col("features"))).first()[0].toArray()]
        elif own.count() > clusters:
            found = KMeans(k=clusters, distanceMeasure="cosine", maxIter=10, seed=7).fit(own).clusterCenters()
        else:
            found = [r.features.toArray() for r in own.collect()]
        centroids += [c / max(np.linalg.norm(c), 1e-12) for c in found]
        owners += [lang] * len(found)
    model = LanguageModel(idf, np.stack(centroids), tuple(owners), np.ones(1))
    near = sample.select(nearest_language(model, "text", sample).alias("found")).select("found.band", (1 - F.col("found.score")).alias("distance"))
    learnt = near.groupBy("band").agg(F.count("*"), F.expr("percentile_disc(0.999) WITHIN GROUP (ORDER BY distance)"))
    return replace(model, max_distances=length_limits(map(tuple, learnt.collect())))


def identify_languages(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       clusters: int = 4, rows_per_language: int = 1000) -> DataFrame:
    """One row per document: id, ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected``.

    ``labelled`` has the ``text`` and ``lang`` to learn from. ``und`` stands for
    null texts and texts without letters, which are rejected along with texts too
    far from every centroid for their length; the latter still name the nearest language. Ties
    go to the first language in alphabetical order. Repeated rows stay repeated;
    other columns are ignored.
    """
    model = fit_languages(labelled, clusters, rows_per_language)
    found = docs.select(F.col(id_col), nearest_language(model, text_col, docs).alias("found"))
    return found.select(id_col, F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")
