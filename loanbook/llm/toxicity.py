"""Toxicity by boosted trees over dense text features, with isotonic calibration."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from loanbook.llm.sampling import bounded_sample
from loanbook.session import save_step

#: Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = frozenset(w.encode() for w in (
    "you your yours yourself u ur du dich dir dein deine ihr euch sie tu te toi ton ta tes vous votre vos "
    "tú ti tuyo usted ustedes vosotros").split())

#: Characters often written for a letter, folded back to it; other ASCII marks become spaces.
_FOLDED = dict(zip(b"013457@$", b"oieastas"))
FOLD = bytes(_FOLDED.get(b, b if b > 127 or chr(b).isalpha() else 32) for b in range(256))
MASKED = re.compile(rb"[a-z][013457@$*]+[a-z]")

#: Lengths in bytes of the word beginnings that the lexicon may hold beside whole words.
STEMS = (4, 5)
#: Words on either side of a lexicon word in which a second-person pronoun counts as near.
NEAR_WORDS = 5

FEATURES = ("log_words", "lexicon_hits", "lexicon_density", "distinct_hits", "near_second_person", "second_person",
            "capitals", "exclamations", "punctuation", "masked_words", "masked_hits")


def folded_words(text: str | None) -> list[bytes]:
    """A text's words in lower case, with characters that stand for letters folded back."""
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(FOLD).split()


def terms(word: bytes) -> tuple[bytes, ...]:
    """A word and its beginnings (marked by a trailing ``*``), as the lexicon lists them."""
    return (word, *(word[:n] + b"*" for n in STEMS if len(word) > n))


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per batch: in how many clean texts each term occurs, and its neighbours in toxic ones."""
    for rows in batches:
        clean: Counter = Counter()
        toxic: set[tuple[bytes, int]] = set()
        for text, label in zip(rows["text"], rows["label"]):
            words = folded_words(text)
            if label:
                for before, word in zip([b"", *words], words):
                    toxic.update((term, hash_of(before)) for term in terms(word) if len(word) > 2)
            else:
                clean.update({term for word in set(words) if len(word) > 2 for term in terms(word)})
        yield pd.DataFrame({"term": [t for t, _ in toxic] + list(clean), "context": [c for _, c in toxic] + [None] * len(clean),
                            "clean": [0] * len(toxic) + list(clean.values())}).astype({"context": "Int64"})


def hash_of(word: bytes) -> int:
    """A stable number for a word."""
    return xxh64_intdigest(word) >> 1


def mine_lexicon(labelled: DataFrame, min_contexts: int = 4, max_clean: float = 0.02) -> list[bytes]:
    """Words and word beginnings that mark toxic texts.

    ``labelled`` has ``text`` and ``label`` (1 toxic, 0 clean). A term qualifies
    by standing after at least ``min_contexts`` different words in toxic texts, so
    copies of one text count once, and in at most ``max_clean`` times as many
    clean texts. ``labelled`` is a bounded sample, which also bounds the lexicon.
    """
    counted = (labelled.mapInPandas(_count_terms, "term binary, context long, clean long").groupBy("term")
               .agg(F.count_distinct("context").alias("contexts"), F.sum("clean").alias("clean"))
               .filter((F.col("contexts") >= min_contexts) & (F.col("clean") <= max_clean * F.col("contexts"))))
    return [bytes(row.term) for row in counted.collect()]


@dataclass(frozen=True)
class Lexicon:
    """Whole words and word beginnings that mark toxic texts."""

    words: frozenset[bytes]
    stems: frozenset[bytes]

    @classmethod
    def of(cls, entries: list[bytes]) -> Lexicon:
        return cls(frozenset(e for e in entries if not e.endswith(b"*")), frozenset(e[:-1] for e in entries if e.endswith(b"*")))

    def marked(self, words: set[bytes]) -> set[bytes]:
        found = words & self.words
        if self.stems:
            for n in STEMS:
                found |= {w for w in words if w[:n] in self.stems and len(w) > n}
        return found


def text_features(text: str | None, lexicon: Lexicon) -> tuple[float, ...]:
    """The ``FEATURES`` of a text; all are 0 for null and for a text without words."""
    words = folded_words(text)
    if not words:
        return (0.0,) * len(FEATURES)
    n = len(words)
    distinct = set(words)
    marked = lexicon.marked(distinct)
    hits = [i for i, w in enumerate(words) if w in marked] if marked else []
    raw = text.encode("utf-8", "surrogatepass")
    size = len(raw)

    def count(characters: bytes) -> int:
        return size - len(raw.translate(None, characters))

    pronouns = [] if distinct.isdisjoint(SECOND_PERSON) else [i for i, w in enumerate(words) if w in SECOND_PERSON]
    near = 0
    if hits and pronouns:
        at = np.searchsorted(pronouns, hits)
        padded = np.array([-10**9, *pronouns, 10**9])
        near = int(np.sum(np.minimum(np.array(hits) - padded[at], padded[at + 1] - np.array(hits)) <= NEAR_WORDS))
    masked = MASKED.findall(raw.lower()) if count(b"013457@$*") else []
    plain = set(raw.lower().split()) if hits and masked else ()
    return (np.log1p(n), len(hits), len(hits) / n, len(marked), near, len(pronouns) / n,
            count(bytes(range(65, 91))) / size, count(b"!") / n, count(b".,;:!?#$%&*|") / size, len(masked) / n,
            sum(w not in plain for w in marked) if masked else 0)


def measure_texts(docs: DataFrame, id_col: str, text_col: str, lexicon: list[bytes]) -> DataFrame:
    """``id`` and a ``features`` array for every row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(Lexicon.of(lexicon))

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([[float(x) for x in text_features(t, shared.value)] for t in texts])

    return docs.select(F.col(id_col).alias("id"), measured(F.col(text_col)).alias("features"))


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   fit_rows: int = 40_000, trees: int = 20, depth: int = 3) -> DataFrame:
    """``id_col, score``: the probability that a text is toxic, for every row.

    ``labels`` has the id and ``label`` (1 toxic, 0 clean; others are skipped) of
    the documents to learn from, of which about ``fit_rows`` are used. A quarter
    of them calibrates the trees; the rest give the lexicon and fit the trees. Only the text enters the
    score. Null and empty texts have features of zero and are scored like any
    other; with labels of one kind only, every score is their share (one half
    without labels). Repeated rows stay repeated; other columns are ignored.
    """
    known = labels.filter("label in (0, 1)").select(F.col(id_col).alias("id"), F.col("label").cast("double").alias("label"))
    learnt = save_step(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                       .join(bounded_sample(known, F.col("id"), fit_rows), "id"), "labelled-texts")
    calibrates = F.pmod(F.xxhash64("id"), F.lit(4)) == 0
    lexicon = mine_lexicon(learnt.filter(~calibrates))
    measured = save_step(measure_texts(docs, id_col, text_col, lexicon), "toxicity-features")
    examples = measured.join(learnt.select("id", "label"), "id").select(
        "label", calibrates.alias("calibrates"), *[F.col("features")[i].alias(n) for i, n in enumerate(FEATURES)])
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="vector")
    examples = save_step(examples, "toxicity-examples")
    kinds = {(r.calibrates, r.label) for r in examples.select("calibrates", "label").distinct().collect()}
    if len(kinds) < 4:
        share = examples.agg(F.avg("label")).first()[0]
        return measured.select(F.col("id").alias(id_col), F.lit(0.5 if share is None else share).alias("score"))
    boosted = GBTClassifier(labelCol="label", featuresCol="vector", maxIter=trees, maxDepth=depth, seed=7).fit(
        assembler.transform(examples.filter("not calibrates")))

    def raw_score(rows: DataFrame) -> DataFrame:
        return boosted.transform(assembler.transform(rows)).withColumn("raw", vector_to_array("probability")[1])

    calibration = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(
        raw_score(examples.filter("calibrates")))
    rows = measured.select("id", *[F.col("features")[i].alias(n) for i, n in enumerate(FEATURES)])
    return calibration.transform(raw_score(rows)).select(F.col("id").alias(id_col), "score")
