"""Text quality by a sparse ensemble of readable rules over text statistics."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from operator import eq

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.sampling import bounded_sample
from loanbook.session import save_step

STATISTICS = ("log_words", "word_length", "capitals", "symbols", "exclamations", "stops", "digits", "line_words",
              "repeated_neighbours", "distinct_words", "repeated_lines", "non_letters")

UPPER, LOWER = bytes(range(65, 91)), bytes(range(97, 123))
SYMBOLS, DIGITS = b"#$%&*+<=>@\\^_`{|}~", b"0123456789"


def text_statistics(text: str | None) -> tuple[float, ...]:
    """The ``STATISTICS`` of a text; all are 0 for null and for a text without words."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    if not words:
        return (0.0,) * len(STATISTICS)
    n, size = len(words), len(raw)

    def count(characters: bytes) -> int:
        return size - len(raw.translate(None, characters))

    upper, lower, symbols, digits = count(UPPER), count(LOWER), count(SYMBOLS), count(DIGITS)
    lines = [line for line in raw.split(b"\n") if line]
    plain = sum(map(len, words))
    return (math.log1p(n), plain / n, upper / max(upper + lower, 1), symbols / plain, count(b"!?") / n,
            count(b".,;:") / n, digits / plain, min(n / len(lines), 1000.0), sum(map(eq, words, words[1:])) / n,
            len(set(words)) / n, 1 - len(set(lines)) / len(lines), (symbols + digits + count(b".,;:!?()[]'\"-/")) / plain)


def measure_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id`` and one column for each of the ``STATISTICS`` of a text.

    Texts are measured in small batches, so that long ones need little memory.
    """
    measured = F.udf(text_statistics, ", ".join(f"{name} double" for name in STATISTICS), useArrow=False)
    return docs.select(F.col(id_col).alias("id"), measured(F.col(text_col)).alias("stats")).select("id", "stats.*")


@dataclass(frozen=True)
class Rule:
    """Conditions that must all hold: ``(statistic, "<=" or ">", threshold)``."""

    conditions: tuple[tuple[str, str, float], ...]

    def holds(self) -> Column:
        """Whether the conditions hold, from columns named like the statistics."""
        held = F.lit(True)
        for name, sign, threshold in self.conditions:
            value = F.col(name)
            held = held & (value <= threshold if sign == "<=" else value > threshold)
        return held

    def __str__(self) -> str:
        return " and ".join(f"{n} {s} {t:.4g}" for n, s, t in self.conditions)


def tree_rules(description: str, names: Sequence[str]) -> list[Rule]:
    """Every path from a root to an inner node or leaf in a tree model's text description."""
    rules: dict[Rule, None] = {}
    path: list[tuple[str, str, float]] = []
    for line in description.splitlines():
        found = re.match(r"( *)(If|Else) \(feature (\d+) (<=|>) ([-+.\dE]+)\)", line)
        if re.match(r" *Tree \d+", line):
            path, margin = [], None
        elif found:
            indent = len(found[1])
            margin = indent if margin is None else margin
            path = path[:indent - margin] + [(names[int(found[3])], found[4], float(found[5]))]
            bounds: dict[tuple[str, str], float] = {}
            for name, sign, threshold in path:
                known = bounds.get((name, sign), threshold)
                bounds[name, sign] = min(known, threshold) if sign == "<=" else max(known, threshold)
            rules[Rule(tuple(sorted((n, s, t) for (n, s), t in bounds.items())))] = None
    return list(rules)


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules and an intercept; ``score`` needs nothing but Spark expressions."""

    intercept: float
    weights: tuple[tuple[Rule, float], ...]

    def score(self) -> Column:
        """Probability of label 1, from columns named like the statistics."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights:
            total = total + F.when(rule.holds(), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def fit_rules(labelled: DataFrame, trees: int = 10, depth: int = 3, penalty: float = 0.0005) -> RuleModel:
    """Fit a rule model to the statistics of texts with a ``label`` of 0 or 1.

    The paths of a small random forest are the candidate rules. A logistic
    regression with a lasso penalty keeps the few that matter. With labels of one
    kind only, or none, the model is a constant.
    """
    counts = {row["label"]: row["count"] for row in labelled.groupBy("label").count().collect()}
    if len(counts) < 2:
        return RuleModel(0.0 if not counts else 4.0 if 1 in counts else -4.0, ())
    assembled = VectorAssembler(inputCols=list(STATISTICS), outputCol="features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, featureSubsetStrategy="onethird").fit(
        assembled.transform(labelled).select("label", "features"))
    rules = tree_rules(forest.toDebugString, STATISTICS)
    held = F.array(*[r.holds().cast("double") for r in rules])
    matrix = labelled.select("label", array_to_vector(held).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=100, standardization=False).fit(matrix)
    return RuleModel(lasso.intercept, tuple((r, float(w)) for r, w in zip(rules, lasso.coefficients) if w))


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  fit_rows: int = 200_000) -> DataFrame:
    """``id_col, score``: the probability that a text is marked good, for every row.

    ``labels`` has the id and ``label`` (1 good, 0 bad; others are skipped) of the
    documents to learn from, of which about ``fit_rows`` are used. Only the text
    enters the score. Null and empty texts have statistics of zero and are scored
    like any other. Repeated rows stay repeated; other columns are ignored.
    """
    measured = save_step(measure_texts(docs, id_col, text_col), "text-statistics")
    known = labels.filter("label in (0, 1)").select(F.col(id_col).alias("id"), F.col("label").cast("double").alias("label"))
    learnt = save_step(measured.join(bounded_sample(known, F.col("id"), fit_rows), "id"), "labelled-statistics")
    return measured.select(F.col("id").alias(id_col), fit_rules(learnt).score().alias("score"))
