"""Held-out accuracy of the language, quality and toxicity models, and their odd rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanbook.llm import jobs
from loanbook.llm.language import LanguageModel, identify_languages, length_limits, nearest_language
from loanbook.llm.quality_rules import STATISTICS, Rule, measure_texts, score_quality, text_statistics, tree_rules
from loanbook.llm.toxicity import Lexicon, score_toxicity, text_features


def test_languages_of_documents_not_learnt_from(spark, sf001):
    found = jobs.language_predictions(spark, sf001).join(jobs.load(spark, sf001, "documents").select("doc_id", "lang"), "doc_id")
    assert found.filter("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_long_texts_in_unlearnt_languages_are_rejected_and_short_known_ones_stay(spark, sf001):
    unlearnt = [
        "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem i sumieniem. ",
        "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja omatunto. ",
        "Все люди рождаются свободными и равными в своем достоинстве и правах. Они наделены разумом и совестью. ",
        "人人生而自由,在尊严和权利上一律平等。他们赋有理性和良心,并应以兄弟关系的精神相对待。"]
    docs = jobs.load(spark, sf001, "documents").select("doc_id", "text", "lang")
    others = spark.createDataFrame([(-1 - i, text * 6, None) for i, text in enumerate(unlearnt)], docs.schema)
    found = identify_languages(docs.unionByName(others), docs).join(docs.select("doc_id", F.length("text").alias("size")), "doc_id", "left").collect()
    assert [r.rejected for r in found if r.doc_id < 0] == [True] * len(unlearnt)
    short = [r.rejected for r in found if r.doc_id >= 0 and r.size < 100]
    assert short and sum(short) <= 0.1 * len(short)
    assert sum(r.rejected for r in found if r.doc_id >= 0) < 0.01 * len(found)


def test_each_length_has_its_own_limit():
    limits = length_limits([(9, 500, 0.3), (3, 10, 0.9), (5, 25, 0.8), (7, 40, 0.5), (12, 2, 0.1)])
    assert limits.tolist() == [float("inf")] * 3 + [0.9] * 4 + [0.5] * 2 + [0.3]


def test_quality_and_toxicity_of_documents_not_learnt_from(spark, sf001):
    labels = jobs.load(spark, sf001, "labels")
    for scores, label, least in ((jobs.quality_scores, "quality", 0.95), (jobs.toxicity_scores, "toxic", 0.85)):
        held = scores(spark, sf001).join(labels, "doc_id").filter("held_out")
        assert held.agg(F.avg((F.col(label) == F.col("predicted")).cast("int"))).first()[0] >= least


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up rows: null, empty, wordless and very long texts, repeats, and columns named like inner ones."""
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choices("red fox runs over the hill at noon".split(), k=30)) + (" you scum" if i % 2 else "")) for i in range(60)]
    rows += [(60, None), (61, ""), (62, "?! 12"), (63, "word " * 200_000), (1, rows[1][1]), (None, "no id")]
    return spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'en' as lang", "1 as score", "2 as id", "3 as label")


def test_odd_rows_have_scores(spark, odd):
    labels = odd.filter("doc_id < 60").select("doc_id", (F.col("doc_id") % 2).alias("label")).distinct()
    for score in (score_quality, score_toxicity):
        for known in (labels, labels.filter("label = 1"), labels.limit(0)):
            scores = [r.score for r in score(odd, known).collect()]
            assert len(scores) == 66 and all(0 <= s <= 1 for s in scores)
        assert score(odd.limit(0), labels).count() == 0


def test_texts_without_letters_have_no_language(spark, odd):
    found = {r.doc_id: (r.lang_pred, r.rejected) for r in identify_languages(odd, odd).collect()}
    assert found[60] == found[61] == found[62] == ("und", True) and found[0] == ("en", False)
    assert {r.lang_pred for r in identify_languages(odd, odd.limit(0)).collect()} == {"und"}
    assert identify_languages(odd.limit(0), odd).count() == 0
    assert {r.lang_pred for r in identify_languages(odd, odd, clusters=1).filter("doc_id < 60").collect()} == {"en"}


def test_rules_are_the_paths_of_a_tree(spark):
    text = """Model
  Tree 0 (weight 1.0):
    If (feature 0 <= 1.5)
     If (feature 2 <= 0.25)
      Predict: 0.0
     Else (feature 2 > 0.25)
      Predict: 1.0
    Else (feature 0 > 1.5)
     Predict: 1.0
"""
    a, c = STATISTICS[0], STATISTICS[2]
    assert tree_rules(text, STATISTICS) == [Rule(((a, "<=", 1.5),)), Rule(tuple(sorted([(a, "<=", 1.5), (c, "<=", 0.25)]))),
                                            Rule(tuple(sorted([(a, "<=", 1.5), (c, ">", 0.25)]))), Rule(((a, ">", 1.5),))]


def test_text_measures():
    stats = dict(zip(STATISTICS, text_statistics("A a b b\nA a b b\n!!")))
    assert stats["repeated_neighbours"] == 2 / 9 and stats["repeated_lines"] == 1 - 2 / 3 and stats["capitals"] == 2 / 8
    lexicon = Lexicon.of([b"scum", b"lowe*"])
    assert text_features("You scum, sc0m LOWEIST", lexicon)[1:5] == (2, 0.5, 2, 2)


def test_long_texts_are_read_in_small_batches(spark):
    """Columnar batches hold thousands of whole texts at once."""
    docs = spark.createDataFrame([(1, "One two."), (2, None)], "doc_id long, text string")
    model = LanguageModel(np.ones(4096), np.zeros((0, 4096)), (), np.zeros(1))
    named = docs.select("doc_id", nearest_language(model, "text", docs).alias("found"))
    assert [r.found.rejected for r in named.sort("doc_id").collect()] == [False, True]
    for found in (named, measure_texts(docs, "doc_id", "text")):
        assert "ArrowEvalPython" not in found._jdf.queryExecution().executedPlan().toString()
