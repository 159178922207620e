"""Prepare a training corpus from a folder's ``documents``.

Five stages run one after the other; each writes its result to the shared
folder, from which the next one reads. The first four remove documents and keep
the table's columns; the last says how many words of each document to use.

Every row is a document of its own, also when its ``doc_id`` is null or
repeated: the first stage numbers the rows, and later ones decide by that number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm import jobs
from loanbook.llm.decontaminate import find_items
from loanbook.llm.language import fit_languages, nearest_language
from loanbook.llm.mixing import word_count
from loanbook.llm.quality_rules import score_quality
from loanbook.llm.simhash import near_duplicates
from loanbook.session import save_step


#: The column that numbers the rows between the first stage and the last.
ROW = "row_key"
#: The columns that the last stage adds.
MIX = ("size", "source_size", "target", "taken")
#: What a document's own column is called where it has the name of one of those above.
OWN = "document_"


def _set_aside(docs: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """``docs`` with its own columns of these names called ``OWN`` and the name."""
    return docs.withColumnsRenamed({c: OWN + c for c in docs.columns if c.lower() in names})


def _keep(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The documents whose row number is in ``rows``, with their columns as they were."""
    return docs.join(rows.select(ROW), ROW, "left_semi").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents without letters and those far from every known language, and number the others."""
    docs = _set_aside(docs, (ROW,))
    found = nearest_language(fit_languages(docs), "text", docs)
    return docs.filter(~found["rejected"]).withColumn(ROW, F.monotonically_increasing_id())


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents whose quality score is below the threshold."""
    labels = jobs.load(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    labels = docs.select(ROW, "doc_id").join(labels, "doc_id").select(ROW, "label")
    return _keep(docs, score_quality(docs, labels, id_col=ROW).filter(F.col("score") >= jobs.GOOD_SCORE))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the smallest id, or the first row without ids or among equal ones."""
    placed = docs.select(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW).alias("place"), "text")
    groups = near_duplicates(placed, id_col="place", shingle_words=3, max_bits=2)
    return _keep(docs, groups.filter(f"place.{ROW} = component_id.{ROW}").select(f"place.{ROW}"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that repeat 10 or more words in a row of a benchmark item."""
    whole = docs.select(F.struct("*").alias("document"), "text")
    found = find_items(whole, jobs.load(spark, sf_dir, "benchmark"), window_words=10)
    return found.filter("found.n_hit = 0").select("document.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add how many words to take of each document so that sources meet their targets.

    A document's own columns called like those in ``MIX`` are kept, with ``OWN`` before the name.
    """
    sized = (_set_aside(docs.drop(ROW), MIX).withColumn("size", word_count(F.col("text")))
             .withColumn(ROW, F.xxhash64("doc_id", "text")))
    return jobs.mix_documents(sized, id_col=ROW).drop(ROW)


STAGES = [
    ("language ID", known_language),
    ("quality classifier", good_quality),
    ("SimHash near-dedup", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("mixing sources to target weights", mixed_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = jobs.load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save_step(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
