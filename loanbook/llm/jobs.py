"""Corpus preparation jobs: each takes ``(spark, path)`` and reads the tables in that folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.decontaminate import find_items
from loanbook.llm.language import identify_languages
from loanbook.llm.mixing import bounded_rows, mix_sources, source_targets, word_count
from loanbook.llm.phrases import mine_collocations
from loanbook.llm.quality_rules import score_quality
from loanbook.llm.repeats import remove_repeats
from loanbook.llm.simhash import near_duplicates
from loanbook.llm.toxicity import score_toxicity
from loanbook.llm.url_reputation import filter_urls
from loanbook.llm.warc import read_archives, write_archives
from loanbook.session import fresh_dir, save_step

#: Weights that the sources take in turn, the words to take as a share of all, and the most uses of one document.
MIX_WEIGHTS, MIX_SHARE, MIX_REPEATS = (5, 2, 1), 1.5, 2
#: Standing rules for hosts and paths, and the share of marks in a page's visible text above which it is bad.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
BAD_MARKS = 0.03
#: Scores from which a document counts as good, and as toxic.
GOOD_SCORE, TOXIC_SCORE = 0.3, 0.5


def load(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{path}/{table}.parquet")


def fold(parts: int) -> Column:
    """The document's part of ``parts``, by a checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def simhash_groups(spark: SparkSession, path: str) -> DataFrame:
    """Groups of near-duplicate documents: SimHash over 3-word shingles, up to 2 bits apart."""
    return near_duplicates(load(spark, path, "documents"), shingle_words=3, max_bits=2)


def benchmark_overlap(spark: SparkSession, path: str) -> DataFrame:
    """Per document, which benchmark items it repeats 10 words or more of, and in how many words."""
    found = find_items(load(spark, path, "documents").select("doc_id", "text"), load(spark, path, "benchmark"), window_words=10)
    return found.select("doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
                        (F.col("found.n_hit") > 0).alias("contaminated"), "found.passages")


def page_outcomes(pages: DataFrame) -> DataFrame:
    """``url, bad``: whether a page's visible text is full of marks, as low-quality documents are.

    Only what a page shows counts, never its url, so that hosts are judged by their pages.
    """
    text = F.regexp_replace(F.regexp_replace("html", r"(?s)<(script|style)\b.*?</\1>", ""), "<[^>]*>|&[a-z]+;", "")
    marks = F.length(text) - F.length(F.translate(text, "#$%&*!|", ""))
    return pages.select("url", (marks > BAD_MARKS * F.length(text)).alias("bad"))


def url_verdicts(spark: SparkSession, path: str) -> DataFrame:
    """Every page's verdict: by the standing rules, else by how often its host's pages are bad."""
    pages = load(spark, path, "pages")
    return filter_urls(pages, page_outcomes(pages), URL_RULES)


def quality_scores(spark: SparkSession, path: str) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labelled ones."""
    labels = load(spark, path, "labels").filter(fold(5) != 0).select("doc_id", F.col("quality").alias("label"))
    scored = score_quality(load(spark, path, "documents"), labels)
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, path: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ones."""
    labels = load(spark, path, "labels").filter(fold(5) != 0).select("doc_id", F.col("toxic").alias("label"))
    scored = score_toxicity(load(spark, path, "documents"), labels)
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def language_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Language of every document, learnt from three quarters of those with a known one."""
    docs = load(spark, path, "documents")
    found = identify_languages(docs, docs.filter(fold(4) != 2))
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score", "rejected")


def mix_documents(sized: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Documents with their ``size`` in words, mixed to the standing weights: adds ``source_size``, ``target`` and ``taken``."""
    sizes = {r["source"]: r["words"] for r in bounded_rows(sized.groupBy("source").agg(F.sum("size").alias("words")))}
    targets = source_targets(sizes, MIX_WEIGHTS, MIX_SHARE, MIX_REPEATS)
    mixed = mix_sources(sized.withColumn("sources", F.array("source")), {s: round(t) for s, t in targets.items()},
                        id_col=id_col, max_repeats=MIX_REPEATS).drop("sources")
    known = sized.sparkSession.createDataFrame(
        [(s, sizes[s], targets[s]) for s in sizes], "_source string, source_size long, target double")
    return mixed.join(F.broadcast(known), mixed["source"].eqNullSafe(known["_source"])).drop("_source")


def source_mix(spark: SparkSession, path: str) -> DataFrame:
    """How many words of each document a mix at the standing source weights takes."""
    sized = load(spark, path, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_documents(save_step(sized, "document-sizes")).select("doc_id", "size", "source_size", "target", "taken")


def page_archives(spark: SparkSession, path: str) -> DataFrame:
    """Archive all pages, then list the records as read back from the archives."""
    archives = write_archives(load(spark, path, "pages"), fresh_dir(spark, "warc"))
    return read_archives(archives).select(
        F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def collocations(spark: SparkSession, path: str) -> DataFrame:
    """The strongest 2000 word collocations of each language."""
    return mine_collocations(load(spark, path, "documents"), min_count=100, max_words=5, covered_percent=100, top=2000)


def unrepeated_texts(spark: SparkSession, path: str) -> DataFrame:
    """How much of each document repeats 50 or more words of an earlier one, and a digest of the rest."""
    left = remove_repeats(load(spark, path, "documents"), window_words=50)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), "passages")
