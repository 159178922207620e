"""The stages of the corpus pipeline on odd documents: ids, columns, missing languages, benchmark passages."""

from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from loanbook.llm import jobs


def test_null_and_repeated_ids_are_documents_of_their_own(spark, sf001):
    docs = jobs.load(spark, sf001, "documents")
    good = jobs.load(spark, sf001, "labels").filter("quality = 1 and toxic = 0")
    a, b, c = docs.join(good, "doc_id", "left_semi").filter("lang = 'en' and n_chars > 1500").orderBy("doc_id").limit(3).collect()
    odd = [(None, a.text), (None, b.text), (c.doc_id, c.text), (c.doc_id, c.text), (c.doc_id, "12 34 !!")]
    rows = spark.createDataFrame([(i, text, "en", "odd", len(text)) for i, text in odd], docs.schema)
    kept = docs.filter(~F.col("doc_id").isin(a.doc_id, b.doc_id, c.doc_id)).unionByName(rows)
    for stage in (pipeline.known_language, pipeline.good_quality):
        kept = pipeline.save_step(stage(spark, kept, sf001), "stage")
    kept = kept.filter("source = 'odd'")
    assert sorted(r.text for r in kept.collect()) == sorted([a.text, b.text, c.text, c.text])
    kept = pipeline.save_step(pipeline.one_of_each_group(spark, kept, sf001), "stage")
    assert sorted(r.text for r in kept.collect()) == sorted([a.text, b.text, c.text])
    mixed = pipeline.mixed_sources(spark, kept, sf001)
    assert mixed.count() == 3 and pipeline.ROW not in mixed.columns


def test_own_columns_survive_the_whole_pipeline(spark, sf001, tmp_path):
    docs = jobs.load(spark, sf001, "documents")
    for table in ("labels", "benchmark"):
        jobs.load(spark, sf001, table).write.parquet(f"{tmp_path}/{table}.parquet")
    item = jobs.load(spark, sf001, "benchmark").orderBy(F.desc(F.length("text"))).first().text
    leaked = docs.orderBy(F.desc("n_chars")).limit(1).select(
        F.lit(-5).cast("long").alias("doc_id"), F.concat("text", F.lit(f" {item}")).alias("text"), "lang", "source", "n_chars")
    own = {"target": "goal", "found": "f", "size": "large", "source_size": "s", "taken": "t", "row_key": "k", "document": "d", "label": "l"}
    docs.unionByName(leaked).withColumns({c: F.lit(v) for c, v in own.items()}).write.parquet(f"{tmp_path}/documents.parquet")
    result = pipeline.run(spark, str(tmp_path))
    renamed = {"target", "size", "source_size", "taken", "row_key"}
    for column, value in own.items():
        name = pipeline.OWN + column if column in renamed else column
        assert [r[0] for r in result.select(name).distinct().collect()] == [value]
    assert result.filter("doc_id = -5").isEmpty() and result.count() > 0.5 * docs.count()
    assert result.filter("taken > 2 * size or target is null").isEmpty()


def test_without_any_language_only_texts_without_letters_go(spark, sf001):
    docs = jobs.load(spark, sf001, "documents").limit(50).withColumn("lang", F.lit(None).cast("string"))
    odd = spark.createDataFrame([(-1, "12 !!", None, "s", 5), (-2, None, None, None, None)], docs.schema)
    kept = pipeline.known_language(spark, docs.unionByName(odd), sf001)
    assert kept.count() == docs.filter(F.col("text").rlike(r"\p{L}")).count()
    for stage in (pipeline.known_language, pipeline.without_benchmarks):
        assert stage(spark, docs.limit(0), sf001).count() == 0
