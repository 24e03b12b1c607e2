"""The stages of the corpus pipeline that rewrite or drop documents."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.texts import table


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_repeated_lines, corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_repeated_passages])
def test_stages_keep_columns_of_any_name(spark, stage):
    plain = table(spark).select("doc_id", "text")
    names = ["kept", "n_removed", "n_lines", "n_bytes", "n_spans", "component_id"]
    docs = plain.select("doc_id", *(F.concat(F.lit(name), "doc_id").alias(name) for name in names), "text", F.length("text").alias("n_chars"))
    found = stage(spark, docs, "")
    assert found.columns == docs.columns
    rows = found.collect()
    assert all(r[name] == f"{name}{r.doc_id}" for r in rows for name in names)
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in rows)
    assert {r.doc_id: r.text for r in rows} == {r.doc_id: r.text for r in stage(spark, plain, "").collect()}


def test_whole_chain(spark, sf0001, tmp_path):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    least = documents.agg(F.max("doc_id")).first()[0] + 1
    copies = documents.withColumn("doc_id", F.col("doc_id") + least)
    documents.unionByName(copies).write.parquet(str(tmp_path / "documents.parquet"))
    spark.read.parquet(f"{sf0001}/labels.parquet").write.parquet(str(tmp_path / "labels.parquet"))

    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in rows}
    assert len(kept) > documents.count() / 2
    texts = [r.text for r in documents.where(F.col("doc_id").isin([i % least for i in kept])).select("text").collect()]
    assert len(texts) == len(kept)  # never a document and its copy
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 1024
