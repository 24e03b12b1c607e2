"""Toxicity of documents, learned from labelled ones by FTRL-proximal logistic regression."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.features import fit, score, word_features

SAMPLE = 8192  # labelled documents that the classifier learns from
FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept apart from learning: one in five, by a checksum of its id."""
    return F.crc32(doc_id.cast("string")) % FOLDS == 0


def with_toxicity(docs: DataFrame, labels: DataFrame, name: str = "toxicity", sample: int = SAMPLE) -> DataFrame:
    """``docs`` with a column from 0 to 1, higher where ``labels`` (doc_id, toxic) would more likely say 1.

    Learns from at most ``sample`` labelled documents, drawn by a hash of their ids from those not held out, and
    scores all whole texts. Only the text counts; a null text is scored as an empty one. Without any labels every
    score is the same and below one half.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    drawn = known.select("doc_id", F.col("toxic").alias("target")).dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    examples = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "target")  # `sample` rows at most
    return docs.withColumn(name, score(F.col("text"), fit(examples, word_features), word_features))


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: doc_id, held_out, score and predicted (1 from a score of one half on)."""
    scored = with_toxicity(docs.select("doc_id", "text"), labels, "score")
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score").withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
