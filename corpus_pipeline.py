"""A corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the one before kept and returns documents with the same columns, which are
written and read again in between; the last returns the pieces of the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.near_duplicates import near_duplicates
from shoplake.llm.packing import pack
from shoplake.llm.queries import tokenizer_file
from shoplake.llm.repeated_text import without_repeats
from shoplake.llm.similar_lines import without_repeated_lines
from shoplake.llm.storage import small_batches, stored
from shoplake.llm.toxicity import with_toxicity


def _own_names(docs: DataFrame) -> DataFrame:
    """``docs`` with names for all but doc_id and text that no operator uses for the columns it adds."""
    return docs.toDF(*(c if c in ("doc_id", "text") else f"_column_{i}" for i, c in enumerate(docs.columns)))


def _same_columns(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """``changed``, made from ``_own_names(docs)``, with the columns of ``docs``, and the length of the new text where
    documents carry one."""
    out = changed.select(_own_names(docs).columns).toDF(*docs.columns)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    labels = small_batches(spark).read.parquet(f"{sf_dir}/labels.parquet")
    return with_toxicity(docs, labels, "_toxicity").where("_toxicity < 0.5").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that repeat an earlier one; one that had text and has none left goes."""
    changed = without_repeated_lines(_own_names(docs))
    return _same_columns(docs, changed.where("n_removed = 0 or trim(text) <> ''"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, by five-word shingles and a similarity of 0.8."""
    small_batches(spark)
    gone = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 200 bytes or more that occur elsewhere too; one with nothing left goes.

    A cut can leave part of a character at the end of a passage; such bytes go with it.
    """
    small_batches(spark)
    changed = without_repeats(_own_names(docs), as_text=True)
    text = F.when(changed["n_removed"] > 0, changed["kept"]).otherwise(changed["text"])
    return _same_columns(docs, changed.withColumn("text", text).where("n_removed = 0 or trim(text) <> ''"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document, or piece of one, in training sequences of 1024 tokens."""
    small_batches(spark)
    return pack(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("passage_dedup", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
