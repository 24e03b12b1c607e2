"""The operators applied to the whole tables of a data folder, one function per job: (spark, data_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.exact_copies import exact_copies
from shoplake.llm.fingerprints import similar_fingerprints
from shoplake.llm.main_text import main_text
from shoplake.llm.near_duplicates import near_duplicates
from shoplake.llm.nearest import top_k
from shoplake.llm.packing import pack
from shoplake.llm.quality import quality_report
from shoplake.llm.repeated_text import repeats_report
from shoplake.llm.similar_lines import lines_report
from shoplake.llm.storage import small_batches
from shoplake.llm.tokens import token_digests
from shoplake.llm.toxicity import toxicity_report


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return small_batches(spark).read.parquet(f"{data_dir}/{name}.parquet")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text(_table(spark, data_dir, "pages"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the copy of its text that stays, and how many there are."""
    return exact_copies(_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches, among all vectors, of every hundredth one."""
    return top_k(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, 10)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones that aren't held out."""
    return toxicity_report(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line of the corpus."""
    return lines_report(_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document, or piece of one, in training sequences of 1024 tokens."""
    return pack(_table(spark, data_dir, "documents"), tokenizer_file())


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the group of near duplicates it belongs to, by three-word shingles and a similarity of 0.85."""
    return near_duplicates(_table(spark, data_dir, "documents"), words=3, percent=85)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned without labels."""
    return quality_report(_table(spark, data_dir, "documents"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes or more that occur elsewhere too."""
    return repeats_report(_table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text they decode to."""
    return token_digests(_table(spark, data_dir, "documents"), tokenizer_file())


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document, and the group of those with nearly the same one."""
    return similar_fingerprints(_table(spark, data_dir, "documents"))
