"""Intermediate tables in the folder that all executors share, and settings for rows that hold long texts."""

from __future__ import annotations

from pyspark.sql import SparkSession

from shoplake.session import discard, stored

__all__ = ["discard", "small_batches", "stored"]

BATCH_ROWS, BATCH_BYTES = "1000", "8m"


def small_batches(spark: SparkSession) -> SparkSession:
    """Hand texts to Python in small batches; Spark's usual ones suit rows of a few numbers and take much memory here."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return spark
