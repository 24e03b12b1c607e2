"""Session settings the jobs rely on, and the shared folder they write to."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job needs: wall-clock timestamps are UTC, and adaptive query
# execution re-plans joins, coalesces small shuffles and splits skewed ones.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``; in local mode it can be left out for the warehouse folder.

    Jobs keep their tables, staging folders and stream checkpoints below it,
    so that every executor sees them and they outlive a lost executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError("spark.checkpoint.dir must name a folder that the driver and all executors share")
    return (path or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/shoplake/{label}-{uuid.uuid4().hex[:12]}"


def discard(spark: SparkSession, made: list[str]) -> None:
    """Delete the folders that ``stored`` has listed in ``made``, once nothing reads them any more."""
    while made:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(made.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, label: str, made: list[str] | None = None) -> DataFrame:
    """Write ``df`` below the shared folder and read it back. The folder's path is added to ``made``.

    The result no longer depends on executors that computed it, and steps that
    use it several times read the same rows instead of computing them again.
    The shuffle files of the write are deleted once the table is complete.
    """
    spark = df.sparkSession
    path, before = new_run_dir(spark, label), spark.conf.get(SHUFFLE_CLEANUP, None)
    if made is not None:
        made.append(path)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
