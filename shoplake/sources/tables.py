"""Parquet tables by layer and name, with full and keyed replacement.

Layout: ``<root>/<layer>/<name>/``. Facts are partitioned by ``event_date``
so that a refresh rewrites only the days it touches; dimensions and marts are
unpartitioned. ``<root>/_tables/<layer>/<name>`` describes each table, so that
reading one opens no file to find its columns.

Spark will not overwrite a path that the same job reads, so new rows that were
computed from a table are staged first and then copied into place. A staged
replacement counts from the moment it is complete: a read takes the replaced
part from the staged rows until they are copied, and never writes. The next
write of the table finishes or discards what a stopped run has left, so the
table ends as if nothing had happened. Writes assume one writer per table.

A partitioned table that is replaced by key keeps an index beside it: the
hashed keys of each partition. A replaced row can sit in another partition
than its new version, and the index tells which, without a scan of the table.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shoplake.functions import short_key, text_of_key

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
KEY_HASH = "key_hash"
HELD = "held"
FEW_ROWS = 2_000_000  # so many hashed keys are sent to every task rather than shuffling a table to them
CODEC = "zstd"
EVENT_ID = "event_id"  # a UUID as a rule, the longest text of most rows


def all_of(conditions) -> Column:
    return reduce(lambda a, b: a & b, conditions)


def anti_by_keys(target: DataFrame, batch: DataFrame, keys: list[str], null_safe: bool = False) -> DataFrame:
    """Target rows whose key equals no batch key.

    With ``null_safe=False`` a NULL in any key column never matches, so such
    target rows always stay. The batch side is reduced to its distinct keys
    first; Spark broadcasts it when its measured size is small and otherwise
    shuffles both sides by key.
    """
    batch_keys = batch.select(*keys)
    if not null_safe:
        batch_keys = batch_keys.where(all_of(F.col(k).isNotNull() for k in keys))
    batch_keys = batch_keys.distinct()
    if null_safe:
        bk = batch_keys.select(*[F.col(k).alias(f"_bk_{k}") for k in keys])
        return target.join(bk, all_of(target[k].eqNullSafe(bk[f"_bk_{k}"]) for k in keys), "left_anti")
    return target.join(batch_keys, keys, "left_anti")


def replace_by_keys(target: DataFrame, batch: DataFrame, keys: list[str], null_safe: bool = False) -> DataFrame:
    """Delete-then-insert: target rows whose key the batch lacks, plus every batch row.

    Nothing is deduplicated: repeated batch rows all stay. New batch columns
    join the result, NULL in kept rows.
    """
    return anti_by_keys(target, batch, keys, null_safe).unionByName(batch, allowMissingColumns=True)


def in_partitions(column: str, values: list) -> Column:
    """Whether a partition column has one of the values, NULL included."""
    known = [v for v in values if v is not None]
    found = F.col(column).isin(known) if known else F.lit(False)
    return F.coalesce(found, F.lit(False)) | (F.col(column).isNull() if len(known) < len(values) else F.lit(False))


def dealt_out(rows: DataFrame, column: str) -> DataFrame:
    """``rows`` shuffled so that one task, or a few for a heavy day, writes each partition: few files instead of one per task.

    Event ids travel in their short form.
    """
    if dict(rows.dtypes).get(EVENT_ID) != "string":
        return rows.hint("rebalance", column)
    return rows.withColumn(EVENT_ID, short_key(EVENT_ID)).hint("rebalance", column).withColumn(EVENT_ID, text_of_key(EVENT_ID))


class TableStore:
    """Tables stored as Parquet under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- files -------------------------------------------------------------
    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _fs_path(self, path: str):
        p = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def has(self, path: str) -> bool:
        fs, p = self._fs_path(path)
        return bool(fs.exists(p))

    def exists(self, layer: str, name: str) -> bool:
        return self.has(self.path(layer, name))

    def folders(self, path: str) -> list[str]:
        """The names of what lies in a folder, in order; none if there is no such folder."""
        fs, p = self._fs_path(path)
        return sorted(f.getPath().getName() for f in fs.listStatus(p)) if fs.exists(p) else []

    def put(self, path: str, text: str = "") -> None:
        """Write a small file in one go."""
        fs, p = self._fs_path(path)
        out = fs.create(p, True)
        out.write(bytearray(text.encode()))
        out.close()

    def _remove_own(self, path: str) -> None:
        """Remove a staging folder that this process created in the same call."""
        fs, p = self._fs_path(path)
        if fs.exists(p):
            fs.delete(p, True)

    # -- descriptions --------------------------------------------------------
    def _describe(self, layer: str, name: str, schema: StructType, partition_by: str | None, keys: list[str] | None) -> None:
        details = {"schema": schema.jsonValue(), "partition_by": partition_by, "keys": keys}
        self.put(f"{self.root}/_tables/{layer}/{name}", json.dumps(details))

    def _described(self, layer: str, name: str) -> dict:
        fs, p = self._fs_path(f"{self.root}/_tables/{layer}/{name}")
        if not fs.exists(p):
            return {}
        stream = fs.open(p)
        try:
            details = json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
        return details | {"schema": StructType.fromJson(details["schema"])}

    def describe(self, layer: str, name: str, schema: str, partition_by: str | None = None) -> None:
        """Make sure that a table that grows by whole folders has a description."""
        if not self._described(layer, name):
            self._describe(layer, name, StructType.fromDDL(schema), partition_by, None)

    def _parquet(self, path: str, schema: StructType | None) -> DataFrame:
        return self.spark.read.schema(schema).parquet(path) if schema else self.spark.read.option("mergeSchema", "true").parquet(path)

    # -- staged replacements ---------------------------------------------------
    def _staging(self, layer: str, name: str) -> str:
        return f"{self.root}/_staging/{layer}/{name}"

    def _new_staging(self, layer: str, name: str) -> str:
        return f"{self._staging(layer, name)}/{time.time_ns()}-{uuid.uuid4().hex[:12]}"

    def _left_over(self, layer: str, name: str) -> list[str]:
        """Staging folders of runs that stopped before they were done with them."""
        top = self._staging(layer, name)
        return [f"{top}/{x}" for x in self.folders(top) if not self.has(f"{top}/{x}/_DONE")]

    def settle(self, layer: str, name: str, apply: bool = True) -> None:
        """Finish the complete replacement that a stopped run has staged, or discard it, and empty its folder."""
        for folder in self._left_over(layer, name):
            if apply and self.has(f"{folder}/_READY"):
                self._copy_back(folder, layer, name)
            for part in self.folders(folder):
                if not part.startswith("_"):
                    # The folder belongs to another run and stays, without rows.
                    self.spark.createDataFrame([], "emptied int").write.mode("overwrite").parquet(f"{folder}/{part}")
            self.put(f"{folder}/_DONE")

    def settle_all(self) -> None:
        """Finish or discard whatever stopped runs have left, for every table."""
        top = f"{self.root}/_staging"
        for layer in self.folders(top):
            for name in self.folders(f"{top}/{layer}"):
                self.settle(layer, name, apply=layer != HELD)

    def _copy_back(self, staging: str, layer: str, name: str) -> None:
        """Put staged rows in place: the whole table, or the partitions listed beside them, emptied ones included."""
        details = self._described(layer, name)
        staged = self._parquet(f"{staging}/rows", details["schema"])
        column = details["partition_by"]
        if not self.has(f"{staging}/touched"):
            staged.write.mode("overwrite").option("partitionOverwriteMode", "static").option("compression", CODEC).parquet(self.path(layer, name))
            return
        touched = [r[0] for r in self.spark.read.parquet(f"{staging}/touched").collect()]  # partition values
        self._overwrite_partitions(staged, self.path(layer, name), column, touched)
        if self.has(f"{staging}/keys"):
            keys = self._parquet(f"{staging}/keys", self._index_schema(details))
            self._overwrite_partitions(keys, self._index_path(layer, name), column, touched)

    def _overwrite_partitions(self, staged: DataFrame, target: str, column: str, touched: list[str | None]) -> None:
        staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", CODEC).partitionBy(column).parquet(target)
        present = {r[0] for r in staged.select(F.col(column).cast("string")).distinct().collect()}
        empty = staged.drop(column).limit(0)
        for value in touched:
            if value not in present:
                empty.write.mode("overwrite").parquet(f"{target}/{column}={NULL_PARTITION if value is None else value}")

    @contextmanager
    def held(self, rows: DataFrame, name: str) -> Iterator[DataFrame]:
        """``rows`` in a file of their own while several steps use them."""
        self.settle(HELD, name, apply=False)
        staging = self._new_staging(HELD, name)
        rows.write.option("compression", CODEC).parquet(f"{staging}/rows")
        yield self._parquet(f"{staging}/rows", rows.schema)
        self._remove_own(staging)

    # -- the index of keys -------------------------------------------------------
    def _index_path(self, layer: str, name: str) -> str:
        return f"{self.root}/_keys/{layer}/{name}"

    def _index_schema(self, details: dict) -> StructType:
        column = details["partition_by"]
        return StructType.fromDDL(f"{KEY_HASH} long").add(StructField(column, details["schema"][column].dataType))

    def key_locations(self, layer: str, name: str, keys: list[str]) -> DataFrame:
        """The hashed key and the partition of every row, from the index; the first use after a full build makes it."""
        details, path = self._described(layer, name), self._index_path(layer, name)
        if details["keys"] != keys:
            column = details["partition_by"]
            found = self.read(layer, name).select(F.xxhash64(*keys).alias(KEY_HASH), column)
            # The table's files lie by partition, so each task finds rows of a few partitions only.
            found.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(column).parquet(path)
            self._describe(layer, name, details["schema"], column, keys)
        return self._parquet(path, self._index_schema(details))

    # -- reads -------------------------------------------------------------
    def read(self, layer: str, name: str, columns: list[str] | None = None) -> DataFrame:
        """Read a table; ``columns`` sets the column order, and extra stored
        columns follow it. Columns that only some files have are part of the
        table, NULL elsewhere."""
        details = self._described(layer, name)
        schema, df = details.get("schema"), None
        for folder in self._left_over(layer, name):
            if self.has(f"{folder}/_READY"):
                df = self._parquet(f"{folder}/rows", schema)
                if self.has(f"{folder}/touched"):
                    column = details["partition_by"]
                    touched = [r[0] for r in self.spark.read.parquet(f"{folder}/touched").collect()]
                    df = self._parquet(self.path(layer, name), schema).where(~in_partitions(column, touched)).unionByName(df)
        if df is None:
            df = self._parquet(self.path(layer, name), schema)
        if columns:
            df = df.select(*columns, *[c for c in df.columns if c not in columns])
        return df

    # -- writes ------------------------------------------------------------
    def write(self, df: DataFrame, layer: str, name: str, partition_by: str | None = None) -> None:
        """Full build: create or replace the table from rows that do not read it."""
        self.settle(layer, name, apply=False)
        self._describe(layer, name, df.schema, partition_by, None)
        rows = dealt_out(df, partition_by) if partition_by else df
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static").option("compression", CODEC)
        (writer.partitionBy(partition_by) if partition_by else writer).parquet(self.path(layer, name))

    def _replace(self, rows: DataFrame, layer: str, name: str, staging: str, touched: list | None = None, arranged: bool = False) -> None:
        """Stage ``rows`` for the whole table or the touched partitions, and copy them into place."""
        details = self._described(layer, name)
        known = details["schema"]
        added = [f for f in rows.schema.fields if f.name not in known.names]
        if added:  # files without these columns read as NULL
            self._describe(layer, name, StructType(known.fields + added), details["partition_by"], details["keys"])
        if touched is None:
            rows.write.option("compression", CODEC).parquet(f"{staging}/rows")
        else:
            column = details["partition_by"]
            names = [(None if x is None else str(x),) for x in touched]
            self.spark.createDataFrame(names, f"{column} string").coalesce(1).write.parquet(f"{staging}/touched")
            (rows if arranged else dealt_out(rows, column)).write.option("compression", CODEC).partitionBy(column).parquet(f"{staging}/rows")
            if details["keys"]:
                staged = self._parquet(f"{staging}/rows", rows.schema)
                staged.select(F.xxhash64(*details["keys"]).alias(KEY_HASH), column).write.partitionBy(column).parquet(f"{staging}/keys")
        self.put(f"{staging}/_READY")
        self._copy_back(staging, layer, name)
        self._remove_own(staging)

    def replace_table(self, rows: DataFrame, layer: str, name: str) -> None:
        """Replace an unpartitioned table with rows computed from it."""
        self.settle(layer, name)
        self._replace(rows, layer, name, self._new_staging(layer, name))

    def replace_partitions(self, rows: DataFrame, layer: str, name: str, touched: list, arranged: bool = False) -> None:
        """Replace the touched partitions with ``rows``, which may be computed from the table and lie in them only.

        Rows are dealt out so that few files result, unless the caller has ``arranged`` them.
        """
        self.settle(layer, name)
        if touched:
            self._replace(rows, layer, name, self._new_staging(layer, name), touched, arranged)

    def replace_rows(self, batch: DataFrame, layer: str, name: str, keys: list[str],
                     columns: list[str] | None = None, null_safe: bool = False) -> None:
        """Keyed delete-insert on an unpartitioned table (dimensions, marts)."""
        self.settle(layer, name)
        self.replace_table(replace_by_keys(self.read(layer, name, columns), batch, keys, null_safe), layer, name)

    def replace_rows_by_partition(self, batch: DataFrame, layer: str, name: str, keys: list[str],
                                  columns: list[str] | None = None, null_safe: bool = False) -> None:
        """Keyed delete-insert on a partitioned table, rewriting only touched partitions.

        A partition is touched when the batch has rows for it, or when it holds
        a row whose key the batch replaces, which the index of keys tells. The
        touched partition values (calendar days) are collected to the driver;
        survivors and batch rows of those partitions are staged and then copied
        into place, and a touched partition that ends up empty is overwritten
        with no rows. If the batch replaces few rows, their keys are sent to
        every task, and the survivors are rewritten without a shuffle.
        """
        self.settle(layer, name)
        column, staging = self._described(layer, name)["partition_by"], self._new_staging(layer, name)
        batch.write.option("compression", CODEC).parquet(f"{staging}/batch")  # read several times below
        batch = self._parquet(f"{staging}/batch", batch.schema)
        keyed = batch if null_safe else batch.where(all_of(F.col(k).isNotNull() for k in keys))
        hashes = keyed.select(F.xxhash64(*keys).alias(KEY_HASH)).distinct()
        sent = F.broadcast(hashes) if batch.count() <= FEW_ROWS else hashes
        self.key_locations(layer, name, keys).join(sent, KEY_HASH, "left_semi").write.option("compression", CODEC).parquet(f"{staging}/hit")
        hit = self.spark.read.parquet(f"{staging}/hit")
        touched = [r[0] for r in hit.select(column).union(batch.select(column)).distinct().collect()]
        if not touched:
            self._remove_own(staging)
            return
        target = self.read(layer, name, columns).where(in_partitions(column, touched))
        if few := hit.count() <= FEW_ROWS // 20:
            replaced = keyed.join(F.broadcast(hit.select(KEY_HASH).distinct()), F.xxhash64(*keys) == F.col(KEY_HASH), "left_semi")
            kept = anti_by_keys(target, F.broadcast(replaced.select(*keys).distinct()), keys, null_safe)
            rows = kept.unionByName(dealt_out(batch, column), allowMissingColumns=True)
        else:
            rows = replace_by_keys(target, batch, keys, null_safe)
        self._replace(rows, layer, name, staging, touched, arranged=few)
