"""Token ids of whole documents, and the text they decode to."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.bpe import load_bpe


def encode_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, ids and decoded for every row of ``docs`` (doc_id, text).

    ``tokenizer`` is the path of a byte-level BPE file that every executor can read. The ids are those of the
    tokenizers library without added special tokens; a special token's string in a text becomes its id. A null
    text counts as empty and has no ids.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(tokenizer)
        for batch in batches:
            for start, end, ids, first in bpe.encode(batch.column(1)):
                lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids, pa.int32()))
                decoded = [bpe.decode(ids[a:b].tolist()) for a, b in zip(first, first[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, end - start), lists, pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>, decoded string")


def token_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Per document: doc_id, n_tokens, ids_sha256 (decimal ids joined by commas) and decoded_sha256."""
    return encode_decode(docs, tokenizer).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
