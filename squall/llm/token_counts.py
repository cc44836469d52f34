"""Token counts of documents by byte-pair merging, without building token ids."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.llm.common import text_of
from squall.llm.tokenizing import token_counter, tokenizer_file


def count_tokens(docs: DataFrame, limit: int = 512, vocabulary: str | None = None) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, n_tokens and over_limit.

    Whole texts are counted as the vocabulary's own tokenizer would, without
    tokens for begin and end; special tokens written in a text count as one.
    Null text counts as empty and has no tokens. Repeated rows are counted one
    by one; an empty table gives no rows; other columns are ignored.
    ``vocabulary`` is a byte-level BPE file's path, by default
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(vocabulary or tokenizer_file("byte_bpe_50k.json")).count
        for batch in batches:
            tokens = pa.array([count(t.as_py()) for t in batch.column("text")], pa.int64())
            columns = [batch.column("doc_id"), batch.column("n_bytes"), tokens]
            yield pa.record_batch(columns, ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.octet_length(text_of()).cast("long").alias("n_bytes"),
        text_of().alias("text"),
    )
    counted = rows.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
