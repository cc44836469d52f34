"""Exact deduplication with an extendible-hash index kept on shared files.

The index addresses texts by a 64-bit key. A directory of ``2**depth`` slots
maps the top bits of a key to a bucket; a bucket that would hold more than its
capacity is split in two, and the directory doubles when the bucket was already
as deep as the directory. Each bucket, a contiguous range of keys, belongs to
one task, which chains the texts of a key and tells them apart by their bytes.
Documents then look up the entry of their text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squall.llm.common import stored, text_of

ENTRY_SCHEMA = (
    "key long, chain int, text_sha256 binary, keep_id long, keep_rows long, group_size long"
)
PART_SCHEMA = "bucket long, key long, text string, keep_id long, keep_rows long, group_size long"


@dataclass(frozen=True)
class Directory:
    """``slots[top bits of a key]`` is the key's bucket; buckets are numbered in key order."""

    depth: int
    slots: np.ndarray

    def buckets(self, keys: np.ndarray) -> np.ndarray:
        """The bucket of each signed 64-bit key."""
        return self.slots[top_bits(keys, self.depth)]


def top_bits(keys: np.ndarray, bits: int) -> np.ndarray:
    """The ``bits`` highest bits of each key as a number."""
    if not bits:
        return np.zeros(len(keys), np.int64)
    return (keys.astype(np.int64).view(np.uint64) >> np.uint64(64 - bits)).astype(np.int64)


def grow_directory(loads: np.ndarray, capacity: int) -> Directory:
    """Split overfull buckets, doubling the directory as needed.

    ``loads[p]`` is the number of keys whose top bits are ``p``; its length, a
    power of two, bounds the depth. A bucket that is overfull at that depth
    stays whole and is read as one longer chain.
    """
    most = len(loads).bit_length() - 1
    sums = np.concatenate([[0], np.cumsum(loads)])
    depth, slots = 0, np.zeros(1, np.int64)
    buckets = {0: (0, 0)}  # bucket: (its own depth, its prefix of so many bits)
    queue = [0]
    while queue:
        bucket = queue.pop()
        own, prefix = buckets[bucket]
        first, last = prefix << (most - own), (prefix + 1) << (most - own)
        if own == most or sums[last] - sums[first] <= capacity:
            continue
        if own == depth:
            slots, depth = np.repeat(slots, 2), depth + 1
        new = len(buckets)
        buckets[bucket], buckets[new] = (own + 1, 2 * prefix), (own + 1, 2 * prefix + 1)
        width = depth - own - 1
        slots[(2 * prefix + 1) << width : (2 * prefix + 2) << width] = new
        queue += [bucket, new]
    ordered = np.zeros(len(buckets), np.int64)
    ordered[slots[np.sort(np.unique(slots, return_index=True)[1])]] = np.arange(len(buckets))
    return Directory(depth, ordered[slots])


def _combine(directory: Directory) -> Callable[[Iterator], Iterator]:
    """Join equal texts within a batch and address them, before anything is shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple[int, str], list] = {}
            for key, text, doc in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                entry = found.setdefault((key, text), [None, 0, 0])
                _add(entry, doc, 1, 1)
            keys = np.fromiter((k for k, _ in found), np.int64, len(found))
            keep, keep_rows, size = zip(*found.values(), strict=True) if found else ((), (), ())
            yield pa.record_batch(
                [
                    pa.array(directory.buckets(keys)),
                    pa.array(keys),
                    pa.array([t for _, t in found], pa.string()),
                    pa.array(keep, pa.int64()),
                    pa.array(keep_rows, pa.int64()),
                    pa.array(size, pa.int64()),
                ],
                names=["bucket", "key", "text", "keep_id", "keep_rows", "group_size"],
            )

    return run


def _add(entry: list, keep: int | None, keep_rows: int, size: int) -> None:
    """Add rows of one text to its entry: [largest id, rows with that id, all rows]."""
    if entry[2] == 0 or (keep is not None and (entry[0] is None or keep > entry[0])):
        entry[0], entry[1] = keep, keep_rows
    elif keep == entry[0]:
        entry[1] += keep_rows
    entry[2] += size


def _chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn rows sorted by key into index entries; only one key's texts are held at a time."""
    key, chain, done = None, {}, []

    def close() -> None:
        digests = {hashlib.sha256(text.encode()).digest(): e for text, e in chain.items()}
        if len(digests) < len(chain):
            raise ValueError(f"two texts of key {key} share a SHA-256 digest")
        done.extend((key, n, d, *e) for n, (d, e) in enumerate(sorted(digests.items())))

    def flush() -> pa.RecordBatch:
        columns = list(zip(*done, strict=True)) or [()] * 6
        kinds = [pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        names = ["key", "chain", "text_sha256", "keep_id", "keep_rows", "group_size"]
        done.clear()
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    for batch in batches:
        for at, text, *rest in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if at != key:
                if chain:
                    close()
                key, chain = at, {}
            _add(chain.setdefault(text, [None, 0, 0]), *rest)  # a dict compares whole texts
        yield flush()
    if chain:
        close()
    yield flush()


def text_key() -> Column:
    """The 64-bit key that addresses a text."""
    return F.xxhash64(text_of())


def build_index(
    docs: DataFrame, capacity: int | None = None, key: Column | None = None
) -> DataFrame:
    """Store the index of all texts of ``docs`` and return its entries, one per text.

    ``capacity`` is the number of keys a bucket may hold; by default a quarter
    of one shuffle partition's share, so the directory grows with the number of
    tasks and not with the documents. ``key`` replaces the key expression.
    """
    spark = docs.sparkSession
    keys = docs.select((text_key() if key is None else key).alias("key"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bits = min(24, (16 * tasks).bit_length())
    prefix = F.expr(f"shiftrightunsigned(key, {64 - bits})").alias("prefix")
    counts = keys.distinct().groupBy(prefix).count().collect()  # at most 2**bits rows
    loads = np.zeros(1 << bits, np.int64)
    for at, n in counts:
        loads[at] = n
    directory = grow_directory(loads, capacity or max(1, int(loads.sum()) // (4 * tasks)))
    parts = (
        docs.select(
            (text_key() if key is None else key).alias("key"),
            text_of().alias("text"),
            F.col("doc_id").cast("long").alias("doc_id"),
        )
        .mapInArrow(_combine(directory), PART_SCHEMA)
        .repartition("bucket")
        .drop("bucket")
        .sortWithinPartitions("key")
    )
    return stored(parts.mapInArrow(_chains, ENTRY_SCHEMA), "text-index")


def _looked_up(docs: DataFrame, index: DataFrame, key: Column | None) -> DataFrame:
    """Each row of ``docs`` (as the struct ``doc``) with the index entry of its text."""
    rows = docs.select(
        F.struct("*").alias("doc"),
        (text_key() if key is None else key).alias("key"),
        F.unhex(F.sha2(text_of(), 256)).alias("text_sha256"),
    )
    return rows.join(index, ["key", "text_sha256"])


def duplicate_groups(
    docs: DataFrame, capacity: int | None = None, key: Column | None = None
) -> DataFrame:
    """One row per row of ``docs``: its group of equal texts and the document that stays.

    Returns doc_id, keep_id (largest doc_id of the group), group_size, kept and
    text_sha256 (lowercase hex). Null text counts as empty text. A null doc_id
    stays only if its whole group has none. Rows that repeat the doc_id that
    stays are all marked kept. An empty table gives no rows; other columns are
    ignored.
    """
    found = _looked_up(docs.select("doc_id", "text"), build_index(docs, capacity, key), key)
    return found.select(
        F.col("doc.doc_id").alias("doc_id"),
        "keep_id",
        "group_size",
        F.col("doc.doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("text_sha256")).alias("text_sha256"),
    )


def drop_duplicate_texts(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without repeated texts, all columns kept.

    Of equal texts the row with the largest doc_id stays; of rows that also
    share that doc_id, any one.
    """
    index = build_index(docs)
    kept = _looked_up(docs, index, None).filter(
        F.col("doc.doc_id").eqNullSafe(F.col("keep_id"))
    )
    single = kept.filter("keep_rows = 1").select("doc.*")
    if index.filter("keep_rows > 1").isEmpty():
        return single
    tied = kept.filter("keep_rows > 1").dropDuplicates(["key", "text_sha256"]).select("doc.*")
    return single.unionByName(tied)
