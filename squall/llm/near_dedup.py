"""Near-duplicate detection with SimHash fingerprints and pigeonhole blocks.

A fingerprint has 64 bits in six blocks. Fingerprints that differ in at most
three bits agree in at least three whole blocks, so every close pair meets
under one of the 20 choices of three blocks. Fingerprints that share such a key
are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.llm.common import stored, text_of
from squall.operators.components import connected_components

BLOCK_BITS = (11, 11, 11, 11, 10, 10)
HASH_SEED = 42

# A key shared by more fingerprints than this is compared by several tasks.
RUN_LIMIT = 50_000

# Hashes whose bits are counted at once; bounds the memory a long text takes.
COUNTED_AT_ONCE = 1 << 16


def fingerprint(text: str, shingle_words: int) -> int:
    """The SimHash of a text as an unsigned number; 0 for a text without words.

    A-Z count as a-z. A bit is set if it is set in over half of the XXH64
    hashes of the text's shingles, repeats included; a text with fewer words is
    one shingle.
    """
    words = text.encode().lower().split()  # bytes: only ASCII letters and white space count
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, n: end + 1 + n))
    starts = [0, *(end + 1 for end in ends[:-1])]
    spans = zip(starts, ends[min(shingle_words, len(words)) - 1 :], strict=False)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], ">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), COUNTED_AT_ONCE):
        part = hashes[at : at + COUNTED_AT_ONCE]
        ones += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, text_hash and the signed 64-bit ``fingerprint`` of every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column("text")]
            signed = pa.array(np.array(prints, np.uint64).view(np.int64))
            columns = [batch.column("doc_id"), batch.column("text_hash"), signed]
            yield pa.record_batch(columns, ["doc_id", "text_hash", "fingerprint"])

    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
        text_of().alias("text"),
    )
    return rows.mapInArrow(run, "doc_id long, text_hash long, fingerprint long")


def block_masks() -> list[int]:
    """Signed masks of every choice of three of the six blocks."""
    blocks, at = [], 0
    for bits in BLOCK_BITS:
        blocks.append(((1 << bits) - 1) << at)
        at += bits
    masks = [a | b | c for a, b, c in combinations(blocks, 3)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _stars(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Edges from each fingerprint of a run to the smallest one that chains of close pairs reach.

    Every fingerprint is compared with those not yet reached, so a dense run
    gives one edge for each member and not one for each pair.
    """
    left, edges = np.unique(prints), []  # signed, so the root is also the smallest for Spark
    while len(left) > 1:
        root, left = left[0], left[1:]
        reached = [root]
        while reached and len(left):
            near = np.bitwise_count((left ^ reached.pop()).view(np.uint64)) <= max_bits
            if near.any():
                found = left[near]
                left = left[~near]
                reached.extend(found)
                edges.extend((int(root), int(x)) for x in found)
    return edges


def _linked(max_bits: int) -> Callable[[Iterator], Iterator]:
    """Compare the fingerprints of each key; rows come sorted by key."""

    def out(runs: list[np.ndarray]) -> pa.RecordBatch:
        edges = [e for run in runs for e in _stars(run, max_bits)]
        pairs = np.array(edges, np.int64).reshape(-1, 2)
        return pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_key, open_run = None, []  # the last key of a batch may go on in the next
        for batch in batches:
            keys = batch.column("key").to_numpy()
            if not len(keys):
                continue
            prints = batch.column("fingerprint").to_numpy()
            runs = np.split(prints, np.flatnonzero(np.diff(keys)) + 1)
            if keys[0] == open_key:
                open_run.append(runs.pop(0))
            if runs:
                runs, last = [np.concatenate(open_run), *runs[:-1]] if open_run else runs[:-1], runs[-1]
                open_key, open_run = keys[-1], [last]
                yield out(runs)
        if open_run:
            yield out([np.concatenate(open_run)])

    return run


def close_links(prints: DataFrame, max_bits: int = 3, run_limit: int = RUN_LIMIT) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints at ``max_bits`` or fewer differing bits.

    A key that more than ``run_limit`` fingerprints share is cut into parts,
    and each pair of parts is compared by its own task. Keys are counted before
    fingerprints are brought together, so no task gathers a whole crowded key.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("three shared blocks find pairs of at most 3 differing bits")
    keys = [
        F.xxhash64(F.lit(n), F.col("fingerprint").bitwiseAND(F.lit(mask)))
        for n, mask in enumerate(block_masks())
    ]
    keyed = prints.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("run")).filter("run > 1")
    keyed = keyed.join(shared, "key")
    links = _linked(max_bits)
    usual = keyed.filter(F.col("run") <= run_limit).select("key", "fingerprint").repartition("key")
    parts = F.ceil(F.col("run") / F.lit(run_limit))
    part = F.pmod(F.xxhash64("fingerprint"), parts)
    crowded = (
        keyed.filter(F.col("run") > run_limit)
        .select("key", "fingerprint", part.alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
        .select(
            F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("key"),
            "fingerprint",
        )
        .repartition("key")
    )
    edges = [
        rows.sortWithinPartitions("key").mapInArrow(links, "a long, b long")
        for rows in (usual, crowded)
    ]
    return edges[0].unionByName(edges[1])


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """doc_id, text_hash, fingerprint, root (smallest fingerprint of the group), component_id."""
    rows = stored(fingerprints(docs, shingle_words), "fingerprints")
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    roots = connected_components(close_links(prints, max_bits))
    rooted = prints.join(roots, prints["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root")
    )
    names = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = rooted.join(names, "root").select("fingerprint", "root", "component_id")
    return rows.join(named, "fingerprint")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint and component_id.

    Documents link when their fingerprints differ in at most ``max_bits`` bits;
    component_id is the smallest doc_id that links reach, the document's own
    included (null if none of them has an id). ``fingerprint`` is 16 lowercase
    hex digits. Null and blank texts have fingerprint zero and link like any
    other. An empty table gives no rows; other columns are ignored.
    """
    return _grouped(docs, shingle_words, max_bits).select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The rows of ``docs`` with one document of each near-duplicate group, all columns kept.

    The document with the smallest doc_id stays; if several texts carry that
    doc_id, the one with the smallest hash. Of rows equal in both, and in a
    group without any doc_id, any one row stays.
    """
    groups = _grouped(docs, shingle_words, max_bits)
    stays = (
        groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
        .groupBy("root", "text_hash")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("keep_rows"))
        .groupBy("root")
        .agg(F.min(F.struct("text_hash", "keep_id", "keep_rows")).alias("keep"))
    )
    stays = stored(stays.select("root", "keep.*"), "near-duplicate-keepers")
    rows = docs.select(
        F.struct("*").alias("doc"),
        F.col("doc_id").cast("long").alias("own_id"),
        F.xxhash64("text").alias("own_hash"),
    )
    same = F.col("own_id").eqNullSafe(F.col("keep_id")) & (F.col("own_hash") == F.col("text_hash"))
    kept = rows.join(stays, same)
    single = kept.filter("keep_rows = 1").select("doc.*")
    if stays.filter("keep_rows > 1").isEmpty():
        return single
    tied = kept.filter("keep_rows > 1").dropDuplicates(["root"]).select("doc.*")
    return single.unionByName(tied)
