"""Splitting documents into shards of nearly equal bytes by a minimax contiguous partition."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squall.llm.common import running_total, text_of

# Texts are ordered by hash; those that share this many top bits form one group
# that is never cut. Equal texts always share a group.
GROUP_BITS = 16


def fits(totals: np.ndarray, capacity: int, n_shards: int) -> list[int] | None:
    """Greedy check: where each shard ends if none exceeds ``capacity``, or None.

    ``totals[i]`` is the size of the first ``i`` groups.
    """
    cuts, at = [], 0
    for _ in range(n_shards):
        at = int(np.searchsorted(totals, totals[at] + capacity, side="right")) - 1
        cuts.append(at)
    return cuts if at == len(totals) - 1 else None


def smallest_capacity(totals: np.ndarray, n_shards: int) -> int:
    """Size of the largest shard when that is as small as can be."""
    sizes, whole = np.diff(totals), int(totals[-1])
    low, high = int(max(sizes.max(initial=0), -(-whole // n_shards))), whole
    while low < high:
        middle = (low + high) // 2
        if fits(totals, middle, n_shards):
            high = middle
        else:
            low = middle + 1
    return low


def even_cuts(totals: np.ndarray, n_shards: int) -> list[int]:
    """Cuts next to even shares of what is left, with no shard above the smallest capacity."""
    capacity = smallest_capacity(totals, n_shards)
    first = [len(totals) - 1]  # the earliest place of each cut that leaves no later shard too large
    for _ in range(n_shards - 1):
        first.append(int(np.searchsorted(totals, totals[first[-1]] - capacity)))
    cuts, at = [], 0
    for left in range(n_shards, 0, -1):
        last = int(np.searchsorted(totals, totals[at] + capacity, side="right")) - 1
        share = totals[at] + (totals[-1] - totals[at]) / left
        near = int(np.searchsorted(totals, share))
        if near and share - totals[near - 1] < totals[near] - share:
            near -= 1
        at = min(max(near, at, first[left - 1]), last)
        cuts.append(at)
    return cuts


def oversized(sizes: np.ndarray, n_shards: int) -> list[int]:
    """Groups above an even share of what the larger groups leave, largest first."""
    found, left = [], int(sizes.sum())
    for at in np.argsort(-sizes, kind="stable")[: n_shards - 1].tolist():
        if sizes[at] * (n_shards - len(found)) <= left:
            break
        found.append(at)
        left -= int(sizes[at])
    return found


def deal_shards(parts: list[np.ndarray], n_shards: int) -> list[int] | None:
    """Shards for each part, one at least, always to the part with the largest shards; None if too few."""
    if n_shards < len(parts):
        return None
    dealt = [1] * len(parts)
    for _ in range(n_shards - len(parts) if parts else 0):
        dealt[max(range(len(parts)), key=lambda n: parts[n][-1] / dealt[n])] += 1
    return dealt


def smallest_cuts(sizes: np.ndarray, n_shards: int) -> list[int]:
    """End of each shard when the largest shard of ordered groups is as small as can be.

    A group above an even share gets a shard of its own where that makes no
    shard larger; the groups between such groups share the other shards evenly.
    """
    totals = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    capacity = smallest_capacity(totals, n_shards)
    alone = oversized(sizes, n_shards)
    while alone:
        edges = [-1, *sorted(alone), len(sizes)]
        spans = [(a + 1, b) for a, b in zip(edges, edges[1:], strict=False) if totals[b] > totals[a + 1]]
        parts = [totals[a : b + 1] - totals[a] for a, b in spans]
        dealt = deal_shards(parts, n_shards - len(alone))
        if dealt and all(fits(p, capacity, n) for p, n in zip(parts, dealt, strict=True)):
            cuts = [at + 1 for at in alone]
            for (start, _), part, n in zip(spans, parts, dealt, strict=True):
                cuts += [start + cut for cut in even_cuts(part, n)]
            cuts = sorted(cuts)
            return [*cuts[:-1], *[len(sizes)] * (n_shards - len(cuts) + 1)]
        alone.pop()
    return even_cuts(totals, n_shards)


def text_size() -> Column:
    """UTF-8 bytes of the text and one for its end."""
    return (F.octet_length(text_of()) + 1).cast("long")


def shard_by_bytes(docs: DataFrame, n_shards: int = 16) -> DataFrame:
    """One row per row of ``docs``: doc_id, size, text_crc32, shard and slot.

    Shards hold nearly equal bytes and equal texts share a shard, so a text
    whose copies outweigh an even share makes its shard larger; the other shards
    divide the rest evenly. ``slot`` numbers
    the rows of a shard from 0 without gaps. Null text has size 1. Repeated rows
    get a slot each; an empty table gives no rows; other columns are ignored.
    """
    group = F.expr(f"shiftrightunsigned(text_hash, {64 - GROUP_BITS})")
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_size().alias("size"),
        F.crc32(text_of().cast("binary")).alias("text_crc32"),
        F.xxhash64(text_of()).alias("text_hash"),
    )
    sizes = np.zeros(1 << GROUP_BITS, np.int64)
    totals = rows.groupBy(group.alias("at")).agg(F.sum("size").alias("size"))
    for at, size in totals.collect():  # at most one row for each group
        sizes[at] = size
    cuts = smallest_cuts(sizes, n_shards)
    shard = sum((F.when(group >= cut, 1).otherwise(0) for cut in cuts[:-1]), F.lit(0))
    numbered = running_total(
        rows.select("*", shard.alias("shard"), F.lit(1).cast("long").alias("one")),
        "shard",
        "one",
        ["doc_id", "text_hash"],
    )
    return numbered.select("doc_id", "size", "text_crc32", "shard", F.col("before").alias("slot"))
