"""Packing documents into fixed-length training sequences by linear grouping.

Lengths are whole numbers up to the capacity, so however many documents there
are, a histogram of lengths describes them. The packing is worked out on that
histogram: lengths above a share of the capacity are put in groups of equal
cardinality and rounded up to the longest of their group, the best mix of
configurations of these few sizes is found by linear programming, actual
lengths take the places of the rounded ones, and the short documents fill the
gaps, each where it fits best. Every document then finds its place by its rank
among the documents of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.llm.common import running_total, stored, text_of
from squall.llm.tokenizing import token_ids, tokenizer_file

CAPACITY = 4096
END_ID = 1  # closes every document

# The scheme is worked out with each number of groups and each bound between
# long and short documents, as a share of the capacity; the fewest sequences win.
GROUPS = (20, 80)
LONG_SHARES = (2, 3, 4)

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def tokenized_pieces(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Each document's token ids, closed by ``END_ID`` and cut only where longer than ``capacity``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = token_ids(tokenizer or tokenizer_file("word_bpe_49k.json")).ids
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                raw = ids(text) + END_ID.to_bytes(4, "little")
                for piece, at in enumerate(range(0, len(raw), 4 * capacity)):
                    part = raw[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            yield pa.record_batch(arrays, names)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text"))
    return rows.mapInArrow(run, PIECES)


def best_mix(patterns: np.ndarray, demand: np.ndarray) -> np.ndarray:
    """How often to use each pattern so that few bins meet ``demand``.

    ``patterns[p, s]`` counts size ``s`` in pattern ``p``; each size alone is a
    pattern. The simplex method finds the best fractional mix; it is rounded
    down, and what is left takes the fullest patterns that still apply.
    """
    alone = [int(np.flatnonzero((patterns.sum(1) == 1) & (patterns[:, s] == 1))[0]) for s in range(len(demand))]
    basis, amount = np.array(alone), demand.astype(float)
    for _ in range(50 * len(demand)):
        columns = patterns[basis].T.astype(float)
        worth = np.linalg.solve(columns.T, np.ones(len(basis)))
        gain = patterns @ worth
        enter = int(gain.argmax())
        if gain[enter] <= 1 + 1e-9:
            break
        change = np.linalg.solve(columns, patterns[enter].astype(float))
        ratio = np.where(change > 1e-9, amount / np.where(change > 1e-9, change, 1), np.inf)
        leave = int(ratio.argmin())
        amount = np.maximum(amount - ratio[leave] * change, 0)
        amount[leave], basis[leave] = ratio[leave], enter
    used = np.zeros(len(patterns), np.int64)
    np.add.at(used, basis, np.floor(amount + 1e-6).astype(np.int64))
    left = demand - used @ patterns
    while (left < 0).any():  # rounding errors only
        over = int(np.flatnonzero((used > 0) & (patterns[:, left < 0].sum(1) > 0))[0])
        used[over] -= 1
        left = left + patterns[over]
    for p, pattern in enumerate(patterns):  # fullest first
        has = pattern > 0
        times = int((left[has] // pattern[has]).min())
        used[p] += times
        left = left - times * pattern
    return used


class Packing:
    """Places for all documents of a histogram of lengths.

    A place row (length, rank, n, each, sequence, offset) puts ``n`` documents
    of a length, from ``rank`` on, into consecutive sequences from ``sequence``
    on, ``each`` of them side by side from ``offset``.
    """

    def __init__(self, counts: np.ndarray, groups: int, long_share: int) -> None:
        self.capacity = len(counts) - 1
        self.short = self.capacity // long_share
        self.rank = np.zeros(len(counts), np.int64)
        self.places: list[tuple[int, ...]] = []
        self.n_sequences = 0
        self.open: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free: [(first, n)]
        self.free: list[int] = []
        self.pack_large(counts, groups)
        self.fill_small(counts)

    def put(self, length: int, n: int, each: int, sequence: int, offset: int) -> None:
        self.places.append((length, int(self.rank[length]), n, each, sequence, offset))
        self.rank[length] += n

    def leave(self, free: int, first: int, n: int) -> None:
        """Keep ``n`` sequences from ``first`` on, each with ``free`` tokens of room."""
        if n and free:
            if free not in self.open:
                insort(self.free, free)
            self.open[free].append((first, n))

    def pack_large(self, counts: np.ndarray, groups: int) -> None:
        lengths = [n for n in range(self.capacity, self.short, -1) if counts[n]]
        total = int(counts[lengths].sum()) if lengths else 0
        share, queues, seen = -(-total // groups), [], 0
        for n in lengths:
            if not queues or seen >= share * len(queues):
                queues.append([])
            queues[-1].append([n, int(counts[n])])
            seen += int(counts[n])
        if not queues:
            return
        sizes = [queue[0][0] for queue in queues]
        most = [p for k in (1, 2, 3) for p in combinations_with_replacement(range(len(sizes)), k)]
        fits = [p for p in most if sum(sizes[s] for s in p) <= self.capacity]
        fits.sort(key=lambda p: -sum(sizes[s] for s in p))
        patterns = np.array([np.bincount(p, minlength=len(sizes)) for p in fits])
        demand = np.array([sum(n for _, n in queue) for queue in queues])
        for pattern, times in zip(fits, best_mix(patterns, demand), strict=True):
            runs = [(self.n_sequences, int(times), 0)]
            self.n_sequences += int(times)
            for size in pattern:
                runs = [part for run in runs for part in self.substitute(run, queues[size])]
            for first, n, used in runs:
                self.leave(self.capacity - used, first, n)

    def substitute(self, run: tuple[int, int, int], queue: list[list[int]]) -> Iterator[tuple[int, int, int]]:
        """Give each sequence of a run the next actual length of a group."""
        first, n, used = run
        while n:
            length, there = queue[0]
            take = min(n, there)
            self.put(length, take, 1, first, used)
            yield first, take, used + length
            first, n, queue[0][1] = first + take, n - take, there - take
            if not queue[0][1]:
                queue.pop(0)

    def fill_small(self, counts: np.ndarray) -> None:
        for length in range(self.short, 0, -1):
            left = int(counts[length])
            while left:
                at = bisect_left(self.free, length)
                if at == len(self.free):
                    each = self.capacity // length
                    self.leave(self.capacity, self.n_sequences, -(-left // each))
                    self.n_sequences += -(-left // each)
                    continue
                free = self.free[at]
                first, n = self.open[free].pop()
                if not self.open[free]:
                    del self.open[free]
                    self.free.pop(at)
                each = free // length
                whole = min(n, left // each)
                offset = self.capacity - free
                if whole:
                    self.put(length, whole * each, each, first, offset)
                    self.leave(free - each * length, first, whole)
                    left -= whole * each
                if whole < n:
                    if left:
                        self.put(length, left, left, first + whole, offset)
                    self.leave(free - left * length, first + whole, 1)
                    self.leave(free, first + whole + 1, n - whole - 1)
                    left = 0


def pack_lengths(counts: np.ndarray) -> Packing:
    """The packing with the fewest sequences; ``counts[n]`` documents have length ``n``."""
    packings = (Packing(counts, g, share) for share in LONG_SHARES for g in GROUPS)
    return min(packings, key=lambda packing: packing.n_sequences)


def _placed(places: np.ndarray) -> Callable[[Iterator], Iterator]:
    places = places[np.lexsort((places[:, 1], places[:, 0]))]
    starts = (places[:, 0] << 48) + places[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "before"))
            place = places[np.searchsorted(starts, (length << 48) + rank, side="right") - 1]
            nth = rank - place[:, 1]
            sequence = place[:, 4] + nth // place[:, 3]
            offset = place[:, 5] + nth % place[:, 3] * length
            kept = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
            yield pa.record_batch([*kept, pa.array(sequence), pa.array(offset)], names)

    return run


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of each document: its tokens and its place in a sequence.

    Returns doc_id, piece (from 0), start (tokens of the document before it),
    length, ids_crc32 (of its little-endian 32-bit ids), sequence_id and offset.
    Sequences hold at most ``capacity`` tokens without gaps; only longer
    documents are cut. Null and empty texts are documents of one closing token.
    Repeated rows are packed one by one; an empty table gives no rows; other
    columns are ignored. ``tokenizer`` is a vocabulary file's path, by default
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    pieces = stored(tokenized_pieces(docs, tokenizer, capacity), "pieces").withColumn("one", F.lit(1).cast("long"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most one row for each length
        counts[length] = n
    places = np.array(pack_lengths(counts).places, np.int64).reshape(-1, 6)
    ranked = running_total(pieces, "length", "one", ["doc_id", "piece", "ids_crc32"]).drop("one")
    return ranked.mapInArrow(_placed(places), f"{PIECES}, sequence_id long, offset long")
