"""Mixing sources to target weights with a multivariate-hypergeometric splitting tree.

The documents of a source, in hashed order, form a ring of words that is cut
into blocks from a random place on. The plan fixes how many words each source
gives, hence how many blocks. A tree then splits these quotas among the output
shards: at each node a multivariate-hypergeometric draw decides how many blocks
of each source go left, so every shard is a fair sample. Each shard takes its own
range of the blocks and orders what they hold at random.

A document belongs to the block in which it begins, so it is drawn whole or not
at all. Only documents longer than a block are divided.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.llm.common import WORD, running_total, text_of

SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
MIX_SHARE = 1.5  # words of the mix for each word of the input
MAX_PASSES = 2.0

BLOCK_WORDS = 4096
# The draws work on counts below 10**9, so blocks get longer beyond this many.
MAX_BLOCKS = 1 << 28
N_SHARDS = 64


def source_targets(
    sizes: list[int],
    weights: tuple[float, ...] = SOURCE_WEIGHTS,
    share: float = MIX_SHARE,
    passes: float = MAX_PASSES,
) -> list[float]:
    """Words wanted of each source.

    Source ``n`` weighs ``weights[n % len(weights)]``; together they give
    ``share`` times all words. No source gives more than ``passes`` times its
    own; what is above goes to the others by weight, again and again.
    """
    if share > passes:
        raise ValueError("the mix can't be larger than all passes over the sources")
    targets = [0.0] * len(sizes)
    left, open_ = share * sum(sizes), [n for n, size in enumerate(sizes) if size]
    while open_:
        unit = left / sum(weights[n % len(weights)] for n in open_)
        full = {n for n in open_ if unit * weights[n % len(weights)] > passes * sizes[n]}
        for n in full or open_:
            targets[n] = passes * sizes[n] if full else unit * weights[n % len(weights)]
        left -= sum(targets[n] for n in full)
        open_ = [n for n in open_ if full and n not in full]
    return targets


@dataclass(frozen=True)
class SourceQuota:
    """What the mix takes of one source.

    Whole passes over its ring of words, then the first ``more`` words from
    ``start`` on. ``drawn`` counts the blocks of all of them.
    """

    size: int
    target: float
    passes: int
    more: int
    start: int
    blocks: int  # of a whole pass
    drawn: int


def source_quota(size: int, target: float, block_words: int, rng: np.random.Generator) -> SourceQuota:
    """Divide ``target`` words of a source of ``size`` words into whole passes and a last part."""
    passes, more = divmod(round(target), size) if size else (0, 0)
    blocks = -(-size // block_words)
    return SourceQuota(
        size=size,
        target=target,
        passes=passes,
        more=more,
        start=int(rng.integers(0, max(1, size))),
        blocks=blocks,
        drawn=passes * blocks + -(-more // block_words),
    )


def split_quotas(quotas: np.ndarray, n_shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source for each shard, ``n_shards`` rows whose sum is ``quotas``.

    Shards get equal numbers of blocks, at most one apart. Each half of a node
    is a draw without replacement from the node's blocks.
    """
    if n_shards == 1:
        return quotas[None, :]
    left = n_shards // 2
    total = int(quotas.sum())
    taken = rng.multivariate_hypergeometric(quotas, total * left // n_shards, method="marginals")
    return np.concatenate(
        [split_quotas(taken, left, rng), split_quotas(quotas - taken, n_shards - left, rng)]
    )


SPAN = pa.struct(
    [
        ("epoch", pa.int32()),
        ("shard", pa.int32()),
        ("turn", pa.int64()),
        ("start", pa.int64()),
        ("words", pa.int64()),
    ]
)
SPANS = (
    "taken long, "
    "spans array<struct<epoch: int, shard: int, turn: long, start: long, words: long>>"
)


def _draw(quotas: list[SourceQuota], ends: np.ndarray, block_words: int, seed: int) -> Callable:
    """For each document: the words of it that the mix takes, with shard and turn."""

    def parts(q: SourceQuota, before: int, size: int) -> Iterator[tuple[int, int, int]]:
        """Place in the ring, first word and number of words of each part that is drawn as one."""
        first = 0
        while first < size:
            place = (before + first - q.start) % q.size
            words = size
            if size > block_words:
                words = min(size - first, block_words - place % block_words, q.size - place)
            yield place, first, words
            first += words

    def spans(source: int, before: int, size: int) -> list[tuple]:
        q, out = quotas[source], []
        for place, first, words in parts(q, before, size):
            for epoch in range(q.passes + (place < q.more)):
                taken = words
                if epoch == q.passes and size > block_words:
                    taken = min(words, q.more - place)
                ticket = epoch * q.blocks + place // block_words
                shard = int(np.searchsorted(ends[:, source], ticket, side="right"))
                turn = int(np.random.SeedSequence((seed, source, epoch, place)).generate_state(1)[0])
                out.append((epoch, shard, turn, first, taken))
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = [batch.column(c).to_pylist() for c in ("source_no", "before", "size")]
            found = [spans(*row) for row in zip(*numbers, strict=True)]
            taken = pa.array([sum(s[-1] for s in r) for r in found], pa.int64())
            drawn = pa.array([[dict(zip(SPAN.names, s, strict=True)) for s in r] for r in found], pa.list_(SPAN))
            names = [*batch.schema.names, "taken", "spans"]
            yield pa.record_batch([*batch.columns, taken, drawn], names)

    return run


def _placed(
    docs: DataFrame,
    carry: list[str] | None = None,
    n_shards: int = N_SHARDS,
    block_words: int = BLOCK_WORDS,
    seed: int = 7,
) -> tuple[DataFrame, Callable]:
    """Every document's place in the ring of its source, and the function that draws from them."""
    size = F.regexp_count(text_of(), F.lit(WORD)).cast("long")
    sources = (
        docs.select("source", size.alias("size")).groupBy("source").agg(F.sum("size").alias("size"))
    ).collect()
    known = sorted((r for r in sources if r["source"] is not None), key=lambda r: r["source"])
    known += [r for r in sources if r["source"] is None]
    sizes = [r["size"] for r in known]
    rng = np.random.default_rng(seed)
    targets = source_targets(sizes)
    block_words = max(block_words, -(-math.ceil(sum(targets)) // MAX_BLOCKS))
    quotas = [source_quota(s, t, block_words, rng) for s, t in zip(sizes, targets, strict=True)]
    drawn = np.array([q.drawn for q in quotas], np.int64)
    ends = np.cumsum(split_quotas(drawn, n_shards, rng), axis=0)
    spark = docs.sparkSession
    table = spark.createDataFrame(
        [(r["source"], n, q.size, q.target) for n, (r, q) in enumerate(zip(known, quotas, strict=True))],
        "source string, source_no int, source_size long, target double",
    )
    rows = docs.select(
        F.struct(*[docs[c] for c in carry or docs.columns]).alias("doc"),
        F.col("source").alias("source_name"),
        F.col("doc_id").cast("long").alias("row_id"),
        F.xxhash64("text").alias("text_hash"),
        size.alias("size"),
    )
    rows = rows.join(table, F.col("source_name").eqNullSafe(table["source"])).drop("source", "source_name")
    placed = running_total(rows, "source_no", "size", ["row_id", "text_hash"]).select(
        "doc", "source_no", "before", "size", "source_size", "target"
    )
    return placed, _draw(quotas, ends, block_words, seed)


def mix_sources(docs: DataFrame, carry: list[str] | None = None, **options) -> DataFrame:
    """One row per row of ``docs``: the struct ``doc`` of its ``carry`` columns, and its draws.

    ``size`` is the text's number of words, ``source_size`` and ``target`` are
    those of its source, ``taken`` the words the mix takes, repeats counted, and
    ``spans`` the drawn runs of words: pass over the source, output shard,
    random turn within the shard, first word and number of words. A document of
    up to ``block_words`` words is taken whole or not at all, so a source misses its
    target by less than a block. Null text has no words; null is a source of its own
    and sorts last. The same rows give the same mix in any order; rows equal in
    doc_id and text may swap their draws. An empty table gives no rows. The
    table of sources, one row each, is held by the driver. ``options`` are
    ``n_shards``, ``block_words`` and ``seed``.
    """
    placed, draw = _placed(docs, carry, **options)
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in placed.schema)
    return placed.mapInArrow(draw, f"{kinds}, {SPANS}")


def _runs(text: str, size: int, spans: list[dict]) -> list[tuple[str, int, int]]:
    """The drawn parts of a text, with the shard and turn of their first spans.

    Spans that follow each other in one pass give one part.
    """
    runs: list[list[int]] = []
    for span in sorted(spans, key=lambda s: (s["epoch"], s["start"])):
        start, end = span["start"], span["start"] + span["words"]
        if runs and runs[-1][0] == span["epoch"] and runs[-1][2] == start:
            runs[-1][2] = end
        else:
            runs.append([span["epoch"], start, end, span["shard"], span["turn"]])
    if all(start == 0 and end == size for _, start, end, *_ in runs):
        return [(text, shard, turn) for *_, shard, turn in runs]
    words = [m.span() for m in re.finditer(WORD, text)]
    return [
        (text if end - start == size else text[words[start][0] : words[end - 1][1]], shard, turn)
        for _, start, end, shard, turn in runs
    ]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("doc").field("text").to_pylist()
        numbers = [batch.column(c).to_pylist() for c in ("size", "spans")]
        parts = [_runs(*row) for row in zip(texts, *numbers, strict=True)]
        rows = pa.array([n for n, p in enumerate(parts) for _ in p], pa.int64())
        columns = [
            pa.array([x[n] for p in parts for x in p], kind)
            for n, kind in enumerate((pa.string(), pa.int32(), pa.int64()))
        ]
        yield pa.record_batch([batch.column("doc").take(rows), *columns], ["doc", "part", "shard", "turn"])


def mixed_documents(docs: DataFrame, n_shards: int = N_SHARDS, **options) -> DataFrame:
    """The mix as rows with the columns of ``docs``, shard after shard, each in random order.

    A shard lies in consecutive partitions, as many as it takes to reach
    ``spark.sql.shuffle.partitions`` in all; each holds a range of its turns.

    A document taken twice gives two rows, one not taken none. Only a document
    longer than a block can be cut, where the words drawn from its source begin
    or end; each part stays in the shard in which it begins. Texts without words
    are never drawn. ``options`` are those of ``mix_sources``. Texts are drawn and cut
    in one pass through Python, so a task holds one Python process and not two.
    """
    placed, draw = _placed(docs, n_shards=n_shards, **options)
    kind = placed.schema["doc"].dataType.simpleString()
    cut = placed.mapInArrow(lambda batches: _cut(draw(batches)), f"doc {kind}, part string, shard int, turn long")
    columns = [F.col("part").alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns]
    each = -(-int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) // n_shards)
    # Turns are spread evenly over 32 bits.
    range_of_turns = F.shiftright(F.col("turn") * each, 32).cast("int")
    dealt = cut.select(F.struct(*columns).alias("doc"), "shard", "turn").repartitionById(
        n_shards * each, F.col("shard") * each + range_of_turns
    )
    return dealt.sortWithinPartitions("turn").select("doc.*")
