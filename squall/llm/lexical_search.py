"""Ranked lexical search over an inverted index of the whole corpus.

Documents are indexed in blocks of about ``BLOCK_WORDS`` words, each a row of a
table on shared storage. A search visits every block with a bounded batch of
queries. Within a block a query takes its terms one at a time, the rarest first,
and adds their weights up in one accumulator per document. Once the terms left
can't lift a new document to the k-th best score so far, no accumulators are made
any more, and those that exist are still brought up to their exact scores.

A term is a run of ASCII letters, digits and other than ASCII characters; only A to Z
are lower-cased. Scores are whole numbers, so equal documents tie exactly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squall.llm.common import prepare, stored

# Words of one index block; a longer document makes a larger block.
BLOCK_WORDS = 1 << 21

# (query, term) pairs sent to the tasks at once; more queries are run in several batches.
BATCH_TERMS = 1 << 18

# How far a document's length counts, in per cent, and how fast repeats of a term wear off.
LENGTH_SHARE, WEAR = 90, 8

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BETWEEN_TERMS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# The same rule for UTF-8 bytes: letters lower-cased, whatever parts terms made a space.
TERM_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in bytes(range(256)).lower()
)

INDEX_SCHEMA = (
    "n_docs long, n_words long, terms array<string>, found array<int>, "
    "doc_ids binary, lengths binary, docs binary, times binary"
)


def terms_of(text: Column) -> Column:
    """The distinct terms of a text."""
    parts = F.split(F.translate(text, UPPER, UPPER.lower()), BETWEEN_TERMS)
    return F.array_distinct(F.filter(parts, lambda term: term != ""))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index blocks of the documents (doc_id, text as bytes) of one task."""

    def block() -> pa.RecordBatch:
        words = np.concatenate(ids)
        places = np.repeat(np.arange(len(ids)), [len(found) for found in ids])
        pairs, times = np.unique(words << 32 | places, return_counts=True)
        held = np.bincount(pairs >> 32, minlength=len(numbers))
        return pa.RecordBatch.from_pydict({
            "n_docs": pa.array([len(ids)], pa.int64()),
            "n_words": pa.array([len(words)], pa.int64()),
            "terms": pa.ListArray.from_arrays([0, len(numbers)], pa.array(numbers, pa.binary()).cast(pa.string())),
            "found": pa.ListArray.from_arrays([0, len(held)], pa.array(held, pa.int32())),
            "doc_ids": [np.array(doc_ids, np.int64).tobytes()],
            "lengths": [np.array([len(found) for found in ids], np.int64).tobytes()],
            "docs": [(pairs & 0xFFFFFFFF).astype(np.int32).tobytes()],
            "times": [times.astype(np.int32).tobytes()],
        })

    numbers, doc_ids, ids, size = defaultdict(count().__next__), [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            words = text.as_py().translate(TERM_BYTES).split()
            if not words:
                continue
            doc_ids.append(doc_id)
            ids.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
            size += len(words)
            if size >= BLOCK_WORDS:
                yield block()
                numbers, doc_ids, ids, size = defaultdict(count().__next__), [], [], 0
    if ids:
        yield block()


def build_index(docs: DataFrame) -> DataFrame:
    """Store the inverted index of ``docs(doc_id, text)`` and return it, a row per block.

    Every row and whole text is indexed; a document without terms, null text
    included, can't be found and isn't counted.
    """
    prepare(docs.sparkSession)
    texts = docs.where("text IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")
    )
    return stored(texts.mapInArrow(_blocks, INDEX_SCHEMA), "index")


def _weighted(queries: DataFrame, index: DataFrame, n_docs: int) -> DataFrame:
    """The terms of each query, rarest first, that the corpus holds: (item_id, terms, weights)."""
    wanted = queries.select(
        F.col("item_id").cast("long").alias("item_id"), F.explode(terms_of(F.col("text"))).alias("term")
    ).distinct()
    held = index.select(F.inline(F.arrays_zip("terms", "found"))).toDF("term", "found")
    held = held.join(wanted.select("term").distinct(), "term", "left_semi")
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2 * F.col("held") + 1))).alias("weight")
    weights = held.groupBy("term").agg(F.sum("found").alias("held")).select("term", weight)
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("weight")).alias("minus"), "term")))
    return (
        wanted.join(weights, "term")
        .groupBy("item_id")
        .agg(ranked.alias("ranked"))
        .select("item_id", "ranked.term", F.transform("ranked.minus", lambda minus: -minus).alias("weight"))
    )


def _postings(block: dict, vocabulary: pa.Array, n_docs: int, n_words: int) -> list:
    """Per term of the vocabulary: the block's documents that hold it, their shares, the highest share.

    A share is what a document adds to its score for each unit of the term's weight.
    """
    docs, times = (np.frombuffer(block[name], np.int32) for name in ("docs", "times"))
    lengths = np.frombuffer(block["lengths"], np.int64)
    lengths = 100 - LENGTH_SHARE + LENGTH_SHARE * lengths * n_docs // n_words
    ends = np.cumsum(block["found"])
    postings = []
    for place in pc.index_in(vocabulary, value_set=pa.array(block["terms"], pa.string())).to_pylist():
        start, end = (0, 0) if place is None else (ends[place] - block["found"][place], ends[place])
        found, often = docs[start:end], times[start:end].astype(np.int64)
        shares = 1_000_000_000 * often // (1000 * often + WEAR * lengths[found])
        postings.append((found, shares, int(shares.max(initial=0))))
    return postings


def _best(scores: np.ndarray, doc_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores and their documents, equal scores by doc_id."""
    if len(scores) > k:
        close = scores >= np.partition(scores, -k)[-k]
        scores, doc_ids = scores[close], doc_ids[close]
    order = np.lexsort((doc_ids, -scores))[:k]
    return scores[order], doc_ids[order]


def _searcher(queries: list, k: int, n_docs: int, n_words: int):
    """A function from the index blocks of a task to each query's ``k`` best documents among them."""
    vocabulary = sorted({term for query in queries for term in query.term})
    number = {term: i for i, term in enumerate(vocabulary)}
    vocabulary = pa.array(vocabulary, pa.string())
    plans = [([number[term] for term in query.term], query.weight) for query in queries]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in plans]
        for block in (block for batch in batches for block in batch.to_pylist()):
            doc_ids = np.frombuffer(block["doc_ids"], np.int64)
            postings = _postings(block, vocabulary, n_docs, n_words)
            for query, (terms, weights) in enumerate(plans):
                before, their_ids = best[query]
                scores = _accumulate([postings[term] for term in terms], weights, len(doc_ids), k, before)
                hits = np.flatnonzero(scores)
                best[query] = _best(
                    np.concatenate((before, scores[hits])), np.concatenate((their_ids, doc_ids[hits])), k
                )
        for query, (scores, doc_ids) in zip(queries, best):
            yield pa.RecordBatch.from_pydict({
                "item_id": pa.array([query.item_id] * len(scores), pa.int64()), "doc_id": doc_ids, "score": scores
            })

    return run


def _accumulate(postings: list, weights: list[int], n_docs: int, k: int, earlier: np.ndarray) -> np.ndarray:
    """Scores of a block's documents for one query, 0 for those that can't be among the ``k`` best.

    ``earlier`` holds the best scores of the blocks before, highest first.
    """
    scores = np.zeros(n_docs, np.int64)
    bounds = [weight * highest for weight, (_, _, highest) in zip(weights, postings)]
    left, reached, creating = sum(bounds), 0, True
    least = int(earlier[k - 1]) if len(earlier) >= k else 0
    for weight, bound, (docs, shares, _) in zip(weights, bounds, postings):
        if creating and left < max(least, reached):  # a partial score is at most what was reached
            kth = int(np.partition(scores, -k)[-k]) if n_docs > k else 0
            creating = left >= max(least, kth)
        if creating:
            scores[docs] += weight * shares
        else:
            known = scores[docs] > 0
            scores[docs[known]] += weight * shares[known]
        left -= bound
        reached += bound
    return scores


def search(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of every query: (item_id, rank, doc_id, score).

    ``queries(item_id, text)`` may hold any number of rows; rows of one item_id
    make one query, and each distinct term counts once. Documents with equal scores
    are ranked by doc_id; one without any score above 0 is not returned. Queries
    without terms, and empty tables, give no rows. Further columns are ignored.
    """
    spark = index.sparkSession
    n_docs, n_words = index.agg(F.sum("n_docs"), F.sum("n_words")).first()
    weighted = stored(_weighted(queries, index, n_docs or 0), "queries")
    pairs = weighted.agg(F.coalesce(F.sum(F.size("term")), F.lit(0))).first()[0]
    n_batches = -(-pairs // BATCH_TERMS)
    batch_of = F.pmod(F.xxhash64("item_id"), F.lit(max(n_batches, 1)))
    found = [
        index.mapInArrow(
            _searcher(weighted.where(batch_of == batch).collect(), k, n_docs, n_words),
            "item_id long, doc_id long, score long",
        )
        for batch in range(n_batches)
    ] or [spark.createDataFrame([], "item_id long, doc_id long, score long")]
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
