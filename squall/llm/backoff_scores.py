"""Language-model scores of documents by stupid backoff over the corpus's own bigrams.

A word is scored by how often it follows the word before it, relative to how
often that word occurs. Where the corpus holds the pair too rarely, the word's
own share counts, times ``BACKOFF``.

Every word and pair of the corpus counts. The most frequent ones, whose number
is bounded, are counted first and sent to all tasks. All others meet their
counts in a shuffle by hash, in which no key is hot because the most frequent
ones are gone: a pair of known words goes by the pair, a pair with a rare word
by the rare word, where that word's own count is found too.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squall.llm.common import stored, text_of

BACKOFF = 0.4
MIN_PAIR_COUNT = 2  # a pair seen once says nothing about other documents

# The most frequent words are known to every task, all others are rare. Pairs of
# words that each have COMMON_WORD of all words are counted first; those with
# COMMON_PAIR, at most 1 / COMMON_PAIR of them, are known to every task as well.
# These choices bound memory and don't change any score.
WORD_BITS = 19
KNOWN_WORDS = 1 << WORD_BITS
COMMON_WORD = 1e-5
COMMON_PAIR = 1e-6

START = 1 << WORD_BITS  # stands before the first word; no word has this number

# What the key of a row is: a pair of known words, a rare word that follows
# ``other``, a rare word that ``other`` follows, or nothing to look up.
PAIR, FOLLOWS, LEADS, ALONE = range(4)

# ``place`` is ``other`` and, in its last two bits, what the key is. What differs
# from row to row comes last, which compresses well. A row of kind ALONE has the
# document's number of words in ``n``.
PARTS = "doc_id long, alone double, n long, key long, place long"


def _words(text: str) -> list[bytes]:
    return text.encode().split()  # at the six ASCII white-space characters


def _rare(word: bytes) -> int:
    """A number below zero for a rare word: 61 bits of its hash."""
    return (xxhash.xxh64_intdigest(word) >> 3) - (1 << 61)


class Numbers(dict):
    """Numbers of the known words; any other word gets its rare number."""

    def __missing__(self, word: bytes) -> int:
        return _rare(word)

    def of(self, text: str) -> np.ndarray:
        """The text's words as numbers."""
        words = _words(text)
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def _items(items: object, n: object) -> pa.RecordBatch:
    return pa.record_batch([pa.array(items), pa.array(n, pa.int64())], ["item", "n"])


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the words of whole batches, so frequent ones are combined before the shuffle."""
    for batch in batches:
        found: Counter = Counter()
        for text in batch.column("text"):
            found.update(_words(text.as_py()))
        yield _items(found.keys(), found.values())


def count_items(texts: DataFrame, count: Callable[[Iterator], Iterator], kind: str) -> DataFrame:
    """(item, n) over all texts; ``count`` counts those of each batch."""
    parts = texts.mapInArrow(count, f"item {kind}, n long")
    return parts.filter("item is not null").groupBy("item").agg(F.sum("n").alias("n"))


def _distinct(*columns: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct rows of ``columns`` and how often each occurs."""
    order = np.lexsort(columns)
    columns = [column[order] for column in columns]
    new = np.ones(len(order), bool)
    new[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    starts = np.flatnonzero(new)
    return [column[starts] for column in columns], np.diff(starts, append=len(order))


def _looked_up(total: int) -> Column:
    """The logarithm that a row adds for each occurrence, from the counts beside it.

    ``pair_n`` counts the pair, ``key_n`` the rare word that is the key, and
    ``before_n`` and ``at_n`` the known words of the pair. A pair of two rare
    words has a row at each: the row of the second word gives all but the
    division by the count of the first.
    """
    leads, follows = F.col("role") == LEADS, F.col("role") == FOLLOWS
    seen = (F.col("pair_n") >= MIN_PAIR_COUNT) & (F.col("other") != START)
    before = F.coalesce("before_n", F.when(leads, F.col("key_n")), F.lit(1))
    at = F.coalesce("at_n", F.when(follows, F.col("key_n")))
    divides_only = leads & (F.col("other") < 0)
    return (
        F.when(divides_only, F.when(seen, -F.ln(before)).otherwise(0.0))
        .when(seen, F.ln(F.col("pair_n") / before))
        .otherwise(F.ln(F.lit(BACKOFF) * at / F.lit(float(total))))
    )


def score_documents(docs: DataFrame) -> DataFrame:
    """One row per doc_id of ``docs``: doc_id, n_words, log_score and mean_log_score.

    ``log_score`` sums the natural logarithms of the scores of all words; the
    mean is null for a document without words. Null text counts as empty. Rows
    that share a doc_id, or have none, are scored together as one document. An
    empty table gives no rows; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text"))
    texts, spark = docs.select("text"), docs.sparkSession
    words = stored(count_items(texts, _word_counts, "binary"), "word-counts")
    total = words.agg(F.sum("n")).first()[0] or 0
    known = words.orderBy(F.desc("n"), "item").limit(KNOWN_WORDS).toArrow()
    # The most frequent words get the smallest numbers, which compress well in the shuffle.
    number = spark.sparkContext.broadcast(Numbers({w: n for n, w in enumerate(known["item"].to_pylist())}))
    counts = known["n"].to_numpy()
    n_common = int((counts >= COMMON_WORD * total).sum())

    def pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A number that isn't common parts the texts.
            ids = [part for text in batch.column("text") for part in (number.value.of(text.as_py()), [START])]
            ids = np.concatenate([[START], *ids]).astype(np.int64)
            common = (ids >= 0) & (ids < n_common)
            both = common[:-1] & common[1:]
            yield _items(*np.unique(ids[:-1][both] << WORD_BITS | ids[1:][both], return_counts=True))

    common = stored(
        count_items(texts, pair_counts, "long").filter(F.col("n") >= max(MIN_PAIR_COUNT, COMMON_PAIR * total)),
        "common-pairs",
    ).orderBy("item").toArrow()
    common_pairs = common["item"].to_numpy()
    scores = np.log(common["n"].to_numpy() / counts[common_pairs >> WORD_BITS])
    known_scores = spark.sparkContext.broadcast((common_pairs, scores, np.log(BACKOFF * counts / max(total, 1))))

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each document a row for each pair to look up, and one for all its other words."""
        numbers, (common_pairs, scores, first) = number.value, known_scores.value
        for batch in batches:
            texts = [numbers.of(text.as_py()) for text in batch.column("text")]
            sizes = np.array([len(ids) for ids in texts], np.int64)
            at = np.concatenate([np.zeros(0, np.int64), *texts])
            doc = np.repeat(np.arange(len(sizes)), sizes)
            before = np.concatenate(([START], at[:-1]))[: len(at)]
            before[(np.cumsum(sizes) - sizes)[sizes > 0]] = START

            begins = (before == START) & (at >= 0)
            alone = np.zeros(len(sizes))
            alone += np.bincount(doc[begins], first[at[begins]], len(sizes))
            known = (before >= 0) & (at >= 0) & ~begins
            # A batch has few enough documents for their numbers to fit above a pair.
            of_doc = doc[known] << 2 * WORD_BITS | before[known] << WORD_BITS | at[known]
            of_doc, pair_n = np.unique(of_doc, return_counts=True)
            pair_doc, pair = of_doc >> 2 * WORD_BITS, of_doc & (1 << 2 * WORD_BITS) - 1
            place = np.searchsorted(common_pairs, pair)
            found = place < len(common_pairs)
            found[found] = common_pairs[place[found]] == pair[found]
            alone += np.bincount(pair_doc[found], scores[place[found]] * pair_n[found], len(sizes))

            follows, leads = at < 0, before < 0
            (rare, other, rare_doc), rare_n = _distinct(
                np.concatenate((at[follows], before[leads])),
                np.concatenate((before[follows] << 2 | FOLLOWS, at[leads] << 2 | LEADS)),
                np.concatenate((doc[follows], doc[leads])),
            )
            rows, looked_up = np.arange(len(sizes)), ~found
            docs = np.concatenate((rows, pair_doc[looked_up], rare_doc))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").take(pa.array(docs)),
                "alone": np.concatenate((alone, np.zeros(len(docs) - len(rows)))),
                "n": np.concatenate((sizes, pair_n[looked_up], rare_n)),
                "key": np.concatenate((-1 - rows, pair[looked_up], rare)),
                "place": np.concatenate((np.full(len(rows), ALONE), np.full(looked_up.sum(), PAIR), other)),
            })

    role = F.col("place").bitwiseAND(F.lit(3))
    follows = F.when(role == FOLLOWS, F.col("n"))
    counted = (
        docs.mapInArrow(parts, PARTS)
        .repartition("key")  # serves both counts
        .withColumn("pair_n", F.sum("n").over(Window.partitionBy("key", "place")))
        .withColumn("key_n", F.sum(follows).over(Window.partitionBy("key")))
        .withColumns({"role": role, "other": F.shiftright("place", 2)})
    )
    numbered = F.broadcast(  # at most KNOWN_WORDS rows
        spark.createDataFrame(list(enumerate(counts.tolist())), "word long, word_n long")
    )
    is_pair, is_alone = F.col("role") == PAIR, F.col("role") == ALONE
    before = F.when(is_pair, F.shiftright("key", WORD_BITS)).when(F.col("role") == FOLLOWS, F.col("other"))
    at = F.when(is_pair, F.col("key").bitwiseAND(F.lit(START - 1))).when(F.col("role") == LEADS, F.col("other"))
    scored = counted.join(numbered.toDF("before", "before_n"), before == F.col("before"), "left").join(
        numbered.toDF("at", "at_n"), at == F.col("at"), "left"
    )
    looked_up = F.when(is_alone, F.col("alone")).otherwise(F.col("n") * _looked_up(total))
    return (
        scored.groupBy("doc_id")
        .agg(F.sum(F.when(is_alone, F.col("n"))).alias("n_words"), F.sum(looked_up).alias("log_score"))
        .withColumn("mean_log_score", F.try_divide("log_score", "n_words"))
    )
