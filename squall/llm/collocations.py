"""Phrases whose words belong together, found in a graph of overlapping word triples.

Texts are cut into pieces at punctuation and line ends. Every word of a piece starts
one edge of a weighted de Bruijn graph: the pair it begins is the node, the word after
that is where the edge leads. The last two words of a piece start shorter ones, which
lead nowhere. Only edges are ever counted in the texts: a pair occurs as often as
its node's edges together, and a word as often as all edges that begin with it.

Where a node passes on all that one edge brings to one other edge, the two lie on a
passage that never branches. Such nodes are taken out of the graph, since their pairs
occur in no other words than the passage's.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squall.llm.common import prepare, stored

# A task counts the edges of so many words at once, or fewer if half of all word numbers
# are given out. Texts are read in parts that can use up no more than the other half.
CHUNK_WORDS = 1 << 22
WORD_BITS = 21
PART_WORDS = 1 << WORD_BITS - 1

# A language's phrases are ranked in this many groups before the best of each meet.
RANK_GROUPS = 64

# Rows per batch of counted edges.
BATCH_ROWS = 1 << 16

# UTF-8 bytes with A to Z lower-cased, tabs as spaces and every end of a piece as a full stop.
PIECE_BYTES = bytes(
    46 if byte in b".,;:!?\n\v\f\r" else 32 if byte == 9 else byte for byte in bytes(range(256)).lower()
)


def _count_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges (lang, node, next, n) of the texts (lang, text as bytes) of one task.

    ``next`` is null for edges that lead nowhere. Edges that begin with the same word
    are also added up, in a row with that word alone.
    """
    low = (1 << WORD_BITS) - 1

    def edges() -> Iterator[pa.RecordBatch]:
        # Neighbours in alphabetical order share their beginnings, which the shuffle compresses.
        words = np.array([b"", *list(numbers)[1:]], object)
        order = np.argsort(words)
        rank = np.empty(len(words), np.int64)
        rank[order] = np.arange(len(words))
        words = pa.array([None, *words[order][1:]], pa.binary()).cast(pa.string())
        for lang, found in keys.items():
            found = np.concatenate(found)
            found = rank[found >> 2 * WORD_BITS] << 2 * WORD_BITS | rank[found >> WORD_BITS & low] << WORD_BITS | rank[found & low]
            found, times = np.unique(found, return_counts=True)
            begun = np.bincount(found >> 2 * WORD_BITS, times).astype(np.int64)
            held = np.flatnonzero(begun)
            goes_on = (found >> WORD_BITS & low) > 0
            found = np.concatenate((found[goes_on], held << 2 * WORD_BITS))
            times = np.concatenate((times[goes_on], begun[held]))
            for start in range(0, len(found), BATCH_ROWS):
                part = found[start : start + BATCH_ROWS]
                first, second, third = (
                    words.take(pa.array(part >> shift & low)) for shift in (2 * WORD_BITS, WORD_BITS, 0)
                )
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang] * len(part), pa.string()),
                    "node": pc.binary_join_element_wise(first, second, " ", null_handling="skip"),
                    "next": third,
                    "n": times[start : start + BATCH_ROWS],
                })

    def fresh() -> tuple:
        return defaultdict(count(1).__next__, {b".": 0}), defaultdict(list), 0

    numbers, keys, size = fresh()
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            words = text.as_py().translate(PIECE_BYTES).replace(b".", b" . ").split()
            for start in range(0, len(words), PART_WORDS):
                part = words[start : start + PART_WORDS + 2]
                ids = np.zeros(len(part) + 2, np.int64)
                ids[: len(part)] = np.fromiter(map(numbers.__getitem__, part), np.int64, len(part))
                here = min(PART_WORDS, len(part))
                first, second, third = ids[:here], ids[1 : here + 1], ids[2 : here + 2]
                third = np.where(second > 0, third, 0)
                keys[lang].append((first << 2 * WORD_BITS | second << WORD_BITS | third)[first > 0])
                size += here
                if size >= CHUNK_WORDS or len(numbers) >= PART_WORDS:
                    yield from edges()
                    numbers, keys, size = fresh()
    yield from edges()


def _first(phrase: str, words: int) -> Column:
    return F.substring_index(phrase, " ", words)


def _last(phrase: str, words: int) -> Column:
    return F.substring_index(phrase, " ", -words)


def phrase_counts(docs: DataFrame, min_count: int) -> DataFrame:
    """Stored counts (lang, size, phrase, n) of phrases of one to three words.

    Words are all there; pairs and triples from ``min_count`` occurrences on.
    """
    prepare(docs.sparkSession)
    texts = docs.where("text IS NOT NULL").select(
        F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text")
    )
    edges = texts.mapInArrow(_count_edges, "lang string, node string, next string, n long")
    # Every edge counts for itself and, with an empty next, for its node; both meet in
    # the one shuffle that brings a node's edges together.
    node_only = F.array(F.lit(""))
    counted = (
        edges.repartition("lang", "node")
        .withColumn("next", F.explode(F.when(F.col("next").isNull(), node_only).otherwise(F.array("next", F.lit("")))))
        .groupBy("lang", "node", "next")
        .agg(F.sum("n").alias("n"))
    )
    phrase = F.when(F.col("next") == "", F.col("node")).otherwise(F.concat_ws(" ", "node", "next"))
    found = counted.where((F.col("n") >= min_count) | ~F.contains("node", F.lit(" ")))
    found = found.select("lang", phrase.alias("phrase"), "n")
    return stored(found.select("lang", F.size(F.split("phrase", " ")).alias("size"), "phrase", "n"), "phrases")


def _passages(triples: DataFrame, pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The unbranched passages of the graph: their triples, and the pairs inside them.

    Gives (lang, phrase, passage_words) for triples that share a passage with another
    and (lang, phrase) for the pairs that such triples overlap in. Every triple looks
    ahead twice as far in each round, so a passage of n words takes log2(n) rounds.
    """

    def carries_all(pair: Column, name: str) -> DataFrame:
        # At most one edge on each side of a node can carry as much as the node itself.
        ends = triples.select("lang", pair.alias("pair"), F.col("phrase").alias(name), F.col("n").alias("carried"))
        whole = ends.join(pairs.withColumnRenamed("phrase", "pair"), ["lang", "pair"])
        return whole.where("carried = n").select("lang", "pair", name)

    inner = carries_all(_last("phrase", 2), "phrase").join(carries_all(_first("phrase", 2), "ahead"), ["lang", "pair"])
    inner = stored(inner, "links")
    links = inner.select("lang", "phrase", "ahead", F.lit(1).cast("long").alias("steps"))
    reach = None
    while True:
        further = links.select("lang", F.col("phrase").alias("ahead"), F.col("ahead").alias("end"), F.col("steps").alias("more"))
        links = stored(
            links.join(further, ["lang", "ahead"], "left").select(
                "lang", "phrase", F.coalesce("end", "ahead").alias("ahead"),
                (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
            ),
            "links",
        )
        before, reach = reach, links.agg(F.sum("steps")).first()[0]
        if reach == before:
            break
    ends = links.groupBy("lang", "ahead").agg((F.max("steps") + 3).alias("passage_words"))
    members = links.select("lang", "phrase", "ahead").unionByName(
        ends.select("lang", F.col("ahead").alias("phrase"), "ahead")
    )
    lengths = members.join(ends, ["lang", "ahead"]).select("lang", "phrase", "passage_words")
    return lengths, inner.select("lang", F.col("pair").alias("phrase"))


def mine_phrases(docs: DataFrame, min_count: int = 10, inside_percent: int = 50, top: int = 2000) -> DataFrame:
    """Each language's ``top`` collocations: lang, rank, phrase, a, l, r, n, score, passage_words.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts at the weakest cut, ``n`` all
    words of the language, and ``score`` is a * a / (l * r) in millionths, rounded down.
    Only phrases of two or three words with at least ``min_count`` occurrences count, and
    none of which a longer one holds ``inside_percent`` of the occurrences.
    ``passage_words`` is the length of the unbranched passage a phrase comes from: high
    values mark shared boilerplate, not a phrase of the language.

    Whole texts of all rows are counted; repeated rows count again. Texts without a
    language are ``und``; null and empty texts hold no words. Equal scores are ordered
    by ``a`` and phrase. Further columns are ignored.
    """
    counts = phrase_counts(docs, min_count)
    triples, pairs = (counts.where(F.col("size") == size).select("lang", "phrase", "n") for size in (3, 2))
    passages, inner = _passages(triples, pairs)
    around = triples.select(
        "lang", F.explode(F.array(_first("phrase", 2), _last("phrase", 2))).alias("phrase"), "n"
    ).groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    free_pairs = (
        pairs.join(inner, ["lang", "phrase"], "left_anti")
        .join(around, ["lang", "phrase"], "left")
        .where(100 * F.coalesce("longer", F.lit(0)) < inside_percent * F.col("n"))
    )
    phrases = triples.select("lang", "phrase", "n", F.lit(3).alias("size")).unionByName(
        free_pairs.select("lang", "phrase", "n", F.lit(2).alias("size"))
    )

    cuts = phrases.select(
        "lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"), "size"
    ).select(
        "lang", "phrase", "a", "cut",
        F.expr("substring_index(phrase, ' ', cut)").alias("left"),
        F.expr("substring_index(phrase, ' ', cut - size)").alias("right"),
    )
    for side, name in (("left", "l"), ("right", "r")):
        part = counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name))
        cuts = cuts.join(part, ["lang", side])
    exact = {name: F.col(name).cast("decimal(19,0)") for name in ("a", "l", "r")}
    cuts = cuts.withColumns({"aa": exact["a"] * exact["a"] * 1_000_000, "lr": exact["l"] * exact["r"]})
    weakest = cuts.groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(F.expr("aa div lr").alias("score"), "cut", "l", "r")).alias("weakest")
    )
    ranked = weakest.withColumn("group", F.pmod(F.xxhash64("phrase"), F.lit(RANK_GROUPS)))
    for groups in (["lang", "group"], ["lang"]):
        order = Window.partitionBy(*groups).orderBy(F.desc("weakest.score"), F.desc("a"), "phrase")
        ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("size = 1").groupBy("lang").agg(F.sum("n").alias("n"))
    words = F.size(F.split("phrase", " "))
    return ranked.join(passages, ["lang", "phrase"], "left").join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score",
        F.coalesce("passage_words", words).cast("long").alias("passage_words"),
    )
