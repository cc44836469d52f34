"""Lexical search against scores of every document, computed one by one."""

import math
import random
import re
from collections import Counter

import pytest

from squall.llm import lexical_search
from squall.llm.lexical_search import build_index, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {code: code + 32 for code in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def scored(docs, queries, k):
    counts = {doc_id: Counter(terms(text)) for doc_id, text in docs if terms(text)}
    n, total = len(counts), sum(sum(found.values()) for found in counts.values())
    held = Counter(term for found in counts.values() for term in found)
    wanted = {}
    for item_id, text in queries:
        wanted.setdefault(item_id, set()).update(terms(text))
    for item_id, asked in wanted.items():
        scores = []
        for doc_id, found in counts.items():
            m = 10 + 90 * sum(found.values()) * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * held[term] + 1)))
                * (10**9 * found[term] // (1000 * found[term] + 8 * m))
                for term in asked & set(found)
            )
            if score:
                scores.append((-score, doc_id))
        for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1):
            yield item_id, rank, doc_id, -score


@pytest.mark.parametrize("block_words, batch_terms", [(1 << 21, 1 << 18), (300, 40)])
def test_same_as_scoring_every_document(spark, monkeypatch, block_words, batch_terms):
    monkeypatch.setattr(lexical_search, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(lexical_search, "BATCH_TERMS", batch_terms)
    draw = random.Random(5)
    words = [f"w{int(draw.paretovariate(0.7))}" for _ in range(4000)] + ["Ünï", "ÜNÏ", "A1_b2", "ß"]
    docs = [(i, draw.choice(" ,\n").join(draw.choices(words, k=draw.choice([1, 5, 40, 200])))) for i in range(400)]
    docs += [(1000 + i, docs[0][1]) for i in range(30)]
    docs += [(2000, None), (2001, ""), (2002, "... \t"), (2003, "the " * 5000), (2004, "x\x1cy\x85z")]
    queries = [(i, " ".join(draw.choices(words, k=12))) for i in range(25)]
    queries += [(50, docs[0][1]), (51, None), (52, "!"), (53, "THE the"), (54, "nowhere"), (55, "w1"), (55, "w2"), (56, "X y\x85Z")]
    table = spark.createDataFrame([(i, text, 1, 2) for i, text in docs], "doc_id int, text string, terms int, score int")
    found = search(build_index(table.repartition(3)), spark.createDataFrame(queries, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == sorted(scored(docs, queries, 10))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert search(build_index(none), some.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert search(build_index(some), none.withColumnRenamed("doc_id", "item_id")).count() == 0
