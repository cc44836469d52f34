import hashlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from squall.llm.exact_dedup import (
    build_index,
    drop_duplicate_texts,
    duplicate_groups,
    grow_directory,
    top_bits,
)
from tests.llm.rows import SCHEMA, documents, odd_rows


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    out = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        out += [(i, keep, len(ids), i == keep, digest) for i in ids]
    return sorted(out, key=repr)


def test_groups_match_brute_force(spark):
    rows = odd_rows()
    for capacity in (None, 1):
        got = duplicate_groups(documents(spark, rows), capacity).collect()
        assert sorted(map(tuple, got), key=repr) == expected(rows)


def test_texts_that_share_a_key_are_told_apart(spark):
    rows = odd_rows()
    docs = documents(spark, rows, extra=False)
    key = F.pmod(F.length(F.coalesce("text", F.lit(""))), F.lit(2)).cast("long")
    got = duplicate_groups(docs, capacity=2, key=key).collect()
    assert sorted(map(tuple, got), key=repr) == expected(rows)
    assert build_index(docs, capacity=2, key=key).agg(F.max("chain")).first()[0] > 3


def test_one_row_of_each_text_stays(spark):
    rows = odd_rows()
    docs = documents(spark, rows)
    kept = drop_duplicate_texts(docs)
    assert kept.columns == docs.columns
    texts = [r["text"] or "" for r in kept.collect()]
    assert sorted(texts) == sorted({r[1] or "" for r in rows})


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert duplicate_groups(docs).count() == 0
    assert drop_duplicate_texts(docs).count() == 0


def test_directory_doubles_until_buckets_fit():
    loads = np.zeros(16, np.int64)
    loads[[0, 1, 2, 3, 12]] = [5, 5, 1, 1, 3]
    directory = grow_directory(loads, capacity=6)
    assert directory.depth == 4
    assert directory.slots.tolist() == [0, 1, 2, 2, *[3] * 4, *[4] * 8]
    keys = np.array([1 << 60, -1], np.int64)
    assert directory.buckets(keys).tolist() == [1, 4]
    assert grow_directory(loads, capacity=15).depth == 0
    assert top_bits(keys, 0).tolist() == [0, 0]
