import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from squall.llm.near_dedup import close_links, drop_near_duplicates, fingerprint, near_duplicate_groups
from squall.operators.components import connected_components
from tests.llm.rows import SCHEMA, documents, odd_rows, prose


def slow_fingerprint(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in lower.translate({c: " " for c in (9, 10, 11, 12, 13)}).split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def slow_groups(nodes, linked):
    """Smallest member that each of ``nodes`` reaches, by repeated merging."""
    label = {n: n for n in nodes}
    for a, b in combinations(nodes, 2):
        if linked(a, b) and label[a] != label[b]:
            old, new = max(label[a], label[b]), min(label[a], label[b])
            label = {n: new if at == old else at for n, at in label.items()}
    return label


def test_groups_match_brute_force(spark):
    draw = random.Random(5)
    rows = odd_rows()
    for n in range(100, 160):  # made-up near copies: one word of a long text replaced
        words = prose(n % 4, 400).split()
        words[draw.randrange(400)] = "changed"
        rows.append((n, " ".join(words), "en", "s0", 0))
    prints = {(r[0], r[1]): slow_fingerprint(r[1]) for r in rows}
    roots = slow_groups(sorted(set(prints.values())), lambda a, b: (a ^ b).bit_count() <= 3)
    least = {}
    for (doc_id, _), p in prints.items():
        if doc_id is not None:
            least[roots[p]] = min(doc_id, least.get(roots[p], doc_id))
    want = [(r[0], f"{(p := prints[r[0], r[1]]):016x}", least.get(roots[p])) for r in rows]
    docs = documents(spark, rows)
    got = [tuple(r) for r in near_duplicate_groups(docs).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    kept_prints = [roots[slow_fingerprint(r["text"])] for r in kept.collect()]
    assert sorted(kept_prints) == sorted({roots[p] for p in prints.values()})


@pytest.mark.parametrize("run_limit", [50_000, 7])
def test_links_connect_all_close_fingerprints(spark, run_limit):
    draw = random.Random(6)
    centre = [draw.getrandbits(64) for _ in range(30)]
    prints = {c ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 3))) for c in centre for _ in range(9)}
    prints |= {centre[0] ^ (1 << b) for b in range(40)}
    signed = np.array(sorted(prints), np.uint64).view(np.int64).tolist()
    frame = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    links = close_links(frame, run_limit=run_limit).collect()
    edges = {frozenset((a, b)) for a, b in links}
    assert slow_groups(signed, lambda a, b: {a, b} in edges) == slow_groups(
        signed, lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 3
    )


def test_components_of_a_chain_and_a_star(spark):
    pairs = [(n, n + 1) for n in range(40)] + [(100, n) for n in range(101, 140)] + [(7, 7), (3, 2)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()))
    assert got == {n: 0 for n in range(41)} | {n: 100 for n in range(100, 140)}


def test_long_text_and_empty_table(spark):
    text = "a b c d " * 50_000
    assert fingerprint(text, 3) == slow_fingerprint(text)
    docs = spark.createDataFrame([], SCHEMA)
    assert near_duplicate_groups(docs).count() == 0
    assert drop_near_duplicates(docs).count() == 0
