import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from squall.llm.mixing import mix_sources, mixed_documents, source_targets, split_quotas
from squall.llm.packing import pack_documents, pack_lengths
from squall.llm.sharding import shard_by_bytes, smallest_cuts
from squall.llm.tokenizing import tokenizer_file
from tests.llm.rows import SCHEMA, documents, odd_rows, prose


def test_targets_share_what_full_sources_leave():
    assert source_targets([100, 100, 100]) == pytest.approx([200, 250 / 3, 500 / 3])
    assert source_targets([10, 1000, 0]) == pytest.approx([20, 1495, 0])
    assert source_targets([]) == []
    assert source_targets([0, 0]) == [0, 0]


def test_split_keeps_quotas():
    quotas = np.array([1000, 3, 0, 500])
    shards = split_quotas(quotas, 7, np.random.default_rng(1))
    assert shards.sum(axis=0).tolist() == quotas.tolist()
    assert np.ptp(shards.sum(axis=1)) <= 1


def test_mix_meets_targets(spark):
    rows = odd_rows() + [(n, prose(n, 50 + n), "en", f"s{n % 4}", 0) for n in range(100, 200)]
    docs = documents(spark, rows)
    mixed = mix_sources(docs, n_shards=5, block_words=64)
    got = mixed.collect()
    assert len(got) == len(rows)
    taken, target = defaultdict(int), {}
    for r in got:
        source = r["doc"]["source"]
        taken[source] += r["taken"]
        target[source] = r["target"]
        assert 0 <= r["taken"] <= 2 * r["size"]
        assert r["taken"] == sum(s["words"] for s in r["spans"])
        assert all(0 <= s["shard"] < 5 and s["start"] + s["words"] <= r["size"] for s in r["spans"])
    assert taken == {s: round(t) for s, t in target.items()}
    shards = defaultdict(int)
    for r in got:
        for s in r["spans"]:
            shards[s["shard"]] += s["words"]
    assert min(shards.values()) > 0.8 * max(shards.values())
    again = mix_sources(docs.repartition(5), n_shards=5, block_words=64)
    key = lambda r: (repr(r["doc"]["doc_id"]), r["size"], r["taken"])
    assert sorted(map(key, got)) == sorted(map(key, again.collect()))
    parts = mixed_documents(docs, n_shards=5, block_words=64)
    assert parts.columns == docs.columns
    assert sum(len(r["text"].encode().split()) for r in parts.collect()) == sum(taken.values())
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_mix_takes_whole_documents(spark):
    rows = [(n, prose(n, 20 + n % 90), "en", f"s{n % 3}", 0) for n in range(600)]
    docs = documents(spark, rows)
    taken, target = defaultdict(int), {}
    for r in mix_sources(docs, n_shards=5, block_words=128).collect():
        assert r["taken"] in (0, r["size"], 2 * r["size"])
        taken[r["doc"]["source"]] += r["taken"]
        target[r["doc"]["source"]] = r["target"]
    assert all(abs(taken[s] - target[s]) < 128 for s in target)
    texts = {r[1] for r in rows}
    assert all(r["text"] in texts for r in mixed_documents(docs, n_shards=5, block_words=128).collect())


def test_mix_is_dealt_to_shards_and_shuffled(spark):
    rows = [(n, prose(n, 20 + n % 90), "en", f"s{n % 3}", 0) for n in range(600)]
    docs = documents(spark, rows)
    options = {"n_shards": 5, "block_words": 128}
    spans = [(s, r["doc"]["doc_id"]) for r in mix_sources(docs, **options).collect() for s in r["spans"]]
    want = defaultdict(list)
    for span, doc_id in sorted(spans, key=lambda s: s[0]["turn"]):
        want[span["shard"]].append(doc_id)
    # With 8 shuffle partitions, each of the 5 shards lies in two that follow each other.
    parts = mixed_documents(docs, **options).select("doc_id", "source").rdd.glom().collect()
    assert len(parts) == 10 and all(parts)
    shards = [first + second for first, second in zip(parts[::2], parts[1::2], strict=True)]
    assert [[r["doc_id"] for r in shard] for shard in shards] == [want[n] for n in range(5)]
    for shard in shards:
        changes = sum(a["source"] != b["source"] for a, b in zip(shard, shard[1:], strict=False))
        assert changes > len(shard) / 3


def test_every_document_is_packed(spark):
    rows = odd_rows()
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    want = []
    for doc_id, text, *_ in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, at in enumerate(range(0, len(ids), 4096)):
            part = ids[at : at + 4096]
            want.append((doc_id, piece, at, len(part), zlib.crc32(np.array(part, "<u4").tobytes())))
    got = pack_documents(documents(spark, rows)).collect()
    assert sorted((tuple(r)[:5] for r in got), key=repr) == sorted(want, key=repr)
    sequences = defaultdict(list)
    for r in got:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 4096
    assert pack_documents(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("seed", range(30))
def test_packing_of_random_lengths(seed):
    rng = np.random.default_rng(seed)
    capacity = int(rng.integers(1, 60))
    lengths = rng.integers(1, capacity + 1, int(rng.integers(0, 300)))
    counts = np.bincount(lengths, minlength=capacity + 1)
    packing = pack_lengths(counts)
    assert packing.rank.tolist() == counts.tolist()
    filled = defaultdict(list)
    for length, _, n, each, sequence, offset in packing.places:
        for i in range(n):
            filled[sequence + i // each].append((offset + i % each * length, length))
    assert len(filled) == packing.n_sequences
    for parts in filled.values():
        parts.sort()
        ends = np.cumsum([length for _, length in parts])
        assert [o for o, _ in parts] == [0, *ends[:-1]] and ends[-1] <= capacity
    assert packing.n_sequences <= 1.25 * -(-int(lengths.sum()) // capacity) + 2


def slow_cuts(sizes, n_shards):
    """Smallest possible largest shard, by dynamic programming."""
    best = [0, *[float("inf")] * len(sizes)]
    for _ in range(n_shards):
        best = [min(max(best[i], sum(sizes[i:j])) for i in range(j + 1)) for j in range(len(sizes) + 1)]
    return best[-1]


@pytest.mark.parametrize("seed", range(10))
def test_cuts_are_minimax(seed):
    rng = np.random.default_rng(seed)
    sizes = rng.integers(0, 40, int(rng.integers(1, 14)))
    cuts = [0, *smallest_cuts(sizes, 4)]
    largest = max(sizes[a:b].sum() for a, b in zip(cuts, cuts[1:], strict=False))
    assert cuts[-1] == len(sizes) and largest == slow_cuts(sizes.tolist(), 4)


@pytest.mark.parametrize("places", [[0], [1700], [4095], [900, 3000]])
def test_oversized_groups_leave_the_other_shards_even(places):
    sizes = np.random.default_rng(5).integers(1, 100, 4096)
    sizes[places] = sizes.sum() // (3 - len(places))  # a third of all bytes each
    cuts = [0, *smallest_cuts(sizes, 16)]
    shards = sorted(int(sizes[a:b].sum()) for a, b in zip(cuts, cuts[1:], strict=False))
    others = shards[: -len(places)]
    assert others[0] > 0.8 * others[-1]
    assert shards[-1] == sizes.max()


def test_shards_of_odd_rows(spark):
    rows = odd_rows() + [(n, prose(n, 80), "en", "s", 0) for n in range(100, 400)]
    got = shard_by_bytes(documents(spark, rows), 4).collect()
    want = [(r[0], len((r[1] or "").encode()) + 1, zlib.crc32((r[1] or "").encode())) for r in rows]
    assert sorted((tuple(r)[:3] for r in got), key=repr) == sorted(want, key=repr)
    slots, shard_of = defaultdict(list), defaultdict(set)
    for r in got:
        slots[r["shard"]].append(r["slot"])
        shard_of[r["text_crc32"]].add(r["shard"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shard_of.values())
    assert shard_by_bytes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_texts_pass_through_python_once(spark):
    docs = spark.createDataFrame(odd_rows(), SCHEMA)
    plan = mixed_documents(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1
