import os
import random
import re
from collections import Counter

import pytest
from tokenizers import Tokenizer

from squall.llm.repetition import NGRAM_LIMITS, drop_repetitive, measure, score_repetition
from squall.llm.token_counts import count_tokens
from squall.llm.tokenizing import merged_count, token_counter, token_ids, tokenizer_file
from tests.llm.rows import SCHEMA, documents, odd_rows, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def slow_measures(text):
    words = WORD.findall(text or "")
    lines, seen, dup_lines = (text or "").split("\n"), set(), 0
    for line in lines:
        if WORD.search(line):
            dup_lines += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, dup_lines, len(repeated), failed


def test_measures_match_brute_force(spark):
    rows = odd_rows()
    rows += [(50, "a # b & c\n" * 12, "en", "s", 1), (51, prose(9, 200, 3), "en", "s", 1)]
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    docs = documents(spark, rows)
    got = [(r["doc"]["doc_id"], *(r[n] for n in names)) for r in score_repetition(docs).collect()]
    assert sorted(got, key=repr) == sorted(((r[0], *slow_measures(r[1])) for r in rows), key=repr)
    kept = drop_repetitive(docs)
    assert kept.columns == docs.columns
    assert all(not slow_measures(r["text"])[-1] for r in kept.collect())
    assert score_repetition(spark.createDataFrame([], SCHEMA)).count() == 0


def test_coverage_of_repeated_ngrams():
    clean = prose(4, 400)
    assert measure(clean).kept and measure(clean).dup_ngram_share == 0
    phrase = " ".join(f"x{n} one two three four five" for n in range(100))
    found = measure(phrase)  # five of every six words repeat, but no eight in a row
    assert found.n_repeat_words == 0 and not found.kept
    share = len("onetwothreefourfive") * 100 / found.word_chars
    assert found.dup_ngram_share == pytest.approx(share / NGRAM_LIMITS[5])


ODD = [" ", "  ", "\n", "\t", "\x1c", "\xa0", "\u3000", "'s", "'S", "ab", "É", "İ", "ß", "½", "12", "?!"]
ODD += ["<|endoftext|>", "<|startoftext|>", "<|", "\u0301", "ΑΣ", "中文", "\U0001f642", "_", "\x00", "\u212a"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_tokens_match_the_library(name):
    path, draw = tokenizer_file(name), random.Random(3)
    library = Tokenizer.from_file(path)
    texts = ["", prose(1, 500), "x" * 5000, "ab" * 3000]
    texts += ["".join(draw.choices(ODD, k=draw.randint(1, 9))) for _ in range(3000)]
    for text in texts:
        want = library.encode(text, add_special_tokens=False).ids
        if name.startswith("byte"):
            assert token_counter(path).count(text) == len(want), repr(text)
        else:
            got = token_ids(path).ids(text)
            assert [int.from_bytes(got[i : i + 4], "little") for i in range(0, len(got), 4)] == want


def test_lowest_rank_merges_first():
    ranks = {("b", "c"): 0, ("a", "b"): 1, ("a", "bc"): 2, ("a", "a"): 3}
    assert merged_count(list("abc"), ranks) == 1
    assert merged_count(list("ab"), ranks) == 1
    assert merged_count(list("aaa"), ranks) == 2
    assert merged_count([], ranks) == 0


def test_counts_of_odd_rows(spark):
    rows = odd_rows()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = []
    for doc_id, text, *_ in rows:
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        want.append((doc_id, len((text or "").encode()), n, n > 512))
    got = [tuple(r) for r in count_tokens(documents(spark, rows)).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert count_tokens(spark.createDataFrame([], SCHEMA)).count() == 0
