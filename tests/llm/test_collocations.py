"""Collocations against counts of every phrase, made one by one."""

import random
import re
from collections import Counter

import pytest

from squall.llm import collocations
from squall.llm.collocations import mine_phrases

SCHEMA = "doc_id long, lang string, text string, phrase int, n int"
LOWER = {code: code + 32 for code in range(65, 91)}


def mined(docs, min_count=10, top=2000):
    counts, totals = {}, Counter()
    for lang, text in docs:
        lang = lang or "und"
        found = counts.setdefault(lang, Counter())
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            found.update(tuple(words[i:i + size]) for size in (1, 2, 3) for i in range(len(words) - size + 1))
    for lang, found in counts.items():
        frequent = {phrase: a for phrase, a in found.items() if len(phrase) > 1 and a >= min_count}
        inside = {
            part for phrase, longer in frequent.items() if len(phrase) == 3
            for part in (phrase[:2], phrase[1:]) if 100 * longer >= 50 * frequent[part]
        }
        rows = []
        for phrase, a in frequent.items():
            if phrase not in inside:
                score, _, l, r = min(
                    (10**6 * a * a // (found[phrase[:k]] * found[phrase[k:]]), k, found[phrase[:k]], found[phrase[k:]])
                    for k in range(1, len(phrase))
                )
                rows.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1):
            yield lang, rank, phrase.decode(), -a, l, r, totals[lang], -score


@pytest.mark.parametrize("part_words", [1 << 20, 7])
def test_same_as_counting_every_phrase(spark, monkeypatch, part_words):
    monkeypatch.setattr(collocations, "PART_WORDS", part_words)
    draw = random.Random(3)
    words = [f"W{int(draw.paretovariate(0.8))}" for _ in range(300)] + ["Éa", "x\x1cy", "a b"]
    docs = [
        (draw.choice(["en", "en", "en", "fr", None]), draw.choice([" ", "  ", "\t"]).join(draw.choices(words, k=30)) + draw.choice(". \n"))
        for _ in range(300)
    ]
    passage = " ".join(f"p{i}" for i in range(40))
    docs += [("en", f"{draw.choice(words)} {passage}, done")] * 12 + [("en", "a b a b a b a b a b a b a b a b a b a b a b")] * 2
    docs += [("en", None), ("en", ""), ("xx", "!!"), (None, "one"), ("fr", "z z z z z z z z z z z z z")]
    table = spark.createDataFrame([(i, *doc, 1, 2) for i, doc in enumerate(docs)], SCHEMA)
    found = mine_phrases(table.repartition(3)).drop("passage_words")
    assert sorted(map(tuple, found.collect())) == sorted(mined(docs))
    assert len(found.where("lang = 'en'").collect()) > 40


def test_passages(spark):
    long_one = " ".join(f"p{i}" for i in range(50))
    docs = [(i, "en", long_one + ". so it goes on", 1, 2) for i in range(10)]
    docs += [(99, "en", "so it is", 1, 2)]
    found = {row.phrase: row.passage_words for row in mine_phrases(spark.createDataFrame(docs, SCHEMA)).collect()}
    assert found["so it goes"] == found["it goes on"] == 4
    assert {found[f"p{i} p{i + 1} p{i + 2}"] for i in range(48)} == {50}


def test_empty_table(spark):
    assert mine_phrases(spark.createDataFrame([], SCHEMA)).count() == 0
