import math
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from squall.llm import backoff_scores
from squall.llm.backoff_scores import score_documents
from tests.llm.rows import SCHEMA, documents, odd_rows


@pytest.mark.parametrize("known, share", [(1 << 19, 1e-6), (1 << 19, 2), (3000, 1e-4), (20, 1e-4), (0, 0)])
def test_scores_match_brute_force(spark, monkeypatch, known, share):
    """Every word and pair counts, whichever of them are known to all tasks."""
    monkeypatch.setattr(backoff_scores, "KNOWN_WORDS", known)
    monkeypatch.setattr(backoff_scores, "COMMON_WORD", share)
    monkeypatch.setattr(backoff_scores, "COMMON_PAIR", share)
    rows = odd_rows()
    texts = [(r[0], (r[1] or "").encode().split()) for r in rows]
    words = Counter(w for _, text in texts for w in text)
    pairs = Counter(p for _, text in texts for p in pairwise(text))
    total = sum(words.values())
    want, size = defaultdict(float), Counter()
    for doc_id, text in texts:
        size[doc_id] += len(text)
        want[doc_id] += 0
        for a, b in zip([None, *text], text, strict=False):
            seen = pairs[a, b] > 1
            want[doc_id] += math.log(pairs[a, b] / words[a] if seen else 0.4 * words[b] / total)
    got = {r["doc_id"]: r for r in score_documents(documents(spark, rows)).collect()}
    assert {k: r["n_words"] for k, r in got.items()} == dict(size)
    assert {k: r["log_score"] for k, r in got.items()} == pytest.approx(dict(want))
    assert got[1]["mean_log_score"] is None


def test_empty_table(spark):
    assert score_documents(spark.createDataFrame([], SCHEMA)).count() == 0
