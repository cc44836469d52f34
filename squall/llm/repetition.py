"""Quality rules on repetition: how much of a text lies in repeated n-grams and lines."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest share of a text's word characters that may lie inside n-grams of so
# many words that occur twice or more. Longer n-grams repeat less by chance.
NGRAM_LIMITS = {5: 0.45, 6: 0.42, 8: 0.38, 10: 0.35}
LINE_LIMIT = 0.35

WINDOW = 8  # words of the windows that n_repeat_words counts
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

SYMBOLS = str.maketrans("", "", "#*$%&|<>")
BASE = np.uint64(0x9E3779B97F4A7C15)  # an odd multiplier, so no word's bits are lost


@dataclass
class Repetition:
    """What one text repeats; character counts leave white space out."""

    n_words: int = 0
    word_chars: int = 0
    n_symbols: int = 0
    n_dup_lines: int = 0
    n_repeat_words: int = 0
    dup_line_chars: int = 0
    dup_ngram_share: float = 0.0  # largest share over the n-gram lengths, each against its limit
    kept: bool = False


def repeated_words(hashes: np.ndarray) -> np.ndarray | None:
    """Starts of the windows whose hash occurs twice or more, or None."""
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    same = ranked[1:] == ranked[:-1]
    if not same.any():
        return None
    twice = np.zeros(len(hashes), bool)
    twice[1:] = same
    twice[:-1] |= same
    return order[twice]


def covered(starts: np.ndarray, size: int, n_words: int) -> np.ndarray:
    """Mask of the words inside the windows of ``size`` words at ``starts``."""
    edges = np.zeros(n_words + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + size, -1)
    return np.cumsum(edges[:-1]) > 0


def measure(text: str) -> Repetition:
    """Measure one text and judge it; see ``score_repetition`` for the rules."""
    raw = text.encode()
    words = raw.split()  # splits at the six ASCII white-space characters only
    out = Repetition(n_words=len(words), n_symbols=len(text) - len(text.translate(SYMBOLS)))
    if not words:
        return out
    chars = len if len(raw) == len(text) else lambda word: len(word.decode())
    lengths = np.fromiter(map(chars, words), np.int64, len(words))
    out.word_chars = int(lengths.sum())
    seen: set[bytes] = set()
    for line in raw.split(b"\n"):
        if line in seen:
            out.n_dup_lines += 1
            out.dup_line_chars += sum(map(chars, line.split()))
        elif line and not line.isspace():
            seen.add(line)
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    rolling, size, excess = codes, 1, out.dup_line_chars > LINE_LIMIT * out.word_chars
    for n, limit in NGRAM_LIMITS.items():
        if n > len(words):
            break
        while size < n:  # lengthen every window by the word after it
            rolling = rolling[:-1] * BASE + codes[size:]
            size += 1
        starts = repeated_words(rolling)
        if starts is None:
            break  # longer n-grams can't repeat either
        inside = covered(starts, n, len(words))
        share = float(lengths[inside].sum() / out.word_chars)
        out.dup_ngram_share = max(out.dup_ngram_share, share / limit)
        if n == WINDOW:
            out.n_repeat_words = int(inside.sum())
    out.kept = not (base_failed(out) or excess or out.dup_ngram_share > 1)
    return out


def base_failed(found: Repetition) -> bool:
    """Too short, or too many words in repeated windows."""
    return (
        found.n_words < MIN_WORDS
        or 100 * found.n_repeat_words > MAX_REPEAT_PERCENT * found.n_words
    )


KINDS = {"int": "long", "float": "double", "bool": "boolean"}
SCHEMA = ", ".join(f"{f.name} {KINDS[f.type]}" for f in fields(Repetition))


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        inside = "text" not in batch.schema.names
        texts = batch.column("doc").field("text") if inside else batch.column("text")
        rows = [(*astuple(m := measure(t.as_py() or "")), base_failed(m)) for t in texts]
        names = [f.name for f in fields(Repetition)] + ["base_failed"]
        columns = zip(*rows, strict=True) if rows else [()] * len(names)
        kinds = [KINDS[f.type] for f in fields(Repetition)] + ["boolean"]
        types = {"long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_()}
        arrays = [pa.array(c, types[k]) for c, k in zip(columns, kinds, strict=True)]
        yield pa.record_batch([batch.column("doc"), *arrays], ["doc", *names])


def score_repetition(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """One row per row of ``docs``: the struct ``doc`` of its ``carry`` columns, and its measures.

    A text fails if it has under 20 words, if over 30 % of its words lie in
    8-word windows that occur twice or more (``base_failed``), or if repeated
    n-grams or lines hold more of its characters than ``NGRAM_LIMITS`` and
    ``LINE_LIMIT`` allow. Null text counts as empty and fails. Repeated rows are
    judged alike; an empty table gives no rows.
    """
    carry = carry or docs.columns
    text = [] if "text" in carry else ["text"]  # a text goes to Python once
    rows = docs.select(F.struct(*[docs[c] for c in carry]).alias("doc"), *text)
    kind = rows.schema["doc"].dataType.simpleString()
    return rows.mapInArrow(_measured, f"doc {kind}, {SCHEMA}, base_failed boolean")


def drop_repetitive(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text passes every rule, all columns kept."""
    return score_repetition(docs).filter("kept").select("doc.*")
