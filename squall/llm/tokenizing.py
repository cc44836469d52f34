"""Token counts and identifiers of whole texts, with one cache of words for each Python worker."""

from __future__ import annotations

import heapq
import json
import os
import re
from array import array
from functools import cache
from itertools import pairwise

import regex

# Entries a cache may hold; it is emptied when full. Longer pieces aren't kept.
CACHE_ENTRIES = 250_000
CACHED_CHARS = 40

# Characters with Unicode's White_Space property.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_symbols() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


def remember(known: dict, key: str | bytes, value: object) -> None:
    """Keep a value for a short key; a full cache starts anew."""
    if len(key) <= CACHED_CHARS:
        if len(known) >= CACHE_ENTRIES:
            known.clear()
        known[key] = value


def merged_count(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many tokens byte-pair merging leaves of ``symbols``.

    The symbols form a linked list and a heap holds the adjacent pairs that can
    merge. The pair of lowest rank, the leftmost of equals, merges first; an
    entry whose symbols have changed since is skipped. Each merge leaves one
    symbol fewer.
    """
    symbols = list(symbols)
    end = len(symbols)
    before, after = list(range(-1, end - 1)), list(range(1, end + 1))
    heap = [
        (rank, at, pair) for at, pair in enumerate(pairwise(symbols)) if (rank := ranks.get(pair)) is not None
    ]
    heapq.heapify(heap)
    merges = 0
    while heap:
        _, at, pair = heapq.heappop(heap)
        right = after[at]
        if right == end or symbols[at] != pair[0] or symbols[right] != pair[1]:
            continue
        merges += 1
        symbols[at], symbols[right] = pair[0] + pair[1], ""
        after[at] = follower = after[right]
        if follower < end:
            before[follower] = at
            new = (symbols[at], symbols[follower])
            if (rank := ranks.get(new)) is not None:
                heapq.heappush(heap, (rank, at, new))
        if (leader := before[at]) >= 0:
            new = (symbols[leader], symbols[at])
            if (rank := ranks.get(new)) is not None:
                heapq.heappush(heap, (rank, leader, new))
    return end - merges


class TokenCounter(dict):
    """Counts the tokens of texts for a byte-level BPE vocabulary file.

    A text is read as pieces, each a run of white space with the word after it;
    no token crosses their edges, so the counts of pieces add up. The dict holds
    the counts of short pieces, ``known`` those of the words in them.
    """

    def __init__(self, vocabulary: str) -> None:
        known = json.loads(vocabulary)
        merges = (m if isinstance(m, list) else m.split(" ") for m in known["model"]["merges"])
        self.ranks = {(a, b): rank for rank, (a, b) in enumerate(merges)}
        self.special = [t["content"] for t in known["added_tokens"]]
        self.symbols = byte_symbols()
        self.known: dict[str, int] = {}
        self.words = regex.compile(SPLIT)
        self.pieces = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")

    def word(self, word: str) -> int:
        """Number of tokens of one word, with the space before it."""
        count = self.known.get(word)
        if count is None:
            count = merged_count([self.symbols[b] for b in word.encode()], self.ranks)
            remember(self.known, word, count)
        return count

    def __missing__(self, piece: str) -> int:
        if piece[0] == " " and piece[1:].isalpha():
            count = self.word(piece)
        else:
            parts, count = [piece], 0
            for token in self.special:
                cut = [part.split(token) for part in parts]
                count += sum(len(c) - 1 for c in cut)
                parts = [part for c in cut for part in c]
            count += sum(self.word(word) for part in parts for word in self.words.findall(part))
        remember(self, piece, count)
        return count

    def count(self, text: str) -> int:
        """Number of tokens of a whole text."""
        return sum(map(self.__getitem__, self.pieces.findall(text)))


@cache
def token_counter(path: str) -> TokenCounter:
    """The counter for a vocabulary file, kept for the life of the Python worker."""
    with open(path, encoding="utf-8") as file:
        return TokenCounter(file.read())


# Latin letters whose lower case is one character, numerals below U+0130, and
# what else may stand in a text that is split without the tokenizer's own rules.
LATIN = "a-zªµºß-öø-ÿā-į"
NUMERALS = "0-9²³¹¼-¾"


class TokenIds(dict):
    """Token identifiers of texts, as little-endian 32-bit numbers, for a lower-casing BPE.

    White space never joins a token, so texts are read word by word; the dict
    holds the identifiers of short words. Words of plain Latin text are split
    and merged piece by piece, others go to the tokenizer whole.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.symbols = byte_symbols()
        self.parts: dict[str, bytes] = {}
        self.split = re.compile(
            f"'s|'t|'re|'ve|'m|'ll|'d|[{LATIN}]+|[{NUMERALS}]|[^{SPACE}{LATIN}{NUMERALS}]+"
        )

    def part(self, text: str) -> bytes:
        """Identifiers of one run of letters or signs."""
        known = self.parts.get(text)
        if known is None:
            plain = text.isascii() and text.isprintable()
            mapped = text if plain else "".join([self.symbols[b] for b in text.encode()])
            known = array("I", [t.id for t in self.model.tokenize(mapped)]).tobytes()
            remember(self.parts, text, known)
        return known

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if text.isascii() and text.isalpha():
            ids = self.part(text.lower())
        elif max(text) < "İ" and "<|" not in text:
            ids = b"".join(map(self.part, self.split.findall(text.lower())))
        else:
            ids = array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        remember(self, word, ids)
        return ids

    def ids(self, text: str) -> bytes:
        """The identifiers of a whole text."""
        return b"".join(map(self.__getitem__, text.encode().split()))


@cache
def token_ids(path: str) -> TokenIds:
    """The tokenizer of a file, kept for the life of the Python worker."""
    return TokenIds(path)
