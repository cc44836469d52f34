"""Allow and block rules for URLs, kept in a trie over reversed host labels and path segments."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The trie goes to every task, so a rule list may hold this many characters.
MAX_RULE_CHARS = 64 << 20

DEFAULT_VERDICT = "allow"


@dataclass(frozen=True)
class Rule:
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


@dataclass
class Node:
    """A place in the trie: below it come further labels of the host, then path segments."""

    hosts: dict[str, Node] = field(default_factory=dict)
    segments: dict[str, Node] = field(default_factory=dict)
    # Rules that end here, by the start they ask of the next segment.
    rules: dict[str, Rule] = field(default_factory=dict)


def build_trie(rules: Iterable[Rule]) -> Node:
    """The trie of a rule list. Of rules with the same host and path, block wins."""
    root, chars = Node(), 0
    for rule in rules:
        chars += len(str(rule))
        if chars > MAX_RULE_CHARS:
            raise ValueError(f"the rule list exceeds {MAX_RULE_CHARS} characters")
        node = root
        for label in reversed(rule.host.split(".")):
            node = node.hosts.setdefault(label, Node())
        *whole, start = rule.path.split("/")
        for segment in whole:
            node = node.segments.setdefault(segment, Node())
        if start not in node.rules or rule.verdict == "block":
            node.rules[start] = rule
    return root


def longest_match(root: Node, host: str, path: str) -> Rule | None:
    """The fitting rule with the most characters; the more specific host wins ties."""
    best: Rule | None = None
    segments = path.split("/")
    node: Node | None = root
    for label in reversed(host.split(".")):
        node = node.hosts.get(label)
        if node is None:
            break
        at: Node | None = node
        for segment in segments:
            for size in {len(start) for start in at.rules}:
                rule = at.rules.get(segment[:size])
                if rule and (best is None or len(str(rule)) >= len(str(best))):
                    best = rule
            at = at.segments.get(segment)
            if at is None:
                break
    return best


def url_host() -> Column:
    """Lower-case text of ``url`` between the first ``://`` and the path; empty without one."""
    found = F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path() -> Column:
    """Text of ``url`` after its host, up to the query or fragment."""
    return F.coalesce(F.regexp_extract("url", r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: Iterable[Rule], default: str = DEFAULT_VERDICT) -> DataFrame:
    """One row per row of ``pages``: page_id, host, path, rule and verdict.

    Of the rules that fit, the longest decides; where none fits, ``rule`` is
    null and ``default`` is the verdict. A null url, or one without ``://``, has
    an empty host and path. Repeated rows are judged alike; an empty table gives
    no rows; other columns are ignored.
    """
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root = trie.value
        for batch in batches:
            urls = zip(batch.column("host").to_pylist(), batch.column("path").to_pylist(), strict=True)
            found = [longest_match(root, host, path) for host, path in urls]
            rule = pa.array([str(r) if r else None for r in found], pa.string())
            verdict = pa.array([r.verdict if r else default for r in found], pa.string())
            yield pa.record_batch([*batch.columns, rule, verdict], [*batch.schema.names, "rule", "verdict"])

    urls = pages.select(
        F.col("page_id").cast("long").alias("page_id"), url_host().alias("host"), url_path().alias("path")
    )
    return urls.mapInArrow(run, "page_id long, host string, path string, rule string, verdict string")
