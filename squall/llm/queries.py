"""Named corpus jobs: each takes (spark, data_dir) and covers its whole input table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.llm.backoff_scores import score_documents
from squall.llm.collocations import mine_phrases
from squall.llm.common import read_table
from squall.llm.exact_dedup import duplicate_groups
from squall.llm.lexical_search import build_index, search
from squall.llm.mixing import mix_sources
from squall.llm.near_dedup import near_duplicate_groups
from squall.llm.packing import pack_documents
from squall.llm.repetition import score_repetition
from squall.llm.secrets import KINDS, scan_secrets
from squall.llm.sharding import shard_by_bytes
from squall.llm.token_counts import count_tokens
from squall.llm.url_filter import Rule, judge_urls

# Sites the crawl keeps or leaves out.
URL_RULES = (
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal texts and the one that stays."""
    return duplicate_groups(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a training mix of all sources takes."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"), ["doc_id"])
    return mixed.select("doc.doc_id", "size", "source_size", "target", "taken")


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the corpus's own word pairs predict each document."""
    return score_documents(read_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document, and whether they exceed one context of 512."""
    return count_tokens(read_table(spark, data_dir, "documents"))


def byte_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards of nearly equal bytes, with equal texts together."""
    return shard_by_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures of each document and whether it is kept."""
    return score_repetition(read_table(spark, data_dir, "documents"), ["doc_id"]).select(
        "doc.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of likely secrets in each document.

    A document's source stands for its owner, and the document itself for its
    repository.
    """
    docs = read_table(spark, data_dir, "documents")
    found = scan_secrets(docs, F.col("doc_id"), F.col("source"))

    def listed(spans):
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
        )

    def counted(name):
        return F.size(F.filter("spans", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")

    base = [kind.name for kind in KINDS if kind.base]
    return found.select(
        "doc_id",
        *[counted(name) for name in base],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in three bits or fewer."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which crawled pages the site rules allow."""
    return judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents closest in words to each benchmark item, to see which items the corpus gives away."""
    index = build_index(read_table(spark, data_dir, "documents"))
    return search(index, read_table(spark, data_dir, "benchmark"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word pairs and triples that belong together, for each language."""
    return mine_phrases(read_table(spark, data_dir, "documents"))
