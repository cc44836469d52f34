"""Finding secrets, and telling live credentials from widely copied examples.

Patterns find candidates in every text. The values found are then counted over
the whole corpus: a value that many owners or many repositories carry is an
example from some manual. One that few carry and that looks random is likely a
live credential, perhaps in a copied file, and gets a span of its own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squall.llm.common import stored, text_of


@dataclass(frozen=True)
class Kind:
    """A pattern whose last group is the secret, and the characters it needs at least."""

    name: str
    pattern: str
    least: int
    base: bool = True


# In the order in which spans with the same start are listed.
KINDS = (
    Kind(
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    Kind("access", r"(AKIA[A-Z0-9]{12,})", 16),
    Kind("hex", r"([0-9a-f]{32,})", 32),
    # Prefixes with which providers mark their tokens; shown only as live secrets.
    Kind("prefixed", r"((?:gh[opsu]_|glpat-|xox[abp]-|sk_live_)[A-Za-z0-9_-]{16,})", 20, base=False),
)
LIVE = "live"

# A value that more owners or more repositories carry is an example. A file with
# a live secret may well have been copied a few times.
MAX_OWNERS = 5
MAX_REPOSITORIES = 20
MIN_DISTINCT_CHARS = 8
# The hexadecimal values are how the MD5, SHA-1 and SHA-256 hashes of empty text begin.
PLACEHOLDER = (
    "(?i)example|sample|changeme|dummy|your|test|xxxx|1234567"
    "|d41d8cd98f00b204|da39a3ee5e6b4b0d|e3b0c44298fc1c14"
)


def looks_live(secret: Column) -> Column:
    """Whether a value is varied, mixes letters and digits, and names no placeholder."""
    return (
        (F.size(F.array_distinct(F.split(secret, ""))) >= MIN_DISTINCT_CHARS)
        & secret.rlike("[0-9]")
        & secret.rlike("[A-Za-z]")
        & ~secret.rlike(PLACEHOLDER)
    )


def _found(number: int, kind: Kind) -> Column:
    """All matches of a kind in ``text``, in order, without the secrets themselves.

    ``gap`` is the number of code points between a match and the one before it. Texts
    without a match aren't split.
    """
    pattern = F.lit(kind.pattern)
    matches = F.arrays_zip(
        F.regexp_extract_all("text", pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all("text", pattern, F.lit(1)).alias("secret"),
        F.split("text", kind.pattern, -1).alias("before"),
    )

    def described(match: Column, i: Column) -> Column:
        return F.struct(
            F.lit(number).alias("kind"),
            i.alias("place"),
            F.length(match["before"]).alias("gap"),
            F.length(match["match"]).alias("length"),
            F.length(match["secret"]).alias("secret_length"),
            F.sha2(match["secret"], 256).alias("secret_hash"),
            looks_live(match["secret"]).alias("looks_live"),
        )

    # What follows the last match has no match of its own.
    return F.when(F.col("text").rlike(kind.pattern), F.filter(F.transform(matches, described), lambda m: m["length"] > 0))


def find_candidates(docs: DataFrame, repository: Column, owner: Column) -> tuple[DataFrame, DataFrame]:
    """Store the rows of ``docs`` and their candidate secrets, which are kept as hashes only.

    Gives (row, doc_id) for every row of ``docs`` and (row, repository, owner, kind, start, end,
    secret_length, secret_hash, looks_live) for every match that is long enough.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        repository.alias("repository"),
        owner.alias("owner"),
        text_of().alias("text"),
    )
    none = F.array().cast("array<struct<kind:int,place:int,gap:int,length:int,secret_length:int,secret_hash:string,looks_live:boolean>>")
    found = F.concat(*[F.coalesce(_found(n, kind), none) for n, kind in enumerate(KINDS)])
    parts = texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "repository", "owner", found.alias("found"))
    parts = stored(parts, "secret-matches")
    matches = parts.select("row", "repository", "owner", F.inline("found"))
    # Places add up from match to match.
    upto = Window.partitionBy("row", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("length")).over(upto).cast("int")
    least = F.array(*[F.lit(kind.least) for kind in KINDS])
    matches = matches.withColumn("end", end).where(F.col("secret_length") >= F.get(least, F.col("kind")))
    spans = matches.select(
        "row", "repository", "owner", "kind", (F.col("end") - F.col("length")).alias("start"), "end",
        "secret_length", "secret_hash", "looks_live",
    )
    return parts.select("row", "doc_id"), stored(spans, "secret-spans")


def secret_owners(candidates: DataFrame) -> DataFrame:
    """How many repositories and owners carry each candidate value, by its SHA-256 hash."""
    # Combines a value's copies before they are shuffled.
    copies = candidates.select("secret_hash", "looks_live", "repository", "owner").distinct()
    return copies.groupBy("secret_hash", "looks_live").agg(
        F.count_distinct(F.struct("repository")).alias("n_repositories"),
        F.count_distinct(F.struct("owner")).alias("n_owners"),
    )


def scan_secrets(docs: DataFrame, repository: Column, owner: Column) -> DataFrame:
    """One row per row of ``docs``: doc_id and ``spans``, an array of (start, kind, end).

    Spans come by start, then by kind: those of the base kinds of ``KINDS``, and
    ``live`` spans over secrets, of any kind, that look random and that at most
    ``MAX_OWNERS`` owners and ``MAX_REPOSITORIES`` repositories carry. Starts and ends
    count code points. Secrets themselves are neither returned nor stored: take them from
    the text where they have to be shown. Null text counts as empty, a null owner or
    repository as one of its own; repeated rows count once for ownership; an empty table
    gives no rows; other columns are ignored.
    """
    rows, candidates = find_candidates(docs, repository, owner)
    live = secret_owners(candidates).filter(
        F.col("looks_live")
        & (F.col("n_owners") <= MAX_OWNERS)
        & (F.col("n_repositories") <= MAX_REPOSITORIES)
    )
    base = [n for n, kind in enumerate(KINDS) if kind.base]
    shown = candidates.where(F.col("kind").isin(base)).select("row", F.struct("start", "kind", "end").alias("span"))
    more = candidates.join(live.select("secret_hash"), "secret_hash", "left_semi").select(
        "row",
        F.struct(
            (F.col("end") - F.col("secret_length")).alias("start"), F.lit(len(KINDS)).alias("kind"), "end"
        ).alias("span"),
    )
    # Two kinds may find the same live secret.
    spans = shown.unionByName(more.distinct()).groupBy("row").agg(F.array_sort(F.collect_list("span")).alias("spans"))
    names = F.array(*[F.lit(kind.name) for kind in KINDS], F.lit(LIVE))
    named = F.transform(
        "spans", lambda s: F.struct(s["start"].alias("start"), names[s["kind"]].alias("kind"), s["end"].alias("end"))
    )
    none = F.array().cast("array<struct<start:int,kind:string,end:int>>")
    return rows.join(spans, "row", "left").select("doc_id", F.coalesce(named, none).alias("spans"))
