"""Conversations written as training text, with the parts a model learns from.

A conversation becomes a row of messages::

    <turn>user
    What does this print?
    <next>
    Sorry, I mean the second line.
    </turn>
    <turn>assistant
    Nothing.
    </turn>

Adjacent turns of one role share a message and are parted by ``<next>``. A mark
that a speaker wrote gets one more backslash in front of it than it had, and
reading takes that one away again, so every text comes back exactly. Marks of the
template follow a line break or begin the text, never a backslash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKS = "</?turn>|<next>"
OPEN, NEXT, CLOSE = "<turn>", "\n<next>\n", "\n</turn>\n"

# The role whose texts are trained on.
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """``text`` with one more backslash before every mark in it."""
    return F.regexp_replace(text, rf"\\*(?:{MARKS})", r"\\$0")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, rf"\\(\\*(?:{MARKS}))", "$1")


def format_conversations(turns: DataFrame, trained_role: str = TRAINED_ROLE) -> DataFrame:
    """One row per conversation of ``turns(conv_id, turn, role, text)``: conv_id and pieces.

    ``pieces`` lists (text, trained) in order. Joined, they are the formatted
    conversation (:func:`formatted_text`); those that are trained hold exactly the
    escaped texts of ``trained_role``, without marks.

    Turns are sorted by turn, role and text, so equal turn numbers give the same
    result every time, and repeated rows are kept. A missing turn number comes
    first. A missing role or text is empty; line breaks in a role become spaces.
    Rows without a conv_id form one conversation. No rows give no conversations;
    further columns are ignored. A conversation is one training example, so it has
    to fit into a task's memory; all others are spread freely.
    """
    role = F.translate(F.coalesce("role", F.lit("")), "\r\n", "  ")
    spoken = turns.select(
        "conv_id",
        F.struct(
            "turn", escape(role).alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text")
        ).alias("spoken"),
    )
    sorted_turns = spoken.groupBy("conv_id").agg(F.array_sort(F.collect_list("spoken")).alias("turns"))

    # A message begins where the role changes and runs up to the next such place.
    def begins(i: Column) -> Column:
        return (i == 0) | (F.get("turns", i)["role"] != F.get("turns", i - 1)["role"])

    starts = F.filter(F.sequence(F.lit(0), F.size("turns") - 1), begins)
    placed = sorted_turns.withColumn("starts", starts)

    def message(start: Column, i: Column) -> Column:
        end = F.coalesce(F.get("starts", i + 1), F.size("turns"))
        texts = F.transform(F.slice("turns", start + 1, end - start), lambda turn: turn["text"])
        return F.struct(F.get("turns", start)["role"].alias("role"), texts.alias("texts"))

    messages = placed.select("conv_id", F.transform("starts", message).alias("messages"))

    def piece(text: Column, trained: Column) -> Column:
        return F.struct(text.alias("text"), trained.alias("trained"))

    def written(message: Column) -> Column:
        header = F.concat(F.lit(OPEN), message["role"], F.lit("\n"))
        texts = F.transform(
            message["texts"],
            lambda text, i: F.array(
                piece(F.when(i == 0, header).otherwise(NEXT), F.lit(False)),
                piece(text, message["role"] == trained_role),
            ),
        )
        return F.concat(F.flatten(texts), F.array(piece(F.lit(CLOSE), F.lit(False))))

    return messages.select("conv_id", F.flatten(F.transform("messages", written)).alias("pieces"))


def formatted_text(pieces: Column | str) -> Column:
    """The whole training text of a conversation."""
    return F.array_join(F.transform(pieces, lambda piece: piece["text"]), "")


def trained_text(pieces: Column | str) -> Column:
    """What the model is trained on, as the speakers wrote it, with nothing between the texts."""
    trained = F.filter(pieces, lambda piece: piece["trained"])
    return F.array_join(F.transform(trained, lambda piece: unescape(piece["text"])), "")


def read_turns(text: Column | str) -> Column:
    """The (role, text) turns of a formatted conversation."""

    def turns_of(message: Column) -> Column:
        role = F.substring_index(message, "\n", 1)
        said = F.split(F.substr(message, F.length(role) + 2), NEXT, -1)
        role = unescape(F.substr(role, F.lit(len(OPEN) + 1)))
        return F.transform(said, lambda one: F.struct(role.alias("role"), unescape(one).alias("text")))

    messages = F.filter(F.split(text, CLOSE, -1), lambda message: message != "")
    return F.flatten(F.transform(messages, turns_of))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Counts and digests of every formatted conversation, read back from its training text.

    ``turns_sha256`` covers role and text of each turn, ``loss_sha256`` the trained
    texts. A pipeline compares them with its source to prove that formatting lost
    nothing.
    """
    texts = format_conversations(turns).select(
        "conv_id", formatted_text("pieces").alias("formatted"), trained_text("pieces").alias("trained")
    )
    read = texts.select("conv_id", "formatted", "trained", read_turns("formatted").alias("turns"))
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
