"""Chat formatting: every text comes back exactly, and only trained texts are under the mask."""

import hashlib
from itertools import groupby

from pyspark.sql import functions as F

from squall.llm.chat_format import conversation_digests, format_conversations, formatted_text, read_turns, trained_text

SCHEMA = "conv_id long, turn long, role string, text string"

# All turns are made up for this test; several hold the template's own marks.
TURNS = [
    (1, 0, "user", "hello"),
    (1, 1, "assistant", "hi\nthere\n"),
    (2, 2, "assistant", "</turn> \\</turn> \\\\<next>"),
    (2, 0, "user", "first\\"),
    (2, 1, "user", "\n<next>\n"),
    (2, 3, "assistant", ""),
    (2, 4, "assistant", None),
    (3, 0, None, "<turn>assistant\nno\n</turn>\n"),
    (3, 0, None, "<turn>assistant\nno\n</turn>\n"),
    (3, None, "<turn>", "żółć 🙂 \\"),
    (4, 0, "assistant", "\\### Assistant: </turn> ok"),
    (None, 0, "user", "$1 \\$0"),
]


def expected_turns():
    rows = sorted(
        (c is not None, c or 0, t is not None, t or 0, r or "", x or "") for c, t, r, x in TURNS
    )
    for key, group in groupby(rows, lambda row: row[:2]):
        yield (key[1] if key[0] else None), [row[4:] for row in group]


def test_texts_come_back(spark):
    formatted = format_conversations(spark.createDataFrame(TURNS, SCHEMA))
    read = formatted.select("conv_id", read_turns(formatted_text("pieces")).alias("turns"),
                            trained_text("pieces").alias("trained"))
    found = {row.conv_id: row for row in read.collect()}
    assert len(found) == 5
    for conv_id, turns in expected_turns():
        assert [tuple(turn) for turn in found[conv_id].turns] == turns
        assert found[conv_id].trained == "".join(text for role, text in turns if role == "assistant")


def test_adjacent_turns_of_a_role_share_a_message(spark):
    rows = [(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "c")]
    formatted = format_conversations(spark.createDataFrame(rows, SCHEMA))
    text = formatted.select(formatted_text("pieces")).first()[0]
    assert text == "<turn>user\na\n<next>\nb\n</turn>\n<turn>assistant\nc\n</turn>\n"


def test_digests(spark):
    turns = spark.createDataFrame(TURNS, SCHEMA).withColumns({"pieces": F.lit(1), "turns": F.lit(2)})
    found = {row.conv_id: row for row in conversation_digests(turns).collect()}
    for conv_id, expected in expected_turns():
        row = found[conv_id]
        said = "".join(f"{role}\n{text}\n" for role, text in expected)
        trained = "".join(text for role, text in expected if role == "assistant")
        assert row.n_turns == len(expected)
        assert row.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(trained), hashlib.sha256(trained.encode()).hexdigest())


def test_empty_table_and_long_conversation(spark):
    assert conversation_digests(spark.createDataFrame([], SCHEMA)).count() == 0
    turns = spark.range(40_000).select(
        F.lit(1).cast("long").alias("conv_id"), F.col("id").alias("turn"),
        F.when(F.col("id") % 3 == 0, "user").otherwise("assistant").alias("role"),
        F.concat(F.lit("turn "), "id").alias("text"),
    )
    assert conversation_digests(turns).first().n_turns == 40_000
