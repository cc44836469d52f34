"""What event narratives say: the words that set each event type apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WORD = r"\p{L}+"


def narrative_keywords(events: DataFrame, k: int = 20, text: str = "event_narrative") -> DataFrame:
    """The ``k`` words of each event type whose share of its rows most exceeds that of all other rows.

    A word is a run of letters, lower-cased, and counts once per row. Rows without a type
    or a text are left out. Shares are compared as exact fractions, and equal ones come in
    order of the word.
    """
    rows = events.where(F.col("event_type").isNotNull() & F.col(text).isNotNull())
    per_type = rows.groupBy("event_type").agg(F.count(F.lit(1)).alias("type_rows"))
    per_type = per_type.withColumn("all_rows", F.sum("type_rows").over(Window.partitionBy()))  # one row per type
    words = F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower))
    counts = (
        rows.select("event_type", F.explode(words).alias("word"))
        .groupBy("event_type", "word").agg(F.count(F.lit(1)).alias("with_word"))
        .withColumn("all_with_word", F.sum("with_word").over(Window.partitionBy("word")))
        .join(per_type, "event_type")
    )
    others, others_with_word = F.col("all_rows") - F.col("type_rows"), F.col("all_with_word") - F.col("with_word")

    def times(a, b):
        return a.cast("decimal(19,0)") * b.cast("decimal(19,0)")

    # Within a type, the difference of the shares grows with this whole number.
    lead = F.when(others == 0, F.col("with_word").cast("decimal(38,0)")).otherwise(
        times(F.col("with_word"), others) - times(others_with_word, F.col("type_rows"))
    )
    best = Window.partitionBy("event_type").orderBy(F.desc("lead"), "word")
    ranked = counts.withColumn("lead", lead).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select(
        "event_type", "rank", "word",
        (F.col("with_word") / F.col("type_rows")).alias("type_share"),
        F.when(others == 0, F.lit(0.0)).otherwise(F.try_divide(others_with_word, others)).alias("other_share"),
    )
