"""Small document tables made up for the tests, with every kind of odd row."""

import random

from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Columns whose names the operators use for their own.
EXTRA = ["key", "bucket", "size", "kept", "before", "fingerprint", "doc", "row", "spans"]


def prose(seed, n_words, vocabulary=4000):
    draw = random.Random(seed)
    words = [f"w{draw.randrange(vocabulary)}" for _ in range(n_words)]
    return " ".join(words)


def odd_texts():
    long_text = prose(1, 30_000)
    return [
        None,
        "",
        " \t\n",
        "one",
        "one two",
        "One two",
        "one two ",
        prose(2, 60),
        prose(2, 60),
        prose(2, 60) + " tail",
        "café naïve 中文 \U0001f642 x y",
        "line one is here\nline one is here\n\nline one is here",
        long_text,
        long_text,
        prose(3, 40) + "\n" + prose(3, 40),
    ]


def odd_rows():
    rows = [
        (n, text, "en" if n % 3 else None, None if n % 5 == 4 else f"s{n % 3}", None)
        for n, text in enumerate(odd_texts())
    ]
    return [*rows, rows[7], rows[7], rows[0], (None, "no id", "en", "s1", 5), (None, None, None, None, None)]


def documents(spark, rows, extra=True):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return docs.withColumns({c: F.lit(c) for c in EXTRA}) if extra else docs
